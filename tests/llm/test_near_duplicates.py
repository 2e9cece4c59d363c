"""Near-duplicates against a comparison of all pairs; all texts are made up for the test."""

from __future__ import annotations

import random

from deskmetrics.llm import near_duplicates as N
from deskmetrics.llm.components import connected_components

SCHEMA = "doc_id long, text string, component_id string"


def _expected(rows):
    sets = {}
    for doc_id, text, _ in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    low, high = sorted((group[a], group[b]))
                    group = {k: low if v == high else v for k, v in group.items()}
                    changed = True
    return {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def _rows():
    draw = random.Random(4)
    words = [f"word{k}" for k in range(500)]
    rows = []
    for _ in range(12):
        base = [draw.choice(words) for _ in range(draw.choice((6, 40, 120, 300)))]
        for _ in range(draw.randint(1, 12)):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", " \n\t", None, "one two", "One  TWO", "ein Straßenname É", "ein Straßenname é", "x " * 30_000]
    draw.shuffle(rows)
    return [(k * 7, text, "clash") for k, text in enumerate(rows)]


def test_groups_equal_all_pairs(spark, monkeypatch):
    rows = _rows()
    for block in (1024, 3):  # in few tasks, and with clusters split into blocks
        monkeypatch.setattr(N, "BLOCK_SETS", block)
        got = N.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
        assert {r[0]: tuple(r)[1:] for r in got} == _expected(rows)


def test_work_on_copies_grows_with_their_number(spark, monkeypatch):
    handed, links = [], N._links

    def counted(docs, dealt, percent):
        handed.append(dealt.selectExpr("sum(if(block < asked, blocks, asked))").first()[0] or 0)
        return links(docs, dealt, percent)

    monkeypatch.setattr(N, "BLOCK_SETS", 8)
    monkeypatch.setattr(N, "_links", counted)
    rows = [(k, " ".join(f"w{j}" if j != k else "other" for j in range(400)), "") for k in range(200)]
    assert N.near_duplicates(spark.createDataFrame(rows, SCHEMA)).where("kept").count() == 1
    assert 200 <= sum(handed) < 400  # comparing all blocks with each other would take 5,000


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(1, "a b c d e f", ""), (1, "a b c d e f", ""), (None, "a b c d e f", ""), (2, "a b c d e f", "")]
    got = sorted(map(tuple, N.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert [r[1] for r in got] == [2] * 4 and sorted(r[2] for r in got if r[0]) == [1, 1, 1]
    assert N.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chains_end_in_their_smallest_node(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, 101), (101, 100), (7, 7), (200, 200), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{k: 0 for k in range(61)}, 100: 100, 101: 100, 200: 200}


def test_signatures_estimate_similarity():
    draw = random.Random(1)
    import numpy as np

    values = np.array([draw.getrandbits(64) for _ in range(300)], np.uint64)
    a, b = N.super_minhash(values[:200], 256), N.super_minhash(values[100:], 256)
    assert abs((a == b).mean() - 1 / 3) < 0.12
    assert (N.super_minhash(values[::-1], 256) == N.super_minhash(values, 256)).all()


def test_bands_follow_the_similarity():
    assert N.bands_and_ranks(85) == (32, 8) and N.bands_and_ranks(80) == (42, 6)
    for percent in (4, 50, 80, 85, 95, 100):
        bands, ranks = N.bands_and_ranks(percent)
        assert bands * ranks <= 256 and (1 - (percent / 100) ** ranks) ** bands < 0.0001
