"""Packing and sharding keep every piece once and come near the best possible; the texts are made up for the test."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deskmetrics.llm.packing import cut, pack, pack_lengths, token_pieces
from deskmetrics.llm.sharding import deal_into_shards, least_loaded

SCHEMA = "doc_id long, text string, length string"


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40), max_size=30))
def test_plans_hold_every_piece_once(counts):
    runs = pack_lengths(counts, 64, 16)
    packed = Counter()
    for n, lengths in runs:
        assert n > 0 and sum(lengths) <= 64
        for length in lengths:
            packed[length] += n
    assert packed == Counter(counts)


def test_plans_come_near_the_bound():
    draw = random.Random(2)
    counts = Counter(min(2048, int(draw.lognormvariate(6.4, 1)) + 1) for _ in range(20_000))
    best = max(-(-sum(k * n for k, n in counts.items()) // 2048), sum(n for k, n in counts.items() if k > 1024))
    assert sum(n for n, _ in pack_lengths(counts)) <= 1.002 * best


def test_pieces_and_places(spark):
    folder = os.environ["TOKENIZER_DIR"]
    draw = random.Random(3)
    texts = [None, "", "a", "a", "Grüße, 世界! <|endoftext|> \n\n x", *(" ".join(draw.choice(("alpha", "beta", "γ", "42")) for _ in range(draw.choice((5, 60, 900)))) for _ in range(40))]
    rows = [*((k, text, "") for k, text in enumerate(texts)), (2, "a", ""), (None, "b", "")]
    size = 128
    got = pack(token_pieces(spark.createDataFrame(rows, SCHEMA), folder, size), size).toPandas()
    tokenizer, want = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), Counter()
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.update((doc_id, k, start, n, zlib.crc32(ids[start : start + n].tobytes())) for k, (start, n) in enumerate(cut(len(ids), size)))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert Counter((None if r[0] != r[0] else int(r[0]), *map(int, r[1:])) for r in got[columns].itertuples(index=False)) == want
    for _, part in got.sort_values("offset").groupby("sequence_id"):
        assert part["offset"].tolist() == [0, *np.cumsum(part["length"])[:-1]] and part["length"].sum() <= size
    assert pack(token_pieces(spark.createDataFrame([], SCHEMA), folder)).count() == 0


def test_shards(spark):
    draw = random.Random(5)
    rows = [(k, draw.choice((None, "", "same text", "é" * draw.randint(1, 90))), "") for k in range(500)] + [(1, "same text", "")] * 3
    got = deal_into_shards(spark.createDataFrame(rows, SCHEMA), 4).toPandas()
    texts = {k: t or "" for k, t, _ in rows[:500]}
    assert len(got) == len(rows) and (got[got["doc_id"] != 1]["size"] == [len(texts[k].encode()) + 8 for k in got[got["doc_id"] != 1]["doc_id"]]).all()
    assert got.groupby("text_crc32")["shard"].nunique().max() == 1
    for _, part in got.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    assert deal_into_shards(spark.createDataFrame([], SCHEMA)).count() == 0
    assert least_loaded([5, 5, 4, 3, 3], 2) == [0, 1, 0, 1, 1]
