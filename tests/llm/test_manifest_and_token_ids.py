"""Merkle proofs, token files and token alignment against plain versions; the texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deskmetrics.llm import token_alignment as A
from deskmetrics.llm import token_files as T
from deskmetrics.llm.merkle import digest, folded, with_proofs
from deskmetrics.llm.vocabularies import byte_encoder, byte_tokens, piece_model, piece_tokens, word_encoder

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = ["", "a", "Grüße, 世界! <|endoftext|>", " two  spaces ", "tab\tand\x0bmore\x1c x y", "é ́x", "ΌΣΟΣ ΣΑΣ", "▁mark", "<0x41> <s>",
       "\n\n\nlines\r\n", "😀😀 ‍", "don't I'LL", "1234567 3.14"]


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def texts(draw: random.Random, n: int) -> list[str | None]:
    words = ("the", "of", "Alpha,", "béta", "x1", "\n", "unbelievable", "日本")
    return [None, *ODD, *(" ".join(draw.choice(words) for _ in range(draw.choice((1, 4, 60)))) for _ in range(n))]


def climb(nodes: list[str], width: int) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[k : k + width]) for k in range(0, len(nodes), width)]
    return nodes[0]


@pytest.mark.parametrize("width", [2, 8])
def test_proofs_equal_a_plain_tree(spark, width):
    draw = random.Random(1)
    rows = [(k, draw.choice(("de", "de", "de", "en", "é")), str(k % 7)) for k in draw.sample(range(5000), 150)]
    rows += [(7001, "fr", "alone"), (None, "de", None), (7002, None, ""), (7002, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, size string").withColumn("digest", digest(F.col("doc_id"), F.col("size")))
    got = with_proofs(docs, F.col("lang"), "doc_id", width=width).withColumn("again", folded(F.col("digest"), F.col("path"))).collect()
    groups = {}
    for doc_id, lang, size in rows:
        leaf = sha(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, size)))
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf))
    subroots = {lang: climb([leaf for *_, leaf in sorted(found)], width) for lang, found in groups.items()}
    root = climb([subroots[lang] for lang in sorted(groups, key=lambda x: (x is not None, (x or "").encode()))], width)
    assert len(got) == len(rows) and Counter(r["digest"] for r in got) == Counter(leaf for found in groups.values() for *_, leaf in found)
    assert all(r["subroot"] == subroots[r["lang"]] and r["root"] == r["again"] == root for r in got)
    changed = [r for r in got if folded_by_hand(sha("other"), r["path"]) == root]
    assert not changed


def folded_by_hand(node: str, path: list) -> str:
    for level in path:
        node = sha(level["before"], node, level["after"])
    return node


def test_proofs_of_few_rows(spark):
    docs = spark.createDataFrame([(1, "en", "x")], "doc_id long, lang string, digest string")
    assert [(r["subroot"], r["root"], r["path"]) for r in with_proofs(docs, F.col("lang"), "doc_id").collect()] == [("x", "x", [])]
    assert with_proofs(docs.where("doc_id > 1"), F.col("lang"), "doc_id").count() == 0


def test_encoders_equal_the_tokenizer_files():
    found = [*texts(random.Random(2), 50)[1:], "\n" * 1_000_001 + "x", " " * 999_999]
    word, byte = (Tokenizer.from_file(os.path.join(FOLDER, name)) for name in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    for text in found:
        assert word_encoder(FOLDER)(text).tolist() == word.encode(text, add_special_tokens=False).ids
        assert byte_encoder(FOLDER)(text) == byte.encode(text, add_special_tokens=False).ids
        assert byte_encoder(FOLDER, special=False)(text) == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [1, 8])
def test_planes_give_back_their_ids(bits):
    draw = np.random.default_rng(3)
    for size in (0, 1, 7, 1000):
        for highest in (1, 255, 256, 49_407, 2**32 - 1):
            ids = draw.integers(0, highest, size, np.uint32, endpoint=True)
            assert T.from_planes(T.to_planes(ids, bits), size, bits).tolist() == ids.tolist()


@pytest.mark.parametrize("bits", [1, 8])
def test_files_give_back_every_document(spark, tmp_path, monkeypatch, bits):
    monkeypatch.setattr(T, "BLOCK_IDS", 50)
    monkeypatch.setattr(T, "FILE_IDS", 400)
    draw = random.Random(4)
    found = texts(draw, 60)
    rows = [*zip(draw.sample(range(-500, 500), len(found)), found, found), (None, "no id", ""), (900, "same", ""), (900, "same", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    files = T.write_token_files(docs, str(tmp_path / "ids"), FOLDER, bits=bits)
    tokenizer, start, want = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json")), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, start, ids))
        start += len(ids)
    got = [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in T.read_token_files(files).collect()]
    assert sorted(got, key=lambda r: r[1]) == want
    listed = sorted(files.collect(), key=lambda r: r["first"])
    assert len(listed) > 1 and sum(r["n_ids"] for r in listed) == start
    whole = [x for *_, ids in want for x in ids]
    for one in listed:
        assert T.TokenFile(one["file"]).ids(3, 130).tolist() == whole[one["first"] : one["first"] + one["n_ids"]][3:130]
    assert T.read_token_files(T.write_token_files(docs.where("doc_id > 2000"), str(tmp_path / "none"), FOLDER)).count() == 0


def plain_alignment(text: str | None) -> tuple[int, int, int, str, list[tuple[int, int]]]:
    a = byte_encoder(FOLDER, special=False)(f" {text}") if text else []
    b = piece_model(FOLDER).encode(text) if text else []
    a_bytes, b_bytes = byte_tokens(FOLDER), piece_tokens(FOLDER)
    if not text or b"".join(a_bytes[k] for k in a) != f" {text}".encode() or b"".join(b_bytes[k] for k in b) != f" {text}".encode():
        return 0, 0, 0, "", []

    def spans(ids, tokens):
        at, out = 0, []
        for k in ids:
            out.append((at, at := at + len(tokens[k]), k))
        return out

    a, b = spans(a, a_bytes), spans(b, b_bytes)
    links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
    groups, last = [], 0
    for end in sorted({x[1] for x in a} & {y[1] for y in b}):
        groups.append("|".join(",".join(str(k) for start, stop, k in side if last <= start and stop <= end) for side in (a, b)))
        last = end
    return len(a), len(b), len(groups), sha(";".join(groups)), links


@pytest.mark.parametrize("block", [1 << 24, 300])
def test_alignment_equals_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(A, "BLOCK_CHARS", block)
    monkeypatch.setattr(A, "SLICE_CHARS", block // 3)
    found = texts(random.Random(5), 40)
    rows = [*zip(range(len(found)), found, found), (None, "the of", ""), (3, "the of", ""), (3, "the of", "")]
    plain = [(doc_id, *plain_alignment(text)) for doc_id, text, _ in rows]
    counts = Counter(pair for *_, links in plain for pair in links)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = [(doc_id, n_a, n_b, n_groups, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), groups)
            for doc_id, n_a, n_b, n_groups, groups, links in plain]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(3)
    got, pairs = A.token_alignment(docs, FOLDER)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert {(r["a"], r["b"]): (r["links"], r["best"]) for r in pairs.collect()} == {x: (n, n == highest[x[1]]) for x, n in counts.items()}
    for none in (docs.where("doc_id > 2000"), docs.where("text = ''")):
        found, pairs = A.token_alignment(none, FOLDER)
        assert found.count() == none.count() and pairs.count() == 0
