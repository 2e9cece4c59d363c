"""Which tokens of two vocabularies stand for the same bytes of a text, and how often across the corpus.

Texts are tokenised twice and compared in blocks of Arrow columns:

1. Token lists are flattened; parent indices keep the document of each token,
   and running sums of the tokens' bytes within it give where each one ends.
2. A hash join on (document, end) finds where tokens of both kinds end
   together.  These places cut a text into groups of tokens that match.
3. Overlapping tokens are links.  Each block counts its id pairs; Spark adds
   the counts up and returns to each block those of its own pairs.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.llm.common import saved
from deskmetrics.llm.vocabularies import byte_encoder, byte_tokens, piece_model, piece_tokens

#: Texts of about so many characters are aligned at once, and so many share one table of pairs.
SLICE_CHARS, BLOCK_CHARS = 1 << 20, 1 << 24
_PAIR = 1 << 32
_DOCUMENT = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string())]
_COLUMNS = "doc_id long, n_a long, n_b long, n_groups long, n_links long"


class Aligned(NamedTuple):
    """Tokens of some texts: per text the numbers of tokens, groups and links and the groups' digest; per link a * 2**32 + b."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    links: np.ndarray


@lru_cache(maxsize=1)
def _written_ids(size: int) -> pa.Array:
    """Every id below ``size`` in decimals: followed by a comma, then by a bar, by a semicolon, and by nothing."""
    return pa.array([f"{k}{mark}" for mark in (",", "|", ";", "") for k in range(size)], pa.large_string())


def _tokens(ids: list[list[int]], lengths: np.ndarray) -> tuple[pa.Table, np.ndarray]:
    """doc, end and place of every token, and how many tokens each text has."""
    lists = pa.array(ids, pa.list_(pa.int32()))
    flat, doc = pc.list_flatten(lists), pc.list_parent_indices(lists)
    ends = pc.cumulative_sum(pa.array(lengths).take(flat))
    counts = pc.list_value_length(lists).to_numpy()
    # A running sum over all texts, less what stood there when the text began.
    first = np.cumsum(counts) - counts
    before = np.concatenate([[0], ends.to_numpy()])[first]
    table = pa.table({"doc": doc, "end": pc.subtract(ends, pa.array(before).take(doc)), "id": flat, "place": pa.array(np.arange(len(flat)))})
    return table, counts


def align(a_ids: list[list[int]], b_ids: list[list[int]], a_bytes: np.ndarray, b_bytes: np.ndarray) -> Aligned:
    """Align texts by the ids of both vocabularies, whose tokens have ``a_bytes`` and ``b_bytes`` bytes. Both must spell the same text."""
    a, n_a = _tokens(a_ids, a_bytes)
    b, n_b = _tokens(b_ids, b_bytes)
    common = a.select(["doc", "end", "place"]).join(b.select(["doc", "end", "place"]), ["doc", "end"], join_type="inner", right_suffix="_b", use_threads=False)
    last_a, last_b = (np.sort(common[c].to_numpy()) for c in ("place", "place_b"))
    docs = np.arange(len(n_a))
    doc_a, doc_b = a["doc"].to_numpy(), b["doc"].to_numpy()
    n_groups = np.bincount(doc_a[last_a], minlength=len(docs))

    # Links: the other side's token at each token's last byte; ends that both share would give a link twice.
    base = np.concatenate([[0], np.cumsum(np.bincount(doc_a, a_bytes[a["id"].to_numpy()], len(docs)))]).astype(np.int64)
    end_a, end_b = a["end"].to_numpy() + base[doc_a], b["end"].to_numpy() + base[doc_b]
    id_a, id_b = a["id"].to_numpy().astype(np.int64), b["id"].to_numpy().astype(np.int64)
    only_b = np.ones(len(end_b), bool)
    only_b[last_b] = False
    links = np.concatenate([id_a * _PAIR + id_b[np.searchsorted(end_b, end_a)], id_a[np.searchsorted(end_a, end_b[only_b])] * _PAIR + id_b[only_b]])
    doc_links = np.concatenate([doc_a, doc_b[only_b]])
    order = np.argsort(doc_links, kind="stable")

    # Written groups: each token's text with the mark that follows it, in the order of groups, a before b.
    size = max(len(a_bytes), len(b_bytes))
    group_a, group_b = np.searchsorted(last_a, np.arange(len(id_a))), np.searchsorted(last_b, np.arange(len(id_b)))
    place_a = np.arange(len(id_a)) + np.concatenate([[0], last_b + 1])[group_a]
    place_b = np.arange(len(id_b)) + (last_a + 1)[group_b]
    codes = np.empty(len(id_a) + len(id_b), np.int64)
    mark_a, mark_b = np.zeros(len(id_a), np.int64), np.zeros(len(id_b), np.int64)
    mark_a[last_a], mark_b[last_b] = 1, 2
    mark_b[(np.cumsum(n_b) - 1)[n_b > 0]] = 3
    codes[place_a], codes[place_b] = id_a + mark_a * size, id_b + mark_b * size
    written = _written_ids(size).take(pa.array(codes))
    offsets = np.frombuffer(written.buffers()[1], np.int64, len(written) + 1)
    data, ends = memoryview(written.buffers()[2] or b""), np.concatenate([[0], np.cumsum(n_a + n_b)])
    groups = [hashlib.sha256(data[offsets[x] : offsets[y]]).hexdigest() if y > x else "" for x, y in zip(ends, ends[1:])]
    return Aligned(n_a, n_b, n_groups, n_a + n_b - n_groups, groups, links[order])


def _aligned_texts(texts: list[str | None], folder: str) -> Aligned:
    encode, pieces, a_tokens, b_tokens = byte_encoder(folder, special=False), piece_model(folder), *_token_bytes(folder)
    a_ids = [encode(f" {text}") if text else [] for text in texts]
    b_ids = pieces.encode([text or "" for text in texts], num_threads=1)
    for k, text in enumerate(texts):
        whole = f" {text}".encode("utf-8", "replace")
        if not text or b"".join(map(b_tokens.__getitem__, b_ids[k])) != whole or b"".join(map(a_tokens.__getitem__, a_ids[k])) != whole:
            a_ids[k] = b_ids[k] = []
    return align(a_ids, b_ids, *(np.array([len(x) for x in tokens], np.int64) for tokens in (a_tokens, b_tokens)))


@lru_cache(maxsize=1)
def _token_bytes(folder: str) -> tuple[list[bytes], list[bytes]]:
    return byte_tokens(folder), piece_tokens(folder)


def token_alignment(docs: DataFrame, tokenizer_dir: str) -> tuple[DataFrame, DataFrame]:
    """Align the byte-level (a) and the piece vocabulary (b) over doc_id and text.

    Returns two tables.  One row per document: doc_id, n_a, n_b (tokens),
    n_groups, n_links, n_best (links whose pair is linked most often among
    those of its b id, ties included), count_sum (how often each link's pair
    is linked in the corpus, summed) and groups (SHA-256 of the groups, written
    ``a1,a2|b1;a3|b2,b3``).  One row per pair: a, b, links and best.

    Null and empty texts, and texts that a vocabulary can't spell as they are,
    have no tokens: their numbers are 0 and groups is ''.  Repeated rows count
    each time; rows without a doc_id stay; other columns are ignored.
    """

    def block(rows: list[pa.Table], links: list[np.ndarray]) -> pa.RecordBatch:
        pairs = pc.dictionary_encode(pa.array(np.concatenate(links)))
        counted = pa.table({"pair": pairs.indices}).group_by("pair", use_threads=False).aggregate([("pair", "count")]).sort_by("pair")
        found = pa.concat_tables(rows).combine_chunks().to_struct_array()
        found = found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found
        return pa.RecordBatch.from_arrays([
            pa.array([uuid.uuid4().hex]), pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), found),
            pa.array([zstandard.compress(pairs.indices.to_numpy().astype("<i4").tobytes())], pa.binary()),
            pa.array([pairs.dictionary.to_numpy()], pa.list_(pa.int64())), pa.array([counted["pair_count"].to_numpy()], pa.list_(pa.int64()))],
            ["block", "documents", "links", "pairs", "counts"])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, links, chars = [], [], 0
        for batch in batches:
            ids, texts = batch["doc_id"], batch["text"].to_pylist()
            ends = np.cumsum([len(text or "") for text in texts])
            cuts = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(ends // SLICE_CHARS)) + 1, [len(texts)]]))
            for start, stop in zip(cuts, cuts[1:]):
                found = _aligned_texts(texts[start:stop], tokenizer_dir)
                rows.append(pa.table([ids[start:stop], *found[:5]], schema=pa.schema(_DOCUMENT)))
                links.append(found.links)
                chars += int(ends[stop - 1] - (ends[start - 1] if start else 0))
                if chars >= BLOCK_CHARS:
                    yield block(rows, links)
                    rows, links, chars = [], [], 0
        if rows:
            yield block(rows, links)

    blocks = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        aligned, f"block string, documents array<struct<{_COLUMNS.replace(' long', ':long')}, groups:string>>, links binary, pairs array<long>, counts array<long>"))
    in_blocks = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "row")).select("block", "place", "row.*")
    b = F.col("pairs") % F.lit(_PAIR)
    pairs = saved(in_blocks.groupBy("pairs").agg(F.sum("counts").alias("n"))
                  .withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(b))))
    returned = in_blocks.select("block", "place", "pairs").join(pairs, "pairs").select(F.col("block").alias("of_block"), "place", "n", "best")

    def summed(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found = pa.Table.from_struct_array(pc.list_flatten(left["documents"].combine_chunks()))
        count, best = np.zeros(len(right), np.int64), np.zeros(len(right), np.int64)
        place = right["place"].to_numpy()
        count[place], best[place] = right["n"].to_numpy(), right["best"].cast(pa.int64()).to_numpy()
        links = np.frombuffer(zstandard.decompress(left["links"][0].as_py()), "<i4")
        ends = np.cumsum(found["n_links"].to_numpy())
        starts = ends - found["n_links"].to_numpy()
        sums = [np.concatenate([[0], np.cumsum(values[links])]) for values in (best, count)]
        for name, total in zip(("n_best", "count_sum"), sums):
            found = found.append_column(name, pa.array(total[ends] - total[starts]))
        return found.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    documents = (blocks.select("block", "documents", "links").groupBy("block").cogroup(returned.groupBy("of_block"))
                 .applyInArrow(summed, f"{_COLUMNS}, n_best long, count_sum long, groups string"))
    return documents, pairs.select((F.col("pairs") / F.lit(_PAIR)).cast("int").alias("a"), b.cast("int").alias("b"), F.col("n").alias("links"), "best")
