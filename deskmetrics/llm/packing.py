"""Packing tokenised documents into as few fixed-length sequences as possible.

Lengths are packed by a linear grouping scheme.  Only the number of pieces of
each length reaches the driver: at most one row per possible length, however
many documents there are.

1. Large pieces, sorted by length, fall into groups of equal numbers; within a
   group every length counts as the group's longest.
2. With so few sizes, each configuration (what one sequence holds) is found by
   subset sums and repeated for as many sequences as its groups allow.
3. The actual pieces take the places of their group.
4. Small pieces go where they leave the least room.

Then every piece finds its place by its length and its rank within that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.llm.common import saved
from deskmetrics.llm.vocabularies import byte_encoder

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
#: Pieces of at most this share of a sequence are small.
SMALL_SHARE = 1 / 8
GROUPS = 2048
#: Pieces of one length are ranked in so many separate lots.
RANK_LOTS = 1024


def cut(n_tokens: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: whole, or full pieces after a first one that may be shorter."""
    first = (n_tokens - 1) % size + 1
    return [(0, first), *((start, size) for start in range(first, n_tokens, size))]


def token_pieces(docs: DataFrame, tokenizer_dir: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32. A null text counts as empty."""

    def tokenised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_encoder(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(text or ""), SEPARATOR], "<u4")
                rows += [(doc_id, k, start, length, zlib.crc32(ids[start : start + length]))
                         for k, (start, length) in enumerate(cut(len(ids), size))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        tokenised, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _best_fill(room: int, sizes: list[int], left: list[int]) -> list[int]:
    """Indexes into ``sizes`` (ascending), as often as each is used, that fill ``room`` as far as possible."""
    reach, steps, mask = 1, [], (1 << room + 1) - 1
    for k, size in enumerate(sizes):
        if size > room:
            break
        for _ in range(min(left[k], room // size)):
            if (more := (reach | reach << size) & mask) == reach:
                break
            steps.append((k, reach))
            reach = more
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, []
    for k, before in reversed(steps):
        if not before >> total & 1:
            used.append(k)
            total -= sizes[k]
    return used


def pack_lengths(counts: dict[int, int], size: int = SEQUENCE_TOKENS, groups: int = GROUPS) -> list[tuple[int, list[int]]]:
    """How to fill sequences of ``size``: (number of sequences, lengths of the pieces in each), for all pieces counted."""
    small = int(size * SMALL_SHARE)
    runs: list[tuple[int, list[int]]] = []
    large = [[length, n] for length, n in sorted(counts.items()) if length > small and n]
    # Groups of equal numbers; stock holds the actual lengths of each, longest last.
    stock, per_group, held = [[]], max(1, -(-sum(n for _, n in large) // groups)), 0
    for length, n in large:
        while n:
            if held == per_group:
                stock.append([])
                held = 0
            take = min(n, per_group - held)
            stock[-1].append([length, take])
            held, n = held + take, n - take
    stock = [group for group in stock if group]
    sizes, left = [group[-1][0] for group in stock], [sum(n for _, n in group) for group in stock]
    while sizes:
        left[-1] -= 1
        used = [len(sizes) - 1, *_best_fill(size - sizes[-1], sizes, left)]
        left[-1] += 1
        times = min(left[k] // used.count(k) for k in set(used))
        for k in used:
            left[k] -= times
        while times:
            took = min([times, *(stock[k][-1][1] // used.count(k) for k in set(used))]) or 1
            lengths = []
            for k in used:
                need = took
                lengths.append(stock[k][-1][0])
                stock[k][-1][1] -= need
                if not stock[k][-1][1]:
                    stock[k].pop()
            runs.append((took, lengths))
            times -= took
        keep = [k for k, n in enumerate(left) if n]
        stock, sizes, left = [stock[k] for k in keep], [sizes[k] for k in keep], [left[k] for k in keep]
    room: list[list[tuple[int, list[int]]]] = [[] for _ in range(size + 1)]
    for n, lengths in runs:
        room[size - sum(lengths)].append((n, lengths))
    for length in range(small, 0, -1):
        n, gap = counts.get(length, 0), length
        while n:
            while gap <= size and not room[gap]:
                gap += 1
            if gap > size:
                each = min(n, size // length)
                room[size - each * length].append((n // each, [length] * each))
                n %= each
                gap = length
                continue
            have, lengths = room[gap].pop()
            took = min(have, n)
            if have > took:
                room[gap].append((have - took, lengths))
            room[gap - length].append((took, [*lengths, length]))
            n -= took
            gap = max(length, min(gap, gap - length))
    return [run for runs in room for run in runs]


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a place: adds sequence_id and offset to the columns of ``token_pieces``.

    Offsets within a sequence run from 0 without gaps.  Pieces of equal
    length are interchangeable; which of them goes where follows a hash of
    doc_id, so repeated rows each get a place of their own.
    """
    pieces = saved(pieces.withColumn("lot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_LOTS)).cast("int")))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots, sequences = [], 0
    for n, lengths in pack_lengths(counts, size):
        offset = 0
        for length in lengths:
            slots.append((length, n, sequences, offset))
            offset += length
        sequences += n
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    before = np.cumsum(table[:, 1]) - table[:, 1]
    first_of = {int(x): int(before[np.searchsorted(table[:, 0], x)]) for x in np.unique(table[:, 0])}

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = length.map(first_of).to_numpy(np.int64) + rank.to_numpy(np.int64)
        slot = np.searchsorted(before, at, side="right") - 1
        return pd.DataFrame({"sequence_id": table[slot, 2] + at - before[slot], "offset": table[slot, 3]})

    lots = (pieces.groupBy("length", "lot").count()
            .withColumn("earlier", F.sum("count").over(Window.partitionBy("length").orderBy("lot")) - F.col("count"))
            .drop("count"))
    in_lot = F.row_number().over(Window.partitionBy("length", "lot").orderBy("doc_id", "piece", "ids_crc32")) - 1
    return (pieces.withColumn("in_lot", in_lot).join(lots, ["length", "lot"])
            .withColumn("place", placed("length", F.col("earlier") + F.col("in_lot")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))
