"""Near-duplicate documents by SuperMinHash signatures, banding and exact comparison.

1. Each text becomes its set of five-word shingles; equal sets form one class.
2. Each class gets a SuperMinHash signature.  Classes that agree on a whole
   band of it are candidates; candidates that hang together form a cluster.
3. The full shingle sets of a cluster are compared in blocks: first within
   each block, then the smallest text of each group found there with those of
   the other blocks.  A cluster of copies of one text is one group by now, at
   a cost in proportion to its size.
4. Where a band still holds texts of different groups, its texts outside the
   cluster's largest group are compared with all that may belong to them.
5. Connected components of the confirmed links are the groups of duplicates.

The bands follow from the similarity asked for: two texts just as similar miss
each other with a probability below 0.0001, more similar ones with a smaller one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.common import saved
from deskmetrics.llm.components import connected_components
from deskmetrics.llm.hashing import mixed, sequence_hashes, word_hashes

SHINGLE_WORDS = 5
#: Ranks in a signature at most, and how likely two texts at the similarity asked for may miss each other.
SIGNATURE, MISSED = 256, 0.0001
#: A comparison task holds two blocks of about so many sets and shingles at most.
BLOCK_SETS, BLOCK_SHINGLES = 256, 1 << 20


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct five-word shingles of a text as sorted 64-bit hashes."""
    return np.unique(sequence_hashes(word_hashes(text or ""), SHINGLE_WORDS))


def super_minhash(elements: np.ndarray, size: int) -> np.ndarray:
    """The SuperMinHash signature of a set of 64-bit hashes.

    Every element shuffles the registers by a permutation of its own and
    offers rank + fraction to each: its first register gets a value in
    [0, 1), its second one in [1, 2), and so on.  Ranks are taken one after
    the other for all elements, until no register is empty: later ranks
    can't lower any value.
    """
    registers = np.full(size, np.iinfo(np.uint64).max)
    rows = np.arange(len(elements))
    order = np.tile(np.arange(size, dtype=np.uint16), (len(elements), 1))
    for rank in range(size if len(elements) else 0):
        drawn = mixed(elements + np.uint64(rank * 0x632BE59BD9B4E019 % 2**64))
        pick = rank + ((drawn & np.uint64(0xFFFFFFFF)) % np.uint64(size - rank)).astype(np.int64)
        register = order[rows, pick]
        order[rows, pick] = order[:, rank]
        np.minimum.at(registers, register, np.uint64(rank << 32) | (drawn >> np.uint64(32)))
        if registers.max() < np.uint64((rank + 1) << 32):
            break
    return registers


def bands_and_ranks(percent: int) -> tuple[int, int]:
    """The number of bands and of ranks in each: the longest bands that still find texts at ``percent`` % similarity (4 or more)."""
    ranks = max(k for k in range(1, SIGNATURE + 1) if (1 - (percent / 100) ** k) ** (SIGNATURE // k) < MISSED)
    return SIGNATURE // ranks, ranks


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal ranks throughout the band."""
    keys = np.arange(bands, dtype=np.uint64)
    for column in signature.reshape(bands, -1).T:
        keys = mixed(keys ^ column)
    return keys.view(np.int64)


def _with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["shingles"] = [shingle_set(text).tobytes() for text in batch["text"]]
        yield batch[["doc_id", "cluster", "block", "asked", "blocks", "shingles"]]


def linked_pairs(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> pd.DataFrame:
    """Groups of sets that links of at least ``percent`` % similarity hold together: each id (a) with the smallest of its group (b).

    Counts common elements over the lists of sets that hold each element.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    ends = np.append(first[1:], len(values))
    place = np.empty(len(values), np.int64)
    place[order] = np.repeat(np.arange(len(first)), ends - first)
    parent = list(range(len(sets)))

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    start = 0
    for k, size in enumerate(sizes):
        lists = place[start : start + size]
        start += size
        shared = lists[ends[lists] - first[lists] > 1]
        if not len(shared):
            continue
        common = np.bincount(np.concatenate([owner[first[x] : ends[x]] for x in shared]), minlength=len(sets))[:k]
        for other in np.flatnonzero(100 * common >= percent * (size + sizes[:k] - common)):
            parent[root(k)] = root(int(other))
    groups = pd.DataFrame({"a": ids, "root": [root(k) for k in range(len(sets))]})
    groups["b"] = groups.groupby("root")["a"].transform("min")
    return groups.loc[groups["a"] != groups["b"], ["a", "b"]]


def _dealt(texts: DataFrame) -> DataFrame:
    """Deal the texts of each cluster (doc_id, cluster, n_shingles, rest) into blocks, those of the rest into the first ones (asked)."""

    def number(those: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(those) / BLOCK_SETS), F.ceil(F.sum(F.when(those, F.col("n_shingles"))) / BLOCK_SHINGLES)).cast("int")

    numbers = texts.groupBy("cluster").agg(number(F.col("rest")).alias("asked"), number(~F.col("rest")).alias("others"))
    key = F.xxhash64("doc_id")
    block = F.when(F.col("rest"), F.pmod(key, "asked")).otherwise(F.col("asked") + F.pmod(key, "others"))
    return texts.join(numbers, "cluster").select(
        "doc_id", "cluster", "n_shingles", block.cast("int").alias("block"), "asked", (F.col("asked") + F.col("others")).alias("blocks"))


def _links(docs: DataFrame, dealt: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the texts of the ``asked`` first blocks of each cluster and all its texts."""
    sets = docs.join(dealt.drop("n_shingles"), "doc_id").mapInPandas(
        _with_sets, "doc_id long, cluster long, block int, asked int, blocks int, shingles binary")
    met = F.when(F.col("block") < F.col("asked"), F.col("blocks")).otherwise(F.col("asked"))
    paired = (sets.withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
              .select("doc_id", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "shingles"))

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        return linked_pairs(rows["doc_id"].to_numpy(), [np.frombuffer(x, np.uint64) for x in rows["shingles"]], percent)

    return paired.groupBy("cluster", "low", "high").applyInPandas(compared, "a long, b long")


def _confirmed(docs: DataFrame, texts: DataFrame, bands: DataFrame, percent: int) -> DataFrame:
    """Links that hold the groups of near-duplicates within clusters together.

    Takes the clusters' texts (doc_id, cluster, n_shingles) and their band keys (doc_id, bands).
    """
    dealt = saved(_dealt(texts.withColumn("rest", F.lit(True))))
    one = F.lit(1)
    within = saved(_links(docs, dealt.select("doc_id", F.xxhash64("cluster", "block").alias("cluster"), "n_shingles",
                                             F.lit(0).alias("block"), one.alias("asked"), one.alias("blocks")), percent))

    split = dealt.where("blocks > 1").select("doc_id", "cluster", "n_shingles")
    heads = split.join(within.select(F.col("b").alias("doc_id")).distinct(), "doc_id", "left_semi")
    across = saved(_links(docs, _dealt(heads.withColumn("rest", F.lit(True))), percent))

    head = split.join(within, split["doc_id"] == within["a"], "left").select(*split.columns, F.coalesce("b", "doc_id").alias("head"))
    grouped = saved(head.join(connected_components(across), F.col("head") == F.col("node"), "left")
                    .select(*split.columns, F.coalesce("component", "head").alias("group")))
    banded = grouped.join(bands, "doc_id").withColumn("band", F.explode("bands")).drop("bands")
    mixed = banded.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    apart = saved(banded.join(mixed.select("band"), "band", "left_semi").drop("band").distinct())
    largest = (apart.groupBy("cluster", "group").agg(F.count("*").alias("n"))
               .groupBy("cluster").agg(F.max_by("group", F.struct("n", "group")).alias("largest")))
    rest = apart.join(largest, "cluster").withColumn("rest", F.col("group") != F.col("largest"))
    return within.unionAll(across).unionAll(_links(docs, _dealt(rest), percent))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have ``percent`` % or more in common.

    Takes doc_id and text of ``docs`` (other columns are ignored) and returns
    doc_id, n_shingles, component_id (the smallest doc_id that links lead to)
    and kept (whether the document is that one), one row per input row.
    Nulls, empty and blank texts have no shingles and stay alone; texts of
    fewer than five words are one shingle.  Rows without a doc_id are linked
    with nothing.  A repeated doc_id counts once in each group.
    """
    bands, ranks = bands_and_ranks(percent)

    def with_bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text)
                key = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                rows.append((doc_id, len(found), key, band_keys(super_minhash(found, bands * ranks), bands) if len(found) else None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "bands"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = saved(docs.mapInPandas(with_bands, "doc_id long, n_shingles long, set_key binary, bands array<long>"))
    classes = (described.where("n_shingles > 0 and doc_id is not null").groupBy("set_key", "n_shingles", "bands")
               .agg(F.min("doc_id").alias("first_id")))

    banded = classes.select("first_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("first_id").alias("lowest"), F.count("*").alias("n")).where("n > 1")
    candidates = banded.join(shared, "band").select(F.col("first_id").alias("a"), F.col("lowest").alias("b"))
    clusters = connected_components(candidates).withColumnsRenamed({"node": "doc_id", "component": "cluster"})

    sizes = classes.groupBy(F.col("first_id").alias("doc_id")).agg(F.sum("n_shingles").alias("n_shingles"))
    compared = saved(docs.join(clusters.select("doc_id"), "doc_id", "left_semi"))
    groups = connected_components(_confirmed(compared, clusters.join(sizes, "doc_id"), described.select("doc_id", "bands"), percent))
    of_class = (classes.join(groups, classes["first_id"] == groups["node"], "left")
                .select("set_key", F.coalesce("component", "first_id").alias("group_id")))
    return (described.drop("bands").join(of_class, "set_key", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("group_id", "doc_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
