"""Dealing documents into shards of nearly equal size, with equal texts kept together.

Longest processing time first: groups of equal texts, sorted by size, go one
after the other to the shard that holds least, found through a heap.  Groups
lighter than a small share of all bytes are first bundled by their hash, so
the heap never takes more than twice ``BUNDLES`` entries, whatever the input.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.llm.common import saved

#: Groups of at least 1 / BUNDLES of all bytes are placed on their own: there can't be more than BUNDLES of them.
BUNDLES = 1 << 16
ROW_BYTES = 8
#: Rows of one shard are numbered in so many separate lots.
SLOT_LOTS = 4096


def least_loaded(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size: largest first, each to the shard with the least so far (the lowest number of equals)."""
    heap, out = [(0, k) for k in range(shards)], [0] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        load, shard = heap[0]
        out[k] = shard
        heapq.heapreplace(heap, (load + sizes[k], shard))
    return out


def deal_into_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Give every row of doc_id and text a shard and a place in it: doc_id, size, text_crc32, shard, slot.

    A row's size is the bytes of its text and 8 more.  Null texts count as
    empty.  Slots of a shard run from 0 without gaps, also for repeated rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = saved(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("group")))
    bundle = F.pmod(F.xxhash64("group"), F.lit(BUNDLES))
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    large = F.col("size") * BUNDLES >= total
    entries = (groups.select(F.when(large, F.col("group")).alias("group"), bundle.alias("bundle"), "size")
               .groupBy("group", "bundle").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "bundle", "group").toPandas())
    entries["shard"] = least_loaded(entries["size"].tolist(), shards)
    alone = entries["group"].notna()
    shard_of_group = {bytes(g): s for g, s in zip(entries.loc[alone, "group"], entries.loc[alone, "shard"])}
    shard_of_bundle = np.zeros(BUNDLES, np.int32)
    shard_of_bundle[entries.loc[~alone, "bundle"]] = entries.loc[~alone, "shard"]

    @F.pandas_udf("int")
    def shard(group: pd.Series, bundle: pd.Series) -> pd.Series:
        return pd.Series([shard_of_group.get(bytes(g), int(shard_of_bundle[b])) for g, b in zip(group, bundle)], dtype="int32")

    rows = rows.select("doc_id", "size", "text_crc32", shard("group", bundle).alias("shard"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_LOTS)).alias("lot"))
    lots = (rows.groupBy("shard", "lot").count()
            .withColumn("earlier", F.sum("count").over(Window.partitionBy("shard").orderBy("lot")) - F.col("count")).drop("count"))
    in_lot = F.row_number().over(Window.partitionBy("shard", "lot").orderBy("doc_id", "text_crc32", "size")) - 1
    return (rows.withColumn("in_lot", in_lot).join(lots, ["shard", "lot"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("earlier") + F.col("in_lot")).alias("slot")))
