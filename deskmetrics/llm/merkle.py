"""Merkle trees over the rows of a dataset: one root for all, and for every row a proof that it belongs to it.

The rows of each group form a tree, and the trees' roots form one more tree.
Nodes are numbered within their tree.  On every level the nodes in slot zero
of a run compute their siblings' numbers, an equijoin brings the siblings'
digests, and each slot-zero node emits the run's parent.  Then the way back:
every run hands the digests beside the way to the root down to its members.
No step gathers more than one run, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.llm.common import saved

WIDTH = 8


def digest(*values: Column) -> Column:
    """SHA-256 of the values in a form that can't be misread: ``-`` for null, else length in bytes, colon, value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """Adds position (from 0, by ``order`` within each ``tree``) and size (rows of the tree).

    Rows are dealt by ranges, numbered within each range and moved up by the
    rows of earlier ranges, so one large tree is shared by many tasks.
    """
    # Saved first, because dealing by ranges looks at the rows twice.
    dealt = saved(saved(rows).repartitionByRange(tree, *order).withColumn("lot", F.spark_partition_id()))
    whole = Window.partitionBy(tree)
    lots = (dealt.groupBy(tree, "lot").agg(F.count("*").alias("rows"))
            .select(tree, "lot", (F.sum("rows").over(whole.orderBy("lot")) - F.col("rows")).alias("earlier"), F.sum("rows").over(whole).alias("size")))
    in_lot = F.row_number().over(Window.partitionBy(tree, "lot").orderBy(*order)) - 1
    return saved(dealt.withColumn("position", in_lot).join(lots, [tree, "lot"])
                 .withColumn("position", F.col("position") + F.col("earlier")).drop("lot", "earlier"))


def _grown(nodes: DataFrame, width: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level, lowest first, and the top node of each tree with its level."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    runs, tops = [], None
    while True:
        top = nodes.where("size = 1").select("tree", "digest", F.lit(len(runs)).alias("level"))
        tops = top if tops is None else tops.unionByName(top)
        if largest <= 1:
            return runs, tops
        slot_zero = nodes.where((F.col("size") > 1) & (F.col("position") % width == 0))
        siblings = slot_zero.select("tree", "size", F.col("position").alias("first"),
                                    F.explode(F.sequence(F.col("position"), F.col("position") + width - 1)).alias("position"))
        members = F.transform(F.array_sort(F.collect_list(F.struct("position", "digest"))), lambda node: node["digest"])
        runs.append(saved(siblings.join(nodes.select("tree", "position", "digest"), ["tree", "position"])
                          .groupBy("tree", "first", "size").agg(members.alias("members"))
                          .select("tree", (F.col("first") / width).cast("long").alias("position"),
                                  F.ceil(F.col("size") / width).alias("size"), "members")))
        nodes = runs[-1].withColumn("digest", F.sha2(F.array_join("members", ""), 256))
        largest = -(-largest // width)


def _beside(slot: Column) -> Column:
    """The digests of a run to the left and to the right of ``slot``."""
    return F.struct(F.array_join(F.slice("members", F.lit(1), slot), "").alias("before"),
                    F.array_join(F.slice("members", slot + 2, F.size("members")), "").alias("after"))


def _with_paths(nodes: DataFrame, runs: list[DataFrame], tops: DataFrame, width: int) -> DataFrame:
    """Adds path, subroot and root to the nodes; those of each tree's top come from ``tops``."""
    way = ["path", "subroot", "root"]

    def members_of(known: DataFrame, wanted: DataFrame) -> DataFrame:
        run = known.withColumnRenamed("position", "run")
        slot = (F.col("position") % width).cast("int")
        return (wanted.withColumn("run", (F.col("position") / width).cast("long")).join(run, ["tree", "run"])
                .withColumn("path", F.concat(F.array(_beside(slot)), "path")).drop("run", "members"))

    known = None
    for level in range(len(runs), 0, -1):
        above = tops.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("position"), *way)
        if known is not None:
            above = above.unionByName(members_of(known, runs[level - 1].where("size > 1").select("tree", "position")))
        known = runs[level - 1].select("tree", "position", "members").join(above, ["tree", "position"])
    alone = nodes.where("size = 1").join(tops.where("level = 0").select("tree", *way), "tree")
    return alone if known is None else alone.unionByName(members_of(known, nodes.where("size > 1")))


def with_proofs(leaves: DataFrame, tree: Column, *order: str, width: int = WIDTH) -> DataFrame:
    """Adds subroot, root and path to rows that have a ``digest``.

    Every ``width`` neighbours of one ``tree`` (by ``order``; the last ones
    may be fewer) hash to their parent until one node, the subroot, is left.
    The subroots, by tree (null first), hash likewise to the root.  ``path``
    lists what stands before and after the row's own branch on each level;
    ``folded`` leads along it to the root.  A row alone in its tree is the
    subroot.  Repeated rows are leaves of their own; no rows, no root.
    Other columns stay, but for those with the names of the new ones.
    """
    way = ["subroot", "root", "path"]
    name = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit(""))
    nodes = numbered(leaves.select(F.struct(*leaves.columns).alias("row"), name.alias("tree"), F.struct(*order, "digest").alias("key"), "digest"), "tree", "key")
    runs, tops = _grown(nodes, width)
    subroots = numbered(tops.withColumnsRenamed({"tree": "group", "level": "height"}).withColumn("tree", F.lit("")), "tree", "group")
    upper_runs, top = _grown(subroots, width)
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    upper = _with_paths(subroots, upper_runs, top.select("tree", "level", no_path.alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root")), width)
    tops = saved(upper.select(F.col("group").alias("tree"), F.col("height").alias("level"), "path", F.col("digest").alias("subroot"), "root"))
    kept = [F.col("row")[name].alias(name) for name in leaves.columns if name not in way]
    return _with_paths(nodes, runs, tops, width).select(*kept, *way)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its way up."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))
