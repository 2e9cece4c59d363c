"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a long, b long), as its smallest node.

    In every pass each node moves to that node of its neighbourhood whose
    hash is smallest, and links between nodes that met disappear.  The
    number of passes grows with the logarithm of the number of nodes; every
    pass is saved, and nothing is gathered on the driver.  Self-links make a
    node its own component; rows with a null are ignored.  Returns
    (node long, component long), one row per node.
    """
    links = saved(links.where("a is not null and b is not null")
                  .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("at", F.col("node"))
    links = links.where("a <> b")
    while not links.isEmpty():
        ends = F.array(*(F.struct(F.col(x).alias("from"), F.col(y).alias("to")) for x in "ab" for y in "ab"))
        moves = (links.select(F.inline(ends)).groupBy("from")
                 .agg(F.min_by("to", F.xxhash64("to")).alias("to")))
        moves = saved(moves)
        nodes = saved(nodes.join(moves, nodes["at"] == moves["from"], "left")
                      .select("node", F.coalesce("to", "at").alias("at")))
        for end in "ab":
            other = "b" if end == "a" else "a"
            links = links.join(moves, links[end] == moves["from"]).select(F.col("to").alias(end), other)
        links = saved(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    smallest = nodes.groupBy("at").agg(F.min("node").alias("component"))
    return nodes.join(smallest, "at").select("node", "component")
