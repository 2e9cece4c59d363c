"""Exact, interpolated percentiles without a buffer that grows with a group.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
buffer, so a support group holding a third of all rows would put a third of
the data into a single task.  Here the values are counted per group and whole
number (for durations: per hour).  Running sums over those few bins show which
of them hold the wanted ranks, and only the distinct values of these bins are
ranked.  A large group is spread over its bins in every shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str | Column, probs: Sequence[float],
                      names: Sequence[str]) -> DataFrame:
    """Per group of ``keys``: one column per probability with the exact
    linearly interpolated percentile of the non-NULL ``value``s.

    Groups without any non-NULL value are absent; join the result to the
    group table with a left join to get NULLs for them.  Without keys the
    result is one row, with NULLs if there is no value.
    """
    keys = list(keys)
    value = F.col(value) if isinstance(value, str) else value
    counted = (df.select(*keys, value.cast("double").alias("_v")).where(F.col("_v").isNotNull())
               .groupBy(*keys, F.floor("_v").alias("_bin"), "_v").agg(F.count("*").alias("_c")))
    in_group = Window.partitionBy(*keys)
    so_far = in_group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = (counted.groupBy(*keys, "_bin").agg(F.sum("_c").alias("_in_bin"))
            .withColumn("_n", F.sum("_in_bin").over(in_group))
            .withColumn("_before", F.sum("_in_bin").over(so_far) - F.col("_in_bin")))
    places = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    ranks = [rank for place in places for rank in (F.floor(place), F.ceil(place))]
    end = F.col("_before") + F.col("_in_bin")
    wanted = bins.where(F.exists(F.array(*ranks), lambda r: (F.col("_before") <= r) & (r < end)))

    in_bin = Window.partitionBy(*keys, "_bin").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.col("_before") + F.sum("_c").over(in_bin)
    ranked = (join_null_safe(counted, wanted.drop("_in_bin"), [*keys, "_bin"])
              .withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_c")))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_first") <= rank) & (rank < F.col("_last")), F.col("_v")))

    columns = []
    for place, name in zip(places, names):
        low, high, share = at(F.floor(place)), at(F.ceil(place)), F.max(place - F.floor(place))
        columns.append((low * (1 - share) + high * share).alias(name))
    return ranked.groupBy(*keys).agg(*columns)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
