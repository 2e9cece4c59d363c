"""Patterns across tickets: bursts on one item, lasting shifts in volume, and shared routes through support groups."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import date_literal
from deskmetrics.operators.history import ticket_snapshots
from deskmetrics.rules import DEFAULT_AS_OF


def incident_bursts(tickets: DataFrame, gap_minutes: int = 60, min_tickets: int = 3) -> DataFrame:
    """Runs of tickets on one configuration item whose neighbours are at most ``gap_minutes`` apart.

    An item is walked through day by day.  What a day must know of earlier
    ones, the last ticket and the start of the running burst, comes from a
    table of one row per item and day, so no task holds a busy item whole.
    """
    item, created = "inc_cmdb_ci", F.col("inc_sys_created_on")
    in_day = Window.partitionBy(item, "day").orderBy("inc_sys_created_on")
    earlier_days = Window.partitionBy(item).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = (tickets.where(F.col(item).isNotNull() & created.isNotNull())
             .select(item, "inc_sys_created_on", "inc_caller_id", "inc_number", F.to_date(created).alias("day"))
             .withColumn("before", F.lag(created).over(in_day)))
    last_of_day = known.groupBy(item, "day").agg(F.max(created).alias("last")).select(
        item, "day", F.max("last").over(earlier_days).alias("last_before"))
    before = F.coalesce("before", "last_before")
    is_near = F.timestamp_diff("MICROSECOND", before, created) <= gap_minutes * 60_000_000
    marked = known.join(last_of_day, [item, "day"]).withColumn("start", F.when(~F.coalesce(is_near, F.lit(False)), created))
    running = marked.groupBy(item, "day").agg(F.max("start").alias("latest")).select(
        item, "day", F.max("latest").over(earlier_days).alias("running_since"))
    return (marked.withColumn("start", F.max("start").over(in_day)).join(running, [item, "day"])
            .groupBy(item, F.coalesce("start", "running_since").alias("burst_start"))
            .agg(F.max(created).alias("burst_end"), F.count("*").alias("tickets"), F.count_distinct("inc_caller_id").alias("callers"),
                 F.min(F.struct("inc_sys_created_on", "inc_number"))["inc_number"].alias("first_number"))
            .where(F.col("tickets") >= min_tickets))


def levels(counts: np.ndarray, penalty: float) -> list[tuple[int, int, int]]:
    """Split weekly counts into runs of the least total cost: (first week, weeks, tickets) of each.

    A run of n weeks with S tickets costs ``penalty`` - 2 S ln(S/n): its
    likelihood as a steady flow, and a price for every further run.
    """
    sums = np.concatenate([[0], np.cumsum(counts)])
    best, start = np.zeros(len(sums)), np.zeros(len(sums), int)
    for end in range(1, len(sums)):
        tickets, weeks = sums[end] - sums[:end], end - np.arange(end)
        cost = best[:end] + penalty - 2 * tickets * np.log(np.maximum(tickets, 1) / weeks)
        start[end] = cost.argmin()
        best[end] = cost[start[end]]
    out, end = [], len(counts)
    while end:
        out.append((int(start[end]), int(end - start[end]), int(sums[end] - sums[start[end]])))
        end = start[end]
    return out[::-1]


def volume_shifts(tickets: DataFrame, as_of: datetime = DEFAULT_AS_OF, penalty: float = 15.0) -> DataFrame:
    """The levels of each support group's weekly ticket volume, over all whole weeks until ``as_of``.

    Only one count per week reaches the search, however many tickets a group has.
    """
    tickets = tickets.where("inc_sys_created_on is not null")
    earliest = tickets.agg(F.min("inc_sys_created_on")).first()[0] or as_of
    first = datetime.combine((earliest - timedelta(days=earliest.weekday())).date(), datetime.min.time())
    first += timedelta(days=7 if first < earliest else 0)
    weeks = max(0, (as_of - first).days // 7)

    @F.pandas_udf("array<struct<first:int,weeks:long,tickets:long>>")
    def split(found: pd.Series) -> pd.Series:
        out = []
        for pairs in found:
            counts = np.zeros(weeks, np.int64)
            for pair in pairs:
                counts[pair["week"]] = pair["n"]
            out.append([{"first": a, "weeks": n, "tickets": s} for a, n, s in levels(counts, penalty)])
        return pd.Series(out)

    week = F.floor(F.datediff(F.to_date("inc_sys_created_on"), date_literal(first)) / 7).cast("int")
    counted = tickets.groupBy("inc_assignment_group", week.alias("week")).agg(F.count("*").alias("n"))
    inside = F.when(F.col("week").between(0, weeks - 1), F.struct("week", "n"))
    found = counted.groupBy("inc_assignment_group").agg(F.collect_list(inside).alias("found"))
    level = F.col("level")
    return found.select("inc_assignment_group", F.explode(split("found")).alias("level")).select(
        "inc_assignment_group", F.date_add(date_literal(first), level["first"] * 7).alias("level_start"), level["weeks"].alias("weeks"),
        level["tickets"].alias("tickets"), (level["tickets"] / level["weeks"]).alias("tickets_per_week"))


def ticket_routes(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The support groups each ticket went through, in order, with the number of tickets that share the route."""
    seen = ticket_snapshots(rows, files, ["inc_assignment_group"]).where("inc_assignment_group is not null")
    stops = F.transform(F.array_sort(F.collect_list(F.struct("exported_at", "export_file", "inc_assignment_group"))), lambda s: s["inc_assignment_group"])
    moved = F.filter("stops", lambda group, k: (k == 0) | (group != F.get("stops", k - 1)))
    return (seen.groupBy("inc_number").agg(stops.alias("stops")).select(moved.alias("route")).where(F.size("route") > 1)
            .groupBy("route").agg(F.count("*").alias("tickets")))


def handover_paths(routes: DataFrame, stored: Callable[[DataFrame, str], DataFrame], min_tickets: int = 5) -> DataFrame:
    """Lists of two or more groups that at least ``min_tickets`` tickets went through in this order, others between allowed.

    Frequent paths grow by one group at a time.  Each path keeps what is left
    of the routes after its earliest match; a path that too few tickets follow
    isn't extended.  ``stored(rows, name)`` writes a step's table and reads it back.
    """
    after = F.slice("rest", F.array_position("rest", F.col("stop")).cast("int") + 1, F.size("rest"))
    open_paths, found = routes.select(F.array().cast("array<string>").alias("path"), F.col("route").alias("rest"), "tickets"), []
    while not found or not found[-1].isEmpty():
        steps = open_paths.select("path", "rest", "tickets", F.explode(F.array_distinct("rest")).alias("stop"))
        grown = stored(steps.select(F.concat("path", F.array("stop")).alias("path"), after.alias("rest"), "tickets")
                       .groupBy("path", "rest").agg(F.sum("tickets").alias("tickets")), f"paths_{len(found) + 1}")
        found.append(grown.groupBy("path").agg(F.sum("tickets").alias("tickets")).where(F.col("tickets") >= min_tickets))
        open_paths = grown.join(found[-1].select("path"), "path", "left_semi").where(F.size("rest") > 0)
    return reduce(DataFrame.unionByName, found).where(F.size("path") > 1)
