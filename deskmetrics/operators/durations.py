"""How long tickets take: working time, and survival curves that count open tickets as unfinished."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics import rules as R
from deskmetrics.functions.classify import priority_level
from deskmetrics.functions.expressions import MICROS_PER_HOUR, hours_between, is_open, ntz_literal
from deskmetrics.rules import DEFAULT_RULES, Rules

HOUR = int(MICROS_PER_HOUR)
DAY, WEEK = 24 * HOUR, 7 * 24 * HOUR
#: Working time is counted from this Monday on.
MONDAY = datetime(2001, 1, 1)
SURVIVAL_HOURS = (1, 4, 24, 72, 168, 720)


def whole_times(value: Column, size: int) -> Column:
    """How many whole times ``size`` fits into ``value``, rounded down for negative values too."""
    return F.call_function("div", value - F.pmod(value, F.lit(size)), F.lit(size))


def working_micros(time: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Working time between a fixed Monday and ``time``, in microseconds.

    Any span's working time is the difference of two such sums, so a ticket
    that was open for years costs as much as one open for minutes.
    """
    first, last = rules.business_hours
    shift, days = (last + 1 - first) * HOUR, rules.business_days[1] - rules.business_days[0] + 1
    since = F.timestamp_diff("MICROSECOND", ntz_literal(MONDAY), F.col(time) if isinstance(time, str) else time)
    in_week = F.pmod(since, F.lit(WEEK)) - F.lit((rules.business_days[0] - 1) * DAY)
    full_days = F.least(F.greatest(whole_times(in_week, DAY), F.lit(0)), F.lit(days))
    today = F.least(F.greatest(F.pmod(in_week, F.lit(DAY)) - F.lit(first * HOUR), F.lit(0)), F.lit(shift))
    is_working_day = (in_week >= 0) & (in_week < days * DAY)
    return whole_times(since, WEEK) * F.lit(days * shift) + full_days * F.lit(shift) + F.when(is_working_day, today).otherwise(F.lit(0))


def working_time_to_resolve(tickets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Elapsed and working hours from each ticket's creation to its resolution; negative if resolved before it was created."""
    return tickets.select(
        "inc_number", "inc_assignment_group", "inc_priority", hours_between("inc_sys_created_on", "inc_resolved_at").alias("elapsed_hours"),
        ((working_micros("inc_resolved_at", rules) - working_micros("inc_sys_created_on", rules)) / F.lit(MICROS_PER_HOUR)).alias("working_hours"))


def resolution_survival(tickets: DataFrame, hours: tuple[int, ...] = SURVIVAL_HOURS) -> DataFrame:
    """Kaplan-Meier estimate of the tickets still unresolved after so many hours, per priority level.

    An open ticket is only known to have lasted until its newest export.
    Equal durations are counted first; how many tickets lasted at least as
    long comes from sums over later hours and within the hour, so a level
    with most of the tickets is spread over its hours.
    """
    unfinished = is_open("inc_state")
    end = F.when(unfinished, F.col("exported_at")).otherwise(F.col("inc_resolved_at"))
    lasted = F.timestamp_diff("MICROSECOND", F.col("inc_sys_created_on"), end)
    counted = (tickets.select(priority_level("inc_priority").alias("priority_level"), lasted.alias("lasted"), (~unfinished).cast("int").alias("resolved"))
               .where("lasted is not null").withColumn("hour", whole_times(F.col("lasted"), HOUR))
               .groupBy("priority_level", "hour", "lasted").agg(F.count("*").alias("n"), F.sum("resolved").alias("resolved")))
    later_hours = Window.partitionBy("priority_level").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    by_hour = (counted.groupBy("priority_level", "hour").agg(F.sum("n").alias("in_hour"))
               .select("priority_level", "hour", F.coalesce(F.sum("in_hour").over(later_hours), F.lit(0)).alias("later")))
    within = Window.partitionBy("priority_level", "hour").orderBy(F.desc("lasted")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = counted.withColumn("within", F.sum("n").over(within)).join(by_hour, ["priority_level", "hour"])
    stays = F.when(F.col("resolved") > 0, 1 - F.col("resolved") / (F.col("within") + F.col("later")))
    per_level = at_risk.groupBy("priority_level").agg(F.array(*(
        F.struct(F.lit(h).alias("hours"), F.coalesce(F.sum(F.when(F.col("lasted") > h * HOUR, F.col("n"))), F.lit(0)).alias("tickets_left"),
                 F.coalesce(F.product(F.when(F.col("lasted") <= h * HOUR, stays)), F.lit(1.0)).alias("unresolved_share"))
        for h in hours)).alias("curve"))
    return per_level.select("priority_level", F.inline("curve"))
