"""How many tickets each support group will have open in the coming weeks.

Arrivals and closures are summed per group and week.  A forecast starts from
the group's backlog and moves on by its weekly net flow, a mean over all past
weeks in which recent ones weigh more.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import is_open, ntz_literal
from deskmetrics.operators.durations import WEEK, whole_times
from deskmetrics.rules import DEFAULT_AS_OF

#: Weeks forecast, and past weeks that are forecast again to measure the error.
WEEKS = 4
#: A week weighs this much of the week after it.
FADING = 0.95


def weekly_flows(tickets: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Arrivals less closures per group and week; week 0 ends at ``as_of``.

    Tickets that were never open, having no resolution time or an impossible
    one, have no part in it, but their group has a row.
    """
    created, still_open = F.col("inc_sys_created_on"), is_open("inc_state")
    closed = F.when(~still_open & (F.col("inc_resolved_at") > created), F.col("inc_resolved_at"))

    def event(time: Column, change: int, happened: Column) -> Column:
        week = whole_times(F.timestamp_diff("MICROSECOND", ntz_literal(as_of), time), WEEK) + 1
        return F.struct(week.alias("week"), F.when(happened, F.lit(change)).otherwise(F.lit(0)).alias("change"))

    arrival = event(created, 1, still_open | closed.isNotNull())
    closure = event(F.coalesce(closed, created), -1, closed.isNotNull())
    return (tickets.where(created.isNotNull()).select("inc_assignment_group", F.explode(F.array(arrival, closure)).alias("event"))
            .groupBy("inc_assignment_group", "event.week").agg(F.sum("event.change").alias("net_flow")))


def group_backlog_forecast(flows: DataFrame, as_of: datetime = DEFAULT_AS_OF, weeks: int = WEEKS, fading: float = FADING) -> DataFrame:
    """Open and expected tickets per group at the end of each of the last ``weeks`` weeks and the next ones.

    Past weeks are forecast from what was known before the first of them,
    coming weeks from all until ``as_of``.  ``plain_guess`` is the backlog
    that the forecast starts from.
    """
    first = flows.agg(F.min("week")).first()[0]

    def until(week: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("week") <= week, F.col("net_flow"))), F.lit(0))

    def drift(start: int) -> Column:
        total = sum(fading**k for k in range(start - first + 1)) if first is not None and start >= first else 1.0
        faded = F.when(F.col("week") <= start, F.col("net_flow") * F.pow(F.lit(fading), start - F.col("week")))
        return F.coalesce(F.sum(faded), F.lit(0.0)) / F.lit(total)

    def row(k: int) -> Column:
        start = -weeks if k <= 0 else 0
        return F.struct(
            F.timestamp_add("DAY", F.lit(7 * k), ntz_literal(as_of)).alias("week_end"),
            (until(k) if k <= 0 else F.lit(None)).cast("long").alias("open_tickets"),
            F.greatest(until(start) + drift(start) * (k - start), F.lit(0.0)).alias("expected_open"), until(start).cast("long").alias("plain_guess"))

    return (flows.groupBy("inc_assignment_group").agg(F.array(*(row(k) for k in range(1 - weeks, weeks + 1))).alias("weeks"))
            .select("inc_assignment_group", F.inline("weeks")))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row: open tickets in the past weeks, and the absolute errors of the forecast and of the plain guess."""

    def error(guess: str) -> Column:
        return F.sum(F.abs(F.col(guess) - F.col("open_tickets")))

    return forecast.where("open_tickets is not null").agg(
        F.sum("open_tickets").alias("open_tickets"), error("expected_open").alias("forecast_error"), error("plain_guess").alias("guess_error"))
