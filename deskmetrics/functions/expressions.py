"""Small Column helpers shared by every report.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none runs Python per row.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmetrics import rules as R

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_SECOND = 1_000_000.0


def ntz_literal(value: datetime | str) -> Column:
    """A zoneless timestamp literal that does not depend on any time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: date | datetime | str) -> Column:
    if isinstance(value, datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def pct(n: Column | str, d: Column | str) -> Column:
    """100·n/d rounded half up to two places in exact integer arithmetic; 0 when d is 0.

    Doubles would round 23/160 = 14.375 down to 14.37; the integer form
    floor((20000·n + d) / 2d) / 100 gives 14.38 for any count size.
    """
    n = F.col(n) if isinstance(n, str) else n
    d = F.col(d) if isinstance(d, str) else d
    n = n.cast("long")
    d = d.cast("long")
    scaled = F.call_function("div", n * F.lit(20000) + d, d * F.lit(2))
    return F.when(d > 0, scaled / F.lit(100.0)).otherwise(F.lit(0.0))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Signed elapsed hours, exact to the microsecond; NULL if either end is NULL."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_HOUR)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_SECOND)


def is_open(state: Column | str = "current_state") -> Column:
    state = F.col(state) if isinstance(state, str) else state
    return F.coalesce(state.isin(*R.OPEN_STATES), F.lit(False))


def is_closed(state: Column | str = "current_state") -> Column:
    state = F.col(state) if isinstance(state, str) else state
    return F.coalesce(state == F.lit(R.CLOSED_STATE), F.lit(False))


def is_closed_any_case(state: Column | str) -> Column:
    state = F.col(state) if isinstance(state, str) else state
    return F.coalesce(F.lower(state) == F.lit("closed"), F.lit(False))


def count_where(cond: Column) -> Column:
    """Rows meeting a condition, as a long; NULL conditions do not count."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def avg_where(cond: Column, value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.avg(F.when(cond, value))


def date_range_filter(date_col: Column | str, start: Column, end: Column) -> Column:
    """Half-open range start <= d < end."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (d >= start) & (d < end)
