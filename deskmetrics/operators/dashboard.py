"""Data behind the twelve dashboard charts, the dashboard filters, and saved selections.

Charts read the daily table or the incident table.  Relative ranges are
anchored on ``as_of`` (not the wall clock), half-open on ``created_date``.
Saved selections are evaluated against incidents with an equi-join on the
creation date: each selection is expanded into the dates it covers (bounded
by the data's own date span), so the join scales with both sides and never
compares every row with every selection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import date_literal, is_closed, is_open, pct
from deskmetrics.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules


#: First date and the date after the last one; None for the chart's default.
Dates = tuple[date | None, date | None]
DEFAULT_DATES: Dates = (None, None)


# --- filters ---------------------------------------------------------------

def default_range(as_of: datetime = DEFAULT_AS_OF, days: int = DEFAULT_RULES.dashboard_days):
    """The chart default: the ``days`` days before the date of ``as_of``."""
    end = as_of.date()
    return end - timedelta(days=days), end


def filter_time_range(df: DataFrame, start, end, column: str = "created_date") -> DataFrame:
    """Half-open date range start <= d < end; an inverted range selects nothing."""
    d = F.col(column)
    return df.where((d >= date_literal(start)) & (d < date_literal(end)))


def filter_priority(incidents: DataFrame, levels: Sequence[str] | None = None) -> DataFrame:
    """Optional selection of priority levels; None keeps everything, [] nothing."""
    if levels is None:
        return incidents
    return incidents.where(F.col("priority_level").isin(*levels)) if levels else incidents.limit(0)


def filter_category(incidents: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    if categories is None:
        return incidents
    return incidents.where(F.col("category").isin(*categories)) if categories else incidents.limit(0)


def cross_filter(df: DataFrame, selections: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Apply column -> accepted values selections, as clicking chart elements does."""
    for column, values in (selections or {}).items():
        df = df.where(F.col(column).isin(*values)) if values else df.limit(0)
    return df


def selected_incidents(incidents: DataFrame, levels: Sequence[str] | None = None, categories: Sequence[str] | None = None,
                       clicked: Mapping[str, Sequence] | None = None) -> DataFrame:
    """The incidents behind a chart: chosen priority levels and categories, and values clicked in other charts."""
    return cross_filter(filter_category(filter_priority(incidents, levels), categories), clicked)


def in_default_range(df: DataFrame, as_of: datetime, days: int, dates: Dates = DEFAULT_DATES) -> DataFrame:
    """The rows of a chart: those between ``dates``, where None stands for that end of the default range."""
    start, end = default_range(as_of, days)
    return filter_time_range(df, dates[0] or start, dates[1] or end)


# --- charts ----------------------------------------------------------------

def volume_trend(daily: DataFrame, as_of: datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES, dates: Dates = DEFAULT_DATES) -> DataFrame:
    return in_default_range(daily, as_of, rules.dashboard_days, dates).select(
        "created_date", "total_incidents"
    ).orderBy("created_date")


def sla_headline(daily: DataFrame, as_of: datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES, dates: Dates = DEFAULT_DATES) -> DataFrame:
    """Unweighted mean of daily SLA compliance; zeros of empty days count."""
    return in_default_range(daily, as_of, rules.dashboard_days, dates).agg(
        F.avg("sla_compliance_pct").alias("avg_sla_compliance_pct")
    )


def fcr_headline(daily: DataFrame, as_of: datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES, dates: Dates = DEFAULT_DATES) -> DataFrame:
    return in_default_range(daily, as_of, rules.dashboard_days, dates).agg(
        F.avg("fcr_rate_pct").alias("avg_fcr_rate_pct")
    )


def weekly_sla_trend(daily: DataFrame, as_of: datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES, dates: Dates = DEFAULT_DATES) -> DataFrame:
    """Mean daily SLA per ISO week number; equal week numbers of different years merge."""
    return in_default_range(daily, as_of, rules.dashboard_weeks * 7, dates).groupBy("created_week").agg(
        F.avg("sla_compliance_pct").alias("avg_sla_compliance_pct")
    )


def _counted_share(df: DataFrame, key: str) -> DataFrame:
    total = df.agg(F.count("*")).scalar()
    return df.groupBy(key).agg(F.count("*").alias("count")).select(
        key, "count", pct(F.col("count"), total).alias("pct")
    )


def priority_distribution(incidents: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                          rules: Rules = DEFAULT_RULES, dates: Dates = DEFAULT_DATES) -> DataFrame:
    return _counted_share(in_default_range(incidents, as_of, rules.dashboard_days, dates), "priority_level")


def business_hours_split(incidents: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                         rules: Rules = DEFAULT_RULES, dates: Dates = DEFAULT_DATES) -> DataFrame:
    return _counted_share(
        in_default_range(incidents, as_of, rules.dashboard_days, dates), "created_during_business_hours"
    )


def aging_distribution(incidents: DataFrame, as_of: datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
                       dates: Dates = DEFAULT_DATES) -> DataFrame:
    """Open rows per aging bucket with shares; by default from all dates."""
    found = incidents.where(is_open("current_state"))
    found = found if dates[0] is None else found.where(F.col("created_date") >= date_literal(dates[0]))
    return _counted_share(found if dates[1] is None else found.where(F.col("created_date") < date_literal(dates[1])), "aging_bucket")


def category_distribution(incidents: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                          rules: Rules = DEFAULT_RULES, dates: Dates = DEFAULT_DATES) -> DataFrame:
    return in_default_range(incidents, as_of, rules.dashboard_days, dates).groupBy("category").agg(
        F.count("*").alias("count")
    ).orderBy(F.col("count").desc(), F.col("category").asc())


def close_code_distribution(incidents: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                            rules: Rules = DEFAULT_RULES, dates: Dates = DEFAULT_DATES) -> DataFrame:
    closed = in_default_range(incidents, as_of, rules.dashboard_days, dates).where(is_closed("current_state"))
    return closed.groupBy("close_code").agg(F.count("*").alias("count")).orderBy(
        F.col("count").desc(), F.col("close_code").asc()
    )


def hourly_pattern(incidents: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                   rules: Rules = DEFAULT_RULES, dates: Dates = DEFAULT_DATES) -> DataFrame:
    return in_default_range(incidents, as_of, rules.dashboard_days, dates).groupBy("created_hour").agg(
        F.count("*").alias("count")
    )


def histogram_bin(h: Column, lo: Column, width: Column, bins: int) -> Column:
    """Bin i (1..bins) with lo + (i-1)·w <= h < lo + i·w; the maximum goes to the last bin.

    The arithmetic guess is corrected by one step either way so that the
    stated edges decide, not floating-point division.
    """
    guess = F.floor((h - lo) / width).cast("int") + F.lit(1)
    low_edge = lo + (guess - F.lit(1)).cast("double") * width
    high_edge = lo + guess.cast("double") * width
    fixed = F.when(h < low_edge, guess - F.lit(1)).when(h >= high_edge, guess + F.lit(1)).otherwise(guess)
    return F.when(width == F.lit(0.0), F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))


def resolution_histogram(incidents: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                         rules: Rules = DEFAULT_RULES, dates: Dates = DEFAULT_DATES) -> DataFrame:
    """Equal-width histogram of resolution hours (any state) from the range's min to max."""
    bins = rules.histogram_bins
    rows = in_default_range(incidents, as_of, rules.dashboard_days, dates).where(
        F.col("resolution_time_hours").isNotNull()
    )
    edges = rows.agg(F.min("resolution_time_hours").alias("lo"), F.max("resolution_time_hours").alias("hi"))
    lo = edges.select("lo").scalar()
    hi = edges.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    binned = rows.select(histogram_bin(F.col("resolution_time_hours"), lo, width, bins).alias("bin"))
    counted = binned.groupBy("bin").agg(F.count("*").alias("count"))
    return counted.select(
        F.col("bin").cast("int").alias("bin"),
        (lo + (F.col("bin") - F.lit(1)).cast("double") * width).alias("low"),
        (lo + F.col("bin").cast("double") * width).alias("high"),
        "count",
    )


def top_first_page(groups: DataFrame, k: int = DEFAULT_RULES.top_groups) -> DataFrame:
    """The first page of groups by volume (a top-k report; the limit is the feature)."""
    return groups.orderBy(F.col("total_assigned_incidents").desc(), F.col("assignment_group").asc()).limit(k)


# --- saved selections ---------------------------------------------------------

def default_days(chart: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """How many days before ``as_of`` a chart shows by default; NULL for the age of open tickets, which shows all."""
    return F.when(chart == F.lit("weekly_sla_trend"), F.lit(rules.dashboard_weeks * 7)).when(
        chart.eqNullSafe(F.lit("aging_distribution")), F.lit(None)).otherwise(F.lit(rules.dashboard_days))


def selection_dates(filters: DataFrame, incidents: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(filter_id, created_date) for every date a saved selection covers within the data's span.

    A NULL start or end means that end of the chart's default range, and no
    bound for a chart without one.
    """
    today, days = date_literal(as_of.date()), default_days(F.col("chart"), rules)
    span = incidents.agg(F.min("created_date").alias("a"), F.max("created_date").alias("b"))
    first_day = span.select("a").scalar()
    after_last = F.date_add(span.select("b").scalar(), 1)
    start = F.greatest(F.coalesce(F.col("date_from"), F.date_sub(today, days), first_day), first_day)
    end = F.least(F.coalesce(F.col("date_to"), F.when(days.isNotNull(), today), after_last), after_last)
    dates = F.when(start < end, F.sequence(start, F.date_sub(end, 1)))
    return filters.select("filter_id", F.explode(dates).alias("created_date"))


def selection_matches(filters: DataFrame, incidents: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Incident rows tagged with each saved selection they satisfy (repeats kept)."""
    dated = selection_dates(filters, incidents, as_of, rules).join(
        filters.select("filter_id", "priority_levels", "categories"), "filter_id"
    )
    joined = incidents.join(dated, "created_date")
    levels = F.col("priority_levels")
    cats = F.col("categories")
    level_ok = levels.isNull() | F.coalesce(F.array_contains(levels, F.col("priority_level")), F.lit(False))
    cat_ok = cats.isNull() | (
        F.col("category").isNotNull() & F.coalesce(F.array_contains(cats, F.col("category")), F.lit(False))
    )
    return joined.where(level_ok & cat_ok).drop("priority_levels", "categories")


def saved_filter_counts(filters: DataFrame, incidents: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows and distinct tickets each saved selection matches; selections matching nothing give 0.

    Incidents are first reduced to (date, level, category, ticket) with a row
    count, so repeated rows of a ticket do not multiply the selection join.
    """
    cells = incidents.groupBy("created_date", "priority_level", "category", "incident_number").agg(
        F.count("*").alias("_rows")
    )
    matched = selection_matches(filters, cells, as_of, rules).groupBy("filter_id").agg(
        F.sum("_rows").alias("matched_rows"),
        F.count_distinct("incident_number").alias("matched_tickets"),
    )
    return filters.select("filter_id", "chart").join(matched, "filter_id", "left").select(
        "filter_id", "chart",
        F.coalesce("matched_rows", F.lit(0)).cast("long").alias("matched_rows"),
        F.coalesce("matched_tickets", F.lit(0)).cast("long").alias("matched_tickets"),
    )
