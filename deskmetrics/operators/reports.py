"""Stand-alone reports over the raw and staged tables.

All are single aggregations (partial aggregation map side, one shuffle of
partials).  Shares of a grand total use a scalar subquery, which Spark
evaluates once and broadcasts as a single value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import (
    count_where,
    is_closed,
    is_closed_any_case,
    is_open,
    pct,
    seconds_between,
)
from deskmetrics.functions.percentiles import exact_percentiles


def month_label(ts: Column | str) -> Column:
    """``yyyy-MM`` of a zoneless time, independent of any time zone; NULL stays NULL."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def monthly_summary(raw: DataFrame) -> DataFrame:
    """Rows, mean hours (2 places) and case-insensitive closure rate per creation month."""
    out = raw.groupBy(month_label("inc_sys_created_on").alias("ticket_month")).agg(
        F.count("*").alias("total_tickets"),
        F.round(F.avg("resolution_time_hours"), 2).alias("avg_resolution_time_hours"),
        count_where(is_closed_any_case("inc_state")).alias("_closed"),
    )
    return out.select(
        "ticket_month", "total_tickets", "avg_resolution_time_hours",
        pct("_closed", "total_tickets").alias("closure_rate_percent"),
    )


def resolution_by_category_priority(raw: DataFrame) -> DataFrame:
    """Mean elapsed seconds per raw (category, priority) pair, any state, negatives included."""
    return raw.groupBy("inc_category", "inc_priority").agg(
        F.avg(seconds_between("inc_sys_created_on", "inc_resolved_at")).alias("avg_resolution_seconds")
    )


def closure_rate_by_group(raw: DataFrame) -> DataFrame:
    """Case-insensitive closure rate per raw group; NULL and small groups kept."""
    out = raw.groupBy("inc_assignment_group").agg(
        F.count("*").alias("total_tickets"),
        count_where(is_closed_any_case("inc_state")).alias("closed_tickets"),
    )
    return out.select("*", pct("closed_tickets", "total_tickets").alias("closure_rate_percent"))


def share_breakdown(raw: DataFrame, column: str, label: str) -> DataFrame:
    """Rows and share of all rows per raw value, largest first (ties by value, NULL last)."""
    total = raw.agg(F.count("*")).scalar()
    out = raw.groupBy(F.col(column).alias(label)).agg(F.count("*").alias("count"))
    return out.select(label, "count", pct(F.col("count"), total).alias("percentage")).orderBy(
        F.col("count").desc(), F.col(label).asc_nulls_last()
    )


def category_breakdown(raw: DataFrame) -> DataFrame:
    return share_breakdown(raw, "inc_category", "category")


def priority_breakdown(raw: DataFrame) -> DataFrame:
    return share_breakdown(raw, "inc_priority", "priority")


def open_ticket_aging(incidents: DataFrame) -> DataFrame:
    """Open rows per aging bucket."""
    return incidents.where(is_open("current_state")).groupBy("aging_bucket").agg(
        F.count("*").alias("count")
    )


def most_common(df: DataFrame, column: str) -> Column:
    """Scalar subquery: the most frequent non-NULL value, ties to the smallest."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_n"))
    return counts.agg(
        F.min_by(F.col(column), F.struct((-F.col("_n")).alias("n"), F.col(column).alias("v")))
    ).scalar()


SUMMARY_METRICS = [
    "Total Records", "Unique Incidents", "Date Range Start", "Date Range End",
    "Average Resolution Time (Hours)", "Median Resolution Time (Hours)", "SLA Targets Met (%)",
    "Critical Priority (%)", "High Priority (%)", "Software Category (%)",
    "Hardware Category (%)", "Closed Status (%)", "Top Assignment Group",
    "Most Common Close Code",
]


def two_places(x: Column) -> Column:
    """Half-up to two decimals, written with exactly two decimals."""
    return F.format_string("%.2f", F.round(x, 2))


def dataset_summary(staged: DataFrame) -> DataFrame:
    """Fourteen headline figures as (metric, value) text pairs."""
    median = exact_percentiles(staged, [], "resolution_time_hours", [0.5], ["median"]).select(
        F.col("median")
    ).scalar()
    sla = F.col("sla_status")
    level = F.col("priority_level")
    figures = staged.agg(
        F.count("*").alias("rows"),
        F.count_distinct("incident_number").alias("unique"),
        F.min("created_date").alias("first"),
        F.max("created_date").alias("last"),
        F.avg("resolution_time_hours").alias("mean"),
        count_where(sla == "Met").alias("met"),
        count_where(sla == "Missed").alias("missed"),
        count_where(level == "Critical").alias("critical"),
        count_where(level == "High").alias("high"),
        count_where(F.col("category") == "Software").alias("software"),
        count_where(F.col("category") == "Hardware-Infrastructure").alias("hardware"),
        count_where(is_closed("current_state")).alias("closed"),
    )
    values = [
        F.col("rows").cast("string"),
        F.col("unique").cast("string"),
        F.date_format("first", "yyyy-MM-dd"),
        F.date_format("last", "yyyy-MM-dd"),
        two_places(F.col("mean")),
        two_places(median),
        two_places(pct("met", F.col("met") + F.col("missed"))),
        two_places(pct("critical", "rows")),
        two_places(pct("high", "rows")),
        two_places(pct("software", "rows")),
        two_places(pct("hardware", "rows")),
        two_places(pct("closed", "rows")),
        most_common(staged, "assignment_group"),
        most_common(staged, "close_code"),
    ]
    pairs = F.array(*[
        F.struct(F.lit(name).alias("metric"), v.alias("value"))
        for name, v in zip(SUMMARY_METRICS, values)
    ])
    return figures.select(F.inline(pairs))
