"""Daily KPI roll-up of the incident table.

One aggregation keyed by creation date (partial aggregation map side, then
one shuffle of per-partition partials), plus the skew-safe exact percentile
operator for the median and 90th percentile of closed durations.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics import rules as R
from deskmetrics.functions.expressions import count_where, is_closed, is_open, ntz_literal, pct
from deskmetrics.functions.percentiles import exact_percentiles, join_null_safe
from deskmetrics.rules import DEFAULT_AS_OF

PERCENTILE_COLUMNS = ("median_resolution_time_hours", "p90_resolution_time_hours")

DAILY_COLUMNS = [
    "created_date", "created_year", "created_month", "created_week", "weekend_flag",
    "total_incidents", "incidents_closed", "incidents_open", "critical_incidents",
    "high_incidents", "moderate_incidents", "low_incidents", "software_incidents",
    "hardware_incidents", "workstation_incidents", "network_incidents",
    "avg_resolution_time_hours", "median_resolution_time_hours",
    "p90_resolution_time_hours", "min_resolution_time_hours",
    "max_resolution_time_hours", "sla_met_count", "sla_missed_count",
    "sla_applicable_count", "sla_compliance_pct", "fcr_count", "fcr_rate_pct",
    "same_day_resolutions", "same_day_resolution_pct", "business_hours_incidents",
    "off_hours_incidents", "closure_rate_pct", "critical_incident_pct",
    "high_priority_incident_pct", "refreshed_at",
]


def closed_hours(df: DataFrame) -> F.Column:
    """Resolution hours of closed rows only (NULL otherwise)."""
    return F.when(is_closed("current_state"), F.col("resolution_time_hours"))


def closed_percentiles(incidents: DataFrame, keys: list[str]) -> DataFrame:
    """Exact median and 90th percentile of closed rows' hours per group."""
    return exact_percentiles(
        incidents.where(is_closed("current_state")),
        keys,
        "resolution_time_hours",
        [0.5, 0.9],
        ["median_resolution_time_hours", "p90_resolution_time_hours"],
    )


def daily_kpis(incidents: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per creation date that has incidents; percentages via ``pct``.

    The FCR and same-day rates count rows in any state over closed rows, so
    they can exceed 100 — the published definition, kept on purpose.
    """
    pcts = closed_percentiles(incidents, ["created_date"])
    counts = daily_counts(incidents, as_of)
    return join_null_safe(counts, pcts, ["created_date"], "left").select(*DAILY_COLUMNS)


def daily_counts(incidents: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The daily table without the two percentile columns (one aggregation, no percentile pass)."""
    level = F.col("priority_level")
    cat = F.col("category")
    sla = F.col("sla_status")
    h_closed = closed_hours(incidents)
    counts = incidents.groupBy("created_date").agg(
        F.first("created_year").alias("created_year"),
        F.first("created_month").alias("created_month"),
        F.first("created_week").alias("created_week"),
        F.first("weekend_flag").alias("weekend_flag"),
        F.count("*").alias("total_incidents"),
        count_where(is_closed("current_state")).alias("incidents_closed"),
        count_where(is_open("current_state")).alias("incidents_open"),
        count_where(level == "Critical").alias("critical_incidents"),
        count_where(level == "High").alias("high_incidents"),
        count_where(level == "Moderate").alias("moderate_incidents"),
        count_where(level == "Low").alias("low_incidents"),
        *[count_where(cat == value).alias(f"{prefix}_incidents")
          for value, prefix, _label in R.TRACKED_CATEGORIES],
        F.avg(h_closed).alias("avg_resolution_time_hours"),
        F.min(h_closed).alias("min_resolution_time_hours"),
        F.max(h_closed).alias("max_resolution_time_hours"),
        count_where(sla == "Met").alias("sla_met_count"),
        count_where(sla == "Missed").alias("sla_missed_count"),
        count_where(sla != "Unknown").alias("sla_applicable_count"),
        count_where(F.col("fcr_flag") == "FCR").alias("fcr_count"),
        count_where(F.col("resolution_timeframe") == "Same Day").alias("same_day_resolutions"),
        count_where(F.col("created_during_business_hours") == "Business Hours").alias(
            "business_hours_incidents"
        ),
        count_where(F.col("created_during_business_hours") == "Off Hours").alias(
            "off_hours_incidents"
        ),
    )
    out = counts.select(
        "*",
        pct("sla_met_count", "sla_applicable_count").alias("sla_compliance_pct"),
        pct("fcr_count", "incidents_closed").alias("fcr_rate_pct"),
        pct("same_day_resolutions", "incidents_closed").alias("same_day_resolution_pct"),
        pct("incidents_closed", "total_incidents").alias("closure_rate_pct"),
        pct("critical_incidents", "total_incidents").alias("critical_incident_pct"),
        pct(F.col("critical_incidents") + F.col("high_incidents"), "total_incidents").alias(
            "high_priority_incident_pct"
        ),
        ntz_literal(as_of).alias("refreshed_at"),
    )
    return out.select(*[c for c in DAILY_COLUMNS if c not in PERCENTILE_COLUMNS])
