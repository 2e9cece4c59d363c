"""Support-group scorecard: workload, mix, speed, rates, ranks and tier.

One aggregation keyed by group, the exact percentile operator, then four
global rankings.  The rankings run over one row per group (already reduced
by the aggregation), so the single-partition window sees group rows, never
ticket rows.  The minimum-volume filter comes after the ranks, so published
ranks can have gaps.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics import rules as R
from deskmetrics.functions import classify as C
from deskmetrics.functions.expressions import (
    count_where,
    is_closed,
    is_open,
    ntz_literal,
    pct,
)
from deskmetrics.functions.percentiles import join_null_safe
from deskmetrics.operators.daily import PERCENTILE_COLUMNS, closed_hours, closed_percentiles
from deskmetrics.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules

GROUP_COLUMNS = [
    "assignment_group", "total_assigned_incidents", "incidents_resolved",
    "incidents_pending", "volume_rank", "critical_incidents", "high_incidents",
    "high_priority_workload_pct", "primary_specialization", "software_incidents",
    "hardware_incidents", "workstation_incidents", "network_incidents",
    "avg_resolution_time_hours", "median_resolution_time_hours",
    "p90_resolution_time_hours", "speed_rank", "resolution_rate_pct",
    "sla_compliance_pct", "sla_rank", "fcr_rate_pct", "fcr_rank",
    "avg_open_age_days", "max_open_age_days", "performance_tier", "other_close_code",
    "training_close_code", "config_change_close_code", "no_fault_close_code",
    "first_incident_date", "last_incident_date", "refreshed_at",
]


def group_performance(incidents: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                      rules: Rules = DEFAULT_RULES, with_percentiles: bool = True) -> DataFrame:
    """One row per named support group with at least ``rules.min_group_rows`` rows.

    ``with_percentiles=False`` leaves out the median and 90th-percentile
    columns (and their extra pass) for reports that do not show them.
    """
    assigned = incidents.where(F.col("assignment_group").isNotNull())
    closed = is_closed("current_state")
    level = F.col("priority_level")
    cat = F.col("category")
    sla = F.col("sla_status")
    counts = assigned.groupBy("assignment_group").agg(
        F.count("*").alias("total_assigned_incidents"),
        count_where(closed).alias("incidents_resolved"),
        count_where(is_open("current_state")).alias("incidents_pending"),
        count_where(level == "Critical").alias("critical_incidents"),
        count_where(level == "High").alias("high_incidents"),
        *[count_where(cat == value).alias(f"{prefix}_incidents")
          for value, prefix, _label in R.TRACKED_CATEGORIES],
        F.avg(closed_hours(assigned)).alias("avg_resolution_time_hours"),
        count_where(sla == "Met").alias("_sla_met"),
        count_where(sla != "Unknown").alias("_sla_applicable"),
        count_where((F.col("fcr_flag") == "FCR") & closed).alias("_fcr_closed"),
        *[count_where(F.col("close_code") == code).alias(name)
          for code, name in R.TRACKED_CLOSE_CODES],
        F.avg(F.when(is_open("current_state"), F.col("days_open"))).alias("avg_open_age_days"),
        F.max(F.when(is_open("current_state"), F.col("days_open"))).alias("max_open_age_days"),
        F.min("created_date").alias("first_incident_date"),
        F.max("created_date").alias("last_incident_date"),
    )
    spec = C.primary_specialization(
        {label: F.col(f"{prefix}_incidents") for _v, prefix, label in R.TRACKED_CATEGORIES}
    )
    if with_percentiles:
        counts = join_null_safe(counts, closed_percentiles(assigned, ["assignment_group"]),
                                ["assignment_group"], "left")
    scored = counts.select(
        "*",
        pct("incidents_resolved", "total_assigned_incidents").alias("resolution_rate_pct"),
        pct("_sla_met", "_sla_applicable").alias("sla_compliance_pct"),
        pct("_fcr_closed", "incidents_resolved").alias("fcr_rate_pct"),
        pct(F.col("critical_incidents") + F.col("high_incidents"), "total_assigned_incidents").alias(
            "high_priority_workload_pct"
        ),
        spec.alias("primary_specialization"),
    )
    group = F.col("assignment_group").asc()
    ranked = scored.select(
        "*",
        F.row_number().over(Window.orderBy(F.col("total_assigned_incidents").desc(), group)).alias("volume_rank"),
        F.row_number().over(Window.orderBy(F.col("avg_resolution_time_hours").asc_nulls_last(), group)).alias("speed_rank"),
        F.row_number().over(Window.orderBy(F.col("sla_compliance_pct").desc(), group)).alias("sla_rank"),
        F.row_number().over(Window.orderBy(F.col("fcr_rate_pct").desc(), group)).alias("fcr_rank"),
        C.performance_tier("sla_compliance_pct", "fcr_rate_pct", "avg_resolution_time_hours", rules).alias(
            "performance_tier"
        ),
        ntz_literal(as_of).alias("refreshed_at"),
    )
    kept = ranked.where(F.col("total_assigned_incidents") >= F.lit(rules.min_group_rows))
    columns = [c for c in GROUP_COLUMNS if with_percentiles or c not in PERCENTILE_COLUMNS]
    return kept.select(*[F.col(c).cast("long") if c.endswith("_rank") else F.col(c) for c in columns])


def group_leaderboard(groups: DataFrame) -> DataFrame:
    """Groups by SLA compliance, then volume, then name."""
    return groups.select(
        "assignment_group", "total_assigned_incidents", "avg_resolution_time_hours", "sla_compliance_pct"
    ).orderBy(
        F.col("sla_compliance_pct").desc(), F.col("total_assigned_incidents").desc(),
        F.col("assignment_group").asc(),
    )


def top_groups(groups: DataFrame, k: int = DEFAULT_RULES.top_groups) -> DataFrame:
    """First page of groups by volume (a top-k report: the limit is the feature)."""
    return groups.select(
        "assignment_group", "total_assigned_incidents", "avg_resolution_time_hours", "sla_compliance_pct"
    ).orderBy(F.col("total_assigned_incidents").desc(), F.col("assignment_group").asc()).limit(k)
