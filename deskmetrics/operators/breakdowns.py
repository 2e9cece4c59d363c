"""Further roll-ups of the incident and staged tables: per group and day, per
priority and category, per service, agent, configuration item and caller.

Distinct counts are planned by Spark as two aggregations (first on
key + value, then on key), so a hot key is spread over the first shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import count_where, hours_between, is_closed, is_open, ntz_literal, pct
from deskmetrics.functions.percentiles import exact_percentiles, join_null_safe
from deskmetrics.operators.daily import closed_hours
from deskmetrics.rules import DEFAULT_RULES, Rules

DEFAULT_APPROX_ACCURACY = 10_000


def _sla_counts():
    sla = F.col("sla_status")
    return [
        count_where(sla == "Met").alias("sla_met_count"),
        count_where(sla != "Unknown").alias("sla_applicable_count"),
    ]


def group_daily_kpis(incidents: DataFrame) -> DataFrame:
    """Volume, closure, SLA and FCR per (named group, creation date)."""
    closed = is_closed("current_state")
    out = incidents.where(F.col("assignment_group").isNotNull()).groupBy(
        "assignment_group", "created_date"
    ).agg(
        F.count("*").alias("total_incidents"),
        count_where(closed).alias("incidents_closed"),
        *_sla_counts(),
        count_where(closed & (F.col("fcr_flag") == "FCR")).alias("_fcr_closed"),
        F.avg(closed_hours(incidents)).alias("avg_resolution_time_hours"),
    )
    return out.select(
        "assignment_group", "created_date", "total_incidents", "incidents_closed",
        "sla_met_count", "sla_applicable_count",
        pct("sla_met_count", "sla_applicable_count").alias("sla_compliance_pct"),
        pct("_fcr_closed", "incidents_closed").alias("fcr_rate_pct"),
        "avg_resolution_time_hours",
    )


def group_monthly_scorecard(incidents: DataFrame) -> DataFrame:
    """Monthly volume, rates and mean hours per named group."""
    closed = is_closed("current_state")
    out = incidents.where(F.col("assignment_group").isNotNull()).groupBy(
        "assignment_group", "created_year", "created_month"
    ).agg(
        F.count("*").alias("total_incidents"),
        count_where(closed).alias("_closed"),
        *_sla_counts(),
        count_where(closed & (F.col("fcr_flag") == "FCR")).alias("_fcr_closed"),
        F.avg(closed_hours(incidents)).alias("avg_resolution_time_hours"),
    )
    return out.select(
        "assignment_group", "created_year", "created_month", "total_incidents",
        pct("_closed", "total_incidents").alias("resolution_rate_pct"),
        pct("sla_met_count", "sla_applicable_count").alias("sla_compliance_pct"),
        pct("_fcr_closed", "_closed").alias("fcr_rate_pct"),
        "avg_resolution_time_hours",
    )


def priority_category_sla(incidents: DataFrame) -> DataFrame:
    """SLA compliance and exact closed-duration percentiles per (priority level, category)."""
    keys = ["priority_level", "category"]
    counts = incidents.groupBy(*keys).agg(F.count("*").alias("total_incidents"), *_sla_counts())
    pcts = exact_percentiles(
        incidents.where(is_closed("current_state")), keys, "resolution_time_hours",
        [0.5, 0.9], ["median_resolution_time_hours", "p90_resolution_time_hours"],
    )
    return join_null_safe(counts, pcts, keys, "left").select(
        *keys, "total_incidents", "sla_met_count", "sla_applicable_count",
        pct("sla_met_count", "sla_applicable_count").alias("sla_compliance_pct"),
        "median_resolution_time_hours", "p90_resolution_time_hours",
    )


def business_service_summary(incidents: DataFrame) -> DataFrame:
    closed = is_closed("current_state")
    out = incidents.groupBy("business_service").agg(
        F.count("*").alias("total_incidents"),
        F.count_distinct("incident_number").alias("distinct_tickets"),
        count_where(closed).alias("incidents_closed"),
        F.avg(closed_hours(incidents)).alias("avg_resolution_time_hours"),
        *_sla_counts(),
    )
    return out.select(
        "business_service", "total_incidents", "distinct_tickets", "incidents_closed",
        "avg_resolution_time_hours",
        pct("sla_met_count", "sla_applicable_count").alias("sla_compliance_pct"),
    )


def agent_workload(incidents: DataFrame) -> DataFrame:
    out = incidents.where(F.col("assigned_to").isNotNull()).groupBy("assigned_to").agg(
        F.count("*").alias("total_incidents"),
        count_where(is_closed("current_state")).alias("incidents_closed"),
        count_where(is_open("current_state")).alias("incidents_open"),
        F.count_distinct("assignment_group").alias("groups_served"),
        F.avg(closed_hours(incidents)).alias("avg_resolution_time_hours"),
        *_sla_counts(),
    )
    return out.select(
        "assigned_to", "total_incidents", "incidents_closed", "incidents_open", "groups_served",
        "avg_resolution_time_hours",
        pct("sla_met_count", "sla_applicable_count").alias("sla_compliance_pct"),
    )


def configuration_item_hotspots(staged: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` configuration items with most rows (a top-k report; the limit is the feature).

    The ranking window sees one row per item, after the aggregation.
    """
    out = staged.where(F.col("configuration_item").isNotNull()).groupBy("configuration_item").agg(
        F.count("*").alias("total_incidents"),
        F.count_distinct("incident_number").alias("distinct_tickets"),
        count_where(F.col("priority_level").isin("Critical", "High")).alias("urgent_incidents"),
    )
    top = out.orderBy(F.col("total_incidents").desc(), F.col("configuration_item").asc()).limit(k)
    w = Window.orderBy(F.col("total_incidents").desc(), F.col("configuration_item").asc())
    return top.select(
        "configuration_item", F.row_number().over(w).cast("int").alias("rank"),
        "total_incidents", "distinct_tickets", "urgent_incidents",
    )


def caller_repeat_contacts(staged: DataFrame, min_tickets: int = 5) -> DataFrame:
    """Callers with at least ``min_tickets`` distinct tickets and their share of all tickets."""
    all_tickets = staged.agg(F.count_distinct("incident_number")).scalar()
    out = staged.where(F.col("caller_id").isNotNull()).groupBy("caller_id").agg(
        F.count_distinct("incident_number").alias("distinct_tickets"),
        F.count("*").alias("total_rows"),
    ).where(F.col("distinct_tickets") >= min_tickets)
    return out.select(
        "caller_id", "distinct_tickets", "total_rows",
        pct("distinct_tickets", all_tickets).alias("share_pct"),
    )


def weekday_hour_heatmap(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("created_day_of_week", "created_hour").agg(F.count("*").alias("count"))


def backlog_by_group_age(incidents: DataFrame) -> DataFrame:
    return incidents.where(is_open("current_state")).groupBy("assignment_group", "aging_bucket").agg(
        F.count("*").alias("open_rows"), F.max("days_open").alias("max_days_open")
    )


# --- approximate variants for very large groups ---------------------------------

def approx_daily_distinct_tickets(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct numbers per day beside the exact row count."""
    out = staged.groupBy("created_date").agg(
        F.count("*").alias("total_incidents"),
        F.approx_count_distinct("incident_number", rsd).alias("_approx"),
    )
    return out.select(
        "created_date", "total_incidents",
        F.least(F.col("_approx"), F.col("total_incidents")).cast("long").alias("approx_distinct_tickets"),
    )


def approx_closed_percentiles(incidents: DataFrame, keys: list[str],
                              accuracy: int = DEFAULT_APPROX_ACCURACY) -> DataFrame:
    """Sketch-based median and P90 of closed rows' hours (a fixed-size buffer per group)."""
    h = F.when(is_closed("current_state"), F.col("resolution_time_hours"))
    out = incidents.groupBy(*keys).agg(
        F.count(h).alias("closed_rows"),
        F.percentile_approx(h, [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select(
        *keys, "closed_rows",
        F.col("_q")[0].alias("approx_median"), F.col("_q")[1].alias("approx_p90"),
    )


def approx_daily_resolution_percentiles(incidents: DataFrame) -> DataFrame:
    return approx_closed_percentiles(incidents, ["created_date"])


def approx_group_resolution_percentiles(incidents: DataFrame) -> DataFrame:
    return approx_closed_percentiles(incidents.where(F.col("assignment_group").isNotNull()), ["assignment_group"])


def sla_breach_watchlist(current_staged: DataFrame, as_of: datetime,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open tickets (one current row per ticket) with their SLA target, hours open and hours left.

    ``current_staged`` is the staged layout of the current-ticket table, so a
    ticket exported many times appears once.  Tickets with an unknown
    priority have no target and are listed with NULL hours left.
    """
    target = None
    for level, hours in rules.sla_targets:
        target = (F.when if target is None else target.when)(F.col("priority_level") == level, F.lit(float(hours)))
    opened = hours_between("created_at", ntz_literal(as_of))
    out = current_staged.where(is_open("current_state")).select(
        "incident_number", "assignment_group", "priority_level", "current_state", "created_at",
        target.alias("sla_target_hours"), opened.alias("hours_open"),
    )
    return out.select(
        "*",
        (F.col("sla_target_hours") - F.col("hours_open")).alias("hours_left"),
        F.coalesce(F.col("hours_open") > F.col("sla_target_hours"), F.lit(False)).alias("breached"),
    )
