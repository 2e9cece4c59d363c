"""Staging: rename, key filter, priority level and rank, SLA status, calendar parts.

A narrow projection: no shuffle, so it fuses with the scan in one
whole-stage-codegen stage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions import classify as C
from deskmetrics.functions.expressions import ntz_literal
from deskmetrics.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from deskmetrics.schema import RAW_COLUMNS, STAGED_COLUMNS


def has_keys() -> F.Column:
    return F.col("inc_number").isNotNull() & F.col("inc_sys_created_on").isNotNull()


def stage_incidents(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cleaned, classified raw rows; rows without a number or creation time are dropped."""
    created = F.col("inc_sys_created_on")
    level = C.priority_level("inc_priority")
    hours = F.col("resolution_time_hours")
    out = raw.where(has_keys()).select(
        F.col("inc_number").alias("incident_number"),
        F.col("inc_business_service").alias("business_service"),
        F.col("inc_category").alias("category"),
        F.col("inc_state").alias("current_state"),
        level.alias("priority_level"),
        C.priority_rank("inc_priority").alias("priority_rank"),
        F.col("inc_sla_due").alias("sla_due"),
        created.alias("created_at"),
        F.col("inc_resolved_at").alias("resolved_at"),
        F.col("inc_assigned_to").alias("assigned_to"),
        F.col("inc_assignment_group").alias("assignment_group"),
        F.col("inc_caller_id").alias("caller_id"),
        F.col("inc_cmdb_ci").alias("configuration_item"),
        F.col("inc_short_description").alias("short_description"),
        F.col("inc_close_code").alias("close_code"),
        F.col("inc_close_notes").alias("close_notes"),
        hours.alias("resolution_time_hours"),
        C.business_days(hours, rules).alias("resolution_time_business_days"),
        C.sla_status(level, hours, rules).alias("sla_status"),
        F.to_date(created).alias("created_date"),
        F.year(created).alias("created_year"),
        F.month(created).alias("created_month"),
        F.weekofyear(created).alias("created_week"),
        C.day_of_week(created).alias("created_day_of_week"),
        F.hour(created).alias("created_hour"),
        ntz_literal(as_of).alias("refreshed_at"),
    )
    return out.select(*STAGED_COLUMNS)


def staging_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows staging drops, with the reason; together with the staged rows they make up the raw table."""
    no_number = F.col("inc_number").isNull()
    no_created = F.col("inc_sys_created_on").isNull()
    reason = (
        F.when(no_number & no_created, F.lit("missing both"))
        .when(no_number, F.lit("missing number"))
        .otherwise(F.lit("missing created time"))
    )
    return raw.where(no_number | no_created).select(*RAW_COLUMNS, reason.alias("reason"))
