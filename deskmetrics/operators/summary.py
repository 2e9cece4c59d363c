"""Per-ticket classification of staged rows into the incident table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions import classify as C
from deskmetrics.functions.expressions import ntz_literal
from deskmetrics.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from deskmetrics.schema import INCIDENT_BASE_COLUMNS, INCIDENT_COLUMNS


def incident_summary(staged: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds resolution timeframe and bucket, FCR, business hours, open age, time of day and weekend.

    Open age is measured against ``as_of``, so the table is rebuilt on each
    refresh.  Narrow: no shuffle.
    """
    hours = F.col("resolution_time_hours")
    days = C.days_open("current_state", "created_at", ntz_literal(as_of))
    out = staged.select(*INCIDENT_BASE_COLUMNS).select(
        "*",
        C.resolution_timeframe("created_at", "resolved_at").alias("resolution_timeframe"),
        C.resolution_time_bucket(hours).alias("resolution_time_bucket"),
        C.fcr_flag(hours, rules).alias("fcr_flag"),
        C.business_hours_flag("created_hour", "created_day_of_week", rules).alias(
            "created_during_business_hours"
        ),
        days.alias("days_open"),
    )
    out = out.select(
        "*",
        C.aging_bucket("days_open").alias("aging_bucket"),
        C.time_of_day("created_hour").alias("time_of_day_created"),
        C.weekend_flag("created_day_of_week", rules).alias("weekend_flag"),
    )
    return out.select(*INCIDENT_COLUMNS)
