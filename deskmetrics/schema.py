"""Column layouts of the raw, staged and derived ticket tables."""

from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 15 columns of a ticket-system export, in export order.
EXPORT_COLUMNS = [
    "inc_business_service",
    "inc_category",
    "inc_number",
    "inc_priority",
    "inc_sla_due",
    "inc_sys_created_on",
    "inc_resolved_at",
    "inc_assigned_to",
    "inc_state",
    "inc_cmdb_ci",
    "inc_caller_id",
    "inc_short_description",
    "inc_assignment_group",
    "inc_close_code",
    "inc_close_notes",
]

TIME_COLUMNS = ["inc_sys_created_on", "inc_resolved_at"]
TEXT_COLUMNS = [c for c in EXPORT_COLUMNS if c not in TIME_COLUMNS]

# Raw table: lineage column, the export columns, and the elapsed hours added at extract.
RAW_COLUMNS = ["export_file"] + EXPORT_COLUMNS + ["resolution_time_hours"]


def _field(name: str) -> StructField:
    if name in TIME_COLUMNS:
        return StructField(name, TimestampNTZType(), True)
    if name == "resolution_time_hours":
        return StructField(name, DoubleType(), True)
    return StructField(name, StringType(), True)


EXPORT_SCHEMA = StructType([_field(c) for c in EXPORT_COLUMNS])
RAW_SCHEMA = StructType([_field(c) for c in RAW_COLUMNS])

STAGED_COLUMNS = [
    "incident_number", "business_service", "category", "current_state",
    "priority_level", "priority_rank", "sla_due", "created_at", "resolved_at",
    "assigned_to", "assignment_group", "caller_id", "configuration_item",
    "short_description", "close_code", "close_notes", "resolution_time_hours",
    "resolution_time_business_days", "sla_status", "created_date", "created_year",
    "created_month", "created_week", "created_day_of_week", "created_hour",
    "refreshed_at",
]

# The incident table keeps these staged columns, in this order, then adds its classes.
INCIDENT_BASE_COLUMNS = [
    "incident_number", "category", "priority_level", "priority_rank",
    "current_state", "assignment_group", "assigned_to", "business_service",
    "close_code", "created_at", "resolved_at", "resolution_time_hours",
    "resolution_time_business_days", "sla_status", "created_date", "created_year",
    "created_month", "created_week", "created_day_of_week", "created_hour",
]
INCIDENT_COLUMNS = INCIDENT_BASE_COLUMNS + [
    "resolution_timeframe", "resolution_time_bucket", "fcr_flag",
    "created_during_business_hours", "days_open", "aging_bucket",
    "time_of_day_created", "weekend_flag",
]
