"""Business rules: value domains, SLA targets, bucket edges and labels.

Every label and threshold a report depends on lives here, so a desk with
other targets changes one object instead of the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

# Reporting time of a refresh when a caller gives none: the day after the
# last export window closes.
DEFAULT_AS_OF = datetime(2024, 7, 1, 0, 0, 0)

# Accepted values of the raw export columns.
CATEGORY_DOMAIN = (
    "Software", "Hardware-Infrastructure", "Workstation", "Finance", "Network",
    "Business Service", "Collaboration", "Facilities", "Hardware",
)
PRIORITY_DOMAIN = ("1 - Critical", "2 - High", "3 - Moderate", "4 - Low")
STATE_DOMAIN = ("New", "In Progress", "On Hold", "Closed", "Canceled")

# Raw priority string -> (level, rank); anything else is Unknown / 999.
PRIORITY_LEVELS = (
    ("1 - Critical", "Critical", 1),
    ("2 - High", "High", 2),
    ("3 - Moderate", "Moderate", 3),
    ("4 - Low", "Low", 4),
)
UNKNOWN_LEVEL = "Unknown"
UNKNOWN_RANK = 999
LEVEL_NAMES = ("Critical", "High", "Moderate", "Low", "Unknown")

# SLA resolution targets in hours per priority level.
SLA_TARGET_HOURS = (("Critical", 4), ("High", 24), ("Moderate", 72), ("Low", 168))

OPEN_STATES = ("New", "In Progress", "On Hold")
CLOSED_STATE = "Closed"

# Category columns of the daily and group roll-ups: (category value, column prefix, specialization label).
TRACKED_CATEGORIES = (
    ("Software", "software", "Software"),
    ("Hardware-Infrastructure", "hardware", "Hardware"),
    ("Workstation", "workstation", "Workstation"),
    ("Network", "network", "Network"),
)

# Close codes counted per support group: (close code, output column).
TRACKED_CLOSE_CODES = (
    ("Other not on list", "other_close_code"),
    ("User Education and Training", "training_close_code"),
    ("Configuration Change", "config_change_close_code"),
    ("No Fault Found", "no_fault_close_code"),
)

# Resolution-time buckets: upper bound in hours (inclusive) -> label.
RESOLUTION_BUCKETS = (
    (1, "≤ 1 hour"),
    (4, "1-4 hours"),
    (24, "4-24 hours"),
    (72, "1-3 days"),
    (168, "3-7 days"),
)
RESOLUTION_BUCKET_OVER = "> 1 week"
UNRESOLVED = "Unresolved"

# Aging buckets of open tickets: upper bound in days (inclusive) -> label.
AGING_BUCKETS = (
    (1, "New (≤ 1 day)"),
    (7, "Recent (1-7 days)"),
    (30, "Aging (1-4 weeks)"),
)
AGING_BUCKET_OVER = "Critical Age (> 30 days)"

TIMEFRAME_LABELS = ("Same Day", "Multi-Day", "Unresolved")
FCR_LABELS = ("FCR", "Non-FCR")
SLA_LABELS = ("Met", "Missed", "Unknown")
TIER_LABELS = ("High Performer", "Good Performer", "Average Performer", "Needs Improvement")


@dataclass(frozen=True)
class Rules:
    """Tunable thresholds; defaults are the desk's published targets."""

    fcr_max_hours: float = 1.0
    business_hours: tuple[int, int] = (9, 17)
    business_days: tuple[int, int] = (1, 5)
    weekend_days: tuple[int, ...] = (0, 6)
    business_day_hours: float = 8.0
    min_group_rows: int = 5
    outlier_max_hours: float = 720.0
    # (sla >=, fcr >=, mean hours <=) for the two top tiers, sla >= for the third.
    high_tier: tuple[float, float, float] = (90.0, 20.0, 48.0)
    good_tier: tuple[float, float] = (80.0, 72.0)
    average_tier_sla: float = 70.0
    dashboard_days: int = 30
    dashboard_weeks: int = 12
    histogram_bins: int = 25
    top_groups: int = 10
    sla_targets: tuple = field(default=SLA_TARGET_HOURS)


DEFAULT_RULES = Rules()
