"""Per-ticket classification rules as Column expressions.

Rules are tried in the order written and the first match wins; a comparison
with NULL never matches, which is why each chain states its NULL branch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmetrics import rules as R
from deskmetrics.rules import DEFAULT_RULES, Rules


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def priority_level(priority: Column | str) -> Column:
    priority = _c(priority)
    expr = None
    for raw, level, _rank in R.PRIORITY_LEVELS:
        expr = (F.when if expr is None else expr.when)(priority == F.lit(raw), F.lit(level))
    return expr.otherwise(F.lit(R.UNKNOWN_LEVEL))


def priority_rank(priority: Column | str) -> Column:
    priority = _c(priority)
    expr = None
    for raw, _level, rank in R.PRIORITY_LEVELS:
        expr = (F.when if expr is None else expr.when)(priority == F.lit(raw), F.lit(rank))
    return expr.otherwise(F.lit(R.UNKNOWN_RANK)).cast("int")


def sla_status(level: Column | str, hours: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Met within the level's target; Unknown when unresolved; otherwise Missed.

    An unknown priority with any duration is Missed, and a negative duration
    with a known priority is Met.
    """
    level, hours = _c(level), _c(hours)
    expr = None
    for name, target in rules.sla_targets:
        cond = (level == F.lit(name)) & (hours <= F.lit(float(target)))
        expr = (F.when if expr is None else expr.when)(cond, F.lit("Met"))
    return expr.when(hours.isNull(), F.lit("Unknown")).otherwise(F.lit("Missed"))


def sla_due_at(created: Column | str, priority: Column | str) -> Column:
    """When a ticket's SLA target is reached; NULL without a creation time or a target for its priority."""
    hours = dict(R.SLA_TARGET_HOURS)
    target = F.coalesce(*[F.when(_c(priority) == F.lit(raw), F.lit(hours[level])) for raw, level, _ in R.PRIORITY_LEVELS])
    return F.timestamp_add("HOUR", target, _c(created))


def business_days(hours: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    return _c(hours) / F.lit(rules.business_day_hours)


def day_of_week(ts: Column | str) -> Column:
    """Sunday = 0 ... Saturday = 6."""
    return (F.dayofweek(_c(ts)) - F.lit(1)).cast("int")


def resolution_timeframe(created: Column | str, resolved: Column | str) -> Column:
    created, resolved = _c(created), _c(resolved)
    return (
        F.when(F.to_date(created) == F.to_date(resolved), F.lit("Same Day"))
        .when(resolved.isNull(), F.lit(R.UNRESOLVED))
        .otherwise(F.lit("Multi-Day"))
    )


def resolution_time_bucket(hours: Column | str) -> Column:
    hours = _c(hours)
    expr = F.when(hours.isNull(), F.lit(R.UNRESOLVED))
    for bound, label in R.RESOLUTION_BUCKETS:
        expr = expr.when(hours <= F.lit(float(bound)), F.lit(label))
    return expr.otherwise(F.lit(R.RESOLUTION_BUCKET_OVER))


def fcr_flag(hours: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    return F.when(_c(hours) <= F.lit(rules.fcr_max_hours), F.lit("FCR")).otherwise(F.lit("Non-FCR"))


def business_hours_flag(hour: Column | str, dow: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    hour, dow = _c(hour), _c(dow)
    h0, h1 = rules.business_hours
    d0, d1 = rules.business_days
    inside = hour.between(h0, h1) & dow.between(d0, d1)
    return F.when(inside, F.lit("Business Hours")).otherwise(F.lit("Off Hours"))


def days_open(state: Column | str, created: Column | str, as_of: Column) -> Column:
    """Whole 24-hour periods since creation for open tickets, else NULL."""
    state, created = _c(state), _c(created)
    return F.when(
        state.isin(*R.OPEN_STATES), F.timestamp_diff("DAY", created, as_of)
    ).cast("int")


def aging_bucket(days: Column | str) -> Column:
    days = _c(days)
    expr = F.when(days.isNull(), F.lit(None).cast("string"))
    for bound, label in R.AGING_BUCKETS:
        expr = expr.when(days <= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(R.AGING_BUCKET_OVER))


def time_of_day(hour: Column | str) -> Column:
    hour = _c(hour)
    return (
        F.when(hour.between(6, 12), F.lit("Morning"))
        .when(hour.between(13, 18), F.lit("Afternoon"))
        .when(hour.between(19, 23), F.lit("Evening"))
        .otherwise(F.lit("Night"))
    )


def weekend_flag(dow: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    return F.when(_c(dow).isin(*rules.weekend_days), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def primary_specialization(counts: dict[str, Column]) -> Column:
    """Label of the largest count; ties go to the label listed first."""
    labels = list(counts)
    top = F.greatest(*[counts[k] for k in labels])
    expr = None
    for label in labels:
        expr = (F.when if expr is None else expr.when)(counts[label] == top, F.lit(label))
    return expr.otherwise(F.lit(labels[0]))


def performance_tier(sla: Column | str, fcr: Column | str, mean_hours: Column | str,
                     rules: Rules = DEFAULT_RULES) -> Column:
    """Tier from the rounded SLA and FCR rates and the mean hours; a NULL mean fails its tests."""
    sla, fcr, mean_hours = _c(sla), _c(fcr), _c(mean_hours)
    hs, hf, hm = rules.high_tier
    gs, gm = rules.good_tier
    return (
        F.when((sla >= hs) & (fcr >= hf) & (mean_hours <= hm), F.lit("High Performer"))
        .when((sla >= gs) & (mean_hours <= gm), F.lit("Good Performer"))
        .when(sla >= rules.average_tier_sla, F.lit("Average Performer"))
        .otherwise(F.lit("Needs Improvement"))
    )
