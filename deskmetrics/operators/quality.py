"""Data-quality checks: profiles, warnings on raw rows, declared assertions, reconciliation.

Each check is an aggregation, so it runs distributed and returns counts, never
the offending rows themselves (those have their own detail reports).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics import rules as R
from deskmetrics.functions import classify as C
from deskmetrics.functions.expressions import count_where, hours_between
from deskmetrics.rules import DEFAULT_RULES, Rules
from deskmetrics.schema import EXPORT_COLUMNS, RAW_COLUMNS

log = logging.getLogger(__name__)


# --- profiles and raw warnings -------------------------------------------------

def row_profile(df: DataFrame) -> DataFrame:
    """Row count and ordered column names, as the extract and load steps log them."""
    names = F.array(*[F.lit(c) for c in df.columns])
    return df.agg(F.count("*").alias("row_count")).select("row_count", names.alias("column_names"))


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL count per column, listing only columns that have any (empty text is not NULL)."""
    columns = columns or df.columns
    counts = df.agg(*[count_where(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns
    ])
    return counts.select(F.inline(pairs)).where(F.col("null_count") > 0)


def log_extract_profile(extract: DataFrame, sheet_rows: DataFrame, columns: list[str]) -> None:
    """Log the extract's row count and column names and the NULL count of every column
    that has any, from one aggregation over the sheet rows (hours are not profiled)."""
    found = sheet_rows.agg(
        F.count("*").alias("_rows"), *[count_where(F.col(c).isNull()).alias(c) for c in columns]
    ).first()
    log.info("extracted %d rows with columns %s", found["_rows"], extract.columns)
    for c in columns:
        if found[c]:
            log.info("column %s has %d NULL values", c, found[c])


def repeated_numbers(df: DataFrame, column: str = "inc_number") -> DataFrame:
    """Ticket numbers (NULL as one value) found on more than one row, with their row counts."""
    return df.groupBy(column).agg(F.count("*").alias("row_count")).where(F.col("row_count") > 1)


def duration_outlier(hours: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return (hours > F.lit(rules.outlier_max_hours)) | (hours < F.lit(0.0))


def raw_data_checks(extract: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: repeated ticket numbers (not surplus rows) and out-of-range durations."""
    duplicates = repeated_numbers(extract).agg(F.count("*")).scalar()
    return extract.agg(
        count_where(duration_outlier(F.col("resolution_time_hours"), rules)).alias("duration_outliers")
    ).select(duplicates.cast("long").alias("duplicate_numbers"), "duration_outliers")


def warn_on_raw_checks(row) -> None:
    """Warn (never fail) when the raw checks found anything."""
    if row["duplicate_numbers"]:
        log.warning("%d ticket numbers occur on more than one row", row["duplicate_numbers"])
    if row["duration_outliers"]:
        log.warning("%d rows have a resolution time below 0 or above the outlier limit",
                    row["duration_outliers"])


def duplicate_number_detail(extract: DataFrame) -> DataFrame:
    """Every repeated ticket number with its rows, files and exact copies.

    Three aggregations from fine to coarse keys: identical rows, then
    (number, file), then number.  Rows are told apart by a 256-bit digest, so
    no text is shuffled, and copies are counted map side before they move.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*RAW_COLUMNS), {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}), 256))
    identical = extract.groupBy("inc_number", "export_file", digest.alias("_row")).agg(F.count("*").alias("_copies"))
    per_file = identical.groupBy("inc_number", "export_file").agg(
        F.sum("_copies").alias("_rows"), F.count("*").alias("_distinct_rows")
    )
    per_number = per_file.groupBy("inc_number").agg(
        F.sum("_rows").cast("long").alias("row_count"),
        F.count("*").cast("long").alias("distinct_files"),
        F.sum("_distinct_rows").cast("long").alias("_distinct_rows"),
    )
    return per_number.where(F.col("row_count") > 1).select(
        "inc_number", "row_count", "distinct_files",
        (F.col("row_count") - F.col("_distinct_rows")).alias("exact_copies"),
    )


def domain_violations(raw: DataFrame) -> DataFrame:
    """Each non-NULL out-of-domain category, priority and state value with its row count."""
    domains = {
        "inc_category": R.CATEGORY_DOMAIN,
        "inc_priority": R.PRIORITY_DOMAIN,
        "inc_state": R.STATE_DOMAIN,
    }
    elems = F.array(*[
        F.when(F.col(c).isNotNull() & ~F.col(c).isin(*values),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, values in domains.items()
    ])
    bad = raw.select(F.explode(F.filter(elems, lambda e: e.isNotNull())).alias("_e"))
    return bad.groupBy(F.col("_e.column_name").alias("column_name"), F.col("_e.value").alias("value")).agg(
        F.count("*").alias("rows")
    )


# --- declared assertions --------------------------------------------------------

@dataclass(frozen=True)
class Assertion:
    table: str
    column: str
    rule: str  # not_null | unique | accepted_values | expression
    values: tuple = ()
    expression: str | None = None  # SQL predicate that must hold; NULL passes


def _between(column: str, lo: float, hi: float) -> str:
    return f"{column} >= {lo} AND {column} <= {hi}"


def declared_assertions(rules: Rules = DEFAULT_RULES) -> list[Assertion]:
    """The 36 assertions declared on the raw, staged, incident, daily and group tables."""
    A = Assertion
    raw = [A("raw", c, "not_null") for c in
           ("inc_number", "inc_sys_created_on", "inc_category", "inc_priority", "inc_state")]
    raw += [
        A("raw", "inc_number", "unique"),
        A("raw", "inc_category", "accepted_values", R.CATEGORY_DOMAIN),
        A("raw", "inc_priority", "accepted_values", R.PRIORITY_DOMAIN),
        A("raw", "inc_state", "accepted_values", R.STATE_DOMAIN),
        A("raw", "resolution_time_hours", "expression", expression="resolution_time_hours >= 0"),
    ]
    staged = [A("staged", c, "not_null") for c in
              ("incident_number", "priority_level", "category", "current_state", "created_at")]
    staged += [
        A("staged", "incident_number", "unique"),
        A("staged", "priority_level", "accepted_values", R.LEVEL_NAMES),
        A("staged", "sla_status", "accepted_values", R.SLA_LABELS),
        A("staged", "resolution_time_hours", "expression", expression="resolution_time_hours >= 0"),
    ]
    incidents = [
        A("incidents", "incident_number", "not_null"),
        A("incidents", "incident_number", "unique"),
        A("incidents", "resolution_timeframe", "accepted_values", R.TIMEFRAME_LABELS),
        A("incidents", "fcr_flag", "accepted_values", R.FCR_LABELS),
        A("incidents", "aging_bucket", "accepted_values",
          tuple(label for _b, label in R.AGING_BUCKETS) + (R.AGING_BUCKET_OVER,)),
    ]
    daily = [
        A("daily", "created_date", "not_null"),
        A("daily", "total_incidents", "not_null"),
        A("daily", "created_date", "unique"),
        A("daily", "total_incidents", "expression", expression="total_incidents >= 0"),
        A("daily", "sla_compliance_pct", "expression", expression=_between("sla_compliance_pct", 0, 100)),
        A("daily", "closure_rate_pct", "expression", expression=_between("closure_rate_pct", 0, 100)),
    ]
    groups = [
        A("groups", "assignment_group", "not_null"),
        A("groups", "total_assigned_incidents", "not_null"),
        A("groups", "assignment_group", "unique"),
        A("groups", "performance_tier", "accepted_values", R.TIER_LABELS),
        A("groups", "total_assigned_incidents", "expression",
          expression=f"total_assigned_incidents >= {rules.min_group_rows}"),
        A("groups", "sla_compliance_pct", "expression", expression=_between("sla_compliance_pct", 0, 100)),
    ]
    return raw + staged + incidents + daily + groups


def check_not_null(df: DataFrame, column: str) -> Column:
    """Aggregate: NULL rows."""
    return count_where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, columns: dict[str, tuple]) -> DataFrame:
    """One row: per column, its distinct non-NULL values outside the accepted ones, all from one pass.

    Only values outside are shuffled.
    """
    outside = F.array(*[F.when(~F.col(c).isin(*values), F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
                        for c, values in columns.items()])
    found = df.select(F.explode(F.filter(outside, lambda e: e.isNotNull())).alias("e")).select("e.*").distinct()
    return found.agg(*[count_where(F.col("column") == F.lit(c)).alias(c) for c in columns])


def check_expression(df: DataFrame, predicate: str) -> Column:
    """Aggregate: rows where the predicate is false (NULL passes)."""
    return count_where(~F.coalesce(F.expr(predicate), F.lit(True)))


def check_unique(df: DataFrame, column: str) -> Column:
    """Scalar subquery: distinct non-NULL values found on more than one row."""
    c = F.col(column)
    repeated = df.where(c.isNotNull()).groupBy(c).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    return repeated.agg(F.count("*")).scalar()


def quality_report(tables: dict[str, DataFrame], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per assertion: (table_name, column_name, rule, failures, passed).

    Per table, all row-level checks share one aggregation and all accepted
    values another; each uniqueness check is one more.
    """
    by_table: dict[str, dict[str, list[Assertion]]] = {}
    for a in declared_assertions(rules):
        kind = a.rule if a.rule in ("unique", "accepted_values") else "row"
        by_table.setdefault(a.table, {}).setdefault(kind, []).append(a)
    parts = []
    for table, kinds in by_table.items():
        df = tables[table]
        for kind, checks in kinds.items():
            if kind == "accepted_values":
                counts = check_accepted_values(df, {a.column: a.values for a in checks}).toDF(*map(str, range(len(checks))))
            elif kind == "unique":
                counts = df.sparkSession.range(1).select(*[check_unique(df, a.column).alias(str(i)) for i, a in enumerate(checks)])
            else:
                counts = df.agg(*[(check_not_null(df, a.column) if a.rule == "not_null" else check_expression(df, a.expression))
                                  .alias(str(i)) for i, a in enumerate(checks)])
            parts.append(counts.select(F.inline(F.array(*[
                F.struct(F.lit(a.table).alias("table_name"), F.lit(a.column).alias("column_name"), F.lit(a.rule).alias("rule"),
                         F.col(str(i)).cast("long").alias("failures")) for i, a in enumerate(checks)]))))
    return reduce(DataFrame.unionByName, parts).select("*", (F.col("failures") == 0).alias("passed"))


class QualityError(RuntimeError):
    pass


def enforce(report_rows, strict: bool) -> None:
    """In strict mode a failed assertion fails the run; otherwise failures are logged."""
    failed = [r for r in report_rows if not r["passed"]]
    for r in failed:
        log.warning("assertion failed: %s.%s %s (%d)", r["table_name"], r["column_name"], r["rule"], r["failures"])
    if strict and failed:
        raise QualityError(f"{len(failed)} data-quality assertions failed")


# --- cross-table checks ---------------------------------------------------------

def reconcile_counts(staged: DataFrame, incidents: DataFrame, daily: DataFrame, groups: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Row counts that must agree between the tables of one refresh."""
    named = incidents.where(F.col("assignment_group").isNotNull()).groupBy("assignment_group").agg(
        F.count("*").alias("_n")
    ).where(F.col("_n") >= rules.min_group_rows)
    incident_rows = incidents.agg(F.count("*")).scalar()
    daily_total = daily.agg(F.sum("total_incidents").cast("long")).scalar()
    named_rows = named.agg(F.sum("_n").cast("long")).scalar()
    groups_total = groups.agg(F.sum("total_assigned_incidents").cast("long")).scalar()
    out = staged.agg(F.count("*").alias("staged_rows")).select(
        "staged_rows",
        incident_rows.alias("incident_rows"),
        F.coalesce(daily_total, F.lit(0).cast("long")).alias("daily_total"),
        F.coalesce(named_rows, F.lit(0).cast("long")).alias("named_group_rows"),
        F.coalesce(groups_total, F.lit(0).cast("long")).alias("groups_total"),
    )
    match = (
        (F.col("staged_rows") == F.col("incident_rows"))
        & (F.col("incident_rows") == F.col("daily_total"))
        & (F.col("named_group_rows") == F.col("groups_total"))
    )
    return out.select("*", match.alias("counts_match"))


def validate_sla(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Staged rows whose stored SLA status differs from one recomputed from their times."""
    recomputed = C.sla_status("priority_level", hours_between("created_at", "resolved_at"), rules)
    return staged.agg(
        F.count("*").alias("rows_checked"),
        count_where(~F.col("sla_status").eqNullSafe(recomputed)).alias("mismatches"),
    )


EXTRACT_PROFILE_COLUMNS = ["export_file"] + EXPORT_COLUMNS
