"""The whole daily refresh as one Spark application.

extract → CSV hand-off → raw table (full replace) → raw checks (warn only)
→ staged view → incident table → daily and group tables → quality report.

The incident table is written once and read back, so the two roll-ups and
the checks start from stored Parquet instead of recomputing the staging
chain; everything else is lazy DataFrame composition that Catalyst plans as
a whole.  Assertions run after publishing; only ``strict`` runs fail on them.
"""

from __future__ import annotations

import logging
import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deskmetrics.operators import quality as Q
from deskmetrics.operators.daily import daily_kpis
from deskmetrics.operators.groups import group_performance
from deskmetrics.operators.staging import stage_incidents
from deskmetrics.operators.summary import incident_summary
from deskmetrics.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from deskmetrics.sources.exports import extract_exports, raw_sheet_rows
from deskmetrics.sources.handoff import load_raw, replace_table

log = logging.getLogger(__name__)

STAGED_VIEW = "staged_incidents"


def daily_refresh(spark: SparkSession, rows: DataFrame, out: str, as_of: datetime = DEFAULT_AS_OF,
                  rules: Rules = DEFAULT_RULES, strict: bool = False) -> DataFrame:
    """Rebuild every table under ``out`` from workbook sheet rows; returns the quality report."""
    extract = extract_exports(rows)
    Q.log_extract_profile(extract, raw_sheet_rows(rows), Q.EXTRACT_PROFILE_COLUMNS)

    raw = load_raw(spark, extract, os.path.join(out, "handoff"), os.path.join(out, "raw"))
    Q.warn_on_raw_checks(Q.raw_data_checks(raw, rules).first())

    staged = stage_incidents(raw, as_of, rules)
    staged.createOrReplaceTempView(STAGED_VIEW)
    incidents = replace_table(incident_summary(staged, as_of, rules), os.path.join(out, "incidents"))
    daily = replace_table(daily_kpis(incidents, as_of), os.path.join(out, "daily"))
    groups = replace_table(group_performance(incidents, as_of, rules), os.path.join(out, "groups"))

    report = Q.quality_report(
        {"raw": raw, "staged": staged, "incidents": incidents, "daily": daily, "groups": groups}, rules
    )
    stored = replace_table(report, os.path.join(out, "quality_report"))
    Q.enforce(stored.collect(), strict)
    return stored
