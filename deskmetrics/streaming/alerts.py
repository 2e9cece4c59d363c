"""Alerts for tickets that pass their SLA target, kept current while export snapshots stream in.

The stream's state holds every ticket's snapshots.  Whenever one arrives, the
ticket's first breach is worked out anew, also when it still lies ahead: an
alert is scheduled, and the next run after its time raises it without another
row of the ticket.  A late file that disproves a breach replaces or removes
the scheduled alert.  Each run also stores notices, one for every alert that
it raises, corrects or withdraws; a run that stopped half-way is repeated
with the same notices.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmetrics.functions.classify import sla_due_at
from deskmetrics.functions.expressions import is_open, ntz_literal
from deskmetrics.rules import DEFAULT_AS_OF
from deskmetrics.sources.batches import BatchLedger
from deskmetrics.sources.exports import raw_sheet_rows
from deskmetrics.sources.handoff import current_table, replace_table
from deskmetrics.streaming.tickets import latest_per_key, read_changelog, read_stream, run_to_changelog

ALERT = ["inc_assignment_group", "inc_priority", "due_at", "alerted_at"]


def first_breach(snapshots: Column) -> Column:
    """The first time at which the snapshot valid then is open and past its target; NULL if there is none.

    ``snapshots`` is ordered by export time.  Each one is valid until the next.
    """
    def judged(snapshot: Column, k: Column) -> Column:
        alerted_at = F.greatest(snapshot["exported_at"], snapshot["due_at"])
        until = F.get(snapshots, k + 1)["exported_at"]
        breach = snapshot["open"] & snapshot["due_at"].isNotNull() & (until.isNull() | (alerted_at < until))
        return F.when(breach, F.struct(*(snapshot[c].alias(c) for c in ALERT[:3]), alerted_at.alias("alerted_at")))

    return F.get(F.filter(F.transform(snapshots, judged), lambda breach: breach.isNotNull()), F.lit(0))


def scheduled_alerts(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The alert of every ticket, which may lie ahead; its columns are NULL for tickets without one."""
    known = raw_sheet_rows(rows).where("inc_number is not null").join(
        files.select(F.col("file_name").alias("export_file"), "exported_at"), "export_file")
    snapshot = F.struct("exported_at", "export_file", is_open("inc_state").alias("open"),
                        sla_due_at("inc_sys_created_on", "inc_priority").alias("due_at"), "inc_priority", "inc_assignment_group")
    seen = known.select("inc_number", snapshot.alias("snapshot")).groupBy("inc_number").agg(F.array_sort(F.collect_set("snapshot")).alias("snapshots"))
    return seen.select("inc_number", first_breach(F.col("snapshots")).alias("alert")).select("inc_number", *(f"alert.{c}" for c in ALERT))


def notices(before: DataFrame | None, alerts: DataFrame) -> DataFrame:
    """What a run has to tell: every alert that is new, differs from ``before`` or is gone, with the kind of notice."""
    before = alerts.limit(0) if before is None else before
    old = before.select("inc_number", F.struct(*ALERT).alias("old"))
    both = alerts.select("inc_number", F.struct(*ALERT).alias("new")).join(old, "inc_number", "full")
    kind = F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn").otherwise("corrected")
    return both.where(~F.col("new").eqNullSafe(F.col("old"))).select("inc_number", kind.alias("notice"), F.coalesce("new", "old").alias("alert")).select(
        "inc_number", "notice", "alert.*")


def sla_breach_alerts(spark: SparkSession, source: str, schema: StructType, files: DataFrame, root: str,
                      as_of: datetime = DEFAULT_AS_OF, max_files: int | None = None) -> DataFrame:
    """Process the rows that have arrived, then raise the alerts whose time has come by ``as_of``."""
    changes, stored = os.path.join(root, "changes"), os.path.join(root, "alerts")
    run_to_changelog(scheduled_alerts(read_stream(spark, source, schema, max_files), files), changes, os.path.join(root, "checkpoint"))
    alerts = latest_per_key(read_changelog(spark, changes), ["inc_number"]).where(F.col("alerted_at") <= ntz_literal(as_of))
    run = BatchLedger(spark, stored).next_id()
    notices(current_table(spark, stored), alerts).write.mode("overwrite").parquet(os.path.join(root, "notices", f"run={run}"))
    return replace_table(alerts, stored).select("inc_number", *ALERT)
