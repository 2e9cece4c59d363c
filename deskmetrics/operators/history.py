"""Ticket history across export snapshots.

A ticket is exported again in every later file it appears in, so each
(ticket number, file) pair is one snapshot, dated by the file's
``exported_at``.  Exact copies inside a file collapse; if one file holds
differing rows for a number, one of them is kept (deterministically).

Per-ticket ordering uses windows partitioned by ticket number, so a window
holds one ticket's snapshots — at most one per delivered file — never a
large group.  Day-level results are built from per-ticket change events
(+1/-1 on the day a state starts or ends) summed per day, so the history
never pairs every ticket with every day.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics import rules as R
from deskmetrics.functions.classify import priority_level, sla_due_at, sla_status
from deskmetrics.functions.expressions import count_where, hours_between, is_closed, ntz_literal, pct
from deskmetrics.schema import EXPORT_COLUMNS
from deskmetrics.sources.exports import raw_sheet_rows

SNAPSHOT_COLUMNS = [c for c in EXPORT_COLUMNS if c != "inc_number"]


def _manifest(files: DataFrame) -> DataFrame:
    return files.select(F.col("file_name").alias("export_file"), "exported_at")


def ticket_snapshots(rows: DataFrame, files: DataFrame, columns: list[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """One row per (ticket number, file): ``columns`` of the snapshot, with its row count in that file.

    Rows are collapsed per (number, file) before the manifest join, so copies
    and large files are reduced map side before anything is shuffled.
    """
    known = raw_sheet_rows(rows).where(F.col("inc_number").isNotNull())
    per_file = known.groupBy("inc_number", "export_file").agg(
        F.max(F.struct(*[F.col(c) for c in columns])).alias("_s"),
        F.count("*").alias("_rows"),
    )
    return per_file.join(_manifest(files), "export_file", "inner").select(
        "inc_number", "export_file", "exported_at", "_rows", "_s.*"
    )


def snapshot_order() -> Window:
    return Window.partitionBy("inc_number").orderBy(F.col("exported_at").asc(), F.col("export_file").asc())


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def current_tickets(rows: DataFrame, files: DataFrame, columns: list[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """One current row per ticket number: the snapshot of the latest export wins.

    Ties on ``exported_at`` go to the larger file name.  One aggregation per
    number, so rows are shuffled once and late-delivered older files can never
    overwrite newer states, whatever the processing order.
    """
    known = raw_sheet_rows(rows).where(F.col("inc_number").isNotNull())
    return known.join(_manifest(files), "export_file").groupBy("inc_number").agg(
        F.max(F.struct("exported_at", "export_file", F.struct(*columns).alias("_s"))).alias("_w"),
        F.count("*").alias("snapshot_count"),
    ).select("inc_number", "_w._s.*", "_w.export_file", "_w.exported_at", "snapshot_count")


CURRENT_COLUMNS = ["inc_number"] + SNAPSHOT_COLUMNS + ["export_file", "exported_at", "snapshot_count"]


def merge_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch's current rows into a stored current table (same layout).

    The newer snapshot wins per number and snapshot counts add up, so merging
    batches in any order gives the same table as one pass over all rows.
    """
    if current is None:
        return batch.select(*CURRENT_COLUMNS)
    both = current.select(*CURRENT_COLUMNS).unionByName(batch.select(*CURRENT_COLUMNS))
    return both.groupBy("inc_number").agg(
        F.max_by(
            F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS], "export_file", "exported_at"),
            F.struct("exported_at", "export_file"),
        ).alias("_w"),
        F.sum("snapshot_count").cast("long").alias("snapshot_count"),
    ).select("inc_number", "_w.*", "snapshot_count")


def ticket_history_summary(rows: DataFrame, files: DataFrame) -> DataFrame:
    """First and last sighting and state, state and group changes, and reopening per ticket."""
    snaps = ticket_snapshots(rows, files, ["inc_state", "inc_assignment_group"])
    w = snapshot_order()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    closed = F.coalesce(F.col("inc_state") == F.lit(R.CLOSED_STATE), F.lit(False))
    open_ = F.coalesce(F.col("inc_state").isin(*R.OPEN_STATES), F.lit(False))
    marked = snaps.select(
        "inc_number", "exported_at", "export_file", "inc_state",
        F.when(F.lag("inc_number").over(w).isNotNull(),
               _differs(F.col("inc_state"), F.lag("inc_state").over(w))).alias("_state_change"),
        F.when(F.lag("inc_number").over(w).isNotNull(),
               _differs(F.col("inc_assignment_group"), F.lag("inc_assignment_group").over(w))).alias(
            "_group_change"),
        (open_ & F.coalesce(F.max(closed.cast("int")).over(before) == 1, F.lit(False))).alias("_reopen"),
    )
    order_key = F.struct("exported_at", "export_file")
    return marked.groupBy("inc_number").agg(
        F.count("*").alias("snapshots"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        F.min_by("inc_state", order_key).alias("first_state"),
        F.max_by("inc_state", order_key).alias("last_state"),
        F.count_if(F.coalesce(F.col("_state_change"), F.lit(False))).cast("long").alias("state_changes"),
        F.count_if(F.coalesce(F.col("_group_change"), F.lit(False))).cast("long").alias("group_changes"),
        F.max(F.col("_reopen")).alias("reopened"),
    )


def group_reassignment_flows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Hand-overs between groups in consecutive snapshots (NULL counts as a group)."""
    snaps = ticket_snapshots(rows, files, ["inc_assignment_group"])
    w = snapshot_order()
    pairs = snaps.select(
        "inc_number",
        F.lag("inc_assignment_group").over(w).alias("from_group"),
        F.col("inc_assignment_group").alias("to_group"),
        F.lag("inc_number").over(w).isNotNull().alias("_has_prev"),
    ).where(F.col("_has_prev") & _differs(F.col("from_group"), F.col("to_group")))
    return pairs.groupBy("from_group", "to_group").agg(
        F.count("*").alias("handovers"), F.count_distinct("inc_number").alias("tickets")
    )


def ticket_version_history(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Versions of each ticket: runs of consecutive snapshots that are equal in every column."""
    w = snapshot_order()
    content = F.struct(*SNAPSHOT_COLUMNS)
    starts = ticket_snapshots(rows, files).withColumn(
        "_new", F.lag("exported_at").over(w).isNull() | _differs(content, F.lag(content).over(w))).where("_new")
    return starts.select(
        "inc_number", F.row_number().over(w).cast("long").alias("version"), *SNAPSHOT_COLUMNS,
        F.col("exported_at").alias("valid_from"), F.lead("exported_at").over(w).alias("valid_to"))


def reopen_rate_by_group(rows: DataFrame, updates: DataFrame, files: DataFrame) -> DataFrame:
    """Tickets, reopened tickets and mean hours to reopen per support group.

    ``updates`` are further snapshots (number, state, group, file).  A ticket
    is reopened when an open snapshot follows its first closed one; it counts
    for the group of that closed snapshot, else for that of its newest one.
    """
    columns = ["inc_number", "export_file", "inc_state", "inc_assignment_group"]
    seen = raw_sheet_rows(rows).select(*columns).unionByName(updates.select(*columns)).where(F.col("inc_number").isNotNull())
    per_file = seen.groupBy("inc_number", "export_file").agg(F.max(F.struct("inc_state", "inc_assignment_group")).alias("_s"))
    snaps = per_file.join(_manifest(files), "export_file").select("inc_number", "export_file", "exported_at", "_s.*")
    order = F.struct("exported_at", "export_file")
    closed = F.when(F.col("inc_state") == F.lit(R.CLOSED_STATE), order)
    marked = snaps.withColumn("_closed", F.min(closed).over(Window.partitionBy("inc_number")))
    follows = F.col("inc_state").isin(*R.OPEN_STATES) & (order > F.col("_closed"))
    tickets = marked.groupBy("inc_number").agg(
        F.max_by("inc_assignment_group", F.struct((order == F.col("_closed")).alias("first_closed"), order.alias("o"))).alias("_by_closed"),
        F.max_by("inc_assignment_group", order).alias("_newest"),
        F.first("_closed").alias("_closed"),
        F.min(F.when(follows, F.col("exported_at"))).alias("_reopened"),
    ).select(
        F.when(F.col("_closed").isNull(), F.col("_newest")).otherwise(F.col("_by_closed")).alias("inc_assignment_group"),
        "_reopened", hours_between("_closed.exported_at", "_reopened").alias("_hours"))
    return tickets.groupBy("inc_assignment_group").agg(
        F.count("*").alias("tickets"), F.count("_reopened").alias("reopened_tickets"), F.avg("_hours").alias("mean_hours_to_reopen"),
    ).select("inc_assignment_group", "tickets", "reopened_tickets", pct("reopened_tickets", "tickets").alias("reopen_rate_pct"),
             "mean_hours_to_reopen")


def sla_breach_forecast(current: DataFrame, as_of: datetime = R.DEFAULT_AS_OF) -> DataFrame:
    """Open tickets with an SLA target, ranked within their group by the hours left; negative once breached.

    A group is ranked day by day: the rank within a day is added to the number
    of tickets due earlier, so no task sorts a whole group.
    """
    due = sla_due_at("inc_sys_created_on", "inc_priority")
    left = current.where(F.col("inc_state").isin(*R.OPEN_STATES)).select(
        "inc_assignment_group", "inc_number", "inc_priority", due.alias("due_at"),
        hours_between(ntz_literal(as_of), due).alias("hours_left"),
    ).where(F.col("due_at").isNotNull()).withColumn("_day", F.floor(F.col("hours_left") / 24))
    earlier = Window.partitionBy("_group").orderBy("_due_day").rowsBetween(Window.unboundedPreceding, -1)
    days = left.groupBy(F.col("inc_assignment_group").alias("_group"), F.col("_day").alias("_due_day")).agg(
        F.count("*").alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    ranked = left.withColumn("_rank", F.row_number().over(
        Window.partitionBy("inc_assignment_group", "_day").orderBy("hours_left", "inc_number")))
    return ranked.join(days, F.col("inc_assignment_group").eqNullSafe(F.col("_group")) & (F.col("_day") == F.col("_due_day"))).select(
        "inc_assignment_group", (F.col("_before") + F.col("_rank")).cast("long").alias("group_rank"), "inc_number",
        "inc_priority", "due_at", "hours_left")


def daily_kpi_restatements(rows: DataFrame, files: DataFrame, as_of: datetime = R.DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Each creation date's volume, closure and SLA rates as known ``days`` days later and as known at ``as_of``.

    A snapshot counts for its own creation date only, so whether it was the
    newest one at either moment shows from its ticket's next snapshot.
    """
    w = snapshot_order()
    snaps = ticket_snapshots(rows, files, ["inc_sys_created_on", "inc_resolved_at", "inc_state", "inc_priority"])
    valid = snaps.withColumn("next_at", F.lead("exported_at").over(w)).where("inc_sys_created_on is not null").select(
        F.to_date("inc_sys_created_on").alias("created_date"), "exported_at", "next_at", is_closed("inc_state").alias("closed"),
        sla_status(priority_level("inc_priority"), hours_between("inc_sys_created_on", "inc_resolved_at")).alias("sla"))

    def known_at(moment: Column) -> Column:
        return (F.col("exported_at") <= moment) & (F.col("next_at").isNull() | (F.col("next_at") > moment))

    first_report = F.date_add("created_date", days).cast("timestamp_ntz")
    counts = [count.alias(f"{name}_{what}") for name, known in (("first", known_at(first_report)), ("latest", known_at(ntz_literal(as_of))))
              for what, count in (("tickets", count_where(known)), ("closed", count_where(known & F.col("closed"))),
                                  ("met", count_where(known & (F.col("sla") == "Met"))), ("applicable", count_where(known & (F.col("sla") != "Unknown"))))]
    daily = valid.where(first_report <= ntz_literal(as_of)).groupBy("created_date").agg(*counts).where("latest_tickets > 0")
    return daily.select(
        "created_date", "first_tickets", "latest_tickets",
        pct("first_closed", "first_tickets").alias("first_closure_rate_pct"), pct("latest_closed", "latest_tickets").alias("latest_closure_rate_pct"),
        pct("first_met", "first_applicable").alias("first_sla_compliance_pct"), pct("latest_met", "latest_applicable").alias("latest_sla_compliance_pct"))


def first_export_lag(rows: DataFrame, files: DataFrame) -> DataFrame:
    """How long after creation each ticket first appeared in an export."""
    known = raw_sheet_rows(rows).where(F.col("inc_number").isNotNull())
    per_file = known.groupBy("inc_number", "export_file").agg(F.min("inc_sys_created_on").alias("_created"))
    out = per_file.join(_manifest(files), "export_file", "inner").groupBy("inc_number").agg(
        F.min("_created").alias("created_at"),
        F.min("exported_at").alias("first_exported_at"),
    )
    return out.select("*", hours_between("created_at", "first_exported_at").alias("lag_hours"))


def backlog_history(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Tickets seen and tickets open per calendar day, from each ticket's newest snapshot by that day.

    A snapshot is the newest on the days from its export date up to the day
    before the next snapshot's export date.  Each ticket contributes +1 on
    the day it is first seen, and +1/-1 on the days an open snapshot starts
    and stops being its newest.  Summing events per day and a running sum
    over the calendar (one row per day) gives both counts.
    """
    snaps = ticket_snapshots(rows, files, ["inc_state"])
    w = snapshot_order()
    day = F.to_date("exported_at")
    staged = snaps.select(
        "inc_number",
        day.alias("_start"),
        F.lead(day).over(w).alias("_end"),
        F.row_number().over(w).alias("_seq"),
        F.coalesce(F.col("inc_state").isin(*R.OPEN_STATES), F.lit(False)).alias("_open"),
    )
    effective = F.col("_end").isNull() | (F.col("_start") < F.col("_end"))
    events = staged.where(effective | (F.col("_seq") == 1)).select(
        F.explode(F.array(
            F.struct(F.col("_start").alias("day"),
                     F.when(F.col("_seq") == 1, 1).otherwise(0).alias("seen"),
                     F.when(F.col("_open") & effective, 1).otherwise(0).alias("open")),
            F.struct(F.col("_end").alias("day"), F.lit(0).alias("seen"),
                     F.when(F.col("_open") & effective, -1).otherwise(0).alias("open")),
        )).alias("e")
    ).where(F.col("e.day").isNotNull() & ((F.col("e.seen") != 0) | (F.col("e.open") != 0)))
    per_day = events.groupBy(F.col("e.day").alias("snapshot_date")).agg(
        F.sum("e.seen").cast("long").alias("_seen"), F.sum("e.open").cast("long").alias("_open")
    )
    span = files.agg(F.min(F.to_date("exported_at")).alias("a"), F.max(F.to_date("exported_at")).alias("b"))
    calendar = span.select(F.explode(F.sequence("a", "b")).alias("snapshot_date"))
    running = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(per_day, "snapshot_date", "left").select(
        "snapshot_date",
        F.coalesce(F.sum("_seen").over(running), F.lit(0)).cast("long").alias("tickets_seen"),
        F.coalesce(F.sum("_open").over(running), F.lit(0)).cast("long").alias("open_tickets"),
    )


def export_manifest_check(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Each delivered file against its manifest: rows found vs declared, delay and delivery order.

    A file is delivered out of order when another file of the same source
    system was exported strictly later but delivered strictly earlier.  The
    earliest delivery among later exports is found in two levels — per export
    day, then within a day — so no window holds a whole source system.
    """
    counts = rows.groupBy("export_file").agg(
        F.count_if(F.col("sheet_name") == F.lit("Raw Data")).cast("long").alias("raw_data_rows"),
        F.count_if(F.col("sheet_name") != F.lit("Raw Data")).cast("long").alias("other_sheet_rows"),
    )
    f = files.select("file_name", "source_system", "exported_at", "delivered_at", "declared_rows",
                     F.to_date("exported_at").alias("_day"))
    # Earliest delivery per (system, day), then over strictly later days.
    per_day = f.groupBy("source_system", "_day").agg(F.min("delivered_at").alias("_day_min"))
    later_days = Window.partitionBy("source_system").orderBy(F.col("_day").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    day_suffix = per_day.select("source_system", "_day", F.min("_day_min").over(later_days).alias("_later_days"))
    # Earliest delivery among strictly later exports of the same day.
    per_ts = f.groupBy("source_system", "_day", "exported_at").agg(F.min("delivered_at").alias("_ts_min"))
    later_ts = Window.partitionBy("source_system", "_day").orderBy(F.col("exported_at").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ts_suffix = per_ts.select("source_system", "_day", "exported_at",
                              F.min("_ts_min").over(later_ts).alias("_later_same_day"))
    keyed = (
        f.join(day_suffix, ["source_system", "_day"], "left")
        .join(ts_suffix, ["source_system", "_day", "exported_at"], "left")
        .join(counts.withColumnRenamed("export_file", "file_name"), "file_name", "left")
    )
    earliest_later = F.least("_later_days", "_later_same_day")
    return keyed.select(
        "file_name", "source_system",
        F.coalesce("raw_data_rows", F.lit(0).cast("long")).alias("raw_data_rows"),
        F.coalesce("other_sheet_rows", F.lit(0).cast("long")).alias("other_sheet_rows"),
        "declared_rows",
        F.when(F.col("declared_rows").isNotNull(),
               F.col("declared_rows") == F.coalesce("raw_data_rows", F.lit(0).cast("long"))).alias("rows_match"),
        hours_between("exported_at", "delivered_at").alias("delivery_delay_hours"),
        F.coalesce(earliest_later < F.col("delivered_at"), F.lit(False)).alias("delivered_out_of_order"),
    )
