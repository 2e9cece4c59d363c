"""Structured Streaming jobs over export rows and CSV drops.

Each job reads its source as a file stream and writes every micro-batch with
``foreachBatch`` into folders of its own, so a batch replayed after a failure
replaces itself; together with the checkpoint this gives exactly-once results.
Running counts are kept in Spark's state store (no watermark: late rows of any
creation date still count, and the state is one row per key); readers take,
per key, the values of the newest batch.  Current tickets are merged into a
stored table, batch by batch.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmetrics.functions.expressions import count_where, is_closed
from deskmetrics.operators.history import current_tickets
from deskmetrics.operators.quality import duration_outlier
from deskmetrics.operators.staging import stage_incidents
from deskmetrics.plans.incremental import current_ticket_table
from deskmetrics.sources import csv_records as CSV
from deskmetrics.sources.exports import add_resolution_hours, conform_raw, extract_exports, raw_sheet_rows

log = logging.getLogger(__name__)

#: What the running checks of raw rows warn of.
RAW_CHECKS = {
    "repeated": "ticket numbers occur on more than one row",
    "outliers": "rows have a resolution time below 0 or above the outlier limit",
}


def stream_source(folder: str, table: str) -> str:
    """Stream path of a table in a folder; the bracket makes it a pattern, which a
    file stream accepts whether the table is one file or a folder of files."""
    return os.path.join(folder, f"{table}.parque[t]")


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_to_end(df: DataFrame, checkpoint: str, write_batch: Callable[[DataFrame, int], None],
               output_mode: str = "append") -> None:
    """Process everything available now, then stop; a later call resumes from the checkpoint."""
    query = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_to_changelog(df: DataFrame, sink: str, checkpoint: str,
                     on_batch: Callable[[DataFrame, int], None] | None = None) -> None:
    """Write the aggregates that each batch changes; ``on_batch`` gets them as stored, so they are computed once."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(sink, f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(path)
        if on_batch is not None:
            on_batch(batch.sparkSession.read.schema(batch.schema).parquet(path), batch_id)

    run_to_end(df, checkpoint, write_batch, "update")


def read_changelog(spark: SparkSession, sink: str, schema: StructType | None = None) -> DataFrame | None:
    """All batches written so far; none if there are none. Any other fault is raised.

    Batches stored in partitions need a ``schema``, as they may all be empty.
    """
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(sink)
    except AnalysisException as fault:
        if fault.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest_per_key(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the values of the newest batch that emitted it (NULL keys included)."""
    values = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    return changelog.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    ).select(*keys, "_v.*")


# --- daily volume -----------------------------------------------------------

def daily_volume_stream(rows: DataFrame) -> DataFrame:
    """Running daily volume, closure and SLA counts of Raw Data rows with a number and creation time."""
    staged = stage_incidents(conform_raw(extract_exports(rows)))
    return staged.groupBy("created_date").agg(
        F.count("*").alias("total_incidents"),
        count_where(is_closed("current_state")).alias("incidents_closed"),
        count_where(F.col("sla_status") == "Met").alias("sla_met_count"),
        count_where(F.col("sla_status") != "Unknown").alias("sla_applicable_count"),
    )


def streaming_daily_volume(spark: SparkSession, source: str, schema: StructType, root: str,
                           max_files: int | None = None) -> DataFrame:
    sink = os.path.join(root, "changes")
    run_to_changelog(daily_volume_stream(read_stream(spark, source, schema, max_files)),
                     sink, os.path.join(root, "checkpoint"))
    return latest_per_key(read_changelog(spark, sink), ["created_date"])


# --- raw checks ---------------------------------------------------------------

def raw_checks_stream(rows: DataFrame) -> DataFrame:
    """Per ticket number (NULL as one value): rows seen and rows with an out-of-range duration."""
    hours = add_resolution_hours(raw_sheet_rows(rows))
    return hours.groupBy("inc_number").agg(
        F.count("*").alias("rows"),
        count_where(duration_outlier(F.col("resolution_time_hours"))).alias("outliers"),
    )


def streaming_raw_checks(spark: SparkSession, source: str, schema: StructType, root: str,
                         max_files: int | None = None) -> DataFrame:
    """Repeated ticket numbers and outlier durations so far; warns when either count rises above zero."""
    sink, seen_path = os.path.join(root, "changes"), os.path.join(root, "seen")

    def warn(changed: DataFrame, batch_id: int) -> None:
        # Counts per number only grow, so a number above its limit once stays there.
        found = changed.agg(F.coalesce(F.max(F.col("rows") > 1), F.lit(False)).alias("repeated"),
                            F.coalesce(F.max(F.col("outliers") > 0), F.lit(False)).alias("outliers")).first()
        earlier = read_changelog(changed.sparkSession, seen_path)
        before = set() if earlier is None else {
            row["kind"] for row in earlier.where(F.col("batch_id") < batch_id).select("kind").distinct().collect()}
        new = [kind for kind in RAW_CHECKS if found[kind] and kind not in before]
        for kind in new:
            log.warning("batch %d: %s", batch_id, RAW_CHECKS[kind])
        if new:
            changed.sparkSession.createDataFrame([(kind,) for kind in new], "kind string").coalesce(1).write.mode(
                "overwrite").parquet(os.path.join(seen_path, f"batch_id={batch_id}"))

    run_to_changelog(raw_checks_stream(read_stream(spark, source, schema, max_files)),
                     sink, os.path.join(root, "checkpoint"), on_batch=warn)
    per_number = latest_per_key(read_changelog(spark, sink), ["inc_number"])
    return per_number.agg(
        count_where(F.col("rows") > 1).alias("duplicate_numbers"),
        F.coalesce(F.sum("outliers"), F.lit(0)).cast("long").alias("duration_outliers"),
    )


# --- current tickets ------------------------------------------------------------

def streaming_current_tickets(spark: SparkSession, source: str, schema: StructType, files: DataFrame,
                              root: str, max_files: int | None = None) -> DataFrame:
    """Merge every batch into the current-ticket table, which can be read between batches."""
    rows = read_stream(spark, source, schema, max_files)
    table = current_ticket_table(spark, os.path.join(root, "current"), rows, files)
    # Not "checkpoint": progress recorded there belongs to a table in buckets, which this one replaces.
    run_to_end(rows, os.path.join(root, "merged"),
               lambda batch, batch_id: table.merge(batch_id, current_tickets(batch, files)))
    return table.read()


# --- CSV drops ------------------------------------------------------------------

def streaming_csv_ingest(spark: SparkSession, source: str, schema: StructType, root: str,
                         max_files: int | None = None) -> DataFrame:
    """Parse CSV records as they land, by the header of their file; returns the good rows.

    Each batch writes its records once, partitioned by state: ``good``, ``bad``
    (with a reason) or ``waiting`` for a header that has not come yet.  Waiting
    records are taken up again by each batch.  Those that still wait at the
    end are read in the standard column order.
    """
    headers, records = os.path.join(root, "headers"), os.path.join(root, "records")
    assessed = CSV.assess_records(CSV.with_header_order(spark.createDataFrame([], schema)))
    stored_schema = assessed.withColumns({"state": F.lit(""), "batch_id": F.lit(0)}).schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        CSV.header_orders(batch).write.mode("overwrite").parquet(os.path.join(headers, f"batch_id={batch_id}"))
        known = session.read.parquet(headers).where(F.col("batch_id") <= batch_id).groupBy("file_name").agg(
            F.min("_order").alias("_order"))
        body = batch.where(F.col("record_no") > 0).select("file_name", "record_no", "record")
        if (stored := read_changelog(session, records, stored_schema)) is not None:
            waiting = stored.where((F.col("batch_id") == batch_id - 1) & (F.col("state") == F.lit("waiting")))
            body = body.unionByName(waiting.select(*body.columns))
        ordered = body.join(known, "file_name", "left")
        state = F.when(F.col("_order").isNull(), "waiting").when(F.col("reason").isNull(), "good").otherwise("bad")
        CSV.assess_records(ordered, keep=["_order"]).withColumn("state", state).drop("_order").write.mode(
            "overwrite").partitionBy("state").parquet(os.path.join(records, f"batch_id={batch_id}"))

    run_to_end(read_stream(spark, source, schema, max_files), os.path.join(root, "checkpoint"), write_batch)
    return CSV.good_rows(settled_records(spark, root, stored_schema))


def settled_records(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """All records of the CSV stream with their columns and reason, each once."""
    stored = read_changelog(spark, os.path.join(root, "records"), schema)
    last = spark.read.parquet(os.path.join(root, "headers")).agg(F.max("batch_id")).scalar()
    return stored.where((F.col("state") != F.lit("waiting")) | (F.col("batch_id") == last))
