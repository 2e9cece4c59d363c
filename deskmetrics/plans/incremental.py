"""Incremental loads in delivery order, resumable after any stop.

Delivered files are taken in ``delivered_at`` order (ties by file name) in
batches.  Each batch is committed through a :class:`BatchLedger`, so a
restarted run skips the files already recorded and redoes at most the batch
that was interrupted.  The loop runs Spark jobs per batch; a batch is chosen
with a distributed top-k over the pending files, and only its file list
(at most ``files_per_batch`` names) is fixed on the driver.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.operators.daily import daily_kpis
from deskmetrics.operators.history import current_tickets, merge_current
from deskmetrics.operators.staging import stage_incidents
from deskmetrics.operators.summary import incident_summary
from deskmetrics.rules import DEFAULT_AS_OF
from deskmetrics.schema import RAW_COLUMNS
from deskmetrics.sources.batches import BatchLedger
from deskmetrics.sources.exports import conform_raw, extract_exports, raw_sheet_rows
from deskmetrics.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

# Files per batch: each batch costs a few Spark jobs and one ledger record, so
# backfills over many files want large batches; daily deliveries fit in one.
DEFAULT_FILES_PER_BATCH = 500


def next_batch(ledger: BatchLedger, files: DataFrame, files_per_batch: int) -> DataFrame:
    """The next files to load: the earliest-delivered pending ones."""
    pending = ledger.pending(files.select("file_name", "delivered_at"))
    return pending.orderBy(F.col("delivered_at").asc(), F.col("file_name").asc()).limit(files_per_batch)


def _run_batches(spark: SparkSession, root: str, files: DataFrame, rows: DataFrame,
                 step: Callable[[BatchLedger, int, DataFrame, DataFrame], DataFrame],
                 files_per_batch: int, max_batches: int | None) -> BatchLedger:
    """Load batches until no file is pending (or ``max_batches`` were done in this call).

    ``step`` loads a batch and returns its Raw Data rows, as stored if it stores them, to be counted per file.
    """
    ledger = BatchLedger(spark, root)
    done = 0
    while max_batches is None or done < max_batches:
        batch_files = next_batch(ledger, files, files_per_batch)
        # The batch is fixed before it is loaded: at most files_per_batch (name, time) pairs.
        chosen = batch_files.collect()
        if not chosen:
            break
        batch = spark.createDataFrame(chosen, batch_files.schema)
        batch_id = ledger.next_id()
        # The names stand in the filter itself, so the scan skips what other files delivered.
        batch_rows = rows.where(F.col("export_file").isin([row["file_name"] for row in chosen]))
        loaded = step(ledger, batch_id, batch, batch_rows)
        counts = loaded.groupBy("export_file").agg(F.count("*").alias("row_count"))
        records = batch.join(counts.withColumnRenamed("export_file", "file_name"), "file_name", "left").select(
            "file_name", "delivered_at", F.coalesce("row_count", F.lit(0)).alias("row_count")
        )
        ledger.commit(batch_id, records)
        log.info("committed batch %d with %d files", batch_id, len(chosen))
        done += 1
    return ledger


def incremental_export_load(spark: SparkSession, rows: DataFrame, files: DataFrame, root: str,
                            files_per_batch: int = DEFAULT_FILES_PER_BATCH,
                            max_batches: int | None = None) -> DataFrame:
    """Load the Raw Data rows of every delivered file exactly once; returns the loaded raw table.

    ``rows`` are workbook sheet rows (``ticket_rows`` layout).  Rows naming a
    file that is not in ``files`` are never loaded.
    """
    schema = extract_exports(rows).schema

    def step(ledger: BatchLedger, batch_id: int, batch: DataFrame, batch_rows: DataFrame) -> DataFrame:
        ledger.write_part("raw", batch_id, extract_exports(batch_rows))
        return ledger.read_batch("raw", batch_id, schema)

    ledger = _run_batches(spark, root, files, rows, step, files_per_batch, max_batches)
    loaded = ledger.read_part("raw", schema=schema)
    return spark.createDataFrame([], schema) if loaded is None else loaded.select(*RAW_COLUMNS)


def upsert_current_tickets(spark: SparkSession, rows: DataFrame, files: DataFrame, root: str,
                           files_per_batch: int = DEFAULT_FILES_PER_BATCH,
                           max_batches: int | None = None) -> DataFrame:
    """Merge each batch of files into the current-ticket table; returns the current table.

    What a batch writes grows with its own tickets, not with the table; the ledger
    makes a rerun of a batch a no-op, so snapshot counts never double.
    """
    table = current_ticket_table(spark, os.path.join(root, "current"), rows, files)

    def step(ledger: BatchLedger, batch_id: int, batch: DataFrame, batch_rows: DataFrame) -> DataFrame:
        table.merge(batch_id, current_tickets(batch_rows, files))
        return raw_sheet_rows(batch_rows)

    # Not in root itself: progress recorded there belongs to a table in buckets, which this one replaces.
    ledger = _run_batches(spark, os.path.join(root, "merged"), files, rows, step, files_per_batch, max_batches)
    return table.read(ledger.last_id() or 0)


def current_ticket_table(spark: SparkSession, path: str, rows: DataFrame, files: DataFrame) -> KeyedTable:
    """The stored table of the newest snapshot of every ticket number."""
    return KeyedTable(spark, path, current_tickets(rows, files).schema, merge_current)


def incremental_daily_kpis(spark: SparkSession, rows: DataFrame, files: DataFrame, root: str,
                           as_of: datetime = DEFAULT_AS_OF,
                           files_per_batch: int = DEFAULT_FILES_PER_BATCH,
                           max_batches: int | None = None) -> DataFrame:
    """Keep the daily table current as files arrive, recomputing only touched dates.

    After each batch, the creation dates its rows touch are recomputed from
    every loaded row of those dates; other dates are carried over.  The
    loaded rows and the new daily version are committed together.
    """
    def with_month(sheet_rows: DataFrame) -> DataFrame:
        return extract_exports(sheet_rows).withColumn("_month", F.trunc(F.to_date("inc_sys_created_on"), "month"))

    def refreshed(staged: DataFrame) -> DataFrame:
        return daily_kpis(incident_summary(staged, as_of), as_of)

    schema = with_month(rows).schema
    daily_schema = refreshed(stage_incidents(conform_raw(extract_exports(rows)), as_of)).schema

    def step(ledger: BatchLedger, batch_id: int, batch: DataFrame, batch_rows: DataFrame) -> DataFrame:
        # Loaded rows are stored by creation month, so recomputing the touched days
        # reads only their months' folders (dynamic partition pruning on the semi-join).
        ledger.write_part("raw", batch_id, with_month(batch_rows), partition_by="_month")
        new_raw = ledger.read_batch("raw", batch_id, schema)
        touched = new_raw.where(F.col("inc_sys_created_on").isNotNull()).select(
            F.to_date("inc_sys_created_on").alias("created_date")).distinct()
        months = touched.select(F.trunc("created_date", "month").alias("_month")).distinct()
        loaded = ledger.read_part("raw", batch_id, schema)
        in_months = loaded.join(months, "_month", "left_semi").select(*RAW_COLUMNS)
        affected = stage_incidents(conform_raw(in_months), as_of).join(touched, "created_date", "left_semi")
        fresh = refreshed(affected)
        previous = ledger.read_latest("daily", daily_schema)
        if previous is None:
            merged = fresh
        else:
            kept = previous.join(touched, "created_date", "left_anti")
            merged = kept.unionByName(fresh)
        ledger.write_part("daily", batch_id, merged)
        return new_raw

    ledger = _run_batches(spark, root, files, rows, step, files_per_batch, max_batches)
    daily = ledger.read_latest("daily", daily_schema)
    return spark.createDataFrame([], daily_schema) if daily is None else daily
