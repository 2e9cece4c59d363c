"""The CSV hand-off between extract and load, and full-refresh table writes.

The CSV options keep every value intact: a header row, doubled-quote
escaping, microsecond times and untrimmed text.  ``multiLine`` lets quoted
fields hold line breaks; such files cannot be split, so one task reads a whole
file, and the writer begins a new file after every ``FILE_ROWS`` rows.
"""

from __future__ import annotations

import logging
import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmetrics.schema import RAW_SCHEMA
from deskmetrics.sources.batches import BatchLedger
from deskmetrics.sources.exports import conform_raw

log = logging.getLogger(__name__)

FILE_ROWS = 100_000

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, file_rows: int | None = None) -> str:
    """Write a CSV hand-off into a new folder below ``path`` and return it.

    Folders are named by the time of writing, so the newest one sorts last;
    earlier ones stay until you delete them.  A file holds at most ``file_rows``
    rows (default: ``FILE_ROWS``; 0: any number).
    """
    target = os.path.join(path, f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=FILE_ROWS if file_rows is None else file_rows).csv(target)
    return target


def read_csv(spark: SparkSession, path: str, schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Read a CSV hand-off with an explicit schema; nothing is inferred."""
    return spark.read.schema(schema).options(multiLine="true", mode="FAILFAST", **CSV_OPTIONS).csv(path)


def write_report_csv(df: DataFrame, path: str, header_names: list[str]) -> str:
    """A published report file with display headers (one file; reports are small aggregates), written as ``write_csv`` does."""
    return write_csv(df.toDF(*header_names).coalesce(1), path, file_rows=0)


def replace_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Full-refresh load: replace the table at ``path`` and return it read back.

    The new version is written in full before readers are pointed to it, so
    an interrupted run leaves the old one readable.  Old versions stay on disk.
    """
    ledger = BatchLedger(df.sparkSession, path)
    version = ledger.next_id()
    ledger.write_part("rows", version, df, partition_by)
    ledger.commit(version, df.sparkSession.range(1).select(
        F.lit("rows").alias("file_name"), F.current_timestamp().alias("delivered_at"), F.lit(None).alias("row_count")))
    return ledger.read_latest("rows", df.schema)


def current_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of a table that ``replace_table`` wrote."""
    return BatchLedger(spark, path).read_latest("rows")


def create_table_if_absent(spark: SparkSession, name: str, path: str, schema: StructType = RAW_SCHEMA) -> None:
    """Register an external Parquet table with the typed layout unless it exists."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def replace_catalog_table(df: DataFrame, name: str) -> DataFrame:
    """Replace the whole contents of a catalog table (columns by position) and return it."""
    df.write.insertInto(name, overwrite=True)
    return df.sparkSession.table(name)


def load_raw(spark: SparkSession, extract: DataFrame, handoff_path: str, table_path: str,
             table_name: str | None = None) -> DataFrame:
    """Extract → CSV hand-off → typed raw table, replaced in full on every run.

    With ``table_name`` the raw table is a catalog table at ``table_path``,
    created with the typed layout if absent; otherwise a Parquet folder.
    """
    written = write_csv(extract, handoff_path)
    # The loaded row count is observed while the table is written (no extra job).
    loaded = Observation("raw_load")
    staged = conform_raw(read_csv(spark, written)).observe(loaded, F.count(F.lit(1)).alias("rows"))
    if table_name is None:
        table = replace_table(staged, table_path)
    else:
        create_table_if_absent(spark, table_name, table_path)
        table = replace_catalog_table(staged, table_name)
    log.info("loaded %d rows into the raw table", loaded.get["rows"])
    return table
