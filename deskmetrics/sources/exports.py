"""Delivered workbook exports as Spark tables.

``ticket_rows`` holds one row per sheet row of every delivered workbook,
with the file and sheet it came from; ``export_files`` is the delivery
manifest.  The extract keeps the ``Raw Data`` sheet and adds elapsed hours.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import hours_between
from deskmetrics.schema import EXPORT_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, TEXT_COLUMNS

__all__ = ["EXPORT_COLUMNS", "RAW_SHEET", "add_resolution_hours", "conform_raw", "export_files",
           "extract_exports", "raw_sheet_rows", "raw_tickets", "read_table", "ticket_rows"]

RAW_SHEET = "Raw Data"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a source folder, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def ticket_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ticket_rows")


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_files")


def raw_sheet_rows(rows: DataFrame) -> DataFrame:
    """Rows of the ``Raw Data`` sheet only; the name is matched exactly."""
    return rows.where(F.col("sheet_name") == F.lit(RAW_SHEET))


def add_resolution_hours(df: DataFrame) -> DataFrame:
    """Signed elapsed hours from creation to resolution, for any state."""
    return df.withColumn(
        "resolution_time_hours", hours_between("inc_sys_created_on", "inc_resolved_at")
    )


def extract_exports(rows: DataFrame) -> DataFrame:
    """Raw ticket rows of every delivered export, with elapsed hours.

    Nothing is removed or merged: repeated rows and ticket numbers stay, and
    text is copied unchanged.  The extract is a narrow scan with a pushed-down
    sheet filter, so it parallelises with the input files.
    """
    base = raw_sheet_rows(rows).select("export_file", *EXPORT_COLUMNS)
    return add_resolution_hours(base).select(*RAW_COLUMNS)


def conform_raw(df: DataFrame) -> DataFrame:
    """The typed raw layout as the load produces it: empty text becomes NULL.

    This is exactly what the CSV hand-off of the load does to the extract
    (the hand-off preserves everything else), so reports that start from the
    raw table can apply it without a round trip through files.
    """
    cols = []
    for field in RAW_SCHEMA.fields:
        c = F.col(field.name)
        if field.name in TEXT_COLUMNS:
            c = F.when(c != F.lit(""), c)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def raw_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """The raw ticket table derived from a source folder (extract, then load rules)."""
    return conform_raw(extract_exports(ticket_rows(spark, folder)))
