"""Batch commit ledger for loads that resume after any stop.

A load writes each batch's output to ``<root>/<part>/batch_id=N`` and then
records the batch in ``<root>/_ledger/batch_id=N`` (the files it took, with
their delivery time and row count).  Readers only see batches that have a
ledger record, so a batch's rows and its record become visible together or
not at all.  A batch that stopped before its record was written is simply
written again on restart (its folder is overwritten), so nothing is counted
twice and nothing is lost.  All reads and writes go through Spark, so the
root can be on any storage the cluster shares.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

LEDGER = "_ledger"


class BatchLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, part: str, batch_id: int | None = None) -> str:
        base = os.path.join(self.root, part)
        return base if batch_id is None else os.path.join(base, f"batch_id={batch_id}")

    def _read(self, part: str, schema: StructType | None = None) -> DataFrame | None:
        return self._read_path(self._path(part), schema)

    def _read_path(self, path: str, schema: StructType | None = None) -> DataFrame | None:
        """The table at a path; none if the path does not exist. Any other fault is raised.

        Folders of partitions may hold no rows at all, and then tell no columns: their schema must be given.
        """
        try:
            return (self.spark.read if schema is None else self.spark.read.schema(schema)).parquet(path)
        except AnalysisException as fault:
            if fault.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def records(self) -> DataFrame | None:
        """Ledger records (file_name, delivered_at, row_count, batch_id) of committed batches."""
        return self._read(LEDGER)

    def last_id(self) -> int | None:
        """The newest committed batch number."""
        records = self.records()
        return None if records is None else records.agg(F.max("batch_id")).first()[0]

    def next_id(self) -> int:
        return (self.last_id() or 0) + 1

    def pending(self, files: DataFrame, key: str = "file_name") -> DataFrame:
        """Files not yet recorded in the ledger."""
        records = self.records()
        if records is None:
            return files
        return files.join(records.select(F.col("file_name").alias(key)), key, "left_anti")

    def write_part(self, part: str, batch_id: int, df: DataFrame, partition_by: str | None = None) -> None:
        """Write (or rewrite) one batch's output; invisible until the batch is committed."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self._path(part, batch_id))

    def commit(self, batch_id: int, records: DataFrame) -> None:
        """Record the batch; a single file, so the record appears in one step."""
        records.select("file_name", "delivered_at", F.col("row_count").cast("long")).coalesce(1).write.mode(
            "overwrite"
        ).parquet(self._path(LEDGER, batch_id))

    def read_part(self, part: str, and_batch: int | None = None, schema: StructType | None = None) -> DataFrame | None:
        """Committed batches of one output, and one that is not committed yet.

        Batches are committed in the order of their numbers, so all up to the newest are complete.
        """
        last, df = self.last_id(), self._read(part, schema and StructType([*schema.fields, StructField("batch_id", IntegerType())]))
        if df is None or last is None and and_batch is None:
            return None
        return df.where((F.col("batch_id") <= F.lit(last or 0)) | (F.col("batch_id") == F.lit(and_batch or 0)))

    def read_batch(self, part: str, batch_id: int, schema: StructType | None = None) -> DataFrame | None:
        """One batch's output, committed or not."""
        return self._read_path(self._path(part, batch_id), schema)

    def read_latest(self, part: str, schema: StructType | None = None) -> DataFrame | None:
        """The output of the newest committed batch (for outputs that hold a full state per batch)."""
        last = self.last_id()
        return None if last is None else self.read_batch(part, last, schema)
