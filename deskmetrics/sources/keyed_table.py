"""A stored table that batches of changes are merged into.

Each batch is stored as a run of its own, with one row per key.  Once
``FAN_IN`` runs of one level have gathered, they are merged into a run of the
next level, so a row is written anew only a few times, however many batches
follow.  Readers merge the few runs there are.  A small index entry, written
last, lists the runs that make up the table and makes the batch visible.  A
batch that runs again replaces its own run and starts from the batches before
it, so nothing is merged twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FAN_IN = 8

Merge = Callable[[DataFrame, DataFrame], DataFrame]


class KeyedTable:
    """``merged(stored, changes)`` gives one row per key; either side may hold several, and their order must not matter."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, merged: Merge):
        self.spark, self.path, self.schema, self.merged = spark, path, schema, merged

    def _runs(self, last: int | None) -> list[Row]:
        """The runs (batch, level) that make up the table as of batch ``last``."""
        try:
            index = self.spark.read.schema("runs array<struct<batch: int, level: int>>, batch_id int").parquet(
                os.path.join(self.path, "versions"))
        except AnalysisException as fault:
            if fault.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        if last is not None:
            index = index.where(F.col("batch_id") <= last)
        return index.agg(F.max_by("runs", "batch_id")).first()[0] or []

    def _stored(self, runs: list[Row]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[os.path.join(self.path, "runs", f"batch_id={run['batch']}") for run in runs])

    def read(self, last: int | None = None) -> DataFrame:
        """The table as of batch ``last`` (default: the newest)."""
        runs = self._runs(last)
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        if len(runs) == 1:
            return self._stored(runs)
        return self.merged(self._stored(runs[:-1]), self._stored(runs[-1:]))

    def merge(self, batch_id: int, changes: DataFrame, merged: Merge | None = None) -> None:
        """Add a batch of changes, one row per key, merged with the runs whose turn it is.

        ``merged`` replaces the table's own way of merging in this batch.
        """
        runs, joined, level = self._runs(batch_id - 1), [], 0
        while len(same := [run for run in runs if run["level"] == level]) >= FAN_IN - 1:
            runs = [run for run in runs if run["level"] != level]
            joined, level = joined + same, level + 1
        rows = (merged or self.merged)(self._stored(joined), changes) if joined else changes
        rows.select(*self.schema.names).write.mode("overwrite").parquet(os.path.join(self.path, "runs", f"batch_id={batch_id}"))
        entry = [*((run["batch"], run["level"]) for run in runs), (batch_id, level)]
        self.spark.createDataFrame([(entry,)], "runs array<struct<batch: int, level: int>>").coalesce(1).write.mode(
            "overwrite").parquet(os.path.join(self.path, "versions", f"batch_id={batch_id}"))
