"""Small helpers that the corpus operators share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the documents that no model learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows (all, if there are fewer), picked by a hash of ``key``.

    The same rows are picked on every run, wherever they are stored.
    """
    total = rows.count()
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < int(size / total * (1 << 30)))


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that all executors reach: spark.checkpoint.dir.

    A session on a single machine gets a temporary one if that is unset.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not (context.master or "").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that no other run uses, in the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def saved(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder, so that lost executors cost no recomputation."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among ``ids``; those without a doc_id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
