"""Spark session settings and the shared output folder of a run."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

from deskmetrics.sources.published import open_names

# Settings the jobs are designed for: adaptive execution (runtime broadcast
# of small sides, partition coalescing, skew-join splitting), zoneless
# times in UTC, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Streaming state (one row per ticket number for the current-ticket and raw-check
# streams) lives in RocksDB on local disk instead of the executor heap.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

OUTPUT_DIR_CONF = "deskmetrics.output.dir"


def build_session(master: str | None = None, app_name: str = "deskmetrics",
                  extra: dict[str, str] | None = None, streaming: bool = True) -> SparkSession:
    """A session with the recommended settings, in which published tables are readable by name."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {**RECOMMENDED_CONF, **(STREAMING_CONF if streaming else {}), **(extra or {})}
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if shared := _set_dir(spark):
        open_names(spark, shared)
    return spark


def _set_dir(spark: SparkSession) -> str | None:
    return next((value for key in (OUTPUT_DIR_CONF, "spark.checkpoint.dir") if (value := spark.conf.get(key, None))), None)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    Uses ``deskmetrics.output.dir`` when set, else the session's
    ``spark.checkpoint.dir``; it must be on storage every executor reaches.
    A session on a single machine gets a temporary folder if both are unset.
    """
    if value := _set_dir(spark):
        return value
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not (context.master or "").startswith("local"):
            raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="deskmetrics-"))
    return os.path.dirname(context.getCheckpointDir().rstrip("/"))


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The lasting folder of a job's tables, ledgers and stream progress, one for each source folder."""
    return os.path.join(shared_dir(spark), "deskmetrics", job, hashlib.sha256(source.encode()).hexdigest()[:12])
