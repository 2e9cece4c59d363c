"""Names of published tables that outlast a session.

The names and the folders they stand for are one small stored table.  It is
replaced in one step when all tables of a run are complete, so every reader
sees the tables of one run.  Sessions from ``build_session`` open the names;
any other session calls ``open_names`` first.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from deskmetrics.sources.handoff import current_table, replace_table


def _record(shared: str) -> str:
    return os.path.join(shared, "deskmetrics", "published_names")


def publish_names(spark: SparkSession, shared: str, folders: dict[str, str]) -> None:
    """Let each name stand for the Parquet table in its folder, in this and in later sessions."""
    known = current_table(spark, _record(shared))
    others = {} if known is None else {r["name"]: r["folder"] for r in known.collect()}
    replace_table(spark.createDataFrame(sorted({**others, **folders}.items()), "name string, folder string").coalesce(1), _record(shared))
    open_names(spark, shared)


def open_names(spark: SparkSession, shared: str) -> list[str]:
    """Make every published table readable by its name in this session; returns the names."""
    known = current_table(spark, _record(shared))
    rows = [] if known is None else known.collect()
    for row in rows:
        spark.sql(f"CREATE OR REPLACE VIEW `{row['name']}` AS SELECT * FROM parquet.`{row['folder']}`")
    return [row["name"] for row in rows]
