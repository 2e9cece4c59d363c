"""Reporting tables under fixed names, for readers in any session.

Each run writes all tables into a folder of its own.  The names are pointed to
them together once the last one is complete, so a stopped run leaves the
previous tables in place, and readers never see tables of different runs.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.operators.daily import daily_kpis
from deskmetrics.operators.groups import group_performance
from deskmetrics.operators.reports import monthly_summary
from deskmetrics.operators.staging import stage_incidents
from deskmetrics.operators.summary import incident_summary
from deskmetrics.rules import DEFAULT_AS_OF
from deskmetrics.sources.published import publish_names


NAMES = ("raw_tickets", "stg_incidents", "mart_incident_summary", "mart_daily_kpis", "mart_group_performance",
         "monthly_ticket_summary")


def publish_tables(spark: SparkSession, raw: DataFrame, root: str, shared: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Replace all reporting tables, each built from the stored one before it; returns their sizes as read by name.

    The tables are stored under ``root``, their names under ``shared``.
    """
    run = os.path.join(root, f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(os.path.join(run, name))
        return spark.read.schema(table.schema).parquet(os.path.join(run, name))

    raw = stored("raw_tickets", raw)
    staged = stored("stg_incidents", stage_incidents(raw, as_of))
    incidents = stored("mart_incident_summary", incident_summary(staged, as_of))
    stored("mart_daily_kpis", daily_kpis(incidents, as_of))
    stored("mart_group_performance", group_performance(incidents, as_of))
    stored("monthly_ticket_summary", monthly_summary(raw))
    publish_names(spark, shared, {name: os.path.join(run, name) for name in NAMES})
    return reduce(DataFrame.unionByName, [
        spark.table(name).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(spark.table(name).columns)).cast("long").alias("column_count"))
        for name in NAMES])
