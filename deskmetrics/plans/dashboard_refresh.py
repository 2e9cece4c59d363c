"""Recompute the data behind all twelve dashboard charts for every current selection.

Each chart is shown once with its default selection and once per saved
selection of that chart.  The incident table is first reduced to count
cells keyed by the labels the charts use (creation date, priority level,
category, hour, close code, state class, business-hours flag, aging
bucket); the number of cells is bounded by the date span and the label
domains, not by the row count.  Selections are expanded into the creation
dates they cover and equi-joined with the cells, so each chart is one small
aggregation keyed by (selection, chart label).  Only the histogram needs the
hours themselves, counted per date, level and category, and only for its own
selections.  Daily charts take the
date range alone; priority and category selections apply to incident
charts.  The result is one long table:
chart, filter_id (NULL for the default view), label, count, value (a share or
mean; the bin number of the histogram) and hours (mean resolution hours of the
top groups).
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import is_closed, is_open, pct
from deskmetrics.operators import dashboard as D
from deskmetrics.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from deskmetrics.sources.handoff import replace_table

CHARTS = (
    "volume_trend", "sla_headline", "priority_distribution", "category_distribution", "resolution_histogram", "top_groups",
    "hourly_pattern", "fcr_headline", "aging_distribution", "weekly_sla_trend", "close_code_distribution",
    "business_hours_split",
)

OUTPUT_COLUMNS = ["chart", "filter_id", "label", "count", "value", "hours"]
CELL_KEYS = [
    "created_date", "priority_level", "category", "created_hour", "close_code", "_closed", "_open",
    "created_during_business_hours", "aging_bucket",
]


def chart_selections(spark: SparkSession, saved: DataFrame, with_defaults: bool = True) -> DataFrame:
    """Saved selections, and one default selection (filter_id NULL) per chart if wanted, keyed by ``_sel``."""
    charts = spark.createDataFrame([(c,) for c in CHARTS], "chart string")
    defaults = charts.select(
        F.lit(None).cast("long").alias("filter_id"), "chart",
        F.lit(None).cast("date").alias("date_from"), F.lit(None).cast("date").alias("date_to"),
        F.lit(None).cast("array<string>").alias("priority_levels"),
        F.lit(None).cast("array<string>").alias("categories"),
    )
    selections = saved.select(*defaults.columns).join(charts, "chart", "left_semi")
    return (selections.unionByName(defaults) if with_defaults else selections).select(
        # The default view of a chart gets its own negative key.
        F.coalesce("filter_id", -F.abs(F.hash("chart")).cast("long") - F.lit(1)).alias("_sel"),
        "filter_id", "chart", "date_from", "date_to", "priority_levels", "categories",
    )


def incident_cells(incidents: DataFrame) -> DataFrame:
    """Incident counts per combination of the labels the charts group or filter by."""
    return incidents.select(
        "created_date", "priority_level", "category", "created_hour", "close_code",
        is_closed("current_state").alias("_closed"), is_open("current_state").alias("_open"),
        "created_during_business_hours", "aging_bucket",
    ).groupBy(*CELL_KEYS).agg(F.count("*").alias("n"))


def _long(df: DataFrame, chart: str, label: Column, count: Column | None, value: Column | None,
          hours: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(chart).alias("chart"), "filter_id",
        label.cast("string").alias("label"),
        (count if count is not None else F.lit(None)).cast("long").alias("count"),
        (value if value is not None else F.lit(None)).cast("double").alias("value"),
        (hours if hours is not None else F.lit(None)).cast("double").alias("hours"),
    )


def _as_filters(sel: DataFrame) -> DataFrame:
    return sel.select(F.col("_sel").alias("filter_id"), "chart", "date_from", "date_to", "priority_levels", "categories")


def dashboard_refresh(spark: SparkSession, incidents: DataFrame, daily: DataFrame, groups: DataFrame,
                      saved: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                      rules: Rules = DEFAULT_RULES, work_dir: str | None = None, with_defaults: bool = True) -> DataFrame:
    """All chart rows for all selections, the default ones only if wanted.  With ``work_dir``, the selection-tagged
    cells and days are written there once and every chart reads them back."""
    sel = chart_selections(spark, saved, with_defaults)
    ids = sel.select("_sel", "filter_id", "chart")
    cells = incident_cells(incidents)
    tagged = D.selection_matches(_as_filters(sel), cells, as_of, rules).withColumnRenamed(
        "filter_id", "_sel").join(ids, "_sel")
    dated = D.selection_dates(_as_filters(sel), daily, as_of, rules).withColumnRenamed("filter_id", "_sel")
    days = daily.select("created_date", "created_week", "total_incidents", "sla_compliance_pct",
                        "fcr_rate_pct").join(dated, "created_date").join(ids, "_sel")
    if work_dir is not None:
        tagged = replace_table(tagged, os.path.join(work_dir, "tagged_cells"))
        days = replace_table(days, os.path.join(work_dir, "tagged_days"))

    def of(df: DataFrame, chart: str) -> DataFrame:
        return df.where(F.col("chart") == F.lit(chart))

    def summed(df: DataFrame, chart: str, key: str) -> DataFrame:
        return of(df, chart).groupBy("_sel", "filter_id", key).agg(F.sum("n").alias("n"))

    def shares(df: DataFrame, chart: str, key: str) -> DataFrame:
        counts = summed(df, chart, key)
        totals = counts.groupBy("_sel").agg(F.sum("n").alias("t"))
        return _long(counts.join(totals, "_sel"), chart, F.col(key), F.col("n"), pct("n", "t"))

    def counts_only(df: DataFrame, chart: str, key: str) -> DataFrame:
        return _long(summed(df, chart, key), chart, F.col(key), F.col("n"), None)

    histogram_sel = sel.where(F.col("chart") == F.lit("resolution_histogram"))
    hour_cells = incidents.where(F.col("resolution_time_hours").isNotNull()).groupBy(
        "created_date", "priority_level", "category", "resolution_time_hours").agg(F.count("*").alias("n"))
    histogram_rows = D.selection_matches(_as_filters(histogram_sel), hour_cells, as_of, rules).withColumnRenamed(
        "filter_id", "_sel").join(ids, "_sel")

    parts = [
        shares(tagged, "priority_distribution", "priority_level"),
        shares(tagged.where(F.col("_open")), "aging_distribution", "aging_bucket"),
        shares(tagged, "business_hours_split", "created_during_business_hours"),
        counts_only(tagged, "category_distribution", "category"),
        counts_only(tagged, "hourly_pattern", "created_hour"),
        counts_only(tagged.where(F.col("_closed")), "close_code_distribution", "close_code"),
        _long(of(days, "volume_trend"), "volume_trend", F.col("created_date"), F.col("total_incidents"), None),
        _long(of(days, "sla_headline").groupBy("_sel", "filter_id").agg(F.avg("sla_compliance_pct").alias("v")),
              "sla_headline", F.lit(None), None, F.col("v")),
        _long(of(days, "fcr_headline").groupBy("_sel", "filter_id").agg(F.avg("fcr_rate_pct").alias("v")),
              "fcr_headline", F.lit(None), None, F.col("v")),
        _long(of(days, "weekly_sla_trend").groupBy("_sel", "filter_id", "created_week").agg(
            F.avg("sla_compliance_pct").alias("v")), "weekly_sla_trend", F.col("created_week"), None, F.col("v")),
        _histograms(histogram_rows, rules.histogram_bins),
        _top_groups(groups, ids, rules.top_groups),
    ]
    # Every part has the output columns in the same order, so a positional union suffices.
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def _histograms(tagged: DataFrame, bins: int) -> DataFrame:
    edges = tagged.groupBy("_sel").agg(F.min("resolution_time_hours").alias("lo"),
                                     F.max("resolution_time_hours").alias("hi"))
    placed = tagged.join(edges, "_sel").withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    binned = placed.select(
        "_sel", "filter_id", "lo", "w", "n",
        D.histogram_bin(F.col("resolution_time_hours"), F.col("lo"), F.col("w"), bins).alias("bin"),
    ).groupBy("_sel", "filter_id", "lo", "w", "bin").agg(F.sum("n").alias("n"))
    low = F.col("lo") + (F.col("bin") - 1).cast("double") * F.col("w")
    high = F.col("lo") + F.col("bin").cast("double") * F.col("w")
    label = F.format_string("[%s, %s)", low.cast("string"), high.cast("string"))
    return _long(binned, "resolution_histogram", label, F.col("n"), F.col("bin"))


def _top_groups(groups: DataFrame, ids: DataFrame, k: int) -> DataFrame:
    """The first page of groups by volume; selections do not narrow the group table."""
    top = D.top_first_page(groups, k).withColumn("chart", F.lit("top_groups"))
    return _long(top.join(ids, "chart"), "top_groups", F.col("assignment_group"),
                 F.col("total_assigned_incidents"), F.col("sla_compliance_pct"), F.col("avg_resolution_time_hours"))


def saved_view_charts(charts: DataFrame, saved: DataFrame) -> DataFrame:
    """One label and value per row of each saved view, from the rows of ``dashboard_refresh``.

    The value is the count or total, else the mean.  A headline without a day
    in its range has one row without a value.
    """
    is_histogram = F.col("chart") == F.lit("resolution_histogram")
    rows = charts.where(F.col("filter_id").isNotNull()).select(
        "filter_id", "chart",
        F.when(is_histogram, F.col("value").cast("int").cast("string")).otherwise(F.col("label")).alias("label"),
        F.coalesce(F.col("count").cast("double"), "value").alias("value"),
    )
    headlines = saved.where(F.col("chart").isin("sla_headline", "fcr_headline")).select("filter_id", "chart")
    empty = headlines.join(rows, "filter_id", "left_anti").select(
        "*", F.lit(None).cast("string").alias("label"), F.lit(None).cast("double").alias("value"))
    return rows.unionByName(empty)
