"""Approximate reports stay within their stated bounds of the exact answers."""

from pyspark.sql import functions as F

from deskmetrics import jobs
from deskmetrics.operators.breakdowns import (
    approx_daily_distinct_tickets,
    approx_daily_resolution_percentiles,
    approx_group_resolution_percentiles,
)


def test_distinct_tickets_within_five_percent(spark, mid_dir):
    staged = jobs.staged_table(spark, mid_dir)
    exact = {r[0]: r[1] for r in staged.groupBy("created_date").agg(F.count_distinct("incident_number")).collect()}
    for r in approx_daily_distinct_tickets(staged).collect():
        assert abs(r["approx_distinct_tickets"] - exact[r["created_date"]]) <= 0.05 * exact[r["created_date"]]
        assert r["approx_distinct_tickets"] <= r["total_incidents"]


def _check_ranks(rows, values_by_key, key):
    for r in rows:
        values = sorted(values_by_key.get(r[key], []))
        n = len(values)
        assert r["closed_rows"] == n
        if n == 0:
            assert r["approx_median"] is None
            continue
        for p, got in ((0.5, r["approx_median"]), (0.9, r["approx_p90"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r[key], got)
            assert min(abs(k - p * n) for k in ranks) <= max(0.01 * n, 1.0)


def test_percentile_ranks_within_bounds(spark, mid_dir):
    incidents = jobs.incident_table(spark, mid_dir)
    closed = incidents.where((F.col("current_state") == "Closed") & F.col("resolution_time_hours").isNotNull())
    by_day, by_group = {}, {}
    for r in closed.select("created_date", "assignment_group", "resolution_time_hours").collect():
        by_day.setdefault(r[0], []).append(r[2])
        by_group.setdefault(r[1], []).append(r[2])
    _check_ranks(approx_daily_resolution_percentiles(incidents).collect(), by_day, "created_date")
    _check_ranks(approx_group_resolution_percentiles(incidents).collect(), by_group, "assignment_group")
