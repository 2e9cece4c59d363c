"""The dashboard refresh agrees with the single-chart reports and the saved-selection counts."""

import pytest
from pyspark.sql import functions as F

from deskmetrics import jobs
from deskmetrics.operators import dashboard as D
from deskmetrics.operators.daily import daily_counts
from deskmetrics.operators.groups import group_performance
from deskmetrics.plans.dashboard_refresh import dashboard_refresh
from deskmetrics.sources import exports as X


@pytest.fixture(scope="module")
def refreshed(spark, mid_dir):
    incidents = jobs.incident_table(spark, mid_dir)
    saved = X.read_table(spark, mid_dir, "saved_filters")
    out = dashboard_refresh(spark, incidents, daily_counts(incidents),
                            group_performance(incidents, with_percentiles=False), saved)
    return {tuple(r) for r in out.collect()}, incidents, saved


def _default(rows, chart):
    return {(r[2], r[3], None if r[4] is None else round(r[4], 6)) for r in rows if r[0] == chart and r[1] is None}


def _as_set(df, label, count=None, value=None):
    out = set()
    for r in df.collect():
        lab = None if r[label] is None else str(r[label])
        out.add((lab, None if count is None else r[count],
                 None if value is None or r[value] is None else round(r[value], 6)))
    return out


def test_default_views_equal_single_charts(spark, mid_dir, refreshed):
    rows, incidents, _saved = refreshed
    daily = daily_counts(incidents)
    assert _default(rows, "priority_distribution") == _as_set(D.priority_distribution(incidents), "priority_level", "count", "pct")
    assert _default(rows, "category_distribution") == _as_set(D.category_distribution(incidents), "category", "count")
    assert _default(rows, "hourly_pattern") == _as_set(D.hourly_pattern(incidents), "created_hour", "count")
    assert _default(rows, "close_code_distribution") == _as_set(D.close_code_distribution(incidents), "close_code", "count")
    assert _default(rows, "business_hours_split") == _as_set(D.business_hours_split(incidents), "created_during_business_hours", "count", "pct")
    assert _default(rows, "aging_distribution") == _as_set(D.aging_distribution(incidents), "aging_bucket", "count", "pct")
    assert _default(rows, "volume_trend") == _as_set(D.volume_trend(daily), "created_date", "total_incidents")
    assert _default(rows, "weekly_sla_trend") == _as_set(D.weekly_sla_trend(daily), "created_week", None, "avg_sla_compliance_pct")
    headline = D.sla_headline(daily).first()[0]
    assert _default(rows, "sla_headline") == {(None, None, round(headline, 6))}
    hist = D.resolution_histogram(incidents).collect()
    got = {(r[3], int(r[4])) for r in rows if r[0] == "resolution_histogram" and r[1] is None}
    assert got == {(h["count"], h["bin"]) for h in hist}


def test_saved_selections_add_up_to_their_matches(spark, refreshed):
    rows, incidents, saved = refreshed
    matched = {r["filter_id"]: r["matched_rows"] for r in D.saved_filter_counts(saved, incidents).collect()}
    charts = {r["filter_id"]: r["chart"] for r in saved.collect()}
    for fid, chart in charts.items():
        if chart in ("priority_distribution", "category_distribution", "hourly_pattern", "business_hours_split"):
            total = sum(r[3] for r in rows if r[0] == chart and r[1] == fid)
            assert total == matched[fid], (fid, chart)
