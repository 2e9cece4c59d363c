"""Dashboard filters: half-open date ranges, optional lists, empty lists and cross filters."""

from datetime import date, datetime

import pytest

from conftest import rows_of
from deskmetrics import jobs
from deskmetrics.operators.dashboard import (
    cross_filter,
    default_range,
    filter_category,
    filter_priority,
    filter_time_range,
)


def frame(spark):
    rows = [(date(2024, 6, d), lvl, cat) for d, lvl, cat in
            [(1, "High", "Software"), (15, "Low", None), (30, "Critical", "Network"), (30, "Unknown", "software")]]
    return spark.createDataFrame(rows, "created_date date, priority_level string, category string")


def test_default_range_is_the_thirty_days_before_as_of():
    assert default_range(datetime(2024, 7, 1, 12)) == (date(2024, 6, 1), date(2024, 7, 1))


def test_time_range_is_half_open_and_inverted_ranges_select_nothing(spark):
    df = frame(spark)
    assert filter_time_range(df, date(2024, 6, 1), date(2024, 6, 30)).count() == 2
    assert filter_time_range(df, date(2024, 6, 30), date(2024, 6, 1)).count() == 0


def test_lists_none_means_all_and_empty_means_nothing(spark):
    df = frame(spark)
    assert filter_priority(df, None).count() == 4
    assert filter_priority(df, []).count() == 0
    assert filter_priority(df, ["High", "Low"]).count() == 2
    assert filter_category(df, ["Software"]).count() == 1  # case matters; NULL never matches a list
    assert filter_category(df, None).count() == 4


def test_cross_filter_combines_selections(spark):
    df = frame(spark)
    assert cross_filter(df, {"priority_level": ["Critical", "Unknown"], "category": ["Network"]}).count() == 1
    assert cross_filter(df, {}).count() == 4


def test_chart_jobs_follow_a_selection(spark, small_dir):
    def shown(**selection):
        return {r["priority_level"]: r["count"] for r in jobs.priority_distribution(spark, small_dir, **selection).collect()}

    everything, network = shown(), shown(categories=["Network"])
    assert shown(levels=["High"]) == {"High": everything["High"]}
    assert 0 < sum(network.values()) < sum(everything.values())
    assert shown(clicked={"category": ["Network"]}) == network
    # Daily charts show every ticket, whatever levels and categories are chosen.
    assert rows_of(jobs.volume_trend(spark, small_dir, levels=[], categories=["Network"])) == rows_of(jobs.volume_trend(spark, small_dir))


def test_chart_jobs_agree_with_saved_views(spark, small_dir):
    saved = jobs.X.read_table(spark, small_dir, "saved_filters")
    views = {}
    for row in jobs.saved_view_charts(spark, small_dir).collect():
        views.setdefault(row["filter_id"], []).append((row["label"], row["value"]))
    seen = set()
    for row in saved.orderBy("filter_id").collect():
        chart = row["chart"]
        if chart in seen or chart in ("top_groups", "resolution_histogram") or row["filter_id"] not in views:
            continue
        seen.add(chart)
        shown = getattr(jobs, chart)(spark, small_dir, dates=(row["date_from"], row["date_to"]), levels=row["priority_levels"], categories=row["categories"])
        found = [tuple(r)[:2] if len(r) > 1 else (None, r[0]) for r in shown.collect()]
        want = [(None if label is None else str(label), value if value is None else pytest.approx(value)) for label, value in found]
        assert sorted(views[row["filter_id"]], key=str) == sorted(want, key=lambda r: str((r[0], 0))), chart
    assert len(seen) > 5
