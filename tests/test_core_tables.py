"""Every job that has reference SQL returns exactly what the SQL states (DuckDB over the same tables)."""

import pytest

from conftest import assert_same_rows
from deskmetrics import jobs
from deskmetrics.operators.reference_sql import available, reference_sql

ORDERED = {
    "recent_daily_volume", "group_leaderboard", "top_groups", "category_breakdown",
    "priority_breakdown", "volume_trend", "category_distribution", "close_code_distribution",
    "monthly_summary", "daily_kpis", "group_performance", "dataset_summary",
}


@pytest.mark.parametrize("name", available())
def test_matches_reference(spark, mid_dir, name):
    df = getattr(jobs, name)(spark, mid_dir)
    assert_same_rows(df, reference_sql(name), mid_dir, ordered=name in ORDERED)
