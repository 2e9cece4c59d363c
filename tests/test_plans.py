"""Physical-plan properties: narrow staging, pushed-down filters, pruned columns, partial aggregation."""

from deskmetrics import jobs
from deskmetrics.operators.breakdowns import weekday_hour_heatmap


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_and_classification_do_not_shuffle(spark, small_dir):
    plan = plan_of(jobs.incident_table(spark, small_dir))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(sheet_name), EqualTo(sheet_name,Raw Data)" in plan


def test_reports_read_only_the_columns_they_use(spark, small_dir):
    df = weekday_hour_heatmap(jobs.incident_table(spark, small_dir))
    plan = plan_of(df)
    read = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert "inc_close_notes" not in read and "inc_short_description" not in read
    assert "partial_count" in plan


def test_no_python_in_the_ticket_path(spark, small_dir):
    plan = plan_of(jobs.daily_table(spark, small_dir))
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan
