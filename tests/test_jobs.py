"""Jobs over folders that change, and jobs that run again."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import pytest

from deskmetrics import jobs
from deskmetrics.plans import publish
from deskmetrics.session import job_dir, shared_dir
from deskmetrics.sources.handoff import current_table, replace_table


def _folder(spark, tmp_path, small_dir, tables):
    for name in tables:
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_files_delivered_between_two_calls_are_counted(spark, tmp_path, small_dir):
    folder = _folder(spark, tmp_path, small_dir, ["ticket_rows"])
    total = "total_incidents"
    before = jobs.recent_daily_volume(spark, folder).groupBy().sum(total).first()[0]
    jobs.X.read_table(spark, small_dir, "ticket_rows").write.mode("append").parquet(os.path.join(folder, "ticket_rows.parquet"))
    assert jobs.recent_daily_volume(spark, folder).groupBy().sum(total).first()[0] == 2 * before


def test_a_table_is_replaced_and_survives_a_stopped_run(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(3), path)
    assert replace_table(spark.range(5), path).count() == 5
    spark.range(9).write.parquet(os.path.join(path, "rows", "batch_id=3"))  # a run that stopped before its record
    assert current_table(spark, path).count() == 5
    assert replace_table(spark.range(7), path).count() == 7


def test_jobs_run_twice_leave_one_result(spark, tmp_path, small_dir):
    folder = _folder(spark, tmp_path, small_dir, ["ticket_rows", "export_files"])
    first = jobs.daily_kpis(spark, folder).count()
    assert jobs.daily_kpis(spark, folder).count() == first
    assert current_table(spark, os.path.join(job_dir(spark, "daily_kpis", folder), "daily")).count() == first
    loaded = jobs.incremental_export_load(spark, folder).count()
    assert jobs.incremental_export_load(spark, folder).count() == loaded
    counts = [sorted(map(str, jobs.streaming_daily_volume(spark, folder).collect())) for _ in range(2)]
    assert counts[0] == counts[1]


def test_history_reads_no_notes(spark, small_dir):
    for job in (jobs.ticket_history_summary, jobs.group_reassignment_flows, jobs.backlog_history, jobs.sla_breach_watchlist):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "inc_close_notes" not in plan.replace("null AS inc_close_notes", ""), job.__name__


def test_published_tables_are_read_by_name_and_replaced(spark, small_dir):
    first = {r["table_name"]: r["row_count"] for r in jobs.publish_reporting_tables(spark, small_dir).collect()}
    assert {r["table_name"]: r["row_count"] for r in jobs.publish_reporting_tables(spark, small_dir).collect()} == first
    assert first["stg_incidents"] == first["mart_incident_summary"]
    assert spark.table("mart_daily_kpis").groupBy().sum("total_incidents").first()[0] == first["stg_incidents"]
    assert spark.table("raw_tickets").schema == jobs.raw_table(spark, small_dir).schema


def test_published_tables_stay_together_and_outlast_the_session(spark, small_dir, monkeypatch):
    sizes = {r["table_name"]: r["row_count"] for r in jobs.publish_reporting_tables(spark, small_dir).collect()}

    def stops(*_):
        raise RuntimeError("made up for the test")

    # A later run over other tickets stops after its first tables.
    monkeypatch.setattr(publish, "group_performance", stops)
    raw = jobs.raw_table(spark, small_dir).limit(10)
    with pytest.raises(RuntimeError):
        publish.publish_tables(spark, raw, job_dir(spark, "tables", small_dir), shared_dir(spark))
    later = """
import json, sys
from deskmetrics.session import build_session
spark = build_session("local[2]", extra={"spark.checkpoint.dir": sys.argv[1]})
print(json.dumps({name: spark.table(name).count() for name in sys.argv[2:]}))
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(publish.__file__)))
    done = subprocess.run([sys.executable, "-c", later, shared_dir(spark), *sizes], capture_output=True, text=True,
                          env={**os.environ, "PYTHONPATH": os.path.dirname(root)}, timeout=300)
    assert json.loads(done.stdout.strip().splitlines()[-1]) == sizes, done.stderr[-2000:]


def test_saved_views_follow_their_selection(spark, small_dir):
    views = jobs.saved_view_charts(spark, small_dir).collect()
    matched = {r["filter_id"]: r["matched_rows"] for r in jobs.saved_filter_counts(spark, small_dir).collect()}
    totals = {}
    for row in views:
        if row["chart"] in ("priority_distribution", "category_distribution", "hourly_pattern", "business_hours_split"):
            totals[row["filter_id"]] = totals.get(row["filter_id"], 0) + row["value"]
    assert totals and totals == {k: matched[k] for k in totals}
    keys = [(r["filter_id"], r["label"]) for r in views]
    assert len(keys) == len(set(keys))
