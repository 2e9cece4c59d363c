"""Jobs take valid but unusual deliveries: tables without rows, files without tickets, times a microsecond apart."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from conftest import rows_of
from deskmetrics import jobs
from deskmetrics.operators.quality import duplicate_number_detail
from deskmetrics.sources.csv_records import csv_quarantine_summary
from test_workbooks import inline, workbook
from deskmetrics.sources.workbooks import read_workbooks

TABLES = ("ticket_rows", "export_files", "csv_records", "saved_filters", "status_updates", "workbook_files")
LOADS = ("incremental_export_load", "incremental_daily_kpis", "upsert_current_tickets", "parse_csv_records", "csv_quarantine_summary",
         "merge_ticket_sources", "streaming_csv_ingest", "streaming_current_tickets", "streaming_daily_volume", "streaming_raw_checks",
         "sla_breach_alerts", "workbook_files_extract", "load_raw_tickets", "daily_kpis", "ticket_version_history", "handover_paths",
         "group_backlog_forecast", "resolution_survival", "working_time_to_resolve", "incident_bursts", "volume_shifts",
         "saved_view_percentiles", "daily_kpi_restatements")


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).limit(0).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", LOADS)
def test_no_rows_give_an_empty_result(spark, small_dir, empty_dir, job):
    found = getattr(jobs, job)(spark, empty_dir)
    assert found.count() == (1 if job == "streaming_raw_checks" else 0)


def test_a_first_batch_without_tickets(spark, small_dir, tmp_path):
    files = jobs.X.export_files(spark, small_dir)
    first = files.orderBy("delivered_at", "file_name").first()["file_name"]
    files.write.parquet(str(tmp_path / "export_files.parquet"))
    rows = jobs.X.ticket_rows(spark, small_dir).where(f"export_file <> '{first}'")
    rows.write.parquet(str(tmp_path / "ticket_rows.parquet"))
    staged = jobs.staged_table(spark, str(tmp_path))
    daily = jobs.incremental_daily_kpis(spark, str(tmp_path), files_per_batch=1)
    assert daily.groupBy().sum("total_incidents").first()[0] == staged.count()


def test_copies_are_equal_to_the_microsecond(spark, small_dir):
    extract = jobs.extract_table(spark, small_dir)
    row = extract.where("inc_number is not null and inc_sys_created_on is not null").first().asDict()
    times = [datetime(2024, 1, 1, 0, 0, 0, k) for k in (1, 2, 2)]
    copies = spark.createDataFrame([{**row, "inc_sys_created_on": t} for t in times], extract.schema)
    assert rows_of(duplicate_number_detail(copies)) == [(row["inc_number"], 3, 1, 1)]


def test_a_file_that_holds_only_its_header(spark, small_dir):
    records = jobs.X.read_table(spark, small_dir, "csv_records")
    name = records.first()["file_name"]
    found = csv_quarantine_summary(records.where(f"file_name <> '{name}' or record_no = 0"))
    assert rows_of(found.where(f"file_name = '{name}'")) == [(name, 0, 0, 0, 0)]
    assert found.count() == records.select("file_name").distinct().count()


def test_odd_workbooks_never_end_a_run(spark):
    header = f'<row>{inline("", "inc_number").replace(chr(32) + "r=" + chr(34) * 2, "")}<c t="inlineStr"><is><t>inc_state</t></is></c></row>'
    body = '<row><c t="s"><v>1</v></c><c t="inlineStr"/></row><row><c><v>INC2</v></c><c r="B3"><v>New</v></c></row>'
    cases = {"no places": header + body, "unknown text": header + '<row><c t="s"><v>99</v></c></row>', "no number": header + '<row><c t="s"><v>x</v></c></row>'}
    files = spark.createDataFrame([(name, workbook({"Raw Data": rows})) for name, rows in cases.items()] + [("nothing", b"")], "file_name string, content binary")
    read = read_workbooks(files)
    assert sorted(rows_of(read.where("problem is null").select("export_file", "inc_number", "inc_state")), key=str) == [
        ("no places", "INC1", None), ("no places", "INC2", "New")]
    assert {r["export_file"] for r in read.where("problem is not null").collect()} == {"unknown text", "no number", "nothing"}
