"""Reports over ticket snapshots, on made-up tickets with expected values worked out by hand."""

from datetime import date, datetime

import pytest

from conftest import rows_of
from deskmetrics.operators import history as H
from deskmetrics.operators.dashboard import saved_filter_counts
from deskmetrics.operators.quality import check_accepted_values, duplicate_number_detail
from deskmetrics.schema import EXPORT_COLUMNS, RAW_SCHEMA
from deskmetrics.sources.exports import extract_exports

CREATED = datetime(2024, 6, 1)
# (file, number, state, group, priority): INC1 closes, opens again and closes; INC2 is open throughout.
SNAPSHOTS = [
    ("a", "INC1", "Closed", "Desk", "4 - Low"), ("b", "INC1", "New", "Net", "4 - Low"), ("c", "INC1", "Closed", "Net", "4 - Low"),
    ("a", "INC2", "New", None, "1 - Critical"), ("b", "INC2", "New", None, "1 - Critical"), ("b", "INC2", "New", None, "1 - Critical"),
    ("c", "INC3", "On Hold", None, "4 - Low"), ("c", "INC4", "New", "Net", "unset"), ("late", "INC2", "Closed", "Net", "4 - Low"),
]


@pytest.fixture(scope="module")
def tables(spark):
    fields = {f.name: f.dataType.simpleString() for f in RAW_SCHEMA.fields}
    columns = ["export_file", "sheet_name", *EXPORT_COLUMNS]
    rows = []
    for file, number, state, group, priority in SNAPSHOTS:
        row = dict.fromkeys(columns) | {"export_file": file, "sheet_name": "Raw Data", "inc_number": number, "inc_state": state,
                                        "inc_assignment_group": group, "inc_priority": priority, "inc_sys_created_on": CREATED}
        rows.append(tuple(row.values()))
    schema = ", ".join(f"{c} {fields.get(c, 'string')}" for c in columns)
    files = spark.createDataFrame([(f, datetime(2024, 6, d)) for f, d in (("a", 2), ("b", 3), ("c", 5))],
                                  "file_name string, exported_at timestamp_ntz")
    return spark.createDataFrame(rows, schema), files


def test_versions_merge_equal_snapshots(tables):
    found = H.ticket_version_history(*tables).select("inc_number", "version", "inc_state", "valid_from", "valid_to")
    day = [None, *(datetime(2024, 6, d) for d in range(1, 6))]
    assert sorted(rows_of(found), key=str) == [
        ("INC1", 1, "Closed", day[2], day[3]), ("INC1", 2, "New", day[3], day[5]), ("INC1", 3, "Closed", day[5], None),
        ("INC2", 1, "New", day[2], None), ("INC3", 1, "On Hold", day[5], None), ("INC4", 1, "New", day[5], None)]


def test_reopened_tickets_count_for_the_group_that_closed_them(spark, tables):
    rows, files = tables
    # One more closed snapshot of INC3, which then is on hold.
    updates = spark.createDataFrame([("b", "INC3", "Closed", "Desk")],
                                    "export_file string, inc_number string, inc_state string, inc_assignment_group string")
    assert sorted(rows_of(H.reopen_rate_by_group(rows, updates, files)), key=str) == [
        ("Desk", 2, 2, 100.0, 36.0), ("Net", 1, 0, 0.0, None), (None, 1, 0, 0.0, None)]


def test_forecast_ranks_open_tickets_by_hours_left(tables):
    found = H.sla_breach_forecast(H.current_tickets(*tables), datetime(2024, 6, 2))
    assert sorted(rows_of(found), key=str) == [
        (None, 1, "INC2", "1 - Critical", datetime(2024, 6, 1, 4), -20.0),
        (None, 2, "INC3", "4 - Low", datetime(2024, 6, 8), 144.0)]


def test_other_history_reports(tables):
    rows, files = tables
    summary = {r["inc_number"]: (r["snapshots"], r["state_changes"], r["group_changes"], r["reopened"])
               for r in H.ticket_history_summary(rows, files).collect()}
    assert summary == {"INC1": (3, 2, 1, True), "INC2": (2, 0, 0, False), "INC3": (1, 0, 0, False), "INC4": (1, 0, 0, False)}
    assert rows_of(H.group_reassignment_flows(rows, files)) == [("Desk", "Net", 1, 1)]
    assert sorted(rows_of(H.backlog_history(rows, files))) == [
        (date(2024, 6, 2), 2, 1), (date(2024, 6, 3), 2, 2), (date(2024, 6, 4), 2, 2), (date(2024, 6, 5), 4, 3)]
    assert {r["inc_number"]: r["lag_hours"] for r in H.first_export_lag(rows, files).collect()} == {
        "INC1": 24.0, "INC2": 24.0, "INC3": 96.0, "INC4": 96.0}


def test_checks_count_planted_faults(tables):
    rows, _ = tables
    assert rows_of(check_accepted_values(rows, {"inc_priority": ("4 - Low",), "inc_state": ("New", "Closed"), "export_file": ("a", "b", "c", "late")})) == [(2, 1, 0)]
    assert sorted(rows_of(duplicate_number_detail(extract_exports(rows)))) == [("INC1", 3, 3, 0), ("INC2", 4, 3, 1)]


def test_a_missing_date_means_the_default_of_the_chart(spark):
    incidents = spark.createDataFrame(
        [(date(2024, 1, 1), "I1"), (date(2024, 5, 1), "I2"), (date(2024, 6, 30), "I3"), (date(2024, 7, 2), "I4")],
        "created_date date, incident_number string").selectExpr("*", "'Low' AS priority_level", "'Network' AS category")
    charts = ["hourly_pattern", "weekly_sla_trend", "aging_distribution"]
    filters = spark.createDataFrame([(i, c, None, None, None, None) for i, c in enumerate(charts)],
                                    "filter_id long, chart string, date_from date, date_to date, priority_levels array<string>, categories array<string>")
    found = {r["chart"]: r["matched_rows"] for r in saved_filter_counts(filters, incidents, datetime(2024, 7, 1)).collect()}
    assert found == {"hourly_pattern": 1, "weekly_sla_trend": 2, "aging_distribution": 4}
