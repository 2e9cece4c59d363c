"""Every roll-up, report, chart and check on twelve made-up tickets, against figures worked out by hand.

Monday is 24 June 2024; reports are as of Monday, 1 July, 00:00.
"""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from deskmetrics.functions.classify import performance_tier
from deskmetrics.operators import dashboard as D
from deskmetrics.operators import quality as Q
from deskmetrics.operators import reports as R
from deskmetrics.operators.daily import daily_kpis
from deskmetrics.operators.groups import group_leaderboard, group_performance, top_groups
from deskmetrics.operators.staging import stage_incidents, staging_rejects
from deskmetrics.operators.summary import incident_summary
from deskmetrics.plans.refresh import daily_refresh
from deskmetrics.schema import RAW_COLUMNS, RAW_SCHEMA
from deskmetrics.sources.exports import EXPORT_COLUMNS, conform_raw, extract_exports
from deskmetrics.sources.handoff import current_table

AS_OF = datetime(2024, 7, 1)
NO_FAULT, CONFIG, TRAINING, OTHER = "No Fault Found", "Configuration Change", "User Education and Training", "Other not on list"
FIELDS = ("inc_number", "inc_sys_created_on", "inc_resolved_at", "inc_state", "inc_priority", "inc_category", "inc_assignment_group", "inc_close_code")


def june(day, hour, minute=0):
    return datetime(2024, 6, day, hour, minute)


TICKETS = [
    ("A1", june(24, 10), june(24, 10, 30), "Closed", "1 - Critical", "Software", "A", NO_FAULT),
    ("A2", june(24, 9), june(25, 15), "Closed", "2 - High", "Network", "A", CONFIG),
    ("A3", june(22, 20), None, "New", "3 - Moderate", "Workstation", "A", None),
    ("A4", june(24, 17, 30), june(24, 18, 30), "Canceled", "4 - Low", "Hardware-Infrastructure", "A", TRAINING),
    ("A5", june(25, 8), june(29, 8), "Closed", "3 - Moderate", "Software", "A", OTHER),
    *((f"B{k}", june(25, 12), june(25, 12, 30), "Closed", "1 - Critical", "Network", "B", NO_FAULT) for k in range(5)),
    ("C1", datetime(2024, 5, 20, 10), None, "In Progress", "5 - Planning", "Finance", "C", None),
    ("N1", june(25, 12), None, "On Hold", "2 - High", "Software", None, None),
]


def sheet_rows(spark, tickets):
    types = {f.name: f.dataType.simpleString() for f in RAW_SCHEMA.fields}
    schema = ", ".join(["export_file string", "sheet_name string", *(f"{c} {types[c]}" for c in EXPORT_COLUMNS)])
    return spark.createDataFrame([("f", "Raw Data", *(dict(zip(FIELDS, t)).get(c) for c in EXPORT_COLUMNS)) for t in tickets], schema)


@pytest.fixture(scope="module")
def tables(spark):
    raw = conform_raw(extract_exports(sheet_rows(spark, TICKETS)))
    staged = stage_incidents(raw, AS_OF)
    incidents = incident_summary(staged, AS_OF).cache()
    return {"raw": raw, "staged": staged, "incidents": incidents, "daily": daily_kpis(incidents, AS_OF).cache(), "groups": group_performance(incidents, AS_OF).cache()}


def by_key(df, key, *columns):
    return {r[key]: tuple(round(r[c], 2) if isinstance(r[c], float) else r[c] for c in columns) for r in df.collect()}


def test_staged_columns(tables):
    found = {r["incident_number"]: r for r in tables["staged"].collect()}["A2"].asDict()
    want = {"category": "Network", "current_state": "Closed", "priority_level": "High", "priority_rank": 2, "created_at": june(24, 9), "resolved_at": june(25, 15),
            "assignment_group": "A", "close_code": CONFIG, "resolution_time_hours": 30.0, "resolution_time_business_days": 3.75, "sla_status": "Missed",
            "created_date": date(2024, 6, 24), "created_year": 2024, "created_month": 6, "created_week": 26, "created_day_of_week": 1, "created_hour": 9,
            "refreshed_at": AS_OF, "assigned_to": None}
    assert {k: found[k] for k in want} == want


def test_rows_without_keys_are_set_aside(spark):
    raw = conform_raw(extract_exports(sheet_rows(spark, [TICKETS[0], (None, *TICKETS[1][1:]), ("X", None, *TICKETS[1][2:]), (None,) * 8])))
    assert [r["incident_number"] for r in stage_incidents(raw, AS_OF).collect()] == ["A1"]
    assert sorted(r["reason"] for r in staging_rejects(raw).collect()) == ["missing both", "missing created time", "missing number"]


def test_daily_figures(tables):
    assert by_key(tables["daily"], "created_date", "total_incidents", "incidents_closed", "incidents_open") == {
        date(2024, 5, 20): (1, 0, 1), date(2024, 6, 22): (1, 0, 1), date(2024, 6, 24): (3, 2, 0), date(2024, 6, 25): (7, 6, 1)}
    mix = [f"{x}_incidents" for x in ("critical", "high", "moderate", "low", "software", "hardware", "workstation", "network")]
    found = by_key(tables["daily"], "created_date", *mix)
    assert found[date(2024, 6, 24)] == (1, 1, 0, 1, 1, 1, 0, 1) and found[date(2024, 6, 25)] == (5, 1, 1, 0, 2, 0, 0, 5)
    assert found[date(2024, 5, 20)] == (0,) * 8
    services = ("sla_met_count", "sla_missed_count", "sla_applicable_count", "fcr_count", "same_day_resolutions", "business_hours_incidents", "off_hours_incidents")
    found = by_key(tables["daily"], "created_date", *services)
    assert found[date(2024, 6, 24)] == (2, 1, 3, 2, 2, 3, 0) and found[date(2024, 6, 25)] == (5, 1, 6, 5, 5, 6, 1) and found[date(2024, 6, 22)] == (0, 0, 0, 0, 0, 0, 1)
    rates = ("sla_compliance_pct", "fcr_rate_pct", "same_day_resolution_pct", "closure_rate_pct", "critical_incident_pct", "high_priority_incident_pct")
    found = by_key(tables["daily"], "created_date", *rates)
    assert found[date(2024, 6, 24)] == (66.67, 100, 100, 66.67, 33.33, 66.67) and found[date(2024, 6, 25)] == (83.33, 83.33, 83.33, 85.71, 71.43, 85.71)
    hours = [f"{x}_resolution_time_hours" for x in ("avg", "median", "p90", "min", "max")]
    assert by_key(tables["daily"], "created_date", *hours)[date(2024, 6, 24)] == (15.25, 15.25, 27.05, 0.5, 30)


def test_group_scores(tables):
    def of(*columns):
        return by_key(tables["groups"], "assignment_group", *columns)

    assert of("total_assigned_incidents", "incidents_resolved", "incidents_pending", "critical_incidents", "high_incidents", "high_priority_workload_pct") == {
        "A": (5, 3, 1, 1, 1, 40), "B": (5, 5, 0, 5, 0, 100)}
    assert of("software_incidents", "hardware_incidents", "workstation_incidents", "network_incidents", "primary_specialization") == {
        "A": (2, 1, 1, 1, "Software"), "B": (0, 0, 0, 5, "Network")}
    assert of("avg_resolution_time_hours", "median_resolution_time_hours", "resolution_rate_pct", "sla_compliance_pct", "fcr_rate_pct", "performance_tier") == {
        "A": (42.17, 30, 60, 50, 33.33, "Needs Improvement"), "B": (0.5, 0.5, 100, 100, 100, "High Performer")}
    assert of("other_close_code", "training_close_code", "config_change_close_code", "no_fault_close_code") == {"A": (1, 1, 1, 1), "B": (0, 0, 0, 5)}
    assert of("avg_open_age_days", "max_open_age_days", "first_incident_date", "last_incident_date", "refreshed_at") == {
        "A": (8, 8, date(2024, 6, 22), date(2024, 6, 25), AS_OF), "B": (None, None, date(2024, 6, 25), date(2024, 6, 25), AS_OF)}
    # C has too few tickets for the table but takes part in the ranks.
    assert of("volume_rank", "speed_rank", "sla_rank", "fcr_rank") == {"A": (1, 2, 2, 2), "B": (2, 1, 1, 1)}
    assert [(r[0], r[1], round(r[2], 2), r[3]) for r in group_leaderboard(tables["groups"]).collect()] == [("B", 5, 0.5, 100), ("A", 5, 42.17, 50)]
    assert [r[0] for r in top_groups(tables["groups"]).collect()] == ["A", "B"] and [r[0] for r in top_groups(tables["groups"], 1).collect()] == ["A"]


def test_ranks_leave_gaps_for_small_groups(spark):
    small = [("S1", june(24, 10), june(24, 10, 30), "Closed", "1 - Critical", "Software", "0 small", None)]
    raw = conform_raw(extract_exports(sheet_rows(spark, TICKETS + small)))
    groups = group_performance(incident_summary(stage_incidents(raw, AS_OF), AS_OF), AS_OF)
    assert by_key(groups, "assignment_group", "speed_rank", "sla_rank", "fcr_rank") == {"A": (3, 3, 3), "B": (2, 2, 2)}


def test_tier_edges(spark):
    cases = [(90.0, 20.0, 48.0, "High Performer"), (89.99, 20.0, 48.0, "Good Performer"), (95.0, 19.99, 48.0, "Good Performer"), (80.0, 0.0, 72.0, "Good Performer"),
             (80.0, 0.0, 72.01, "Average Performer"), (95.0, 50.0, None, "Average Performer"), (70.0, 0.0, 500.0, "Average Performer"), (69.99, 99.0, 1.0, "Needs Improvement")]
    found = spark.createDataFrame(cases, "sla double, fcr double, hours double, tier string").select("tier", performance_tier("sla", "fcr", "hours").alias("found"))
    assert all(r["tier"] == r["found"] for r in found.collect())


def test_reports(tables):
    assert set(rows_of(R.resolution_by_category_priority(tables["raw"]))) == {
        ("Software", "1 - Critical", 1800), ("Network", "2 - High", 108_000), ("Network", "1 - Critical", 1800), ("Software", "3 - Moderate", 345_600),
        ("Hardware-Infrastructure", "4 - Low", 3600), ("Workstation", "3 - Moderate", None), ("Finance", "5 - Planning", None), ("Software", "2 - High", None)}
    assert set(rows_of(R.monthly_summary(tables["raw"]))) == {("2024-05", 1, None, 0), ("2024-06", 11, 14.44, 72.73)}
    assert set(rows_of(R.open_ticket_aging(tables["incidents"]))) == {("Recent (1-7 days)", 1), ("Aging (1-4 weeks)", 1), ("Critical Age (> 30 days)", 1)}
    assert [r["value"] for r in R.dataset_summary(tables["staged"]).collect()] == [
        "12", "12", "2024-05-20", "2024-06-25", "14.44", "0.50", "77.78", "50.00", "16.67", "25.00", "8.33", "66.67", "A", NO_FAULT]


def test_charts(tables):
    daily, incidents = tables["daily"], tables["incidents"]
    assert rows_of(D.volume_trend(daily, AS_OF)) == [(date(2024, 6, 22), 1), (date(2024, 6, 24), 3), (date(2024, 6, 25), 7)]
    assert rows_of(D.sla_headline(daily, AS_OF)) == [(50.0,)] and rows_of(D.fcr_headline(daily, AS_OF)) == [(pytest.approx(61.11),)]
    assert set(rows_of(D.weekly_sla_trend(daily, AS_OF))) == {(21, 0), (25, 0), (26, 75)}
    assert set(rows_of(D.priority_distribution(incidents, AS_OF))) == {("Critical", 6, 54.55), ("High", 2, 18.18), ("Moderate", 2, 18.18), ("Low", 1, 9.09)}
    assert rows_of(D.category_distribution(incidents, AS_OF)) == [("Network", 6), ("Software", 3), ("Hardware-Infrastructure", 1), ("Workstation", 1)]
    assert set(rows_of(D.hourly_pattern(incidents, AS_OF))) == {(8, 1), (9, 1), (10, 1), (12, 6), (17, 1), (20, 1)}
    assert set(rows_of(D.aging_distribution(incidents, AS_OF))) == {("Recent (1-7 days)", 1, 33.33), ("Aging (1-4 weeks)", 1, 33.33), ("Critical Age (> 30 days)", 1, 33.33)}
    assert rows_of(D.close_code_distribution(incidents, AS_OF)) == [(NO_FAULT, 6), (CONFIG, 1), (OTHER, 1)]
    assert set(rows_of(D.business_hours_split(incidents, AS_OF))) == {("Business Hours", 9, 81.82), ("Off Hours", 2, 18.18)}
    # Bins of 3.82 hours from 0.5 to 96: seven tickets took an hour at most, one 30 hours, one 96.
    assert {r["bin"]: (round(r["low"], 2), round(r["high"], 2), r["count"]) for r in D.resolution_histogram(incidents, AS_OF).collect()} == {
        1: (0.5, 4.32, 7), 8: (27.24, 31.06, 1), 25: (92.18, 96, 1)}
    week = (date(2024, 6, 24), date(2024, 6, 25))
    assert rows_of(D.volume_trend(daily, AS_OF, dates=week)) == [(date(2024, 6, 24), 3)]
    assert rows_of(D.aging_distribution(incidents, AS_OF, dates=(date(2024, 6, 23), None))) == [("Recent (1-7 days)", 1, 100)]


def test_profiles_and_repeated_numbers(spark):
    extract = extract_exports(sheet_rows(spark, [*TICKETS, TICKETS[0], (None, *TICKETS[1][1:]), (None, *TICKETS[1][1:])]))
    assert rows_of(Q.row_profile(extract)) == [(15, tuple(RAW_COLUMNS))]
    nulls = dict(rows_of(Q.null_profile(extract, ["inc_number", "inc_resolved_at", "inc_state", "inc_assignment_group"])))
    assert nulls == {"inc_number": 2, "inc_resolved_at": 3, "inc_assignment_group": 1}
    assert set(rows_of(Q.repeated_numbers(extract))) == {("A1", 2), (None, 2)}


def test_planted_faults_are_reported(spark, tables):
    faults = [TICKETS[0], (None, *TICKETS[1][1:]), ("F1", None, *TICKETS[1][2:]), ("F2", june(24, 10), june(24, 9), "closed", "3-Moderate", "Printing", "A", None)]
    raw = conform_raw(extract_exports(sheet_rows(spark, TICKETS + faults)))
    tiers = tables["groups"].withColumn("performance_tier", F.lit("Best"))
    days = tables["daily"].unionByName(tables["daily"].limit(1)).withColumn("sla_compliance_pct", F.lit(101.0))
    report = Q.quality_report({**tables, "raw": raw, "staged": stage_incidents(raw, AS_OF), "daily": days, "groups": tiers}).collect()
    failures = {(r["table_name"], r["column_name"], r["rule"]): r["failures"] for r in report if not r["passed"]}
    assert len(report) == 36 and failures == {
        ("raw", "inc_number", "not_null"): 1, ("raw", "inc_sys_created_on", "not_null"): 1, ("raw", "inc_number", "unique"): 1,
        ("raw", "inc_category", "accepted_values"): 1, ("raw", "inc_priority", "accepted_values"): 2, ("raw", "inc_state", "accepted_values"): 1,
        ("raw", "resolution_time_hours", "expression"): 1, ("staged", "incident_number", "unique"): 1, ("staged", "resolution_time_hours", "expression"): 1,
        ("daily", "created_date", "unique"): 1, ("daily", "sla_compliance_pct", "expression"): 5, ("groups", "performance_tier", "accepted_values"): 1}
    Q.enforce(report, strict=False)
    with pytest.raises(Q.QualityError, match="12"):
        Q.enforce(report, strict=True)
    Q.enforce([r for r in report if r["passed"]], strict=True)


def test_counts_and_statuses_are_checked(tables):
    parts = [tables[k] for k in ("staged", "incidents", "daily", "groups")]
    assert rows_of(Q.reconcile_counts(*parts)) == [(12, 12, 12, 10, 10, True)]
    assert rows_of(Q.reconcile_counts(parts[0], parts[1].where("incident_number <> 'A1'"), *parts[2:])) == [(12, 11, 12, 5, 10, False)]
    assert rows_of(Q.validate_sla(tables["staged"])) == [(12, 0)]
    wrong = F.when(F.col("incident_number") == "A2", "Met").when(F.col("incident_number") == "C1", None).otherwise(F.col("sla_status"))
    assert rows_of(Q.validate_sla(tables["staged"].withColumn("sla_status", wrong))) == [(12, 2)]


def test_a_refresh_replaces_its_tables(spark, tables, tmp_path):
    out = str(tmp_path)
    for _ in range(2):
        report = daily_refresh(spark, sheet_rows(spark, TICKETS), out, AS_OF)
        assert {(r["table_name"], r["column_name"]) for r in report.collect() if not r["passed"]} == {("raw", "inc_priority")}
        for name in ("raw", "incidents", "daily", "groups"):
            assert sorted(rows_of(current_table(spark, os.path.join(out, name))), key=str) == sorted(rows_of(tables[name]), key=str)
        assert spark.table("staged_incidents").count() == 12
    with pytest.raises(Q.QualityError):
        daily_refresh(spark, sheet_rows(spark, TICKETS), out, AS_OF, strict=True)
