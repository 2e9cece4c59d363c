"""Hand-computed boundary rows for the classification and roll-up rules."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import pct
from deskmetrics.operators.daily import daily_kpis
from deskmetrics.operators.groups import group_performance
from deskmetrics.operators.quality import raw_data_checks
from deskmetrics.operators.reports import category_breakdown, closure_rate_by_group, monthly_summary
from deskmetrics.operators.staging import stage_incidents
from deskmetrics.operators.summary import incident_summary
from deskmetrics.schema import RAW_COLUMNS, RAW_SCHEMA
from deskmetrics.sources.exports import add_resolution_hours

AS_OF = datetime(2024, 1, 31)

# (id, priority, state, created, resolved) and the expected classes:
# sla, timeframe, bucket, fcr, hours flag, days open, aging, time of day, weekend.
BOUNDARY = [
    ("E01", "1 - Critical", "Closed", "2024-01-01 09:00:00", "2024-01-01 13:00:00",
     ("Met", "Same Day", "1-4 hours", "Non-FCR", "Business Hours", None, None, "Morning", "Weekday")),
    ("E02", "1 - Critical", "Closed", "2024-01-01 08:59:59", "2024-01-01 13:00:00",
     ("Missed", "Same Day", "4-24 hours", "Non-FCR", "Off Hours", None, None, "Morning", "Weekday")),
    ("E03", "2 - High", "Closed", "2024-01-02 17:59:00", "2024-01-03 17:59:00",
     ("Met", "Multi-Day", "4-24 hours", "Non-FCR", "Business Hours", None, None, "Afternoon", "Weekday")),
    ("E04", "3 - Moderate", "Closed", "2024-01-02 18:30:00", "2024-01-05 18:30:00",
     ("Met", "Multi-Day", "1-3 days", "Non-FCR", "Off Hours", None, None, "Afternoon", "Weekday")),
    ("E05", "4 - Low", "Closed", "2024-01-06 12:30:00", "2024-01-13 12:30:00",
     ("Met", "Multi-Day", "3-7 days", "Non-FCR", "Off Hours", None, None, "Morning", "Weekend")),
    ("E06", "4 - Low", "Closed", "2023-12-01 19:00:00", "2024-01-01 19:00:00",
     ("Missed", "Multi-Day", "> 1 week", "Non-FCR", "Off Hours", None, None, "Evening", "Weekday")),
    ("E07", "5 - Planning", "Closed", "2024-01-07 23:30:00", "2024-01-08 00:30:00",
     ("Missed", "Multi-Day", "≤ 1 hour", "FCR", "Off Hours", None, None, "Evening", "Weekend")),
    ("E08", "2 - High", "Canceled", "2024-01-07 05:00:00", "2024-01-07 04:00:00",
     ("Met", "Same Day", "≤ 1 hour", "FCR", "Off Hours", None, None, "Night", "Weekend")),
    ("E09", "1 - Critical", "New", "2024-01-29 00:00:01", None,
     ("Unknown", "Unresolved", "Unresolved", "Non-FCR", "Off Hours", 1, "New (≤ 1 day)", "Night", "Weekday")),
    ("E10", "3 - Moderate", "In Progress", "2024-01-23 06:00:00", None,
     ("Unknown", "Unresolved", "Unresolved", "Non-FCR", "Off Hours", 7, "Recent (1-7 days)", "Morning", "Weekday")),
    ("E11", "4 - Low", "On Hold", "2024-01-01 00:00:00", None,
     ("Unknown", "Unresolved", "Unresolved", "Non-FCR", "Off Hours", 30, "Aging (1-4 weeks)", "Night", "Weekday")),
    ("E12", "4 - Low", "On Hold", "2023-12-31 00:00:00", None,
     ("Unknown", "Unresolved", "Unresolved", "Non-FCR", "Off Hours", 31, "Critical Age (> 30 days)", "Night", "Weekend")),
]

CLASSES = ["sla_status", "resolution_timeframe", "resolution_time_bucket", "fcr_flag",
           "created_during_business_hours", "days_open", "aging_bucket", "time_of_day_created", "weekend_flag"]


def ts(text):
    return None if text is None else datetime.fromisoformat(text)


def raw_frame(spark, rows):
    """Raw rows from dicts of column values (the rest NULL), with elapsed hours."""
    out = []
    for r in rows:
        full = {c: None for c in RAW_COLUMNS}
        full.update(r)
        out.append(tuple(full[c] for c in RAW_COLUMNS))
    return add_resolution_hours(spark.createDataFrame(out, RAW_SCHEMA).drop("resolution_time_hours"))


@pytest.fixture(scope="module")
def boundary(spark):
    rows = [dict(inc_number=i, inc_priority=p, inc_state=s, inc_sys_created_on=ts(c), inc_resolved_at=ts(r),
                 inc_category="Software", inc_assignment_group="G") for i, p, s, c, r, _ in BOUNDARY]
    raw = raw_frame(spark, rows)
    return raw, incident_summary(stage_incidents(raw, AS_OF), AS_OF)


def test_boundary_classes(boundary):
    _raw, incidents = boundary
    got = {r["incident_number"]: tuple(r[c] for c in CLASSES) for r in incidents.collect()}
    for i, *_rest, expected in BOUNDARY:
        assert got[i] == expected, i


def test_boundary_daily_figures(boundary):
    raw, incidents = boundary
    daily = {r["created_date"]: r for r in daily_kpis(incidents, AS_OF).collect()}
    assert daily[date(2024, 1, 7)]["fcr_rate_pct"] == 200.0
    assert daily[date(2024, 1, 1)]["closure_rate_pct"] == 66.67
    assert daily[date(2024, 1, 1)]["sla_compliance_pct"] == 50.0
    jan29 = daily[date(2024, 1, 29)]
    assert jan29["sla_compliance_pct"] == 0.0
    assert jan29["avg_resolution_time_hours"] is None and jan29["median_resolution_time_hours"] is None
    assert raw_data_checks(raw).first()["duration_outliers"] == 2


def test_pct_rounds_exactly(spark):
    row = spark.range(1).select(pct(F.lit(23), F.lit(160)).alias("a"), pct(F.lit(1), F.lit(0)).alias("b"),
                                pct(F.lit(2), F.lit(3)).alias("c")).first()
    assert (row["a"], row["b"], row["c"]) == (14.38, 0.0, 66.67)


def test_daily_percentiles_interpolate(spark):
    rows = [dict(inc_number=f"N{i}", inc_priority="2 - High", inc_state="Closed",
                 inc_sys_created_on=datetime(2024, 1, 3, 1), inc_resolved_at=datetime(2024, 1, 3, 1 + h))
            for i, h in enumerate([1, 2, 3, 10])]
    daily = daily_kpis(incident_summary(stage_incidents(raw_frame(spark, rows), AS_OF), AS_OF), AS_OF).first()
    assert daily["median_resolution_time_hours"] == pytest.approx(2.5)
    assert daily["p90_resolution_time_hours"] == pytest.approx(7.9)


def test_group_rank_gap_null_mean_and_specialization(spark):
    rows = []
    # A 4-row group faster than a 5-row group: filtered out after ranking, leaving a gap.
    rows += [dict(inc_number=f"S{i}", inc_priority="2 - High", inc_state="Closed", inc_assignment_group="SMALL",
                  inc_category="Network", inc_sys_created_on=datetime(2024, 1, 3), inc_resolved_at=datetime(2024, 1, 3, 1))
             for i in range(4)]
    rows += [dict(inc_number=f"B{i}", inc_priority="2 - High", inc_state="Closed", inc_assignment_group="BIG",
                  inc_category="Network", inc_sys_created_on=datetime(2024, 1, 3), inc_resolved_at=datetime(2024, 1, 3, 5))
             for i in range(5)]
    # A 5-row group with nothing closed (NULL mean, ranked last for speed) holding only Finance tickets.
    rows += [dict(inc_number=f"O{i}", inc_priority="4 - Low", inc_state="New", inc_assignment_group="OPEN",
                  inc_category="Finance", inc_sys_created_on=datetime(2024, 1, 3))
             for i in range(5)]
    incidents = incident_summary(stage_incidents(raw_frame(spark, rows), AS_OF), AS_OF)
    groups = {r["assignment_group"]: r for r in group_performance(incidents, AS_OF).collect()}
    assert set(groups) == {"BIG", "OPEN"}
    assert groups["BIG"]["speed_rank"] == 2
    assert groups["OPEN"]["speed_rank"] == 3
    assert groups["OPEN"]["avg_resolution_time_hours"] is None
    assert groups["OPEN"]["primary_specialization"] == "Software"
    assert groups["BIG"]["primary_specialization"] == "Network"
    assert groups["OPEN"]["performance_tier"] == "Needs Improvement"


def test_reports_fold_case_but_marts_do_not(spark):
    rows = [dict(inc_number="A", inc_state="closed", inc_assignment_group="G", inc_sys_created_on=datetime(2024, 1, 3)),
            dict(inc_number="B", inc_state="Closed", inc_assignment_group="G", inc_sys_created_on=datetime(2024, 1, 3))]
    raw = raw_frame(spark, rows)
    assert closure_rate_by_group(raw).first()["closed_tickets"] == 2
    assert monthly_summary(raw).first()["closure_rate_percent"] == 100.0
    daily = daily_kpis(incident_summary(stage_incidents(raw, AS_OF), AS_OF), AS_OF).first()
    assert daily["incidents_closed"] == 1


def test_iso_week_sits_beside_calendar_year(spark):
    raw = raw_frame(spark, [dict(inc_number="W", inc_sys_created_on=datetime(2024, 12, 30, 10))])
    staged = stage_incidents(raw, AS_OF).first()
    assert (staged["created_year"], staged["created_week"], staged["created_day_of_week"]) == (2024, 1, 1)


def test_published_category_shares(spark):
    counts = [("Software", 3488), ("Hardware-Infrastructure", 1154), ("Workstation", 184), ("Network", 104),
              ("Finance", 39), ("Business Service", 14), ("Collaboration", 10), ("Facilities", 4), ("Hardware", 2)]
    rows = [(c,) for c, n in counts for _ in range(n)]
    raw = spark.createDataFrame(rows, "inc_category string")
    got = [(r["category"], r["percentage"]) for r in category_breakdown(raw).collect()]
    assert [p for _c, p in got] == [69.77, 23.08, 3.68, 2.08, 0.78, 0.28, 0.2, 0.08, 0.04]
