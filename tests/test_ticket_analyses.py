"""Forecasts, survival, bursts, levels, routes and percentiles against plain loops over made-up tickets."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from deskmetrics import jobs
from deskmetrics.operators.duration_sketches import duration_sketches, saved_view_percentiles
from deskmetrics.operators.durations import resolution_survival, working_time_to_resolve
from deskmetrics.operators.forecast import group_backlog_forecast, weekly_flows
from deskmetrics.operators.history import daily_kpi_restatements
from deskmetrics.operators.ticket_patterns import handover_paths, incident_bursts, levels, ticket_routes, volume_shifts
from deskmetrics.session import job_dir
from deskmetrics.sources.handoff import current_table

START, AS_OF = datetime(2024, 1, 3, 5), datetime(2024, 4, 1)
TICKET = ("inc_number string, inc_assignment_group string, inc_state string, inc_priority string, inc_cmdb_ci string, inc_caller_id string, "
          "inc_sys_created_on timestamp_ntz, inc_resolved_at timestamp_ntz, exported_at timestamp_ntz")
OPEN = ("New", "In Progress", "On Hold")


@pytest.fixture(scope="module")
def tickets():
    """Made-up tickets: (number, group, state, priority, item, caller, created, resolved, exported)."""
    draw, out = random.Random(8), []
    for k in range(600):
        created = START + timedelta(seconds=draw.randrange(80 * 86400), microseconds=draw.choice((0, 1)))
        resolved = created + timedelta(hours=draw.choice((-1, 0, 0.5, 1, 4, 30, 30, 400, 900)), seconds=draw.choice((0, 1)))
        out.append((f"INC{k}", draw.choice(("A", "A", "B", "b ", None)), draw.choice((*OPEN, "Closed", "Closed", "Closed", "Canceled", None)),
                    draw.choice(("1 - Critical", "4 - Low", "?", None)), draw.choice(("app", "net", None)), draw.choice(("x", "y", None)),
                    draw.choice((created,) * 20 + (None,)), draw.choice((resolved,) * 5 + (None,)), datetime(2024, 3, 30)))
    return out


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_working_time_leaves_out_nights_and_weekends(spark, tickets):
    def plain(start, end):
        if end < start:
            return -plain(end, start)
        total, day = timedelta(), start.replace(hour=0, minute=0, second=0, microsecond=0)
        while day < end:
            if day.weekday() < 5:
                total += max(timedelta(), min(end, day.replace(hour=18)) - max(start, day.replace(hour=9)))
            day += timedelta(days=1)
        return total

    friday = datetime(2024, 3, 1, 17)
    cases = [*tickets, ("weekend", None, None, None, None, None, friday, datetime(2024, 3, 4, 10), None),
             ("saturday", None, None, None, None, None, datetime(2024, 3, 2, 10), datetime(2024, 3, 2, 15), None)]
    got = {r["inc_number"]: r for r in working_time_to_resolve(spark.createDataFrame(cases, TICKET)).collect()}
    assert got["weekend"]["working_hours"] == 2 and got["saturday"]["working_hours"] == 0
    for number, *_, created, resolved, _ in cases:
        found = got[number]
        if created and resolved:
            assert found["working_hours"] == pytest.approx(plain(created, resolved) / timedelta(hours=1), abs=1e-9)
            assert found["elapsed_hours"] == pytest.approx((resolved - created) / timedelta(hours=1), abs=1e-9)
        else:
            assert found["working_hours"] is None and found["elapsed_hours"] is None


def test_survival_counts_open_tickets_as_unfinished(spark, tickets):
    levels_of = {"1 - Critical": "Critical", "4 - Low": "Low"}
    lasted = {}
    for _, _, state, priority, _, _, created, resolved, exported in tickets:
        end = exported if state in OPEN else resolved
        if created and end:
            lasted.setdefault(levels_of.get(priority, "Unknown"), []).append(((end - created) / timedelta(hours=1), state not in OPEN))
    want = {}
    for level, found in lasted.items():
        for hours in (1, 4, 24, 72, 168, 720):
            share = 1.0
            for d in {d for d, done in found if done and d <= hours}:
                share *= 1 - sum(done and x == d for x, done in found) / sum(x >= d for x, _ in found)
            want[level, hours] = (sum(d > hours for d, _ in found), pytest.approx(share))
    got = {(r["priority_level"], r["hours"]): (r["tickets_left"], r["unresolved_share"]) for r in resolution_survival(spark.createDataFrame(tickets, TICKET)).collect()}
    assert got == want


def test_survival_by_hand(spark):
    created, day = datetime(2024, 1, 1), datetime(2024, 1, 2)
    found = [("a", "Closed", 1), ("b", "Closed", 2), ("c", "New", None), ("d", "Closed", 48)]
    data = [(n, "", state, "4 - Low", "", "", created, created + timedelta(hours=h) if h else None, day) for n, state, h in found]
    got = {r["hours"]: (r["tickets_left"], round(r["unresolved_share"], 9)) for r in resolution_survival(spark.createDataFrame(data, TICKET)).collect()}
    assert got == {1: (3, 0.75), 4: (2, 0.5), 24: (1, 0.5), 72: (0, 0.0), 168: (0, 0.0), 720: (0, 0.0)}


def test_bursts_equal_a_plain_loop(spark, tickets):
    minute = timedelta(minutes=1)
    night = [(f"N{k}", "", "", "", "db", caller, datetime(2024, 2, 1, 22) + at * minute, None, None)
             for k, (at, caller) in enumerate([(0, "x"), (60, "x"), (60, "y"), (119, None), (170, "z"), (231, "x"), (231.5, "x"), (5000, "x")])]
    cases, want = [*tickets, *night], []
    for item in ("app", "net", "db"):
        found = sorted((created, number, caller) for number, _, _, _, ci, caller, created, *_ in cases if ci == item and created)
        burst = [found[0]]
        for ticket in [*found[1:], (datetime(2999, 1, 1), "", "")]:
            if ticket[0] - burst[-1][0] > 60 * minute:
                if len(burst) >= 3:
                    want.append((item, burst[0][0], burst[-1][0], len(burst), len({c for *_, c in burst} - {None}), burst[0][1]))
                burst = []
            burst.append(ticket)
    draw = random.Random(1)
    assert rows(incident_bursts(spark.createDataFrame(draw.sample(cases, len(cases)), TICKET))) == sorted(want, key=str)
    assert any(item == "db" and n == 5 for item, _, _, n, *_ in want)


def test_levels_cost_least():
    draw = np.random.default_rng(2)

    def cost(counts):
        return 15 - (2 * sum(counts) * math.log(sum(counts) / len(counts)) if sum(counts) else 0)

    for _ in range(30):
        counts = draw.poisson(draw.choice([0.1, 2, 30], 9))
        best = min(sum(cost(counts[a:b]) for a, b in zip((0, *cuts), (*cuts, 9))) for n in range(9) for cuts in combinations(range(1, 9), n))
        found = levels(counts, 15)
        assert sum(cost(counts[a : a + n]) for a, n, _ in found) == pytest.approx(best)
        assert [s for *_, s in found] == [sum(counts[a : a + n]) for a, n, _ in found] and sum(n for _, n, _ in found) == 9
    assert len(levels(np.full(52, 20), 15)) == 1 and [x[:2] for x in levels(np.repeat([5, 25], 10), 15)] == [(0, 10), (10, 10)]


def test_volume_shifts_cover_every_whole_week(spark, tickets):
    late = ("late", "only late", "", "", "", "", AS_OF + timedelta(days=1), None, None)
    got = volume_shifts(spark.createDataFrame([*tickets, late], TICKET), AS_OF).collect()
    first = datetime(2024, 1, 8)
    for group in {t[1] for t in tickets} | {"only late"}:
        found = sorted((r for r in got if r["inc_assignment_group"] == group), key=lambda r: r["level_start"])
        assert found[0]["level_start"] == first.date() and sum(r["weeks"] for r in found) == 12
        assert sum(r["tickets"] for r in found) == sum(bool(t[6]) and t[1] == group and first <= t[6] < AS_OF for t in tickets)
    assert volume_shifts(spark.createDataFrame([], TICKET), AS_OF).count() == 0


@pytest.fixture(scope="module")
def snapshots(spark):
    """Made-up snapshots of 120 tickets in 12 files, two of them exported at the same time."""
    draw = random.Random(9)
    files = {f"f{k:02}": datetime(2024, 1, 5) + timedelta(days=7 * min(k, 10)) for k in range(12)}
    found = []
    for k in range(120):
        created = START + timedelta(hours=draw.randrange(1500))
        for name in draw.sample(sorted(files), draw.randint(1, 9)):
            resolved = created + timedelta(hours=draw.choice((1, 100)))
            found.append((name, "Raw Data", f"INC{k}", draw.choice(("A", "B", "C", None)), draw.choice(("New", "Closed", "closed")),
                          draw.choice(("1 - Critical", "3 - Moderate", None)), draw.choice((created,) * 9 + (None,)), draw.choice((resolved, None))))
    data = [*found, *found[:20], ("f01", "Summary", "INC1", "Z", "New", None, START, None), ("gone", "Raw Data", "INC1", "Z", "New", None, START, None)]
    schema = ("export_file string, sheet_name string, inc_number string, inc_assignment_group string, inc_state string, inc_priority string, "
              "inc_sys_created_on timestamp_ntz, inc_resolved_at timestamp_ntz")
    by_ticket = {}
    for row in sorted(found, key=lambda r: (files[r[0]], r[0])):
        by_ticket.setdefault(row[2], []).append((files[row[0]], *row[3:]))
    manifest = spark.createDataFrame(list(files.items()), "file_name string, exported_at timestamp_ntz")
    return spark.createDataFrame(data, schema), manifest, by_ticket


def test_paths_equal_all_subsequences(spark, snapshots, tmp_path):
    data, files, by_ticket = snapshots

    def stored(df, name):
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    counts = Counter()
    for found in by_ticket.values():
        groups = [group for _, group, *_ in found if group]
        route = [g for k, g in enumerate(groups) if not k or g != groups[k - 1]]
        counts.update({path for n in range(2, len(route) + 1) for path in combinations(route, n)})
    got = {tuple(r["path"]): r["tickets"] for r in handover_paths(ticket_routes(data, files), stored).collect()}
    assert got == {path: n for path, n in counts.items() if n >= 5} and max(map(len, got)) > 3


def test_restated_days(spark, snapshots):
    data, files, by_ticket = snapshots
    targets = {"1 - Critical": 4, "3 - Moderate": 72}

    def figures(day, moment):
        newest = [next((s for s in reversed(found) if s[0] <= moment), None) for found in by_ticket.values()]
        of_day = [s for s in newest if s and s[4] and s[4].date() == day]
        hours = [(s[3], (s[5] - s[4]) / timedelta(hours=1)) for s in of_day if s[5]]
        met = sum(h <= targets.get(priority, -1) for priority, h in hours)
        pct = [math.floor(10_000 * a / b + 0.5) / 100 if b else 0 for a, b in ((sum(s[2] == "Closed" for s in of_day), len(of_day)), (met, len(hours)))]
        return len(of_day), *pct

    got = {r[0]: r[1:] for r in map(tuple, daily_kpi_restatements(data, files, AS_OF).collect())}
    want = {}
    for day in {s[4].date() for found in by_ticket.values() for s in found if s[4]}:
        report = datetime.combine(day, datetime.min.time()) + timedelta(days=7)
        latest = figures(day, AS_OF)
        if latest[0] and report <= AS_OF:
            want[day] = tuple(x for pair in zip(figures(day, report), latest) for x in pair)
    assert got == want and any(a != b for a, b, *_ in want.values())


def test_forecast_starts_from_the_open_tickets(spark, tickets):
    got = group_backlog_forecast(weekly_flows(spark.createDataFrame(tickets, TICKET), AS_OF), AS_OF).collect()
    for r in got:
        week_end = r["week_end"]
        known = week_end if week_end <= AS_OF else AS_OF
        opened = sum(t[1] == r["inc_assignment_group"] and bool(t[6]) and t[6] < known and (t[2] in OPEN or bool(t[7]) and t[7] >= known) for t in tickets)
        assert r["open_tickets"] == (opened if week_end <= AS_OF else None) and r["expected_open"] >= 0
        assert week_end <= AS_OF or r["plain_guess"] == opened
    assert len(got) == 8 * len({t[1] for t in tickets})
    steady = [(f"{k}", "A", "New", "", "", "", AS_OF - timedelta(days=k, hours=1), None, None) for k in range(84)]
    weeks = [round(r["expected_open"], 6) for r in group_backlog_forecast(weekly_flows(spark.createDataFrame(steady, TICKET), AS_OF), AS_OF).collect()]
    assert weeks == [63, 70, 77, 84, 91, 98, 105, 112]
    assert group_backlog_forecast(weekly_flows(spark.createDataFrame([], TICKET), AS_OF), AS_OF).count() == 0


def test_forecast_beats_the_plain_guess(spark, mid_dir):
    jobs.group_backlog_forecast(spark, mid_dir)
    errors = current_table(spark, os.path.join(job_dir(spark, "group_backlog_forecast", mid_dir), "errors")).first()
    assert errors["forecast_error"] < errors["guess_error"]


def test_percentiles_from_sketches(spark, mid_dir):
    incidents = jobs.incident_table(spark, mid_dir).select("created_date", "priority_level", "category", "current_state", "resolution_time_hours").toPandas()
    filters = jobs.X.read_table(spark, mid_dir, "saved_filters")
    sketches = duration_sketches(jobs.incident_table(spark, mid_dir))
    matched = {r["filter_id"]: r for r in filters.collect()}
    closed = incidents[(incidents["current_state"] == "Closed") & incidents["resolution_time_hours"].notna()]
    for r in saved_view_percentiles(filters, sketches).collect():
        f, found = matched[r["filter_id"]], closed
        days = {"weekly_sla_trend": 84, "aging_distribution": None}.get(f["chart"], 30)
        today = datetime(2024, 7, 1).date()
        start, end = f["date_from"] or (days and today - timedelta(days=days)), f["date_to"] or (days and today)
        found = found[[(not start or d >= start) and (not end or d < end) for d in found["created_date"]]]
        for column in ("priority_levels", "categories"):
            if f[column] is not None:
                found = found[found[{"priority_levels": "priority_level", "categories": "category"}[column]].isin(f[column])]
        values = np.sort(found["resolution_time_hours"])
        assert r["closed_rows"] == len(values)
        for share, value in ((0.5, r["approx_median"]), (0.9, r["approx_p90"])):
            if not len(values):
                assert value is None
                continue
            low, high = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
            assert low <= high and max(low - share * len(values), share * len(values) - high) <= max(1, 0.01 * len(values))
