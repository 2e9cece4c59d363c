"""SLA alerts: one per breach, on time, corrected by late files, and never repeated; the tickets are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

from deskmetrics.streaming.alerts import sla_breach_alerts

SCHEMA = ("export_file string, sheet_name string, inc_number string, inc_assignment_group string, inc_state string, inc_priority string, "
          "inc_sys_created_on timestamp_ntz")
DAY = datetime(2024, 1, 10)
FILES = {"f1": DAY, "f2": DAY + timedelta(days=1), "f3": DAY + timedelta(days=2), "late": DAY + timedelta(hours=12)}


def row(file, number, state, created, priority="2 - High", group="A"):
    return file, "Raw Data", number, group, state, priority, created


def plain_alerts(rows, as_of):
    """By trying every moment at which a ticket's newest snapshot or its breach could change."""
    hours, out = {"1 - Critical": 4, "2 - High": 24}, {}
    for number in {r[2] for r in rows}:
        found = sorted((FILES[r[0]], r) for r in rows if r[2] == number)
        due = {r: r[6] + timedelta(hours=hours[r[5]]) for _, r in found if r[5] in hours and r[6]}
        for moment in sorted({at for at, _ in found} | set(due.values())):
            newest = [r for at, r in found if at <= moment]
            if moment <= as_of and newest and newest[-1][4] in ("New", "In Progress", "On Hold") and due.get(newest[-1], as_of + DAY.resolution) <= moment:
                out[number] = (newest[-1][3], newest[-1][5], due[newest[-1]], moment)
                break
    return out


def test_alerts_stay_right_while_files_arrive(spark, tmp_path):
    source, root = str(tmp_path / "rows"), str(tmp_path / "job")
    files = spark.createDataFrame(list(FILES.items()), "file_name string, exported_at timestamp_ntz")
    schema = spark.createDataFrame([], SCHEMA).schema
    first = [row("f1", "at once", "New", DAY - timedelta(days=3)), row("f1", "ahead", "On Hold", DAY), row("f1", "solved", "Closed", DAY - timedelta(days=3)),
             row("f1", "no target", "New", DAY - timedelta(days=30), "?"), row("f1", "disproved", "New", DAY - timedelta(hours=1)),
             row("f1", "no time", "New", None), row("f1", "regrouped", "New", DAY - timedelta(hours=6))]
    second = [row("f3", "solved", "In Progress", DAY - timedelta(days=3)), row("f2", "ahead", "On Hold", DAY), row("f1", "at once", "New", DAY - timedelta(days=3)),
              row("late", "disproved", "Closed", DAY - timedelta(hours=1)), row("late", "regrouped", "New", DAY - timedelta(hours=6), "1 - Critical", "B")]
    seen = []

    def run(rows, as_of):
        if rows:
            spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(source)
            seen.extend(rows)
        got = {r["inc_number"]: tuple(r)[1:] for r in sla_breach_alerts(spark, source, schema, files, root, as_of).collect()}
        assert got == {k: (v[0], v[1], v[2], v[3]) for k, v in plain_alerts(seen, as_of).items()}
        told = spark.read.parquet(f"{root}/notices").groupBy("run").pivot("notice", ["raised", "corrected", "withdrawn"]).agg({"inc_number": "count"})
        last = told.orderBy("run").collect()
        return set(got), [tuple(x or 0 for x in r[1:]) for r in last]

    assert run(first, DAY + timedelta(hours=1)) == ({"at once"}, [(1, 0, 0)])
    # No new rows: time alone raises the alerts that were scheduled.
    alerts, told = run([], DAY + timedelta(hours=24))
    assert alerts == {"at once", "ahead", "disproved", "regrouped"} and told[-1] == (3, 0, 0)
    alerts, told = run(second, DAY + timedelta(days=5))
    assert alerts == {"at once", "ahead", "solved", "regrouped"} and told[-1] == (1, 1, 1)
    again, told_again = run([], DAY + timedelta(days=5))
    assert again == alerts and told_again == told
