"""Incremental loads and streams: stopping and restarting never loses or double-counts rows."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from conftest import rows_of, sort_key
from deskmetrics.operators.daily import daily_kpis
from deskmetrics.operators.history import current_tickets
from deskmetrics.operators.staging import stage_incidents
from deskmetrics.operators.summary import incident_summary
from deskmetrics.plans import incremental as INC
from deskmetrics.sources import csv_records as CSV
from deskmetrics.sources import exports as X
from deskmetrics.sources.batches import BatchLedger
from deskmetrics.streaming import tickets as S


def same(a, b):
    assert sorted(rows_of(a), key=sort_key) == sorted(rows_of(b), key=sort_key)


def scratch():
    return tempfile.mkdtemp(prefix="deskmetrics-resume-")


def test_export_load_resumes_after_stops(spark, small_dir):
    rows, files = X.ticket_rows(spark, small_dir), X.export_files(spark, small_dir)
    root = scratch()
    INC.incremental_export_load(spark, rows, files, root, files_per_batch=2, max_batches=1)
    # A stop inside the next batch: its rows were written but never recorded.
    ledger = BatchLedger(spark, root)
    partial = X.extract_exports(rows).limit(5)
    ledger.write_part("raw", ledger.next_id(), partial)
    INC.incremental_export_load(spark, rows, files, root, files_per_batch=2, max_batches=1)
    final = INC.incremental_export_load(spark, rows, files, root, files_per_batch=2)
    known = files.select(F.col("file_name").alias("export_file"))
    expected = X.extract_exports(rows).join(known, "export_file", "left_semi")
    same(final, expected)
    # Nothing new: a rerun changes nothing.
    same(INC.incremental_export_load(spark, rows, files, root, files_per_batch=2), expected)
    recorded = ledger.records()
    assert recorded.count() == files.count()
    assert recorded.agg(F.sum("row_count")).first()[0] == expected.count()


def test_upsert_matches_one_pass(spark, small_dir):
    rows, files = X.ticket_rows(spark, small_dir), X.export_files(spark, small_dir)
    root = scratch()
    INC.upsert_current_tickets(spark, rows, files, root, files_per_batch=1, max_batches=2)
    final = INC.upsert_current_tickets(spark, rows, files, root, files_per_batch=1)
    same(final, current_tickets(rows, files))
    same(INC.upsert_current_tickets(spark, rows, files, root, files_per_batch=1), current_tickets(rows, files))


def test_incremental_daily_matches_full(spark, small_dir):
    rows, files = X.ticket_rows(spark, small_dir), X.export_files(spark, small_dir)
    root = scratch()
    INC.incremental_daily_kpis(spark, rows, files, root, files_per_batch=2, max_batches=1)
    final = INC.incremental_daily_kpis(spark, rows, files, root, files_per_batch=2)
    raw = X.conform_raw(X.extract_exports(rows))
    expected = daily_kpis(incident_summary(stage_incidents(raw)))
    same(final, expected)


def _split_into_files(spark, df, folder, parts):
    """Writes the rows as several files so a stream sees several batches (test input only)."""
    df.repartition(parts).write.mode("overwrite").parquet(folder)


def test_streams_over_several_batches_and_a_restart(spark, small_dir):
    rows = X.ticket_rows(spark, small_dir)
    files = X.export_files(spark, small_dir)
    root = scratch()
    first, second = os.path.join(root, "in", "a"), os.path.join(root, "in", "b")
    half_a, half_b = rows.randomSplit([0.5, 0.5], seed=3)
    _split_into_files(spark, half_a, first, 3)
    source = os.path.join(root, "in", "*")
    out_daily, out_checks, out_current = (os.path.join(root, n) for n in ("daily", "checks", "current"))
    S.streaming_daily_volume(spark, source, rows.schema, out_daily, max_files=1)
    S.streaming_raw_checks(spark, source, rows.schema, out_checks, max_files=1)
    S.streaming_current_tickets(spark, source, rows.schema, files, out_current, max_files=1)
    _split_into_files(spark, half_b, second, 2)
    daily = S.streaming_daily_volume(spark, source, rows.schema, out_daily, max_files=1)
    checks = S.streaming_raw_checks(spark, source, rows.schema, out_checks, max_files=1)
    current = S.streaming_current_tickets(spark, source, rows.schema, files, out_current, max_files=1)

    expected_daily = daily_kpis(incident_summary(stage_incidents(X.conform_raw(X.extract_exports(rows))))).select(
        "created_date", "total_incidents", "incidents_closed", "sla_met_count", "sla_applicable_count")
    same(daily, expected_daily)
    extract = X.extract_exports(rows)
    dup = extract.groupBy("inc_number").count().where("count > 1").count()
    outliers = extract.where("resolution_time_hours > 720 or resolution_time_hours < 0").count()
    assert rows_of(checks) == [(dup, outliers)]
    same(current, current_tickets(rows, files))


def test_csv_stream_equals_batch_parse(spark, small_dir):
    records = X.read_table(spark, small_dir, "csv_records")
    root = scratch()
    source = os.path.join(root, "in")
    _split_into_files(spark, records, source, 3)
    S.streaming_csv_ingest(spark, source, records.schema, os.path.join(root, "out"), max_files=1)
    parsed = S.streaming_csv_ingest(spark, source, records.schema, os.path.join(root, "out"), max_files=1)
    good, bad = CSV.parse_csv_records(records)
    same(parsed, good)
    same(CSV.quarantined(S.settled_records(spark, os.path.join(root, "out"))), bad)


def test_csv_records_wait_for_the_header_of_their_file(spark):
    root = scratch()
    source, out = os.path.join(root, "in"), os.path.join(root, "out")
    turned = list(reversed(CSV.EXPORT_COLUMNS))
    # Made-up records: the first file's columns are in reverse, and its header comes last.
    body = ",".join("INC1" if c == "inc_number" else "" for c in turned)
    batches = [[("a.csv", 1, body), ("a.csv", 2, "too,few")], [("b.csv", 0, ",".join(CSV.EXPORT_COLUMNS))],
               [("a.csv", 0, ",".join(turned))]]
    schema = "file_name string, record_no long, record string"
    for batch in batches:
        records = spark.createDataFrame(batch, schema)
        records.write.mode("append").parquet(source)
        parsed = S.streaming_csv_ingest(spark, source, records.schema, out)
    same(parsed, CSV.parse_csv_records(spark.createDataFrame(sum(batches, []), schema))[0])
    assert [(r["record_no"], r["inc_number"]) for r in parsed.collect()] == [(1, "INC1")]
    assert [r["record_no"] for r in CSV.quarantined(S.settled_records(spark, out)).collect()] == [2]


def test_current_tickets_can_be_read_between_batches(spark, small_dir, caplog):
    rows, files = X.ticket_rows(spark, small_dir), X.export_files(spark, small_dir)
    root = scratch()
    source = os.path.join(root, "in")
    names = [r[0] for r in rows.select("export_file").distinct().collect()]
    half = rows.where(F.col("export_file").isin(names[::2]))
    half.write.parquet(source)
    same(S.streaming_current_tickets(spark, source, rows.schema, files, os.path.join(root, "out")), current_tickets(half, files))
    table = INC.current_ticket_table(spark, os.path.join(root, "out", "current"), rows, files)
    same(table.read(), current_tickets(half, files))
    # A batch that runs again starts from the batches before it.
    table.merge(0, current_tickets(half, files), INC.merge_current)
    same(table.read(), current_tickets(half, files))


def test_batches_of_current_tickets_do_not_rewrite_the_table(spark, small_dir):
    rows, files = X.ticket_rows(spark, small_dir), X.export_files(spark, small_dir)
    table = INC.current_ticket_table(spark, os.path.join(scratch(), "current"), rows, files)
    layout, new, batches = current_tickets(rows, files).schema, 300, 17

    def batch(i):
        # Made-up tickets: INC0 comes with every batch, its newest snapshot with batch 5; the others come once.
        row = {f.name: None for f in layout} | {"export_file": f"f{i}", "snapshot_count": 1}
        day = datetime(2024, 1, 31 if i == 5 else 1 + i)
        names = ["INC0", *(f"INC{i}-{k}" for k in range(new))]
        return spark.createDataFrame([tuple((row | {"inc_number": n, "exported_at": day}).values()) for n in names],
                                     "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in layout) + ">")

    for i in range(batches):
        table.merge(i, batch(i), INC.merge_current)
    table.merge(batches - 1, batch(batches - 1), INC.merge_current)
    current = table.read()
    assert current.count() == 1 + batches * new
    assert rows_of(current.where("inc_number = 'INC0'").select("export_file", "snapshot_count")) == [("f5", batches)]
    assert table.read(6).count() == 1 + 7 * new
    stored = spark.read.schema("inc_number string").option("recursiveFileLookup", True).parquet(table.path)
    assert stored.where("inc_number is not null").count() < 3 * batches * new


def test_raw_checks_warn_once_per_kind(spark, small_dir, caplog):
    rows = X.ticket_rows(spark, small_dir)
    root = scratch()
    for _ in range(2):
        rows.coalesce(1).write.mode("append").parquet(os.path.join(root, "in"))
        S.streaming_raw_checks(spark, os.path.join(root, "in"), rows.schema, os.path.join(root, "out"))
    assert sum(S.RAW_CHECKS["repeated"] in r.getMessage() for r in caplog.records) == 1
