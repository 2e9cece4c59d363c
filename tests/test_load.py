"""The CSV hand-off and the raw-table load: exact round trip, empty text to NULL, full replace."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from conftest import rows_of, sort_key
from deskmetrics.plans.refresh import daily_refresh
from deskmetrics.schema import RAW_COLUMNS, RAW_SCHEMA
from deskmetrics.sources import exports as X
from deskmetrics.sources import handoff
from deskmetrics.sources.handoff import FILE_ROWS, load_raw, read_csv, write_csv, write_report_csv


def _odd_rows(spark):
    # Made-up rows for the test: commas, quotes, CR/LF, outer spaces, empty text, microseconds.
    base = {c: None for c in RAW_COLUMNS}
    rows = []
    for i, notes in enumerate(['a, "b"\r\nc', "  spaced  ", "", None, "ünï ☃"]):
        r = dict(base, export_file=f"f{i}.xlsx", inc_number=f"INC{i}", inc_close_notes=notes,
                 inc_short_description="" if i == 1 else "x",
                 inc_sys_created_on=datetime(2024, 1, 1, 9, 0, 0, 123456),
                 inc_resolved_at=datetime(2024, 1, 2, 9, 0, 0, 1) if i % 2 else None,
                 resolution_time_hours=24.0 if i % 2 else None)
        rows.append(tuple(r[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_csv_round_trip_keeps_values_and_nulls_empty_text(spark):
    df = _odd_rows(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="handoff-"), "csv")
    back = X.conform_raw(read_csv(spark, write_csv(df, path)))
    assert sorted(rows_of(back), key=sort_key) == sorted(rows_of(X.conform_raw(df)), key=sort_key)
    notes = {r["inc_number"]: r["inc_close_notes"] for r in back.collect()}
    assert notes["INC0"] == 'a, "b"\r\nc' and notes["INC1"] == "  spaced  " and notes["INC2"] is None


def test_a_large_partition_is_handed_off_in_several_files(spark):
    root = tempfile.mkdtemp(prefix="handoff-")
    rows = spark.range(2 * FILE_ROWS + 1).coalesce(1)
    back = read_csv(spark, write_csv(rows, root), rows.schema)
    assert len(back.inputFiles()) == 3
    assert back.agg(F.count("id"), F.count_distinct("id")).first() == (2 * FILE_ROWS + 1,) * 2
    assert len(read_csv(spark, write_report_csv(rows, root, ["id"]), rows.schema).inputFiles()) == 1


def test_daily_refresh_hands_off_in_files_of_bounded_length(spark, small_dir, monkeypatch):
    monkeypatch.setattr(handoff, "FILE_ROWS", 100)
    root = tempfile.mkdtemp(prefix="refresh-")
    rows = X.ticket_rows(spark, small_dir)
    daily_refresh(spark, rows, root)
    written = read_csv(spark, os.path.join(root, "handoff", "*"))
    per_file = [r["count"] for r in written.groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == X.extract_exports(rows).count() > 100 >= max(per_file)


def test_load_replaces_in_full(spark, small_dir):
    extract = X.extract_exports(X.ticket_rows(spark, small_dir))
    root = tempfile.mkdtemp(prefix="load-")
    first = load_raw(spark, extract, os.path.join(root, "h1"), os.path.join(root, "raw")).count()
    second = load_raw(spark, extract, os.path.join(root, "h2"), os.path.join(root, "raw")).count()
    assert first == second == extract.count()


def test_catalog_table_is_created_once_and_replaced(spark, small_dir):
    extract = X.extract_exports(X.ticket_rows(spark, small_dir))
    root = tempfile.mkdtemp(prefix="load-")
    name = "raw_tickets_" + os.path.basename(root).replace("-", "_")
    for i in range(2):
        table = load_raw(spark, extract, os.path.join(root, f"h{i}"), os.path.join(root, "raw"), table_name=name)
        assert table.count() == extract.count()
    assert [f.dataType for f in spark.table(name).schema.fields] == [f.dataType for f in RAW_SCHEMA.fields]
    expected = X.conform_raw(extract)
    assert sorted(rows_of(spark.table(name)), key=sort_key) == sorted(rows_of(expected), key=sort_key)
    assert spark.table(name).where(F.col("inc_short_description") == "").count() == 0
