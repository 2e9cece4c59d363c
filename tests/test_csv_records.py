"""CSV drop parsing equals Python's csv module on the sample drops and on hand-made records."""

import csv
import datetime
import io
import re

import pytest

from conftest import data_dir
from deskmetrics.schema import EXPORT_COLUMNS
from deskmetrics.sources.csv_records import csv_as_raw, csv_quarantine_summary, parse_csv_records

HEADER = ",".join(EXPORT_COLUMNS)
TIME = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?")


def py_time(s):
    if s is None or s == "":
        return None
    if not TIME.fullmatch(s):
        raise ValueError(s)
    return datetime.datetime.strptime(s, "%Y-%m-%d %H:%M:%S.%f" if "." in s else "%Y-%m-%d %H:%M:%S")


def brute_force(records):
    good, bad = {}, {}
    for file_name, record_no, record in records:
        if record_no == 0:
            continue
        # QUOTE_NOTNULL: an empty unquoted field reads as None, a quoted "" as empty text.
        fields = next(csv.reader(io.StringIO(record, newline=""), quoting=csv.QUOTE_NOTNULL)) if record else [None]
        key = (file_name, record_no)
        if len(fields) != 15:
            bad[key] = "field_count"
            continue
        try:
            times = py_time(fields[5]), py_time(fields[6])
        except ValueError:
            bad[key] = "time"
            continue
        values = list(fields)
        values[5], values[6] = times
        good[key] = tuple(values)
    return good, bad


def check(spark, records):
    df = spark.createDataFrame(records, "file_name string, record_no long, record string")
    good_df, bad_df = parse_csv_records(df)
    good = {(r[0], r[1]): tuple(r[2:]) for r in good_df.collect()}
    bad = {(r["file_name"], r["record_no"]): r["reason"] for r in bad_df.collect()}
    exp_good, exp_bad = brute_force(records)
    assert bad == exp_bad
    assert good == exp_good
    summary = csv_quarantine_summary(df).collect()
    for r in summary:
        assert r["good_records"] + r["field_count_errors"] + r["time_errors"] == r["records"]


def test_hand_made_records(spark):
    # Made-up records for the test: quoting, embedded line breaks, bad counts and bad times.
    body = [
        'svc,Software,INC1,2 - High,,2024-01-01 10:00:00,2024-01-01 11:00:00.5,a,Closed,ci,c,"desc, with comma",G,code,"notes ""quoted""\nsecond line"',
        ',Network,INC2,4 - Low,TBD,2024-02-29 23:59:59.123456,,,New,,,,,,',
        'svc,Software,INC3,2 - High,,2024-02-30 10:00:00,,a,Closed,ci,c,d,G,code,n',
        'svc,Software,INC4,2 - High,,2024-01-01 25:00:00,,a,Closed,ci,c,d,G,code,n',
        'svc,Software,INC5,2 - High,,N/A,,a,Closed,ci,c,d,G,code,n',
        'too,few,fields',
        'svc,Software,INC6,2 - High,,2024-01-01 10:00:00,,a,Closed,ci,c,d,G,code,n,extra',
        '  spaced  ,Software,INC7,1 - Critical,,2024-01-01 10:00:00,2023-12-31 09:00:00,a,Closed,ci,c,"",G,code,"\r\n"',
        '',
        'svc,Software,INC9,2 - High,,2024-01-01 10:00:00,"",a,Closed,ci,c,d,G,code,n',
        'svc,Software,INC8,2 - High,,2024-01-01 10:00:00.1234567,,a,Closed,ci,c,d,G,code,n',
    ]
    records = [("f1.csv", 0, HEADER)] + [("f1.csv", i + 1, r) for i, r in enumerate(body)]
    check(spark, records)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_sample_drops(spark, scale):
    df = spark.read.parquet(f"{data_dir(scale)}/csv_records.parquet")
    records = [(r[0], r[1], r[2]) for r in df.select("file_name", "record_no", "record").collect()]
    check(spark, records)


def test_raw_layout_adds_hours(spark):
    records = [("f.csv", 0, HEADER),
               ("f.csv", 1, "s,Software,INC1,2 - High,,2024-01-01 10:00:00,2024-01-01 08:30:00,a,Closed,ci,c,d,G,code,n")]
    good, _ = parse_csv_records(spark.createDataFrame(records, "file_name string, record_no long, record string"))
    row = csv_as_raw(good).collect()[0]
    assert row["export_file"] == "f.csv"
    assert row["resolution_time_hours"] == pytest.approx(-1.5)


def test_merged_sources_keep_every_row(spark, small_dir):
    from deskmetrics import jobs
    from deskmetrics.sources import exports as X

    merged = jobs.merge_ticket_sources(spark, small_dir)
    extract = X.extract_exports(X.ticket_rows(spark, small_dir))
    good, _bad = parse_csv_records(X.read_table(spark, small_dir, "csv_records"))
    counts = {r["source"]: r["count"] for r in merged.groupBy("source").count().collect()}
    assert counts == {"workbook": extract.count(), "csv": good.count()}
    assert merged.columns[:2] == ["source", "export_file"]
    csv_rows = merged.where("source = 'csv'")
    missing = csv_rows.where(
        "inc_sys_created_on is not null and inc_resolved_at is not null and resolution_time_hours is null").count()
    assert missing == 0
