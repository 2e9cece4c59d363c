"""Parse staged CSV drops, one logical record per row, into typed ticket rows.

Records are split with built-in functions (JVM side, no Python per row), from
left to right.  A field wrapped in quotes is unquoted and its doubled quotes
become one; an empty unquoted field is NULL.  Each file's header record
(record 0) maps field positions to columns by name.  Good records have exactly
15 fields and empty or valid times; every other record is quarantined with its
reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import hours_between
from deskmetrics.schema import EXPORT_COLUMNS, RAW_COLUMNS, TIME_COLUMNS

# A comma and the field after it: quoted (up to the closing quote, or to the end if there is none) or plain.
FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*+|\z)|[^,]*+)'
# yyyy-MM-dd HH:mm:ss with an optional dot and 1 to 6 fraction digits.
TIME_TEXT = r"\A\d{4}-\d{2}-\d{2} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
FIELD_COUNT_ERROR = "field_count"
TIME_ERROR = "time"

PARSED_COLUMNS = ["file_name", "record_no"] + EXPORT_COLUMNS
QUARANTINE_COLUMNS = ["file_name", "record_no", "record", "reason"]


def split_fields(record: Column) -> Column:
    """Raw field texts of one record, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1))


def field_value(raw: Column) -> Column:
    """Unquote a quoted field (doubled quotes become one); an empty unquoted field is NULL."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).when(raw == F.lit(""), F.lit(None).cast("string")).otherwise(raw)


def parse_time(text: Column) -> Column:
    """A zoneless timestamp when the text has the export format and names a real
    calendar time (no 31 February, no hour 25); NULL otherwise."""
    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).cast("int")

    seconds = F.concat(F.substring(text, 18, 2), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
    made = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds.cast("decimal(8,6)")
    )
    return F.when(text.rlike(TIME_TEXT), made)


def header_orders(records: DataFrame) -> DataFrame:
    """Per file, the position (from 0) of each export column in its header; -1 if the header lacks it.

    Repeated header records count once; of differing ones the smallest order is taken.
    """
    headers = records.where(F.col("record_no") == 0).select(
        "file_name", F.transform(split_fields(F.col("record")), field_value).alias("_names"))
    order = F.array(*[F.coalesce(F.array_position("_names", F.lit(c)), F.lit(0)).cast("int") - 1 for c in EXPORT_COLUMNS])
    return headers.groupBy("file_name").agg(F.min(order).alias("_order"))


def with_header_order(records: DataFrame) -> DataFrame:
    """The records with the column order of their file, NULL for the standard order.

    Only files with another order are joined.
    """
    standard = F.array(*[F.lit(i) for i in range(len(EXPORT_COLUMNS))])
    return records.join(header_orders(records).where(F.col("_order") != standard), "file_name", "left")


def assess_records(ordered: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every non-header record with its parsed columns and a NULL or error ``reason``.

    ``ordered`` holds records with ``_order``, the column order of their file (NULL: the standard one);
    its columns in ``keep`` are passed on.
    """
    fields = ordered.where(F.col("record_no") > 0).select(
        "file_name", "record_no", "record", "_order",
        F.transform(split_fields(F.col("record")), field_value).alias("_fields"),
    )
    texts = fields.select(
        "file_name", "record_no", "record", *keep, F.coalesce(F.size("_fields"), F.lit(0)).alias("_n"),
        *[F.get("_fields", F.coalesce(F.get("_order", F.lit(i)), F.lit(i))).alias(c) for i, c in enumerate(EXPORT_COLUMNS)],
    )
    typed = texts.select(
        "file_name", "record_no", "record", *keep, "_n",
        *[(parse_time(F.col(c)) if c in TIME_COLUMNS else F.col(c)).alias(c) for c in EXPORT_COLUMNS],
        *[F.col(c).alias(f"_text_{c}") for c in TIME_COLUMNS],
    )
    bad_time = F.lit(False)
    for c in TIME_COLUMNS:
        bad_time |= F.col(f"_text_{c}").isNotNull() & (F.col(f"_text_{c}") != F.lit("")) & F.col(c).isNull()
    reason = (
        F.when(F.col("_n") != F.lit(len(EXPORT_COLUMNS)), F.lit(FIELD_COUNT_ERROR))
        .when(bad_time, F.lit(TIME_ERROR))
    )
    return typed.select("file_name", "record_no", "record", *EXPORT_COLUMNS, reason.alias("reason"), *keep)


def good_rows(assessed: DataFrame) -> DataFrame:
    return assessed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def quarantined(assessed: DataFrame) -> DataFrame:
    return assessed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def parse_csv_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined records) of a set of CSV drops."""
    assessed = assess_records(with_header_order(records))
    return good_rows(assessed), quarantined(assessed)


def count_by_file(assessed: DataFrame, records: DataFrame) -> DataFrame:
    """Per file of ``records``: non-header records, good ones, and the two kinds of error; all 0 for a file that holds only its header."""
    reason = F.col("reason")
    counts = assessed.groupBy("file_name").agg(
        F.count("*").alias("records"),
        F.count_if(reason.isNull()).cast("long").alias("good_records"),
        F.count_if(reason == F.lit(FIELD_COUNT_ERROR)).cast("long").alias("field_count_errors"),
        F.count_if(reason == F.lit(TIME_ERROR)).cast("long").alias("time_errors"),
    )
    return records.select("file_name").distinct().join(counts, "file_name", "left").na.fill(0)


def csv_quarantine_summary(records: DataFrame) -> DataFrame:
    return count_by_file(assess_records(with_header_order(records)), records)


def csv_as_raw(parsed: DataFrame) -> DataFrame:
    """Parsed CSV rows in the raw layout: the file is the export file; hours are added."""
    return parsed.select(
        F.col("file_name").alias("export_file"), *EXPORT_COLUMNS,
        hours_between("inc_sys_created_on", "inc_resolved_at").alias("resolution_time_hours"),
    ).select(*RAW_COLUMNS)
