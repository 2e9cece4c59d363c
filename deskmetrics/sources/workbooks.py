"""Ticket rows read from the delivered .xlsx workbooks.

Spark has no reader for this format.  Each workbook is unpacked in one task,
sheet row by sheet row, into text cells; types, elapsed hours and the
comparison with rows extracted elsewhere are Spark expressions.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from functools import reduce
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import ntz_literal
from deskmetrics.schema import EXPORT_COLUMNS, RAW_COLUMNS, TIME_COLUMNS
from deskmetrics.sources.exports import RAW_SHEET, add_resolution_hours

#: Day 0 of a workbook's date cells.
DAY_ZERO = "1899-12-30 00:00:00"


def sheet_rows(content: bytes, sheet: str) -> list[dict[str, str]]:
    """The rows of a sheet below its first, each by the names in the first; missing cells are left out."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:

        def part(name: str) -> ElementTree.Element:
            return ElementTree.fromstring(book.read(name))

        def text(element: ElementTree.Element | None) -> str | None:
            # A text is one piece, or several with a format each.
            return None if element is None else "".join(x.text or "" for x in [*element.findall("{*}t"), *element.findall("{*}r/{*}t")])

        ids = [next(v for k, v in x.items() if k.endswith("}id")) for x in part("xl/workbook.xml").iterfind("{*}sheets/{*}sheet") if x.get("name") == sheet]
        if not ids:
            raise ValueError(f"no sheet {sheet}")
        targets = {x.get("Id"): x.get("Target") for x in part("xl/_rels/workbook.xml.rels")}
        shared = [text(x) for x in part("xl/sharedStrings.xml")] if "xl/sharedStrings.xml" in book.namelist() else []
        found = []
        for row in part("xl/" + targets[ids[0]].removeprefix("/xl/")).iterfind("{*}sheetData/{*}row"):
            cells, column = {}, 0
            for cell in row.iterfind("{*}c"):
                # A cell without a place follows the one before it.
                place = re.match("[A-Z]*", cell.get("r", ""))[0]
                column = reduce(lambda n, letter: 26 * n + ord(letter) - 64, place, 0) or column + 1
                value = text(cell.find("{*}is")) if cell.get("t") == "inlineStr" else cell.findtext("{*}v")
                if value is not None:
                    cells[column] = shared[int(value)] if cell.get("t") == "s" else value
            found.append(cells)
    names = found[0] if found else {}
    return [{names[column]: value for column, value in cells.items() if column in names} for cells in found[1:]]


def read_workbooks(files: DataFrame, sheet: str = RAW_SHEET) -> DataFrame:
    """One row per row of ``sheet`` in each workbook of file_name and content, in the raw layout, and ``problem``.

    A workbook that can't be read, or has no such sheet, gives one row that
    holds only its name and the problem.
    """

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                try:
                    rows = pd.DataFrame(sheet_rows(content, sheet), columns=EXPORT_COLUMNS, dtype=object).assign(problem=None)
                except Exception as error:  # Whatever is wrong with one workbook, the others are read.
                    rows = pd.DataFrame({"problem": [f"{type(error).__name__}: {error}"]}).reindex(columns=[*EXPORT_COLUMNS, "problem"])
                rows = rows.astype(object).where(rows.notna(), None)
                yield rows.assign(export_file=name)

    names = ["export_file", *EXPORT_COLUMNS, "problem"]
    # Workbooks are small for Spark but slow to unpack: they are dealt out by name, not by where they are stored.
    dealt = files.select("file_name", "content").repartition(max(1, files.sparkSession.sparkContext.defaultParallelism * 4), "file_name")
    cells = dealt.mapInPandas(unpacked, ", ".join(f"{c} string" for c in names))
    times = {c: F.timestamp_add("SECOND", F.round(F.expr(f"try_cast({c} AS double)") * 86400).cast("long"), ntz_literal(DAY_ZERO))
             for c in TIME_COLUMNS}
    return add_resolution_hours(cells.withColumns(times)).select(*RAW_COLUMNS, "problem")


def differing_files(found: DataFrame, expected: DataFrame) -> DataFrame:
    """Files whose rows in ``found`` are not those in ``expected``: rows missing and rows too many. Repeats count."""
    # Nulls are skipped by the hash, so where they stand is part of it.
    row = F.xxhash64(F.struct(*EXPORT_COLUMNS), F.array(*(F.col(c).isNull() for c in EXPORT_COLUMNS))).alias("row")
    both = found.select("export_file", row, F.lit(1).alias("n")).unionAll(expected.select("export_file", row, F.lit(-1).alias("n")))
    return (both.groupBy("export_file", "row").agg(F.sum("n").alias("n")).where("n <> 0").groupBy("export_file")
            .agg(F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("missing_rows"), F.sum(F.greatest("n", F.lit(0))).alias("extra_rows")))
