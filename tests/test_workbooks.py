"""Reading workbooks, on small ones made up for the test."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

from conftest import rows_of
from deskmetrics.sources.workbooks import differing_files, read_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def workbook(sheets: dict[str, str]) -> bytes:
    """A workbook with the given rows per sheet, and two shared texts."""
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as book:
        names = "".join(f'<sheet name="{name}" sheetId="{k}" r:id="rId{k}"/>' for k, name in enumerate(sheets, 1))
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                                         f"<sheets>{names}</sheets></workbook>")
        targets = "".join(f'<Relationship Id="rId{k}" Target="worksheets/sheet{k}.xml"/>' for k in range(1, len(sheets) + 1))
        book.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{targets}</Relationships>")
        book.writestr("xl/sharedStrings.xml", f"<sst {MAIN}><si><t>inc_number</t></si><si><r><t>IN</t></r><r><t>C1</t></r></si></sst>")
        for k, rows in enumerate(sheets.values(), 1):
            book.writestr(f"xl/worksheets/sheet{k}.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return content.getvalue()


def inline(place: str, text: str) -> str:
    return f'<c r="{place}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


ROWS = (f'<row r="1">{inline("A1", "inc_sys_created_on")}<c r="B1" t="s"><v>0</v></c>{inline("C1", "inc_close_notes")}{inline("D1", "inc_resolved_at")}</row>'
        f'<row r="2"><c r="A2"><v>45306.9851736111</v></c><c r="B2" t="s"><v>1</v></c>{inline("C2", " a&#13;&#10;b, ü ")}<c r="D2"><v>45307.9851736111</v></c></row>'
        f'<row r="3">{inline("C3", "")}</row>')


def test_workbooks_give_their_raw_data_rows(spark):
    good = workbook({"Summary": f'<row r="1">{inline("A1", "inc_number")}</row><row r="2">{inline("A2", "no")}</row>', "Raw Data": ROWS})
    files = spark.createDataFrame([("good", good), ("cut", good[:300]), ("other", workbook({"raw data": ROWS})), ("empty", workbook({"Raw Data": ""}))],
                                  "file_name string, content binary")
    read = read_workbooks(files).cache()
    rows = read.where("problem is null").drop("problem")
    found = rows.select("export_file", "inc_number", "inc_sys_created_on", "inc_close_notes", "resolution_time_hours", "inc_state")
    assert sorted(rows_of(found), key=str) == [
        ("good", "INC1", datetime(2024, 1, 15, 23, 38, 39), " a\r\nb, ü ", 24.0, None), ("good", None, None, "", None, None)]
    assert sorted(r["export_file"] for r in read.where("problem is not null").collect()) == ["cut", "other"]
    assert differing_files(rows, rows).isEmpty()
    assert rows_of(differing_files(rows.unionAll(rows.where("inc_number is null")), rows.where("inc_number is null"))) == [("good", 0, 2)]
