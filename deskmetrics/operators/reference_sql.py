"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<report>.sql`` file beside this module is a SELECT over the table
definitions in ``ticket_tables.sql`` (raw, staged, incidents, daily, groups)
and the source tables.  Tests run it in DuckDB over the same Parquet tables
and compare the result with the Spark job, as an independent statement of
the rules.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "ticket_tables")


def reference_sql(name: str) -> str:
    prefix = (HERE / "ticket_tables.sql").read_text()
    body = (HERE / f"{name}.sql").read_text().strip().rstrip(";")
    return f"{prefix}\nSELECT * FROM (\n{body}\n) AS result"
