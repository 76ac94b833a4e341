"""SQL statements of what the queries return, in DuckDB's dialect.

``clean_tables.sql`` states the cleaning and enrichment rules as common table
expressions over the raw tables; every other file is a SELECT over them named
after the query whose result it states. They are an independent second
implementation used to check the Spark jobs on small data.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
BASE = "clean_tables"


def available() -> list[str]:
    """Query names that have a statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != BASE)


def statement(name: str) -> str:
    """The complete statement for query ``name``, runnable over views named
    after the raw tables."""
    base = (_HERE / f"{BASE}.sql").read_text()
    query = (_HERE / f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH {base}\nSELECT * FROM (\n{query}\n) AS q"
