"""DuckDB SQL: what each query returns, restated over the
landing tables.  Tests run these against DuckDB and compare the results with
the Spark jobs.  ``typed_tables.sql`` defines the typed tables once; each
query file adds its own common table expressions and final SELECT."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "typed_tables")


def duckdb_sql(name: str) -> str:
    """Complete DuckDB statement for query ``name``."""
    prelude = (_HERE / "typed_tables.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text().strip()
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip()
    if body[:4].upper() == "WITH":
        rest = body[4:].lstrip()
        if rest[:9].upper() == "RECURSIVE":
            prelude = prelude.replace("\nWITH\n", "\nWITH RECURSIVE\n", 1)
            rest = rest[9:].lstrip()
        return prelude.rstrip() + ",\n" + rest
    return prelude.rstrip() + "\n" + body
