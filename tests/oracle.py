"""Compare a Spark result with the DuckDB SQL of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tillroll.plans.sql import duckdb_sql
from tillroll.schemas import LANDING_TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", v)
    if isinstance(v, dt.datetime):
        return ("t", round(v.timestamp(), 6))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def _close(a, b) -> bool:
    if a == b:
        return True
    if a is None or b is None or a[0] != b[0] or a[0] != "n":
        return False
    return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def duckdb_rows(landing_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{landing_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_matches_duckdb(df, landing_dir: str, name: str, ordered: bool = False) -> int:
    cols, expected = duckdb_rows(landing_dir, duckdb_sql(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{name}: {len(got)} rows, DuckDB {len(exp)}"
    if not ordered:
        got.sort(key=_sort_key)
        exp.sort(key=_sort_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        assert len(g) == len(e)
        assert all(_close(a, b) for a, b in zip(g, e)), f"{name}: row {i} differs\n spark {g}\n ref   {e}"
    return len(got)
