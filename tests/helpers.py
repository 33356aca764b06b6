"""Comparison helpers for tests: Spark results against DuckDB reference SQL or NumPy."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ["person_months", "state_codes", "policy_calendar", "code_bands"]


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder / (t + '.parquet')}')")
    return con


def norm(v, digits: int | None = 8):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0 if digits is None else round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(records, digits: int = 8) -> list[tuple]:
    """Normalised rows in a stable order; floats keep full precision, the order uses them rounded."""
    out = [tuple(norm(v, None) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), norm(x, digits)) for x in r))


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, tol: float = 1e-6) -> None:
    """Row lists are equal, floats within a relative or absolute tolerance."""
    assert len(got) == len(want)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: {g} != {w}"
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=tol), f"row {i}: {g} != {w}"
            elif isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=tol), f"row {i}: {g} != {w}"
            else:
                assert a == b, f"row {i}: {g} != {w}"


def spark_rows(df, digits: int = 8) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql: str, columns: list[str], digits: int = 8) -> list[tuple]:
    rel = con.sql(sql)
    cols = rel.columns
    idx = [cols.index(c) for c in columns]
    return rows_of([tuple(r[i] for i in idx) for r in rel.fetchall()], digits)
