"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from clickwise.sources.schemas import SCHEMAS


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, v if v is not None else 0) if not isinstance(v, tuple)
                 else (False, v) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=lambda r: repr(r))


def assert_matches(df, data_dir: str, sql: str, rel_tol: float = 1e-9) -> None:
    """Same columns, same number of rows and the same values (floats to 1e-9)."""
    columns, expected = duck_rows(data_dir, sql)
    assert df.columns == columns, (df.columns, columns)
    got = normalise(df.collect())
    want = normalise(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
