"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb
from pyspark.sql import DataFrame

from profilekit.sources.schemas import SOURCE_TABLES


def duckdb_result(data: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the tables in ``data``, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in (*SOURCE_TABLES, "vehicle_profile_earlier", "vehicle_profile_later"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data}/{table}.parquet')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return names, cursor.fetchall()


def spark_result(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(row) for row in df.collect()]


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{round(value, 6):.12g}")
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, date):
        return value.isoformat()
    return value


def _sorted(rows: list[tuple]) -> list[tuple]:
    normed = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(normed, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]]) -> None:
    (a_cols, a_rows), (e_cols, e_rows) = actual, expected
    assert a_cols == e_cols, (a_cols, e_cols)
    a, e = _sorted(a_rows), _sorted(e_rows)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"first difference:\n  got      {x}\n  expected {y}"
