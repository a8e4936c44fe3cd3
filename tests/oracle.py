"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        magnitude = math.floor(math.log10(abs(value)))
        digits = max(places - max(magnitude, 0), 0)
        return round(value, digits)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, bool):
        return bool(value)
    if isinstance(value, int):
        return float(value)
    return value


def rows_as_multiset(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def assert_same_rows(spark_df, con, sql: str, places: int = 6) -> None:
    got_rows = [tuple(r) for r in spark_df.collect()]
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want_rows = cur.fetchall()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in want_cols], (
        spark_df.columns, want_cols)
    got, want = rows_as_multiset(got_rows, places), rows_as_multiset(want_rows, places)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    if got != want:
        extra = list((got - want).items())[:3]
        lost = list((want - got).items())[:3]
        raise AssertionError(f"rows differ; only in Spark: {extra}; only in DuckDB: {lost}")
