"""Row-set comparison of a Spark DataFrame with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("drive_day_rows", "telemetry_messages", "result_messages", "archived_results",
          "worn_fleet_messages")


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time()).isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns].astype(object).where(frame[columns].notna(), None)
    return sorted((tuple(_norm(v) for v in row) for row in frame.itertuples(index=False)),
                  key=repr)


def assert_same_rows(spark_df, sql: str, data_dir: str) -> int:
    """Both sides hold the same multiset of rows (doubles to 6 places)."""
    expected = duckdb_rows(sql, data_dir)
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    cols = list(actual.columns)
    a, e = _rows(actual, cols), _rows(expected, cols)
    if a != e:
        ca, ce = Counter(a), Counter(e)
        missing = list((ce - ca).elements())[:5]
        extra = list((ca - ce).elements())[:5]
        raise AssertionError(f"{len(a)} rows vs {len(e)} expected; "
                             f"missing {missing}; unexpected {extra}")
    return len(a)
