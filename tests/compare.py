"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("speed_messages", "monitor_links", "cell_dump", "model_runs")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.strftime("%Y-%m-%dT%H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df: DataFrame, columns: list[str]) -> collections.Counter:
    cols = []
    for name in columns:
        dtype = df.schema[name].dataType
        if isinstance(dtype, T.TimestampType):
            # Read timestamps as UTC text so the Python process's zone never matters.
            cols.append(F.date_format(name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(name))
        else:
            cols.append(F.col(name))
    rows = df.select(*cols).collect()
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(con, sql: str, columns: list[str]) -> collections.Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return collections.Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def assert_same(df: DataFrame, con, sql: str, columns: list[str] | None = None) -> None:
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
