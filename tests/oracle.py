"""Compare a Spark result with an independent DuckDB query over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import math
import os


def normalize(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def duck(sf_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sf_dir: str, sql: str, check_columns: bool = True):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck(sf_dir, sql)
    if check_columns:
        assert s_cols == d_cols, (s_cols, d_cols)
    a = collections.Counter(tuple(normalize(x) for x in r) for r in s_rows)
    b = collections.Counter(tuple(normalize(x) for x in r) for r in d_rows)
    only_spark = a - b
    only_duck = b - a
    assert not only_spark and not only_duck, (
        f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
        f"only spark: {list(only_spark.items())[:5]}; only duckdb: {list(only_duck.items())[:5]}"
    )
    return len(s_rows)
