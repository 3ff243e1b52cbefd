"""Order-insensitive comparison of a Spark result with a DuckDB query over the same tables."""

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ["taxi_zones", "yellow_trips", "green_trips", "file_arrivals", "product_pages", "image_stats_polls"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}") if v != 0 else 0.0
    if isinstance(v, datetime.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _canon(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_canon(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_canon(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, ordered=False):
    if ordered:
        assert spark_rows == duck_rows
        return
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(
            f"{len(spark_rows)} spark rows vs {len(duck_rows)} expected; "
            f"only in spark: {only_spark}; only expected: {only_duck}"
        )
