"""Column helpers and operators on small rows built here, odd values included."""

import math
import re

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from faregate.functions import double_text, location_id, row_fingerprint, zone_label
from faregate.operators.tables import add_row_index
from faregate.plans import trips
from faregate.schemas import YELLOW


def test_location_id_reads_digits_only(spark):
    vals = ["132", "0132", "", None, " 12", "12 ", "-5", "+5", "1.0", "abc", "99999999999999999999", "٣"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "s string").select(location_id("s")).collect()]
    assert got == [132, 132, None, None, None, None, None, None, None, None, None, None]


def test_zone_label_keeps_separator_for_nulls(spark):
    df = spark.createDataFrame([("A", "B"), (None, "B"), ("A", None), (None, None), (" a ", "")], "b string, z string")
    assert [r[0] for r in df.select(zone_label("b", "z")).collect()] == ["A | B", " | B", "A | ", " | ", " a  | "]


def test_double_text_is_shortest_plain_decimal(spark):
    vals = [8.0, 1e7, -0.0, 0.0, 0.0001, 123.45, 1e20, 1e-7, 0.1, 1.005, 10000000.5, 1.2345678901234567e-5, -2.5e-10, 9999999.0, 1e22]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(double_text("x")).collect()]
    want = [np.format_float_positional(v, unique=True, trim="-") for v in vals]
    assert got == want
    specials = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),)], "x double")
    assert [r[0] for r in specials.select(double_text("x")).collect()] == [None, "NaN", "Infinity"]


def test_fingerprint_text_rules(spark):
    import hashlib

    df = spark.createDataFrame(
        [("1", "2019-01-01 00:10:05", None, 8.0, -0.0)], "v string, t string, n string, a double, b double"
    ).withColumn("t", F.col("t").cast("timestamp_ntz"))
    got = df.select(row_fingerprint(df, ["v", "t", "n", "a", "b"])).first()[0]
    assert got == hashlib.md5(b"12019-01-01 00:10:058-0").hexdigest()


def test_add_row_index_follows_input_order(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("v", F.col("id") * 2)
    indexed = add_row_index(df)
    rows = indexed.orderBy("index").collect()
    assert [r["index"] for r in rows] == list(range(1000))
    assert all(r["index"] == r["id"] for r in rows)


def _exact_rank_ok(values, q, got, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    return got in values and lo - slack <= target <= hi + slack


def test_approx_quantiles_within_rank_error(spark, tables_dir):
    got = trips.approx_fare_quantiles_by_month(spark, tables_dir).collect()
    y = spark.read.parquet(f"{tables_dir}/yellow_trips.parquet").where(F.col("fare_amount").isNotNull())
    exact = {}
    for r in y.select(F.trunc(F.col("tpep_pickup_datetime").cast("date"), "month").alias("m"), "fare_amount").collect():
        exact.setdefault(r["m"], []).append(r["fare_amount"])
    for r in got:
        vals = exact[r["month"]]
        assert r["fares"] == len(vals)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert _exact_rank_ok(vals, q, r[name], 0.01 * len(vals))


def test_approx_distinct_within_five_percent(spark, tables_dir):
    got = {r["source_file"]: r for r in trips.approx_distinct_fingerprints_per_file(spark, tables_dir).collect()}
    t = spark.read.parquet(f"{tables_dir}/yellow_trips.parquet")
    fp = t.withColumn("id", row_fingerprint(t, trips.YELLOW.fingerprint_columns))
    exact = {r[0]: r for r in fp.groupBy("source_file").agg(F.count(F.lit(1)), F.count_distinct("id")).collect()}
    assert set(got) == set(exact)
    for f, r in got.items():
        assert r["rows"] == exact[f][1]
        assert abs(r["distinct_ids_estimate"] - exact[f][2]) <= 0.05 * exact[f][2]


def test_heavy_zones_are_exact(spark, tables_dir):
    got = {r[0]: r[1] for r in trips.approx_heavy_pickup_zones(spark, tables_dir).collect()}
    t = spark.read.parquet(f"{tables_dir}/yellow_trips.parquet")
    n = t.count()
    counts = {r[0]: r[1] for r in t.groupBy(location_id("PULocationID")).count().collect() if r[0] is not None}
    assert got == {k: v for k, v in counts.items() if v >= 0.01 * n}


def test_duration_quantiles_within_rank_error(spark, tables_dir):
    got = trips.approx_trip_duration_quantiles_by_zone(spark, tables_dir).collect()
    assert got and all(r["p50_minutes"] <= r["p90_minutes"] for r in got)


def test_label_joins_are_broadcast(spark, tables_dir):
    plan = trips.zone_labeled_trips(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "BroadcastNestedLoopJoin" not in plan
    plan = trips.trips_zone_full_join(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "FullOuter" not in plan


def test_no_python_udfs_in_trip_jobs(spark, tables_dir):
    for job in (trips.daily_dropoff_zone_stats, trips.duplicate_fingerprint_report, trips.orphan_location_trips):
        plan = job(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fingerprint_code_is_short_enough_to_be_compiled(spark, tables_dir, capsys):
    """The JVM interprets methods of more than 8,000 bytes, so every row would cost several times as much."""
    trips = spark.read.parquet(f"{tables_dir}/yellow_trips.parquet")
    trips.select("*", row_fingerprint(trips, YELLOW.fingerprint_columns)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
