"""File streams over small landing folders built here: arrival order, re-delivery, restart."""

import glob
import gzip
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from faregate.operators.tables import unique_name
from faregate.plans.loads import loaded_rows
from faregate.schemas import YELLOW
from faregate.streaming import api_streams, trip_files

HEADER = ",".join(YELLOW.columns)
ROW_A = "1,2019-01-01 00:10:00,2019-01-01 00:20:00,1,1.5,1,N,132,236,1,8,0.5,0.5,1,0,0.3,10.3,2.5"
ROW_B = "2,2019-01-02 00:10:00,2019-01-02 00:40:00,2,3.0,1,N,,999,2,20,0.5,0.5,0,0,0.3,21.3,2.5"
ROW_C = "2,2019-02-03 08:00:00,2019-02-03 08:30:00,1,2.0,1,N,43,0132,1,12,0,0.5,2,0,0.3,14.8,2.5"


def _land(landing, seq, name, rows, mtime):
    folder = os.path.join(landing, f"{seq:04d}")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with gzip.open(path, "wt") as f:
        f.write("\n".join([HEADER, *rows]) + "\n")
    os.utime(path, (mtime, mtime))


def test_merge_stream_survives_restart_and_redelivery(spark):
    landing, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    table, audit, staging = unique_name("trips"), unique_name("audit"), unique_name("staging")
    locs = {table: f"{work}/t", audit: f"{work}/a", staging: f"{work}/s"}
    checkpoint = f"{work}/cp"
    base = time.time() - 10_000
    # January arrives twice (the second delivery identical), February once, in between a restart.
    _land(landing, 0, "yellow_tripdata_2019-01.csv.gz", [ROW_A, ROW_B, ROW_B], base)
    trip_files.ingest_new_files(spark, f"{landing}/*", YELLOW, table, audit, checkpoint, locs, staging)
    assert loaded_rows(spark, table).count() == 3
    _land(landing, 1, "yellow_tripdata_2019-02.csv.gz", [ROW_C, ROW_A], base + 100)
    _land(landing, 2, "yellow_tripdata_2019-01.csv.gz", [ROW_A, ROW_B, ROW_B], base + 200)
    trip_files.ingest_new_files(spark, f"{landing}/*", YELLOW, table, audit, checkpoint, locs, staging)
    trip_files.ingest_new_files(spark, f"{landing}/*", YELLOW, table, audit, checkpoint, locs, staging)

    rows = loaded_rows(spark, table).collect()
    assert len(rows) == 4
    assert sorted(r["filename"] for r in rows) == ["yellow_tripdata_2019-01.csv"] * 3 + ["yellow_tripdata_2019-02.csv"]
    log = sorted((r["file_name"], r["delivery"], r["rows_read"], r["rows_inserted"]) for r in spark.table(audit).collect())
    assert log == [
        ("yellow_tripdata_2019-01.csv.gz", 1, 3, 3),
        ("yellow_tripdata_2019-01.csv.gz", 2, 3, 0),
        ("yellow_tripdata_2019-02.csv.gz", 1, 2, 1),
    ]


def test_audit_counts_corrected_deliveries_and_interrupted_batches(spark, monkeypatch):
    landing, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    table, audit, staging = unique_name("trips"), unique_name("audit"), unique_name("staging")
    locs = {table: f"{work}/t", audit: f"{work}/a", staging: f"{work}/s"}
    name, base = "yellow_tripdata_2019-01.csv.gz", time.time() - 10_000
    ingest = lambda: trip_files.ingest_new_files(spark, f"{landing}/*", YELLOW, table, audit, f"{work}/cp", locs, staging)
    _land(landing, 0, name, [ROW_A], base)
    _land(landing, 1, name, [ROW_A, ROW_B], base + 100)
    ingest()
    _land(landing, 2, name, [ROW_A, ROW_B, ROW_C, ROW_C], base + 200)
    with monkeypatch.context() as broken:
        def fail(*args):
            raise RuntimeError("stopped between the merge and its audit row")

        broken.setattr(trip_files._LogTable, "append", fail)
        with pytest.raises(Exception, match="stopped between"):
            ingest()
    ingest()
    log = sorted((r["delivery"], r["rows_read"], r["rows_inserted"]) for r in spark.table(audit).collect())
    assert log == [(1, 1, 1), (2, 2, 1), (3, 4, 2)]


def test_files_with_only_a_header_are_audited(spark):
    landing, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    table, audit = unique_name("trips"), unique_name("audit")
    locs, base = {table: f"{work}/t", audit: f"{work}/a"}, time.time() - 10_000
    _land(landing, 0, "yellow_tripdata_2019-01.csv.gz", [], base)
    _land(landing, 1, "yellow_tripdata_2019-02.csv.gz", [ROW_C], base + 100)
    _land(landing, 2, "yellow_tripdata_2019-03.csv.gz", [], base + 200)
    trip_files.ingest_new_files(spark, f"{landing}/*", YELLOW, table, audit, f"{work}/cp", locs)
    log = sorted((r["file_name"][-13:-7], r["rows_read"], r["rows_inserted"]) for r in spark.table(audit).collect())
    assert log == [("019-01", 0, 0), ("019-02", 1, 1), ("019-03", 0, 0)]


def test_a_batch_rewrites_only_the_months_it_touches(spark):
    landing, work, log = tempfile.mkdtemp(), tempfile.mkdtemp(), unique_name("stats_log")
    base = time.time() - 10_000
    run = lambda: trip_files.stream_daily_zone_stats(spark, f"{landing}/*", f"{work}/stats", log, f"{work}/cp", f"{work}/log")
    _land(landing, 0, "yellow_tripdata_2019-01.csv.gz", [ROW_A, ROW_C], base)
    run()
    _land(landing, 1, "yellow_tripdata_2019-02.csv.gz", [ROW_C], base + 100)
    run()
    parts = sorted(os.path.relpath(p, f"{work}/stats") for p in glob.glob(f"{work}/stats/*/data/part=*"))
    assert parts == [f"v=000000000000/data/part=2019-0{m}" for m in (1, 2)] + ["v=000000000001/data/part=2019-02"]
    assert sorted(r["count"] for r in trip_files.read_daily_zone_stats(spark, f"{work}/stats").collect()) == [1, 2]


def test_daily_stats_count_each_file_once(spark):
    landing, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    log = unique_name("stats_log")
    base = time.time() - 10_000
    _land(landing, 0, "yellow_tripdata_2019-01.csv.gz", [ROW_A, ROW_B, ROW_B], base)
    trip_files.stream_daily_zone_stats(spark, f"{landing}/*", f"{work}/stats", log, f"{work}/cp", f"{work}/log")
    _land(landing, 1, "yellow_tripdata_2019-01.csv.gz", [ROW_A, ROW_B, ROW_B], base + 100)
    _land(landing, 2, "yellow_tripdata_2019-02.csv.gz", [ROW_C, ROW_B], base + 200)
    trip_files.stream_daily_zone_stats(spark, f"{landing}/*", f"{work}/stats", log, f"{work}/cp", f"{work}/log")
    got = {(str(r["day"]), r["DOLocationID"]): (r["count"], r["total_amount"]) for r in trip_files.read_daily_zone_stats(spark, f"{work}/stats").collect()}
    assert got == {
        ("2019-01-01", 236): (1, 10.3),
        ("2019-01-02", 999): (3, 21.3),
        ("2019-02-03", 132): (1, 14.8),
    }


def test_files_that_landed_together_share_a_batch(spark):
    landing, work, base = tempfile.mkdtemp(), tempfile.mkdtemp(), time.time() - 10_000
    for i, (month, rows) in enumerate([("01", [ROW_A, ROW_B]), ("01", [ROW_A, ROW_B]), ("02", [ROW_C, ROW_B])]):
        _land(landing, i, f"yellow_tripdata_2019-{month}.csv.gz", rows, base + 100 * i)
    trip_files.stream_daily_zone_stats(spark, f"{landing}/*", f"{work}/stats", unique_name("stats_log"), f"{work}/cp_stats", f"{work}/stats_log")
    assert len(glob.glob(f"{work}/stats/v=*")) == 1
    assert sorted(r["count"] for r in trip_files.read_daily_zone_stats(spark, f"{work}/stats").collect()) == [1, 1, 2]

    zones = spark.createDataFrame([(43,), (132,), (236,)], "LocationID bigint")
    trip_files.stream_trip_quarantine(spark, f"{landing}/*", zones, f"{work}/routes", unique_name("route_log"), f"{work}/cp_routes", f"{work}/route_log")
    assert len(glob.glob(f"{work}/routes/route=*/batch_id=*")) == 2
    quarantined = sorted((r["source_file"], r["reason"]) for r in trip_files.read_quarantine(spark, f"{work}/routes").collect())
    assert quarantined == [(f"yellow_tripdata_2019-{m}.csv.gz", "null_location") for m in ("01", "02")]


def test_latest_pull_counts_ignore_late_older_polls(spark):
    work = tempfile.mkdtemp()
    schema = api_streams.POLLS_SCHEMA
    # Made-up poll responses; the second file holds an older poll that arrives late.
    first = [
        (1, "a/x", "2020-01-02 00:00:00", 200, '{"pull_count": 50}'),
        (2, "a/x", "2020-01-01 00:00:00", 200, '{"pull_count": 40}'),
        (3, "b/y", "2020-01-01 00:00:00", 500, "<html>err</html>"),
        (4, "b/y", "2020-01-01 00:00:00", 200, '{"pull_count": "12"}'),
    ]
    late = [
        (5, "a/x", "2019-12-31 00:00:00", 200, '{"pull_count": 99}'),
        (6, "b/y", "2020-01-01 00:00:00", 200, '{"pull_count": 13}'),
        (7, "b/y", "2020-01-05 00:00:00", 200, '{"pull_count": "1.2M"}'),
    ]

    def write(rows, name):
        df = spark.createDataFrame(rows, "poll_id bigint, image string, polled_at string, http_status int, body string")
        df.withColumn("polled_at", F.col("polled_at").cast("timestamp_ntz")).select(*[c.split()[0] for c in schema.split(",")]).coalesce(1).write.parquet(f"{work}/in/{name}")

    write(first, "p1")
    api_streams.stream_latest_pull_counts(spark, f"{work}/in/*", f"{work}/out", f"{work}/cp")
    write(late, "p2")
    api_streams.stream_latest_pull_counts(spark, f"{work}/in/*", f"{work}/out", f"{work}/cp")
    got = {r["image"]: (str(r["polled_at"]), r["pull_count"]) for r in api_streams.read_latest_pull_counts(spark, f"{work}/out").collect()}
    assert got == {"a/x": ("2020-01-02 00:00:00", 50), "b/y": ("2020-01-01 00:00:00", 13)}
