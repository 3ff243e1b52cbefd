"""Steps of the loads that keep large files from being sorted, shuffled or compared as a whole."""

import datetime
import glob
import tempfile

from faregate.operators import tables
from faregate.plans import loads
from faregate.schemas import YELLOW
from faregate.sinks import open_partitions
from faregate.sources.csv import parsed_lines


def test_open_partitions_keep_the_order_of_rows(spark):
    out = f"{tempfile.mkdtemp()}/parts"
    rows = spark.range(0, 1000, 1, 1).selectExpr("cast((id * 7919) % 1000 AS string) AS value", "id % 3 AS part")
    with open_partitions(spark, 3):
        rows.write.partitionBy("part").text(out)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    (file,) = glob.glob(f"{out}/part=1/part-*")
    assert open(file).read().split() == [str(i * 7919 % 1000) for i in range(1000) if i % 3 == 1]


def test_lines_are_dealt_out_without_sorting_them(spark):
    lines = spark.createDataFrame([("1" + "," * 17,)] * 20, "value string")
    trips = parsed_lines(lines, YELLOW)
    assert "RoundRobinPartitioning" not in trips._jdf.queryExecution().executedPlan().toString()
    assert trips.count() == 20


def test_late_trips_are_compared_with_their_own_fingerprints_only(spark, monkeypatch):
    monkeypatch.setattr(loads, "BROADCAST_KEYS", 0)
    january, february = datetime.datetime(2019, 1, 1, 8), datetime.datetime(2019, 2, 1, 8)
    schema = "unique_row_id string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
    staged = spark.createDataFrame([("j3", january, None), ("new", january, None), ("f1", None, february), ("n1", None, None)], schema)
    held = [(f"j{i}", january.date()) for i in range(50)] + [("f1", february.date()), ("f2", february.date()), ("n1", None), ("n2", None)]
    loaded = spark.createDataFrame(held, "unique_row_id string, trip_month date")
    found = loads.fingerprints_to_compare(YELLOW, staged, loaded)
    assert sorted(r[0] for r in found.collect()) == ["f1", "f2", "j3", "n1", "n2"]


def test_trips_of_a_files_own_month_are_not_shuffled_to_find_first_files(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_KEYS", 2)
    day = {m: datetime.datetime(2019, m, 5) for m in (1, 2, 3)}
    # Fingerprint, month of the file, month of the trip.
    trips = [("a1", 1, 1), ("a1", 1, 1), ("a1", 2, 1), ("a2", 1, 1), ("a2", 3, 1), ("a3", 2, 1), ("a3", 3, 1), ("b1", 1, 2), ("b1", 2, 2), ("b2", 2, 2), ("c1", 3, 3), ("d1", 2, None), ("d1", 3, None)]
    rows = [(i, f"yellow_tripdata_2019-{f:02d}.csv", day.get(m), None) for i, f, m in trips]
    staged = spark.createDataFrame(rows, "unique_row_id string, filename string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    kept = loads.of_first_files(YELLOW, staged)
    assert sorted((r[0], int(r[1][-6:-4])) for r in kept.collect()) == [("a1", 1), ("a1", 1), ("a2", 1), ("a3", 2), ("b1", 1), ("b2", 2), ("c1", 3), ("d1", 2)]
    # Five fingerprints are in several files, but only one (b1) came before its own month's file.
    own, others = kept._jdf.queryExecution().optimizedPlan().toString().split("\n:- ")[1].split("\n+- ")
    assert "strategy=broadcast" in own and "strategy=merge" in others
