"""Corrections and reports on incrementally loaded tables, on small landing folders built here."""

import datetime
import gzip
import os
import tempfile

import pytest

from faregate.operators.tables import unique_name
from faregate.plans import loaded_trips, loads
from faregate.schemas import GREEN, YELLOW


def trip(pickup, dropoff, zone="132", fare="8", tip="1", total="10.3"):
    return f"1,{pickup},{dropoff},1,1.5,1,N,{zone},236,1,{fare},0.5,0.5,{tip},0,0.3,{total},2.5"


JAN_1, JAN_2, FEB_1 = "2019-01-01 00:10:00", "2019-01-01 00:20:00", "2019-02-01 10:00:00"
A, B, C, D = trip(JAN_1, JAN_2), trip(JAN_2, JAN_2), trip(FEB_1, FEB_1), trip("2019-01-05 09:00:00", "")


@pytest.fixture
def landing():
    return tempfile.mkdtemp()


def land(folder, month, rows, service=YELLOW):
    with gzip.open(os.path.join(folder, service.file_name(2019, month)), "wt") as f:
        f.write("\n".join([",".join(service.columns), *rows]) + "\n")


def load(spark, folder, months, table=None):
    table = table or unique_name("trips")
    locations = {table: f"{tempfile.mkdtemp()}/t"}
    counts = [loads.load_month(spark, folder, YELLOW, 2019, m, table, locations=locations)["rows_inserted"] for m in months]
    return table, counts


def held(spark, table):
    return sorted((tuple(r) for r in loads.loaded_rows(spark, table).collect()), key=str)


def test_equal_fingerprints_meet_although_one_trip_has_only_a_dropoff(spark, landing):
    # Without a separator, the only time of a trip may be either of the two.
    land(landing, 1, [trip("", FEB_1)])
    land(landing, 2, [trip(FEB_1, ""), C])
    table, counts = load(spark, landing, [1, 2])
    assert counts == [1, 1]
    filled, start = unique_name("filled"), datetime.datetime(2019, 1, 1)
    load(spark, landing, [1], filled)
    got = loads.backfill_months(spark, landing, YELLOW, start, datetime.datetime(2019, 3, 1), filled, f"{filled}_staging")
    assert got["rows_inserted"] == 1 and held(spark, filled) == held(spark, table)


def test_withdrawn_file_leaves_the_table_as_if_never_loaded(spark, landing):
    corrected = trip(JAN_1, JAN_2, tip="9")  # the fingerprint of A
    files = {1: [A, A, B], 2: [B, C, D, D], 3: [corrected, A, C, D], 4: [A, trip("", "")]}
    for month, rows in files.items():
        land(landing, month, rows)
    for gone in (1, 2, 4):
        table, _ = load(spark, landing, files)
        want, _ = load(spark, landing, [m for m in files if m != gone])
        loaded_trips.withdraw_file(spark, landing, YELLOW, 2019, gone, table)
        assert held(spark, table) == held(spark, want), gone
        again = loaded_trips.withdraw_file(spark, landing, YELLOW, 2019, gone, table)
        assert again == {"rows_removed": 0, "rows_restored": 0} and held(spark, table) == held(spark, want)


def test_withdrawal_counts_and_empties_whole_months(spark, landing):
    land(landing, 1, [A, B])
    land(landing, 2, [C, C, trip("", "")])
    table, _ = load(spark, landing, [1, 2])
    assert loaded_trips.withdraw_file(spark, landing, YELLOW, 2019, 2, table) == {"rows_removed": 3, "rows_restored": 0}
    assert {r[1] for r in held(spark, table)} == {"yellow_tripdata_2019-01.csv"}
    assert load(spark, landing, [2], table)[1] == [3]
    assert loaded_trips.withdraw_file(spark, landing, YELLOW, 2019, 1, table)["rows_removed"] == 2
    assert len(held(spark, table)) == 3


def test_repeated_rows_are_removed_and_nothing_loads_again(spark, landing):
    zero, minus = trip(JAN_1, JAN_2, total="0.0"), trip(JAN_1, JAN_2, total="-0.0")
    other_text = trip(JAN_1, JAN_2, zone=" 132")
    land(landing, 1, [A, A, trip(JAN_1, JAN_2, tip="9"), zero, minus, other_text, trip("", ""), trip("", "")])
    land(landing, 2, [C, A])
    table, _ = load(spark, landing, [1, 2])
    assert set(loaded_trips.remove_repeated_rows(spark, table)) == {datetime.date(2019, 1, 1), None}
    rows = held(spark, table)
    assert len(rows) == len(set(rows)) == 6
    assert sorted({r[18] for r in rows}) == [0.0, 10.3]
    assert loaded_trips.remove_repeated_rows(spark, table) == []
    assert load(spark, landing, [1, 2], table)[1] == [0, 0] and held(spark, table) == rows


def test_reports_read_the_loaded_tables(spark, landing):
    land(landing, 1, [A, B, trip(JAN_1, JAN_2, "0264", total="5"), trip("", JAN_2, "x", total="")])
    land(landing, 2, [C, A])
    table, _ = load(spark, landing, [1, 2])
    zones = unique_name("zones")
    # The zone CSV loads 'N/A' as NULL.
    path = f"{landing}/zones.csv"
    with open(path, "w") as f:
        f.write('LocationID,Borough,Zone,service_zone\n132,Queens,"None, really",x\n264,Unknown,N/A,N/A\n')
    loads.ingest_lookup(spark, path, zones, f"{landing}/zones")
    got = {(str(r.month), r.PULocationID): (r.service, r.pickup_loc, r.trips, r.revenue) for r in loaded_trips.monthly_zone_revenue(spark, {YELLOW: table}, zones).collect()}
    assert got == {
        ("2019-01-01", 132): ("yellow", "Queens | None, really", 2, 20.6),
        ("2019-01-01", 264): ("yellow", "Unknown | ", 1, 5.0),
        ("None", None): ("yellow", " | ", 1, None),
        ("2019-02-01", 132): ("yellow", "Queens | None, really", 1, 10.3),
    }
    january = loaded_trips.labelled_loaded_trips(spark, YELLOW, table, zones, last=datetime.date(2019, 1, 31))
    assert sorted((r.pickup_loc, r.dropoff_loc) for r in january.collect()) == sorted(
        [("Queens | None, really", " | ")] * 2 + [("Unknown | ", " | "), (" | ", " | ")]
    )
    assert "PartitionFilters: [isnotnull(trip_month" in january._jdf.queryExecution().toString()


def test_staging_keeps_its_rows_when_a_file_is_bad(spark, landing):
    land(landing, 1, [A, B])
    land(landing, 2, [C, "1,not a time"])
    staging = unique_name("staging")
    assert loads.stage_month(spark, landing, YELLOW, 2019, 1, staging, f"{landing}/staging") == 2
    loads.stamp_staged_month(spark, YELLOW, 2019, 1, staging)
    rows = sorted(map(tuple, spark.table(staging).collect()))
    with pytest.raises(Exception):
        loads.stage_month(spark, landing, YELLOW, 2019, 2, staging)
    assert sorted(map(tuple, spark.table(staging).collect())) == rows
    assert {r[1] for r in rows} == {"yellow_tripdata_2019-01.csv"} and len({r[0] for r in rows}) == 2
    stamped = loads.stamp(loads.read_month(spark, landing, YELLOW, 2019, 1), YELLOW)
    assert sorted(r[0] for r in stamped.collect()) == [r[0] for r in rows]


def test_green_files_report_under_their_own_name(spark, landing):
    row = "1,2019-01-01 00:10:00,2019-01-01 00:20:00,N,1,74,74,1,1.5,8,0.5,0.5,1,0,,0.3,10.3,1,1,"
    land(landing, 1, [row], GREEN)
    table, zones = unique_name("green"), unique_name("zones")
    loads.load_month(spark, landing, GREEN, 2019, 1, table, locations={table: f"{landing}/green"})
    spark.createDataFrame([], "LocationID bigint, Borough string, Zone string").write.option("path", f"{landing}/none").saveAsTable(zones)
    got = loaded_trips.monthly_zone_revenue(spark, {GREEN: table}, zones).collect()
    assert [tuple(r)[:1] + tuple(r)[2:] for r in got] == [("green", 74, " | ", 1, 10.3)]
