"""File-level jobs on small landing folders built by the tests, odd rows included."""

import gzip
import os
import tempfile

import pytest

from pyspark.sql import functions as F

from faregate.plans import loads, validation
from faregate.plans.jdbc_roundtrip import jdbc_trip_table_roundtrip
from faregate.schemas import GREEN, YELLOW
from faregate.operators.tables import unique_name
from faregate.sources.csv import read_csv_positional, read_trips

YELLOW_HEADER = ",".join(YELLOW.columns)


def _write_gz(folder, name, lines):
    path = os.path.join(folder, name)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


GOOD_ROWS = [
    '1,2019-01-01 00:10:00,2019-01-01 00:20:00,1,1.5,1,N,0132,"",1,8,0.5,0.5,1,0,0.3,10.3,2.5',
    ',2019-01-01 01:00:00,2019-01-01 01:30:00,,1E7,,,,264,,0.0001,,,,,,-0,',
    '1,2019-01-01 00:10:00,2019-01-01 00:20:00,1,1.5,1,N,0132,"",1,8,0.5,0.5,1,0,0.3,10.3,2.5',
]


def test_validation_flags_bad_rows_and_headers(spark):
    d = tempfile.mkdtemp()
    _write_gz(d, "yellow_tripdata_2019-01.csv.gz", [YELLOW_HEADER, *GOOD_ROWS])
    # Made-up broken rows: a fractional passenger count, a short row and a bad time.
    bad = [
        YELLOW_HEADER,
        GOOD_ROWS[0],
        '1,2019-01-01 00:10:00,2019-01-01 00:20:00,1.5,1.5,1,N,1,2,1,8,0.5,0.5,1,0,0.3,10.3,2.5',
        "1,2019-01-01 00:10:00",
        '1,2019-01-01T00:10:00,2019-01-01 00:20:00,1,1.5,1,N,1,2,1,8,0.5,0.5,1,0,0.3,10.3,2.5',
    ]
    _write_gz(d, "yellow_tripdata_2019-02.csv.gz", bad)
    header_swapped = YELLOW_HEADER.replace("PULocationID,DOLocationID", "DOLocationID,PULocationID")
    _write_gz(d, "yellow_tripdata_2019-03.csv.gz", [header_swapped, GOOD_ROWS[0]])
    _write_gz(d, "yellow_tripdata_2019-04.csv.gz", [YELLOW_HEADER])
    open(os.path.join(d, "yellow_tripdata_2019-05.csv.gz"), "w").close()
    rep = {r["file_name"]: r for r in validation.validate_landing(spark, d, ["yellow"]).collect()}
    assert len(rep) == 5
    assert tuple(rep["yellow_tripdata_2019-04.csv.gz"])[2:] == (0, 0, True, True)
    assert tuple(rep["yellow_tripdata_2019-05.csv.gz"])[2:] == (0, 0, False, False)
    assert (rep["yellow_tripdata_2019-01.csv.gz"]["rows"], rep["yellow_tripdata_2019-01.csv.gz"]["valid"]) == (3, True)
    r2 = rep["yellow_tripdata_2019-02.csv.gz"]
    assert (r2["rows"], r2["bad_rows"], r2["header_ok"], r2["valid"]) == (4, 3, True, False)
    r3 = rep["yellow_tripdata_2019-03.csv.gz"]
    assert (r3["header_ok"], r3["valid"]) == (False, False)

    table = unique_name("gated")
    out = validation.load_month_if_valid(spark, d, YELLOW, 2019, 2, table, locations={table: tempfile.mkdtemp() + "/t"})
    assert "rows_inserted" not in out
    out = validation.load_month_if_valid(spark, d, YELLOW, 2019, 1, table, locations={table: tempfile.mkdtemp() + "/t"})
    assert out["rows_inserted"] == 3


def test_merge_load_is_idempotent_and_keeps_in_file_repeats(spark):
    d = tempfile.mkdtemp()
    _write_gz(d, "yellow_tripdata_2019-01.csv.gz", [YELLOW_HEADER, *GOOD_ROWS])
    _write_gz(d, "yellow_tripdata_2019-02.csv.gz", [YELLOW_HEADER, GOOD_ROWS[1], GOOD_ROWS[1].replace("01:30:00", "01:31:00")])
    table, staging = unique_name("t"), unique_name("s")
    locs = {table: tempfile.mkdtemp() + "/t", staging: tempfile.mkdtemp() + "/s"}
    first = loads.load_month(spark, d, YELLOW, 2019, 1, table, staging, locations=locs)
    assert first == {"rows_read": 3, "rows_inserted": 3}
    again = loads.load_month(spark, d, YELLOW, 2019, 1, table, staging, locations=locs)
    assert again == {"rows_read": 3, "rows_inserted": 0}
    feb = loads.load_month(spark, d, YELLOW, 2019, 2, table, staging, locations=locs)
    assert feb == {"rows_read": 2, "rows_inserted": 1}
    rows = spark.table(table).collect()
    assert len(rows) == 4
    odd = [r for r in rows if r["VendorID"] is None and r["filename"] == "yellow_tripdata_2019-01.csv"]
    assert odd and odd[0]["trip_distance"] == 1e7 and odd[0]["DOLocationID"] == "264"
    empty_text = [r for r in rows if r["DOLocationID"] == ""]
    assert len(empty_text) == 2


def test_months_loaded_together_equal_loads_one_by_one(spark):
    d = tempfile.mkdtemp()
    changed = GOOD_ROWS[1].replace("01:30:00", "01:31:00")
    _write_gz(d, "yellow_tripdata_2019-01.csv.gz", [YELLOW_HEADER, *GOOD_ROWS, ""])
    _write_gz(d, "yellow_tripdata_2019-02.csv.gz", [YELLOW_HEADER, GOOD_ROWS[0], changed])
    _write_gz(d, "yellow_tripdata_2019-03.csv.gz", [YELLOW_HEADER])
    _write_gz(d, "yellow_tripdata_2019-04.csv.gz", [YELLOW_HEADER, changed, GOOD_ROWS[0].replace("10.3", "11.3")])
    _write_gz(d, "yellow_tripdata_2019-05.csv.gz", [YELLOW_HEADER, "1,2019-01-01 00:10:00"])  # made-up short row
    months = [(2019, m) for m in (1, 2, 3, 4)]
    single, together, audit = unique_name("single"), unique_name("together"), unique_name("audit")
    locs = {t: f"{d}/{t}" for t in (single, together, audit)}
    one_by_one = [loads.load_month(spark, d, YELLOW, *m, single, locations=locs) for m in months]
    assert loads.load_months(spark, d, YELLOW, months, together, audit_table=audit, locations=locs) == one_by_one
    assert [tuple(c.values()) for c in one_by_one] == [(3, 3), (2, 1), (0, 0), (2, 0)]
    rows = lambda t: sorted(map(tuple, spark.table(t).collect()), key=str)
    assert rows(together) == rows(single)
    assert [tuple(r)[:3] for r in spark.table(audit).orderBy("run").collect()] == [
        (run, f"yellow_tripdata_2019-0{run}.csv", c["rows_read"]) for run, c in enumerate(one_by_one, 1)
    ]
    with pytest.raises(Exception):
        loads.load_months(spark, d, YELLOW, [(2019, 4), (2019, 5)], together, locations=locs)
    assert rows(together) == rows(single)


def test_backfill_equals_month_by_month(spark):
    d = tempfile.mkdtemp()
    _write_gz(d, "yellow_tripdata_2019-01.csv.gz", [YELLOW_HEADER, *GOOD_ROWS])
    _write_gz(d, "yellow_tripdata_2019-02.csv.gz", [YELLOW_HEADER, GOOD_ROWS[0], GOOD_ROWS[1].replace("01:30:00", "01:31:00")])
    import datetime

    a, sa = unique_name("a"), unique_name("sa")
    b, sb = unique_name("b"), unique_name("sb")
    la = {a: tempfile.mkdtemp() + "/a", sa: tempfile.mkdtemp() + "/sa"}
    lb = {b: tempfile.mkdtemp() + "/b", sb: tempfile.mkdtemp() + "/sb"}
    for m in (1, 2):
        loads.load_month(spark, d, YELLOW, 2019, m, a, sa, locations=la)
    # The range end is exclusive: February fires at 2019-02-01 10:00, so the range ends just after.
    loads.backfill_months(spark, d, YELLOW, datetime.datetime(2019, 1, 1), datetime.datetime(2019, 2, 1, 10, 1), b, sb, lb)
    assert sorted(map(tuple, spark.table(a).collect()), key=str) == sorted(map(tuple, spark.table(b).collect()), key=str)
    assert spark.table(b).count() == 4


def test_scheduled_months_respects_firing_hour():
    import datetime

    got = loads.scheduled_months(GREEN, datetime.datetime(2019, 1, 1, 9), datetime.datetime(2019, 3, 1, 9))
    assert [p for p, _ in got] == [datetime.date(2019, 1, 1), datetime.date(2019, 2, 1)]
    got = loads.scheduled_months(YELLOW, datetime.datetime(2019, 1, 1, 10, 1), datetime.datetime(2019, 3, 1, 10, 1))
    assert [p for p, _ in got] == [datetime.date(2019, 2, 1), datetime.date(2019, 3, 1)]


def test_jdbc_roundtrip_keeps_rows(spark, tables_dir):
    back = jdbc_trip_table_roundtrip(spark, tables_dir, "jdbc:derby:memory:trips;create=true", partitions=4)
    assert back.rdd.getNumPartitions() == 4
    src = spark.read.parquet(f"{tables_dir}/yellow_trips.parquet")
    assert src.exceptAll(back.drop("row_key")).count() == 0
    assert back.drop("row_key").exceptAll(src).count() == 0
    assert back.where(F.col("PULocationID") == "").count() == src.where(F.col("PULocationID") == "").count()


def test_header_bound_read_binds_by_name_and_types_like_a_dataframe_reader(spark):
    d = tempfile.mkdtemp()
    cols = list(reversed(YELLOW.columns))
    row = dict(zip(YELLOW.columns, GOOD_ROWS[0].split(",")))
    row["passenger_count"] = "1.0"
    row["RatecodeID"] = ""
    _write_gz(d, "yellow_tripdata_2019-01.csv.gz", [",".join(cols), ",".join(row[c] for c in cols)])
    got = loads.read_full_refresh_file(spark, f"{d}/yellow_tripdata_2019-01.csv.gz").first()
    assert got["VendorID"] == 1 and got["PULocationID"] == 132 and got["DOLocationID"] is None
    assert got["passenger_count"] == 1 and got["RatecodeID"] is None
    assert str(got["tpep_pickup_datetime"]) == "2019-01-01 00:10:00" and got["total_amount"] == 10.3
    assert got["store_and_fwd_flag"] == "N"


@pytest.mark.parametrize("column, value", [("RatecodeID", "1.5"), ("fare_amount", "eight"), ("PULocationID", "13x")])
def test_header_bound_read_fails_on_values_that_do_not_parse(spark, column, value):
    d = tempfile.mkdtemp()
    row = dict(zip(YELLOW.columns, GOOD_ROWS[0].split(","))) | {column: value}
    _write_gz(d, "yellow_tripdata_2019-01.csv.gz", [",".join(YELLOW.columns), ",".join(row.values())])
    with pytest.raises(Exception, match=f"not a .*{value}"):
        loads.read_full_refresh_file(spark, f"{d}/yellow_tripdata_2019-01.csv.gz").collect()


def test_full_refresh_replaces_and_indexes(spark):
    d = tempfile.mkdtemp()
    path = _write_gz(d, "yellow_tripdata_2019-01.csv.gz", [YELLOW_HEADER, *GOOD_ROWS])
    table = unique_name("full")
    loc = tempfile.mkdtemp() + "/f"
    assert loads.ingest_full_refresh(spark, path, table, loc) == 3
    assert loads.ingest_full_refresh(spark, path, table, loc) == 3
    assert sorted(r["index"] for r in spark.table(table).collect()) == [0, 1, 2]
    assert [r["index"] for r in loads.sample_file(spark, path, 2).collect()] == [0, 1]


def test_lake_view_sees_new_files_by_its_name(spark):
    d = tempfile.mkdtemp()
    _write_gz(d, "yellow_tripdata_2019-01.csv.gz", [YELLOW_HEADER, *GOOD_ROWS])
    view = unique_name("lake")
    assert loads.define_lake_view(spark, d, YELLOW, f"{view}_raw", view).count() == 3
    _write_gz(d, "yellow_tripdata_2019-02.csv.gz", [YELLOW_HEADER, GOOD_ROWS[1]])
    assert spark.table(view).count() == 4
    stamped = [loads.stamp(loads.read_month(spark, d, YELLOW, 2019, m), YELLOW) for m in (1, 2)]
    want = stamped[0].union(stamped[1])
    assert sorted(map(tuple, spark.table(view).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    # Made-up broken row: too few fields.
    _write_gz(d, "yellow_tripdata_2019-03.csv.gz", [YELLOW_HEADER, "1,2019-01-01 00:10:00"])
    with pytest.raises(Exception):
        spark.table(view).collect()


@pytest.mark.parametrize("files", [1, 9])
def test_trips_are_parsed_alike_one_file_or_many(spark, files):
    folder, row = tempfile.mkdtemp(), '1,2019-01-01 00:10:00,,1,1.5,"","a, ""b""",132,236,1,8,0.5,0.5,1,0,0.3,10.3,'
    paths = [f"{folder}/{YELLOW.file_name(2019, m + 1)}" for m in range(files)]
    for path in paths:
        with gzip.open(path, "wt") as f:
            f.write("any,header\n\n" + f"{row}\n" * 3)
    got = read_trips(spark, paths, YELLOW)
    want = read_csv_positional(spark, paths, YELLOW.schema, extra_columns=["file_name"])
    columns = ["file_name", *YELLOW.columns]
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, want.select(columns).collect()))
    assert got.count() == 3 * files
    with gzip.open(paths[0], "at") as f:
        f.write("1,not a time\n")
    with pytest.raises(Exception, match="MALFORMED|Malformed|malformed"):
        read_trips(spark, paths, YELLOW).collect()
