import pytest

from pyspark.sql import functions as F

from faregate.plans import trips
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (trips.zone_labeled_trips, trips.ZONE_LABELED_TRIPS_SQL),
    (trips.green_zone_labeled_trips, trips.GREEN_ZONE_LABELED_TRIPS_SQL),
    (trips.combined_daily_zone_stats, trips.COMBINED_DAILY_ZONE_STATS_SQL),
    (trips.trips_zone_left_join, trips.TRIPS_ZONE_LEFT_JOIN_SQL),
    (trips.trips_zone_right_join, trips.TRIPS_ZONE_RIGHT_JOIN_SQL),
    (trips.trips_zone_full_join, trips.TRIPS_ZONE_FULL_JOIN_SQL),
    (trips.null_location_trips, trips.NULL_LOCATION_TRIPS_SQL),
    (trips.orphan_location_trips, trips.ORPHAN_LOCATION_TRIPS_SQL),
    (trips.orphan_location_counts, trips.ORPHAN_LOCATION_COUNTS_SQL),
    (trips.zone_pickup_coverage, trips.ZONE_PICKUP_COVERAGE_SQL),
    (trips.trip_location_quarantine, trips.TRIP_LOCATION_QUARANTINE_SQL),
    (trips.combined_service_trips, trips.COMBINED_SERVICE_TRIPS_SQL),
    (trips.monthly_service_summary, trips.MONTHLY_SERVICE_SUMMARY_SQL),
    (trips.hourly_pickup_zone_counts, trips.HOURLY_PICKUP_ZONE_COUNTS_SQL),
    (trips.zone_pair_trip_matrix, trips.ZONE_PAIR_TRIP_MATRIX_SQL),
    (trips.busiest_pickup_zones_per_month, trips.BUSIEST_PICKUP_ZONES_PER_MONTH_SQL),
    (trips.borough_daily_revenue, trips.BOROUGH_DAILY_REVENUE_SQL),
    (trips.payment_type_monthly_share, trips.PAYMENT_TYPE_MONTHLY_SHARE_SQL),
    (trips.tip_rate_by_pickup_zone, trips.TIP_RATE_BY_PICKUP_ZONE_SQL),
    (trips.trip_duration_by_pickup_zone, trips.TRIP_DURATION_BY_PICKUP_ZONE_SQL),
    (trips.total_amount_mismatch_report, trips.TOTAL_AMOUNT_MISMATCH_REPORT_SQL),
    (trips.late_row_report, trips.LATE_ROW_REPORT_SQL),
    (trips.duplicate_fingerprint_report, trips.DUPLICATE_FINGERPRINT_REPORT_SQL),
    (trips.fingerprint_collision_report, trips.FINGERPRINT_COLLISION_REPORT_SQL),
    (trips.column_null_profile_per_file, trips.COLUMN_NULL_PROFILE_PER_FILE_SQL),
]


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(job(spark, d)), rows_of_duck(duck(d), sql))


def test_daily_dropoff_zone_stats_order(spark, tables_dir, odd_dir):
    for d in (tables_dir, odd_dir):
        got = rows_of_spark(trips.daily_dropoff_zone_stats(spark, d))
        assert_same_rows(got, rows_of_duck(duck(d), trips.DAILY_DROPOFF_ZONE_STATS_SQL), ordered=True)


def test_durations_over_more_than_a_century(spark):
    from faregate.operators.aggregates import seconds_between

    row = spark.sql("SELECT timestamp_ntz'1900-01-01 00:00:00' AS a, timestamp_ntz'2019-01-01 00:00:01' AS b")
    assert row.select(seconds_between("a", "b")).first()[0] == 43_464 * 86_400 + 1


def test_quarantine_without_bad_trips_is_empty(spark, tmp_path, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/yellow_trips.parquet").limit(3)
    rows.withColumns({"PULocationID": F.lit("1"), "DOLocationID": F.lit("2")}).write.parquet(f"{tmp_path}/yellow_trips.parquet")
    spark.read.parquet(f"{tables_dir}/taxi_zones.parquet").write.parquet(f"{tmp_path}/taxi_zones.parquet")
    assert trips.trip_location_quarantine(spark, str(tmp_path)).count() == 0
