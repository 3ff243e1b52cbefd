"""Trip analytics and key checks over the yellow and green trip tables and the zone lookup.

Each public job takes `(spark, tables_dir)` and reads `yellow_trips`, `green_trips` and
`taxi_zones` from that folder. Location IDs arrive as text and are read as bigint with
`location_id` (digits only, leading zeros allowed, anything else NULL).
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from faregate.functions import location_id, row_fingerprint
from faregate.operators.aggregates import (
    daily_zone_stats,
    hour_start,
    minutes_between,
    month_start,
    share_within,
    sort_top_k,
    table_shape,
)
from faregate.operators.joins import GREEN_TIMES, delete_zone_rows, label_trip_ends, orphan_key_trips
from faregate.operators.quality import (
    classify_trip_locations,
    column_null_profile,
    fingerprint_collisions,
    repeated_fingerprints,
)
from faregate.plans.sqltext import YELLOW_FINGERPRINT_SQL, label_sql, loc_sql
from faregate.schemas import GREEN, YELLOW
from faregate.session import bounded_broadcast, fresh_dir
from faregate.sinks import open_partitions
from faregate.sources.tables import read_table

# The zone the trip-label joins delete before joining.
DELETED_ZONE_ID = 142

# Number of groups daily_dropoff_zone_stats keeps, in (day, zone) order.
DAILY_STATS_ROWS = 100

# Zones ranked per month by busiest_pickup_zones_per_month.
BUSIEST_ZONES_PER_MONTH = 10


def _yellow(spark, tables_dir):
    return read_table(spark, tables_dir, "yellow_trips")


def _green(spark, tables_dir):
    return read_table(spark, tables_dir, "green_trips")


def _zones(spark, tables_dir):
    return read_table(spark, tables_dir, "taxi_zones")


def _zones_after_delete(spark, tables_dir):
    return delete_zone_rows(_zones(spark, tables_dir), F.col("LocationID") == F.lit(DELETED_ZONE_ID))


# --------------------------------------------------------------------------- zone labels


def zone_labeled_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips labelled 'Borough | Zone' at both ends; trips with an unmatched end are dropped."""
    return label_trip_ends(_yellow(spark, tables_dir), _zones(spark, tables_dir), "inner", "inner")


def trips_zone_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels after deleting zone 142: left join on pickup (unknown pickups kept as ' | '), inner on drop-off."""
    return label_trip_ends(_yellow(spark, tables_dir), _zones_after_delete(spark, tables_dir), "left", "inner")


def trips_zone_right_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels after deleting zone 142: right join on pickup, inner on drop-off.

    Zone-only rows of the right join have no drop-off ID and fall out at the inner drop-off
    join; the optimizer plans the pair as two inner broadcast joins.
    """
    return label_trip_ends(_yellow(spark, tables_dir), _zones_after_delete(spark, tables_dir), "right", "inner")


def trips_zone_full_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels after deleting zone 142: full outer join on pickup, inner on drop-off (equals the left join)."""
    return label_trip_ends(_yellow(spark, tables_dir), _zones_after_delete(spark, tables_dir), "full", "inner")


def green_zone_labeled_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips labelled 'Borough | Zone' at both ends; trips with an unmatched end are dropped."""
    return label_trip_ends(_green(spark, tables_dir), _zones(spark, tables_dir), times=GREEN_TIMES)


GREEN_ZONE_LABELED_TRIPS_SQL = f"""
SELECT t.lpep_pickup_datetime, t.lpep_dropoff_datetime, t.total_amount,
       {label_sql('zp')} AS pickup_loc, {label_sql('zd')} AS dropoff_loc
FROM green_trips t JOIN taxi_zones zp ON {loc_sql('t.PULocationID')} = zp.LocationID
                   JOIN taxi_zones zd ON {loc_sql('t.DOLocationID')} = zd.LocationID
"""


_TRIP_T = f"""
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime, total_amount,
           {loc_sql('PULocationID')} AS pu_id, {loc_sql('DOLocationID')} AS do_id
    FROM yellow_trips"""

_LABEL_SELECT = f"""
    SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.total_amount,
           {label_sql('zp')} AS pickup_loc, {label_sql('zd')} AS dropoff_loc"""

ZONE_LABELED_TRIPS_SQL = f"""
WITH t AS ({_TRIP_T})
{_LABEL_SELECT}
FROM t JOIN taxi_zones zp ON t.pu_id = zp.LocationID
       JOIN taxi_zones zd ON t.do_id = zd.LocationID
"""

_ZONES_AFTER_DELETE = f"SELECT * FROM taxi_zones WHERE NOT coalesce(LocationID = {DELETED_ZONE_ID}, false)"

TRIPS_ZONE_LEFT_JOIN_SQL = f"""
WITH t AS ({_TRIP_T}), z AS ({_ZONES_AFTER_DELETE})
{_LABEL_SELECT}
FROM t LEFT JOIN z zp ON t.pu_id = zp.LocationID
       JOIN z zd ON t.do_id = zd.LocationID
"""

TRIPS_ZONE_RIGHT_JOIN_SQL = f"""
WITH t AS ({_TRIP_T}), z AS ({_ZONES_AFTER_DELETE})
{_LABEL_SELECT}
FROM t RIGHT JOIN z zp ON t.pu_id = zp.LocationID
       JOIN z zd ON t.do_id = zd.LocationID
"""

TRIPS_ZONE_FULL_JOIN_SQL = f"""
WITH t AS ({_TRIP_T}), z AS ({_ZONES_AFTER_DELETE})
{_LABEL_SELECT}
FROM t FULL OUTER JOIN z zp ON t.pu_id = zp.LocationID
       JOIN z zd ON t.do_id = zd.LocationID
"""

ZONE_DELETE_SQL = _ZONES_AFTER_DELETE


# --------------------------------------------------------------------------- key checks


def null_location_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose pickup or drop-off ID is missing (NULL after reading it as bigint)."""
    t = _yellow(spark, tables_dir).select(
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "total_amount",
        location_id("PULocationID").alias("PULocationID"),
        location_id("DOLocationID").alias("DOLocationID"),
    )
    return t.where(F.col("PULocationID").isNull() | F.col("DOLocationID").isNull())


def orphan_location_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose pickup or drop-off ID is NOT IN the zone IDs (null-aware, see orphan_key_trips)."""
    return orphan_key_trips(_yellow(spark, tables_dir), _zones(spark, tables_dir))


NULL_LOCATION_TRIPS_SQL = f"""
WITH t AS ({_TRIP_T})
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, total_amount, pu_id AS PULocationID, do_id AS DOLocationID
FROM t WHERE pu_id IS NULL OR do_id IS NULL
"""

ORPHAN_LOCATION_TRIPS_SQL = f"""
WITH t AS ({_TRIP_T})
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, total_amount, pu_id AS PULocationID, do_id AS DOLocationID
FROM t
WHERE do_id NOT IN (SELECT LocationID FROM taxi_zones)
   OR pu_id NOT IN (SELECT LocationID FROM taxi_zones)
"""


def orphan_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip end and unknown location ID: trips and the first and last pickup time.

    One scan emits each trip's two ends as rows, one broadcast anti-join removes known IDs,
    and one aggregation counts them.
    """
    trips = _yellow(spark, tables_dir)
    zones = _zones(spark, tables_dir)
    ends = trips.select(
        "tpep_pickup_datetime",
        F.inline(
            F.array(
                F.struct(F.lit("pickup").alias("trip_end"), location_id("PULocationID").alias("location_id")),
                F.struct(F.lit("dropoff").alias("trip_end"), location_id("DOLocationID").alias("location_id")),
            )
        ),
    ).where(F.col("location_id").isNotNull())
    ids = bounded_broadcast(zones.select("LocationID").where(F.col("LocationID").isNotNull()).distinct())
    orphans = ends.join(ids, ends["location_id"] == ids["LocationID"], "left_anti")
    return orphans.groupBy("trip_end", "location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
    )


ORPHAN_LOCATION_COUNTS_SQL = f"""
WITH e AS (
    SELECT 'pickup' AS trip_end, {loc_sql('PULocationID')} AS location_id, tpep_pickup_datetime FROM yellow_trips
    UNION ALL
    SELECT 'dropoff', {loc_sql('DOLocationID')}, tpep_pickup_datetime FROM yellow_trips
)
SELECT trip_end, location_id, count(*) AS trips,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM e
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY trip_end, location_id
"""


def zone_pickup_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones and pickup IDs matched both ways: pickups per zone (0 when none) and IDs with no zone.

    Pickups are counted per ID first (a partial aggregation), so the outer join only ever
    sees one row per distinct ID.
    """
    pickups = (
        _yellow(spark, tables_dir)
        .select(location_id("PULocationID").alias("_id"))
        .where(F.col("_id").isNotNull())
        .groupBy("_id")
        .agg(F.count(F.lit(1)).alias("_pickups"))
    )
    zones = _zones(spark, tables_dir).select("LocationID", "Borough", "Zone")
    j = zones.join(pickups, zones["LocationID"] == pickups["_id"], "full")
    return j.select(
        F.coalesce("LocationID", "_id").alias("location_id"),
        "Borough",
        "Zone",
        F.col("LocationID").isNotNull().alias("in_zones"),
        F.coalesce("_pickups", F.lit(0).cast("bigint")).alias("pickups"),
    )


ZONE_PICKUP_COVERAGE_SQL = f"""
WITH p AS (
    SELECT {loc_sql('PULocationID')} AS id, count(*) AS n FROM yellow_trips
    WHERE {loc_sql('PULocationID')} IS NOT NULL GROUP BY 1
)
SELECT coalesce(z.LocationID, p.id) AS location_id, z.Borough, z.Zone,
       z.LocationID IS NOT NULL AS in_zones, coalesce(p.n, 0) AS pickups
FROM taxi_zones z FULL OUTER JOIN p ON z.LocationID = p.id
"""


def trip_location_quarantine(spark: SparkSession, tables_dir: str, out_dir: str = None) -> DataFrame:
    """Split trips into clean and quarantined rows and return the quarantine as written.

    One scan and one write: rows go to `<out_dir>/route=clean` or `<out_dir>/route=quarantine`
    with a `reason` ('null_location' or 'orphan_location'). `out_dir` defaults to a new folder
    under the session's shared scratch root.
    """
    out_dir = out_dir or fresh_dir(spark, "trip_location_quarantine")
    classified = classify_trip_locations(_yellow(spark, tables_dir), _zones(spark, tables_dir))
    routed = classified.withColumn(
        "route", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    with open_partitions(spark, 2):
        routed.write.mode("overwrite").partitionBy("route").parquet(out_dir)
    # The root always exists, also when no row was quarantined.
    q = spark.read.schema(routed.schema).parquet(out_dir).where("route = 'quarantine'")
    return q.select(
        "source_file",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "PULocationID",
        "DOLocationID",
        "total_amount",
        "reason",
    )


TRIP_LOCATION_QUARANTINE_SQL = f"""
WITH t AS (
    SELECT *, {loc_sql('PULocationID')} AS pu_id, {loc_sql('DOLocationID')} AS do_id FROM yellow_trips
)
SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount,
       CASE WHEN pu_id IS NULL OR do_id IS NULL THEN 'null_location' ELSE 'orphan_location' END AS reason
FROM t
WHERE pu_id IS NULL OR do_id IS NULL
   OR pu_id NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
   OR do_id NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
"""


# --------------------------------------------------------------------------- aggregates


def daily_dropoff_zone_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off day and zone: trips, largest total and passenger count; the first 100 groups."""
    stats = daily_zone_stats(_yellow(spark, tables_dir))
    return sort_top_k(stats, ["day", "DOLocationID"], DAILY_STATS_ROWS)


DAILY_DROPOFF_ZONE_STATS_SQL = f"""
SELECT CAST(tpep_dropoff_datetime AS DATE) AS day, {loc_sql('DOLocationID')} AS DOLocationID,
       count(*) AS count, max(total_amount) AS total_amount, max(passenger_count) AS passenger_count
FROM yellow_trips
GROUP BY 1, 2
ORDER BY day ASC NULLS LAST, DOLocationID ASC NULLS LAST
LIMIT {DAILY_STATS_ROWS}
"""


def _combined(yellow: DataFrame, green: DataFrame) -> DataFrame:
    def norm(df, svc, trip_type):
        return df.select(
            F.lit(svc.name).alias("service"),
            "source_file",
            F.col(svc.pickup_col).alias("pickup_datetime"),
            F.col(svc.dropoff_col).alias("dropoff_datetime"),
            location_id("PULocationID").alias("PULocationID"),
            location_id("DOLocationID").alias("DOLocationID"),
            "passenger_count",
            "trip_distance",
            "fare_amount",
            "tip_amount",
            "total_amount",
            "payment_type",
            trip_type.alias("trip_type"),
        )

    return norm(yellow, YELLOW, F.lit(None).cast("int")).unionByName(norm(green, GREEN, F.col("trip_type")))


def combined_service_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow and green trips in one typed layout with a service column (a narrow union, no shuffle)."""
    return _combined(_yellow(spark, tables_dir), _green(spark, tables_dir))


def combined_daily_zone_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off day and zone over both services: trips, largest total and passenger count, in order."""
    stats = daily_zone_stats(combined_service_trips(spark, tables_dir).withColumn("DOLocationID", F.col("DOLocationID").cast("string")), "dropoff_datetime")
    return stats.orderBy(F.asc_nulls_last("day"), F.asc_nulls_last("DOLocationID"))


COMBINED_DAILY_ZONE_STATS_SQL = f"""
WITH t AS (
    SELECT tpep_dropoff_datetime AS dropoff, DOLocationID, total_amount, passenger_count FROM yellow_trips
    UNION ALL
    SELECT lpep_dropoff_datetime, DOLocationID, total_amount, passenger_count FROM green_trips
)
SELECT CAST(dropoff AS DATE) AS day, {loc_sql('DOLocationID')} AS DOLocationID,
       count(*) AS count, max(total_amount) AS total_amount, max(passenger_count) AS passenger_count
FROM t GROUP BY 1, 2
"""


COMBINED_SERVICE_TRIPS_SQL = f"""
SELECT 'yellow' AS service, source_file, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, {loc_sql('PULocationID')} AS PULocationID,
       {loc_sql('DOLocationID')} AS DOLocationID, passenger_count, trip_distance, fare_amount,
       tip_amount, total_amount, payment_type, CAST(NULL AS INTEGER) AS trip_type
FROM yellow_trips
UNION ALL
SELECT 'green', source_file, lpep_pickup_datetime, lpep_dropoff_datetime, {loc_sql('PULocationID')},
       {loc_sql('DOLocationID')}, passenger_count, trip_distance, fare_amount, tip_amount, total_amount,
       payment_type, trip_type
FROM green_trips
"""


def monthly_service_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per service and pickup month."""
    c = _combined(_yellow(spark, tables_dir), _green(spark, tables_dir))
    return c.groupBy("service", month_start("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_amount_sum"),
        F.avg("trip_distance").alias("avg_trip_distance"),
    )


MONTHLY_SERVICE_SUMMARY_SQL = """
WITH c AS (
    SELECT 'yellow' AS service, tpep_pickup_datetime AS p, total_amount, trip_distance FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, total_amount, trip_distance FROM green_trips
)
SELECT service, CAST(date_trunc('month', p) AS DATE) AS month, count(*) AS trips,
       sum(total_amount) AS total_amount_sum, avg(trip_distance) AS avg_trip_distance
FROM c GROUP BY 1, 2
"""


def hourly_pickup_zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per wall-clock pickup hour and pickup zone."""
    return (
        _yellow(spark, tables_dir)
        .groupBy(hour_start("tpep_pickup_datetime").alias("hour"), location_id("PULocationID").alias("PULocationID"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


HOURLY_PICKUP_ZONE_COUNTS_SQL = f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, {loc_sql('PULocationID')} AS PULocationID, count(*) AS trips
FROM yellow_trips GROUP BY 1, 2
"""


def zone_pair_trip_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per (pickup, drop-off) zone pair."""
    return (
        _yellow(spark, tables_dir)
        .groupBy(location_id("PULocationID").alias("PULocationID"), location_id("DOLocationID").alias("DOLocationID"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("total_amount_sum"),
            F.avg("trip_distance").alias("avg_trip_distance"),
        )
    )


ZONE_PAIR_TRIP_MATRIX_SQL = f"""
SELECT {loc_sql('PULocationID')} AS PULocationID, {loc_sql('DOLocationID')} AS DOLocationID, count(*) AS trips,
       sum(total_amount) AS total_amount_sum, avg(trip_distance) AS avg_trip_distance
FROM yellow_trips GROUP BY 1, 2
"""


def busiest_pickup_zones_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten pickup IDs by trips per pickup month, ties to the lower ID, with the zone name.

    Trips are aggregated to one row per (month, ID) before ranking, so each month's window
    holds at most one row per distinct ID; the per-month limit is planned as a group limit.
    """
    counts = (
        _yellow(spark, tables_dir)
        .select(month_start("tpep_pickup_datetime").alias("month"), location_id("PULocationID").alias("PULocationID"))
        .where(F.col("month").isNotNull() & F.col("PULocationID").isNotNull())
        .groupBy("month", "PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy("month").orderBy(F.desc("trips"), F.asc("PULocationID"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= BUSIEST_ZONES_PER_MONTH)
    zones = bounded_broadcast(_zones(spark, tables_dir).select(F.col("LocationID").alias("_zid"), "Zone"))
    j = top.join(zones, top["PULocationID"] == zones["_zid"], "left")
    return j.select("month", F.col("rank").cast("int").alias("rank"), "PULocationID", "Zone", "trips")


BUSIEST_PICKUP_ZONES_PER_MONTH_SQL = f"""
WITH c AS (
    SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month,
           {loc_sql('PULocationID')} AS PULocationID, count(*) AS trips
    FROM yellow_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND {loc_sql('PULocationID')} IS NOT NULL
    GROUP BY 1, 2
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY trips DESC, PULocationID ASC) AS INTEGER) AS rank FROM c
)
SELECT r.month, r.rank, r.PULocationID, z.Zone, r.trips
FROM r LEFT JOIN taxi_zones z ON r.PULocationID = z.LocationID
WHERE r.rank <= {BUSIEST_ZONES_PER_MONTH}
"""


def borough_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per pickup day and pickup borough (NULL borough for unknown zones)."""
    t = _yellow(spark, tables_dir).select(
        F.col("tpep_pickup_datetime").cast("date").alias("day"),
        location_id("PULocationID").alias("_pu"),
        "total_amount",
    )
    zones = bounded_broadcast(_zones(spark, tables_dir).select(F.col("LocationID").alias("_zid"), F.col("Borough").alias("borough")))
    j = t.join(zones, t["_pu"] == zones["_zid"], "left")
    return j.groupBy("day", "borough").agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))


BOROUGH_DAILY_REVENUE_SQL = f"""
SELECT CAST(t.tpep_pickup_datetime AS DATE) AS day, z.Borough AS borough, count(*) AS trips,
       sum(t.total_amount) AS revenue
FROM yellow_trips t LEFT JOIN taxi_zones z ON {loc_sql('t.PULocationID')} = z.LocationID
GROUP BY 1, 2
"""


def payment_type_monthly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup month and payment type, with each type's share of the month."""
    counts = (
        _yellow(spark, tables_dir)
        .groupBy(month_start("tpep_pickup_datetime").alias("month"), "payment_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return share_within(counts, "trips", ["month"]).select("month", "payment_type", "trips", "share")


PAYMENT_TYPE_MONTHLY_SHARE_SQL = """
WITH c AS (
    SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, payment_type, count(*) AS trips
    FROM yellow_trips GROUP BY 1, 2
)
SELECT month, payment_type, trips, trips / sum(trips) OVER (PARTITION BY month) AS share FROM c
"""


def tip_rate_by_pickup_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip rate of card trips (payment type 1, positive fare, known tip) per pickup zone."""
    t = _yellow(spark, tables_dir).where(
        (F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull()
    )
    agg = t.groupBy(location_id("PULocationID").alias("PULocationID")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("tip_amount").alias("tip_sum"),
        F.sum("fare_amount").alias("fare_sum"),
    )
    return agg.withColumn("tip_rate", F.col("tip_sum") / F.col("fare_sum"))


TIP_RATE_BY_PICKUP_ZONE_SQL = f"""
SELECT {loc_sql('PULocationID')} AS PULocationID, count(*) AS trips, sum(tip_amount) AS tip_sum,
       sum(fare_amount) AS fare_sum, sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM yellow_trips
WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL
GROUP BY 1
"""


def trip_duration_by_pickup_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip duration in minutes per pickup zone: count, mean, minimum, maximum."""
    t = (
        _yellow(spark, tables_dir)
        .where(F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull())
        .select(
            location_id("PULocationID").alias("PULocationID"),
            minutes_between("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("m"),
        )
    )
    return t.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("m").alias("avg_minutes"),
        F.min("m").alias("min_minutes"),
        F.max("m").alias("max_minutes"),
    )


_MINUTES_SQL = "(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0)"

TRIP_DURATION_BY_PICKUP_ZONE_SQL = f"""
SELECT {loc_sql('PULocationID')} AS PULocationID, count(*) AS trips, avg({_MINUTES_SQL}) AS avg_minutes,
       min({_MINUTES_SQL}) AS min_minutes, max({_MINUTES_SQL}) AS max_minutes
FROM yellow_trips
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
GROUP BY 1
"""


def table_shape_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and column types of the yellow trip table."""
    return table_shape(_yellow(spark, tables_dir))


# --------------------------------------------------------------------------- data quality


def total_amount_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose total differs by more than half a cent from the sum of its components."""
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge"]
    expected = sum((F.coalesce(F.col(p), F.lit(0.0)) for p in parts[1:]), F.coalesce(F.col(parts[0]), F.lit(0.0)))
    t = _yellow(spark, tables_dir).select(
        "source_file", "tpep_pickup_datetime", "total_amount", expected.alias("expected_total")
    )
    t = t.withColumn("difference", F.col("total_amount") - F.col("expected_total"))
    return t.where(F.col("total_amount").isNotNull() & (F.abs("difference") > F.lit(0.005)))


_EXPECTED_SQL = (
    "(coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)"
    " + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0))"
)

TOTAL_AMOUNT_MISMATCH_REPORT_SQL = f"""
SELECT source_file, tpep_pickup_datetime, total_amount, {_EXPECTED_SQL} AS expected_total,
       total_amount - {_EXPECTED_SQL} AS difference
FROM yellow_trips
WHERE total_amount IS NOT NULL AND abs(total_amount - {_EXPECTED_SQL}) > 0.005
"""


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per file and pickup month where the pickup month differs from the file's own month."""
    t = _yellow(spark, tables_dir)
    ym = F.regexp_extract("source_file", r"(\d{4})-(\d{2})", 0)
    file_month = F.make_date(F.substr(ym, F.lit(1), F.lit(4)).try_cast("int"), F.substr(ym, F.lit(6), F.lit(2)).try_cast("int"), F.lit(1))
    t = t.select("source_file", file_month.alias("_fm"), month_start("tpep_pickup_datetime").alias("pickup_month"))
    late = t.where(~F.coalesce(F.col("pickup_month") == F.col("_fm"), F.lit(False)))
    return late.groupBy("source_file", "pickup_month").agg(F.count(F.lit(1)).alias("rows"))


LATE_ROW_REPORT_SQL = """
WITH t AS (
    SELECT source_file,
           CAST(strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) || '-01', '%Y-%m-%d') AS DATE) AS fm,
           CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month
    FROM yellow_trips
)
SELECT source_file, pickup_month, count(*) AS rows
FROM t WHERE NOT coalesce(pickup_month = fm, false)
GROUP BY 1, 2
"""


def _fingerprinted(spark, tables_dir):
    t = _yellow(spark, tables_dir)
    return t.withColumn("unique_row_id", row_fingerprint(t, YELLOW.fingerprint_columns))


def duplicate_fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load fingerprints carried by more than one trip row, within or across monthly files."""
    return repeated_fingerprints(_fingerprinted(spark, tables_dir))


DUPLICATE_FINGERPRINT_REPORT_SQL = f"""
SELECT {YELLOW_FINGERPRINT_SQL} AS unique_row_id, count(*) AS occurrences,
       count(DISTINCT source_file) AS files, min(source_file) AS first_file
FROM yellow_trips GROUP BY 1 HAVING count(*) > 1
"""


def fingerprint_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints shared by rows that differ in some trip column (the merge keeps only the first)."""
    return fingerprint_collisions(_fingerprinted(spark, tables_dir), YELLOW.columns)


FINGERPRINT_COLLISION_REPORT_SQL = f"""
WITH v AS (
    SELECT {YELLOW_FINGERPRINT_SQL} AS unique_row_id, count(*) AS n
    FROM yellow_trips
    GROUP BY unique_row_id, {", ".join(YELLOW.columns)}
)
SELECT unique_row_id, count(*) AS variants, sum(n) AS rows
FROM v GROUP BY 1 HAVING count(*) >= 2
"""


def column_null_profile_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values and empty text per trip column and monthly file."""
    return column_null_profile(_yellow(spark, tables_dir), "source_file", YELLOW.columns)


def _null_profile_sql():
    string_cols = {f.name for f in YELLOW.schema.fields if f.dataType.simpleString() == "string"}
    parts = []
    for c in YELLOW.columns:
        empty = f"count(*) FILTER (WHERE {c} = '')" if c in string_cols else "0"
        parts.append(
            f"SELECT source_file, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, {empty} AS empty_text "
            f"FROM yellow_trips GROUP BY source_file"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_PER_FILE_SQL = _null_profile_sql()


# --------------------------------------------------------------------------- approximate


def approx_distinct_fingerprints_per_file(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct fingerprints per monthly file."""
    return _fingerprinted(spark, tables_dir).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("unique_row_id", rsd).cast("double").alias("distinct_ids_estimate"),
    )


def approx_trip_duration_quantiles_by_zone(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of trip minutes per pickup zone.

    percentile_approx keeps a bounded quantile summary per group (rank error about
    1/accuracy), merged map-side, and always returns a value that occurs in the group.
    """
    t = (
        _yellow(spark, tables_dir)
        .where(F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull())
        .select(
            location_id("PULocationID").alias("PULocationID"),
            minutes_between("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("m"),
        )
    )
    q = t.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("m", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("PULocationID", "trips", F.col("_q")[0].alias("p50_minutes"), F.col("_q")[1].alias("p90_minutes"))


def approx_fare_quantiles_by_month(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate fare quartiles per pickup month over non-NULL fares."""
    t = _yellow(spark, tables_dir).where(F.col("fare_amount").isNotNull())
    q = t.groupBy(month_start("tpep_pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("fares"),
        F.percentile_approx("fare_amount", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select("month", "fares", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])])


def approx_heavy_pickup_zones(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Pickup IDs holding at least `min_share` of all trips, with their trip counts.

    Counting per pickup ID is a hash aggregation whose map-side step leaves one row per ID
    per task, so exact counts cost no more than a sketch would. The total (NULL IDs included)
    is one row count, taken from Parquet metadata without reading column data, and applied
    to the counts as a literal threshold.
    """
    t = _yellow(spark, tables_dir)
    total = t.count()
    counts = t.groupBy(location_id("PULocationID").alias("PULocationID")).agg(F.count(F.lit(1)).alias("trips_estimate"))
    return counts.where(
        F.col("PULocationID").isNotNull() & (F.col("trips_estimate") >= F.lit(min_share * total))
    ).select("PULocationID", "trips_estimate")


def _table_shape_sql():
    rows = ", ".join(
        f"({i + 1}, '{f.name}', '{f.dataType.simpleString()}')"
        for i, f in enumerate(YELLOW.schema.fields + [StructField("source_file", StringType())])
    )
    return f"""
SELECT CAST(c.position AS INTEGER) AS position, c.column_name, c.data_type,
       (SELECT count(*) FROM yellow_trips) AS n_rows, CAST(19 AS INTEGER) AS n_columns
FROM (VALUES {rows}) AS c(position, column_name, data_type)
"""


TABLE_SHAPE_REPORT_SQL = _table_shape_sql()

APPROX_HEAVY_PICKUP_ZONES_SQL = f"""
WITH c AS (SELECT {loc_sql('PULocationID')} AS PULocationID, count(*) AS trips_estimate FROM yellow_trips GROUP BY 1)
SELECT PULocationID, trips_estimate FROM c
WHERE PULocationID IS NOT NULL AND trips_estimate >= 0.01 * (SELECT count(*) FROM yellow_trips)
"""
