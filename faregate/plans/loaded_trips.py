"""Work on the tables that the incremental loads fill: corrections in place and reports.

The tables are partitioned by month, so every correction rewrites only the months it touches and
every report reads only the months it covers.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from faregate.functions import location_id, zone_label
from faregate.operators.aggregates import month_start
from faregate.operators.tables import replace_partitions, stored_keys
from faregate.plans.loads import OPEN_MONTHS, month_filter, stamp, trip_month
from faregate.schemas import PARTITION_COLUMN, TripService
from faregate.session import bounded_broadcast, fresh_dir
from faregate.sinks import open_partitions, store_result
from faregate.sources.csv import month_file, read_csv_positional
from faregate.sources.tables import table_scan


def _partitions_of(rows: DataFrame) -> list:
    """The months that hold `rows`: a short list, at most one entry per calendar month."""
    return [r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()]


# --------------------------------------------------------------------------- corrections


def withdraw_file(spark: SparkSession, root: str, service: TripService, year: int, month: int, table: str) -> dict:
    """Take one loaded monthly file back out of `table`, as if it had never been loaded.

    The rows inserted from the file are removed. Where they had kept out rows of later files with
    the same fingerprint, the earliest of those files gets its rows in. The files of the landing
    folder `root` are taken to have been loaded in calendar order. Only the months that hold rows
    of the file are rewritten. A file that is not in the table changes nothing. Returns the rows
    removed and restored.
    """
    name = month_file("", service, year, month).strip("/")
    of_file = F.col("filename") == name.removesuffix(".gz")
    loaded = table_scan(spark, table)
    months = _partitions_of(loaded.where(of_file))
    if not months:
        return {"rows_removed": 0, "rows_restored": 0}
    affected = loaded.where(month_filter(months))
    removed = affected.where(of_file).select("unique_row_id")

    # A name test on the file column keeps earlier files from being read; equal fingerprints share a month.
    landed = read_csv_positional(spark, f"{root.rstrip('/')}/{service.name}_tripdata_*.csv.gz", service.schema, extra_columns=["file_name"])
    later = landed.where(F.col("file_name") > name).withColumn(PARTITION_COLUMN, trip_month(service)).where(month_filter(months))
    kept_out = stamp(later, service).join(removed.distinct(), "unique_row_id", "left_semi")
    first = kept_out.groupBy("unique_row_id").agg(F.min("filename").alias("first_file"))
    restored = kept_out.join(first, "unique_row_id").where("filename = first_file").drop("first_file").withColumn(PARTITION_COLUMN, trip_month(service))

    # Rows removed are counted before the table changes.
    n_removed = removed.count()
    marked = affected.where(~of_file).withColumn("restored", F.lit(0)).unionByName(restored.withColumn("restored", F.lit(1)))
    counts = replace_partitions(spark, table, marked, PARTITION_COLUMN, months, {"restored": F.sum("restored")})
    return {"rows_removed": n_removed, "rows_restored": int(counts["restored"] or 0)}


def remove_repeated_rows(spark: SparkSession, table: str) -> list:
    """Keep one of each set of equal rows in a loaded table; return the months that were rewritten.

    Rows are equal when all columns are: NULL equals NULL, 0.0 equals -0.0, text compares exactly.
    Rows that share a fingerprint but differ elsewhere all stay, so every fingerprint remains and
    loading any month again inserts nothing. Months without copies are not touched.
    """
    loaded = table_scan(spark, table)
    doubles = [f.name for f in loaded.schema if isinstance(f.dataType, DoubleType)]
    # Grouping turns -0.0 into 0.0, so the value that stays is carried beside the key.
    keys = [(F.col(c) + F.lit(0.0)).alias(f"key_{c}") if c in doubles else F.col(c) for c in loaded.columns]
    copies = loaded.groupBy(PARTITION_COLUMN, "unique_row_id", F.xxhash64(*keys)).agg(F.count("*").alias("n"))
    copied = store_result(spark, copies.where("n > 1").select(PARTITION_COLUMN, "unique_row_id").distinct(), fresh_dir(spark, "copied"))
    months = _partitions_of(copied)
    if months:
        rows = loaded.where(month_filter(months))
        ids = stored_keys(copied.select("unique_row_id").distinct())
        once = rows.join(ids, "unique_row_id", "left_semi").groupBy(*keys).agg(*(F.first(c).alias(c) for c in doubles)).select(*loaded.columns)
        single = rows.join(ids, "unique_row_id", "left_anti").select(*loaded.columns)
        replace_partitions(spark, table, single.union(once), PARTITION_COLUMN, months, together=True)
    return months


# --------------------------------------------------------------------------- reports


def loaded_months(spark: SparkSession, table: str, first: datetime.date = None, last: datetime.date = None) -> DataFrame:
    """Rows of a loaded table, from the partitions of the months `first` to `last` if given (both included)."""
    rows = table_scan(spark, table)
    if first is not None:
        rows = rows.where(F.col(PARTITION_COLUMN) >= F.lit(first))
    if last is not None:
        rows = rows.where(F.col(PARTITION_COLUMN) <= F.lit(last))
    return rows


def labelled_loaded_trips(spark: SparkSession, service: TripService, table: str, zones_table: str, first=None, last=None) -> DataFrame:
    """Every loaded trip with `pickup_loc` and `dropoff_loc`, the labels of its zones (' | ' for an unknown one)."""
    label = zone_label("Borough", "Zone")
    zones = bounded_broadcast(table_scan(spark, zones_table).select(F.col("LocationID").cast("bigint").alias("zone"), label.alias("label")))
    trips = loaded_months(spark, table, first, last)
    for end, column in (("pickup_loc", "PULocationID"), ("dropoff_loc", "DOLocationID")):
        here = zones.select(F.col("zone").alias(f"{end}_zone"), F.col("label").alias(end))
        trips = trips.join(here, location_id(column) == F.col(f"{end}_zone"), "left").drop(f"{end}_zone").fillna(" | ", [end])
    return trips


def monthly_zone_revenue(spark: SparkSession, tables: dict, zones_table: str, first=None, last=None) -> DataFrame:
    """Trips and revenue per service, pickup month and pickup zone, from loaded tables.

    `tables` maps each TripService to its loaded table. Rows: service, month, PULocationID,
    pickup_loc ('Borough | Zone'; ' | ' for an unknown zone), trips and revenue (NULL if no trip has
    a total). Missing times and locations are groups of their own. Trips are summed up before the
    zone labels are joined to them.
    """
    parts = []
    for service, table in tables.items():
        trips = loaded_months(spark, table, first, last)
        parts.append(
            trips.groupBy(month_start(service.pickup_col).alias("month"), location_id("PULocationID").alias("PULocationID"))
            .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
            .select(F.lit(service.name).alias("service"), "*")
        )
    revenue = parts[0]
    for part in parts[1:]:
        revenue = revenue.unionByName(part)
    zones = table_scan(spark, zones_table).select(F.col("LocationID").cast("bigint").alias("zone"), zone_label("Borough", "Zone").alias("pickup_loc"))
    labelled = revenue.join(zones, F.col("PULocationID") == F.col("zone"), "left").fillna(" | ", ["pickup_loc"])
    return labelled.select("service", "month", "PULocationID", "pickup_loc", "trips", "revenue")


def write_zone_reports(spark: SparkSession, tables: dict, zones_table: str, out_dir: str, first=None, last=None) -> DataFrame:
    """Write the labelled trips of each service and the monthly revenue below `out_dir`; return the revenue.

    Labelled trips go to `<service>_trips`, partitioned by month, and the report to `zone_revenue`.
    """
    for service, table in tables.items():
        labelled = labelled_loaded_trips(spark, service, table, zones_table, first, last)
        with open_partitions(spark, OPEN_MONTHS):
            labelled.write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(f"{out_dir}/{service.name}_trips")
    return store_result(spark, monthly_zone_revenue(spark, tables, zones_table, first, last), f"{out_dir}/zone_revenue")
