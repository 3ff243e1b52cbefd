"""The monthly load schedule: which files a range of scheduled runs would load, and when they landed."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.plans.loads import schedule_frame
from faregate.schemas import service as service_named
from faregate.sources.tables import read_table

# The range the manifest covers by default: the first eighteen scheduled yellow runs.
DEFAULT_SERVICE = "yellow"
DEFAULT_START = datetime.datetime(2019, 1, 1, 0, 0)
DEFAULT_END = datetime.datetime(2020, 7, 1, 8, 0)


def file_manifest(spark: SparkSession, arrivals: DataFrame, service: str, start, end) -> DataFrame:
    """One row per month whose firing time lies in [start, end): period, fire_at, file_name
    ('.csv'), landed_at (earliest arrival of the '.gz' file, NULL if never) and deliveries."""
    sched = schedule_frame(spark, service_named(service), start, end)
    landed = arrivals.groupBy("file_name").agg(
        F.min("arrived_at").alias("landed_at"), F.count(F.lit(1)).alias("deliveries")
    )
    j = sched.join(landed, F.concat(sched["file_name"], F.lit(".gz")) == landed["file_name"], "left")
    return j.select(
        "period",
        "fire_at",
        sched["file_name"],
        "landed_at",
        F.coalesce("deliveries", F.lit(0).cast("bigint")).alias("deliveries"),
    )


def scheduled_file_manifest(
    spark: SparkSession, tables_dir: str, service: str = DEFAULT_SERVICE, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Files a scheduled range would load, with firing and landing times, from the arrival log."""
    return file_manifest(spark, read_table(spark, tables_dir, "file_arrivals"), service, start, end)


SCHEDULED_FILE_MANIFEST_SQL = """
WITH m AS (
    SELECT CAST(p AS DATE) AS period, CAST(p AS TIMESTAMP) + INTERVAL 10 HOUR AS fire_at,
           'yellow_tripdata_' || strftime(p, '%Y-%m') || '.csv' AS file_name
    FROM generate_series(DATE '2019-01-01', DATE '2020-07-01', INTERVAL 1 MONTH) AS g(p)
), a AS (SELECT file_name, min(arrived_at) AS landed_at, count(*) AS deliveries FROM file_arrivals GROUP BY 1)
SELECT m.period, m.fire_at, m.file_name, a.landed_at, coalesce(a.deliveries, 0) AS deliveries
FROM m LEFT JOIN a ON m.file_name || '.gz' = a.file_name
WHERE m.fire_at >= TIMESTAMP '2019-01-01 00:00:00' AND m.fire_at < TIMESTAMP '2020-07-01 08:00:00'
"""
