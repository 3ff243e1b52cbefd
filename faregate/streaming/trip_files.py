"""Monthly trip files picked up as they land: merged one file per micro-batch, summarised and routed many at once.

The landing folder may hold a file several times: a re-delivery of identical content lands at
its own path (for example below a per-arrival sub-folder), because a file stream never reads a
path twice. Handlers recognise re-deliveries by file name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.functions import location_id
from faregate.operators.quality import classify_trip_locations
from faregate.operators.tables import create_table_if_absent
from faregate.plans.loads import ensure_tables, merge_staged, stage_stamped, stamp
from faregate.schemas import YELLOW, TripService
from faregate.sinks import open_partitions
from faregate.sources.csv import header_line_sql, parsed_lines
from faregate.streaming.versioned import read_latest, write_version

FILE_AUDIT_DDL = "batch_id bigint, file_name string, delivery int, rows_read bigint, rows_inserted bigint"
DAILY_STATS_DDL = "day date, DOLocationID bigint, count bigint, total_amount double, passenger_count int"
PROCESSED_DDL = "batch_id bigint, file_name string"
# Files that a batch may hold where their order does not matter; one task unpacks each of them.
FILES_PER_BATCH = 100


def landed_files(spark: SparkSession, landing: str, service: TripService, files_per_batch: int = 1) -> DataFrame:
    """A stream of the lines of a service's landed monthly files, with each file's name and path.

    `landing` may be a folder or a glob of folders. With one file in each micro-batch, the order of
    arrival is kept, and a handler learns the batch's file from its first row. Lines include the
    header, so a file without trips is seen too. `trips_of` parses them.
    """
    return (
        spark.readStream.option("pathGlobFilter", f"{service.name}_tripdata_*.csv.gz")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .text(landing)
        .select("value", F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_path").alias("file_path"))
    )


def trips_of(lines: DataFrame, service: TripService) -> DataFrame:
    """The trips in a batch of lines, read strictly by position; with `file_name` if the lines have it."""
    rows = lines.where(f"NOT {header_line_sql(service)}")
    return parsed_lines(rows.drop("file_path"), service)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process every file available now, one micro-batch at a time, then stop."""
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _batch_file(batch: DataFrame) -> list:
    """The name of the landed file in a micro-batch of one file; nothing if the file is empty."""
    return [r["file_name"] for r in batch.select("file_name").limit(1).collect()]


def _batch_files(batch: DataFrame) -> dict:
    """The landed files in a micro-batch: name to path. Of several deliveries of a file, one counts."""
    return {r["file_name"]: r["file_path"] for r in batch.groupBy("file_name").agg(F.min("file_path").alias("file_path")).collect()}


class _LogTable:
    """A handler's log of processed batches, read once per stream run and then kept in memory.

    The handler is the table's only writer, so the in-memory copy stays exact; after a
    restart a new handler reads the table again, which covers a replayed batch. The log has
    one row per landed file, so it stays small.
    """

    def __init__(self, table: str):
        self.table, self.rows = table, None

    def load(self, spark: SparkSession) -> list:
        if self.rows is None:
            self.rows = [r.asDict() for r in spark.table(self.table).collect()]
        return self.rows

    def append(self, spark: SparkSession, rows: list, ddl: str) -> None:
        if rows:
            spark.createDataFrame(rows, ddl).write.insertInto(self.table)
            spark.catalog.refreshTable(self.table)
            names = [c.split()[0] for c in ddl.split(",")]
            self.rows.extend(dict(zip(names, r)) for r in rows)


def _new_paths(files: dict, log: list, batch_id: int) -> list:
    """Paths of those `files` of a batch whose names no earlier batch had."""
    earlier = {r["file_name"] for r in log if r["batch_id"] < batch_id}
    return [path for name, path in files.items() if name not in earlier]


class MergeLandedFiles:
    """foreachBatch handler: merge each landed file into its service's table, in arrival order,
    exactly as a monthly merge load does, and append one audit row per landed file.

    Each file is stamped into the staging table, then its unseen fingerprints are appended to
    the target (reading only the target partitions of the file's pickup months). The audit
    tells how many rows each delivery added: none for an identical re-delivery or a file with only
    a header, the changed rows for a corrected one. When a batch is replayed after a failure the merge inserts
    nothing again, and the audit row, keyed by batch id, is written only once. Rows that the
    interrupted attempt had appended are counted as what the table holds under the file's name
    beyond its audited deliveries, so no other job may load the same files into the table.
    """

    def __init__(self, service: TripService, table: str, staging_table: str, audit_table: str):
        self.service, self.table, self.staging_table = service, table, staging_table
        self.audit = _LogTable(audit_table)
        self.may_replay = True  # only the first batch of a run can be one that failed before

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for file_name in _batch_file(batch):
            # The name is set on parsed trips, so that it is not shuffled with every line.
            trips = trips_of(batch.select("value"), self.service).withColumn("file_name", F.lit(file_name))
            self._merge_one(spark, trips, file_name, batch_id)

    def _merge_one(self, spark, rows, file_name, batch_id):
        audit = self.audit.load(spark)
        if any(r["batch_id"] == batch_id for r in audit):
            return
        earlier = [r for r in audit if r["file_name"] == file_name]
        rows_read, months = stage_stamped(spark, self.service, stamp(rows, self.service), self.staging_table)
        inserted = 0
        if rows_read:
            inserted, _ = merge_staged(spark, self.service, spark.table(self.staging_table), self.table, months)
        if self.may_replay:
            held = spark.table(self.table).where(F.col("filename") == file_name.removesuffix(".gz")).count()
            inserted = held - sum(r["rows_inserted"] for r in earlier)
        self.may_replay = False
        self.audit.append(spark, [(batch_id, file_name, len(earlier) + 1, rows_read, inserted)], FILE_AUDIT_DDL)


def ingest_new_files(
    spark: SparkSession,
    landing: str,
    service: TripService,
    table: str,
    audit_table: str,
    checkpoint: str,
    locations: dict = None,
    staging_table: str = None,
) -> None:
    """Merge every newly landed file of `service` into `table`, one file per batch, then stop.

    Creates the target, staging and audit tables when absent. Rerunning with the same
    checkpoint picks up only files that landed since.
    """
    locations = locations or {}
    staging_table = staging_table or f"{table}_staging"
    ensure_tables(spark, service, table, staging_table, locations)
    create_table_if_absent(spark, audit_table, FILE_AUDIT_DDL, locations.get(audit_table))
    handler = MergeLandedFiles(service, table, staging_table, audit_table)
    run_available(landed_files(spark, landing, service).drop("file_path"), handler, checkpoint)


class DailyZoneStats:
    """foreachBatch handler: fold newly landed files into drop-off day and zone statistics.

    A file name seen before (a re-delivery) is skipped, so each file counts once. The batch is
    aggregated once, then combined with the statistics of the months it touches, so the table is
    complete after every batch.
    """

    def __init__(self, stats_root: str, log_table: str):
        self.stats_root, self.log = stats_root, _LogTable(log_table)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = self.log.load(spark)
        if any(r["batch_id"] == batch_id for r in log):
            return
        files = _batch_files(batch)
        fresh = _new_paths(files, log, batch_id)
        if fresh:
            rows = trips_of(batch.where(F.col("file_path").isin(fresh)), YELLOW)
            key = F.col("tpep_dropoff_datetime").cast("date").alias("day"), location_id("DOLocationID").alias("DOLocationID")
            changed = rows.withColumn("count", F.lit(1)).select(*key, "count", "total_amount", "passenger_count")
            month = F.coalesce(F.date_format("day", "yyyy-MM"), F.lit("none"))
            write_version(spark, self._combined(changed), self.stats_root, DAILY_STATS_DDL, batch_id, month, lambda old, new: self._combined(old.unionByName(new)))
        self.log.append(spark, [(batch_id, name) for name in files], PROCESSED_DDL)


    @staticmethod
    def _combined(rows: DataFrame) -> DataFrame:
        return rows.groupBy("day", "DOLocationID").agg(
            F.sum("count").alias("count"), F.max("total_amount").alias("total_amount"), F.max("passenger_count").alias("passenger_count")
        )


def stream_daily_zone_stats(spark: SparkSession, landing: str, stats_root: str, log_table: str, checkpoint: str, log_location: str = None) -> None:
    """Keep drop-off day and zone statistics of yellow files up to date as files land."""
    create_table_if_absent(spark, log_table, PROCESSED_DDL, log_location)
    run_available(landed_files(spark, landing, YELLOW, FILES_PER_BATCH), DailyZoneStats(stats_root, log_table), checkpoint)


def read_daily_zone_stats(spark: SparkSession, stats_root: str) -> DataFrame:
    return read_latest(spark, stats_root, DAILY_STATS_DDL)


class RouteTripLocations:
    """foreachBatch handler: split newly landed yellow files into clean trips and a quarantine
    of rows with a missing or unknown location, with the reason.

    Outputs are partitioned by batch id and written with dynamic partition overwrite, so a
    replayed batch replaces its own rows instead of adding them again. Re-delivered files are
    skipped.
    """

    def __init__(self, zones: DataFrame, out_root: str, log_table: str):
        self.zones, self.out_root, self.log = zones, out_root, _LogTable(log_table)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = self.log.load(spark)
        files = _batch_files(batch)
        rows = trips_of(batch.where(F.col("file_path").isin(_new_paths(files, log, batch_id))), YELLOW)
        classified = classify_trip_locations(rows.withColumnRenamed("file_name", "source_file"), self.zones)
        routed = classified.withColumns(
            {
                "route": F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")),
                "batch_id": F.lit(batch_id).cast("bigint"),
            }
        )
        with open_partitions(spark, 2):
            (
                routed.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("route", "batch_id")
                .parquet(self.out_root)
            )
        if not any(r["batch_id"] == batch_id for r in log):
            self.log.append(spark, [(batch_id, name) for name in files], PROCESSED_DDL)


def stream_trip_quarantine(
    spark: SparkSession, landing: str, zones: DataFrame, out_root: str, log_table: str, checkpoint: str, log_location: str = None
) -> None:
    """Route yellow trips with missing or unknown locations to `<out_root>/route=quarantine` as files land."""
    create_table_if_absent(spark, log_table, PROCESSED_DDL, log_location)
    run_available(landed_files(spark, landing, YELLOW, FILES_PER_BATCH), RouteTripLocations(zones, out_root, log_table), checkpoint)


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    q = spark.read.parquet(out_root).where(F.col("route") == "quarantine")
    return q.select(
        "source_file", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount", "reason"
    )
