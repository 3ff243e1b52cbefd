"""Loading monthly trip files into tables.

* Full refresh: one file read by header names replaces a table, with a 0-based row index.
* Lookup refresh: the zone CSV, types inferred, replaces the zones table.
* Staging: one file, read strictly by position, replaces the staging table's contents.
* Incremental merge: each row is stamped with a fingerprint (`unique_row_id`) and its file
  name, and only rows whose fingerprint the target lacks are appended, so a rerun adds nothing.
* Backfill: every scheduled month of a past range in one job, equal to month-by-month loads.
* Lake view: raw files exposed in place, with lineage computed at query time.

Landing folders hold files named `<service>_tripdata_<yyyy>-<MM>.csv.gz`.
"""

import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate.functions import fingerprint_sql, row_fingerprint
from faregate.operators.tables import (
    BROADCAST_KEYS,
    add_row_index,
    anti_join_new,
    create_table_if_absent,
    create_table_like,
    quote,
    rewrite_table,
    stored_keys,
    update_columns,
)
from faregate.schemas import PARTITION_COLUMN, YELLOW_FULL_REFRESH_DDL, TripService, flat_schema
from faregate.session import fresh_dir
from faregate.sinks import append_table, open_partitions, replace_table, short_methods, store_result, write_day_partition
from faregate.sources.csv import (
    MISSING_VALUE_TOKENS,
    csv_line_sql,
    header_line_sql,
    month_file,
    read_csv_by_header,
    read_csv_inferred,
    read_csv_positional,
    read_trips,
)

# Months that a task writing trips keeps open.
OPEN_MONTHS = 50
AUDIT_DDL = "run int, filename string, rows_read bigint, rows_inserted bigint"


# --------------------------------------------------------------------------- full refresh


def read_full_refresh_file(spark: SparkSession, path) -> DataFrame:
    """A yellow monthly file bound by header names and typed as the full-refresh load declares."""
    return read_csv_by_header(spark, path, flat_schema(YELLOW_FULL_REFRESH_DDL))


def ingest_full_refresh(spark: SparkSession, path: str, table: str, location: str = None) -> int:
    """Replace `table` with the rows of one trip file, prefixed by `index` (0-based file position).

    Returns the number of rows written, counted during the write.
    """
    df = add_row_index(read_full_refresh_file(spark, path))
    written = Observation("full_refresh_rows")
    replace_table(df, table, location, observation=written)
    return int(written.get["rows"])


def ingest_lookup(spark: SparkSession, path: str, table: str = "zones", location: str = None) -> int:
    """Replace the lookup table with a CSV read with inferred types and a 0-based `index`.

    Empty fields and the texts 'N/A', 'NA', 'NULL', 'NaN' and 'null' load as NULL.
    """
    df = add_row_index(read_csv_inferred(spark, path, MISSING_VALUE_TOKENS))
    written = Observation("lookup_rows")
    replace_table(df, table, location, observation=written)
    return int(written.get["rows"])


def sample_file(spark: SparkSession, path: str, n: int = 100) -> DataFrame:
    """The first `n` data rows of a trip file in file order, typed by header name, with `index`.

    Reading stops after these rows; they pass through the driver, so `n` should be small.
    """
    df = read_full_refresh_file(spark, path)
    return spark.createDataFrame([(i, *row) for i, row in enumerate(df.take(n))], T.StructType([T.StructField("index", T.LongType()), *df.schema]))


def create_empty_like_file(spark: SparkSession, path: str, table: str, location: str = None) -> DataFrame:
    """Create or replace `table` with zero rows and the full-refresh schema of a trip file.

    Returns the schema given to the table: position (1-based), column_name, data_type.
    """
    df = add_row_index(read_full_refresh_file(spark, path).limit(0))
    create_table_like(spark, df, table, location)
    created = spark.table(table)
    return schema_report(created)


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, data_type, built from a zero-row scan of `df`."""
    entries = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("column_name"), F.lit(t).alias("data_type"))
            for i, (n, t) in enumerate(df.dtypes)
        ]
    )
    one = df.limit(0).groupBy().agg(F.count(F.lit(1)).alias("_n"))
    return one.select(F.inline(entries))


def append_trip_file(spark: SparkSession, path: str, table: str) -> int:
    """Append a typed trip file (full-refresh types, no index) to `table` with no duplicate check."""
    appended = Observation("appended_rows")
    append_table(read_full_refresh_file(spark, path), table, observation=appended)
    return int(appended.get["rows"])


# --------------------------------------------------------------------------- staging and merge


def stamp(df: DataFrame, service: TripService, file_name_col: str = "file_name") -> DataFrame:
    """Prefix unique_row_id (fingerprint) and filename (file name without '.gz') to file rows."""
    return df.select(
        row_fingerprint(df, service.fingerprint_columns).alias("unique_row_id"),
        F.regexp_replace(F.col(file_name_col), r"\.gz$", "").alias("filename"),
        *service.columns,
    )


def read_month(spark: SparkSession, root: str, service: TripService, year: int, month: int) -> DataFrame:
    """Strict positional read of one monthly file, with its file name."""
    return read_trips(spark, [month_file(root, service, year, month)], service)


def ensure_tables(spark: SparkSession, service: TripService, table: str, staging_table: str, locations: dict = None) -> None:
    """Create the target (partitioned by month) and staging tables if absent.

    Both start with the lineage columns, then the file's columns. `locations` maps table
    names to storage folders; tables without one are managed by the catalog.
    """
    locations = locations or {}
    create_table_if_absent(spark, table, service.loaded_table_ddl, locations.get(table), PARTITION_COLUMN)
    if staging_table:
        # Without its own location, staging sits beside the target rather than in the warehouse.
        beside = f"{locations[table].rstrip('/')}_staging" if locations.get(table) else None
        create_table_if_absent(spark, staging_table, service.table_ddl, locations.get(staging_table) or beside)


def trip_month(service: TripService):
    """First day of the month of the trip's first known time: the loaded tables' partition value."""
    return F.trunc(F.coalesce(service.pickup_col, service.dropoff_col).cast("date"), "month")


def in_own_month(service: TripService):
    """Test for a trip of the month that its file is named by."""
    return F.coalesce(F.contains("filename", F.substring(trip_month(service).cast("string"), 1, 7)), F.lit(False))


def loaded_rows(spark: SparkSession, table: str) -> DataFrame:
    """A loaded trip table's rows without its partition column."""
    return spark.table(table).drop(PARTITION_COLUMN)


def months_in(df: DataFrame, service: TripService) -> list:
    """Distinct trip months of `df`: a short list, at most one entry per calendar month."""
    return [r[0] for r in df.select(trip_month(service)).distinct().collect()]


def month_filter(months: list, month=PARTITION_COLUMN):
    """Filter selecting `months` (NULL included when present); on the partition column it is pruned at planning."""
    month = F.col(month) if isinstance(month, str) else month
    known = [m for m in months if m is not None]
    cond = month.isin(known) if known else F.lit(False)
    return cond | month.isNull() if None in months else cond


def stage_month(
    spark: SparkSession, root: str, service: TripService, year: int, month: int, staging_table: str, location: str = None
) -> int:
    """Replace the staging table's contents with one monthly file; lineage columns stay NULL.

    The file is parsed strictly (every column, failing on a malformed row) into a new folder, and
    only then does the table move there, so a bad file leaves staging as it was. Returns the rows
    staged.
    """
    create_table_if_absent(spark, staging_table, service.table_ddl, location)
    raw = read_csv_positional(spark, month_file(root, service, year, month), service.schema)
    rows = raw.select(
        F.lit(None).cast("string").alias("unique_row_id"), F.lit(None).cast("string").alias("filename"), *service.columns
    )
    staged = Observation("staged_rows")
    rewrite_table(spark, staging_table, rows.observe(staged, F.count(F.lit(1)).alias("rows")))
    return int(staged.get["rows"])


def stamp_staged_month(spark: SparkSession, service: TripService, year: int, month: int, staging_table: str) -> None:
    """Set fingerprint and file name on every row that `stage_month` staged from a monthly file."""
    name = service.file_name(year, month).removesuffix(".gz")
    fingerprint = row_fingerprint(spark.table(staging_table), service.fingerprint_columns)
    update_columns(spark, staging_table, {"unique_row_id": fingerprint, "filename": F.lit(name)})


def fingerprints_to_compare(service: TripService, staged: DataFrame, loaded: DataFrame) -> DataFrame:
    """The loaded fingerprints that staged rows have to be compared with.

    Equal fingerprints share a month. A monthly file has few rows of earlier months, of which the table
    holds many: there, only the loaded fingerprints that are among these few count.
    """
    ids = loaded.select("unique_row_id")
    held = {r[0]: r[1] for r in loaded.groupBy(PARTITION_COLUMN).count().collect()}
    if sum(held.values()) <= BROADCAST_KEYS:
        return ids
    month = trip_month(service)
    new = {r[0]: r[1] for r in staged.groupBy(month).count().collect()}
    late = [m for m, n in held.items() if 10 * new.get(m, 0) < n]
    few = stored_keys(staged.where(month_filter(late, month)).select("unique_row_id").distinct())
    found = loaded.where(month_filter(late)).select("unique_row_id").join(few, "unique_row_id", "left_semi")
    others = loaded.where(month_filter([m for m in held if m not in late])).select("unique_row_id")
    return store_result(ids.sparkSession, found, fresh_dir(ids.sparkSession, "found")).union(others)


def merge_staged(
    spark: SparkSession, service: TripService, staged: DataFrame, table: str, months: list = None
) -> tuple:
    """Append the staged rows whose unique_row_id the table lacks; return (rows inserted, months).

    Only the target partitions of the trip months present in `staged` are read, and only
    their fingerprint column: a month's load costs its own file plus the matching months of
    the target, not the whole target. `months` may be passed when known.
    """
    months = months_in(staged, service) if months is None else months
    target = spark.table(table)
    existing = fingerprints_to_compare(service, staged, target.where(month_filter(months)))
    new_rows = anti_join_new(staged, existing, "unique_row_id").withColumn(PARTITION_COLUMN, trip_month(service))
    # Most trips of a file are of its own month and are written where they are read. The others are
    # grouped by month first, so that each month gets a few files.
    own = in_own_month(service)
    new_rows = new_rows.where(own).union(new_rows.where(~own).hint("rebalance", PARTITION_COLUMN))
    inserted = Observation("rows_inserted")
    with open_partitions(spark, OPEN_MONTHS), short_methods(spark):
        new_rows.select(*target.columns).observe(inserted, F.count(F.lit(1)).alias("rows")).write.insertInto(table, overwrite=False)
    spark.catalog.refreshTable(table)
    return int(inserted.get["rows"]), months


def stage_stamped(spark: SparkSession, service: TripService, stamped: DataFrame, staging_table: str) -> tuple:
    """Replace the staging table with stamped rows; return (rows staged, trip months present).

    Both come from one observation during the write, so the file is parsed once and nothing
    is re-read to count it.
    """
    obs = Observation("staged")
    month = trip_month(service)
    stamped.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.collect_set(month).alias("months"),
        F.max(month.isNull().cast("int")).alias("null_month"),
    ).write.insertInto(staging_table, overwrite=True)
    spark.catalog.refreshTable(staging_table)
    got = obs.get
    months = list(got["months"] or []) + ([None] if got["null_month"] else [])
    return int(got["rows"]), months


def merge_new_rows(spark: SparkSession, service: TripService, stamped: DataFrame, table: str, staging_table: str) -> dict:
    """Stage stamped rows (replacing the staging table), then merge the unseen ones into `table`.

    Rows read and inserted are counted by observations during the two writes, not by
    re-reading. Staging once means the file is parsed once and its months are known
    before the target is touched.
    """
    rows_read, months = stage_stamped(spark, service, stamped, staging_table)
    inserted, _ = merge_staged(spark, service, spark.table(staging_table), table, months)
    return {"rows_read": rows_read, "rows_inserted": inserted}


def append_audit(spark: SparkSession, audit_table: str, filename: str, counts: dict, location: str = None) -> None:
    """Append one load's audit row (run number, file, rows read, rows inserted) to `audit_table`."""
    create_table_if_absent(spark, audit_table, AUDIT_DDL, location)
    run = spark.table(audit_table).agg(F.coalesce(F.max("run"), F.lit(0)) + 1).first()[0]
    row = spark.createDataFrame([(int(run), filename, counts["rows_read"], counts["rows_inserted"])], AUDIT_DDL)
    row.write.insertInto(audit_table, overwrite=False)
    spark.catalog.refreshTable(audit_table)


def load_months(
    spark: SparkSession,
    root: str,
    service: TripService,
    months: list,
    table: str,
    staging_table: str = None,
    audit_table: str = None,
    locations: dict = None,
) -> list:
    """Incrementally load the monthly files of different `months` (year, month) into `table`, in the order given.

    Reads the files strictly by position and stamps each row with its fingerprint and file name
    into the staging table, all files at once, since one task unpacks each of them. Then file by file
    appends the rows whose fingerprint the table lacked before that load. Rows sharing a new
    fingerprint within a file are all inserted. The anti-join reads only the fingerprint column of
    the target partitions for the files' months. A bad file ends the load before any row is inserted.
    Returns each file's rows read and inserted, and appends them to `audit_table` when given.
    """
    if len(set(months)) < len(months):
        raise ValueError("a month occurs twice; load it again in a call of its own")
    locations = locations or {}
    staging_table = staging_table or f"{table}_staging"
    ensure_tables(spark, service, table, staging_table, locations)
    stamped = stamp(read_trips(spark, [month_file(root, service, y, m) for y, m in months], service), service)
    names = [service.file_name(y, m).removesuffix(".gz") for y, m in months]
    per_file = Observation("rows_of_files")
    counted = stamped.observe(per_file, *(F.count_if(F.col("filename") == name).alias(name) for name in names))
    _, trip_months = stage_stamped(spark, service, counted, staging_table)
    loads = []
    for name in names:
        # Each staged Parquet file holds few of the landed files, so the others are skipped by their statistics.
        staged = spark.table(staging_table).where(F.col("filename") == name)
        inserted, _ = merge_staged(spark, service, staged, table, trip_months if len(names) == 1 else None)
        loads.append({"rows_read": int(per_file.get[name]), "rows_inserted": inserted})
        if audit_table:
            append_audit(spark, audit_table, name, loads[-1], locations.get(audit_table))
    return loads


def load_month(
    spark: SparkSession,
    root: str,
    service: TripService,
    year: int,
    month: int,
    table: str,
    staging_table: str = None,
    audit_table: str = None,
    locations: dict = None,
) -> dict:
    """Incrementally load one monthly file into `table`, as `load_months` does; a rerun inserts nothing."""
    return load_months(spark, root, service, [(year, month)], table, staging_table, audit_table, locations)[0]


# --------------------------------------------------------------------------- schedule and backfill


def scheduled_months(service: TripService, start: datetime.datetime, end: datetime.datetime) -> list:
    """(period, fire_at) for each month whose firing time lies in [start, end).

    A month's load fires on day 1 of that month at the service's hour (09:00 green, 10:00
    yellow) and loads that month's own file.
    """
    out = []
    y, m = start.year, start.month
    while True:
        fire = datetime.datetime(y, m, 1, service.fire_hour)
        if fire >= end:
            break
        if fire >= start:
            out.append((datetime.date(y, m, 1), fire))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def schedule_frame(spark: SparkSession, service: TripService, start, end) -> DataFrame:
    """The scheduled months of [start, end) as rows: period (date), fire_at, file_name ('.csv').

    Built with Spark's `sequence` over month starts, so no calendar list passes through Python.
    """
    first = F.make_date(F.lit(start.year), F.lit(start.month), F.lit(1))
    last = F.make_date(F.lit(end.year), F.lit(end.month), F.lit(1))
    months = F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("period")
    df = spark.range(1).select(months)
    fire = F.make_timestamp_ntz(
        F.year("period"), F.month("period"), F.lit(1), F.lit(service.fire_hour), F.lit(0), F.lit(0)
    )
    df = df.select("period", fire.alias("fire_at")).where(
        (F.col("fire_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("fire_at") < F.lit(end).cast("timestamp_ntz"))
    )
    name = F.format_string("%s_tripdata_%04d-%02d.csv", F.lit(service.name), F.year("period"), F.month("period"))
    return df.select("period", "fire_at", name.alias("file_name"))


def of_first_files(service: TripService, staged: DataFrame) -> DataFrame:
    """The stamped rows of several monthly files without those whose fingerprint an earlier file has.

    Equal fingerprints share a month, so of the files that have one, all but one have it as a trip of
    another month. These trips are few. Trips of a file's own month are the bulk; they are compared only
    with fingerprints that came before their month's file, and are shuffled only if those are many.
    """
    own, of_file = in_own_month(service), F.regexp_replace("filename", "[^0-9]", "").cast("int")
    # As bytes, fingerprints are half as long.
    files = staged.groupBy(F.unhex("unique_row_id").alias("_id")).agg(
        F.min(of_file).alias("_first"), F.max(of_file).alias("_last"), F.max(F.when(own, of_file)).alias("_own")
    )
    shared = files.where("_first < _last").select(F.lower(F.hex("_id")).alias("_id"), "_first", "_own")
    shared = store_result(staged.sparkSession, shared, fresh_dir(staged.sparkSession, "shared"))

    def without_later(rows: DataFrame, ids: DataFrame) -> DataFrame:
        return rows.join(stored_keys(ids.select("_id", "_first")), (F.col("unique_row_id") == F.col("_id")) & (of_file > F.col("_first")), "left_anti")

    return without_later(staged.where(own), shared.where("_first < _own")).union(without_later(staged.where(~own), shared))


def backfill_months(
    spark: SparkSession,
    root: str,
    service: TripService,
    start: datetime.datetime,
    end: datetime.datetime,
    table: str,
    staging_table: str,
    locations: dict = None,
) -> dict:
    """Load every scheduled month of [start, end) in one job, equal to loading them in order.

    All included files are read in one scan and stamped into the staging table (one CSV pass).
    For each fingerprint the target lacks, every row of its earliest included file is kept,
    repeats in that file included, which is what month-by-month loads would insert.
    """
    locations = locations or {}
    ensure_tables(spark, service, table, staging_table, locations)
    months = scheduled_months(service, start, end)
    if not months:
        return {"months": 0, "rows_read": 0, "rows_inserted": 0}
    paths = [month_file(root, service, p.year, p.month) for p, _ in months]
    raw = read_trips(spark, paths, service)
    rows_read, pickup_months = stage_stamped(spark, service, stamp(raw, service), staging_table)

    inserted, _ = merge_staged(spark, service, of_first_files(service, spark.table(staging_table)), table, pickup_months)
    return {"months": len(months), "rows_read": rows_read, "rows_inserted": inserted}


# --------------------------------------------------------------------------- lake table and day partitions


def define_lake_view(spark: SparkSession, root: str, service: TripService, table: str, view: str) -> DataFrame:
    """Map the raw monthly files under `root` as `table` in place, and as `view` with unique_row_id and filename.

    Nothing is copied. Both are kept as SQL text over the files' lines, so each query by their names
    lists the folder anew and sees the files that have landed since. Rows are parsed strictly by
    position. (The returned frame, like any other, keeps the list of files that it was made with.)
    """
    path = f"{root.rstrip('/')}/{service.name}_tripdata_*.csv.gz".replace("`", "``")
    columns = ", ".join(quote(c) for c in service.columns)
    fingerprint = fingerprint_sql(service.schema, service.fingerprint_columns)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {quote(table)} AS
        SELECT regexp_replace(_metadata.file_name, '[.]gz$', '') AS filename, inline(array({csv_line_sql(service)}))
        FROM text.`{path}` WHERE NOT {header_line_sql(service)}
    """)
    lineage = f"SELECT {fingerprint} AS unique_row_id, filename, {columns} FROM {quote(table)}"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quote(view)} AS {lineage}")
    return spark.table(view)


def write_trip_day(trips: DataFrame, root: str, day: datetime.date, pickup_col: str = "tpep_pickup_datetime") -> None:
    """Write the trips picked up on `day` (wall clock) as `<root>/day=<day>`; reruns replace only that day."""
    rows = trips.where(F.col(pickup_col).cast("date") == F.lit(day)).withColumn(
        "day", F.col(pickup_col).cast("date")
    )
    write_day_partition(rows, root, "day")


# --------------------------------------------------------------------------- reconciliation


def reconcile_loads(spark: SparkSession, stamped_files: DataFrame, table: str) -> DataFrame:
    """Reconcile stamped file rows with the incrementally loaded table, per file.

    `stamped_files` holds (unique_row_id, filename) for every row of every loaded file.
    Output per filename: rows_in_file, distinct_ids_in_file, rows_attributed (target rows
    carrying that filename), ids_missing (file ids absent from the target) and ids_from_earlier
    (file ids whose target rows carry an earlier filename).
    """
    target = spark.table(table).select("unique_row_id", "filename")
    owners = target.groupBy("unique_row_id").agg(F.min("filename").alias("_owner"))
    file_ids = stamped_files.groupBy("filename", "unique_row_id").agg(F.count(F.lit(1)).alias("_rows"))
    checked = file_ids.join(owners, "unique_row_id", "left").groupBy("filename").agg(
        F.sum("_rows").alias("rows_in_file"),
        F.count(F.lit(1)).alias("distinct_ids_in_file"),
        F.count_if(F.col("_owner").isNull()).alias("ids_missing"),
        F.count_if(F.col("_owner") < F.col("filename")).alias("ids_from_earlier"),
    )
    attributed = target.groupBy("filename").agg(F.count(F.lit(1)).alias("rows_attributed"))
    return (
        checked.join(attributed, "filename", "left")
        .select(
            "filename",
            "rows_in_file",
            "distinct_ids_in_file",
            F.coalesce("rows_attributed", F.lit(0).cast("bigint")).alias("rows_attributed"),
            "ids_missing",
            "ids_from_earlier",
        )
    )
