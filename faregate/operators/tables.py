"""Table changes on Parquet tables in the session catalog.

Parquet tables have no DELETE, UPDATE or MERGE. Inserting unseen rows is an anti-join
appended to the same table; deleting or updating rewrites the table to a new location and
points the table at it. None of this is transactional, so one writer per table is assumed.
"""

import re
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from faregate.session import fresh_dir
from faregate.sinks import store_result

# Keys up to which a join sends all of them to every task (about 10 MB).
BROADCAST_KEYS = 100_000


def quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_table_if_absent(spark: SparkSession, table: str, ddl: str, location: str = None, partitioned_by: str = None) -> None:
    """Create an empty Parquet table with columns `ddl` unless it already exists; rows are kept."""
    loc = f" LOCATION '{location}'" if location else ""
    part = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(table)} ({ddl}) USING parquet{part}{loc}")


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def truncate_table(spark: SparkSession, table: str) -> None:
    """Remove every row, keeping the schema.

    Written as an overwrite with zero rows, which also works for tables at an explicit
    location, where TRUNCATE TABLE is refused.
    """
    empty = spark.createDataFrame([], spark.table(table).schema)
    empty.write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)


def create_table_like(spark: SparkSession, df: DataFrame, table: str, location: str = None) -> str:
    """Create or replace `table` with zero rows and the schema of `df`; return the schema as DDL."""
    writer = df.limit(0).write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return df.schema.toDDL()


def next_location(spark: SparkSession, table: str) -> str:
    """A new, unused folder beside the one that holds the table now."""
    current = re.sub(r"-[0-9a-f]{12}$", "", table_location(spark, table).rstrip("/"))
    return f"{current}-{uuid.uuid4().hex[:12]}"


def rewrite_table(spark: SparkSession, table: str, df: DataFrame, new_location: str = None) -> None:
    """Write `df` to a new location and point `table` at it.

    Spark cannot overwrite a table it is reading, so the new rows go to a fresh folder first, and
    the table changes only when all of them are written. The old folder is left in place for the
    caller to retire.
    """
    new_location = new_location or next_location(spark, table)
    df.write.mode("errorifexists").parquet(new_location)
    spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(table)


def delete_where(spark: SparkSession, table: str, predicate: Column, new_location: str = None) -> None:
    """Delete the rows where `predicate` is true; rows where it is false or NULL stay."""
    kept = spark.table(table).where(~F.coalesce(predicate, F.lit(False)))
    rewrite_table(spark, table, kept, new_location)


def update_columns(spark: SparkSession, table: str, assignments: dict, new_location: str = None) -> None:
    """Set columns on every row from the row's old values, like UPDATE ... SET without WHERE."""
    df = spark.table(table)
    rewrite_table(spark, table, df.withColumns(assignments).select(*df.columns), new_location)


def replace_partitions(spark: SparkSession, table: str, rows: DataFrame, column: str, values: list, measures: dict = None, together: bool = False) -> dict:
    """Replace the partitions `values` of a table partitioned by the date `column` with `rows`.

    `rows` may be read from the same table: new files are written beside the old ones and take
    their place when all are complete. Partitions of `values` without rows are emptied; all others
    stay untouched. `measures` are named aggregates of `rows` to return, taken during the write;
    columns that the table lacks serve only these. Rows that already lie `together` by `column` are
    written where they are read. A rerun after an interruption gives the same table.
    """
    seen = Observation(f"partitions_{uuid.uuid4().hex[:8]}")
    marks = {"_values": F.collect_set(column), "_null": F.max(F.col(column).isNull().cast("int"))} | (measures or {})
    # Taken above the shuffle, the measures are there even if no row passes it.
    dealt = rows if together else rows.hint("rebalance", column)
    observed = dealt.observe(seen, *(m.alias(name) for name, m in marks.items())).select(*spark.table(table).columns)
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        observed.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(mode, before)
    got = seen.get
    filled = set(got["_values"] or []) | ({None} if got["_null"] else set())
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spark.table(table).schema if f.name != column)
    for value in set(values) - filled:
        literal = "NULL" if value is None else f"DATE '{value}'"
        spark.sql(f"INSERT OVERWRITE {quote(table)} PARTITION ({quote(column)} = {literal}) SELECT {nothing} WHERE false")
    spark.catalog.refreshTable(table)
    return {name: got[name] for name in measures or {}}


def stored_keys(rows: DataFrame) -> DataFrame:
    """Store short rows to join with; only if they are few, every task gets a copy of them.

    Estimates of a table's size can be far below what its keys take in memory, so rows are counted.
    """
    kept = store_result(rows.sparkSession, rows, fresh_dir(rows.sparkSession, "keys"))
    return F.broadcast(kept) if kept.count() <= BROADCAST_KEYS else kept.hint("merge")


def anti_join_new(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows of `source` whose `key` does not occur in `target` (reads only target's key column).

    Repeats of a new key within `source` are all kept; only the target is consulted. If it is large,
    keys are compared first, so that whole rows are shuffled only if many are known and many are new.
    """
    keys = target.select(key)
    if keys.count() <= BROADCAST_KEYS:
        return source.join(F.broadcast(keys), key, "left_anti")
    known = keys.distinct().withColumn("_known", F.lit(True)).hint("merge")
    marked = store_result(source.sparkSession, source.select(key).distinct().join(known, key, "left"), fresh_dir(source.sparkSession, "marked"))
    found = marked.agg(F.count("_known").alias("known"), F.count_if(F.col("_known").isNull()).alias("new"), F.count_if(F.col(key).isNull()).alias("empty")).first()
    if found["new"] < found["known"] and not found["empty"]:
        return source.join(stored_keys(marked.where("_known is null").select(key)), key, "left_semi")
    return source.join(stored_keys(marked.where("_known").select(key)), key, "left_anti")


def merge_insert_new(spark: SparkSession, table: str, source: DataFrame, key: str, observation=None) -> None:
    """MERGE ... WHEN NOT MATCHED THEN INSERT: append the source rows whose key the table lacks.

    The anti-join reads the table's file listing before the append commits, so the rows being
    written are never compared with themselves. Columns are put in table order because
    insertInto binds by position. `observation`, if given, counts rows during the write.
    """
    target = spark.table(table)
    new_rows = anti_join_new(source, target, key).select(*target.columns)
    if observation is not None:
        new_rows = new_rows.observe(observation, F.count(F.lit(1)).alias("rows"))
    new_rows.write.insertInto(table, overwrite=False)
    spark.catalog.refreshTable(table)


def add_row_index(df: DataFrame, name: str = "index") -> DataFrame:
    """Prefix a 0-based position in input order; the input is read once.

    One partition, such as a single gzipped file, is numbered as it is read. Otherwise the rows are
    written once with their place in their partition, and each partition is then offset by the
    rows of the partitions before it. The offsets have one row per partition, so they are
    broadcast. The order is that of the input splits.
    """
    place = F.monotonically_increasing_id()
    if df.rdd.getNumPartitions() <= 1:
        return df.select(place.alias(name), *df.columns)
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, "indexed")
    df.select("*", F.spark_partition_id().alias("_part"), place.alias("_place")).write.parquet(path)
    placed = spark.read.parquet(path)
    parts = placed.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = parts.select("_part", (before - F.col("_first")).alias("_shift"))
    return placed.join(F.broadcast(shifts), "_part").select((F.col("_place") + F.col("_shift")).alias(name), *df.columns)


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
