"""Writers: replace or append catalog tables, day-partitioned Parquet, JSON records, stored results."""

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@contextmanager
def _setting(spark: SparkSession, name: str, value: str):
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def open_partitions(spark: SparkSession, most: int):
    """Within it, a task that writes to partitions keeps up to `most` of them open at once.

    Otherwise Spark sorts all rows of a task by partition first, in memory and then on disk. Rows
    of a partition also keep their order, unless a task meets more than `most` partitions.
    """
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(most))


def short_methods(spark: SparkSession):
    """Within it, Spark splits generated code that is too long for the JVM to compile.

    The JVM interprets methods of more than 8,000 bytes, which a join of wide rows can reach.
    """
    return _setting(spark, "spark.sql.codegen.hugeMethodLimit", "8000")


def replace_table(df: DataFrame, table: str, location: str = None, observation=None) -> None:
    """Drop, recreate and fill `table` from `df` in one job; a rerun replaces, never appends.

    `observation`, if given, counts the rows as they are written.
    """
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def append_table(df: DataFrame, table: str, observation=None) -> None:
    """Append `df` to an existing table by column position, with no duplicate check."""
    spark = df.sparkSession
    cols = spark.table(table).columns
    out = df.select(*cols)
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
    out.write.insertInto(table, overwrite=False)
    spark.catalog.refreshTable(table)


def write_day_partition(df: DataFrame, root: str, day_col: str = "day") -> None:
    """Write rows into `root` partitioned by `day_col`, replacing only the days present in `df`.

    Dynamic partition overwrite is set on the writer itself, so other days stay untouched
    whatever the session default.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(root)
    )


def write_json_records(df: DataFrame, path: str) -> None:
    """Write JSON Lines, one object per row, writing NULL fields as JSON null instead of omitting them."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def store_result(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Keep a query result as Parquet for later steps and return it read back from storage."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
