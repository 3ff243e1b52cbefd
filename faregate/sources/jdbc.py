"""Relational tables over JDBC: batched writes and parallel range reads.

Writes go out from every task in batches of `batch_size` rows. Reads are split into
`partitions` ranges of a numeric or time column, each read by its own task, with bounds taken
from the table itself. Connection properties (driver class, user, password) are passed
through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 100_000, properties: dict = None) -> None:
    """Write `df` to `table` over JDBC; `mode` 'overwrite' replaces the table, 'append' adds rows."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


def read_table_ranges(
    spark: SparkSession, url: str, table: str, column: str, partitions: int, properties: dict = None
) -> DataFrame:
    """Read `table` in `partitions` parallel ranges of `column` (numeric, date or timestamp).

    The bounds come from one MIN/MAX query run by the database; rows outside them are still
    read, by the first and last ranges.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .options(**props)
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return reader.load()
    return (
        reader.option("partitionColumn", column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi))
        .option("numPartitions", partitions)
        .load()
    )


def with_row_key(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Add a unique bigint key (not consecutive) that a range read can split on."""
    return df.withColumn(name, F.monotonically_increasing_id())
