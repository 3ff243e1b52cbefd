"""Trips written to a relational table over JDBC in batches and read back in parallel ranges."""

from pyspark.sql import DataFrame, SparkSession

from faregate.sources.jdbc import read_table_ranges, with_row_key, write_table
from faregate.sources.tables import read_table

# Rows per JDBC insert batch.
INSERT_BATCH_ROWS = 100_000


def jdbc_trip_table_roundtrip(
    spark: SparkSession, tables_dir: str, url: str, table: str = "YELLOW_TRIPS", partitions: int = 8, properties: dict = None
) -> DataFrame:
    """Write yellow trips with a row key to `table` (replacing it), then read it back in
    `partitions` parallel key ranges. Returns what was read back."""
    props = {"preferTimestampNTZ": "true", "pushDownPredicate": "false", **(properties or {})}
    trips = with_row_key(read_table(spark, tables_dir, "yellow_trips"))
    write_table(trips, url, table, mode="overwrite", batch_size=INSERT_BATCH_ROWS, properties=properties)
    return read_table_ranges(spark, url, table, '"row_key"', partitions, props)
