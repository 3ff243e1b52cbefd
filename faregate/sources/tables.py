"""Reading stored tables."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table `name` stored as `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, table: str) -> DataFrame:
    """Read a catalog table by name."""
    return spark.table(table)
