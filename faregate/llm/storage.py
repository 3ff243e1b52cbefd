"""Intermediate tables in the folder that all executors share."""

from pyspark.sql import DataFrame

from faregate.session import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to a new folder of the shared storage and read it back.

    The rows no longer depend on earlier stages, so a lost executor costs only the reading of
    its files, and a frame used several times is computed once.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
