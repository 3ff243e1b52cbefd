"""JSON readers: whole documents and JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json_documents(spark: SparkSession, path) -> DataFrame:
    """One row per file, holding the file's whole text as `body` and its `file_name`.

    Each file is one nested document (for example one API response); parsing is left to
    `from_json` / `try_parse_json` so that malformed documents can be reported, not dropped.
    Files are read in parallel, one task per file.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"), F.col("_metadata.file_name").alias("file_name")
    )


def read_json_lines(spark: SparkSession, path, schema=None) -> DataFrame:
    """Read text lines that each hold one JSON object, or an array of them, as rows.

    The schema is inferred unless one is given.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.json(path)
