"""Data-quality operators: location quarantine, repeated and colliding fingerprints, null profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from faregate.functions import location_id
from faregate.operators.joins import flag_orphan_ends


def classify_trip_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `reason`: 'null_location' when either ID reads as NULL, else 'orphan_location' when
    either ID equals no zone LocationID, else NULL (a clean row). Original columns are kept."""
    t = trips.withColumns({"_pu": location_id("PULocationID"), "_do": location_id("DOLocationID")})
    flagged = flag_orphan_ends(t, zones)
    reason = (
        F.when(F.col("_pu").isNull() | F.col("_do").isNull(), F.lit("null_location"))
        .when(F.col("_pu_orphan") | F.col("_do_orphan"), F.lit("orphan_location"))
    )
    return flagged.withColumn("reason", reason).drop("_pu", "_do", "_pu_orphan", "_do_orphan")


def repeated_fingerprints(df: DataFrame, id_col: str = "unique_row_id", file_col: str = "source_file") -> DataFrame:
    """Fingerprints on more than one row: occurrences, distinct files, the smallest file name."""
    return (
        df.groupBy(id_col)
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct(file_col).alias("files"),
            F.min(file_col).alias("first_file"),
        )
        .where(F.col("occurrences") > 1)
    )


def fingerprint_collisions(df: DataFrame, columns: list, id_col: str = "unique_row_id") -> DataFrame:
    """Fingerprints carried by at least two distinct combinations of `columns` (NULL equals NULL).

    Two aggregation steps: rows collapse to one per (id, variant) with a count, then variants
    are counted per id. A fingerprint shared by many identical rows is reduced map-side in the
    first step, so it cannot overload one task.
    """
    per_variant = df.groupBy(id_col, *columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_variant.groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def column_null_profile(df: DataFrame, group_col: str, columns: list) -> DataFrame:
    """Per group value and column: rows, NULLs, and empty strings (0 for non-text columns).

    One aggregation computes every count for every column; the wide row is then unpivoted, so
    the table is scanned once whatever the number of columns.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        if isinstance(types[c], StringType):
            aggs.append(F.count_if(F.col(c) == F.lit("")).alias(f"_e{i}"))
    wide = df.groupBy(group_col).agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("nulls"),
            (F.col(f"_e{i}") if isinstance(types[c], StringType) else F.lit(0).cast("bigint")).alias("empty_text"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(group_col, F.col("_rows").alias("rows"), F.inline(F.array(*entries))).select(
        group_col, "column_name", "rows", "nulls", "empty_text"
    )
