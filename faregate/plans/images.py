"""Container-image statistics polls: raw API responses turned into download counts.

A poll body is the raw response text: a JSON object with `pull_count` for a good response,
an error object or an HTML page otherwise. One image may receive a large share of all polls;
every aggregation here is a hash aggregation with a map-side step, so that image is reduced
within each task before any shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregate.functions.text import json_fields, numbers_as_text, parsed_json
from faregate.session import keep_repeated_json_keys
from faregate.sources.tables import read_table

# The value reported when a response has no download count.
NOT_AVAILABLE = "Not available"


def _polls(spark, tables_dir):
    keep_repeated_json_keys(spark)
    return read_table(spark, tables_dir, "image_stats_polls")


def _object_fields(body: Column) -> Column:
    """The body's top-level fields as a key-to-text map, or NULL when the body is not a JSON object."""
    return F.when(
        F.try_variant_get(parsed_json(body), "$", "map<string,variant>").isNotNull(),
        json_fields(numbers_as_text(body)),
    )


def json_field_or_default(body: Column, key: str, default: str) -> Column:
    """Text of `key` in a JSON object body: the value's text (a number as written), NULL for JSON
    null, `default` when the key is absent or the body is not a JSON object."""
    m = _object_fields(body)
    return F.when(m.isNotNull() & F.map_contains_key(m, key), m[key]).otherwise(F.lit(default))


def numeric_pull_count(body: Column) -> Column:
    """pull_count as bigint when it is a JSON integer or text of digits only; NULL otherwise."""
    v = parsed_json(body)
    is_object = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    pc = F.try_variant_get(v, "$.pull_count", "variant")
    kind = F.schema_of_variant(pc)
    as_int = F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(pc, "$", "bigint"))
    text = F.when(kind == "STRING", F.try_variant_get(pc, "$", "string"))
    as_text = F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))
    return F.when(is_object, F.coalesce(as_int, as_text))


def with_pull_counts(polls: DataFrame) -> DataFrame:
    """Status-200 polls that carry a numeric pull_count, with it as column `pull_count`."""
    return polls.where(F.col("http_status") == 200).withColumn("pull_count", numeric_pull_count(F.col("body"))).where(
        F.col("pull_count").isNotNull()
    )


def latest_pull_counts(counted: DataFrame) -> DataFrame:
    """Per image, the latest poll time and its pull_count (largest at equal times)."""
    latest = counted.groupBy("image").agg(F.max(F.struct("polled_at", "pull_count")).alias("_m"))
    return latest.select("image", F.col("_m.polled_at").alias("polled_at"), F.col("_m.pull_count").alias("pull_count"))


# --------------------------------------------------------------------------- jobs


def image_pull_count_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download count text per poll, 'Not available' when the body has none."""
    return _polls(spark, tables_dir).select(
        "poll_id", "image", "polled_at", json_field_or_default(F.col("body"), "pull_count", NOT_AVAILABLE).alias("downloads")
    )


def image_latest_pull_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest numeric download count per image from status-200 polls."""
    return latest_pull_counts(with_pull_counts(_polls(spark, tables_dir)))


def image_daily_pull_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per image and day: the day's largest count and growth since the image's previous day with data.

    Polls are first reduced to one row per image and day; the window then runs per image over
    those daily rows only.
    """
    daily = (
        with_pull_counts(_polls(spark, tables_dir))
        .groupBy("image", F.col("polled_at").cast("date").alias("day"))
        .agg(F.max("pull_count").alias("max_pull_count"))
    )
    w = Window.partitionBy("image").orderBy("day")
    return daily.withColumn("growth", F.col("max_pull_count") - F.lag("max_pull_count").over(w))


def image_poll_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls per image and status, with unparsable bodies and objects lacking a numeric pull_count."""
    p = _polls(spark, tables_dir)
    v = parsed_json("body")
    is_object = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    return p.groupBy("image", "http_status").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(v.isNull()).alias("unparsable"),
        F.count_if(is_object & numeric_pull_count(F.col("body")).isNull()).alias("missing_pull_count"),
    )


# --------------------------------------------------------------------------- expected results

_DUCK_POLLS = """(SELECT *, json_valid(body) AS ok, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS j
    FROM image_stats_polls)"""

_DUCK_NUMERIC = """
CASE WHEN ok AND json_type(j) = 'OBJECT' THEN
    CASE WHEN json_type(j, '$.pull_count') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.pull_count') AS BIGINT)
         WHEN json_type(j, '$.pull_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.pull_count'), '[0-9]+')
         THEN TRY_CAST(json_extract_string(j, '$.pull_count') AS BIGINT) END
END"""

IMAGE_PULL_COUNT_EXTRACT_SQL = f"""
SELECT poll_id, image, polled_at,
       CASE WHEN ok AND json_type(j) = 'OBJECT' AND json_type(j, '$.pull_count') IS NOT NULL
            THEN (CASE WHEN json_type(j, '$.pull_count') = 'NULL' THEN NULL ELSE json_extract_string(j, '$.pull_count') END)
            ELSE '{NOT_AVAILABLE}' END AS downloads
FROM {_DUCK_POLLS}
"""

IMAGE_LATEST_PULL_COUNTS_SQL = f"""
WITH c AS (SELECT image, polled_at, {_DUCK_NUMERIC} AS pc FROM {_DUCK_POLLS} WHERE http_status = 200),
r AS (SELECT *, row_number() OVER (PARTITION BY image ORDER BY polled_at DESC, pc DESC) AS rn FROM c WHERE pc IS NOT NULL)
SELECT image, polled_at, pc AS pull_count FROM r WHERE rn = 1
"""

IMAGE_DAILY_PULL_GROWTH_SQL = f"""
WITH c AS (SELECT image, CAST(polled_at AS DATE) AS day, {_DUCK_NUMERIC} AS pc FROM {_DUCK_POLLS} WHERE http_status = 200),
d AS (SELECT image, day, max(pc) AS max_pull_count FROM c WHERE pc IS NOT NULL GROUP BY 1, 2)
SELECT image, day, max_pull_count, max_pull_count - lag(max_pull_count) OVER (PARTITION BY image ORDER BY day) AS growth FROM d
"""

IMAGE_POLL_STATUS_SUMMARY_SQL = f"""
SELECT image, http_status, count(*) AS polls,
       count(*) FILTER (WHERE NOT ok) AS unparsable,
       count(*) FILTER (WHERE ok AND json_type(j) = 'OBJECT' AND ({_DUCK_NUMERIC}) IS NULL) AS missing_pull_count
FROM {_DUCK_POLLS} GROUP BY 1, 2
"""
