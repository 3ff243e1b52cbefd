"""Catalogue pages and image polls consumed as streams, with keyed results kept per batch.

Both use Structured Streaming aggregations: the state store keeps one running aggregate per
key across batches (sum and count of prices per brand; the latest poll per image), and each
batch's changed keys are written as a new version of a small result table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.functions import round_half_away
from faregate.operators.aggregates import sort_descending
from faregate.plans.images import with_pull_counts
from faregate.plans.products import numeric_price, product_records, project_with_default
from faregate.streaming.versioned import read_latest, replace_keys, write_version

PAGES_SCHEMA = "page_id bigint, fetched_at timestamp_ntz, source_url string, body string"
POLLS_SCHEMA = "poll_id bigint, image string, polled_at timestamp_ntz, http_status int, body string"
BRAND_SUMS_DDL = "brand string, price_sum double, priced bigint"
LATEST_DDL = "image string, polled_at timestamp_ntz, pull_count bigint"
# Parts that a result is divided into by its key.
RESULT_PARTS = 64


def _run_update(agg: DataFrame, root: str, key: str, ddl: str, checkpoint: str) -> None:
    part = F.pmod(F.xxhash64(key), F.lit(RESULT_PARTS))

    def handler(batch, batch_id):
        write_version(batch.sparkSession, batch, root, ddl, batch_id, part, replace_keys(key))

    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_brand_prices(spark: SparkSession, pages_path: str, out_root: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Keep per-brand price sums and counts up to date as page files arrive (oldest first)."""
    pages = spark.readStream.schema(PAGES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(pages_path)
    filtered = project_with_default(product_records(pages), ("brand", "price"))
    price = numeric_price(F.col("price"))
    agg = filtered.groupBy("brand").agg(F.sum(price).alias("price_sum"), F.count(price).alias("priced"))
    _run_update(agg, out_root, "brand", BRAND_SUMS_DDL, checkpoint)


def brand_price_report_from_sums(spark: SparkSession, out_root: str) -> DataFrame:
    """The current brand report: mean price rounded to 2 places, highest first, NULLs last."""
    sums = read_latest(spark, out_root, BRAND_SUMS_DDL)
    avg = F.when(F.col("priced") > 0, F.col("price_sum") / F.col("priced"))
    return sort_descending(sums.select("brand", round_half_away(avg, 2).alias("avg_price")), "avg_price")


def stream_latest_pull_counts(spark: SparkSession, polls_path: str, out_root: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Keep the latest numeric download count per image as poll files arrive, in any time order.

    The running maximum of (polled_at, pull_count) per image lives in the state store, so an
    older poll arriving late never replaces a newer one.
    """
    polls = spark.readStream.schema(POLLS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(polls_path)
    latest = with_pull_counts(polls).groupBy("image").agg(F.max(F.struct("polled_at", "pull_count")).alias("_m"))
    out = latest.select("image", F.col("_m.polled_at").alias("polled_at"), F.col("_m.pull_count").alias("pull_count"))
    _run_update(out, out_root, "image", LATEST_DDL, checkpoint)


def read_latest_pull_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return read_latest(spark, out_root, LATEST_DDL)
