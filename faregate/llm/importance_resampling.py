"""Select documents that resemble a target set, by importance resampling.

Words and word pairs are hashed into buckets. Two bag-of-words models, one of the target texts and
one of all texts, give each document the log ratio of its probabilities. Adding Gumbel noise to
the ratios and taking the k largest draws k documents without replacement, in proportion to the
ratios.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.storage import stored
from faregate.llm.text_arrays import byte_classes, shingle_hashes, slices, word_hashes

BUCKETS = 50_000
# Target texts that the target model is fitted on at most.
TARGET_ROWS = 20_000


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and word pair, and the text that each belongs to."""
    words, first = word_hashes(data, offsets, byte_classes())
    pairs, begin = shingle_hashes(words, first, 2)
    texts = np.arange(len(offsets) - 1)
    hashes = np.concatenate((words, pairs))
    owner = np.concatenate((np.repeat(texts, np.diff(first)), np.repeat(texts, np.diff(begin))))
    return ((hashes >> np.uint64(32)) * np.uint64(BUCKETS) >> np.uint64(32)).astype(np.int64), owner


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of a one-column table."""

    def count(batches):
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                total += np.bincount(_features(data, offsets)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(BUCKETS)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw probability for each bucket, with one added to each count."""
    return np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))


def kth_largest(values: DataFrame, column: str, k: int, enough: int = 10_000) -> float:
    """The k-th largest value of a column without nulls, found by ever finer histograms."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while True:
        inside = values.where(F.col(column).between(low, high))
        width = (high - low) / 1000
        if width <= abs(high) * 1e-14 or inside.limit(enough + 1).count() <= enough:
            return inside.orderBy(F.desc(column)).limit(min(k, enough)).agg(F.min(column)).first()[0]
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(999))
        for bin_, n, least, most in sorted(inside.groupBy(place).agg(F.count("*"), F.min(column), F.max(column)).collect(), reverse=True):
            if k <= n:
                low, high = least, most
                break
            k -= n


def resample(docs: DataFrame, target: DataFrame, share: float, key: str = "doc_id", text: str = "text", seed: int = 11) -> DataFrame:
    """One row per document: key, log_weight, draw (the weight with noise) and kept.

    The `share` of documents with the largest draws is kept, rounded; documents that tie with the
    last one are kept as well. A null or wordless text has no features and a weight of 0. `target`
    has the target texts in a column of the same name. The noise depends on the key and the seed.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(feature_counts(target.select(text)), feature_counts(docs.select(text))))

    @F.arrow_udf("double")
    def weigh(column: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for _, data, offsets in slices(column):
            bucket, owner = _features(data, offsets)
            out.append(np.bincount(owner, weights=ratios.value[bucket], minlength=len(offsets) - 1))
        return pa.array(np.concatenate(out))

    unit = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    weighed = stored(docs.select(key, weigh(F.col(text)).alias("log_weight")).withColumn("draw", F.col("log_weight") - F.log(-F.log(unit))), "weights")
    k = round(share * weighed.count())
    limit = kth_largest(weighed, "draw", k) if k else math.inf
    return weighed.withColumn("kept", F.col("draw") >= limit)


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw as large a share of the documents as is labelled good and harmless, resembling those."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    share = labels.agg(F.avg(good.cast("int"))).first()[0] or 0.0
    chosen = labels.where(good).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_ROWS)
    return resample(docs, docs.join(F.broadcast(chosen), "doc_id", "left_semi"), share)
