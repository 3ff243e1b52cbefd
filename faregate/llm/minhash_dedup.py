"""Near-duplicate documents by one-permutation MinHash.

One hash per shingle serves for the whole signature: the hash range is cut into bins, and each bin
keeps its smallest hash. Bins that stay empty borrow from a filled bin, each in an order of its own
that is the same for all documents (optimal densification), so that two documents agree in a bin
with a probability equal to their Jaccard similarity, however short they are.

Bins form bands, and documents that agree in a whole band share a bucket. Each bucket is a star: its
members are linked to one of them, so candidates grow with the documents and not with their pairs.
Stars whose ends differ too much in a short sketch of the signature are chance meetings and are
dropped. What remains is compared on full shingle sets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.components import connected_components
from faregate.llm.set_links import linked_sets, named_classes, set_keys, shingle_sets
from faregate.llm.shared_signatures import signature_edges
from faregate.llm.storage import stored
from faregate.llm.text_arrays import list_column, mix

# A pair with a similarity of 0.8 shares no band with a probability of 8 in a million.
BANDS, ROWS = 64, 8
BINS = BANDS * ROWS
# Bins that each empty bin tries in turn before it takes the filled one that ranks first.
PROBES = 16
# Of the 512 sketch bits, similar pairs (0.8) agree in 461 on average, give or take 7, unrelated
# ones in about half. Sets with fewer shingles than LEAST_SKETCHED vary more and are not judged by it.
LEAST_AGREEING = 384
LEAST_SKETCHED = 100

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _probes() -> np.ndarray:
    """For each attempt, the bin that every bin tries (attempts x bins)."""
    cells = np.arange(PROBES * BINS, dtype=np.uint64).reshape(PROBES, BINS)
    return (mix(cells + np.uint64(1 << 40)) >> np.uint64(32)).astype(np.int64) % BINS


def bin_minima(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One-permutation MinHash of each non-empty set (a row): the least hash of each bin, empty bins filled."""
    sets = len(begin) - 1
    hashes = mix(shingles)
    owner = np.repeat(np.arange(sets), np.diff(begin))
    out = np.full(sets * BINS, _EMPTY, dtype=np.uint64)
    np.minimum.at(out, owner * BINS + (((hashes >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)).astype(np.int64), hashes)
    own = out.copy()  # borrow only from bins that the set filled itself
    empty = np.flatnonzero(out == _EMPTY)
    for probe in _probes():
        out[empty] = own[empty - empty % BINS + probe[empty % BINS]]
        empty = empty[out[empty] == _EMPTY]
    filled = np.flatnonzero(own != _EMPTY)
    first = np.searchsorted(filled, np.arange(sets + 1) * BINS)
    choices = np.diff(first)[empty // BINS]
    ends = np.cumsum(choices)
    for a in range(0, len(empty), 1 << 12):  # the filled bins of few sets are ranked at a time
        b = min(a + (1 << 12), len(empty))
        sizes, starts = choices[a:b], ends[a:b] - choices[a:b]
        asking = np.repeat(np.arange(a, b), sizes)
        asked = filled[np.arange(ends[b - 1] - starts[0]) + starts[0] - np.repeat(starts, sizes) + np.repeat(first[empty[a:b] // BINS], sizes)]
        # Ranks end in the bin's number, which names the winner.
        rank = mix((empty[asking] % BINS * BINS + asked % BINS).astype(np.uint64)) // np.uint64(BINS) * np.uint64(BINS) + (asked % BINS).astype(np.uint64)
        best = (np.minimum.reduceat(rank, starts - starts[0]) % np.uint64(BINS)).astype(np.int64)
        out[empty[a:b]] = own[empty[a:b] - empty[a:b] % BINS + best]
    return out.reshape(sets, BINS)


def band_buckets(minima: np.ndarray) -> np.ndarray:
    """One bucket for each set and band."""
    out = np.zeros((len(minima), BANDS), dtype=np.uint64)
    rows = minima.reshape(-1, BANDS, ROWS)
    for row in range(ROWS):
        out = mix(out + rows[:, :, row])
    return mix(out + np.arange(BANDS, dtype=np.uint64))


def sketches(minima: np.ndarray) -> list[bytes]:
    """One bit of each bin."""
    bits = mix(minima + np.arange(BINS, dtype=np.uint64)) & np.uint64(1)
    return [row.tobytes() for row in np.packbits(bits.astype(np.uint8), axis=1)]


def _alike(edges: DataFrame, sketched: DataFrame) -> DataFrame:
    """The edges (a, b) between sets whose sketches agree well enough for a similar pair."""
    ends = [sketched.select(F.col("set_key").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}")) for c in "ab"]

    @F.arrow_udf("int")
    def agreeing(a: pa.Array, b: pa.Array) -> pa.Array:
        bits = [np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, BINS // 8) for x in (a, b)]
        return pa.array(BINS - np.bitwise_count(bits[0] ^ bits[1]).sum(axis=1, dtype=np.int32))

    joined = edges.join(ends[0], "a").join(ends[1], "b").withColumn("agreeing", agreeing("sketch_a", "sketch_b"))
    return joined.where((F.col("agreeing") >= LEAST_AGREEING) | (F.least("n_a", "n_b") < LEAST_SKETCHED)).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: `key`, n_shingles, component_id and kept.

    Documents are linked when 100 * common n-word shingles >= percent * shingles of either, and
    component_id is the smallest key reachable by links. Its document is kept. Words are runs of
    characters other than ASCII white space, in lower case for A-Z. A text of fewer than n words is
    one shingle; a null or wordless text has none and is linked with nothing. Documents without a
    key are kept, since nothing could name them. Repeated rows stay repeated. The bands are meant
    for a `percent` of 80 or more; below it, pairs are missed more often.
    """

    def describe(batches):
        for batch in batches:
            for row, shingles, begin in shingle_sets(batch.column(1), n):
                full = np.diff(begin) > 0
                minima = bin_minima(shingles, np.concatenate((begin[:-1][full], begin[-1:])))
                has = np.concatenate(([0], np.cumsum(full)))
                marks = np.full(len(full), None, dtype=object)
                marks[full] = sketches(minima)
                columns = [
                    *(c.slice(row, len(full)) for c in (batch.column(0), batch.column(2))),
                    pa.array(np.diff(begin)),
                    pa.array(set_keys(shingles, begin)),
                    pa.array(marks, pa.binary()),
                    list_column(band_buckets(minima).ravel(), has * BANDS),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "text_key", "n_shingles", "set_key", "sketch", "buckets"])

    def sign(batch):
        for a in range(0, len(batch), 1 << 12):
            part = batch.slice(a, 1 << 12)
            buckets = np.asarray(part.column(1).flatten()).view(np.uint64)
            yield buckets, np.repeat(part.column(0).to_numpy(), BANDS)

    id_type = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(F.col(key), F.col(text)).alias("text_key"))
    described = stored(texts.mapInArrow(describe, f"id {id_type}, text_key long, n_shingles long, set_key long, sketch binary, buckets array<long>"), "signatures")
    full = described.where("n_shingles > 0")
    stars = signature_edges(full.select("set_key", "buckets"), sign, BANDS * full.count())

    # Equal sets have equal sketches; one text stands for all of them.
    chosen = full.groupBy("set_key").agg(F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    groups = connected_components(_alike(stars.distinct(), chosen)).withColumnsRenamed({"node": "set_key", "root": "group"})
    links = linked_sets(groups.join(chosen.drop("sketch"), "set_key"), texts, n, percent)
    return named_classes(described, links, key).withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents whose sets of word pairs are at least 80 % alike, and keep the first of each group."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), n=2)
