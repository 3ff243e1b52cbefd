"""Find benchmark items inside training documents by MinHash containment search.

An item is the set of its five-word shingles. For a random order of all shingles, the first
shingle of an item lies in a document with a probability equal to the share of the item that the
document contains, however long the document is. So each item is indexed under the first
shingles of several random orders, and a document that contains most of the item hits at least one
of them. Items are partitioned by size: each partition has the number of orders that its misses
allow, and items with hardly more shingles than that are indexed under all. Every hit is verified
by the exact share of the item's shingles in the document.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.text_arrays import byte_classes, distinct_per_text, mix, shingle_hashes, slices, word_hashes

SHINGLE_WORDS = 5
# Benchmark words that one pass over the documents looks for (bounds what is sent to the tasks).
BLOCK_WORDS = 2_000_000
# Words are separated by white space and ASCII punctuation.
_SEPARATORS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(*word_hashes(data, offsets, byte_classes(drop=_SEPARATORS)), SHINGLE_WORDS)


class ContainmentIndex:
    """Items by their MinHash shingles, in a form that tasks can search with arrays."""

    def __init__(self, ids: list, texts: list[str | None], least_share: float, miss: float = 1e-6):
        parts = [(row, *distinct_per_text(*_shingles(d, o))) for row, d, o in slices(pa.array(texts, pa.string()))]
        sets = [(row + i, s[a:b]) for row, s, begin in parts for i, (a, b) in enumerate(zip(begin[:-1], begin[1:])) if b > a]
        self.ids = [ids[i] for i, _ in sets]
        self.sets = [s for _, s in sets]
        self.least_share = least_share
        keys, items = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for size in {len(s).bit_length() for s in self.sets}:  # partitions: sizes up to 1, 3, 7, 15, ...
            members = [i for i, s in enumerate(self.sets) if len(s).bit_length() == size]
            # A document may lack whole shingles only, which leaves small items less room.
            lacking = max(1 - math.ceil(least_share * len(self.sets[i]) - 1e-9) / len(self.sets[i]) for i in members)
            orders = math.ceil(math.log(miss) / math.log(lacking)) if lacking > miss else 1
            for i in members:
                s = self.sets[i]
                first = s if len(s) <= orders else np.unique([s[np.argmin(mix(s + np.uint64(1 + 2 * j)))] for j in range(orders)])
                keys.append(first)
                items.append(np.full(len(first), i))
        keys, items = np.concatenate(keys), np.concatenate(items)
        order = np.argsort(keys, kind="stable")
        self.keys, self.items = keys[order], items[order]
        self.bits = max(16, len(self.keys).bit_length() + 5)
        self.present = np.zeros(1 << self.bits, dtype=bool)
        self.present[self.keys >> np.uint64(64 - self.bits)] = True

    def search(self, shingles: np.ndarray, begin: np.ndarray):
        """Yield (text, item, share) for each item of which a text holds at least the least share."""
        near = np.flatnonzero(self.present[shingles >> np.uint64(64 - self.bits)])
        low, high = (np.searchsorted(self.keys, shingles[near], side) for side in ("left", "right"))
        near, low, high = (x[high > low] for x in (near, low, high))
        text = np.searchsorted(begin, near, side="right") - 1
        hits = {(t, i) for t, a, b in zip(text.tolist(), low.tolist(), high.tolist()) for i in self.items[a:b].tolist()}
        for t in sorted({t for t, _ in hits}):
            mine = np.unique(shingles[begin[t] : begin[t + 1]])
            for i in sorted(i for other, i in hits if other == t):
                found = np.searchsorted(mine, self.sets[i])
                share = float((mine[np.minimum(found, len(mine) - 1)] == self.sets[i]).mean())
                if share >= self.least_share:
                    yield t, i, share


def find_contained_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id", text: str = "text", least_share: float = 0.8) -> DataFrame:
    """One row (key, item_key, share) for each document that contains an item to at least `least_share`.

    Case, punctuation and line breaks do not matter. Null and wordless texts match nothing. An item
    of fewer than five words is found only in a document that consists of just these words.
    Repeated rows give repeated results. The items are taken in blocks of about `BLOCK_WORDS`
    words, with one pass over the documents for each; a usual benchmark is one block.
    """
    spark = docs.sparkSession
    items = items.where(F.col(text).isNotNull()).select(F.col(item_key).alias("item"), F.lower(F.col(text)).alias("text"))
    words = items.agg(F.sum(F.length("text") / 6)).first()[0] or 0
    blocks = 1 + int(words / BLOCK_WORDS)
    id_type, item_type = docs.schema[key].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    schema = f"`{key}` {id_type}, `{item_key}` {item_type}, share double"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(ContainmentIndex([r["item"] for r in rows], [r["text"] for r in rows], least_share))
        found = found.union(docs.select(key, F.lower(F.col(text))).mapInArrow(_searcher(index, key, item_key), schema))
    return found


def _searcher(index, key: str, item_key: str):
    def search(batches):
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                hits = list(index.value.search(*_shingles(data, offsets)))
                if hits:
                    texts, items, shares = zip(*hits)
                    ids = pa.array([index.value.ids[i] for i in items])
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([row + t for t in texts])), ids, pa.array(shares)], [key, item_key, "share"])

    return search


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least 80 % of a benchmark item, with the item and the share."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_contained_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
