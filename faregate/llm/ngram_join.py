"""Exact similarity join of documents on word n-gram sets, with PartEnum signatures.

Two sets of sizes a and b have a Jaccard similarity of at least t only if they differ in at most
k = (1 - t) / (1 + t) * (a + b) elements. Sets of about equal size form a band with one k. The
hash domain is divided into groups, and each group into three cells. With more than k / 2 groups,
one group holds at most one difference, so that two of its three cells agree: sets that emit a
signature for each pair of cells of a group share at least one.

Sets that share a signature are connected into candidate groups. Large groups are split where no
pair can be similar, and within the groups that remain the sets are compared exactly, in blocks of
bounded size. Equal sets are compared once.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.components import connected_components
from faregate.llm.parity_sketches import parity_sketches, split_groups
from faregate.llm.set_links import linked_sets, named_classes, set_keys, shingle_sets
from faregate.llm.shared_signatures import signature_edges
from faregate.llm.storage import stored
from faregate.llm.text_arrays import mix

# Cells of each group; a signature covers all of them but one.
_CELLS = 3


def _band_limits(largest: int, percent: int) -> np.ndarray:
    """Largest set size of each band; a set's partners lie in its own band and its neighbours."""
    limits = [1]
    while limits[-1] < largest:
        limits.append(max(limits[-1] + 1, limits[-1] * 100 // percent))
    return np.array(limits)


def signatures(shingles: np.ndarray, begin: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of many sets, and the index of the set that each belongs to.

    Set i holds the sorted distinct hashes shingles[begin[i]:begin[i + 1]]. A pair is found in the
    band of its smaller set, so each set signs for its own band and for the one below.

    Few elements make a signature common, so each set omits small ones: it emits signatures of at
    least m elements, where m is the largest number for which more than k // 2 of its groups have
    no smaller signature. One of these groups agrees with any similar partner but for one cell.
    Of two such partners, take the one with the larger m: the signature that agrees has at least
    this many elements in both sets, and both emit it.
    """
    sizes = np.diff(begin)
    limits = _band_limits(int(sizes.max(initial=1)), percent)
    own = np.searchsorted(limits, sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    found, sets = [], []
    for band in (own, own - 1):
        top = limits[band]
        k = np.where((band >= 0) & (sizes > 0), (100 - percent) * (top + top * 100 // percent) // (100 + percent), 0)
        groups = np.where(k > 0, k // 2 + 1 + k // 16, 0)  # with k = 0 only equal sets are similar
        cells = groups * _CELLS
        first = np.concatenate(([0], np.cumsum(cells)))
        used = cells[owner] > 0
        mine, h = owner[used], shingles[used]
        cell = first[mine] + (((h >> np.uint64(32)) * cells[mine].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        counts = np.bincount(cell, minlength=first[-1])
        totals = np.concatenate(([np.uint64(0)], np.cumsum(mix(h))))
        sums = np.diff(totals[np.concatenate(([0], np.cumsum(counts)))]).reshape(-1, _CELLS)
        counts = counts.reshape(-1, _CELLS)
        sums = sums.sum(axis=1, keepdims=True, dtype=np.uint64) - sums
        counts = counts.sum(axis=1, keepdims=True) - counts
        names = (np.arange(first[-1]) - np.repeat(first[:-1], cells) + (np.repeat(band, cells) << 32)).astype(np.uint64)
        least, group_owner = counts.min(axis=1), np.repeat(np.arange(len(sizes)), groups)
        ranked = least[np.lexsort((-least, group_owner))]
        signing = groups > 0
        m = np.zeros(len(sizes), dtype=np.int64)
        m[signing] = ranked[first[:-1][signing] // _CELLS + k[signing] // 2]
        keep = counts >= m[group_owner][:, None]
        found.append(mix(sums + mix(names).reshape(-1, _CELLS))[keep])
        sets.append(np.broadcast_to(group_owner[:, None], keep.shape)[keep])
    return np.concatenate(found), np.concatenate(sets)


def similarity_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: `key`, n_shingles and component_id, the smallest key reachable by links.

    Two documents are linked when 100 * common shingles >= percent * shingles of either. Words are
    runs of characters other than ASCII white space, in lower case for A-Z. A text of fewer than n
    words is one shingle; a null or wordless text has none, is linked with nothing, and is its own
    component, as is a document whose key is null. Repeated rows stay repeated. Hashes have 64 bits.
    """
    def describe(batches):
        for batch in batches:
            for row, shingles, begin in shingle_sets(batch.column(1), n):
                keys = set_keys(shingles, begin)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, len(keys)) for c in (batch.column(0), batch.column(2))), pa.array(np.diff(begin)), pa.array(keys), pa.array(parity_sketches(shingles, begin, percent), pa.binary())],
                    ["id", "text_key", "n_shingles", "set_key", "sketch"],
                )

    id_type = docs.schema[key].dataType.simpleString()
    # The key names a row, so that of many copies only one is read again.
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(F.col(key), F.col(text)).alias("text_key"))
    described = stored(texts.mapInArrow(describe, f"id {id_type}, text_key long, n_shingles long, set_key long, sketch binary"), "sets")
    # One text stands for each set.
    chosen = described.where("n_shingles > 0").groupBy("set_key").agg(F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"))
    groups = connected_components(_candidates(texts, described, n, percent)).withColumnsRenamed({"node": "set_key", "root": "group"})

    members = split_groups(groups.join(chosen, "set_key"), described.select("text_key", "sketch"), percent)
    links = linked_sets(members, texts, n, percent)
    return named_classes(described, links, key)


def _candidates(texts: DataFrame, described: DataFrame, n: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect all sets with a common signature."""

    def sign(batch):
        for _, shingles, begin in shingle_sets(batch.column(0), n):
            signed, owner = signatures(shingles, begin, percent)
            yield signed, set_keys(shingles, begin)[owner]

    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    return signature_edges(texts.select("text"), sign, total * 2 // 3)


def document_similarity_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose sets of four-word shingles are at least 85 % alike."""
    return similarity_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
