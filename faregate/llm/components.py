"""Connected components of a graph given as a table of edges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.storage import stored

# Edges that one task reduces to stars, on average (16 MB).
PART_EDGES = 1 << 20


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each node of the edges (a, b) to the smallest node it can reach by them."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    low = np.arange(len(nodes))
    while len(a):
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, low[a], least)
        np.minimum.at(low, low[b], least)
        while (low[low] != low).any():
            low = low[low]
        apart = low[a] != low[b]
        a, b = a[apart], b[apart]
    linked = np.flatnonzero(low != np.arange(len(nodes)))
    return nodes[linked], nodes[low[linked]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (a, b) with the smallest node it can reach: (node, root).

    The edges are dealt over parts of bounded size, and each part is reduced to stars. One part is
    then done. The stars of several parts still have nodes in common, so a search over all of them
    follows. It alternates two steps until the edges no longer change: each node links its larger
    neighbours to its smallest neighbour, then its smaller ones. Both keep the components, and
    long chains shrink to stars in a number of steps that grows with the logarithm of their
    length. Each step is grouped minimums (combined before the shuffle) joined back to the
    edges, and its result is stored, so no node's neighbours are gathered in one place.
    """
    def down(e: DataFrame) -> DataFrame:
        return e.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def reduced(batches):
        parts = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in stars(*map(np.concatenate, zip(*parts)))], ["a", "b"])

    edges = stored(down(edges), "edges")
    parts = 1 + edges.count() // PART_EDGES
    edges = stored(edges.coalesce(parts).mapInArrow(reduced, edges.schema), "stars")
    before = None
    while parts > 1:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b"))
        smaller = smaller.union(lowest.select("a", F.col("low").alias("b")))
        edges = stored(smaller.where("a <> b").distinct(), "edges")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
