"""Compare word-shingle sets exactly within candidate groups, and name the classes that result.

A group may be large: thousands of copies of one text, each edited in its own way. Its sets are
dealt over blocks of bounded size. Every block is compared with one pivot block of its size range
first, which costs in proportion to the group and links most sets to one class. Only the sets outside that class are
then compared with all blocks.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.components import connected_components
from faregate.llm.storage import stored
from faregate.llm.text_arrays import byte_classes, distinct_per_text, list_column, mix, shingle_hashes, slices, word_hashes

# Shingles that one block of a comparison holds (8 MB of hashes), and the most sets in it, on average.
BLOCK_SHINGLES = 1 << 20
BLOCK_SETS = 512
# Members up to which texts are chosen by a bitmap in every task (32 MB); more members meet the texts in a shuffle.
FILTERED_MEMBERS = 1 << 24


def shingle_sets(column: pa.Array, n: int):
    """Yield (first row, sorted distinct hashes, index of each text's first) over an Arrow column."""
    table = byte_classes()
    for row, data, offsets in slices(column):
        yield row, *distinct_per_text(*shingle_hashes(*word_hashes(data, offsets, table), n))


def set_keys(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set, equal for equal sets."""
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(shingles))))
    return mix(np.diff(sums[begin]) + np.diff(begin).astype(np.uint64)).view(np.int64)


def set_sizes(text: str, n: int):
    """Column with the number of distinct n-word shingles of each text."""

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0, np.int64), *(np.diff(begin) for _, _, begin in shingle_sets(column, n))]))

    return count(F.col(text))


def member_test(members: DataFrame, count: int):
    """A test for arrays of text keys that is true for all `count` members, and for about one other in sixteen."""
    size = 1 << max(10, (count // 4).bit_length())  # words of 64 bits, 16 bits or more for each member
    word = F.expr(f"(text_key >> 6) & {size - 1}L").alias("word")
    bits = members.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, cast(text_key & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(size, dtype=np.uint64)
    bitmap[bits["word"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    sent = members.sparkSession.sparkContext.broadcast(bitmap)

    def test(keys: np.ndarray) -> pa.Array:
        return pa.array((sent.value[(keys >> 6) & (size - 1)] >> (keys & 63).astype(np.uint64) & np.uint64(1)).astype(bool))

    return test


def linked_within(sizes: np.ndarray, sets: list[np.ndarray], percent: int, first: int = 0) -> list[tuple[int, int]]:
    """Index pairs that connect all linked sets; with `first` > 0, only pairs between the first `first` sets and the rest count."""
    hashes = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    start = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    count = np.diff(np.append(start, len(hashes)))
    shared = np.repeat(np.where(count > 1, np.cumsum(count > 1) - 1, -1), count)
    owner, shared = owner[shared >= 0], shared[shared >= 0]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    n_shared = int(shared[-1]) + 1 if len(shared) else 0
    width = max(1, min(n_shared, (1 << 22) // len(sets)))
    edges = np.searchsorted(shared, np.arange(0, n_shared + width, width))
    for step, (a, b) in enumerate(pairwise(edges)):
        if a < b:
            part = np.zeros((len(sets), width), dtype=np.float32)
            part[owner[a:b], shared[a:b] - step * width] = 1
            common += part @ part.T
    both = np.rint(common).astype(np.int64)
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    if first:
        linked[:first, :first] = linked[first:, first:] = False
    found, free = [], np.ones(len(sets), dtype=bool)
    for root in range(len(sets)):  # a spanning tree of each component: every set is reached once
        if not free[root]:
            continue
        free[root], todo = False, [root]
        while todo:
            at = todo.pop()
            for other in np.flatnonzero(linked[at] & free):
                free[other] = False
                todo.append(other)
                found.append((at, other))
    return found


def linked_sets(members: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Edges (a, b) between similar sets, enough to connect each component of every candidate group.

    `members` has set_key, group, text_key and the set's size n_shingles; `texts` has text_key and text.
    """
    # Sizes of similar sets differ by less than one step of this scale.
    step = math.log(100 / percent) * 1.0001
    banded = members.withColumn("band", F.floor(F.log("n_shingles") / step))
    groups = members.groupBy("group").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles"))
    small = F.greatest(F.col("sets") / BLOCK_SETS, F.col("shingles") / BLOCK_SHINGLES) <= 1
    banded = banded.join(groups.select("group", small.alias("small")), "group").withColumn("band", F.when(F.col("small"), 0).otherwise(F.col("band")))
    bands = banded.groupBy("group", "band").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles"))
    placed = stored(_dealt(banded.select("set_key", "text_key", "group", "band", "n_shingles"), bands), "blocks")

    blocks = placed.select("group", "band", "block").distinct()
    pivots = blocks.groupBy("group", F.col("band").alias("pivot_band")).agg(F.min("block").alias("pivot"))
    own = blocks.join(pivots, "group").where("pivot_band = band").select("group", F.col("block").alias("left"), F.col("pivot").alias("right"))
    below = pivots.select("group", (F.col("pivot_band") + 1).alias("pivot_band"), F.col("pivot").alias("right"))
    to_pivots = own.union(pivots.join(below, ["group", "pivot_band"]).select("group", F.col("pivot").alias("left"), "right"))
    links = stored(_compared(placed, texts, to_pivots, n, percent, between=False), "links")

    split = placed.where("parts > 1").select("group").distinct()
    if split.isEmpty():
        return links
    # In groups of several blocks, find the sets outside the largest class so far.
    roots = connected_components(links).withColumnRenamed("node", "set_key")
    rooted = placed.join(split, "group").join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    largest = rooted.groupBy("group", "root").agg(F.count("*").alias("sets")).groupBy("group").agg(F.max(F.struct("sets", "root")).alias("most"))
    apart = rooted.join(largest, "group").where("root <> most.root").select("set_key", "text_key", "group", "band", "n_shingles")
    bands = apart.groupBy("group", "band").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles"))
    apart = stored(_dealt(apart, bands).withColumn("block", -1 - F.col("block")), "apart")
    left = apart.select("group", F.col("band").alias("left_band"), F.col("block").alias("left")).distinct()
    meetings = left.join(blocks, "group").where("abs(band - left_band) <= 1").select("group", "left", F.col("block").alias("right"))
    columns = ["set_key", "text_key", "group", "block"]
    both = placed.join(split, "group").select(columns).union(apart.select(columns))
    return links.union(_compared(both, texts, meetings, n, percent, between=True))


def _dealt(members: DataFrame, bands: DataFrame) -> DataFrame:
    """Deal the sets of each group and band over blocks: adds `parts`, their number, and `block`."""
    parts = F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("shingles") / BLOCK_SHINGLES))
    dealt = members.join(bands.select("group", "band", parts.alias("parts")), ["group", "band"])
    return dealt.withColumn("block", F.shiftleft("band", 32) + F.pmod(F.xxhash64("set_key"), F.col("parts")))


def _compared(members: DataFrame, texts: DataFrame, meetings: DataFrame, n: int, percent: int, between: bool) -> DataFrame:
    """Links found in the meetings (group, left, right) of two blocks: all, or only those `between` the two."""

    keys = members.select("text_key").distinct()
    count = keys.count()
    if count > FILTERED_MEMBERS:
        texts, chosen = texts.join(keys, "text_key", "left_semi"), None
    else:
        chosen = member_test(keys, count)

    def shingle(batches):
        seen = set()  # of repeated rows, a task sends one
        for batch in batches:
            if chosen:
                batch = batch.filter(chosen(batch.column(0).to_numpy()))
            found, first = np.unique(batch.column(0).to_numpy(), return_index=True)
            batch = batch.take(pa.array(np.sort([i for key, i in zip(found.tolist(), first.tolist()) if key not in seen]).astype(np.int64)))
            seen.update(found.tolist())
            for row, shingles, begin in shingle_sets(batch.column(1), n):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(begin) - 1), list_column(shingles, begin)], ["text_key", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.take(pa.compute.sort_indices(table, sort_keys=[("other", "ascending"), ("set_key", "ascending")]))
        keys = table["set_key"].to_numpy()
        sets = [np.asarray(x.values).view(np.uint64) for x in table["shingles"]]
        first = int((~table["other"].to_numpy()).sum()) if between else 0
        pairs = np.array(linked_within(np.array([len(s) for s in sets]), sets, percent, first), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": keys[pairs[:, 0]], "b": keys[pairs[:, 1]]})

    sets = texts.select("text_key", "text").mapInArrow(shingle, "text_key long, shingles array<long>")
    sides = F.array_distinct(F.array(F.struct(F.col("left").alias("block"), F.lit(False).alias("other")), F.struct(F.col("right").alias("block"), (F.col("left") != F.col("right")).alias("other"))))
    sent = meetings.select("group", "left", "right", F.inline(sides))
    # The short rows are joined first, so the sets travel only to where they are compared.
    rows = sets.join(members.select("text_key", "set_key", "group", "block").join(sent, ["group", "block"]), "text_key")
    return rows.select("group", "left", "right", "other", "set_key", "shingles").groupBy("group", "left", "right").applyInArrow(compare, "a long, b long").where("a <> b")


def named_classes(described: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """`key`, n_shingles and component_id of each document, from (id, n_shingles, set_key) rows and links between sets."""
    roots = connected_components(links).withColumnRenamed("node", "set_key")
    members = described.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")).join(roots, "set_key", "left")
    members = members.withColumn("root", F.coalesce("root", "set_key"))
    lowest = members.where("root is not null").groupBy("root").agg(F.min("id").alias("lowest"))
    return members.join(lowest, "root", "left").select(F.col("id").alias(key), "n_shingles", F.coalesce("lowest", "id").alias("component_id"))
