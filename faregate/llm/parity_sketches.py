"""Split large candidate groups by an exact bound on how much two sets differ.

Documents that quote a common passage share signatures without being alike, and chains of them can
join a large part of a corpus into one candidate group. A parity sketch tells them apart: bit i says
whether an odd number of a set's hashes fall into cell i. An element that only one of two sets has
flips one bit, so the sketches never differ in more bits than the sets differ in elements, and a pair
whose sketches differ too much cannot be similar. No similar pair is lost.

A sketch takes about a twentieth of the space of its set. Two sketches of different widths are
compared by folding the wider one.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.components import connected_components
from faregate.llm.set_links import BLOCK_SETS, BLOCK_SHINGLES
from faregate.llm.storage import stored

# Sketches that one side of a comparison holds, on average, and their bytes.
BLOCK_SKETCHES = 1 << 14
BLOCK_BYTES = 1 << 24
# Bits for each element in which a set and a similar one may differ.
BITS_PER_DIFFERENCE = 16


def parity_sketches(shingles: np.ndarray, begin: np.ndarray, percent: int) -> list[bytes]:
    """The sketch of each set; its width is a power of two that grows with the set."""
    sizes = np.diff(begin)
    most = (100 - percent) * (sizes + sizes * 100 // percent) // (100 + percent)
    width = 1 << np.ceil(np.log2(np.maximum(64, BITS_PER_DIFFERENCE * most))).astype(np.int64)
    first = np.concatenate(([0], np.cumsum(width)))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    cells = first[owner] + (shingles & (width[owner] - 1).astype(np.uint64)).astype(np.int64)
    bits = np.packbits((np.bincount(cells, minlength=first[-1]) & 1).astype(np.uint8), bitorder="little")
    return [bits[a:b].tobytes() for a, b in zip(first[:-1] // 8, first[1:] // 8)]


def _folded(sketches: list[bytes], words: int) -> np.ndarray:
    """The sketches as columns of `words` 64-bit words each."""
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, words), axis=0) for s in sketches], axis=1)


def possible_links(sketches: list[bytes], sizes: np.ndarray, percent: int, first: int = 0) -> list[tuple[int, int]]:
    """Index pairs that connect all sets which may be similar; with `first` > 0, only pairs between the first `first` sets and the rest."""
    words = min(map(len, sketches)) // 8
    fine = _folded(sketches, words)
    coarse = _folded([column.tobytes() for column in fine.T], max(1, words // 4))
    free, found = np.ones(len(sizes), dtype=bool), []
    for root in range(len(sizes)):  # every set is reached once
        if not free[root]:
            continue
        free[root], todo = False, [root]
        while todo:
            at = todo.pop()
            a, b = (0, len(sizes)) if not first else (first, len(sizes)) if at < first else (0, first)
            if not free[a:b].any():
                continue
            most = (100 - percent) * (sizes[a:b] + sizes[at]) // (100 + percent)
            differ = np.zeros(b - a, dtype=np.int64)
            for row in coarse:
                differ += np.bitwise_count(row[a:b] ^ row[at])
            near = a + np.flatnonzero((differ <= most) & free[a:b])
            near = near[np.bitwise_count(fine[:, near] ^ fine[:, at, None]).sum(axis=0, dtype=np.int64) <= most[near - a]]
            free[near] = False
            todo += near.tolist()
            found += [(at, other) for other in near.tolist()]
    return found


def split_groups(members: DataFrame, sketched: DataFrame, percent: int, most_sets: int = BLOCK_SETS, most_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """`members` with groups above either size split into those that may hold similar sets.

    `members` has set_key, group, text_key and n_shingles; `sketched` has text_key and sketch. Sets
    that cannot be similar to any other of their group are left out.
    """
    members = stored(members, "candidates")
    large = members.groupBy("group").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles"))
    large = large.where((F.col("sets") > most_sets) | (F.col("shingles") > most_shingles)).select("group")
    if large.isEmpty():
        return members
    # Sizes of similar sets differ by less than one step of this scale.
    step = math.log(100 / percent) * 1.0001
    rows = members.join(large, "group").join(sketched, "text_key").select("group", F.floor(F.log("n_shingles") / step).alias("band"), "set_key", "n_shingles", "sketch").distinct()
    rows = stored(rows, "sketches")
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_SKETCHES, F.sum(F.length("sketch")) / BLOCK_BYTES))
    bands = stored(rows.groupBy("group", "band").agg(parts.alias("parts")), "bands")
    dealt = rows.join(bands, ["group", "band"]).withColumn("part", F.pmod(F.xxhash64("set_key"), F.col("parts")))

    blocks = bands.select("group", "band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    right = blocks.select("group", F.col("band").alias("right_band"), F.col("part").alias("right_part"))
    meetings = blocks.join(right, "group").where("right_band = band and right_part >= part or right_band = band + 1")
    meetings = meetings.withColumn("meeting", F.struct("band", "part", "right_band", "right_part"))
    same = F.expr("band = right_band and part = right_part")
    sides = F.array(F.struct("band", "part", F.lit(False).alias("other")), F.struct(F.col("right_band").alias("band"), F.col("right_part").alias("part"), F.lit(True).alias("other")))
    sent = meetings.select("group", F.xxhash64("group", "meeting").alias("meeting"), F.inline(F.when(same, F.slice(sides, 1, 1)).otherwise(sides)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.take(pa.compute.sort_indices(table, sort_keys=[("other", "ascending"), ("set_key", "ascending")]))
        other, keys = table["other"].to_numpy(), table["set_key"].to_numpy()
        first = int((~other).sum()) if other.any() else 0
        pairs = np.array(possible_links(table["sketch"].to_pylist(), table["n_shingles"].to_numpy(), percent, first), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": keys[pairs[:, 0]], "b": keys[pairs[:, 1]]})

    met = dealt.join(sent, ["group", "band", "part"]).select("meeting", "other", "set_key", "n_shingles", "sketch")
    edges = met.groupBy("meeting").applyInArrow(compare, "a long, b long")
    groups = connected_components(edges).withColumnsRenamed({"node": "set_key", "root": "new_group"})
    split = members.join(large, "group", "left_semi").join(groups, "set_key").withColumn("group", F.col("new_group")).select(members.columns)
    return members.join(large, "group", "left_anti").select(members.columns).union(split)
