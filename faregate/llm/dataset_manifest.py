"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each of them.

The rows of each group, in key order, are the leaves of a tree in which every three neighbouring
nodes have a common parent; the roots of the groups form a tree of the same kind. Its nodes are
kept as an append log: a node is written as soon as its last leaf is, so that nodes stand in
postorder. Where a node stands follows from the sizes of the complete subtrees before it, so the
siblings that prove a leaf are addressed by arithmetic, without an index.

Each builder writes the log of one aligned block of leaves, and the roots of the blocks are the
leaves of the next tier of blocks. No task ever holds more than a block, whatever the size of a group.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from faregate.llm.storage import stored

FANOUT = 3
# Levels and leaves of a block, the part of a tree that one builder writes.
BLOCK_LEVELS = 5
BLOCK_LEAVES = FANOUT**BLOCK_LEVELS

STEPS = "array<struct<before: string, after: string>>"


def tree_levels(leaves: int) -> int:
    """Levels above the leaves: one node is its own root."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def log_position(level: int, index: np.ndarray, leaves: int, levels: int) -> np.ndarray:
    """Where the log holds the nodes `index` of a level, from the number of nodes that are complete before them."""
    width = FANOUT**level
    end = np.minimum((index + 1) * width, leaves)  # leaves written when the node is complete
    below = sum(-(-end // FANOUT**j) for j in range(level + 1))
    above = sum((end - 1) // FANOUT**j for j in range(level + 1, levels + 1))
    return below + above - 1


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes over `leaves` in the order in which they become complete; the root is the last one."""
    log, runs = [], [[] for _ in range(levels)]
    for i, node in enumerate(leaves):
        log.append(node)
        for run in runs:
            run.append(node)
            if len(run) < FANOUT and i + 1 < len(leaves):
                break
            node = hashlib.sha256("".join(run).encode()).hexdigest()
            run.clear()
            log.append(node)
    return log


def sibling_steps(log: list[str], leaves: int, levels: int) -> tuple[list[str], list[str], np.ndarray]:
    """What stands before and after each node of the log in its run, and each leaf's path as log positions by level."""
    before, after = [""] * len(log), [""] * len(log)
    path = np.empty((leaves, levels), dtype=np.int64)
    for level in range(levels):
        nodes = np.arange(-(-leaves // FANOUT**level))
        at = log_position(level, nodes, leaves, levels)
        digests = [log[p] for p in at.tolist()]
        for i, p in enumerate(at.tolist()):
            first = i - i % FANOUT
            before[p], after[p] = "".join(digests[first:i]), "".join(digests[i + 1 : first + FANOUT])
        path[:, level] = at[np.arange(leaves) // FANOUT**level]
    return before, after, path


def leaf_digest(*columns: str) -> Column:
    """SHA-256 of a row: of each column `-` if it is null, else its length in UTF-8 bytes, a colon and its text."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts)), 256)


def fold_proof(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the steps of its proof."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add `position` (from 0) and `total` within each `grp`, by `order`, without gathering a group in one task."""
    keys = [F.col(c).asc_nulls_first() for c in ("grp", *order)]
    sorted_rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The numbers hold for this write, so it is stored before they are used.
    placed = stored(sorted_rows.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "leaves")
    parts = placed.groupBy("grp", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("grp")
    parts = parts.select(
        F.col("grp").alias("of_grp"),
        F.col("part").alias("of_part"),
        (F.coalesce(F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(group).alias("total"),
    )
    joined = placed.join(parts, (F.col("part") == F.col("of_part")) & F.col("grp").eqNullSafe(F.col("of_grp")))
    return joined.withColumn("position", F.col("at") + F.col("shift")).drop("part", "at", "of_part", "of_grp", "shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Write the logs of all blocks over nodes (grp, position, total, digest and others): grp, position, total, members, log."""
    others = [c for c in nodes.columns if c not in ("grp", "position", "total")]
    block = F.floor(F.col("position") / BLOCK_LEAVES)
    members = F.sort_array(F.collect_list(F.struct("position", *others))).alias("members")
    grouped = nodes.groupBy("grp", "total", block.alias("block")).agg(members)
    schema = to_arrow_schema(grouped.schema).append(pa.field("log", pa.list_(pa.string())))

    def write(batches):
        for batch in batches:
            for row in range(batch.num_rows):  # one block at a time bounds the memory
                total, digests = batch["total"][row].as_py(), batch["members"][row].values.field("digest").to_pylist()
                log = append_log(digests, BLOCK_LEVELS if total > BLOCK_LEAVES else tree_levels(total))
                yield pa.RecordBatch.from_arrays([*batch.slice(row, 1).columns, pa.array([log], pa.list_(pa.string()))], names=schema.names)

    logged = grouped.mapInArrow(write, f"{_ddl(grouped)}, log array<string>")
    up = F.ceil(F.col("total") / BLOCK_LEAVES)
    return stored(logged.select("grp", F.col("block").alias("position"), "total", up.alias("blocks"), "members", "log"), "log")


def _ddl(frame: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema)


def _tiers(numbered: DataFrame) -> list[DataFrame]:
    """The blocks over the leaves, the blocks over their roots, and so on, up to one block per group."""
    tiers = [_blocks(numbered)]
    while (tiers[-1].agg(F.max("blocks")).first()[0] or 1) > 1:
        tiers.append(_blocks(tiers[-1].select("grp", "position", F.col("blocks").alias("total"), F.element_at("log", -1).alias("digest"))))
    return tiers


def _proofs(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The members of all blocks with their steps to the root; `above` has the steps of the blocks (grp, position, steps, roots)."""
    above = above.select(F.col("grp").alias("of_grp"), F.col("position").alias("of_position"), "steps", "roots")
    rows = blocks.join(above, (F.col("position") == F.col("of_position")) & F.col("grp").eqNullSafe(F.col("of_grp"))).select("grp", "total", "members", "log", "steps", "roots")
    member = blocks.schema["members"].dataType.elementType
    names = ["grp", *member.names, "steps", "roots"]
    step_type = pa.struct([("before", pa.string()), ("after", pa.string())])

    def extract(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                total, members, above = batch["total"][row].as_py(), batch["members"][row].values, batch["steps"][row].values
                levels = BLOCK_LEVELS if total > BLOCK_LEAVES else tree_levels(total)
                log, n = batch["log"][row].values.to_pylist(), len(members)
                before, after, path = sibling_steps(log, n, levels)
                # The steps above the block follow those inside it, the same for all members.
                at = np.hstack([path, np.broadcast_to(np.arange(len(above)) + len(log), (n, len(above)))]).ravel()
                texts = [pa.concat_arrays([pa.array(own, pa.string()), above.field(i).cast(pa.string())]).take(pa.array(at)) for i, own in enumerate((before, after))]
                steps = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * (levels + len(above)), pa.int32()), pa.StructArray.from_arrays(texts, fields=list(step_type)))
                repeated = pa.array(np.zeros(n, np.int64))
                grp, roots = (batch[c].slice(row, 1).take(repeated) for c in ("grp", "roots"))
                yield pa.RecordBatch.from_arrays([grp, *members.flatten(), steps, roots], names=names)

    grp_type = blocks.schema["grp"].dataType.simpleString()
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in member)
    return rows.mapInArrow(extract, f"grp {grp_type}, {fields}, steps {STEPS}, roots struct<subroot: string, root: string>")


def _proven(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Hand the steps down from the top tier to the leaves."""
    for tier in reversed(tiers):
        above = _proofs(tier, above)
    return above


def prove_rows(rows: DataFrame, key: str, group: str, leaf: str) -> DataFrame:
    """The rows with `subroot`, `root` and the `steps` from each row's leaf to the root of the dataset.

    `leaf` names the column with the row's digest (see `leaf_digest`). Rows of a group are ordered
    by `key` (nulls first), then by leaf; a null `group` is a group and comes first. Other columns
    are carried along, so keep only those needed; one with the name of a new column gives way to
    it. Repeated rows are leaves of their own. An empty table gives no rows.
    """
    spark = rows.sparkSession
    carried = [c for c in rows.columns if c not in (key, group, leaf, "steps", "subroot", "root")]
    others = F.struct(F.lit(None).cast("int").alias("_"), *carried).alias("carried")
    named = rows.select(F.col(group).alias("grp"), F.col(key).alias("key"), F.col(leaf).alias("digest"), others)
    tiers = _tiers(_numbered(named, ["key", "digest"]))

    subroots = tiers[-1].select(F.lit(0).alias("grp"), F.col("grp").alias("name"), F.element_at("log", -1).alias("digest"))
    top = _tiers(_numbered(subroots, ["name"]))
    root = top[-1].select(F.element_at("log", -1).alias("root")).first()
    start = spark.range(1).select(
        F.lit(0).alias("grp"),
        F.lit(0).cast("long").alias("position"),
        F.array().cast(STEPS).alias("steps"),
        F.struct(F.lit(None).cast("string").alias("subroot"), F.lit(root["root"] if root else None).cast("string").alias("root")).alias("roots"),
    )
    groups = _proven(top, start).select(
        F.col("name").alias("grp"), F.lit(0).cast("long").alias("position"), "steps", F.struct(F.col("digest").alias("subroot"), F.col("roots.root").alias("root")).alias("roots")
    )
    proven = _proven(tiers, stored(groups, "subroots"))
    return proven.select(
        F.col("key").alias(key), F.col("grp").alias(group), F.col("digest").alias(leaf), *(F.col(f"carried.`{c}`") for c in carried), "steps", "roots.subroot", "roots.root"
    )
