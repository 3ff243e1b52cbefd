"""The manifest against a tree built level by level in plain Python, on made-up rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from faregate.llm import dataset_manifest as manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """(root, siblings of each leaf from the leaf to the root)."""
    paths, nodes, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = nodes[i - i % 3 : i - i % 3 + 3]
            path += run[: i % 3] + run[i % 3 + 1 :]
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], paths


def leaf(values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 26, 28, 100, 243])
def test_nodes_stand_where_the_formula_says(leaves):
    levels = manifest.tree_levels(leaves)
    log = manifest.append_log([f"leaf{i}" for i in range(leaves)], levels)
    nodes = [f"leaf{i}" for i in range(leaves)]
    for level in range(levels + 1):
        at = manifest.log_position(level, np.arange(len(nodes)), leaves, levels)
        assert [log[i] for i in at] == nodes
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]


def test_proofs_match_a_tree_built_level_by_level(spark):
    groups = {None: 5, "a": 1, "b": 244, "é": 2000, "hot": 6000, "z" * 50: 3}
    rows = [(i * 7 % 10_007, g, f"text {i}\n" if i % 5 else None) for i, g in enumerate(g for g, n in groups.items() for _ in range(n))]
    rows += [(3, "b", "again"), (3, "b", "again"), (None, "b", "no key")]
    frame = spark.createDataFrame(rows, "id long, source string, text string").repartition(7)
    leaves = frame.select("id", "source", manifest.leaf_digest("id", "source", "text").alias("leaf"), F.length("text").alias("size"), F.lit("x").alias("root"))
    got = manifest.prove_rows(leaves, "id", "source", "leaf")
    got = got.withColumn("folded", manifest.fold_proof(F.col("leaf"), F.col("steps"))).withColumn("proof", manifest.proof_digest(F.col("steps")))

    want, subroots = [], []
    for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode())):
        mine = sorted(((r[0] is not None, r[0] or 0, leaf(r), r) for r in rows if r[1] == g), key=lambda x: x[:3])
        root, paths = tree([m[2] for m in mine])
        want.append((g, mine, root, paths))
        subroots.append(root)
    top, top_paths = tree(subroots)
    expected = sorted(
        (str(r[0]), str(g), digest, root, top, sha(*path, *above), len(r[2]) if r[2] else None)
        for (g, mine, root, paths), above in zip(want, top_paths)
        for (_, _, digest, r), path in zip(mine, paths)
    )
    result = got.collect()
    assert sorted((str(r["id"]), str(r.source), r.leaf, r.subroot, r.root, r.proof, r.size) for r in result) == expected
    assert all(r.folded == top for r in result)


def test_a_changed_row_does_not_verify_and_empty_tables_have_no_proofs(spark):
    frame = spark.createDataFrame([(i, "s", f"text {i}") for i in range(20)], "id long, source string, text string")
    leaves = frame.select("id", "source", manifest.leaf_digest("id", "text").alias("leaf"))
    changed = F.when(F.col("id") == 4, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    got = manifest.prove_rows(leaves, "id", "source", "leaf").where(manifest.fold_proof(changed, F.col("steps")) != F.col("root"))
    assert [r["id"] for r in got.collect()] == [4]
    assert manifest.prove_rows(leaves.limit(0), "id", "source", "leaf").count() == 0
