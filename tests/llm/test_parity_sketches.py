"""Splitting candidate groups never parts two similar sets."""

import numpy as np
import pytest

from faregate.llm import parity_sketches


def _families(seed: int) -> list[np.ndarray]:
    """Sets of many sizes: families of edited copies, and sets that only quote a common passage."""
    rng = np.random.default_rng(seed)
    passage = rng.integers(0, 2**63, 40, dtype=np.uint64)
    sets = [np.array([7], np.uint64), np.array([8, 9], np.uint64)]
    for size in (3, 20, 60, 150, 700):
        base = rng.integers(0, 2**63, size, dtype=np.uint64)
        for edits in (0.02, 0.05, 0.1, 0.11, 0.12, 0.3):
            kept = base[rng.random(size) >= edits]
            sets.append(np.concatenate((kept, rng.integers(0, 2**63, int(size * edits), dtype=np.uint64))))
        sets.append(np.concatenate((passage, rng.integers(0, 2**63, size, dtype=np.uint64))))
    return [np.unique(s) for s in sets if len(s)]


def _similar(sets, percent):
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(np.intersect1d(a, sets[j]))
            if 100 * common >= percent * (len(a) + len(sets[j]) - common):
                yield j, i


def _roots(count, pairs):
    root = list(range(count))
    for a, b in pairs:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    return root


def _sketches(sets, percent):
    return parity_sketches.parity_sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), percent)


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_stay_connected(percent):
    sets = _families(percent)
    sizes = np.array([len(s) for s in sets])
    similar = list(_similar(sets, percent))
    assert len(similar) >= 10
    root = _roots(len(sets), parity_sketches.possible_links(_sketches(sets, percent), sizes, percent))
    assert all(root[a] == root[b] for a, b in similar)


def test_sets_with_only_a_passage_in_common_are_told_apart():
    rng = np.random.default_rng(5)
    passage = rng.integers(0, 2**63, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate((passage, rng.integers(0, 2**63, 150 + i, dtype=np.uint64)))) for i in range(30)]
    assert parity_sketches.possible_links(_sketches(sets, 80), np.array([len(s) for s in sets]), 80) == []


def test_between_two_sides_only_cross_pairs_count():
    sets = _families(3)
    sizes, first = np.array([len(s) for s in sets]), len(sets) // 2
    pairs = parity_sketches.possible_links(_sketches(sets, 80), sizes, 80, first)
    assert all((a < first) != (b < first) for a, b in pairs)
    root = _roots(len(sets), pairs)
    assert all(root[a] == root[b] for a, b in _similar(sets, 80) if a < first <= b)


def test_groups_are_split_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(parity_sketches, "BLOCK_SKETCHES", 4)
    sets = [s for seed in (1, 2) for s in _families(seed)[2:]]
    sketches = _sketches(sets, 80)
    members = spark.createDataFrame([(i, 5, i, len(s)) for i, s in enumerate(sets)] + [(900, 6, 900, 10), (901, 6, 901, 90)], "set_key long, group long, text_key long, n_shingles long")
    sketched = spark.createDataFrame([(i, bytearray(s)) for i, s in enumerate(sketches)], "text_key long, sketch binary")
    group = {r.set_key: r.group for r in parity_sketches.split_groups(members, sketched.union(sketched), 80, most_sets=10).collect()}
    assert group[900] == group[901] == 6  # small groups stay as they are
    similar = list(_similar(sets, 80))
    assert similar and all(group[a] == group[b] for a, b in similar)
    assert len(set(group.values())) > 5
    empty = parity_sketches.split_groups(members.limit(0), sketched, 80)
    assert empty.columns == members.columns and empty.isEmpty()
