"""One-permutation MinHash against true similarities and all pairs, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from faregate.llm import minhash_dedup, ngram_join, set_links
from faregate.llm.text_arrays import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def classes(rows, n, percent):
    """Brute force: the smallest id that each id reaches by links."""
    sets = {i: shingles(t, n) for i, t in rows}
    root = {i: i for i in sets}
    links = [(i, j) for i, a in sets.items() for j, b in sets.items() if i < j and a and b and 100 * len(a & b) >= percent * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(root[i], root[j])
            changed |= root[i] != root[j]
            root[i] = root[j] = low
    return {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.fixture(scope="module")
def texts():
    """Random texts with families of edited copies whose members are near 80 % alike, and odd texts."""
    rng, out = random.Random(8), []
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(1, 5)))
    for size, copies in [(3, 4), (8, 10), (20, 15), (60, 40), (200, 60), (900, 12)] + [(rng.randint(1, 80), 0) for _ in range(60)]:
        base = [word() for _ in range(size)]
        out.append(" ".join(base))
        for _ in range(copies):
            near = list(base)
            for _ in range(rng.randint(0, 1 + size // 16)):
                near[rng.randrange(size)] = word()
            out.append(" ".join(near))
    rng.shuffle(out)
    return out + [None, "", " \n", "one", "ONE", "one", "😀 é", "x" * 200_000, "a b " * 20_000]


@pytest.mark.parametrize("block_sets", [512, 5])
@pytest.mark.parametrize("run", ["minhash", "partition signatures"])
def test_classes_match_all_pairs(spark, texts, run, block_sets, monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK_SETS", block_sets)
    rows = list(enumerate(texts))
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string").repartition(4)
    if run == "minhash":
        got, want = minhash_dedup.near_duplicates(frame, n=2), classes(rows, 2, 80)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got.collect())
    else:
        got, want = ngram_join.similarity_classes(frame, n=2, percent=80), classes(rows, 2, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == want


@pytest.mark.parametrize("size", [5, 40, 300, 3000])
def test_bins_agree_as_often_as_sets_are_alike(size):
    rng, agree = np.random.default_rng(size), []
    for _ in range(60):
        common, other = max(1, size * 8 // 10), size - size * 8 // 10
        h = mix(rng.integers(1, 1 << 60, common + other, dtype=np.uint64))
        minima = minhash_dedup.bin_minima(np.concatenate([h, h[:common]]), np.array([0, len(h), len(h) + common]))
        agree.append((minima[0] == minima[1]).mean())
    assert abs(np.mean(agree) - 0.8) < 0.03


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(2, "same words here"), (2, "same words here"), (None, "same words here"), (1, "same words here"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = minhash_dedup.near_duplicates(frame).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == Counter(
        [(2, 1, 1, False), (2, 1, 1, False), (None, 1, 1, True), (1, 1, 1, True), (None, 0, None, True)]
    )
    assert minhash_dedup.near_duplicates(frame.limit(0)).count() == 0
