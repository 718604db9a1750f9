"""Groups of alike documents against comparing all pairs.  All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from duka.llm.minhash import _lists, _sketches, count_shared, group_alike, pairs_between_groups, signature


def by_all_pairs(rows, shingle: int, percent: int) -> list[tuple]:
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {" ".join(words[i : i + shingle]) for i in range(len(words) - shingle + 1)}
        sets.append(runs or ({" ".join(words)} if words else set()))
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), key), key)
    return sorted((key, len(sets[i]), least[find(i)] if sets[i] else key) for i, (key, _) in enumerate(rows))


def made_up_texts() -> list[tuple]:
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "Of", "and", "in"]) if rng.random() < 0.4 else f"w{rng.randrange(900)}"
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "é\x1cü É\x1cü"), (7, "x " * 9000)]
    for size in (3, 6, 12, 30, 80, 300, 2000):
        for _ in range(6):
            base = [word() for _ in range(size)]
            for _ in range(8):
                rows.append((len(rows), rng.choice([" ", "\n"]).join(word() if rng.random() < 0.04 else w for w in base)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("shingle", [1, 2, 5])
def test_matches_comparing_all_pairs(spark, shingle):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, node int, n int").repartition(3)
    got = sorted(map(tuple, group_alike(docs, shingle=shingle).collect()))
    assert got == by_all_pairs(rows, shingle, 80)
    assert len({r[2] for r in got}) < len(rows) - 50


def test_repeated_and_missing_keys(spark):
    rows = [(7, "a b c"), (7, "d e f"), (None, "a b c"), (None, "g h i"), (3, "d e f")]
    got = group_alike(spark.createDataFrame(rows, "doc_id long, text string"), shingle=2).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(7, 2, 7), (7, 2, 3), (None, 2, 7), (None, 2, None), (3, 2, 3)], key=repr)


def test_no_documents(spark):
    assert group_alike(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_shared_elements_are_counted():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 60, n)) for n in (1, 5, 40, 40, 200, 0)]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert count_shared(sets, sets).tolist() == expected


def test_pairs_of_different_groups():
    sets = [np.arange(i, i + 20) for i in range(12)]
    groups, everything = np.array([0] * 6 + [*range(1, 7)]), np.ones(12, bool)
    found = pairs_between_groups(sets, groups, everything, everything, lambda i, j, shared: shared >= 18)
    pairs = {(i, j) for i in range(12) for j in range(12) if abs(i - j) <= 2 and groups[i] != groups[j]}
    assert {frozenset(p) for p in found.tolist()} == {frozenset(p) for p in pairs}


def test_signatures_agree_as_often_as_sets_are_alike():
    rng = np.random.default_rng(4)
    for shared in (0, 500, 900):
        numbers = rng.integers(-(2**63), 2**63, 2000 - shared)
        a, b = (np.frombuffer(signature(np.sort(s), 5000), np.uint8) for s in (numbers[:1000], numbers[-1000:]))
        assert abs((a == b).mean() - shared / (2000 - shared)) < 0.04


def test_common_shingles_alone_bring_no_documents_together(spark):
    """Texts whose word pairs nearly all occur elsewhere too, but that aren't alike, don't meet in lists."""
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(150)}" for _ in range(160)) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(texts)], "key long, text string").withColumn("text_hash", F.xxhash64("text"))
    sets = _sketches(docs, 2, 80).withColumn("node", F.col("key"))
    assert _lists(sets, 80).count() < 40
