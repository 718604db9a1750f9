"""Fingerprints and groups against comparing all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import xxhash

from duka.llm.simhash import close_links, fingerprint, group_near_copies, keep_one_of_each_group


def _plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
    words = [w for line in words.replace("\t", " ").replace("\r", " ").split("\n") for w in line.split(" ") if w]
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    ones = Counter(b for r in runs for b in range(64) if xxhash.xxh64_intdigest(r.encode(), 42) >> b & 1)
    return sum(1 << b for b, n in ones.items() if 2 * n > len(runs))


def _components(prints: list[int], bound: int = 3) -> list[int]:
    group = [*range(len(prints))]
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= bound and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def _near(random_: random.Random, centre: int, flips: int) -> int:
    for bit in random_.sample(range(64), flips):
        centre ^= 1 << bit
    return centre


def test_fingerprint_is_the_majority_of_shingle_hashes(texts):
    for text in texts:
        assert fingerprint(text) == _plain_fingerprint(text), text


def test_links_connect_what_all_close_pairs_connect():
    r = random.Random(5)
    for spread in (1, 3, 6, 9):
        centres = [r.getrandbits(64) for _ in range(4)]
        prints = [*{_near(r, centre, r.randint(0, spread)) for centre in centres for _ in range(60)}]
        links = close_links(np.array(prints, np.uint64), 3)
        assert all((prints[a] ^ prints[b]).bit_count() <= 3 for a, b in links)
        group = [*range(len(prints))]
        for a, b in links:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
        pairs = lambda g: {(i, j) for i in range(len(g)) for j in range(i) if g[i] == g[j]}
        assert pairs(group) == pairs(_components(prints))


def test_groups_match_all_pairs(spark, texts):
    r = random.Random(2)
    base = [" ".join(r.choices(["sun", "moon", "star", "sky", "sea", "sand", "wind", "rain"], k=120)) for _ in range(12)]
    made = [*texts, *base]
    for text in base:
        words = text.split()
        for _ in range(6):
            words[r.randrange(len(words))] = "cloud"
            made.append(" ".join(words))
    df = spark.createDataFrame([*enumerate(made)], "doc_id long, text string").repartition(4)
    got = {x.doc_id: x for x in group_near_copies(df).collect()}
    prints = [_plain_fingerprint(t) for t in made]
    assert [got[i].fingerprint % (1 << 64) for i in range(len(made))] == prints
    assert [got[i].component_id for i in range(len(made))] == _components(prints)
    kept = keep_one_of_each_group(df.selectExpr("*", "1 as component", "2 as fingerprint"))
    assert sorted(x.doc_id for x in kept.collect()) == sorted({*_components(prints)})
    assert kept.columns == ["doc_id", "text", "component", "fingerprint"]


def test_no_documents(spark):
    assert group_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
