"""Collocations against counting every phrase.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from duka.llm.bitmaps import bitmap_of, has
from duka.llm.phrases import _mine, _reported, _runs, _shards, find_collocations


def by_counting_all(rows, support: int, most: int = 2000) -> list[tuple]:
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            found = [w for w in re.split("[ \t]", piece) if w]
            words[lang] += len(found)
            for n in range(1, 5):
                counts.update((lang, tuple(found[i : i + n])) for i in range(len(found) - n + 1))
    frequent = {k: f for k, f in counts.items() if f >= support and len(k[1]) > 1}
    within = Counter()
    for (lang, p), f in frequent.items():
        for n in range(2, len(p)):
            for i in range(len(p) - n + 1):
                within[lang, p[i : i + n]] = max(within[lang, p[i : i + n]], f)
    result = defaultdict(list)
    for (lang, p), a in frequent.items():
        if 100 * within[lang, p] < 80 * a:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            result[lang].append((-score, -a, " ".join(p).encode(), l, r))
    return [
        (lang, rank, p.decode(), -a, l, r, words[lang], -score)
        for lang, found in result.items() for rank, (score, a, p, l, r) in enumerate(sorted(found)[:most], 1)
    ]


def made_up_texts() -> list[tuple]:
    rng = random.Random(3)
    common = ["the", "Of", "and", "New", "York", "é", "in", "a\x1cb", "10%"]
    rows = [(None, None), ("en", ""), ("en", " \t\n"), ("", "one"), ("en", "new york " * 300), ("en", "New York. new, York")]
    for i in range(600):
        words = [rng.choice(common) if rng.random() < 0.8 else f"w{rng.randrange(500)}" for _ in range(rng.randrange(60))]
        rows.append((rng.choice(["en", "en", "de", None]), "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b"]) for w in words)))
    return rows


@pytest.mark.parametrize("shard_bytes", [16_000_000, 5_000])
def test_matches_counting_all_phrases(spark, shard_bytes):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "lang string, text string, f int, hash int, total int").repartition(3)
    got = sorted(map(tuple, find_collocations(docs, support=12, shard_bytes=shard_bytes).collect()))
    assert got == sorted(by_counting_all(rows, 12))
    assert {r[0] for r in got} == {"en", "de", "und"}


def test_keeps_the_best_only(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = sorted(map(tuple, find_collocations(docs, support=12, most=5).collect()))
    assert got == sorted(by_counting_all(rows, 12, 5))


def test_nothing_to_find(spark):
    for rows in ([], [("en", "too few words")]):
        assert find_collocations(spark.createDataFrame(rows, "lang string, text string")).collect() == []


def test_mined_runs_travel_packed(spark):
    """A shard sends one row for all the runs it finds, not a row for each, and no frequent run is lost."""
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(200)}" for _ in range(200)) + " new york" for _ in range(100)]
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").repartition(4)
    every = [spark.sparkContext.broadcast(np.full(1 << 20, 2**64 - 1, np.uint64))]
    found = _reported(docs, every, 100 * 202, 40, 16_000_000)
    assert found.count() == 4
    frequent = _mine(docs, every, 100 * 202, 40, 16_000_000)
    assert frequent.columns == ["hash"]
    shard = next(_shards(iter([pa.RecordBatch.from_pydict({"lang": ["en"], "text": ["new york"]})]), 1))
    (_, _, wanted), = _runs(shard, [every[0].value], 2)
    assert has(bitmap_of(frequent), wanted).all() and frequent.count() < 1000
