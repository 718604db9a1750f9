"""Exact copies against grouping in plain Python."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from duka.llm.exact_dedup import golomb_decode, golomb_encode, mark_exact_copies, suspect_keys


@pytest.mark.parametrize("numbers", [[], [0], [5], [0, 0, 1, 7, 7], [*range(100)], [1 << 47, (1 << 48) - 1]])
def test_golomb_round_trip(numbers):
    code, width = golomb_encode(np.array(numbers, np.int64))
    assert golomb_decode(code, width, len(numbers)).tolist() == numbers


def test_sorted_hashes_take_fewer_bits_than_they_have():
    hashes = np.sort(np.random.default_rng(1).integers(0, 1 << 48, 10_000))
    code, width = golomb_encode(hashes)
    assert (golomb_decode(code, width, len(hashes)) == hashes).all()
    assert len(code) < 5 * len(hashes)


def test_copies_are_marked_as_grouping_marks_them(spark, texts):
    made = [*enumerate(texts), *((100 + i, "hot") for i in range(300)), (None, "hot"), (None, "alone"), (7, "repeated key")]
    df = spark.createDataFrame(made, "doc_id long, text string").selectExpr("*", "1 as keep")
    groups: dict[str, list] = {}
    for key, text in made:
        groups.setdefault(text or "", []).append(key)
    expected = []
    for key, text in made:
        own = groups[text or ""]
        keep = max((k for k in own if k is not None), default=None)
        expected.append((key, keep, len(own), key == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    got = [tuple(r) for r in mark_exact_copies(df.repartition(5)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_equal_hashes_of_different_texts_are_only_suspects(spark):
    rows = spark.createDataFrame([(1, 5), (2, 5), (3, 9), (4, (1 << 48) - 1)], "key long, hash long").repartition(3)
    assert sorted(r.key for r in suspect_keys(rows).collect()) == [1, 2]
    assert sorted(r.key for r in suspect_keys(rows, rows_per_owner=1).collect()) == [1, 2]


def test_many_owners_find_the_same_suspects(spark):
    rows = spark.range(2000).selectExpr("id AS key", "shiftrightunsigned(xxhash64(id % 1500), 16) AS hash")
    found = sorted(r.key for r in suspect_keys(rows, rows_per_owner=100).collect())
    assert found == [*range(500), *range(1500, 2000)]


def test_no_documents(spark):
    assert mark_exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
