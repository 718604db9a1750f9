"""Group near-copies by 64-bit SimHash fingerprints, using tables of distances to pivots.

Two documents are linked if their fingerprints differ in few bits, and a group is all
that links connect.  Candidates come from exact keys: a fingerprint has six blocks of
bits, and two that differ in at most three bits agree on at least three whole blocks, so
every close pair shares one of the twenty keys made of three blocks.  A key with very many
fingerprints is made narrower: the bits it leaves open are cut into four parts, and a
close pair agrees on at least one of them too.

The distinct fingerprints that share a key are compared through pivots.  The first is
any fingerprint of the set.  Its distances to all others are one row of the table; those
within the bound are linked to it at once, and the next pivot is one that has no link
yet.  So a dense set of near-copies takes a few pivots, not all its pairs.  By the triangle
inequality two fingerprints within the bound have distances to any pivot that differ by
no more than the bound, so the table discards nearly all other pairs and only survivors
are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duka.operators.components import connected_components
from duka.operators.durable import freeze
from duka.sources.tables import read_table

_BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))  # first bit and width
_MOST_COMPARED = 4_000_000  # pairs compared at once, to bound memory
_CROWDED = 50_000  # fingerprints with one key, beyond which the key is made narrower


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority of the bits of the hashes of all word shingles; 0 for a text without words.

    A to Z are lower-cased.  Words are runs of characters other than ASCII white space; a
    text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(shingle: int):
    @F.pandas_udf("long")
    def of(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in columns:
            found = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
            yield pd.Series(found.view(np.int64))

    return of


def _block_keys(print_: Column) -> Column:
    """The twenty keys of a fingerprint, each naming its three blocks and holding their bits."""
    keys = []
    for number, blocks in enumerate(combinations(_BLOCKS, 3)):
        mask = sum(((1 << width) - 1) << first for first, width in blocks)
        mask -= (mask >> 63) << 64  # as a signed number
        keys.append(F.struct(F.lit(number).alias("table"), print_.bitwiseAND(F.lit(mask)).alias("bits")))
    return F.array(*keys)


def _open_parts() -> list[int]:
    """For each key, in the order of ``_block_keys``, four masks of the bits that it leaves open."""
    masks = []
    for blocks in combinations(_BLOCKS, 3):
        bits = [first + i for first, width in _BLOCKS if (first, width) not in blocks for i in range(width)]
        for part in range(4):
            mask = sum(1 << bit for bit in bits[part::4])
            masks.append(mask - ((mask >> 63) << 64))
    return masks


def _narrower(crowded: DataFrame) -> DataFrame:
    """The rows of crowded keys under four narrower keys each."""
    parts = crowded.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(3))))
    mask = F.get(F.array(*map(F.lit, _open_parts())), 4 * F.col("table") + F.col("part"))
    return parts.select("print", "table", "bits", "part", F.col("print").bitwiseAND(mask).alias("more"))


def close_links(prints: np.ndarray, bound: int) -> list[tuple[int, int]]:
    """Pairs within ``bound`` bits that connect all that close pairs connect (not all such pairs).

    ``prints`` are distinct unsigned 64-bit numbers.
    """
    n = len(prints)
    group = np.full(n, -1)
    pivots, table, links = [], [], []
    while (free := np.flatnonzero(group < 0)).size:
        pivot = free[0]
        away = np.bitwise_count(prints ^ prints[pivot])
        near = free[away[free] <= bound]
        group[near] = len(pivots)
        links += [(int(pivot), int(i)) for i in near if i != pivot]
        pivots.append(pivot)
        table.append(away)
    # Each group holds together; now find what links it to later ones.
    root = np.arange(len(pivots))
    for g, away in enumerate(table):
        inside = np.flatnonzero(group == g)
        near = np.flatnonzero((group > g) & (away <= 2 * bound))
        near = near[root[group[near]] != root[g]]
        for start in range(0, len(near), max(1, _MOST_COMPARED // len(inside))):
            some = near[start : start + max(1, _MOST_COMPARED // len(inside))]
            left, right = np.meshgrid(inside, some, indexing="ij")
            left, right = left.ravel(), right.ravel()
            for other in table[: 8]:  # a few coordinates discard nearly all pairs
                fits = np.abs(other[left].astype(np.int16) - other[right]) <= bound
                left, right = left[fits], right[fits]
            close = np.bitwise_count(prints[left] ^ prints[right]) <= bound
            left, right = left[close], right[close]
            _, first = np.unique(group[right], return_index=True)
            for i in first:
                a, b = root[g], root[group[right[i]]]
                if a != b:
                    links.append((int(left[i]), int(right[i])))
                    root[root == b] = a
    return links


def _links_in_key(bound: int):
    def of(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["print"].to_numpy()
        found = np.array(close_links(prints.view(np.uint64), bound), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": prints[found[:, 0]], "b": prints[found[:, 1]]})

    return of


def group_near_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3, crowded: int = _CROWDED
) -> DataFrame:
    """One row per document: key, fingerprint (signed 64-bit), component_id.

    component_id is the smallest key in the document's group.  Documents with equal
    fingerprints, such as all that have no words, share a group.  ``max_bits`` is 3 at
    most.  Null texts count as empty; rows that repeat a key each get a row.
    """
    rows = _grouped(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), shingle, max_bits, crowded)
    return rows.select(F.col("key").alias(key), "fingerprint", F.col("first.key").alias("component_id"))


def _grouped(docs: DataFrame, shingle: int, max_bits: int, crowded: int = _CROWDED) -> DataFrame:
    """key, own, fingerprint and first of each row: own tells apart texts that share a key, first is its group's least key and own."""
    if max_bits > 3:
        raise ValueError("six blocks find all pairs of up to three differing bits")
    prints = docs.select("key", F.xxhash64("text").alias("own"), _fingerprints(shingle)(F.col("text")).alias("fingerprint"))
    prints = freeze(prints, "fingerprints")
    first = F.min(F.struct(F.col("key").isNull().alias("missing"), "key", "own")).alias("first_key")
    distinct = prints.groupBy(F.col("fingerprint").alias("print")).agg(first)
    distinct = freeze(distinct, "distinct-fingerprints")
    keyed = distinct.select("print", F.explode(_block_keys(F.col("print"))).alias("k")).select("print", "k.*")
    shared = keyed.groupBy("table", "bits").agg(F.count("*").alias("n")).filter("n > 1")
    shared = keyed.join(shared, ["table", "bits"])
    usual = shared.filter(F.col("n") <= crowded).select("print", "table", "bits", F.lit(-1).alias("part"), F.lit(0).cast("bigint").alias("more"))
    keys = usual.unionByName(_narrower(shared.filter(F.col("n") > crowded)))
    links = keys.groupBy("table", "bits", "part", "more").applyInPandas(_links_in_key(max_bits), "a long, b long")
    found = connected_components(freeze(links.distinct(), "links")).withColumnRenamed("node", "print")
    members = distinct.join(found, "print", "left").withColumn("component", F.coalesce("component", "print"))
    members = freeze(members, "members")
    least = members.groupBy("component").agg(F.min("first_key").alias("first"))
    ids = members.join(least, "component").select(F.col("print").alias("fingerprint"), "first")
    return prints.join(ids, "fingerprint")


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents whose key is the smallest of their group of near-copies, with all columns.

    Null keys come last.  Documents that share a key are told apart by their texts; rows
    that are equal in both stay or go together.
    """
    groups = _grouped(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), shingle, max_bits)
    same = F.col("key").eqNullSafe(F.col("first.key")) & (F.col("own") == F.col("first.own"))
    dropped = groups.filter(~same).select(F.col("key").alias("_key"), F.col("own").alias("_own"))
    return docs.join(dropped, F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_own")), "left_anti")


def near_copies_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-copies among all documents: fingerprint in hexadecimal and smallest doc_id reachable."""
    found = group_near_copies(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
