"""Group documents whose sets of word shingles are alike, by MinHash signatures.

One hash function gives every shingle a number, and many others derived from it each
pick one shingle of a set, the one with the least value.  Two sets pick the same one as
often as they are alike.  A document's signature is one byte of each pick.  Inverted lists
lead to all alike documents:

* Signatures are cut into bands of five picks, and documents with an equal band share a
  list.  There are so many bands that two sets which are just alike enough have an equal
  one in all but one of two million cases.  Documents with little in common hardly ever do.
* Sets of at most 32 shingles are listed under their rarest ones instead, so many that two
  alike sets certainly share a list.
* Every member of a list is compared with the list's first.  Signatures estimate how alike
  the sets are, and only likely pairs are compared by their whole sets.  This joins up
  nearly all copies, in as many comparisons as lists have members.
* What is left are lists whose members aren't all in one group yet.  There, members of
  different groups are compared in blocks of bounded size: first by their signatures, then,
  where these allow it, by their whole sets.

Documents with equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from math import ceil, comb, log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from duka.llm.bitmaps import bitmap_of, has, spread
from duka.llm.word_codes import code_words, slices
from duka.operators.components import connected_components
from duka.operators.durable import freeze
from duka.sources.tables import read_table

SHORT = 32  # shingles of a set that is listed and compared as a whole
_BAND = 5  # picks that make up a band
_MISSED = 5e-7  # how often sets that are just alike enough may share no band, or too few picks
_BLOCK = 500_000  # shingles that are compared at once
_MOST_COUNTED = 4_000_000  # pairs, or shared shingles, counted at once
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles.

    A to Z are lower-cased.  A text with fewer words than a shingle is one shingle; without
    words it has none.
    """
    codes, offsets, words = code_words(pc.ascii_lower(texts))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[codes]
    runs = hashes
    for i in range(1, shingle):
        runs = spread(runs[:-1] * _STEP + hashes[i:])
    sets = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= shingle:
            found = np.unique(runs[start : end - shingle + 1].view(np.int64))
        elif end > start:
            found = np.array([xxhash.xxh3_64_intdigest(hashes[start:end].tobytes(), seed=1)], np.uint64).view(np.int64)
        else:
            found = np.zeros(0, np.int64)
        sets.append(found)
    return sets


def _digests(sets: list[np.ndarray]) -> list[pa.Array]:
    """128 bits that identify each set, as two columns."""
    halves = np.array([divmod(xxhash.xxh3_128_intdigest(s.tobytes()), 1 << 64) for s in sets], np.uint64).reshape(-1, 2)
    return [pa.array(halves[:, i].view(np.int64)) for i in range(2)]


def _bands(percent: int) -> int:
    """How many bands it takes so that two sets, just alike enough, have an equal one."""
    equal = (percent / 100) ** _BAND
    return ceil(log(_MISSED) / log(1 - equal)) if equal < 1 else 1


@cache
def _factors(picks: int) -> np.ndarray:
    """An odd number for each hash function: the number of a shingle times it is that function's value."""
    factors = (spread(np.arange(1, picks + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    return factors[:, None]


def signature(found: np.ndarray, picks: int) -> bytes:
    """One byte of each shingle that ``picks`` hash functions pick from a set."""
    numbers = (found.view(np.uint64) >> np.uint64(32)).astype(np.uint32)
    least = np.full(picks, 2**32 - 1, np.uint32)
    for start in range(0, len(numbers), 512):
        np.minimum(least, (_factors(picks) * numbers[start : start + 512]).min(axis=1), out=least)
    return least.astype(np.uint8).tobytes()


def _sketches(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """key, text_hash, n, set_a, set_b of every row, with ``whole`` for short sets and ``signature`` for those that longer ones may be like."""
    picks = _BAND * _bands(percent)

    def run(batches):
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), shingle)
            whole = pa.array([s if len(s) <= SHORT else None for s in sets], pa.list_(pa.int64()))
            signatures = pa.array([signature(s, picks) if 100 * len(s) > SHORT * percent else None for s in sets], pa.binary())
            columns = [batch.column("key"), batch.column("text_hash"), pa.array([*map(len, sets)], pa.int64()), *_digests(sets), whole, signatures]
            yield pa.RecordBatch.from_arrays(columns, ["key", "text_hash", "n", "set_a", "set_b", "whole", "signature"])

    more = {"n": "bigint", "set_a": "bigint", "set_b": "bigint", "whole": "array<bigint>", "signature": "binary"}
    schema = docs.select("key", "text_hash", *[F.lit(None).cast(kind).alias(name) for name, kind in more.items()]).schema
    return docs.select("key", "text_hash", "text").mapInArrow(run, schema)


def _whole_sets(docs: DataFrame, sets: DataFrame, nodes: DataFrame, shingle: int) -> DataFrame:
    """(node, shingles) of some of the ``sets``, made again from their texts and written once.

    A bitmap of fixed size tells which texts to look at; a text too many does no harm.
    """
    wanted = freeze(sets.select("node", "set_a", "set_b", "text_hash").join(nodes.distinct(), "node", "left_semi"), "wanted-sets")
    bits = docs.sparkSession.sparkContext.broadcast(bitmap_of(wanted.select(F.col("text_hash").alias("hash"))))

    def run(batches):
        for batch in slices(batches, "text"):
            looked = has(bits.value, batch.column("text_hash").to_numpy().view(np.uint64))
            found = shingle_sets(batch.column("text").filter(pa.array(looked)), shingle)
            yield pa.RecordBatch.from_arrays([*_digests(found), pa.array([s.tobytes() for s in found], pa.binary())], ["set_a", "set_b", "shingles"])

    found = docs.select("text_hash", "text").mapInArrow(run, "set_a long, set_b long, shingles binary")
    return freeze(found.join(wanted, ["set_a", "set_b"]).select("node", "shingles").dropDuplicates(["node"]), "whole-sets")


def _surely_shared(percent: int) -> int:
    """How many picks the signatures of two sets, just alike enough, share in all but one of two million cases."""
    p, chance, picks = percent / 100, 0.0, _BAND * _bands(percent)
    for n in range(picks + 1):
        chance += comb(picks, n) * p**n * (1 - p) ** (picks - n)
        if chance > _MISSED:
            return n
    return picks


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """(node, value): so many of the rarest shingles of each short set that alike sets share one."""
    values = sets.filter("whole IS NOT NULL").select("node", "n", F.explode("whole").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("documents")).filter("documents > 1")
    own = values.join(shared, "value").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("documents", "value"))).alias("own"))
    # Shingles that no other short set has are the rarest, and take up places.
    places = F.size("own") - F.ceil(F.col("n") * percent / 100) + 1
    return own.select("node", F.explode(F.slice("own.value", 1, F.greatest(F.lit(0), places).cast("int"))).alias("value"))


def _lists(sets: DataFrame, percent: int) -> DataFrame:
    """(value, node, first): inverted lists of rare shingles and of bands, each set of members once."""
    band = lambda i: F.xxhash64(F.substr("signature", i * _BAND + 1, F.lit(_BAND)), i)
    bands = F.transform(F.sequence(F.lit(0), F.lit(_bands(percent) - 1)), band)
    banded = sets.filter("signature IS NOT NULL").select("node", F.explode(bands).alias("value"))
    # Bands have odd numbers and shingles even ones, so they never share a list.
    lists = banded.withColumn("value", F.col("value").bitwiseOR(F.lit(1).cast("bigint"))).unionByName(
        _rarest(sets, percent).withColumn("value", F.col("value").bitwiseAND(F.lit(-2).cast("bigint"))).distinct()
    )
    lists = freeze(lists, "all-lists")
    # Nearly all bands have one document only.
    several = lists.groupBy("value").agg(F.count("*").alias("members")).filter("members > 1")
    lists = freeze(lists.join(several.select("value"), "value"), "shared-lists")
    members = lists.groupBy("value").agg(
        F.count("*").alias("members"), F.min("node").alias("first"),
        F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"),
    )
    once = members.groupBy("members", "first", "x", "y").agg(F.min("value").alias("value"))
    return lists.join(once.select("value", "first"), "value")


@F.pandas_udf(IntegerType())
def _same_picks(left: pd.Series, right: pd.Series) -> pd.Series:
    count = lambda a, b: np.count_nonzero(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)) if a and b else 0
    return pd.Series([*map(count, left, right)], dtype="int32")


def _likely(percent: int) -> Column:
    """Whether a set and the ``other`` may be alike enough."""
    sizes = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    both = F.size(F.array_intersect("whole", "other_whole"))
    short = F.col("whole").isNotNull() & F.col("other_whole").isNotNull()
    return sizes & F.when(short, both * 100 >= (F.col("n") + F.col("m") - both) * percent).otherwise(F.col("same") >= _surely_shared(percent))


def _alike(percent: int):
    @F.pandas_udf("boolean")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, np.int64), np.frombuffer(b, np.int64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * both >= percent * (len(a) + len(b) - both))
        return pd.Series(found, dtype=bool)

    return of


def count_shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set on the left shares with each on the right."""
    values = np.concatenate(right)
    owners = np.repeat(np.arange(len(right)), [*map(len, right)])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    shared = np.zeros((len(left), len(right)), np.int32)
    for i, own in enumerate(left):
        begin, end = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        sizes = end - begin
        places = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        shared[i] = np.bincount(owners[places], minlength=len(right))
    return shared


def pairs_between_groups(
    sets: list[np.ndarray], groups: np.ndarray, left: np.ndarray, right: np.ndarray, alike: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Pairs (i, j) of a ``left`` and a ``right`` set from different groups that are alike.

    ``alike`` tells it from the places of both and the number of elements they share.
    """
    # Members of the largest group needn't be compared with each other.
    names, sizes = np.unique(groups, return_counts=True)
    strays = np.flatnonzero(left & (groups != names[sizes.argmax()])) if right.all() else np.flatnonzero(left)
    others = np.flatnonzero(right)
    found = [np.zeros((0, 2), np.int64)]
    step = max(1, _MOST_COUNTED // max(1, len(others)))
    for start in range(0, len(strays) if len(others) else 0, step):
        some = strays[start : start + step]
        shared = count_shared([sets[i] for i in some], [sets[i] for i in others])
        rows, columns = np.nonzero(alike(some[:, None], others[None, :], shared) & (groups[some][:, None] != groups[others][None, :]))
        found.append(np.column_stack([some[rows], others[columns]]))
    return np.concatenate(found)


def _for_each_list(compare: Callable[[pd.DataFrame], pd.DataFrame]):
    """Apply ``compare`` to each run of rows with one value, i and j; most have few rows, too few for a call by Spark."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = rows[["value", "i", "j"]].to_numpy()
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)]
            held = rows.iloc[starts[-1] :]
            found = [r for a, b in zip(starts[:-1], starts[1:]) if len(r := compare(rows.iloc[a:b]))]
            if found:
                yield pd.concat(found)
        if held is not None and len(held):
            yield compare(held)

    return run


def _in_blocks(members: DataFrame, size: Column, compare: Callable, schema: str) -> DataFrame:
    """Apply ``compare`` to the members of each list, ``value``, so that any two meet.

    A list that is too large for one task is cut into blocks, and each two blocks are
    compared in a task of their own.
    """
    lists = members.groupBy("value").agg(F.ceil(F.sum(size) / _BLOCK).alias("blocks"))
    members = members.join(lists, "value").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    meets = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    meets = meets.withColumns({
        "i": F.least("block", "other"), "j": F.greatest("block", "other"),
        "left": F.col("block") <= F.col("other"), "right": F.col("block") >= F.col("other"),
    })
    meets = meets.drop("blocks", "block", "other")
    return meets.repartition("value", "i", "j").sortWithinPartitions("value", "i", "j").mapInPandas(_for_each_list(compare), schema)


def _plausible(percent: int):
    """Members of a list whose signatures, or whole short sets, allow that they are alike to one of another group."""
    surely = _surely_shared(percent)

    def of(rows: pd.DataFrame) -> pd.DataFrame:
        n, whole = rows["n"].to_numpy(), rows["whole"].notna().all()
        if whole:
            sets = [*rows["whole"]]
        else:
            sets = [np.frombuffer(s, np.uint8) + 256 * np.arange(len(s)) for s in rows["signature"]]

        def alike(i, j, shared):
            sizes = 100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j])
            return sizes & (100 * shared >= percent * (n[i] + n[j] - shared) if whole else shared >= surely)

        masks = rows["left"].to_numpy(bool), rows["right"].to_numpy(bool)
        found = np.unique(pairs_between_groups(sets, rows["component"].to_numpy(), *masks, alike))
        return rows.iloc[found][["value", "node", "component", "n"]]

    return of


def _linked(percent: int):
    """Links between members of a list, by their whole sets."""

    def of(rows: pd.DataFrame) -> pd.DataFrame:
        sets, groups, nodes = [np.frombuffer(s, np.int64) for s in rows["shingles"]], rows["component"].to_numpy(), rows["node"].to_numpy()
        n = np.array([*map(len, sets)])
        masks = rows["left"].to_numpy(bool), rows["right"].to_numpy(bool)
        found = pairs_between_groups(sets, groups, *masks, lambda i, j, shared: 100 * shared >= percent * (n[i] + n[j] - shared))
        # One link from a document to a group is enough.
        links = pd.DataFrame({"a": nodes[found[:, 0]], "b": nodes[found[:, 1]], "group": groups[found[:, 1]]})
        return links.drop_duplicates(["a", "group"])[["a", "b"]]

    return of


def _rest(lists: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(value, node, component, n): members of lists that may be alike to another member that isn't in their group yet."""
    members = lists.select("value", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = members.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
    members = members.join(mixed.filter("low <> high AND members > 2").select("value"), "value").join(sets.select("node", "n", "whole", "signature"), "node")
    size = F.coalesce(F.length("signature"), F.size("whole"))
    found = _in_blocks(members, size, _plausible(percent), "value long, node long, component long, n long")
    return found.distinct()


def group_alike(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``key``, n_shingles, component_id.

    Two documents are linked if the shingles that both have are at least ``percent`` of
    those that either has; a group is all that links connect, and component_id the
    smallest key in it.  Documents without words have no shingles and are linked to
    nothing.  Null texts count as empty.  Rows that repeat a key each get a row, and null
    keys only name a group that has no other.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    rows = freeze(_sketches(docs, shingle, percent), "sketches")
    numbered = rows.filter("n > 0").withColumn("row", F.monotonically_increasing_id())
    sets = numbered.groupBy("set_a", "set_b").agg(
        F.min("row").alias("node"), F.min("key").alias("first_key"),
        F.min_by(F.struct("n", "text_hash", "whole", "signature"), "row").alias("own"),
    )
    sets = freeze(sets.select("set_a", "set_b", "node", "first_key", "own.*"), "distinct-sets")

    lists = freeze(_lists(sets, percent), "lists")
    stars = lists.filter("node <> first").select("node", "first").distinct()
    one = sets.select("node", "n", "whole", "signature")
    other = one.toDF("first", "m", "other_whole", "other_signature")
    pairs = stars.join(one, "node").join(other, "first").withColumn("same", _same_picks("signature", "other_signature"))
    likely = freeze(pairs.filter(_likely(percent)).select("node", "first"), "likely-pairs")

    whole = _whole_sets(docs, sets, likely.select("node").union(likely.select("first")), shingle)
    pairs = likely.join(whole, "node").join(whole.select(F.col("node").alias("first"), F.col("shingles").alias("others")), "first")
    links = freeze(pairs.filter(_alike(percent)("shingles", "others")).select(F.col("node").alias("a"), F.col("first").alias("b")), "links")
    groups = freeze(connected_components(links), "groups")

    rest = freeze(_rest(lists, groups, sets, percent), "rest")
    members = rest.join(_whole_sets(docs, sets, rest.select("node"), shingle), "node")
    more = _in_blocks(members, F.col("n"), _linked(percent), "a long, b long")
    groups = connected_components(links.unionByName(freeze(more, "links-of-rest")))

    members = sets.select("set_a", "set_b", "node", "first_key").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = freeze(members, "members")
    least = members.groupBy("component").agg(F.min("first_key").alias("component_id"))
    ids = members.join(least, "component").select("set_a", "set_b", "component_id")
    found = rows.select("key", "n", "set_a", "set_b").join(ids, ["set_a", "set_b"], "left")
    return found.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))


def alike_documents_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents by their pairs of neighbouring words, and which document of each group to keep."""
    found = group_alike(read_table(spark, tables_dir, "documents"), shingle=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
