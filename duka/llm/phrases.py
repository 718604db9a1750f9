"""Find collocations: phrases whose words occur together far more often than apart.

Counting every run of two to four words of a large corpus would take far more room than
the corpus, and nearly all runs are rare.  So candidates come from shards.  Each shard is
mined completely for the runs that reach its share of the wanted count: a phrase that is
frequent over all shards must reach that share in at least one.  The union of what the
shards find is then counted over the whole corpus exactly.

Shards are as large as a task's memory allows, so on a large corpus a shard's share of the
wanted count sinks to one.  Lengths are therefore mined one after another, and a longer
run is only looked at if the two runs one word shorter that it consists of are
candidates themselves.

Tasks know the candidates as a bitmap of hashes with a fixed size.  Two phrases that share
a bit cost time, but never change a result: the last count goes by the phrases' texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duka.llm.bitmaps import bitmap_of, has, spread
from duka.llm.word_codes import SLICE_BYTES, slices
from duka.operators.durable import freeze
from duka.sources.tables import read_table

SHARD_BYTES = 16_000_000  # of text, about 2.5 million words
_BUCKET_WORDS = 1_000_000  # of the corpus, for each task that adds up what shards found
_BREAK = "."  # never a word, because texts are split at full stops
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Shard:
    """The words of some rows in one array, with breaks between pieces and texts."""

    def __init__(self, rows: pa.RecordBatch):
        texts = pc.fill_null(rows.column("text"), "")
        texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"[.,;:!?\n\x0b\x0c\r]+", f" {_BREAK} ")
        words = pc.ascii_split_whitespace(pc.binary_join_element_wise(texts, pa.scalar(_BREAK), " "))
        coded = words.flatten().dictionary_encode()
        self.words = coded.dictionary
        self.codes = coded.indices.to_numpy()
        sizes = np.diff(words.offsets.to_numpy())
        langs = rows.column("lang").dictionary_encode()
        self.langs = langs.dictionary
        self.lang = np.repeat(langs.indices.to_numpy().astype(np.int16 if len(self.langs) < 2**15 else np.int32), sizes)
        texts = self.words.to_pylist()
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts))
        self.seeds = np.fromiter(map(xxhash.xxh3_64_intdigest, self.langs.to_pylist()), np.uint64, len(self.langs))
        real = np.array([w not in ("", _BREAK) for w in texts], bool)
        self.real = real[self.codes] if len(texts) else np.zeros(0, bool)

    def hash_runs(self, shorter: np.ndarray | None, length: int) -> np.ndarray:
        """Hashes of the runs of ``length`` words that start at each place, from those one word shorter."""
        words = self.hashes[self.codes]
        if shorter is None:
            return spread(words + self.seeds[self.lang])
        return spread(shorter[: len(words) - length + 1] * _STEP + words[length - 1 :])


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[_Shard]:
    held, size = [], 0
    for batch in slices(batches, "text", min(most, SLICE_BYTES)):
        held.append(batch)
        size += batch.nbytes
        if size >= most:
            yield _Shard(pa.Table.from_batches(held).combine_chunks().to_batches()[0])
            held, size = [], 0
    if held:
        for batch in pa.Table.from_batches(held).combine_chunks().to_batches():
            yield _Shard(batch)


def _count_words(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """(lang, phrase, f) of every word."""

    def run(batches):
        for shard in _shards(batches, shard_bytes):
            width = max(1, len(shard.words))
            keys, counts = np.unique(shard.lang[shard.real] * np.int64(width) + shard.codes[shard.real], return_counts=True)
            lang, word = keys // width, keys % width
            columns = [shard.langs.take(pa.array(lang)), shard.words.take(pa.array(word)), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "f"])

    counted = docs.mapInArrow(run, "lang string, phrase string, f long")
    return counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _hash_words(words: DataFrame) -> DataFrame:
    """The hashes that ``_Shard.hash_runs`` gives to single words."""

    def run(batches):
        for batch in batches:
            seeds, own = (np.fromiter(map(xxhash.xxh3_64_intdigest, batch.column(c).to_pylist()), np.uint64, batch.num_rows) for c in ("lang", "phrase"))
            yield pa.RecordBatch.from_arrays([pa.array(spread(own + seeds).view(np.int64))], ["hash"])

    return words.select("lang", "phrase").mapInArrow(run, "hash long")


def _runs(shard: _Shard, filters: list[np.ndarray], longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, places, hashes) of runs whose shorter runs all pass the filters of their lengths; ``filters[0]`` is for words."""
    hashes, fits = shard.hash_runs(None, 1), shard.real
    for length in range(2, longest + 1):
        if len(fits) < 2:
            return
        fits = fits & has(filters[length - 2], hashes)
        fits = fits[:-1] & fits[1:]
        hashes = shard.hash_runs(hashes, length)
        places = np.flatnonzero(fits)
        yield length, places, hashes[places]


def _pack(found: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted 32-bit hashes and their counts in about two bytes each: gaps between many hashes are small."""
    gaps = np.diff(found, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4)
    return zlib.compress(gaps.T.tobytes() + counts.tobytes(), 1)


def _unpack(packed: bytes, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    packed = np.frombuffer(zlib.decompress(packed), np.uint8)
    n = len(packed) // (4 + kind.itemsize)
    gaps = np.ascontiguousarray(packed[: 4 * n].reshape(4, n).T).view(np.uint32).ravel()
    return np.cumsum(gaps, dtype=np.uint32), packed[4 * n :].view(kind)


def _reported(docs: DataFrame, filters: list, total: int, support: int, shard_bytes: int) -> DataFrame:
    """(range, runs, spare): what each shard finds for ``_mine``, in one row for each range of hashes."""
    length = len(filters) + 1
    ranges = total // _BUCKET_WORDS + 1
    edges = np.array([(i << 32) // ranges for i in range(ranges + 1)], np.uint64)
    kind = np.min_scalar_type(support)

    def run(batches):
        maps = [f.value for f in filters]
        for shard in _shards(batches, shard_bytes):
            share = max(1, -(-support * int(shard.real.sum()) // total))
            hashes = np.zeros(0, np.uint64)
            for n, _, found in _runs(shard, maps, length):
                hashes = found if n == length else hashes
            found, counts = np.unique((hashes >> np.uint64(32)).astype(np.uint32), return_counts=True)
            found, counts = found[counts >= share], np.minimum(counts[counts >= share], support) - (share - 1)
            counts = counts.astype(kind)
            cuts = np.searchsorted(found, edges)
            used = np.flatnonzero((np.diff(cuts) > 0) | (share > 1))
            runs = pa.array([_pack(found[cuts[i] : cuts[i + 1]], counts[cuts[i] : cuts[i + 1]]) for i in used], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(used), runs, pa.array(np.full(len(used), share - 1))], ["range", "runs", "spare"])

    return docs.mapInArrow(run, "range long, runs binary, spare long")


def _mine(docs: DataFrame, filters: list, total: int, support: int, shard_bytes: int) -> DataFrame:
    """Hashes of the runs, one word longer than the last filter's, that may occur ``support`` times.

    A shard with a tenth of the corpus's ``total`` words reports the runs that it holds a
    tenth of ``support`` times.  What it leaves out counts as ``spare``: one less than that.
    A run stays if what was reported and the spare counts of the other shards suffice.

    Filters look at the first bits of a hash only, so 32 of them are enough to add up by.
    They travel packed, one array for each range of hashes.
    """
    kind = np.min_scalar_type(support)

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        found, counts = map(np.concatenate, zip(*(_unpack(runs, kind) for runs in rows["runs"])))
        hashes, own = np.unique(found, return_inverse=True)
        sums = np.bincount(own, counts, len(hashes))
        frequent = hashes[sums + rows["spare"].sum() >= support].astype(np.uint64) << np.uint64(32)
        return pd.DataFrame({"hash": frequent.view(np.int64)})

    return _reported(docs, filters, total, support, shard_bytes).groupBy("range").applyInPandas(add_up, "hash long")


def _count_candidates(docs: DataFrame, filters: list, longest: int, shard_bytes: int) -> DataFrame:
    """(lang, phrase, f) of all runs that pass the filters, counted by their texts."""

    def run(batches):
        maps = [f.value for f in filters]
        for shard in _shards(batches, shard_bytes):
            for length, places, hashes in _runs(shard, maps, longest):
                passed = has(maps[length - 1], hashes)
                places, hashes = places[passed], hashes[passed]
                places = places[np.argsort(hashes, kind="stable")]
                # Runs with equal hashes are told apart by their words.
                rows = np.column_stack([shard.lang[places], *(shard.codes[places + i] for i in range(length))])
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
                starts = np.flatnonzero(new)
                counts = np.diff(np.append(starts, len(rows)))
                rows = rows[starts]
                parts = [shard.words.take(pa.array(rows[:, i + 1])) for i in range(length)]
                columns = [shard.langs.take(pa.array(rows[:, 0])), pc.binary_join_element_wise(*parts, " "), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "f"])

    counted = docs.mapInArrow(run, "lang string, phrase string, f long")
    return counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def count_phrases(
    docs: DataFrame, text: str = "text", lang: str = "lang", support: int = 30, longest: int = 4, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """lang, phrase, f: every word, and every phrase of 2 to ``longest`` words that occurs ``support`` times.

    Letters A to Z are lower-cased.  Phrases don't cross ``. , ; : ! ?`` or line ends, and
    their words are what spaces and tabs separate.  Overlapping occurrences all count.
    Languages are counted apart; a null one is ``und``.  Null texts have no words.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    words = freeze(_count_words(docs, shard_bytes), "words")
    total = words.agg(F.sum("f")).first()[0] or 1
    filters = [context.broadcast(bitmap_of(_hash_words(words.filter(F.col("f") >= support))))]
    for _ in range(2, longest + 1):
        filters.append(context.broadcast(bitmap_of(_mine(docs, filters, total, support, shard_bytes))))
    phrases = _count_candidates(docs, filters, longest, shard_bytes).filter(F.col("f") >= support)
    return words.unionByName(freeze(phrases, "phrases"))


def _parts(phrase: str, first: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, size), " ")


def score_phrases(counted: DataFrame, support: int = 30) -> DataFrame:
    """lang, phrase, a, l, r, score of the phrases in ``count_phrases``' result.

    A phrase that occurs ``a`` times is cut in two where that says least for it: l and r
    are how often its parts occur, and score is 2,000,000 a / (l + r), rounded down.  A
    phrase that only ever occurs whole has a score of a million.
    """
    known = counted.filter(F.col("f") >= support)
    size = F.size(F.split("phrase", " "))
    phrases = known.withColumn("size", size).filter("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = phrases.select(
        "lang", "phrase", F.col("f").alias("a"), "k",
        _parts("phrase", F.lit(1), F.col("k")).alias("left"), _parts("phrase", F.col("k") + 1, F.col("size") - F.col("k")).alias("right"),
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    least = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("least")
    return cuts.groupBy("lang", "phrase", "a").agg(least).select("lang", "phrase", "a", "least.l", "least.r", "least.score")


def _covered(counted: DataFrame, support: int) -> DataFrame:
    """(lang, phrase, within): how often the most frequent longer phrase around each phrase occurs."""
    longer = counted.filter(F.col("f") >= support).withColumn("size", F.size(F.split("phrase", " "))).filter("size > 2")
    inner = longer.withColumn("n", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("i", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("n") + 1)))
    return inner.groupBy("lang", _parts("phrase", F.col("i"), F.col("n")).alias("phrase")).agg(F.max("f").alias("within"))


def find_collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", support: int = 30, longest: int = 4,
    most: int = 2000, covered: int = 80, shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """The ``most`` best collocations of each language: lang, rank, phrase, a, l, r, n, score.

    See ``count_phrases`` for what counts as a phrase and for odd input, and
    ``score_phrases`` for a, l, r and score.  n is the number of words in the language.  A phrase is left
    out if a longer one accounts for ``covered`` percent of its occurrences.  Ties in score
    go to the more frequent phrase, then by text.
    """
    counted = count_phrases(docs, text, lang, support, longest, shard_bytes)
    scored = score_phrases(counted, support).join(_covered(counted, support), ["lang", "phrase"], "left")
    alone = scored.filter(F.col("within").isNull() | (100 * F.col("within") < covered * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
    sizes = counted.filter(~F.contains(F.col("phrase"), F.lit(" "))).groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language over all documents."""
    return find_collocations(read_table(spark, tables_dir, "documents"))
