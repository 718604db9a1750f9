"""Score documents by a small network over word vectors learned from the corpus.

Word vectors come from random indexing.  Every unit of text has a fixed sparse random
vector; a unit's context vector is the sum of those of its neighbours over the whole
corpus, which adds up across tasks in any order.  Units are hashed into a fixed number
of buckets, so the table has one size for any vocabulary.  A word gives two units: its
letters in lower case, and its shape (case and punctuation); a word repeated at once
gives a mark instead of its letters.

A document is the mean of its units' vectors.  A two-layer network is trained on labelled
documents and its probabilities are calibrated by one temperature on documents it did
not train on.
"""

from __future__ import annotations

import re
import string
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duka.llm.word_codes import code_words, slices
from duka.sources.tables import read_table

BUCKETS, WIDTH, NONZERO = 16_384, 32, 2
_AGAIN = 0  # bucket of the mark for a word repeated at once
_PUNCTUATION = string.punctuation
_TEXTS_AT_ONCE = 128


def _random_index() -> tuple[np.ndarray, np.ndarray]:
    """(places, signs) of the non-zero entries of each bucket's random vector."""
    random = np.random.default_rng(7)
    return random.integers(0, WIDTH, (BUCKETS, NONZERO)), random.choice([-1.0, 1.0], (BUCKETS, NONZERO))


def _index_vectors() -> np.ndarray:
    places, signs = _random_index()
    vectors = np.zeros((BUCKETS, WIDTH), np.float32)
    np.add.at(vectors, (np.arange(BUCKETS)[:, None], places), signs)
    return vectors


def _bucket(unit: str) -> int:
    return 1 + zlib.crc32(unit.encode("utf-8", "replace")) % (BUCKETS - 1)


_shape_bucket = lru_cache(10_000)(_bucket)


class Units:
    """Buckets of the units of texts; the two of a word are remembered in a bounded cache."""

    def __init__(self, most_cached: int = 100_000):
        self.cache: dict[str, tuple[int, int]] = {}
        self.most_cached = most_cached

    @staticmethod
    def _of(word: str) -> tuple[int, int]:
        end = len(word.rstrip(_PUNCTUATION))
        letters, tail = word[:end].lower(), word[end : end + 1]
        if not letters.isalpha():
            letters = re.sub(r"[\W\d_]+", "", letters)
            tail = re.sub(r"(.)\1+", r"\1", re.sub(r"\d", "0", re.sub(r"[^\W\d_]", "a", word[:64])))
        case = "A" if word.isupper() else "a" if word.islower() else "Aa"
        return _bucket(letters), _shape_bucket(case + " " + tail)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(units, offsets): text i has ``units[offsets[i]:offsets[i + 1]]``."""
        codes, offsets, words = code_words(texts)
        if len(self.cache) > self.most_cached:
            self.cache.clear()
        known = self.cache
        for word in words:
            if word not in known:
                known[word] = self._of(word)
        table = np.array([known[w] for w in words], np.int64).reshape(-1, 2)
        units = table[codes]
        again = np.zeros(len(codes), bool)
        again[1:] = codes[1:] == codes[:-1]
        again[offsets[:-1][offsets[:-1] < len(codes)]] = False
        units[again, 0] = _AGAIN
        return units.ravel(), 2 * offsets


def context_vectors(docs: DataFrame, text: str = "text", window: int = 2) -> np.ndarray:
    """Sum of the random vectors of each bucket's neighbours in all texts, scaled to length 1."""

    def sums(batches):
        places, signs = _random_index()
        total = np.zeros(BUCKETS * WIDTH)
        split = Units()
        for batch in slices(batches, text):
            units, offsets = split.of(batch.column(text))
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            for away in range(1, window + 1):
                inside = row[away:] == row[:-away]
                left, right = units[:-away][inside], units[away:][inside]
                for a, b in ((left, right), (right, left)):
                    for k in range(NONZERO):
                        total += np.bincount(a * WIDTH + places[b, k], signs[b, k], BUCKETS * WIDTH)
        total = total.reshape(BUCKETS, WIDTH)
        used = np.flatnonzero(total.any(axis=1))
        flat = pa.array(total[used].ravel())
        lists = pa.FixedSizeListArray.from_arrays(flat, WIDTH).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), lists], ["bucket", "vector"])

    parts = docs.select(text).mapInArrow(sums, "bucket long, vector array<double>")
    summed = parts.groupBy("bucket").agg(*[F.sum(F.col("vector")[i]).alias(f"v{i}") for i in range(WIDTH)])
    found = summed.toPandas()  # at most one row per bucket
    vectors = np.zeros((BUCKETS, WIDTH), np.float32)
    vectors[found["bucket"]] = found.drop(columns="bucket")
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pool(units: np.ndarray, offsets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of each text's units; zero for a text without words."""
    lengths = np.diff(offsets)
    row = np.repeat(np.arange(len(lengths)), lengths)
    pooled = np.zeros((len(lengths), vectors.shape[1]))
    for start in range(0, len(lengths), _TEXTS_AT_ONCE):
        stop = min(start + _TEXTS_AT_ONCE, len(lengths))
        part = slice(offsets[start], offsets[stop])
        counts = np.bincount((row[part] - start) * BUCKETS + units[part], minlength=(stop - start) * BUCKETS)
        pooled[start:stop] = counts.reshape(-1, BUCKETS).astype(np.float32) @ vectors
    return pooled / np.maximum(lengths, 1)[:, None]


@dataclass
class QualityModel:
    """Word vectors, network weights and the temperature that divides its output."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        inner = np.tanh((pooled - self.mean) / self.scale @ self.hidden + self.hidden_bias)
        return (inner @ self.out + self.out_bias) / self.temperature

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled), -50, 50)))


def train_network(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, width: int = 16, steps: int = 600) -> QualityModel:
    """Fit the network by Adam on four fifths of the rows, and the temperature on the rest.

    With labels of one kind, or none, every score is the smoothed share of label 1.
    """
    random = np.random.default_rng(11)
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(vectors.shape[1]), np.ones(vectors.shape[1]))
    share = (y.sum() + 1) / (len(y) + 2)
    weights = [random.normal(0, 0.1, (vectors.shape[1], width)), np.zeros(width), np.zeros(width), np.log(share / (1 - share))]
    if len(np.unique(y)) < 2:
        return QualityModel(vectors, mean, scale, *weights)
    weights[2] = random.normal(0, 0.1, width)
    x = (x - mean) / scale
    held = random.random(len(y)) < 0.2
    fit_x, fit_y = x[~held], y[~held]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        some = random.integers(0, len(fit_y), min(2_000, len(fit_y)))
        inner = np.tanh(fit_x[some] @ weights[0] + weights[1])
        wrong = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -50, 50))) - fit_y[some]) / len(some)
        back = np.outer(wrong, weights[2]) * (1 - inner**2)
        slopes = [fit_x[some].T @ back + 1e-4 * weights[0], back.sum(axis=0), inner.T @ wrong + 1e-4 * weights[2], wrong.sum()]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            weights[i] = weights[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    model = QualityModel(vectors, mean, scale, *weights)
    if held.any():
        out, truth = model.logits(x[held] * scale + mean), y[held]
        heats = np.geomspace(0.25, 8, 61)
        losses = [np.mean(np.logaddexp(0, out / t) - truth * out / t) for t in heats]
        model.temperature = float(heats[int(np.argmin(losses))])
    return model


def is_held_out(key: Column) -> Column:
    """A fifth of the documents, by the checksum of their id, whose labels are never learned."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _pooled_texts(vectors, text: str, other: list[str]):
    def run(batches):
        split, table = Units(), vectors.value
        for batch in slices(batches, text):
            pooled = pool(*split.of(batch.column(text)), table)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(pooled.ravel()), table.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*map(batch.column, other), lists], [*other, "pooled"])

    return run


def fit_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    most_labelled: int = 20_000,
) -> QualityModel:
    """Learn word vectors from all documents and the network from labelled ones.

    At most ``most_labelled`` labelled documents are used, chosen by the hash of their
    key; those held out (see ``is_held_out``) and rows without key or label never are.
    """
    spark = docs.sparkSession
    vectors = np.hstack([context_vectors(docs, text), _index_vectors() / np.sqrt(NONZERO)]).astype(np.float32)
    chosen = (
        labels.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("_label"))
        .dropna()
        .filter(~is_held_out(F.col("_key")))
        .orderBy(F.xxhash64("_key"), "_key", "_label")
        .limit(most_labelled)
    )
    known = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(chosen), "_key")
    shared = spark.sparkContext.broadcast(vectors)
    rows = known.select("_key", "_label", "text").mapInArrow(
        _pooled_texts(shared, "text", ["_key", "_label"]), "_key long, _label double, pooled array<double>"
    )
    found = rows.toPandas().sort_values(["_key", "_label"], kind="stable")
    x = np.array(found["pooled"].tolist()).reshape(-1, vectors.shape[1])
    return train_network(vectors, x, found["_label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, the probability of label 1, from the text alone.  A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    kept = [c for c in docs.columns if c != score]

    def scored(batches):
        split, fitted = Units(), shared.value
        for batch in slices(batches, text):
            found = fitted.scores(pool(*split.of(batch.column(text)), fitted.vectors))
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(found)], [*kept, score])

    return docs.select(*kept).mapInArrow(scored, docs.select(*kept, F.lit(0.0).alias(score)).schema)


def quality_scores_from_dir(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document's quality; ``predicted`` is 1 from ``threshold`` on."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
