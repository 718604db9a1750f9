"""Find documents with equal texts by exchanging compressed fingerprints, then comparing bytes.

1. Each task hashes its texts, sorts the distinct hashes and sends them to the tasks that
   own their ranges.  Sorted hashes are sent as Golomb-coded gaps, a few bytes each.
2. An owner sees which hashes came from more than one task and answers with a bitmap.
3. Rows whose hash came up twice anywhere are suspects.  Only their texts are shuffled
   and grouped byte by byte, so two texts that share a hash stay apart.

A text held by very many rows is one hash per task in the exchange and one row per task
in the grouping.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duka.operators.durable import freeze
from duka.sources.tables import read_table

HASH_BITS = 48
_ROWS_PER_MESSAGE = 1_000_000
_ROWS_PER_OWNER = 5_000_000


def golomb_encode(ordered: np.ndarray) -> tuple[bytes, int]:
    """(code, remainder bits) of ascending non-negative integers.

    The code holds each gap's quotient in unary, then all remainders, both packed to bits.
    """
    gaps = np.diff(ordered.astype(np.int64), prepend=0)
    width = max(0, int(gaps.mean()).bit_length() - 1) if len(gaps) else 0
    quotients = gaps >> width
    unary = np.zeros(int((quotients + 1).sum()), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    remainders = (gaps[:, None] >> np.arange(width)) & 1
    return np.packbits(np.concatenate([unary, remainders.astype(np.uint8).ravel()])).tobytes(), width


def golomb_decode(code: bytes, width: int, count: int) -> np.ndarray:
    """The ``count`` integers that ``golomb_encode`` was given."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ends = np.flatnonzero(bits)[:count]  # the first ones end the unary numbers
    quotients = np.diff(ends, prepend=-1) - 1
    begin = int(ends[-1]) + 1 if count else 0
    remainders = bits[begin : begin + count * width].reshape(count, width).astype(np.int64)
    return np.cumsum((quotients << width) + (remainders << np.arange(width)).sum(axis=1))


def _messages(owners: int):
    """For each owner: the coded distinct hashes of some rows, and those rows' ids in that order."""
    span = -(-(1 << HASH_BITS) // owners)

    def of(hashes: np.ndarray, keys: np.ndarray, source: int) -> pd.DataFrame:
        order = np.argsort(hashes, kind="stable")
        hashes, keys = hashes[order], keys[order]
        bounds = np.searchsorted(hashes, np.arange(owners + 1, dtype=np.int64) * span)
        out = []
        for owner in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[owner], bounds[owner + 1])
            distinct, place = np.unique(hashes[part], return_inverse=True)
            code, width = golomb_encode(distinct - owner * span)
            out.append((source, int(owner), len(distinct), width, code, keys[part], place.astype(np.int32)))
        return pd.DataFrame(out, columns=["source", "owner", "n", "width", "code", "keys", "place"])

    def run(frames):
        part = TaskContext.get().partitionId()
        held, rows, sent = [], 0, 0
        for frame in frames:
            held.append(frame)
            rows += len(frame)
            if rows >= _ROWS_PER_MESSAGE:
                both = pd.concat(held)
                yield of(both["hash"].to_numpy(), both["key"].to_numpy(), (part << 32) + sent)
                held, rows, sent = [], 0, sent + 1
        if rows:
            both = pd.concat(held)
            yield of(both["hash"].to_numpy(), both["key"].to_numpy(), (part << 32) + sent)

    return run


def _answers(messages: pd.DataFrame) -> pd.DataFrame:
    """A bitmap for each message: which of its hashes other messages hold too."""
    parts = [golomb_decode(m.code, m.width, m.n) for m in messages.itertuples()]
    hashes, times = np.unique(np.concatenate(parts), return_counts=True)
    shared = hashes[times > 1]
    seen = [np.packbits(np.isin(p, shared)).tobytes() for p in parts]
    return pd.DataFrame({"source": messages["source"], "owner": messages["owner"], "seen": seen})


def _suspects(frames):
    for frame in frames:
        found = []
        for row in frame.itertuples():
            place = np.asarray(row.place)
            repeated = np.bincount(place, minlength=row.n) > 1
            repeated |= np.unpackbits(np.frombuffer(row.seen, np.uint8), count=row.n).astype(bool)
            found.append(np.asarray(row.keys)[repeated[place]])
        yield pd.DataFrame({"key": np.concatenate(found)}) if found else pd.DataFrame({"key": np.array([], np.int64)})


def suspect_keys(rows: DataFrame, rows_per_owner: int = _ROWS_PER_OWNER) -> DataFrame:
    """Of rows (key bigint, hash bigint below 2**48), the distinct keys whose hash occurs twice or more.

    The number of owners follows that of the rows, so that what one owner holds stays bounded.
    """
    owners = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // rows_per_owner))
    sent = freeze(
        rows.mapInPandas(
            _messages(owners),
            "source long, owner int, n int, width int, code binary, keys array<long>, place array<int>",
        ),
        "fingerprints",
    )
    answers = (
        sent.select("source", "owner", "n", "width", "code")
        .groupBy("owner")
        .applyInPandas(_answers, "source long, owner int, seen binary")
    )
    answered = sent.drop("code", "width").join(answers, ["source", "owner"])
    return answered.mapInPandas(_suspects, "key long").distinct()


def mark_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, keep_id, group_size, kept, text_sha256.

    Documents with the same text form a group, and the one with the largest key stays.
    A null text counts as empty.  Rows that repeat a key count as documents of their own,
    and those that carry the group's largest key all stay.  A null key never wins over
    another key; a group of null keys has a null keep_id and stays.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    digest = F.sha2("text", 256)
    # A null key can't be told from another in the exchange; -1 brings all its rows under suspicion together.
    narrow = rows.select(
        F.coalesce("key", F.lit(-1)).alias("key"),
        F.shiftrightunsigned(F.xxhash64("text"), 64 - HASH_BITS).alias("hash"),
    )
    suspects = freeze(suspect_keys(narrow), "suspects")
    held = rows.join(suspects.withColumnRenamed("key", "suspect"), F.coalesce("key", F.lit(-1)) == F.col("suspect"), "left_semi")
    groups = (
        held.groupBy(digest.alias("text_sha256"), F.xxhash64("text").alias("hash"), "text")
        .agg(F.max("key").alias("keep"), F.count("*").alias("size"))
        .drop("text")
    )
    marked = rows.select("key", digest.alias("text_sha256"), F.xxhash64("text").alias("hash")).join(
        groups, ["text_sha256", "hash"], "left"
    )
    keep = F.coalesce("keep", "key")
    return marked.select(
        F.col("key").alias(key),
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("key") == keep, keep.isNull()).alias("kept"),
        "text_sha256",
    )


def exact_copies_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return mark_exact_copies(read_table(spark, tables_dir, "documents"))
