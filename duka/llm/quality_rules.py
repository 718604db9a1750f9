"""Filter documents by rules that vote, weighed by how far each can be trusted.

Single rules err, and demanding that all pass loses good documents.  Here every rule
votes for a document, against it, or abstains.  Nobody says which votes are right:
expectation-maximisation estimates from all documents how often each rule votes which way
on good and on bad ones, and from that each document's probability of being good.

The votes of a document are one of at most 3 to the number of rules patterns.  Spark
counts the patterns over the whole corpus; the estimation needs only those counts, so it
costs the same for any number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duka.operators.durable import freeze
from duka.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
_WHITE = " \t\n\v\f\r"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_LETTERS = _UPPER + _UPPER.lower() + bytes(range(128, 256))

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_upper long, n_letters long, n_wordlike long, n_distinct long, n_stutters long"
)

#: Measured share, then: votes for the document up to the first bound, against it from the second.
RULES = {
    "few symbols": ("n_symbols / n_words", 0.05, 0.3),
    "mostly letters": ("1 - n_letters / word_bytes", 0.15, 0.25),
    "words have letters": ("1 - n_wordlike / n_words", 0.1, 0.25),
    "not shouting": ("n_upper / n_letters", 0.2, 0.5),
    "words vary": ("1 - n_distinct / n_words", 0.6, 0.85),
    "no repeated phrases": ("n_repeat_words / n_words", 0.2, 0.4),
    "no stutter": ("n_stutters / n_words", 0.02, 0.2),
    "few repeated lines": ("n_dup_lines / n_lines", 0.2, 0.5),
}


def measure(text: str | None) -> tuple[int, ...]:
    """``MEASURES`` of one text, then its non-white bytes and its lines that hold a word."""
    text = text or ""
    raw = text.encode("utf-8")
    words = raw.split()
    n = len(words)
    if not n:
        return (0,) * 12
    windows = [*zip(words, islice(words, 1, None), islice(words, 2, None))]
    repeated = 0
    if len(set(windows)) < len(windows):
        often = {w for w, times in Counter(windows).items() if times > 1}
        end = 0  # first word after those counted
        for i, window in enumerate(windows):
            if window in often:
                repeated += i + 3 - max(i, end)
                end = i + 3
    lines = [line for line in raw.split(b"\n") if line.strip()]
    letters = len(raw) - len(raw.translate(None, _LETTERS))
    distinct = set(words)
    bare = {w for w in distinct if w.translate(None, _LETTERS) == w}
    return (
        n,
        len(text) - sum(map(text.count, _WHITE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(raw) - len(raw.translate(None, _UPPER)),
        letters,
        n - sum(w in bare for w in words) if bare else n,
        len(distinct),
        sum(map(bytes.__eq__, words, islice(words, 1, None))),
        len(raw) - sum(map(raw.count, _WHITE.encode())),
        len(lines),
    )


def _measured(text: str) -> Column:
    schema = MEASURES + ", word_bytes long, n_lines long"

    @F.pandas_udf(schema)
    def of(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in columns:
            yield pd.DataFrame([*map(measure, texts)], columns=schema.replace(" long", "").split(", "), dtype="int64")

    return of(text)


def _votes() -> Column:
    """One letter per rule: + for the document, - against it, 0 for no vote."""
    votes = []
    for share, good, bad in RULES.values():
        value = F.expr(f"try_divide({share.split(' / ')[0].removeprefix('1 - ')}, {share.split(' / ')[1]})")
        value = 1 - value if share.startswith("1 - ") else value
        votes.append(F.when(value <= good, "+").when(value >= bad, "-").otherwise("0"))
    return F.concat(*votes)


def probability_good(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """For each pattern of votes, the probability that a document with it is good.

    Starts from the belief that documents with two or more votes against them are bad,
    then alternates between estimating each rule's habits on good and bad documents and
    the documents' probabilities.  One made-up document of each kind and vote keeps every
    estimate away from 0 and 1.
    """
    if not patterns:
        return {}
    votes = np.array([["+0-".index(v) for v in p] for p in patterns])
    weight = np.array([*patterns.values()], float)
    shown = np.eye(3)[votes]  # pattern, rule, vote
    against = (votes == 2).sum(axis=1)
    good = np.select([against == 0, against == 1], [0.99, 0.8], 0.01)
    for _ in range(rounds):
        logs = []
        for share in (good, 1 - good):
            counts = np.einsum("p,prv->rv", weight * share, shown) + 1
            logs.append(np.log(counts / counts.sum(axis=1, keepdims=True)))
        prior = np.log((weight @ good + 1) / (weight @ (1 - good) + 1))
        # An abstention says nothing about the document.
        odds = prior + np.einsum("prv,rv->p", shown[:, :, [0, 2]], (logs[0] - logs[1])[:, [0, 2]])
        new = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        settled = np.abs(new - good).max() < 1e-9
        good = new
        if settled:
            break
    return dict(zip(patterns, good.tolist()))


def judge_by_rules(docs: DataFrame, text: str = "text", min_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """The documents with added columns: ``MEASURES``, base_failed, probability_good and kept.

    Texts of fewer than ``min_words`` words, or with over ``most_repeated`` percent of
    them in repeated three-word phrases, fail whatever the votes; a null text has no
    words.  All others are kept if they are more likely good than bad.  Columns of the
    input named like an added one are replaced.
    """
    added = [c.split()[0] for c in MEASURES.split(", ")]
    kept = [c for c in docs.columns if c not in {*added, "votes", "measured", "base_failed", "probability_good", "kept"}]
    rows = docs.select(*kept, _measured(text).alias("measured")).select(*[F.col(c) for c in kept], "measured.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = freeze(rows.withColumn("votes", _votes()).withColumn("base_failed", failed).drop("word_bytes", "n_lines"), "measured")
    counted = rows.filter("n_words > 0").groupBy("votes").count().collect()  # at most 3 ** len(RULES) rows
    good = probability_good({r["votes"]: r["count"] for r in counted})
    table = rows.sparkSession.createDataFrame([*good.items()], "votes string, probability_good double")
    judged = rows.join(F.broadcast(table), "votes", "left")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("probability_good", F.lit(0.0)) >= 0.5)).drop("votes")


def rule_verdicts_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the rules measure in every document, and which documents they keep."""
    judged = judge_by_rules(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "probability_good",
    )
