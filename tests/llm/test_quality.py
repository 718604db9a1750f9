"""Measures against plain counting, votes against known truth, and the model on held-out documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from duka.llm.quality_model import fit_quality, is_held_out, score_quality
from duka.llm.quality_rules import judge_by_rules, measure, probability_good

WORDS = "the a of river house walks green slowly under bridge morning light people talk about old stories near water every day".split()


def _plain_measure(text: str | None) -> tuple[int, ...]:
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(line in lines[:i] for i, line in enumerate(lines)), len(inside)


def test_measures_match_plain_counting(texts):
    r = random.Random(4)
    made = [" ".join(r.choices(["a", "b", "c*", "\n", "\t", "é"], k=r.randint(0, 40))) for _ in range(200)]
    for text in [t for t in texts if len(t or "") < 6_000] + made:
        assert measure(text)[:5] == _plain_measure(text), text


def _good(r: random.Random) -> str:
    return "\n".join(" ".join(r.choices(WORDS, k=20)).capitalize() + "." for _ in range(5))


def _bad(r: random.Random) -> str:
    text = _good(r)
    return r.choice([text.upper().replace(" ", "!! "), text.replace(" ", "### "), " ".join(w for w in text.split() for _ in range(9))])


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up good and bad documents, a null and an empty one, with columns whose names clash."""
    r = random.Random(9)
    rows = [(i, _good(r) if i % 4 else _bad(r), int(i % 4 > 0)) for i in range(600)]
    df = spark.createDataFrame([*rows, (-1, None, None), (-2, "", None)], "doc_id long, text string, quality int")
    return df.selectExpr("doc_id", "text", "quality", "1 as kept", "2 as n_words").repartition(3).cache()


def test_rules_keep_good_documents(corpus):
    judged = {r.doc_id: r for r in judge_by_rules(corpus).collect()}
    assert len(judged) == 602
    assert all(judged[i].kept == (i % 4 > 0) for i in range(600))
    assert judged[-1].base_failed and not judged[-1].kept and judged[-2].n_words == 0


def test_a_single_vote_against_does_not_outweigh_the_rest():
    good = probability_good({"++++": 900, "-+++": 5, "--++": 40, "---+": 30, "0000": 3})
    assert good["++++"] > 0.9 and good["-+++"] > good["--++"] and good["---+"] < 0.5
    assert probability_good({}) == {}


def test_model_separates_held_out_documents(spark, corpus):
    docs, labels = corpus.select("doc_id", "text"), corpus.select("doc_id", "quality")
    scored = score_quality(docs, fit_quality(docs, labels)).join(labels, "doc_id").withColumn("held", is_held_out(F.col("doc_id")))
    rows = scored.collect()
    held = [r for r in rows if r.held and r.quality is not None]
    assert len(held) > 50
    assert np.mean([(r.score >= 0.5) == r.quality for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_no_labels_and_no_documents(spark, corpus):
    docs = corpus.select("doc_id", "text")
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in score_quality(docs, model).collect()} == {0.5}
    none = spark.createDataFrame([], "doc_id long, text string")
    assert judge_by_rules(none).count() == 0
    assert score_quality(none, fit_quality(none, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))).count() == 0
