"""Results of the pipeline on a small made-up corpus, in which each stage has something to do."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from duka.llm.simhash import fingerprint

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = """river bridge market letter window garden teacher village winter summer music story table road station
doctor kitchen forest island harbour engine paper silver morning evening journey question answer history science
number picture language mountain valley weather company village castle reason travel people children""".split()
SMALL = "the a of and in to with from over under near after before".split()


def _sentence(r: random.Random) -> str:
    words = [w for _ in range(r.randint(5, 8)) for w in (r.choice(SMALL), r.choice(WORDS) + str(r.randrange(40)))]
    return " ".join(words).capitalize() + "."


def _article(r: random.Random, lines: int = 12) -> str:
    return "\n".join(_sentence(r) for _ in range(lines))


def _junk(r: random.Random) -> str:
    return "\n".join(" ".join(r.choices(["BUY", "$$$", "click", "###", "free!!!", "win", "cash", "<<>>", "xxx"], k=12)) for _ in range(12))


def _near_copy(text: str) -> str:
    """The same text with two words changed in each of two lines, close enough for its fingerprint."""
    r = random.Random(1)
    for _ in range(1000):
        lines = text.split("\n")
        changed = " ".join(lines).split(" ")
        for _ in range(2):
            changed[r.randrange(len(changed))] = f"other{r.randrange(99)}"
        new = " ".join(changed)
        if new != text and (fingerprint(new) ^ fingerprint(text)).bit_count() <= 3:
            return new
    raise AssertionError("no near copy found")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder with documents and labels, and the texts by id."""
    r = random.Random(7)
    texts = {i: _article(r) for i in range(120)} | {i: _junk(r) for i in range(200, 260)}
    first = texts[5].split("\n")
    texts[300] = _sentence(r)  # too short for the quality rules, but well written
    texts[301] = texts[3]  # an exact copy
    texts[302] = f"{_article(r, 8)}\n{first[4]}"  # its last line is from document 5
    texts[303] = _near_copy(texts[8])  # one line, so that no line of document 8 is repeated
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "made up", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in texts if i < 300]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_every_stage_takes_effect(spark, corpus):
    folder, texts = corpus
    left, docs = {}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.freeze(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {row.doc_id: row.text for row in docs.collect()}
    articles = set(range(120))
    assert set(left["quality classifier"]) - {300} == articles | {301, 302, 303}
    assert set(left["quality rules"]) == articles | {301, 302, 303}
    assert set(left["line dedup"]) == articles | {302, 303}
    assert left["line dedup"][302] == texts[302].rsplit("\n", 1)[0]
    assert set(left["near-copies"]) == articles | {302}


def test_packed_sequences_hold_what_was_kept(spark, corpus):
    folder, texts = corpus
    pieces = defaultdict(list)
    for row in corpus_pipeline.run(spark, folder).collect():
        pieces[row.doc_id].append(row)
    assert set(pieces) == {*range(120), 302}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id in (0, 5, 119):
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in sorted(pieces[doc_id], key=lambda p: p.start)])
        assert ids.tolist() == library.encode(texts[doc_id], add_special_tokens=False).ids + [2]


def test_rows_that_share_an_id_keep_their_texts(spark, corpus):
    folder, texts = corpus
    rows = [(1, texts[1]), (1, texts[2]), (None, texts[3]), (None, texts[4]), (1, texts[1]), (2, texts[1])]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows], DOCUMENTS)
    for stage in (corpus_pipeline.drop_lines_seen_before, corpus_pipeline.drop_near_copies):
        docs = corpus_pipeline.freeze(stage(spark, docs, folder), "stage")
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr) == sorted(rows[:4], key=repr)


def test_no_documents(spark, corpus, tmp_path):
    folder, _ = corpus
    none = spark.createDataFrame([], DOCUMENTS)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, none, folder).count() == 0
