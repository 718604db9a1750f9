"""Packed pieces put together again give each document's ids."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from duka.llm.packing import binary_pieces, pack_documents, write_buckets


def test_pieces_are_powers_of_two_from_large_to_small():
    assert binary_pieces(0, 8) == []
    assert binary_pieces(21, 8) == [8, 8, 4, 1]
    assert binary_pieces(7, 1) == [1] * 7


def test_every_id_lies_in_one_piece(spark, texts, word_tokenizer, tmp_path):
    df = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, start long, note string")
    packed = pack_documents(df, word_tokenizer, longest=1024)
    assert packed.columns == ["doc_id", "note", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    rows = packed.orderBy("doc_id", "start").collect()
    library = Tokenizer.from_file(word_tokenizer)
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.doc_tokens == len(ids) and r.length <= 1024 and r.length & (r.length - 1) == 0 for r in own)
    assert len({r.sequence_id for r in rows}) == len(rows)
    write_buckets(packed, str(tmp_path / "buckets"))
    assert spark.read.parquet(str(tmp_path / "buckets")).count() == len(rows)


def test_no_documents(spark, word_tokenizer):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), word_tokenizer).count() == 0
