"""Prefix encoding against the tokenizers library, and the round trip through decoding."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
from tokenizers import Tokenizer

from duka.llm.bpe import PrefixBpe, decode_ids, encode_texts, encoding_digests
from duka.llm.word_codes import WordEncoder, code_words


def test_encodes_and_decodes_as_the_library_does(spark, texts, word_tokenizer):
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumnRenamed("doc_id", "ids_of")
    got = {r.ids_of: r for r in decode_ids(encode_texts(df, word_tokenizer), word_tokenizer).collect()}
    digests = {r.ids_of: r for r in encoding_digests(df, word_tokenizer, key="ids_of").collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    library = Tokenizer.from_file(word_tokenizer)
    assert len(got) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids, text
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False), text
        assert tuple(digests[i]) == (i, len(ids), sha(" ".join(map(str, ids))), sha(got[i].decoded)), text


def test_random_strings_encode_as_the_library_does(word_tokenizer):
    random.seed(3)
    parts = ["a", "b", "th", "er", "ing", " ", "\n", "'s", "!", "..", "7", "é", "Σ", "日", "🙂", "<|endoftext|>", "<", "|", "aaaa", "\x1c", "́"]
    made = ["".join(random.choices(parts, k=random.randint(0, 12))) for _ in range(3_000)]
    library = Tokenizer.from_file(word_tokenizer)
    with open(word_tokenizer, encoding="utf-8") as f:
        encoder = WordEncoder(PrefixBpe(f.read(), most_cached=50).encode_chunks, most_cached=50)
    ids, offsets = encoder.encode(pa.array(made))
    for i, text in enumerate(made):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_no_rows_and_other_columns(spark, word_tokenizer):
    none = spark.createDataFrame([], "text string, ids string, other int")
    assert encode_texts(none.drop("ids"), word_tokenizer).count() == 0


def test_words_are_numbered_in_order():
    codes, offsets, words = code_words(pa.array(["b a b", None, " ", "a"]))
    assert [[words[c] for c in codes[offsets[i] : offsets[i + 1]]] for i in range(4)] == [["b", "a", "b"], [], [], ["a"]]
