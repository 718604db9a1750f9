"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Merging pairs in order of rank has a useful property: the encoding of a prefix ends in
one certain token, whatever follows.  So a word is read once from left to right.  An
automaton over the vocabulary reports every token that ends at a position; the one that
is compatible with the last token of the prefix before it is stored as the last token of
this prefix.  Following these back from the end of the word gives exactly the ids that
merging would give, in time proportional to the word's length.

Two tokens are compatible if merging leaves the border between them alone.  That is
tested by undoing their merges from the latest to the earliest: whenever the two pieces
that meet at the border form a pair of lower rank than the merges that used them up,
merging would have joined them.

Tokenizer files are those of the ``tokenizers`` library with a word-splitting pattern
that drops white space and a word-end suffix.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from duka.llm.word_codes import WordEncoder, slices
from duka.sources.tables import read_table

_NEVER = 1 << 60
_WORD_END = 0x1000  # added to the last character of a word, to tell it from the same one inside


def _byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class WordPieces:
    """Split texts as a tokenizer file's text says, and remember the ids of each word.

    ``encode_word`` turns one word of the splitting pattern into ids.
    """

    def __init__(self, tokenizer_json: str, most_cached: int = 100_000):
        self.spec = spec = json.loads(tokenizer_json)
        if spec["model"]["type"] != "BPE" or not spec["model"].get("end_of_word_suffix") or spec["decoder"]:
            raise ValueError("needs a BPE tokenizer file with a word-end suffix and no decoder")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.to_characters = str.maketrans({chr(b): c for b, c in enumerate(_byte_characters())})
        self.normalize = self.tokenizer.normalizer.normalize_str
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}")).findall
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.words: dict[str, bytes] = {}
        self.most_cached = most_cached

    def encode_word(self, word: str) -> bytes:
        raise NotImplementedError

    def characters(self, word: str) -> str:
        """The word's bytes as the vocabulary writes them."""
        return word.encode("utf-8").decode("latin-1").translate(self.to_characters)

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of a text without white space: special tokens, then words of the splitting pattern."""
        parts = self.split_special(chunk) if self.split_special and "<" in chunk else [chunk]
        ids, words = [], self.words
        for part in parts:
            if part in self.special:
                ids.append(np.array([self.special[part]], "<u4").tobytes())
                continue
            # Below U+0250 every character is in composed form already.
            part = part.lower() if max(part, default="") < "ɐ" else self.normalize(part)
            for word in self.split(part):
                found = words.get(word)
                if found is None:
                    if len(words) >= self.most_cached:
                        words.clear()
                    found = words[word] = self.encode_word(word)
                ids.append(found)
        return b"".join(ids)

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        return [*map(self.encode_chunk, chunks)]


class LibraryBpe(WordPieces):
    """Encode words with the tokenizers library's own model."""

    def encode_word(self, word: str) -> bytes:
        return np.array([token.id for token in self.tokenizer.model.tokenize(self.characters(word))], "<u4").tobytes()


class PrefixBpe(WordPieces):
    """Encode words with the vocabulary and merges of a tokenizer file's text."""

    def __init__(self, tokenizer_json: str, most_cached: int = 100_000):
        super().__init__(tokenizer_json, most_cached)
        model = self.spec.pop("model")
        self.suffix = model["end_of_word_suffix"]
        vocabulary = model["vocab"]
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.size = size
        self.texts = vocabulary_texts(tokenizer_json)

        # When each token is born (the rank of its merge), of which two, and each pair's rank.
        self.birth, self.head, self.tail = [-1] * size, [-1] * size, [-1] * size
        self.rank_of: dict[int, int] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            left, right, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.rank_of[left * size + right] = rank
            if self.birth[whole] < 0:
                self.birth[whole], self.head[whole], self.tail[whole] = rank, left, right

        self.automaton = ahocorasick.Automaton()
        reachable = [True] * size  # by merging the token's own text
        for i in sorted(vocabulary.values(), key=lambda i: self.birth[i]):
            if self.birth[i] >= 0:
                a, b = self.head[i], self.tail[i]
                reachable[i] = reachable[a] and reachable[b] and self._apart(a, b, self.birth[i])
            if reachable[i] and self.texts[i] not in self.special:
                symbols = self._symbols(self.texts[i])
                self.automaton.add_word(symbols, (i, len(symbols)))
        self.automaton.make_automaton()

        self.compatible: dict[int, bool] = {}

    def _symbols(self, token: str) -> str:
        if token.endswith(self.suffix) and len(token) > len(self.suffix):
            token = token.removesuffix(self.suffix)
            return token[:-1] + chr(ord(token[-1]) + _WORD_END)
        return token

    def _apart(self, left: int, right: int, joined_at: int = -1) -> bool:
        """Whether merging leaves the border of two tokens alone, but for their own merge at rank ``joined_at``."""
        birth, size = self.birth, self.size
        left_used, right_used = _NEVER, _NEVER  # rank at which each piece became part of a larger one
        while True:
            rank = self.rank_of.get(left * size + right)
            # Of merges of one rank the leftmost comes first.
            if rank is not None and rank != joined_at and rank < left_used and rank <= right_used:
                return False
            if birth[left] > birth[right]:
                left_used, left = birth[left], self.tail[left]
            elif birth[right] >= 0:
                right_used, right = birth[right], self.head[right]
            else:
                return True

    def encode_word(self, word: str) -> bytes:
        """Ids, as little-endian unsigned 32-bit numbers, of one word of the splitting pattern."""
        text = self.characters(word)
        text = text[:-1] + chr(ord(text[-1]) + _WORD_END)
        last, begins = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        compatible, size = self.compatible, self.size
        for end, (token, length) in self.automaton.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            begin = end - length
            if begin:
                pair = last[begin] * size + token
                fits = compatible.get(pair)
                if fits is None:
                    if len(compatible) >= self.most_cached:
                        compatible.clear()
                    fits = compatible[pair] = self._apart(last[begin], token)
                if not fits:
                    continue
            last[end], begins[end] = token, begin
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at = begins[at]
        return np.array(ids[::-1], "<u4").tobytes()


def _shared_file(df: DataFrame, path: str):
    """The tokenizer file's text, read once by the driver and sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def _encoded(tokenizer_json: str, batches: Iterator[pa.RecordBatch], text: str):
    """(rows, ids, offsets) of small batches; row i has ``ids[offsets[i]:offsets[i + 1]]``."""
    encoder = WordEncoder(PrefixBpe(tokenizer_json).encode_chunks)
    for batch in slices(batches, text):
        yield batch, *encoder.encode(batch.column(text))


def encode_texts(df: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the ``text`` column by ``ids``, an array of token ids.

    A null or empty text has no ids; rows are never dropped, and all other columns stay
    as they are, but for one already named like ``ids``, which is replaced.
    """
    shared = _shared_file(df, tokenizer_path)
    kept = [c for c in df.columns if c not in (text, ids)]

    def run(batches):
        for batch, found, offsets in _encoded(shared.value, batches, text):
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.view(np.int32)))
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), lists], [*kept, ids])

    schema = df.select(*kept).withColumn(ids, F.array().cast("array<int>")).schema
    return df.select(*kept, text).mapInArrow(run, schema)


def decode_ids(df: DataFrame, tokenizer_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: what the ids stand for, special tokens included, joined by one space.

    Null ids give an empty text.
    """
    shared = _shared_file(df, tokenizer_path)

    @F.pandas_udf("string")
    def decoded(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        texts = vocabulary_texts(shared.value)
        for column in columns:
            yield column.map(lambda x: "" if x is None else " ".join(texts[x]))

    return df.withColumn(text, decoded(ids))


def vocabulary_texts(tokenizer_json: str) -> np.ndarray:
    """The text of every token id."""
    spec = json.loads(tokenizer_json)
    known = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    texts = np.full(max(known.values()) + 1, "", object)
    texts[[*known.values()]] = [*known]
    return texts


def encoding_digests(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text in one pass: key, n_tokens, ids_sha256, decoded_sha256.

    The digests show whether two runs agree.  ids_sha256 is over the decimal ids joined by
    one space, decoded_sha256 over the decoded text.
    """
    shared = _shared_file(docs, tokenizer_path)

    def run(batches):
        texts = vocabulary_texts(shared.value)
        decimals = np.array([*map(str, range(len(texts)))], object)
        digest = lambda words: hashlib.sha256(" ".join(words).encode("utf-8")).hexdigest()
        for batch, found, offsets in _encoded(shared.value, batches, text):
            own = [found[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            digests = [pa.array([digest(table[ids]) for ids in own], pa.string()) for table in (decimals, texts)]
            columns = [batch.column(key), pa.array(np.diff(offsets)), *digests]
            yield pa.RecordBatch.from_arrays(columns, [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = docs.select(key).schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return docs.select(key, text).mapInArrow(run, schema)


def encoding_digests_from_dir(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """encoding_digests of all documents, by ``$TOKENIZER_DIR/word_bpe_49k.json`` unless a file is named."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoding_digests(read_table(spark, tables_dir, "documents"), path)
