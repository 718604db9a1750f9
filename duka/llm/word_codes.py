"""Work on texts word by word, paying for each distinct word once per batch.

``code_words`` splits a batch of texts at ASCII white space and numbers its distinct
words inside Arrow.  ``WordEncoder`` turns such batches into token ids: a function that
encodes one word is called for words not in its bounded cache only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of ``column``; one row is never cut."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def code_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(codes, offsets, words): text i consists of ``words[codes[offsets[i]:offsets[i + 1]]]``.

    Words are runs of characters other than space and U+0009 to U+000D; a null text has none.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    words = coded.dictionary.to_pylist()
    offsets = split.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    if "" in words:  # white space at either end of a text gives an empty word
        real = codes != words.index("")
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        codes = codes[real]
    return codes, offsets, words


class WordEncoder:
    """Token ids of whole texts, for tokenizers that never join text across white space."""

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], most_cached: int = 100_000):
        self.encode_words, self.most_cached = encode_words, most_cached
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): the ids of all texts in one uint32 array, and where each text begins."""
        codes, offsets, words = code_words(texts)
        known = self.cache
        new = [w for w in words if w not in known]
        if len(known) + len(new) > self.most_cached:
            self.cache = known = {w: known[w] for w in words if w in known}
        known.update(zip(new, self.encode_words(new)))
        coded = [known[w] for w in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        pool = np.frombuffer(b"".join(coded), "<u4")
        begins = np.cumsum(sizes) - sizes
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = pool[np.repeat(begins[codes] - (ends - lengths), lengths) + np.arange(total)]
        return ids, np.concatenate([[0], ends])[offsets]
