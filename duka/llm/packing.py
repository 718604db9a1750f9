"""Pack documents into training sequences without padding or mixed documents.

Each tokenised document is cut into pieces whose lengths are powers of two: as many of
the longest allowed length as fit, then the binary digits of what is left, from large to
small.  Every piece is a training sequence by itself.  Batches are drawn from one length
at a time (``write_buckets`` keeps the lengths apart), so nothing is padded and attention
never crosses from one document into another.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duka.llm.bpe import LibraryBpe
from duka.llm.word_codes import WordEncoder, slices
from duka.sources.tables import read_table

_MOST_WORDS = 200_000  # remembered by a worker, at about 200 bytes each
PIECE_COLUMNS = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def binary_pieces(n: int, longest: int) -> list[int]:
    """Lengths of the pieces of ``n`` tokens, largest first; ``longest`` is a power of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(longest.bit_length() - 2, -1, -1) if rest >> b & 1]


@lru_cache(maxsize=1)
def _word_tokenizer(tokenizer_json: str) -> WordEncoder:
    """The encoder of a tokenizer file's text; a Python worker keeps it, and the words it knows, for later tasks."""
    return WordEncoder(LibraryBpe(tokenizer_json, _MOST_WORDS).encode_chunks, _MOST_WORDS)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, text: str = "text", longest: int = 4096, end_id: int = 2
) -> DataFrame:
    """One row per piece: the other columns of its document, then ``PIECE_COLUMNS``.

    A document is its token ids followed by ``end_id``; a null or empty text is that id
    alone.  ``ids`` holds the piece as little-endian unsigned 32-bit numbers, ``start``
    counts the document's ids before it and ``doc_tokens`` all of them.  ``sequence_id``
    is unique but has gaps, and ``offset`` is 0, because a sequence holds one piece.
    Columns of the input named like an output column are dropped.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    own = [c.split()[0] for c in PIECE_COLUMNS.split(", ")]
    kept = [c for c in docs.columns if c != text and c not in own]

    def run(batches):
        encoder = _word_tokenizer(shared.value)
        for batch in slices(batches, text):
            ids, offsets = encoder.encode(batch.column(text))
            rows, starts, lengths, totals, pieces = [], [], [], [], []
            for row in range(batch.num_rows):
                whole = np.append(ids[offsets[row] : offsets[row + 1]], np.uint32(end_id)).astype("<u4").tobytes()
                start, total = 0, len(whole) // 4
                for length in binary_pieces(total, longest):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(total)
                    pieces.append(whole[4 * start : 4 * (start + length)])
                    start += length
            columns = batch.select(kept).take(pa.array(rows, pa.int64())).columns if kept else []
            numbers = [pa.array(x, pa.int64()) for x in (starts, lengths)]
            yield pa.RecordBatch.from_arrays(
                [*columns, *numbers, pa.array(pieces, pa.binary()), pa.array(totals, pa.int64())], [*kept, *own[:4]]
            )

    pieces = docs.select(*kept, text).mapInArrow(run, _schema(docs.select(*kept), ", ".join(PIECE_COLUMNS.split(", ")[:4])))
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("bigint"))


def _schema(df: DataFrame, more: str):
    schema = df.schema
    for column in more.split(", "):
        schema = schema.add(*column.split())
    return schema


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write packed sequences with one folder per length, for loaders that batch equal lengths."""
    packed.write.partitionBy("length").parquet(path)


def packed_pieces_from_dir(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most 4096 tokens, with a checksum in place of each piece's ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
