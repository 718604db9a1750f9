"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  ``run`` writes every stage's result as
Parquet under the session's checkpoint folder and reads it again, so a lost executor
never sends the work back to an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duka.llm.line_dedup import drop_repeated_lines
from duka.llm.packing import pack_documents
from duka.llm.quality_model import fit_quality, score_quality
from duka.llm.quality_rules import judge_by_rules
from duka.llm.simhash import keep_one_of_each_group
from duka.operators.durable import freeze
from duka.sources.tables import read_table

LEAST_QUALITY = 0.3
ROWS_AT_ONCE = 1_000  # that Spark hands to a Python worker; documents are long, and its usual 10,000 take up much memory


def _send_fewer_rows(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier gives less than ``LEAST_QUALITY``; it learns from the folder's labels."""
    _send_fewer_rows(spark)
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = score_quality(docs, model, score="_score")
    return scored.filter(F.col("_score") >= LEAST_QUALITY).select(*docs.columns)


def drop_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that voting rules find more likely bad than good."""
    _send_fewer_rows(spark)
    return judge_by_rules(docs).filter("kept").select(*docs.columns)


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier one, and documents left without any."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of three-word shingles are within three bits."""
    _send_fewer_rows(spark)
    return keep_one_of_each_group(docs, shingle=3, max_bits=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into sequences of power-of-two lengths with ``$TOKENIZER_DIR/word_bpe_49k.json``."""
    _send_fewer_rows(spark)
    return pack_documents(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_by_rules),
    ("line dedup", drop_lines_seen_before),
    ("near-copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed sequences."""
    rows = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        rows = freeze(stage(spark, rows, tables_dir), name.replace(" ", "-"))
    return rows
