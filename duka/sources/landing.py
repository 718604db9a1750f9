"""The landing zone: which objects are sales files, and their lines in arrival order.

An object is read when its key starts with the landing prefix 'raw/' and ends with
'.csv', case-sensitively and at any depth; '.CSV', '.csv.tmp', '_SUCCESS' and keys
outside the prefix are skipped.  Arrival order is the byte order of the object key,
then the line number inside the object.

The listing predicate is applied straight to the line table's ``source_file``, so the
filter is pushed into the Parquet scan and no join with the listing is needed.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duka.functions.columns import na_to_null
from duka.schema import LINE_KEY, NA_TOKENS, RAW_SALE_COLUMNS

log = logging.getLogger(__name__)

LANDING_PREFIX = "raw/"
SALES_SUFFIX = ".csv"


def is_listed(key: Column, prefix: str = LANDING_PREFIX, suffix: str = SALES_SUFFIX) -> Column:
    """True for object keys the ingest reads."""
    return key.startswith(prefix) & key.endswith(suffix)


def listed_objects(raw_files: DataFrame) -> DataFrame:
    """Listing rows of the objects the ingest reads."""
    return raw_files.filter(is_listed(F.col("object_key")))


def skipped_objects(raw_files: DataFrame) -> DataFrame:
    """Objects the ingest does not read, with the reason: 'outside_prefix' or 'not_csv'."""
    key = F.col("object_key")
    reason = (
        F.when(~key.startswith(LANDING_PREFIX), F.lit("outside_prefix"))
        .when(~key.endswith(SALES_SUFFIX), F.lit("not_csv"))
    )
    return (
        raw_files.select("object_key", "size_bytes", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def listed_lines(raw_lines: DataFrame, tokens: list[str] = NA_TOKENS) -> DataFrame:
    """Every line of every listed object, sale cells as text with missing tokens as NULL.

    Columns: source_file, line_no and the eleven sale columns.  Nothing is merged or
    dropped; repeated lines all appear.  Cells a file lacks are already NULL.
    """
    present = set(raw_lines.columns)
    cells = [
        (na_to_null(F.col(c), tokens) if c in present else F.lit(None).cast("string")).alias(c)
        for c in RAW_SALE_COLUMNS
    ]
    return raw_lines.filter(is_listed(F.col("source_file"))).select(*LINE_KEY, *cells)


def file_line_counts(raw_files: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Lines per listed object, 0 for header-only or empty files.

    Lines are counted per file first (one row per file leaves the map side), then the
    small per-file result is joined to the listing, so header-only files show 0.
    """
    counts = (
        raw_lines.filter(is_listed(F.col("source_file")))
        .groupBy(F.col("source_file").alias("object_key"))
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    return (
        listed_objects(raw_files)
        .select("object_key")
        .join(counts, "object_key", "left")
        .select("object_key", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"))
    )


def log_extract_summary(raw_files: DataFrame, raw_lines: DataFrame, counts_path: str | None = None) -> dict:
    """Log the number of listed files and lines; returns the figures.

    With ``counts_path`` the lines of every file are written there, as the run's own record.
    """
    counts = file_line_counts(raw_files, raw_lines)
    if counts_path:
        counts.write.mode("overwrite").parquet(counts_path)
        counts = counts.sparkSession.read.parquet(counts_path)
    row = counts.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("line_count").alias("lines"),
        F.sum(F.when(F.col("line_count") == 0, 1).otherwise(0)).alias("empty_files"),
        F.max("line_count").alias("largest_file_lines"),
    ).first()
    summary = row.asDict()
    log.info(
        "listed %s files holding %s lines (%s without lines, largest %s lines)",
        summary["files"], summary["lines"], summary["empty_files"], summary["largest_file_lines"],
    )
    return summary
