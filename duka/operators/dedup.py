"""Keep-first deduplication and the audits around it.

"First" is arrival order, not event time: the earliest line by (source_file, line_no).
The keep-first filter is a row_number() window limited to 1, which Spark plans as a
partial WindowGroupLimit before the shuffle: every map task forwards at most one line
per id, so an id that covers a third of all lines still sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duka.schema import LINE_KEY, RAW_SALE_COLUMNS, SALES_KEY


def keep_first(lines: DataFrame, key: str = SALES_KEY, order_by: list[str] = LINE_KEY) -> DataFrame:
    """One row per non-NULL key: the first in ``order_by`` order.  NULL keys are dropped."""
    w = Window.partitionBy(key).orderBy(*order_by)
    return (
        lines.filter(F.col(key).isNotNull())
        .withColumn("_pos", F.row_number().over(w))
        .filter(F.col("_pos") == 1)
        .drop("_pos")
    )


def dedup_audit(lines: DataFrame, key: str = SALES_KEY) -> DataFrame:
    """rows_in, null_id_rows, rows_out (distinct non-NULL keys) and duplicates_removed.

    Keys are counted per key first (map-side partial counts), so the distinct count is
    one aggregation over already reduced rows.
    """
    per_key = lines.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.sum("n").cast("bigint").alias("rows_in"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_id_rows"),
        F.count(key).cast("bigint").alias("rows_out"),
    ).select(
        F.coalesce("rows_in", F.lit(0)).cast("bigint").alias("rows_in"),
        "null_id_rows",
        "rows_out",
        (F.coalesce("rows_in", F.lit(0)) - F.col("null_id_rows") - F.col("rows_out")).cast("bigint").alias("duplicates_removed"),
    )


def duplicate_id_conflicts(lines: DataFrame, key: str = SALES_KEY) -> DataFrame:
    """Ids on two or more lines: line count, distinct versions of the sale cells, kept line.

    A version is the struct of the eleven sale cells; struct grouping treats NULL as equal
    to NULL.  Versions are reduced per (id, version) before the per-id count, so a hot id
    never gathers its lines in one task.
    """
    version = F.struct(*[F.col(c) for c in RAW_SALE_COLUMNS if c != key]).alias("_version")
    first = F.struct(*[F.col(c) for c in LINE_KEY]).alias("_first")
    per_version = (
        lines.filter(F.col(key).isNotNull())
        .groupBy(key, version)
        .agg(F.count(F.lit(1)).alias("n"), F.min(first).alias("_first"))
    )
    return (
        per_version.groupBy(key)
        .agg(
            F.sum("n").cast("bigint").alias("lines"),
            F.count(F.lit(1)).cast("bigint").alias("versions"),
            F.min("_first").alias("_first"),
        )
        .filter(F.col("lines") >= 2)
        .select(
            key,
            "lines",
            "versions",
            F.col("_first.source_file").alias("kept_file"),
            F.col("_first.line_no").cast("bigint").alias("kept_line"),
        )
    )
