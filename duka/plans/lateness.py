"""Lateness of cleaned sales against arrival order, as one batch job.

A row is late when its sale time is more than ``lateness`` before the latest sale time
among rows that arrived earlier (arrival order is that of the line each row kept).  This
is the rule the hourly stream applies row by row; here it runs over the whole cleaned
landing data at once, so the dropped rows can be counted and the lateness allowance
sized.  The running maximum is computed in blocks of at most ``block_lines`` lines of one
file, so no window spans more than one block of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duka.operators.clean import clean_sales_with_arrival
from duka.operators.durable import freeze
from duka.sources.landing import listed_lines
from duka.sources.tables import raw_files, raw_lines
from duka.streaming.common import prefix_max_in_order

LATENESS = dt.timedelta(hours=48)


def late_lines_by_hour(
    rows: DataFrame, lateness: dt.timedelta = LATENESS, block_lines: int = 1_000_000
) -> DataFrame:
    """Per hour window of sale time: rows on time and rows late, with their revenue.

    ``rows`` are cleaned sales with the (source_file, line_no) of their kept line.
    """
    needed = rows.select("source_file", "line_no", "transaction_date", "amount", F.floor(F.col("line_no") / block_lines).alias("_blk"))
    blocked = freeze(needed, "sale-times")
    p = prefix_max_in_order(blocked, "transaction_date", ["source_file", "_blk", "line_no"], ["source_file", "_blk"])
    late = F.col("_prev_max").isNotNull() & (F.col("transaction_date") < F.col("_prev_max") - F.lit(lateness))
    return p.groupBy(F.window("transaction_date", "1 hour").start.alias("window_start")).agg(
        F.count_if(~late).cast("bigint").alias("on_time"),
        F.count_if(late).cast("bigint").alias("late"),
        F.sum(F.when(late, F.col("amount"))).cast("decimal(22,2)").alias("late_revenue"),
    )


def late_lines_by_hour_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """late_lines_by_hour over the cleaned landing data in ``tables_dir``."""
    return late_lines_by_hour(clean_sales_with_arrival(listed_lines(raw_lines(spark, tables_dir))))


def revenue_restatement(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Per sale month, how the revenue known for it grew with each month in which files landed.

    ``rows`` are cleaned sales with the source_file of the line each one kept.
    revenue_to_date adds up all landings up to and including the row's.
    """
    landed = files.select(F.col("object_key").alias("source_file"), F.to_utc_timestamp("landed_at", F.current_timezone()).alias("landed"))
    known = rows.join(landed, "source_file")
    keys = ["year", "month", "landed_year", "landed_month"]
    months = (
        known.groupBy("year", "month", F.year("landed").alias("landed_year"), F.month("landed").alias("landed_month"))
        .agg(F.count("*").alias("transactions"), F.sum("amount").cast("decimal(22,2)").alias("revenue"))
    )
    # One row per landing month of a sale month, however many sales there are.
    so_far = Window.partitionBy("year", "month").orderBy("landed_year", "landed_month").rowsBetween(Window.unboundedPreceding, 0)
    to_date = F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).cast("decimal(22,2)")
    return months.select(*keys, "transactions", "revenue", to_date.alias("revenue_to_date"))


def revenue_restatement_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """revenue_restatement over the landing zone in ``tables_dir``."""
    return revenue_restatement(clean_sales_with_arrival(listed_lines(raw_lines(spark, tables_dir))), raw_files(spark, tables_dir))
