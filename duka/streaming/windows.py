"""Hourly event-time windows over the ingest stream, ignoring lines that arrive late.

A row is late when its event time is more than ``lateness`` before the largest event
time among all rows earlier in arrival order.  Spark's watermark advances only between
micro-batches, so its drops depend on batch sizes; here the running maximum is carried
row by row instead.  The state between batches is one value, the largest event time
seen so far; inside a batch the running maximum comes from ``prefix_max_in_order``,
which works in blocks of at most ``block_lines`` lines of one file.  Each batch appends
partial hourly sums; a window's result is the sum over batches.  Windows whose end lies
more than ``lateness`` behind the latest event time can no longer change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duka.operators.durable import path_exists
from duka.schema import SALES_SCHEMA
from duka.streaming.common import file_stream, prefix_max_in_order, run_to_completion

ARRIVAL_SCHEMA = T.StructType(
    SALES_SCHEMA.fields + [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
)


def windows_batch(rows: DataFrame, batch_id: int, state_dir: str, lateness: dt.timedelta, block_lines: int) -> None:
    spark = rows.sparkSession
    max_dir = f"{state_dir.rstrip('/')}/max_event"
    part_dir = f"{state_dir.rstrip('/')}/windows"
    start = None
    if path_exists(spark, max_dir):
        start = spark.read.parquet(max_dir).filter(F.col("batch_id") < batch_id).agg(F.max("max_event")).first()[0]
    blocked = rows.withColumn("_blk", F.floor(F.col("line_no") / block_lines))
    p = prefix_max_in_order(
        blocked, "transaction_date", ["source_file", "_blk", "line_no"], ["source_file", "_blk"], start
    )
    on_time = p.filter(
        F.col("_prev_max").isNull() | (F.col("transaction_date") >= F.col("_prev_max") - F.lit(lateness))
    )
    hourly = on_time.groupBy(F.window("transaction_date", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.sum("amount").cast("decimal(22,2)").alias("revenue"),
    )
    hourly.write.mode("overwrite").parquet(f"{part_dir}/batch_id={batch_id}")
    newest = rows.agg(F.max("transaction_date").alias("m")).first()["m"]
    best = max([t for t in (start, newest) if t is not None], default=None)
    spark.createDataFrame([(best,)], "max_event timestamp_ntz").write.mode("overwrite").parquet(
        f"{max_dir}/batch_id={batch_id}"
    )


def stream_hourly_windows_watermark(
    spark: SparkSession,
    rows_dir: str,
    state_dir: str,
    checkpoint: str,
    lateness: dt.timedelta = dt.timedelta(hours=48),
    files_per_batch: int | None = None,
    block_lines: int = 1_000_000,
) -> DataFrame:
    """Hourly windows (window_start, transactions, revenue) of on-time cleaned rows.

    ``rows_dir`` holds cleaned sales with the (source_file, line_no) of their kept line,
    in files that arrive in arrival order.
    """
    stream = file_stream(spark, rows_dir, ARRIVAL_SCHEMA, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: windows_batch(df, bid, state_dir, lateness, block_lines))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    parts = spark.read.parquet(f"{state_dir.rstrip('/')}/windows")
    return parts.groupBy("window_start").agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )
