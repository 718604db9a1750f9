"""Streaming aggregates kept up to date as stored sales or landed objects stream in.

Each is a native update-mode streaming aggregation; every micro-batch appends the groups
it changed to a changelog, and the current result is the latest version of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duka.schema import SALES_SCHEMA
from duka.sources.landing import is_listed
from duka.streaming.common import file_stream, latest_per_key, run_to_completion, start_update_aggregate


def stream_monthly_revenue(spark: SparkSession, sales_dir: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Running count and revenue per (year, month) over a stream of stored sales."""
    s = file_stream(spark, sales_dir, SALES_SCHEMA, files_per_batch)
    agg = s.groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.sum("amount").cast("decimal(22,2)").alias("total_revenue"),
    )
    run_to_completion(start_update_aggregate(agg, out, checkpoint))
    return latest_per_key(spark.read.parquet(out), ["year", "month"])


def stream_daily_county_revenue(spark: SparkSession, sales_dir: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Tumbling one-day event-time windows of count and revenue per county.

    No row is dropped for lateness: every (county, day) group stays updatable.
    """
    s = file_stream(spark, sales_dir, SALES_SCHEMA, files_per_batch).filter(F.col("transaction_date").isNotNull())
    agg = s.groupBy("county", F.window("transaction_date", "1 day").alias("w")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.sum("amount").cast("decimal(22,2)").alias("revenue"),
    ).select("county", F.to_date(F.col("w.start")).alias("day"), "transactions", "revenue")
    run_to_completion(start_update_aggregate(agg, out, checkpoint))
    return latest_per_key(spark.read.parquet(out), ["county", "day"])


def stream_file_landing_monitor(
    spark: SparkSession, listing_dir: str, line_counts: DataFrame, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Per landing hour (UTC): sales files, bytes and lines that arrived.

    The listing arrives as a stream; each object's line count comes from ``line_counts``
    (object_key, line_count), a static table joined to the stream.
    """
    schema = "object_key string, size_bytes bigint, landed_at timestamp, header string"
    s = file_stream(spark, listing_dir, spark.createDataFrame([], schema).schema, files_per_batch)
    listed = s.filter(is_listed(F.col("object_key")))
    joined = listed.join(line_counts, "object_key", "left")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("landed_at") / 3600) * 3600)
    agg = joined.groupBy(hour.alias("landing_hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.coalesce(F.sum("line_count"), F.lit(0)).cast("bigint").alias("lines"),
    )
    run_to_completion(start_update_aggregate(agg, out, checkpoint))
    return latest_per_key(spark.read.parquet(out), ["landing_hour"])
