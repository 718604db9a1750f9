"""Shopping sessions per customer over a stream of stored sales, in any arrival order.

A session is a maximal run of a customer's purchases, each at most ``gap`` after the one
before.  A new purchase at time t can only change sessions that lie within ``gap`` of t,
so each micro-batch

  1. stores its purchases (partitioned by month),
  2. finds, per touched customer, the current sessions overlapping
     [first new purchase - gap, last new purchase + gap] and retires them,
  3. recomputes sessions from the customer's stored purchases in the span those retired
     sessions and the new purchases cover, and stores them as this batch's version.

Sessions outside that span cannot merge with anything inside it, so they stay as they
are.  A stream that arrives roughly in time order therefore touches only recent days of
history; reads of stored purchases and sessions are pruned by month.  The current
sessions are the stored versions that no later batch retired.  A replayed batch reads
only the state of earlier batches and rewrites its own folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duka.functions.columns import customer_key
from duka.operators.durable import freeze, path_exists
from duka.operators.sessions import sessions
from duka.schema import SALES_SCHEMA
from duka.streaming.common import file_stream, run_to_completion

GAP = dt.timedelta(minutes=30)

SESSION_COLUMNS = ["customer", "session_start", "session_end", "purchases", "revenue"]


def _events(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("customer_phone").isNotNull() & F.col("transaction_date").isNotNull()).select(
        customer_key(F.col("customer_phone")).alias("customer"), "transaction_date", "amount", "transaction_id"
    )


def customer_sessions(sales: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Sessions over a whole (batch) sales table."""
    return sessions(_events(sales), "customer", "transaction_date", "amount", gap, "transaction_id")


def _read(spark: SparkSession, path: str, before: int | None = None, upto: int | None = None) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    if upto is not None:
        df = df.filter(F.col("batch_id") <= upto)
    return df


def _month(c):
    return F.trunc(F.to_date(c), "month")


def _month_of(t: dt.datetime) -> dt.date:
    return dt.date(t.year, t.month, 1)


def current_sessions(spark: SparkSession, root: str, before: int | None = None, min_end_month: dt.date | None = None) -> DataFrame | None:
    """Stored session versions not retired by any batch (earlier than ``before``)."""
    stored = _read(spark, f"{root}/sessions", before=before)
    if stored is None:
        return None
    if min_end_month is not None:
        stored = stored.filter(F.col("end_month") >= F.lit(min_end_month))
    retired = _read(spark, f"{root}/retired", before=before)
    if retired is not None:
        if min_end_month is not None:
            retired = retired.filter(F.col("end_month") >= F.lit(min_end_month))
        gone = retired.select("customer", "session_start", F.col("version").alias("batch_id"))
        stored = stored.join(gone, ["customer", "session_start", "batch_id"], "left_anti")
    return stored


def sessions_batch(batch: DataFrame, batch_id: int, state_dir: str, gap: dt.timedelta) -> None:
    spark = batch.sparkSession
    root = state_dir.rstrip("/")
    own = f"{root}/events/batch_id={batch_id}"
    events = _events(batch).withColumn("month", _month("transaction_date"))
    events.write.mode("overwrite").partitionBy("month").parquet(own)
    new = spark.read.schema(events.schema).parquet(own)  # a batch without customers leaves no file to infer it from
    touched = new.groupBy("customer").agg(F.min("transaction_date").alias("_lo"), F.max("transaction_date").alias("_hi"))
    span = touched.agg(F.min("_lo").alias("lo"), F.max("_hi").alias("hi")).first()
    session_schema = "customer string, session_start timestamp_ntz, session_end timestamp_ntz, purchases bigint, revenue decimal(22,2), end_month date"
    if span is None or span["lo"] is None:
        spark.createDataFrame([], session_schema).write.mode("overwrite").parquet(f"{root}/sessions/batch_id={batch_id}")
        return
    current = current_sessions(spark, root, before=batch_id, min_end_month=_month_of(span["lo"] - gap))
    window_lo, window_hi = F.col("_lo") - F.lit(gap), F.col("_hi") + F.lit(gap)
    if current is not None:
        affected = freeze(
            current.join(touched, "customer")
            .filter((F.col("session_end") >= window_lo) & (F.col("session_start") <= window_hi))
            .select("customer", "session_start", "session_end", F.col("batch_id").alias("version"), "end_month"),
            "session-affected",
        )
        reach = affected.groupBy("customer").agg(F.min("session_start").alias("_alo"), F.max("session_end").alias("_ahi"))
        region = touched.join(reach, "customer", "left").select(
            "customer",
            F.least("_lo", F.coalesce("_alo", "_lo")).alias("_rlo"),
            F.greatest("_hi", F.coalesce("_ahi", "_hi")).alias("_rhi"),
        )
    else:
        affected = None
        region = touched.select("customer", F.col("_lo").alias("_rlo"), F.col("_hi").alias("_rhi"))
    bounds = region.agg(F.min("_rlo").alias("lo"), F.max("_rhi").alias("hi")).first()
    stored_events = _read(spark, f"{root}/events", upto=batch_id).filter(
        F.col("month").between(F.lit(_month_of(bounds["lo"])), F.lit(_month_of(bounds["hi"])))
    )
    in_region = stored_events.join(region, "customer").filter(
        (F.col("transaction_date") >= F.col("_rlo")) & (F.col("transaction_date") <= F.col("_rhi"))
    )
    fresh = sessions(in_region, "customer", "transaction_date", "amount", gap, "transaction_id")
    fresh.withColumn("end_month", _month("session_end")).write.mode("overwrite").parquet(f"{root}/sessions/batch_id={batch_id}")
    retired_schema = "customer string, session_start timestamp_ntz, session_end timestamp_ntz, version int, end_month date"
    (affected if affected is not None else spark.createDataFrame([], retired_schema)).write.mode("overwrite").parquet(
        f"{root}/retired/batch_id={batch_id}"
    )


def stream_customer_sessions(
    spark: SparkSession, sales_dir: str, state_dir: str, checkpoint: str, files_per_batch: int | None = None, gap: dt.timedelta = GAP
) -> DataFrame:
    """Run the session stream over everything in ``sales_dir``; returns the current sessions."""
    stream = file_stream(spark, sales_dir, SALES_SCHEMA, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: sessions_batch(df, bid, state_dir, gap))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return current_sessions(spark, state_dir.rstrip("/")).select(*SESSION_COLUMNS)
