"""Gap-based sessions: a session is a maximal run of a key's events, each at most ``gap``
after the one before it.

A plain window over each key's events would put a key that holds a third of all rows
into one task.  Here events are bucketed by (key, hour).  The previous event of a row
is found inside its bucket by a window, or, for a bucket's first row, from the last
event of the key's previous non-empty bucket, which comes from one summary row per
bucket.  Session numbers are a running count of session starts, again computed inside
buckets plus an offset from the bucket summaries.  Only bucket summaries (one row per
key and hour) are windowed per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, key: str, ts: str, gap: dt.timedelta, tiebreak: str) -> DataFrame:
    """Add ``session_no`` (1-based per key) to every event; ``tiebreak`` orders equal times."""
    b = events.withColumn("_bucket", _hour_bucket(F.col(ts)))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak)
    b = b.withColumn("_prev_in", F.lag(ts).over(in_bucket))
    summary = b.groupBy(key, "_bucket").agg(F.max(ts).alias("_last"))
    per_key = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.withColumn("_prev_bucket_last", F.lag("_last").over(per_key))
    b = b.join(summary.select(key, "_bucket", "_prev_bucket_last"), [key, "_bucket"])
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_bucket_last"))
    b = b.withColumn("_start", (prev.isNull() | (F.col(ts) > prev + F.lit(gap))).cast("int"))
    b = b.withColumn("_run", F.sum("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    starts = b.groupBy(key, "_bucket").agg(F.sum("_start").alias("_starts"))
    starts = starts.withColumn(
        "_offset", F.coalesce(F.sum("_starts").over(per_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    b = b.join(starts.select(key, "_bucket", "_offset"), [key, "_bucket"])
    return b.withColumn("session_no", (F.col("_offset") + F.col("_run")).cast("bigint")).drop(
        "_bucket", "_prev_in", "_prev_bucket_last", "_start", "_run", "_offset"
    )


def _hour_bucket(ts):
    """Whole hours since the epoch of a TIMESTAMP_NTZ, independent of the session zone."""
    days = F.unix_date(F.to_date(ts)).cast("bigint")
    return days * 24 + F.hour(ts)


def sessions(events: DataFrame, key: str, ts: str, amount: str, gap: dt.timedelta, tiebreak: str) -> DataFrame:
    """One row per session: key, session_start, session_end, purchases, revenue."""
    s = sessionize(events, key, ts, gap, tiebreak)
    return s.groupBy(key, "session_no").agg(
        F.min(ts).alias("session_start"),
        F.max(ts).alias("session_end"),
        F.count(F.lit(1)).cast("bigint").alias("purchases"),
        F.sum(amount).cast("decimal(22,2)").alias("revenue"),
    ).drop("session_no")
