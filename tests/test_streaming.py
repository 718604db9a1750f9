"""Streaming jobs: results independent of batch sizes and of restarts."""

from __future__ import annotations

import datetime as dt
import random
import time
import uuid
from decimal import Decimal

from pyspark.sql import functions as F
from duka.operators.durable import scratch_path
from duka.sources.landing import listed_lines
from duka.streaming import windows
from tests import fixtures


def _land(spark, rows, folder, schema=None, chunk=3):
    """Write rows as files of ``chunk`` rows each, one after another (made-up data)."""
    for i in range(0, len(rows), chunk):
        df = spark.createDataFrame(rows[i : i + chunk], schema) if schema else fixtures.lines(spark, rows[i : i + chunk])
        df.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def test_hourly_windows_drop_late_rows_like_a_running_max(spark):
    rnd = random.Random(4)
    base = dt.datetime(2025, 5, 1, 0, 0)
    rows = []
    for i in range(120):
        t = base + dt.timedelta(hours=i * 2 + rnd.choice([0, 0, 0, -60, -47, -49, 3]))
        rows.append((f"id{i}", t, Decimal("10.00"), f"raw/f{i // 40}.csv", i % 40 + 1))
    schema = "transaction_id string, transaction_date timestamp_ntz, amount decimal(12,2), source_file string, line_no long"
    df = spark.createDataFrame(rows, schema)
    full = df
    for c, t in [(f.name, f.dataType) for f in windows.ARRIVAL_SCHEMA.fields if f.name not in df.columns]:
        full = full.withColumn(c, F.lit(None).cast(t))
    full = full.select(*[f.name for f in windows.ARRIVAL_SCHEMA.fields])
    folder = scratch_path(spark, "rows")
    ordered = sorted(full.collect(), key=lambda r: (r.source_file, r.line_no))
    _land(spark, [tuple(r) for r in ordered], folder, windows.ARRIVAL_SCHEMA, chunk=25)
    got = windows.stream_hourly_windows_watermark(
        spark, folder, scratch_path(spark, "st"), scratch_path(spark, "ck"), files_per_batch=1, block_lines=8
    )
    got = {r.window_start: r.transactions for r in got.collect()}
    want = {}
    best = None
    for r in ordered:
        t = r.transaction_date
        if best is None or t >= best - dt.timedelta(hours=48):
            key = t.replace(minute=0, second=0, microsecond=0)
            want[key] = want.get(key, 0) + 1
        best = t if best is None else max(best, t)
    assert got == want


def test_sessions_stream_matches_batch_in_any_order(spark):
    from duka.schema import SALES_SCHEMA
    from duka.streaming import sessions as sess

    rnd = random.Random(9)
    base = dt.datetime(2025, 5, 1, 8, 0)
    rows = []
    for i in range(150):
        cust = rnd.choice(["0711", "0722", "0733.0", "0744"])
        t = base + dt.timedelta(minutes=rnd.choice([0, 10, 25, 31, 40, 70]) * rnd.randint(0, 30))
        rows.append((f"id{i:03d}", t, cust, Decimal("5.00")))
    rnd.shuffle(rows)
    cols = [f.name for f in SALES_SCHEMA.fields]
    full = []
    for tid, t, phone, amount in rows:
        d = dict.fromkeys(cols)
        d.update(transaction_id=tid, transaction_date=t, customer_phone=phone, amount=amount)
        full.append(tuple(d[c] for c in cols))
    folder = scratch_path(spark, "sales")
    _land(spark, full, folder, SALES_SCHEMA, chunk=20)
    got = sess.stream_customer_sessions(spark, folder, scratch_path(spark, "st"), scratch_path(spark, "ck"), files_per_batch=1)
    want = sess.customer_sessions(spark.createDataFrame(full, SALES_SCHEMA))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
