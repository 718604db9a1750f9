"""Operators against brute-force Python on small, made-up inputs."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from duka.operators.components import bipartite_components
from duka.operators.durable import freeze, path_exists, remove_frozen, scratch_path
from duka.operators.ranking import equal_buckets, global_row_number
from duka.operators.sessions import sessions
from duka.plans import distribution
from duka.sources.tables import stored_sales
from duka.streaming.common import prefix_max_in_order


def test_global_row_number_and_buckets(spark):
    rnd = random.Random(3)
    rows = [(f"c{i:04d}", rnd.randint(0, 20)) for i in range(503)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = global_row_number(df, [F.col("v").desc(), F.col("k").asc()], "pos", partitions=7)
    total = F.lit(len(rows))
    got = got.withColumn("b", equal_buckets(F.col("pos"), total, 5)).collect()
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    want_pos = {k: i + 1 for i, (k, _) in enumerate(order)}
    assert {r.k: r.pos for r in got} == want_pos
    n, q, rem = len(rows), len(rows) // 5, len(rows) % 5
    sizes = [q + 1 if i < rem else q for i in range(5)]
    want_bucket = {}
    pos = 0
    for b, size in enumerate(sizes, start=1):
        for _ in range(size):
            want_bucket[order[pos][0]] = b
            pos += 1
    assert {r.k: r.b for r in got} == want_bucket


def test_sessions_match_brute_force(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 3, 1, 22, 0)
    rows = []
    for i in range(400):
        cust = "hot" if i % 3 == 0 else f"c{rnd.randint(0, 9)}"
        t = base + dt.timedelta(minutes=rnd.choice([0, 5, 29, 30, 31, 45, 90, 600]) * rnd.randint(0, 12))
        rows.append((cust, t, float(i), f"id{i}"))
    df = spark.createDataFrame(rows, "customer string, ts timestamp_ntz, amount double, tid string")
    got = sorted(
        (r.customer, r.session_start, r.session_end, r.purchases)
        for r in sessions(df, "customer", "ts", "amount", dt.timedelta(minutes=30), "tid").collect()
    )
    want = []
    by = {}
    for c, t, _, tid in rows:
        by.setdefault(c, []).append((t, tid))
    for c, evs in by.items():
        evs.sort()
        start = prev = evs[0][0]
        n = 1
        for t, _ in evs[1:]:
            if t - prev > dt.timedelta(minutes=30):
                want.append((c, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((c, start, prev, n))
    assert got == sorted(want)


def test_components_match_union_find(spark):
    rnd = random.Random(8)
    edges = [(f"u{rnd.randint(0, 60):02d}", f"r{rnd.randint(0, 45):02d}") for _ in range(70)]
    edges += [(f"chain{i}", f"link{i}") for i in range(12)] + [(f"chain{i + 1}", f"link{i}") for i in range(12)]
    df = spark.createDataFrame(edges, "customer string, ref string")
    got = {r.customer: r.component for r in bipartite_components(df, "customer", "ref").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_ref = {}
    for c, r in edges:
        by_ref.setdefault(r, []).append(c)
    for cs in by_ref.values():
        for c in cs[1:]:
            a, b = find(cs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for c, _ in edges:
        members.setdefault(find(c), set()).add(c)
    want = {c: min(ms) for ms in members.values() for c in ms}
    assert got == want
    assert got["chain12"] == "chain0"


def test_prefix_max_in_order(spark):
    rnd = random.Random(2)
    rows = [(f"f{f}", n, rnd.randint(0, 1000)) for f in range(4) for n in range(1, 60)]
    df = spark.createDataFrame(rows, "source_file string, line_no long, v int").withColumn("_blk", F.floor(F.col("line_no") / 7))
    got = prefix_max_in_order(df, "v", ["source_file", "_blk", "line_no"], ["source_file", "_blk"], start=5)
    got = {(r.source_file, r.line_no): r._prev_max for r in got.collect()}
    best = 5
    for f, n, v in sorted(rows):
        assert got[(f, n)] == best
        best = max(best, v)


def test_outliers_lie_above_the_exact_quantile(spark):
    rnd = random.Random(8)
    # Made-up amounts: many ties, one category with most rows, a null category, refunds below zero.
    rows = [(f"t{i}", rnd.choice(["hot"] * 5 + ["b", None]), Decimal(rnd.choice([-250, 5, 5, 999_999, 1_000_000, rnd.randint(-10**6, 10**9)])) / 100) for i in range(2000)]
    rows += [("one", "single", Decimal("7.00")), ("none", "hot", None)]
    sales = spark.createDataFrame(rows, "transaction_id string, product_category string, amount decimal(12,2)")
    for q in (0.5, 0.9, 0.999, 1.0):
        want = set()
        for category in {r[1] for r in rows}:
            own = sorted((r for r in rows if r[1] == category and r[2] is not None), key=lambda r: r[2])
            threshold = own[math.ceil(Decimal(str(q)) * len(own)) - 1][2]
            want |= {(*r, threshold) for r in own if r[2] > threshold}
        assert {tuple(r) for r in distribution.high_amount_outliers(sales, q).collect()} == want


def test_frozen_folders_can_be_removed(spark):
    kept = scratch_path(spark, "kept")
    spark.range(3).write.parquet(kept)
    path = freeze(spark.range(5)).inputFiles()[0].rsplit("/", 1)[0]
    assert path_exists(spark, path)
    remove_frozen(spark)
    assert not path_exists(spark, path) and path_exists(spark, kept)


def test_sample_is_seeded_and_partition_free(spark, sf01):
    sales = stored_sales(spark, sf01)
    a = {r.transaction_id for r in distribution.sample_transactions_by_month(sales.repartition(3), 0.05, 9).collect()}
    b = {r.transaction_id for r in distribution.sample_transactions_by_month(sales.repartition(13), 0.05, 9).collect()}
    assert a == b
    per_month = {(r.year, r.month): r.n for r in sales.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {}
    for r in distribution.sample_transactions_by_month(sales, 0.05, 9).collect():
        got[(r.year, r.month)] = got.get((r.year, r.month), 0) + 1
    for key, n in per_month.items():
        assert abs(got.get(key, 0) - 0.05 * n) <= 4 * math.sqrt(0.05 * 0.95 * n) + 1
