"""Odd input that once gave wrong results: each case has its rows and expected result written out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from duka.functions.exact import exact_mean
from duka.operators.clean import rejection_reason
from duka.operators.components import bipartite_components, connected_components
from duka.plans.lateness import revenue_restatement
from duka.plans.runs import load_history
from duka.sources.landing_csv import read_landing_csv
from duka.streaming.sessions import sessions_batch
from tests import fixtures


def test_long_chains_need_few_rounds(spark, caplog):
    chain = [(i, i + 1) for i in range(1_000)] + [(5_000, 5_000), (None, 7)]
    with caplog.at_level("INFO", "duka.operators.components"):
        got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1_001)} | {5_000: 5_000}
    assert len([r for r in caplog.records if "round" in r.message]) < 20


def test_customers_linked_through_references(spark):
    edges = [("d", 1), ("c", 1), ("c", 2), ("b", 2), ("x", 3), ("z", 4), ("y", 4), ("z", 4)]
    got = {r.customer: r.component for r in bipartite_components(spark.createDataFrame(edges, "customer string, ref int"), "customer", "ref").collect()}
    assert got == {"b": "b", "c": "b", "d": "b", "x": "x", "y": "y", "z": "y"}


def test_means_are_rounded_once(spark):
    row = spark.sql("select 20049999L as total, 10000000L as n, cast(20049999 as decimal(38,2)) as wide").select(
        exact_mean(F.col("total"), F.col("n")), exact_mean(F.col("wide"), F.col("n"))
    ).first()
    assert tuple(row) == (Decimal("2.00"), Decimal("2.00"))


def test_trailing_line_breaks_and_huge_quantities_are_rejected(spark):
    lines = [fixtures.line(i, f"T{i}", **change) for i, change in enumerate([{}, {"qty": "5\n"}, {"qty": "3000000000"}, {"date": "2026-01-05 08:00:00\n"}])]
    df = fixtures.lines(spark, lines)
    got = {r.transaction_id: r.reason for r in df.withColumn("reason", rejection_reason(df)).collect()}
    assert got == {"T0": None, "T1": "bad_quantity", "T2": "bad_quantity", "T3": "bad_date"}


def test_csv_columns_have_no_limit(spark, tmp_path):
    names = [f"extra_{i}" for i in range(100)] + ["transaction_id"]
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "wide.csv").write_text(",".join(names) + "\n" + ",".join(["x"] * 100 + ["T1"]) + "\n")
    assert [(r.line_no, r.transaction_id, r.county) for r in read_landing_csv(spark, str(tmp_path)).collect()] == [(1, "T1", None)]


def test_a_batch_without_customers_gives_no_sessions(spark, tmp_path):
    batch = spark.createDataFrame([("T1", None, dt.datetime(2026, 1, 1, 9), Decimal("5.00"))], "transaction_id string, customer_phone string, transaction_date timestamp_ntz, amount decimal(12,2)")
    sessions_batch(batch, 0, str(tmp_path), dt.timedelta(minutes=30))
    assert spark.read.parquet(str(tmp_path / "sessions")).count() == 0


def test_load_history_lists_runs_of_either_log(spark):
    day = dt.datetime(2026, 1, 1)
    runs = spark.createDataFrame([(1, day, None), (2, day, day)], "run_id long, started_at timestamp, finished_at timestamp")
    batches = spark.createDataFrame([(1, 5, 3, None), (1, 2, None, 1), (9, 4, 4, 0)], "run_id long, offered long, inserted long, quarantined long")
    got = {tuple(r) for r in load_history(runs, batches).collect()}
    assert got == {(1, day, None, 7, 3, 1), (2, day, day, 0, 0, 0), (9, None, None, 4, 4, 0)}


def test_revenue_known_by_landing_month(spark):
    files = spark.sql("select * from values ('a', timestamp'2026-02-01 00:00:00'), ('b', timestamp'2026-04-30 23:00:00') as t(object_key, landed_at)")
    rows = [("a", 2026, 1, Decimal("10.00")), ("a", 2026, 1, None), ("b", 2026, 1, Decimal("2.50")), ("b", 2026, 3, None)]
    got = revenue_restatement(spark.createDataFrame(rows, "source_file string, year int, month int, amount decimal(12,2)"), files)
    assert {tuple(r) for r in got.collect()} == {
        (2026, 1, 2026, 2, 2, Decimal("10.00"), Decimal("10.00")), (2026, 1, 2026, 4, 1, Decimal("2.50"), Decimal("12.50")), (2026, 3, 2026, 4, 1, None, Decimal("0.00")),
    }
