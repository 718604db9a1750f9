"""Column functions: cent rounding like NumPy, band edges, names, parsing."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duka.functions.calendar import calendar_parts
from duka.functions.columns import customer_key, parse_sale_time, revenue_band, round_money, to_money


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=50, max_size=400))
def test_cent_rounding_matches_numpy(spark, thousandths):
    texts = [f"{'-' if t < 0 else ''}{abs(t) // 1000}.{abs(t) % 1000:03d}" for t in thousandths]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r.m for r in df.select(to_money(round_money(F.col("x"))).alias("m")).collect()]
    want = [Decimal(f"{np.round(float(t), 2):.2f}") for t in texts]
    assert got == want


def test_band_edges(spark):
    amounts = ["-5.00", "0.00", "0.01", "1000.00", "1000.01", "10000.00", "10000.01", "50000.00", "50000.01", None]
    df = spark.createDataFrame([(a,) for a in amounts], "a string").select(F.col("a").cast("decimal(12,2)").alias("a"))
    got = [r.b for r in df.select(revenue_band(F.col("a")).alias("b")).collect()]
    assert got == [None, None, "Low", "Low", "Medium", "Medium", "High", "High", "Premium", None]


def test_parse_and_calendar(spark):
    texts = ["2024-02-29 23:59:59", "2023-02-29 10:00:00", "2024-13-01 00:00:00", "2024-01-01 24:00:00",
             "2024-1-01 10:00:00", "01/02/2024 10:00", "2024-03-10 02:30:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_sale_time(F.col("t")).alias("ts"))
    parsed = [r.ts for r in df.collect()]
    assert [p is not None for p in parsed] == [True, False, False, False, False, False, True, False]
    parts = df.filter("ts is not null").select(*[c.alias(n) for n, c in calendar_parts(F.col("ts")).items()]).collect()
    assert (parts[0].month_name, parts[0].day_of_week, parts[0].is_weekend, parts[0].hour_of_day) == ("February", "Thursday", False, 23)
    assert (parts[1].day_of_week, parts[1].hour_of_day, parts[1].is_weekend) == ("Sunday", 2, True)


def test_customer_key_strips_one_float_suffix(spark):
    df = spark.createDataFrame([("711000000.0",), ("0711000000",), ("7.0.0",), (None,)], "p string")
    assert [r.c for r in df.select(customer_key(F.col("p")).alias("c")).collect()] == ["711000000", "0711000000", "7.0", None]


def test_a_final_line_break_is_part_of_a_phone(spark):
    # Made-up phones.
    from duka.functions.columns import customer_key
    from duka.operators.profile import phone_format_issues

    phones = spark.createDataFrame([("0712345678\n",), ("712345678.0\n",), ("0712345678",)], "customer_phone string")
    assert [r[0] for r in phones.select(customer_key(phones.customer_phone)).collect()] == ["0712345678\n", "712345678.0\n", "0712345678"]
    assert [(r.issue, r.lines) for r in phone_format_issues(phones).collect()] == [("other", 2)]
