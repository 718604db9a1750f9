"""Jobs on sales that are already stored.  All rows are made up."""

from __future__ import annotations

import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from duka.plans.reports import report_suite
from duka.sources.landing import listed_lines
from tests.fixtures import line


def _rows(df):
    return sorted(df.collect(), key=lambda r: r.transaction_id)


def _days(n, start=0):
    return [line(i, f"{month}-{i:03d}", date=f"2026-{month}-{1 + i % 28:02d} 10:00:00") for month in ("01", "02") for i in range(start, n)]


def test_the_secret_is_in_no_plan(spark):
    from duka.functions.pseudonyms import pseudonyms

    df = spark.range(1).select(pseudonyms("made-up secret", "phone")(F.col("id").cast("string")))
    assert "made-up" not in df._jdf.queryExecution().toString()
