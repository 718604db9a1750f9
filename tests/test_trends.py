"""Trend reports against rows worked out by hand, with NULL labels, gaps, zero and missing revenue."""

from __future__ import annotations

from decimal import Decimal

import pytest

from duka.plans import trends

# Made-up sales: label, year, month, amount.
SALES = [
    ("North", 2023, 12, "3.00"),
    ("North", 2024, 1, "2.00"), ("North", 2024, 1, "2.00"),
    ("North", 2024, 3, "5.00"), ("North", 2024, 4, None), ("North", 2024, 12, "4.00"), ("North", 2024, None, "9.00"),
    (None, 2024, 1, "0.00"), (None, 2024, 2, "1.00"), (None, 2024, 5, "200.00"), (None, 2024, 6, "200.01"),
    ("South", 2024, 5, "200.00"), ("South", 2024, 6, "199.99"),
]


def _sales(spark, label):
    rows = [(*r[:3], r[3] and Decimal(r[3])) for r in SALES]
    return spark.createDataFrame(rows, f"{label} string, year int, month int, amount decimal(12,2)")


@pytest.mark.parametrize("report, label, expected", [
    (trends.county_month_growth, "county", {
        ("North", 2023, 12, 1, "3.00", None, None), ("North", 2024, 1, 2, "4.00", "3.00", "33.33"), ("North", 2024, 3, 1, "5.00", None, None),
        ("North", 2024, 4, 1, None, "5.00", None), ("North", 2024, 12, 1, "4.00", None, None),
        (None, 2024, 1, 1, "0.00", None, None), (None, 2024, 2, 1, "1.00", "0.00", None),
        (None, 2024, 5, 1, "200.00", None, None), (None, 2024, 6, 1, "200.01", "200.00", "0.01"),
        ("South", 2024, 5, 1, "200.00", None, None), ("South", 2024, 6, 1, "199.99", "200.00", "-0.01"),
    }),
    (trends.category_yoy_growth, "product_category", {
        ("North", 2023, 12, "3.00", None, None), ("North", 2024, 1, "4.00", None, None), ("North", 2024, 3, "5.00", None, None),
        ("North", 2024, 4, None, None, None), ("North", 2024, 12, "4.00", "3.00", "33.33"),
        (None, 2024, 1, "0.00", None, None), (None, 2024, 2, "1.00", None, None),
        (None, 2024, 5, "200.00", None, None), (None, 2024, 6, "200.01", None, None),
        ("South", 2024, 5, "200.00", None, None), ("South", 2024, 6, "199.99", None, None),
    }),
    (trends.shop_running_revenue, "shop_name", {
        ("North", 2023, 12, "3.00", "3.00"), ("North", 2024, 1, "4.00", "7.00"), ("North", 2024, 3, "5.00", "12.00"),
        ("North", 2024, 4, None, "12.00"), ("North", 2024, 12, "4.00", "16.00"),
        (None, 2024, 1, "0.00", "0.00"), (None, 2024, 2, "1.00", "1.00"),
        (None, 2024, 5, "200.00", "201.00"), (None, 2024, 6, "200.01", "401.01"),
        ("South", 2024, 5, "200.00", "200.00"), ("South", 2024, 6, "199.99", "399.99"),
    }),
])
def test_trends_by_hand(spark, report, label, expected):
    got = report(_sales(spark, label)).collect()
    assert {tuple(str(v) if isinstance(v, Decimal) else v for v in r) for r in got} == expected
    assert len(got) == len(expected)
