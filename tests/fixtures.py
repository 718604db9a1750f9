"""Small raw-line tables built in the tests.  All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duka.schema import RAW_LINE_SCHEMA

# Made-up landing lines: raw/a.csv, then raw/late/b.csv (which also re-sends T02 with a
# bad date).  Cells are the texts as written; '' is an empty cell and None a missing one.
EDGE_LINES = [
    ("raw/a.csv", 1, "T01", "2026-01-02 07:00:00", "Shop A", "North", "Clothing", "1", "1000.00", "1000.00", "M-Pesa", "MP10000001", "0710000001"),
    ("raw/a.csv", 2, "T02", "2026-01-03 21:59:00", "Shop A", "North", "Clothing", "1", "1.015", "1000.006", "Cash", "", "0710000002"),
    ("raw/a.csv", 3, "T03", "2026-01-04 12:00:00", 'Shop "B", Ltd', "South", "Food & Beverage", "2.9", "0.545", "10000.00", "Card", "NULL", "0710000003"),
    ("raw/a.csv", 4, "T01", "2026-01-01 08:00:00", "Shop C", "South", "Clothing", "1", "9.00", "9.00", "Cash", "", "0710000004"),
    ("raw/a.csv", 5, "T04", "2026-01-05 09:00:00", "Shop C", "", "Furniture", "1", "0.125", "50000.00", "", "", "0710000005"),
    ("raw/late/b.csv", 1, "T02", "not a date", "Shop C", "South", "Clothing", "1", "7.00", "7.00", "Card", "", "0710000006"),
    ("raw/late/b.csv", 2, "T05", "2026-02-07 10:00:00", "Shop C", "South", "Furniture", "1", "50000.01", "50000.01", "M-Pesa", "", "0710000007"),
    ("raw/late/b.csv", 3, "T06", "2026-02-09 11:00:00", "Shop A", "North", "Clothing", "1", "0.004", "0.004", "m-pesa", "", "0710000008"),
    ("raw/late/b.csv", 4, "T07", "2025-01-06 13:00:00", "Shop A", "North", "Clothing", "1", "1000.004", "1000.004", "Cash", "", "0710000009"),
    ("raw/late/b.csv", 5, "T08", "2026-02-10 14:00:00", "Shop A", "North", "Clothing", "1", "-5.00", "-5.00", "Card", "", "0710000010"),
]


def lines(spark: SparkSession, rows=EDGE_LINES) -> DataFrame:
    return spark.createDataFrame(rows, RAW_LINE_SCHEMA)


def line(n: int, tid, date="2026-03-01 10:00:00", qty="1", price="10.00", amount="10.00", method="Cash", ref="", phone="0711111111", shop="Shop A", county="North", cat="Clothing", file="raw/c.csv"):
    return (file, n, tid, date, shop, county, cat, qty, price, amount, method, ref, phone)
