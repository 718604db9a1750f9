"""Column names, types and limits shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven sale columns of a landed CSV file, in the order the files are written.
RAW_SALE_COLUMNS = [
    "transaction_id",
    "transaction_date",
    "shop_name",
    "county",
    "product_category",
    "quantity",
    "unit_price",
    "total_amount",
    "payment_method",
    "mpesa_ref",
    "customer_phone",
]

# Columns that locate a raw line and define arrival order.
LINE_KEY = ["source_file", "line_no"]

RAW_LINE_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), False), T.StructField("line_no", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_SALE_COLUMNS]
)

# Cell texts that mean "missing" when a CSV is read with pandas defaults.  A cell must
# equal one of them exactly (no trimming, case kept) to become NULL.
NA_TOKENS = [
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

MONEY = T.DecimalType(12, 2)

# The warehouse table: (name, Spark type, maximum text length or None).
SALES_COLUMNS: list[tuple[str, T.DataType, int | None]] = [
    ("transaction_id", T.StringType(), 50),
    ("transaction_date", T.TimestampNTZType(), None),
    ("year", T.IntegerType(), None),
    ("month", T.IntegerType(), None),
    ("month_name", T.StringType(), 20),
    ("hour_of_day", T.IntegerType(), None),
    ("day_of_week", T.StringType(), 20),
    ("is_weekend", T.BooleanType(), None),
    ("shop_name", T.StringType(), 100),
    ("county", T.StringType(), 100),
    ("product_category", T.StringType(), 100),
    ("quantity", T.IntegerType(), None),
    ("unit_price", MONEY, None),
    ("amount", MONEY, None),
    ("payment_method", T.StringType(), 50),
    ("mpesa_ref", T.StringType(), 50),
    ("is_mpesa", T.BooleanType(), None),
    ("revenue_band", T.StringType(), 20),
    ("customer_phone", T.StringType(), 20),
]

SALES_COLUMN_NAMES = [name for name, _, _ in SALES_COLUMNS]

SALES_SCHEMA = T.StructType(
    [T.StructField(name, dtype, name != "transaction_id") for name, dtype, _ in SALES_COLUMNS]
)

SALES_KEY = "transaction_id"

# Raw text columns whose length is limited by the warehouse table.
RAW_TEXT_LIMITS = {
    "transaction_id": 50,
    "payment_method": 50,
    "mpesa_ref": 50,
    "shop_name": 100,
    "county": 100,
    "product_category": 100,
    "customer_phone": 20,
}

# Cleaned columns compared when a resent id meets its stored row.
COMPARED_COLUMNS = [
    "transaction_date",
    "shop_name",
    "county",
    "product_category",
    "quantity",
    "unit_price",
    "amount",
    "payment_method",
]

# The four canonical payment labels.
PAYMENT_METHODS = ["M-Pesa", "Cash", "Card", "Bank Transfer"]

# Revenue bands: right-closed intervals (lower, upper] with their labels, in report order.
BAND_EDGES = [0, 1000, 10000, 50000]
BAND_LABELS = ["Low", "Medium", "High", "Premium"]
