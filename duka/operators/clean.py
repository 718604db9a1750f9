"""Validation and cleaning of keep-first survivors into warehouse rows.

Deduplication runs before any cast, so a bad cell on a discarded duplicate never
matters.  A survivor is rejected, with the first failing reason, when:

    bad_date        transaction_date is not a real 'yyyy-MM-dd HH:mm:ss' time
    bad_quantity    quantity is NULL, not a number or beyond the column's range
    bad_money       unit_price or total_amount is present but not a number
    money_overflow  a rounded money value reaches 10^10 in size
    too_long        a text cell is longer than its warehouse column allows

Every cast is guarded by the number pattern, so ANSI mode never raises on bad text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duka.functions.calendar import calendar_parts
from duka.functions.columns import (
    is_number,
    money_overflows,
    parse_sale_time,
    revenue_band,
    round_money,
    to_money,
)
from duka.operators.dedup import keep_first
from duka.schema import LINE_KEY, RAW_TEXT_LIMITS, SALES_COLUMN_NAMES, SALES_KEY

REASONS = ["bad_date", "bad_quantity", "bad_money", "money_overflow", "too_long"]


def _number_or_null(c: Column) -> Column:
    return F.when(is_number(c), c).cast("double")


def rejection_reason(df: DataFrame) -> Column:
    """The first failing check of a survivor line, NULL when the line is valid."""
    q, up, ta = F.col("quantity"), F.col("unit_price"), F.col("total_amount")
    bad_money = (up.isNotNull() & ~is_number(up)) | (ta.isNotNull() & ~is_number(ta))
    overflow = F.coalesce(money_overflows(round_money(_number_or_null(up))), F.lit(False)) | F.coalesce(
        money_overflows(round_money(_number_or_null(ta))), F.lit(False)
    )
    too_long = F.lit(False)
    for name, limit in RAW_TEXT_LIMITS.items():
        too_long = too_long | F.coalesce(F.length(F.col(name)) > F.lit(limit), F.lit(False))
    return (
        F.when(parse_sale_time(F.col("transaction_date")).isNull(), F.lit("bad_date"))
        .when(q.isNull() | ~is_number(q) | _number_or_null(q).try_cast("int").isNull(), F.lit("bad_quantity"))
        .when(bad_money, F.lit("bad_money"))
        .when(overflow, F.lit("money_overflow"))
        .when(too_long, F.lit("too_long"))
    )


def with_reason(survivors: DataFrame) -> DataFrame:
    return survivors.withColumn("reason", rejection_reason(survivors))


def to_sales_rows(valid: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cast, round, fill and derive the 19 warehouse columns from valid survivor lines.

    ``keep`` names extra input columns (such as the line key) to carry along at the end.
    """
    keep = keep or []
    ts = parse_sale_time(F.col("transaction_date"))
    amount = to_money(round_money(_number_or_null(F.col("total_amount"))))
    staged = valid.select(
        F.col(SALES_KEY),
        ts.alias("transaction_date"),
        "shop_name",
        "county",
        "product_category",
        _number_or_null(F.col("quantity")).try_cast("int").alias("quantity"),
        to_money(round_money(_number_or_null(F.col("unit_price")))).alias("unit_price"),
        amount.alias("amount"),
        "payment_method",
        F.coalesce(F.col("mpesa_ref"), F.lit("N/A")).alias("mpesa_ref"),
        F.coalesce(F.col("payment_method") == F.lit("M-Pesa"), F.lit(False)).alias("is_mpesa"),
        "customer_phone",
        *keep,
    )
    cal = calendar_parts(F.col("transaction_date"))
    staged = staged.select(
        "*",
        *[expr.alias(name) for name, expr in cal.items()],
        revenue_band(F.col("amount")).alias("revenue_band"),
    )
    return staged.select(*SALES_COLUMN_NAMES, *keep)


def survivors_with_reason(lines: DataFrame) -> DataFrame:
    """Keep-first survivors of the listed lines, each with its rejection reason or NULL."""
    return with_reason(keep_first(lines))


def clean_sales(lines: DataFrame) -> DataFrame:
    """Listed raw lines to cleaned warehouse rows: keep-first, drop invalid, cast and derive."""
    survivors = survivors_with_reason(lines)
    return to_sales_rows(survivors.filter(F.col("reason").isNull()))


def clean_sales_with_arrival(lines: DataFrame) -> DataFrame:
    """clean_sales rows plus the (source_file, line_no) of the line each one kept."""
    survivors = survivors_with_reason(lines)
    return to_sales_rows(survivors.filter(F.col("reason").isNull()), keep=LINE_KEY)


def quarantine(lines: DataFrame, survivors: DataFrame | None = None) -> DataFrame:
    """Lines that cannot become a sale: NULL ids ('null_id') and rejected survivors."""
    if survivors is None:
        survivors = survivors_with_reason(lines)
    null_ids = lines.filter(F.col(SALES_KEY).isNull()).select(
        *LINE_KEY, SALES_KEY, F.lit("null_id").alias("reason")
    )
    rejected = survivors.filter(F.col("reason").isNotNull()).select(*LINE_KEY, SALES_KEY, "reason")
    return null_ids.unionByName(rejected)
