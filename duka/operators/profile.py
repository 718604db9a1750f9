"""Data-quality profiles: NULL counts, header drift, label variants and phone defects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duka.schema import PAYMENT_METHODS, RAW_SALE_COLUMNS


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row (column_name, null_count) per column holding at least one NULL.

    All counts come from a single aggregation pass; the one-row result is unpivoted.
    """
    columns = columns or df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    long = counts.unpivot([], columns, "column_name", "null_count")
    return long.filter(F.col("null_count") > 0)


def raw_null_profile(lines: DataFrame) -> DataFrame:
    """NULL counts of the eleven sale cells of listed lines, after missing tokens."""
    return null_profile(lines, RAW_SALE_COLUMNS)


def header_drift(listed: DataFrame, expected: list[str] = RAW_SALE_COLUMNS) -> DataFrame:
    """Distinct headers of listed objects and how each differs from ``expected``.

    missing_columns keeps the expected order; extra_columns keeps header order; reordered
    is true when the expected columns present appear in another relative order.
    """
    exp = F.array(*[F.lit(c) for c in expected])
    per_header = listed.groupBy("header").agg(F.count(F.lit(1)).cast("bigint").alias("files"))
    names = F.split(F.col("header"), ",", -1)
    present_in_header_order = F.filter(names, lambda x: F.array_contains(exp, x))
    present_in_expected_order = F.filter(exp, lambda x: F.array_contains(names, x))
    return per_header.select(
        "header",
        "files",
        F.when(F.col("header").isNull(), exp)
        .otherwise(F.filter(exp, lambda x: ~F.array_contains(names, x)))
        .alias("missing_columns"),
        F.when(F.col("header").isNull(), F.array().cast("array<string>"))
        .otherwise(F.filter(names, lambda x: ~F.array_contains(exp, x)))
        .alias("extra_columns"),
        F.coalesce(present_in_header_order != present_in_expected_order, F.lit(False)).alias("reordered"),
    )


def _squash(c):
    return F.regexp_replace(F.lower(c), "[ -]", "")


def payment_label_variants(lines: DataFrame, canonical: list[str] = PAYMENT_METHODS) -> DataFrame:
    """Non-canonical payment labels, their line counts and the label they likely mean.

    A variant maps to the canonical label that is equal after lower-casing and removing
    spaces and hyphens on both sides ('MPESA' -> 'M-Pesa', 'Cash ' -> 'Cash').
    """
    label = F.col("payment_method")
    counts = (
        lines.filter(label.isNotNull() & ~label.isin(canonical))
        .groupBy(label.alias("label"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )
    mapping = F.create_map(*[x for c in canonical for x in (F.lit(_squash_text(c)), F.lit(c))])
    return counts.select("label", "lines", F.element_at(mapping, _squash(F.col("label"))).alias("canonical"))


def _squash_text(text: str) -> str:
    return text.lower().replace(" ", "").replace("-", "")


def phone_format_issues(lines: DataFrame) -> DataFrame:
    """Malformed phones grouped by kind: missing, no_leading_zero, has_space, other.

    A well-formed phone is '07' and eight digits.  Each line takes the first matching
    kind; example is the smallest value of the kind.
    """
    p = F.col("customer_phone")
    issue = (
        F.when(p.isNull(), F.lit("missing"))
        .when(p.rlike(r"^07[0-9]{8}\z"), F.lit(None))
        .when(p.rlike(r"^7[0-9]{8}\z"), F.lit("no_leading_zero"))
        .when(p.contains(" "), F.lit("has_space"))
        .otherwise(F.lit("other"))
    )
    return (
        lines.select(issue.alias("issue"), p)
        .filter(F.col("issue").isNotNull())
        .groupBy("issue")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"), F.min("customer_phone").alias("example"))
    )
