"""Grouped counts and exact revenue, the building block of every report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_rows(alias: str = "transactions") -> Column:
    return F.count(F.lit(1)).cast("bigint").alias(alias)


def revenue(col: str = "amount", alias: str = "total_revenue") -> Column:
    """Exact decimal sum of non-NULL amounts; NULL when a group has none."""
    return F.sum(col).cast("decimal(22,2)").alias(alias)


def summarize(
    df: DataFrame,
    by: list[str],
    count_alias: str = "transactions",
    revenue_alias: str = "total_revenue",
    measure: str = "amount",
) -> DataFrame:
    """One row per group of ``by`` (NULL is a group) with a row count and exact revenue."""
    return df.groupBy(*by).agg(count_rows(count_alias), revenue(measure, revenue_alias))


def grand_total(df: DataFrame, col: str) -> Column:
    """The sum of ``col`` over all rows of ``df`` as a scalar subquery.

    The subquery runs once and its single value is used by every row, which avoids a
    join against a one-row table and never moves the groups into one partition.
    """
    return df.select(F.sum(col)).scalar()


def over_groups(col: str) -> Column:
    """The sum of ``col`` over all rows of a small grouped result, without reading its input again.

    All groups meet in one task: for groups such as counties, not for customers.
    """
    return F.sum(col).over(Window.partitionBy())


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a per-partition top-k and a merge."""
    return df.orderBy(*order).limit(k)
