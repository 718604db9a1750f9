"""Turn a DataFrame query into its ``(spark, tables_dir)`` form.

``tables_dir`` is a folder with raw_files.parquet, raw_transactions.parquet and
loaded_transactions.parquet; each wrapper reads the tables its query needs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duka.sources.tables import raw_files, raw_lines, stored_sales


def _named(run, fn, what: str):
    run.__name__ = f"{fn.__name__}_from_dir"
    run.__doc__ = f"{fn.__name__} over the {what} in ``tables_dir``."
    return run


def over_stored(fn: Callable[[DataFrame], DataFrame]):
    """fn(stored sales)."""

    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(stored_sales(spark, tables_dir))

    return _named(run, fn, "stored sales table")


def over_landing(fn: Callable[[DataFrame, DataFrame], DataFrame]):
    """fn(object listing, raw lines)."""

    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(raw_files(spark, tables_dir), raw_lines(spark, tables_dir))

    return _named(run, fn, "landing tables")


def over_landing_and_store(fn: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]):
    """fn(object listing, raw lines, stored sales)."""

    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(raw_files(spark, tables_dir), raw_lines(spark, tables_dir), stored_sales(spark, tables_dir))

    return _named(run, fn, "landing and warehouse tables")


def over_listing(fn: Callable[[DataFrame], DataFrame]):
    """fn(object listing)."""

    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(raw_files(spark, tables_dir))

    return _named(run, fn, "object listing")
