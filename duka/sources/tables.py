"""Load the three stored tables of the sales domain from a folder of Parquet files.

A folder holds raw_files.parquet (the object listing of the landing zone),
raw_transactions.parquet (every data line of every landed object, as text) and
loaded_transactions.parquet (the warehouse table as earlier runs left it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_files")


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_transactions")


def stored_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loaded_transactions")
