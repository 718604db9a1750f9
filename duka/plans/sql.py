"""SQL text over the stored sales table.

The table is exposed under the view name ``sales`` and any Spark SQL runs against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duka.sources.tables import stored_sales

VIEW = "sales"

LAST_SALES_SQL = "SELECT shop_name, max(transaction_date) AS last_sale, count(*) AS sales FROM sales GROUP BY ALL ORDER BY shop_name"


def query_sales(sales: DataFrame, sql: str, view: str = VIEW) -> DataFrame:
    """Run SQL text with ``sales`` exposed under the view name ``view``."""
    sales.createOrReplaceTempView(view)
    return sales.sparkSession.sql(sql)


def sql_over_stored_table_from_dir(spark: SparkSession, tables_dir: str, sql: str = LAST_SALES_SQL) -> DataFrame:
    """Run ``sql`` (by default each shop's last sale) against the stored sales table."""
    return query_sales(stored_sales(spark, tables_dir), sql)
