"""Reports over time: growth against an earlier month, running and rolling totals, ranks.

Every report aggregates the sales first (one row per label and period) and only then
applies windows or period-shifted joins, so each window partition holds one label's
periods rather than its sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duka.functions.exact import exact_share
from duka.operators.summarize import revenue, summarize
from duka.plans.tables_dir import over_stored


def _month_index(year, month):
    """Months since year 0, so that 'one month earlier' is index - 1."""
    return F.col(year) * 12 + F.col(month) - 1


def _growth(revenue_now, revenue_then):
    """100 * (now - then) / then rounded to two places; NULL when then is NULL or 0."""
    return exact_share(revenue_now - revenue_then, revenue_then, 22)


def _shifted_compare(g: DataFrame, label: str, shift: int, prev_name: str) -> DataFrame:
    """Join each (label, period) row to the same label ``shift`` months earlier.

    The shifted side is the same small aggregate, so this is an equi-join on (label,
    month index) with NULL labels matched to NULL labels.
    """
    cur = g.withColumn("_idx", _month_index("year", "month"))
    prev = cur.select(
        F.col(label).alias("_p_label"), (F.col("_idx") + shift).alias("_p_idx"), F.col("revenue").alias(prev_name)
    )
    cond = cur[label].eqNullSafe(prev["_p_label"]) & (cur["_idx"] == prev["_p_idx"])
    return cur.join(prev, cond, "left")


def county_month_growth(sales: DataFrame) -> DataFrame:
    """Monthly revenue per county with the previous calendar month's and the % change."""
    valid = sales.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    g = summarize(valid, ["county", "year", "month"], revenue_alias="revenue")
    j = _shifted_compare(g, "county", 1, "prev_revenue")
    return j.select(
        "county",
        "year",
        "month",
        "transactions",
        "revenue",
        F.col("prev_revenue").cast("decimal(22,2)").alias("prev_revenue"),
        _growth(F.col("revenue"), F.col("prev_revenue")).alias("growth_pct"),
    )


def category_yoy_growth(sales: DataFrame) -> DataFrame:
    """Revenue per category and month against the same month one year earlier."""
    valid = sales.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    g = valid.groupBy("product_category", "year", "month").agg(revenue(alias="revenue"))
    j = _shifted_compare(g, "product_category", 12, "prev_year_revenue")
    return j.select(
        "product_category",
        "year",
        "month",
        "revenue",
        F.col("prev_year_revenue").cast("decimal(22,2)").alias("prev_year_revenue"),
        _growth(F.col("revenue"), F.col("prev_year_revenue")).alias("yoy_pct"),
    )


def shop_running_revenue(sales: DataFrame) -> DataFrame:
    """Each shop's monthly revenue and its cumulative revenue up to that month."""
    valid = sales.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    g = valid.groupBy("shop_name", "year", "month").agg(revenue(alias="revenue"))
    w = Window.partitionBy("shop_name").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return g.select(
        "shop_name",
        "year",
        "month",
        "revenue",
        F.sum(F.coalesce(F.col("revenue"), F.lit(0))).over(w).cast("decimal(22,2)").alias("cumulative_revenue"),
    )


def rolling_7day_revenue(sales: DataFrame) -> DataFrame:
    """Daily revenue per county with the trailing seven-calendar-day total."""
    days = sales.filter(F.col("transaction_date").isNotNull()).select(
        "county", F.to_date("transaction_date").alias("day"), "amount"
    )
    g = days.groupBy("county", "day").agg(revenue(alias="revenue"))
    w = Window.partitionBy("county").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return g.select(
        "county",
        "day",
        "revenue",
        F.sum(F.coalesce(F.col("revenue"), F.lit(0))).over(w).cast("decimal(22,2)").alias("revenue_7d"),
    )


def shop_monthly_rank(sales: DataFrame) -> DataFrame:
    """Dense rank of every shop by revenue within each year and month."""
    valid = sales.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    g = summarize(valid, ["year", "month", "shop_name"], revenue_alias="revenue")
    w = Window.partitionBy("year", "month").orderBy(F.col("revenue").desc_nulls_last())
    return g.select("year", "month", "shop_name", "transactions", "revenue", F.dense_rank().over(w).cast("int").alias("rank"))


def top_shops_per_county(sales: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-revenue shops within each county."""
    g = summarize(sales, ["county", "shop_name"], revenue_alias="revenue")
    w = Window.partitionBy("county").orderBy(F.col("revenue").desc_nulls_last(), F.col("shop_name").asc_nulls_last())
    ranked = g.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("county", "rank", "shop_name", "transactions", "revenue")


county_month_growth_from_dir = over_stored(county_month_growth)
category_yoy_growth_from_dir = over_stored(category_yoy_growth)
shop_running_revenue_from_dir = over_stored(shop_running_revenue)
rolling_7day_revenue_from_dir = over_stored(rolling_7day_revenue)
shop_monthly_rank_from_dir = over_stored(shop_monthly_rank)
top_shops_per_county_from_dir = over_stored(top_shops_per_county)

