"""Distribution of sale amounts: quantiles, outliers and reproducible samples."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duka.operators.durable import freeze
from duka.plans.tables_dir import over_stored

QUANTILES = [0.5, 0.9, 0.99]
_AMOUNTS_PER_RANGE = 10_000  # of money, so a million different amounts


def approx_amount_quantiles_by_category(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per category.

    percentile_approx keeps a mergeable quantile sketch per task, so no category is ever
    sorted whole; its rank error is at most n / accuracy and the value returned is always
    an amount of the category.
    """
    g = sales.filter(F.col("amount").isNotNull()).groupBy("product_category").agg(
        F.percentile_approx(F.col("amount").cast("double"), QUANTILES, accuracy).alias("_q")
    )
    return g.select(
        "product_category",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def high_amount_outliers(sales: DataFrame, q: float = 0.999) -> DataFrame:
    """Sales above the exact ``q`` quantile of their category (amount at rank ceil(q*n)).

    The quantile comes from counts, so no task sorts the sales of a category: counts per
    range of amounts show which range holds the rank, and counts per amount within that
    range show the amount.  Either way a category has at most a million counts.
    """
    amounts = sales.filter(F.col("amount").isNotNull()).select(
        "transaction_id", "product_category", "amount", F.floor(F.col("amount") / _AMOUNTS_PER_RANGE).cast("bigint").alias("range")
    )
    category = Window.partitionBy("product_category")
    ranges = amounts.groupBy("product_category", "range").agg(F.count("*").alias("n"))
    ranges = ranges.withColumn("rank", F.ceil(F.lit(Decimal(str(q))) * F.sum("n").over(category)).cast("bigint"))
    # Written, so that Spark knows how small they are before it plans the joins.
    held = freeze(_holding_rank(ranges, "range").withColumnsRenamed({"product_category": "category", "range": "held"}), "quantile-ranges")
    within = amounts.join(held, F.col("product_category").eqNullSafe(F.col("category")) & (F.col("range") == F.col("held")))
    counts = within.groupBy("product_category", "amount").agg(F.count("*").alias("n"), F.first("rank").alias("rank"))
    thresholds = freeze(_holding_rank(counts, "amount").select(F.col("product_category").alias("category"), F.col("amount").alias("threshold")), "thresholds")
    return (
        amounts.join(thresholds, F.col("product_category").eqNullSafe(F.col("category")))
        .filter("amount > threshold")
        .select("transaction_id", "product_category", "amount", F.col("threshold").cast("decimal(12,2)").alias("threshold"))
    )


def _holding_rank(counts: DataFrame, value: str) -> DataFrame:
    """Per category the ``value`` whose ``n`` rows include number ``rank``, and that row's number among them."""
    so_far = F.sum("n").over(Window.partitionBy("product_category").orderBy(value))
    rank = F.col("rank") - (so_far - F.col("n"))
    return counts.withColumn("rank", rank).filter("rank BETWEEN 1 AND n").drop("n")


def sample_transactions_by_month(sales: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample of stored sales, the same on any partitioning.

    Each row is kept when a 64-bit hash of (seed, transaction_id), mapped to [0, 1), falls
    below ``fraction``.  Unlike DataFrame.sample, the draw depends only on the row's key.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("transaction_id")), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return sales.filter(u < F.lit(fraction))


approx_amount_quantiles_by_category_from_dir = over_stored(approx_amount_quantiles_by_category)
high_amount_outliers_from_dir = over_stored(high_amount_outliers)
sample_transactions_by_month_from_dir = over_stored(sample_transactions_by_month)
