"""Revenue reports over the stored sales table.

Conventions shared by every report: a NULL label is a group of its own and labels are
compared exactly; transactions counts rows; revenue is the exact decimal sum of non-NULL
amounts (NULL when a group has none).  Shares and means are computed in decimal and
rounded half away from zero to two places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duka.functions.exact import exact_mean, exact_share
from duka.operators.summarize import count_rows, over_groups, revenue, summarize, top_k
from duka.plans.tables_dir import over_stored
from duka.schema import BAND_LABELS


TOP_K = 5


def _ranked_by_revenue(label: str) -> list[Column]:
    """Revenue descending with NULL first, ties by label ascending with NULL last."""
    return [F.col("total_revenue").desc_nulls_first(), F.col(label).asc_nulls_last()]


def band_order(band: Column, labels: list[str] = BAND_LABELS) -> Column:
    """Sort position of a band: the labels in order, then any other text, then NULL."""
    pos = F.when(band.isNull(), F.lit(len(labels) + 1)).otherwise(F.lit(len(labels)))
    for i, label in reversed(list(enumerate(labels))):
        pos = F.when(band == F.lit(label), F.lit(i)).otherwise(pos)
    return pos


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Count and revenue per calendar month, years merged, in month order."""
    g = summarize(sales, ["month_name", "month"], count_alias="total_transactions")
    return g.orderBy(F.col("month").asc_nulls_last(), F.col("month_name").asc_nulls_last()).select(
        "month_name", "total_transactions", "total_revenue"
    )


def monthly_revenue_by_year(sales: DataFrame) -> DataFrame:
    """Count and revenue per year and month, in calendar order."""
    g = summarize(sales, ["year", "month", "month_name"])
    return g.orderBy(
        F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last(), F.col("month_name").asc_nulls_last()
    ).select("year", "month", "month_name", "transactions", "total_revenue")


def top_counties(sales: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k counties with the highest revenue."""
    return top_k(summarize(sales, ["county"]), _ranked_by_revenue("county"), k)


def top_shops(sales: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k shops with the highest revenue; a hot shop is pre-aggregated map-side."""
    return top_k(summarize(sales, ["shop_name"]), _ranked_by_revenue("shop_name"), k)


def category_revenue(sales: DataFrame) -> DataFrame:
    """Count, revenue and exact mean sale per category, highest revenue first."""
    g = sales.groupBy("product_category").agg(
        count_rows(), revenue(), F.sum("amount").alias("_sum"), F.count("amount").alias("_n")
    )
    return g.select(
        "product_category", "transactions", "total_revenue", exact_mean(F.col("_sum"), F.col("_n")).alias("avg_transaction")
    ).orderBy(*_ranked_by_revenue("product_category"))


def payment_breakdown(sales: DataFrame) -> DataFrame:
    """Count, revenue and share of all sales per payment label, most sales first."""
    g = summarize(sales, ["payment_method"])
    total = over_groups("transactions")
    return g.select(
        "payment_method",
        "transactions",
        "total_revenue",
        exact_share(F.col("transactions"), total, 5).alias("pct_of_transactions"),
    ).orderBy(F.col("transactions").desc(), F.col("payment_method").asc_nulls_last())


def band_distribution(sales: DataFrame) -> DataFrame:
    """Count, revenue and share of all sales per revenue band, Low to Premium."""
    g = summarize(sales, ["revenue_band"])
    total = over_groups("transactions")
    return g.select(
        "revenue_band",
        "transactions",
        "total_revenue",
        exact_share(F.col("transactions"), total, 5).alias("pct_of_transactions"),
    ).orderBy(band_order(F.col("revenue_band")), F.col("revenue_band").asc_nulls_last())


# The six reports of the suite, in the order they are printed, and what each groups by, its label first.
SUITE_KEYS = {
    "monthly_revenue": ["month_name", "month"],
    "top_counties": ["county"],
    "category_revenue": ["product_category"],
    "payment_breakdown": ["payment_method"],
    "top_shops": ["shop_name"],
    "band_distribution": ["revenue_band"],
}


def report_suite(sales: DataFrame, k: int = TOP_K) -> DataFrame:
    """All six reports in one long-form result computed from a single scan.

    One grouping-sets aggregation (a single Expand and shuffle) yields the groups of every
    report; a window per report then numbers the rows, applies the top-k cuts and the
    shares.  Every report therefore sees the same table state.
    """
    cols = [c for keys in SUITE_KEYS.values() for c in keys]
    g = sales.groupingSets([[F.col(c) for c in keys] for keys in SUITE_KEYS.values()], *cols).agg(
        count_rows(),
        revenue(),
        F.count("amount").alias("amounts"),
        *[F.grouping(keys[0]).alias(f"_g_{report}") for report, keys in SUITE_KEYS.items()],
    )
    report = F.coalesce(*[F.when(F.col(f"_g_{report}") == 0, F.lit(report)) for report in SUITE_KEYS])
    label = F.coalesce(*[F.when(F.col(f"_g_{report}") == 0, F.col(keys[0])) for report, keys in SUITE_KEYS.items()])
    return suite_of_groups(g.select(report.alias("report"), label.alias("label"), "month", "transactions", "amounts", "total_revenue"), k)


def suite_of_groups(g: DataFrame, k: int = TOP_K) -> DataFrame:
    """The six reports from their groups: report, label, month, transactions, amounts (non-NULL ones) and total_revenue."""
    r = F.col("report")
    by_revenue = r.isin("top_counties", "category_revenue", "top_shops")
    w = Window.partitionBy("report").orderBy(
        F.when(r == "monthly_revenue", F.col("month")).asc_nulls_last(),
        F.when(by_revenue, F.col("total_revenue")).desc_nulls_first(),
        F.when(r == "payment_breakdown", F.col("transactions")).desc_nulls_last(),
        F.when(r == "band_distribution", band_order(F.col("label"))).asc_nulls_last(),
        F.col("label").asc_nulls_last(),
    )
    share = exact_share(F.col("transactions"), F.sum("transactions").over(Window.partitionBy("report")), 5)
    out = g.select(
        "report",
        F.row_number().over(w).cast("int").alias("position"),
        "label",
        "transactions",
        "total_revenue",
        F.when(r == "category_revenue", exact_mean(F.col("total_revenue"), F.col("amounts"))).alias("avg_transaction"),
        F.when(r.isin("payment_breakdown", "band_distribution"), share).alias("pct_of_transactions"),
    )
    return out.filter(~r.isin("top_counties", "top_shops") | (F.col("position") <= k))


def county_category_revenue(sales: DataFrame) -> DataFrame:
    """Count and revenue for every county and product category pair present."""
    return summarize(sales, ["county", "product_category"])


def weekday_hour_revenue(sales: DataFrame) -> DataFrame:
    """Count and revenue by stored day of week and hour of day."""
    return summarize(sales, ["day_of_week", "hour_of_day"])


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Count and revenue per calendar day of the sale time (NULL is a day of its own)."""
    return summarize(
        sales.select(F.to_date("transaction_date").alias("sale_date"), "amount"),
        ["sale_date"],
        revenue_alias="revenue",
    )


def band_by_month(sales: DataFrame) -> DataFrame:
    """Number of sales and revenue in each band per year and month."""
    return summarize(sales, ["year", "month", "revenue_band"], revenue_alias="revenue")


def county_revenue_share(sales: DataFrame) -> DataFrame:
    """Each county's share of all sales and of all revenue."""
    g = summarize(sales, ["county"], revenue_alias="revenue")
    all_rows = over_groups("transactions")
    all_revenue = over_groups("revenue")
    return g.select(
        "county",
        "transactions",
        "revenue",
        exact_share(F.col("transactions"), all_rows, 5).alias("pct_of_transactions"),
        exact_share(F.col("revenue"), all_revenue, 22).alias("pct_of_revenue"),
    )


def mpesa_share_by_county(sales: DataFrame) -> DataFrame:
    """Share of sales and of revenue paid by M-Pesa in each county."""
    mp = F.col("is_mpesa") == F.lit(True)
    g = sales.groupBy("county").agg(
        count_rows(),
        F.count_if(mp).cast("bigint").alias("mpesa_transactions"),
        F.sum("amount").alias("_revenue"),
        F.sum(F.when(mp, F.col("amount"))).alias("_mpesa_revenue"),
    )
    return g.select(
        "county",
        "transactions",
        "mpesa_transactions",
        exact_share(F.col("mpesa_transactions"), F.col("transactions"), 5).alias("mpesa_pct"),
        exact_share(F.coalesce(F.col("_mpesa_revenue"), F.lit(0)), F.col("_revenue"), 22).alias("mpesa_revenue_pct"),
    )


def weekend_category_revenue(sales: DataFrame) -> DataFrame:
    """Weekend versus weekday count, revenue and exact mean sale per category."""
    g = sales.groupBy("product_category", "is_weekend").agg(
        count_rows(), revenue(alias="revenue"), F.sum("amount").alias("_sum"), F.count("amount").alias("_n")
    )
    return g.select(
        "product_category", "is_weekend", "transactions", "revenue", exact_mean(F.col("_sum"), F.col("_n")).alias("avg_amount")
    )


def category_share_by_shop(sales: DataFrame) -> DataFrame:
    """Each shop's revenue split across categories, as a percentage of the shop's revenue.

    The per-shop total is a window over the already aggregated (shop, category) rows,
    so each window partition holds at most one row per category.
    """
    g = summarize(sales, ["shop_name", "product_category"], revenue_alias="revenue")
    shop_total = F.sum("revenue").over(Window.partitionBy("shop_name"))
    return g.select(
        "shop_name",
        "product_category",
        "transactions",
        "revenue",
        exact_share(F.col("revenue"), shop_total, 22).alias("share_pct"),
    )


def basket_stats_by_category(sales: DataFrame) -> DataFrame:
    """Mean quantity, mean unit price and amount range per category."""
    g = sales.groupBy("product_category").agg(
        F.sum("quantity").alias("_q"),
        F.count("quantity").alias("_nq"),
        F.sum("unit_price").alias("_p"),
        F.count("unit_price").alias("_np"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    return g.select(
        "product_category",
        exact_mean(F.col("_q"), F.col("_nq")).alias("avg_quantity"),
        exact_mean(F.col("_p"), F.col("_np")).alias("avg_unit_price"),
        "min_amount",
        "max_amount",
    )


def busiest_hour_by_shop(sales: DataFrame) -> DataFrame:
    """Each shop's hour of day with the most sales, the lowest hour on ties.

    Counts are taken per (shop, hour) first; the pick per shop is then a max over a
    (count, -hour) struct, itself an aggregation with map-side combine.
    """
    per_hour = sales.filter(F.col("hour_of_day").isNotNull()).groupBy("shop_name", "hour_of_day").agg(count_rows())
    best = per_hour.groupBy("shop_name").agg(
        F.max(F.struct(F.col("transactions"), (-F.col("hour_of_day")).alias("neg_hour"))).alias("_best")
    )
    return best.select(
        "shop_name",
        (-F.col("_best.neg_hour")).cast("int").alias("busiest_hour"),
        F.col("_best.transactions").alias("transactions"),
    )


def mpesa_ref_mismatch_by_shop(sales: DataFrame) -> DataFrame:
    """Per shop, M-Pesa sales without a reference and other sales carrying one."""
    no_ref = F.col("mpesa_ref").isNull() | (F.col("mpesa_ref") == F.lit("N/A"))
    mp = F.coalesce(F.col("is_mpesa"), F.lit(False))
    return sales.groupBy("shop_name").agg(
        count_rows(),
        F.count_if(mp & no_ref).cast("bigint").alias("mpesa_without_ref"),
        F.count_if(~mp & ~no_ref).cast("bigint").alias("ref_without_mpesa"),
    )


monthly_revenue_from_dir = over_stored(monthly_revenue)
monthly_revenue_by_year_from_dir = over_stored(monthly_revenue_by_year)
top_counties_from_dir = over_stored(top_counties)
top_shops_from_dir = over_stored(top_shops)
category_revenue_from_dir = over_stored(category_revenue)
payment_breakdown_from_dir = over_stored(payment_breakdown)
band_distribution_from_dir = over_stored(band_distribution)
report_suite_from_dir = over_stored(report_suite)
county_category_revenue_from_dir = over_stored(county_category_revenue)
weekday_hour_revenue_from_dir = over_stored(weekday_hour_revenue)
daily_revenue_from_dir = over_stored(daily_revenue)
band_by_month_from_dir = over_stored(band_by_month)
county_revenue_share_from_dir = over_stored(county_revenue_share)
mpesa_share_by_county_from_dir = over_stored(mpesa_share_by_county)
weekend_category_revenue_from_dir = over_stored(weekend_category_revenue)
category_share_by_shop_from_dir = over_stored(category_share_by_shop)
basket_stats_by_category_from_dir = over_stored(basket_stats_by_category)
busiest_hour_by_shop_from_dir = over_stored(busiest_hour_by_shop)
mpesa_ref_mismatch_by_shop_from_dir = over_stored(mpesa_ref_mismatch_by_shop)
