"""A monthly summary of the sales table, kept current load by load, from which the six reports run.

The summary is a view over a table with one partition per month.  A refresh adds up the
loads that the summary lacks, writes the months they touch to a new folder, lets a new table
show these beside the other months' old files, and points the view to it.  That last step
also records which loads are in, so no load counts twice, however often a refresh runs or
stops.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duka.operators.summarize import count_rows
from duka.plans.reports import SUITE_KEYS, TOP_K, suite_of_groups
from duka.sources.warehouse import load_ids, loads_behind, share_partitions, stored_loads

log = logging.getLogger(__name__)

KEYS = ["year", "month", "month_name", "dimension", "label"]
DIMENSIONS = {keys[0]: report for report, keys in SUITE_KEYS.items() if report != "monthly_revenue"}
_COLUMNS = "year INT, month INT, month_name STRING, dimension STRING, label STRING, transactions BIGINT, amounts BIGINT, revenue DECIMAL(22,2)"


def _sale_month() -> Column:
    """Name of the partition of a row's month; a part that is NULL has a name too."""
    return F.concat_ws("-", F.lit("month"), *[F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in ("year", "month")])


def summarize_months(sales: DataFrame) -> DataFrame:
    """Per month, dimension and label: transactions, amounts (non-NULL ones) and their exact sum."""
    labels = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("label")) for d in DIMENSIONS]))
    rows = sales.select("year", "month", "month_name", "amount", labels.alias("of")).select("*", "of.*")
    return rows.groupBy(*KEYS).agg(count_rows(), F.count("amount").alias("amounts"), F.sum("amount").cast("decimal(22,2)").alias("revenue"))


def reports_from_summary(summary: DataFrame, k: int = TOP_K) -> DataFrame:
    """The six reports, as ``report_suite`` gives them, without reading any sale."""
    totals = [F.sum("transactions").alias("transactions"), F.sum("amounts").alias("amounts"), F.sum("revenue").cast("decimal(22,2)").alias("total_revenue")]
    report = F.coalesce(*[F.when(F.col("dimension") == d, F.lit(r)) for d, r in DIMENSIONS.items()])
    by_label = summary.groupBy(report.alias("report"), "label", F.lit(None).cast("int").alias("month")).agg(*totals)
    one = summary.filter(F.col("dimension") == next(iter(DIMENSIONS)))
    by_month = one.groupBy(F.lit("monthly_revenue").alias("report"), F.col("month_name").alias("label"), "month").agg(*totals)
    return suite_of_groups(by_label.unionByName(by_month), k)


def refresh_report_summary(spark: SparkSession, table: str, summary: str, location: str) -> DataFrame:
    """Add the loads of the sales table ``table`` that ``summary`` lacks; returns the summary.

    The months they touch are written to ``location``, a new folder.  The summary is made
    afresh if it doesn't exist, or if stored loads were rewritten since.
    """
    loads, stored = loads_behind(spark, table), stored_loads(spark, table)
    present, old, covered = set(load_ids(spark, loads)), None, set()
    if spark.catalog.tableExists(summary):
        state = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {summary}").collect()}
        if state["loads"] == loads:
            old = state["months"]
            covered = {r.load_id for r in spark.read.parquet(state["covered"]).collect()}
    fresh = present - covered
    if old and not fresh:
        return spark.table(summary)

    new = f"{summary}_months_{time.time_ns()}"
    spark.sql(f"CREATE TABLE {new} ({_COLUMNS}, sale_month STRING) USING parquet PARTITIONED BY (sale_month) LOCATION '{location}'")
    added = summarize_months(stored.filter(F.col("load_id").isin(fresh))).withColumn("sale_month", _sale_month())
    if old:
        added.write.parquet(f"{location}/_added")
        added = spark.read.parquet(f"{location}/_added")
        touched = {r.sale_month for r in added.select("sale_month").distinct().collect()}
        kept = [r.partition for r in spark.sql(f"SHOW PARTITIONS {old}").collect()]
        share_partitions(spark, old, new, [p for p in kept if p.split("=", 1)[1] not in touched])
        both = spark.table(old).filter(F.col("sale_month").isin(touched)).unionByName(added)
        sums = [F.sum("transactions").alias("transactions"), F.sum("amounts").alias("amounts"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")]
        added = both.groupBy(*KEYS, "sale_month").agg(*sums).select(*added.columns)
        log.info("%d new loads touch %d of the summary's months", len(fresh), len(touched))
    added.repartition("sale_month").write.insertInto(new)
    covered_path = f"{location}/_covered"
    spark.createDataFrame([(i,) for i in present], "load_id bigint").coalesce(1).write.parquet(covered_path)
    columns = ", ".join([*KEYS, "transactions", "amounts", "revenue"])
    state = f"'loads' = '{loads}', 'months' = '{new}', 'covered' = '{covered_path}'"
    spark.sql(f"CREATE OR REPLACE VIEW {summary} TBLPROPERTIES ({state}) AS SELECT {columns} FROM {new}")
    spark.catalog.refreshTable(summary)
    return spark.table(summary)
