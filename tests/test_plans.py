"""Physical plans: the shapes the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from duka.operators.dedup import keep_first
from duka.plans import reports
from duka.sources.landing import listed_lines
from duka.sources.tables import raw_lines, stored_sales


def plan_of(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_keep_first_limits_before_the_shuffle(spark, sf01):
    plan = plan_of(keep_first(listed_lines(raw_lines(spark, sf01))))
    lines = plan.splitlines()
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(transaction_id" in line)
    assert exchange < partial
    assert "PushedFilters: [IsNotNull(source_file), StringStartsWith(source_file,raw/), StringEndsWith(source_file,.csv)]" in plan


def test_reports_stay_in_the_jvm_and_prune_columns(spark, sf01):
    sales = stored_sales(spark, sf01)
    for fn in (reports.monthly_revenue, reports.top_shops, reports.payment_breakdown, reports.band_distribution):
        plan = plan_of(fn(sales))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    plan = plan_of(reports.top_shops(sales))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<shop_name:string,amount:decimal(12,2)>" in plan_of(reports.top_shops(sales), "formatted")


def test_report_suite_scans_once(spark, sf01):
    plan = plan_of(reports.report_suite(stored_sales(spark, sf01)))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan


def test_share_reports_scan_once(spark, sf01):
    for fn in (reports.payment_breakdown, reports.band_distribution, reports.county_revenue_share):
        assert plan_of(fn(stored_sales(spark, sf01))).count("FileScan parquet") == 1
