"""Keep-first, validation and cleaning on a small made-up landing zone."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from duka.operators import dedup
from duka.operators.clean import clean_sales, quarantine
from duka.operators.profile import null_profile
from duka.plans import reports
from duka.sources.landing import listed_lines
from tests import fixtures

D = Decimal


def _clean(spark, rows=fixtures.EDGE_LINES):
    return clean_sales(listed_lines(fixtures.lines(spark, rows)))


def test_edge_rows(spark):
    got = {r["transaction_id"]: r for r in _clean(spark).collect()}
    expected = {
        "T01": ("Friday", False, 1, D("1000.00"), D("1000.00"), "MP10000001", True, "Low"),
        "T02": ("Saturday", True, 1, D("1.01"), D("1000.01"), "N/A", False, "Medium"),
        "T03": ("Sunday", True, 2, D("0.55"), D("10000.00"), "N/A", False, "Medium"),
        "T04": ("Monday", False, 1, D("0.12"), D("50000.00"), "N/A", False, "High"),
        "T05": ("Saturday", True, 1, D("50000.01"), D("50000.01"), "N/A", True, "Premium"),
        "T06": ("Monday", False, 1, D("0.00"), D("0.00"), "N/A", False, None),
        "T07": ("Monday", False, 1, D("1000.00"), D("1000.00"), "N/A", False, "Low"),
        "T08": ("Tuesday", False, 1, D("-5.00"), D("-5.00"), "N/A", False, None),
    }
    assert set(got) == set(expected)
    for tid, (dow, weekend, qty, unit, amount, ref, mpesa, band) in expected.items():
        r = got[tid]
        assert (r.day_of_week, r.is_weekend, r.quantity, r.unit_price, r.amount, r.mpesa_ref, r.is_mpesa, r.revenue_band) == (
            dow, weekend, qty, unit, amount, ref, mpesa, band
        ), tid
    assert got["T01"].transaction_date == dt.datetime(2026, 1, 2, 7, 0)
    assert got["T01"].shop_name == "Shop A"
    assert got["T03"].shop_name == 'Shop "B", Ltd'
    assert got["T04"].county is None and got["T04"].payment_method is None
    assert got["T07"].year == 2025 and got["T07"].month_name == "January"


def test_edge_audit_and_nulls(spark):
    audit = dedup.dedup_audit(listed_lines(fixtures.lines(spark))).first()
    assert (audit.rows_in, audit.null_id_rows, audit.rows_out, audit.duplicates_removed) == (10, 0, 8, 2)
    nulls = {r.column_name: r.null_count for r in null_profile(_clean(spark)).collect()}
    assert nulls == {"county": 1, "payment_method": 1, "revenue_band": 2}


def test_edge_reports(spark):
    sales = _clean(spark)
    q1 = [tuple(r) for r in reports.monthly_revenue(sales).collect()]
    assert q1 == [("January", 5, D("63000.01")), ("February", 3, D("49995.01"))]
    q6 = [(r.revenue_band, r.pct_of_transactions) for r in reports.band_distribution(sales).collect()]
    assert q6 == [("Low", D("25.00")), ("Medium", D("25.00")), ("High", D("12.50")), ("Premium", D("12.50")), (None, D("25.00"))]


def test_discarded_duplicate_never_validated(spark):
    bad = quarantine(listed_lines(fixtures.lines(spark))).collect()
    assert bad == []


def test_rejections_and_first_reason(spark):
    rows = [
        fixtures.line(1, "K" * 51),
        fixtures.line(2, "R1", amount="10000000000"),
        fixtures.line(3, "R2", date="2024-02-30 10:00:00"),
        fixtures.line(4, "R3", qty="two"),
        fixtures.line(5, "R4", qty=None),
        fixtures.line(6, "R5", amount="1,250.00"),
        fixtures.line(7, "R6", amount="KES 400", date="bad"),
        fixtures.line(8, None),
        fixtures.line(9, "R7", amount="9999999999.994"),
        fixtures.line(10, "R1", amount="5.00"),
        fixtures.line(11, "ok", phone="0" * 21),
        fixtures.line(12, "fine", date="2024-02-29 23:59:59"),
    ]
    df = listed_lines(fixtures.lines(spark, rows))
    reasons = {(r.line_no, r.reason) for r in quarantine(df).collect()}
    assert reasons == {
        (1, "too_long"), (2, "money_overflow"), (3, "bad_date"), (4, "bad_quantity"), (5, "bad_quantity"),
        (6, "bad_money"), (7, "bad_date"), (8, "null_id"), (11, "too_long"),
    }
    kept = {r.transaction_id: r for r in clean_sales(df).collect()}
    assert set(kept) == {"R7", "fine"}
    assert kept["R7"].amount == D("9999999999.99")


def test_missing_tokens_and_prefix(spark):
    rows = [
        fixtures.line(1, "A", county=" NA", cat="none", method="NaN"),
        fixtures.line(2, "B", county="#N/A N/A", file="raw/x.CSV"),
        fixtures.line(3, "C", file="archive/raw/y.csv"),
        fixtures.line(4, "D", file="raw/z.csv.tmp"),
        fixtures.line(5, "E", file="raw/deep/er/w.csv", county="-nan"),
    ]
    got = {r.transaction_id: r for r in listed_lines(fixtures.lines(spark, rows)).collect()}
    assert set(got) == {"A", "E"}
    assert got["A"].county == " NA" and got["A"].product_category == "none" and got["A"].payment_method is None
    assert got["E"].county is None


def test_keep_first_is_arrival_order_on_any_partitioning(spark):
    rows = [fixtures.line(n, f"T{n % 7}", amount=f"{n}.00", file=f"raw/f{n % 3}.csv") for n in range(1, 200)]
    base = listed_lines(fixtures.lines(spark, rows))
    want = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        want.setdefault(r[2], (r[0], r[1]))
    for parts in (1, 3, 11):
        got = {r.transaction_id: (r.source_file, r.line_no) for r in dedup.keep_first(base.repartition(parts)).collect()}
        assert got == want


def test_mean_and_share_stay_exact(spark):
    from tests.fixtures import line

    rows = [line(1, "big", amount="100.00", cat="X")] + [line(i, f"z{i}", amount="0.00", cat="X") for i in range(2, 20002)]
    sales = clean_sales(listed_lines(fixtures.lines(spark, rows)))
    assert reports.category_revenue(sales).first().avg_transaction == D("0.00")
    rows = [line(1, "one", method="Rare")] + [line(i, f"c{i}", method="Common") for i in range(2, 33)]
    sales = clean_sales(listed_lines(fixtures.lines(spark, rows)))
    shares = {r.payment_method: r.pct_of_transactions for r in reports.payment_breakdown(sales).collect()}
    assert shares == {"Rare": D("3.13"), "Common": D("96.88")}


def test_top_shops_ties_break_by_name(spark):
    from tests.fixtures import line

    rows = [line(i, f"s{i}", shop=f"Shop {chr(70 - i)}") for i in range(6)]
    sales = clean_sales(listed_lines(fixtures.lines(spark, rows)))
    top = [r.shop_name for r in reports.top_shops(sales).collect()]
    assert top == ["Shop A", "Shop B", "Shop C", "Shop D", "Shop E"]
