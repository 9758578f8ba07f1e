"""Hand-checkable feeds with known results for the business rules that look surprising.

Rows are small enough to verify by hand: a refunded order is charged its refund and all
its costs; unknown statuses count as sales without a margin; cancelled orders still add
to order counts and cost totals; only joined amounts default to zero; a second shipment
repeats the order row; tax filing keeps refunded orders but drops cancelled ones, NULL
statuses and orphan lines; a tax type other than VAT or DUTY counts only in the total.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from shopledger.operators import constraints, insights, marts, revenue, staging
from shopledger.sources.schemas import FULFILLMENT_COSTS, REFUNDS, SHOP_ORDERS, TAX_TRANSACTIONS

T0 = dt.datetime(2024, 12, 1, 12, 0, 0)


def d(s):
    return dt.date.fromisoformat(s) if s else None


ORDERS = [
    ("A1", "2024-10-01", "amazon", "UK", "GBP", 100.0, 10.0, 10.0, 13.5, "completed"),
    ("A2", "2024-10-01", "amazon", "UK", "GBP", 200.0, 0.0, 20.0, 30.0, "refunded"),
    ("A3", "2024-10-01", "amazon", "UK", "GBP", 50.0, 0.0, 5.0, 7.5, "cancelled"),
    ("A4", "2024-11-02", "dtc_website", "US", "USD", 100.0, 0.0, 5.0, 2.9, "completed"),
    ("A5", "2024-11-02", "tiktok_shop", "DE", "EUR", 80.0, 0.0, 10.0, 6.4, "pending"),
    ("A6", "2024-11-03", "amazon", "US", "USD", -20.0, 0.0, 5.0, 0.0, "completed"),
    ("A7", "2024-11-04", None, "JP", "JPY", 60.0, 0.0, 6.0, 9.0, None),
    (None, "2024-11-05", "amazon", "US", "USD", 10.0, 0.0, 5.0, 1.5, "completed"),
]

TAX = [
    ("X1", "A1", "2024-10-01", "UK", "VAT", 90.0, 0.20, 18.0, "GBP"),
    ("X2", "A1", "2024-10-01", "UK", "DUTY", 90.0, 0.05, 4.5, "GBP"),
    ("X3", "A2", "2024-10-01", "UK", "VAT", 200.0, 0.20, 40.0, "GBP"),
    ("X4", "A3", "2024-10-01", "UK", "VAT", 50.0, 0.20, 10.0, "GBP"),
    ("X5", "A5", "2024-11-02", "DE", "VAT", 80.0, 0.19, 15.2, "EUR"),
    ("X6", "A6", "2024-11-03", "US", "GST", 20.0, 0.05, 1.0, "USD"),
    ("X7", "A7", "2024-11-04", "JP", "VAT", 60.0, 0.10, 6.0, "JPY"),
    ("X8", "ZZ", "2024-11-05", "US", "VAT", 10.0, 0.08, 0.8, "USD"),
]

FULFILLMENT = [("F1", "A1", "2024-10-03", 3.0, 20.0, 7.0, 30.0)]
REFUND_ROWS = [("B1", "A2", "2024-10-20", 220.0, "wrong_item", "GBP")]


def _orders(spark, rows):
    return spark.createDataFrame([(*r[:1], d(r[1]), *r[2:], T0) for r in rows], SHOP_ORDERS)


def _tax(spark, rows):
    return spark.createDataFrame([(r[0], r[1], d(r[2]), *r[3:], T0) for r in rows], TAX_TRANSACTIONS)


def _ful(spark, rows):
    return spark.createDataFrame([(r[0], r[1], d(r[2]), *r[3:], T0) for r in rows], FULFILLMENT_COSTS)


def _ref(spark, rows):
    return spark.createDataFrame([(r[0], r[1], d(r[2]), *r[3:], T0, None) for r in rows], REFUNDS)


def models(spark, orders=ORDERS, tax=TAX, ful=FULFILLMENT, ref=REFUND_ROWS):
    staged = {
        "stg_orders": staging.stage_orders(_orders(spark, orders), T0),
        "stg_tax_transactions": staging.stage_tax_transactions(_tax(spark, tax), T0),
        "stg_fulfillment_costs": staging.stage_fulfillment_costs(_ful(spark, ful), T0),
        "stg_refunds": staging.stage_refunds(_ref(spark, ref), T0),
    }
    staged["int_order_revenue"] = revenue.build_order_revenue(staged)
    staged["fct_revenue_daily"] = marts.revenue_daily(staged["int_order_revenue"])
    staged["fct_tax_filing_summary"] = marts.tax_filing_summary(
        staged["stg_tax_transactions"], staged["stg_orders"], T0)
    return staged


@pytest.fixture(scope="module")
def golden(spark):
    return models(spark)


def _by(df, key, cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_order_revenue_by_status(golden):
    got = _by(golden["int_order_revenue"], "order_id", ["gross_revenue", "net_revenue", "margin_percentage"])
    assert got == {
        "A1": (D("100.00"), D("34.00"), D("34.00")),
        "A2": (D("0.00"), D("-290.00"), None),
        "A3": (D("0.00"), D("0.00"), None),
        "A4": (D("105.00"), D("102.10"), D("97.24")),
        "A5": (D("90.00"), D("68.40"), None),
        "A6": (D("-15.00"), D("-16.00"), None),
        "A7": (D("66.00"), D("51.00"), None),
    }


def test_daily_mart(golden):
    cols = ["total_orders", "completed_orders", "refunded_orders", "total_gross_revenue",
            "total_net_revenue", "total_channel_fees", "total_vat", "total_duties",
            "total_fulfillment_cost", "total_refunds", "avg_margin_percentage", "net_margin_percentage"]
    rows = {(r["order_date"].isoformat(), r["channel"], r["destination_country"]): tuple(r[c] for c in cols)
            for r in golden["fct_revenue_daily"].collect()}
    m = D
    assert rows == {
        ("2024-11-04", None, "JP"): (1, 0, 0, m("66.00"), m("51.00"), m("9.00"), m("6.00"), m("0.00"),
                                     m("0.00"), m("0.00"), None, m("77.27")),
        ("2024-11-03", "amazon", "US"): (1, 1, 0, m("-15.00"), m("-16.00"), m("0.00"), m("0.00"), m("0.00"),
                                         m("0.00"), m("0.00"), None, m("106.67")),
        ("2024-11-02", "dtc_website", "US"): (1, 1, 0, m("105.00"), m("102.10"), m("2.90"), m("0.00"),
                                              m("0.00"), m("0.00"), m("0.00"), m("97.24"), m("97.24")),
        ("2024-11-02", "tiktok_shop", "DE"): (1, 0, 0, m("90.00"), m("68.40"), m("6.40"), m("15.20"),
                                              m("0.00"), m("0.00"), m("0.00"), None, m("76.00")),
        ("2024-10-01", "amazon", "UK"): (3, 1, 1, m("100.00"), m("-256.00"), m("51.00"), m("68.00"),
                                         m("4.50"), m("30.00"), m("220.00"), m("34.00"), m("-256.00")),
    }


def test_tax_filing_keeps_refunded_and_drops_cancelled_null_and_orphans(golden):
    cols = ["tax_transaction_count", "unique_order_count", "total_taxable_amount", "avg_tax_rate",
            "total_tax_collected", "currency"]
    rows = {(r["tax_month"].isoformat(), r["destination_country"], r["tax_type"], r["channel"]):
            tuple(r[c] for c in cols) for r in golden["fct_tax_filing_summary"].collect()}
    assert rows == {
        ("2024-11-01", "DE", "VAT", "tiktok_shop"): (1, 1, D("80.00"), D("0.1900"), D("15.20"), "EUR"),
        ("2024-11-01", "US", "GST", "amazon"): (1, 1, D("20.00"), D("0.0500"), D("1.00"), "USD"),
        ("2024-10-01", "UK", "DUTY", "amazon"): (1, 1, D("90.00"), D("0.0500"), D("4.50"), "GBP"),
        ("2024-10-01", "UK", "VAT", "amazon"): (2, 2, D("290.00"), D("0.2000"), D("58.00"), "GBP"),
    }


def test_null_fee_makes_net_null_and_reconciliation_silent(spark):
    rows = [r if r[0] != "A4" else (*r[:8], None, r[9]) for r in ORDERS]
    m = models(spark, orders=rows)
    a4 = m["int_order_revenue"].where("order_id = 'A4'").first()
    assert a4["gross_revenue"] == D("105.00") and a4["net_revenue"] is None and a4["margin_percentage"] is None
    assert constraints.revenue_reconciliation(m["int_order_revenue"]).count() == 0
    nulls = {(r["model"], r["column_name"]): r["null_rows"]
             for r in constraints.null_required_fields(m).collect()}
    assert nulls[("int_order_revenue", "net_revenue")] == 1
    assert nulls[("fct_revenue_daily", "total_net_revenue")] == 1


def test_refund_on_completed_order_only_adds_to_refund_total(spark):
    m = models(spark, ref=REFUND_ROWS + [("B2", "A1", "2024-10-21", 50.0, "other", "GBP")])
    assert m["int_order_revenue"].where("order_id = 'A1'").first()["net_revenue"] == D("34.00")
    day = m["fct_revenue_daily"].where("order_date = '2024-10-01'").first()
    assert day["total_refunds"] == D("270.00")


def test_average_margin_is_unweighted(spark):
    extra = ("A8", "2024-10-01", "amazon", "UK", "GBP", 10.0, 0.0, 0.0, 0.0, "completed")
    m = models(spark, orders=ORDERS + [extra])
    day = m["fct_revenue_daily"].where("order_date = '2024-10-01'").first()
    assert day["avg_margin_percentage"] == D("67.00")


def test_currencies_are_added_as_they_are(golden):
    prof = {r["channel"]: r["gross_revenue"] for r in insights.channel_profitability(golden["fct_revenue_daily"]).collect()}
    assert prof["amazon"] == D("85.00")


def test_constraint_suite_warns_on_four_tests(golden):
    results = {t.name: t.run(golden).count() for t in constraints.DEFAULT_TESTS}
    failing = {k for k, v in results.items() if v}
    assert failing == {
        "accepted_range__stg_orders__gross_sale_amount",
        "accepted_values__stg_orders__order_status",
        "accepted_values__stg_tax_transactions__tax_type",
        "relationships__stg_tax_transactions__order_id",
    }
    assert all(v == 1 for k, v in results.items() if k in failing)


def test_staging_shares_one_load_time_and_keeps_repeats(spark):
    raw = _orders(spark, ORDERS + [ORDERS[0]])
    staged = staging.stage_orders(raw)
    assert staged.count() == 8
    assert staged.select("loaded_at").distinct().count() == 1
    flags = {r["order_id"]: r["has_negative_amount_flag"] for r in staged.collect()}
    assert flags["A6"] == 1 and flags["A1"] == 0
