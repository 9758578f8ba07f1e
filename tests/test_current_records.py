"""Hand-computed rows for the reports on latest records. All rows are made up for the test."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from shopledger.operators import current_records as records

ORDERS = ("order_id string, order_date date, currency string, order_status string, gross_sale_amount decimal(18,2), "
          "discount_amount decimal(18,2), shipping_fee decimal(18,2), channel_fee decimal(18,2)")
REFUNDS = "refund_id string, order_id string, refund_date date, refund_amount double, currency string, received_at timestamp"


def _order(order_id, day, status="completed", gross=100):
    return order_id, day, "EUR", status, Decimal(gross), Decimal(0), Decimal(0), Decimal(0)


def test_latest_record_wins_and_repeats_count_once(spark):
    at = [datetime(2024, 1, d) for d in (1, 2)]
    rows = [("r1", "o1", date(2024, 1, 1), 5.0, "EUR", at[0]), ("r1", "o1", date(2024, 1, 1), 3.0, None, at[1]),
            ("r1", "o1", date(2024, 1, 1), 3.0, "EUR", at[1]), ("r1", "o1", date(2024, 1, 1), 3.0, "EUR", at[1]),
            (None, "o1", date(2024, 1, 1), 9.0, "EUR", at[1])]
    latest = records.latest_records(spark.createDataFrame(rows, REFUNDS), "refund_id")
    assert latest.columns == ["refund_id", "order_id", "refund_date", "refund_amount", "currency", "received_at"]
    assert [(r.refund_id, r.refund_amount, r.currency) for r in latest.collect()] == [("r1", 3.0, "EUR")]


def test_reserve_follows_how_earlier_months_grew(spark):
    """October's refunds doubled in their first month and grew by half in the second."""
    orders = spark.createDataFrame([_order("o", date(2024, 10, 5)), _order("n", date(2024, 11, 5)),
                                    _order("d", date(2024, 12, 5))], ORDERS)
    at = datetime(2024, 12, 31)
    refunds = spark.createDataFrame([
        ("1", "o", date(2024, 10, 9), 10.0, "EUR", at), ("2", "o", date(2024, 11, 9), 10.0, "EUR", at),
        ("3", "o", date(2024, 12, 9), 10.0, "EUR", at), ("4", "n", date(2024, 11, 9), 20.0, "EUR", at),
        ("5", "n", date(2024, 12, 9), 20.0, "EUR", at), ("6", "d", date(2024, 12, 9), 7.0, "EUR", at),
        ("early", "d", date(2024, 11, 9), 50.0, "EUR", at), ("open month", "d", date(2025, 1, 1), 50.0, "EUR", at),
        ("no amount", "d", date(2024, 12, 9), None, "EUR", at), ("no order", "x", date(2024, 12, 9), 1.0, "EUR", at)],
        REFUNDS)
    out = {r.order_month.month: (float(r.refunded), r.expected, r.reserve)
           for r in records.refund_reserve(orders, refunds, "2025-01-01 00:00:00").collect()}
    assert out == {10: (30, 30, 0), 11: (40, pytest.approx(60), pytest.approx(20)),
                   12: (7, pytest.approx(21), pytest.approx(14))}


def test_no_rows_give_no_report_rows(spark):
    orders, refunds = spark.createDataFrame([], ORDERS), spark.createDataFrame([], REFUNDS)
    assert records.refund_reserve(orders, refunds, "2025-01-01").count() == 0
    assert records.refund_status_mismatch(orders, refunds).count() == 0


def test_status_and_refunds_must_agree(spark):
    orders = spark.createDataFrame([_order("a", None, "refunded"), _order("b", None, None), _order("c", None, "cancelled"),
                                    _order("d", None, "Refunded"), _order("e", None)], ORDERS)
    refunds = spark.createDataFrame([(i, i, None, amount, "EUR", None) for i, amount in
                                     (("b", None), ("c", 5.0), ("d", 4.0))], REFUNDS)
    out = {r.order_id: (r.issue, r.refund_count, float(r.refunded_amount))
           for r in records.refund_status_mismatch(orders, refunds).collect()}
    assert out == {"a": ("refund_missing", 0, 0), "b": ("sale_not_reversed", 1, 0), "d": ("sale_not_reversed", 1, 4)}
