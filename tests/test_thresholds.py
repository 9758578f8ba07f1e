"""Threshold edges of the checks: exactly at a limit passes, one step beyond fails."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from shopledger.operators import constraints


def _daily(spark, rows):
    schema = "order_date date, channel string, destination_country string, total_orders bigint, total_gross_revenue decimal(18,2)"
    return spark.createDataFrame(rows, schema)


def _anomalies(spark, flagged, total):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), 1, 1.0, "severe_drop" if i < flagged else "normal")
            for i in range(total)]
    return spark.createDataFrame(rows, "order_date date, daily_orders bigint, avg_orders_7d double, anomaly_type string")


def _orders(spark, n, null_cells):
    rows = []
    for i in range(n):
        country = None if i < null_cells else "US"
        rows.append((f"O{i}", country, "amazon"))
    return spark.createDataFrame(rows, "order_id string, destination_country string, channel string")


def test_reconciliation_tolerance_edges(spark):
    schema = ("order_id string, order_status string, net_revenue decimal(18,2), gross_revenue decimal(18,2), "
              "channel_fee decimal(18,2), total_tax_amount decimal(18,2), fulfillment_cost decimal(18,2)")
    df = spark.createDataFrame([("ok", "completed", D("90.02"), D("100"), D("5"), D("3"), D("2")),
                                ("bad", "completed", D("90.03"), D("100"), D("5"), D("3"), D("2")),
                                ("ref", "refunded", D("0"), D("100"), D("5"), D("3"), D("2"))], schema)
    assert [r["order_id"] for r in constraints.revenue_reconciliation(df).collect()] == ["bad"]


def test_generic_checks_null_handling(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, None), (None, -1), ("b", 5)], "k string, v int")
    assert {r["k"]: r["row_count"] for r in constraints.check_unique(df, "k").collect()} == {"a": 2}
    assert constraints.check_accepted_values(df, "k", ["a"]).collect()[0]["k"] == "b"
    assert constraints.check_accepted_range(df, "v", min_value=0).count() == 1
    combos = {(r["k"], r["v"]): r["row_count"] for r in constraints.check_unique_combination(df, ["k", "v"]).collect()}
    assert combos == {("a", 1): 2}
    parent = spark.createDataFrame([("a",)], "k string")
    assert [r["k"] for r in constraints.check_relationships(df, "k", parent, "k").collect()] == ["b"]


def test_a_violated_test_reports_its_severity(spark):
    from shopledger.operators.constraints import DataTest, run_constraints
    models = {"stg_orders": spark.createDataFrame([("a", None), ("b", "x")], "order_id string, channel string")}
    tests = [DataTest("stg_orders", "not_null", "channel", severity="error"),
             DataTest("stg_orders", "not_null", "channel"), DataTest("stg_orders", "not_null", "order_id", severity="error")]
    assert [(r.violation_count, r.status) for r in run_constraints(models, tests).collect()] == [
        (1, "error"), (1, "warn"), (0, "pass")]
