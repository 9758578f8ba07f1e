"""Laws that must hold whatever the data: totals agree across layers, and results do not
depend on how the data is partitioned."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import normalize, spark_rows
from shopledger import jobs
from shopledger.operators import insights


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _sums(df, cols):
    return df.agg(*[F.sum(c).alias(c) for c in cols]).first()


def test_daily_mart_totals_equal_order_revenue_totals(spark, odd):
    daily = _sums(jobs.revenue_daily(spark, odd), ["total_gross_revenue", "total_net_revenue", "total_refunds"])
    orders = _sums(jobs.order_revenue(spark, odd), ["gross_revenue", "net_revenue", "refund_amount"])
    assert (daily[0], daily[1], daily[2]) == (orders[0], orders[1], orders[2])


def test_liability_totals_equal_filing_totals(spark, odd):
    liability = _sums(jobs.monthly_tax_liability(spark, odd), ["tax_liability"])[0]
    filing = _sums(jobs.tax_filing_summary(spark, odd), ["total_tax_collected"])[0]
    assert liability == filing


def test_currency_split_adds_up_to_channel_figures(spark, odd):
    by_currency = (jobs.channel_currency_profitability(spark, odd).groupBy("channel")
                   .agg(*[F.sum(c).alias(c) for c in ("gross_revenue", "net_revenue", "platform_fees",
                                                      "logistics_cost")]))
    cols = ["channel", "gross_revenue", "net_revenue", "platform_fees", "logistics_cost"]
    assert normalize(spark_rows(by_currency, cols)) == normalize(spark_rows(jobs.channel_profitability(spark, odd), cols))


def test_rollup_grand_total_equals_finest_rows(spark, odd):
    rolled = jobs.revenue_rollup(spark, odd)
    total = rolled.where("grouping_level = 0").first()
    finest = _sums(rolled.where("grouping_level = 3"), ["gross_revenue", "net_revenue"])
    assert (total["gross_revenue"], total["net_revenue"]) == (finest[0], finest[1])
    assert rolled.where("grouping_level = 0").count() == 1


def test_quality_report_alerts_match_failures(spark, odd):
    report = jobs.run_quality_monitor(spark, odd).first()
    assert len(report["alerts"]) == report["checks_failed"]


@pytest.mark.parametrize("name", ["revenue_daily", "tax_filing_summary", "refund_lag_distribution",
                                  "merge_order_updates", "top_loss_orders"])
def test_results_do_not_depend_on_partitioning(spark, odd, name):
    cols = None
    results = []
    for partitions, split in (("3", "128m"), ("11", "256k")):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            df = getattr(jobs, name)(spark, odd)
            cols = [c for c in df.columns if c not in ("report_generated_at", "loaded_at")]
            results.append(normalize(spark_rows(df, cols)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert results[0] == results[1]


def test_rollup_counts_an_order_once_per_level_without_repeating_it(spark):
    rows = [("a", "2024-01-05", "web", "UK"), ("a", "2024-01-06", "web", "UK"), ("a", "2024-01-07", "web", None),
            ("a", "2024-01-07", None, "UK"), ("a", "2024-02-01", "web", "UK"), ("b", "2024-01-05", "web", "UK"),
            (None, "2024-03-01", "web", "UK")]
    revenue = spark.createDataFrame(rows, "order_id string, order_date string, channel string, destination_country string") \
        .selectExpr("order_id", "CAST(order_date AS date) AS order_date", "channel", "destination_country",
                    "CAST(1 AS decimal(18,2)) AS gross_revenue", "CAST(1 AS decimal(18,2)) AS net_revenue")
    rolled = insights.revenue_rollup(revenue)
    found = {(r.grouping_level, r.order_month and r.order_month.month, r.channel, r.destination_country):
             (r.orders, int(r.gross_revenue)) for r in rolled.collect()}
    assert found == {
        (3, 1, "web", "UK"): (2, 3), (3, 1, "web", None): (1, 1), (3, 1, None, "UK"): (1, 1), (3, 2, "web", "UK"): (1, 1),
        (3, 3, "web", "UK"): (0, 1), (2, 1, "web", None): (2, 4), (2, 1, None, None): (1, 1), (2, 2, "web", None): (1, 1),
        (2, 3, "web", None): (0, 1), (1, 1, None, None): (2, 5), (1, 2, None, None): (1, 1), (1, 3, None, None): (0, 1),
        (0, None, None, None): (2, 7)}
    plan = rolled._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in plan if "Expand" in line and "order_id" in line]
