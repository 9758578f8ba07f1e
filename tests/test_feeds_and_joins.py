"""Feeds as real exports write them, exact tolerances, and joins on one dominant order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopledger import jobs
from shopledger.__main__ import main
from shopledger.operators import constraints
from shopledger.sources.feeds import read_csv, read_feed
from shopledger.sources.schemas import FEEDS
from shopledger.sources.tables import write_csv

# Made-up notes that need quoting.
NOTES = ['said "no", twice', "first line\nsecond line", "a,b", "back\\slash", " spaces "]


def test_csv_values_survive_a_round_trip(spark, tmp_path):
    rows = spark.createDataFrame([(str(i), n) for i, n in enumerate(NOTES)], "id string, note string")
    write_csv(rows, str(tmp_path / "notes"))
    back = read_csv(spark, str(tmp_path / "notes"), rows.schema).orderBy("id").collect()
    assert [r.note for r in back] == NOTES


def plain_refunds(folder):
    """An export with business columns only, in another order than the schema."""
    (folder / "refunds.csv").mkdir()
    (folder / "refunds.csv" / "a.csv").write_text(
        "order_id,refund_id,refund_date,refund_amount,refund_reason,currency\n"
        'ORD-1,REF-1,2024-05-01,9.50,"wrong_item",USD\n')


def test_feeds_without_arrival_columns_are_read(spark, tmp_path):
    from shopledger.sources.feeds import FeedSource
    plain_refunds(tmp_path)
    row = read_feed(spark, FeedSource(str(tmp_path), "csv"), "refunds").first()
    assert (row.refund_id, row.order_id, row.received_at, row.refund_note) == ("REF-1", "ORD-1", None, None)


def test_split_sizes_with_a_unit_are_accepted(spark, sf0001):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256m")
    try:
        assert jobs.revenue_daily(spark, sf0001).count() > 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_tolerance_is_not_rounded(spark):
    money = "decimal(18,2)"
    row = spark.range(1).select(
        F.lit("o").alias("order_id"), F.lit("completed").alias("order_status"),
        *[F.lit(v).cast(money).alias(c) for c, v in (
            ("net_revenue", "10.03"), ("gross_revenue", "10.00"), ("channel_fee", "0"),
            ("total_tax_amount", "0"), ("fulfillment_cost", "0"))])
    assert constraints.revenue_reconciliation(row, 0.025).count() == 1
    assert constraints.revenue_reconciliation(row, 0.03).count() == 0


def test_refunds_count_in_the_month_of_their_order(spark):
    from shopledger.operators.insights import refund_exposure_by_country
    orders = spark.createDataFrame([("a", "DE", dt.date(2024, 12, 30)), ("b", "DE", dt.date(2024, 12, 1))],
                                   "order_id string, destination_country string, order_date date")
    refunds = spark.createDataFrame([("a", Decimal("5.00"))], "order_id string, refund_amount decimal(18,2)")
    row = refund_exposure_by_country(refunds, orders).first()
    assert (row.order_month, row.orders, row.refunded_orders, float(row.refunded_share_pct)) == (
        dt.date(2024, 12, 1), 2, 1, 50.0)


def test_a_dominant_order_is_split_over_tasks(spark):
    low = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in low.items():
        spark.conf.set(key, value)
    try:
        lines = spark.range(200_000).repartition(8).select(
            F.when(F.col("id") % 10 < 9, "hot").otherwise(F.col("id").cast("string")).alias("order_id"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
        parents = spark.range(1000).select(F.col("id").cast("string").alias("order_id"))
        orphans = constraints.check_relationships(lines, "order_id", parents, "order_id")
        orphans.collect()
        assert "skew=true" in orphans._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in low:
            spark.conf.unset(key)


def test_commands_that_read_feeds_need_a_source(capsys):
    with pytest.raises(SystemExit):
        main(["build", "--warehouse", "unused"])
    assert "--source" in capsys.readouterr().err
