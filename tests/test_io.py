"""Stored tables, bronze batches and CSV feeds round-trip exactly."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import normalize, spark_rows
from shopledger.operators import rules
from shopledger.plans.models import Models
from shopledger.sources.feeds import MissingColumnError, read_csv
from shopledger.sources.schemas import FULFILLMENT_COSTS, REFUNDS, TAX_TRANSACTIONS
from shopledger.sources.tables import (
    TableNotBuiltError, list_snapshots, read_mart, resolve_snapshot, write_csv, write_mart,
)


def scratch():
    return tempfile.mkdtemp(prefix="run-")


def test_mart_snapshots_replace_whole(spark):
    root = scratch() + "/mart"
    with pytest.raises(TableNotBuiltError):
        read_mart(spark, root)
    write_mart(spark.range(5), root)
    write_mart(spark.range(3), root)
    assert read_mart(spark, root).count() == 3
    assert len(list_snapshots(spark, root)) == 2
    os.makedirs(root + "/v-9999999999999-partial")
    assert read_mart(spark, root).count() == 3


def test_derived_feeds_round_trip_through_csv(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    m = Models(spark, src)
    terms, rates = m.raw("order_terms"), m.raw("country_tax_rates")
    feeds = {
        "tax_transactions": (rules.derive_tax_feed(m.stg_orders, terms, rates), TAX_TRANSACTIONS),
        "fulfillment_costs": (rules.cost_fulfillment(m.stg_orders, terms), FULFILLMENT_COSTS),
        "refunds": (rules.derive_refunds(m.stg_orders, terms), REFUNDS),
    }
    out = scratch()
    for name, (df, _) in feeds.items():
        write_csv(df, f"{out}/{name}.csv")
        back = read_csv(spark, f"{out}/{name}.csv")
        typed = back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
        assert normalize(spark_rows(typed, df.columns)) == normalize(spark_rows(df, df.columns))
        first = spark.read.text(resolve_snapshot(spark, f"{out}/{name}.csv")).first()[0]
        assert first.split(",")[0] == df.columns[0]


def test_declared_schema_binds_by_name_and_rejects_missing_columns(spark):
    folder = scratch()
    # Columns arrive in another order and with an extra one; binding is by name.
    spark.createDataFrame([("2024-01-02", "R1", "O1", "12.345", "other", "GBP", "x", "2024-01-03 00:00:00", None)],
                          "refund_date string, refund_id string, order_id string, refund_amount string, "
                          "refund_reason string, currency string, extra string, received_at string, refund_note string") \
        .write.option("header", True).csv(folder + "/refunds.csv")
    df = read_csv(spark, folder + "/refunds.csv", REFUNDS, "refunds")
    row = df.first()
    assert (row["refund_id"], str(row["refund_date"]), row["refund_amount"]) == ("R1", "2024-01-02", 12.345)
    spark.createDataFrame([("R1",)], "refund_id string").write.option("header", True).csv(folder + "/bad.csv")
    with pytest.raises(MissingColumnError):
        read_csv(spark, folder + "/bad.csv", REFUNDS, "refunds")


def test_store_failures_writes_one_table_per_test(spark):
    from shopledger.plans.build import store_failures
    root = scratch()
    folders = store_failures({"a": spark.range(2), "b": spark.range(0)}, root)
    assert sorted(folders) == ["a", "b"]
    assert read_mart(spark, folders["a"]).count() == 2 and read_mart(spark, folders["b"]).count() == 0


def test_daily_mart_from_csv_feeds_equals_parquet(spark, data_dir):
    from shopledger.operators import marts, revenue, staging
    from shopledger.sources.feeds import FeedSource, read_feed
    src = os.path.join(data_dir, "odd")
    csv_root = scratch()
    for feed in ("shop_orders", "tax_transactions", "fulfillment_costs", "refunds"):
        write_csv(read_feed(spark, src, feed), f"{csv_root}/{feed}.csv")

    def daily(source):
        staged = staging.stage_all({f: read_feed(spark, source, f) for f in
                                    ("shop_orders", "tax_transactions", "fulfillment_costs", "refunds")})
        return marts.revenue_daily(revenue.build_order_revenue(staged))

    cols = marts.DAILY_COLUMNS
    assert normalize(spark_rows(daily(FeedSource(csv_root, "csv")), cols)) == \
        normalize(spark_rows(daily(FeedSource(src)), cols))
