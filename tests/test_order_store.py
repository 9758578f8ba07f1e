"""Releases, tested publishing, expiry, and order tables kept from one delivery to the next."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import normalize, spark_rows
from shopledger import jobs
from shopledger.operators import order_history, revenue
from shopledger.plans import build, incremental, order_store
from shopledger.sources import releases
from shopledger.sources.feeds import read_csv, read_feed
from shopledger.sources.schemas import SHOP_ORDERS
from shopledger.sources.tables import list_snapshots, write_csv


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def raw(spark, odd):
    return {f: read_feed(spark, odd, f) for f in incremental.FEEDS}


def scratch():
    return tempfile.mkdtemp(prefix="store-")


def rows(df):
    return normalize(spark_rows(df))


def test_failed_error_tests_keep_the_old_marts(spark, odd, raw):
    warehouse = scratch()
    assert {r.published for r in build.publish_tested_marts(spark, odd, warehouse).collect()} == {False}
    assert releases.current(spark, warehouse).tables == {}  # none before, none after
    results = build.publish_tested_marts(spark, odd, warehouse, error_tests=()).collect()
    assert {r.published for r in results} == {True}
    assert all(r.status == ("warn" if r.violation_count else "pass") for r in results)
    shown = releases.current(spark, warehouse)
    fewer = {f: order_store.arrived(df, None, "2024-07-01") for f, df in raw.items()}
    with pytest.raises(build.PublishingBlocked):
        build.publish_tested_marts(spark, fewer, warehouse, raise_on_failure=True)
    assert releases.current(spark, warehouse) == shown


def test_a_stopped_build_leaves_readers_on_the_release_before(spark, odd, raw):
    warehouse = scratch()
    build.build_marts(spark, odd, warehouse)
    shown = releases.current(spark, warehouse)
    run = build.start_run(spark, warehouse)
    for stop in (2, 4):  # the second time goes on where the first stopped
        with pytest.raises(build.BuildInterrupted):
            build.build_marts(spark, raw, warehouse, run_id=run.run_id, stop_after=stop)
        assert releases.current(spark, warehouse) == shown
    build.build_marts(spark, raw, warehouse, run_id=run.run_id)
    now = releases.current(spark, warehouse)
    assert all(now.tables[name] != shown.tables[name] for name in build.MODEL_ORDER)


def test_expiry_keeps_the_newest_and_the_shown_version(spark, odd):
    warehouse = scratch()
    left = jobs.expire_mart_versions(spark, odd, warehouse, keep=3).collect()
    assert sorted(r.build_number for r in left) == [1, 1, 2, 2, 3, 3]
    assert len(releases.expire(spark, warehouse, build.MARTS)) == 2
    after = build.mart_versions(spark, warehouse).collect()
    assert sorted(after) == sorted(r for r in left if r.build_number > 1)
    assert releases.expire(spark, warehouse, build.MARTS) == []
    build.write_models(spark, odd, warehouse)  # newer, but not published
    releases.expire(spark, warehouse, build.MARTS, keep=1)
    assert rows(build.mart_versions(spark, warehouse).where("build_number = 3")) \
        == rows(spark.createDataFrame([r for r in left if r.build_number == 3], build.mart_versions(spark, warehouse).schema))


def test_store_equals_order_revenue_after_each_run(spark, raw):
    warehouse = scratch()
    for before in ("2024-07-01", "2025-01-01", order_store.after_all(raw)):
        earlier = releases.current(spark, warehouse).tables.get(order_store.REVENUE, {})
        replaced = {str(r.order_date) if r.order_date else "none"
                    for r in order_store.refresh_order_revenue(spark, raw, warehouse, before).collect()}
        parts = releases.current(spark, warehouse).tables[order_store.REVENUE]
        assert {day for day in parts if parts[day] != earlier.get(day)} == replaced
        seen = {f: order_store.arrived(df, None, before) for f, df in raw.items()}
        assert rows(releases.read(spark, warehouse, order_store.REVENUE)) \
            == rows(revenue.build_order_revenue(incremental.stage_feeds(seen)))
    assert order_store.refresh_order_revenue(spark, raw, warehouse, before).count() == 0
    assert releases.current(spark, warehouse).tables[order_store.REVENUE] == parts


def test_order_history_does_not_depend_on_runs_or_repeats(spark, odd, raw):
    orders = raw["shop_orders"]
    whole = order_history.dated_history(order_history.order_versions(orders.unionByName(orders)))
    warehouse = scratch()
    for cutoffs in (("2024-03-01", "2024-03-01", "2024-09-15", None), (None,)):
        warehouse = scratch()
        assert rows(jobs.snapshot_orders(spark, odd, warehouse, cutoffs)) == rows(whole)
    n = len(list_snapshots(spark, f"{warehouse}/{order_store.HISTORY}"))
    order_store.extend_order_history(spark, orders, warehouse, order_store.after_all(raw))
    per_order = whole.groupBy("order_id").agg(F.count_if("is_current").alias("n"))
    assert per_order.where("n <> 1").count() == 0
    assert n == 1


def test_order_updates_are_merged_when_there_are_many_parts(spark, raw):
    versions = incremental.typed_order_versions(raw["shop_orders"])
    numbers = list(range(order_store.MOST_PARTS + 2))
    random.Random(1).shuffle(numbers)  # older versions may arrive later
    warehouse = scratch()
    for n in numbers:
        batch = versions.where(F.dayofyear("received_at") % len(numbers) == n)
        now = order_store.append_order_updates(spark, batch, warehouse)
    assert len(releases.current(spark, warehouse).tables[order_store.UPDATES]) < order_store.MOST_PARTS
    assert rows(now) == rows(incremental.latest_versions(versions))


def test_csv_keeps_empty_text_apart_from_missing_text(spark):
    values = [("ORD-1", "", None), ("ORD-2", None, 1.5), ("ORD-3", ' "a",\n', 0.0)]
    data = spark.createDataFrame(values, "order_id string, channel string, gross_sale_amount double")
    root = scratch() + "/orders.csv"
    write_csv(data, root)
    assert sorted(map(tuple, read_csv(spark, root, data.schema).collect())) == values


def test_a_missing_csv_column_is_an_error(spark):
    from shopledger.sources.feeds import MissingColumnError
    root = scratch() + "/orders.csv"
    write_csv(spark.createDataFrame([("ORD-1",)], "order_id string"), root)
    with pytest.raises(MissingColumnError):
        read_csv(spark, root, SHOP_ORDERS)
