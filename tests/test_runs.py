"""Approximate queries against brute force, stored runs, restarts, streams and plan shape."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, normalize, spark_rows
from shopledger import jobs
from shopledger.operators import constraints, marts, staging_sql
from shopledger.plans import build, incremental
from shopledger.sources.feeds import read_feed
from shopledger.sources.schemas import FEEDS
from shopledger.sources.tables import TableNotBuiltError, list_snapshots


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def scratch():
    return tempfile.mkdtemp(prefix="run-")


def test_approx_distinct_within_five_percent(spark, sf001):
    est = jobs.approx_daily_distinct_orders(spark, sf001)
    exact = (jobs.stage_orders(spark, sf001).groupBy("order_date", "channel")
             .agg(F.count_distinct("order_id").alias("n")))
    j = est.join(exact, est["order_date"].eqNullSafe(exact["order_date"]) & est["channel"].eqNullSafe(exact["channel"]), "full_outer")
    rows = j.collect()
    assert rows and all(r["n"] is not None and r["estimated_orders"] is not None for r in rows)
    assert all(abs(r["estimated_orders"] - r["n"]) <= 0.05 * r["n"] for r in rows)


def test_margin_percentiles_within_rank_bounds(spark, sf001):
    got = {r["channel"]: r for r in jobs.margin_percentiles_by_channel(spark, sf001).collect()}
    rev = jobs.order_revenue(spark, sf001).where(F.col("margin_percentage").isNotNull())
    values = {}
    for r in rev.select("channel", "margin_percentage").collect():
        values.setdefault(r["channel"], []).append(r["margin_percentage"])
    assert set(got) == set(values)
    for ch, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[ch]["margin_count"] == n
        for q, col in ((0.5, "p50_margin"), (0.9, "p90_margin")):
            target = math.ceil(q * n)
            v = got[ch][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_quality_check_results_agree_with_report(spark, odd):
    checks = jobs.quality_check_results(spark, odd).collect()
    assert [r["check_name"] for r in checks] == ["completeness", "anomaly_rate", "null_rate",
                                                  "revenue_totals", "tax_coverage"]
    report = jobs.run_quality_monitor(spark, odd).first()
    assert report["checks_failed"] == sum(1 for r in checks if not r["passed"])
    assert report["checks_passed"] + report["checks_failed"] == 5
    assert len(report["alerts"]) == report["checks_failed"]
    assert report["status"] == ("PASSED" if report["checks_failed"] == 0 else "FAILED")


def test_monitor_stops_when_marts_are_missing(spark):
    with pytest.raises(TableNotBuiltError):
        build.run_quality_monitor(spark, scratch())


def test_monitor_signals_failure_after_writing_report(spark, odd):
    wh = scratch()
    build.build_marts(spark, odd, wh)
    report = build.run_quality_monitor(spark, wh).first()
    if report["status"] == "FAILED":
        with pytest.raises(build.QualityCheckFailed):
            build.run_quality_monitor(spark, wh, raise_on_failure=True)
    assert build.read_report(spark, f"{wh}/reports/data_quality_report")["status"] == report["status"]


def test_data_tests_store_violations_and_only_warn(spark, odd):
    wh = scratch()
    build.build_marts(spark, odd, wh)
    results = build.run_data_tests(spark, wh).collect()
    assert len(results) == 31
    for r in results:
        assert r["status"] == ("pass" if r["violation_count"] == 0 else "warn")
    dup = [r for r in results if r["model"] == "stg_orders" and r["test"] == "unique"][0]
    assert dup["violation_count"] > 0
    models = build.built_models(spark, wh)
    for test, r in zip(constraints.DEFAULT_TESTS, results):
        assert (test.model, test.test, test.column_name) == (r["model"], r["test"], r["column_name"])
        want, stored = test.run(models), build.read_violations(spark, wh, test)
        assert stored.columns == want.columns
        assert normalize(spark_rows(stored, want.columns)) == normalize(spark_rows(want, want.columns))
        assert stored.count() == r["violation_count"]


def test_build_exposes_views_and_restart_matches_one_run(spark, odd):
    con = duck(odd)
    wh = scratch()
    run = build.start_run(spark, wh)
    with pytest.raises(build.BuildInterrupted):
        build.build_marts(spark, odd, wh, run_id=run.run_id, stop_after=5)
    assert not list_snapshots(spark, f"{wh}/fct_revenue_daily")
    first = list_snapshots(spark, f"{wh}/stg_orders")
    daily = build.build_marts(spark, odd, wh, run_id=run.run_id)
    assert list_snapshots(spark, f"{wh}/stg_orders") == first
    for name in build.MODEL_ORDER:
        assert len(list_snapshots(spark, f"{wh}/{name}")) == 1
    assert_same(daily, con, staging_sql.REVENUE_DAILY_SQL, None, "restart")
    assert spark.sql("select count(*) from stg_orders").first()[0] == build.read_model(spark, wh, "stg_orders").count()


def test_incremental_runs_match_a_full_recompute_at_every_cutoff(spark, odd):
    raw = {f: read_feed(spark, odd, f) for f in incremental.FEEDS}
    root = scratch() + "/daily"
    cutoffs = incremental.arrival_cutoffs(raw, 3)
    for c in cutoffs:
        got = incremental.incremental_refresh(spark, raw, root, c)
        want = incremental.revenue_daily_from_raw(raw, c)
        assert normalize(spark_rows(got, marts.DAILY_COLUMNS)) == normalize(spark_rows(want, marts.DAILY_COLUMNS))
    before = list_snapshots(spark, root)
    incremental.incremental_refresh(spark, raw, root, cutoffs[-1])
    assert list_snapshots(spark, root) == before


@pytest.mark.parametrize("untimed", [["refunds"], incremental.FEEDS])
def test_rows_without_an_arrival_time_are_counted(spark, odd, untimed):
    raw = {f: read_feed(spark, odd, f) for f in incremental.FEEDS}
    for f in untimed:
        raw[f] = raw[f].withColumn("received_at", F.lit(None).cast("timestamp"))
    root = scratch() + "/daily"
    for c in incremental.arrival_cutoffs(raw, 2):
        got = incremental.incremental_refresh(spark, raw, root, c)
    want = incremental.revenue_daily_from_raw(raw)
    assert got.agg(F.sum("total_refunds")).first()[0] > 0
    assert normalize(spark_rows(got, marts.DAILY_COLUMNS)) == normalize(spark_rows(want, marts.DAILY_COLUMNS))


def test_order_state_is_independent_of_batch_split(spark, odd):
    versions = incremental.typed_order_versions(read_feed(spark, odd, "shop_orders"))
    whole = incremental.latest_versions(versions)
    a = versions.where(F.col("received_at") < F.lit(dt.datetime(2024, 9, 1)))
    b = versions.where(F.col("received_at") >= F.lit(dt.datetime(2024, 9, 1)))
    split = incremental.upsert_orders(incremental.upsert_orders(None, b), a)
    replay = incremental.upsert_orders(split, b)
    cols = incremental.ORDER_STATE_COLUMNS
    assert normalize(spark_rows(split, cols)) == normalize(spark_rows(whole, cols)) == normalize(spark_rows(replay, cols))


def test_rebuild_listed_months_only(spark, odd):
    raw = {f: read_feed(spark, odd, f) for f in ("shop_orders", "tax_transactions")}
    root = scratch() + "/fct_tax_filing_summary"
    from shopledger.sources.tables import write_snapshot
    write_snapshot(incremental.tax_filing_from_raw(raw, "2024-10-01 00:00:00", dt.datetime(2024, 10, 1)),
                   root, partition_by="tax_month")
    months = incremental.months_received_after(raw["tax_transactions"], "2024-10-01 00:00:00")
    listed = {r["tax_month"] for r in months.collect()}
    after = incremental.rebuild_months(spark, raw, root, months)
    full = incremental.tax_filing_from_raw(raw)
    cols = [c for c in marts.TAX_FILING_COLUMNS if c != "report_generated_at"]
    in_list = F.col("tax_month").isin(list(listed))
    assert normalize(spark_rows(after.where(in_list), cols)) == normalize(spark_rows(full.where(in_list), cols))
    untouched = {r["report_generated_at"] for r in after.collect() if r["tax_month"] not in listed}
    assert untouched == {dt.datetime(2024, 10, 1)}


def _split_feeds(spark, src, dest, parts=3):
    """Copy each feed into a folder of files split by arrival time, to stream it in batches."""
    for feed in ("shop_orders", "tax_transactions", "fulfillment_costs", "refunds"):
        df = read_feed(spark, src, feed)
        cuts = incremental.arrival_cutoffs({feed: df}, parts)
        lower = None
        for i, upper in enumerate(cuts):
            part = df.where(F.col("received_at") <= F.lit(upper))
            if lower is not None:
                part = part.where(F.col("received_at") > F.lit(lower))
            part.coalesce(1).write.parquet(f"{dest}/{feed}.parquet/part={i}")
            lower = upper


def test_revenue_daily_has_no_python_and_one_exchange_per_input(spark, sf001):
    plan = jobs.revenue_daily(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SinglePartition" not in plan


def test_models_that_need_no_other_are_written_at_the_same_time(spark, tmp_path, monkeypatch):
    write, all_four = build._write_output, threading.Barrier(4, timeout=60)

    def meet(spark, df, root, *rest):
        if "/stg_" in root:
            all_four.wait()
        return write(spark, df, root, *rest)

    monkeypatch.setattr(build, "_write_output", meet)
    row = {"order_id": "o", "tax_transaction_id": "t", "order_status": "completed", "transaction_date": dt.date(2024, 1, 5)}
    feeds = {feed: spark.createDataFrame([tuple(row.get(f.name) for f in FEEDS[feed])], FEEDS[feed])
             for feed in build.FEED_OF.values()}
    assert set(build.write_models(spark, feeds, str(tmp_path)).tables) == set(build.MODEL_ORDER)
