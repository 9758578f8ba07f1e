"""Streams that start with many files waiting."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from shopledger import jobs
from shopledger.sources.schemas import FEED_DATE, FEED_ID, FEEDS

FILES = 6


@pytest.fixture(scope="module")
def many_files(spark):
    """Feeds of twelve orders each, made up for the test, in six files."""
    folder = tempfile.mkdtemp(prefix="run-")
    for feed, schema in FEEDS.items():
        if feed not in FEED_ID:
            continue
        rows = []
        for i in range(12):
            known = {"order_id": f"o{i}", FEED_ID[feed]: f"o{i}" if feed == "shop_orders" else f"r{i}", "channel": "web",
                     "destination_country": "US", "currency": "USD", "order_status": "completed", "tax_type": "VAT",
                     FEED_DATE[feed]: dt.date(2024, 1, 1 + i % 3), "received_at": dt.datetime(2024, 1, 5, i)}
            rows.append(tuple(known.get(f.name, 10.0 if f.dataType.typeName() == "double" else None) for f in schema))
        spark.createDataFrame(rows, schema).repartition(FILES).write.parquet(f"{folder}/{feed}.parquet")
    return folder


STREAMS = {
    "streaming_revenue_daily": jobs.revenue_daily,
    "streaming_tax_filing": jobs.tax_filing_summary,
    "streaming_volume_anomalies": jobs.volume_anomalies,
    "hourly_feed_arrivals": None,
    "streaming_order_updates": jobs.merge_order_updates,
}


@pytest.mark.parametrize("name", STREAMS)
def test_many_waiting_files_take_few_batches(spark, many_files, name):
    out = tempfile.mkdtemp(prefix="run-")
    got = getattr(jobs, name)(spark, many_files, out).drop("report_generated_at")
    batches = [f for f in os.listdir(f"{out}/_checkpoint/commits") if f.isdigit()]
    assert 1 < len(batches) < FILES / 2 + 1
    if STREAMS[name] is None:
        assert got.groupBy().sum("row_count").first()[0] == 48
    else:
        whole = STREAMS[name](spark, many_files).select(got.columns)
        assert got.count() > 0 and sorted(map(str, got.collect())) == sorted(map(str, whole.collect()))
