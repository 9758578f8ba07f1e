"""Order tables kept current from one delivery of feed rows to the next.

Each run takes the rows that arrived since the run before, up to its own cutoff, and publishes
its parts and the cutoff in one release. A run that is repeated finds nothing new and changes
nothing; one that stops has published nothing.

- ``order_revenue`` has one part per order date. A run writes only the dates it touches.
- ``order_history`` has one part of closed versions per run, and one of open versions.
- ``order_updates`` has one part per batch. Readers see each order's latest version; parts are
  merged into one when there are many, so that writing costs as much as the batch.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.dates import as_utc, utc_instant
from shopledger.operators import revenue
from shopledger.operators.order_history import dated_history, order_versions
from shopledger.plans.incremental import latest_versions, stage_feeds
from shopledger.sources import releases
from shopledger.sources.schemas import FEED_ID

REVENUE, HISTORY, UPDATES = "order_revenue", "order_history", "order_updates"
OPEN = "open"
MOST_PARTS = 8


def arrived(df: DataFrame, since, before) -> DataFrame:
    """Rows received from one instant on and before another (UTC). None sets no bound, and rows
    without an arrival time are always there."""
    at = F.col("received_at")
    if before is not None:
        df = df.where(at.isNull() | (at < utc_instant(before)))
    return df if since is None else df.where(at.isNull() | (at >= utc_instant(since)))


def after_all(raw: dict) -> datetime:
    """The first instant after every arrival: a cutoff that takes all rows there are."""
    latest = [df.agg(F.max(F.unix_micros("received_at"))).first()[0] for df in raw.values()]
    micros = max((m for m in latest if m is not None), default=0) + 1
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def _unseen(release: releases.Release, table: str, before) -> bool:
    last = release.cutoffs.get(table)
    return last is None or as_utc(last) < as_utc(before)


def _day() -> Column:
    return F.coalesce(F.col("order_date").cast("string"), F.lit("none"))


def refresh_order_revenue(spark: SparkSession, raw: dict, warehouse: str, before) -> DataFrame:
    """Replace the order dates touched by rows that arrived before ``before`` since the last run.

    A new row touches every date that any row of its order has. Returns one row per date
    replaced: ``order_date``, ``order_rows`` and ``net_revenue``.
    """
    last = releases.current(spark, warehouse)
    days: list[str] = []
    if _unseen(last, REVENUE, before):
        seen = {f: arrived(df, None, before) for f, df in raw.items()}
        ids = None
        for feed, df in seen.items():
            new = arrived(df, last.cutoffs.get(REVENUE), None).where(F.col(FEED_ID[feed]).isNotNull()).select("order_id")
            ids = new if ids is None else ids.unionByName(new)
        orders = seen["shop_orders"].where(F.col("order_id").isNotNull())
        # One value per calendar date.
        days = [r[0] for r in orders.join(ids.distinct(), "order_id", "left_semi").select(_day()).distinct().collect()]
        touched = dict(seen, shop_orders=orders.where(_day().isin(days)))
        rows = revenue.build_order_revenue(stage_feeds(touched)).withColumn("day", _day())
        parts = releases.write_parts(rows, warehouse, REVENUE, "day") if days else {}
        releases.publish(spark, warehouse, {REVENUE: last.tables.get(REVENUE, {}) | parts},
                         {REVENUE: as_utc(before).isoformat()})
    replaced = releases.read(spark, warehouse, REVENUE, parts=set(days))
    return replaced.groupBy("order_date").agg(F.count(F.lit(1)).alias("order_rows"),
                                              F.sum("net_revenue").cast("decimal(18,2)").alias("net_revenue"))


def extend_order_history(spark: SparkSession, raw_orders: DataFrame, warehouse: str, before) -> DataFrame:
    """Add the versions that arrived since the last run, closing those they replace."""
    last = releases.current(spark, warehouse)
    if _unseen(last, HISTORY, before):
        parts = dict(last.tables.get(HISTORY, {}))
        versions = order_versions(arrived(raw_orders, last.cutoffs.get(HISTORY), before))
        if OPEN in parts:
            opened = releases.read(spark, warehouse, HISTORY, last, {OPEN})
            versions = versions.unionByName(opened.select(versions.columns))
        path = releases.write_parts(dated_history(versions).withColumn("kept", F.when(F.col("is_current"), OPEN)
                                                                      .otherwise("closed")), warehouse, HISTORY, "kept")
        parts[OPEN] = path.get(OPEN, parts.get(OPEN))
        if "closed" in path:
            parts[f"before {as_utc(before).isoformat()}"] = path["closed"]
        releases.publish(spark, warehouse, {HISTORY: {k: v for k, v in parts.items() if v}},
                         {HISTORY: as_utc(before).isoformat()})
    return releases.read(spark, warehouse, HISTORY)


def append_order_updates(spark: SparkSession, versions: DataFrame, warehouse: str) -> DataFrame:
    """Add a batch of typed order versions; returns every order's latest version."""
    parts = dict(releases.current(spark, warehouse).tables.get(UPDATES, {}))
    folder = releases.write_part(latest_versions(versions), warehouse, UPDATES)
    parts[folder] = folder
    releases.publish(spark, warehouse, {UPDATES: parts})
    if len(parts) > MOST_PARTS:
        whole = releases.write_part(current_orders(spark, warehouse), warehouse, UPDATES)
        releases.publish(spark, warehouse, {UPDATES: {whole: whole}})
    return current_orders(spark, warehouse)


def current_orders(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every order's latest version over all batches."""
    return latest_versions(releases.read(spark, warehouse, UPDATES))
