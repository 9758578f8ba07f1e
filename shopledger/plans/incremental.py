"""Incremental and partial rebuilds of the marts, and the current-state order table.

Daily revenue for one order date depends only on the orders of that date and the tax,
fulfillment and refund rows of those orders. So new feed rows are mapped to the order
dates they touch, those dates are recomputed from every row seen so far, and the result
replaces exactly those dates' groups. The recomputation semi-joins every feed to the
touched orders before the joins and the tax rollup, so its cost follows the new rows'
footprint rather than the whole history.

A row without an arrival time may have come at any time: every run counts it as received,
and as new.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.dates import as_utc, utc_instant
from shopledger.operators import marts, revenue, staging
from shopledger.sources.schemas import FEED_ID
from shopledger.sources.tables import (
    read_snapshot, read_text, resolve_snapshot, write_snapshot, write_text_atomically,
)

FEEDS = tuple(FEED_ID)
_STAGED = {"shop_orders": "stg_orders", "tax_transactions": "stg_tax_transactions",
           "fulfillment_costs": "stg_fulfillment_costs", "refunds": "stg_refunds"}


def _until(df: DataFrame, cutoff) -> DataFrame:
    at = F.col("received_at")
    return df if cutoff is None else df.where(at.isNull() | (at <= utc_instant(cutoff)))


def received_between(df: DataFrame, after, until) -> DataFrame:
    """Feed rows received after one instant and by another (UTC); None sets no bound."""
    out, at = _until(df, until), F.col("received_at")
    return out if after is None else out.where(at.isNull() | (at > utc_instant(after)))


def received_after(df: DataFrame, after) -> DataFrame:
    """Feed rows received strictly after an instant (UTC)."""
    return received_between(df, after, None)


def stage_feeds(raw: dict, loaded_at=None) -> dict:
    """Stage raw feeds, keyed by their published model names."""
    return {_STAGED[f]: staging.STAGERS[f](df, loaded_at) for f, df in raw.items()}


def revenue_daily_from_raw(raw: dict, cutoff=None, loaded_at=None) -> DataFrame:
    """``revenue_daily`` over feed rows received at or before ``cutoff`` (all when None)."""
    staged = stage_feeds({f: _until(df, cutoff) for f, df in raw.items()}, loaded_at)
    return marts.revenue_daily(revenue.build_order_revenue(staged))


def tax_filing_from_raw(raw: dict, cutoff=None, report_time=None) -> DataFrame:
    """The tax filing mart over feed rows received by ``cutoff`` (all when None)."""
    staged = stage_feeds({f: _until(raw[f], cutoff) for f in ("shop_orders", "tax_transactions")})
    return marts.tax_filing_summary(staged["stg_tax_transactions"], staged["stg_orders"], report_time)


# touched dates -------------------------------------------------------------------------------
def touched_order_ids(new_raw: dict) -> DataFrame:
    """Order ids of new rows from any feed (NULL ids touch nothing)."""
    ids = None
    for f, df in new_raw.items():
        part = df.where(F.col("order_id").isNotNull()).select("order_id")
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def touched_dates(seen_orders_raw: DataFrame, new_raw: dict) -> DataFrame:
    """Order dates of new order rows, plus every date any seen row of a touched order has.

    Dates may be NULL, which is a group of its own; callers match dates null-safely.
    """
    new_dates = new_raw["shop_orders"].where(F.col("order_id").isNotNull()).select("order_date")
    ids = touched_order_ids(new_raw)
    old_dates = (seen_orders_raw.where(F.col("order_id").isNotNull()).select("order_id", "order_date")
                 .join(ids, "order_id", "left_semi").select("order_date"))
    return new_dates.unionByName(old_dates).distinct()


def _date_match(left: DataFrame, dates: DataFrame, how: str) -> DataFrame:
    # One row per distinct calendar date: bounded by the calendar, so safe to broadcast.
    d = F.broadcast(dates.select(F.col("order_date").alias("_d")))
    return left.join(d, left["order_date"].eqNullSafe(F.col("_d")), how).drop("_d")


def recompute_dates(seen_raw: dict, dates: DataFrame, loaded_at=None) -> DataFrame:
    """``revenue_daily`` groups of the given dates, from all seen rows.

    Only the order side is restricted (to the touched dates); the revenue joins are left
    joins from orders, so feed rows of other orders drop out there. Spark's runtime
    filters can then prune the feed scans on the restricted order keys, and the tax
    rollup keeps its map-side partial aggregation instead of shuffling every line.
    """
    orders = _date_match(seen_raw["shop_orders"].where(F.col("order_id").isNotNull()), dates, "left_semi")
    restricted = dict(seen_raw, shop_orders=orders)
    return revenue_daily_from_raw(restricted, None, loaded_at)


def merge_groups(current: DataFrame, recomputed: DataFrame, dates: DataFrame) -> DataFrame:
    """Replace every group of the given dates (deleting groups that vanished)."""
    kept = _date_match(current, dates, "left_anti")
    return kept.unionByName(recomputed.select(*kept.columns))


# incremental daily mart --------------------------------------------------------------------------
def _state_cutoff(spark: SparkSession, state_root: str):
    path = resolve_snapshot(spark, state_root)
    if path is None:
        return None
    doc = json.loads(read_text(spark, path + "/cutoff.json"))
    return as_utc(doc["cutoff"]) if doc.get("cutoff") else None


def incremental_refresh(spark: SparkSession, raw: dict, mart_root: str, cutoff) -> DataFrame:
    """One incremental run: fold rows received in (previous cutoff, ``cutoff``] into the mart.

    A rerun with the same cutoff finds no new rows and leaves the mart unchanged. The cutoff
    reached is recorded beside the mart once the mart snapshot is complete.
    """
    state_root = mart_root.rstrip("/") + "_cutoffs"
    previous = _state_cutoff(spark, state_root)
    cutoff = as_utc(cutoff)
    if previous is not None and cutoff <= previous:
        return read_snapshot(spark, mart_root)
    seen = {f: _until(df, cutoff) for f, df in raw.items()}
    new = {f: received_between(df, previous, cutoff) for f, df in raw.items()}
    dates = touched_dates(seen["shop_orders"], new)
    recomputed = recompute_dates(seen, dates)
    current_path = resolve_snapshot(spark, mart_root)
    if current_path is None:
        merged = recomputed
    else:
        current = spark.read.parquet(current_path)
        merged = merge_groups(current, recomputed, dates)
    write_snapshot(merged.select(*marts.DAILY_COLUMNS), mart_root)
    write_text_atomically(spark, state_root, json.dumps({"cutoff": cutoff.isoformat()}), "cutoff.json")
    return read_snapshot(spark, mart_root)


def arrival_cutoffs(raw: dict, steps: int = 4) -> list[datetime]:
    """Evenly spaced cutoffs (UTC) over the arrival span; the last is the latest arrival.

    Rows that all lack an arrival time are taken in one run, now. No rows need none.
    """
    span = None
    for df in raw.values():
        part = df.agg(F.min(F.unix_micros("received_at")).alias("lo"),
                      F.max(F.unix_micros("received_at")).alias("hi"))
        span = part if span is None else span.unionByName(part)
    row = span.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    if row["lo"] is None:
        return [] if all(df.isEmpty() for df in raw.values()) else [datetime.now(timezone.utc)]
    lo, hi = row["lo"], row["hi"]
    micros = [lo + (hi - lo) * i // steps for i in range(1, steps)] + [hi]
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    from datetime import timedelta
    return [epoch + timedelta(microseconds=m) for m in micros]


# current-state orders --------------------------------------------------------------------------------
ORDER_STATE_COLUMNS = ["order_id", "order_date", "channel", "destination_country", "currency",
                       "gross_sale_amount", "discount_amount", "shipping_fee", "channel_fee",
                       "order_status", "received_at"]


def typed_order_versions(raw_orders: DataFrame) -> DataFrame:
    """Order rows with an id, money typed, each a version of its order."""
    from shopledger.functions.money import money
    return raw_orders.where(F.col("order_id").isNotNull()).select(
        "order_id", "order_date", "channel", "destination_country", "currency",
        money("gross_sale_amount").alias("gross_sale_amount"),
        money("discount_amount").alias("discount_amount"),
        money("shipping_fee").alias("shipping_fee"), money("channel_fee").alias("channel_fee"),
        "order_status", "received_at")


def _version_key() -> Column:
    # Newest arrival wins; ties go to the greatest status (NULL lowest), then the greatest
    # gross, then the remaining columns, so the choice never depends on row order.
    return F.struct("received_at", "order_status", "gross_sale_amount", "order_date", "channel",
                    "destination_country", "currency", "discount_amount", "shipping_fee",
                    "channel_fee")


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per order id: its most recently received version.

    A ``max`` over a struct is an ordinary aggregate with map-side partial aggregation,
    so an order with very many versions is reduced inside each task before the shuffle.
    """
    best = versions.groupBy("order_id").agg(F.max(_version_key()).alias("v"))
    return best.select("order_id", *[F.col(f"v.{c}").alias(c) for c in ORDER_STATE_COLUMNS[1:]])


def upsert_orders(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of typed order versions into the current-state table.

    Associative, commutative and idempotent: any split of the feed into batches, in any
    order, replayed any number of times, gives the same table.
    """
    union = batch if current is None else current.select(*ORDER_STATE_COLUMNS).unionByName(
        batch.select(*ORDER_STATE_COLUMNS))
    return latest_versions(union)


# restatements and partial rebuilds -------------------------------------------------------------
def late_row_restatements(raw: dict, cutoff="2025-01-01 00:00:00") -> DataFrame:
    """Daily mart groups whose orders, net revenue or refunds change once late rows arrive.

    Only order dates touched by rows received after ``cutoff`` can differ, so both
    versions of the mart are computed for those dates alone, from the rows received by
    the cutoff and from all rows; the cost follows the late rows' footprint, not twice
    the whole history.
    """
    keys = marts.DAILY_KEYS
    measures = ["total_orders", "total_net_revenue", "total_refunds"]
    late = {f: received_between(df, cutoff, None) for f, df in raw.items()}
    dates = touched_dates(raw["shop_orders"], late)
    as_of = recompute_dates({f: _until(df, cutoff) for f, df in raw.items()}, dates)
    now = recompute_dates(raw, dates)
    as_of = as_of.select(*keys, *[F.col(m).alias(f"{m}_a") for m in measures])
    now = now.select(*[F.col(k).alias(f"{k}_n") for k in keys], *[F.col(m).alias(f"{m}_n") for m in measures])
    cond = None
    for k in keys:
        c = as_of[k].eqNullSafe(now[f"{k}_n"])
        cond = c if cond is None else cond & c
    j = as_of.join(now, cond, "full_outer")
    present_a = F.col("total_orders_a").isNotNull()
    present_n = F.col("total_orders_n").isNotNull()
    differs = present_a != present_n
    for m in measures:
        differs = differs | ~F.col(f"{m}_a").eqNullSafe(F.col(f"{m}_n"))
    return j.where(differs).select(
        *[F.when(present_a, F.col(k)).otherwise(F.col(f"{k}_n")).alias(k) for k in keys],
        F.col("total_orders_a").alias("total_orders_as_of"),
        F.col("total_orders_n").alias("total_orders_now"),
        F.col("total_net_revenue_a").alias("net_revenue_as_of"),
        F.col("total_net_revenue_n").alias("net_revenue_now"),
        F.col("total_refunds_a").alias("refunds_as_of"),
        F.col("total_refunds_n").alias("refunds_now"))


def months_received_after(raw_tax: DataFrame, after) -> DataFrame:
    """Months of staged tax lines that arrived after ``after``."""
    lines = staging.stage_tax_transactions(received_after(raw_tax, after))
    return lines.select(F.trunc("transaction_date", "month").alias("tax_month")).distinct()


def rebuild_months(spark: SparkSession, raw: dict, mart_root: str, months: DataFrame,
                   report_time=None) -> DataFrame:
    """Recompute the tax filing mart for ``months`` and replace only those months.

    Other months' rows are carried over unchanged; a listed month with no rows ends empty.
    The new snapshot is partitioned by month like the stored one.
    """
    m = months.select(F.col("tax_month").alias("_m")).distinct()
    current = (read_snapshot(spark, mart_root).withColumn("tax_month", F.col("tax_month").cast("date"))
               .select(*marts.TAX_FILING_COLUMNS))
    kept = current.join(m, current["tax_month"].eqNullSafe(F.col("_m")), "left_anti")
    fresh = tax_filing_from_raw(raw, None, report_time or datetime.now(timezone.utc))
    fresh = fresh.join(m, fresh["tax_month"].eqNullSafe(F.col("_m")), "left_semi")
    write_snapshot(kept.unionByName(fresh.select(*marts.TAX_FILING_COLUMNS)), mart_root,
                   partition_by="tax_month")
    return (read_snapshot(spark, mart_root).withColumn("tax_month", F.col("tax_month").cast("date"))
            .select(*marts.TAX_FILING_COLUMNS))
