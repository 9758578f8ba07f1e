"""Staging: type the raw feeds and drop rows without their own id.

Staging never deduplicates, trims or folds case; repeated and oddly spelled rows reach
the models so that the data tests can see them. ``loaded_at`` is one build timestamp
shared by every row of a build (``current_timestamp()`` is fixed per query, or pass one).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import money, rate


def _loaded_at(loaded_at: datetime | Column | None) -> Column:
    if loaded_at is None:
        return F.current_timestamp().alias("loaded_at")
    value = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at)
    return value.cast("timestamp").alias("loaded_at")


def stage_orders(raw: DataFrame, loaded_at=None) -> DataFrame:
    """Staged orders: 10 typed columns, net sale, negative-gross flag and load time."""
    gross = money("gross_sale_amount")
    discount = money("discount_amount")
    return raw.where(F.col("order_id").isNotNull()).select(
        "order_id",
        F.col("order_date").cast("date").alias("order_date"),
        "channel", "destination_country", "currency",
        gross.alias("gross_sale_amount"),
        discount.alias("discount_amount"),
        money("shipping_fee").alias("shipping_fee"),
        money("channel_fee").alias("channel_fee"),
        "order_status",
        money(gross - discount).alias("net_sale_amount"),
        F.when(gross < 0, 1).otherwise(0).cast("int").alias("has_negative_amount_flag"),
        _loaded_at(loaded_at),
    )


def stage_tax_transactions(raw: DataFrame, loaded_at=None) -> DataFrame:
    """Staged tax lines: typed money and rate, every line kept, reversals included."""
    return raw.where(F.col("tax_transaction_id").isNotNull()).select(
        "tax_transaction_id", "order_id",
        F.col("transaction_date").cast("date").alias("transaction_date"),
        "destination_country", "tax_type",
        money("taxable_amount").alias("taxable_amount"),
        rate("tax_rate").alias("tax_rate"),
        money("tax_amount").alias("tax_amount"),
        "currency",
        _loaded_at(loaded_at),
    )


def stage_fulfillment_costs(raw: DataFrame, loaded_at=None) -> DataFrame:
    """Staged fulfillment rows; the supplied total is trusted as it is."""
    return raw.where(F.col("fulfillment_id").isNotNull()).select(
        "fulfillment_id", "order_id",
        F.col("fulfillment_date").cast("date").alias("fulfillment_date"),
        money("warehouse_cost").alias("warehouse_cost"),
        money("shipping_cost").alias("shipping_cost"),
        money("customs_clearance_cost").alias("customs_clearance_cost"),
        money("total_fulfillment_cost").alias("total_fulfillment_cost"),
        _loaded_at(loaded_at),
    )


def stage_refunds(raw: DataFrame, loaded_at=None) -> DataFrame:
    """Staged refunds; the free-text note is not carried."""
    return raw.where(F.col("refund_id").isNotNull()).select(
        "refund_id", "order_id",
        F.col("refund_date").cast("date").alias("refund_date"),
        money("refund_amount").alias("refund_amount"),
        "refund_reason", "currency",
        _loaded_at(loaded_at),
    )


STAGERS = {
    "shop_orders": stage_orders,
    "tax_transactions": stage_tax_transactions,
    "fulfillment_costs": stage_fulfillment_costs,
    "refunds": stage_refunds,
}

# Names under which staged feeds are published for ad hoc SQL.
STAGED_NAMES = {
    "shop_orders": "stg_orders",
    "tax_transactions": "stg_tax_transactions",
    "fulfillment_costs": "stg_fulfillment_costs",
    "refunds": "stg_refunds",
}


def stage_all(raw: dict, loaded_at=None) -> dict:
    """Stage every raw feed present in ``raw``; keys become the published model names."""
    return {STAGED_NAMES[name]: STAGERS[name](df, loaded_at) for name, df in raw.items()
            if name in STAGERS}
