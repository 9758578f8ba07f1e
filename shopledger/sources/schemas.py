"""Declared schemas of the raw feeds and rate tables.

Every column is nullable so that bad rows reach the data tests instead of failing the
read. Money arrives as binary floats; staging turns it into ``decimal(18,2)``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, StringType, StructField, StructType,
    TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, F8, TS = StringType(), DateType(), DoubleType(), TimestampType()

SHOP_ORDERS = _schema(
    ("order_id", S), ("order_date", D), ("channel", S), ("destination_country", S),
    ("currency", S), ("gross_sale_amount", F8), ("discount_amount", F8),
    ("shipping_fee", F8), ("channel_fee", F8), ("order_status", S), ("received_at", TS),
)

TAX_TRANSACTIONS = _schema(
    ("tax_transaction_id", S), ("order_id", S), ("transaction_date", D),
    ("destination_country", S), ("tax_type", S), ("taxable_amount", F8), ("tax_rate", F8),
    ("tax_amount", F8), ("currency", S), ("received_at", TS),
)

FULFILLMENT_COSTS = _schema(
    ("fulfillment_id", S), ("order_id", S), ("fulfillment_date", D), ("warehouse_cost", F8),
    ("shipping_cost", F8), ("customs_clearance_cost", F8), ("total_fulfillment_cost", F8),
    ("received_at", TS),
)

REFUNDS = _schema(
    ("refund_id", S), ("order_id", S), ("refund_date", D), ("refund_amount", F8),
    ("refund_reason", S), ("currency", S), ("received_at", TS), ("refund_note", S),
)

ORDER_TERMS = _schema(
    ("order_id", S), ("discount_rate", F8), ("duty_rate", F8), ("shipping_multiplier", F8),
    ("warehouse_cost", F8), ("customs_clearance_cost", F8),
    ("fulfillment_lag_days", IntegerType()), ("refund_lag_days", IntegerType()),
    ("refund_reason", S),
)

COUNTRY_TAX_RATES = _schema(
    ("destination_country", S), ("currency", S), ("vat_rate", F8),
    ("is_home_country", BooleanType()),
)

CHANNEL_FEE_RATES = _schema(("channel", S), ("fee_rate", F8))

FEEDS = {
    "shop_orders": SHOP_ORDERS,
    "tax_transactions": TAX_TRANSACTIONS,
    "fulfillment_costs": FULFILLMENT_COSTS,
    "refunds": REFUNDS,
    "order_terms": ORDER_TERMS,
    "country_tax_rates": COUNTRY_TAX_RATES,
    "channel_fee_rates": CHANNEL_FEE_RATES,
}

# Each raw feed's own id column and business date column.
FEED_ID = {
    "shop_orders": "order_id",
    "tax_transactions": "tax_transaction_id",
    "fulfillment_costs": "fulfillment_id",
    "refunds": "refund_id",
}

FEED_DATE = {
    "shop_orders": "order_date",
    "tax_transactions": "transaction_date",
    "fulfillment_costs": "fulfillment_date",
    "refunds": "refund_date",
}

RAW_FEEDS = tuple(FEED_ID)

# Arrival times and notes are kept where a feed has them; plain exports of the shop do not.
OPTIONAL_COLUMNS = frozenset({"received_at", "refund_note"})
