"""The two marts: daily revenue and monthly tax filing.

Neither mart is sorted when built; sorting is presentation and would cost a range
shuffle of the whole mart. Group keys keep NULLs as their own groups and compare text
exactly.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.dates import month_start
from shopledger.functions.money import MONEY, PCT, RATE4, pct, sum_money

DAILY_KEYS = ["order_date", "channel", "destination_country"]

DAILY_COLUMNS = DAILY_KEYS + [
    "total_orders", "completed_orders", "refunded_orders", "total_gross_revenue",
    "total_net_revenue", "total_channel_fees", "total_vat", "total_duties",
    "total_fulfillment_cost", "total_refunds", "avg_margin_percentage", "net_margin_percentage",
]

TAX_FILING_KEYS = ["tax_month", "destination_country", "tax_type", "channel", "currency"]

TAX_FILING_COLUMNS = [
    "tax_month", "destination_country", "tax_type", "channel", "tax_transaction_count",
    "unique_order_count", "total_taxable_amount", "avg_tax_rate", "total_tax_collected",
    "currency", "first_transaction_date", "last_transaction_date", "report_generated_at",
]

_SUMS = [
    ("gross_revenue", "total_gross_revenue"), ("net_revenue", "total_net_revenue"),
    ("channel_fee", "total_channel_fees"), ("vat_amount", "total_vat"),
    ("duty_amount", "total_duties"), ("fulfillment_cost", "total_fulfillment_cost"),
    ("refund_amount", "total_refunds"),
]


def revenue_daily(order_revenue: DataFrame) -> DataFrame:
    """Daily revenue mart per order date, channel and destination country.

    Distinct order counts are exact. Rather than three DISTINCT aggregates (an ``Expand``
    that multiplies rows and adds a shuffle), rows are first folded per order within
    their group. Order revenue arrives hash-partitioned by ``order_id`` from its joins,
    which already satisfies that first grouping, so it runs without an exchange; only the
    small per-order partials are shuffled to the daily groups.
    """
    status = F.col("order_status")
    per_order = order_revenue.groupBy(*DAILY_KEYS, "order_id").agg(
        F.max(F.when(status == "completed", 1).otherwise(0)).alias("is_completed"),
        F.max(F.when(status == "refunded", 1).otherwise(0)).alias("is_refunded"),
        *[F.sum(src).alias(src) for src, _ in _SUMS],
        F.sum("margin_percentage").alias("margin_sum"),
        F.count("margin_percentage").alias("margin_n"),
    )
    oid = F.col("order_id").isNotNull()
    daily = per_order.groupBy(*DAILY_KEYS).agg(
        F.count("order_id").alias("total_orders"),
        F.sum(F.when(oid, F.col("is_completed")).otherwise(0)).cast("long").alias("completed_orders"),
        F.sum(F.when(oid, F.col("is_refunded")).otherwise(0)).cast("long").alias("refunded_orders"),
        *[sum_money(src).alias(dst) for src, dst in _SUMS],
        F.sum("margin_sum").alias("_margin_sum"),
        F.sum("margin_n").alias("_margin_n"),
    )
    msum = F.col("_margin_sum").cast("decimal(30,2)")
    mn = F.col("_margin_n").cast("decimal(20,0)")
    return daily.select(
        *DAILY_KEYS, "total_orders", "completed_orders", "refunded_orders",
        *[dst for _, dst in _SUMS],
        F.when(mn > 0, F.round(msum / mn, 2)).cast(PCT).alias("avg_margin_percentage"),
        pct("total_net_revenue", "total_gross_revenue").alias("net_margin_percentage"),
    )


def _generated_at(report_time) -> Column:
    if report_time is None:
        return F.current_timestamp()
    return (report_time if isinstance(report_time, Column) else F.lit(report_time)).cast("timestamp")


def filing_orders(orders: DataFrame) -> DataFrame:
    """Order rows that file tax: status present and not exactly 'cancelled'.

    Folded to one row per (order_id, channel) with its row count, so the join fans out
    by at most the number of channel spellings per order, and each tax line still counts
    once per matching order row through ``n_rows``.
    """
    return (orders.where(F.col("order_status").isNotNull() & (F.col("order_status") != "cancelled"))
            .groupBy("order_id", "channel").agg(F.count(F.lit(1)).alias("n_rows")))


def tax_filing_summary(tax: DataFrame, orders: DataFrame,
                       report_time: datetime | Column | None = None) -> DataFrame:
    """Monthly tax filing mart of lines whose order files tax.

    Month, country, type and currency come from the tax line, channel from the order.
    Spark splits the lines of a hot order, such as a marketplace settlement order, over
    several tasks of the join.
    """
    lines = tax.where(F.col("order_id").isNotNull()).select(
        month_start("transaction_date").alias("tax_month"), "destination_country", "tax_type",
        "currency", "order_id", "tax_transaction_id", "transaction_date", "taxable_amount",
        "tax_rate", "tax_amount")
    joined = lines.join(filing_orders(orders), "order_id")
    n = F.col("n_rows")
    rate_n = F.when(F.col("tax_rate").isNotNull(), n)
    grouped = joined.groupBy(*TAX_FILING_KEYS).agg(
        F.count_distinct("tax_transaction_id").alias("tax_transaction_count"),
        F.count_distinct("order_id").alias("unique_order_count"),
        sum_money(F.col("taxable_amount") * n).alias("total_taxable_amount"),
        F.sum(F.col("tax_rate") * n).alias("_rate_sum"),
        F.sum(rate_n).alias("_rate_n"),
        sum_money(F.col("tax_amount") * n).alias("total_tax_collected"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
    )
    rsum = F.col("_rate_sum").cast("decimal(30,6)")
    rn = F.col("_rate_n").cast("decimal(20,0)")
    return grouped.select(
        "tax_month", "destination_country", "tax_type", "channel", "tax_transaction_count",
        "unique_order_count", "total_taxable_amount",
        F.when(rn > 0, F.round(rsum / rn, 4)).cast(RATE4).alias("avg_tax_rate"),
        "total_tax_collected", "currency", "first_transaction_date", "last_transaction_date",
        _generated_at(report_time).alias("report_generated_at"),
    )


__all__ = ["revenue_daily", "tax_filing_summary", "filing_orders", "DAILY_KEYS",
           "DAILY_COLUMNS", "TAX_FILING_KEYS", "TAX_FILING_COLUMNS", "MONEY"]
