"""Audits beyond the declared tests: cross-feed consistency, rule conformance, arrivals.

Every audit is one declarative plan. Spark broadcasts the rate tables
while their files are small; joins between feeds shuffle on
``order_id`` after folding each side to at most one row per order where the rule allows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.dates import month_start
from shopledger.functions.money import money, rate, round_money, sum_money
from shopledger.sources.schemas import FEED_DATE, FEED_ID

# fulfillment and tax arithmetic ------------------------------------------------------------
def fulfillment_total_mismatch(stg_fulfillment: DataFrame) -> DataFrame:
    """Rows whose supplied total is not warehouse + shipping + customs."""
    parts = money(F.col("warehouse_cost") + F.col("shipping_cost") + F.col("customs_clearance_cost"))
    out = (stg_fulfillment
           .withColumn("parts_sum", parts)
           .withColumn("difference", money(F.col("total_fulfillment_cost") - F.col("parts_sum"))))
    return (out.where(F.col("total_fulfillment_cost").isNotNull() & F.col("parts_sum").isNotNull()
                      & (F.col("difference") != 0))
            .select("fulfillment_id", "order_id", "warehouse_cost", "shipping_cost",
                    "customs_clearance_cost", "total_fulfillment_cost", "parts_sum", "difference"))


def tax_amount_mismatch(stg_tax: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Tax lines whose amount is more than a cent off taxable amount x rate."""
    out = (stg_tax
           .withColumn("expected_tax_amount", round_money(F.col("taxable_amount") * F.col("tax_rate")))
           .withColumn("difference", money(F.col("tax_amount") - F.col("expected_tax_amount"))))
    return (out.where(F.col("tax_amount").isNotNull() & F.col("taxable_amount").isNotNull()
                      & F.col("tax_rate").isNotNull()
                      & (F.abs(F.col("difference")) > F.lit(Decimal(str(tolerance)))))
            .select("tax_transaction_id", "order_id", "tax_type", "taxable_amount", "tax_rate",
                    "tax_amount", "expected_tax_amount", "difference"))


def over_refunded_orders(stg_orders: DataFrame, stg_refunds: DataFrame) -> DataFrame:
    """Orders whose refunds add up to more than their net sale plus shipping.

    Both sides are folded to one row per order before the join, so the join never fans out.
    """
    value = (stg_orders.groupBy("order_id")
             .agg(F.max(money(F.col("net_sale_amount") + F.col("shipping_fee"))).alias("order_value")))
    refunded = (stg_refunds.where(F.col("order_id").isNotNull()).groupBy("order_id")
                .agg(F.count(F.lit(1)).alias("refund_rows"),
                     sum_money("refund_amount").alias("total_refunded")))
    joined = refunded.join(value, "order_id", "inner")
    return (joined.where(F.col("total_refunded") > F.col("order_value"))
            .select("order_id", "refund_rows", "total_refunded", "order_value",
                    money(F.col("total_refunded") - F.col("order_value")).alias("excess")))


# rate-table conformance --------------------------------------------------------------------
def currency_country_mismatch(stg_orders: DataFrame, country_rates: DataFrame) -> DataFrame:
    """Orders whose currency is not their country's, or whose country is unknown."""
    rates = country_rates.select(
        F.col("destination_country").alias("_country"), F.col("currency").alias("expected_currency"))
    o = stg_orders.where(F.col("destination_country").isNotNull() & F.col("currency").isNotNull())
    joined = o.join(rates, o["destination_country"] == F.col("_country"), "left")
    return (joined.where(F.col("expected_currency").isNull()
                         | (F.col("currency") != F.col("expected_currency")))
            .select("order_id", "destination_country", "currency", "expected_currency"))


def channel_fee_audit(stg_orders: DataFrame, fee_rates: DataFrame) -> DataFrame:
    """Orders whose channel fee differs from net sale x the channel's fee rate."""
    rates = fee_rates.select(F.col("channel").alias("_channel"),
                                             rate("fee_rate").alias("fee_rate"))
    joined = stg_orders.join(rates, stg_orders["channel"] == F.col("_channel"), "inner")
    expected = round_money((F.col("gross_sale_amount") - F.col("discount_amount")) * F.col("fee_rate"))
    out = (joined.withColumn("expected_channel_fee", expected)
           .withColumn("difference", money(F.col("channel_fee") - F.col("expected_channel_fee"))))
    return (out.where(F.col("channel_fee").isNotNull() & F.col("expected_channel_fee").isNotNull()
                      & (F.col("difference") != 0))
            .select("order_id", "channel", "net_sale_amount", "channel_fee",
                    "expected_channel_fee", "difference"))


def vat_rate_audit(stg_tax: DataFrame, country_rates: DataFrame) -> DataFrame:
    """VAT lines whose rate is not the country's VAT rate, or whose country has none."""
    rates = country_rates.select(F.col("destination_country").alias("_country"),
                                                 rate("vat_rate").alias("expected_rate"))
    vat = stg_tax.where((F.col("tax_type") == "VAT") & F.col("tax_rate").isNotNull())
    joined = vat.join(rates, vat["destination_country"] == F.col("_country"), "left")
    return (joined.where(F.col("expected_rate").isNull() | (F.col("tax_rate") != F.col("expected_rate")))
            .select("tax_transaction_id", "order_id", "destination_country", "tax_rate",
                    "expected_rate"))


# cross-feed coverage -----------------------------------------------------------------------
def completed_orders_without_fulfillment(stg_orders: DataFrame, stg_fulfillment: DataFrame) -> DataFrame:
    """Completed orders with no shipment row, folded to one row per order before the anti-join."""
    completed = (stg_orders.where(F.col("order_status") == "completed").groupBy("order_id")
                 .agg(F.min("order_date").alias("first_order_date"),
                      F.count(F.lit(1)).alias("completed_rows")))
    shipped = stg_fulfillment.where(F.col("order_id").isNotNull()).select("order_id")
    return completed.join(shipped, "order_id", "left_anti")


def fulfilled_cancelled_orders(stg_orders: DataFrame, stg_fulfillment: DataFrame) -> DataFrame:
    """Every (shipment row, cancelled order row) pair on the same order id."""
    cancelled = stg_orders.where(F.col("order_status") == "cancelled").select("order_id", "order_date")
    return (stg_fulfillment.join(cancelled, "order_id", "inner")
            .select("fulfillment_id", "order_id", "order_date", "fulfillment_date",
                    "total_fulfillment_cost"))


# feed health -------------------------------------------------------------------------------
def staging_row_counts(raw: dict) -> DataFrame:
    """Per raw feed: rows read, kept, dropped for a missing id, distinct and repeated ids."""
    parts = []
    for feed, id_col in FEED_ID.items():
        idc = F.col(id_col)
        counts = raw[feed].agg(F.count(F.lit(1)).alias("raw_rows"),
                               F.count(idc).alias("staged_rows"),
                               F.count_distinct(idc).alias("distinct_ids"))
        parts.append(counts.select(
            F.lit(feed).alias("feed"), "raw_rows", "staged_rows",
            (F.col("raw_rows") - F.col("staged_rows")).alias("dropped_rows"), "distinct_ids",
            (F.col("staged_rows") - F.col("distinct_ids")).alias("repeated_id_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_order_dates(stg_orders: DataFrame) -> DataFrame:
    """Calendar dates between the first and last order date with no orders at all.

    The calendar is generated from the one-row date range, so its size is the span in days.
    """
    dates = stg_orders.where(F.col("order_date").isNotNull()).select("order_date")
    span = dates.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    calendar = (span.where(F.col("first").isNotNull())
                .select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("order_date")))
    present = dates.distinct()
    return (calendar.join(present, "order_date", "left_anti")
            .select("order_date", F.date_format("order_date", "EEEE").alias("weekday")))


DAY_MICROS = 86_400_000_000


def late_arrivals_by_feed(raw: dict, lateness_days: int = 7) -> DataFrame:
    """Per feed and business month: rows, rows later than the lateness, worst delay in days."""
    parts = []
    for feed, date_col in FEED_DATE.items():
        d = F.col(date_col)
        delay = F.unix_micros(F.col("received_at")) - F.unix_date(d).cast("long") * F.lit(DAY_MICROS)
        agg = (raw[feed].where(d.isNotNull())
               .select(month_start(d).alias("business_month"), delay.alias("delay"))
               .groupBy("business_month")
               .agg(F.count(F.lit(1)).alias("row_count"),
                    F.count_if(F.col("delay") > F.lit(lateness_days * DAY_MICROS)).alias("late_rows"),
                    F.max("delay").alias("max_delay")))
        parts.append(agg.select(
            F.lit(feed).alias("feed"), "business_month", "row_count", "late_rows",
            F.floor(F.col("max_delay") / F.lit(DAY_MICROS)).cast("int").alias("max_delay_days")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_status_mix(stg_orders: DataFrame) -> DataFrame:
    """Raw status spellings per month with row and distinct order counts."""
    status = F.col("order_status")
    return (stg_orders.groupBy(month_start("order_date").alias("order_month"), "order_status")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("order_id").alias("orders"))
            .withColumn("expected", F.coalesce(status.isin("completed", "refunded", "cancelled"),
                                               F.lit(False))))
