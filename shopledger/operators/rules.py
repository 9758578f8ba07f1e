"""Business rules that derive the tax, fulfillment and refund feeds from orders.

Each rule is a table-to-table operator over staged orders and their rule inputs
(``order_terms``: discount rate, duty rate, shipping multiplier, costs, lags, reason) and
the rate tables, so a caller can swap any rate table. Joins to ``order_terms`` shuffle on
``order_id`` (both sides grow with orders); rate tables are broadcast after a size check.
A key missing from a rate table gives NULL, for the data tests to catch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import money, rate, round_money

HOME_COUNTRY = "US"

TAX_FEED_COLUMNS = ["tax_transaction_id", "order_id", "transaction_date", "destination_country",
                    "tax_type", "taxable_amount", "tax_rate", "tax_amount", "currency"]
FULFILLMENT_FEED_COLUMNS = ["fulfillment_id", "order_id", "fulfillment_date", "warehouse_cost",
                            "shipping_cost", "customs_clearance_cost", "total_fulfillment_cost"]
REFUND_FEED_COLUMNS = ["refund_id", "order_id", "refund_date", "refund_amount", "refund_reason",
                       "currency"]


def _not_cancelled() -> F.Column:
    return ~F.col("order_status").eqNullSafe("cancelled")


def _terms(order_terms: DataFrame, *cols) -> DataFrame:
    return order_terms.select("order_id", *cols)


def assign_currency(stg_orders: DataFrame, country_rates: DataFrame) -> DataFrame:
    """Each order's currency by its destination country, beside the feed's own."""
    rates = country_rates.select(F.col("destination_country").alias("_country"),
                                                 F.col("currency").alias("assigned_currency"))
    j = stg_orders.join(rates, stg_orders["destination_country"] == F.col("_country"), "left")
    return j.select("order_id", "destination_country", F.col("currency").alias("feed_currency"),
                    "assigned_currency")


def price_orders(stg_orders: DataFrame, order_terms: DataFrame, fee_rates: DataFrame) -> DataFrame:
    """Discount, net sale and channel fee recomputed from the order's rates."""
    fees = fee_rates.select(F.col("channel").alias("_channel"),
                                            rate("fee_rate").alias("fee_rate"))
    j = (stg_orders.select("order_id", "channel", "gross_sale_amount")
         .join(_terms(order_terms, rate("discount_rate").alias("discount_rate")), "order_id", "left")
         .join(fees, F.col("channel") == F.col("_channel"), "left"))
    discount = round_money(F.col("gross_sale_amount") * F.col("discount_rate"))
    net = money(F.col("gross_sale_amount") - discount)
    return j.select("order_id", "channel", "gross_sale_amount", "discount_rate",
                    discount.alias("discount_amount"), net.alias("net_sale_amount"), "fee_rate",
                    round_money(net * F.col("fee_rate")).alias("channel_fee"))


def _tax_line(prefix: str, tax_type: str, rate_col: str) -> list:
    taxable = money(F.col("gross_sale_amount") - F.col("discount_amount"))
    return [
        F.concat(F.lit(prefix), F.col("order_id")).alias("tax_transaction_id"),
        "order_id",
        F.col("order_date").alias("transaction_date"),
        "destination_country",
        F.lit(tax_type).alias("tax_type"),
        taxable.alias("taxable_amount"),
        F.col(rate_col).alias("tax_rate"),
        round_money(taxable * F.col(rate_col)).alias("tax_amount"),
        "currency",
    ]


def assess_vat(stg_orders: DataFrame, country_rates: DataFrame) -> DataFrame:
    """One VAT line per non-cancelled order at its country's rate; shipping is not taxed."""
    rates = country_rates.select(F.col("destination_country").alias("_country"),
                                                 rate("vat_rate").alias("vat_rate"))
    o = stg_orders.where(_not_cancelled())
    j = o.join(rates, o["destination_country"] == F.col("_country"), "left")
    return j.select(*_tax_line("TAX-", "VAT", "vat_rate"))


def assess_duty(stg_orders: DataFrame, order_terms: DataFrame,
                home_country: str = HOME_COUNTRY) -> DataFrame:
    """One duty line per non-cancelled foreign order whose duty rate is above zero."""
    o = stg_orders.where(_not_cancelled() & ~F.col("destination_country").eqNullSafe(home_country))
    j = o.join(_terms(order_terms, rate("duty_rate").alias("duty_rate")), "order_id", "inner")
    return j.where(F.col("duty_rate") > 0).select(*_tax_line("DUTY-", "DUTY", "duty_rate"))


def cost_fulfillment(stg_orders: DataFrame, order_terms: DataFrame,
                     home_country: str = HOME_COUNTRY) -> DataFrame:
    """One fulfillment row per completed order from its warehouse, shipping and customs costs."""
    o = stg_orders.where(F.col("order_status") == "completed")
    terms = _terms(order_terms, money("warehouse_cost").alias("t_warehouse"),
                   rate("shipping_multiplier").alias("t_multiplier"),
                   money("customs_clearance_cost").alias("t_customs"),
                   F.col("fulfillment_lag_days").alias("t_lag"))
    j = o.join(terms, "order_id", "inner")
    shipping = round_money(F.col("shipping_fee") * F.col("t_multiplier"))
    customs = F.when(F.col("destination_country") == home_country, F.lit(0)).otherwise(F.col("t_customs"))
    customs = money(customs)
    return j.select(
        F.concat(F.lit("FUL-"), F.col("order_id")).alias("fulfillment_id"), "order_id",
        F.date_add("order_date", F.col("t_lag")).alias("fulfillment_date"),
        F.col("t_warehouse").alias("warehouse_cost"),
        shipping.alias("shipping_cost"),
        customs.alias("customs_clearance_cost"),
        money(F.col("t_warehouse") + shipping + customs).alias("total_fulfillment_cost"))


def derive_refunds(stg_orders: DataFrame, order_terms: DataFrame) -> DataFrame:
    """One full refund (net sale plus shipping) per refunded order."""
    o = stg_orders.where(F.col("order_status") == "refunded")
    j = o.join(_terms(order_terms, F.col("refund_lag_days").alias("t_lag"),
                      F.col("refund_reason").alias("t_reason")), "order_id", "inner")
    amount = money(F.col("gross_sale_amount") - F.col("discount_amount") + F.col("shipping_fee"))
    return j.select(
        F.concat(F.lit("REF-"), F.col("order_id")).alias("refund_id"), "order_id",
        F.date_add("order_date", F.col("t_lag")).alias("refund_date"),
        amount.alias("refund_amount"), F.col("t_reason").alias("refund_reason"), "currency")


def derive_tax_feed(stg_orders: DataFrame, order_terms: DataFrame, country_rates: DataFrame,
                    home_country: str = HOME_COUNTRY) -> DataFrame:
    """VAT and duty lines together, in the raw tax feed's columns."""
    return (assess_vat(stg_orders, country_rates)
            .unionByName(assess_duty(stg_orders, order_terms, home_country)))
