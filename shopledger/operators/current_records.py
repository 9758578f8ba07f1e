"""Reports on the latest version of every order, shipment, refund and tax line.

Feeds deliver records again when they change. These reports count each record once, as it was
last received, so that repeated rows change nothing. Records are folded per order before they
meet the orders, so an order with very many of them reaches the join as a few rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.dates import month_start, utc_instant
from shopledger.functions.money import MONEY, money, pct, sum_money


def latest_records(raw: DataFrame, id_column: str) -> DataFrame:
    """The row received last per non-NULL id.

    Of rows received together, the greatest by the columns in table order (NULL lowest) counts.
    """
    order = ["received_at", *[c for c in raw.columns if c != "received_at"]]
    latest = raw.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("_id")).agg(
        F.max(F.struct(*order)).alias("_latest"))
    return latest.select(*[F.col(f"_latest.{c}").alias(c) for c in raw.columns])


def refund_status_mismatch(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Orders marked as refunded without a refund, and orders paid back but still counted as a sale."""
    paid = refunds.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("refund_count"), sum_money(money("refund_amount")).alias("refunded_amount"))
    status = F.coalesce("order_status", F.lit(""))
    issue = (F.when((status == "refunded") & F.col("refund_count").isNull(), "refund_missing")
             .when(~status.isin("refunded", "cancelled") & F.col("refund_count").isNotNull(), "sale_not_reversed"))
    return orders.join(paid, "order_id", "left").withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "order_id", "issue", "order_status",
        F.coalesce("refund_count", F.lit(0)).cast("long").alias("refund_count"),
        F.coalesce("refunded_amount", F.lit(0)).cast(MONEY).alias("refunded_amount"),
        money(F.col("gross_sale_amount") - F.col("discount_amount") + F.col("shipping_fee")).alias("order_value"))


def customs_cost_by_country(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Customs cost per shipping month and country, against the value of the orders shipped."""
    per_order = shipments.where(F.col("order_id").isNotNull()).groupBy(
        "order_id", month_start("fulfillment_date").alias("fulfillment_month")).agg(
        sum_money(money("customs_clearance_cost")).alias("_customs"))
    out = per_order.join(orders, "order_id").groupBy("fulfillment_month", "destination_country").agg(
        F.count(F.lit(1)).alias("orders"), sum_money("_customs").alias("customs_cost"),
        sum_money(F.col("gross_sale_amount") - F.col("discount_amount")).alias("shipped_value"))
    return out.withColumn("customs_pct", pct("customs_cost", "shipped_value"))


def fulfillment_lag_distribution(orders: DataFrame, shipments: DataFrame, late_after: int = 3) -> DataFrame:
    """Days from order to shipment per shipping month and country: count, lower median, late ones.

    The exact median comes from counts per lag, so memory follows the number of different lags.
    """
    per_day = shipments.where(F.col("order_id").isNotNull() & F.col("fulfillment_date").isNotNull()).groupBy(
        "order_id", "fulfillment_date").agg(F.count(F.lit(1)).alias("_n"))
    keys = ["fulfillment_month", "destination_country"]
    lags = per_day.join(orders.where(F.col("order_date").isNotNull()), "order_id").groupBy(
        month_start("fulfillment_date").alias("fulfillment_month"), "destination_country",
        F.datediff("fulfillment_date", "order_date").alias("_lag")).agg(F.sum("_n").alias("_n"))
    group = Window.partitionBy(*keys)
    up_to = group.orderBy("_lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.col("_up_to") * 2 >= F.col("_all")
    return lags.withColumns({"_up_to": F.sum("_n").over(up_to), "_all": F.sum("_n").over(group)}).groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("shipments"),
        F.min(F.when(reached, F.col("_lag"))).cast("int").alias("median_lag_days"),
        F.sum(F.when(F.col("_lag") > late_after, F.col("_n")).otherwise(0)).cast("long").alias("late_shipments"))


# Income statement lines, each with the order or record column it adds up.
SALE_LINES = {"sales": "gross_sale_amount", "discounts": "discount_amount", "shipping": "shipping_fee",
              "channel_fees": "channel_fee"}
COST_LINES = {"taxes": "tax_amount", "fulfillment": "total_fulfillment_cost", "refunds": "refund_amount"}


def monthly_income_statement(orders: DataFrame, tax: DataFrame, shipments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Income per month and currency, each sale, tax, cost and refund in the month it happened.

    Cancelled orders, and records without an order, don't count. A missing amount counts as 0.
    """
    kept = orders.where(~F.col("order_status").eqNullSafe("cancelled"))
    costs = None
    for line, records, date in (("taxes", tax, "transaction_date"), ("fulfillment", shipments, "fulfillment_date"),
                                ("refunds", refunds, "refund_date")):
        part = records.where(F.col("order_id").isNotNull()).groupBy("order_id", month_start(date).alias("month")).agg(
            sum_money(money(COST_LINES[line])).alias(line))
        costs = part if costs is None else costs.unionByName(part, allowMissingColumns=True)
    sales = kept.select(month_start("order_date").alias("month"), "currency",
                        *[F.col(c).alias(line) for line, c in SALE_LINES.items()])
    booked = costs.join(kept.select("order_id", "currency"), "order_id").drop("order_id")
    lines = [*SALE_LINES, *COST_LINES]
    out = sales.unionByName(booked, allowMissingColumns=True).groupBy("month", "currency").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in lines])
    net = F.expr("sales - discounts + shipping - channel_fees - taxes - fulfillment - refunds")
    return out.select("month", "currency", *lines, money(net).alias("net_income"))


def _month_number(date) -> Column:
    return F.year(date) * 12 + F.month(date)


def refund_reserve(orders: DataFrame, refunds: DataFrame, closing: datetime | str) -> DataFrame:
    """Refunds still to come for the orders of each month, in the currency of the refunds.

    ``orders`` and ``refunds`` are those known at ``closing`` (UTC). Chain ladder: how much the
    refunds of all earlier order months grew from one age in months to the next gives the growth
    to expect of younger ones. Refunds of a month not over by ``closing`` are left out. From the
    first grouping on there is one row per currency, order month and age.
    """
    last = _month_number(F.to_date(F.timestamp_seconds(F.unix_seconds(utc_instant(closing))))) - 1
    dated = refunds.where(F.col("order_id").isNotNull() & F.col("refund_date").isNotNull()).groupBy(
        "order_id", "currency", _month_number("refund_date").alias("_refund_month")).agg(
        sum_money(money("refund_amount")).alias("_amount")).where(F.col("_amount").isNotNull())
    placed = orders.where(F.col("order_date").isNotNull()).select("order_id", month_start("order_date").alias("order_month"))
    age = F.col("_refund_month") - _month_number("order_month")
    by_age = dated.where(F.col("_refund_month") <= last).join(placed, "order_id").where(age >= 0).groupBy(
        "currency", "order_month", age.alias("_age")).agg(F.sum("_amount").alias("_amount"))

    # Every age from 0 to the month's own, with the refunds up to it.
    months = by_age.groupBy("currency", "order_month").agg(
        F.map_from_entries(F.collect_list(F.struct("_age", "_amount"))).alias("_by_age"),
        sum_money("_amount").alias("refunded")).withColumn("_reached", last - _month_number("order_month"))
    ages = months.select("currency", "order_month", "_reached", "_by_age",
                         F.explode(F.sequence(F.lit(0), "_reached")).alias("_age"))
    so_far = Window.partitionBy("currency", "order_month").orderBy("_age")
    paid = F.coalesce(F.try_element_at("_by_age", F.col("_age")), F.lit(0))
    grown = ages.withColumn("_now", F.sum(paid).over(so_far)).withColumn("_next", F.lead("_now").over(so_far))
    factors = grown.where(F.col("_age") < F.col("_reached")).groupBy("currency", "_age").agg(
        F.sum("_now").cast("double").alias("_now"), F.sum("_next").cast("double").alias("_next")).select(
        F.col("currency").alias("_currency"), "_age",
        F.when(F.col("_now") == 0, 1.0).otherwise(F.try_divide("_next", "_now")).alias("_factor"))
    ladder = factors.groupBy("_currency").agg(F.sort_array(F.collect_list(F.struct("_age", "_factor"))).alias("_ladder"))
    ahead = F.filter(F.coalesce("_ladder", F.array()), lambda f: f["_age"] >= F.col("_reached"))
    expected = F.aggregate(ahead, F.col("refunded").cast("double"), lambda total, f: total * f["_factor"])
    return months.join(ladder, F.col("currency").eqNullSafe(F.col("_currency")), "left").select(
        "currency", "order_month", "refunded", expected.alias("expected")).withColumn(
        "reserve", F.col("expected") - F.col("refunded").cast("double"))
