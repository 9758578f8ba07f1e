"""Per-order economics: tax rollup, enrichment joins and revenue by status.

All three joins are left equi-joins on ``order_id``. Spark shuffles each side once by
``order_id`` and the later joins (and the rollup's own aggregation) reuse that
partitioning, so the chain costs one exchange per input rather than one per join.
The tax feed is rolled up to one row per order *before* joining; partial aggregation
collapses a hot order (a marketplace settlement order with a large share of all tax
lines) inside each map task, so no task receives that order's lines whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import money, pct, sum_money

ENRICHED_COLUMNS = [
    "order_id", "order_date", "channel", "destination_country", "currency", "order_status",
    "gross_sale_amount", "discount_amount", "net_sale_amount", "shipping_revenue",
    "channel_fee", "vat_amount", "duty_amount", "total_tax_amount", "fulfillment_cost",
    "refund_amount",
]

REVENUE_COLUMNS = ENRICHED_COLUMNS + ["gross_revenue", "net_revenue", "margin_percentage"]


def order_tax_rollup(tax: DataFrame) -> DataFrame:
    """One row per order id (NULL included): VAT, duty and total tax.

    Only ``tax_type`` exactly 'VAT' or 'DUTY' feed the components; every line counts in
    the total. A component is NULL only when all of its terms are NULL.
    """
    amount = F.col("tax_amount")
    return tax.groupBy("order_id").agg(
        sum_money(F.when(F.col("tax_type") == "VAT", amount).otherwise(F.lit(0))).alias("vat_amount"),
        sum_money(F.when(F.col("tax_type") == "DUTY", amount).otherwise(F.lit(0))).alias("duty_amount"),
        sum_money(amount).alias("total_tax_amount"),
    )


def enrich_orders(orders: DataFrame, tax_rollup: DataFrame, fulfillment: DataFrame,
                  refunds: DataFrame) -> DataFrame:
    """Attach tax, fulfillment and refund amounts to each staged order row.

    Fulfillment and refund rows are joined without aggregation, so a second shipment or
    refund repeats the order row; joined amounts default to 0, order amounts keep NULLs.
    """
    o = orders.select("order_id", "order_date", "channel", "destination_country", "currency",
                      "order_status", "gross_sale_amount", "discount_amount",
                      "net_sale_amount", "shipping_fee", "channel_fee")
    t = tax_rollup.where(F.col("order_id").isNotNull())
    f = fulfillment.where(F.col("order_id").isNotNull()).select("order_id", "total_fulfillment_cost")
    r = refunds.where(F.col("order_id").isNotNull()).select("order_id", "refund_amount")
    joined = o.join(t, "order_id", "left").join(f, "order_id", "left").join(r, "order_id", "left")
    zero = F.lit(0).cast("decimal(18,2)")
    return joined.select(
        "order_id", "order_date", "channel", "destination_country", "currency", "order_status",
        "gross_sale_amount", "discount_amount", "net_sale_amount",
        F.col("shipping_fee").alias("shipping_revenue"),
        "channel_fee",
        F.coalesce("vat_amount", zero).alias("vat_amount"),
        F.coalesce("duty_amount", zero).alias("duty_amount"),
        F.coalesce("total_tax_amount", zero).alias("total_tax_amount"),
        F.coalesce("total_fulfillment_cost", zero).alias("fulfillment_cost"),
        F.coalesce("refund_amount", zero).alias("refund_amount"),
    )


def order_revenue(enriched: DataFrame) -> DataFrame:
    """Gross revenue, net revenue and margin by order status.

    ``completed``: gross = sale, net = sale - costs, margin when the net sale is positive.
    ``refunded``: gross 0, net = -(refund + costs). ``cancelled``: both 0. Any other or
    NULL status counts as a sale without a margin. Status is compared exactly.
    """
    status = F.col("order_status")
    sale = money(F.col("net_sale_amount") + F.col("shipping_revenue"))
    costs = money(F.col("channel_fee") + F.col("total_tax_amount") + F.col("fulfillment_cost"))
    profit = money(sale - costs)
    gross = (F.when(status == "refunded", F.lit(0))
              .when(status == "cancelled", F.lit(0))
              .otherwise(sale))
    net = (F.when(status == "refunded", -money(F.col("refund_amount") + costs))
            .when(status == "cancelled", F.lit(0))
            .otherwise(profit))
    margin = F.when((status == "completed") & (F.col("net_sale_amount") > 0), pct(profit, sale))
    return enriched.select(
        *ENRICHED_COLUMNS,
        money(gross).alias("gross_revenue"),
        money(net).alias("net_revenue"),
        margin.cast("decimal(18,2)").alias("margin_percentage"),
    )


def build_order_revenue(staged: dict) -> DataFrame:
    """Order revenue from staged models keyed by their published names."""
    rollup = order_tax_rollup(staged["stg_tax_transactions"])
    enriched = enrich_orders(staged["stg_orders"], rollup, staged["stg_fulfillment_costs"],
                             staged["stg_refunds"])
    return order_revenue(enriched)
