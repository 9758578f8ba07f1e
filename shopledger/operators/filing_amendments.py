"""Filed monthly tax returns that later tax lines or orders have changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.dates import month_start
from shopledger.functions.money import money, sum_money

RETURN_KEYS = ["tax_month", "destination_country", "tax_type", "currency"]


def _by_filing(months_to_file: int) -> Column:
    """Whether a row had arrived when its ``tax_month`` was filed (UTC)."""
    filed = F.unix_date(F.add_months("tax_month", 1 + months_to_file)).cast("long") * 86_400_000_000
    return F.col("received_at").isNull() | (F.unix_micros("received_at") < filed)


def tax_filing_amendments(raw_tax: DataFrame, raw_orders: DataFrame, months_to_file: int = 1) -> DataFrame:
    """Returns whose taxable amount or tax differs from what was filed.

    A month is filed ``months_to_file`` months after it ends, from the rows that had arrived by
    then. One pass gives both figures: lines are summed per order and arrival in time first, so
    that an order with very many lines reaches the join as a few rows. Lines without a date
    belong to no month.
    """
    lines = raw_tax.where(F.col("tax_transaction_id").isNotNull() & F.col("order_id").isNotNull()
                          & F.col("transaction_date").isNotNull()) \
        .withColumn("tax_month", month_start("transaction_date"))
    sums = lines.groupBy("order_id", *RETURN_KEYS, _by_filing(months_to_file).alias("in_time")).agg(
        F.sum(money("taxable_amount")).alias("taxable"), F.sum(money("tax_amount")).alias("tax"))
    orders = raw_orders.where(F.col("order_status") != "cancelled").select("order_id", "received_at")
    filed = F.col("in_time") & _by_filing(months_to_file)
    both = sums.join(orders, "order_id").groupBy(*RETURN_KEYS).agg(
        *[sum_money(F.when(filed, F.col(c))).alias(f"filed_{c}") for c in ("taxable", "tax")],
        *[sum_money(c).alias(f"current_{c}") for c in ("taxable", "tax")])
    changed = ~F.col("filed_taxable").eqNullSafe(F.col("current_taxable")) | ~F.col("filed_tax").eqNullSafe(F.col("current_tax"))
    zero = F.lit(0).cast("decimal(18,2)")
    return both.where(changed).select(
        *RETURN_KEYS, "filed_taxable", "current_taxable", "filed_tax", "current_tax",
        money(F.coalesce("current_tax", zero) - F.coalesce("filed_tax", zero)).alias("tax_change"))
