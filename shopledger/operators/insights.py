"""Business analytics over the marts and per-order revenue.

Window functions run only after aggregation to one row per date or month and channel,
so a window partition holds at most one row per calendar day. Distinct order counts are
exact; where several are needed, rows are first folded per order inside their group
(one shuffle) instead of one DISTINCT expansion per count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.dates import month_start, quarter_start
from shopledger.functions.money import (
    MONEY, RATE4, count_rows_pct, mean_rounded, money, pct, ratio, sum_money,
)


def _double_mean(c) -> F.Column:
    """Unrounded mean as a double: the exact decimal sum over the count."""
    col = F.col(c)
    return F.when(F.count(col) > 0, F.sum(col).cast("double") / F.count(col))


# from the daily mart ---------------------------------------------------------------------
def channel_revenue_trend(daily: DataFrame) -> DataFrame:
    """Net revenue and the mean of the daily average margins per date and channel."""
    return (daily.groupBy("order_date", "channel")
            .agg(sum_money("total_net_revenue").alias("net_revenue"),
                 _double_mean("avg_margin_percentage").alias("avg_margin"))
            .orderBy(F.col("order_date").desc_nulls_last()))


def channel_profitability(daily: DataFrame) -> DataFrame:
    """Revenue, fees, logistics and net margin per channel over the whole mart."""
    out = daily.groupBy("channel").agg(
        sum_money("total_gross_revenue").alias("gross_revenue"),
        sum_money("total_net_revenue").alias("net_revenue"),
        sum_money("total_channel_fees").alias("platform_fees"),
        sum_money("total_fulfillment_cost").alias("logistics_cost"))
    return out.withColumn("net_margin_pct", pct("net_revenue", "gross_revenue"))


def _dated_channel_day(daily: DataFrame, measures: dict) -> DataFrame:
    return (daily.where(F.col("order_date").isNotNull()).groupBy("order_date", "channel")
            .agg(*[agg.alias(name) for name, agg in measures.items()]))


def revenue_rolling_7d(daily: DataFrame) -> DataFrame:
    """Net revenue per channel and date with its trailing seven calendar day total."""
    day = _dated_channel_day(daily, {"net_revenue_day": sum_money("total_net_revenue"),
                                      "orders_day": F.sum("total_orders")})
    w = Window.partitionBy("channel").orderBy(F.unix_date("order_date")).rangeBetween(-6, 0)
    return day.select("order_date", "channel", "net_revenue_day",
                      F.sum("net_revenue_day").over(w).cast(MONEY).alias("net_revenue_7d"),
                      F.sum("orders_day").over(w).cast("long").alias("orders_7d"))


def month_to_date_revenue(daily: DataFrame) -> DataFrame:
    """Running month-to-date gross and net revenue per channel and date."""
    day = _dated_channel_day(daily, {"gross_day": sum_money("total_gross_revenue"),
                                      "net_day": sum_money("total_net_revenue")})
    w = (Window.partitionBy("channel", month_start("order_date")).orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return day.select("order_date", "channel", "gross_day", "net_day",
                      F.sum("gross_day").over(w).cast(MONEY).alias("gross_mtd"),
                      F.sum("net_day").over(w).cast(MONEY).alias("net_mtd"))


def channel_share_daily(daily: DataFrame) -> DataFrame:
    """Each channel's share of the day's gross revenue."""
    day = _dated_channel_day(daily, {"gross_revenue": sum_money("total_gross_revenue")})
    total = F.sum("gross_revenue").over(Window.partitionBy("order_date")).cast(MONEY)
    out = day.withColumn("day_gross_revenue", total)
    return out.withColumn("share_pct", pct("gross_revenue", "day_gross_revenue"))


# from the tax filing mart -------------------------------------------------------------------
def monthly_tax_liability(filing: DataFrame) -> DataFrame:
    """Tax liability per filing month, country and tax type across channels and currencies."""
    return (filing.groupBy("tax_month", "destination_country", "tax_type")
            .agg(sum_money("total_tax_collected").alias("tax_liability"))
            .orderBy(F.col("tax_month").desc_nulls_last(), F.col("tax_liability").desc_nulls_last()))


def vat_liability_quarterly(filing: DataFrame) -> DataFrame:
    """Quarterly VAT liability per country and currency."""
    return (filing.where(F.col("tax_type") == "VAT")
            .groupBy(quarter_start("tax_month").alias("tax_quarter"), "destination_country", "currency")
            .agg(sum_money("total_tax_collected").alias("vat_liability"),
                 sum_money("total_taxable_amount").alias("taxable_amount"),
                 F.sum("tax_transaction_count").cast("long").alias("vat_lines")))


# from per-order revenue ---------------------------------------------------------------------
def channel_currency_profitability(order_revenue: DataFrame) -> DataFrame:
    """Channel profitability kept apart by currency."""
    out = order_revenue.groupBy("channel", "currency").agg(
        F.count_distinct("order_id").alias("orders"),
        sum_money("gross_revenue").alias("gross_revenue"),
        sum_money("net_revenue").alias("net_revenue"),
        sum_money("channel_fee").alias("platform_fees"),
        sum_money("fulfillment_cost").alias("logistics_cost"),
        sum_money("refund_amount").alias("refunds"))
    return out.withColumn("net_margin_pct", pct("net_revenue", "gross_revenue"))


def top_loss_orders(order_revenue: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` orders with the lowest summed net revenue, ties by order id.

    ``orderBy().limit()`` plans as a per-partition top-n merged once, so no task sees
    more than ``n`` rows per partition; the rank is numbered over those ``n`` rows.
    """
    per_order = (order_revenue.where(F.col("order_id").isNotNull()).groupBy("order_id")
                 .agg(sum_money("net_revenue").alias("net_revenue"))
                 .where(F.col("net_revenue").isNotNull()))
    top = per_order.orderBy(F.col("net_revenue").asc(), F.col("order_id").asc()).limit(n)
    w = Window.orderBy(F.col("net_revenue").asc(), F.col("order_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("loss_rank"), "order_id", "net_revenue")


def country_monthly_revenue(order_revenue: DataFrame) -> DataFrame:
    """Monthly gross and net revenue per country, ranked by net within the month."""
    out = (order_revenue.where(F.col("order_date").isNotNull())
           .groupBy(month_start("order_date").alias("order_month"), "destination_country")
           .agg(F.count_distinct("order_id").alias("orders"),
                sum_money("gross_revenue").alias("gross_revenue"),
                sum_money("net_revenue").alias("net_revenue")))
    w = Window.partitionBy("order_month").orderBy(F.col("net_revenue").desc_nulls_last())
    return out.withColumn("net_rank", F.rank().over(w).cast("int"))


def month_over_month_revenue(order_revenue: DataFrame) -> DataFrame:
    """Monthly net revenue per channel with the change from the calendar month before."""
    monthly = (order_revenue.where(F.col("order_date").isNotNull())
               .groupBy(month_start("order_date").alias("order_month"), "channel")
               .agg(sum_money("net_revenue").alias("net_revenue")))
    w = Window.partitionBy("channel").orderBy("order_month")
    prev_month = F.lag("order_month").over(w)
    prev_net = F.lag("net_revenue").over(w)
    out = monthly.select(
        "order_month", "channel", "net_revenue",
        F.when(prev_month == F.add_months("order_month", -1), prev_net).alias("prev_net_revenue"))
    change = money(F.col("net_revenue") - F.col("prev_net_revenue"))
    return out.withColumn("change_pct", pct(change, F.abs(F.col("prev_net_revenue"))))


def revenue_rollup(order_revenue: DataFrame) -> DataFrame:
    """Revenue at four levels: month x channel x country, month x channel, month, total.

    Each level counts an order in the first of its groups there, so all subtotals are sums over
    the finest groups, and no order is repeated per level to count distinct ones. Orders are
    counted apart from amounts, which need no row per order in a task's memory.
    """
    keys = ["order_month", "channel", "destination_country"]
    levels = [f"orders_{i}" for i in range(4)]
    rows = order_revenue.withColumn("order_month", month_start("order_date"))
    amounts = rows.groupBy(*keys).agg(F.sum("gross_revenue").alias("g"), F.sum("net_revenue").alias("n"))
    groups = Window.partitionBy("order_id").orderBy(*keys)

    def first_of(*group: str) -> F.Column:
        own = F.struct(F.lit(0), *group)
        return (~F.lag(own).over(groups).eqNullSafe(own)).cast("int")

    orders = rows.where(F.col("order_id").isNotNull()).select(*keys, "order_id").distinct().select(
        *keys, *[first_of(*keys[:i]).alias(c) for i, c in enumerate(levels)])
    counts = orders.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in levels])
    rolled = amounts.unionByName(counts, allowMissingColumns=True).rollup(*keys).agg(
        F.grouping_id().alias("_gid"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in levels],
        sum_money("g").alias("gross_revenue"),
        sum_money("n").alias("net_revenue"))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
              .when(F.col("_gid") == 3, 1).otherwise(0))
    return rolled.select(level.cast("int").alias("grouping_level"), "order_month", "channel",
                         "destination_country", F.array(*levels)[level].alias("orders"),
                         "gross_revenue", "net_revenue")


def margin_percentiles_by_channel(order_revenue: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of order margin per channel.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    count / accuracy), so a channel holding most rows still needs only a small buffer.
    """
    m = order_revenue.where(F.col("margin_percentage").isNotNull())
    out = m.groupBy("channel").agg(
        F.count(F.lit(1)).alias("margin_count"),
        F.percentile_approx("margin_percentage", [0.5, 0.9], accuracy).alias("_p"))
    return out.select("channel", "margin_count",
                      F.col("_p")[0].cast("decimal(18,2)").alias("p50_margin"),
                      F.col("_p")[1].cast("decimal(18,2)").alias("p90_margin"))


# from staged feeds --------------------------------------------------------------------------
def approx_daily_distinct_orders(stg_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders per date and channel."""
    return (stg_orders.groupBy("order_date", "channel")
            .agg(F.approx_count_distinct("order_id", rsd).cast("double").alias("estimated_orders")))


def refund_reason_summary(stg_refunds: DataFrame) -> DataFrame:
    """Refund rows, refunded orders, total and mean refund per refund month and reason."""
    return (stg_refunds.groupBy(month_start("refund_date").alias("refund_month"), "refund_reason")
            .agg(F.count(F.lit(1)).alias("refund_rows"),
                 F.count_distinct("order_id").alias("refunded_orders"),
                 sum_money("refund_amount").alias("total_refund_amount"),
                 mean_rounded("refund_amount").alias("avg_refund_amount")))


def refund_rate_by_channel(stg_orders: DataFrame) -> DataFrame:
    """Share of orders refunded and cancelled per channel and month."""
    status = F.col("order_status")
    per_order = (stg_orders.groupBy(month_start("order_date").alias("order_month"), "channel", "order_id")
                 .agg(F.max(F.when(status == "refunded", 1).otherwise(0)).alias("r"),
                      F.max(F.when(status == "cancelled", 1).otherwise(0)).alias("c")))
    out = per_order.groupBy("order_month", "channel").agg(
        F.count("order_id").alias("orders"),
        F.sum("r").cast("long").alias("refunded_orders"),
        F.sum("c").cast("long").alias("cancelled_orders"))
    return (out.withColumn("refund_rate_pct", count_rows_pct("refunded_orders", "orders"))
               .withColumn("cancel_rate_pct", count_rows_pct("cancelled_orders", "orders")))


def fulfillment_cost_monthly(stg_fulfillment: DataFrame) -> DataFrame:
    """Shipments, orders, cost totals and mismatched totals per fulfillment month."""
    parts = F.col("warehouse_cost") + F.col("shipping_cost") + F.col("customs_clearance_cost")
    mismatch = (F.col("total_fulfillment_cost").isNotNull() & parts.isNotNull()
                & (F.col("total_fulfillment_cost") != parts))
    return (stg_fulfillment.groupBy(month_start("fulfillment_date").alias("fulfillment_month"))
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.count_distinct("order_id").alias("orders"),
                 sum_money("warehouse_cost").alias("warehouse_cost"),
                 sum_money("shipping_cost").alias("shipping_cost"),
                 sum_money("customs_clearance_cost").alias("customs_cost"),
                 sum_money("total_fulfillment_cost").alias("total_cost"),
                 F.count_if(mismatch).alias("mismatched_totals")))


def duty_exposure(stg_tax: DataFrame) -> DataFrame:
    """Duty lines, orders, taxable base, duty and effective rate per month and country."""
    out = (stg_tax.where(F.col("tax_type") == "DUTY")
           .groupBy(month_start("transaction_date").alias("tax_month"), "destination_country")
           .agg(F.count(F.lit(1)).alias("duty_lines"),
                F.count_distinct("order_id").alias("duty_orders"),
                sum_money("taxable_amount").alias("taxable_amount"),
                sum_money("tax_amount").alias("duty_amount")))
    return out.withColumn("effective_rate", ratio("duty_amount", "taxable_amount", places=4, out=RATE4))


def refund_lag_distribution(stg_refunds: DataFrame, stg_orders: DataFrame,
                            late_after_days: int = 30) -> DataFrame:
    """Days from order to refund per reason: count, min, lower median, max, late count.

    The exact lower median comes from a per-(reason, lag) histogram and a running count,
    so memory is bounded by the number of distinct lags, not by the rows of a reason.
    """
    pairs = (stg_refunds.where(F.col("order_id").isNotNull())
             .select("order_id", "refund_reason", "refund_date")
             .join(stg_orders.select("order_id", "order_date"), "order_id", "inner")
             .where(F.col("refund_date").isNotNull() & F.col("order_date").isNotNull())
             .select("refund_reason", F.datediff("refund_date", "order_date").alias("lag")))
    hist = pairs.groupBy("refund_reason", "lag").agg(F.count(F.lit(1)).alias("k"))
    by_reason = Window.partitionBy("refund_reason")
    running = by_reason.orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("n", F.sum("k").over(by_reason))
                .withColumn("cum", F.sum("k").over(running)))
    median_pos = F.ceil(F.col("n") / F.lit(2))
    return hist.groupBy("refund_reason").agg(
        F.sum("k").cast("long").alias("pairs"),
        F.min("lag").cast("int").alias("min_lag_days"),
        F.min(F.when(F.col("cum") >= median_pos, F.col("lag"))).cast("int").alias("median_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.sum(F.when(F.col("lag") > late_after_days, F.col("k")).otherwise(0)).cast("long").alias("late_refunds"))


def tax_reversal_summary(stg_tax: DataFrame) -> DataFrame:
    """Negative tax lines (reversals) per month, country and tax type, beside the
    positive tax of the same group, so filed tax can be reconciled after refunds."""
    neg = F.col("tax_amount") < 0
    grouped = stg_tax.groupBy(month_start("transaction_date").alias("tax_month"),
                              "destination_country", "tax_type")
    out = grouped.agg(
        F.count_if(neg).alias("reversal_lines"),
        F.count_distinct(F.when(neg, F.col("order_id"))).alias("reversed_orders"),
        sum_money(F.when(neg, F.col("taxable_amount"))).alias("reversed_taxable_amount"),
        sum_money(F.when(neg, F.col("tax_amount"))).alias("reversed_tax_amount"),
        sum_money(F.when(F.col("tax_amount") > 0, F.col("tax_amount"))).alias("positive_tax_amount"))
    out = out.where(F.col("reversal_lines") > 0)
    return out.withColumn("reversed_share_pct", pct(F.abs(F.col("reversed_tax_amount")), "positive_tax_amount"))


def concentrated_order_tax_share(stg_tax: DataFrame, min_lines: int = 100) -> DataFrame:
    """Per tax month: the share of tax lines and tax amount booked to orders carrying at
    least ``min_lines`` lines in the whole feed (such as marketplace settlement orders).

    Lines are summed per order and month first, so a dominant order is a few rows by the
    time its lines in all months are counted.
    """
    per_month = (stg_tax.where(F.col("order_id").isNotNull())
                 .groupBy("order_id", month_start("transaction_date").alias("tax_month"))
                 .agg(F.count(F.lit(1)).alias("_lines"), sum_money("tax_amount").alias("_tax")))
    is_heavy = F.sum("_lines").over(Window.partitionBy("order_id")) >= min_lines
    out = per_month.withColumn("_heavy", is_heavy).groupBy("tax_month").agg(
        F.sum("_lines").alias("tax_lines"),
        F.coalesce(F.sum(F.when(F.col("_heavy"), F.col("_lines"))), F.lit(0)).alias("concentrated_lines"),
        F.count_if("_heavy").alias("concentrated_orders"),
        sum_money("_tax").alias("tax_amount"),
        sum_money(F.when(F.col("_heavy"), F.col("_tax"))).alias("concentrated_tax_amount"))
    return (out.withColumn("line_share_pct", count_rows_pct("concentrated_lines", "tax_lines"))
               .withColumn("tax_share_pct", pct("concentrated_tax_amount", "tax_amount")))


def refund_exposure_by_country(stg_refunds: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Orders placed per month and destination country, how many of them were refunded at
    any time since, and the refunded amount.

    Repeated deliveries count as one order, in the month of the earliest; an order shipped
    under two country spellings counts under each.
    """
    orders = (stg_orders.where(F.col("destination_country").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("order_id", "destination_country").agg(F.min("order_date").alias("order_date")))
    refunds = (stg_refunds.where(F.col("order_id").isNotNull()).groupBy("order_id")
               .agg(F.count(F.lit(1)).alias("_refunds"), sum_money("refund_amount").alias("_amount")))
    out = orders.join(refunds, "order_id", "left").groupBy(
        month_start("order_date").alias("order_month"), "destination_country").agg(
        F.count(F.lit(1)).alias("orders"), F.count("_refunds").alias("refunded_orders"),
        F.coalesce(F.sum("_refunds"), F.lit(0)).alias("refund_rows"), sum_money("_amount").alias("refund_amount"))
    return out.withColumn("refunded_share_pct", count_rows_pct("refunded_orders", "orders"))


def channel_fee_by_month(stg_orders: DataFrame, fee_rates: DataFrame) -> DataFrame:
    """Charged platform fees per month and channel against the fees the channel's rate
    implies on each order's net sale, to size over- and under-charging over time.

    ``unrated_fees`` were charged under a channel spelling that has no rate."""
    from shopledger.functions.money import rate, round_money
    rates = fee_rates.select(F.col("channel").alias("_channel"), rate("fee_rate").alias("fee_rate"))
    j = stg_orders.where(F.col("order_date").isNotNull()).join(rates, F.col("channel") == F.col("_channel"), "left")
    expected = round_money(F.col("net_sale_amount") * F.col("fee_rate"))
    both = F.col("channel_fee").isNotNull() & expected.isNotNull()
    out = j.groupBy(month_start("order_date").alias("order_month"), "channel").agg(
        F.count(F.lit(1)).alias("order_rows"),
        sum_money(F.when(both, F.col("channel_fee"))).alias("charged_fees"),
        sum_money(F.when(both, expected)).alias("expected_fees"),
        F.count_if(both & (F.col("channel_fee") != expected)).alias("mismatched_rows"),
        sum_money(F.when(F.col("_channel").isNull(), F.col("channel_fee"))).alias("unrated_fees"))
    return out.withColumn("fee_difference", money(F.col("charged_fees") - F.col("expected_fees")))
