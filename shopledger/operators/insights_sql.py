"""DuckDB SQL stating what the analytics queries return."""

from __future__ import annotations

from shopledger.operators.staging_sql import (
    count_pct_sql, mean_money_sql, pct_sql, ratio_sql, with_models,
)

M = "DECIMAL(18,2)"

CHANNEL_REVENUE_TREND_SQL = with_models(f"""
SELECT order_date, channel, CAST(SUM(total_net_revenue) AS {M}) AS net_revenue,
       CAST(SUM(avg_margin_percentage) AS DOUBLE) / count(avg_margin_percentage) AS avg_margin
FROM fct_revenue_daily GROUP BY order_date, channel""")

MONTHLY_TAX_LIABILITY_SQL = with_models(f"""
SELECT tax_month, destination_country, tax_type, CAST(SUM(total_tax_collected) AS {M}) AS tax_liability
FROM fct_tax_filing_summary GROUP BY tax_month, destination_country, tax_type""")

CHANNEL_PROFITABILITY_SQL = with_models(f"""
SELECT channel, gross_revenue, net_revenue, platform_fees, logistics_cost,
       {pct_sql('net_revenue', 'gross_revenue')} AS net_margin_pct
FROM (SELECT channel, CAST(SUM(total_gross_revenue) AS {M}) AS gross_revenue,
             CAST(SUM(total_net_revenue) AS {M}) AS net_revenue,
             CAST(SUM(total_channel_fees) AS {M}) AS platform_fees,
             CAST(SUM(total_fulfillment_cost) AS {M}) AS logistics_cost
      FROM fct_revenue_daily GROUP BY channel)""")

CHANNEL_CURRENCY_PROFITABILITY_SQL = with_models(f"""
SELECT channel, currency, orders, gross_revenue, net_revenue, platform_fees, logistics_cost, refunds,
       {pct_sql('net_revenue', 'gross_revenue')} AS net_margin_pct
FROM (SELECT channel, currency, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
             CAST(SUM(gross_revenue) AS {M}) AS gross_revenue, CAST(SUM(net_revenue) AS {M}) AS net_revenue,
             CAST(SUM(channel_fee) AS {M}) AS platform_fees, CAST(SUM(fulfillment_cost) AS {M}) AS logistics_cost,
             CAST(SUM(refund_amount) AS {M}) AS refunds
      FROM int_order_revenue GROUP BY channel, currency)""")

REFUND_REASON_SUMMARY_SQL = with_models(f"""
SELECT CAST(date_trunc('month', refund_date) AS DATE) AS refund_month, refund_reason,
       CAST(count(*) AS BIGINT) AS refund_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS refunded_orders,
       CAST(SUM(refund_amount) AS {M}) AS total_refund_amount,
       {mean_money_sql('refund_amount')} AS avg_refund_amount
FROM stg_refunds GROUP BY 1, 2""")

REFUND_RATE_BY_CHANNEL_SQL = with_models(f"""
SELECT order_month, channel, orders, refunded_orders, cancelled_orders,
       {count_pct_sql('refunded_orders', 'orders')} AS refund_rate_pct,
       {count_pct_sql('cancelled_orders', 'orders')} AS cancel_rate_pct
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, channel,
             CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
             CAST(count(DISTINCT CASE WHEN order_status = 'refunded' THEN order_id END) AS BIGINT) AS refunded_orders,
             CAST(count(DISTINCT CASE WHEN order_status = 'cancelled' THEN order_id END) AS BIGINT) AS cancelled_orders
      FROM stg_orders GROUP BY 1, 2)""")

FULFILLMENT_COST_MONTHLY_SQL = with_models(f"""
SELECT CAST(date_trunc('month', fulfillment_date) AS DATE) AS fulfillment_month,
       CAST(count(*) AS BIGINT) AS shipments, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(SUM(warehouse_cost) AS {M}) AS warehouse_cost, CAST(SUM(shipping_cost) AS {M}) AS shipping_cost,
       CAST(SUM(customs_clearance_cost) AS {M}) AS customs_cost,
       CAST(SUM(total_fulfillment_cost) AS {M}) AS total_cost,
       CAST(count(*) FILTER (WHERE total_fulfillment_cost <> warehouse_cost + shipping_cost + customs_clearance_cost) AS BIGINT) AS mismatched_totals
FROM stg_fulfillment_costs GROUP BY 1""")

TOP_LOSS_ORDERS_SQL = with_models(f"""
SELECT CAST(row_number() OVER (ORDER BY net_revenue, order_id) AS INTEGER) AS loss_rank, order_id, net_revenue
FROM (SELECT order_id, CAST(SUM(net_revenue) AS {M}) AS net_revenue FROM int_order_revenue
      WHERE order_id IS NOT NULL GROUP BY order_id HAVING SUM(net_revenue) IS NOT NULL)
QUALIFY loss_rank <= 100""")

COUNTRY_MONTHLY_REVENUE_SQL = with_models(f"""
SELECT *, CAST(rank() OVER (PARTITION BY order_month ORDER BY net_revenue DESC NULLS LAST) AS INTEGER) AS net_rank
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, destination_country,
             CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
             CAST(SUM(gross_revenue) AS {M}) AS gross_revenue, CAST(SUM(net_revenue) AS {M}) AS net_revenue
      FROM int_order_revenue WHERE order_date IS NOT NULL GROUP BY 1, 2)""")

_DAY_CHANNEL = f"""(SELECT order_date, channel, CAST(SUM(total_net_revenue) AS {M}) AS net_revenue_day,
                          CAST(SUM(total_gross_revenue) AS {M}) AS gross_day,
                          CAST(SUM(total_orders) AS BIGINT) AS orders_day
                   FROM fct_revenue_daily WHERE order_date IS NOT NULL GROUP BY order_date, channel)"""

REVENUE_ROLLING_7D_SQL = with_models(f"""
SELECT order_date, channel, net_revenue_day,
       CAST(SUM(net_revenue_day) OVER w AS {M}) AS net_revenue_7d,
       CAST(SUM(orders_day) OVER w AS BIGINT) AS orders_7d
FROM {_DAY_CHANNEL}
WINDOW w AS (PARTITION BY channel ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)""")

MONTH_TO_DATE_REVENUE_SQL = with_models(f"""
SELECT order_date, channel, gross_day, net_revenue_day AS net_day,
       CAST(SUM(gross_day) OVER w AS {M}) AS gross_mtd, CAST(SUM(net_revenue_day) OVER w AS {M}) AS net_mtd
FROM {_DAY_CHANNEL}
WINDOW w AS (PARTITION BY channel, date_trunc('month', order_date) ORDER BY order_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")

CHANNEL_SHARE_DAILY_SQL = with_models(f"""
SELECT order_date, channel, gross_revenue, day_gross_revenue,
       {pct_sql('gross_revenue', 'day_gross_revenue')} AS share_pct
FROM (SELECT order_date, channel, gross_day AS gross_revenue,
             CAST(SUM(gross_day) OVER (PARTITION BY order_date) AS {M}) AS day_gross_revenue
      FROM {_DAY_CHANNEL})""")

MONTH_OVER_MONTH_REVENUE_SQL = with_models(f"""
, m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, channel,
              CAST(SUM(net_revenue) AS {M}) AS net_revenue
       FROM int_order_revenue WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT c.order_month, c.channel, c.net_revenue, p.net_revenue AS prev_net_revenue,
       {pct_sql('c.net_revenue - p.net_revenue', 'abs(p.net_revenue)')} AS change_pct
FROM m c LEFT JOIN m p ON p.channel IS NOT DISTINCT FROM c.channel
                      AND p.order_month = CAST(c.order_month - INTERVAL 1 MONTH AS DATE)""")

REVENUE_ROLLUP_SQL = with_models(f"""
SELECT CAST(3 - grouping(order_month) - grouping(channel) - grouping(destination_country) AS INTEGER) AS grouping_level,
       order_month, channel, destination_country,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(SUM(gross_revenue) AS {M}) AS gross_revenue, CAST(SUM(net_revenue) AS {M}) AS net_revenue
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, * EXCLUDE (order_date)
      FROM int_order_revenue)
GROUP BY ROLLUP (order_month, channel, destination_country)""")

DUTY_EXPOSURE_SQL = with_models(f"""
SELECT tax_month, destination_country, duty_lines, duty_orders, taxable_amount, duty_amount,
       {ratio_sql('duty_amount', 'taxable_amount', 4, 'DECIMAL(10,4)')} AS effective_rate
FROM (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS tax_month, destination_country,
             CAST(count(*) AS BIGINT) AS duty_lines, CAST(count(DISTINCT order_id) AS BIGINT) AS duty_orders,
             CAST(SUM(taxable_amount) AS {M}) AS taxable_amount, CAST(SUM(tax_amount) AS {M}) AS duty_amount
      FROM stg_tax_transactions WHERE tax_type = 'DUTY' GROUP BY 1, 2)""")

VAT_LIABILITY_QUARTERLY_SQL = with_models(f"""
SELECT CAST(date_trunc('quarter', tax_month) AS DATE) AS tax_quarter, destination_country, currency,
       CAST(SUM(total_tax_collected) AS {M}) AS vat_liability,
       CAST(SUM(total_taxable_amount) AS {M}) AS taxable_amount,
       CAST(SUM(tax_transaction_count) AS BIGINT) AS vat_lines
FROM fct_tax_filing_summary WHERE tax_type = 'VAT' GROUP BY 1, 2, 3""")

REFUND_LAG_DISTRIBUTION_SQL = with_models("""
SELECT refund_reason, CAST(count(*) AS BIGINT) AS pairs, CAST(min(lag) AS INTEGER) AS min_lag_days,
       CAST(quantile_disc(lag, 0.5) AS INTEGER) AS median_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days,
       CAST(count(*) FILTER (WHERE lag > 30) AS BIGINT) AS late_refunds
FROM (SELECT r.refund_reason, date_diff('day', o.order_date, r.refund_date) AS lag
      FROM stg_refunds r JOIN stg_orders o ON r.order_id = o.order_id
      WHERE r.refund_date IS NOT NULL AND o.order_date IS NOT NULL)
GROUP BY refund_reason""")


TAX_REVERSAL_SUMMARY_SQL = with_models(f"""
SELECT *, {pct_sql('abs(reversed_tax_amount)', 'positive_tax_amount')} AS reversed_share_pct
FROM (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS tax_month, destination_country, tax_type,
             CAST(count(*) FILTER (WHERE tax_amount < 0) AS BIGINT) AS reversal_lines,
             CAST(count(DISTINCT CASE WHEN tax_amount < 0 THEN order_id END) AS BIGINT) AS reversed_orders,
             CAST(SUM(CASE WHEN tax_amount < 0 THEN taxable_amount END) AS {M}) AS reversed_taxable_amount,
             CAST(SUM(CASE WHEN tax_amount < 0 THEN tax_amount END) AS {M}) AS reversed_tax_amount,
             CAST(SUM(CASE WHEN tax_amount > 0 THEN tax_amount END) AS {M}) AS positive_tax_amount
      FROM stg_tax_transactions GROUP BY 1, 2, 3)
WHERE reversal_lines > 0""")


def concentrated_order_tax_share_sql(min_lines: int = 100) -> str:
    """Statement for the concentrated-order tax share at a given line threshold."""
    return with_models(f"""
SELECT *, {count_pct_sql('concentrated_lines', 'tax_lines')} AS line_share_pct,
       {pct_sql('concentrated_tax_amount', 'tax_amount')} AS tax_share_pct
FROM (SELECT CAST(date_trunc('month', t.transaction_date) AS DATE) AS tax_month,
             CAST(count(*) AS BIGINT) AS tax_lines,
             CAST(count(*) FILTER (WHERE h.order_id IS NOT NULL) AS BIGINT) AS concentrated_lines,
             CAST(count(DISTINCT h.order_id) AS BIGINT) AS concentrated_orders,
             CAST(SUM(t.tax_amount) AS {M}) AS tax_amount,
             CAST(SUM(CASE WHEN h.order_id IS NOT NULL THEN t.tax_amount END) AS {M}) AS concentrated_tax_amount
      FROM stg_tax_transactions t
      LEFT JOIN (SELECT order_id FROM stg_tax_transactions WHERE order_id IS NOT NULL
                 GROUP BY order_id HAVING count(*) >= {min_lines}) h ON t.order_id = h.order_id
      WHERE t.order_id IS NOT NULL
      GROUP BY 1)""")


CONCENTRATED_ORDER_TAX_SHARE_SQL = concentrated_order_tax_share_sql()

REFUND_EXPOSURE_BY_COUNTRY_SQL = with_models(f"""
SELECT *, {count_pct_sql('refunded_orders', 'orders')} AS refunded_share_pct
FROM (SELECT CAST(date_trunc('month', o.placed) AS DATE) AS order_month, o.destination_country,
             CAST(count(*) AS BIGINT) AS orders, CAST(count(r.n) AS BIGINT) AS refunded_orders,
             CAST(coalesce(sum(r.n), 0) AS BIGINT) AS refund_rows, CAST(sum(r.amount) AS {M}) AS refund_amount
      FROM (SELECT order_id, destination_country, min(order_date) AS placed FROM stg_orders
            WHERE destination_country IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2) o
      LEFT JOIN (SELECT order_id, count(*) AS n, sum(refund_amount) AS amount FROM stg_refunds GROUP BY 1) r
        ON o.order_id = r.order_id
      GROUP BY 1, 2)""")

CHANNEL_FEE_BY_MONTH_SQL = with_models(f"""
SELECT order_month, channel, order_rows, charged_fees, expected_fees, mismatched_rows, unrated_fees,
       CAST(charged_fees - expected_fees AS {M}) AS fee_difference
FROM (SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, o.channel,
             CAST(count(*) AS BIGINT) AS order_rows,
             CAST(SUM(CASE WHEN o.channel_fee IS NOT NULL AND e.fee IS NOT NULL THEN o.channel_fee END) AS {M}) AS charged_fees,
             CAST(SUM(CASE WHEN o.channel_fee IS NOT NULL AND e.fee IS NOT NULL THEN e.fee END) AS {M}) AS expected_fees,
             CAST(count(*) FILTER (WHERE o.channel_fee IS NOT NULL AND e.fee IS NOT NULL AND o.channel_fee <> e.fee) AS BIGINT) AS mismatched_rows,
             CAST(SUM(CASE WHEN f.channel IS NULL THEN o.channel_fee END) AS {M}) AS unrated_fees
      FROM stg_orders o LEFT JOIN channel_fee_rates f ON o.channel = f.channel,
           LATERAL (SELECT CAST(round(o.net_sale_amount * CAST(f.fee_rate AS DECIMAL(9,6)), 2) AS {M}) AS fee) e
      WHERE o.order_date IS NOT NULL
      GROUP BY 1, 2)""")
