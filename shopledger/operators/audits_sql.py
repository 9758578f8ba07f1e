"""DuckDB SQL stating what the audits and feed-health reports return."""

from __future__ import annotations

from shopledger.operators.staging_sql import with_models

M = "DECIMAL(18,2)"

FULFILLMENT_TOTAL_MISMATCH_SQL = with_models(f"""
SELECT fulfillment_id, order_id, warehouse_cost, shipping_cost, customs_clearance_cost,
       total_fulfillment_cost, parts_sum, difference
FROM (SELECT *, CAST(warehouse_cost + shipping_cost + customs_clearance_cost AS {M}) AS parts_sum,
             CAST(total_fulfillment_cost - CAST(warehouse_cost + shipping_cost + customs_clearance_cost AS {M}) AS {M}) AS difference
      FROM stg_fulfillment_costs)
WHERE total_fulfillment_cost IS NOT NULL AND parts_sum IS NOT NULL AND difference <> 0""")

TAX_AMOUNT_MISMATCH_SQL = with_models(f"""
SELECT tax_transaction_id, order_id, tax_type, taxable_amount, tax_rate, tax_amount, expected_tax_amount, difference
FROM (SELECT *, CAST(round(taxable_amount * tax_rate, 2) AS {M}) AS expected_tax_amount,
             CAST(tax_amount - CAST(round(taxable_amount * tax_rate, 2) AS {M}) AS {M}) AS difference
      FROM stg_tax_transactions)
WHERE tax_amount IS NOT NULL AND taxable_amount IS NOT NULL AND tax_rate IS NOT NULL AND abs(difference) > 0.01""")

OVER_REFUNDED_ORDERS_SQL = with_models(f"""
SELECT r.order_id, r.refund_rows, r.total_refunded, v.order_value, CAST(r.total_refunded - v.order_value AS {M}) AS excess
FROM (SELECT order_id, CAST(count(*) AS BIGINT) AS refund_rows, CAST(SUM(refund_amount) AS {M}) AS total_refunded
      FROM stg_refunds WHERE order_id IS NOT NULL GROUP BY order_id) r
JOIN (SELECT order_id, max(CAST(net_sale_amount + shipping_fee AS {M})) AS order_value FROM stg_orders GROUP BY order_id) v
  ON r.order_id = v.order_id
WHERE r.total_refunded > v.order_value""")

CURRENCY_COUNTRY_MISMATCH_SQL = with_models("""
SELECT o.order_id, o.destination_country, o.currency, c.currency AS expected_currency
FROM stg_orders o LEFT JOIN country_tax_rates c ON o.destination_country = c.destination_country
WHERE o.destination_country IS NOT NULL AND o.currency IS NOT NULL
  AND (c.currency IS NULL OR o.currency <> c.currency)""")

CHANNEL_FEE_AUDIT_SQL = with_models(f"""
SELECT order_id, channel, net_sale_amount, channel_fee, expected_channel_fee, difference
FROM (SELECT o.*, CAST(round((o.gross_sale_amount - o.discount_amount) * CAST(r.fee_rate AS DECIMAL(9,6)), 2) AS {M}) AS expected_channel_fee
      FROM stg_orders o JOIN channel_fee_rates r ON o.channel = r.channel) x,
     LATERAL (SELECT CAST(x.channel_fee - x.expected_channel_fee AS {M}) AS difference)
WHERE channel_fee IS NOT NULL AND expected_channel_fee IS NOT NULL AND difference <> 0""")

VAT_RATE_AUDIT_SQL = with_models("""
SELECT t.tax_transaction_id, t.order_id, t.destination_country, t.tax_rate,
       CAST(c.vat_rate AS DECIMAL(9,6)) AS expected_rate
FROM stg_tax_transactions t LEFT JOIN country_tax_rates c ON t.destination_country = c.destination_country
WHERE t.tax_type = 'VAT' AND t.tax_rate IS NOT NULL
  AND (c.vat_rate IS NULL OR t.tax_rate <> CAST(c.vat_rate AS DECIMAL(9,6)))""")

COMPLETED_ORDERS_WITHOUT_FULFILLMENT_SQL = with_models("""
SELECT order_id, min(order_date) AS first_order_date, CAST(count(*) AS BIGINT) AS completed_rows
FROM stg_orders o WHERE order_status = 'completed'
  AND NOT EXISTS (SELECT 1 FROM stg_fulfillment_costs f WHERE f.order_id = o.order_id)
GROUP BY order_id""")

FULFILLED_CANCELLED_ORDERS_SQL = with_models("""
SELECT f.fulfillment_id, f.order_id, o.order_date, f.fulfillment_date, f.total_fulfillment_cost
FROM stg_fulfillment_costs f JOIN stg_orders o ON f.order_id = o.order_id
WHERE o.order_status = 'cancelled'""")

STAGING_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count({idc}) AS BIGINT) AS staged_rows, "
    f"CAST(count(*) - count({idc}) AS BIGINT) AS dropped_rows, CAST(count(DISTINCT {idc}) AS BIGINT) AS distinct_ids, "
    f"CAST(count({idc}) - count(DISTINCT {idc}) AS BIGINT) AS repeated_id_rows FROM {feed}"
    for feed, idc in (("shop_orders", "order_id"), ("tax_transactions", "tax_transaction_id"),
                      ("fulfillment_costs", "fulfillment_id"), ("refunds", "refund_id")))

MISSING_ORDER_DATES_SQL = with_models("""
SELECT CAST(d AS DATE) AS order_date, dayname(CAST(d AS DATE)) AS weekday
FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM stg_orders) s,
     LATERAL (SELECT unnest(generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS d)
WHERE s.lo IS NOT NULL
  AND CAST(d AS DATE) NOT IN (SELECT order_date FROM stg_orders WHERE order_date IS NOT NULL)""")

LATE_ARRIVALS_BY_FEED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, CAST(date_trunc('month', {dc}) AS DATE) AS business_month, "
    f"CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) FILTER (WHERE epoch_us(received_at) - CAST(date_diff('day', DATE '1970-01-01', {dc}) AS BIGINT) * 86400000000 > 7 * 86400000000) AS BIGINT) AS late_rows, "
    f"CAST(floor(max(epoch_us(received_at) - CAST(date_diff('day', DATE '1970-01-01', {dc}) AS BIGINT) * 86400000000) / 86400000000) AS INTEGER) AS max_delay_days "
    f"FROM {feed} WHERE {dc} IS NOT NULL GROUP BY 1, 2"
    for feed, dc in (("shop_orders", "order_date"), ("tax_transactions", "transaction_date"),
                     ("fulfillment_costs", "fulfillment_date"), ("refunds", "refund_date")))

ORDER_STATUS_MIX_SQL = with_models("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, order_status,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       coalesce(order_status IN ('completed', 'refunded', 'cancelled'), false) AS expected
FROM stg_orders GROUP BY 1, 2""")
