"""DuckDB SQL stating order histories, status transitions, tax amendments and freshness."""

from __future__ import annotations

M = "DECIMAL(18,2)"

ORDER_HISTORY_SQL = f"""
WITH typed AS (
  SELECT order_id, order_date, channel, destination_country, currency,
         CAST(gross_sale_amount AS {M}) AS gross_sale_amount, CAST(discount_amount AS {M}) AS discount_amount,
         CAST(shipping_fee AS {M}) AS shipping_fee, CAST(channel_fee AS {M}) AS channel_fee, order_status, received_at
  FROM shop_orders WHERE order_id IS NOT NULL),
one AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY order_id, received_at ORDER BY order_status DESC NULLS LAST,
    gross_sale_amount DESC NULLS LAST, order_date DESC NULLS LAST, channel DESC NULLS LAST,
    destination_country DESC NULLS LAST, currency DESC NULLS LAST, discount_amount DESC NULLS LAST,
    shipping_fee DESC NULLS LAST, channel_fee DESC NULLS LAST) = 1),
changed AS (
  SELECT * FROM one WINDOW o AS (PARTITION BY order_id ORDER BY received_at)
  QUALIFY row_number() OVER o = 1
    OR lag(order_date) OVER o IS DISTINCT FROM order_date OR lag(channel) OVER o IS DISTINCT FROM channel
    OR lag(destination_country) OVER o IS DISTINCT FROM destination_country
    OR lag(currency) OVER o IS DISTINCT FROM currency
    OR lag(gross_sale_amount) OVER o IS DISTINCT FROM gross_sale_amount
    OR lag(discount_amount) OVER o IS DISTINCT FROM discount_amount
    OR lag(shipping_fee) OVER o IS DISTINCT FROM shipping_fee OR lag(channel_fee) OVER o IS DISTINCT FROM channel_fee
    OR lag(order_status) OVER o IS DISTINCT FROM order_status)
SELECT * EXCLUDE received_at, received_at AS valid_from, lead(received_at) OVER o AS valid_to,
       lead(received_at) OVER o IS NULL AS is_current
FROM changed WINDOW o AS (PARTITION BY order_id ORDER BY received_at)"""

ORDER_STATUS_TRANSITIONS_SQL = """
WITH ranked AS (
  SELECT order_id, received_at, order_status,
         row_number() OVER o AS n, lag(order_status) OVER o AS before
  FROM shop_orders WHERE order_id IS NOT NULL
  WINDOW o AS (PARTITION BY order_id ORDER BY received_at, order_status NULLS FIRST)),
steps AS (
  SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY n) AS INTEGER) AS step,
         before AS from_status, order_status AS to_status, received_at
  FROM ranked WHERE n = 1 OR before IS DISTINCT FROM order_status)
SELECT *, count(*) OVER (PARTITION BY step = 1, from_status, to_status) AS transition_count FROM steps"""


def _filed(rows: str, month: str) -> str:
    return f"epoch_us({rows}.received_at) < epoch_us(CAST({month} + INTERVAL 2 MONTH AS TIMESTAMP))"


TAX_FILING_AMENDMENTS_SQL = f"""
WITH pairs AS (
  SELECT date_trunc('month', t.transaction_date) AS m, t.destination_country, t.tax_type, t.currency,
         CAST(t.taxable_amount AS {M}) AS taxable, CAST(t.tax_amount AS {M}) AS tax,
         {_filed('t', "date_trunc('month', t.transaction_date)")}
         AND {_filed('o', "date_trunc('month', t.transaction_date)")} AS filed
  FROM tax_transactions t JOIN shop_orders o USING (order_id)
  WHERE t.tax_transaction_id IS NOT NULL AND t.transaction_date IS NOT NULL AND o.order_status <> 'cancelled'),
sums AS (
  SELECT CAST(m AS DATE) AS tax_month, destination_country, tax_type, currency,
         sum(taxable) FILTER (filed) AS filed_taxable, sum(taxable) AS current_taxable,
         sum(tax) FILTER (filed) AS filed_tax, sum(tax) AS current_tax
  FROM pairs GROUP BY ALL)
SELECT *, coalesce(current_tax, 0) - coalesce(filed_tax, 0) AS tax_change FROM sums
WHERE filed_taxable IS DISTINCT FROM current_taxable OR filed_tax IS DISTINCT FROM current_tax"""

FEED_FRESHNESS_SQL = """
WITH latest AS (
  SELECT 'shop_orders' AS feed, max(received_at) AS seen FROM shop_orders
  UNION ALL SELECT 'tax_transactions', max(received_at) FROM tax_transactions
  UNION ALL SELECT 'fulfillment_costs', max(received_at) FROM fulfillment_costs
  UNION ALL SELECT 'refunds', max(received_at) FROM refunds)
SELECT feed, seen AS latest_received_at,
       ((SELECT max(epoch_us(seen)) FROM latest) - epoch_us(seen)) // 3600000000 AS age_hours,
       coalesce((SELECT max(epoch_us(seen)) FROM latest) - epoch_us(seen) <= 86400000000, false) AS passed
FROM latest"""
