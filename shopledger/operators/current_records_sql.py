"""DuckDB SQL stating the reports on the latest version of each record."""

from __future__ import annotations

from shopledger.plans.incremental_sql import CURRENT_ORDERS_SQL

M = "DECIMAL(18,2)"


def _latest(feed: str, record_id: str, columns: str, where: str = "true") -> str:
    """The row of ``feed`` received last per id, ties by all columns (``columns``, in table order)."""
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in columns.split())
    return (f"(SELECT * FROM {feed} WHERE {record_id} IS NOT NULL AND {where} "
            f"QUALIFY row_number() OVER (PARTITION BY {record_id} ORDER BY received_at DESC NULLS LAST, {ties}) = 1)")


REFUND_COLUMNS = "order_id refund_date refund_amount refund_reason currency refund_note"
REFUNDS = _latest("refunds", "refund_id", REFUND_COLUMNS)
SHIPMENTS = _latest("fulfillment_costs", "fulfillment_id", "order_id fulfillment_date warehouse_cost shipping_cost "
                    "customs_clearance_cost total_fulfillment_cost")
TAX_LINES = _latest("tax_transactions", "tax_transaction_id", "order_id transaction_date destination_country tax_type "
                    "taxable_amount tax_rate tax_amount currency")

REFUND_STATUS_MISMATCH_SQL = f"""
WITH o AS ({CURRENT_ORDERS_SQL}),
j AS (
  SELECT o.order_id, any_value(o.order_status) AS order_status, count(r.refund_id) AS refund_count,
         CAST(coalesce(sum(CAST(r.refund_amount AS {M})), 0) AS {M}) AS refunded_amount,
         CAST(any_value(gross_sale_amount - discount_amount + shipping_fee) AS {M}) AS order_value
  FROM o LEFT JOIN {REFUNDS} r ON r.order_id = o.order_id GROUP BY o.order_id)
SELECT order_id, CASE WHEN refund_count = 0 THEN 'refund_missing' ELSE 'sale_not_reversed' END AS issue,
       order_status, refund_count, refunded_amount, order_value
FROM j WHERE CASE WHEN refund_count = 0 THEN order_status = 'refunded'
                  ELSE order_status IS NULL OR order_status NOT IN ('refunded', 'cancelled') END"""

CUSTOMS_COST_BY_COUNTRY_SQL = f"""
WITH o AS ({CURRENT_ORDERS_SQL}),
j AS (
  SELECT CAST(date_trunc('month', f.fulfillment_date) AS DATE) AS fulfillment_month, o.destination_country, o.order_id,
         CAST(f.customs_clearance_cost AS {M}) AS cost, gross_sale_amount - discount_amount AS value
  FROM {SHIPMENTS} f JOIN o ON f.order_id = o.order_id),
c AS (SELECT fulfillment_month, destination_country, count(DISTINCT order_id) AS orders, CAST(sum(cost) AS {M}) AS customs_cost
      FROM j GROUP BY ALL),
v AS (SELECT fulfillment_month, destination_country, CAST(sum(value) AS {M}) AS shipped_value
      FROM (SELECT DISTINCT fulfillment_month, destination_country, order_id, value FROM j) GROUP BY ALL)
SELECT c.*, v.shipped_value,
       CASE WHEN shipped_value <> 0 THEN CAST(sign(customs_cost) * sign(shipped_value)
         * ((abs(CAST(customs_cost * 100 AS HUGEINT)) * 20000 + abs(CAST(shipped_value * 100 AS HUGEINT)))
            // (2 * abs(CAST(shipped_value * 100 AS HUGEINT)))) AS {M}) / 100 END::{M} AS customs_pct
FROM c JOIN v ON c.fulfillment_month IS NOT DISTINCT FROM v.fulfillment_month
             AND c.destination_country IS NOT DISTINCT FROM v.destination_country"""

FULFILLMENT_LAG_SQL = f"""
WITH o AS ({CURRENT_ORDERS_SQL})
SELECT CAST(date_trunc('month', f.fulfillment_date) AS DATE) AS fulfillment_month, o.destination_country,
       count(*) AS shipments,
       list_sort(list(f.fulfillment_date - o.order_date))[(count(*) + 1) // 2]::INTEGER AS median_lag_days,
       count(*) FILTER (f.fulfillment_date - o.order_date > 3) AS late_shipments
FROM {SHIPMENTS} f JOIN o ON f.order_id = o.order_id
WHERE f.fulfillment_date IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY 1, 2"""

MONTHLY_INCOME_STATEMENT_SQL = f"""
WITH o AS (SELECT * FROM ({CURRENT_ORDERS_SQL}) WHERE order_status IS DISTINCT FROM 'cancelled'),
booked AS (
  SELECT order_date AS d, currency, gross_sale_amount AS s, discount_amount AS di, shipping_fee AS sh,
         channel_fee AS c, 0 AS t, 0 AS f, 0 AS r FROM o
  UNION ALL SELECT transaction_date, o.currency, 0, 0, 0, 0, CAST(tax_amount AS {M}), 0, 0
  FROM {TAX_LINES} x JOIN o ON x.order_id = o.order_id
  UNION ALL SELECT fulfillment_date, o.currency, 0, 0, 0, 0, 0, CAST(total_fulfillment_cost AS {M}), 0
  FROM {SHIPMENTS} x JOIN o ON x.order_id = o.order_id
  UNION ALL SELECT refund_date, o.currency, 0, 0, 0, 0, 0, 0, CAST(refund_amount AS {M})
  FROM {REFUNDS} x JOIN o ON x.order_id = o.order_id),
summed AS (
  SELECT CAST(date_trunc('month', d) AS DATE) AS month, currency, coalesce(sum(s), 0) AS sales,
         coalesce(sum(di), 0) AS discounts, coalesce(sum(sh), 0) AS shipping, coalesce(sum(c), 0) AS channel_fees,
         coalesce(sum(t), 0) AS taxes, coalesce(sum(f), 0) AS fulfillment, coalesce(sum(r), 0) AS refunds
  FROM booked GROUP BY 1, 2)
SELECT *, sales - discounts + shipping - channel_fees - taxes - fulfillment - refunds AS net_income FROM summed"""

# Growth to come is a product over the ages ahead, so each month climbs the ladder age by age.
REFUND_RESERVE_SQL = f"""
WITH RECURSIVE o AS ({CURRENT_ORDERS_SQL.replace("order_id IS NOT NULL", "order_id IS NOT NULL AND received_at < '2025-01-01 00:00:00+00'")}),
paid AS (
  SELECT r.currency, CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
         datediff('month', o.order_date, r.refund_date) AS age, CAST(r.refund_amount AS {M}) AS amount
  FROM {_latest("refunds", "refund_id", REFUND_COLUMNS, "received_at < '2025-01-01 00:00:00+00'")} r
  JOIN o ON r.order_id = o.order_id
  WHERE r.refund_amount IS NOT NULL AND r.refund_date < DATE '2025-01-01' AND o.order_date IS NOT NULL
    AND datediff('month', o.order_date, r.refund_date) >= 0),
months AS (
  SELECT currency, order_month, datediff('month', order_month, DATE '2024-12-01') AS reached, sum(amount) AS refunded
  FROM paid GROUP BY ALL),
grid AS (
  SELECT m.currency, m.order_month, reached, a.age,
         (SELECT coalesce(sum(amount), 0) FROM paid p WHERE p.currency IS NOT DISTINCT FROM m.currency
            AND p.order_month = m.order_month AND p.age <= a.age) AS c
  FROM months m, (SELECT unnest(range(0, 1200)) AS age) a WHERE a.age <= m.reached),
growth AS (
  SELECT g.currency, g.age, CASE WHEN sum(g.c) = 0 THEN 1 ELSE CAST(sum(n.c) AS DOUBLE) / CAST(sum(g.c) AS DOUBLE) END AS f
  FROM grid g JOIN grid n ON g.currency IS NOT DISTINCT FROM n.currency AND g.order_month = n.order_month AND n.age = g.age + 1
  GROUP BY ALL),
climb AS (
  SELECT currency, order_month, refunded, reached AS age, CAST(refunded AS DOUBLE) AS expected FROM months
  UNION ALL
  SELECT c.currency, c.order_month, c.refunded, c.age + 1, c.expected * g.f
  FROM climb c JOIN growth g ON c.currency IS NOT DISTINCT FROM g.currency AND c.age = g.age)
SELECT currency, order_month, CAST(refunded AS {M}) AS refunded, expected, expected - CAST(refunded AS DOUBLE) AS reserve
FROM climb QUALIFY row_number() OVER (PARTITION BY currency, order_month ORDER BY age DESC) = 1"""
