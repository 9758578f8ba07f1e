"""DuckDB SQL stating what the feed-deriving business rules return."""

from __future__ import annotations

from shopledger.operators.staging_sql import with_models

M = "DECIMAL(18,2)"
R = "DECIMAL(9,6)"

ASSIGN_CURRENCY_SQL = with_models("""
SELECT o.order_id, o.destination_country, o.currency AS feed_currency, c.currency AS assigned_currency
FROM stg_orders o LEFT JOIN country_tax_rates c ON o.destination_country = c.destination_country""")

PRICE_ORDERS_SQL = with_models(f"""
SELECT order_id, channel, gross_sale_amount, discount_rate, discount_amount,
       CAST(gross_sale_amount - discount_amount AS {M}) AS net_sale_amount, fee_rate,
       CAST(round(CAST(gross_sale_amount - discount_amount AS {M}) * fee_rate, 2) AS {M}) AS channel_fee
FROM (SELECT o.order_id, o.channel, o.gross_sale_amount, CAST(t.discount_rate AS {R}) AS discount_rate,
             CAST(round(o.gross_sale_amount * CAST(t.discount_rate AS {R}), 2) AS {M}) AS discount_amount,
             CAST(f.fee_rate AS {R}) AS fee_rate
      FROM stg_orders o LEFT JOIN order_terms t ON o.order_id = t.order_id
      LEFT JOIN channel_fee_rates f ON o.channel = f.channel)""")

_TAX_LINE = """'{prefix}' || o.order_id AS tax_transaction_id, o.order_id, o.order_date AS transaction_date,
       o.destination_country, '{kind}' AS tax_type, o.net_sale_amount AS taxable_amount,
       CAST({rate} AS DECIMAL(9,6)) AS tax_rate,
       CAST(round(o.net_sale_amount * CAST({rate} AS DECIMAL(9,6)), 2) AS DECIMAL(18,2)) AS tax_amount, o.currency"""

ASSESS_VAT_SQL = with_models(f"""
SELECT {_TAX_LINE.format(prefix='TAX-', kind='VAT', rate='c.vat_rate')}
FROM stg_orders o LEFT JOIN country_tax_rates c ON o.destination_country = c.destination_country
WHERE o.order_status IS DISTINCT FROM 'cancelled'""")

ASSESS_DUTY_SQL = with_models(f"""
SELECT {_TAX_LINE.format(prefix='DUTY-', kind='DUTY', rate='t.duty_rate')}
FROM stg_orders o JOIN order_terms t ON o.order_id = t.order_id
WHERE o.order_status IS DISTINCT FROM 'cancelled' AND o.destination_country IS DISTINCT FROM 'US'
  AND CAST(t.duty_rate AS DECIMAL(9,6)) > 0""")

DERIVED_TAX_FEED_SQL = with_models(f"""
SELECT {_TAX_LINE.format(prefix='TAX-', kind='VAT', rate='c.vat_rate')}
FROM stg_orders o LEFT JOIN country_tax_rates c ON o.destination_country = c.destination_country
WHERE o.order_status IS DISTINCT FROM 'cancelled'
UNION ALL
SELECT {_TAX_LINE.format(prefix='DUTY-', kind='DUTY', rate='t.duty_rate')}
FROM stg_orders o JOIN order_terms t ON o.order_id = t.order_id
WHERE o.order_status IS DISTINCT FROM 'cancelled' AND o.destination_country IS DISTINCT FROM 'US'
  AND CAST(t.duty_rate AS DECIMAL(9,6)) > 0""")

COST_FULFILLMENT_SQL = with_models(f"""
SELECT 'FUL-' || order_id AS fulfillment_id, order_id, fulfillment_date, warehouse_cost, shipping_cost,
       customs_clearance_cost,
       CAST(warehouse_cost + shipping_cost + customs_clearance_cost AS {M}) AS total_fulfillment_cost
FROM (SELECT o.order_id, CAST(o.order_date + t.fulfillment_lag_days AS DATE) AS fulfillment_date,
             CAST(t.warehouse_cost AS {M}) AS warehouse_cost,
             CAST(round(o.shipping_fee * CAST(t.shipping_multiplier AS {R}), 2) AS {M}) AS shipping_cost,
             CAST(CASE WHEN o.destination_country = 'US' THEN 0 ELSE CAST(t.customs_clearance_cost AS {M}) END AS {M})
                 AS customs_clearance_cost
      FROM stg_orders o JOIN order_terms t ON o.order_id = t.order_id
      WHERE o.order_status = 'completed')""")

DERIVE_REFUNDS_SQL = with_models(f"""
SELECT 'REF-' || o.order_id AS refund_id, o.order_id,
       CAST(o.order_date + t.refund_lag_days AS DATE) AS refund_date,
       CAST(o.gross_sale_amount - o.discount_amount + o.shipping_fee AS {M}) AS refund_amount,
       t.refund_reason, o.currency
FROM stg_orders o JOIN order_terms t ON o.order_id = t.order_id
WHERE o.order_status = 'refunded'""")
