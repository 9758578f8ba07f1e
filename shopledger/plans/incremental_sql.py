"""DuckDB SQL stating the current-state order table, late-row restatements and arrivals."""

from __future__ import annotations

from shopledger.operators.staging_sql import with_models

M = "DECIMAL(18,2)"

CURRENT_ORDERS_SQL = f"""
SELECT order_id, order_date, channel, destination_country, currency, gross_sale_amount, discount_amount,
       shipping_fee, channel_fee, order_status, received_at
FROM (SELECT DISTINCT order_id, order_date, channel, destination_country, currency,
             CAST(gross_sale_amount AS {M}) AS gross_sale_amount, CAST(discount_amount AS {M}) AS discount_amount,
             CAST(shipping_fee AS {M}) AS shipping_fee, CAST(channel_fee AS {M}) AS channel_fee,
             order_status, received_at
      FROM shop_orders WHERE order_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY received_at DESC, order_status DESC NULLS LAST,
                                    gross_sale_amount DESC NULLS LAST, order_date DESC NULLS LAST,
                                    channel DESC NULLS LAST, destination_country DESC NULLS LAST,
                                    currency DESC NULLS LAST, discount_amount DESC NULLS LAST,
                                    shipping_fee DESC NULLS LAST, channel_fee DESC NULLS LAST) = 1"""


def _daily_as_of(cutoff_filter: str) -> str:
    """The daily mart over feed rows passing ``cutoff_filter`` (a predicate on received_at)."""
    from shopledger.operators import staging_sql as s
    ctes = s.MODEL_CTES
    for feed in ("shop_orders", "tax_transactions", "fulfillment_costs", "refunds"):
        ctes = ctes.replace(f"FROM {feed} WHERE", f"FROM (SELECT * FROM {feed} WHERE {cutoff_filter}) WHERE")
    return ctes


def late_row_restatements_sql(cutoff: str = "2025-01-01 00:00:00") -> str:
    """Statement for the restatement report at a given cutoff (UTC)."""
    as_of = _daily_as_of(f"received_at IS NULL OR received_at <= TIMESTAMPTZ '{cutoff}+00'")
    now = _daily_as_of("true")
    return f"""
WITH a AS (WITH {as_of} SELECT order_date, channel, destination_country, total_orders, total_net_revenue, total_refunds FROM fct_revenue_daily),
     n AS (WITH {now} SELECT order_date, channel, destination_country, total_orders, total_net_revenue, total_refunds FROM fct_revenue_daily)
SELECT coalesce(a.order_date, n.order_date) AS order_date,
       CASE WHEN a.total_orders IS NOT NULL THEN a.channel ELSE n.channel END AS channel,
       CASE WHEN a.total_orders IS NOT NULL THEN a.destination_country ELSE n.destination_country END AS destination_country,
       a.total_orders AS total_orders_as_of, n.total_orders AS total_orders_now,
       a.total_net_revenue AS net_revenue_as_of, n.total_net_revenue AS net_revenue_now,
       a.total_refunds AS refunds_as_of, n.total_refunds AS refunds_now
FROM a FULL OUTER JOIN n
  ON a.order_date IS NOT DISTINCT FROM n.order_date AND a.channel IS NOT DISTINCT FROM n.channel
 AND a.destination_country IS NOT DISTINCT FROM n.destination_country
WHERE a.total_orders IS DISTINCT FROM n.total_orders
   OR a.total_net_revenue IS DISTINCT FROM n.total_net_revenue
   OR a.total_refunds IS DISTINCT FROM n.total_refunds"""


LATE_ROW_RESTATEMENTS_SQL = late_row_restatements_sql()

HOURLY_FEED_ARRIVALS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, CAST(date_trunc('hour', received_at) AS TIMESTAMP) AS arrival_hour, "
    f"CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) FILTER (WHERE {dc} IS NOT NULL AND date_diff('day', {dc}, CAST(received_at AS DATE)) > 7) AS BIGINT) AS late_rows "
    f"FROM {feed} GROUP BY 1, 2"
    for feed, dc in (("shop_orders", "order_date"), ("tax_transactions", "transaction_date"),
                     ("fulfillment_costs", "fulfillment_date"), ("refunds", "refund_date")))

__all__ = ["CURRENT_ORDERS_SQL", "LATE_ROW_RESTATEMENTS_SQL", "HOURLY_FEED_ARRIVALS_SQL",
           "late_row_restatements_sql", "with_models"]
