"""DuckDB SQL stating the monitor metrics that have no free-text column."""

from __future__ import annotations

from shopledger.operators.staging_sql import with_models

VOLUME_ANOMALIES_SQL = with_models("""
SELECT order_date, daily_orders, avg_orders_7d,
       CASE WHEN daily_orders < avg_orders_7d * 0.2 THEN 'severe_drop'
            WHEN daily_orders > avg_orders_7d * 5.0 THEN 'severe_spike'
            ELSE 'normal' END AS anomaly_type
FROM (SELECT order_date, daily_orders,
             avg(CAST(daily_orders AS DOUBLE)) OVER (ORDER BY order_date ASC NULLS LAST
                                                     ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS avg_orders_7d
      FROM (SELECT order_date, CAST(SUM(total_orders) AS BIGINT) AS daily_orders
            FROM fct_revenue_daily GROUP BY order_date))
WHERE avg_orders_7d > 0""")
