"""DuckDB SQL stating what staging and the revenue models return, over the raw feed tables.

These statements are an independent second implementation used by the tests: they run
in DuckDB over views named like the feeds (``shop_orders``, ``tax_transactions``, ...).
DuckDB divides decimals as doubles, so every rounded ratio or mean here is computed by
exact integer division rounded half away from zero (:func:`div_half_up`).
"""

from __future__ import annotations


def div_half_up(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half away from zero; NULL when ``den`` is 0 or NULL."""
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // (2 * abs({den}))) END)")


def cents(x: str) -> str:
    """A money expression as an integer number of cents."""
    return f"CAST(({x}) * 100 AS HUGEINT)"


def scaled(k: str, places: int, ptype: str = "DECIMAL(18,2)") -> str:
    """An integer count of 10^-places units as a decimal."""
    unit = "0." + "0" * (places - 1) + "1"
    return f"CAST(CAST({k} AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL({places + 1},{places})) AS {ptype})"


def pct_sql(num: str, den: str, places: int = 2) -> str:
    """``num / den * 100`` of two money values, rounded half away from zero."""
    k = div_half_up(f"{cents(num)} * {10 ** (places + 2)}", cents(den))
    return scaled(k, places)


def ratio_sql(num: str, den: str, places: int, ptype: str) -> str:
    """``num / den`` of two money values rounded half away from zero to ``places``."""
    k = div_half_up(f"{cents(num)} * {10 ** places}", cents(den))
    return scaled(k, places, ptype)


def count_pct_sql(part: str, whole: str) -> str:
    """A percentage of two counts, rounded half away from zero to two places."""
    k = div_half_up(f"CAST({part} AS HUGEINT) * 10000", f"CAST({whole} AS HUGEINT)")
    return scaled(k, 2)


def mean_money_sql(x: str) -> str:
    """Mean of non-NULL money values, rounded half away from zero to cents (aggregate)."""
    return scaled(div_half_up(f"SUM({cents(x)})", f"CAST(COUNT({x}) AS HUGEINT)"), 2)


M = "DECIMAL(18,2)"

STAGED_CTES = f"""
stg_orders AS (
    SELECT order_id, CAST(order_date AS DATE) AS order_date, channel, destination_country, currency,
           CAST(gross_sale_amount AS {M}) AS gross_sale_amount,
           CAST(discount_amount AS {M}) AS discount_amount,
           CAST(shipping_fee AS {M}) AS shipping_fee,
           CAST(channel_fee AS {M}) AS channel_fee,
           order_status,
           CAST(CAST(gross_sale_amount AS {M}) - CAST(discount_amount AS {M}) AS {M}) AS net_sale_amount,
           CASE WHEN CAST(gross_sale_amount AS {M}) < 0 THEN 1 ELSE 0 END AS has_negative_amount_flag,
           received_at
    FROM shop_orders WHERE order_id IS NOT NULL
),
stg_tax_transactions AS (
    SELECT tax_transaction_id, order_id, CAST(transaction_date AS DATE) AS transaction_date,
           destination_country, tax_type, CAST(taxable_amount AS {M}) AS taxable_amount,
           CAST(tax_rate AS DECIMAL(9,6)) AS tax_rate, CAST(tax_amount AS {M}) AS tax_amount, currency
    FROM tax_transactions WHERE tax_transaction_id IS NOT NULL
),
stg_fulfillment_costs AS (
    SELECT fulfillment_id, order_id, CAST(fulfillment_date AS DATE) AS fulfillment_date,
           CAST(warehouse_cost AS {M}) AS warehouse_cost, CAST(shipping_cost AS {M}) AS shipping_cost,
           CAST(customs_clearance_cost AS {M}) AS customs_clearance_cost,
           CAST(total_fulfillment_cost AS {M}) AS total_fulfillment_cost
    FROM fulfillment_costs WHERE fulfillment_id IS NOT NULL
),
stg_refunds AS (
    SELECT refund_id, order_id, CAST(refund_date AS DATE) AS refund_date,
           CAST(refund_amount AS {M}) AS refund_amount, refund_reason, currency
    FROM refunds WHERE refund_id IS NOT NULL
)"""

ORDER_TAX_ROLLUP_CTE = f"""
order_tax_rollup AS (
    SELECT order_id,
           CAST(SUM(CASE WHEN tax_type = 'VAT' THEN tax_amount ELSE 0 END) AS {M}) AS vat_amount,
           CAST(SUM(CASE WHEN tax_type = 'DUTY' THEN tax_amount ELSE 0 END) AS {M}) AS duty_amount,
           CAST(SUM(tax_amount) AS {M}) AS total_tax_amount
    FROM stg_tax_transactions GROUP BY order_id
)"""

ENRICHED_CTE = f"""
enriched_orders AS (
    SELECT o.order_id, o.order_date, o.channel, o.destination_country, o.currency, o.order_status,
           o.gross_sale_amount, o.discount_amount, o.net_sale_amount,
           o.shipping_fee AS shipping_revenue, o.channel_fee,
           CAST(coalesce(t.vat_amount, 0) AS {M}) AS vat_amount,
           CAST(coalesce(t.duty_amount, 0) AS {M}) AS duty_amount,
           CAST(coalesce(t.total_tax_amount, 0) AS {M}) AS total_tax_amount,
           CAST(coalesce(f.total_fulfillment_cost, 0) AS {M}) AS fulfillment_cost,
           CAST(coalesce(r.refund_amount, 0) AS {M}) AS refund_amount
    FROM stg_orders o
    LEFT JOIN order_tax_rollup t ON o.order_id = t.order_id
    LEFT JOIN stg_fulfillment_costs f ON o.order_id = f.order_id
    LEFT JOIN stg_refunds r ON o.order_id = r.order_id
)"""

_SALE = "CAST(net_sale_amount + shipping_revenue AS DECIMAL(18,2))"
_COSTS = "CAST(channel_fee + total_tax_amount + fulfillment_cost AS DECIMAL(18,2))"
_PROFIT = f"CAST({_SALE} - {_COSTS} AS DECIMAL(18,2))"

ORDER_REVENUE_CTE = f"""
int_order_revenue AS (
    SELECT *,
           CAST(CASE WHEN order_status = 'refunded' THEN 0 WHEN order_status = 'cancelled' THEN 0
                     ELSE {_SALE} END AS {M}) AS gross_revenue,
           CAST(CASE WHEN order_status = 'refunded' THEN -(refund_amount + {_COSTS})
                     WHEN order_status = 'cancelled' THEN 0
                     ELSE {_PROFIT} END AS {M}) AS net_revenue,
           CASE WHEN order_status = 'completed' AND net_sale_amount > 0
                THEN {pct_sql(_PROFIT, _SALE)} END AS margin_percentage
    FROM enriched_orders
)"""

REVENUE_DAILY_CTE = f"""
fct_revenue_daily AS (
    SELECT order_date, channel, destination_country,
           CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
           CAST(count(DISTINCT CASE WHEN order_status = 'completed' THEN order_id END) AS BIGINT) AS completed_orders,
           CAST(count(DISTINCT CASE WHEN order_status = 'refunded' THEN order_id END) AS BIGINT) AS refunded_orders,
           CAST(SUM(gross_revenue) AS {M}) AS total_gross_revenue,
           CAST(SUM(net_revenue) AS {M}) AS total_net_revenue,
           CAST(SUM(channel_fee) AS {M}) AS total_channel_fees,
           CAST(SUM(vat_amount) AS {M}) AS total_vat,
           CAST(SUM(duty_amount) AS {M}) AS total_duties,
           CAST(SUM(fulfillment_cost) AS {M}) AS total_fulfillment_cost,
           CAST(SUM(refund_amount) AS {M}) AS total_refunds,
           {mean_money_sql('margin_percentage')} AS avg_margin_percentage,
           {pct_sql('SUM(net_revenue)', 'SUM(gross_revenue)')} AS net_margin_percentage
    FROM int_order_revenue
    GROUP BY order_date, channel, destination_country
)"""

TAX_FILING_CTE = f"""
fct_tax_filing_summary AS (
    SELECT CAST(date_trunc('month', t.transaction_date) AS DATE) AS tax_month,
           t.destination_country, t.tax_type, o.channel,
           CAST(count(DISTINCT t.tax_transaction_id) AS BIGINT) AS tax_transaction_count,
           CAST(count(DISTINCT t.order_id) AS BIGINT) AS unique_order_count,
           CAST(SUM(t.taxable_amount) AS {M}) AS total_taxable_amount,
           {scaled(div_half_up('SUM(CAST(t.tax_rate * 1000000 AS HUGEINT))', '100 * CAST(COUNT(t.tax_rate) AS HUGEINT)'), 4, 'DECIMAL(10,4)')} AS avg_tax_rate,
           CAST(SUM(t.tax_amount) AS {M}) AS total_tax_collected,
           t.currency,
           min(t.transaction_date) AS first_transaction_date,
           max(t.transaction_date) AS last_transaction_date
    FROM stg_tax_transactions t JOIN stg_orders o ON t.order_id = o.order_id
    WHERE o.order_status != 'cancelled'
    GROUP BY ALL
)"""

MODEL_CTES = ",".join([STAGED_CTES, ORDER_TAX_ROLLUP_CTE, ENRICHED_CTE, ORDER_REVENUE_CTE,
                       REVENUE_DAILY_CTE, TAX_FILING_CTE])


def with_models(body: str) -> str:
    """A full statement: the model CTEs, then ``body``."""
    return f"WITH {MODEL_CTES}\n{body}"


ORDER_TAX_ROLLUP_SQL = with_models("SELECT * FROM order_tax_rollup")
ENRICHED_ORDERS_SQL = with_models("SELECT * FROM enriched_orders")
ORDER_REVENUE_SQL = with_models("SELECT * FROM int_order_revenue")
REVENUE_DAILY_SQL = with_models("SELECT * FROM fct_revenue_daily")
TAX_FILING_WITHOUT_CLOCK_SQL = with_models("SELECT * FROM fct_tax_filing_summary")

STAGED_ORDERS_WITHOUT_CLOCK_SQL = with_models("SELECT * EXCLUDE (received_at) FROM stg_orders")
STAGED_TAX_WITHOUT_CLOCK_SQL = with_models("SELECT * FROM stg_tax_transactions")
STAGED_FULFILLMENT_WITHOUT_CLOCK_SQL = with_models("SELECT * FROM stg_fulfillment_costs")
STAGED_REFUNDS_WITHOUT_CLOCK_SQL = with_models("SELECT * FROM stg_refunds")
