"""DuckDB SQL stating what the data tests return (see :mod:`staging_sql` for the models)."""

from __future__ import annotations

from shopledger.operators.staging_sql import with_models

NOT_NULL_COLUMNS = [
    ("stg_orders", "order_id"), ("stg_orders", "order_date"), ("stg_orders", "gross_sale_amount"),
    ("stg_tax_transactions", "tax_transaction_id"), ("stg_tax_transactions", "order_id"),
    ("stg_tax_transactions", "tax_amount"), ("stg_fulfillment_costs", "fulfillment_id"),
    ("stg_fulfillment_costs", "order_id"), ("stg_refunds", "refund_id"), ("stg_refunds", "order_id"),
    ("int_order_revenue", "order_id"), ("int_order_revenue", "net_revenue"),
    ("fct_revenue_daily", "total_orders"), ("fct_revenue_daily", "total_net_revenue"),
    ("fct_tax_filing_summary", "tax_month"), ("fct_tax_filing_summary", "total_tax_collected"),
]

NULL_REQUIRED_FIELDS_SQL = with_models("\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows FROM {m}"
    for m, c in NOT_NULL_COLUMNS))


def _dupes(model: str, col: str) -> str:
    return with_models(f"SELECT {col}, CAST(count(*) AS BIGINT) AS row_count FROM {model} "
                       f"WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1")


DUPLICATE_ORDER_IDS_SQL = _dupes("stg_orders", "order_id")
DUPLICATE_TAX_TRANSACTION_IDS_SQL = _dupes("stg_tax_transactions", "tax_transaction_id")
DUPLICATE_FULFILLMENT_IDS_SQL = _dupes("stg_fulfillment_costs", "fulfillment_id")
DUPLICATE_REFUND_IDS_SQL = _dupes("stg_refunds", "refund_id")
DUPLICATE_ORDER_REVENUE_ROWS_SQL = _dupes("int_order_revenue", "order_id")

INVALID_ORDER_STATUS_SQL = with_models(
    "SELECT order_status, CAST(count(*) AS BIGINT) AS row_count FROM stg_orders "
    "WHERE order_status IS NOT NULL AND order_status NOT IN ('completed', 'refunded', 'cancelled') "
    "GROUP BY order_status")

INVALID_TAX_TYPE_SQL = with_models(
    "SELECT tax_type, CAST(count(*) AS BIGINT) AS row_count FROM stg_tax_transactions "
    "WHERE tax_type IS NOT NULL AND tax_type NOT IN ('VAT', 'DUTY') GROUP BY tax_type")

NEGATIVE_GROSS_ORDERS_SQL = with_models(
    "SELECT order_id, order_date, channel, order_status, gross_sale_amount FROM stg_orders "
    "WHERE gross_sale_amount < 0")

NEGATIVE_TAX_AMOUNTS_SQL = with_models(
    "SELECT tax_transaction_id, order_id, transaction_date, tax_type, tax_amount "
    "FROM stg_tax_transactions WHERE tax_amount < 0")


def _orphans(model: str, cols: str) -> str:
    return with_models(f"SELECT {cols} FROM {model} c WHERE c.order_id IS NOT NULL AND NOT EXISTS "
                       f"(SELECT 1 FROM stg_orders o WHERE o.order_id = c.order_id)")


ORPHAN_TAX_TRANSACTIONS_SQL = _orphans("stg_tax_transactions", "tax_transaction_id, order_id, tax_type, tax_amount")
ORPHAN_FULFILLMENT_COSTS_SQL = _orphans("stg_fulfillment_costs",
                                        "fulfillment_id, order_id, fulfillment_date, total_fulfillment_cost")
ORPHAN_REFUNDS_SQL = _orphans("stg_refunds", "refund_id, order_id, refund_date, refund_amount")

DAILY_MART_KEY_DUPLICATES_SQL = with_models(
    "SELECT order_date, channel, destination_country, CAST(count(*) AS BIGINT) AS row_count "
    "FROM fct_revenue_daily GROUP BY order_date, channel, destination_country HAVING count(*) > 1")

LINEITEM_KEY_DUPLICATES_SQL = (
    "SELECT l_orderkey, l_linenumber, CAST(count(*) AS BIGINT) AS row_count FROM lineitem "
    "GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1")

REVENUE_RECONCILIATION_SQL = with_models("""
SELECT order_id, net_revenue, gross_revenue, channel_fee, total_tax_amount, fulfillment_cost, order_status,
       calculated_net_revenue, revenue_difference
FROM (
    SELECT *, CAST(gross_revenue - channel_fee - total_tax_amount - fulfillment_cost AS DECIMAL(18,2)) AS calculated_net_revenue,
           CAST(abs(net_revenue - CAST(gross_revenue - channel_fee - total_tax_amount - fulfillment_cost AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue_difference
    FROM int_order_revenue WHERE order_status = 'completed'
) WHERE revenue_difference > 0.02""")


def _count_violations(model: str, test: str, column: str) -> str:
    if test == "not_null":
        return f"SELECT count(*) FROM {model} WHERE {column} IS NULL"
    if test == "unique":
        return (f"SELECT count(*) FROM (SELECT {column} FROM {model} WHERE {column} IS NOT NULL "
                f"GROUP BY {column} HAVING count(*) > 1)")
    if test == "accepted_values":
        allowed = "'completed', 'refunded', 'cancelled'" if column == "order_status" else "'VAT', 'DUTY'"
        return (f"SELECT count(DISTINCT {column}) FROM {model} "
                f"WHERE {column} IS NOT NULL AND {column} NOT IN ({allowed})")
    if test == "accepted_range":
        return f"SELECT count(*) FROM {model} WHERE {column} < 0"
    if test == "relationships":
        return (f"SELECT count(*) FROM {model} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM stg_orders o WHERE o.order_id = c.{column})")
    if test == "unique_combination":
        return (f"SELECT count(*) FROM (SELECT 1 FROM {model} GROUP BY {column} HAVING count(*) > 1)")
    if test == "revenue_reconciliation":
        return ("SELECT count(*) FROM int_order_revenue WHERE order_status = 'completed' AND "
                "abs(net_revenue - (gross_revenue - channel_fee - total_tax_amount - fulfillment_cost)) > 0.02")
    raise ValueError(test)


# The declared data tests: model, test and column, in the order they run.
DECLARED_TESTS = [
    ("stg_orders", "not_null", "order_id"), ("stg_orders", "not_null", "order_date"),
    ("stg_orders", "not_null", "gross_sale_amount"), ("stg_orders", "unique", "order_id"),
    ("stg_orders", "accepted_range", "gross_sale_amount"), ("stg_orders", "accepted_values", "order_status"),
    ("stg_tax_transactions", "not_null", "tax_transaction_id"), ("stg_tax_transactions", "not_null", "order_id"),
    ("stg_tax_transactions", "not_null", "tax_amount"), ("stg_tax_transactions", "unique", "tax_transaction_id"),
    ("stg_tax_transactions", "relationships", "order_id"), ("stg_tax_transactions", "accepted_range", "tax_amount"),
    ("stg_tax_transactions", "accepted_values", "tax_type"),
    ("stg_fulfillment_costs", "not_null", "fulfillment_id"), ("stg_fulfillment_costs", "not_null", "order_id"),
    ("stg_fulfillment_costs", "unique", "fulfillment_id"), ("stg_fulfillment_costs", "relationships", "order_id"),
    ("stg_refunds", "not_null", "refund_id"), ("stg_refunds", "not_null", "order_id"),
    ("stg_refunds", "unique", "refund_id"),
    ("int_order_revenue", "not_null", "order_id"), ("int_order_revenue", "not_null", "net_revenue"),
    ("int_order_revenue", "unique", "order_id"), ("int_order_revenue", "revenue_reconciliation", "net_revenue"),
    ("fct_revenue_daily", "not_null", "total_orders"), ("fct_revenue_daily", "not_null", "total_net_revenue"),
    ("fct_revenue_daily", "accepted_range", "total_orders"),
    ("fct_revenue_daily", "unique_combination", "order_date,channel,destination_country"),
    ("fct_tax_filing_summary", "not_null", "tax_month"),
    ("fct_tax_filing_summary", "not_null", "total_tax_collected"),
    ("fct_tax_filing_summary", "accepted_range", "total_tax_collected"),
]

DATA_TEST_RESULTS_SQL = with_models("\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{t}' AS test, '{c}' AS column_name, CAST(({_count_violations(m, t, c)}) AS BIGINT) AS violation_count, "
    f"CASE WHEN ({_count_violations(m, t, c)}) = 0 THEN 'pass' ELSE 'warn' END AS status"
    for m, t, c in DECLARED_TESTS))
