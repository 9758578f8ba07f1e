"""DuckDB SQL stating which feed rows are rejected before a build, and the lines of tax audit files."""

from __future__ import annotations

from shopledger.operators.staging_sql import with_models

M = "DECIMAL(18,2)"


def _split(feed: str, record_id: str, failed: str, ties: str) -> str:
    """``feed`` with the tests each row fails (a list) and its place among the sound rows of its id."""
    return f"""(
  SELECT *, row_number() OVER (PARTITION BY {record_id}, len(failed) = 0 ORDER BY received_at DESC NULLS LAST, {ties}) AS place
  FROM (SELECT *, list_sort(list_filter([{failed}], lambda x: x IS NOT NULL)) AS failed FROM {feed}))"""


def _missing(*columns: str) -> str:
    return ", ".join(f"CASE WHEN {c} IS NULL THEN 'not_null {c}' END" for c in columns)


NO_ORDER = "CASE WHEN order_id NOT IN (SELECT order_id FROM accepted) THEN 'relationships order_id' END"

ORDERS = _split("shop_orders", "order_id", _missing("order_id", "order_date", "gross_sale_amount") + f""",
    CASE WHEN CAST(gross_sale_amount AS {M}) < 0 THEN 'accepted_range gross_sale_amount' END,
    CASE WHEN order_status NOT IN ('completed', 'refunded', 'cancelled') THEN 'accepted_values order_status' END""",
                f"order_status DESC NULLS LAST, CAST(gross_sale_amount AS {M}) DESC")
TAX_LINES = _split("tax_transactions", "tax_transaction_id", _missing("tax_transaction_id", "order_id", "tax_amount") + f""",
    {NO_ORDER}, CASE WHEN CAST(tax_amount AS {M}) < 0 THEN 'accepted_range tax_amount' END,
    CASE WHEN tax_type NOT IN ('VAT', 'DUTY') THEN 'accepted_values tax_type' END""", "order_id DESC")
SHIPMENTS = _split("fulfillment_costs", "fulfillment_id", _missing("fulfillment_id", "order_id") + f", {NO_ORDER}",
                   "order_id DESC")
REFUNDS = _split("refunds", "refund_id", _missing("refund_id", "order_id"), "order_id DESC")


def _rejected(feed: str, record_id: str, split: str) -> str:
    return f"""SELECT '{feed}' AS feed, {record_id} AS record_id, order_id, received_at,
       CASE WHEN len(failed) > 0 THEN failed ELSE ['unique {record_id}'] END AS reasons
FROM {split} WHERE len(failed) > 0 OR place > 1"""


QUARANTINED_ROWS_SQL = f"""
WITH accepted AS (SELECT order_id FROM {ORDERS} WHERE len(failed) = 0 AND place = 1)
""" + "\nUNION ALL ".join([
    _rejected("shop_orders", "order_id", ORDERS), _rejected("tax_transactions", "tax_transaction_id", TAX_LINES),
    _rejected("fulfillment_costs", "fulfillment_id", SHIPMENTS), _rejected("refunds", "refund_id", REFUNDS)])

TAX_AUDIT_FILE_SQL = with_models("""
SELECT CAST(date_trunc('month', t.transaction_date) AS DATE) AS tax_month, t.destination_country,
       row_number() OVER (
         PARTITION BY date_trunc('month', t.transaction_date), t.destination_country
         ORDER BY t.transaction_date NULLS FIRST, t.tax_transaction_id NULLS FIRST, t.order_id NULLS FIRST,
           o.channel NULLS FIRST, t.tax_type NULLS FIRST, t.taxable_amount NULLS FIRST, t.tax_rate NULLS FIRST,
           t.tax_amount NULLS FIRST, t.currency NULLS FIRST) AS line_number,
       t.transaction_date, t.tax_transaction_id, t.order_id, o.channel, t.tax_type, t.taxable_amount, t.tax_rate,
       t.tax_amount, t.currency
FROM stg_tax_transactions t JOIN stg_orders o ON t.order_id = o.order_id
WHERE o.order_status != 'cancelled'""")
