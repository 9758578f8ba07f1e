"""Every query with a DuckDB statement returns exactly the statement's rows.

Runs on the sf0.01 tables and on the small table copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from shopledger import jobs
from shopledger.operators import (
    audits_sql, constraints_sql, current_records_sql, insights_sql, monitor_sql, order_history_sql, rules_sql,
    staging_sql,
)
from shopledger.plans import feed_checks_sql, incremental_sql

CASES = {
    "quarantine_feed_rows": (jobs.quarantine_feed_rows, feed_checks_sql.QUARANTINED_ROWS_SQL),
    "tax_audit_file": (jobs.tax_audit_file, feed_checks_sql.TAX_AUDIT_FILE_SQL),
    "refund_status_mismatch": (jobs.refund_status_mismatch, current_records_sql.REFUND_STATUS_MISMATCH_SQL),
    "customs_cost_by_country": (jobs.customs_cost_by_country, current_records_sql.CUSTOMS_COST_BY_COUNTRY_SQL),
    "fulfillment_lag_distribution": (jobs.fulfillment_lag_distribution, current_records_sql.FULFILLMENT_LAG_SQL),
    "monthly_income_statement": (jobs.monthly_income_statement, current_records_sql.MONTHLY_INCOME_STATEMENT_SQL),
    "refund_reserve": (jobs.refund_reserve, current_records_sql.REFUND_RESERVE_SQL),
    "build_marts_from_csv": (jobs.build_marts_from_csv, staging_sql.REVENUE_DAILY_SQL),
    "snapshot_orders": (jobs.snapshot_orders, order_history_sql.ORDER_HISTORY_SQL),
    "order_status_transitions": (jobs.order_status_transitions, order_history_sql.ORDER_STATUS_TRANSITIONS_SQL),
    "tax_filing_amendments": (jobs.tax_filing_amendments, order_history_sql.TAX_FILING_AMENDMENTS_SQL),
    "monitor_freshness": (jobs.monitor_freshness, order_history_sql.FEED_FRESHNESS_SQL),
    "order_tax_rollup": (jobs.order_tax_rollup, staging_sql.ORDER_TAX_ROLLUP_SQL),
    "enrich_orders": (jobs.enrich_orders, staging_sql.ENRICHED_ORDERS_SQL),
    "order_revenue": (jobs.order_revenue, staging_sql.ORDER_REVENUE_SQL),
    "revenue_daily": (jobs.revenue_daily, staging_sql.REVENUE_DAILY_SQL),
    "null_required_fields": (jobs.null_required_fields, constraints_sql.NULL_REQUIRED_FIELDS_SQL),
    "duplicate_order_ids": (jobs.duplicate_order_ids, constraints_sql.DUPLICATE_ORDER_IDS_SQL),
    "duplicate_tax_transaction_ids": (jobs.duplicate_tax_transaction_ids,
                                      constraints_sql.DUPLICATE_TAX_TRANSACTION_IDS_SQL),
    "duplicate_fulfillment_ids": (jobs.duplicate_fulfillment_ids, constraints_sql.DUPLICATE_FULFILLMENT_IDS_SQL),
    "duplicate_refund_ids": (jobs.duplicate_refund_ids, constraints_sql.DUPLICATE_REFUND_IDS_SQL),
    "duplicate_order_revenue_rows": (jobs.duplicate_order_revenue_rows,
                                     constraints_sql.DUPLICATE_ORDER_REVENUE_ROWS_SQL),
    "invalid_order_status": (jobs.invalid_order_status, constraints_sql.INVALID_ORDER_STATUS_SQL),
    "invalid_tax_type": (jobs.invalid_tax_type, constraints_sql.INVALID_TAX_TYPE_SQL),
    "negative_gross_orders": (jobs.negative_gross_orders, constraints_sql.NEGATIVE_GROSS_ORDERS_SQL),
    "negative_tax_amounts": (jobs.negative_tax_amounts, constraints_sql.NEGATIVE_TAX_AMOUNTS_SQL),
    "orphan_tax_transactions": (jobs.orphan_tax_transactions, constraints_sql.ORPHAN_TAX_TRANSACTIONS_SQL),
    "orphan_fulfillment_costs": (jobs.orphan_fulfillment_costs, constraints_sql.ORPHAN_FULFILLMENT_COSTS_SQL),
    "orphan_refunds": (jobs.orphan_refunds, constraints_sql.ORPHAN_REFUNDS_SQL),
    "daily_mart_key_duplicates": (jobs.daily_mart_key_duplicates, constraints_sql.DAILY_MART_KEY_DUPLICATES_SQL),
    "lineitem_key_duplicates": (jobs.lineitem_key_duplicates, constraints_sql.LINEITEM_KEY_DUPLICATES_SQL),
    "revenue_reconciliation": (jobs.revenue_reconciliation, constraints_sql.REVENUE_RECONCILIATION_SQL),
    "fulfillment_total_mismatch": (jobs.fulfillment_total_mismatch, audits_sql.FULFILLMENT_TOTAL_MISMATCH_SQL),
    "tax_amount_mismatch": (jobs.tax_amount_mismatch, audits_sql.TAX_AMOUNT_MISMATCH_SQL),
    "over_refunded_orders": (jobs.over_refunded_orders, audits_sql.OVER_REFUNDED_ORDERS_SQL),
    "currency_country_mismatch": (jobs.currency_country_mismatch, audits_sql.CURRENCY_COUNTRY_MISMATCH_SQL),
    "channel_fee_audit": (jobs.channel_fee_audit, audits_sql.CHANNEL_FEE_AUDIT_SQL),
    "vat_rate_audit": (jobs.vat_rate_audit, audits_sql.VAT_RATE_AUDIT_SQL),
    "completed_orders_without_fulfillment": (jobs.completed_orders_without_fulfillment,
                                             audits_sql.COMPLETED_ORDERS_WITHOUT_FULFILLMENT_SQL),
    "fulfilled_cancelled_orders": (jobs.fulfilled_cancelled_orders, audits_sql.FULFILLED_CANCELLED_ORDERS_SQL),
    "staging_row_counts": (jobs.staging_row_counts, audits_sql.STAGING_ROW_COUNTS_SQL),
    "missing_order_dates": (jobs.missing_order_dates, audits_sql.MISSING_ORDER_DATES_SQL),
    "late_arrivals_by_feed": (jobs.late_arrivals_by_feed, audits_sql.LATE_ARRIVALS_BY_FEED_SQL),
    "order_status_mix": (jobs.order_status_mix, audits_sql.ORDER_STATUS_MIX_SQL),
    "channel_revenue_trend": (jobs.channel_revenue_trend, insights_sql.CHANNEL_REVENUE_TREND_SQL),
    "monthly_tax_liability": (jobs.monthly_tax_liability, insights_sql.MONTHLY_TAX_LIABILITY_SQL),
    "channel_profitability": (jobs.channel_profitability, insights_sql.CHANNEL_PROFITABILITY_SQL),
    "channel_currency_profitability": (jobs.channel_currency_profitability,
                                       insights_sql.CHANNEL_CURRENCY_PROFITABILITY_SQL),
    "refund_reason_summary": (jobs.refund_reason_summary, insights_sql.REFUND_REASON_SUMMARY_SQL),
    "refund_rate_by_channel": (jobs.refund_rate_by_channel, insights_sql.REFUND_RATE_BY_CHANNEL_SQL),
    "fulfillment_cost_monthly": (jobs.fulfillment_cost_monthly, insights_sql.FULFILLMENT_COST_MONTHLY_SQL),
    "top_loss_orders": (jobs.top_loss_orders, insights_sql.TOP_LOSS_ORDERS_SQL),
    "country_monthly_revenue": (jobs.country_monthly_revenue, insights_sql.COUNTRY_MONTHLY_REVENUE_SQL),
    "revenue_rolling_7d": (jobs.revenue_rolling_7d, insights_sql.REVENUE_ROLLING_7D_SQL),
    "month_over_month_revenue": (jobs.month_over_month_revenue, insights_sql.MONTH_OVER_MONTH_REVENUE_SQL),
    "month_to_date_revenue": (jobs.month_to_date_revenue, insights_sql.MONTH_TO_DATE_REVENUE_SQL),
    "channel_share_daily": (jobs.channel_share_daily, insights_sql.CHANNEL_SHARE_DAILY_SQL),
    "revenue_rollup": (jobs.revenue_rollup, insights_sql.REVENUE_ROLLUP_SQL),
    "duty_exposure": (jobs.duty_exposure, insights_sql.DUTY_EXPOSURE_SQL),
    "vat_liability_quarterly": (jobs.vat_liability_quarterly, insights_sql.VAT_LIABILITY_QUARTERLY_SQL),
    "refund_lag_distribution": (jobs.refund_lag_distribution, insights_sql.REFUND_LAG_DISTRIBUTION_SQL),
    "tax_reversal_summary": (jobs.tax_reversal_summary, insights_sql.TAX_REVERSAL_SUMMARY_SQL),
    "concentrated_order_tax_share": (jobs.concentrated_order_tax_share,
                                     insights_sql.CONCENTRATED_ORDER_TAX_SHARE_SQL),
    "refund_exposure_by_country": (jobs.refund_exposure_by_country, insights_sql.REFUND_EXPOSURE_BY_COUNTRY_SQL),
    "channel_fee_by_month": (jobs.channel_fee_by_month, insights_sql.CHANNEL_FEE_BY_MONTH_SQL),
    "volume_anomalies": (jobs.volume_anomalies, monitor_sql.VOLUME_ANOMALIES_SQL),
    "assign_currency": (jobs.assign_currency, rules_sql.ASSIGN_CURRENCY_SQL),
    "price_orders": (jobs.price_orders, rules_sql.PRICE_ORDERS_SQL),
    "assess_vat": (jobs.assess_vat, rules_sql.ASSESS_VAT_SQL),
    "assess_duty": (jobs.assess_duty, rules_sql.ASSESS_DUTY_SQL),
    "cost_fulfillment": (jobs.cost_fulfillment, rules_sql.COST_FULFILLMENT_SQL),
    "derive_refunds": (jobs.derive_refunds, rules_sql.DERIVE_REFUNDS_SQL),
    "merge_order_updates": (jobs.merge_order_updates, incremental_sql.CURRENT_ORDERS_SQL),
    "late_row_restatements": (jobs.late_row_restatements, incremental_sql.LATE_ROW_RESTATEMENTS_SQL),
}

# Jobs that store tables or run streams; compared on the small copy only, to keep the suite quick.
STORED = {
    "build_marts": (jobs.build_marts, staging_sql.REVENUE_DAILY_SQL),
    "resume_after_stop": (jobs.resume_after_stop, staging_sql.REVENUE_DAILY_SQL),
    "incremental_revenue_daily": (jobs.incremental_revenue_daily, staging_sql.REVENUE_DAILY_SQL),
    "streaming_revenue_daily": (jobs.streaming_revenue_daily, staging_sql.REVENUE_DAILY_SQL),
    "streaming_volume_anomalies": (jobs.streaming_volume_anomalies, monitor_sql.VOLUME_ANOMALIES_SQL),
    "streaming_order_updates": (jobs.streaming_order_updates, incremental_sql.CURRENT_ORDERS_SQL),
    "hourly_feed_arrivals": (jobs.hourly_feed_arrivals, incremental_sql.HOURLY_FEED_ARRIVALS_SQL),
    "derive_feeds_from_orders": (jobs.derive_feeds_from_orders, rules_sql.DERIVED_TAX_FEED_SQL),
}


@pytest.fixture(scope="module")
def connections(data_dir):
    return {name: duck(os.path.join(data_dir, name)) for name in ("sf0.01", "odd")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, connections, scale, name):
    job, sql = CASES[name]
    src = os.path.join(data_dir, scale)
    assert_same(job(spark, src), connections[scale], sql, None, f"{name}@{scale}")


@pytest.mark.parametrize("name", sorted(STORED))
def test_stored_jobs_match_sql(spark, data_dir, connections, name):
    job, sql = STORED[name]
    src = os.path.join(data_dir, "odd")
    assert_same(job(spark, src), connections["odd"], sql, None, f"{name}@odd")


def test_tax_filing_matches_sql_except_clock(spark, data_dir, connections):
    src = os.path.join(data_dir, "sf0.01")
    df = jobs.tax_filing_summary(spark, src)
    cols = [c for c in df.columns if c != "report_generated_at"]
    assert_same(df, connections["sf0.01"], staging_sql.TAX_FILING_WITHOUT_CLOCK_SQL, cols, "tax_filing")
    assert df.select("report_generated_at").distinct().count() == 1


CLOCKED = {
    "stage_orders": (jobs.stage_orders, staging_sql.STAGED_ORDERS_WITHOUT_CLOCK_SQL),
    "stage_tax_transactions": (jobs.stage_tax_transactions, staging_sql.STAGED_TAX_WITHOUT_CLOCK_SQL),
    "stage_fulfillment_costs": (jobs.stage_fulfillment_costs, staging_sql.STAGED_FULFILLMENT_WITHOUT_CLOCK_SQL),
    "stage_refunds": (jobs.stage_refunds, staging_sql.STAGED_REFUNDS_WITHOUT_CLOCK_SQL),
}


@pytest.mark.parametrize("name", sorted(CLOCKED))
def test_staging_matches_sql_except_load_time(spark, data_dir, connections, name):
    job, sql = CLOCKED[name]
    df = job(spark, os.path.join(data_dir, "odd"))
    assert df.columns[-1] == "loaded_at"
    assert_same(df, connections["odd"], sql, df.columns[:-1], name)
    assert df.select("loaded_at").distinct().count() == 1


def test_data_test_counts_match_sql(spark, data_dir, connections):
    from shopledger.operators import constraints
    from shopledger.plans.models import Models
    models = Models(spark, os.path.join(data_dir, "odd")).as_dict()
    assert_same(constraints.run_constraints(models), connections["odd"], constraints_sql.DATA_TEST_RESULTS_SQL,
                None, "data tests")
