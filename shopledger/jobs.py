"""Named jobs, one function each, taking ``(spark, source_dir)``.

``source_dir`` holds one Parquet table per feed (``shop_orders.parquet`` and so on).
Each function returns the job's result as a lazy DataFrame; jobs that also write tables
take an ``output_dir``, defaulting to a folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from shopledger.operators import (
    audits, catalog, constraints, current_records, filing_amendments, insights, monitor, order_history, rules,
)
from shopledger.operators.marts import DAILY_COLUMNS
from shopledger.plans import build, incremental, order_store, quarantine, tax_audit
from shopledger.plans.models import Models
from shopledger.session import work_folder
from shopledger.sources import releases
from shopledger.sources.feeds import FeedSource, read_csv
from shopledger.sources.schemas import FEED_ID
from shopledger.sources.tables import read_snapshot, write_csv, write_snapshot
from shopledger.streaming import marts as streaming
from shopledger.streaming.feeds import files_per_batch


def _models(spark: SparkSession, source_dir: str) -> Models:
    return Models(spark, source_dir)


# staging ---------------------------------------------------------------------------------
def stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders with an id, typed, with net sale, a negative-gross flag and the load time."""
    return _models(spark, source_dir).stg_orders


def stage_tax_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw tax lines with an id, typed (money to cents, rate to six places), with the load time."""
    return _models(spark, source_dir).stg_tax_transactions


def stage_fulfillment_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw shipment cost rows with an id, typed, the supplied total kept as is."""
    return _models(spark, source_dir).stg_fulfillment_costs


def stage_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw refunds with an id, typed, without the free-text note."""
    return _models(spark, source_dir).stg_refunds


# revenue and marts ---------------------------------------------------------------------
def order_tax_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """VAT, duty and total tax per order id."""
    return _models(spark, source_dir).order_tax_rollup


def enrich_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staged order row with its tax rollup, shipments and refunds attached."""
    return _models(spark, source_dir).enriched_orders


def order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross revenue, net revenue and margin of every enriched order row."""
    return _models(spark, source_dir).int_order_revenue


def revenue_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily revenue mart per order date, channel and country."""
    return _models(spark, source_dir).fct_revenue_daily


def tax_filing_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly tax filing mart of tax lines on orders that file tax."""
    return _models(spark, source_dir).fct_tax_filing_summary


def staging_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, kept and dropped per raw feed, with distinct and repeated ids."""
    m = _models(spark, source_dir)
    return audits.staging_row_counts({f: m.raw(f) for f in ("shop_orders", "tax_transactions",
                                                           "fulfillment_costs", "refunds")})


# data tests ------------------------------------------------------------------------------
def null_required_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every column the data tests require, per model."""
    return constraints.null_required_fields(_models(spark, source_dir).as_dict())


def duplicate_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids on more than one staged order row."""
    return constraints.duplicate_ids(_models(spark, source_dir).stg_orders, "order_id")


def duplicate_tax_transaction_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax line ids on more than one staged line."""
    return constraints.duplicate_ids(_models(spark, source_dir).stg_tax_transactions, "tax_transaction_id")


def duplicate_fulfillment_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment ids on more than one staged row."""
    return constraints.duplicate_ids(_models(spark, source_dir).stg_fulfillment_costs, "fulfillment_id")


def duplicate_refund_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refund ids on more than one staged row."""
    return constraints.duplicate_ids(_models(spark, source_dir).stg_refunds, "refund_id")


def duplicate_order_revenue_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders repeated in order revenue by repeated rows, shipments or refunds."""
    return constraints.duplicate_order_revenue_rows(_models(spark, source_dir).int_order_revenue)


def invalid_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order statuses outside completed, refunded and cancelled."""
    return constraints.invalid_order_status(_models(spark, source_dir).stg_orders)


def invalid_tax_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged tax types other than VAT and DUTY."""
    return constraints.invalid_tax_type(_models(spark, source_dir).stg_tax_transactions)


def negative_gross_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order rows with a negative gross sale."""
    return constraints.negative_gross_orders(_models(spark, source_dir).stg_orders)


def negative_tax_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged tax lines with a negative tax amount, such as reversals."""
    return constraints.negative_tax_amounts(_models(spark, source_dir).stg_tax_transactions)


def orphan_tax_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax lines whose order id matches no staged order."""
    m = _models(spark, source_dir)
    return constraints.orphan_tax_transactions(m.stg_tax_transactions, m.stg_orders)


def orphan_fulfillment_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment rows whose order id matches no staged order."""
    m = _models(spark, source_dir)
    return constraints.orphan_fulfillment_costs(m.stg_fulfillment_costs, m.stg_orders)


def orphan_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refunds whose order id matches no staged order."""
    m = _models(spark, source_dir)
    return constraints.orphan_refunds(m.stg_refunds, m.stg_orders)


def daily_mart_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily mart keys on more than one row (empty for a correct mart)."""
    return constraints.daily_mart_key_duplicates(_models(spark, source_dir).fct_revenue_daily)


def lineitem_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order key and line number pairs repeated in the shared line item table."""
    lineitem = spark.read.parquet(f"{source_dir}/lineitem.parquet").select("l_orderkey", "l_linenumber")
    return constraints.check_unique_combination(lineitem, ["l_orderkey", "l_linenumber"])


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed order rows whose net revenue is off its parts by more than two cents."""
    return constraints.revenue_reconciliation(_models(spark, source_dir).int_order_revenue)


# audits ----------------------------------------------------------------------------------
def fulfillment_total_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment rows whose total is not the sum of its three costs."""
    return audits.fulfillment_total_mismatch(_models(spark, source_dir).stg_fulfillment_costs)


def tax_amount_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax lines whose amount is more than a cent off taxable amount times rate."""
    return audits.tax_amount_mismatch(_models(spark, source_dir).stg_tax_transactions)


def over_refunded_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders refunded more than their net sale plus shipping."""
    m = _models(spark, source_dir)
    return audits.over_refunded_orders(m.stg_orders, m.stg_refunds)


def currency_country_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose currency is not their country's, or whose country is unknown."""
    m = _models(spark, source_dir)
    return audits.currency_country_mismatch(m.stg_orders, m.raw("country_tax_rates"))


def channel_fee_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose channel fee is not net sale times the channel's fee rate."""
    m = _models(spark, source_dir)
    return audits.channel_fee_audit(m.stg_orders, m.raw("channel_fee_rates"))


def vat_rate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """VAT lines whose rate is not the country's VAT rate."""
    m = _models(spark, source_dir)
    return audits.vat_rate_audit(m.stg_tax_transactions, m.raw("country_tax_rates"))


def completed_orders_without_fulfillment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders with no shipment row."""
    m = _models(spark, source_dir)
    return audits.completed_orders_without_fulfillment(m.stg_orders, m.stg_fulfillment_costs)


def fulfilled_cancelled_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment rows booked against cancelled order rows."""
    m = _models(spark, source_dir)
    return audits.fulfilled_cancelled_orders(m.stg_orders, m.stg_fulfillment_costs)


def missing_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days inside the order date range with no orders."""
    return audits.missing_order_dates(_models(spark, source_dir).stg_orders)


def late_arrivals_by_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per feed and business month that arrived more than a week late."""
    m = _models(spark, source_dir)
    return audits.late_arrivals_by_feed({f: m.raw(f) for f in ("shop_orders", "tax_transactions",
                                                              "fulfillment_costs", "refunds")})


def order_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw status spellings per month with their row and order counts."""
    return audits.order_status_mix(_models(spark, source_dir).stg_orders)


# analytics -------------------------------------------------------------------------------
def channel_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue and mean daily margin per order date and channel."""
    return insights.channel_revenue_trend(_models(spark, source_dir).fct_revenue_daily)


def monthly_tax_liability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax liability per filing month, country and tax type."""
    return insights.monthly_tax_liability(_models(spark, source_dir).fct_tax_filing_summary)


def channel_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, fees, logistics cost and net margin per channel."""
    return insights.channel_profitability(_models(spark, source_dir).fct_revenue_daily)


def channel_currency_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel profitability kept apart by order currency."""
    return insights.channel_currency_profitability(_models(spark, source_dir).int_order_revenue)


def refund_reason_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refund counts and amounts per refund month and reason."""
    return insights.refund_reason_summary(_models(spark, source_dir).stg_refunds)


def refund_rate_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shares of orders refunded and cancelled per month and channel."""
    return insights.refund_rate_by_channel(_models(spark, source_dir).stg_orders)


def fulfillment_cost_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments, orders and fulfillment costs per fulfillment month."""
    return insights.fulfillment_cost_monthly(_models(spark, source_dir).stg_fulfillment_costs)


def top_loss_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred orders with the lowest net revenue."""
    return insights.top_loss_orders(_models(spark, source_dir).int_order_revenue)


def country_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per country, ranked by net revenue within the month."""
    return insights.country_monthly_revenue(_models(spark, source_dir).int_order_revenue)


def revenue_rolling_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net revenue per channel with its trailing seven-day total."""
    return insights.revenue_rolling_7d(_models(spark, source_dir).fct_revenue_daily)


def month_over_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net revenue per channel and its change from the month before."""
    return insights.month_over_month_revenue(_models(spark, source_dir).int_order_revenue)


def month_to_date_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running month-to-date gross and net revenue per channel."""
    return insights.month_to_date_revenue(_models(spark, source_dir).fct_revenue_daily)


def channel_share_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each channel's share of the day's gross revenue."""
    return insights.channel_share_daily(_models(spark, source_dir).fct_revenue_daily)


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with channel, month and grand-total subtotals."""
    return insights.revenue_rollup(_models(spark, source_dir).int_order_revenue)


def duty_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duty lines, orders, base, duty and effective rate per month and country."""
    return insights.duty_exposure(_models(spark, source_dir).stg_tax_transactions)


def vat_liability_quarterly(spark: SparkSession, source_dir: str) -> DataFrame:
    """VAT liability per quarter, country and currency."""
    return insights.vat_liability_quarterly(_models(spark, source_dir).fct_tax_filing_summary)


def margin_percentiles_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile order margin per channel."""
    return insights.margin_percentiles_by_channel(_models(spark, source_dir).int_order_revenue)


def approx_daily_distinct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct orders per order date and channel."""
    return insights.approx_daily_distinct_orders(_models(spark, source_dir).stg_orders)


def tax_reversal_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reversal tax lines per month, country and type beside the group's positive tax."""
    return insights.tax_reversal_summary(_models(spark, source_dir).stg_tax_transactions)


def concentrated_order_tax_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of tax booked to orders with very many tax lines."""
    return insights.concentrated_order_tax_share(_models(spark, source_dir).stg_tax_transactions)


def refund_exposure_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refunds per country and refund month with the share of orders refunded."""
    m = _models(spark, source_dir)
    return insights.refund_exposure_by_country(m.stg_refunds, m.stg_orders)


def channel_fee_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charged against rate-implied platform fees per month and channel."""
    m = _models(spark, source_dir)
    return insights.channel_fee_by_month(m.stg_orders, m.raw("channel_fee_rates"))


def refund_lag_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from order to refund per reason: count, min, lower median, max, late."""
    m = _models(spark, source_dir)
    return insights.refund_lag_distribution(m.stg_refunds, m.stg_orders)


# monitor checks ----------------------------------------------------------------------------
def monitor_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date range, days and mart rows of the daily mart against minimums."""
    return monitor.monitor_completeness(_models(spark, source_dir).fct_revenue_daily)


def volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily order volume scored against the mean of the seven previous dates."""
    return monitor.volume_anomalies(_models(spark, source_dir).fct_revenue_daily)


def monitor_anomaly_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of scored days flagged as anomalies against a ten percent limit."""
    return monitor.monitor_anomaly_rate(monitor.volume_anomalies(_models(spark, source_dir).fct_revenue_daily))


def monitor_null_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pooled NULL share of country and channel on staged orders against one percent."""
    return monitor.monitor_null_rate(_models(spark, source_dir).stg_orders)


def monitor_revenue_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross revenue of the daily mart against the per-order table."""
    m = _models(spark, source_dir)
    return monitor.monitor_revenue_totals(m.fct_revenue_daily, m.int_order_revenue)


def order_tax_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax records and VAT and duty line counts per completed order."""
    m = _models(spark, source_dir)
    return monitor.order_tax_coverage(m.stg_orders, m.stg_tax_transactions)


def monitor_tax_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every completed order has a tax record and a VAT line."""
    m = _models(spark, source_dir)
    return monitor.monitor_tax_coverage(monitor.order_tax_coverage(m.stg_orders, m.stg_tax_transactions))


def quality_check_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five monitor checks with their verdicts and messages."""
    m = _models(spark, source_dir)
    checks = monitor.monitor_checks(m.fct_revenue_daily, m.int_order_revenue, m.stg_orders,
                                    m.stg_tax_transactions)
    return monitor.check_results_frame(spark, monitor.evaluate_checks(checks))


# business rules ----------------------------------------------------------------------------
def assign_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's currency by its destination country."""
    m = _models(spark, source_dir)
    return rules.assign_currency(m.stg_orders, m.raw("country_tax_rates"))


def price_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discount, net sale and channel fee recomputed from the order's rates."""
    m = _models(spark, source_dir)
    return rules.price_orders(m.stg_orders, m.raw("order_terms"), m.raw("channel_fee_rates"))


def assess_vat(spark: SparkSession, source_dir: str) -> DataFrame:
    """A VAT line per non-cancelled order at its country's rate."""
    m = _models(spark, source_dir)
    return rules.assess_vat(m.stg_orders, m.raw("country_tax_rates"))


def assess_duty(spark: SparkSession, source_dir: str) -> DataFrame:
    """A duty line per non-cancelled foreign order with a duty rate."""
    m = _models(spark, source_dir)
    return rules.assess_duty(m.stg_orders, m.raw("order_terms"))


def cost_fulfillment(spark: SparkSession, source_dir: str) -> DataFrame:
    """A shipment cost row per completed order from its cost terms."""
    m = _models(spark, source_dir)
    return rules.cost_fulfillment(m.stg_orders, m.raw("order_terms"))


def derive_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """A full refund row per refunded order from its terms."""
    m = _models(spark, source_dir)
    return rules.derive_refunds(m.stg_orders, m.raw("order_terms"))


# reports on the latest version of each record --------------------------------------------
def _current_orders(m: Models, before=None) -> DataFrame:
    raw = order_store.arrived(m.raw("shop_orders"), None, before)
    return incremental.latest_versions(incremental.typed_order_versions(raw))


def _latest(m: Models, feed: str, before=None) -> DataFrame:
    return current_records.latest_records(order_store.arrived(m.raw(feed), None, before), FEED_ID[feed])


def refund_status_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose status and refunds disagree."""
    m = _models(spark, source_dir)
    return current_records.refund_status_mismatch(_current_orders(m), _latest(m, "refunds"))


def customs_cost_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customs cost per month and country against the order value shipped."""
    m = _models(spark, source_dir)
    return current_records.customs_cost_by_country(_current_orders(m), _latest(m, "fulfillment_costs"))


def fulfillment_lag_distribution(spark: SparkSession, source_dir: str, late_after: int = 3) -> DataFrame:
    """Days from order to shipment per month and country."""
    m = _models(spark, source_dir)
    return current_records.fulfillment_lag_distribution(_current_orders(m), _latest(m, "fulfillment_costs"), late_after)


def monthly_income_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income per month and currency, each amount in the month it happened."""
    m = _models(spark, source_dir)
    return current_records.monthly_income_statement(
        _current_orders(m), _latest(m, "tax_transactions"), _latest(m, "fulfillment_costs"), _latest(m, "refunds"))


def refund_reserve(spark: SparkSession, source_dir: str, closing: str = "2025-01-01 00:00:00") -> DataFrame:
    """Refunds still to come, by what was known at ``closing`` (UTC)."""
    m = _models(spark, source_dir)
    return current_records.refund_reserve(_current_orders(m, closing), _latest(m, "refunds", closing), closing)


# builds and runs -----------------------------------------------------------------------
def build_marts(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Full model build into ``warehouse``; returns the stored daily revenue mart."""
    return build.build_marts(spark, source_dir, warehouse or work_folder(spark, "warehouse"))


def build_marts_from_csv(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the feeds' business columns as CSV files, and build both marts from those."""
    out = output_dir or work_folder(spark, "csv_build")
    m = _models(spark, source_dir)
    for name in FEED_ID:
        write_csv(m.raw(name).drop("received_at", "refund_note"), f"{out}/{name}.csv")
    return build.build_marts(spark, FeedSource(out, "csv"), f"{out}/warehouse")


def publish_tested_marts(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                         error_tests=build.MART_TESTS) -> DataFrame:
    """Build and test the marts, and publish them only if no test of severity error fails."""
    return build.publish_tested_marts(spark, source_dir, warehouse or work_folder(spark, "warehouse"), error_tests)


BUILD_CUTOFFS = ("2024-07-01", "2025-01-01", None)  # None: all rows there are


def expire_mart_versions(spark: SparkSession, source_dir: str, warehouse: str | None = None, keep: int = 2) -> DataFrame:
    """Build the marts once per cutoff on arrival, then remove all but the newest versions."""
    warehouse = warehouse or work_folder(spark, "warehouse")
    m = _models(spark, source_dir)
    for before in BUILD_CUTOFFS:
        build.build_marts(spark, {f: order_store.arrived(m.raw(f), None, before) for f in FEED_ID}, warehouse)
    releases.expire(spark, warehouse, build.MARTS, keep)
    return build.mart_versions(spark, warehouse)


def run_data_tests(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the models, then run the 31 declared data tests and store their violations."""
    warehouse = warehouse or work_folder(spark, "warehouse")
    build.build_marts(spark, source_dir, warehouse)
    return build.run_data_tests(spark, warehouse)


def catalog_models(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the models, then describe every column of each."""
    warehouse = warehouse or work_folder(spark, "warehouse")
    build.build_marts(spark, source_dir, warehouse)
    return catalog.catalog_models(build.built_models(spark, warehouse))


def quarantine_feed_rows(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split the feeds into accepted and rejected rows; lists the rejected ones with reasons."""
    m = _models(spark, source_dir)
    return quarantine.quarantine_feed_rows(spark, {f: m.raw(f) for f in FEED_ID}, output_dir or work_folder(spark, "quarantine"))


def tax_audit_file(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the numbered tax lines behind each monthly tax return."""
    m = _models(spark, source_dir)
    return tax_audit.write_tax_audit_file(spark, m.stg_tax_transactions, m.stg_orders, output_dir or work_folder(spark, "tax_audit"))


def run_quality_monitor(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the models, then run the five monitor checks and write the JSON report."""
    warehouse = warehouse or work_folder(spark, "warehouse")
    build.build_marts(spark, source_dir, warehouse)
    return build.run_quality_monitor(spark, warehouse)


def nightly_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build, data tests, monitor and report, in order; returns the report row."""
    return build.nightly_refresh(spark, source_dir, warehouse or work_folder(spark, "warehouse"))


def resume_after_stop(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                      stop_after: int = 3) -> DataFrame:
    """Start a build, stop it after ``stop_after`` outputs, then restart the same run.

    The restart keeps the outputs the stopped run completed and writes the rest; readers
    only ever see complete snapshots. Returns the daily revenue mart after the restart.
    """
    warehouse = warehouse or work_folder(spark, "warehouse")
    run = build.start_run(spark, warehouse)
    try:
        build.build_marts(spark, source_dir, warehouse, run_id=run.run_id, stop_after=stop_after)
    except build.BuildInterrupted:
        pass
    return build.build_marts(spark, source_dir, warehouse, run_id=run.run_id)


def derive_feeds_from_orders(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Derive the tax, fulfillment and refund feeds from orders and write them as CSV.

    Returns the tax feed read back from its CSV folder, typed like the derived rows.
    """
    out = output_dir or work_folder(spark, "derived_feeds")
    m = _models(spark, source_dir)
    terms, rates = m.raw("order_terms"), m.raw("country_tax_rates")
    feeds = {
        "tax_transactions": rules.derive_tax_feed(m.stg_orders, terms, rates),
        "fulfillment_costs": rules.cost_fulfillment(m.stg_orders, terms),
        "refunds": rules.derive_refunds(m.stg_orders, terms),
    }
    for name, df in feeds.items():
        write_csv(df, f"{out}/{name}.csv")
    tax = feeds["tax_transactions"]
    return read_csv(spark, f"{out}/tax_transactions.csv", tax.schema, "tax_transactions")


def incremental_revenue_daily(spark: SparkSession, source_dir: str, mart_root: str | None = None,
                              cutoffs=None) -> DataFrame:
    """Run the incremental daily-mart refresh at increasing arrival cutoffs.

    Default cutoffs split the feeds' arrival span in four, the last at the latest arrival.
    Returns the mart after the last run.
    """
    m = _models(spark, source_dir)
    raw = {f: m.raw(f) for f in FEED_ID}
    mart_root = mart_root or work_folder(spark, "incremental") + "/fct_revenue_daily"
    result = None
    for cutoff in (cutoffs if cutoffs is not None else incremental.arrival_cutoffs(raw)):
        result = incremental.incremental_refresh(spark, raw, mart_root, cutoff)
    if result is None:
        return incremental.revenue_daily_from_raw(raw).limit(0)
    return result.select(*DAILY_COLUMNS)


def merge_order_updates(spark: SparkSession, source_dir: str, state_root: str | None = None,
                        batches: int = 2) -> DataFrame:
    """Add the order feed, split by arrival time, to the order table, and read its current state."""
    m = _models(spark, source_dir)
    raw = m.raw("shop_orders")
    state_root = state_root or work_folder(spark, "order_state")
    versions = incremental.typed_order_versions(raw)
    bounds = incremental.arrival_cutoffs({"shop_orders": raw}, batches)
    current, lower = None, None
    for upper in bounds:
        batch = incremental.received_between(versions, lower, upper)
        current, lower = order_store.append_order_updates(spark, batch, state_root), upper
    return current if current is not None else incremental.latest_versions(versions)


def store_order_revenue(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                        cutoffs=BUILD_CUTOFFS) -> DataFrame:
    """Keep order revenue by order date over several deliveries; lists the dates each replaced."""
    warehouse = warehouse or work_folder(spark, "order_revenue")
    m = _models(spark, source_dir)
    raw = {f: m.raw(f) for f in FEED_ID}
    runs = None
    for number, before in enumerate(cutoffs, 1):
        replaced = order_store.refresh_order_revenue(spark, raw, warehouse, before or order_store.after_all(raw))
        run = replaced.select(F.lit(number).alias("run_number"), "order_date", "order_rows", "net_revenue")
        runs = run if runs is None else runs.unionByName(run)
    return runs


def snapshot_orders(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                    cutoffs=BUILD_CUTOFFS) -> DataFrame:
    """The dated versions of every order, added to a stored history in several runs."""
    warehouse = warehouse or work_folder(spark, "order_history")
    raw = _models(spark, source_dir).raw("shop_orders")
    for before in cutoffs:
        order_store.extend_order_history(spark, raw, warehouse, before or order_store.after_all({"orders": raw}))
    return releases.read(spark, warehouse, order_store.HISTORY).select(*order_history.HISTORY_COLUMNS)


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's statuses in order of arrival, with how often each change occurs."""
    return order_history.order_status_transitions(_models(spark, source_dir).raw("shop_orders"))


def tax_filing_amendments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filed monthly tax returns that rows arriving later have changed."""
    m = _models(spark, source_dir)
    return filing_amendments.tax_filing_amendments(m.raw("tax_transactions"), m.raw("shop_orders"))


def monitor_freshness(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """How long ago each feed last delivered a row, against a limit of 24 hours."""
    m = _models(spark, source_dir)
    return monitor.monitor_freshness({f: m.raw(f) for f in FEED_ID}, as_of)


def late_row_restatements(spark: SparkSession, source_dir: str, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Daily mart groups that change once rows received after the cutoff count."""
    m = _models(spark, source_dir)
    return incremental.late_row_restatements({f: m.raw(f) for f in FEED_ID}, cutoff)


def rebuild_tax_filing_months(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                              previous_build: str = "2025-01-01 00:00:00", months=None) -> DataFrame:
    """Build the tax filing mart as of ``previous_build``, then rebuild only changed months.

    ``months`` defaults to every month with a staged tax line received after the previous
    build. Returns the whole stored mart afterwards.
    """
    m = _models(spark, source_dir)
    raw = {f: m.raw(f) for f in ("shop_orders", "tax_transactions")}
    root = (warehouse or work_folder(spark, "warehouse")) + "/fct_tax_filing_summary"
    write_snapshot(incremental.tax_filing_from_raw(raw, previous_build, F.current_timestamp()),
                   root, partition_by="tax_month")
    if months is None:
        month_df = incremental.months_received_after(raw["tax_transactions"], previous_build)
    else:
        month_df = spark.createDataFrame([(d,) for d in months], "tax_month date")
    return incremental.rebuild_months(spark, raw, root, month_df)


# streams -------------------------------------------------------------------------------
def streaming_revenue_daily(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """The daily mart kept current from the four feeds read as streams."""
    out = out_root or work_folder(spark, "stream_daily")
    streaming.streaming_revenue_daily(spark, source_dir, out, max_files_per_trigger=files_per_batch(spark, source_dir, FEED_ID))
    return read_snapshot(spark, f"{out}/fct_revenue_daily")


def streaming_volume_anomalies(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Volume scores kept current from the feeds read as streams."""
    out = out_root or work_folder(spark, "stream_daily")
    streaming.streaming_revenue_daily(spark, source_dir, out, max_files_per_trigger=files_per_batch(spark, source_dir, FEED_ID))
    return read_snapshot(spark, f"{out}/volume_anomalies")


def streaming_tax_filing(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """The tax filing mart kept current from the order and tax line streams."""
    out = out_root or work_folder(spark, "stream_tax")
    streaming.streaming_tax_filing(
        spark, source_dir, out, max_files_per_trigger=files_per_batch(spark, source_dir, ("shop_orders", "tax_transactions")))
    return read_snapshot(spark, f"{out}/fct_tax_filing_summary")


def streaming_order_updates(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """The current-state order table kept current from the order stream."""
    out = out_root or work_folder(spark, "stream_orders")
    streaming.streaming_order_updates(spark, source_dir, out, max_files_per_trigger=files_per_batch(spark, source_dir, ["shop_orders"]))
    return order_store.current_orders(spark, out)


def hourly_feed_arrivals(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Rows per feed and arrival hour, with late ones, from the feeds as streams."""
    out = out_root or work_folder(spark, "stream_arrivals")
    streaming.streaming_hourly_feed_arrivals(spark, source_dir, out, max_files_per_trigger=files_per_batch(spark, source_dir, FEED_ID))
    return read_snapshot(spark, f"{out}/hourly_feed_arrivals")


__all__ = [name for name in dir() if not name.startswith("_")]
