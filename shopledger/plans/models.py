"""The model graph: raw feeds → staged feeds → order revenue → marts.

:class:`Models` composes the lazy DataFrames once per source so that every job reads the
same definitions. Nothing runs until an action; Catalyst sees each job as one plan and
prunes every column and feed the job does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import marts, revenue, staging
from shopledger.sources.feeds import FeedSource, read_feed


class Models:
    """Lazily built models over one feed source."""

    def __init__(self, spark: SparkSession, source, loaded_at=None, report_time=None,
                 raw: dict | None = None):
        self.spark = spark
        self.source = source if isinstance(source, FeedSource) or source is None else FeedSource(str(source))
        self.loaded_at = loaded_at
        self.report_time = report_time
        self._raw = dict(raw or {})

    # raw feeds -----------------------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_feed(self.spark, self.source, name)
        return self._raw[name]

    # staged feeds --------------------------------------------------------------------
    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw("shop_orders"), self.loaded_at)

    @cached_property
    def stg_tax_transactions(self) -> DataFrame:
        return staging.stage_tax_transactions(self.raw("tax_transactions"), self.loaded_at)

    @cached_property
    def stg_fulfillment_costs(self) -> DataFrame:
        return staging.stage_fulfillment_costs(self.raw("fulfillment_costs"), self.loaded_at)

    @cached_property
    def stg_refunds(self) -> DataFrame:
        return staging.stage_refunds(self.raw("refunds"), self.loaded_at)

    # revenue -------------------------------------------------------------------------
    @cached_property
    def order_tax_rollup(self) -> DataFrame:
        return revenue.order_tax_rollup(self.stg_tax_transactions)

    @cached_property
    def enriched_orders(self) -> DataFrame:
        return revenue.enrich_orders(self.stg_orders, self.order_tax_rollup,
                                     self.stg_fulfillment_costs, self.stg_refunds)

    @cached_property
    def int_order_revenue(self) -> DataFrame:
        return revenue.order_revenue(self.enriched_orders)

    # marts ---------------------------------------------------------------------------
    @cached_property
    def fct_revenue_daily(self) -> DataFrame:
        return marts.revenue_daily(self.int_order_revenue)

    @cached_property
    def fct_tax_filing_summary(self) -> DataFrame:
        return marts.tax_filing_summary(self.stg_tax_transactions, self.stg_orders,
                                        self.report_time)

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    STAGED = ("stg_orders", "stg_tax_transactions", "stg_fulfillment_costs", "stg_refunds")
    ALL = STAGED + ("int_order_revenue", "fct_revenue_daily", "fct_tax_filing_summary")

    def as_dict(self, names=ALL) -> dict:
        return {n: self.model(n) for n in names}
