"""Data tests: each check returns the violating rows; an empty result means it passes.

The generic checks (not-null, unique, accepted values, range, relationships, unique
combination) work on any DataFrame. Their NULL handling follows the usual data-test
conventions: NULL passes value and range checks, is ignored by uniqueness, and a NULL
foreign key is not an orphan. Relationship checks are anti-joins with no fan-out; both
sides come straight from a shuffle, so Spark can split a hot child key over several tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import money

ROW_COUNT = "row_count"
FAILED_TEST = "failed_test"


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value of ``col`` on two or more rows, with its row count."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias(ROW_COUNT)).where(F.col(ROW_COUNT) > 1))


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """One row per non-NULL value outside ``values`` (exact text), with its row count."""
    c = F.col(col)
    return (df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(col)
            .agg(F.count(F.lit(1)).alias(ROW_COUNT)))


def in_range(col, min_value=None, max_value=None, inclusive: bool = True) -> Column:
    """True when the column lies within the bounds that are given."""
    c = F.col(col) if isinstance(col, str) else col
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & ((c >= F.lit(min_value)) if inclusive else (c > F.lit(min_value)))
    if max_value is not None:
        ok = ok & ((c <= F.lit(max_value)) if inclusive else (c < F.lit(max_value)))
    return ok


def check_accepted_range(df: DataFrame, col: str, min_value=None, max_value=None,
                         inclusive: bool = True) -> DataFrame:
    """Rows whose ``col`` lies outside the range; NULL passes."""
    return df.where(F.col(col).isNotNull() & ~in_range(col, min_value, max_value, inclusive))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``parent.field`` (exact text)."""
    keys = parent.where(F.col(field).isNotNull()).select(F.col(field).alias(col))
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def check_unique_combination(df: DataFrame, cols) -> DataFrame:
    """One row per key tuple on two or more rows; NULLs group together."""
    cols = list(cols)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(ROW_COUNT)).where(F.col(ROW_COUNT) > 1)


RECONCILIATION_COLUMNS = ["order_id", "net_revenue", "gross_revenue", "channel_fee",
                          "total_tax_amount", "fulfillment_cost", "order_status",
                          "calculated_net_revenue", "revenue_difference"]


def revenue_reconciliation(order_revenue: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Completed order rows whose net revenue is off its components by more than the tolerance."""
    calc = money(F.col("gross_revenue") - F.col("channel_fee") - F.col("total_tax_amount")
                 - F.col("fulfillment_cost"))
    out = (order_revenue.where(F.col("order_status") == "completed")
           .withColumn("calculated_net_revenue", calc)
           .withColumn("revenue_difference", money(F.abs(F.col("net_revenue") - F.col("calculated_net_revenue")))))
    tol = F.lit(Decimal(str(tolerance)))
    return out.where(F.col("revenue_difference") > tol).select(*RECONCILIATION_COLUMNS)


# named staging checks --------------------------------------------------------------------
ORDER_STATUSES = ("completed", "refunded", "cancelled")
TAX_TYPES = ("VAT", "DUTY")


def duplicate_ids(staged: DataFrame, id_col: str) -> DataFrame:
    """Ids of a staged feed that occur on more than one row."""
    return check_unique(staged, id_col)


def invalid_order_status(stg_orders: DataFrame) -> DataFrame:
    """Status values outside completed, refunded and cancelled (exact text)."""
    return check_accepted_values(stg_orders, "order_status", ORDER_STATUSES)


def invalid_tax_type(stg_tax: DataFrame) -> DataFrame:
    """Tax types other than VAT and DUTY (exact text)."""
    return check_accepted_values(stg_tax, "tax_type", TAX_TYPES)


def negative_gross_orders(stg_orders: DataFrame) -> DataFrame:
    """Order rows with a negative gross sale."""
    return (check_accepted_range(stg_orders, "gross_sale_amount", min_value=0)
            .select("order_id", "order_date", "channel", "order_status", "gross_sale_amount"))


def negative_tax_amounts(stg_tax: DataFrame) -> DataFrame:
    """Tax lines with a negative amount."""
    return (check_accepted_range(stg_tax, "tax_amount", min_value=0)
            .select("tax_transaction_id", "order_id", "transaction_date", "tax_type", "tax_amount"))


def orphan_tax_transactions(stg_tax: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Tax lines whose order id matches no staged order."""
    return (check_relationships(stg_tax, "order_id", stg_orders, "order_id")
            .select("tax_transaction_id", "order_id", "tax_type", "tax_amount"))


def orphan_fulfillment_costs(stg_fulfillment: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Shipment rows whose order id matches no staged order."""
    return (check_relationships(stg_fulfillment, "order_id", stg_orders, "order_id")
            .select("fulfillment_id", "order_id", "fulfillment_date", "total_fulfillment_cost"))


def orphan_refunds(stg_refunds: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Refunds whose order id matches no staged order."""
    return (check_relationships(stg_refunds, "order_id", stg_orders, "order_id")
            .select("refund_id", "order_id", "refund_date", "refund_amount"))


def duplicate_order_revenue_rows(order_revenue: DataFrame) -> DataFrame:
    """Orders on more than one order-revenue row."""
    return check_unique(order_revenue, "order_id")


def daily_mart_key_duplicates(daily: DataFrame) -> DataFrame:
    """Daily mart keys on more than one row."""
    return check_unique_combination(daily, ["order_date", "channel", "destination_country"])


# the declared test suite -------------------------------------------------------------------
@dataclass(frozen=True)
class DataTest:
    """One declared data test: which model, which check, on which column(s)."""

    model: str
    test: str
    column_name: str
    kwargs: dict = field(default_factory=dict)
    severity: str = "warn"  # or "error": the status when rows violate the test

    def run(self, models: dict) -> DataFrame:
        df = models[self.model]
        if self.test == "not_null":
            return check_not_null(df, self.column_name)
        if self.test == "unique":
            return check_unique(df, self.column_name)
        if self.test == "accepted_values":
            return check_accepted_values(df, self.column_name, self.kwargs["values"])
        if self.test == "accepted_range":
            return check_accepted_range(df, self.column_name, **self.kwargs)
        if self.test == "relationships":
            return check_relationships(df, self.column_name, models[self.kwargs["to"]],
                                       self.kwargs["field"])
        if self.test == "unique_combination":
            return check_unique_combination(df, self.column_name.split(","))
        if self.test == "revenue_reconciliation":
            return revenue_reconciliation(df, **self.kwargs)
        raise ValueError(f"unknown test {self.test}")

    def breaks(self) -> Column | None:
        """Whether a row violates the test, if that shows in the row alone."""
        if self.test == "not_null":
            return F.col(self.column_name).isNull()
        if self.test == "accepted_range":
            return F.col(self.column_name).isNotNull() & ~in_range(self.column_name, **self.kwargs)
        return None

    @property
    def name(self) -> str:
        col = self.column_name.replace(",", "__")
        return f"{self.test}__{self.model}__{col}"


def _t(model, test, col, **kw) -> DataTest:
    return DataTest(model, test, col, kw)


_REL = {"to": "stg_orders", "field": "order_id"}

# The 31 declared tests over staged feeds, order revenue and both marts.
DEFAULT_TESTS = (
    _t("stg_orders", "not_null", "order_id"),
    _t("stg_orders", "not_null", "order_date"),
    _t("stg_orders", "not_null", "gross_sale_amount"),
    _t("stg_orders", "unique", "order_id"),
    _t("stg_orders", "accepted_range", "gross_sale_amount", min_value=0),
    _t("stg_orders", "accepted_values", "order_status", values=ORDER_STATUSES),
    _t("stg_tax_transactions", "not_null", "tax_transaction_id"),
    _t("stg_tax_transactions", "not_null", "order_id"),
    _t("stg_tax_transactions", "not_null", "tax_amount"),
    _t("stg_tax_transactions", "unique", "tax_transaction_id"),
    _t("stg_tax_transactions", "relationships", "order_id", **_REL),
    _t("stg_tax_transactions", "accepted_range", "tax_amount", min_value=0),
    _t("stg_tax_transactions", "accepted_values", "tax_type", values=TAX_TYPES),
    _t("stg_fulfillment_costs", "not_null", "fulfillment_id"),
    _t("stg_fulfillment_costs", "not_null", "order_id"),
    _t("stg_fulfillment_costs", "unique", "fulfillment_id"),
    _t("stg_fulfillment_costs", "relationships", "order_id", **_REL),
    _t("stg_refunds", "not_null", "refund_id"),
    _t("stg_refunds", "not_null", "order_id"),
    _t("stg_refunds", "unique", "refund_id"),
    _t("int_order_revenue", "not_null", "order_id"),
    _t("int_order_revenue", "not_null", "net_revenue"),
    _t("int_order_revenue", "unique", "order_id"),
    _t("int_order_revenue", "revenue_reconciliation", "net_revenue"),
    _t("fct_revenue_daily", "not_null", "total_orders"),
    _t("fct_revenue_daily", "not_null", "total_net_revenue"),
    _t("fct_revenue_daily", "accepted_range", "total_orders", min_value=0),
    _t("fct_revenue_daily", "unique_combination", "order_date,channel,destination_country"),
    _t("fct_tax_filing_summary", "not_null", "tax_month"),
    _t("fct_tax_filing_summary", "not_null", "total_tax_collected"),
    _t("fct_tax_filing_summary", "accepted_range", "total_tax_collected", min_value=0),
)

NOT_NULL_TESTS = tuple(t for t in DEFAULT_TESTS if t.test == "not_null")


def violations(models: dict, tests) -> DataFrame:
    """The violating rows of several tests on one model, each with its test in ``failed_test``.

    One pass over the model answers all tests that look at single rows. A column that a test
    doesn't return is NULL in its rows.
    """
    by_row = [t for t in tests if t.breaks() is not None]
    parts = [t.run(models).select(F.lit(t.name).alias(FAILED_TEST), "*") for t in tests if t.breaks() is None]
    if by_row:
        names = F.array_compact(F.array(*[F.when(t.breaks(), t.name) for t in by_row]))
        parts.insert(0, models[by_row[0].model].select(F.explode(names).alias(FAILED_TEST), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def run_constraints(models: dict, tests=DEFAULT_TESTS) -> DataFrame:
    """One row per test: model, test, column, violation count and status (``pass`` or its severity).

    A lazy union of one count per test; use :func:`shopledger.plans.build.run_data_tests`
    to also store each test's violating rows.
    """
    parts = [t.run(models).agg(F.count(F.lit(1)).alias("violation_count")).select(
        F.lit(t.model).alias("model"), F.lit(t.test).alias("test"),
        F.lit(t.column_name).alias("column_name"), "violation_count",
        F.when(F.col("violation_count") == 0, "pass").otherwise(t.severity).alias("status")) for t in tests]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_required_fields(models: dict) -> DataFrame:
    """NULL counts for every declared not-null column, one fused pass per model.

    Each model is scanned once with a ``count_if`` per column rather than once per test.
    """
    parts = []
    by_model: dict[str, list[str]] = {}
    for t in NOT_NULL_TESTS:
        by_model.setdefault(t.model, []).append(t.column_name)
    for model, cols in by_model.items():
        counts = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(counts.selectExpr(
            f"'{model}' AS model", f"stack({len(cols)}, {stack}) AS (column_name, null_rows)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "column_name", F.col("null_rows").cast("long").alias("null_rows"))
