"""A data catalog: every column of every model, with its type, fill, distinct values and range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

STAGED = ["stg_fulfillment_costs", "stg_orders", "stg_refunds", "stg_tax_transactions"]

# What each model reads directly.
BUILT_FROM = {
    "stg_orders": ["shop_orders"],
    "stg_tax_transactions": ["tax_transactions"],
    "stg_fulfillment_costs": ["fulfillment_costs"],
    "stg_refunds": ["refunds"],
    "int_order_revenue": STAGED,
    "fct_revenue_daily": ["int_order_revenue"],
    "fct_tax_filing_summary": ["stg_orders", "stg_tax_transactions"],
}


def describe_model(df: DataFrame, model: str) -> DataFrame:
    """One row per column of a model.

    Ranges take one pass that sends one row per task. Exact distinct counts take another, over
    (column, value) pairs: equal values meet within each task first, and different ones are
    spread over all tasks. Timestamps have no range, since they tell when a model was built.
    """
    fields = df.schema.fields
    timed = {f.name for f in fields if isinstance(f.dataType, TimestampType)}

    def text(name: str) -> Column:
        return (F.unix_micros(name) if name in timed else F.col(name)).cast("string")

    def end(pick, f) -> Column:
        return F.lit(None).cast("string") if f.name in timed else pick(f.name).cast("string")

    facts = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*[F.struct(
        F.lit(n).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
        F.count_if(F.col(f.name).isNull()).alias("null_count"), end(F.min, f).alias("min_value"),
        end(F.max, f).alias("max_value")) for n, f in enumerate(fields, 1)]).alias("_columns"))
    values = df.select(F.explode(F.array(*[F.struct(F.lit(n).alias("position"), text(f.name).alias("value"))
                                           for n, f in enumerate(fields, 1)])).alias("v"))
    distinct = values.groupBy("v.position").agg(F.count_distinct("v.value").alias("distinct_count"))
    built_from = F.array(*[F.lit(name) for name in BUILT_FROM[model]])
    return facts.select("row_count", F.inline("_columns")).join(distinct, "position", "left").select(
        F.lit(model).alias("model"), "position", "column_name", "data_type", built_from.alias("built_from"), "row_count",
        "null_count", F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"), "min_value", "max_value")


def catalog_models(models: dict) -> DataFrame:
    """The columns of all models. Pass stored models, since each is read twice."""
    out = None
    for name in BUILT_FROM:
        part = describe_model(models[name], name)
        out = part if out is None else out.unionByName(part)
    return out
