"""What the order feed says over time: versions of each order, and its status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.money import money

AMOUNTS = ["gross_sale_amount", "discount_amount", "shipping_fee", "channel_fee"]
ORDER_COLUMNS = ["order_id", "order_date", "channel", "destination_country", "currency", *AMOUNTS, "order_status"]
HISTORY_COLUMNS = [*ORDER_COLUMNS, "valid_from", "valid_to", "is_current"]


def order_versions(raw_orders: DataFrame) -> DataFrame:
    """One row per order id and arrival time, with ``valid_from``, that time.

    Of several rows the one with the greatest status counts, then gross sale, then the other
    columns in order. Rows without an id or an arrival time have no place in a history.
    """
    rows = raw_orders.where(F.col("order_id").isNotNull() & F.col("received_at").isNotNull()) \
        .withColumns({c: money(c) for c in AMOUNTS})
    ranked = ["order_status", "gross_sale_amount"]
    ranked += [c for c in ORDER_COLUMNS[1:] if c not in ranked]
    best = rows.groupBy("order_id", F.col("received_at").alias("valid_from")).agg(F.max(F.struct(*ranked)).alias("v"))
    return best.select("order_id", *[F.col(f"v.{c}").alias(c) for c in ORDER_COLUMNS[1:]], "valid_from")


def dated_history(versions: DataFrame) -> DataFrame:
    """Versions that differ from the order's one before, each valid until the next (NULL: still)."""
    in_order = Window.partitionBy("order_id").orderBy("valid_from")
    state = F.struct(*ORDER_COLUMNS[1:])
    changed = versions.withColumn("_before", F.lag(state).over(in_order)) \
        .where(~F.col("_before").eqNullSafe(state))
    until = F.lead("valid_from").over(in_order)
    return changed.withColumn("valid_to", until).withColumn("is_current", F.col("valid_to").isNull()) \
        .select(*HISTORY_COLUMNS)


def order_status_transitions(raw_orders: DataFrame) -> DataFrame:
    """Each order's statuses in the order they arrived, and how often each change occurs.

    Rows with the status of the row before are one entry, so repeats change nothing. Equal
    arrival times are ordered by status (exact text, NULL first).
    """
    rows = raw_orders.where(F.col("order_id").isNotNull()).select("order_id", "received_at", "order_status").distinct()
    in_order = Window.partitionBy("order_id").orderBy("received_at", F.col("order_status").asc_nulls_first())
    first = F.row_number().over(in_order) == 1
    entries = rows.withColumns({"_first": first, "from_status": F.lag("order_status").over(in_order)}) \
        .where(F.col("_first") | ~F.col("order_status").eqNullSafe(F.col("from_status")))
    steps = entries.select("order_id", F.row_number().over(in_order).alias("step"), "from_status",
                           F.col("order_status").alias("to_status"), "received_at", "_first")
    counts = steps.groupBy("_first", F.col("from_status").alias("_from"), F.col("to_status").alias("_to")) \
        .agg(F.count(F.lit(1)).alias("transition_count"))
    same = (steps["_first"] == counts["_first"]) & steps["from_status"].eqNullSafe(counts["_from"]) \
        & steps["to_status"].eqNullSafe(counts["_to"])
    return steps.join(counts, same).select("order_id", "step", "from_status", "to_status", "received_at", "transition_count")
