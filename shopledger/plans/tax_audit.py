"""The audit file of each monthly tax return: its tax lines, numbered without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.functions.dates import month_start
from shopledger.operators.marts import filing_orders
from shopledger.sources.tables import remove_own_snapshot, write_snapshot

RETURN = ["tax_month", "destination_country"]
LINE_ORDER = ["transaction_date", "tax_transaction_id", "order_id", "channel", "tax_type", "taxable_amount",
              "tax_rate", "tax_amount", "currency"]
AUDIT_COLUMNS = [*RETURN, "line_number", *LINE_ORDER]
COPIES_AT_ONCE = 100_000
POSITION = "_position"


def filed_lines(tax: DataFrame, orders: DataFrame) -> DataFrame:
    """The lines of every return, with how often each counts (``_copies``) and a position of its own."""
    lines = tax.where(F.col("order_id").isNotNull()).withColumn("tax_month", month_start("transaction_date"))
    return lines.join(filing_orders(orders), "order_id").select(
        *RETURN, *LINE_ORDER, F.col("n_rows").alias("_copies"), F.monotonically_increasing_id().alias(POSITION))


def number_lines(parts: DataFrame) -> DataFrame:
    """Lines with their number in the return, from 1.

    ``parts`` are lines sorted into ranges, ``_part`` being the range. A line's number is the lines
    of its return in earlier ranges plus its place in its own, so a return of any size is numbered
    by many tasks.
    """
    earlier = Window.partitionBy(*RETURN).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("_part", *RETURN).agg(F.sum("_copies").alias("_lines")).select(
        F.col("_part").alias("_p"), F.col("tax_month").alias("_m"), F.col("destination_country").alias("_c"),
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_start"))
    place = Window.partitionBy("_part", *RETURN).orderBy(*LINE_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    same = (F.col("_part") == F.col("_p")) & F.col("tax_month").eqNullSafe(F.col("_m")) \
        & F.col("destination_country").eqNullSafe(F.col("_c"))
    last = F.col("_start") + F.col("_place")
    numbered = parts.withColumn("_place", F.sum("_copies").over(place)).join(starts, same).withColumn("_last", last)
    # Copies are written out in blocks, so that a line with very many takes little memory.
    blocks = numbered.withColumn("_block", F.explode(F.sequence(
        F.col("_last") - F.col("_copies") + 1, "_last", F.lit(COPIES_AT_ONCE).cast("long"))))
    upto = F.least(F.col("_block") + COPIES_AT_ONCE - 1, F.col("_last"))
    return blocks.withColumn("line_number", F.explode(F.sequence("_block", upto))).select(*AUDIT_COLUMNS)


def write_tax_audit_file(spark: SparkSession, tax: DataFrame, orders: DataFrame, folder: str) -> DataFrame:
    """Write every return's lines to a folder of its own, and read them all back.

    The folders are named by month and country. A missing value has a name that no value has.
    """
    # Stored, since sorting into ranges reads the lines twice. Their positions then stay the same, and
    # spread a line that was delivered very often over several ranges.
    lines = write_snapshot(filed_lines(tax, orders), f"{folder}/lines")
    ranges = spark.read.parquet(lines).repartitionByRange(*RETURN, *LINE_ORDER, POSITION).drop(POSITION)
    sorted_lines = write_snapshot(ranges.withColumn("_part", F.spark_partition_id()), f"{folder}/sorted")
    remove_own_snapshot(spark, lines)
    country = F.when(F.col("destination_country").isNull(), "none").otherwise(F.concat(F.lit("country "), "destination_country"))
    named = number_lines(spark.read.parquet(sorted_lines)).withColumns({
        "return_month": F.coalesce(F.date_format("tax_month", "'month 'yyyy-MM"), F.lit("none")), "return_country": country})
    # The lines of a return meet in few tasks; Spark splits large returns.
    by = ["return_month", "return_country"]
    returns = write_snapshot(named.hint("rebalance", *by), f"{folder}/returns", partition_by=by)
    remove_own_snapshot(spark, sorted_lines)
    return spark.read.parquet(returns).select(*AUDIT_COLUMNS)
