"""Split the feeds before a build into rows that pass the declared tests and rejected rows.

``accepted`` has the layout of a feed folder, so a build can read it in place of the feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.money import money
from shopledger.operators import constraints
from shopledger.operators.staging import STAGED_NAMES
from shopledger.sources.schemas import FEED_ID
from shopledger.sources.tables import remove_own_snapshot, write_snapshot

REASONS, POSITION = "reasons", "_position"
AMOUNTS = {"gross_sale_amount", "tax_amount"}  # tested as staging rounds them


def _breaks(test: constraints.DataTest) -> Column | None:
    """Whether a feed row violates the test, if that shows in the row alone."""
    value = money(test.column_name) if test.column_name in AMOUNTS else F.col(test.column_name)
    if test.test == "not_null":
        return value.isNull()
    if test.test == "accepted_range":
        return value.isNotNull() & ~constraints.in_range(value, **test.kwargs)
    if test.test == "accepted_values":
        return value.isNotNull() & ~value.isin(list(test.kwargs["values"]))
    return None


def check_rows(raw: DataFrame, feed: str, accepted_orders: DataFrame | None) -> DataFrame:
    """Feed rows with the tests that each fails on its own, or for want of an accepted order."""
    tests = [t for t in constraints.DEFAULT_TESTS if t.model == STAGED_NAMES[feed]]
    failed = [F.when(_breaks(t), f"{t.test} {t.column_name}") for t in tests if _breaks(t) is not None]
    rows = raw
    if any(t.test == "relationships" for t in tests):
        known = accepted_orders.select(F.col("order_id").alias("_known"))
        rows = raw.join(known, F.col("order_id") == F.col("_known"), "left")
        failed.append(F.when(F.col("order_id").isNotNull() & F.col("_known").isNull(), "relationships order_id"))
    return rows.select(*raw.columns, F.sort_array(F.array_compact(F.array(*failed))).alias(REASONS),
                       F.monotonically_increasing_id().alias(POSITION))


def repeated_ids(checked: DataFrame, feed: str) -> DataFrame:
    """Hashes of the ids that more than one passing row has."""
    passing = checked.where(F.size(REASONS) == 0)
    return passing.groupBy(F.xxhash64(FEED_ID[feed]).alias("_repeated")).agg(F.count(F.lit(1)).alias("_n")) \
        .where("_n > 1").select("_repeated")


def split_repeats(checked: DataFrame, feed: str, repeated: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The accepted rows, one per id, and all others with their reasons.

    The row received last is accepted; of orders received together, the one with the greatest
    status, then gross sale; then the greatest by the columns in table order. ``checked`` must be a
    stored table, since identical rows are told apart by their position. ``repeated`` are its
    :func:`repeated_ids`, best stored as well: while they are few, Spark sends them to the rows, and
    only rows with such an id are shuffled. An id with very many rows is never in one task.
    """
    own_id = FEED_ID[feed]
    repeated = repeated_ids(checked, feed) if repeated is None else repeated
    columns = [c for c in checked.columns if c not in (REASONS, POSITION)]
    first = ["received_at"]
    if feed == "shop_orders":
        first += ["order_status", money("gross_sale_amount").alias("_gross")]
    passing, listed = checked.where(F.size(REASONS) == 0), F.xxhash64(own_id) == F.col("_repeated")
    several = passing.join(repeated, listed, "left_semi")
    best = several.groupBy(F.col(own_id).alias("_id")).agg(
        F.max(F.struct(F.struct(*first).alias("_first"), *columns, POSITION)).alias("_best"))
    accepted = passing.join(repeated, listed, "left_anti").select(*columns).unionByName(
        best.select(*[F.col(f"_best.{c}").alias(c) for c in columns]))
    kept = best.select("_id", F.col(f"_best.{POSITION}").alias("_kept"))
    repeats = several.join(kept, F.col(own_id) == F.col("_id")).where(F.col(POSITION) != F.col("_kept")).select(
        *columns, F.array(F.lit(f"unique {own_id}")).alias(REASONS))
    return accepted, checked.where(F.size(REASONS) > 0).select(*columns, REASONS).unionByName(repeats)


def quarantine_feed_rows(spark: SparkSession, raw: dict, folder: str) -> DataFrame:
    """Write each feed's rows to ``accepted`` and ``rejected`` below ``folder``; list the rejected ones.

    ``folder`` must not hold an earlier split. Orders come first, since other rows need an accepted one.
    """
    listed, orders = None, None
    for feed, own_id in FEED_ID.items():
        checked = write_snapshot(check_rows(raw[feed], feed, orders), f"{folder}/checked/{feed}")
        rows = spark.read.parquet(checked)
        repeated = write_snapshot(repeated_ids(rows, feed), f"{folder}/repeated/{feed}")
        accepted, rejected = split_repeats(rows, feed, spark.read.parquet(repeated))
        accepted.write.parquet(f"{folder}/accepted/{feed}.parquet")
        rejected.write.parquet(f"{folder}/rejected/{feed}.parquet")
        remove_own_snapshot(spark, checked)
        remove_own_snapshot(spark, repeated)
        if feed == "shop_orders":
            orders = spark.read.parquet(f"{folder}/accepted/{feed}.parquet")
        part = spark.read.parquet(f"{folder}/rejected/{feed}.parquet").select(
            F.lit(feed).alias("feed"), F.col(own_id).alias("record_id"), "order_id", "received_at", REASONS)
        listed = part if listed is None else listed.unionByName(part)
    return listed
