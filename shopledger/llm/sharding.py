"""Sharding over fixed virtual slots.

Records hash into a fixed number of slots. A small versioned map assigns slots to shards;
rebalancing edits the map, so records move only with their slots.
Empty input gives an empty result; a record without a key is placed by its content, so
that such records spread over the slots too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

N_SLOTS = 4096
MAP_SCHEMA = "version int, virtual_slot int, shard int"


def virtual_slot(key: Column, content_hash: Column, n_slots: int = N_SLOTS) -> Column:
    """The slot of a record: by its key, or by its content where the key is NULL."""
    chosen = F.when(key.isNull(), F.xxhash64(content_hash)).otherwise(F.xxhash64(key))
    return F.pmod(chosen, F.lit(n_slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and records per slot, from records with ``virtual_slot`` and ``size``."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("slot_bytes"),
                                               F.count(F.lit(1)).alias("slot_rows"))


def edit_slot_map(spark: SparkSession, sizes: DataFrame, n_shards: int,
                  slot_map: DataFrame | None = None, n_slots: int = N_SLOTS) -> DataFrame:
    """The next version of the slot map, with bytes spread evenly over ``n_shards``.

    A slot stays where ``slot_map`` has it while its shard is within an even share. The
    other slots go, largest first, each to the shard with the fewest bytes. Without a map
    all slots are dealt out this way, as version 1. The work is on ``n_slots`` rows.
    """
    before = slot_map if slot_map is not None else spark.createDataFrame([], MAP_SCHEMA)
    slots = (spark.range(n_slots).select(F.col("id").cast("int").alias("virtual_slot"))
             .join(sizes.select("virtual_slot", "slot_bytes"), "virtual_slot", "left")
             .join(before, "virtual_slot", "left")
             .withColumn("slot_bytes", F.coalesce("slot_bytes", F.lit(0).cast("long")))
             .withColumn("shard", F.when(F.col("shard") < n_shards, F.col("shard"))))
    largest_first = Window.partitionBy("shard").orderBy(F.desc("slot_bytes"), "virtual_slot")
    total = slots.agg(F.sum("slot_bytes").alias("total_bytes"),
                      (F.coalesce(F.max("version"), F.lit(0)) + 1).cast("int").alias("next_version"))
    slots = slots.crossJoin(F.broadcast(total)).withColumn(
        "stays", F.col("shard").isNotNull()
        & (F.sum("slot_bytes").over(largest_first) * n_shards <= F.col("total_bytes")))

    slot = F.struct(F.col("slot_bytes"), (-F.col("virtual_slot")).alias("minus_slot"), F.col("shard"))
    gathered = slots.groupBy("next_version").agg(
        F.collect_list(F.when(F.col("stays"), slot)).alias("kept"),
        F.sort_array(F.collect_list(F.when(~F.col("stays"), slot)), asc=False).alias("moving"))

    def load(shard: Column) -> Column:
        own = F.filter("kept", lambda s: s.shard == shard)
        return F.struct(F.aggregate(own, F.lit(0).cast("long"), lambda a, s: a + s.slot_bytes).alias("b"),
                        F.size(own).alias("n"), shard.alias("shard"))

    def deal(state: Column, s: Column) -> Column:
        to = F.array_min(state.loads).shard
        return F.struct(
            F.transform(state.loads, lambda x: F.when(
                x.shard == to, F.struct((x.b + s.slot_bytes).alias("b"), (x.n + 1).alias("n"),
                                        x.shard.alias("shard"))).otherwise(x)).alias("loads"),
            F.concat(state.dealt, F.array(to)).alias("dealt"))

    start = F.struct(F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)), load).alias("loads"),
                     F.array().cast("array<int>").alias("dealt"))
    dealt = gathered.withColumn("dealt", F.aggregate("moving", start, deal, lambda s: s.dealt))
    pairs = F.concat(
        F.transform("kept", lambda s: F.struct((-s.minus_slot).alias("virtual_slot"), s.shard.alias("shard"))),
        F.zip_with("moving", "dealt",
                   lambda s, to: F.struct((-s.minus_slot).alias("virtual_slot"), to.alias("shard"))))
    return dealt.select(F.col("next_version").alias("version"), F.inline(pairs))


def place(records: DataFrame, sizes: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``shard`` and ``slot``, the record's place in its shard, counted from 0.

    Places are numbered inside each virtual slot and moved on by the rows of the shard's
    earlier slots, so no task sorts a whole shard.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slot_map.join(sizes, "virtual_slot")
              .withColumn("first_place", F.coalesce(F.sum("slot_rows").over(earlier), F.lit(0)))
              .select("virtual_slot", "version", "shard", "first_place"))
    within = Window.partitionBy("virtual_slot").orderBy(*order)
    return (records.withColumn("_place", F.row_number().over(within) - 1)
            .join(starts, "virtual_slot")
            .withColumn("slot", F.col("first_place") + F.col("_place"))
            .drop("_place", "first_place"))


def shard_documents(docs: DataFrame, n_shards: int = 24, n_slots: int = N_SLOTS,
                    slot_map: DataFrame | None = None) -> DataFrame:
    """Each document's shard and its place there, with bytes near equal between shards.

    A document counts as the UTF-8 bytes of its text (none for NULL) plus 8. Pass the
    current ``slot_map`` to rebalance it instead of starting anew.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).withColumn("virtual_slot", virtual_slot(F.col("doc_id"), F.col("text_crc32"), n_slots))
    sizes = slot_sizes(records)
    new_map = edit_slot_map(docs.sparkSession, sizes, n_shards, slot_map, n_slots)
    return place(records, sizes, new_map, ["doc_id", "text_crc32", "size"])
