"""Each operator applied to a folder of Parquet tables, with production parameters.

Every function takes ``(spark, source_dir)`` and returns one row per document, or per piece of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import (
    decontamination, encoding, fertility, line_dedup, near_duplicates, neighbours, packing, passages, secrets,
    sharding, suffixes, token_links,
)
from shopledger.session import checkpoint_dir


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table of the folder; jobs that checkpoint find the shared folder set."""
    checkpoint_dir(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items found in each."""
    found = decontamination.find_contamination(table(spark, source_dir, "documents").select("doc_id", "text"),
                                               table(spark, source_dir, "benchmark"))
    ids = F.array_join(F.sort_array(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), "contaminated")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in each document. Documents stand for repositories, sources for owners."""
    found = secrets.scan_secrets(table(spark, source_dir, "documents"), repository="doc_id", owner="source")

    def count(kind):
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secrets.PATTERNS),
                        F.sha2(secrets.as_text("base"), 256).alias("base_sha256"),
                        secrets.as_text("spans").alias("spans"),
                        F.size(F.filter("spans", lambda s: s.owner_specific)).alias("n_owner_specific"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents dealt into 24 shards of near equal bytes."""
    placed = sharding.shard_documents(table(spark, source_dir, "documents"), n_shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "version")


def fertility_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents kept or rejected by base rules and tokenizer fertility."""
    measured = fertility.apply_rules(table(spark, source_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return measured.select(*first, "n_tokens", "chars_per_token", "byte_share", "token_entropy")


def held_out() -> Column:
    """A fifth of the documents, by their id; their labels are never learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def learnable_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labels that may be learned."""
    return table(spark, source_dir, "labels").where(~held_out())


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's chance of being marked good, by its passages."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    model = passages.train(docs, learnable_labels(spark, source_dir), "quality")
    return passages.score_documents(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's chance of being toxic, with the labelled documents nearest to it."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    index = neighbours.build_index(docs, learnable_labels(spark, source_dir), "toxic")
    return neighbours.score_by_neighbours(docs, index, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.col("score_examples").alias("nearest_examples"))


def token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes they decode to."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    decoded = encoding.decode_documents(encoding.encode_documents(docs).select("doc_id", "token_ids"))
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links to other texts."""
    found = near_duplicates.find_near_duplicates(table(spark, source_dir, "documents"))
    return found.select("doc_id", "class_id", "n_links", "is_representative")


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the lines that repeat, or nearly repeat, an earlier line."""
    return line_dedup.remove_repeated_lines(table(spark, source_dir, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier documents have."""
    cut = suffixes.remove_repeated_passages(table(spark, source_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's pieces and their places in sequences of 4,096 tokens."""
    pieces = packing.cut_documents(table(spark, source_dir, "documents").select("doc_id", "text"))
    placed = packing.place_pieces(packing.store_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))
    return placed.select("doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
                         "sequence_id", "offset")


def tokenizer_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How two tokenizers' tokens overlap in each document, and how usual its links are."""
    aligned = token_links.align_documents(table(spark, source_dir, "documents").select("doc_id", "text"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = token_links.store_alignment(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return token_links.score_links(stored).select(
        "row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
