"""Corpus preparation from raw documents to token ids, one stage after another.

Each stage takes ``(spark, docs, source_dir)``. ``run`` writes what a stage keeps as Parquet
and gives it to the next, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import decontamination, encoding, line_dedup, near_duplicates, passages
from shopledger.llm.queries import learnable_labels, table
from shopledger.session import checkpoint_dir, work_folder

MIN_QUALITY = 0.3


def set_aside(docs: DataFrame) -> DataFrame:
    """Ids and texts, and all other columns in ``_row``, where no operator's own columns clash with them."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("_row"))


def put_back(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return found.select(*[F.col(c) if c in ("doc_id", "text") else F.col("_row")[c].alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that the passage classifier, learned from ``labels``, rejects."""
    model = passages.train(docs, learnable_labels(spark, source_dir), "quality")
    scored = passages.score_documents(docs, model, "_score")
    return scored.where(F.col("_score") >= MIN_QUALITY).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes out lines like an earlier one. Documents that lose all their words go."""
    checkpoint_dir(spark)
    left = line_dedup.remove_repeated_lines(set_aside(docs))
    left = put_back(left.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_lines"))), docs)
    return left.select([F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c
                        for c in docs.columns])


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the first document of each class of near duplicates."""
    checkpoint_dir(spark)
    first = near_duplicates.find_near_duplicates(docs).where("is_representative") \
        .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    hashed = docs.withColumn("_text_hash", near_duplicates.text_hash())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    return hashed.join(first, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents with passages of the benchmark."""
    found = decontamination.find_contamination(set_aside(docs), table(spark, source_dir, "benchmark"))
    return put_back(found.where(~F.col("contaminated")), docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Adds token ids, and whether they decode to the text."""
    decoded = encoding.decode_documents(encoding.encode_documents(docs))
    return decoded.withColumn("decodes", F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).drop("decoded")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_copies),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Applies all stages to ``documents``. Each stage's rows stay in ``output_dir``, by
    default a new folder under the session's checkpoint folder."""
    docs = table(spark, source_dir, "documents")
    output_dir = output_dir or work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{output_dir}/stage-{number}"
        stage(spark, docs, source_dir).write.mode("errorifexists").parquet(path)
        docs = spark.read.parquet(path)
    return docs
