"""Benchmark decontamination by a prefix-filtered containment join.

An item's windows (13 consecutive words, or the whole of a shorter item) must occur word
for word. Then one word of each window is prefix enough for the join: its rarest in the
corpus. The positions that this word gives are checked against the document's bounds, and
the words there against the window.
NULL texts have no words. Items without words match nothing; a NULL ``item_id`` marks words
as hit but is not listed. Repeated documents each get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
MIN_SHARE_PERCENT = 5
MAX_BROADCAST_WINDOWS = 100_000  # some 20 MB; beyond that, words are shuffled to the windows
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    text = F.coalesce(text, F.lit(""))
    # translate() goes character by character; an all-ASCII text can take the fast way.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)) \
        .otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def item_windows(benchmark: DataFrame, n_words: int = WINDOW_WORDS) -> DataFrame:
    """Each distinct window with the items it is from."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - n_words + 1, F.lit(1)))
    windows = F.transform(starts, lambda i: F.slice("words", i, n_words))
    return items.select("item_id", F.explode(windows).alias("window")) \
        .groupBy("window").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))


def add_rarest_word(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Adds each window's word that is rarest in the corpus, and the word's place in it."""
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = docs.select(F.explode(words(F.col("text"))).alias("word")).groupBy("word").count() \
        .join(vocabulary, "word")
    rarest = (windows.select("window", F.explode("window").alias("word")).join(counts, "word", "left")
              .groupBy("window").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "word")).alias("rarest")))
    return windows.join(rarest, "window").select(
        "window", "item_ids", F.col("rarest.word").alias("word"),
        (F.array_position("window", F.col("rarest.word")) - 1).cast("int").alias("offset"))


def document_key() -> Column:
    """Joins a document to its candidates, also without an id. These are checked against the
    text afterwards, so documents that share a key do no harm."""
    return F.xxhash64("doc_id", "text")


def candidates(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document key the windows that fit around one of its words, unverified."""
    each = docs.select(document_key().alias("_key"), words(F.col("text")).alias("words")) \
        .select("_key", F.size("words").alias("n_words"), F.posexplode("words").alias("place", "word"))
    start = F.col("place") - F.col("offset")
    return (each.join(windows, "word")
            .where((start >= 0) & (start + F.size("window") <= F.col("n_words")))
            .groupBy("_key").agg(F.collect_set(F.struct(start.alias("start"), "window", "item_ids")).alias("_found")))


def covered(spans: Column) -> Column:
    """Words inside at least one of the spans, which may overlap."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(F.array_sort(spans), start, lambda a, s: F.struct(
        F.greatest(a.end, s.end).alias("end"),
        (a.n + F.greatest(F.lit(0), s.end - F.greatest(s.start, a.end))).alias("n")), lambda a: a.n)


def find_contamination(docs: DataFrame, benchmark: DataFrame, n_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside occurring windows), ``item_ids``
    (whose windows occur) and ``contaminated`` (5 % of the words or more are hit)."""
    windows = add_rarest_word(item_windows(benchmark, n_words), docs).checkpoint()
    small = windows.count() <= MAX_BROADCAST_WINDOWS
    found = candidates(docs, F.broadcast(windows) if small else windows)
    checked = docs.withColumn("_key", document_key()).join(found, "_key", "left").withColumn("_words", words(F.col("text")))
    exact = F.filter("_found", lambda c: F.slice("_words", c.start + 1, F.size(c.window)) == c.window)
    checked = checked.withColumn("n_words", F.size("_words").cast("long")).withColumn("_hits", exact)
    spans = F.transform("_hits", lambda c: F.struct(c.start.alias("start"), (c.start + F.size(c.window)).alias("end")))
    ids = F.sort_array(F.array_distinct(F.flatten(F.transform("_hits", lambda c: c.item_ids))))
    n_hit = F.coalesce(covered(spans), F.lit(0)).cast("long")
    return (checked.withColumn("n_hit", n_hit)
            .withColumn("item_ids", F.coalesce(ids, F.array().cast(windows.schema["item_ids"].dataType)))
            .withColumn("contaminated", (F.col("n_hit") > 0)
                        & (F.col("n_hit") * 100 >= F.col("n_words") * MIN_SHARE_PERCENT))
            .drop("_key", "_found", "_words", "_hits"))
