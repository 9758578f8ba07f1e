"""Near-duplicate documents by a chosen-path join on word shingles.

Documents are sets of five consecutive words; two are linked if their sets' Jaccard
similarity is at least 0.8. Each run puts a set into the bucket of one shared token that it
samples (its smallest shingle under the run's hash). Crowded buckets are split again on
further tokens. Small buckets are compared by brute force, with exact similarities.

A pair at the threshold meets in a run with a chance of 0.8^depth. Four runs without a split
find it with a chance of 99.8 %. A set whose buckets were split takes part in further runs
until its chance is as good again: nine runs if all are split twice.

Texts with the same shingles are compared once, through one set. A text of fewer than five
words is one shingle. NULL and empty texts have none: they are linked to nothing and are
classes of their own. Rows repeated in full form one class.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.arrays import WHITE_SPACE, add_columns, mix, shingle_hashes, span_hashes, spans_of, text_bytes
from shopledger.llm.components import connected_components

WORDS = 5
THRESHOLD = 0.8
RUNS = 4  # of every set
DEPTH = 3
MISSED = (1 - THRESHOLD) ** RUNS  # the chance to miss a pair at the threshold
MAX_RUNS = math.ceil(math.log(MISSED) / math.log(1 - THRESHOLD ** DEPTH))
CROWDED = 1_000
BLOCK = 2_000
CELLS = 4_000_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, sorted, and where each text's begin."""
    data, offsets = text_bytes(texts)
    starts, ends, doc = spans_of(data, offsets, WHITE_SPACE)
    words = span_hashes(data, starts, ends)
    shingles, of = shingle_hashes(words, doc, WORDS)
    first_word = np.searchsorted(doc, np.arange(len(texts) + 1))
    n_words = np.diff(first_word)
    short = np.flatnonzero((n_words > 0) & (n_words < WORDS))
    whole = np.zeros(len(short), np.uint64)
    for i in range(WORDS - 1):
        more = n_words[short] > i
        whole[more] = mix(whole[more] * np.uint64(31) + words[first_word[short[more]] + i])
    shingles, of = np.r_[shingles, whole], np.r_[of, short]
    order = np.lexsort((shingles, of))
    shingles, of = shingles[order], of[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(of[new], np.arange(len(texts) + 1))


def sketch(texts: pa.Array) -> list:
    """A hash of each text's set, and its smallest shingle for every run and depth."""
    shingles, first = shingle_sets(texts)
    has = np.flatnonzero(np.diff(first))
    some = len(has) > 0
    total = np.add.reduceat(mix(shingles + np.uint64(1)), first[has]) if some else shingles
    tokens = np.stack([np.minimum.reduceat(mix(shingles ^ np.uint64(7919 * i)), first[has]) if some else shingles
                       for i in range(1, MAX_RUNS * DEPTH + 1)], 1)
    hashes = pa.array(total.view(np.int64)).take(pa.array(_places(has, len(texts))))
    lists = pa.array(list(tokens.view(np.int64)), pa.list_(pa.int64())).take(pa.array(_places(has, len(texts))))
    return [hashes, lists]


def _places(has: np.ndarray, n: int) -> pa.Array:
    """Each text's place among those with shingles, or NULL."""
    places = np.zeros(n, np.int64)
    places[has] = np.arange(len(has))
    missing = np.ones(n, bool)
    missing[has] = False
    return pa.array(places, mask=missing)


def place_in_buckets(sets: DataFrame, first_run: Column, last_run: Column) -> DataFrame:
    """``set_hash``, ``bucket`` and ``depth`` for each of the runs; crowded buckets are split."""
    paths = sets.select("set_hash", F.explode(F.sequence(first_run, last_run)).alias("run"), "tokens") \
        .select("set_hash", F.slice("tokens", F.col("run") * DEPTH + 1, F.lit(DEPTH)).alias("tokens"),
                F.xxhash64("run", F.element_at("tokens", F.col("run") * DEPTH + 1)).alias("bucket"),
                F.lit(1).alias("depth")).checkpoint()
    for depth in range(2, DEPTH + 1):
        crowded = paths.groupBy("bucket").count().where(F.col("count") > CROWDED).select("bucket", F.lit(True).alias("crowded"))
        if crowded.isEmpty():
            break
        deeper = F.xxhash64("bucket", F.element_at("tokens", depth))
        paths = paths.join(crowded, "bucket", "left").select(
            "set_hash", "tokens", F.when(F.col("crowded"), deeper).otherwise(F.col("bucket")).alias("bucket"),
            F.when(F.col("crowded"), depth).otherwise(F.col("depth")).alias("depth")).checkpoint()
    return paths.drop("tokens")


def choose_paths(sets: DataFrame) -> DataFrame:
    """Each set's groups to be compared, with their sizes, from as many runs as it needs."""
    paths = place_in_buckets(sets, F.lit(0), F.lit(RUNS - 1))
    # Further runs may all be split to the full depth. Of a pair, the set that stops first
    # has had runs enough, and the other took part in all of them.
    missed = F.sum(F.log(1 - F.pow(F.lit(THRESHOLD), "depth")))
    further = F.ceil((math.log(MISSED) - missed) / math.log(1 - THRESHOLD ** DEPTH) - 1e-6).cast("int")
    unsure = paths.groupBy("set_hash").agg(further.alias("further"), F.max("depth").alias("depth")) \
        .where("depth > 1").drop("depth").checkpoint()
    if not unsure.isEmpty():
        again = place_in_buckets(sets.join(unsure, "set_hash"), F.lit(RUNS), F.col("further") + (RUNS - 1))
        paths = paths.unionByName(again)
    # Runs that put the same sets together need to compare them once.
    members = F.struct(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("set_hash")), F.sum(F.col("set_hash") % 1_000_003))
    shared = paths.groupBy("bucket").agg(members.alias("m")).where("m.n > 1") \
        .select("bucket", F.xxhash64("m").alias("group"), F.col("m.n").alias("n_group"))
    return paths.join(shared, "bucket").select("set_hash", "group", "n_group").distinct()


def links_within(table: pa.Table) -> pa.Table:
    """Links among a bucket's sets: how many each has, and its component's smallest set.

    A pair that shares several buckets counts in the one with the smallest number.
    """
    names = table["set_hash"].to_numpy()
    n = len(names)
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets], float)
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(n), sizes.astype(int))
    shared = np.bincount(column, minlength=len(values)) > 1
    column_of = np.cumsum(shared) - 1
    row, column = row[shared[column]], column_of[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = max(1, CELLS // n)
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [low, low + width])
        present = np.zeros((n, width), np.float32)
        present[row[a:b], column[a:b] - low] = 1
        common += present @ present.T
    groups = np.full((n, MAX_RUNS), -1, np.int64)
    for i, g in enumerate(table["groups"].to_pylist()):
        groups[i, :len(g)] = g
    here, side = table["group"][0].as_py(), table["side"].to_numpy()
    across = table["low"][0].as_py() != table["high"][0].as_py()
    n_links, root = np.zeros(n, np.int64), np.arange(n)
    linked = np.zeros((n, n), bool)
    for i in range(n):
        union = sizes[i] + sizes - common[i]
        near = common[i] >= THRESHOLD * union - 1e-6
        near[i] = False
        linked[i] = near & (side != side[i]) if across else near
        js = np.flatnonzero(linked[i])
        both = (groups[js][:, :, None] == groups[i][None, None, :]).any(2) & (groups[js] != -1)
        first = np.where(both, groups[js], np.iinfo(np.int64).max).min(1)
        n_links[i] = (first == here).sum()
    order = np.argsort(names)
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    root = rank
    while True:
        closer = np.array([min(root[i], root[linked[i]].min(initial=n)) for i in range(n)])
        if (closer == root).all():
            break
        root = closer
    return pa.table({"set_hash": names, "root": names[order][root], "n_links": n_links})


def compare(docs: DataFrame, sets: DataFrame, buckets: DataFrame) -> DataFrame:
    """``links_within`` over all buckets. Very large ones are dealt out as pairs of blocks."""
    grouped = buckets.groupBy("set_hash").agg(
        F.collect_set("group").alias("groups"), F.collect_set(F.struct("group", "n_group")).alias("own"))
    chosen = sets.join(grouped, "set_hash").withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    same = docs.doc_id.eqNullSafe(F.col("_id")) & (docs.text_hash == F.col("_hash"))
    texts = docs.join(chosen, same).select("set_hash", "groups", "own", "text").dropDuplicates(["set_hash"])

    def make():
        def compute(part):
            shingles, first = shingle_sets(part)
            return [pa.array([shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())]
        return compute

    each = add_columns(texts, "shingles binary", make, ["set_hash", "groups", "own"]) \
        .select("set_hash", "groups", "shingles", F.inline("own"))
    n_blocks = F.ceil(F.col("n_group") / BLOCK).cast("int")
    each = each.withColumn("side", F.pmod(F.xxhash64("set_hash", F.lit(1)), n_blocks).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    each = each.withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other")).drop("other", "n_group")
    return each.groupBy("group", "low", "high").applyInArrow(links_within, "set_hash long, root long, n_links long")


def text_hash() -> Column:
    """Tells apart rows that share an id."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: its class, and how many different texts it is linked to.

    ``class_id`` is the smallest ``doc_id`` of the class; ``is_representative`` marks that
    document. ``text_hash`` tells apart rows that share an id.
    """
    docs = docs.select("doc_id", "text", text_hash().alias("text_hash"))
    sketched = add_columns(docs, "set_hash long, tokens array<long>", lambda: sketch, ["doc_id", "text_hash"]).checkpoint()
    sets = sketched.where(F.col("set_hash").isNotNull()).groupBy("set_hash").agg(
        F.min(F.struct("doc_id", "text_hash", "tokens")).alias("first")).select("set_hash", "first.*")
    links = compare(docs, sets.drop("tokens"), choose_paths(sets)).checkpoint()
    roots = connected_components(links.where("root <> set_hash").select(F.col("set_hash").alias("a"), F.col("root").alias("b")))
    n_links = links.groupBy("set_hash").agg(F.sum("n_links").alias("n_links"))
    alone = F.xxhash64("doc_id", "text_hash")
    placed = (sketched.drop("tokens").join(roots.withColumnRenamed("node", "set_hash"), "set_hash", "left")
              .join(n_links, "set_hash", "left")
              .withColumn("is_empty", F.col("set_hash").isNull())
              .withColumn("root", F.coalesce("root", "set_hash", alone)))
    first = placed.groupBy("is_empty", "root").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    return placed.join(first, ["is_empty", "root"]).select(
        "doc_id", "text_hash", F.col("first.doc_id").alias("class_id"),
        F.struct("doc_id", "text_hash").eqNullSafe(F.col("first")).alias("is_representative"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
