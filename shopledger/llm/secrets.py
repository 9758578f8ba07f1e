"""Secret scan with ownership counts over the whole corpus.

Three fixed patterns find secrets in each text. Long random-looking strings that they miss
are reported too, but only while few owners hold them: a key in many owners' repositories
is a copied example, one held by a single owner is likely live.
A text's spans are found in a few passes over its matches, however many there are.
NULL and empty texts have no spans. Repeated rows each get the same result. A NULL
repository or owner is not counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# kind: (pattern, group whose length counts, least length)
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
LONG_STRING = r"[A-Za-z0-9+/_=-]{20,}"
MAX_OWNERS = 2
RUN = 200
FAR = 2**31 - 1
SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value_hash:bigint>>"


def running(values: Column, start: int, combine) -> Column:
    """``combine`` of each value and all before it, as numbers.

    Results collect in short runs, since adding to one long array copies it each time.
    """
    def step(state: Column, value: Column) -> Column:
        now, full = combine(state.now, value), F.size(state.run) >= RUN
        return F.struct(now.alias("now"),
                        F.when(full, F.array(now)).otherwise(F.concat(state.run, F.array(now))).alias("run"),
                        F.when(full, F.concat(state.runs, F.array(state.run))).otherwise(state.runs).alias("runs"))

    empty = F.struct(F.lit(start).alias("now"), F.array().cast("array<int>").alias("run"),
                     F.array().cast("array<array<int>>").alias("runs"))
    return F.aggregate(values, empty, step, lambda s: F.flatten(F.concat(s.runs, F.array(s.run))))


def find_spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int,
               wanted=lambda value: F.lit(True)) -> Column:
    """Spans of a pattern's leftmost matches: code point offsets, end exclusive.

    The text between the matches gives their offsets. ``rank`` orders kinds that start
    at the same place.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    ends = running(F.zip_with(gaps, found, lambda gap, m: F.length(gap) + F.length(m)), 0, lambda at, n: at + n)
    matches = F.zip_with(F.zip_with(found, ends, lambda m, end: F.struct((end - F.length(m)).alias("start"), end.alias("end"))),
                         values, lambda m, v: F.struct(m.start.alias("start"), m.end.alias("end"), v.alias("value")))
    kept = F.filter(matches, lambda m: (F.length(m.value) >= least) & wanted(m.value))
    spans = F.transform(kept, lambda m: F.struct(
        m.start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m.end.alias("end"),
        F.xxhash64(m.value).alias("value_hash")))
    return F.when(F.size(found) > 0, spans.cast(SPAN)).otherwise(F.array().cast(SPAN))


def apart_from_base(spans: str) -> Column:
    """The other spans among ``spans``, sorted, that overlap none of the fixed patterns' spans."""
    def edge(side: str, otherwise: int) -> Column:
        return F.transform(spans, lambda s: F.when(s.rank < len(PATTERNS), s[side]).otherwise(otherwise))

    before = running(edge("end", 0), 0, F.greatest)
    after = F.reverse(running(F.reverse(edge("start", FAR)), FAR, F.least))
    free = F.zip_with(before, after, lambda b, a: F.struct(b.alias("before"), a.alias("after")))
    placed = F.zip_with(spans, free, lambda s, f: F.struct(s.alias("span"), (
        (s.rank == len(PATTERNS)) & (f.before <= s.start) & (f.after >= s.end)).alias("apart")))
    return F.transform(F.filter(placed, lambda p: p.apart), lambda p: p.span)


def looks_random(value: Column) -> Column:
    """Digits, upper and lower case letters, and at least ten different characters."""
    return (value.rlike("[0-9].*[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]")
            & (F.size(F.array_distinct(F.split(value, ""))) >= 10))


def scan(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Per document the spans of the fixed patterns (``base``) and of other long
    random-looking strings outside them (``other``), without the text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.concat(*(find_spans(text, kind, rank, *spec) for rank, (kind, spec) in enumerate(PATTERNS.items())))
    other = find_spans(text, "owned", len(PATTERNS), LONG_STRING, 0, 20, looks_random)
    found = docs.select("doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"),
                        F.xxhash64(text).alias("text_hash"), F.array_sort(base).alias("base"), other.alias("other"))
    both = F.when((F.size("base") > 0) & (F.size("other") > 0), F.array_sort(F.concat("base", "other")))
    return (found.withColumn("both", both)
            .withColumn("other", F.when(F.col("both").isNull(), F.col("other")).otherwise(apart_from_base("both")))
            .drop("both"))


def ownership(found: DataFrame) -> DataFrame:
    """How many repositories and owners hold each candidate, by the hash of its value."""
    held = found.select(F.explode(F.concat("base", "other")).alias("span"), "repository", "owner") \
        .select(F.col("span.value_hash").alias("value_hash"), "repository", "owner").distinct()
    repositories = held.groupBy("value_hash").agg(F.countDistinct("repository").alias("n_repositories"))
    owners = held.select("value_hash", "owner").distinct().groupBy("value_hash") \
        .agg(F.count("owner").alias("n_owners"))
    return repositories.join(owners, "value_hash")


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                 max_owners: int = MAX_OWNERS) -> DataFrame:
    """Per document its secret spans; each with its holders and whether it looks live.

    ``base`` holds all spans of the fixed patterns. ``spans`` adds other long strings held
    by at most ``max_owners`` owners. Each span has ``n_repositories``, ``n_owners`` and
    ``owner_specific``.
    """
    # The scan is the costly part and is read three times; its result has no texts.
    found = scan(docs, repository, owner).checkpoint()
    key = ["doc_id", "text_hash"]
    judged = (found.select(*key, F.explode(F.concat("base", "other")).alias("span")).distinct()
              .withColumn("value_hash", F.col("span.value_hash"))
              .join(ownership(found), "value_hash")
              .withColumn("owner_specific", F.col("n_owners") <= max_owners)
              .where((F.col("span.kind") != "owned") | F.col("owner_specific"))
              .groupBy(*key).agg(F.array_sort(F.collect_list(F.struct(
                  "span.start", "span.rank", "span.kind", "span.end", "n_repositories", "n_owners",
                  "owner_specific"))).alias("spans"))
              .withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}))
    same = found.doc_id.eqNullSafe(F.col("_id")) & (found.text_hash == F.col("_hash"))
    return found.join(judged, same, "left").select(
        "doc_id", "base", F.coalesce("spans", F.array().cast(judged.schema["spans"].dataType)).alias("spans"))


def as_text(spans: str) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
