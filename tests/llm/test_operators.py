"""Every operator against a plain version of its rule, on small rows with odd cases."""

from __future__ import annotations

import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopledger.llm import (
    decontamination, encoding, fertility, line_dedup, near_duplicates, neighbours, passages, secrets, sharding,
    suffixes,
)
from shopledger.llm.components import connected_components

OPERATORS = {
    "passages": suffixes.remove_repeated_passages,
    "fertility": fertility.apply_rules,
    "secrets": secrets.scan_secrets,
    "encoding": lambda d: encoding.decode_documents(encoding.encode_documents(d)),
    "near": near_duplicates.find_near_duplicates,
    "lines": line_dedup.remove_repeated_lines,
    "shards": sharding.shard_documents,
    "quality": lambda d: passages.score_documents(d, passages.train(d, d.select("doc_id", F.lit(1).alias("y")), "y")),
    "toxicity": lambda d: neighbours.score_by_neighbours(
        d, neighbours.build_index(d, d.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("y")), "y")),
    "benchmark": lambda d: decontamination.find_contamination(
        d, d.select(F.col("doc_id").alias("item_id"), "text").where("doc_id = 1")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_a_result(docs, name):
    assert OPERATORS[name](docs).count() == docs.count()


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_an_empty_result(no_docs, name):
    assert OPERATORS[name](no_docs).count() == 0


def test_clashing_columns_are_replaced(docs):
    clash = docs.withColumn("token_ids", F.lit("x")).withColumn("kept", F.lit("x")).withColumn("n_lines", F.lit("x"))
    assert encoding.encode_documents(clash).schema["token_ids"].dataType.typeName() == "array"
    assert suffixes.remove_repeated_passages(clash).schema["kept"].dataType.typeName() == "binary"
    assert line_dedup.remove_repeated_lines(clash).columns.count("n_lines") == 1


def test_documents_without_an_id_lose_only_their_own_repeats(spark, docs):
    rows = [(None, "only this row says seven unique things"), (None, "another text begins here\nonly here it goes on"),
            (3, "another text begins here\nand ends")]
    odd = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted(r.text for r in line_dedup.remove_repeated_lines(odd).collect())
    assert left == ["and ends", "another text begins here\nonly here it goes on", "only this row says seven unique things"]


def test_benchmark_search_takes_any_column_name(docs):
    found = OPERATORS["benchmark"](docs.withColumn("found", F.lit(7)))
    assert {r.found for r in found.collect()} == {7}


def test_passages_of_earlier_documents_are_cut(docs):
    got = {r.doc_id: bytes(r.kept) for r in suffixes.remove_repeated_passages(docs.where("doc_id < 7")).collect()}
    seen: set[bytes] = set()
    for doc_id, text in sorted((r.doc_id, r.text) for r in docs.where("doc_id < 7").collect()):
        data = (text or "").encode()
        own = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {j for i, s in enumerate(own) if s in seen for j in range(i, i + 50)}
        seen.update(own)
        assert got[doc_id] == bytes(b for i, b in enumerate(data) if i not in gone)


def test_deep_shallow_sort_orders_suffixes():
    random = np.random.default_rng(1)
    part = random.integers(97, 99, 100).astype(np.uint8)
    data = np.concatenate([part, np.full(70, 97, np.uint8), part, part[:60]])
    places = random.permutation(len(data) - 49)
    order, group = suffixes.deep_shallow_sort(data, places)
    strings = [bytes(data[i:i + 50]) for i in places[order]]
    assert strings == sorted(strings)
    assert [a != b for a, b in zip(strings, strings[1:])] == (np.diff(group) > 0).tolist()


def test_tokens_match_the_reference_encoder_and_decode(docs):
    encode = encoding.encoder(encoding.ranks_path(None)).encode_ordinary
    for row in encoding.decode_documents(encoding.encode_documents(docs)).collect():
        assert row.token_ids == encode(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_words_split_like_the_pattern():
    import random
    import regex
    random.seed(2)
    parts = ["'", "s", "re", "ll", "a", "é", " ", "\n", " ", "\x1c", "!", "1", "́", "😀"]
    for _ in range(500):
        texts = ["".join(random.choices(parts, k=random.randrange(12))) for _ in range(3)]
        whole, bounds, _, first = encoding.split_words(pa.array(texts))
        for i, text in enumerate(texts):
            assert [whole[a:b] for a, b in zip(bounds[first[i]:first[i + 1]], bounds[first[i] + 1:first[i + 1] + 1])] \
                == regex.findall(encoding.PATTERN, text)


def test_similar_lines_go_and_others_stay(docs):
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs.where("doc_id < 7")).collect()}
    texts = {r.doc_id: r.text for r in docs.where("doc_id < 7").collect()}
    assert got[1] == texts[1] and got[4] is None and got[6] == texts[6]
    assert got[2] == texts[2].split("\n")[0]
    assert got[3] == ""


def test_near_copies_share_a_class(docs):
    found = near_duplicates.find_near_duplicates(docs).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert classes[2] == classes[3] == 2 and classes[7] == classes[8] == 7
    assert classes[1] == 1 and classes[4] == 4 and classes[5] == 5
    assert {r.doc_id: r.n_links for r in found}[3] == 1


def test_pairs_in_crowded_buckets_are_found_as_often(spark, docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWDED", 20)
    random = np.random.default_rng(3)
    n, n_tokens = 3000, 27
    # Pairs that share each token with a chance of 0.8; every token is common.
    one, other = random.integers(0, 12, (2, n, n_tokens))
    other = np.where(random.random((n, n_tokens)) < 0.8, one, other + 100)
    rows = [(i, t.tolist()) for i, t in enumerate(np.concatenate([one, other]))]
    groups = near_duplicates.choose_paths(spark.createDataFrame(rows, "set_hash long, tokens array<long>"))
    met = groups.select((F.col("set_hash") % n).alias("pair"), "group", "set_hash").groupBy("pair", "group").count()
    assert met.where("count = 2").select("pair").distinct().count() >= 0.995 * n


def test_benchmark_words_are_counted_once(spark, docs):
    text = docs.where("doc_id = 1").first().text.split("\n")[0]
    items = spark.createDataFrame([(1, text), (2, "Lazy, DOG"), (3, None), (None, "!!")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(docs, items).collect()}
    assert found[1].n_hit == len(text.split()) and found[1].item_ids == [1, 2] and found[1].contaminated
    assert found[7].n_hit == 0 and found[4].n_words == 0 and not found[4].contaminated


def test_benchmark_copies_without_an_id_are_found(spark, docs):
    items = spark.createDataFrame([(1, "a row without an id")], "item_id long, text string")
    found = [r for r in decontamination.find_contamination(docs, items).collect() if r.doc_id is None]
    assert [(r.n_hit, r.item_ids, r.contaminated) for r in found] == [(5, [1], True)]


def test_base_rules_count_repeats(docs):
    found = {r.doc_id: r for r in fertility.apply_rules(docs).collect()}
    assert found[7].n_repeat_words == 3000 and found[7].base_failed and not found[7].kept
    assert found[1].n_words == 60 and found[1].kept and found[4].base_failed


def test_clean_texts_in_rare_languages_are_kept(spark, docs):
    # Made-up texts of ordinary words in random order.
    random = np.random.default_rng(4)
    words = {"en": "all human beings are born free and equal in dignity rights they have reason conscience".split(),
             "hi": "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता समानता प्राप्त है उन्हें बुद्धि".split(),
             "vi": "tất cả mọi người sinh ra đều được tự do và bình đẳng về nhân phẩm quyền".split()}
    rows = [(i, " ".join(random.choice(words[lang], 40)), lang)
            for lang, n in (("en", 300), ("hi", 12), ("vi", 3)) for i in range(n)]
    found = fertility.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert found.where("language <> 'en' and kept").count() == 15


def test_fertility_rejects_junk_and_few_sound_documents(spark, data_dir, docs):
    from shopledger.llm import queries
    source = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{source}/labels.parquet").where(queries.held_out())
    found = queries.fertility_rules(spark, source).where("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.kept for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] >= 1 - fertility.SOUND_REJECTED and kept[0] < 0.6


def test_secrets_keep_base_spans_and_add_owned_ones(spark):
    # Made-up keys: one held by three owners, one by a single owner.
    copied, own = "Zx9Kq2Lm8Np4Rt6Vw1Yb", "Qw3Er5Ty7Ui9Op1As2Df"
    rows = [(i, f"see {copied} ok", s) for i, s in enumerate("abc")] + [(9, f"password: hunter2hunter2 {own}", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.scan_secrets(docs).collect()}
    assert found[0] == []
    assert found[9] == [("assign", 0, 24), ("owned", 25, 45)]


def test_secret_spans_equal_those_of_plain_patterns(spark):
    # Made-up secrets of every kind, many in one text, some inside others.
    import random
    random.seed(6)
    parts = ["token=", "Secret: '", "AKIA", "ABCD1234EFGH5678", "0123456789abcdef" * 2, "Zx9Kq2Lm8Np4Rt6Vw1Yb", " ", "\n",
             "é😀", "short", "="]
    texts = ["".join(random.choices(parts, k=n)) for n in (0, 1, *range(2, 60), 5000)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in secrets.scan_secrets(docs).collect()}
    for i, text in enumerate(texts):
        base = sorted((m.start(), rank, kind, m.end()) for rank, (kind, (pattern, group, least)) in enumerate(secrets.PATTERNS.items())
                      for m in re.finditer(pattern, text) if len(m[group]) >= least)
        taken = {at for start, _, _, end in base for at in range(start, end)}
        other = [(m.start(), 3, "owned", m.end()) for m in re.finditer(secrets.LONG_STRING, text)
                 if re.search("[0-9].*[0-9]", m[0]) and re.search("[A-Z]", m[0]) and re.search("[a-z]", m[0])
                 and len(set(m[0])) >= 10 and not taken & set(range(m.start(), m.end()))]
        assert [(s.start, s.rank, s.kind, s.end) for s in found[i].base] == base
        assert [(s.start, s.rank, s.kind, s.end) for s in found[i].spans] == sorted(base + other)


def test_shards_are_even_and_rebalancing_moves_little(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"))
    before = sharding.shard_documents(docs, 4).cache()
    sizes = [r.b for r in before.groupBy("shard").agg(F.sum("size").alias("b")).collect()]
    assert max(sizes) - min(sizes) < 200
    for shard in before.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("s")).collect():
        assert shard.s == list(range(len(shard.s)))
    slot_map = before.select("version", "virtual_slot", "shard").distinct()
    after = sharding.shard_documents(docs, 5, slot_map=slot_map)
    moved = after.select("doc_id", F.col("shard").alias("new")).join(before, "doc_id").where("new <> shard")
    share = moved.agg(F.sum("size")).first()[0] / sum(sizes)
    assert after.first().version == 2 and 0.19 < share < 0.25  # a fifth is the least that fills a fifth shard


def test_held_out_labels_are_predicted(spark, data_dir, docs):
    from shopledger.llm import queries
    source = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    quality = queries.quality_scores(spark, source).where("held_out").join(labels, "doc_id")
    assert quality.where("predicted = quality").count() >= 0.9 * quality.count()
    toxic = queries.toxicity_scores(spark, source).where("held_out").join(labels, "doc_id")
    assert toxic.where("predicted = toxic").count() >= 0.85 * toxic.count()


def test_nearest_examples_are_exact():
    random = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(300)])
    texts = pa.array([" ".join(random.choice(words[i % 7 * 40:], 20)) for i in range(500)] + ["", None, "w1"])
    terms = np.unique(neighbours.term_counts(texts)[1])
    idf = random.random(len(terms)) + 0.1
    text, term, weight = neighbours.weigh(texts, terms, idf)
    rows = np.zeros((len(texts), len(terms)))
    rows[text, term] = weight
    assert np.allclose(np.linalg.norm(rows, axis=1)[:500], 1)
    best, which = neighbours.Postings(text, term, weight, len(texts), len(terms)).nearest(text, term, weight, len(texts), 9)
    cosines = rows @ rows.T
    assert np.allclose(best, -np.sort(-cosines, axis=1)[:, :9])
    assert np.allclose(best, np.take_along_axis(cosines, which, 1))


def test_long_regular_words_have_hashes_of_their_own(spark):
    # Two different words whose letters alternate so that their polynomial hashes are equal.
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = word.translate(str.maketrans("ab", "ba"))
    _, _, hashes, _ = encoding.split_words(pa.array([word, other]))
    assert len(set(hashes.tolist())) == 2
    encode = encoding.encoder(encoding.ranks_path(None)).encode_ordinary
    docs = spark.createDataFrame([(1, f"{word}\n{other}")], "doc_id long, text string")
    assert encoding.encode_documents(docs).first().token_ids == encode(f"{word}\n{other}")


def test_word_pattern_of_benchmark_items():
    assert re.fullmatch(decontamination.BETWEEN_WORDS, " -_!\n")


def test_postings_are_not_unpacked_all_at_once():
    n = 500_000
    token, sets = np.arange(n, dtype=np.uint32), np.arange(1, n + 1, dtype=np.uint64)
    token[-1] = token[0]
    marks = {f: np.full(n, 10 if f == "size" else 0, t) for f, t in line_dedup.MARKS.items()}
    names, packed = [], []
    for a in range(0, n, n // 20):
        part = slice(a, a + n // 20)
        names.append(token[part].tobytes() + sets[part].tobytes())
        packed.append(pa.compress(b"".join(m[part].tobytes() for m in marks.values()), "zstd", asbytes=True))
    table = pa.table({"names": pa.array(names, pa.binary()), "marks": pa.array(packed, pa.binary())})
    tracemalloc.start()
    try:
        links = line_dedup.join_prefixes(table)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert links.to_pylist() == [{"a": n, "b": 1}]
    assert most < n * (line_dedup.width(line_dedup.NAMES) + line_dedup.width(line_dedup.MARKS))


def test_components_compute_their_edges_once(spark):
    made = spark.sparkContext.accumulator(0)

    def edges(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    numbers = spark.range(1, 6).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = connected_components(numbers.mapInArrow(edges, "a long, b long"))
    assert sorted(r.node for r in roots.where("root = 1").collect()) == [1, 2, 3, 4, 5, 6]
    assert made.value == 5
