"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

The examples form an inverted index: per term, the examples that hold it and their weights, in
blocks of examples. Each block keeps the largest weight of every term, which bounds the cosine
that any of its examples can reach; its postings are read only while that bound beats a
document's k-th best so far, so the neighbours are exact.
The index holds every term whose presence depends on the label beyond chance. Other words say
nothing about it, and with them the nearest examples are those on the same subject.
NULL and empty texts, and texts without a term of the index, score as the examples without
terms do. Rows with a NULL label are not examples. Ties between equally near examples go to
the earlier block. Repeated rows get equal scores.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.arrays import add_columns, mix, shingle_hashes, span_hashes, spans_of, text_blocks, text_bytes
from shopledger.llm.passages import draw

MAX_EXAMPLES = 3_000  # of each label
MIN_CHI_SQUARED = 20.0  # one term in 130,000 gets there by chance
NEIGHBOURS = 15
BLOCK = 64

_bytes = np.arange(256)
NOT_IN_WORDS = ~(np.isin(_bytes, list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")) | (_bytes >= 128))
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)


def term_counts(texts: pa.Array, terms: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts, term hashes (or places in the sorted ``terms``) and counts, without zeros."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64 if terms is None else np.int64), np.zeros(0, np.int64))]
    for first_text, part in text_blocks(texts):
        data, offsets = text_bytes(part)
        data = LOWER[data]
        starts, ends, doc = spans_of(data, offsets, NOT_IN_WORDS)
        words = span_hashes(data, starts, ends)
        if terms is not None:
            place = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
            known = terms[place] == words
            doc, words = doc[known], place[known]
        order = np.lexsort((words, doc))
        doc, words = doc[order], words[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (words[1:] != words[:-1])
        at = np.flatnonzero(new)
        found.append((doc[at] + first_text, words[at], np.diff(np.r_[at, len(doc)])))
    return tuple(np.concatenate(column) for column in zip(*found))


def without_copies(texts: pa.Array) -> np.ndarray:
    """Marks one text of each group of near copies, by smallest shingle hashes.

    Words that only the copies of one text share would pass for signs of its label.
    """
    smallest = []
    for first_text, part in text_blocks(texts):
        data, offsets = text_bytes(part)
        starts, ends, doc = spans_of(data, offsets, NOT_IN_WORDS)
        shingles, of = shingle_hashes(span_hashes(data, starts, ends), doc)
        has, at = np.unique(of, return_index=True)
        if len(has):
            smallest.append(np.stack([(has + first_text).astype(np.uint64), *(
                np.minimum.reduceat(mix(shingles ^ np.uint64(salt)), at) for salt in range(1, 5))]))
    first = np.ones(len(texts), bool)
    if smallest:
        has, *hashes = np.concatenate(smallest, 1)
        for values in hashes:
            seen = np.zeros(len(has), bool)
            seen[np.unique(values, return_index=True)[1]] = True
            first[has.astype(np.int64)] &= seen
    return first


def telling_terms(texts: pa.Array, labels: np.ndarray, min_chi: float) -> np.ndarray:
    """The terms whose presence depends on the label (chi-squared), sorted by hash."""
    once = without_copies(texts)
    texts, labels = texts.filter(pa.array(once)), labels[once]
    doc, words, _ = term_counts(texts)
    n, n1 = len(labels), labels.sum()
    terms, place = np.unique(words, return_inverse=True)
    df = np.bincount(place, minlength=len(terms)).astype(float)
    df1 = np.bincount(place, labels[doc], len(terms))
    chance = df * n1 / n
    chi = (df1 - chance) ** 2 / np.maximum(chance * (1 - n1 / n) * (1 - df / (n + 1)), 1e-9)
    return terms[chi >= min_chi]


def weigh(texts: pa.Array, terms: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts, places of terms and TF-IDF weights; each text's weights have length one."""
    text, term, counts = term_counts(texts, terms)
    weight = (1 + np.log(counts)) * idf[term]
    length = np.sqrt(np.bincount(text, weight ** 2, len(texts)))
    return text, term, weight / length[text]


class Postings:
    """Examples by block and term, with each block's largest weight per term."""

    def __init__(self, example: np.ndarray, term: np.ndarray, weight: np.ndarray, n_examples: int, n_terms: int):
        list_of = example // BLOCK * n_terms + term
        order = np.lexsort((example, list_of))
        self.n_examples, self.n_blocks = n_examples, -(-n_examples // BLOCK)
        self.example, self.weight = example[order], weight[order]
        self.starts = np.searchsorted(list_of[order], np.arange(self.n_blocks * n_terms + 1))
        self.largest = np.zeros((self.n_blocks, n_terms))
        np.maximum.at(self.largest, (example // BLOCK, term), weight)

    def cosines(self, block: int, text: np.ndarray, term: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
        """Cosines of ``n`` texts with the block's examples, from the postings of the texts' terms."""
        first = block * BLOCK
        size = min(BLOCK, self.n_examples - first)
        at = block * self.largest.shape[1] + term
        found = self.starts[at + 1] - self.starts[at]
        ends = np.cumsum(found)
        posting = np.arange(found.sum()) + np.repeat(self.starts[at] - ends + found, found)
        cell = np.repeat(text, found) * size + self.example[posting] - first
        return np.bincount(cell, np.repeat(weight, found) * self.weight[posting], n * size).reshape(n, size)

    def nearest(self, text: np.ndarray, term: np.ndarray, weight: np.ndarray, n: int,
                k: int) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and places of the k examples nearest to each of ``n`` texts, nearest first."""
        bounds = np.stack([np.bincount(text, weight * most[term], n) for most in self.largest], 1)
        best = np.full((n, k), -1.0)
        which = np.zeros((n, k), np.int64)
        # Blocks that promise most to most texts first, so that the others can be skipped.
        for block in np.argsort(-bounds.sum(0), kind="stable"):
            open_ = bounds[:, block] > best[:, -1]
            if not open_.any():
                continue
            mine = open_[text]
            row = np.cumsum(open_) - 1
            cosines = self.cosines(block, row[text[mine]], term[mine], weight[mine], row[-1] + 1)
            found = np.concatenate([best[open_], cosines], 1)
            places = np.concatenate([which[open_], np.broadcast_to(
                block * BLOCK + np.arange(cosines.shape[1]), cosines.shape)], 1)
            top = np.argsort(-found, axis=1, kind="stable")[:, :k]
            best[open_] = np.take_along_axis(found, top, 1)
            which[open_] = np.take_along_axis(places, top, 1)
        return best, which


@dataclass
class Index:
    """Labelled examples and their postings."""

    terms: np.ndarray
    idf: np.ndarray
    postings: Postings
    labels: np.ndarray
    ids: np.ndarray
    votes: np.ndarray  # labelled rows that an example stands for
    without_terms: float  # score of a text without terms

    def score(self, texts: pa.Array, k: int = NEIGHBOURS) -> list:
        """Votes of the k nearest examples, by cosine, and these examples' ids."""
        text, term, weight = weigh(texts, self.terms, self.idf)
        cosines, which = self.postings.nearest(text, term, weight, len(texts), min(k, len(self.labels)))
        # The square of the distance between unit vectors is 2 - 2 cosine.
        vote = np.where(cosines >= 0, 1 / (2.05 - 2 * cosines), 0) * self.votes[which]
        score = (vote * self.labels[which]).sum(1) / np.maximum(vote.sum(1), 1e-12)
        known = np.bincount(text, minlength=len(texts)) > 0
        evidence = [self.ids[w].tolist() if ok else [] for w, ok in zip(which, known)]
        return [np.where(known, score, self.without_terms), pa.array(evidence, pa.list_(pa.int64()))]


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> tuple[int, np.ndarray]:
    """Documents, and documents with each term, over the whole table."""
    def count(batches):
        n, df = 0, np.zeros(len(terms), np.int64)
        for batch in batches:
            n += batch.num_rows
            df += np.bincount(term_counts(batch.column("text"), terms)[1], minlength=len(terms))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(terms))), pa.array(np.r_[n, df])], ["term", "n"])

    counted = dict(docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").sum("n").collect())
    return counted.get(-1, 0), np.array([counted.get(i, 0) for i in range(len(terms))])


def build_index(docs: DataFrame, labels: DataFrame, label: str, max_examples: int = MAX_EXAMPLES,
                min_chi: float = MIN_CHI_SQUARED) -> Index | None:
    """An index of at most ``max_examples`` documents with each label in ``labels``.

    They are drawn by a hash of their id; rarity (IDF) counts all ``docs``. None without
    labelled documents.
    """
    rows = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("y"))
    counts = Counter({r.y: r.n for r in rows.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()})
    drawn = [draw(docs, rows.where(F.col("y") == y), max_examples) for y in (0, 1)]
    sample = pa.concat_tables(drawn)
    if sample.num_rows == 0:
        return None
    texts, marks = sample.column("text").combine_chunks(), sample.column("y").to_numpy()
    terms = telling_terms(texts, marks, min_chi)
    if len(terms) == 0:
        terms = np.zeros(1, np.uint64)
    n_docs, df = document_frequencies(docs, terms)
    idf = np.log((1 + n_docs) / (1 + df)) + 0.01
    votes = np.array([counts[y] / max(1, drawn[y].num_rows) for y in (0, 1)])[marks]
    ids = sample.column("doc_id").cast(pa.int64()).fill_null(-1).to_numpy()
    example, term, weight = weigh(texts, terms, idf)
    heaviest = np.full(len(marks), -1)
    by_weight = np.argsort(weight, kind="stable")
    heaviest[example[by_weight]] = term[by_weight]
    base = heaviest < 0 if (heaviest < 0).any() else np.ones(len(marks), bool)
    order = np.lexsort((heaviest, marks))  # alike examples share a block, for tight bounds
    place = np.argsort(order)
    return Index(terms, idf, Postings(place[example], term, weight, len(marks), len(terms)),
                 marks[order], ids[order], votes[order], float((marks * votes)[base].sum() / votes[base].sum()))


def score_by_neighbours(docs: DataFrame, index: Index | None, name: str = "score",
                        keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a score (0.5 without an index) and the nearest examples as evidence."""
    held = docs.sparkSession.sparkContext.broadcast(index)  # at most 2 x MAX_EXAMPLES rows

    def make():
        if held.value is None:
            return lambda texts: [np.full(len(texts), 0.5), pa.array([[]] * len(texts), pa.list_(pa.int64()))]
        return held.value.score
    return add_columns(docs, f"{name} double, {name}_examples array<long>", make, keep)
