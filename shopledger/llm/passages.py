"""Quality classifier over passages, by attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded from simple measures of its
writing; gated attention, learned from document labels alone, weighs the passages, and the
weighted sum gives the document's score. NULL and empty texts are one passage without
words. Rows with a NULL label are not learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.arrays import UNPACKED_BYTES, WHITE_SPACE, span_hashes, spans_of, text_blocks, text_bytes

PASSAGE_WORDS = 64
MAX_TRAINING_DOCS = 4_000
HIDDEN = 12
EPOCHS = 200

_bytes = np.arange(256)
_letters = np.isin(_bytes, list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
CLASSES = np.stack([
    _letters & (_bytes >= 97), _letters & (_bytes < 97), np.isin(_bytes, list(b"0123456789")),
    np.isin(_bytes, list(b".,;:'\"()-")), np.isin(_bytes, list(b"!?")), np.isin(_bytes, list(b"#*$%&|<>@^~_=+/\\{}[]`")),
    _bytes >= 128, _bytes == 0x0A])


def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Measures of every passage, and where each text's passages begin."""
    data, offsets = text_bytes(texts)
    starts, ends, doc = spans_of(data, offsets, WHITE_SPACE)
    first_word = np.searchsorted(doc, np.arange(len(texts) + 1))
    n_passages = np.maximum(1, -(-np.diff(first_word) // PASSAGE_WORDS))
    first = np.r_[0, np.cumsum(n_passages)]
    passage = first[doc] + (np.arange(len(doc)) - first_word[doc]) // PASSAGE_WORDS
    n = first[-1]

    def per_passage(weights=None) -> np.ndarray:
        return np.bincount(passage, weights, n)[:n].astype(float)

    n_words = per_passage()
    some = np.maximum(n_words, 1)
    lengths = per_passage(ends - starts)
    columns = [n_words / PASSAGE_WORDS, lengths / some / 10, per_passage((ends - starts) ** 2.0) / some / 100]
    for members in CLASSES:
        sums = np.r_[0, np.cumsum(members[data])]
        columns.append(per_passage(sums[ends] - sums[starts]) / np.maximum(lengths, 1))
    line_ends = np.r_[0, np.cumsum(data == 0x0A)]
    after = np.r_[starts[1:], len(data)] if len(starts) else starts
    columns.append(per_passage(line_ends[after] - line_ends[ends]) / some)
    words = span_hashes(data, starts, ends)
    again = np.r_[False, (words[1:] == words[:-1]) & (passage[1:] == passage[:-1])] if len(words) else np.zeros(0)
    columns.append(per_passage(again) / some)
    keys = np.unique(words ^ (passage.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    columns.append(np.bincount(passage[keys], minlength=n)[:n] / some)
    single = (ends - starts == 1)
    columns.append(per_passage(single) / some)
    return np.stack(columns, 1).astype(np.float32), first


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """Encoder, gated attention and output weights, with the measures' mean and spread."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """All steps from measures to document scores. ``first``: the bags' first passages."""
        w = self.weights
        bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
        h = np.tanh(x @ w["encoder"] + w["encoder_bias"])
        gate, view = sigmoid(h @ w["gate"]), np.tanh(h @ w["view"])
        raw = (gate * view) @ w["attention"]
        e = np.exp(raw - np.maximum.reduceat(raw, first[:-1])[bag])
        a = e / np.add.reduceat(e, first[:-1])[bag]
        z = np.add.reduceat(a[:, None] * h, first[:-1])
        return {"h": h, "gate": gate, "view": view, "a": a, "z": z, "bag": bag,
                "p": sigmoid(z @ w["output"] + w["output_bias"])}

    def score(self, texts: pa.Array) -> np.ndarray:
        x, first = encode(texts)
        return self.forward((x - self.mean) / self.spread, first)["p"].astype(float)


def gradients(w: dict, x: np.ndarray, first: np.ndarray, y: np.ndarray, s: dict) -> dict:
    """Of the mean log loss, by each weight."""
    d_out = (s["p"] - y) / len(y)
    d_z = d_out[:, None] * w["output"]
    h, a, bag, gate, view = s["h"], s["a"], s["bag"], s["gate"], s["view"]
    d_a = (d_z[bag] * h).sum(1)
    d_raw = a * (d_a - np.add.reduceat(a * d_a, first[:-1])[bag])
    d_both = d_raw[:, None] * w["attention"]
    d_gate, d_view = d_both * view * gate * (1 - gate), d_both * gate * (1 - view**2)
    d_h = (a[:, None] * d_z[bag] + d_gate @ w["gate"].T + d_view @ w["view"].T) * (1 - h**2)
    return {"encoder": x.T @ d_h, "encoder_bias": d_h.sum(0), "gate": h.T @ d_gate, "view": h.T @ d_view,
            "attention": (gate * view).T @ d_raw, "output": s["z"].T @ d_out, "output_bias": d_out.sum(keepdims=True)}


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> Model:
    """A model learned from document labels with Adam, over all bags in each step."""
    encoded = [encode(part) for _, part in text_blocks(texts)]
    x = np.concatenate([measures for measures, _ in encoded])
    first = np.r_[0, np.cumsum(np.concatenate([np.diff(f) for _, f in encoded]))]
    random = np.random.default_rng(seed)
    n = x.shape[1]
    shapes = {"encoder": (n, HIDDEN), "encoder_bias": (HIDDEN,), "gate": (HIDDEN, HIDDEN), "view": (HIDDEN, HIDDEN),
              "attention": (HIDDEN,), "output": (HIDDEN,), "output_bias": (1,)}
    weights = {k: random.normal(0, 0.3, v).astype(np.float32) for k, v in shapes.items()}
    model = Model(x.mean(0), x.std(0) + 1e-3, weights)
    x = (x - model.mean) / model.spread
    moment, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, epochs + 1):
        for k, g in gradients(weights, x, first, labels, model.forward(x, first)).items():
            g = g + 1e-4 * weights[k]
            moment[k] = 0.9 * moment[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g**2
            weights[k] -= 0.03 * (moment[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def draw(docs: DataFrame, labels: DataFrame, n: int) -> pa.Table:
    """At most ``n`` labelled documents, drawn by a hash of their id before any text is read."""
    chosen = labels.orderBy(F.xxhash64("doc_id")).limit(n)
    drawn = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").limit(n).toArrow()
    return drawn.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def train(docs: DataFrame, labels: DataFrame, label: str, max_docs: int = MAX_TRAINING_DOCS) -> Model | None:
    """A model from at most ``max_docs`` documents with a label in ``labels``; None if there are none."""
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("y"))
    sample = draw(docs, known, max_docs)
    if sample.num_rows == 0:
        return None
    return fit(sample.column("text").combine_chunks(), sample.column("y").to_numpy())


def score_documents(docs: DataFrame, model: Model | None, name: str = "score",
                    keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the chance that the label is 1 (0.5 without a model). Only texts leave the JVM."""
    @F.arrow_udf("double")
    def chance(texts: pa.Array) -> pa.Array:
        scores = [model.score(part) if model else np.full(len(part), 0.5) for _, part in text_blocks(texts, UNPACKED_BYTES)]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    rest = docs.drop(name)
    return rest.select(*[c for c in rest.columns if keep is None or c in keep], chance("text").alias(name))
