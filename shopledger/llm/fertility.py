"""Quality rules on tokenizer fertility.

A public vocabulary that falls back to bytes splits each word into pieces. Junk shows in
the characters per piece, the share of byte pieces and the entropy of the pieces, each held
against the band of its own language. NULL and empty texts have no words and fail the base
rules. A NULL language is a group of its own. Repeated rows each get the same result.
"""

from __future__ import annotations

import os
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.arrays import WHITE_SPACE, add_columns, shingle_hashes, span_hashes, spans_of, text_bytes

PIECES = "piece_bpe_32k.model"
MEASURES = ["chars_per_token", "byte_share", "token_entropy"]
COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "n_tokens long, chars_per_token double, byte_share double, token_entropy double")
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SOUND_REJECTED = 0.01  # share of sound documents that may fall outside a band
# Robust standard deviations either side of the language's median, if all measures vary normally.
BAND_WIDTH = NormalDist().inv_cdf(1 - SOUND_REJECTED / (2 * len(MEASURES)))
# A band from n documents is wider by exp(SMALL_GROUP / n), about as Student's t is for a
# spread estimated from their quartiles: 8 % for 100 documents, 123 % for ten.
SMALL_GROUP = 8
MAX_CACHED_WORDS = 1_000_000

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
NEW_LINE = np.arange(256) == 0x0A


def repeats(keys: np.ndarray) -> np.ndarray:
    """Marks every key that occurs twice or more."""
    _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[place] > 1


class Pieces:
    """The vocabulary's pieces of each word; a word is split once while it is remembered."""

    def __init__(self, tokenizer_dir: str):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, PIECES))
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])
        self.known: dict[int, np.ndarray] = {}

    def split(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray):
        """Piece ids of all words in order, and how many each word has."""
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        missing = [i for i, h in zip(first.tolist(), distinct.tolist()) if h not in self.known]
        raw = data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(starts[missing].tolist(), ends[missing].tolist())]
        for i, ids in zip(missing, self.model.encode(texts, num_threads=1)):
            self.known[int(hashes[i])] = np.array(ids, np.int32)
        pieces = [self.known[h] for h in distinct.tolist()]
        lengths = np.array([len(p) for p in pieces], np.int64)
        flat, at = np.concatenate([np.zeros(0, np.int32), *pieces]), np.cumsum(lengths) - lengths
        n = lengths[place]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return flat[np.repeat(at[place], n) + within], n


def measure(tokenizer_dir: str | None):
    """A function from texts to COLUMNS."""
    split = Pieces(tokenizer_dir or os.environ["TOKENIZER_DIR"])

    def compute(texts: pa.Array) -> list[np.ndarray]:
        data, offsets = text_bytes(texts)
        n = len(texts)

        def total(of: np.ndarray, weights=None) -> np.ndarray:
            return np.bincount(of, weights, n)[:n].astype(np.float64 if weights is not None else np.int64)

        def inside(mask: np.ndarray) -> np.ndarray:
            sums = np.r_[0, np.cumsum(mask)]
            return sums[offsets[1:]] - sums[offsets[:-1]]

        starts, ends, doc = spans_of(data, offsets, WHITE_SPACE)
        hashes = span_hashes(data, starts, ends)
        n_words = total(doc)
        word_chars = inside(((data & 0xC0) != 0x80) & ~WHITE_SPACE[data])

        # Lines that equal an earlier line with a word. Lines end before "\n" only.
        line_starts, line_ends, line_doc = spans_of(data, offsets, NEW_LINE)
        words_before = np.searchsorted(starts, np.r_[line_starts, line_ends])
        has_word = words_before[len(line_starts):] > words_before[:len(line_starts)]
        lines = span_hashes(data, line_starts, line_ends)[has_word]
        line_doc = line_doc[has_word]
        keys = np.stack([line_doc.astype(np.uint64), lines], 1)
        first = np.unique(keys, axis=0, return_index=True)[1] if len(keys) else np.zeros(0, np.int64)
        n_dup_lines = total(line_doc) - total(line_doc[first])

        # Words in a window of five that occurs twice or more in the text.
        windows, window_doc = shingle_hashes(hashes, doc)
        again = repeats(windows + window_doc.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        first_word = np.arange(len(hashes) - 4)[doc[:-4] == doc[4:]] if len(hashes) > 4 else np.zeros(0, np.int64)
        change = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(change, first_word[again], 1)
        np.add.at(change, first_word[again] + 5, -1)
        n_repeat = total(doc[np.cumsum(change)[:-1] > 0])

        ids, per_word = split.split(data, starts, ends, hashes)
        of = np.repeat(doc, per_word)
        n_tokens = total(of)
        seen, counts = np.unique(of.astype(np.int64) * len(split.is_byte) + ids, return_counts=True)
        share = counts / np.maximum(n_tokens, 1)[seen // len(split.is_byte)]
        entropy = total(seen // len(split.is_byte), -share * np.log2(share))
        some = np.maximum(n_tokens, 1)
        return [n_words, word_chars, inside(SYMBOLS[data]), n_dup_lines, n_repeat, n_tokens,
                word_chars / some, total(of, split.is_byte[ids].astype(float)) / some,
                entropy / np.log2(np.maximum(n_tokens, 2))]

    return compute


def apply_rules(docs: DataFrame, tokenizer_dir: str | None = None, language: str = "lang",
                band_width: float = BAND_WIDTH) -> DataFrame:
    """Each document's measures, ``base_failed`` and ``kept``; the text is not returned.

    The bands are medians and quartile ranges over all documents that pass the base rules.
    They widen for short texts, whose measures vary more, and for languages with few
    documents, whose bands are less certain. ``tokenizer_dir`` defaults to
    TOKENIZER_DIR.
    """
    measured = (add_columns(docs.select("doc_id", F.col(language).alias("language"), "text"), COLUMNS,
                            lambda: measure(tokenizer_dir), ["doc_id", "language"])
                .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
                    F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT))
                .checkpoint())
    sound = measured.where(~F.col("base_failed"))
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"{m}_q") for m in MEASURES]
    groups = sound.groupBy("language").agg(F.count(F.lit(1)).alias("n_group"), *quartiles) \
        .withColumnRenamed("language", "_language")
    banded = measured.join(groups, F.col("language").eqNullSafe(F.col("_language")), "left")
    width = band_width * F.exp(SMALL_GROUP / F.col("n_group"))
    ok = F.lit(True)
    for m in MEASURES:
        q = F.col(f"{m}_q")
        # The quartile range of a normal distribution is 1.35 standard deviations.
        spread = (q[2] - q[0]) / 1.35 + 0.5 / F.sqrt(F.greatest("n_tokens", F.lit(1)))
        ok = ok & F.coalesce(F.abs(F.col(m) - q[1]) <= width * spread, F.lit(True))
    return banded.withColumn("kept", ~F.col("base_failed") & ok).select(*measured.columns, "kept")
