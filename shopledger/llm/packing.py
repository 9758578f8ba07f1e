"""Packs documents into token sequences of one length, with little padding.

Documents longer than a sequence are cut. The pieces' lengths are counted, and a plan is made
from that histogram alone: lengths are placed from the longest down, each piece into the
shortest sequence so far, or into a new one where it fits into none. Sequences filled alike are
kept as one pattern with a count, so the plan has the same bound however many documents there
are. Each piece then finds its place by its rank among the pieces of its length.

NULL and empty texts are the end token alone. Rows may repeat, and every column may be NULL.
A task holds one block of texts at a time; a very long text is a block alone. No rows give no
pieces.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.llm.arrays import UNPACKED_BYTES, blocks
from shopledger.session import work_folder

VOCABULARY = "word_bpe_49k.json"
END = 2
SEQUENCE_TOKENS = 4096
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"  # as the vocabulary file splits them


class WordEncoder:
    """Encodes texts with a lower-case BPE vocabulary that marks word ends and drops white space.

    The same merges on bytes, with a space for the mark, give the tokenizer's ids several times
    faster. Texts whose characters Unicode versions may class differently, or that spell out a
    special token, go through the tokenizer itself.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import regex
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        special = self.tokenizer.get_added_tokens_decoder()
        letters = byte_letters()
        ranks = {}
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if i not in special:
                word = token.removesuffix("</w>")
                ranks[bytes(letters[c] for c in word) + b" " * (word != token)] = i
        self.merges = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.words = regex.compile(WORDS).findall
        self.special = re.compile("|".join(re.escape(t.content) for t in special.values())).search
        self.unusual = re.compile(f"[{unassigned_ranges()}\\U00010000-\\U0010ffff]").search

    def ids(self, text: str) -> np.ndarray:
        if self.special(text) or self.unusual(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        text = unicodedata.normalize("NFC", text)
        # A final sigma is no different here, unlike in str.lower.
        words = self.words("σ".join(part.lower() for part in text.split("Σ")))
        return self.merges.encode_to_numpy(" ".join([*words, ""]), disallowed_special=())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where each text's ids begin; an end token closes each text."""
        end = np.array([END], np.uint32)
        parts = [self.ids(t or "") for t in texts.to_pylist()]
        return (np.concatenate([np.zeros(0, np.uint32), *(p for ids in parts for p in (ids, end))]),
                np.r_[0, np.cumsum([len(ids) + 1 for ids in parts])].astype(np.int64))


def unassigned_ranges() -> str:
    """Code points below U+10000 without a character yet, as ranges of a regular expression."""
    free = np.array([unicodedata.category(chr(i)) == "Cn" for i in range(0x10000)])
    edges = np.flatnonzero(np.diff(free, prepend=False, append=False))
    return "".join(f"\\u{a:04x}-\\u{b - 1:04x}" for a, b in edges.reshape(-1, 2).tolist())


def byte_letters() -> dict[str, int]:
    """The bytes that byte-level vocabularies write as printable characters: printable ones as
    themselves, the rest as the characters from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}


def cut_documents(docs: DataFrame, path: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document, with the columns of ``docs`` but the text.

    Added: ``start``, ``length`` and ``doc_tokens`` in tokens, ``ids`` (little-endian 32-bit
    numbers), and ``task`` and ``nth``, which number the pieces of each length.
    ``path``: the vocabulary file, by default in TOKENIZER_DIR.
    """
    added = T._parse_datatype_string(
        "start long, length int, doc_tokens long, ids binary, task int, nth long")
    rest = docs.drop(*added.names)
    kept = [f for f in rest.schema.fields if f.name != "text"]
    schema = T.StructType(kept + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        task, counts = TaskContext.get().partitionId(), defaultdict(int)
        for part in chain.from_iterable(blocks(b, max_bytes=UNPACKED_BYTES) for b in batches):
            tokens, first = encoder.encode(part.column("text"))
            n_tokens = np.diff(first)
            n_pieces = -(-n_tokens // sequence_tokens)
            doc = np.repeat(np.arange(len(n_tokens)), n_pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)) * sequence_tokens
            length = np.minimum(n_tokens[doc] - start, sequence_tokens)
            nth = np.zeros(len(doc), np.int64)
            for i, size in enumerate(length.tolist()):
                nth[i] = counts[size]
                counts[size] += 1
            # Pieces are in order and complete, so their ids lie end to end as well.
            bounds = np.r_[0, np.cumsum(length)] * 4
            ids = pa.Array.from_buffers(pa.large_binary(), len(doc), [
                None, pa.py_buffer(bounds.astype(np.int64).tobytes()), pa.py_buffer(tokens.astype("<u4").tobytes())])
            yield pa.RecordBatch.from_arrays(
                [part.column(f.name).take(pa.array(doc)) for f in kept]
                + [pa.array(start), pa.array(length.astype(np.int32)), pa.array(n_tokens[doc]), ids.cast(pa.binary()),
                   pa.array(np.full(len(doc), task, np.int32)), pa.array(nth)], schema.names)

    return rest.mapInArrow(run, schema)


def _even_out(space: np.ndarray, packs: np.ndarray, length: int, n: int) -> np.ndarray:
    """Pieces each pack takes when up to ``n`` go one by one into the shortest pack,
    stopping where they no longer bring all packs to one level."""
    room = space // length
    if (room * packs).sum() <= n:
        return room
    low, high = 0, int(space.max())
    while high - low > 1:
        level = (low + high) // 2
        if (np.clip(-(-(space - level) // length), 0, room) * packs).sum() <= n:
            high = level
        else:
            low = level
    return np.clip(-(-(space - high) // length), 0, room)


def plan_packs(histogram: dict[int, int], sequence_tokens: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where the pieces of each length go, shortest pack first, from the longest length down.

    Rows of (length, first rank, packs, first sequence, offset): ranks from the first on go
    into consecutive sequences, ``packs`` of them, then once more behind the pieces just placed.
    """
    places = []
    space, packs, first = (np.zeros(0, np.int64) for _ in range(3))
    n_sequences, least = 0, min(histogram, default=0)
    for length in sorted(histogram, reverse=True):
        n, rank = histogram[length], 0

        def place(which: np.ndarray, copies: np.ndarray) -> int:
            """Records pieces for some packs and shrinks their space; returns how many."""
            which = which[copies > 0]
            copies = copies[copies > 0]
            sizes = packs[which] * copies
            begin = rank + np.cumsum(sizes) - sizes
            places.append(np.stack([np.full(len(which), length), begin, packs[which], first[which],
                                    sequence_tokens - space[which]], axis=1))
            space[which] -= copies * length
            return int(sizes.sum())

        if len(space) and space.max() >= length:
            placed = place(np.arange(len(space)), _even_out(space, packs, length, n))
            n, rank = n - placed, rank + placed
            fits = np.flatnonzero(space >= length)
            fits = fits[np.argsort(-space[fits], kind="stable")]
            full = int(np.searchsorted(np.cumsum(packs[fits]), n, "right"))
            left = n - int(packs[fits[:full]].sum())
            if full < len(fits) and left:  # only some sequences of a pattern get one more piece
                i = fits[full]
                space, first = np.r_[space, space[i]], np.r_[first, first[i] + left]
                packs = np.r_[packs, packs[i] - left]
                packs[i] = left
                full += 1
            placed = place(fits[:full], np.ones(len(fits[:full]), np.int64))
            n, rank = n - placed, rank + placed
        if n:
            whole, rest = divmod(n, sequence_tokens // length)
            opened = [(whole, sequence_tokens // length), (int(rest > 0), rest)]
            opened = np.array([o for o in opened if o[0]], np.int64)
            space = np.r_[space, np.full(len(opened), sequence_tokens)]
            packs = np.r_[packs, opened[:, 0]]
            first = np.r_[first, n_sequences + np.cumsum(opened[:, 0]) - opened[:, 0]]
            n_sequences += int(opened[:, 0].sum())
            place(np.arange(len(space) - len(opened), len(space)), opened[:, 1])
        usable = space >= least
        space, packs, first = space[usable], packs[usable], first[usable]
    return np.concatenate(places) if places else np.zeros((0, 5), np.int64)


def place_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Stored ``pieces`` with ``sequence_id`` and ``offset``, the tokens before them there.

    ``pieces`` must give the same ``task`` and ``nth`` each time it is read, as a table does.
    """
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("_n"))
    histogram = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = plan_packs(histogram, sequence_tokens)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    shared = pieces.sparkSession.sparkContext.broadcast(places)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks, packs, firsts, offsets = shared.value.T
        size, at = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        row = np.searchsorted((lengths << 40) + ranks, (size << 40) + at, "right") - 1
        again, nth = np.divmod(at - ranks[row], packs[row])
        return pd.DataFrame({"sequence_id": firsts[row] + nth, "offset": offsets[row] + again * size})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select("length", "task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = pieces.drop("sequence_id", "offset").join(starts, ["length", "task"])
    placed = ranked.withColumn("_place", place("length", F.col("_before") + F.col("nth")))
    return placed.select(*[c for c in pieces.columns if c not in ("task", "nth", "sequence_id", "offset")], "_place.*")


def store_pieces(pieces: DataFrame) -> DataFrame:
    """The pieces as a table in the session's shared folder, so that texts are encoded once."""
    folder = work_folder(pieces.sparkSession, "pieces")
    pieces.write.parquet(folder)
    return pieces.sparkSession.read.schema(pieces.schema).parquet(folder)


def pack_documents(docs: DataFrame, path: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with their ids, sequence and offset there."""
    return place_pieces(store_pieces(cut_documents(docs, path, sequence_tokens)), sequence_tokens)


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its ids end to end, as little-endian 32-bit numbers."""
    parts = F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("hex"))))
    return packed.groupBy("sequence_id").agg(
        F.unhex(F.array_join(F.transform(parts, lambda p: p.hex), "")).alias("ids"),
        F.sum("length").alias("n_tokens"))
