"""Aligns the tokens of two tokenizers by the bytes that they share.

Tokenizer A is a byte-level BPE (ranks file), B a SentencePiece BPE with byte fallback. An A
and a B token whose bytes overlap are linked. How often a pair of ids is linked in the whole
corpus tells which ids of A stand for an id of B, such as for carrying embeddings over.

Documents are numbered within containers. Per container, each id pair has a compressed bitmap
of the documents that link it, one plane for each binary digit of the number of links there.
The planes merged by OR have one bit per document with the pair; the bits of each plane, by the
plane's weight, add up to its links. Containers hold different documents, so their figures add
up to the corpus's. The same bitmaps then take each pair's count back to its documents.

NULL and empty texts, and texts that B's normalization changes, have no tokens: their figures
are 0 and ``groups`` is ''. Rows may repeat, and every other column may be NULL. A task holds one
block of texts at a time; a very long text is a block alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.llm.arrays import UNPACKED_BYTES, blocks
from shopledger.llm.encoding import encoder, token_ranks
from shopledger.session import work_folder

RANKS_A = "byte_bpe_50k.tiktoken"
MODEL_B = "piece_bpe_32k.model"
CONTAINER_LINKS = 3_000_000  # pairs by document, after which a container is closed
DOCUMENT_BITS = 19  # of a document's number in its container
ROWS = 50_000  # postings handed out at once


class Tokenizers:
    """Both tokenizers, with the bytes of every token of B."""

    def __init__(self, ranks_a: str, model_b: str):
        from sentencepiece import SentencePieceProcessor
        self.a = encoder(ranks_a)
        self.b = SentencePieceProcessor(model_file=model_b)
        self.n_b_ids = self.b.get_piece_size()
        pieces = [self._bytes(i) for i in range(self.n_b_ids)]
        self.bytes_b = np.frombuffer(b"".join(pieces), np.uint8)
        self.size_b = np.array([len(p) for p in pieces], np.int64)
        self.size_a = np.zeros(self.a.n_vocab, np.int64)
        for token, rank in token_ranks(ranks_a).items():
            self.size_a[rank] = len(token)

    def _bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A and of B for all texts end to end, and how many each text has. Texts whose
        bytes B changes have none."""
        values = [t or "" for t in texts.to_pylist()]
        ids_a = [self.a.encode_to_numpy(" " + v, disallowed_special=()) if v else np.zeros(0, np.uint32) for v in values]
        ids_b = [np.array(ids, np.int64) for ids in self.b.encode(values, num_threads=1)]
        for i, value in enumerate(values):
            whole = np.frombuffer((" " + value).encode(), np.uint8) if value else np.zeros(0, np.uint8)
            if not np.array_equal(join_spans(self.bytes_b, self.size_b, ids_b[i]), whole):
                ids_a[i], ids_b[i] = ids_a[i][:0], ids_b[i][:0]
        return (np.concatenate(ids_a).astype(np.int64), np.concatenate(ids_b),
                *(np.array([len(i) for i in ids], np.int64) for ids in (ids_a, ids_b)))


def join_spans(data: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen ones of the spans that make up ``data``, end to end."""
    n = sizes[chosen]
    ends = np.cumsum(n)
    return data[np.repeat((np.cumsum(sizes) - sizes)[chosen] - (ends - n), n) + np.arange(n.sum())]


def write_groups(a: np.ndarray, b: np.ndarray, closes_a: np.ndarray, closes_b: np.ndarray,
                 last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``a1,a2|b1;a3|b2,b3`` for ids of A and B, and how many bytes the ids up to each of B take.

    ``closes_a`` and ``closes_b`` mark the last ids of a group, ``last_b`` those of a text.
    """
    group_a = np.cumsum(closes_a) - closes_a
    group_b = np.cumsum(closes_b) - closes_b
    place_a = np.arange(len(a)) + np.r_[0, np.flatnonzero(closes_b) + 1][group_a]
    place_b = np.arange(len(b)) + np.r_[np.flatnonzero(closes_a) + 1, 0][group_b]
    value, mark = np.zeros(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.uint8)
    value[place_a], value[place_b] = a, b
    mark[place_a] = np.where(closes_a, ord("|"), ord(","))
    mark[place_b] = np.where(last_b, 0, np.where(closes_b, ord(";"), ord(",")))
    digits = 1 + sum((value >= 10 ** k).astype(np.int64) for k in range(1, 7))
    ends = np.cumsum(digits + (mark > 0))
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    marked = mark > 0
    out[ends[marked] - 1] = mark[marked]
    at, rest = ends - marked - 1, value
    while len(at):
        rest, digit = np.divmod(rest, 10)
        out[at] = digit + ord("0")
        more = rest > 0
        at, rest = at[more] - 1, rest[more]
    return out, ends[place_b]


def planes(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Bitmaps of one container: pairs, documents and links of each, and its planes.

    ``keys``: sorted pairs by document number; ``counts``: links there. Planes are 32-bit
    numbers: five bits for the plane, then a byte's place in the bitmap, and the byte.
    """
    pair, doc = keys >> DOCUMENT_BITS, keys & ((1 << DOCUMENT_BITS) - 1)
    digits = [(counts >> k & 1).astype(bool) for k in range(int(counts.max(initial=0)).bit_length())]
    cells = [(pair[d] << 24) + (k << 19) + (doc[d] >> 3) for k, d in enumerate(digits)]
    bits = [1 << (doc[d] & 7) for d in digits]
    cells, bits = np.concatenate([*cells, np.zeros(0, np.int64)]), np.concatenate([*bits, np.zeros(0, np.int64)])
    order = np.argsort(cells, kind="stable")
    cells, bits = cells[order], bits[order]
    at = np.flatnonzero(np.diff(cells, prepend=-1))
    packed = (((cells[at] & 0xFFFFFF) << 8) + (np.bitwise_or.reduceat(bits, at) if len(at) else 0)).astype("<u4")
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    bounds = np.r_[np.flatnonzero(np.diff(cells[at] >> 24, prepend=-1)), len(at)] * 4
    bitmaps = pa.Array.from_buffers(pa.binary(), len(first), [
        None, pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(packed.tobytes())])
    links = np.add.reduceat(counts, first) if len(first) else counts
    return pair[first], np.diff(np.r_[first, len(pair)]), links, bitmaps


def documents_of(packed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each of eight bits: which packed numbers have it, their documents, and plane weights."""
    for bit in range(8):
        has = np.flatnonzero(packed >> bit & 1)
        yield has, ((packed[has] >> 8 & 0x7FFFF) << 3) + bit, np.int64(1) << (packed[has] >> 27).astype(np.int64)


def align_documents(docs: DataFrame, ranks_a: str | None = None, model_b: str | None = None,
                    container_links: int = CONTAINER_LINKS) -> DataFrame:
    """Rows of documents and rows of id pairs, both by ``container``.

    Documents: ``position`` in the container, ``row`` (the columns of ``docs`` but the text),
    ``n_a``, ``n_b``, ``n_groups``, ``n_links``, and ``groups``: runs of tokens that end at the same
    byte, as ``a1,a2|b1;a3|b2,b3``. Pairs: ``a_id``, ``b_id``, ``n_docs``, ``n_links``, ``planes``.
    The files are by default in TOKENIZER_DIR.
    """
    row = T.StructType([f for f in docs.schema.fields if f.name != "text"])
    schema = T.StructType([T.StructField("row", row), *T._parse_datatype_string(
        "container long, position int, n_a long, n_b long, n_groups long, n_links long, groups string, "
        "a_id int, b_id int, n_docs long, planes binary").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        both = Tokenizers(ranks_a or os.path.join(folder, RANKS_A), model_b or os.path.join(folder, MODEL_B))
        container, position, held, links = TaskContext.get().partitionId() << 24, 0, 0, []
        types = None

        def batch(n: int, columns: dict) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [columns[f.name] if f.name in columns else pa.nulls(n, t) for f, t in zip(schema.fields, types)],
                schema.names)

        def postings() -> Iterator[pa.RecordBatch]:
            keys = np.concatenate([k for k, _ in links])
            order = np.argsort(keys)
            pair, n_docs, n_links, bitmaps = planes(keys[order], np.concatenate([c for _, c in links])[order])
            for a in range(0, len(pair), ROWS):
                part = slice(a, a + ROWS)
                yield batch(len(pair[part]), {
                    "container": pa.array(np.full(len(pair[part]), container)),
                    "a_id": pa.array((pair[part] // both.n_b_ids).astype(np.int32)),
                    "b_id": pa.array((pair[part] % both.n_b_ids).astype(np.int32)),
                    "n_docs": pa.array(n_docs[part]), "n_links": pa.array(n_links[part]), "planes": bitmaps[a:a + ROWS]})

        for part in chain.from_iterable(blocks(b, max_bytes=UNPACKED_BYTES) for b in batches):
            if types is None:
                inner = pa.struct([part.schema.field(f.name) for f in row.fields])
                types = [inner, pa.int64(), pa.int32(), *[pa.int64()] * 4, pa.string(), pa.int32(), pa.int32(),
                         pa.int64(), pa.binary()]
            if links and (held > container_links or position + part.num_rows > 1 << DOCUMENT_BITS):
                yield from postings()
                container, position, held, links = container + 1, 0, 0, []
            counts, groups, keys, times = align_block(both, part.column("text"), position)
            links.append((keys, times))
            held += len(keys)
            yield batch(part.num_rows, {
                "row": pa.StructArray.from_arrays([part.column(f.name) for f in row.fields], fields=list(inner)),
                "container": pa.array(np.full(part.num_rows, container)),
                "position": pa.array(np.arange(position, position + part.num_rows, dtype=np.int32)),
                **{name: pa.array(c) for name, c in zip(("n_a", "n_b", "n_groups", "n_links"), counts)},
                "groups": groups})
            position += part.num_rows
        if links:
            yield from postings()

    return docs.mapInArrow(run, schema)


def align_block(both: Tokenizers, texts: pa.Array, position: int):
    """Counts and groups of each text, and sorted (pair, document) keys with their links."""
    a, b, n_a, n_b = both.encode(texts)
    ends_a, ends_b = np.cumsum(both.size_a[a]), np.cumsum(both.size_b[b])
    is_end = np.zeros((2, int(ends_a[-1]) if len(a) else 0), bool)
    is_end[0, ends_a - 1] = True
    is_end[1, ends_b - 1] = True
    # Each stretch between two ends lies in one token of A and one of B: that is a link.
    link = np.flatnonzero(is_end[0] | is_end[1])
    of_a, of_b = (np.cumsum(e)[link] - e[link] for e in is_end)
    closes_a, closes_b = is_end[1, ends_a - 1], is_end[0, ends_b - 1]
    last_b = np.zeros(len(b), bool)
    last_b[np.cumsum(n_b)[n_b > 0] - 1] = True
    text_of = np.repeat(np.arange(len(texts)), n_a)
    link_text = text_of[of_a]
    n_links = np.bincount(link_text, minlength=len(texts))
    n_groups = np.bincount(text_of[closes_a], minlength=len(texts))
    written, upto = write_groups(a, b, closes_a, closes_b, last_b)
    bounds = np.r_[0, np.r_[0, upto][np.cumsum(n_b)]].astype(np.int64)
    groups = pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(written.tobytes())]).cast(pa.string())
    keys, times = np.unique(((a[of_a] * both.n_b_ids + b[of_b]) << DOCUMENT_BITS) + link_text + position,
                            return_counts=True)
    return (n_a, n_b, n_groups, n_links), groups, keys, times


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Documents and links of each id pair in the whole corpus, and whether no other id of A
    has more links to its id of B."""
    counts = aligned.where(F.col("a_id").isNotNull()).groupBy("a_id", "b_id").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links"))
    return counts.withColumn("best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("b_id")))


def sum_by_document(table: pa.Table) -> pa.Table:
    """A container's documents with the counts of their links, from its pairs' bitmaps."""
    bitmaps = table["planes"].combine_chunks()
    sizes = pc.binary_length(bitmaps).to_numpy() // 4
    packed = np.frombuffer(b"".join(bitmaps.to_pylist()), "<u4")
    pair = np.repeat(np.arange(len(sizes)), sizes)
    count, best = table["corpus_links"].to_numpy(), table["best"].to_numpy().astype(np.int64)
    sums = np.zeros((2, 1 << DOCUMENT_BITS), np.int64)
    for has, doc, weight in documents_of(packed):
        for total, value in zip(sums, (best, count)):
            np.add.at(total, doc, value[pair[has]] * weight)
    docs = np.flatnonzero(sums[1])
    return pa.table({"container": pa.array(np.full(len(docs), table["container"][0].as_py())),
                     "position": pa.array(docs.astype(np.int32)), "n_best": sums[0][docs], "count_sum": sums[1][docs]})


def score_links(aligned: DataFrame) -> DataFrame:
    """Documents of a stored alignment, with ``n_best``, their links to a B id's most linked id
    of A, and ``count_sum``, the corpus-wide counts of their links."""
    scores = pair_counts(aligned).select("a_id", "b_id", F.col("n_links").alias("corpus_links"), "best")
    postings = aligned.where(F.col("a_id").isNotNull()).select("container", "a_id", "b_id", "planes")
    sums = postings.join(scores, ["a_id", "b_id"]).select("container", "planes", "corpus_links", "best") \
        .groupBy("container").applyInArrow(sum_by_document, "container long, position int, n_best long, count_sum long")
    docs = aligned.where(F.col("position").isNotNull()).drop("a_id", "b_id", "n_docs", "planes")
    return docs.join(sums, ["container", "position"], "left").fillna(0, ["n_best", "count_sum"]) \
        .drop("container", "position")


def store_alignment(aligned: DataFrame) -> DataFrame:
    """The alignment as a table in the session's shared folder, so that texts are encoded once."""
    folder = work_folder(aligned.sparkSession, "alignment")
    aligned.write.parquet(folder)
    return aligned.sparkSession.read.schema(aligned.schema).parquet(folder)
