"""Texts as byte arrays, for operators that work on whole Arrow batches with numpy."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# numpy needs some fifty times a block's bytes
BLOCK_BYTES = 1_000_000
UNPACKED_BYTES = 500_000
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LONG_SPAN = 256
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each begins (NULL: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def blocks(batch: pa.RecordBatch, column: str = "text", max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of a bounded number of text bytes; one long text is a piece alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + max_bytes, "right")))
        yield batch.slice(first, last - first)
        first = last


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """``blocks`` of texts alone, each with the number of its first text."""
    first = 0
    for part in blocks(pa.record_batch([texts], ["text"]), max_bytes=max_bytes):
        yield first, part.column("text")
        first += len(part)


def spans_of(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the runs of bytes for which ``between`` is False."""
    inside = ~between[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Marks the values that are in ``known``, which is sorted."""
    if len(known) == 0:
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def first_places(keys: np.ndarray) -> np.ndarray:
    """Where each distinct key comes first, in ascending order. Fast while few keys repeat."""
    ordered = np.sort(keys)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    cells = np.zeros(2**20, bool)  # rules out most keys at once
    cells[repeated >> np.uint64(44)] = True
    again = np.flatnonzero(cells[keys >> np.uint64(44)])
    again = again[among(keys[again], repeated)]
    keep = np.ones(len(keys), bool)
    keep[again] = False
    keep[again[np.unique(keys[again], return_index=True)[1]]] = True
    return np.flatnonzero(keep)


def order_by(keys: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """The order of ``keys``, and of ``ties`` where they are equal. Fast while few are."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    tied = np.flatnonzero(np.r_[same, False] | np.r_[False, same]) if len(keys) else order
    inner = order[tied]
    order[tied] = inner[np.lexsort((ties[inner], keys[inner]))]
    return order


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums of a polynomial over the data; differences give the hash of any span."""
    if len(_powers[0]) <= len(data):
        n = len(data) + 1
        _powers[0] = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE, np.uint64)])
        _powers[1] = np.cumprod(np.r_[np.uint64(1), np.full(n, pow(_BASE, -1, 2**64), np.uint64)])
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0][:len(data)], out=sums[1:])
    return sums


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans of the data, alike in every process.

    Some long regular spans have equal sums, so long ones are hashed as a whole.
    """
    sums = running_sums(data)
    hashes = mix((sums[ends] - sums[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))
    for i in np.flatnonzero(ends - starts >= LONG_SPAN):
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """64-bit hashes of every span of ``width`` items."""
    sums = running_sums(data)
    n = max(0, len(data) - width + 1)
    return mix((sums[width:width + n] - sums[:n]) * _powers[1][:n])


def shingle_hashes(words: np.ndarray, text_of: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words inside a text, and the texts' numbers."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = mix(total * np.uint64(31) + words[i:i + n])
    same = text_of[:n] == text_of[width - 1:]
    return total[same], text_of[:n][same]


def add_columns(docs: DataFrame, added: str, make: Callable[[], Callable[[pa.Array], list]],
                keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the ``added`` columns (DDL), computed from the texts batch by batch.

    ``make`` is called once per task and returns the function from texts to columns.
    Input columns with the same names are replaced. ``keep`` lists the input columns to
    return (default: all).
    """
    new = T._parse_datatype_string(added)
    rest = docs.drop(*new.names)
    kept = [f for f in rest.schema.fields if keep is None or f.name in keep]
    names = [f.name for f in kept]
    schema = T.StructType(kept + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in blocks(batch):
                columns = [pa.array(c) if not isinstance(c, (pa.Array, pa.ChunkedArray)) else c
                           for c in compute(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + columns, schema.names)

    return rest.select(*dict.fromkeys([*names, "text"])).mapInArrow(run, schema)


def pack(docs: DataFrame, key: str) -> DataFrame:
    """Rows packed by batch and ``key`` into compressed Arrow streams, for a smaller shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            keys = batch.column(key).to_numpy()
            order = np.argsort(keys, kind="stable")
            edges = np.r_[np.flatnonzero(np.diff(keys[order], prepend=-1)), len(keys)]
            packed = []
            for a, b in zip(edges[:-1], edges[1:]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                    out.write_batch(batch.take(pa.array(order[a:b])))
                packed.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys[order[edges[:-1]]], pa.int32()), pa.array(packed, pa.binary())],
                                             [key, "packed"])

    return docs.mapInArrow(run, f"{key} int, packed binary")


def unpack(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """The packed rows, in pieces of a bounded number of text bytes."""
    for packed in table["packed"]:
        for batch in pa.ipc.open_stream(packed.as_buffer()):
            yield from blocks(batch, max_bytes=UNPACKED_BYTES)
