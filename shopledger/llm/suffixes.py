"""Removal of long repeated passages with a distributed, sorted set of suffixes.

Every byte goes that is covered by a 50-byte string which also starts in a document with a
smaller ``doc_id``. Strings are judged on the input and never cross documents.

Only suffixes that can repeat are sorted. Each 50-byte string is known by the smallest hash
among its 16-byte parts, so equal strings share that anchor. Anchors found in one document
only are dropped; the text around the others meets in buckets. There a deep-shallow sort
orders all suffixes: a multikey sort down to a shallow depth, then blind tries for the groups
that still tie.

NULL and empty texts have no bytes. A NULL id is smaller than any other. Documents that share
an id don't remove from each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.llm.arrays import among, pack, rolling_hashes, span_hashes, text_bytes, unpack

LENGTH = 50
PART = 16
SHALLOW = 16
CHUNK_BYTES = 8_000_000
REGIONS = "row array<long>, doc array<long>, start array<int>, size array<int>, bytes binary"


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with the same anchor: first, last, anchor and text number."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    least, width = rolling_hashes(data, PART), 1
    while width < LENGTH - PART + 1:
        step = min(width, LENGTH - PART + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    whole = np.arange(n) + LENGTH <= offsets[doc + 1]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new & whole)
    ends = new | ~whole
    last = np.flatnonzero(whole & np.r_[ends[1:], True])
    return first, last, least[first], doc[first]


def by_bucket(keys: np.ndarray, n_buckets: int) -> list[tuple[int, np.ndarray]]:
    """Places of the keys of each bucket."""
    bucket = keys % np.uint64(n_buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=np.uint64(n_buckets)))
    return [(int(bucket[order[a]]), order[a:b]) for a, b in zip(edges, np.r_[edges[1:], len(order)])]


def chunk_anchors(table: pa.Table, n_buckets: int) -> pa.Table:
    """A chunk's anchors; one that several of its documents have is listed twice."""
    found = [np.zeros(0, np.uint64)]
    for part in unpack(table):
        _, _, anchor, doc = anchored_runs(*text_bytes(part.column("text")))
        order = np.lexsort((anchor, doc))
        anchor, doc = anchor[order], doc[order]
        new = np.ones(len(order), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
        found.append(anchor[new])
    anchors, counts = np.unique(np.concatenate(found), return_counts=True)
    anchors = np.repeat(anchors, np.minimum(counts, 2))
    rows = by_bucket(anchors, n_buckets)
    return pa.table({"_chunk": pa.array([table["_chunk"][0].as_py()] * len(rows), pa.int32()),
                     "bucket": pa.array([b for b, _ in rows], pa.int32()),
                     "anchors": pa.array([anchors[at].tobytes() for _, at in rows], pa.binary())})


def shared_anchors(table: pa.Table) -> pa.Table:
    """For every chunk, those of its anchors that more than one document has."""
    lists = [np.frombuffer(a, np.uint64) for a in table["anchors"].to_pylist()]
    anchors, counts = np.unique(np.concatenate(lists), return_counts=True)
    shared = anchors[counts > 1]
    kept = [np.unique(a[among(a, shared)]).tobytes() for a in lists]
    return pa.table({"_chunk": table["_chunk"], "anchors": pa.array(kept, pa.binary())})


def equals_smaller(content: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Marks regions whose content a document with a smaller id has too."""
    order = np.lexsort((ids, content))
    new = np.ones(len(order), bool)
    new[1:] = content[order][1:] != content[order][:-1]
    smallest = np.empty(len(order), np.int64)
    smallest[order] = ids[order][new][np.cumsum(new) - 1]
    return ids > smallest


def repeated_regions(docs: pa.Table, shared: pa.Table, n_buckets: int) -> pa.Table:
    """The text around shared anchors, by bucket of the anchor.

    Of equal regions in the chunk only the smallest document's go on; the others are known to
    be repeats, and travel as regions without text.
    """
    anchors = np.sort(np.concatenate([np.zeros(0, np.uint64), *(
        np.frombuffer(a, np.uint64) for a in shared["anchors"].to_pylist())]))
    parts: list[tuple] = []
    texts = []
    for part in unpack(docs):
        data, offsets = text_bytes(part.column("text"))
        first, last, anchor, doc = anchored_runs(data, offsets)
        keep = among(anchor, anchors)
        first, last, anchor, doc = first[keep], last[keep] + LENGTH, anchor[keep], doc[keep]
        ids = part.column("doc_id").cast(pa.int64()).fill_null(-2**63).to_numpy()
        rows = part.column("_row").to_numpy()
        parts.append((anchor, span_hashes(data, first, last), ids[doc], rows[doc], first - offsets[doc],
                      last - first, first, np.full(len(first), len(texts))))
        texts.append(data)
    anchor, content, ids, rows, start, size, at, text = (np.concatenate(c) for c in zip(*parts))
    known = equals_smaller(content, ids)
    out = {name: [] for name in ("_chunk", "bucket", "row", "doc", "start", "size", "bytes")}
    chunk = docs["_chunk"][0].as_py()

    def add(bucket: int, some: np.ndarray, pieces: bytes) -> None:
        for name, value in zip(out, (chunk, bucket, rows[some], ids[some], start[some], size[some], pieces)):
            out[name].append(value)

    going = np.flatnonzero(~known)
    for bucket, places in by_bucket(anchor[going], n_buckets):
        some = going[places]
        add(bucket, some, b"".join(texts[t][a:a + n].tobytes() for t, a, n in zip(
            text[some].tolist(), at[some].tolist(), size[some].tolist())))
    if known.any():
        add(chunk % n_buckets, np.flatnonzero(known), b"")
    types = {"_chunk": pa.int32(), "bucket": pa.int32(), "row": pa.list_(pa.int64()), "doc": pa.list_(pa.int64()),
             "start": pa.list_(pa.int32()), "size": pa.list_(pa.int32()), "bytes": pa.binary()}
    return pa.table({name: pa.array([v.astype(np.int32) if name in ("start", "size") else v for v in values], types[name])
                     for name, values in out.items()})


def deep_shallow_sort(data: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orders suffixes by their first LENGTH bytes; returns the order and, along it, group
    numbers that are equal for equal strings."""
    views = np.lib.stride_tricks.sliding_window_view(np.r_[data, np.zeros(LENGTH + 8, np.uint8)], 8)

    def character(at: np.ndarray) -> np.ndarray:
        """The eight bytes from each place on, as one large character."""
        return views[at].view(">u8").ravel().astype(np.uint64)

    # Multikey sort: by the first character, then by the next where that ties.
    characters = [character(suffixes + depth) for depth in range(0, SHALLOW, 8)]
    order = np.lexsort(characters[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([c[order][1:] != c[order][:-1] for c in characters])
    node = np.flatnonzero(new)[np.cumsum(new) - 1]  # each group by its first place in the order

    # Blind tries, one per group that ties, grown level by level. A node skips to the first
    # byte in which its suffixes differ and branches on that byte alone.
    open_ = np.flatnonzero(np.bincount(node, minlength=len(order))[node] > 1)
    while len(open_):
        heads = np.flatnonzero(np.diff(node[open_], prepend=-1))
        head = np.repeat(suffixes[order[open_[heads]]], np.diff(np.r_[heads, len(open_)]))
        own = suffixes[order[open_]]
        common = np.full(len(open_), LENGTH)
        same = np.arange(len(open_))
        for depth in range(SHALLOW, LENGTH, 8):
            differ = character(own[same] + depth) ^ character(head[same] + depth)
            ends = differ != 0
            equal_bytes = sum((differ[ends] < np.uint64(256**i)).astype(np.int64) for i in range(1, 8))
            common[same[ends]] = depth + equal_bytes
            same = same[~ends]
        skip = np.repeat(np.minimum.reduceat(common, heads), np.diff(np.r_[heads, len(open_)]))
        splits = skip < LENGTH
        open_, skip, own = open_[splits], skip[splits], own[splits]
        if len(open_) == 0:
            break
        byte, parent = data[own + skip], node[open_]
        inner = np.lexsort((byte, parent))
        order[open_], byte = order[open_[inner]], byte[inner]
        new = np.ones(len(open_), bool)
        new[1:] = (parent[1:] != parent[:-1]) | (byte[1:] != byte[:-1])
        node[open_] = open_[new][np.cumsum(new) - 1]
        sizes = np.diff(np.r_[np.flatnonzero(new), len(open_)])
        open_ = open_[np.repeat(sizes > 1, sizes)]
    return order, np.cumsum(np.diff(node, prepend=-1) != 0) - 1


def covered_spans(table: pa.Table) -> pa.Table:
    """The spans of a bucket's regions that repeat a smaller document's, per chunk."""
    lists = {c: table[c].combine_chunks() for c in ("row", "doc", "start", "size")}
    n_regions = np.diff(lists["row"].offsets.to_numpy())
    owner = np.repeat(np.arange(len(table)), n_regions)
    rows, ids, start, size = (lists[c].flatten().to_numpy() for c in lists)
    texts = table["bytes"].to_pylist()
    has_text = np.array([len(t) > 0 for t in texts])[owner] if len(owner) else np.zeros(0, bool)
    data = np.frombuffer(b"".join(texts), np.uint8)
    at = np.cumsum(np.where(has_text, size, 0)) - size
    # Regions that equal a smaller document's are repeats as a whole and needn't be sorted.
    whole = np.flatnonzero(has_text)
    later = equals_smaller(span_hashes(data, at[whole], at[whole] + size[whole]), ids[whole])
    known = np.r_[np.flatnonzero(~has_text), whole[later]]
    sent = whole[~later]
    at = at[sent]
    n = size[sent].astype(np.int64) - LENGTH + 1
    region = np.repeat(np.arange(len(sent)), n)
    within = np.arange(len(region)) - np.repeat(np.cumsum(n) - n, n)
    order, group = deep_shallow_sort(data, at[region] + within)
    of = ids[sent][region]
    repeat = np.zeros(len(region), bool)
    if len(order):
        least = np.minimum.reduceat(of[order], np.flatnonzero(np.diff(group, prepend=-1)))
        repeat[order] = least[group] < of[order]
    edge = np.zeros(len(region), bool)
    edge[1:] = region[1:] != region[:-1]
    opens = np.flatnonzero(repeat & (edge | ~np.r_[False, repeat[:-1]]))
    closes = np.flatnonzero(repeat & (np.r_[edge[1:], True] | ~np.r_[repeat[1:], False]))
    who = np.r_[sent[region[opens]], known]
    begin = start[who] + np.r_[within[opens], np.zeros(len(known), np.int64)]
    end = np.r_[start[sent[region[closes]]] + within[closes] + LENGTH, start[known] + size[known]]
    chunk = table["_chunk"].to_numpy()[owner[who]]
    return pa.table({"_chunk": chunk, "row": rows[who], "begin": begin.astype(np.int32), "end": end.astype(np.int32)})


def cut(docs: pa.Table, spans: pa.Table, names: list[str]) -> pa.Table:
    """A chunk's documents without the covered bytes."""
    spans = spans.sort_by("row")
    row, begin, end = (spans[c].to_numpy() for c in ("row", "begin", "end"))
    parts, added = [], []
    for part in unpack(docs):
        data, offsets = text_bytes(part.column("text"))
        own = part.column("_row").to_numpy()
        low, high = np.searchsorted(row, own), np.searchsorted(row, own, "right")
        n = high - low
        which = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        base = np.repeat(offsets[:-1], n)
        change = np.bincount(base + begin[which], minlength=len(data) + 1).astype(np.int64) \
            - np.bincount(base + end[which], minlength=len(data) + 1)
        gone = np.cumsum(change)[:-1] > 0
        opens = gone & ~np.r_[False, gone[:-1]]
        edges = offsets[:-1][np.diff(offsets) > 0]
        opens[edges] = gone[edges]
        removed, runs = (np.r_[0, np.cumsum(m)] for m in (gone, opens))
        n_removed = removed[offsets[1:]] - removed[offsets[:-1]]
        ends = np.r_[0, np.cumsum(np.diff(offsets) - n_removed)].astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(data[~gone].tobytes())])
        parts.append(part.select(names))
        added.append([kept, np.diff(offsets), n_removed, runs[offsets[1:]] - runs[offsets[:-1]]])
    table = pa.Table.from_batches(parts)
    for i, name in enumerate(("kept", "n_bytes", "n_removed", "n_spans")):
        table = table.append_column(name, pa.chunked_array([pa.array(a[i]) for a in added]))
    return table


def remove_repeated_passages(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``docs`` with ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans``."""
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "_row", "_chunk")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // chunk_bytes + 1
    n_buckets = 4 * n
    names = docs.columns
    keyed = pack(docs.withColumn("_row", F.xxhash64("doc_id", "text"))
                 .withColumn("_chunk", F.pmod("_row", F.lit(n)).cast("int")), "_chunk")
    anchors = keyed.groupBy("_chunk").applyInArrow(
        lambda t: chunk_anchors(t, n_buckets), "_chunk int, bucket int, anchors binary")
    shared = anchors.groupBy("bucket").applyInArrow(shared_anchors, "_chunk int, anchors binary")
    regions = keyed.groupBy("_chunk").cogroup(shared.groupBy("_chunk")).applyInArrow(
        lambda left, right: repeated_regions(left, right, n_buckets), f"_chunk int, bucket int, {REGIONS}")
    spans = regions.groupBy("bucket").applyInArrow(covered_spans, "_chunk int, row long, begin int, end int")
    added = T._parse_datatype_string("kept binary, n_bytes long, n_removed long, n_spans long")
    return keyed.groupBy("_chunk").cogroup(spans.groupBy("_chunk")).applyInArrow(
        lambda left, right: cut(left, right, names), T.StructType([*docs.schema.fields, *added.fields]))
