"""Line deduplication by an exact set-similarity join.

A line is the set of its words. It is removed if an earlier line (by ``doc_id``, then line
number) has a Jaccard similarity of 0.8 or more with it, whether that line stays or not.

Words are ordered by rarity. Two similar lines share one of their rarest words, so only
these prefixes are joined. Pairs must also pass the length filter, the positional filter
and a comparison of 256-bit parities, none of which can lose a similar pair. What is left
is compared exactly, by clusters of lines.

Lines without words stay. NULL texts stay NULL. Documents that share an id count as one
document whose texts are read side by side; lines at the same place never remove each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.arrays import WHITE_SPACE, blocks, first_places, mix, order_by, span_hashes, spans_of, text_bytes
from shopledger.llm.components import connected_components

THRESHOLD = 0.8
CELLS = 2**21
CELL_BLOCK = 2**16
BUCKET_BYTES = 4_000_000
PART_BYTES = 250_000  # of text split into words at a time
PAIRS = 500_000  # at a time, to bound memory
POSTINGS = 150_000  # packed or joined at a time, likewise
BLOCK = 1_000
NAMES = {"token": np.uint32, "set": np.uint64}
MARKS = {"size": np.uint32, "place": np.uint32, **{f"parity_{i}": np.uint64 for i in range(4)}}  # mostly zero bytes


def count_cells(cells: np.ndarray, hashes: np.ndarray) -> None:
    """Adds to ``cells`` how many of the hashes fall into each."""
    np.add.at(cells, (hashes % np.uint64(CELLS)).view(np.int64), np.uint32(1))


def pack_cells(cells: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """``part`` and ``cells`` columns: the counts in compressed parts, without empty ones."""
    parts = cells.reshape(-1, CELL_BLOCK)
    some = np.flatnonzero(parts.any(1))
    return pa.array(some, pa.int64()), pa.array([pa.compress(parts[i].tobytes(), "zstd", asbytes=True) for i in some], pa.binary())


def add_up_cells(packed: DataFrame) -> np.ndarray:
    """The sum of all tasks' packed counts; its size is fixed."""
    def read(cells: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(cells, CELL_BLOCK * 4, "zstd", asbytes=True), np.uint32)

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELL_BLOCK, np.uint64)
        for batch in batches:
            for cells in batch.column("cells"):
                total += read(cells.as_py())
        total = np.minimum(total, 2**32 - 1).astype(np.uint32)
        packed = pa.compress(total.tobytes(), "zstd", asbytes=True)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([packed], pa.binary())], ["part", "cells"])

    total = np.zeros((CELLS // CELL_BLOCK, CELL_BLOCK), np.uint32)
    for row in packed.groupBy("part").applyInArrow(add, "part long, cells binary").collect():
        total[row.part] = read(row.cells)
    return total.ravel()


def packed_batch(cells: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*pack_cells(cells)], ["part", "cells"])


def count_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed counts of ``set_hash``."""
    cells = np.zeros(CELLS, np.uint32)
    for batch in batches:
        count_cells(cells, batch.column("set_hash").to_numpy().view(np.uint64))
    yield packed_batch(cells)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed counts of the words of ``text``."""
    cells = np.zeros(CELLS, np.uint32)
    for batch in batches:
        for part in blocks(batch, max_bytes=PART_BYTES):
            data, offsets = text_bytes(part.column("text"))
            starts, ends, _ = spans_of(data, offsets, WHITE_SPACE)
            count_cells(cells, span_hashes(data, starts, ends))
    yield packed_batch(cells)


class Lines:
    """The lines with words in a batch of texts, as sets of words in order of rarity."""

    def __init__(self, texts: pa.Array, counts: np.ndarray | None = None):
        data, offsets = text_bytes(texts)
        starts, ends, doc = spans_of(data, offsets, WHITE_SPACE)
        words = span_hashes(data, starts, ends)
        breaks = np.flatnonzero(data == 0x0A)
        edges = np.sort(np.r_[breaks, offsets[:-1]])
        line = np.repeat(np.arange(len(edges)), np.diff(np.searchsorted(starts, edges), append=len(starts)))
        keys = mix(words + line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys)
        keys = keys[order]
        once = np.ones(len(keys), bool)
        once[order[1:][keys[1:] == keys[:-1]]] = False
        words, line, starts, doc = words[once], line[once], starts[once], doc[once]
        self.first = np.flatnonzero(np.diff(line, prepend=-1))
        self.size = np.diff(self.first, append=len(line))
        self.doc = doc[self.first]
        self.number = np.searchsorted(breaks, starts[self.first]) - np.searchsorted(breaks, offsets[self.doc])
        if counts is not None:
            rarity = counts[words % np.uint64(CELLS)]
            order = order_by((line.astype(np.uint64) << np.uint64(32)) | rarity, words)
            words, self.rarity = words[order], rarity[order]
        self.words = words
        self.set = np.add.reduceat(mix(words + np.uint64(1)), self.first) if len(words) else words

    def __len__(self) -> int:
        return len(self.first)


def prefix_postings(lines: Lines) -> dict[str, np.ndarray]:
    """Each line's rarest words, enough to meet every similar line: NAMES, MARKS and the whole ``word``."""
    once = first_places(lines.set)
    line = np.repeat(np.arange(len(lines)), lines.size)
    bit = np.uint64(1) << ((lines.words >> np.uint64(56)) & np.uint64(63))
    parity = [np.bitwise_xor.reduceat(np.where(lines.words >> np.uint64(62) == i, bit, np.uint64(0)), lines.first)
              for i in range(4)]
    prefix = lines.size - np.ceil(THRESHOLD * lines.size - 1e-9).astype(np.int64) + 1
    place = np.arange(len(line)) - lines.first[line]
    chosen = np.zeros(len(lines), np.int64)
    chosen[once] = prefix[once]
    keep = np.flatnonzero((place < chosen[line]) & (lines.rarity > 1))
    of = line[keep]
    fields = {"token": lines.words[keep] >> np.uint64(32), "size": lines.size[of], "place": place[keep],
              "set": lines.set[of], **{f"parity_{i}": parity[i][of] for i in range(4)}}
    return {f: fields[f].astype(t) for f, t in (NAMES | MARKS).items()} | {"word": lines.words[keep]}


def pack_postings(found: list[dict[str, np.ndarray]], n_buckets: int) -> pa.RecordBatch:
    """The postings by ``bucket`` of their word: their NAMES, and their MARKS compressed."""
    fields = {f: np.concatenate([p[f] for p in found]) for f in found[0]}
    bucket = (fields.pop("word") % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, fields = bucket[order], {f: values[order] for f, values in fields.items()}
    edges = np.flatnonzero(np.diff(bucket, prepend=-1))

    def together(kinds: dict, a: int, b: int) -> bytes:
        return b"".join(fields[f][a:b].tobytes() for f in kinds)

    parts = list(zip(edges, np.r_[edges[1:], len(bucket)]))
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[edges]), pa.array([together(NAMES, a, b) for a, b in parts], pa.binary()),
         pa.array([pa.compress(together(MARKS, a, b), "zstd", asbytes=True) for a, b in parts], pa.binary())],
        ["bucket", "names", "marks"])


def width(kinds: dict) -> int:
    return sum(np.dtype(t).itemsize for t in kinds.values())


def read_fields(packed: list[bytes], kinds: dict) -> dict[str, np.ndarray]:
    fields = {f: [] for f in kinds}
    for part in packed:
        n, at = len(part) // width(kinds), 0
        for f, t in kinds.items():
            fields[f].append(np.frombuffer(part, t, n, at))
            at += n * np.dtype(t).itemsize
    return {f: np.concatenate(parts) for f, parts in fields.items()}


def read_postings(table: pa.Table, turn: int, turns: int) -> dict[str, np.ndarray]:
    """The bucket's postings whose tokens have this turn."""
    fields = {f: [] for f in NAMES | MARKS}
    for names, marks in zip(table["names"], table["marks"]):
        names = names.as_py()
        marks = pa.decompress(marks.as_buffer(), len(names) // width(NAMES) * width(MARKS), "zstd", asbytes=True)
        part = read_fields([names], NAMES) | read_fields([marks], MARKS)
        own = part["token"] % turns == turn if turns > 1 else slice(None)
        for f, values in part.items():
            fields[f].append(values[own])
    return {f: np.concatenate(parts) for f, parts in fields.items()}


def join_prefixes(table: pa.Table) -> pa.Table:
    """Links lines of a bucket that pass the filters; each to one line of its cluster.

    Only lines with a common token meet, so the tokens of a large bucket take turns, to bound memory."""
    turns = pc.sum(pc.binary_length(table["names"])).as_py() // width(NAMES) // POSTINGS + 1
    pairs = np.concatenate([link_postings(read_postings(table, turn, turns)) for turn in range(turns)])
    pairs = np.unique(pairs, axis=0)
    return pa.table({"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()})


def link_postings(p: dict[str, np.ndarray]) -> np.ndarray:
    """Pairs of sets that pass the filters, from postings of whole tokens."""
    if not len(p["token"]):
        return np.zeros((0, 2), np.int64)
    order = np.lexsort((p["set"], p["size"], p["token"]))
    sets, tokens = p["set"][order], p["token"][order]
    order = order[np.r_[True, (sets[1:] != sets[:-1]) | (tokens[1:] != tokens[:-1])]]
    del sets, tokens
    for f in p:
        p[f] = p[f][order]
    size, token = p["size"].astype(np.uint64), p["token"].astype(np.uint64) << np.uint64(32)
    longest = token + np.minimum(np.floor(size / THRESHOLD + 1e-9), 2**32 - 1).astype(np.uint64)
    i = np.arange(len(size))
    n_pairs = np.searchsorted(token + size, longest, "right") - i - 1
    done, root, low = np.cumsum(n_pairs), i.copy(), 0
    while low < len(i):
        high = max(low + 1, int(np.searchsorted(done, (done[low - 1] if low else 0) + PAIRS, "right")))
        n = n_pairs[low:high]
        a = np.repeat(i[low:high], n)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        both = (size[a] + size[b]).astype(np.int64)
        overlap = np.ceil(THRESHOLD / (1 + THRESHOLD) * both - 1e-9).astype(np.int64)
        left = np.minimum(size[a] - p["place"][a], size[b] - p["place"][b]).astype(np.int64)
        differ = sum(np.bitwise_count(p[f][a] ^ p[f][b]).astype(np.int64) for f in MARKS if f.startswith("parity"))
        near = (left >= overlap) & (differ <= both - 2 * overlap)
        a, b = a[near], b[near]
        while (open_ := root[a] != root[b]).any():
            a, b = a[open_], b[open_]
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (root[root] != root).any():
                root = root[root]
        low = high
    linked = np.flatnonzero(root != i)
    return np.unique(np.stack([p["set"][linked], p["set"][root[linked]]], 1).view(np.int64), axis=0)


def has_earlier(sets: list[np.ndarray], position: np.ndarray, apart: np.ndarray | None) -> np.ndarray:
    """Marks sets similar to one at an earlier position (and, if given, of another side)."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    common = np.zeros((n, n), np.float32)
    row, width = np.repeat(np.arange(n), sizes), max(1, 4_000_000 // n)
    for low in range(0, len(values), width):
        own = (column >= low) & (column < low + width)
        present = np.zeros((n, min(width, len(values) - low)), np.float32)
        present[row[own], column[own] - low] = 1
        common += present @ present.T
    near = common >= THRESHOLD * (sizes[:, None] + sizes - common) - 1e-5
    near &= position[None, :] < position[:, None]
    if apart is not None:
        near &= apart[None, :] != apart[:, None]
    return near.any(1)


def compare_clusters(table: pa.Table) -> pa.Table:
    """Sets of the bucket's clusters that have an earlier similar one."""
    table = table.sort_by([("root", "ascending"), ("doc_id", "ascending"), ("line", "ascending")])
    names, side = table["set_hash"].to_numpy(), table["side"].to_numpy()
    place = np.stack([table["doc_id"].combine_chunks().fill_null(-2**63).to_numpy(), table["line"].to_numpy()], 1)
    position = np.r_[0, np.cumsum((place[1:] != place[:-1]).any(1))]
    sets = [np.frombuffer(s, np.uint64) for s in table["words"].to_pylist()]
    edges = np.r_[np.flatnonzero(np.diff(table["root"].to_numpy(), prepend=0)), len(names)]
    if edges[0] != 0:
        edges = np.r_[0, edges]
    across = table["low"][0].as_py() != table["high"][0].as_py()
    later = np.zeros(len(names), bool)
    for a, b in zip(edges[:-1], edges[1:]):
        if b - a > 1:
            later[a:b] = has_earlier(sets[a:b], position[a:b], side[a:b] if across else None)
    return pa.table({"set_hash": names[later]})


def cluster_lines(docs: DataFrame, word_counts: np.ndarray, n_buckets: int) -> DataFrame:
    """``set_hash`` and ``root`` of the lines that may be similar to another."""
    counts = docs.sparkSession.sparkContext.broadcast(word_counts)  # CELLS numbers

    def post(batches):
        found, n = [], 0
        for batch in batches:
            for part in blocks(batch, max_bytes=PART_BYTES):
                lines = Lines(part.column("text"), counts.value)
                if len(lines):
                    found.append(prefix_postings(lines))
                    n += len(found[-1]["word"])
                if n > POSTINGS:
                    yield pack_postings(found, n_buckets)
                    found, n = [], 0
        if n:
            yield pack_postings(found, n_buckets)

    links = docs.select("text").mapInArrow(post, "bucket long, names binary, marks binary") \
        .groupBy("bucket").applyInArrow(join_prefixes, "a long, b long")
    return connected_components(links).withColumnRenamed("node", "set_hash")


def locate_lines(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """``set_hash``, ``doc_id`` and ``line`` of every line with words, and the ``words`` of the clusters' lines.

    ``line`` is the line's number and, above its 32 bits, half of the text's CRC-32: it tells
    documents with the same id, or without one, apart. The cells let through the words of few other lines."""
    linked = docs.sparkSession.sparkContext.broadcast(
        add_up_cells(clusters.select("set_hash").mapInArrow(count_sets, "part long, cells binary")) > 0)

    def locate(batches):
        for batch in batches:
            for part in blocks(batch, max_bytes=PART_BYTES):
                lines = Lines(part.column("text"))
                texts = np.array([zlib.crc32(t.as_buffer()) >> 1 if t.is_valid else 0 for t in part.column("text")], np.int64)
                words = np.full(len(lines), None, object)
                once = first_places(lines.set)
                for i in once[linked.value[lines.set[once] % np.uint64(CELLS)]]:
                    words[i] = lines.words[lines.first[i]:lines.first[i] + lines.size[i]].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lines.set.view(np.int64)), part.column("doc_id").take(pa.array(lines.doc)),
                     pa.array((texts[lines.doc] << 32) + lines.number), pa.array(words, pa.binary())],
                    ["set_hash", "doc_id", "line", "words"])

    return docs.select("doc_id", "text").mapInArrow(
        locate, f"set_hash long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, line long, words binary")


def similar_to_earlier(clusters: DataFrame, firsts: DataFrame, words: DataFrame, n_buckets: int) -> DataFrame:
    """``set_hash`` of the lines whose first place comes after a similar line."""
    sizes = clusters.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n_blocks"))
    members = (clusters.join(sizes, "root").join(firsts.select("set_hash", "first.*"), "set_hash").join(words, "set_hash")
               .withColumn("side", F.pmod(F.xxhash64("set_hash"), "n_blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
               .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other"))
               .withColumn("bucket", F.pmod(F.xxhash64("root"), F.lit(n_buckets))).drop("n_blocks", "other"))
    return members.groupBy("bucket", "low", "high").applyInArrow(compare_clusters, "set_hash long").distinct()


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; ``n_lines`` and ``n_removed``
    count its lines with words and those removed."""
    docs = docs.drop("n_lines", "n_removed")
    n_buckets = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1
    word_counts = add_up_cells(docs.select("text").mapInArrow(count_words, "part long, cells binary"))
    clusters = cluster_lines(docs, word_counts, n_buckets)
    found = locate_lines(docs, clusters).checkpoint()
    lines = found.drop("words")
    words = found.where("words IS NOT NULL").select("set_hash", "words").dropDuplicates(["set_hash"])
    firsts = lines.groupBy("set_hash").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count(F.lit(1)).alias("n"))
    later = similar_to_earlier(clusters, firsts, words, n_buckets).withColumn("later", F.lit(True))
    # Written out, so that the join below can split the places of a very common line.
    repeated = firsts.join(later, "set_hash", "left").where("later OR n > 1").drop("n").checkpoint()
    judged = lines.join(repeated, "set_hash", "left").withColumn("removed", F.col("first").isNotNull() & (
        F.col("later").isNotNull() | ~F.struct("doc_id", "line").eqNullSafe(F.col("first"))))
    number = F.col("line").bitwiseAND(0xFFFFFFFF).cast("int")
    by_doc = judged.groupBy(F.col("doc_id").alias("_id"), F.shiftright("line", 32).alias("_crc")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.collect_set(F.when(F.col("removed"), number)).alias("_removed"))
    same = docs.doc_id.eqNullSafe(F.col("_id")) & (F.shiftright(F.crc32(F.col("text").cast("binary")), 1) == F.col("_crc"))
    rest = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("_removed", i))
    return docs.join(by_doc, same, "left").select(
        *[F.when(F.size("_removed") > 0, F.array_join(rest, "\n")).otherwise(F.col("text")).alias("text")
          if c == "text" else F.col(c) for c in docs.columns],
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.greatest(F.coalesce(F.size("_removed"), F.lit(0)), F.lit(0)).cast("long").alias("n_removed"))
