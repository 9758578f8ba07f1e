"""A trie of conversations: every distinct beginning, with the conversations that share it.

It shows what a model would read again and again: a node is a distinct sequence of first
turns, its members are the conversations that start with it, and its savings are the bytes of
text that need not be processed again for them.

Conversations become sequences of turn codes (a digest of role and text, and the text's size).
Distinct sequences are sorted into range shards. Each shard numbers its turns in order and puts
the sequences, medians first, into a ternary search tree, so siblings form balanced search
trees. One pass over the nodes, children first, adds up members, leaves and savings. Only the
first and last sequence of a shard can share beginnings with other shards; the nodes along
these two are merged across shards afterwards, and their sums travel up along them.

Turns are ordered by ``turn`` (NULL first), then role and code. NULL roles and texts are empty
texts. Turns without a ``conv_id`` belong to no conversation and are left out. Repeated turns
count as often as they occur. A conversation takes 20 bytes a turn in one row, however long its
texts are. Other columns are ignored. No conversations give no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.session import work_folder

CODE_BYTES = 20
SHARD_TURNS = 500_000
ROWS = 50_000  # nodes handed out at once
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_bytes long, ended string, last_bytes long, key string, parent_key string, spine long, parent_spine long")


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the session's shared folder."""
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``path``, its turns' codes end to end.

    ``conversations`` may name further ids that have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")),
                    F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    coded = turns.select("conv_id", F.struct("turn", role.alias("role"), code.alias("code")).alias("one"))
    if conversations is not None:
        kind = coded.schema["one"].dataType
        coded = coded.unionByName(conversations.select("conv_id", F.lit(None).cast(kind).alias("one")))
    ordered = F.sort_array(F.collect_list("one"))
    return coded.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(
        F.unhex(F.array_join(F.transform(ordered, lambda t: t.code), "")).alias("path"))


class TernaryTree:
    """Sequences of numbers. Node 0 is the root; children follow their parents in number."""

    def __init__(self):
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self.low, self.high, self.inner = [0], [0], [0]

    def _add(self, turn: int, parent: int) -> int:
        self.turn.append(turn)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        for links in (self.low, self.high, self.inner):
            links.append(0)
        return len(self.turn) - 1

    def insert(self, sequence: list[int]) -> int:
        """The node of a sequence, made where it is new."""
        node = 0
        for turn in sequence:
            links, at = self.inner, node
            while links[at] and self.turn[links[at]] != turn:
                at = links[at]
                links = self.low if turn < self.turn[at] else self.high
            if not links[at]:
                links[at] = self._add(turn, node)
            node = links[at]
        return node

    def line(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        found = []
        while node >= 0:
            found.append(node)
            node = self.parent[node]
        return found[::-1]


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1, each range's middle before its halves."""
    ranges = [(0, n)]
    while ranges:
        a, b = ranges.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            ranges += [(middle + 1, b), (a, middle)]


def shard_nodes(paths: list[bytes], counts: list[int], firsts: list[int], ended: list[str], shard: int) -> list[tuple]:
    """All nodes of one shard's sorted distinct paths, as rows of NODE.

    ``spine`` is set on nodes along the first and last path: their children, leaves and savings
    leave out the spines', and their members may be in other shards as well.
    """
    codes = np.frombuffer(b"".join(paths), f"S{CODE_BYTES}") if any(paths) else np.zeros(0, "S1")
    words = codes.view(">u4").reshape(len(codes), -1) if len(codes) else np.zeros((0, 5), np.uint32)
    order = np.lexsort(words.T[::-1])
    new = np.r_[True, (words[order][1:] != words[order][:-1]).any(axis=1)] if len(order) else order
    number = np.zeros(len(codes), np.int64)
    number[order] = np.cumsum(new)
    number, size = number.tolist(), words[:, -1].tolist()
    starts = np.r_[0, np.cumsum([len(p) // CODE_BYTES for p in paths])].tolist()

    tree, end_of = TernaryTree(), [0] * len(paths)
    for i in medians_first(len(paths)):
        end_of[i] = tree.insert(number[starts[i]:starts[i + 1]])
    n = len(tree.turn)
    members, least, last_bytes, ends = [0] * n, [None] * n, [0] * n, [None] * n
    size_of = dict(zip(number, size))
    for node in range(1, n):
        last_bytes[node] = size_of[tree.turn[node]]
    for i, node in enumerate(end_of):
        members[node], least[node], ends[node] = counts[i], firsts[i], ended[i]

    spines = {}
    for side, i in enumerate((0, len(paths) - 1)):
        for node in tree.line(end_of[i]):
            spines.setdefault(node, 2 * shard + side)
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for node in range(n - 1, -1, -1):
        up = tree.parent[node]
        if node not in spines:
            leaves[node] += children[node] == 0
            saved[node] += (members[node] - 1) * last_bytes[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
        if up >= 0:
            members[up] += members[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])

    def row(node, key=None, parent_key=None, spine=None):
        up = tree.parent[node]
        apart = up in spines
        return (least[node], tree.depth[node], None if apart or up < 0 else least[up], members[node], children[node],
                leaves[node], saved[node], ends[node], last_bytes[node], key, parent_key, spine,
                spines[up] if apart and spine is None else None)

    rows = [row(node) for node in range(n) if node not in spines]
    for side, i in enumerate((0, len(paths) - 1)):
        spine, key, beginning = 2 * shard + side, None, hashlib.md5()
        for depth, node in enumerate(tree.line(end_of[i])):
            beginning.update(paths[i][(depth - 1) * CODE_BYTES:depth * CODE_BYTES] if depth else b"")
            parent_key, key = key, beginning.hexdigest()
            if spines[node] == spine:
                rows.append(row(node, key, parent_key, spine))
            else:  # the first path has it too: only marks the way up
                rows.append((None, depth, None, 0, 0, 0, 0, None, last_bytes[node], key, parent_key, spine, None))
    return rows


def _nodes_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = [[], [], [], []]
    for batch in batches:
        for values, column in zip(columns, batch.columns):
            values += column.to_pylist()
    if columns[0]:
        rows = shard_nodes(*columns, TaskContext.get().partitionId())
        names = [f.split()[0] for f in NODE.split(", ")]
        types = [pa.string() if f.endswith("string") else pa.int64() for f in NODE.split(", ")]
        for a in range(0, len(rows), ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[a:a + ROWS]), types)], names)


def merge_spines(rows: DataFrame) -> DataFrame:
    """The nodes along the shards' first and last paths, each once, with its whole figures."""
    merged = rows.groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("inner_children"),
        F.sum("n_leaves").alias("inner_leaves"), F.sum("saved_bytes").alias("inner_saved"),
        F.max("ended").alias("ended"), F.max("last_bytes").alias("last_bytes"), F.min("spine").alias("owner"))
    among = merged.where(F.col("parent_key").isNotNull()).groupBy(F.col("parent_key").alias("key")) \
        .agg(F.count(F.lit(1)).alias("n"))
    own = merged.join(among, "key", "left").withColumn("n_children", F.col("inner_children") + F.coalesce("n", F.lit(0)))
    own = own.withColumn("leaves", F.col("inner_leaves") + (F.col("n_children") == 0).cast("long")) \
        .withColumn("saved", F.col("inner_saved") + (F.col("n_convs") - 1) * F.col("last_bytes"))
    # Each node's own figures go up one spine that has it, so that every ancestor gets them once.
    along = rows.select("spine", "depth", "key").join(own.select("key", "owner", "leaves", "saved"), "key")
    deeper = Window.partitionBy("spine").orderBy(F.col("depth").desc())
    mine = F.col("spine") == F.col("owner")
    sums = along.select("key", *[F.sum(F.when(mine, F.col(c)).otherwise(0)).over(deeper).alias(c)
                                 for c in ("leaves", "saved")])
    totals = sums.groupBy("key").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return own.drop("leaves", "saved").join(totals, "key").join(parents, "parent_key", "left")


def build_trie(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node: ``conv_id`` (its smallest member) and ``depth``, which name it,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from it down),
    ``saved_bytes`` (from it down, its last text once for every member but one), and ``ended``,
    the MD5 digest of its path where conversations end with it."""
    size = paths.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    distinct = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
    shards = distinct.withColumn("ended", F.md5("path")) \
        .repartitionByRange(size // (CODE_BYTES * shard_turns) + 1, "path").sortWithinPartitions("path")
    nodes = store(shards.mapInArrow(_nodes_by_shard, NODE), "trie")
    on_spine = nodes.where(F.col("spine").isNotNull())
    merged = store(merge_spines(on_spine), "trie-spines")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ended"]
    parents = on_spine.select(F.col("spine").alias("parent_spine"), F.col("depth").alias("_depth"), "key") \
        .join(merged.select("key", F.col("conv_id").alias("_parent")), "key").drop("key")
    inside = nodes.where(F.col("spine").isNull()).withColumn("_depth", F.col("depth") - 1) \
        .join(parents, ["parent_spine", "_depth"], "left") \
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent"))
    return inside.select(columns).unionByName(merged.select(columns))


def digest_endings(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids, in order and joined by commas, of the conversations with one path.

    ``ended`` is the path's MD5 digest. Ids stream through in order, so that any number of
    equal conversations take no more memory than one batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            keys = batch.column("ended").dictionary_encode()
            codes = keys.indices.to_numpy()
            edges = np.r_[np.flatnonzero(np.diff(codes, prepend=-1)), len(codes)].tolist()
            ids, done = batch.column("conv_id").to_pylist(), []
            for a, b in zip(edges[:-1], edges[1:]):
                key = keys.dictionary[codes[a]].as_py()
                text = ",".join(map(str, ids[a:b])).encode()
                if key == last:
                    digest.update(b"," + text)
                    continue
                if last is not None:
                    done.append((last, digest.hexdigest()))
                last, digest = key, hashlib.sha256(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["ended", "ends_sha256"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], ["ended", "ends_sha256"])

    ids = paths.select(F.md5("path").alias("ended"), F.col("conv_id").cast("long").alias("conv_id"))
    return ids.repartition("ended").sortWithinPartitions("ended", "conv_id") \
        .mapInArrow(run, "ended string, ends_sha256 string")
