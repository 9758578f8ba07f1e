"""Byte-level BPE encoding and decoding by a global shuffle of distinct words.

Texts are split into words (pre-tokens) by the vocabulary's pattern. The distinct words of
each chunk of documents meet in buckets by hash, where each is encoded once. The ids then
go back to the chunks and are put together by position. Decoding joins the vocabulary's
table of bytes per token.
NULL and empty texts have no tokens; NULL token lists decode to no bytes. Rows may repeat,
ids and other columns may be NULL.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.llm.arrays import pack, span_hashes, unpack

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
CHUNK_BYTES = 8_000_000
DECODED_ROWS = 1_000  # at a time, to bound memory
OTHER, LETTER, NUMBER, WHITE, SPACE = range(5)


def ranks_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


@lru_cache(2)
def token_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(2)
def encoder(path: str):
    import tiktoken
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=token_ranks(path), special_tokens={})


@lru_cache(1)
def character_classes() -> np.ndarray:
    """The class of each code point that the pattern tells apart."""
    import regex
    classes = np.zeros(0x110000, np.uint8)
    points = np.r_[0:0xD800, 0xE000:0x110000].astype(np.uint32)
    text = points.tobytes().decode("utf-32-le")
    for name, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", WHITE)):
        for run in regex.finditer(name, text):
            classes[points[run.start():run.end()]] = kind
    classes[0x20] = SPACE
    return classes


def word_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where PATTERN's matches begin in texts laid end to end, as code points."""
    n = len(points)
    if n == 0:
        return np.zeros(0, np.int64)
    kind = character_classes()[points]
    opens = np.zeros(n + 1, bool)  # a text begins here, or all of them end
    opens[text_starts] = True
    opens[n] = True
    white = kind >= WHITE
    before = np.r_[np.uint8(255), kind[:-1]]
    start = opens[:n] | (kind != before)
    start &= ~(white & np.r_[False, white[:-1]]) | opens[:n]  # white space runs are whole
    # A run's last white character before a word stands alone; a space joins the word.
    last = white & ~opens[1:] & ~np.r_[white[1:], True]
    start |= last
    joined = np.r_[False, (last & (kind == SPACE))[:-1]]
    start &= ~joined
    # 's 't 'm 'd 're 've 'll, where no earlier match has taken the apostrophe
    quote = np.flatnonzero((points == 0x27) & start)
    padded = np.r_[points, 0, 0]
    first, second = padded[quote + 1], padded[quote + 2]
    one = np.isin(first, [ord(c) for c in "stmd"]) & ~opens[quote + 1]
    two = np.zeros(len(quote), bool)
    for pair in ("re", "ve", "ll"):
        two |= (first == ord(pair[0])) & (second == ord(pair[1]))
    two &= ~opens[quote + 1] & ~opens[np.minimum(quote + 2, n)]
    start[quote[one | two] + 1] = False
    after = quote[one | two] + np.where(two[one | two], 3, 2)
    after = after[after < n]
    start[after[~joined[after]]] = True
    return np.flatnonzero(start)


def split_words(texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one string; its words' bounds and hashes; and each text's first word."""
    values = [t or "" for t in texts.to_pylist()]
    whole = "".join(values)
    points = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
    text_starts = np.r_[0, np.cumsum([len(v) for v in values])].astype(np.int64)
    starts = word_starts(points, text_starts)
    bounds = np.r_[starts, len(points)]
    return whole, bounds, span_hashes(points, bounds[:-1], bounds[1:]), np.searchsorted(starts, text_starts)


def ordered(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Distinct hashes by bucket, then by value: the order in which ids come back."""
    return hashes[np.lexsort((hashes, hashes % np.uint64(n_buckets)))]


def chunk_words(table: pa.Table, n_buckets: int) -> pa.Table:
    """A chunk's distinct words, one row per bucket with words."""
    words: dict[int, str] = {}
    for part in unpack(table):
        whole, bounds, hashes, _ = split_words(part.column("text"))
        distinct, first = np.unique(hashes, return_index=True)
        for h, a, b in zip(distinct.tolist(), bounds[first].tolist(), bounds[first + 1].tolist()):
            if h not in words:
                words[h] = whole[a:b]
    keys = ordered(np.fromiter(words, np.uint64, len(words)), n_buckets)
    edges = np.flatnonzero(np.diff(keys % np.uint64(n_buckets), prepend=np.uint64(n_buckets)))
    found = [[words[h] for h in part.tolist()] for part in np.split(keys, edges[1:])] if len(keys) else []
    return pa.table({
        "_chunk": pa.array([table["_chunk"][0].as_py()] * len(found), pa.int32()),
        "bucket": pa.array((keys[edges] % np.uint64(n_buckets)).astype(np.int32)),
        "words": pa.array(["".join(f) for f in found], pa.string()),
        "lengths": pa.array([[len(w) for w in f] for f in found], pa.list_(pa.int32()))})


def small_bytes(values: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes each; the first byte says how many."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def from_small_bytes(packed: list[bytes]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(
        np.frombuffer(p, f"u{p[0]}", offset=1).astype(np.int64) for p in packed)])


def bucket_ids(table: pa.Table, path: str | None) -> pa.Table:
    """The ids of a bucket's words, each distinct word encoded once, for every chunk."""
    encode = encoder(ranks_path(path)).encode_ordinary
    known: dict[str, list[int]] = {}
    ids, counts = [], []
    for whole, lengths in zip(table["words"].to_pylist(), table["lengths"]):
        ends = np.cumsum(lengths.values.to_numpy())
        own = []
        for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
            word = whole[a:b]
            if word not in known:
                known[word] = encode(word)
            own.append(known[word])
        ids.append(small_bytes(np.fromiter((i for w in own for i in w), np.int64)))
        counts.append(small_bytes(np.array([len(w) for w in own], np.int64)))
    return pa.table({"_chunk": table["_chunk"], "bucket": table["bucket"],
                     "ids": pa.array(ids, pa.binary()), "counts": pa.array(counts, pa.binary())})


def put_together(docs: pa.Table, encoded: pa.Table, n_buckets: int, names: list[str]) -> pa.Table:
    """A chunk's documents with their token ids."""
    encoded = encoded.sort_by("bucket")
    ids, counts = (from_small_bytes(encoded[c].to_pylist()) for c in ("ids", "counts"))
    at = np.cumsum(counts) - counts
    parts = list(unpack(docs))
    split = [split_words(p.column("text"))[2:] for p in parts]
    keys = ordered(np.unique(np.concatenate([h for h, _ in split])), n_buckets)
    by_hash = np.argsort(keys)
    columns = []
    for hashes, first_word in split:
        word = by_hash[np.searchsorted(keys, hashes, sorter=by_hash)]
        n = counts[word]
        ends = np.r_[0, np.cumsum(n)]
        tokens = ids[np.repeat(at[word] - ends[:-1], n) + np.arange(ends[-1])]
        columns.append(pa.ListArray.from_arrays(pa.array(ends[first_word].astype(np.int32)), pa.array(tokens, pa.int32())))
    table = pa.Table.from_batches(parts).select(names)
    return table.append_column("token_ids", pa.chunked_array(columns, pa.list_(pa.int32())))


def encode_documents(docs: DataFrame, path: str | None = None, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``docs`` with ``token_ids``. ``path``: the ranks file, by default in TOKENIZER_DIR."""
    docs = docs.drop("token_ids", "_chunk")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // chunk_bytes + 1
    names = docs.columns
    keyed = docs.withColumn("_chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int"))
    keyed = pack(keyed, "_chunk")
    words = keyed.groupBy("_chunk").applyInArrow(
        lambda t: chunk_words(t, n), "_chunk int, bucket int, words string, lengths array<int>")
    ids = words.groupBy("bucket").applyInArrow(
        lambda t: bucket_ids(t, path), "_chunk int, bucket int, ids binary, counts binary")
    schema = T.StructType([*docs.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return keyed.groupBy("_chunk").cogroup(ids.groupBy("_chunk")).applyInArrow(
        lambda left, right: put_together(left, right, n, names), schema)


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes of its ``token_ids``."""
    encoded = encoded.drop("decoded")
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])

    def run(batches):
        ranks = token_ranks(ranks_path(path))
        table = np.empty(max(ranks.values()) + 1, object)
        for token, rank in ranks.items():
            table[rank] = token
        for batch in batches:
            for first in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(first, DECODED_ROWS)
                texts = [b"".join(table[i.values.to_numpy()].tolist()) if i.is_valid else b"" for i in part.column("token_ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], schema.names)

    return encoded.mapInArrow(run, schema)
