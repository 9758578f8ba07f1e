from __future__ import annotations

import os
import random

import numpy as np
import pytest

from shopledger.llm import packing


def encode_whole(texts):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    return [e.ids + [packing.END] for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_plan_fills_sequences_without_gaps():
    random.seed(5)
    for size in (8, 64):
        for _ in range(50):
            histogram = {n: random.choice([1, 2, 5, 100]) for n in range(1, size + 1) if random.random() < 0.5}
            places = packing.plan_packs(histogram, size).tolist()
            filled = {}
            for length, rank, packs, first, offset in places:
                end = min([p[1] for p in places if p[0] == length and p[1] > rank], default=histogram[length])
                for i in range(end - rank):
                    filled.setdefault(first + i % packs, []).append((offset + i // packs * length, length))
            assert sum(map(len, filled.values())) == sum(histogram.values())
            assert sorted(filled) == list(range(len(filled)))
            for pieces in filled.values():
                at = 0
                for offset, length in sorted(pieces):
                    assert offset == at
                    at += length
                assert at <= size


def test_words_are_encoded_as_the_tokenizer_does():
    random.seed(7)
    texts = ["".join(random.choice("abC déÉΣς12'<|>.,! \n\t\x1c̀一\U0001f600₝") for _ in range(30))
             for _ in range(2000)] + ["don't<|endoftext|>stop", "", " "]
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    assert [[*encoder.ids(t).tolist(), packing.END] for t in texts] == encode_whole(texts)


@pytest.mark.parametrize("sequence_tokens", [64, 4096])
def test_every_token_has_one_place(docs, sequence_tokens):
    clashing = docs.withColumn("offset", docs.doc_id).withColumn("nth", docs.doc_id)
    packed = packing.pack_documents(clashing, sequence_tokens=sequence_tokens).toPandas()
    whole = {}
    for sequence, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == (rows["length"].cumsum() - rows["length"]).tolist()
        whole[sequence] = b"".join(rows["ids"])
        assert len(whole[sequence]) <= 4 * sequence_tokens
    texts = [r.text or "" for r in docs.collect()]
    assert packed["length"].sum() == sum(map(len, encode_whole(texts)))
    one = packed[packed["doc_id"] == 7].sort_values("start")
    assert np.frombuffer(b"".join(one["ids"]), "<u4").tolist() == encode_whole(["word " * 3000])[0]
    joined = packing.sequences(packing.pack_documents(docs, sequence_tokens=sequence_tokens)).collect()
    assert sum(r.n_tokens for r in joined) == packed["length"].sum()
    assert all(len(r.ids) == 4 * r.n_tokens for r in joined)


def test_no_documents_give_no_pieces(no_docs):
    assert packing.pack_documents(no_docs).count() == 0
