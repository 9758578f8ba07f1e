from __future__ import annotations

import os
from collections import Counter

import pytest

from shopledger.llm import token_links


def brute_force(texts):
    """Links of each text by comparing the byte ranges of all its tokens."""
    from sentencepiece import SentencePieceProcessor

    from shopledger.llm.encoding import encoder
    folder = os.environ["TOKENIZER_DIR"]
    a = encoder(os.path.join(folder, token_links.RANKS_A))
    b = SentencePieceProcessor(model_file=os.path.join(folder, token_links.MODEL_B))

    def spans(parts):
        ends = [sum(map(len, parts[:i + 1])) for i in range(len(parts))]
        return list(zip([0, *ends[:-1]], ends))

    found = []
    for text in texts:
        ids_a, ids_b = (a.encode_ordinary(" " + text), b.encode(text)) if text else ([], [])
        parts_a = [a.decode_single_token_bytes(i) for i in ids_a]
        parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in ids_b]
        if not text or b"".join(parts_b) != (" " + text).encode():
            found.append(None)
            continue
        spans_a, spans_b = spans(parts_a), spans(parts_b)
        links = [(i, j) for i, (s, e) in zip(ids_a, spans_a) for j, (t, f) in zip(ids_b, spans_b) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in spans_a} & {e for _, e in spans_b}):
            sides = [",".join(str(i) for i, (s, e) in zip(ids, at) if start <= s and e <= end)
                     for ids, at in ((ids_a, spans_a), (ids_b, spans_b))]
            groups.append("|".join(sides))
            start = end
        found.append((len(ids_a), len(ids_b), links, ";".join(groups)))
    return found


TEXTS = ["the quick brown foxes", "Só l'été — don't  they'll\t123 \n\n", " leading", "▁ changes under B", None, "",
         "naïve coöperation 東京 🙂 <s> <|endoftext|>", "the quick brown foxes", "x" * 500]


@pytest.mark.parametrize("container_links", [10, token_links.CONTAINER_LINKS])
def test_links_and_counts_equal_brute_force(spark, docs, container_links):
    texts = TEXTS + [r.text[:400] if r.text else r.text for r in docs.collect()]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_a long")
    aligned = token_links.store_alignment(token_links.align_documents(rows.repartition(2), container_links=container_links))
    scored = {r.row.doc_id: r for r in token_links.score_links(aligned).collect()}
    want = brute_force(texts)
    counts = Counter(link for w in want if w for link in w[2])
    top = {}
    for (_, b), n in counts.items():
        top[b] = max(n, top.get(b, 0))
    for i, w in enumerate(want):
        r = scored[i]
        got = (r.n_a, r.n_b, r.n_links, r.groups, r.n_best, r.count_sum)
        assert got == ((w[0], w[1], len(w[2]), w[3], sum(counts[k] == top[k[1]] for k in w[2]),
                        sum(counts[k] for k in w[2])) if w else (0, 0, 0, "", 0, 0))
    in_texts = Counter(link for w in want if w for link in set(w[2]))
    pairs = {(r.a_id, r.b_id): r for r in token_links.pair_counts(aligned).collect()}
    assert {k: (r.n_docs, r.n_links) for k, r in pairs.items()} == {k: (in_texts[k], n) for k, n in counts.items()}


def test_no_documents_have_no_links(no_docs):
    aligned = token_links.store_alignment(token_links.align_documents(no_docs))
    assert token_links.score_links(aligned).count() == 0
