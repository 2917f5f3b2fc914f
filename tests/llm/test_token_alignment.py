"""Alignment of two tokenizers against whole texts aligned token by token in plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np

from tramline.llm import token_alignment
from tramline.llm.token_alignment import Ones, aligned_tokens, row_products, with_usual_links


def tokens(text):
    """Ids and byte ends of a whole text in both tokenizers; nothing if its bytes do not come back."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    folder = os.environ["TOKENIZER_DIR"]
    if not hasattr(tokens, "both"):
        tokens.both = (Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model"))
        tokens.both[0].encode_special_tokens = True
    a, b = tokens.both
    whole = (" " + text).encode()
    first = a.encode(" " + text, add_special_tokens=False)
    size, found = 0, []
    level = token_alignment._byte_level()
    for i, name in zip(first.ids, first.tokens):
        size += len([level[c] for c in name])
        found.append((i, size))
    made, other = b"", []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        made += bytes([int(piece[1:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()
        other.append((i, len(made)))
    return (found, other) if text and made == whole and decoders.ByteLevel().decode(first.tokens).encode() == whole else ([], [])


def brute_force(rows):
    every = [tokens(text or "") for _, text in rows]
    links = [[(i, j) for i, x in a for j, y in b if x == y] for a, b in every]
    count = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    result = []
    for (doc_id, _), (a, b), found in zip(rows, every, links):
        ends = sorted({x for _, x in a} & {y for _, y in b})
        groups, shared, begin = [], 0, 0
        for end in ends:
            mine, others = ([str(i) for i, x in part if begin < x <= end] for part in (a, b))
            groups.append(",".join(mine) + "|" + ",".join(others))
            shared += len(mine) * len(others)
            begin = end
        spans = [[(x, y) for x, y in zip([0, *(e for _, e in part)], [e for _, e in part])] for part in (a, b)]
        overlaps = sum(x < v and u < y for x, y in spans[0] for u, v in spans[1])
        result.append((doc_id, len(a), len(b), len(groups), overlaps, shared, ";".join(groups), len(found),
                       sum(count[i, j] == best[j] for i, j in found), sum(count[p] for p in found)))
    return result


def test_equals_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "KNOWN_PIECES", 50)
    rng = random.Random(3)
    words = ["tokenization", "l'été", "数据管道", "<s>", "<|endoftext|>", "don't", "x=1;", " ", "\t", "\n\n", "", "", "Übergrößenträger",
             "\x00", "😀", "é", "12345", "aaaaaaaaaaa", "\x1c", "　z"]
    texts = [None, "", " ", "  ", "\n", "a▁b", "word ▁", "  x  ", "ends ", "same text", "same text", "aaaa" * 300, "中文" * 200]
    texts += ["".join(rng.choice(words) + rng.choice([" ", " ", "\n", "", "  "]) for _ in range(rng.randint(1, 40))) for _ in range(80)]
    rows = [(i if i != 9 else None, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_a int").repartition(3)
    folder = os.environ["TOKENIZER_DIR"]
    got = with_usual_links(aligned_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(brute_force(rows), key=str)
    empty = with_usual_links(aligned_tokens(docs.limit(0), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"))
    assert empty.count() == 0


def test_row_products():
    rng = np.random.default_rng(1)
    a, b = rng.random((7, 5)) < 0.4, rng.random((5, 9)) < 0.4
    sparse = [Ones(np.append(0, np.cumsum(m.sum(axis=1))), np.nonzero(m)[1], m.shape[1]) for m in (a, b)]
    row, column, value = row_products(*sparse)
    dense = np.zeros((7, 9), dtype=int)
    dense[row, column] = value
    assert (dense == a.astype(int) @ b.astype(int)).all() and (value > 0).all()
