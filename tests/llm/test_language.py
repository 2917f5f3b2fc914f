"""Language scores against sums over listed segmentations, and held-out accuracy on made-up languages."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pytest

from tramline.llm.language import PieceTable, predict_languages

PIECES = [b" ", b"a", b"b", b"ab", b" a", b"ba", b"bab"]


def every_cut(word, chances):
    total = 0
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        ends = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(word)]
        parts = [word[a:b] for a, b in zip(ends, ends[1:])]
        total += np.prod([chances[PIECES.index(p)] if p in PIECES else 0 for p in parts])
    return total


def test_forward_sums_all_segmentations():
    table = PieceTable(PIECES)
    chances = np.random.default_rng(3).random((len(PIECES), 2))
    matrix, sizes, row, text = table.words([b"ab BABAB, a", b"", b"b ab"])
    got = np.exp(table.forward(matrix, sizes, chances))[row]
    assert text.tolist() == [0, 0, 0, 2, 2]
    for k in range(2):
        want = [every_cut(b" " + w, chances[:, k]) for w in (b"ab", b"babab", b"a", b"b", b"ab")]
        assert np.allclose(got[:, k], want)


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_held_out_texts_and_odd_rows(spark, vocabulary):
    rng = random.Random(4)
    syllables = {"xx": ["ing", "the", "ou", "er"], "yy": ["ción", "ado", "el", "ra"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(12)).title()

    rows = [(i, text(lang), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    odd = [(900, None, "xx"), (901, "12 — !", "yy"), (902, "", None), (903, "ado" * 400, None), (None, "the thing", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").selectExpr("*", "1 as score")
    got = {r.doc_id: r for r in predict_languages(docs, vocabulary).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[i].lang_pred == lang and 0.5 <= got[i].score <= 1 for i, _, lang in rows)
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, _, _ in rows)
    assert [got[i].lang_pred for i in (900, 901, 902, 903, None)] == ["und", "und", "und", "yy", "xx"]
    unknown = predict_languages(docs.withColumn("lang", docs.lang.substr(9, 1)).filter("doc_id is null"), vocabulary)
    assert [r.lang_pred for r in unknown.collect()] == ["und"]
    assert predict_languages(docs.limit(0), vocabulary).count() == 0
