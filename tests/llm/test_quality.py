"""Quality scores on held-out rows, and word vectors against a plain count."""

from __future__ import annotations

import random
import zlib

import numpy as np

from tramline.llm import quality
from tramline.llm.quality import accepted, pooled, score_quality, word_vectors
from tramline.llm.text_arrays import SPACED_WORDS, words_of


def test_word_vectors_count_neighbours(spark):
    texts = ["a b c", None, "", "b", "b a  b a d"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    plus, minus = quality._index_vectors()
    want = np.zeros((quality.SLOTS, quality.DIMENSIONS))
    for text in texts:
        slots = quality._slots(words_of([(text or "").encode()], SPACED_WORDS).hashes)
        for i, word in enumerate(slots):
            for j in range(max(0, i - 2), min(len(slots), i + 3)):
                if i != j:
                    want[word, plus[slots[j]]] += 1
                    want[word, minus[slots[j]]] -= 1
    want /= np.maximum(np.linalg.norm(want, axis=1, keepdims=True), 1e-9)
    assert np.allclose(word_vectors(docs), want, atol=1e-6)
    features = pooled([(t or "").encode() for t in texts], want)
    assert not features[1:3].any() and features[3, -1] == 0
    assert np.allclose(features[0, :32], want[quality._slots(words_of([b"a b c"], SPACED_WORDS).hashes)].mean(axis=0))


def test_held_out_rows_and_odd_rows(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(80)]
    rows, labels = [], []
    for i in range(240):
        good = i % 4 != 0
        text = rng.choices(words, k=30)
        rows.append((i, " ".join(text if good else [w.upper() + "!!" for w in text])))
        labels.append((i, int(good)))
    docs = spark.createDataFrame(rows + [(900, None), (None, "w1 w2"), (901, "w1 " * 9000)], "doc_id long, text string")
    marks = spark.createDataFrame(labels + [(900, None), (None, 1), (5, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(docs, marks).collect()}
    assert len(got) == 243 and all(0 <= r.score <= 1 for r in got.values())
    assert all(r.predicted == int(r.score >= 0.3) for r in got.values())
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, _ in labels)
    held = [got[i].predicted == y for i, y in labels if got[i].held_out]
    assert len(held) > 20 and np.mean(held) > 0.95
    wide = docs.selectExpr("*", "'x' as score", "1 as predicted")
    kept = accepted(wide, marks)
    assert kept.columns == wide.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.predicted or i is None}
    assert {r.score for r in score_quality(docs, marks.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), marks).count() == 0
