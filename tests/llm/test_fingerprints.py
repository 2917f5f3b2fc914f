"""Fingerprints against their definition in plain Python."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tramline.llm.fingerprints import edited_fingerprints, with_anchors, with_likeness


def test_edited_texts_and_likeness(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 8, 60, 400]))) for _ in range(60)]
    texts += ["", None, "  \n", "é ñ 中", "x" * 5000, "a " * 3000, texts[5], texts[5]]
    rng.shuffle(texts)
    rows = [(7 * i - 50, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, next string").repartition(5)
    got = {r.doc_id: r for r in edited_fingerprints(docs).collect()}
    assert len(got) == len(rows)
    prints = {}
    for k, (doc_id, text, _) in enumerate(rows):
        text, after = text or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
        assert prints.setdefault(edited, row.edited_fingerprint) == row.edited_fingerprint
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        if text == after:
            assert row.near_next == 1
        if len(text.split()) == 400:
            assert 0.15 < row.near_edited < 0.6


def test_runs_with_their_smallest_word_at_an_end(spark):
    text = "the quick brown fox jumps over the lazy dog and the quick cat"
    words = text.split()
    hashes = [r[0] for r in spark.createDataFrame([(i, w) for i, w in enumerate(words)], "i int, w string")
              .orderBy("i").select(F.xxhash64("w")).collect()]
    got = with_anchors(spark.createDataFrame([(text,)], "text string"), "text", "a").first()["a"]
    places = {i for i in range(len(words) - 2) if min(hashes[i:i + 3]) in (hashes[i], hashes[i + 2])}
    assert {x & 0xFFFFFFFF for x in got} == places
    assert got == sorted(got) and len(got) == len(places)


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "n"), (4, "b"), (4, "a"), (9, "cd")], "doc_id long, text string")
    got = {(r.doc_id, r.n_chars, r.edited_sha256) for r in edited_fingerprints(docs).collect()}
    assert got == {(i, len(t), hashlib.sha256(e.encode()).hexdigest())
                   for i, t, e in [(None, "n", "n"), (4, "a", "a"), (4, "b", "b"), (9, "cd", "cn")]}
    assert edited_fingerprints(docs.limit(0)).count() == 0


def test_every_run_of_a_long_text_counts(spark):
    words = [f"w{i}" for i in range(3000)]
    hashes = [r[0] for r in spark.createDataFrame([(i, w) for i, w in enumerate(words)], "i int, w string")
              .orderBy("i").select(F.xxhash64("w")).collect()]
    kept = {i for i in range(2998) if min(hashes[i:i + 3]) in (hashes[i], hashes[i + 2])}
    texts = spark.createDataFrame([(" ".join(words), " ".join(words[:1500]), " ".join(words[1500:]))], "a string, b string, c string")
    for name in "abc":
        texts = with_anchors(texts, name, f"{name}_runs")
    got = with_likeness(with_likeness(texts, "a_runs", "b_runs", "ab"), "b_runs", "c_runs", "bc").first()
    assert {x & 0xFFFFFFFF for x in got.a_runs} == kept
    assert got.ab == len([i for i in kept if i < 1498]) / len(kept) and got.bc == 0
