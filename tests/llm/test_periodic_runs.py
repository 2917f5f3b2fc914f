"""Periodic runs of words against a search over all periods and places in plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tramline.llm.periodic_runs import periodic_runs, runs


def brute_force(words, least):
    """Every longest stretch with a period that fits twice, by start and smallest period."""
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            e = i
            while e + q < n and words[e] == words[e + q]:
                e += 1
            if e - i >= q and e + q - i >= least:
                found.setdefault((i, e + q - i), q)
            i = e + 1
    return sorted((s, q, length) for (s, length), q in found.items())


def fibonacci(size):
    a, b = "a", "ab"
    while len(b) < size:
        a, b = b, b + a
    return b[:size]


@pytest.mark.parametrize("seed", range(6))
def test_runs_of_small_alphabets(seed):
    rng = random.Random(seed)
    texts = [fibonacci(200), "a" * 90, "ab" * 40 + "ba" * 45, "abababa" * 3 + "b", "a" * 30 + "b" + "a" * 31 + "b" + "a" * 7]
    for _ in range(60):
        text = "".join(rng.choices("abc"[:rng.randint(1, 3)], k=rng.randint(0, 70)))
        for _ in range(rng.randint(0, 3)):
            a = rng.randint(0, len(text))
            text = text[:a] + text[a:a + rng.randint(0, 12)] * rng.randint(1, 6) + text[a:]
        texts.append(text)
    for text in texts:
        for least in (2, 12):
            start, length, period = runs(np.frombuffer(text.encode(), dtype=np.uint8), least)
            assert list(zip(start.tolist(), period.tolist(), length.tolist())) == brute_force(text, least), text


def test_texts_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["é", "one", "One", "x", "river bank", "数", "b", "--"]
    texts = [None, "", " \n", "word", " a b " * 9, "same " * 4000 + "end"]
    for _ in range(80):
        words = rng.choices(vocabulary, k=rng.randint(1, 60))
        a = rng.randrange(len(words))
        words[a:a] = words[a:a + rng.randint(1, 9)] * rng.randint(0, 5)
        texts.append("".join(w + rng.choice([" ", "\n", " \t "]) for w in words))
    rows = [(i if i != 3 else None, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) > 1000:
            assert got[doc_id] == ([(0, 4000, 1)], "same end")
            continue
        found = brute_force(words, 12)
        gone = {i for s, q, length in found for i in range(s + q, s + length)}
        assert got[doc_id] == ([(s, length, q) for s, q, length in found],
                               " ".join(w for i, w in enumerate(words) if i not in gone))
    assert periodic_runs(docs.limit(0)).count() == 0


def test_long_loops():
    """Tests of possible periods grow with the text, not with its square."""
    loop = np.tile(np.arange(3), 200_000)
    start, length, period = runs(np.concatenate([loop, loop[::-1], np.arange(10, 500)]), 12)
    assert list(zip(start.tolist(), length.tolist(), period.tolist())) == [(0, 600_000, 3), (600_000, 600_000, 3)]
