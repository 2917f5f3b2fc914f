"""Removal of repeated strings against a count of all strings of a length in plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from tramline.llm.repeated_strings import LENGTH, without_repeated_strings


def brute_force(rows, length):
    raw = [(text or "").encode() for _, text in rows]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    result = []
    for (doc_id, _), r in zip(rows, raw):
        gone = set()
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone.update(range(i, i + length))
        spans = [[i, next(j for j in range(i, len(r) + 1) if j not in gone)] for i in sorted(gone) if i - 1 not in gone]
        result.append((doc_id, len(r), spans, bytes(b for i, b in enumerate(r) if i not in gone)))
    return result


def corpus(seed, length):
    """Made-up texts: passages just below and above the length, near copies, loops, odd rows."""
    rng = random.Random(seed)

    def some(n):
        return "".join(rng.choices("abcdefgh éü", k=n))

    texts = [None, "", "short", "a" * (3 * length), "a" * (length + 1), "b" + "a" * length, "ab" * length, some(length) * 3]
    passages = [some(length + d)[:length + d] for d in (-40, -1, 0, 1, 7, length // 2, 2 * length)]
    for _ in range(60):
        parts = [some(rng.randrange(0, length))]
        for _ in range(rng.randrange(0, 3)):
            parts += [rng.choice(passages), some(rng.randrange(0, 60))]
        texts.append("".join(parts))
    base = some(4 * length)
    for _ in range(25):
        copy = list(base)
        for _ in range(rng.randrange(0, 4)):
            copy[rng.randrange(len(copy))] = rng.choice(["x", "", "yz"])
        texts.append("".join(copy))
    return list(enumerate(texts)) + [(None, texts[20]), (11, texts[11]), (12, texts[30])]


@pytest.mark.parametrize("seed,length", [(1, 40), (2, 100), (3, LENGTH)])
def test_equals_brute_force(spark, seed, length):
    rows = corpus(seed, length)
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, row int").repartition(5)
    got = without_repeated_strings(docs, {"kept": pa.binary()}, lambda left: (left,), length)
    got = [(r.doc_id, r.n_bytes, r.removed, bytes(r.kept)) for r in got.collect()]
    assert sorted(got, key=str) == sorted(brute_force(rows, length), key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeated_strings(docs, {"kept": pa.binary()}, lambda left: (left,)).count() == 0
