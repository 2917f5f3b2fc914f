"""Hashes of runs in texts longer than one stretch."""

from __future__ import annotations

import numpy as np

from tramline.llm import text_arrays
from tramline.llm.text_arrays import SPACED_WORDS, mix, range_hashes, words_of

BASE = 0x9E3779B97F4A7C15


def test_hashes_follow_their_definition_across_stretches(monkeypatch):
    rng = np.random.default_rng(4)
    values = rng.integers(0, 256, 70).astype(np.uint8)
    starts = rng.integers(0, 71, 400)
    ends = np.minimum(starts + rng.integers(0, 40, 400), 70)
    expected = mix(np.array([(sum((int(v) + 1) * pow(BASE, i, 1 << 64) for i, v in enumerate(values[a:b])) + int(b - a))
                             % (1 << 64) for a, b in zip(starts, ends)], dtype=np.uint64))
    assert (range_hashes(values, starts, ends) == expected).all()
    for stretch in (1, 7, 10, 70, 71):
        monkeypatch.setattr(text_arrays, "_STRETCH", stretch)
        assert (range_hashes(values, starts, ends) == expected).all()
    none = np.zeros(0, dtype=np.int64)
    assert len(range_hashes(values[:0], none, none)) == 0


def test_words_of_a_long_text_have_the_hashes_of_short_ones():
    long = words_of([b"first " + b"some words and " * 150_000 + b"x" * 1_500_000 + b" last"], SPACED_WORDS)
    short = words_of([b"first some words and", b"x" * 1_500_000, b"last"], SPACED_WORDS)
    assert set(long.hashes) == set(short.hashes) and len(long.hashes) == 450_003
