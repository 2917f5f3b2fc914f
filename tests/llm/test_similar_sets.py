"""Near-duplicate components against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import pytest

from tramline.llm import similar_sets
from tramline.llm.similar_sets import first_of_each_component, shingle_components

WORDS = [f"w{i}" for i in range(400)]


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    sets = [(i, shingle_set(t)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for k, (a, sa) in enumerate(sets):
        for b, sb in sets[:k]:
            if sa and sb and 100 * len(sa & sb) >= 80 * len(sa | sb):
                lo, hi = sorted((root(a), root(b)))
                parent[hi] = lo
    return {(i, len(s), root(i)) for i, s in sets}


def corpus(seed):
    """Made-up texts: groups of edited copies, a passage that many share, odd rows."""
    rng = random.Random(seed)
    passage = " ".join(rng.choices(WORDS, k=30))
    texts = [None, "", " \n\t", "one", "One", "one two three", "one  two\nTHREE", "é ü", "É ü"]
    for size in [5, 6, 12, 30, 60, 120, 300, 900, 2500]:
        for _ in range(3):
            base = rng.choices(WORDS, k=size)
            for _ in range(rng.choice([1, 2, 6])):
                copy = list(base)
                for _ in range(rng.randrange(0, 2 + size // 40)):
                    copy[rng.randrange(size)] = rng.choice(WORDS)
                texts.append(" ".join(copy))
            texts.append(texts[-1].upper() + "\n")
    texts += [passage + " " + " ".join(rng.choices(WORDS, k=rng.choice([3, 8, 25, 60]))) for _ in range(60)]
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed,turns", [(1, 0), (2, similar_sets.HUB_TURNS)])
def test_components_equal_brute_force(spark, monkeypatch, seed, turns):
    monkeypatch.setattr(similar_sets, "HUB_TURNS", turns)
    monkeypatch.setattr(similar_sets, "PAIRS_PER_ROW", 0)
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in shingle_components(docs).collect()}
    assert got == brute_force(rows)


def test_linked_sizes_share_a_band():
    for n in [1, 2, 3, 7, 40, 99, 100, 1000, 20000]:
        mine = set(similar_sets.size_bands(n, 80))
        assert 1 <= len(mine) <= 2
        for m in range(n, int(n * 1.25) + 1):
            assert mine & set(similar_sets.size_bands(m, 80))
            assert min(similar_sets.most_differing(n, 80), similar_sets.most_differing(m, 80)) >= (n + m) // 9 \
                or m > n


def test_null_and_repeated_ids_and_clashing_columns(spark):
    text = " ".join(WORDS[:20])
    docs = spark.createDataFrame(
        [(None, text, 1), (7, text, 2), (7, text, 3), (9, text + " end", 4), (8, None, 5)],
        "doc_id long, text string, component_id int")
    got = sorted((tuple(r) for r in shingle_components(docs).collect()), key=str)
    assert got == sorted([(None, 16, 7), (7, 16, 7), (7, 16, 7), (9, 17, 7), (8, 0, 8)], key=str)
    kept = first_of_each_component(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, 7, 8}
    assert shingle_components(docs.limit(0)).count() == 0
