"""Budgets against a plain recursive filling, and prefixes of seeded epochs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tramline.llm import mixture
from tramline.llm.mixture import chosen_documents, leaf_budgets, mixed

LEVELS = ["a", "b", "c"]
WEIGHTS = {"a": {"x": 3.0}, "c": {"p": 2.0, "q": 0.0}}


def fill(budget, nodes):
    """Share a budget by weight among (weight, room) nodes, none above its room."""
    got = [0.0] * len(nodes)
    open_nodes = [i for i, (w, _) in enumerate(nodes) if w > 0]
    while open_nodes and budget > 1e-9:
        total = sum(nodes[i][0] for i in open_nodes)
        full = [i for i in open_nodes if budget * nodes[i][0] / total >= nodes[i][1] - got[i]]
        if not full:
            for i in open_nodes:
                got[i] += budget * nodes[i][0] / total
            return got
        for i in full:
            budget -= nodes[i][1] - got[i]
            got[i] = nodes[i][1]
        open_nodes = [i for i in open_nodes if i not in full]
    return got


def expected(leaves, budget, epochs, depth=0):
    if depth == 3:
        return {leaves[0][0]: budget}
    groups = defaultdict(list)
    for leaf in leaves:
        groups[leaf[0][depth]].append(leaf)
    nodes = [(WEIGHTS.get(LEVELS[depth], {}).get(k, 1.0), epochs * sum(n for _, n in g)) for k, g in groups.items()]
    shares = fill(min(budget, sum(r for _, r in nodes)), nodes)
    return {k: v for g, s in zip(groups.values(), shares) for k, v in expected(g, s, epochs, depth + 1).items()}


@pytest.mark.parametrize("budget", [0, 500, 4000, 9000, 10**7])
def test_budgets(spark, budget):
    rng = random.Random(3)
    weights = {k: {x: w for x, w in v.items() if w} for k, v in WEIGHTS.items()}
    leaves = [((a, b, c), rng.choice([1, 40, 300, 900])) for a in "xyz" for b in "mn" for c in "prs" if rng.random() < 0.9]
    table = spark.createDataFrame([(*k, n) for k, n in leaves], "a string, b string, c string, n_tokens long")
    got = {(r.a, r.b, r.c): r.budget for r in leaf_budgets(table, LEVELS, weights, budget, 2).collect()}
    want = expected(leaves, budget, 2)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-6) for k in want)


def test_documents_fill_the_budgets(spark, monkeypatch):
    monkeypatch.setattr(mixture, "BIN_DOCUMENTS", 16)
    rng = random.Random(9)
    rows = [(i, "t" * rng.randrange(1, 400), rng.choice(["en", "de", None]), "src0" if i % 3 == 0 else f"src{i % 7}", "q")
            for i in range(600)] + [(None, None, None, None, None), (1000, "", "en", "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch string")
    wide = docs.withColumn("domain", mixture.source_domain())
    chosen = chosen_documents(wide).collect()
    every = docs.agg(mixture.F.sum(mixture.estimated_tokens())).first()[0]
    assert 0.97 * every < sum(r.n_tokens for r in chosen) <= every
    times = Counter(r.row_key for r in chosen)
    assert max(times.values()) <= mixture.EPOCHS
    leaves = defaultdict(set)
    for r in chosen:
        leaves[r.domain, r.lang, r.source].add(times[r.row_key])
    assert all(max(t) - min(t) <= 1 for t in leaves.values())
    again = chosen_documents(wide.repartition(7)).collect()
    assert Counter(map(tuple, chosen)) == Counter(map(tuple, again))
    result = mixed(docs)
    assert result.columns == docs.columns
    assert Counter(r.doc_id for r in result.collect()) == Counter(r.doc_id for r in chosen)
    assert chosen_documents(wide.limit(0)).count() == 0
