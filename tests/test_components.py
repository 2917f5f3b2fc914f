"""Components by star contraction against union-find, and on a long line."""

from __future__ import annotations

import random

import pytest

from tramline.graph import components
from tramline.graph.components import component_labels


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        lo, hi = sorted((root(a), root(b)))
        parent[hi] = lo
    return {x: root(x) for x in parent}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(35)] + [(None, 3), (5, 5), (7, 61), (7, 61)]
    got = component_labels(spark, spark.createDataFrame(edges, "a int, b int"))
    rows = got.collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == union_find(edges)


def test_long_line_settles_in_few_rounds(spark):
    nodes = list(range(1000))
    random.Random(5).shuffle(nodes)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a int, b int")
    got = component_labels(spark, edges, max_rounds=14)
    assert [tuple(r) for r in got.select("component").distinct().collect()] == [(0,)]
    assert got.count() == 1000
    with pytest.raises(components.RoundLimitExceeded):
        component_labels(spark, edges, max_rounds=1)


def test_no_edges(spark):
    assert component_labels(spark, spark.createDataFrame([], "a string, b string")).count() == 0
