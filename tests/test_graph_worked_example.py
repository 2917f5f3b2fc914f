"""Graph operators on the hand-worked six-stop feed."""

from __future__ import annotations

import pytest

from tramline.graph import build

CENTRALITY = {
    "degree": {"A": 3, "B": 2, "C": 3, "D": 3, "E": 1, "F": 0},
    "betweenness": {"A": 0, "B": 0.05, "C": 0.2, "D": 0.35, "E": 0, "F": 0},
    "closeness": {"A": 0.188235, "B": 0.213333, "C": 0.246154, "D": 0.266667,
                  "E": 0.118519, "F": 0},
    "eigenvector": {"A": 0.66670, "B": 0.22631, "C": 0.64060, "D": 0.28125,
                    "E": 0.12172, "F": 0},
    "pagerank": {"A": 0.29395, "B": 0.09585, "C": 0.25545, "D": 0.20140,
                 "E": 0.12423, "F": 0.02913},
}


@pytest.fixture(scope="module")
def network(spark, small_feed):
    f = small_feed
    return build.build_network(spark, f.stop_times, f.stops, f.transfers)


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(
        [(1, "A", "C"), (2, "A", "E"), (3, "A", "F"), (4, "A", "A"), (5, "A", "Z"),
         (6, None, "C"), (6, None, "C")],
        "request_id bigint, start_stop string, end_stop string")


def test_edges(network):
    got = {(r.src, r.dst): (round(r.weight, 6), r.edge_type) for r in network.edges.collect()}
    assert got == {("A", "B"): (2.0, "ride"), ("B", "C"): (2.0, "ride"),
                   ("A", "D"): (3.0, "ride"), ("C", "D"): (1.0, "ride"),
                   ("D", "E"): (5.0, "ride"), ("A", "C"): (10.0, "transfer")}


def test_vertices(network):
    assert sorted(r.stop_id for r in network.vertices.collect()) == list("ABCDEF")
