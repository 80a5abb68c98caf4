"""Small graphs with ranks worked out by hand (exact rational arithmetic)."""

import pytest

from rankfit.operators.graph import edges_from_adjacency
from rankfit.operators.pagerank import pagerank

GRAPHS = {
    "ring_loop": {"A": ["B"], "B": ["B", "C"], "C": ["D"], "D": ["A"]},
    "baseline": {"A": ["B", "C"], "B": ["C", "A"], "C": ["D"], "D": ["A"]},
    "dead_end": {"A": ["B", "C"], "B": ["C", "A"], "C": [], "D": ["A", "C"]},
    "self_edge": {"A": ["A", "C"], "B": ["C", "A"], "C": ["D"], "D": ["A"]},
    "multi": {"A": ["B", "B", "C"], "B": ["A"], "C": ["A"]},
    "dst_only": {"A": ["B"], "B": ["A", "C"]},
    "chain": {"A": ["B"], "B": ["C"], "C": ["D"]},
}

EXPECTED = [
    ("ring_loop", 1, {"A": 1.0, "B": 1.425, "C": 0.575, "D": 1.0}),
    ("ring_loop", 50, {"A": 0.853312638414, "B": 1.522288239504, "C": 0.796972497323, "D": 0.827426624758}),
    ("baseline", 1, {"A": 1.425, "B": 0.575, "C": 1.0, "D": 1.0}),
    ("baseline", 50, {"A": 1.298245614035, "B": 0.701754385965, "C": 1.0, "D": 1.0}),
    ("dead_end", 1, {"A": 1.0, "B": 0.575, "C": 1.425}),
    ("dead_end", 2, {"A": 0.394375, "B": 0.575, "C": 0.819375}),
    ("dead_end", 50, {"A": 0.260869565217, "B": 0.260869565217, "C": 0.371739130435}),
    ("self_edge", 1, {"A": 1.85, "C": 1.0, "D": 1.0}),
    ("self_edge", 50, {"A": 1.440315831947, "C": 0.762145319753, "D": 0.797834612964}),
    ("multi", 50, {"A": 1.459323567587, "B": 0.977117621609, "C": 0.563558810804}),
    ("dst_only", 50, {"A": 0.334637964781, "B": 0.434442270064, "C": 0.334637964781}),
    ("chain", 1, {"B": 1.0, "C": 1.0, "D": 1.0}),
    ("chain", 3, {"D": 1.0}),
    ("chain", 4, {}),
]


def adjacency(spark, graph):
    return spark.createDataFrame(list(graph.items()), "src string, neighbors array<string>")


@pytest.mark.parametrize("strategy", ["broadcast", "partitioned"])
@pytest.mark.parametrize("name,rounds,expected", EXPECTED)
def test_fixture_ranks(spark, name, rounds, expected, strategy):
    edges = edges_from_adjacency(adjacency(spark, GRAPHS[name]))
    got = {r["node"]: r["rank"] for r in pagerank(edges, rounds, strategy=strategy).collect()}
    assert set(got) == set(expected)
    for node, value in expected.items():
        assert got[node] == pytest.approx(value, rel=1e-9, abs=1e-12)
