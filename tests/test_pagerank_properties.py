"""PageRank on random multigraphs against a plain-Python evaluation of the definition."""

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rankfit.operators.pagerank import pagerank

NODES = ["a", "b", "c", "d", "e", "A", "a "]


def brute_force(edges, rounds):
    """Ranks after ``rounds`` rounds, straight from the definition."""
    degree = defaultdict(int)
    for u, _ in edges:
        degree[u] += 1
    ranks = {u: 1.0 for u in degree}
    for _ in range(rounds):
        sums = defaultdict(float)
        for u, v in edges:
            if u in ranks:
                sums[v] += ranks[u] / degree[u]
        ranks = {v: 0.15 + 0.85 * s for v, s in sums.items()}
    return ranks


edge_lists = st.lists(st.tuples(st.sampled_from(NODES), st.sampled_from(NODES)), min_size=1, max_size=25)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edge_lists, rounds=st.integers(min_value=1, max_value=6), strategy=st.sampled_from(["partitioned", "broadcast"]))
def test_matches_the_definition(spark, edges, rounds, strategy):
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.rank for r in pagerank(df, rounds, strategy=strategy).collect()}
    want = brute_force(edges, rounds)
    assert got.keys() == want.keys()
    for node, rank in want.items():
        assert got[node] == pytest.approx(rank, rel=1e-12)
