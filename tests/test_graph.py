"""Graph building and PageRank properties on small hand-made graphs."""

import pytest

import rankfit.operators.pagerank as pr
from rankfit.operators.graph import build_adjacency, dead_ends, edges_from_adjacency, graph_shape, out_degree


def adjacency(spark, rows):
    return spark.createDataFrame(rows, "src string, neighbors array<string>")


def ranks_of(df, key="node"):
    return {r[key]: r["rank"] for r in df.collect()}


def test_edges_skip_null_lists_and_elements_and_merge_repeated_sources(spark):
    adj = adjacency(spark, [("a", ["b", None, "b"]), ("a", ["a"]), ("c", None), ("d", []), ("B ", ["a"])])
    got = sorted((r.src, r.dst) for r in edges_from_adjacency(adj).collect())
    assert got == [("B ", "a"), ("a", "a"), ("a", "b"), ("a", "b")]


def test_build_adjacency_keeps_duplicates_sorted(spark):
    edges = edges_from_adjacency(adjacency(spark, [("a", ["c", "b", "c"]), ("a", ["B"]), ("z", [])]))
    got = {r.src: r.neighbors for r in build_adjacency(edges).collect()}
    assert got == {"a": ["B", "b", "c", "c"]}


def test_out_degree_counts_duplicates_and_self_loops(spark):
    edges = edges_from_adjacency(adjacency(spark, [("a", ["a", "b", "b"]), ("b", ["a"])]))
    assert {r.src: r.out_degree for r in out_degree(edges).collect()} == {"a": 3, "b": 1}


def test_graph_shape_and_dead_ends(spark):
    edges = edges_from_adjacency(adjacency(spark, [("a", ["a", "b", "b", "c"]), ("b", ["a"]), ("x", [])]))
    shape = graph_shape(edges).first().asDict()
    assert shape == {"edges": 5, "distinct_edges": 4, "self_loops": 1, "nodes": 3, "no_in": 0, "no_out": 1}
    assert {(r.node, r.in_edges) for r in dead_ends(edges).collect()} == {("c", 1)}


def ring_with_spokes(spark):
    rows = [("h", [f"s{i}" for i in range(40)] + ["h"]), ("t", ["h", "h", "u"]), ("u", ["t"])]
    rows += [(f"s{i}", ["h", f"s{(i + 1) % 40}"]) for i in range(40)]
    return edges_from_adjacency(adjacency(spark, rows))


def test_plans_agree_and_partitioning_does_not_matter(spark):
    edges = ring_with_spokes(spark)
    base = ranks_of(pr.pagerank(edges, 12, strategy="broadcast"))
    for kwargs in ({"strategy": "partitioned"}, {"num_partitions": 2}, {"num_partitions": 7}):
        other = ranks_of(pr.pagerank(edges, 12, **kwargs))
        assert set(other) == set(base)
        for node, rank in base.items():
            assert other[node] == pytest.approx(rank, rel=1e-12)


def test_hot_sources_are_split_off_without_changing_ranks(spark, monkeypatch):
    edges = ring_with_spokes(spark)
    plain = ranks_of(pr.pagerank(edges, 12))
    monkeypatch.setattr(pr, "HOT_SOURCE_MIN_EDGES", 5)
    plan = pr.PageRankPlan(edges, num_partitions=4)
    try:
        assert plan.hot_edges is not None
        assert {r.src for r in plan.hot_edges.select("src").distinct().collect()} == {"h"}
    finally:
        plan.release()
    split = ranks_of(pr.pagerank(edges, 12, num_partitions=4))
    assert set(split) == set(plain)
    for node, rank in plain.items():
        assert split[node] == pytest.approx(rank, rel=1e-12)


def test_doubling_every_edge_changes_nothing(spark):
    edges = ring_with_spokes(spark)
    once = ranks_of(pr.pagerank(edges, 10))
    twice = ranks_of(pr.pagerank(edges.unionByName(edges), 10))
    assert once.keys() == twice.keys()
    assert all(twice[k] == pytest.approx(v, rel=1e-12) for k, v in once.items())
    assert min(once.values()) >= 0.15


def test_graphs_keyed_by_a_column_rank_independently(spark):
    one = edges_from_adjacency(adjacency(spark, [("A", ["B"]), ("B", ["B", "C"]), ("C", ["D"]), ("D", ["A"])]))
    two = edges_from_adjacency(adjacency(spark, [("A", ["B", "C"]), ("B", ["C", "A"]), ("C", ["D"]), ("D", ["A"])]))
    from pyspark.sql import functions as F

    both = one.withColumn("g", F.lit(1)).unionByName(two.withColumn("g", F.lit(2)))
    got = {(r.g, r.node): r.rank for r in pr.pagerank(both, 50, graph_cols=["g"]).collect()}
    assert got[(1, "B")] == pytest.approx(1.522288239504, rel=1e-9)
    assert got[(2, "A")] == pytest.approx(1.298245614035, rel=1e-9)


def test_round_summaries_and_convergence(spark):
    edges = edges_from_adjacency(adjacency(spark, [("A", ["B", "C"]), ("B", ["C", "A"]), ("C", ["D"]), ("D", ["A"])]))
    final, rows = pr.round_summaries(edges, 3)
    assert [r[0] for r in rows] == [0, 1, 2, 3]
    assert rows[0][1:] == (4, 4.0, 1.0)
    assert rows[1][2] == pytest.approx(4.0)
    ranks, rounds = pr.pagerank_until_converged(edges, tolerance=1e-10)
    assert 5 < rounds < 400
    assert ranks_of(ranks)["A"] == pytest.approx(1.298245614035, rel=1e-9)


def test_a_long_chain_ends_with_no_ranked_node(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(30)], "src long, dst long")
    ranks, rounds = pr.pagerank_until_converged(chain)
    assert ranks.count() == 0 and rounds >= 30


def test_rank_needs_at_least_one_round(spark):
    edges = edges_from_adjacency(adjacency(spark, [("A", ["B"])]))
    with pytest.raises(ValueError):
        pr.pagerank(edges, 0)
