"""Rankings of text nodes run on numbers, and leave dead ends out of rounds that nobody reads."""

import pytest
from pyspark.sql import functions as F

from rankfit.operators import graph
from rankfit.operators import pagerank as pr

LINKS = [("a", "b"), ("a", "b"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "end"), ("a", "end"), ("new", "a")]


def test_rounds_move_numbers_not_texts(spark):
    with pr.prepared(spark.createDataFrame(LINKS, "src string, dst string")) as (plan, _):
        assert dict(plan.step(plan.seed()).dtypes)["node"] == "bigint"
        # The dead end is ranked where ranks are read, and only there.
        assert plan.step(plan.seed()).count() == 4
        assert plan.step(plan.seed(), onward=True).count() == 3


def test_nodes_that_share_a_number_get_others(spark, monkeypatch):
    edges = spark.createDataFrame(LINKS, "src string, dst string")
    want = {r.node: r.rank for r in pr.pagerank(edges, 7).collect()}
    good = graph.node_hash
    # The first seed gives all nodes of the same length one number.
    monkeypatch.setattr(graph, "node_hash", lambda seed, node: good(seed, node) if seed else F.length(node).cast("long"))
    got = {r.node: r.rank for r in pr.pagerank(edges, 7).collect()}
    assert got == pytest.approx(want, rel=1e-12) and set(got) == {"a", "b", "c", "end"}


def test_convergence_stops_at_the_first_settled_round(spark):
    edges = spark.createDataFrame(LINKS, "src string, dst string")
    _, rounds = pr.pagerank_until_converged(edges, 1e-4)
    ranks = [{r.node: r.rank for r in pr.pagerank(edges, k).collect()} for k in (rounds - 2, rounds - 1, rounds)]
    moved = [max(abs(new[n] - old[n]) / new[n] for n in new) for old, new in zip(ranks, ranks[1:])]
    assert moved[1] <= 1e-4 < moved[0]
