import random
import re

from rankfit.operators.components import _closer, connected_components
from rankfit.plans import links


def brute_force(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def components(spark, edges, kind="long"):
    df = spark.createDataFrame(edges, f"src {kind}, dst {kind}")
    rows = connected_components(df).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_long_chain_and_hub(spark):
    order = list(range(60))
    random.Random(3).shuffle(order)
    edges = list(zip(order, order[1:])) + [(100, x) for x in range(101, 160)]
    assert components(spark, edges) == brute_force(edges)


def test_random_graph_with_repeats_loops_and_nulls(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)]
    edges += edges[:10] + [(7, 7), (None, 3), (3, None)]
    assert components(spark, edges) == brute_force(edges)


def test_text_nodes_and_no_edges(spark):
    assert components(spark, [("b", "a"), ("c", "b")], "string") == {"a": "a", "b": "a", "c": "a"}
    assert components(spark, []) == {}


def test_islands_of_pages_with_and_without_links(spark, scratch):
    lists = [("b", ["a", None]), ("c", ["b", "b"]), ("e", ["e"]), ("f", None), ("g", []), ("x", ["y"]), (None, ["a"]), (None, None)]
    spark.createDataFrame(lists, "src string, neighbors array<string>").write.parquet(f"{scratch}/link_lists.parquet")
    found = {tuple(r) for r in links.link_graph_components(spark, scratch).collect()}
    assert found == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("e", "e", 1), ("f", "f", 1), ("g", "g", 1), ("x", "x", 2), ("y", "x", 2)}


def test_a_round_shuffles_links_three_times(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stars = spark.createDataFrame([("b", "a"), ("c", "b")], "hi string, lo string")
        plan = _closer(stars)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Twice to be joined and once to be made distinct; the other two carry one minimum a node.
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) == 5
    assert plan.count("SortMergeJoin") == 3
