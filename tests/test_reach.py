import random

import pytest

from rankfit.operators.reach import estimate_reach, strong_components
from rankfit.operators.shortest_paths import shortest_paths
from rankfit.plans import links


def reached(edges, start, hops):
    found = {start}
    for _ in range(hops):
        found |= {b for a, b in edges if a in found}
    return found


def plain_components(edges):
    nodes = {n for e in edges for n in e}
    far = {n: reached(edges, n, len(nodes)) for n in nodes}
    groups = {n: {m for m in far[n] if n in far[m]} for n in nodes}
    return {n: min(g) for n, g in groups.items() if len(g) > 1 or (n, n) in edges}


def random_edges(seed, nodes, count):
    rng = random.Random(seed)
    return [(f"n{rng.randrange(nodes)}", f"n{rng.randrange(nodes)}") for _ in range(count)]


CHAIN = [(f"c{i:02}", f"c{i + 1:02}") for i in range(8)]


@pytest.mark.parametrize(
    "edges",
    [random_edges(2, 30, 50), CHAIN, [*CHAIN, ("c08", "c00"), ("c08", "x"), ("x", "x")], [("a", "a"), ("b", "é"), ("é", "b")]],
)
def test_strong_components_equal_mutual_reach(spark, edges):
    frame = spark.createDataFrame([*edges, (None, "a"), ("a", None)], "src string, dst string")
    assert {r["node"]: r["component"] for r in strong_components(frame).collect()} == plain_components(edges)


def test_components_without_edges(spark):
    assert strong_components(spark.createDataFrame([], "src string, dst string")).isEmpty()


def test_traps_are_groups_that_no_link_leaves(spark, scratch):
    lists = [("a", ["b"]), ("b", ["a", "c", None]), ("c", ["d"]), ("d", ["c"]), ("e", ["e", "gone"]), ("f", None), ("g", ["g"])]
    spark.createDataFrame(lists, "src string, neighbors array<string>").write.parquet(f"{scratch}/link_lists.parquet")
    found = {r["node"]: tuple(r)[1:] for r in links.link_strong_components(spark, scratch).collect()}
    assert found == {"a": ("a", 2, False), "b": ("a", 2, False), "c": ("c", 2, True), "d": ("c", 2, True), "e": ("e", 1, False), "g": ("g", 1, True)}
    reach = {r["node"]: r["pages"] for r in links.page_reach_estimate(spark, scratch).collect()}
    assert reach == {"a": 4, "b": 4, "c": 2, "d": 2, "e": 2, "f": 1, "g": 1, "gone": 1}


def test_reach_is_near_the_exact_one(spark):
    edges = random_edges(7, 1500, 4000)
    frame = spark.createDataFrame(edges, "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in {n for e in edges for n in e}], "node string")
    targets = {}
    for a, b in edges:
        targets.setdefault(a, set()).add(b)
    for node, reach in estimate_reach(frame, nodes, 4).collect():
        exact = {node}
        for _ in range(4):
            exact |= {b for a in exact for b in targets.get(a, ())}
        assert abs(reach - len(exact)) <= 0.1 * len(exact)


def plain_paths(edges):
    nodes = {n for a, b, _ in edges for n in (a, b)}
    best = {(n, n): (0.0, 0) for n in nodes}
    for _ in nodes:
        for start in nodes:
            for a, b, step in edges:
                if (start, a) in best:
                    length, hops = best[start, a]
                    best[start, b] = min(best.get((start, b), (9e9, 0)), (length + step, hops + 1))
    return {pair: way for pair, way in best.items() if pair[0] != pair[1]}


def test_shortest_paths_equal_relaxing_every_edge(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(15), rng.randrange(15), float(rng.randint(1, 6))) for _ in range(40)]
    edges += [(20 + i, 21 + i, 1.0) for i in range(7)] + [(20, 27, 7.0), (20, 26, 9.0)]
    found = shortest_paths(spark.createDataFrame(edges, "src long, dst long, distance double"))
    assert {(r["src"], r["dst"]): (r["distance"], r["hops"]) for r in found.collect()} == plain_paths(edges)
