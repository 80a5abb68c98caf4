import random
from collections import Counter

from rankfit.operators.communities import communities
from rankfit.plans import flights


def modularity(edges, group):
    ends = Counter()
    for a, b in edges:
        ends[group[a]] += 1
        ends[group[b]] += 1
    within = sum(group[a] == group[b] for a, b in edges)
    return within / len(edges) - sum((n / 2 / len(edges)) ** 2 for n in ends.values())


def greedy(edges):
    """Always merge the two groups whose merger raises modularity most."""
    group = {n: n for e in edges for n in e}
    while True:
        ends, between = Counter(), Counter()
        for a, b in edges:
            a, b = group[a], group[b]
            ends[a] += 1
            ends[b] += 1
            if a != b:
                between[min(a, b), max(a, b)] += 1
        gains = [(n - ends[a] * ends[b] / 2 / len(edges), a, b) for (a, b), n in between.items()]
        gain, low, high = max(gains, default=(0, 0, 0))
        if gain <= 0:
            return group
        group = {n: low if g == high else g for n, g in group.items()}


def grouped(rows):
    found = {r[0]: r[1] for r in rows}
    assert len(found) == len(rows)
    assert all(name == min(n for n, g in found.items() if g == name) for name in set(found.values()))
    return found


def test_cliques_with_few_links_between_them(spark):
    edges = [(10 * c + i, 10 * c + j) for c in range(4) for i in range(5) for j in range(i)]
    edges += [(0, 10), (10, 20), (20, 30)]
    odd = [(7, 7), (None, 3), (3, None)]
    found = grouped(communities(spark.createDataFrame(edges + odd, "src long, dst long")).collect())
    assert found == {10 * c + i: 10 * c for c in range(4) for i in range(5)}


def test_no_edges(spark):
    assert communities(spark.createDataFrame([(1, 1)], "src long, dst long")).isEmpty()


def test_random_graph_is_grouped_about_as_well_as_by_greedy_merging(spark):
    rng = random.Random(6)
    edges = [(a, b) for a, b in ((rng.randrange(60), rng.randrange(60)) for _ in range(240)) if a != b]
    found = grouped(communities(spark.createDataFrame(edges, "src long, dst long")).collect())
    assert modularity(edges, found) >= 0.9 * modularity(edges, greedy(edges))


def test_airport_regions(spark, sf001):
    found = grouped(flights.route_communities(spark, sf001).collect())
    current = flights.current_flights(spark.read.parquet(f"{sf001}/flights.parquet"))
    edges = [tuple(r) for r in flights.flight_edges(current).where("src <> dst").collect()]
    assert set(found) == {n for e in edges for n in e}
    assert modularity(edges, found) >= 0.9 * modularity(edges, greedy(edges))
