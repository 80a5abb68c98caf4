"""Sketches of reach travel between blocks of nodes, each of them once for a block that needs it."""

import random

import numpy as np
import pytest

from rankfit.operators import reach, reach_blocks


@pytest.mark.parametrize("seed", [1, 2])
def test_reach_by_block_is_near_the_exact_one(spark, monkeypatch, seed):
    monkeypatch.setattr(reach_blocks, "LINKS_PER_BLOCK", 300)
    monkeypatch.setattr(reach_blocks, "SOURCES_AT_ONCE", 7)
    monkeypatch.setattr(reach_blocks, "LINKS_AT_ONCE", 5)
    monkeypatch.setattr(reach, "_reach_by_edge", None)
    draw = random.Random(seed)
    # Made up: many nodes link to a few, and those from 900 on are dead ends.
    links = [(f"n{draw.randrange(900)}", f"n{int(1500 * draw.random() ** 3)}") for _ in range(2500)]
    ends = {}
    for src, dst in links:
        ends.setdefault(src, set()).add(dst)
    nodes = {n for link in links for n in link} | {"alone"}
    frame = spark.createDataFrame(links + links[:50], "src string, dst string")
    for hops in (1, 3):
        rows = reach.estimate_reach(frame, spark.createDataFrame([(n,) for n in nodes], "node string"), hops).collect()
        assert len(rows) == len(nodes)
        close = 0
        for node, pages in rows:
            exact = {node}
            for _ in range(hops):
                exact |= {b for a in exact for b in ends.get(a, ())}
            close += abs(pages - len(exact)) <= 0.1 * len(exact)
        assert close >= 0.98 * len(nodes)


def test_estimates_hold_for_few_and_for_many_nodes():
    draw = np.random.default_rng(3)
    for count in (1, 30, 1000, 5000, 12_000, 300_000):
        registers = np.zeros((20, 2048), "u1")
        for row in registers:
            found = reach_blocks._register(draw.integers(-(2**63), 2**63 - 1, count), 11)
            np.maximum.at(row, found >> 5, (found & 31).astype("u1"))
        assert np.mean(reach_blocks._estimate(registers)) == pytest.approx(count, rel=0.03)


def test_a_source_too_large_for_a_block_has_its_reach_as_well(spark, monkeypatch):
    monkeypatch.setattr(reach_blocks, "LINKS_PER_BLOCK", 1)
    links = spark.createDataFrame([("all", f"n{k}") for k in range(700)] + [("top", "all")], "src string, dst string")
    assert reach_blocks.reach_of_sources(links, 2, 11) is None
    nodes = links.selectExpr("explode(array(src, dst)) AS node").distinct()
    found = {r.node: r.reach for r in reach.estimate_reach(links, nodes, 2).collect()}
    assert len(found) == 702 and found["n3"] == 1
    assert found["all"] == pytest.approx(701, rel=0.1) and found["top"] == pytest.approx(702, rel=0.1)
