"""Rankings of large graphs send sums between blocks of links instead of rows between nodes."""

import random

import pytest

from rankfit.operators import link_blocks
from rankfit.operators import pagerank as pr


def walk(links, rounds):
    """Ranks after each round, straight from the definition."""
    sent = {}
    for src, dst in links:
        sent.setdefault(src, []).append(dst)
    ranks = [dict.fromkeys(sent, 1.0)]
    for _ in range(rounds):
        got = {}
        for src, ends in sent.items():
            for dst in ends if src in ranks[-1] else ():
                got[dst] = got.get(dst, 0.0) + ranks[-1][src] / len(ends)
        ranks.append({node: 0.15 + 0.85 * amount for node, amount in got.items()})
    return ranks


@pytest.fixture()
def links(monkeypatch):
    monkeypatch.setattr(link_blocks, "LINKS_PER_BLOCK", 60)
    monkeypatch.setattr(link_blocks.math, "isqrt", lambda n: 1)
    draw = random.Random(4)
    # Made up: nodes from 60 on are dead ends, "x0" to "x3" a chain that loses its ranks.
    found = [(f"p{draw.randrange(60)}", f"p{int(90 * draw.random() ** 2)}") for _ in range(400)]
    return found + [(f"x{k}", f"x{k + 1}") for k in range(3)] + [("x3", "p1")]


def test_ranks_by_block_follow_the_definition(spark, links):
    edges, want = spark.createDataFrame(links, "src string, dst string"), walk(links, 7)
    for rounds in (1, 2, 5, 6, 7):
        assert {r.node: r.rank for r in pr.pagerank(edges, rounds).collect()} == pytest.approx(want[rounds], rel=1e-12)
    _, rows = pr.round_summaries(edges, 7)
    assert [(k, n) for k, n, _, _ in rows] == [(k, len(ranks)) for k, ranks in enumerate(want)]
    assert [total for _, _, total, _ in rows] == pytest.approx([sum(ranks.values()) for ranks in want])


def test_a_message_holds_no_node_ids(spark, links):
    with pr.blocked(spark.createDataFrame(links, "src string, dst string"), 0.85) as (blocks, _):
        tiles = blocks.tiles.where("kind = 'from'").selectExpr("sum(length(at)) / 4", "count(distinct block)").first()
        assert tiles[0] <= len(set(links)) and tiles[1] > 3
        ranks = blocks.advance(blocks.first(), 5, read=False)
        assert blocks.ranked(ranks).where("rank > 0").count() < len(walk(links, 5)[5])


def test_a_source_too_large_for_a_block_is_ranked_as_well(spark, links, monkeypatch):
    monkeypatch.setattr(link_blocks, "LARGEST_SOURCE", 0)
    links = links + [("p1", f"p{k}") for k in range(60)]
    edges = spark.createDataFrame(links, "src string, dst string")
    with pr.blocked(edges, 0.85) as found:
        assert found is None
    assert {r.node: r.rank for r in pr.pagerank(edges, 4).collect()} == pytest.approx(walk(links, 4)[4], rel=1e-12)
