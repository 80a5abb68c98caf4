"""Approximate reports stay within their stated error of the exact answers."""

import bisect

import duckdb

from rankfit.plans import links


def test_node_count_within_two_percent(spark, sf01):
    got = links.approx_node_count(spark, sf01).first()
    exact = duckdb.sql(f"""
        WITH l AS (SELECT * FROM '{sf01}/link_lists.parquet'),
        ids AS (SELECT src AS id FROM l UNION SELECT unnest(neighbors) FROM l)
        SELECT (SELECT count(*) FROM ids WHERE id IS NOT NULL), (SELECT count(DISTINCT src) FROM l)""").fetchall()[0]
    assert abs(got.nodes - exact[0]) <= 0.02 * exact[0]
    assert abs(got.sources - exact[1]) <= 0.02 * exact[1]


def test_rank_quantiles_land_near_their_position(spark, sf01):
    exact = sorted(r.rank for r in links.pagerank(spark, sf01).collect())
    n = len(exact)
    for row in links.approx_rank_quantiles(spark, sf01).collect():
        lo = bisect.bisect_left(exact, row.rank_at_q)
        hi = bisect.bisect_right(exact, row.rank_at_q)
        target = row.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (row.q, lo, hi, target)
