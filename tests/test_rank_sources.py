"""What each page's rank comes from, against everything sent in the last round."""

import duckdb
import pytest

from rankfit.plans import links


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rank_sources(spark, data_root, scale):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW link_lists AS SELECT * FROM '{data_root}/{scale}/link_lists.parquet'")
    sent = {}
    for node, src, amount in con.sql(links.LAST_ROUND_SQL).fetchall():
        sent.setdefault(node, {})[src] = amount
    rows = links.page_rank_sources(spark, f"{data_root}/{scale}").collect()
    assert sorted(r.node for r in rows) == sorted(sent)
    for r in rows:
        by_source = sent[r.node]
        total, most = sum(by_source.values()), max(by_source.values())
        assert (r.rank, r.sources, r.top_share) == pytest.approx((0.15 + 0.85 * total, len(by_source), most / total))
        # Several sources may have sent the most.
        assert by_source[r.top_source] == pytest.approx(most, rel=1e-9)
