"""Each job equals the reference SQL kept beside it, run in DuckDB on the same tables."""

import duckdb
import pytest

from compare_rows import assert_same_rows
from rankfit.plans import flights, ingest, links, trade, training, vectors

TABLES = [
    "flights", "flight_lines", "airports", "link_lists", "training_points", "vector_pairs", "range_specs",
    "lineitem", "supplier", "orders", "customer", "embeddings",
]

CASES = [
    (ingest, "drop_header"), (ingest, "extract_edges"), (ingest, "flight_line_quarantine"),
    (ingest, "airport_adjacency_from_csv"), (ingest, "ingest_file_audit"),
    (flights, "flight_upsert_latest"), (flights, "route_pagerank"), (flights, "unknown_airport_refs"),
    (flights, "route_multiplicity"), (flights, "top_ranked_airports"), (flights, "carrier_airport_ranks"),
    (flights, "monthly_airport_ranks"), (flights, "airport_rank_change"), (flights, "airport_departures"),
    (flights, "pagerank_broadcast"), (flights, "region_rank_mass"),
    (flights, "route_rank_weighted_by_distance"), (flights, "route_traffic_forecast"),
    (links, "top_ranked_pages"), (links, "pagerank_round_summary"), (links, "unranked_nodes"),
    (links, "dead_end_nodes"), (links, "graph_shape_summary"), (links, "edges_from_adjacency"),
    (links, "build_adjacency"), (links, "out_degree"), (links, "initial_ranks"), (links, "rank_contributions"),
    (links, "rank_update"), (links, "pagerank"), (links, "pagerank_one_round"),
    (trade, "trade_nation_ranks"),
    (vectors, "embedding_neighbor_dot"), (vectors, "vector_multiply"), (vectors, "vector_subtract"),
    (vectors, "vector_add"), (vectors, "vector_dot"), (vectors, "vector_scale"), (vectors, "vector_zip"),
    (vectors, "vector_range"), (vectors, "vector_sum"), (vectors, "linear_dataset"),
    (training, "labeled_points"), (training, "residuals"), (training, "row_gradients"),
    (training, "gradient_sum"), (training, "gradient_step"), (training, "validate_training_points"),
    (training, "gradient_descent_fit"), (training, "gradient_descent_trace"), (training, "training_loss_trace"),
    (training, "per_dataset_gradient_descent"), (training, "revenue_gradient_descent"),
    (training, "training_points_dedup_fit"),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_reference_sql(spark, tables, module, name):
    folder, con = tables
    sql = getattr(module, f"{name.upper()}_SQL")
    got = getattr(module, name)(spark, folder).collect()
    assert_same_rows(got, con.sql(sql).fetchall())
