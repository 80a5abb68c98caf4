"""Physical plan checks: no Python in the hot paths, no edge shuffle per round, and
broadcasts only where the plan says so."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

import rankfit.operators.pagerank as pr
import rankfit.operators.reach as reach
from rankfit.functions import vectors as V
from rankfit.operators import regression as R
from rankfit.operators.graph import edges_from_adjacency
from rankfit.sources.flights import current_flights, flight_edges


def plan_text(df):
    """Node names of the executed plan, walking children only, so the plans of cached
    relations it scans are not included."""
    names = []

    def walk(node):
        names.append(node.simpleString(200))
        children = node.children()
        for k in range(children.size()):
            walk(children.apply(k))

    walk(df._jdf.queryExecution().executedPlan())
    return "\n".join(names)


def graph(spark):
    rows = [(f"n{i}", [f"n{(i * 7 + j) % 50}" for j in range(5)]) for i in range(50)]
    return edges_from_adjacency(spark.createDataFrame(rows, "src string, neighbors array<string>"))


def test_partitioned_round_shuffles_only_contributions(spark):
    plan = pr.PageRankPlan(graph(spark), num_partitions=4)
    try:
        ranks = pr.checkpointed(plan.seed())
        text = plan_text(plan.step(plan.step(ranks)))
    finally:
        plan.release()
    # Two rounds: one exchange per round for the contributions, none for the cached edges.
    assert text.count("Exchange hashpartitioning") == 2
    assert "ShuffledHashJoin" in text and "BroadcastHashJoin" not in text
    assert "PythonUDF" not in text and "ArrowEval" not in text


def test_colouring_moves_colours_to_the_edges_kept_by_their_source(spark, monkeypatch):
    joins = []

    def seen(df):
        if "told" in str(df._jdf.queryExecution().analyzed().toString()):
            session = df.sparkSession
            session.conf.set("spark.sql.adaptive.enabled", "false")
            try:
                joins.append(plan_text(df.select("*")))
            finally:
                session.conf.set("spark.sql.adaptive.enabled", "true")
        return pr.checkpointed(df)

    monkeypatch.setattr(reach, "checkpointed", seen)
    reach.strong_components(graph(spark)).collect()
    # Links come from the cache and go straight into the join, without an exchange on their way.
    assert joins and all("InMemoryTableScan" in text for text in joins)
    for text in joins:
        lines = text.split("\n")
        above = lines[lines.index(next(line for line in lines if "InMemoryTableScan" in line)) - 2 :][:2]
        assert not any("Exchange" in line for line in above), text


def test_broadcast_plan_broadcasts_the_ranks(spark):
    plan = pr.PageRankPlan(graph(spark), strategy="broadcast")
    try:
        assert plan.strategy == "broadcast"
        text = plan_text(plan.step(pr.checkpointed(plan.seed())))
    finally:
        plan.release()
    assert "BroadcastHashJoin" in text


def test_broadcast_falls_back_when_nodes_exceed_the_bound(spark):
    plan = pr.PageRankPlan(graph(spark), strategy="broadcast", broadcast_max_nodes=10)
    try:
        assert plan.strategy == "partitioned"
    finally:
        plan.release()


def test_rankings_at_once_leave_the_settings_alone(spark):
    edges, seen = graph(spark), []
    names = ["spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions"]
    before = [spark.conf.get(n) for n in names]

    def note(_, ranks):
        seen.append([spark.conf.get(n) for n in names])

    with ThreadPoolExecutor(2) as pool:
        first, second = pool.map(lambda n: pr.pagerank(edges, n, on_round=note), [3, 4])
    assert seen == [before] * 9
    # Both results belong to the caller's session and join with its tables.
    assert first.join(second, "node").join(edges.select("src").distinct(), F.col("node") == F.col("src")).count() == 50


def test_vector_and_gradient_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([([1.0, 2.0], [3.0, 4.0])], "a array<double>, b array<double>")
    text = plan_text(df.select(V.vector_dot("a", "b"), V.vector_range(F.lit(0.0), F.lit(3.0), F.lit(1.0))))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
    pts = spark.createDataFrame([(1.0, [1.0, 1.0])], "label double, features array<double>")
    assert "Python" not in plan_text(R.gradient_sum(pts, [0.5, 0.5]))


def test_current_flights_read_only_what_a_job_uses(spark, sf001):
    edges = flight_edges(current_flights(spark.read.parquet(f"{sf001}/flights.parquet")))
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "Sort [" not in plan
    schema = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {c.split(":")[0] for c in schema.split(",")} == {"flight_id", "origin_airport_id", "dest_airport_id", "loaded_at"}
