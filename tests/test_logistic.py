import itertools
import random

import numpy as np

from rankfit.operators.logistic import fit_categories
from rankfit.plans.flights import cancellation_probabilities


def test_weights_are_at_the_minimum(spark):
    rng = random.Random(2)
    groups = [(a, b, rng.randint(1, 9)) for a, b in itertools.product(["x", "y", "", None], [1, 2, 3, None])]
    rows = [(a, b, n, rng.randint(0, n)) for a, b, n in groups]
    model, scored = fit_categories(spark.createDataFrame(rows, "a string, b int, n long, positive long"), ["a", "b"])
    assert {(c, v) for c, v, _ in model.values} == {("a", v) for v in ("x", "y", "", None)} | {("b", v) for v in ("1", "2", "3", None)}
    number = {(c, v): i for c, v, i in model.values}

    def loss(weights):
        total = float(weights[:-1] @ weights[:-1])
        for a, b, n, positive in rows:
            z = weights[number["a", a]] + weights[number["b", None if b is None else str(b)]] + weights[-1]
            total += n * np.logaddexp(0, z) - positive * z
        return total

    least = loss(model.weights)
    for i in range(len(model.weights)):
        for change in (-1e-3, 1e-3):
            moved = model.weights.copy()
            moved[i] += change
            assert loss(moved) > least
    for r in scored.collect():
        z = model.weights[number["a", r["a"]]] + model.weights[number["b", None if r["b"] is None else str(r["b"])]] + model.weights[-1]
        assert abs(r["probability"] - 1 / (1 + np.exp(-z))) < 1e-12


def test_every_flight_has_a_probability(spark, scratch):
    schema = "flight_id long, cancelled boolean, carrier string, origin_airport_id long, dest_airport_id long, fl_date date"
    for cancelled, want in ((False, {0.0}), (True, {1.0})):
        # Invented flights, one of them without airports.
        rows = [(i, cancelled, "AA", i % 2 or None, None, None) for i in range(4)]
        found = cancellation_probabilities(spark.createDataFrame(rows, schema), f"{scratch}/{cancelled}").collect()
        assert sorted(r["flight_id"] for r in found) == [0, 1, 2, 3] and {r["probability"] for r in found} == want
        assert {r["feature"] for r in spark.read.parquet(f"{scratch}/{cancelled}").collect()} >= {"carrier", "constant"}
    none = spark.createDataFrame([], schema)
    assert cancellation_probabilities(none, f"{scratch}/none").isEmpty()
