"""Batch gradient descent on the ten-point line y = x + 2, and the training jobs."""

import math

import numpy as np
import pytest

from rankfit.operators import regression as R
from rankfit.operators.vectors import linear_dataset

# Weights after the given epochs from [0, 0] on y = x + 2 for x = 1, 3, ..., 19,
# worked out with exact rational arithmetic.
LINE10 = [
    (1e-7, 1, 3.06e-05, 2.4e-06),
    (1e-7, 2, 6.119918124e-05, 4.79993832e-06),
    (1e-7, 15, 0.000458914040165, 3.59935243506e-05),
    (1e-6, 100, 0.0301982325571, 0.00236973345994),
    (1e-5, 100, 0.268794566131, 0.0211971680296),
    (1e-4, 100, 1.06743838695, 0.08988174187),
    (1e-3, 100, 1.13722044942, 0.178353565739),
    (1e-2, 100, -2.89513229778e22, -2.18083678355e21),
    (1e-1, 100, -1.3718817619e141, -1.03340707827e140),
]


@pytest.fixture(scope="module")
def line10(spark):
    specs = spark.createDataFrame([(1, 1.0, 19.0, 2.0)], "spec_id long, start double, stop double, step double")
    return linear_dataset(specs).select("label", "features").persist()


def test_gradient_sum_at_start_and_optimum(spark, line10):
    g0 = {r.idx: r.gradient for r in R.gradient_sum(line10, [0.0, 0.0]).collect()}
    assert g0 == {0: -3060.0, 1: -240.0}
    g1 = {r.idx: r.gradient for r in R.gradient_sum(line10, [1.0, 2.0]).collect()}
    assert g1 == {0: 0.0, 1: 0.0}


def test_gradient_sum_of_no_rows_is_zero(spark, line10):
    empty = line10.where("false")
    assert [r.gradient for r in R.gradient_sum(empty, [1.0, 1.0]).collect()] == [0.0, 0.0]
    with pytest.raises(ValueError):
        R.gradient_step(empty, [1.0, 1.0], 0.1)


@pytest.mark.parametrize("step,epochs,slope,intercept", LINE10)
def test_descent_matches_worked_weights(spark, line10, step, epochs, slope, intercept):
    mom = R.moments(line10, 2)[()]
    w = R.descend(mom, [0.0, 0.0], epochs, step, line10)[-1]
    assert w[0] == pytest.approx(slope, rel=1e-9)
    assert w[1] == pytest.approx(intercept, rel=1e-9)


def test_moments_path_equals_per_epoch_path(spark, line10):
    mom = R.moments(line10, 2)[()]
    fast = R.descend(mom, [0.0, 0.0], 12, 1e-3, line10)
    w = [0.0, 0.0]
    for k in range(12):
        w = R.gradient_step(line10, w, 1e-3)
        assert fast[k] == pytest.approx(w, rel=1e-12)


def test_overflowing_runs_hand_over_to_exact_epochs(spark, line10):
    mom = R.moments(line10, 2)[()]
    trace = R.descend(mom, [0.0, 0.0], 400, 0.1, line10)
    w = [0.0, 0.0]
    for _ in range(400):
        g, m = R.gradient_sums(line10, w) if not all(map(math.isfinite, w)) or max(map(abs, w)) > 1e200 else (
            2.0 * (mom.gram @ np.array(w) - mom.xty), mom.m)
        with np.errstate(over="ignore", invalid="ignore"):
            w = list(np.array(w) - (0.1 / m) * g)
    assert [math.isnan(x) for x in trace[-1]] == [math.isnan(x) for x in w]


def test_validation_reasons_in_order(spark):
    rows = spark.createDataFrame(
        [
            (1, "other", 1.0, [1.0]),
            (2, "line", None, [1.0]),
            (3, "line", float("nan"), [1.0]),
            (4, "line", 1.0, None),
            (5, "fleet", 1.0, [1.0]),
            (6, "line", 1.0, [float("inf")]),
            (7, "line", 1.0, [None]),
            (8, "line", 1.0, [2.0]),
        ],
        "point_id long, dataset string, label double, features array<double>",
    )
    got = {r.point_id: r.reason for r in R.validate_points(rows).collect()}
    assert got == {1: "unknown_dataset", 2: "null_label", 3: "non_finite_label", 4: "null_features",
                   5: "wrong_length", 6: "bad_feature", 7: "bad_feature", 8: None}
    assert [r.features for r in R.usable_points(rows).collect()] == [[2.0, 1.0]]


def test_least_squares_is_exact_and_minimum_norm(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 3)) * np.array([1000.0, 0.01, 1.0])
    y = x @ np.array([0.002, 30.0, -1.0]) + 4.0 + rng.normal(size=300) * 0.1
    pts = spark.createDataFrame([(float(a), [float(v) for v in b] + [1.0]) for a, b in zip(y, x)],
                                "label double, features array<double>")
    w = R.least_squares(R.moments(pts, 4)[()])
    want, *_ = np.linalg.lstsq(np.column_stack([x, np.ones(300)]), y, rcond=None)
    assert w == pytest.approx(want, rel=1e-9)
    # Two identical columns: the minimum-norm answer splits the weight evenly.
    dup = spark.createDataFrame([(2.0 * v, [v, v, 1.0]) for v in (1.0, 2.0, 3.0, 4.0)], "label double, features array<double>")
    w2 = R.least_squares(R.moments(dup, 3)[()])
    assert w2 == pytest.approx([1.0, 1.0, 0.0], abs=1e-9)


def test_trainer_operators_agree(spark, line10):
    final = {r.idx: r.weight for r in R.batch_gradient_descent(line10, [0.0, 0.0], 15, 1e-7).collect()}
    assert final[0] == pytest.approx(0.000458914040165, rel=1e-9)
    trace = R.gradient_descent_trace(line10, [0.0, 0.0], 2, 1e-7).collect()
    assert {(r.epoch, r.idx): r.weight for r in trace}[(2, 1)] == pytest.approx(4.79993832e-06, rel=1e-9)
    sweep = {(r.step_size, r.epochs, r.idx): r.weight for r in R.step_size_sweep(line10, [0.0, 0.0], [(1e-3, 100), (1e-2, 0)]).collect()}
    assert sweep[(1e-3, 100, 1)] == pytest.approx(0.178353565739, rel=1e-9)
    assert sweep[(1e-2, 0, 0)] == 0.0


def test_linear_range_includes_the_stop(spark):
    from rankfit.operators.vectors import linear_range

    rows = sorted((r.features[0], r.label) for r in linear_range(spark, 1, 19, 2).collect())
    assert rows[0] == (1.0, 3.0) and rows[-1] == (19.0, 21.0) and len(rows) == 10


def test_least_squares_with_equal_columns_on_different_scales():
    rng = np.random.default_rng(1)
    big, small = rng.normal(size=200) * 1e6, rng.normal(size=200) * 1e-3
    x = np.column_stack([big, big, small])
    y = x @ np.array([2.0, 1.0, 5000.0])
    w = R.least_squares(R.Moments(x.T @ x, x.T @ y, len(y)))
    assert w == pytest.approx([1.5, 1.5, 5000.0], rel=1e-4)


@pytest.mark.parametrize("bad", [(None, [1.0, 2.0]), (1.0, [1.0]), (1.0, None), (float("nan"), [1.0, 2.0]), (1.0, [1.0, None])])
def test_trainers_reject_unusable_points(spark, bad):
    points = spark.createDataFrame([(1.0, [1.0, 2.0]), bad], "label double, features array<double>")
    with pytest.raises(ValueError, match="1 of 2 points"):
        R.batch_gradient_descent(points, [0.0, 0.0], 1, 0.1)
