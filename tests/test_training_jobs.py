"""Training jobs on the shared tables, checked against brute force in NumPy."""

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from rankfit.plans import training

FLEET = """
SELECT label, list_append(features, 1.0::DOUBLE) AS x FROM '{d}/training_points.parquet'
WHERE dataset = 'fleet' AND label IS NOT NULL AND isfinite(label) AND features IS NOT NULL AND len(features) = 3
  AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v)))"""


def fleet(folder):
    rows = duckdb.sql(FLEET.format(d=folder)).fetchall()
    return np.array([r[1] for r in rows]), np.array([r[0] for r in rows])


def brute_descent(x, y, epochs, step):
    """Per-epoch batch gradient descent straight from the definition."""
    w = np.zeros(x.shape[1])
    with np.errstate(all="ignore"):
        for _ in range(epochs):
            w = w - (step / len(y)) * (2.0 * (x @ w - y)) @ x
    return w


def configs(folder):
    return duckdb.sql(
        f"SELECT config_id, step_size, epochs FROM '{folder}/sweep_configs.parquet' "
        "WHERE step_size IS NOT NULL AND epochs >= 0"
    ).fetchall()


def close(a, b):
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return a == pytest.approx(b, rel=1e-8, abs=1e-12)


def test_sweep_matches_brute_force(spark, sf001):
    x, y = fleet(sf001)
    got = {}
    for r in training.step_size_sweep(spark, sf001).collect():
        got.setdefault(r.config_id, {})[r.idx] = r.weight
    cfg = configs(sf001)
    assert set(got) == {c for c, _, _ in cfg}
    for cid, step, epochs in cfg:
        want = brute_descent(x, y, epochs, step)
        assert all(close(got[cid][j], want[j]) for j in range(4)), (cid, got[cid], want)


def test_losses_and_best_configuration(spark, sf001):
    x, y = fleet(sf001)
    base = float(np.mean(y ** 2))
    losses = {r.config_id: r for r in training.sweep_losses(spark, sf001).collect()}
    finite = []
    for cid, step, epochs in configs(sf001):
        w = brute_descent(x, y, epochs, step)
        with np.errstate(all="ignore"):
            mse = float(np.mean((x @ w - y) ** 2))
        assert close(losses[cid].mse, mse)
        assert losses[cid].diverged == (not math.isfinite(mse) or mse > base)
        if math.isfinite(mse) and np.all(np.isfinite(w)):
            finite.append((mse, cid))
    best = training.best_step_size(spark, sf001).collect()
    assert len(best) == 1 and best[0].config_id == min(finite)[1]


def test_least_squares_fit_matches_lstsq(spark, sf01):
    got = {}
    for r in training.least_squares_fit(spark, sf01).collect():
        got.setdefault(r.dataset, {})[r.idx] = (r.weight, r.mse)
    for dataset, dims in {"line": 1, "fleet": 3, "wide": 8, "mixed": 4}.items():
        q = FLEET.replace("'fleet'", f"'{dataset}'").replace("len(features) = 3", f"len(features) = {dims}")
        rows = duckdb.sql(q.format(d=sf01)).fetchall()
        x, y = np.array([r[1] for r in rows]), np.array([r[0] for r in rows])
        w, *_ = np.linalg.lstsq(x, y, rcond=None)
        mse = float(np.mean((x @ w - y) ** 2))
        for j in range(dims + 1):
            assert got[dataset][j][0] == pytest.approx(w[j], rel=1e-7, abs=1e-9)
            assert got[dataset][j][1] == pytest.approx(mse, rel=1e-9)


def test_delay_model_is_near_optimal(spark, sf01):
    w = [r.weight for r in sorted(training.flight_delay_model(spark, sf01).collect(), key=lambda r: r.idx)]
    rows = duckdb.sql(f"""
        SELECT arr_delay, dep_delay / 60, distance / 1000 FROM (
          SELECT * FROM '{sf01}/flights.parquet'
          QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC) = 1)
        WHERE NOT cancelled AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL AND distance IS NOT NULL""").fetchall()
    y = np.array([r[0] for r in rows])
    x = np.array([[r[1], r[2], 1.0] for r in rows])
    best, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.mean((x @ np.array(w) - y) ** 2) <= 1.001 * np.mean((x @ best - y) ** 2)


def test_resumable_fit_restarts_to_the_same_model(spark, sf001, scratch):
    points = training._fleet(spark, sf001)
    with pytest.raises(training.StoppedEarly):
        training.resumable_fit(points, f"{scratch}/s", f"{scratch}/m", [0.0] * 4, 120, 0.1, stop_after=73)
    assert max(int(n.split(".")[0]) for n in os.listdir(f"{scratch}/s") if n.endswith(".json") and n[0] != ".") == 73
    resumed = training.resumable_fit(points, f"{scratch}/s", f"{scratch}/m", [0.0] * 4, 120, 0.1)
    x, y = fleet(sf001)
    want = brute_descent(x, y, 120, 0.1)
    got = [r.weight for r in sorted(resumed.collect(), key=lambda r: r.idx)]
    assert got == pytest.approx(list(want), rel=1e-9)
    assert {f"{k}.json" for k in range(1, 121)} <= set(os.listdir(f"{scratch}/s"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_delay_backtest_equals_numpy(spark, data_root, scale):
    rows = pd.read_parquet(f"{data_root}/{scale}/flights.parquet").sort_values("loaded_at").drop_duplicates("flight_id", keep="last")
    rows = rows[~rows.cancelled.astype(bool)]
    rows = rows[np.isfinite(rows[["dep_delay", "arr_delay", "distance"]].astype(float)).all(axis=1)]
    months = pd.to_datetime(rows.fl_date).dt.to_period("M")
    x = np.column_stack([rows.dep_delay / 60, rows.distance / 1000, np.ones(len(rows))])
    y = rows.arr_delay.to_numpy(float)
    want = {}
    for month in sorted(months.unique())[1:]:
        past, now = (months < month).to_numpy(), (months == month).to_numpy()
        w = np.linalg.lstsq(x[past], y[past], rcond=None)[0]
        want[month.start_time.date()] = (now.sum(), np.mean((x[now] @ w - y[now]) ** 2), np.mean((y[past].mean() - y[now]) ** 2))
    got = {r.month: (r.flights, r.mse, r.baseline_mse) for r in training.flight_delay_backtest(spark, f"{data_root}/{scale}").collect()}
    assert got.keys() == want.keys()
    for month, values in want.items():
        assert got[month] == pytest.approx(values, rel=1e-6)
