"""Training jobs over ``training_points``, ``sweep_configs``, ``lineitem`` and ``flights``.

Rows are validated first (known dataset, finite label, features of the dataset's
length with finite elements); the bias 1.0 is appended last, so a dataset with ``k``
features has ``k + 1`` weights, the last one the intercept.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from contextlib import contextmanager

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfit.operators import regression as R
from rankfit.operators.resumable import StoppedEarly
from rankfit.plans.reference_sql import descent_sql
from rankfit.session import checkpointed, hadoop_list_files, read_text, table, work_path, write_text
from rankfit.sources.flights import current_flights

# Weights at which the single-step reports are evaluated.
PROBE_WEIGHTS = [1.0, -1.0, 2.0, 0.5]
PROBE_STEP = 0.1


@contextmanager
def persisted(df: DataFrame):
    """Keep ``df`` in memory and disk for the block, then release it."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "training_points")


def _fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.usable_points(_rows(spark, tables_dir), "fleet")


def _idx_frame(spark: SparkSession, values: Sequence[float], name: str = "weight") -> DataFrame:
    return spark.createDataFrame([(j, float(v)) for j, v in enumerate(values)], f"idx int, {name} double")


def fit(points: DataFrame, w0: Sequence[float], epochs: int, step_size: float) -> list[np.ndarray]:
    """Weights after each epoch of batch gradient descent over ``points``."""
    with persisted(points) as kept:
        mom = R.moments(kept, len(w0))[()]
        return R.descend(mom, w0, epochs, step_size, kept)


def labeled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its label as double and the bias appended to its features."""
    return R.labeled_points(_rows(spark, tables_dir)).select("point_id", "dataset", "label", "features")


def residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions and residuals of the usable fleet rows at fixed probe weights."""
    return R.residuals(_fleet(spark, tables_dir), PROBE_WEIGHTS).select("point_id", "prediction", "residual")


def row_gradients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row squared-loss gradients at the probe weights."""
    return R.row_gradients(_fleet(spark, tables_dir), PROBE_WEIGHTS).select("point_id", "gradient")


def gradient_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-batch gradient sum at the probe weights."""
    return R.gradient_sum(_fleet(spark, tables_dir), PROBE_WEIGHTS)


def gradient_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One descent step from the probe weights."""
    return _idx_frame(spark, R.gradient_step(_fleet(spark, tables_dir), PROBE_WEIGHTS, PROBE_STEP))


def quarantine(rows: DataFrame) -> DataFrame:
    """Rows a trainer must not use: ``(point_id, dataset, reason)``."""
    return R.validate_points(rows).where(F.col("reason").isNotNull()).select("point_id", "dataset", "reason")


def validate_training_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable training rows with their first failed check, written to a quarantine table."""
    path = work_path(spark, "training-quarantine")
    quarantine(_rows(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fit_dataset(
    spark: SparkSession,
    rows: DataFrame,
    dataset: str,
    step_size: float,
    epochs: int,
    model_path: str,
    quarantine_path: str,
) -> DataFrame:
    """The training job: quarantine bad rows, fit ``dataset`` from zeros, write the model."""
    quarantine(rows).write.mode("overwrite").parquet(quarantine_path)
    dims = R.DATASET_DIMS[dataset]
    trace = fit(R.usable_points(rows, dataset), [0.0] * (dims + 1), epochs, step_size)
    final = trace[-1] if trace else np.zeros(dims + 1)
    _idx_frame(spark, final).write.mode("overwrite").parquet(model_path)
    return spark.read.parquet(model_path)


def gradient_descent_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the fleet dataset with step 0.1 for 100 epochs and write the model."""
    base = work_path(spark, "fleet-model")
    return fit_dataset(spark, _rows(spark, tables_dir), "fleet", 0.1, 100, f"{base}/model", f"{base}/quarantine")


def gradient_descent_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights after each of 15 epochs (step 0.001) on the one-feature dataset."""
    points = R.usable_points(_rows(spark, tables_dir), "line")
    trace = fit(points, [0.0, 0.0], 15, 0.001)
    rows = [(k + 1, j, float(v)) for k, w in enumerate(trace) for j, v in enumerate(w)]
    return spark.createDataFrame(rows, "epoch int, idx int, weight double")


def _configs(spark: SparkSession, tables_dir: str) -> list[tuple[int, float, int]]:
    """Runnable sweep settings: step size present and epochs >= 0 (a small fixed grid)."""
    cfg = table(spark, tables_dir, "sweep_configs").where(
        F.col("step_size").isNotNull() & (F.col("epochs") >= 0)
    )
    return [(r.config_id, r.step_size, r.epochs) for r in cfg.collect()]


def sweep(points: DataFrame, configs: Sequence[tuple[int, float, int]], w0: Sequence[float]) -> dict[int, np.ndarray]:
    """Final weights of one model per ``(config_id, step_size, epochs)``, all trained
    from the same moments pass."""
    out = {}
    mom = R.moments(points, len(w0))[()]
    for cid, step, epochs in configs:
        trace = R.descend(mom, w0, epochs, step, points)
        out[cid] = trace[-1] if trace else np.asarray(w0, dtype=float)
    return out


def step_size_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final weights of every sweep configuration on the fleet dataset, divergent ones
    included."""
    configs = _configs(spark, tables_dir)
    with persisted(_fleet(spark, tables_dir)) as points:
        finals = sweep(points, configs, [0.0] * 4)
    rows = [(cid, step, epochs, j, float(v)) for cid, step, epochs in configs for j, v in enumerate(finals[cid])]
    return spark.createDataFrame(rows, "config_id int, step_size double, epochs int, idx int, weight double")


def _sweep_losses(spark: SparkSession, tables_dir: str):
    configs = _configs(spark, tables_dir)
    with persisted(_fleet(spark, tables_dir)) as points:
        finals = sweep(points, configs, [0.0] * 4)
        weights = [[0.0] * 4] + [finals[cid].tolist() for cid, _, _ in configs]
        errors = R.squared_errors(points, weights)
    m = errors[0][2]
    if m == 0:
        raise ValueError("no usable training rows")
    base = errors[0][0] / m
    out = []
    for (cid, step, epochs), (sse, _, _) in zip(configs, errors[1:]):
        mse = sse / m
        out.append((cid, step, epochs, mse, bool(not math.isfinite(mse) or mse > base), finals[cid]))
    return out


def sweep_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training error of every sweep configuration's final model, and whether it diverged."""
    rows = [(c, s, e, float(mse), d) for c, s, e, mse, d, _ in _sweep_losses(spark, tables_dir)]
    return spark.createDataFrame(rows, "config_id int, step_size double, epochs int, mse double, diverged boolean")


def best_step_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sweep configuration with the lowest finite training error (ties: lowest id)."""
    finite = [
        (c, s, e, mse) for c, s, e, mse, _, w in _sweep_losses(spark, tables_dir)
        if math.isfinite(mse) and np.all(np.isfinite(w))
    ]
    best = sorted(finite, key=lambda r: (r[3], r[0]))[:1]
    return spark.createDataFrame(best, "config_id int, step_size double, epochs int, mse double")


def training_loss_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training error and gradient norm after every epoch 0..100 (step 0.1, fleet)."""
    with persisted(_fleet(spark, tables_dir)) as points:
        mom = R.moments(points, 4)[()]
        trace = [np.zeros(4)] + R.descend(mom, [0.0] * 4, 100, 0.1, points)
        errors = R.squared_errors(points, [w.tolist() for w in trace])
    rows = []
    for k, (sse, g, m) in enumerate(errors):
        rows.append((k, sse / m, float(np.linalg.norm(g / m))))
    return spark.createDataFrame(rows, "epoch int, mse double, grad_norm double")


# Step size of each dataset in the per-dataset job.
DATASET_STEPS = {"line": 0.001, "fleet": 0.1, "wide": 0.1, "mixed": 1e-7}


def per_dataset_fit(rows: DataFrame, steps: dict[str, float], epochs: int) -> dict[str, np.ndarray]:
    """One model per dataset from a single moments pass grouped by dataset."""
    width = max(R.DATASET_DIMS[d] for d in steps) + 1
    points = R.usable_points(rows).where(F.col("dataset").isin(list(steps)))
    with persisted(points) as kept:
        moms = R.moments(kept, width, ["dataset"])
        out = {}
        for (dataset,), mom in moms.items():
            d = R.DATASET_DIMS[dataset] + 1
            sub = R.Moments(mom.gram[:d, :d], mom.xty[:d], mom.m)
            trace = R.descend(sub, [0.0] * d, epochs, steps[dataset], kept.where(F.col("dataset") == dataset))
            out[dataset] = trace[-1] if trace else np.zeros(d)
    return out


def per_dataset_gradient_descent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100 epochs per dataset, each with its own step size; one model table row set per
    dataset."""
    models = per_dataset_fit(_rows(spark, tables_dir), DATASET_STEPS, 100)
    rows = [(ds, j, float(v)) for ds, w in models.items() for j, v in enumerate(w)]
    result = spark.createDataFrame(rows, "dataset string, idx int, weight double")
    path = work_path(spark, "dataset-models")
    result.write.mode("overwrite").partitionBy("dataset").parquet(path)
    return spark.read.parquet(path).select("dataset", "idx", "weight")


def least_squares_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact minimum-norm least-squares weights and their mean squared error per dataset,
    all datasets from one moments pass."""
    width = max(R.DATASET_DIMS.values()) + 1
    points = R.usable_points(_rows(spark, tables_dir))
    rows = []
    with persisted(points) as kept:
        moms = R.moments(kept, width, ["dataset"])
        fits = {}
        for (dataset,), mom in moms.items():
            d = R.DATASET_DIMS[dataset] + 1
            fits[dataset] = R.least_squares(R.Moments(mom.gram[:d, :d], mom.xty[:d], mom.m))
        for dataset, w in fits.items():
            mse = R.mean_squared_error(kept.where(F.col("dataset") == dataset), w.tolist())
            rows.extend((dataset, j, float(v), float(mse)) for j, v in enumerate(w))
    return spark.createDataFrame(rows, "dataset string, idx int, weight double, mse double")


def resumable_fit(
    points: DataFrame,
    state_dir: str,
    model_path: str,
    w0: Sequence[float],
    epochs: int,
    step_size: float,
    stop_after: int | None = None,
) -> DataFrame:
    """Batch gradient descent that saves its weights after every epoch.

    Each epoch is one small file ``<epoch>.json`` under ``state_dir``; a run resumes from the
    latest of them.  The final weights go to ``model_path``.  ``stop_after`` ends the run
    with `StoppedEarly` after that epoch.
    """
    spark = points.sparkSession
    saved = [int(n[:-5]) for n in hadoop_list_files(spark, state_dir) if n.endswith(".json") and n[:-5].isdigit()]
    start = max([k for k in saved if k <= epochs], default=0)
    w = np.asarray(json.loads(read_text(spark, f"{state_dir}/{start}.json")) if start else w0, dtype=float)
    with persisted(points) as kept:
        mom = R.moments(kept, len(w0), strict=True)[()] if start < epochs else None
        for k in range(start + 1, epochs + 1):
            w = R.descend(mom, w, 1, step_size, kept)[-1]
            write_text(spark, f"{state_dir}/{k}.json", json.dumps(w.tolist()))
            if k == stop_after and k < epochs:
                raise StoppedEarly(k)
    _idx_frame(spark, w).write.mode("overwrite").parquet(model_path)
    return spark.read.parquet(model_path)


def gradient_descent_resumable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """500 epochs (step 0.1) on the fleet dataset with per-epoch saved weights."""
    base = work_path(spark, "fleet-resumable")
    return resumable_fit(_fleet(spark, tables_dir), f"{base}/state", f"{base}/model", [0.0] * 4, 500, 0.1)


def revenue_points(lineitem: DataFrame) -> DataFrame:
    """Net revenue per line item against price and discount, scaled, bias last."""
    y = F.col("l_extendedprice") * (1 - F.col("l_discount")) / 100000
    x = [F.col("l_extendedprice") / 100000, F.col("l_discount") * 10]
    pts = lineitem.select(y.alias("label"), F.array(*x, F.lit(1.0)).alias("features"))
    ok = F.col("label").isNotNull() & ~F.isnan("label") & (F.abs("label") != float("inf")) & ~F.exists(
        "features", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    )
    return pts.where(ok)


def revenue_gradient_descent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100 epochs (step 0.5) fitting net revenue from price and discount."""
    points = revenue_points(table(spark, tables_dir, "lineitem").select("l_extendedprice", "l_discount"))
    trace = fit(points, [0.0] * 3, 100, 0.5)
    return _idx_frame(spark, trace[-1])


def delay_points(current: DataFrame, *keep: str, with_label: bool = True) -> DataFrame:
    """Current, non-cancelled flights as points ``y = arr_delay``,
    ``x = [dep_delay / 60, distance / 1000, 1]``, with the columns ``keep``."""
    cur = current.where(~F.col("cancelled") & F.col("dep_delay").isNotNull() & F.col("distance").isNotNull())
    if with_label:
        cur = cur.where(F.col("arr_delay").isNotNull())
    return cur.select(
        "flight_id",
        *keep,
        F.col("arr_delay").alias("label"),
        F.array(F.col("dep_delay") / 60, F.col("distance") / 1000, F.lit(1.0)).alias("features"),
    )


def delay_model(current: DataFrame) -> np.ndarray:
    """Least-squares weights of the arrival-delay model over current flights."""
    return R.least_squares(R.moments(delay_points(current), 3)[()])


def flight_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the arrival-delay model and write its weights to a model table."""
    w = delay_model(current_flights(table(spark, tables_dir, "flights")))
    path = work_path(spark, "delay-model")
    _idx_frame(spark, w).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def flight_delay_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted arrival delay of every current, non-cancelled flight with a known
    departure delay.  The current flights are materialised once and serve both the
    model pass and the scoring."""
    flights = table(spark, tables_dir, "flights").select(
        "flight_id", "loaded_at", "cancelled", "dep_delay", "arr_delay", "distance"
    )
    current = checkpointed(current_flights(flights))
    w = delay_model(current)
    scored = delay_points(current, with_label=False)
    return R.residuals(scored.withColumn("label", F.lit(0.0)), w.tolist()).select(
        "flight_id", F.col("prediction").alias("predicted")
    )


def backtest(points: DataFrame) -> DataFrame:
    """``(month, flights, mse, baseline_mse)``: how well a least-squares model of all earlier
    months predicts each month, and how well their mean label does.

    ``points`` has ``month`` beside ``label`` and ``features``, the last feature being 1.  One
    pass gathers the moments of every month; adding them up gives the models, and a second
    pass takes the errors.  The first month has no row.
    """
    width, earlier, models = 3, None, []
    for (month,), own in sorted(R.moments(points, width, ["month"]).items()):
        if earlier is None:
            earlier = own
            continue
        models.append((month, R.least_squares(earlier).tolist(), float(earlier.xty[-1] / earlier.m)))
        earlier = R.Moments(earlier.gram + own.gram, earlier.xty + own.xty, earlier.m + own.m)
    known = points.sparkSession.createDataFrame(models, "month date, w array<double>, mean double")
    predicted = sum(F.col("w")[j] * F.col("features")[j] for j in range(width))
    # One model a month: as small as the calendar.
    return points.join(F.broadcast(known), "month").groupBy("month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg((predicted - F.col("label")) ** 2).alias("mse"),
        F.avg((F.col("mean") - F.col("label")) ** 2).alias("baseline_mse"),
    )


def flight_delay_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the arrival-delay model on each month, learned from the months before it."""
    current = current_flights(table(spark, tables_dir, "flights")).withColumn("month", F.trunc("fl_date", "month"))
    return backtest(checkpointed(delay_points(current, "month").where(~R.unusable(3))))


def training_points_dedup_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fleet model (step 0.1, 100 epochs) with each point counted once, next to the one that
    every delivered row counts in."""
    with persisted(_fleet(spark, tables_dir)) as points:
        once, every = (fit(p, [0.0] * 4, 100, 0.1)[-1].tolist() for p in (points.dropDuplicates(["point_id"]), points))
    return spark.createDataFrame(list(zip(range(4), once, every)), "idx int, weight double, weight_all_rows double")


# -- reference SQL (DuckDB, tables as views) --------------------------------------------


def _usable_sql(dataset: str, dims: int) -> str:
    return (
        f"SELECT point_id, dataset, label, list_append(features, 1.0::DOUBLE) AS x FROM training_points "
        f"WHERE dataset = '{dataset}' AND label IS NOT NULL AND isfinite(label) AND features IS NOT NULL "
        f"AND len(features) = {dims} AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v)))"
    )


def _points_sql(dataset: str, dims: int) -> str:
    cols = ", ".join(f"x[{j + 1}] AS x{j}" for j in range(dims + 1))
    return f"SELECT label, {cols} FROM ({_usable_sql(dataset, dims)})"


_FLEET_SQL = _usable_sql("fleet", 3)
_PROBE_DOT = " + ".join(f"{w!r} * x[{j + 1}]" for j, w in enumerate(PROBE_WEIGHTS))

LABELED_POINTS_SQL = (
    "SELECT point_id, dataset, label, CASE WHEN features IS NULL THEN NULL "
    "ELSE list_append(features, 1.0::DOUBLE) END AS features FROM training_points"
)
VALIDATE_TRAINING_POINTS_SQL = """
SELECT point_id, dataset, reason FROM (
  SELECT point_id, dataset, CASE
    WHEN dataset IS NULL OR dataset NOT IN ('line', 'fleet', 'wide', 'mixed') THEN 'unknown_dataset'
    WHEN label IS NULL THEN 'null_label'
    WHEN NOT isfinite(label) THEN 'non_finite_label'
    WHEN features IS NULL THEN 'null_features'
    WHEN len(features) <> CASE dataset WHEN 'line' THEN 1 WHEN 'fleet' THEN 3 WHEN 'wide' THEN 8 ELSE 4 END
      THEN 'wrong_length'
    WHEN list_bool_or(list_transform(features, lambda v: v IS NULL OR NOT isfinite(v))) THEN 'bad_feature'
  END AS reason FROM training_points)
WHERE reason IS NOT NULL"""
RESIDUALS_SQL = (
    f"SELECT point_id, p AS prediction, p - label AS residual FROM (SELECT point_id, label, {_PROBE_DOT} AS p FROM ({_FLEET_SQL}))"
)
ROW_GRADIENTS_SQL = (
    f"SELECT point_id, list_transform(x, lambda v: 2.0 * ({_PROBE_DOT} - label) * v) AS gradient FROM ({_FLEET_SQL})"
)
GRADIENT_SUM_SQL = (
    f"SELECT j.idx::INT AS idx, coalesce(sum(2.0 * ({_PROBE_DOT} - label) * x[j.idx + 1]), 0.0) AS gradient "
    f"FROM range(4) j(idx) LEFT JOIN ({_FLEET_SQL}) ON true GROUP BY j.idx"
)
GRADIENT_STEP_SQL = (
    f"SELECT j.idx::INT AS idx, any_value([{', '.join(repr(w) for w in PROBE_WEIGHTS)}][j.idx + 1]) "
    f"- ({PROBE_STEP!r} / count(*)) * sum(2.0 * ({_PROBE_DOT} - label) * x[j.idx + 1]) AS weight "
    f"FROM range(4) j(idx), ({_FLEET_SQL}) GROUP BY j.idx"
)
GRADIENT_DESCENT_FIT_SQL = descent_sql(_points_sql("fleet", 3), 4, 100, 0.1)
GRADIENT_DESCENT_RESUMABLE_SQL = descent_sql(_points_sql("fleet", 3), 4, 500, 0.1)
GRADIENT_DESCENT_TRACE_SQL = descent_sql(
    _points_sql("line", 1), 2, 15, 0.001,
    select="SELECT epoch, j.idx::INT AS idx, CASE j.idx WHEN 0 THEN w0 ELSE w1 END AS weight "
    "FROM trace, range(2) j(idx) WHERE epoch >= 1",
)
TRAINING_LOSS_TRACE_SQL = descent_sql(
    _points_sql("fleet", 3), 4, 100, 0.1,
    select="SELECT epoch, avg(r * r) AS mse, sqrt(power(avg(2 * r * x0), 2) + power(avg(2 * r * x1), 2) "
    "+ power(avg(2 * r * x2), 2) + power(avg(2 * r * x3), 2)) AS grad_norm FROM ("
    "SELECT t.epoch, t.w0 * p.x0 + t.w1 * p.x1 + t.w2 * p.x2 + t.w3 * p.x3 - p.label AS r, p.x0, p.x1, p.x2, p.x3 "
    "FROM trace t, points p) GROUP BY epoch",
)
PER_DATASET_GRADIENT_DESCENT_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({descent_sql(_points_sql(ds, dims), dims + 1, 100, DATASET_STEPS[ds], select=None).replace('SELECT j.idx,', f'SELECT {chr(39)}{ds}{chr(39)} AS dataset, j.idx::INT AS idx,')})"
    for ds, dims in R.DATASET_DIMS.items()
)
REVENUE_GRADIENT_DESCENT_SQL = descent_sql(
    "SELECT l_extendedprice * (1 - l_discount) / 100000 AS label, l_extendedprice / 100000 AS x0, "
    "l_discount * 10 AS x1, 1.0::DOUBLE AS x2 FROM lineitem WHERE l_extendedprice IS NOT NULL AND l_discount IS NOT NULL "
    "AND isfinite(l_extendedprice) AND isfinite(l_discount)",
    3, 100, 0.5,
)
_FLEET_ONCE_SQL = _points_sql("fleet", 3).replace("SELECT label", "SELECT DISTINCT ON (point_id) label", 1)
TRAINING_POINTS_DEDUP_FIT_SQL = (
    f"SELECT o.idx::INT AS idx, o.weight, a.weight AS weight_all_rows FROM ({descent_sql(_FLEET_ONCE_SQL, 4, 100, 0.1)}) o "
    f"JOIN ({GRADIENT_DESCENT_FIT_SQL}) a USING (idx)"
)
