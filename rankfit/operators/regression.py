"""Least-squares linear regression by full-batch gradient descent, on Spark tables.

Points are rows ``(label DOUBLE, features ARRAY<DOUBLE>)`` whose features already end
with the constant 1.0 bias.  For ``m`` points and a constant step ``eta`` every epoch
sets::

    w <- w - (eta / m) * sum_i 2 (w . x_i - y_i) x_i

The gradient sum equals ``2 (G w - b)`` with ``G = sum x xᵀ`` and ``b = sum y x``.  So
the trainers make **one** distributed pass that gathers these sufficient statistics
(``d (d + 1) / 2 + d + 2`` sums, computed partially on every executor) and run the
epochs on the driver on ``d x d`` numbers.  A step-size sweep or a per-dataset fit
shares that one pass.  When weights grow so large that the two forms could overflow
differently, the remaining epochs run as exact distributed passes of the sum above, so
huge, infinite and NaN weights come out as the per-epoch definition gives them.

Losses (mean squared error) are always computed by a distributed pass at the weights
in question, never from the statistics, to avoid cancellation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Feature counts of the known training datasets (the bias is not counted).
DATASET_DIMS = {"line": 1, "fleet": 3, "wide": 8, "mixed": 4}

# Reasons a training row is unusable, in the order they are checked.
REASONS = ["unknown_dataset", "null_label", "non_finite_label", "null_features", "wrong_length", "bad_feature"]

# Above this size of |w| * max|G| the statistics form hands over to exact passes.
_SAFE_MAGNITUDE = 1e250


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def validation_reason(dims: dict[str, int] = DATASET_DIMS, dataset: str = "dataset") -> Column:
    """The first check a raw training row fails, or NULL for a usable row."""
    expected = F.create_map(*[x for k, v in dims.items() for x in (F.lit(k), F.lit(v))])[F.col(dataset)]
    bad_element = F.exists("features", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return (
        F.when(expected.isNull(), "unknown_dataset")
        .when(F.col("label").isNull(), "null_label")
        .when(~_finite(F.col("label")), "non_finite_label")
        .when(F.col("features").isNull(), "null_features")
        .when(F.size("features") != expected, "wrong_length")
        .when(bad_element, "bad_feature")
    )


def validate_points(rows: DataFrame, dims: dict[str, int] = DATASET_DIMS) -> DataFrame:
    """``rows`` plus ``reason`` (NULL when the row is usable)."""
    return rows.withColumn("reason", validation_reason(dims))


def with_bias(features: Column | str) -> Column:
    """Features followed by the constant 1.0; NULL stays NULL."""
    f = F.col(features) if isinstance(features, str) else features
    return F.concat(f, F.array(F.lit(1.0)))


def labeled_points(rows: DataFrame) -> DataFrame:
    """Raw rows to points: label as double, features with the bias appended last."""
    return rows.select(
        *[c for c in rows.columns if c not in ("label", "features")],
        F.col("label").cast("double").alias("label"),
        with_bias(F.col("features").cast("array<double>")).alias("features"),
    )


def usable_points(rows: DataFrame, dataset: str | None = None, dims: dict[str, int] = DATASET_DIMS) -> DataFrame:
    """Validated points (bias appended) of one dataset, or of every known dataset."""
    kept = rows.where(validation_reason(dims).isNull())
    if dataset is not None:
        kept = kept.where(F.col("dataset") == dataset)
    return labeled_points(kept)


def _dot(w: Sequence[float], features: str = "features") -> Column:
    total = F.lit(0.0)
    for j, wj in enumerate(w):
        total = total + F.lit(float(wj)) * F.col(features)[j]
    return total


def residuals(points: DataFrame, w: Sequence[float]) -> DataFrame:
    """``points`` plus ``prediction = w . x`` and ``residual = prediction - label``."""
    pred = _dot(w)
    return points.withColumn("prediction", pred).withColumn("residual", F.col("prediction") - F.col("label"))


def row_gradients(points: DataFrame, w: Sequence[float]) -> DataFrame:
    """``points`` plus ``gradient = 2 (w . x - y) x`` as an array."""
    scored = residuals(points, w)
    return scored.withColumn(
        "gradient", F.transform("features", lambda x: F.lit(2.0) * F.col("residual") * x)
    )


def gradient_sums(points: DataFrame, w: Sequence[float]) -> tuple[np.ndarray, int]:
    """``(sum_i 2 (w . x_i - y_i) x_i, m)`` in one distributed pass."""
    r = _dot(w) - F.col("label")
    aggs = [F.sum(F.lit(2.0) * r * F.col("features")[j]) for j in range(len(w))]
    row = points.agg(F.count(F.lit(1)), *aggs).first()
    g = np.array([0.0 if v is None else v for v in row[1:]], dtype=float)
    return g, int(row[0])


def gradient_sum(points: DataFrame, w: Sequence[float]) -> DataFrame:
    """``(idx, gradient)``: the full-batch gradient sum, not divided by m; zeros when
    there are no points."""
    r = _dot(w) - F.col("label")
    aggs = [F.coalesce(F.sum(F.lit(2.0) * r * F.col("features")[j]), F.lit(0.0)).alias(f"g{j}") for j in range(len(w))]
    wide = points.agg(*aggs)
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(j).alias("idx"), F.col(f"g{j}").alias("gradient")) for j in range(len(w))])).alias("v")
    ).select("v.idx", "v.gradient")


def gradient_step(points: DataFrame, w: Sequence[float], step_size: float) -> list[float]:
    """One update ``w - (step_size / m) * gradient_sum``; no points is an error."""
    g, m = gradient_sums(points, w)
    if m == 0:
        raise ValueError("gradient step over no training rows")
    return list(np.asarray(w, dtype=float) - (step_size / m) * g)


# -- sufficient statistics ------------------------------------------------------------


@dataclass
class Moments:
    """``G = sum x xᵀ``, ``b = sum y x``, ``m`` rows, for one group of points."""

    gram: np.ndarray
    xty: np.ndarray
    m: int


def unusable(d: int):
    """Whether a point cannot be trained on: no finite label, or not ``d`` finite features."""
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    features = F.col("features")
    return ~F.coalesce(finite(F.col("label")) & (F.size(features) == d) & F.forall(features, finite), F.lit(False))


def moments(points: DataFrame, d: int, group_cols: Sequence[str] = (), strict: bool = False) -> dict[tuple, Moments]:
    """One pass over ``points`` computing the moments of each group.

    Points shorter than ``d`` count as zero-padded (their padded weights never move),
    so groups of different widths share the pass.  Only ``O(d²)`` numbers per group
    reach the driver.  With ``strict``, a point that is not usable (see `unusable`) is an
    error; without it, the caller has validated the points.
    """
    x = [F.coalesce(F.get(F.col("features"), j), F.lit(0.0)) for j in range(d)]
    aggs = [F.count(F.lit(1)).alias("m"), F.count_if(unusable(d) if strict else F.lit(False)).alias("bad")]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(x[i] * x[j]).alias(f"g_{i}_{j}"))
        aggs.append(F.sum(F.col("label") * x[i]).alias(f"b_{i}"))
    out: dict[tuple, Moments] = {}
    for row in points.groupBy(*group_cols).agg(*aggs).collect():
        if row["bad"]:
            raise ValueError(f"{row['bad']} of {row['m']} points lack a finite label or {d} finite features")
        gram = np.zeros((d, d))
        xty = np.zeros(d)
        for i in range(d):
            for j in range(i, d):
                gram[i, j] = gram[j, i] = row[f"g_{i}_{j}"] or 0.0
            xty[i] = row[f"b_{i}"] or 0.0
        out[tuple(row[c] for c in group_cols)] = Moments(gram, xty, int(row["m"]))
    return out


def descend(
    mom: Moments,
    w0: Sequence[float],
    epochs: int,
    step_size: float,
    points: DataFrame | None = None,
) -> list[np.ndarray]:
    """Weights after each epoch 1..epochs (``[]`` for zero epochs).

    ``points`` (the same rows the moments came from) are needed only if the weights
    grow beyond the range where the moments form is safe.
    """
    if mom.m == 0:
        raise ValueError("gradient descent over no training rows")
    w = np.asarray(w0, dtype=float)
    scale = max(np.max(np.abs(mom.gram), initial=0.0), np.max(np.abs(mom.xty), initial=0.0), 1.0)
    rate = step_size / mom.m
    trace: list[np.ndarray] = []
    exact = False
    for _ in range(epochs):
        if not exact and (not np.all(np.isfinite(w)) or np.max(np.abs(w), initial=0.0) * scale > _SAFE_MAGNITUDE):
            if points is None:
                raise ValueError("weights left the safe range; pass the points for exact epochs")
            exact = True
        if exact:
            g, _ = gradient_sums(points, w.tolist())
        else:
            g = 2.0 * (mom.gram @ w - mom.xty)
        with np.errstate(over="ignore", invalid="ignore"):
            w = w - rate * g
        trace.append(w.copy())
    return trace


def squared_errors(points: DataFrame, weights: Sequence[Sequence[float]], chunk: int = 40) -> list[tuple[float, np.ndarray, int]]:
    """For each weight vector: ``(sum of squared residuals, gradient sum, m)``, from as
    few distributed passes as possible (``chunk`` vectors per pass)."""
    results: list[tuple[float, np.ndarray, int]] = []
    for start in range(0, len(weights), chunk):
        block = weights[start:start + chunk]
        aggs = [F.count(F.lit(1)).alias("m")]
        for k, w in enumerate(block):
            r = _dot(w) - F.col("label")
            aggs.append(F.sum(r * r).alias(f"s{k}"))
            aggs.extend(F.sum(F.lit(2.0) * r * F.col("features")[j]).alias(f"g{k}_{j}") for j in range(len(w)))
        row = points.agg(*aggs).first()
        for k, w in enumerate(block):
            g = np.array([row[f"g{k}_{j}"] for j in range(len(w))], dtype=float)
            results.append((row[f"s{k}"], g, int(row["m"])))
    return results


def weights_frame(spark, w: Sequence[float]) -> DataFrame:
    """``(idx, weight)`` rows for a weight vector."""
    return spark.createDataFrame([(j, float(v)) for j, v in enumerate(w)], "idx int, weight double")


# -- exact least squares --------------------------------------------------------------


def least_squares(mom: Moments) -> np.ndarray:
    """Minimum-norm least-squares weights from the moments of the points.

    The normal equations are solved after scaling ``G`` to a unit diagonal, which undoes
    the ill-conditioning of features on very different scales.  Where features depend on
    each other, the part of the solution that changes no prediction is taken out, which
    leaves the weights with the smallest Euclidean norm.
    """
    if mom.m == 0:
        raise ValueError("least squares over no rows")
    diag = np.diag(mom.gram)
    scale = np.where(diag > 0, 1.0 / np.sqrt(np.where(diag > 0, diag, 1.0)), 1.0)
    scaled = mom.gram * scale[:, None] * scale[None, :]
    values, vectors = np.linalg.eigh(scaled)
    free = values < 1e-12 * values.max(initial=0.0)
    if not free.any() and values.min() > 0:
        return np.linalg.solve(scaled, mom.xty * scale) * scale
    free |= values <= 0
    used = vectors[:, ~free]
    w = used @ ((used.T @ (mom.xty * scale)) / values[~free]) * scale
    idle, _ = np.linalg.qr(vectors[:, free] * scale[:, None])
    return w - idle @ (idle.T @ w)


def mean_squared_error(points: DataFrame, w: Sequence[float]) -> float:
    """Exact mean of ``(w . x - y)²`` over ``points`` in one pass."""
    sse, _, m = squared_errors(points, [list(w)])[0]
    return sse / m if m else math.nan


# -- trainers as DataFrame operators ------------------------------------------------------


def _trace(points: DataFrame, init_w: Sequence[float], epochs: int, step_size: float) -> list[np.ndarray]:
    from pyspark import StorageLevel

    kept = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return descend(moments(kept, len(init_w), strict=True)[()], init_w, epochs, step_size, kept)
    finally:
        kept.unpersist()


def batch_gradient_descent(points: DataFrame, init_w: Sequence[float], epochs: int, step_size: float) -> DataFrame:
    """``(idx, weight)`` after ``epochs`` full-batch steps from ``init_w`` (zero epochs
    return ``init_w``; no points is an error)."""
    trace = _trace(points, init_w, epochs, step_size)
    return weights_frame(points.sparkSession, trace[-1] if trace else list(init_w))


def gradient_descent_trace(points: DataFrame, init_w: Sequence[float], epochs: int, step_size: float) -> DataFrame:
    """``(epoch, idx, weight)``: the weights after every epoch 1..epochs."""
    trace = _trace(points, init_w, epochs, step_size)
    rows = [(k + 1, j, float(v)) for k, w in enumerate(trace) for j, v in enumerate(w)]
    return points.sparkSession.createDataFrame(rows, "epoch int, idx int, weight double")


def step_size_sweep(points: DataFrame, init_w: Sequence[float], configs: Sequence[tuple[float, int]]) -> DataFrame:
    """``(step_size, epochs, idx, weight)``: one model per ``(step_size, epochs)`` from the
    same start, all from one moments pass; divergent weights are returned as they are."""
    from pyspark import StorageLevel

    kept = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        mom = moments(kept, len(init_w), strict=True)[()]
        rows = []
        for step, epochs in configs:
            trace = descend(mom, init_w, epochs, step, kept)
            final = trace[-1] if trace else np.asarray(init_w, dtype=float)
            rows.extend((float(step), int(epochs), j, float(v)) for j, v in enumerate(final))
    finally:
        kept.unpersist()
    return points.sparkSession.createDataFrame(rows, "step_size double, epochs int, idx int, weight double")
