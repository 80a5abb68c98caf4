"""Logistic regression on categories: each value of each column has a weight of its own.

Rows are given as counts: how many there are with the same values, and how many of them are
positive.  Newton's method fits the weights; each step is one pass over the counts that sums up
the gradient and the pairs of values that occur together.  Only these sums, one for each pair
seen, reach the driver, which solves for the step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfit.session import checkpointed

MAX_STEPS = 50
# The fit ends when no part of the gradient exceeds this share of the number of rows, or 1e-9.
TOLERANCE = 1e-13


@dataclass
class CategoryModel:
    """``values`` are ``(column, value as text, number)``; the last of ``weights`` is the constant."""

    columns: list[str]
    values: list[tuple[str, str | None, int]]
    weights: np.ndarray

    def table(self, like: DataFrame) -> DataFrame:
        """``(feature, value, weight)``, with the constant as feature ``constant``."""
        rows = [(column, value, float(self.weights[i])) for column, value, i in self.values]
        return like.sparkSession.createDataFrame([*rows, ("constant", None, float(self.weights[-1]))], "feature string, value string, weight double")


def _codes(batch: pa.RecordBatch, width: int, constant: int) -> np.ndarray:
    """One row of value numbers for each row of the batch, the constant's last."""
    own = batch["codes"].flatten().to_numpy().reshape(-1, width)
    return np.column_stack([own, np.full(len(own), constant)])


def _numbered(counts: DataFrame, columns: list[str]) -> tuple[DataFrame, list[tuple[str, str | None, int]]]:
    """The counts with ``codes``, the number of each of their values; NULL is a value like others."""
    values: list[tuple[str, str | None, int]] = []
    codes = []
    for column in columns:
        found = sorted((r[0] for r in counts.select(F.col(column).cast("string")).distinct().collect()), key=lambda v: (v is not None, v))
        numbers = counts.sparkSession.createDataFrame(
            [(v, len(values) + i) for i, v in enumerate(found)], f"`{column} value` string, `{column} code` int"
        )
        values += [(column, v, len(values) + i) for i, v in enumerate(found)]
        counts = counts.join(F.broadcast(numbers), F.col(column).cast("string").eqNullSafe(F.col(f"{column} value"))).drop(f"{column} value")
        codes.append(F.col(f"{column} code"))
    return counts.withColumn("codes", F.array(*codes)).drop(*[f"{c} code" for c in columns]), values


def _sums(counts: DataFrame, weights: np.ndarray, width: int) -> tuple[float, np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Loss, its gradient, and its second derivatives as ``(row, column, value)``, one of each pair."""
    size = len(weights)
    pairs = [(a, b) for a in range(width + 1) for b in range(a, width + 1)]

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _codes(batch, width, size - 1).astype(np.int64)
            n, positive = batch["n"].to_numpy(), batch["positive"].to_numpy()
            z = weights[codes].sum(axis=1)
            p = 1 / (1 + np.exp(-z))
            # Places past the last weight take the gradient and the loss.
            keys = [codes[:, a] * (size + 1) + codes[:, b] for a, b in pairs] + [c * (size + 1) + size for c in codes.T]
            parts = [n * p * (1 - p)] * len(pairs) + [n * p - positive] * (width + 1)
            keys.append(np.full(len(z), size * (size + 1) + size))
            parts.append(n * np.logaddexp(0, z) - positive * z)
            found, where = np.unique(np.concatenate(keys), return_inverse=True)
            yield pa.record_batch([pa.array(found), pa.array(np.bincount(where, np.concatenate(parts)))], ["place", "part"])

    sums = counts.select("codes", "n", "positive").mapInArrow(summed, "place long, part double").groupBy("place").agg(F.sum("part").alias("part"))
    found = sums.toArrow()
    row, column = np.divmod(found["place"].to_numpy(), size + 1)
    value = found["part"].to_numpy()
    gradient = np.zeros(size)
    is_gradient, is_pair = (column == size) & (row < size), column < size
    gradient[row[is_gradient]] = value[is_gradient]
    return float(value[row == size][0]), gradient, (row[is_pair], column[is_pair], value[is_pair])


def _solve(pairs: tuple[np.ndarray, np.ndarray, np.ndarray], ridge: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a sparse symmetric system by conjugate gradients; ``ridge`` is added to its diagonal."""
    row, column, value = pairs
    off = row != column
    diagonal = ridge + np.bincount(row[~off], value[~off], len(right))

    def times(x: np.ndarray) -> np.ndarray:
        upper = np.bincount(row[off], value[off] * x[column[off]], len(x))
        return diagonal * x + upper + np.bincount(column[off], value[off] * x[row[off]], len(x))

    x, rest = np.zeros(len(right)), right.copy()
    scaled = rest / diagonal
    way, old = scaled.copy(), rest @ scaled
    for _ in range(10 * len(right)):
        if np.abs(rest).max() <= 1e-14 * np.abs(right).max():
            break
        ahead = times(way)
        step = old / (way @ ahead)
        x, rest = x + step * way, rest - step * ahead
        scaled = rest / diagonal
        new = rest @ scaled
        way, old = scaled + new / old * way, new
    return x


def fit_categories(counts: DataFrame, columns: list[str], penalty: float = 1.0) -> tuple[CategoryModel, DataFrame]:
    """The model of least log loss plus ``penalty`` times the sum of squared weights, and the counts with ``probability``.

    ``counts`` have ``columns``, ``n`` rows and how many of them are ``positive``.  The constant has no
    penalty.  Where no row is positive all probabilities are 0, where all are, 1.
    """
    counts, values = _numbered(counts, columns)
    counts, width = checkpointed(counts), len(columns)
    total, positive = counts.agg(F.sum("n"), F.sum("positive")).first()
    weights = np.zeros(len(values) + 1)
    if positive in (None, 0, total):
        weights[-1] = np.inf if positive else -np.inf
    else:
        weights[-1] = np.log(positive / (total - positive))
        weights = _newton(counts, weights, width, penalty, max(1e-9, TOLERANCE * total))
    model = CategoryModel(columns, values, weights)
    return model, counts.withColumn("probability", _probability("codes", weights)).drop("codes")


def _newton(counts: DataFrame, start: np.ndarray, width: int, penalty: float, tolerance: float) -> np.ndarray:
    ridge = np.append(np.full(len(start) - 1, 2 * penalty), 0.0)
    weights, best, least = start, start, np.inf
    way = np.zeros(len(start))
    for _ in range(MAX_STEPS):
        loss, gradient, pairs = _sums(counts, weights, width)
        loss, gradient = loss + penalty * float(weights[:-1] @ weights[:-1]), gradient + ridge * weights
        if loss > least * (1 + 1e-12):
            # The step went too far.
            way = way / 2
        else:
            best, least = weights, loss
            if np.abs(gradient).max() <= tolerance:
                break
            way = _solve(pairs, ridge, -gradient)
            if np.abs(way).max() <= 1e-13:
                break
        weights = best + way
    return best


def _probability(codes: str, weights: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def scored(lists: pa.Array) -> pa.Array:
        own = weights[lists.flatten().to_numpy()].reshape(len(lists), -1).sum(axis=1)
        with np.errstate(over="ignore"):
            return pa.array(1 / (1 + np.exp(-(own + weights[-1]))))

    return scored(codes)
