"""Quality grades of texts by ordinal regression.

One set of weights over hashed byte trigrams gives a text's quality; ordered thresholds cut
it into grades (a cumulative-link model: the chance of a grade above ``k`` is the logistic
function of quality minus threshold ``k``).  The grades may be any set of numbers.  The model
is fitted on a bounded sample (``per_grade`` texts of each grade); every text is scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfit.llm.text_features import BUCKETS, matrix, of_each_text, sampled, shares_column, trigram_scale, trigram_shares

PER_GRADE = 1500


@dataclass
class QualityModel:
    """``grades`` ascending; ``thresholds`` between them, also ascending."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """For each grade but the lowest, the chance that the text has it or a better one."""
        return _logistic(trigram_shares(text or "") @ self.weights - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ordinal(shares: np.ndarray, rated: np.ndarray, penalty: float = 1e-3, steps: int = 400) -> QualityModel:
    """Cumulative-link regression by accelerated gradient descent.

    Every grade counts alike, however many texts have it.
    """
    grades, level, n = np.unique(rated, return_inverse=True, return_counts=True)
    scale = trigram_scale(shares)
    inputs = shares * scale
    centre = inputs.mean(axis=0)
    inputs = inputs - centre
    passed = level[:, None] > np.arange(len(grades) - 1)
    share = (1 / n / len(grades))[level][:, None]
    weights, cuts = np.zeros(inputs.shape[1]), np.zeros(len(grades) - 1)
    step = 4 / (np.linalg.norm(inputs, axis=1).max() ** 2 + 1) / max(1, len(cuts))
    ahead_w, ahead_c = weights, cuts
    for k in range(steps):
        error = share * (_logistic((inputs @ ahead_w)[:, None] - ahead_c) - passed)
        new_w = ahead_w - step * (inputs.T @ error.sum(axis=1) + penalty * ahead_w)
        new_c = np.sort(ahead_c + step * error.sum(axis=0))
        pace = k / (k + 3)
        ahead_w, ahead_c = new_w + pace * (new_w - weights), new_c + pace * (new_c - cuts)
        weights, cuts = new_w, new_c
    return QualityModel(grades, weights * scale, cuts + centre @ weights)


def fit_quality_model(rated: DataFrame, per_grade: int = PER_GRADE) -> QualityModel:
    """Learn from ``doc_id``, ``text`` and ``quality``; unrated rows are skipped."""
    known = sampled(rated.where("quality IS NOT NULL"), "quality", per_grade)
    rows = sorted(known.select("quality", shares_column("text", False).alias("shares")).collect())
    if not rows:
        return QualityModel(np.zeros(1), np.zeros(BUCKETS), np.zeros(0))
    return fit_ordinal(matrix([r["shares"] for r in rows]).astype(float), np.array([float(r["quality"]) for r in rows]))


def quality(text: Column | str, model: QualityModel, wanted: float) -> Column:
    """A struct ``(expected_grade, p_wanted)``: the mean grade, and the chance of ``wanted`` or better."""

    def graded(value: str | None) -> dict[str, float]:
        above = model.above(value)
        tail = np.concatenate(([1.0], above, [0.0]))[np.searchsorted(model.grades, wanted)]
        return {"expected_grade": float(model.grades[0] + above @ np.diff(model.grades)), "p_wanted": float(tail)}

    kind = pa.struct([("expected_grade", pa.float64()), ("p_wanted", pa.float64())])
    return of_each_text(graded, "struct<expected_grade:double,p_wanted:double>", kind)(text)


def grade_documents(
    docs: DataFrame, ratings: DataFrame, wanted: float = 1.0, least_chance: float = 0.5, per_grade: int = PER_GRADE
) -> DataFrame:
    """``(doc_id, expected_grade, p_wanted, selected)`` for every row of ``docs``.

    ``ratings`` has ``doc_id`` and ``quality``.  A document is selected when its chance of
    grade ``wanted`` or better is at least ``least_chance``.  NULL counts as an empty text.
    Repeated rows get equal results.  Without ratings, every text has grade 0.
    """
    known = ratings.where("quality IS NOT NULL").select("doc_id", "quality")
    chosen = sampled(known, "quality", per_grade)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = quality("text", fit_quality_model(texts, per_grade), wanted)
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id", "found.expected_grade", "found.p_wanted", (F.col("found.p_wanted") >= least_chance).alias("selected")
    )
