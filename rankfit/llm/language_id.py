"""Language of a text, decided in two steps: the language family, then the language in it.

Both steps use linear support vector machines over hashed byte trigrams.  The first tells
each family from all others; within a family, one machine for each pair of languages votes,
since close relatives are easier to tell apart two at a time.  The machines are fitted on
a bounded sample (``per_language`` texts of each language); every text is then scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfit.llm.text_features import LETTERS, matrix, of_each_text, sampled, shares_column, trigram_scale, trigram_shares

PER_LANGUAGE = 400
UNKNOWN = "und"
# ISO 639-1 codes by family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
    "austronesian": "id jv mg ms tl",
}


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def fit_hinge(rows: np.ndarray, positive: np.ndarray, cost: float = 10.0, passes: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent."""
    signs, norms = np.where(positive, 1.0, -1.0), (rows**2).sum(axis=1)
    dual, weights, order = np.zeros(len(rows)), np.zeros(rows.shape[1]), np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            moved = np.clip(dual[i] - (signs[i] * (weights @ rows[i]) - 1) / norms[i], 0, cost)
            if moved != dual[i]:
                weights += (moved - dual[i]) * signs[i] * rows[i]
                dual[i] = moved
    return weights


@dataclass
class LanguageModel:
    """Languages by family, and the weights of each machine."""

    families: dict[str, list[str]]
    of_family: dict[str, np.ndarray] = field(default_factory=dict)
    of_pair: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a confidence from 0 to 1."""
        if not self.families or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        shares = np.append(trigram_shares(text.lower(), LETTERS), 1.0)
        margins = {name: float(w @ shares) for name, w in self.of_family.items()}
        family = max(self.families, key=lambda name: margins.get(name, 0.0))
        confidence = _logistic(margins.get(family, 9.0))
        wins = dict.fromkeys(self.families[family], 0.0)
        for pair in combinations(self.families[family], 2):
            margin = float(self.of_pair[pair] @ shares)
            for language, own in zip(pair, (margin, -margin)):
                wins[language] += (own > 0) + _logistic(own) / 1000
        language = max(wins, key=wins.get)
        rivals = [float(w @ shares) * (1 if a == language else -1) for (a, b), w in self.of_pair.items() if language in (a, b)]
        return language, confidence * _logistic(min(rivals, default=9.0))


def _logistic(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(3 * margin, -30, 30))))


def fit_language_model(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows that lack a text or language are skipped."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = sampled(known, "lang", per_language).select("lang", shares_column("text", True, LETTERS).alias("shares"))
    rows = sorted(sample.collect())
    languages = np.array([r["lang"] for r in rows])
    families: dict[str, list[str]] = {}
    for language in sorted(set(languages.tolist())):
        families.setdefault(family_of(language), []).append(language)
    model = LanguageModel(families)
    if len(set(languages.tolist())) < 2:
        return model
    shares = matrix([r["shares"] for r in rows]).astype(float)
    scale = np.append(trigram_scale(shares), 1.0)
    inputs = np.column_stack([shares, np.ones(len(shares))]) * scale
    if len(families) > 1:
        of = np.array([family_of(x) for x in languages])
        model.of_family = {name: fit_hinge(inputs, of == name) * scale for name in families}
    for members in families.values():
        for a, b in combinations(members, 2):
            here = (languages == a) | (languages == b)
            model.of_pair[a, b] = fit_hinge(inputs[here], languages[here] == a) * scale
    return model


def language(text: Column | str, model: LanguageModel) -> Column:
    """A struct ``(lang, score)`` for each text; ``und`` and 0 for NULL and texts without a letter."""
    names = ("lang", "score")
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
    return of_each_text(lambda t: dict(zip(names, model.predict(t))), "struct<lang:string,score:double>", kind)(text)


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``, learned from ``labelled``.

    Repeated rows get equal results.  With nothing to learn from, every language is ``und``.
    """
    found = language("text", fit_language_model(labelled, per_language))
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
