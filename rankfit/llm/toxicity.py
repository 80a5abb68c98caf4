"""Toxicity of texts by a weighted grammar over clauses.

Every word of a clause is one symbol: an insult, a verb that threatens or harms, a person, an
owner ("your"), the speaker, a negation, a word that reports what others say, or none of these.
Small finite-state transducers read the symbols, one for each kind that stays in force for some
words; composed, they are one transducer whose transitions have weights.  Insults emit their
weight, verbs emit theirs once a person follows, and what is in force raises or lowers it.  So
"you are an idiot" counts more than "idiot", "hang your coat" threatens nobody, and "not an idiot"
or "they called it trash" count less.  A text is judged by its heaviest clause, so that mild ones
do not add up in a long text.

The insults of the list below are a start.  Others, in any language, are learned from
labelled texts: words or beginnings of words that toxic texts have and clean ones lack.
They are chosen one after another, each for the toxic texts that those before do not
explain, so that the other words of an often copied toxic text do not become insults.
Learning uses a bounded sample (``per_label`` texts of each label); every text is scored
whole.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfit.llm.text_features import of_each_text, sampled
from rankfit.session import checkpointed

PER_LABEL = 2500
# Most learned candidates that are weighed against each other.
MOST_TERMS = 3000

INSULT, THREAT, HARM, PERSON, OWNER, SPEAKER, NEGATION, REPORT = "insult", "threat", "harm", "person", "owner", "speaker", "negation", "report"
WORDS = {
    INSULT: "idiot idiots moron morons stupid loser losers scum trash garbage pathetic worthless disgusting clown "
    "imbecile dumbass bastard bastards bitch asshole vermin filth retard subhuman",
    THREAT: "kill stab shoot strangle destroy hate",
    HARM: "hurt punch beat burn hang",
    PERSON: "you yourself him her them u",
    OWNER: "your yours he his she they their these those ur",
    SPEAKER: "i",
    # Contractions end in a word of their own: won't, can't.
    NEGATION: "not never nobody nothing neither nor cannot t",
    REPORT: "said says say wrote writes called calls quoted reported claimed alleged according told",
}
SEED_WEIGHT = 3.0
# What a verb weighs once it is aimed at a person.
AIMED = {THREAT: 3.0, HARM: 1.2}
# How many words a symbol stays in force, and what it does to weights meanwhile.
REACH = {THREAT: 4, HARM: 4, PERSON: 5, OWNER: 5, SPEAKER: 5, NEGATION: 3, REPORT: 12}
INSULT_GAIN = {PERSON: 1.5, OWNER: 1.5, NEGATION: 0.3, REPORT: 0.5}
VERB_GAIN = {SPEAKER: 2.0, NEGATION: 0.3, REPORT: 0.5}

_LETTER = r"[^\W\d_]"
_WORD = re.compile(f"{_LETTER}+")
_CLAUSE_END = re.compile(r"[.!?;:\n]+")
_STEMS = range(3, 9)
_REMEMBERED = 300_000


@dataclass(frozen=True)
class Transducer:
    """States 0 to ``reach``: how many words its kind is still in force.

    ``table[state][symbol]`` is the next state; symbols without an entry lead one state down.
    """

    kind: str
    reach: int

    @property
    def table(self) -> list[dict[str, int]]:
        # A verb is spent once it has met a person.
        spent = {PERSON: 0} if self.kind in AIMED else {}
        return [{self.kind: self.reach} | spent for _ in range(self.reach + 1)]


class Composition:
    """All transducers read together; its states are the tuples of theirs, made when first reached."""

    def __init__(self, parts: list[Transducer]):
        self.kinds, self.tables = [p.kind for p in parts], [p.table for p in parts]
        self.start = (0,) * len(parts)
        self._known: dict[tuple, tuple[tuple[int, ...], float, float]] = {}

    def step(self, state: tuple[int, ...], symbol: str | None) -> tuple[tuple[int, ...], float, float]:
        """The next state, what the symbol's own weight is multiplied with, and what is emitted besides."""
        found = self._known.get((state, symbol))
        if found is None:
            after = tuple(table[s].get(symbol, max(0, s - 1)) for s, table in zip(state, self.tables))
            force = [kind for s, kind in zip(state, self.kinds) if s]
            # Several words for the one aimed at count once.
            gain = prod(INSULT_GAIN.get(kind, 1.0) for kind in force if kind != OWNER or PERSON not in force)
            aimed = max((AIMED.get(kind, 0.0) for kind in force), default=0.0) * prod(VERB_GAIN.get(kind, 1.0) for kind in force)
            found = self._known[state, symbol] = (after, gain if symbol == INSULT else 0.0, aimed if symbol == PERSON else 0.0)
        return found


_GRAMMAR = Composition([Transducer(kind, reach) for kind, reach in REACH.items()])


def clause_weight(symbols: list[tuple[str | None, float]]) -> float:
    """What the composed transducer emits for a clause, given the symbol and weight of each word."""
    total, state = 0.0, _GRAMMAR.start
    for kind, weight in symbols:
        state, gain, emitted = _GRAMMAR.step(state, kind)
        total += gain * weight + emitted
    return total


@dataclass
class ToxicityGrammar:
    """``learned`` maps words, and beginnings of words with a final ``*``, to weights.

    A text whose heaviest clause weighs ``cut`` has score 0.5.
    """

    learned: dict[str, float] = field(default_factory=dict)
    cut: float = SEED_WEIGHT
    _known: dict[str, tuple[str | None, float]] = field(default_factory=dict, repr=False)

    def symbol(self, word: str) -> tuple[str | None, float]:
        found = self._known.get(word)
        if found is None:
            if len(self._known) > _REMEMBERED:
                self._known.clear()
            weight = max([self.learned.get(word, 0.0), *(self.learned.get(f"{word[:k]}*", 0.0) for k in _STEMS if k < len(word))])
            kind = INSULT if weight else next((k for k, words in _SEEDS.items() if word in words), None)
            found = self._known[word] = (kind, weight or SEED_WEIGHT)
        return found

    @cached_property
    def _candidates(self) -> re.Pattern:
        """Finds the words that may be insults or verbs; grouped by first letter, most others are passed quickly."""
        terms = sorted({*self.learned, *_SEEDS[INSULT], *(w for kind in AIMED for w in _SEEDS[kind])})
        rest = lambda term: re.escape(term[1:-1]) + f"{_LETTER}+" if term.endswith("*") else re.escape(term[1:]) + f"(?!{_LETTER})"
        groups = (f"{re.escape(first)}(?:{'|'.join(map(rest, same))})" for first, same in groupby(terms, lambda term: term[:1]))
        return re.compile(f"(?<!{_LETTER})(?:{'|'.join(groups)})")

    def weight(self, text: str | None) -> float:
        """What the heaviest clause of a text weighs."""
        lowered = (text or "").lower()
        # Few texts have such a word, so the others' words are not looked at one by one.
        telling = [w for w in set(self._candidates.findall(lowered)) if self.symbol(w)[0] in (INSULT, *AIMED)]
        if not telling:
            return 0.0
        clauses = (c for c in _CLAUSE_END.split(lowered) if any(w in c for w in telling))
        return max((clause_weight([self.symbol(w) for w in _WORD.findall(c)]) for c in clauses), default=0.0)

    def score(self, text: str | None) -> float:
        weight = self.weight(text)
        return weight / (weight + self.cut)


_SEEDS = {kind: frozenset(words.split()) for kind, words in WORDS.items()}


def _telling_terms(sample: DataFrame, toxic: float, clean: float) -> DataFrame:
    """``(doc_id, toxic, terms)``: the telling terms of each text that has any.

    ``toxic`` and ``clean`` count the texts of ``sample`` with either label.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    terms = F.flatten(
        F.transform(
            words,
            lambda w: F.concat(
                F.array(w),
                *[F.when(F.length(w) > k, F.array(F.concat(F.substring(w, 1, k), F.lit("*")))).otherwise(F.array().cast("array<string>")) for k in _STEMS],
            ),
        )
    )
    having = sample.select("doc_id", "toxic", F.explode(F.array_distinct(terms)).alias("term")).where("term <> ''")
    counts = having.groupBy("term").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    a, b, n = F.col("a"), F.col("b"), F.col("a") + F.col("b")
    part = lambda seen, share: F.when(seen > 0, seen * F.log(seen / (n * share))).otherwise(0.0)
    surprise = 2 * (part(a, toxic / (toxic + clean)) + part(b, clean / (toxic + clean)))
    share_a, share_b = (a + 0.5) / (toxic + 1), (b + 0.5) / (clean + 1)
    telling = counts.where((surprise > 15) & (a / toxic > 9 * b / clean)).select(
        "term", F.least(F.log(share_a / share_b), F.lit(6.0)).alias("weight"), surprise.alias("surprise")
    )
    best = F.broadcast(telling.orderBy(F.desc("surprise"), "term").limit(MOST_TERMS))
    return having.join(best, "term").groupBy("doc_id", "toxic").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))


def _related(a: str, b: str) -> bool:
    a, b = a.rstrip("*"), b.rstrip("*")
    return a.startswith(b) or b.startswith(a)


def choose_terms(texts: list[tuple[int, list[tuple[str, float]]]], least: int = 4, cover: int = 2) -> dict[str, float]:
    """Terms, each chosen for the toxic texts that fewer than ``cover`` terms before it explain."""
    weights, where = {}, defaultdict(list)
    open_texts = {i: cover for i, (toxic, _) in enumerate(texts) if toxic}
    for i, (toxic, terms) in enumerate(texts):
        for term, weight in terms:
            weights[term] = weight
            if toxic:
                where[term].append(i)
    gains, chosen = Counter({t: len(at) for t, at in where.items()}), {}
    while gains:
        term = max(gains, key=lambda t: (gains[t] * weights[t] ** 2, len(t), t))
        if gains[term] < least:
            break
        chosen[term] = weights[term]
        for i in where[term]:
            open_texts[i] -= 1
            if open_texts[i] == 0:
                for other, _ in texts[i][1]:
                    if other in gains:
                        gains[other] -= 1
        for other in [t for t in gains if _related(t, term)]:
            del gains[other]
    return chosen


def _best_cut(weights: np.ndarray, toxic: np.ndarray) -> float:
    """The weight between two texts that parts toxic from clean ones best, each label counting alike."""
    order = np.argsort(weights, kind="stable")
    weights, toxic = weights[order], toxic[order]
    missed = np.cumsum(toxic) / max(1, toxic.sum()) + np.cumsum(~toxic[::-1])[::-1] / max(1, (~toxic).sum()) - (~toxic) / max(1, (~toxic).sum())
    usable = np.flatnonzero(np.diff(weights) > 0)
    if not len(usable) or toxic.all() or not toxic.any():
        return SEED_WEIGHT
    best = usable[np.argmin(missed[usable])]
    return float((weights[best] + weights[best + 1]) / 2)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> ToxicityGrammar:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Without texts of both labels, the grammar knows only its own list.
    """
    known = sampled(labels.where("toxic IN (0, 1)").select("doc_id", "toxic"), "toxic", per_label)
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(known), "doc_id")
    sample = checkpointed(texts)
    toxic, clean = sample.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not toxic or not clean:
        return ToxicityGrammar()
    telling = _telling_terms(sample, float(toxic), float(clean)).orderBy("doc_id").collect()
    rows = [(r["toxic"], [tuple(t) for t in sorted(r["terms"])]) for r in telling]
    grammar = ToxicityGrammar(choose_terms(rows))
    weighed = sample.select("toxic", of_each_text(grammar.weight, "double", pa.float64())("text").alias("weight")).toPandas()
    grammar.cut = _best_cut(weighed["weight"].to_numpy(float), weighed["toxic"].to_numpy() == 1)
    return grammar


def toxicity(text: Column | str, grammar: ToxicityGrammar) -> Column:
    """Toxicity of a text column from 0 to 1; NULL and empty texts have 0."""
    return of_each_text(grammar.score, "double", pa.float64())(text)


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs``, repeated rows included.

    The grammar is learned from the documents of ``labelled`` that have a row in ``labels``;
    without both labels, it knows only its own list.  ``predicted`` is 1 from a score of 0.5.
    """
    scored = docs.select("doc_id", toxicity("text", fit_toxicity(labelled, labels, per_label)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
