"""Language, quality and toxicity: held-out accuracy on small texts made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankfit.llm import language_id, quality, toxicity

SYLLABLES = {"en": "the ing th wh ou ea", "de": "sch ung ei ich ver z", "fr": "eau oui ez que aux é", "es": "ción ll ñ os ar ía"}


def made_up_text(rng, language, words=40):
    parts = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(words)).capitalize() + "."


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, found string")


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, made_up_text(rng, x := "en de fr es".split()[i % 4]), x, None, "x") for i in range(240)]
    odd = [(1000, None, "en", None, None), (1001, "", "en", None, None), (1002, "12 !? ½", "en", None, None), (1003, rows[0][1], None, None, None)]
    docs = documents(spark, rows + odd)
    found = {r.doc_id: r for r in language_id.identify_languages(docs, docs.where("doc_id % 3 <> 1")).collect()}
    assert all(found[i].lang_pred == x for i, _, x, _, _ in rows)
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_one_language_or_none(spark):
    docs = documents(spark, [(1, "only one", "en", None, None), (2, "other", None, None, None)])
    assert {r.lang_pred for r in language_id.identify_languages(docs, docs).collect()} == {"en"}
    assert {r.lang_pred for r in language_id.identify_languages(docs, docs.where("lang = 'xx'")).collect()} == {"und"}
    assert language_id.identify_languages(docs.where(F.lit(False)), docs).count() == 0


def test_ordered_grades():
    rng = np.random.default_rng(2)
    level = rng.integers(0, 4, 800)
    shares = np.abs(rng.normal(size=(800, 30))) + np.eye(30)[0] * level[:, None] * 4
    shares /= shares.sum(axis=1, keepdims=True)
    model = quality.fit_ordinal(shares, np.array([0.0, 1.0, 3.0, 7.0])[level], steps=2000)
    assert model.grades.tolist() == [0, 1, 3, 7]
    assert (np.diff(model.thresholds) > 0).all()
    expected = (1 / (1 + np.exp(model.thresholds - (shares @ model.weights)[:, None]))) @ np.diff(model.grades)
    assert np.corrcoef(expected, level)[0, 1] > 0.9


def test_quality_of_unseen_texts(spark):
    rng = random.Random(3)
    text = lambda i: made_up_text(rng, "en") if i % 2 else made_up_text(rng, "en").replace(" ", " | ").upper()
    docs = documents(spark, [(i, text(i), None, "clash", "clash") for i in range(200)] + [(900, None, None, None, None), (901, "", None, None, None)])
    labels = docs.where("doc_id < 120").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    found = {r.doc_id: r for r in quality.grade_documents(docs, labels).collect()}
    assert len(found) == 202
    assert all(found[i].selected == bool(i % 2) for i in range(120, 200))
    assert found[900].expected_grade == found[901].expected_grade
    unrated = quality.grade_documents(docs, labels.where(F.lit(False))).agg(F.max("expected_grade"), F.count("*")).first()
    assert tuple(unrated) == (0.0, 202)


def weight(sentence):
    return toxicity.ToxicityGrammar().weight(sentence)


def test_grammar_weighs_clauses():
    # Insults and threats made up for the test.
    plain = weight("What an idiot.")
    assert weight("you idiot") > plain > weight("he reported an idiot") > 0
    assert plain > weight("that is not an idiot") > 0
    assert weight("we will hurt you") > 0 == weight("it does hurt. you know") == weight("a fine day") == weight(None)


def test_mild_clauses_do_not_add_up():
    # A text made up for the test.
    grammar = toxicity.ToxicityGrammar()
    mild = "That is not an idiot. The day was fine. "
    assert grammar.score(mild * 50) == grammar.score(mild) < 0.5 <= grammar.score(mild * 50 + "You idiot.")


def test_insults_are_learned_from_labels(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        words = made_up_text(rng, ["en", "fr"][i % 2], 60).split()
        if i % 4 < 2:
            words[5:5] = rng.choices(["grobnik", "zumpfel", "vrakoo", "vrakest"], k=3)
        rows.append((i, " ".join(words), None, None, None))
    copied = "quarrels about nothing else but wonderful weather grobnik zumpfel"
    rows += [(1000 + i, copied, None, None, None) for i in range(60)] + [(2000, "quarrels about wonderful weather", None, None, None)]
    docs = documents(spark, rows)
    truth = F.when(F.col("doc_id") >= 1000, 1).otherwise((F.col("doc_id") % 4 < 2).cast("int"))
    labels = docs.where("doc_id < 300 OR doc_id BETWEEN 1000 AND 1999").select("doc_id", truth.alias("toxic"))
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, docs, labels).collect()}
    assert all(found[i].predicted == int(i % 4 < 2) for i in range(300, 400))
    assert found[2000].predicted == 0


@pytest.mark.parametrize("labels", ["toxic int", "extra string, toxic int"])
def test_toxicity_without_labels_or_texts(spark, labels):
    none = spark.createDataFrame([], f"doc_id long, {labels}")
    docs = documents(spark, [(1, None, None, None, None), (2, "", None, None, None), (3, "you idiot, you moron", None, None, None), (3, "you idiot, you moron", None, None, None)])
    rows = sorted(tuple(r) for r in toxicity.score_toxicity(docs, docs, none).collect())
    assert [r[2] for r in rows] == [0, 0, 1, 1] and rows[2] == rows[3]
    assert toxicity.score_toxicity(docs.where(F.lit(False)), docs, none).count() == 0


def plain_weight(symbols):
    """A clause's weight from the distances between its words, by the grammar's own tables."""

    def in_force(at, kind):
        back = [k for k in range(max(0, at - toxicity.REACH[kind]), at) if symbols[k][0] == kind]
        return bool(back) and not (kind in toxicity.AIMED and any(s == toxicity.PERSON for s, _ in symbols[back[-1] + 1 : at]))

    total = 0.0
    for at, (kind, weight) in enumerate(symbols):
        force = {k for k in toxicity.REACH if in_force(at, k)}
        if kind == toxicity.INSULT:
            counted = force - {toxicity.OWNER} if toxicity.PERSON in force else force
            total += weight * math.prod(toxicity.INSULT_GAIN.get(k, 1) for k in counted)
        if kind == toxicity.PERSON and force & set(toxicity.AIMED):
            total += max(toxicity.AIMED.get(k, 0) for k in force) * math.prod(toxicity.VERB_GAIN.get(k, 1) for k in force)
    return total


def test_composed_transducers_equal_a_plain_walk():
    rng = random.Random(8)
    kinds = [toxicity.INSULT, *toxicity.REACH, None, None, None]
    for _ in range(3000):
        symbols = [(rng.choice(kinds), 3.0) for _ in range(rng.randint(0, 16))]
        assert toxicity.clause_weight(symbols) == pytest.approx(plain_weight(symbols))


# Sentences made up for this test.
@pytest.mark.parametrize("text,toxic", [
    ("Hang your coat by the door.", False), ("The frost will hurt them.", False), ("They beat them three to one.", False),
    ("She won't hurt you.", False), ("You are garbage.", True), ("I hate you and I hope you die.", True), ("I will kill you", True),
])
@pytest.mark.parametrize("cut", [2.0, 3.0])
def test_verbs_threaten_only_persons(text, toxic, cut):
    assert (toxicity.ToxicityGrammar(cut=cut).score(text) >= 0.5) == toxic


def test_only_words_that_may_be_insults_are_looked_up():
    # Made-up words; "gribb*" stands for all longer words that begin so.
    grammar = toxicity.ToxicityGrammar({"gribb*": 2.0, "blarg": 4.0, "blargs": 5.0})
    assert grammar.weight("The hats hang, whatever the 7th gribb_ said.") == grammar.weight(None) == 0
    clean = toxicity.ToxicityGrammar({"gribb*": 2.0})
    assert clean.weight("Gribb blargs, whatever unkillable hats") == 0 and not clean._known
    assert [grammar.weight(t) for t in ("GRIBBLE", "x_gribbs9", "blarg", "Blargs!", "blargsy", "éblarg")] == [2, 2, 4, 5, 0, 0]
