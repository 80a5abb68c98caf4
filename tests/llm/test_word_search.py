import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rankfit.llm import lexical_search as ls
from rankfit.llm import spelling_variants as sv

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
RUN = re.compile("[A-Za-zÀ-ÿ]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain_ranking(docs, items, top):
    counts = [(i, Counter(TERM.findall(lowered(t)))) for i, t in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    n_docs, length = len(counts), sum(n for _, _, n in counts)
    found = []
    for item, text in items:
        scores = []
        for doc, own, n in counts:
            m, score = 50 + (50 * n * n_docs) // length, 0
            for term in set(TERM.findall(lowered(text))) & set(own):
                holders = sum(term in c for _, c, _ in counts)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
                score += weight * ((10**9 * own[term]) // (1000 * own[term] + 20 * m))
            if score:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


# Invented words with very uneven frequencies, and texts with ties, repeats and odd characters.
def invented_texts(n, seed):
    rng = random.Random(seed)
    words = [f"{rng.choice('abcdé')}{k}" for k in range(80)]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(80)], k=rng.randint(1, 60))) for _ in range(n)]
    return texts + [None, "", "--- !", "A0 a0;É7\x7fé7", texts[0], texts[0], "a0 " * 5000]


@pytest.mark.parametrize("block_chars", [100, 10**6])
def test_ranking_equals_scoring_every_document(spark, block_chars, monkeypatch):
    monkeypatch.setattr(ls, "FIRST_SHARE", 0.2)
    docs = list(enumerate(invented_texts(300, 1)))
    items = [*enumerate(invented_texts(6, 2)[:-1]), (99, "nowhere")]
    clash = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, item_id string, n int")
    got = ls.rank_documents(clash, spark.createDataFrame(items, "item_id long, text string"), top=5, block_chars=block_chars)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, items, 5)


def test_ranking_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ls.rank_documents(none, items).isEmpty()
    assert ls.rank_documents(items.toDF("doc_id", "text"), items.limit(0)).isEmpty()


def test_terms_of_a_very_long_text_are_read_in_pieces(monkeypatch):
    monkeypatch.setattr(ls, "_PIECE", 10)
    text = "Word, é-x " * 50 + "y" * 30
    assert [t.decode() for part in ls.terms_of(text) for t in part] == TERM.findall(lowered(text))


def test_buckets_below_the_threshold_are_skipped():
    item = (np.array([0, 1]), np.array([3, 4]))
    search = ls.ItemSearch([item], np.array([1000]), np.array([9]), 2, top=1)
    short, long = (np.array([v]) for v in (7.0, 1000.0))
    search.add(np.array([1]), short, np.array([0, 1]), np.array([0]), np.array([7]))
    assert not list(search.results())
    search.add(np.array([2]), long, np.array([0, 1]), np.array([1]), np.array([1000]))
    assert [b.to_pylist() for b in search.results()] == [[{"item": 0, "doc_id": 2, "score": 4000}]]


def plain_variants(texts, least=5, ratio=5):
    counts = Counter(w for t in texts for w in RUN.findall(lowered(t)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= least}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    close = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(close[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= ratio * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w], root(w), n, len(close[w]), counts.get(form[w])) for w, n in counts.items())


def sorted_rows(frame):
    return sorted(map(tuple, frame.collect()), key=lambda r: r[0])


@pytest.mark.parametrize("key_rows", [2, 5000])
def test_variants_equal_comparing_all_words(spark, key_rows, monkeypatch):
    monkeypatch.setattr(sv, "KEY_ROWS", key_rows)
    rng = random.Random(5)
    words = {"".join(rng.choices("abß", k=rng.randint(5, 8))) for _ in range(150)} | {"aaaaaa", "aaaaaaa", "ababab"}
    # Made-up words; some are 30 times as frequent as others.
    texts = [" ".join([w.capitalize()] * rng.choice([4, 5, 6, 30, 150])) for w in sorted(words)] + [None, "", "short 12", "ÀÉab÷cd " * 7]
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, n int, word string")
    assert sorted_rows(sv.group_variants(docs)) == plain_variants(texts)


def test_forms_are_followed_to_the_last(spark):
    texts = ["garden " * 700, "gardn " * 2, "gardan " * 130, "gardans " * 25, "gbrdans " * 5]
    rows = {r["word"]: r for r in sv.group_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert set(rows) == {"garden", "gardan", "gardans", "gbrdans"}
    assert {r["root"] for r in rows.values()} == {"garden"}
    assert rows["gbrdans"]["form"] == "gardans" and rows["garden"]["form"] is None


def test_variants_of_an_empty_table(spark):
    assert sv.group_variants(spark.createDataFrame([], "text string")).isEmpty()


def test_words_of_a_very_long_text_are_counted_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(sv, "_PIECE", 1000)
    text = "Several wörter here; " * 20000
    counted = sv.count_words(spark.createDataFrame([(text,)], "text string"))
    assert sorted_rows(counted) == [("several", 20000), ("wörter", 20000)]


def test_pivots_are_the_cheapest_disjoint_pairs():
    rng = random.Random(3)
    for _ in range(200):
        places = sorted(rng.sample(range(12), 5))
        costs = [rng.randint(0, 9) for _ in places]
        chosen = sv.cheapest_disjoint(places, costs)
        cost = dict(zip(places, costs))
        assert chosen[1] - chosen[0] >= 2
        assert sum(cost[p] for p in chosen) == min(cost[a] + cost[b] for a in places for b in places if b - a >= 2)


def test_the_index_of_words_is_never_broadcast(spark):
    words = spark.sql("SELECT * FROM VALUES ('lantern', 9L), ('lanterm', 1L), ('harbour', 7L) AS words(word, n)")
    found = sv.near_words(words)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Only the few crowded keys may be broadcast, in left joins.
    assert "SortMergeJoin [pair" in plan
    assert not [line for line in plan.splitlines() if "BroadcastHashJoin [pair" in line and "Inner" in line]
    assert {tuple(r) for r in found.collect()} == {("lantern", "lanterm", 1), ("lanterm", "lantern", 9)}


def test_words_meet_only_if_they_share_one_side_of_a_pair(spark):
    places = spark.createDataFrame([("marble", 2), ("garble", 2), ("marbles", 2), ("carbon", 2)], "word string, place int")
    kept = {}
    for word, part in places.selectExpr("word", sv._PAIR_SIDES).collect():
        kept.setdefault(word, set()).add(part)
    assert kept["marble"] == {"marb*", "*rble"}
    assert kept["marble"] & kept["garble"] == {"*rble"} and kept["marble"] & kept["marbles"] == {"marb*"}
    # Both have "rb" in the same place, but more than one edit lies between them.
    assert not kept["marble"] & kept["carbon"]
