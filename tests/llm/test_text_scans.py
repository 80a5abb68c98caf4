"""Licences, benchmark passages and page texts against plain Python on small rows."""

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rankfit.llm import decontamination, html_extraction, license_scan

PLACES = "filter(findings, f -> f.base)"
LICENSES = [
    "Under the MIT License, mit-license MIT license!", "GNU Lesser General Public License v3", "Apache\tLicense, Version 2.0", None, "",
    "permit license", "mit licensed", "ümit license mit  license", "Licensed under the GNU GPL v3", "x " * 30000 + "apache license",
]


def test_base_phrases_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(LICENSES)], "doc_id long, text string, findings string")
    rows = license_scan.scan_licenses(docs).selectExpr("*", f"transform({PLACES}, f -> f.word) AS at").collect()
    assert len(rows) == len(LICENSES)
    for row in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in LICENSES[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        phrases = {tuple(p.split()): label for p, label in license_scan.BASE_PHRASES.items()}
        hits = [(i, label) for i in range(len(words)) for p, label in phrases.items() if tuple(words[i : i + len(p)]) == p]
        assert (row.n_words, sorted(row.at), row.base_labels) == (len(words), sorted(i for i, _ in hits), ",".join(sorted({x for _, x in hits})))
        assert 0 <= row.score <= 1


def test_longer_and_better_rules_win(spark):
    docs = spark.createDataFrame([(1, "released under the GNU Lesser General Public License"), (2, "SPDX-License-Identifier: MIT"), (3, "CC BY-NC-SA 4.0 license")], "doc_id long, text string")
    labels = {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()}
    assert labels == {1: "gpl,lgpl", 2: "mit", 3: "cc-by-nc-sa"}
    assert license_scan.scan_licenses(docs.where(F.lit(False))).count() == 0


def sentence(pattern, choice):
    """The words of a rule's pattern: optional ones left out, of others the ``choice``-th or the last."""
    pattern = pattern.removeprefix("(?<![^ ])").removesuffix(license_scan.NOT_BEFORE).removesuffix("(?![^ ])")
    pick = lambda m: "" if m[2] else (options := m[1].split("|"))[min(choice, len(options) - 1)]
    while "(?:" in pattern:
        pattern = re.sub(r"\(\?:([^()]*)\)([?*]?)", pick, pattern)
    return re.sub(r"\[(.)[^]]*\]", r"\1", re.sub(r"(?:\[[^]]*\]|.)\?", "", pattern.replace("\\w+", "x")))


def test_every_rule_finds_a_text_that_holds_its_sentence_only(spark):
    texts = sorted({(sentence(r["pattern"], k), r["label"]) for r in license_scan.rules() for k in range(6)})
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    # A rule may give way to a better one, but its place is found.
    places = docs.select("doc_id", license_scan.rule_places(license_scan.word_row("text")).alias("p")).selectExpr("doc_id", "p.label AS labels")
    assert [texts[r.doc_id] for r in places.collect() if texts[r.doc_id][1] not in r.labels] == []


def test_notices_without_the_word_license(spark):
    notices = {
        "This project is released under Apache 2.0": "apache-2.0", "distributed under the MIT": "mit", "available under BSD 3-clause": "bsd-3-clause",
        "All rights reserved": "proprietary", "proprietary and confidential": "proprietary", "You just do what the heck you want to.": "wtfpl",
    }
    docs = spark.createDataFrame([(text, text) for text in notices], "doc_id string, text string")
    rows = license_scan.scan_licenses(docs).collect()
    assert {r.doc_id: r.labels for r in rows} == notices and all(r.score > 0 for r in rows)


def similarity(a, b):
    a, b = (Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in (a, b))
    return (a & b).total() / (a | b).total()


def test_passages_equal_all_windows(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    items = [(i, [rng.choice(words) for _ in range(rng.randrange(12, 60))]) for i in range(30)]
    docs = []
    for i in range(60):
        text = [rng.choice(words) for _ in range(rng.randrange(0, 200))]
        passage = list(items[i % 30][1])
        for _ in range(i % 4):
            passage[rng.choice((0, -1, len(passage) // 2))] = "other"
        docs.append((i, text + passage + text[:7] if i % 3 else text))
    texts = [(i, ", ".join(w).upper()) for i, w in docs] + [(100, None), (101, "")]
    found = decontamination.find_passages(
        spark.createDataFrame([(*r, 1) for r in texts], "doc_id long, text string, item_id int"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(90, None), (91, ""), (None, "w1 w2")], "item_id long, text string"),
        block_chars=2000,
    )
    rows = found.collect()
    expected = {
        (i, j) for i, text in docs for j, item in items
        if any(similarity(text[k : k + len(item)], item) >= 0.8 for k in range(max(1, len(text) - len(item) + 1)) if len(text) > 4)
    }
    assert {(r.doc_id, r.item_id) for r in rows} == expected
    for r in rows:
        window = dict(docs)[r.doc_id][r.first_word : r.first_word + r.n_words]
        assert similarity(window, dict(items)[r.item_id]) == pytest.approx(r.similarity)


def test_every_occurrence_and_short_items(spark):
    benchmark = spark.createDataFrame([(1, "one two three four five six seven"), (2, "tiny item"), (2, "tiny item")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "one two three four five six seven! " * 3), (2, "a Tiny, item."), (3, "clean")], "doc_id long, text string")
    rows = sorted(tuple(r)[:4] for r in decontamination.find_passages(docs, benchmark).collect())
    assert rows == [(1, 1, 0, 7), (1, 1, 7, 7), (1, 1, 14, 7), (2, 2, 1, 2)]
    assert decontamination.drop_contaminated(docs, benchmark).select("doc_id").collect() == [(3,)]
    assert decontamination.drop_contaminated(docs, benchmark.where(F.lit(False))).count() == 3


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/x">menu</a></ul></nav><div class="ad">Buy</div>
<article><header><h1>Head &amp; <b>line</b></h1></header><p>First&nbsp;&eacute;  part<br>goes on<p>Second <i>p</i>art &lt;p&gt;
<form><input> search</form><div class="comments"><p>Nice!</div><ul><li>a<li>b</ul></article><aside>Side</aside><footer>&copy;</footer></body></html>"""


def test_article_without_what_surrounds_it():
    assert html_extraction.main_text(PAGE) == "Head & line\nFirst é part goes on\nSecond part <p>\na\nb"


@pytest.mark.parametrize("page,text", [(None, ""), ("", ""), ("just text", "just text"), ("<p>open <b>end", "open end"), ("a < b <!-- x", "a < b"), ("<script>x", ""), ("<p>" * 3000 + "deep", "deep"), ("<body class='has-sidebar'><p>kept<div class=sidebar>gone", "kept")])
def test_odd_pages(page, text):
    assert html_extraction.main_text(page) == text


@pytest.mark.parametrize("page,text", [
    ("<html><head><title>T</title><body><p>Story</p></html>", "Story"),
    ("<head><title>T</title>Story", "Story"),
    ("<body><form action=/x><div><article><p>Story</p></article><select><option>1</select></div></form>", "Story"),
    ("<body><form><p>A long story without an article</p></form><form>Search</form>", "A long story without an article"),
    ("<div><p>" + "A long story. " * 9 + "</p></div><article>Teaser</article>", "A long story. " * 8 + "A long story.\nTeaser"),
    ("<article><p class='share price'>Up</p><section id=social-history>Old</section><div class='related-work'>New</div></article>", "Up\nOld\nNew"),
    ("<article>Story<div class=share><a href=1>Post</a> <a href=2>Mail</a></div></article>", "Story"),
    ("<div class=\"a\"\">Story</div>", "Story"),
    ("<div class=links><a>One</a> <a>Two</a> <a>Three</a></div><p>This page has a story that is longer.</p>", "This page has a story that is longer."),
])
def test_no_story_is_lost(page, text):
    assert html_extraction.main_text(page) == text


@pytest.mark.parametrize("page", ["<div class=ad-x>" * 100_000 + "deep", "<a " * 100_000, "<a href='" * 50_000 + ">", "<b x=" * 100_000])
def test_broken_and_deep_pages_take_little_time(page):
    start = time.perf_counter()
    html_extraction.page_branches(page)
    html_extraction.main_text(page)
    assert time.perf_counter() - start < 20


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article><p>Long story</p></article><div class=sidebar>Side</div></div>",
    "<article class='post category-social comments-open'><p>Long story</p><div class=share>Tell all</div></article>",
    "<main><div class='search-page'><article>Long story</article></div><div id=comments><article>Nice!</article></div></main>",
    "<div class='social-site'><p>Long story</p></div><div class=ad>Buy</div>",
    "<article><div class='notice-text'>Long story</div><div class=ad>Buy</div></article>",
])
def test_class_names_of_wrappers_remove_no_article(page):
    assert html_extraction.main_text(page) == "Long story"


def test_branches_that_a_site_repeats_are_removed(spark):
    page = lambda i: f"<div class='zone'>Call us now</div><div class='story'><p>Story {i}</p><p>Its end {i * 7}</p></div>"
    rows = [(i, f"https://Site.example/{i}", page(i), 0) for i in range(12)] + [(50, "https://one.example/", page(1), 0), (51, None, page(2), 0), (52, "https://site.example/x", None, 0)]
    rows += [(100 + i, f"https://copy.example/{i}", page(3), 0) for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    texts = {r.page_id: r.text for r in html_extraction.extract_main_text(pages).collect()}
    assert texts[3] == "Story 3\nIts end 21" and texts[52] == ""
    assert texts[50].startswith("Call us now\nStory 1") and texts[51].startswith("Call us now") and texts[105].endswith("Story 3\nIts end 21")
    assert html_extraction.extract_main_text(pages.where(F.lit(False))).count() == 0


def test_one_changed_word_hides_no_item():
    rng = random.Random(9)
    items = [(i, [f"w{rng.randrange(3000)}" for _ in range(50)]) for i in range(300)]
    index = decontamination.BenchmarkIndex([(i, " ".join(w)) for i, w in items])
    for i, words in items:
        words[rng.randrange(50)] = "changed"
        assert i in {m[0] for m in index.find(" ".join(words))}


def test_ordinary_words_are_no_licences(spark):
    # Sentences made up for this test.
    harmless = ["The album was released under Ruby Records", "Tickets are available under PHP 500", "See the python license plate", "She has artistic license"]
    named = {"Released under the PHP License": "php", "Artistic License 2.0": "artistic", "licensed under the Boost Software License": "boost"}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*harmless, *named])], "doc_id long, text string")
    labels = {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()}
    assert [labels[i] for i in range(len(labels))] == [""] * len(harmless) + list(named.values())
