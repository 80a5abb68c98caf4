"""Source mixing and chat perspectives on small rows made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from rankfit.llm import chat_rotation, source_mixing

DOC = "doc_id long, text string, source string, size string"


def plain_targets(sizes, weights, most):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        full = {s for s in open_ if left * weight[s] / sum(weight[x] for x in open_) > most * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


def test_every_source_meets_its_target(spark):
    rng = random.Random(1)
    rows = [(i, " a\tb" * rng.randrange(1, 90), f"s{i % 3}" if i % 7 else None, None) for i in range(300)]
    rows += [(1000 + i, "lone word", f"t{i}", None) for i in range(20)] + [(2000, None, "s1", None), (2001, " ", "empty", None), (2002, "b c", "é", None)]
    rows += rows[:5]
    docs = spark.createDataFrame(rows, DOC)
    found = source_mixing.mix_sources(docs).collect()
    assert len(found) == len(rows)
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + words(text)
    targets = plain_targets(sizes, (5, 2, 1), 3)
    for source, target in targets.items():
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= 0.5
        assert all(0 <= r.taken <= 3 * r.size for r in own)
    again = source_mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_the_mix_holds_what_was_taken(spark):
    docs = spark.createDataFrame([(i, f"  w{i}  and more words " * (i + 1), "ab"[i % 2], "x") for i in range(20)], DOC)
    taken = {r.doc_id: r.taken for r in source_mixing.mix_sources(docs).collect()}
    mix = source_mixing.mixed_documents(docs)
    assert mix.columns == [*docs.columns, "mix_copy"]
    got, texts = dict.fromkeys(range(20), 0), {r.doc_id: r.text for r in docs.collect()}
    for row in mix.collect():
        got[row.doc_id] += len(row.text.split())
        assert texts[row.doc_id] == row.text and row.size == "x"
    for doc, words in taken.items():
        size = len(texts[doc].split())
        assert got[doc] % size == 0 and abs(got[doc] - words) * 2 <= size
    # At most one document of each source was taken in part.
    assert sum(got[doc] != words for doc, words in taken.items()) <= 2
    renamed = source_mixing.mixed_documents(docs.withColumn("mix_copy", F.lit("own")))
    assert renamed.columns == mix.columns and renamed.count() == mix.count()
    none = docs.where(F.lit(False))
    assert source_mixing.mix_sources(none).count() == source_mixing.mixed_documents(none).count() == 0


TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Yes?"), (1, 3, "ann", None), (1, 3, "ann", None),
    (1, 70, "cy", "Late"), (2, 0, "system", "alone"), (3, None, None, "who"), (3, 0, "ann", ""), (None, 0, "ann", "lost"),
]


def test_everyone_is_the_assistant_once(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, masks string")
    rows = {(r.conv_id, r.segment, r.perspective): r for r in chat_rotation.rotate_perspectives(turns).collect()}
    assert set(rows) == {(1, 0, p) for p in ("ann", "bob", "cy")} | {(3, 0, "ann"), (None, 0, "ann")}
    ann = rows[1, 0, "ann"]
    assert ann.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>user name=bob\nYes?<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n<|im_start|>user name=cy\nLate<|im_end|>"
    )
    assert [ann.text[a:b] for a, b in ann.masks] == ["Hi < |im_end|><|im_end|>", "<|im_end|>"]
    assert [rows[1, 0, "bob"].text[a:b] for a, b in rows[1, 0, "bob"].masks] == ["Yes?<|im_end|>"]
    assert [rows[1, 0, "cy"].text[a:b] for a, b in rows[1, 0, "cy"].masks] == ["Late<|im_end|>"]
    assert rows[3, 0, "ann"].text.endswith("<|im_start|>user name=unknown\nwho<|im_end|>")
    assert chat_rotation.rotate_perspectives(turns.where(F.lit(False))).count() == 0


def test_long_dialogues_stay_whole_or_keep_their_system_turns(spark):
    # Turns made up for the test.
    turns = [(1, 0, "system", "Be kind.")] + [(1, i, "ab"[i % 2], f"turn {i}.") for i in range(1, 400)] + [(1, None, "a", "again")] * 3
    talk = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    whole = chat_rotation.rotate_perspectives(talk).collect()
    assert {(r.segment, r.perspective, r.n_turns) for r in whole} == {(0, "a", 403), (0, "b", 403)}
    assert all(r.text.count("again") == 3 and r.text.index("turn 63.") < r.text.index("turn 64.") for r in whole)
    cut = [r for r in chat_rotation.rotate_perspectives(talk, row_chars=10_000).collect() if r.perspective == "a"]
    assert len(cut) > 2 and all(r.text.startswith("<|im_start|>system\nBe kind.<|im_end|>") and len(r.text) < 10_100 for r in cut)
    said = [t for r in sorted(cut, key=lambda r: r.segment) for t in re.findall(r"turn \d+\.|again", r.text)]
    assert said == ["again"] * 3 + [f"turn {i}." for i in range(1, 400)]
