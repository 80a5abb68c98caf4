"""Spelling variants of words: which rare words are one edit away from a much more common one.

Words one inserted, deleted or replaced letter apart are found through pivotal grams.  Each
word has two disjoint letter pairs as its pivots, chosen for being rare.  A single edit can't
touch both, so the near word still has one of them, in the same place or one letter further.
Only the rarest pairs of the near word, its prefix, have to be looked up for that: whichever
of two words has the more common end of its prefix finds a pivot of the other one in it.  The edit
is either behind that pair or before it, so that the words also share all letters up to the pair or
all from the pair on.  Pivots and prefixes meet in an equality join on these letters, and the edit
distance decides.

Keys that very many words share are split, so that no task gets a large part of the words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfit.operators.skew import join_unique
from rankfit.session import bounded_broadcast, checkpointed, work_path

LETTER = r"A-Za-zÀ-ÿ"
# One edit changes at most two neighbouring pairs, so of three one is left, and of two disjoint ones, too.
_PIVOTS, _PREFIX = 2, 3
# Pivots of one key that a task compares with others at a time.
KEY_ROWS = 5000
_PIECE = 1 << 20
# Distinct words that a task counts before it passes them on.
_HELD = 1 << 18

# The sides of a letter pair at `place`, with the pair: an edit elsewhere in the word leaves one of them alone.
_PAIR_SIDES = "explode(array(concat(left(word, place + 2), '*'), concat('*', substring(word, place + 1))))"


def _lowered(text: str) -> str:
    """The text with A-Z in lower case, and no other letter."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``(word, n)``: how often each word occurs in all texts; short and rare words are left out."""
    run, other = re.compile(f"[{LETTER}]{{{min_letters},}}"), re.compile(f"[^{LETTER}]")

    def passed_on(counts: Counter) -> pa.RecordBatch:
        batch = pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return batch

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch["text"]:
                text, at = _lowered(value.as_py() or ""), 0
                while at < len(text):
                    # Pieces end between words, so that a very long text needs little memory.
                    end = other.search(text, at + _PIECE)
                    end = end.start() if end else len(text)
                    counts.update(run.findall(text, at, end))
                    at = end
                    if len(counts) > _HELD:
                        yield passed_on(counts)
        yield passed_on(counts)

    parts = docs.select("text").mapInArrow(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def cheapest_disjoint(places: list[int], costs: list[int], count: int = _PIVOTS) -> list[int]:
    """Places of ``count`` letter pairs that don't overlap and have the least total cost.

    ``places`` ascend; ``best[i][k]`` is the cheapest choice of k among the first i.
    """
    best: list[list] = [[(0, [])] + [None] * count]
    for i, (place, cost) in enumerate(zip(places, costs)):
        apart = next((j for j in range(i, 0, -1) if places[j - 1] <= place - 2), 0)
        row = list(best[i])
        for k in range(1, count + 1):
            if best[apart][k - 1] is not None:
                with_this = (best[apart][k - 1][0] + cost, best[apart][k - 1][1] + [place])
                row[k] = min(row[k], with_this) if row[k] else with_this
        best.append(row)
    return best[-1][count][1]


def signature(word: str, order: dict[str, int]) -> dict:
    """Prefix and pivots of a word: places of its rarest letter pairs, and where the prefix ends.

    ``order`` numbers all pairs from rare to common.  Further places of the prefix's last pair
    belong to it as well.
    """
    ranks = [order[word[i : i + 2]] for i in range(len(word) - 1)]
    last = sorted(ranks)[:_PREFIX][-1]
    prefix = [i for i, rank in enumerate(ranks) if rank <= last]
    return {"last": last, "prefix": prefix, "pivots": cheapest_disjoint(prefix, [ranks[i] for i in prefix])}


def near_words(words: DataFrame) -> DataFrame:
    """``(word, other, other_n)`` for all words of ``(word, n)`` that are one edit apart, both ways round.

    Words are distinct and have four letters or more.
    """
    pairs = F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")
    # There are no more pairs than the square of the number of letters.
    counts = words.select(F.explode(pairs).alias("pair")).groupBy("pair").count().collect()
    order = {r["pair"]: i for i, r in enumerate(sorted(counts, key=lambda r: (r["count"], r["pair"])))}
    places = pa.list_(pa.int32())
    arrow = pa.struct([("last", pa.int32()), ("prefix", places), ("pivots", places)])

    @F.arrow_udf("struct<last:int,prefix:array<int>,pivots:array<int>>")
    def signed(column: pa.Array) -> pa.Array:
        return pa.array([signature(word, order) for word in column.to_pylist()], arrow)

    rows = checkpointed(words.select("word", "n", F.length("word").alias("size"), signed("word").alias("s")).select("*", "s.*").drop("s"))
    listed = lambda places: rows.withColumn("place", F.explode(places)).select(F.expr(_PAIR_SIDES).alias("pair_side"), "word", "n", "size", "last")
    pivots, looked_up = listed("pivots"), listed("prefix")
    crowded = pivots.groupBy("pair_side").count().where(F.col("count") > KEY_ROWS)
    parts, _ = bounded_broadcast(checkpointed(crowded.select("pair_side", F.ceil(F.col("count") / KEY_ROWS).cast("int").alias("parts"))))
    n_parts = F.coalesce("parts", F.lit(1))
    pivots = pivots.join(parts, "pair_side", "left").withColumn("part", F.pmod(F.xxhash64("word"), n_parts).cast("int")).drop("parts")
    looked_up = looked_up.join(parts, "pair_side", "left").withColumn("part", F.explode(F.sequence(F.lit(0), n_parts - 1))).drop("parts")
    # Spark's size estimate leaves out that every word is listed many times, so a broadcast is ruled out.
    a, b = looked_up.alias("a").hint("merge"), pivots.alias("b")
    same_key = [F.col(f"a.{name}") == F.col(f"b.{name}") for name in ("pair_side", "part")]
    # The distance is the dearest test, so it comes last.
    near = (F.col("a.last") >= F.col("b.last")) & (F.abs(F.col("a.size") - F.col("b.size")) <= 1) & (F.levenshtein("a.word", "b.word", 1) == 1)
    found = a.join(b, [*same_key, near]).select(
        F.explode(
            F.array(
                F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("other"), F.col("b.n").alias("other_n")),
                F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("other"), F.col("a.n").alias("other_n")),
            )
        ).alias("link")
    )
    return found.select("link.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where each word of ``(word, form)`` leads if all forms are followed."""
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = checkpointed(join_unique(roots, further, "root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of all texts.

    Words are runs of letters up to U+00FF, with A-Z in lower case.  Those with fewer than
    ``min_letters`` letters (four at least) or ``min_count`` occurrences are left out.  A word's
    ``form`` is the most frequent word one edit away, if that is ``ratio`` times as frequent; equal
    ones are taken in code-point order.  ``root`` is the end of the chain of forms, or the word
    itself.  NULL and empty texts have no words; a text that occurs twice counts twice.
    """
    path = work_path(docs.sparkSession, "words")
    count_words(docs, max(min_letters, _PREFIX + 1), min_count).write.parquet(path)
    words = docs.sparkSession.read.schema("word string, n long").parquet(path)
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    joined = words.join(near, "word", "left")
    is_form = -F.col("best.less") >= ratio * F.col("n")
    found = checkpointed(
        joined.select(
            "word",
            F.when(is_form, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
