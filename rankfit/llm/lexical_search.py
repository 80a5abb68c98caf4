"""Ranked search for the documents that match query items best, by rare shared terms.

A document is a vector of impacts, one for each term of the query items that it holds: how
often it occurs there, damped, and weaker in long documents.  An item is a vector of term
weights, larger for rare terms.  The score is their inner product, in whole numbers.

Most documents are never scored.  They are ordered by the length of their vectors and dealt
to tasks as buckets of similar length.  The longest few set a first threshold for each item,
the score of its last place so far.  By the Cauchy-Schwarz inequality a bucket whose longest
vector times the item's own length stays below that threshold holds no result.  In the other
buckets only documents with one of the item's heaviest terms can reach it; the coordinates of
these terms together with the length of the rest bound their score, and those that may still
win are scored exactly.

The items travel to the documents in blocks of bounded size.  Documents are read once for
each block; after that only their vectors move.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfit.llm.text_features import of_each_text
from rankfit.session import work_path

# Characters of items that are sent to the documents at once.
BLOCK_CHARS = 5_000_000
# The share of documents, those with the longest vectors, that sets the first thresholds.
FIRST_SHARE = 0.02

# ASCII letters, in lower case, digits and all bytes of longer characters belong to terms.
_TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
_PIECE = 1 << 20
_NO_ID = -(1 << 63)
_SLACK = 1 + 1e-9
_COUNTS = "struct<n:bigint,terms:array<int>,times:array<int>>"
_ARROW_COUNTS = pa.struct([("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, some at a time, so that a very long text needs little memory."""
    raw = (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES)
    at = 0
    while at < len(raw):
        end = raw.find(b" ", at + _PIECE)
        end = len(raw) if end < 0 else end
        yield raw[at:end].split()
        at = end


def _term_counts(text: Column | str, vocabulary: dict[bytes, int]) -> Column:
    """How many terms a text has, and how often it holds those of ``vocabulary``."""

    def counted(value: str | None) -> dict:
        n, found = 0, Counter()
        for terms in terms_of(value):
            n += len(terms)
            found.update(filter(vocabulary.__contains__, terms))
        return {"n": n, "terms": [vocabulary[t] for t in found], "times": list(found.values())}

    return of_each_text(counted, _COUNTS, _ARROW_COUNTS)(text)


class ItemSearch:
    """Finds the best documents for a block of items, bucket by bucket.

    ``items`` are ``(numbers of terms, their weights)``.  Results must reach the score ``least``, 1
    at least, of their item; those that equal it need an id below ``before``.
    """

    def __init__(self, items: list[tuple[np.ndarray, np.ndarray]], least: np.ndarray, before: np.ndarray, n_terms: int, top: int):
        self.items, self.least, self.before, self.n_terms, self.top = [], least.copy(), before.copy(), n_terms, top
        for terms, weights in items:
            order = np.argsort(-weights, kind="stable")
            terms, weights = terms[order], weights[order]
            # Length of what is left of the item without its first 0, 1, 2 ... terms.
            rest = np.sqrt(np.append(np.cumsum((weights.astype(float) ** 2)[::-1])[::-1], 0.0))
            self.items.append((terms, weights, rest))
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]

    def add(self, ids: np.ndarray, lengths: np.ndarray, offsets: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Look for results in a bucket: row i has the entries ``offsets[i]`` to ``offsets[i + 1]``."""
        if not len(terms):
            return
        rows = np.repeat(np.arange(len(ids)), np.diff(offsets))
        by_term = np.argsort(terms, kind="stable")
        starts = np.searchsorted(terms[by_term], np.arange(self.n_terms + 1))
        longest = lengths.max() * _SLACK
        weight_of = np.zeros(self.n_terms, np.int64)
        for i, (own, weights, rest) in enumerate(self.items):
            # Documents without any of the first `heavy` terms stay below the threshold.
            heavy = int(np.argmax(rest * longest < self.least[i]))
            if not heavy:
                continue
            lists = [by_term[starts[t] : starts[t + 1]] for t in own[:heavy]]
            entries = np.concatenate(lists)
            if not len(entries):
                continue
            shared = impacts[entries].astype(float)
            row = rows[entries]
            known = np.bincount(row, shared * np.repeat(weights[:heavy], [len(x) for x in lists]), len(ids))
            square = np.bincount(row, shared**2, len(ids))
            bound = known + rest[heavy] * np.sqrt(np.maximum(lengths**2 * _SLACK - square, 0))
            kept = np.flatnonzero((known > 0) & (bound * _SLACK >= self.least[i]))
            if len(kept):
                weight_of[own] = weights
                self._keep(i, ids[kept], self._scores(kept, offsets, terms, impacts, weight_of))
                weight_of[own] = 0

    @staticmethod
    def _scores(kept: np.ndarray, offsets: np.ndarray, terms: np.ndarray, impacts: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        sizes = offsets[kept + 1] - offsets[kept]
        ends = np.cumsum(sizes)
        entries = np.arange(ends[-1]) + np.repeat(offsets[kept] - ends + sizes, sizes)
        return np.add.reduceat(weight_of[terms[entries]] * impacts[entries], ends - sizes)

    def _keep(self, i: int, ids: np.ndarray, scores: np.ndarray) -> None:
        enough = (scores > self.least[i]) | ((scores == self.least[i]) & (ids < self.before[i]))
        ids, scores = np.append(self.best[i][0], ids[enough]), np.append(self.best[i][1], scores[enough])
        order = np.lexsort((ids, -scores))[: self.top]
        self.best[i] = ids[order], scores[order]
        if len(order) == self.top:
            self.least[i], self.before[i] = scores[order[-1]], ids[order[-1]]

    def results(self) -> Iterator[pa.RecordBatch]:
        for i, (ids, scores) in enumerate(self.best):
            if len(ids):
                yield pa.record_batch([pa.array(np.full(len(ids), i)), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])


def _search(vectors: DataFrame, *search: object) -> DataFrame:
    """``(item, doc_id, score)``: the best documents of each task for every item."""
    sent = vectors.sparkSession.sparkContext.broadcast(search)

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ItemSearch(*sent.value)
        for batch in batches:
            lists = batch["terms"]
            offsets = lists.offsets.to_numpy().astype(np.int64)
            span = slice(offsets[0], offsets[-1])
            terms, impacts = lists.values.to_numpy()[span], batch["impacts"].flatten().to_numpy()
            search.add(batch["doc_id"].to_numpy(), batch["length"].to_numpy(), offsets - offsets[0], terms, impacts)
        yield from search.results()

    return vectors.select("doc_id", "length", "terms", "impacts").mapInArrow(found, "item long, doc_id long, score long")


def _best(results: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _item_blocks(items: DataFrame, block_chars: int) -> Iterator[dict[object, set[bytes]]]:
    """The terms of each item, for blocks of items that have about ``block_chars`` characters."""
    texts = items.where("text IS NOT NULL").select("item_id", "text")
    n = -(-(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars)
    for k in range(n):
        found: dict[object, set[bytes]] = defaultdict(set)
        for row in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == k).toLocalIterator():
            for terms in terms_of(row["text"]):
                found[row["item_id"]].update(terms)
        if any(found.values()):
            yield found


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` best documents for each item.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are
    lower-cased.  Equal scores are ranked by ``doc_id``, a whole number.  Documents that share
    no term with an item, or only terms that nearly all documents have, aren't ranked for it.
    NULL and empty texts have no term.  An ``item_id`` that occurs twice is one item with the
    terms of both texts; documents that occur twice are ranked twice.
    """
    spark = docs.sparkSession
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    ranked = spark.createDataFrame([], schema)
    for block in _item_blocks(items, block_chars):
        names = list(block)
        vocabulary = {term: number for number, term in enumerate(sorted(set().union(*block.values())))}
        path = work_path(spark, "term-counts")
        ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
        docs.select(ids.alias("doc_id"), _term_counts("text", vocabulary).alias("c")).select("doc_id", "c.*").where("n > 0").write.parquet(path)
        counts = spark.read.parquet(path)
        n_docs, all_terms = counts.agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            continue
        with_term = np.zeros(len(vocabulary))
        for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            with_term[term] = n
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * with_term + 1))).astype(np.int64)
        wanted = [np.array(sorted(vocabulary[t] for t in block[name]), np.int64) for name in names]
        queries = [(terms, weights[terms]) for terms in wanted]

        vectors = (
            counts.where(F.size("terms") > 0)
            .withColumn("m", F.expr(f"50 + (50 * n * {n_docs}L) DIV {all_terms}L"))
            .withColumn("impacts", F.expr("transform(times, t -> (1000000000L * t) DIV (1000L * t + 20 * m))"))
            .withColumn("length", F.expr("sqrt(aggregate(impacts, 0D, (sum, x) -> sum + double(x) * x))"))
        )
        border = vectors.agg(F.percentile_approx("length", 1 - FIRST_SHARE)).first()[0] or 0.0
        least, before = np.ones(len(names), np.int64), np.full(len(names), np.iinfo(np.int64).max)
        path = work_path(spark, "first-results")
        _best(_search(vectors.where(F.col("length") >= border), queries, least, before, len(vocabulary), top), top).write.parquet(path)
        first = spark.read.parquet(path)
        for item, score, doc in first.where(F.col("rank") == top).select("item", "score", "doc_id").toLocalIterator():
            least[item], before[item] = score, doc
        # Copies have vectors of equal length; the id's hash spreads them over tasks.
        order = [F.desc("length"), F.xxhash64("doc_id")]
        buckets = vectors.where(F.col("length") < border).repartitionByRange(*order).sortWithinPartitions(F.desc("length"))
        rest = _search(buckets, queries, least, before, len(vocabulary), top)
        numbers = spark.createDataFrame([(i, name) for i, name in enumerate(names)], f"item long, {schema.split(',')[0]}")
        best = _best(first.drop("rank").unionByName(rest), top).join(F.broadcast(numbers), "item")
        ranked = ranked.unionAll(best.select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"))
    return ranked
