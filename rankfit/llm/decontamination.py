"""Benchmark passages inside documents, found by SimHash of windows as long as the items.

A document and an item are read as words, lower-cased, without punctuation.  Wherever they
share a run of ``shingle_words`` words, the document's window that lines up with the item is
a suspect, unless too few of its runs occur in any item for it to be similar to one.  A
suspect's 64-bit SimHash over its shingles is looked up among those of all items.  The
fingerprints are cut into blocks of 8 bits, and every item that differs in at most two bits
of some block is a candidate; this finds all items within 23 bits.  For each candidate the
exact similarity decides: shingles in common, counted as often as they occur, over all
shingles of both.

The items travel to the documents in blocks of bounded size, so a benchmark may be of any
length and the documents are never shuffled.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfit.llm.text_features import of_each_text

MAX_BITS = 23
# Characters of benchmark text that are sent to the documents at once.
BLOCK_CHARS = 20_000_000

_WORD = re.compile(r"[^\W_]+")
_MATCH = "item_id long, first_word long, n_words long, similarity double"
_NAMES = ("item_id", "first_word", "n_words", "similarity")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _shingle_codes(ids: np.ndarray, span: int) -> np.ndarray:
    """One number for each run of ``span`` word numbers."""
    codes = np.zeros(len(ids) - span + 1, np.uint64)
    for k in range(span):
        codes = (codes ^ ids[k : len(codes) + k].astype(np.uint64)) * _MIX
        codes ^= codes >> np.uint64(29)
    return codes


def _fingerprints(words: list[str], windows: list[tuple[int, int]], span: int) -> np.ndarray:
    """SimHash of each window ``(first, last)`` of shingles, from running sums of their bits."""
    low = min(first for first, _ in windows)
    high = max(last for _, last in windows)
    hashes = np.array([xxhash.xxh64_intdigest(" ".join(words[i : i + span])) for i in range(low, high)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.vstack([np.zeros((1, 64), np.int64), np.cumsum(bits, axis=0, dtype=np.int64)])
    ends = np.array(windows) - low
    ones = sums[ends[:, 1]] - sums[ends[:, 0]]
    return np.packbits(ones * 2 > (ends[:, 1] - ends[:, 0])[:, None], axis=1)


class BenchmarkIndex:
    """Items ready to be found in documents; those without a word are left out."""

    def __init__(self, items: Iterable[tuple[int, str | None]], shingle_words: int = 5, similarity: float = 0.8):
        self.similarity = similarity
        read = [(i, w) for i, w in ((i, words_of(t)) for i, t in items) if w]
        # An item of fewer words is one shingle of its own length.
        self.by_span = [
            _Items([x for x in read if min(len(x[1]), shingle_words) == span], span) for span in range(1, shingle_words + 1)
        ]
        self.by_span = [x for x in self.by_span if x.ids]

    def find(self, text: str | None) -> list[tuple[int, int, int, float]]:
        """``(item_id, first_word, n_words, similarity)`` of every passage, in order."""
        words = words_of(text)
        return sorted(m for items in self.by_span for m in items.find(words, self.similarity))


class _Items:
    def __init__(self, items: list[tuple[int, list[str]]], span: int):
        self.span, self.ids = span, [i for i, _ in items]
        self.sizes = [len(w) - span + 1 for _, w in items]
        self.shingles = [Counter(" ".join(w[k : k + span]) for k in range(len(w) - span + 1)) for _, w in items]
        self.vocabulary = {w: k for k, w in enumerate(sorted({x for _, w in items for x in w}), 1)}
        if not items:
            return
        self.starts: dict[int, set[tuple[int, int]]] = defaultdict(set)
        for size, (_, words) in zip(self.sizes, items):
            for at, code in enumerate(_shingle_codes(self._numbers(words), span).tolist()):
                self.starts[code].add((at, size))
        self.codes = np.array(sorted(self.starts), np.uint64)
        prints = np.vstack([_fingerprints(w, [(0, len(w) - span + 1)], span) for _, w in items])
        self.prints = prints
        near = np.array([[(a ^ b).bit_count() <= 2 for b in range(256)] for a in range(256)])
        # For each of the 8 blocks and each value of it, the items within two bits.
        self.blocks = [near[:, prints[:, k]] for k in range(8)] if len(items) <= 20_000 else None

    def _numbers(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.vocabulary.get, words, [0] * len(words)), np.int64, len(words))

    def _suspects(self, words: list[str], similarity: float) -> list[tuple[int, int]]:
        if len(words) < self.span:
            return []
        codes = _shingle_codes(self._numbers(words), self.span)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[at] == codes
        before = np.concatenate(([0], np.cumsum(known))).tolist()
        found = set()
        for place in np.flatnonzero(known).tolist():
            for offset, size in self.starts[int(codes[place])]:
                first = min(max(0, place - offset), max(0, len(codes) - size))
                found.add((first, min(first + size, len(codes))))
        # A similar window shares at least this part of its shingles with an item.
        return sorted((a, b) for a, b in found if before[b] - before[a] >= similarity * (b - a))

    def _candidates(self, fingerprint: np.ndarray) -> np.ndarray:
        if self.blocks is None:
            close = (np.bitwise_count(self.prints ^ fingerprint) <= 2).any(axis=1)
        else:
            close = np.logical_or.reduce([self.blocks[k][fingerprint[k]] for k in range(8)])
        near = np.flatnonzero(close)
        return near[np.bitwise_count(self.prints[near] ^ fingerprint).sum(axis=1) <= MAX_BITS]

    def find(self, words: list[str], similarity: float) -> Iterator[tuple[int, int, int, float]]:
        windows = self._suspects(words, similarity)
        best: dict[int, list[tuple[float, int, int]]] = defaultdict(list)
        for at in range(0, len(windows), 1000):
            some = windows[at : at + 1000]
            for (first, last), fingerprint in zip(some, _fingerprints(words, some, self.span)):
                candidates = self._candidates(fingerprint)
                if len(candidates):
                    own = Counter(" ".join(words[k : k + self.span]) for k in range(first, last))
                for item in candidates.tolist():
                    common = (own & self.shingles[item]).total()
                    alike = common / (last - first + self.sizes[item] - common)
                    if alike >= similarity:
                        best[item].append((alike, first, last))
        for item, places in best.items():
            taken: list[tuple[int, int]] = []
            for alike, first, last in sorted(places, key=lambda p: (-p[0], p[1])):
                if all(last <= a or first >= b for a, b in taken):
                    taken.append((first, last))
                    yield self.ids[item], first, last - first + self.span - 1, alike


def _index_blocks(benchmark: DataFrame, block_chars: int, **options) -> Iterator[BenchmarkIndex]:
    """Indexes that together hold every item; each gets about ``block_chars`` characters."""
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-size // block_chars)
    for k in range(n):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k) if n > 1 else items
        yield BenchmarkIndex(sorted({(r["item_id"], r["text"]) for r in part.collect()}), **options)


def passages(text: Column | str, index: BenchmarkIndex) -> Column:
    """An array of the benchmark passages in each text; empty for NULL and clean texts."""
    sent = SparkSession.active().sparkContext.broadcast(index)
    spark_type = f"array<struct<{', '.join(x.replace(' ', ':') for x in _MATCH.split(', '))}>>"
    arrow_type = pa.list_(pa.struct(list(zip(_NAMES, (pa.int64(), pa.int64(), pa.int64(), pa.float64())))))
    return of_each_text(lambda t: [dict(zip(_NAMES, m)) for m in sent.value.find(t)], spark_type, arrow_type)(text)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """``(doc_id, item_id, first_word, n_words, similarity)``: each benchmark passage in ``docs``.

    Clean documents have no row.  Passages of the same item do not overlap.  NULL and empty
    texts match nothing, and so do items without a word; repeated rows are each reported.
    """
    result = docs.sparkSession.createDataFrame([], f"{docs.select('doc_id').schema[0].simpleString().replace(':', ' ')}, {_MATCH}")
    for index in _index_blocks(benchmark, block_chars, shingle_words=shingle_words, similarity=similarity):
        found = docs.select("doc_id", F.explode(passages("text", index)).alias("match")).select("doc_id", "match.*")
        result = result.unionAll(found)
    return result


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """The rows of ``docs`` without a benchmark passage, all columns unchanged."""
    for index in _index_blocks(benchmark, block_chars, shingle_words=shingle_words, similarity=similarity):
        docs = docs.where(F.size(passages("text", index)) == 0)
    return docs
