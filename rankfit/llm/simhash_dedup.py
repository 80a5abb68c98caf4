"""Near-duplicate documents by SimHash, found through deletion-variant signatures.

A document's fingerprint has 64 bits; a bit is set when it is set in more than half of the
hashes of the document's word shingles.  Two fingerprints are linked when they differ in at
most ``max_bits`` bits.

To find links without comparing all pairs, a fingerprint is cut into ``max_bits // 2 + 1``
segments: of two linked fingerprints, at least one segment then differs in one bit or in
none.  Every segment is indexed once per bit with that bit blanked, so the two share a key
and meet in an equality join, where the whole distance is checked.  Only distinct
fingerprints enter the index, so exact copies cost one entry however many there are.

Keys that very many different fingerprints share are not joined pair by pair.  Within such
a key the other bits are blanked as well, and everything that still agrees is within the
distance by construction, so linking it to its smallest member is enough.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfit.llm.text_features import of_each_text
from rankfit.operators.components import connected_components
from rankfit.session import checkpointed

HASH_SEED = 42
# Shingles hashed at a time, which bounds the memory a very long text needs.
_BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text; 0 when it has no word.

    Words are what stands between ASCII white space, with A-Z lower-cased.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    span = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - span + 1].tolist()
    stops = ends[span - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _BLOCK):
        hashes = np.array(
            [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at : at + _BLOCK], stops[at : at + _BLOCK])],
            np.uint64,
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts)).view(np.int64)[0])


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """The SimHash fingerprint of a text column as a long."""
    return of_each_text(lambda t: text_fingerprint(t, shingle_words), "long", pa.int64())(text)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def _segments(max_bits: int) -> list[list[int]]:
    return [part.tolist() for part in np.array_split(np.arange(64), max_bits // 2 + 1)]


def _masks(masks: list[int]) -> Column:
    return F.array(*[F.lit(_signed(m)).cast("long") for m in masks])


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 2, crowded: int = 500) -> DataFrame:
    """``(src, dst)`` edges that connect all distinct fingerprints within ``max_bits`` bits.

    ``fingerprints`` has one column ``fp`` of distinct longs.  Edges join only fingerprints
    within the distance.  For keys shared by more than ``crowded`` fingerprints they are
    stars instead of all pairs; the connected components are the same either way.
    """
    segments = _segments(max_bits)
    blanked, first_of_segment = [], []
    for part in segments:
        whole = sum(1 << b for b in part)
        blanked += [whole & ~(1 << b) for b in part]
        first_of_segment += [b == part[0] for b in part]
    spread = fingerprints.repartition(int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fp")
    index = spread.select("fp", F.posexplode(_masks(blanked)).alias("slot", "mask")).select(
        "fp", "slot", F.col("fp").bitwiseAND(F.col("mask")).alias("key")
    )
    full = index.groupBy("slot", "key").agg(F.count("*").alias("n")).where(F.col("n") > crowded)
    full = checkpointed(full.select("slot", "key"))
    some_full = bool(full.take(1))

    a, b = (index.join(full, ["slot", "key"], "left_anti") if some_full else index for _ in range(2))
    # Spark's size estimate leaves out that every fingerprint is listed many times, so a broadcast is ruled out.
    a, b = a.alias("a").hint("merge"), b.alias("b")
    differing = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    # Segments that agree in every bit share all their keys; only the first one counts.
    firsts = [i for i, first in enumerate(first_of_segment) if first]
    own_bit = F.getbit(differing, F.col("a.slot")) == 1
    pairs = a.join(
        b,
        (F.col("a.slot") == F.col("b.slot"))
        & (F.col("a.key") == F.col("b.key"))
        & (F.col("a.fp") < F.col("b.fp"))
        & (F.bit_count(differing) <= max_bits)
        & (own_bit | F.col("a.slot").isin(firsts)),
    ).select(F.col("a.fp").alias("src"), F.col("b.fp").alias("dst"))
    if not some_full:
        return pairs

    everything = (1 << 64) - 1
    blanks = [everything & ~sum(1 << b for b in bits) for bits in combinations(range(64), max_bits)]
    members = index.join(full, ["slot", "key"], "left_semi").select("fp").distinct()
    near = members.select("fp", F.posexplode(_masks(blanks)).alias("slot", "mask")).select(
        "fp", "slot", F.col("fp").bitwiseAND(F.col("mask")).alias("key")
    )
    centre = near.groupBy("slot", "key").agg(F.min("fp").alias("src"), F.max("fp").alias("last"))
    stars = near.hint("merge").join(centre.where("src < last"), ["slot", "key"]).where("src < fp")
    return pairs.unionAll(stars.select("src", F.col("fp").alias("dst")).distinct())


def fingerprint_groups(fingerprinted: DataFrame, max_bits: int = 2) -> DataFrame:
    """``(fp, root)``: the smallest fingerprint that each distinct ``fp`` is linked to,
    directly or through others."""
    distinct = fingerprinted.select("fp").distinct()
    linked = connected_components(near_fingerprints(checkpointed(distinct), max_bits))
    return distinct.join(linked, distinct["fp"] == linked["node"], "left").select(
        "fp", F.coalesce("component", "fp").alias("root")
    )


def simhash_components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable through links, itself included.
    Texts without a word (NULL, empty, white space) have fingerprint zero and are linked
    like any other.  Repeated rows are repeated in the result.  A row without a ``doc_id``
    takes part, but never names a component.  Columns other than ``doc_id`` and ``text``
    are ignored.
    """
    prints = checkpointed(docs.select("doc_id", simhash("text", shingle_words).alias("fp")))
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    groups = checkpointed(fingerprint_groups(prints, max_bits).join(first, "fp"))
    named = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    of_print = groups.join(named, "root").select("fp", "component_id")
    return prints.join(of_print, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents of which each group of linked ones keeps a single row: that with the
    smallest ``doc_id``, a row without one only if the whole group has none.

    All columns of ``docs`` are returned unchanged.  Of repeated rows, one stays.
    """
    prints = checkpointed(docs.select("doc_id", simhash("text", shingle_words).alias("fp")))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "fp").alias("row")
    first = prints.groupBy("fp").agg(F.min(order).alias("first"))
    best = first.join(fingerprint_groups(prints, max_bits), "fp").groupBy("root").agg(F.min("first").alias("best"))
    repeated = prints.groupBy("doc_id").agg((F.count("*") > 1).alias("repeated"))
    kept = best.select(F.col("best.doc_id").alias("id"), F.col("best.fp").alias("kept")).alias("k").join(
        repeated.alias("r"), F.col("k.id").eqNullSafe(F.col("r.doc_id"))
    ).select(
        F.col("k.id").alias("__id"), F.col("k.kept").alias("__kept"), F.col("r.repeated").alias("__repeated")
    )
    # Only where several rows share a doc_id must the text tell which of them was meant.
    found = docs.join(kept, docs["doc_id"].eqNullSafe(kept["__id"])).withColumn(
        "__print", simhash(F.when(F.col("__repeated"), F.col("text")), shingle_words)
    )
    once = found.where(~F.col("__repeated") | (F.col("__print") == F.col("__kept")))
    return once.dropDuplicates(["doc_id", "__print"]).select(*[docs[c] for c in docs.columns])
