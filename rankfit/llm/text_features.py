"""Hashed byte trigrams of whole texts, and bounded samples of labelled rows to learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
# Bytes of a text looked at together, which bounds the memory a very long text needs.
_BLOCK = 1 << 21
# Letters and all bytes of longer characters stay; other ASCII characters count as a space.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def of_each_text(function: Callable[[str | None], object], kind: str, arrow: pa.DataType) -> Callable[[Column | str], Column]:
    """A column function that applies ``function`` to one text after another.

    Only one text at a time is a Python string, so a batch of long texts takes little memory.
    ``kind`` and ``arrow`` name the type of the results for Spark and for Arrow.
    """

    @F.arrow_udf(kind)
    def applied(texts: pa.Array) -> pa.Array:
        return pa.array([function(text.as_py()) for text in texts], arrow)

    return applied


def trigram_shares(text: str, keep: bytes | None = None) -> np.ndarray:
    """The share of each hashed byte trigram in a text, summing to 1 (zeros for an empty one).

    ``keep`` maps every byte to the one that counts in its place.
    """
    raw = f" {text} ".encode("utf-8", "replace")
    raw = raw.translate(keep) if keep else raw
    counts = np.zeros(BUCKETS)
    for at in range(0, len(raw) - 2, _BLOCK):
        codes = np.frombuffer(raw[at : at + _BLOCK + 2], np.uint8).astype(np.uint32)
        mixed = (codes[:-2] * 0x9E3779 + codes[1:-1] * 0x85EB + codes[2:] * 0x3D) * np.uint32(0x9E3779B1)
        counts += np.bincount(mixed >> np.uint32(20), minlength=BUCKETS)
    return counts / max(1.0, counts.sum())


def sampled(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, all of them where there are fewer.

    A row is chosen by a hash of its ``doc_id``, so every run picks the same ones.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    share = F.lit(0.0)
    for value, n in counts:
        share = F.when(F.col(label) == value, min(1.0, per_label / n)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)


def shares_column(text: Column | str, lower: bool, keep: bytes | None = None) -> Column:
    """The trigram shares of a text column as packed 32-bit floats."""

    def packed(value: str | None) -> bytes:
        value = value or ""
        return trigram_shares(value.lower() if lower else value, keep).astype(np.float32).tobytes()

    return of_each_text(packed, "binary", pa.binary())(text)


def matrix(packed: Iterable[bytes]) -> np.ndarray:
    """Rows of packed shares as one matrix, scaled so that rare trigrams count as well."""
    return np.stack([np.frombuffer(x, np.float32) for x in packed])


def trigram_scale(shares: np.ndarray) -> np.ndarray:
    """A factor for each trigram that evens out how much common and rare ones vary."""
    return 1 / np.sqrt(shares.mean(axis=0) + 1e-5)
