"""Near-duplicate embeddings through binary codes learned by iterative quantisation.

Vectors are centred, where that pays, and rotated so that the signs of their coordinates make balanced codes
that keep close vectors close (the rotation is learned on a bounded sample of ``sample_size``
vectors; every vector is indexed).  The codes are cut into pieces, and two vectors meet when
some piece of theirs differs in at most one bit: one side looks up its piece as it is, the
other also with each bit turned.  Centring spreads vectors that share a direction, and with
them those that are close, so the number of pieces follows from the angles that pairs at the
threshold have after it.  Whoever meets is compared by the cosine of the original
vectors, so no link below the threshold is reported.  Vectors of different lengths have no
cosine: each length has a rotation of its own, and only vectors of one length meet.

Dense groups are not compared member by member.  Vectors of one code that lie within half the
allowed angle of the first of them form a ball, and are all linked to each other.  Two balls
whose centres are near enough are linked as a whole, and too far apart not at all; only in
between are their members compared.  Exact copies are one member, counted as often as they occur.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfit.operators.components import connected_components
from rankfit.session import checkpointed

SAMPLE_SIZE = 10_000
# Vectors of one length to learn from, where many lengths share the sample.
_LEAST_SAMPLE = 1000
# Bits by which the codes of two linked vectors may always differ; more where their angles ask for it.
MAX_BITS = 18
_MOST_PIECES = 1 << 20
_SAFE = 1e-6


class BinaryCodes:
    """Rotations that turn vectors into 64-bit words, and how the words are cut into pieces."""

    def __init__(self, sample: np.ndarray, centre: np.ndarray, piece_bits: int, pieces: int, most_bits: int):
        self.centre, self.piece_bits, self.pieces, self.most_bits = centre, piece_bits, pieces, most_bits
        centred, size = sample - centre, sample.shape[1]
        random = np.random.default_rng(11)
        self.rotations = []
        words = -(-pieces // (64 // piece_bits))
        # Learning takes as long for many rotations as for ten.
        rounds = min(40, 400 // words)
        for _ in range(words):
            parts = []
            for _ in range(-(-64 // size)):
                turn = np.linalg.qr(random.standard_normal((size, size)))[0][:, :64]
                for _ in range(rounds):
                    left, _, right = np.linalg.svd(centred.T @ np.where(centred @ turn > 0, 1.0, -1.0), full_matrices=False)
                    turn = left @ right
                parts.append(turn)
            self.rotations.append(np.hstack(parts)[:, :64])

    def words(self, vectors: np.ndarray) -> np.ndarray:
        """One or more 64-bit words for each vector."""
        bits = np.hstack([(vectors - self.centre) @ turn > 0 for turn in self.rotations])
        return np.packbits(bits, axis=1).view(">u8").astype(np.uint64)

    def cut(self, words: np.ndarray) -> np.ndarray:
        """The pieces of each vector's words, all of one word before those of the next."""
        each = 64 // self.piece_bits
        mask = np.uint64((1 << self.piece_bits) - 1)
        cuts = [words[:, k // each] >> np.uint64(k % each * self.piece_bits) & mask for k in range(self.pieces)]
        return np.column_stack(cuts).astype(np.int64)


def _turned_bits(a: np.ndarray, b: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """The share of code bits in which each row of ``a`` and ``b`` is expected to differ."""
    a, b = a - centre, b - centre
    lengths = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
    return np.arccos(np.clip(np.einsum("ij,ij->i", a, b) / np.maximum(lengths, 1e-30), -1, 1)) / math.pi


def _meeting(turned: np.ndarray, piece_bits: int) -> np.ndarray:
    """The chance that a piece differs in at most one bit."""
    return (1 - turned) ** piece_bits + piece_bits * turned * (1 - turned) ** (piece_bits - 1)


def pieces_needed(turned: np.ndarray, piece_bits: int, recall: float) -> int:
    """Pieces so that the share ``recall`` of pairs meets, given the share of bits in which each differs."""
    apart = 1 - _meeting(turned, piece_bits)
    return bisect_left(range(_MOST_PIECES), recall, lo=64 // piece_bits, key=lambda pieces: 1 - np.mean(apart**pieces))


def fit_codes(sample: np.ndarray, count: int, piece_bits: int, threshold: float, recall: float) -> BinaryCodes:
    """Codes for ``count`` unit vectors like those of ``sample``, centred if that makes less work.

    Where nearly all vectors are close to each other, centring would part them.
    """
    random = np.random.default_rng(7)
    mixed = lambda: sample[random.permutation(len(sample))]
    # Partners just at the threshold, in directions in which the vectors differ.
    away = mixed() - mixed() + 1e-9 * random.standard_normal(sample.shape)
    away -= np.einsum("ij,ij->i", away, sample)[:, None] * sample
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-30)
    partners, strangers = threshold * sample + math.sqrt(1 - threshold**2) * away, mixed()
    plans = []
    for centre in (sample.mean(axis=0), np.zeros(sample.shape[1])):
        turned = _turned_bits(sample, partners, centre)
        # Bits of a code depend on each other a little, so half of the allowed misses are left for that.
        pieces = pieces_needed(turned, piece_bits, (1 + recall) / 2)
        met = count * float(_meeting(_turned_bits(sample, strangers, centre), piece_bits).mean())
        most = float(np.quantile(turned, 0.99))
        most_bits = max(MAX_BITS, math.ceil(64 * most + 3 * math.sqrt(64 * most * (1 - most))))
        plans.append((pieces * (piece_bits + 1 + met), pieces, most_bits, centre))
    _, pieces, most_bits, centre = min(plans, key=lambda plan: plan[0])
    return BinaryCodes(sample, centre, piece_bits, pieces, most_bits)


def _matrix(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine of two vector columns in double precision, -1 for vectors of different lengths."""

    @F.pandas_udf("double")
    def cosine(left: pd.Series, right: pd.Series) -> pd.Series:
        found = np.full(len(left), -1.0)
        sizes = left.map(len).to_numpy()
        for size in np.unique(sizes):
            same = (sizes == size) & (right.map(len).to_numpy() == size)
            if same.any():
                found[same] = np.einsum("ij,ij->i", _matrix(left[same]), _matrix(right[same]))
        return pd.Series(found)

    return cosine(a, b)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, v)`` of the vectors that can be compared: not NULL, empty or all zero, and
    without NULL, NaN or infinite components."""
    v = F.col("embedding").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.select("vec_id", F.col("embedding").alias("v")).where(F.coalesce(fine, F.lit(False)))


def _samples(classes: DataFrame, lengths: dict[int, int], sample_size: int) -> dict[int, np.ndarray]:
    """Unit vectors of each length to learn from, about ``sample_size`` together.

    ``lengths`` counts the vectors of each length.
    """
    each = max(_LEAST_SAMPLE, sample_size // len(lengths))
    share = F.element_at(F.create_map(*[F.lit(x) for n, count in lengths.items() for x in (n, min(1.0, each / count))]), F.size("v"))
    chosen = classes.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select("id", "v").toPandas().sort_values("id")["v"]
    return {n: _matrix(vectors) for n, vectors in chosen.groupby(chosen.map(len))}


def _members(classes: DataFrame, codes: dict[int, BinaryCodes], half: float) -> DataFrame:
    """``classes`` plus their code, and the ball they belong to with their angle to its centre.

    ``codes`` has those of each length of vectors; a code ends with that length.
    """

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["v"].map(len)):
                words = codes[size].words(_matrix(part["v"]))
                code = np.column_stack([words.astype(np.int64), np.full(len(part), size)])
                yield part.assign(code=code.tolist(), pieces=codes[size].cut(words).tolist())

    kind = dict(classes.dtypes)["v"]
    with_code = checkpointed(classes.mapInPandas(coded, f"id long, n long, v {kind}, code array<long>, pieces array<long>"))
    centres = with_code.groupBy("code").agg(F.min("id").alias("centre"), F.min_by("v", "id").alias("centre_v"))
    angle = F.acos(F.least(_cosine("v", "centre_v"), F.lit(1.0)))
    placed = with_code.join(centres, "code").withColumn("angle", angle)
    inside = (F.col("angle") <= half) | (F.col("id") == F.col("centre"))
    return checkpointed(
        placed.select(
            "id", "n", "v", "code", "pieces",
            F.when(inside, F.col("centre")).otherwise(F.col("id")).alias("ball"),
            F.when(inside & (F.col("id") != F.col("centre")), F.col("angle")).otherwise(0.0).alias("angle"),
        )
    )


def _meeting_balls(balls: DataFrame, piece_bits: int, most_bits: int) -> DataFrame:
    """``(a, b)``: pairs of balls of one length, ``a < b``, with a piece that differs in at most one bit."""
    pieces = balls.select("ball", F.element_at("code", -1).alias("size"), F.col("code")[0].alias("word"), F.posexplode("pieces").alias("slot", "piece"))
    turned = F.array(F.lit(0).cast("long"), *[F.lit(1 << k).cast("long") for k in range(piece_bits)])
    asked = pieces.select("ball", "size", "word", "slot", "piece", F.explode(turned).alias("turn")).select(
        F.col("ball").alias("a"), "size", F.col("word").alias("a_word"), "slot", F.col("piece").bitwiseXOR(F.col("turn")).alias("piece")
    )
    kept = pieces.select(F.col("ball").alias("b"), "size", F.col("word").alias("b_word"), "slot", "piece")
    near = F.bit_count(F.col("a_word").bitwiseXOR(F.col("b_word"))) <= most_bits
    return asked.join(kept, ["size", "slot", "piece"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def link_embeddings(
    vectors: DataFrame, threshold: float = 0.95, recall: float = 0.98, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    ``n_links`` counts the other vectors found with a cosine of at least ``threshold``,
    ``component_id`` is the smallest ``vec_id`` reachable through links, itself included, and
    ``kept`` marks the vectors that name their component.  Vectors that cannot be compared
    (see `usable_vectors`) have no links.  Repeated rows count as vectors of their own.
    """
    good = usable_vectors(vectors.where("vec_id IS NOT NULL"))
    classes = checkpointed(good.groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")).select("id", "n", "v"))
    lengths = {r["size"]: r["count"] for r in classes.groupBy(F.size("v").alias("size")).count().collect()}
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not lengths:
        return alone
    limit = math.acos(threshold)
    piece_bits = min(32, max(16, math.ceil(math.log2(max(lengths.values())))))
    samples = _samples(classes, lengths, sample_size)
    codes = {n: fit_codes(sample, lengths[n], piece_bits, threshold, recall) for n, sample in samples.items()}
    members = _members(classes, codes, limit / 2 - _SAFE)

    balls = checkpointed(
        members.groupBy("ball").agg(
            F.sum("n").alias("weight"), F.max("angle").alias("radius"), F.first("code").alias("code"), F.first("pieces").alias("pieces")
        )
    )
    centre = members.where("id = ball").select("ball", "v").join(balls.select("ball", "weight", "radius"), "ball")
    side = lambda name: centre.select(*[F.col(c).alias(name if c == "ball" else f"{name}_{c}") for c in centre.columns])
    met = _meeting_balls(balls, piece_bits, max(c.most_bits for c in codes.values())).join(side("a"), "a").join(side("b"), "b").withColumn("cosine", _cosine("a_v", "b_v"))
    apart, reach = F.acos(F.least("cosine", F.lit(1.0))), F.col("a_radius") + F.col("b_radius")
    single = reach == 0
    whole = F.when(single, F.col("cosine") >= threshold).otherwise(apart + reach <= limit - _SAFE)
    judged = checkpointed(
        met.select("a", "b", "a_weight", "b_weight", whole.alias("whole"), (~single & ~whole & (apart - reach <= limit + _SAFE)).alias("open"))
        .where("whole OR open")
    )
    linked = judged.where("whole")
    part = lambda name: members.select(F.col("ball").alias(name), F.col("id").alias(f"{name}_id"), F.col("n").alias(f"{name}_n"), F.col("v").alias(f"{name}_v"))
    tested = checkpointed(
        judged.where("open").select("a", "b").join(part("a"), "a").join(part("b"), "b")
        .where(_cosine("a_v", "b_v") >= threshold).select("a_id", "b_id", "a_n", "b_n")
    )

    both = lambda df, a, b, a_n, b_n: df.select(F.col(a).alias("of"), F.col(b_n).alias("n")).unionAll(df.select(F.col(b).alias("of"), F.col(a_n).alias("n")))
    of_ball = both(linked, "a", "b", "a_weight", "b_weight").groupBy("of").agg(F.sum("n").alias("ball_links"))
    of_member = both(tested, "a_id", "b_id", "a_n", "b_n").groupBy("of").agg(F.sum("n").alias("own_links"))
    edges = linked.select("a", "b").unionAll(tested.select("a_id", "b_id")).unionAll(members.where("id <> ball").select("id", "ball"))
    groups = connected_components(edges, "a", "b")
    found = (
        members.select("id", "ball", "v").join(balls.select("ball", "weight"), "ball")
        .join(of_ball.withColumnRenamed("of", "ball"), "ball", "left")
        .join(of_member.withColumnRenamed("of", "id"), "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "v",
            (F.col("weight") - 1 + F.coalesce("ball_links", F.lit(0)) + F.coalesce("own_links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    rows = good.join(found, "v").select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    return rows.unionAll(alone.join(good.select("vec_id").distinct(), "vec_id", "left_anti"))
