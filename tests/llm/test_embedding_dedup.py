import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankfit.llm.embedding_dedup import fit_codes, link_embeddings

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def plain_links(rows, threshold=0.95):
    ids = [i for i, v in rows]
    units = np.array([v for _, v in rows], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= threshold
    group = np.array(ids)
    for _ in ids:
        group = np.array([group[row].min() for row in near])
    return {i: (int(n) - 1, int(g)) for i, n, g in zip(ids, near.sum(axis=1), group)}


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 64))
    rows = [(i, rng.normal(size=64)) for i in range(300)]
    # Groups from tight to wide, so that balls are linked whole, in part and not at all.
    rows += [(1000 + i, centres[i % 12] + rng.normal(size=64) * (0.01, 0.1, 0.2, 0.3)[i % 4]) for i in range(600)]
    rows += [(5000 + i, rows[0][1]) for i in range(40)] + [(6000, rows[0][1] * 3), (6001, -rows[0][1])]
    rows = [(i, np.float32(v).tolist()) for i, v in rows]
    found = link_embeddings(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    expected = plain_links(rows)
    assert len(found) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in found)
    total = sum(n for n, _ in expected.values())
    got = {r.vec_id: r.n_links for r in found}
    assert all(got[i] <= n for i, (n, _) in expected.items())
    assert sum(got.values()) >= 0.95 * total
    assert got[5000] == expected[5000][0]


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(3)
    rows = []
    for size, first, count in ((48, 0, 100), (64, 1000, 60), (80, 2000, 2)):
        own = [rng.normal(size=size) for _ in range(count // 2)]
        rows += [(first + i, np.float32(own[i // 2] + rng.normal(size=size) * 0.02 * (i % 2)).tolist()) for i in range(count)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_embeddings(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()}
    assert found == {i: (1, i - i % 2) for i, _ in rows}


@pytest.mark.parametrize("common", [0.0, 0.8, 0.9])
def test_a_common_direction_hides_no_links(common):
    rng = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    base = common * unit(rng.normal(size=64)) + math.sqrt(1 - common**2) * unit(rng.normal(size=(4000, 64)))
    base = unit(base)
    away = rng.normal(size=base.shape)
    away = unit(away - (away * base).sum(axis=1, keepdims=True) * base)
    other = 0.952 * base + math.sqrt(1 - 0.952**2) * away
    for piece_bits in (16, 22):
        codes = fit_codes(np.vstack([base, other]), 1 << piece_bits, piece_bits, 0.95, 0.98)
        a, b = codes.words(base), codes.words(other)
        met = (np.bitwise_count(codes.cut(a) ^ codes.cut(b)) <= 1).any(axis=1) & (np.bitwise_count(a[:, 0] ^ b[:, 0]) <= codes.most_bits)
        assert met.mean() >= 0.96


def test_vectors_that_cannot_be_compared(spark):
    odd = [None, [], [0.0, 0.0], [math.nan, 1.0], [math.inf, 1.0], [None, 1.0], [1.0, 2.0, 3.0]]
    rows = [(i, v, None) for i, v in enumerate(odd)] + [(10, [1.0, 2.0], None), (11, [2.0, 4.0], None), (12, [2.0, -1.0], None), (12, [2.0, -1.0], None)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = sorted(tuple(r) for r in link_embeddings(vectors).collect())
    assert found == [*((i, 0, i, True) for i in range(7)), (10, 1, 10, True), (11, 1, 10, False), (12, 1, 12, True), (12, 1, 12, True)]
    assert link_embeddings(vectors.where("vec_id < 3")).count() == 3
    assert link_embeddings(vectors.where(F.lit(False))).count() == 0
