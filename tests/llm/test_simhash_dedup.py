import random

import pytest
import xxhash
from pyspark.sql import functions as F

from rankfit.llm import simhash_dedup as sd


def plain_fingerprint(text, span=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + span]) for i in range(max(1, len(words) - span + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, near):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


TEXTS = ["A b C d e", "a  b\tc d\ne", None, "", " \n", "one", "é É x", "a\x1cb c d\x85e f", "word " * 70000]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_follows_the_definition(text):
    assert sd.text_fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_hash_equals_the_built_in_one(spark):
    row = spark.sql("SELECT xxhash64('a b ç') AS h").first()
    assert sd.text_fingerprint("a b ç") == row.h


def crowd(seed=1):
    """Fingerprints made up for the test: clusters a few bits wide, and lone ones."""
    rng = random.Random(seed)
    found = set()
    for _ in range(6):
        base = rng.getrandbits(64)
        for _ in range(25):
            found.add(base ^ sum(1 << b for b in set(rng.choices(range(64), k=rng.randrange(4)))))
    found |= {0, (1 << 64) - 1, 3, 7}
    return sorted(x - (1 << 64) if x >> 63 else x for x in found)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_equal_all_pairs(spark, max_bits):
    prints = crowd()
    df = spark.createDataFrame([(p,) for p in prints], "fp long")
    got = {tuple(r) for r in sd.near_fingerprints(df, max_bits).distinct().collect()}
    far = lambda a, b: (a ^ b) % (1 << 64)
    assert got == {(a, b) for a in prints for b in prints if a < b and far(a, b).bit_count() <= max_bits}


def test_crowded_keys_give_the_same_groups(spark):
    prints = crowd(2)
    df = spark.createDataFrame([(p,) for p in prints], "fp long")
    edges = [tuple(r) for r in sd.near_fingerprints(df, 2, crowded=3).distinct().collect()]
    near = lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2
    assert all(near(a, b) for a, b in edges)
    linked = {*edges, *((b, a) for a, b in edges)}
    assert plain_components(prints, lambda a, b: (a, b) in linked) == plain_components(prints, near)


def odd_documents(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    long = [rng.choice(words) for _ in range(2000)]
    rows = [(1, " ".join(long)), (2, " ".join(long[:-1])), (3, None), (4, ""), (5, "solo"), (5, "solo"), (6, "SOLO"),
            (7, "quite another text"), (7, "the same id again, with other words"), (None, "nobody"), (None, "nobody"), (None, "solo")]
    return spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, fp long, component_id string")


def test_odd_documents(spark):
    rows = sd.simhash_components(odd_documents(spark)).collect()
    assert len(rows) == 12
    by_id = {r.doc_id: r.component_id for r in rows if r.doc_id not in (None, 7)}
    assert by_id == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 5}
    assert {r.fingerprint for r in rows if r.doc_id == 3} == {"0" * 16}


def test_one_row_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = sd.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, (r.text or "")[:7]) for r in kept.collect()) == [
        (0, "nobody"), (1, kept.where("doc_id = 1").first().text[:7]), (3, ""), (5, "solo"), (7, "quite a"), (7, "the sam")]


def test_empty_table(spark):
    none = odd_documents(spark).where(F.lit(False))
    assert sd.simhash_components(none).count() == 0
    assert sd.drop_near_copies(none).count() == 0


def test_the_index_of_fingerprints_is_never_broadcast(spark):
    few = sd.checkpointed(spark.range(50).select(F.xxhash64("id").alias("fp")))
    # Broadcasts are decided by estimated size, which is small here and leaves out how often each one is listed.
    for crowded in (500, 0):
        found = sd.near_fingerprints(few, crowded=crowded)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [slot" in plan
        assert not [line for line in plan.splitlines() if "BroadcastHashJoin [slot" in line and "Inner" in line]
