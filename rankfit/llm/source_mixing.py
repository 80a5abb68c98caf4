"""Mixing sources to target weights without repeating any document too often.

Every source is to hold its weight's share of the mix, but no more than ``max_epochs`` times
its own size.  What a source cannot take is shared again among the others by weight, until
none is above its limit (water-filling).  A source that must be repeated 1.4 times is taken
once whole, and 0.4 of it once more: its documents in the order of a seeded hash until the
words suffice, of the last one only as many words as are missing.  So each source meets its
target to the word, and every run takes the same documents.  The mix itself has whole texts only:
the last document of a source is taken or left, whichever comes nearer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfit.session import bounded_broadcast, checkpointed

WORD = r"[^\x20\x09-\x0D]+"
# Documents are counted in so many hash buckets, and those of the last bucket again.
_BUCKETS = 1024
# Up to so many sources, what is known of each is sent to all tasks.
_FEW_SOURCES = 200_000


def numbered_sources(sources: DataFrame) -> DataFrame:
    """``sources`` plus ``rank``: 0 for the first ``source`` by code point, NULL last.

    Ranges are numbered on their own and then moved on by what stands before them, so no
    task sees all sources.
    """
    order = F.col("source").asc_nulls_last()
    ranges = checkpointed(sources.repartitionByRange(order).sortWithinPartitions(order)).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place")
    )
    ranges = checkpointed(ranges)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    moved = ranges.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("moved"))
    return ranges.join(F.broadcast(moved), "part").select(*sources.columns, (F.col("place") + F.col("moved")).alias("rank"))


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_epochs: float, mix_size: int | None = None) -> DataFrame:
    """``sources`` (``source``, ``source_size``) plus ``rank`` and ``target``.

    ``weights`` go round the ranked sources.  The mix is as large as all sources together
    unless ``mix_size`` says otherwise; more than ``max_epochs`` of everything is not taken.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = checkpointed(numbered_sources(sources).withColumn("weight", weight))
    limit = F.col("source_size") * float(max_epochs)
    total, most = ranked.agg(F.sum("source_size"), F.sum(limit)).first()
    size = min(float(total or 0) if mix_size is None else float(mix_size), float(most or 0))
    level, full = 0.0, None
    while True:
        held = F.col("weight") * level >= limit if full is not None else F.lit(False)
        taken, free, count = ranked.agg(
            F.sum(F.when(held, limit).otherwise(0.0)), F.sum(F.when(held, 0.0).otherwise(F.col("weight"))), F.count_if(held)
        ).first()
        if not free or count == full:
            break
        level, full = (size - taken) / free, count
    share = limit if not free else F.least(F.col("weight") * level, limit)
    return ranked.select("source", "source_size", "rank", share.alias("target"))


def _edge(sizes: DataFrame, bucket: str) -> DataFrame:
    """For each source the bucket in which its wanted words are reached, and the words before it."""
    counted = sizes.groupBy("rank", "wanted", bucket).agg(F.sum("size").alias("here"))
    running = F.sum("here").over(Window.partitionBy("rank").orderBy(bucket))
    return counted.withColumn("upto", running).where(
        (F.col("upto") > F.col("wanted")) & (F.col("upto") - F.col("here") <= F.col("wanted"))
    ).select("rank", F.col(bucket).alias(f"{bucket}_edge"), (F.col("upto") - F.col("here")).alias(f"{bucket}_before"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3, mix_size: int | None = None, seed: int = 17
) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken)`` for every row of ``docs``.

    ``size`` counts the words of the text (NULL: 0), ``taken`` the words that the mix takes
    of it, repeats counted.  A NULL source is a source like any other.  Rows that share a
    ``doc_id`` are counted and taken each on its own.
    """
    mixed = F.xxhash64(F.lit(seed), "doc_id")
    sizes = checkpointed(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            mixed.alias("order"),
            F.pmod(mixed, F.lit(_BUCKETS)).alias("first"),
            F.pmod(F.shiftright(mixed, 20), F.lit(_BUCKETS)).alias("second"),
        )
    )
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs, mix_size)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("whole", F.floor(epochs)).withColumn(
        "wanted", F.round((epochs - F.col("whole")) * F.col("source_size")).cast("long")
    )
    plan, sources = bounded_broadcast(checkpointed(plan).withColumnRenamed("source", "of_source"), _FEW_SOURCES)
    # An edge is one row for each source, so it is as small as the plan.
    small = F.broadcast if sources <= _FEW_SOURCES else lambda side: side
    placed = sizes.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
    placed = placed.join(small(_edge(placed, "first")), "rank", "left")
    inner = placed.where(F.col("first") == F.col("first_edge")).withColumn("wanted", F.col("wanted") - F.col("first_before"))
    placed = placed.join(small(_edge(inner, "second")), "rank", "left")

    on_edge = F.coalesce((F.col("first") == F.col("first_edge")) & (F.col("second") == F.col("second_edge")), F.lit(False))
    # Without an edge the whole source is wanted once more.
    earlier = F.coalesce(
        (F.col("first") < F.col("first_edge")) | ((F.col("first") == F.col("first_edge")) & (F.col("second") < F.col("second_edge"))),
        F.lit(True),
    )
    whole = F.col("size") * F.col("whole")
    clear = placed.where(~on_edge).withColumn("taken", whole + F.when(earlier, F.col("size")).otherwise(0))
    upto = F.sum("size").over(Window.partitionBy("rank").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    left = F.col("wanted") - F.col("first_before") - F.col("second_before") - (upto - F.col("size"))
    edge = placed.where(on_edge).withColumn("taken", whole + F.greatest(F.lit(0), F.least(left, F.col("size"))))
    return clear.unionAll(edge).select("doc_id", "source", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, all columns kept.

    ``mix_copy`` numbers the copies of a document from 0 and replaces a column of that name.
    Texts stay whole: where only a part of a document is taken, as one of each source may be, it
    enters the mix once more if that is half of it or more.  Options are those of `mix_sources`.
    Rows that share a ``doc_id`` are told apart by their source and size.
    """
    taken = mix_sources(docs, **options).where("taken > 0").select(
        F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("size").alias("__size"), F.col("taken").alias("__taken")
    ).groupBy("__id", "__source", "__size").agg(F.max("__taken").alias("__taken"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    same = docs["doc_id"].eqNullSafe(taken["__id"]) & docs["source"].eqNullSafe(taken["__source"]) & (size == taken["__size"])
    times = F.floor(F.col("__taken") / F.col("__size") + 0.5).cast("int")
    rows = docs.join(taken.withColumn("__times", times).where("__times > 0"), same)
    copies = F.explode(F.sequence(F.lit(0), F.col("__times") - 1))
    return rows.withColumn("mix_copy", copies).select(*[c for c in docs.columns if c != "mix_copy"], "mix_copy")
