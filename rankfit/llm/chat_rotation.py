"""Chat training texts in which every participant of a dialogue is the assistant once.

For each participant the dialogue is rendered with that speaker's turns as the assistant's,
everyone else's as those of users called by name, and system turns unchanged.  Masks mark
the characters to learn: what the assistant says and the mark that ends it.

A dialogue is one text unless it has more than ``row_chars`` characters.  Longer ones are cut
between stretches of `TURNS` turn numbers, and each further segment begins with the system
turns before it.  Only column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = 64
# About 65,000 tokens.
ROW_CHARS = 1 << 18
BEGIN, END = "<|im_start|>", "<|im_end|>"
SYSTEM, NOBODY = "system", "unknown"


def _rendered(perspective: Column, turn: Column) -> Column:
    """Head, body and whether to learn it, for one turn."""
    own = turn["speaker"] == perspective
    user = F.concat(F.lit("user name="), turn["speaker"])
    role = F.when(turn["speaker"] == SYSTEM, F.lit(SYSTEM)).when(own, F.lit("assistant")).otherwise(user)
    return F.struct(
        F.concat(F.lit(BEGIN), role, F.lit("\n")).alias("head"), F.concat(turn["said"], F.lit(END)).alias("body"), own.alias("learn")
    )


def _masks(pieces: Column) -> Column:
    """Start and end of every piece to learn, in characters of the whole text."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begins = state["at"] + F.length(piece["head"])
        stops = begins + F.length(piece["body"])
        span = F.array(F.struct(begins.alias("start"), stops.alias("stop")))
        return F.struct((stops + 1).alias("at"), F.when(piece["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(pieces, start, step, lambda s: s["spans"])


def _segment_of(rows: DataFrame, row_chars: int) -> DataFrame:
    """``(cut_conv, stretches, parts)`` of each conversation too long for one row: how many stretches
    of numbered turns make a segment, and how many segments the turns without a number."""
    numbered = F.col("turn").isNotNull()
    size = F.length("said") + F.length("speaker") + len(BEGIN + END) + len("user name=\n\n")
    told = rows.groupBy("conv_id", "stretch", "turn", "speaker", F.xxhash64("said").alias("same"), size.alias("size")).count()
    sizes = told.groupBy("conv_id", "stretch").agg(F.sum(F.when(numbered, F.col("size")).otherwise(F.col("size") * F.col("count"))).alias("size"))
    loose = F.coalesce(F.sum(F.when(F.col("stretch").isNull(), F.col("size"))), F.lit(0))
    largest = F.coalesce(F.max(F.when(F.col("stretch").isNotNull(), F.col("size"))), F.lit(1))
    return sizes.groupBy(F.col("conv_id").alias("cut_conv")).agg(
        F.sum("size").alias("whole"),
        F.greatest(F.lit(1), F.floor(row_chars / largest)).alias("stretches"),
        F.greatest(F.lit(1), F.ceil(loose / row_chars)).alias("parts"),
    ).where(F.col("whole") > row_chars).drop("whole")


def rotate_perspectives(conversations: DataFrame, row_chars: int = ROW_CHARS) -> DataFrame:
    """``(conv_id, segment, perspective, n_turns, text, masks)``: one row for each participant
    of a conversation and each of its segments; most conversations have only segment 0.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.  Turns
    are in the order of their numbers, those without one last (in a conversation that is cut,
    in segments below 0); ties are ordered by speaker and text.  Rows repeated with their turn
    number count once.  A turn without a speaker is a user's called "unknown" and gets no
    perspective of its own; NULL texts are empty.  Marks inside a text are broken up, so that
    nobody can speak for others.  A conversation with system turns only has no row.
    """
    said = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit(NOBODY)).alias("speaker"), said.alias("said"), F.floor(F.col("turn") / TURNS).alias("stretch")
    )
    part = -1 - F.pmod(F.xxhash64("speaker", "said"), F.col("parts"))
    segment = F.when(F.col("cut_conv").isNull() & F.col("stretches").isNull(), 0).otherwise(F.coalesce(F.floor(F.col("stretch") / F.col("stretches")), part))
    # Equal turns without a number are told apart by their row.
    own_row = F.when(F.col("turn").isNull(), F.monotonically_increasing_id())
    placed = rows.withColumn("own_row", own_row).join(_segment_of(rows, row_chars), F.col("conv_id").eqNullSafe(F.col("cut_conv")), "left").select(
        "conv_id", segment.cast("long").alias("segment"), F.col("stretches").isNotNull().alias("cut"),
        F.struct(F.col("turn").isNull().alias("last"), "turn", "speaker", "said", "own_row").alias("entry"),
    )
    segments = placed.groupBy("conv_id", "segment").agg(F.array_sort(F.collect_set("entry")).alias("entries"))
    rules = (
        placed.where(F.col("cut") & (F.col("entry.speaker") == SYSTEM) & (F.col("segment") >= 0))
        .groupBy(F.col("conv_id").alias("ruled_conv"), "entry.said").agg(F.min(F.struct("segment", "entry")).alias("rule"))
        .groupBy("ruled_conv").agg(F.array_sort(F.collect_list("rule")).alias("rules"))
    )
    before = F.filter("rules", lambda rule: (F.col("segment") < 0) | (rule["segment"] < F.col("segment")))
    heads = F.coalesce(F.transform(before, lambda rule: rule["entry"]), F.slice("entries", 1, 0))
    segments = segments.join(rules, F.col("conv_id").eqNullSafe(F.col("ruled_conv")), "left").select(
        "conv_id", "segment", F.concat(heads, "entries").alias("entries")
    )
    speakers = (
        conversations.where(F.col("role").isNotNull() & (F.col("role") != SYSTEM))
        .select(F.col("conv_id").alias("of_conv"), F.col("role").alias("perspective"))
        .distinct()
    )
    pieces = F.transform("entries", lambda entry: _rendered(F.col("perspective"), entry))
    seen = segments.join(speakers, F.col("conv_id").eqNullSafe(F.col("of_conv"))).select(
        "conv_id", "segment", "perspective", pieces.alias("pieces")
    )
    return seen.select(
        "conv_id",
        "segment",
        "perspective",
        F.size("pieces").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "\n").alias("text"),
        _masks(F.col("pieces")).alias("masks"),
    )
