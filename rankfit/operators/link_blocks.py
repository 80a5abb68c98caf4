"""PageRank rounds over blocks of links, for large graphs whose nodes are 64-bit numbers.

The nodes are dealt into blocks by their number, and the links from one block to another form a
tile.  In a round each block sends one message along each of its tiles: what every node at the
tile's end receives, summed up.  Which nodes those are never changes, so both sides know it
from the start and a message holds the sums only, 8 bytes for each node.

Spark keeps the tiles cached by block, groups the messages by the block they go to and brings
the two together; NumPy adds up within a tile.  What dead ends receive goes no further, so they
have tiles of their own, which are left out in rounds whose ranks nobody reads.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfit.session import checkpointed, loop_session

LINKS_PER_BLOCK = 500_000
# A source with more links than this, or than a block should have, is too large for one block.
LARGEST_SOURCE = 100_000

# kind: "nodes" (at: numbers, weight: first ranks), "to" (at: place of a link's source, slot: its end's
# place in the message, weight) or "from" (at: the places that a message from block `other` is for).
TILES = "block int, kind string, other int, dead boolean, at binary, slot binary, weight binary"
# Ranks have `other` -1, messages the block that sent them.
STATE = "block int, other int, dead boolean, amounts binary, change double"
OWN = -1


def _table(rows: list[tuple], like: str) -> pa.Table:
    types = {"int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary(), "double": pa.float64()}
    names, kinds = zip(*(column.split() for column in like.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table([pa.array(values, types[kind]) for values, kind in zip(columns, kinds)], names=list(names))


def _rows(table: pa.Table, *names: str):
    return zip(*(table[name].to_pylist() for name in names))


def _cut(blocks: int):
    """The links of one block's nodes, cut into tiles."""

    def cut(links: pa.Table) -> pa.Table:
        src, dst, mult, dead = (links[name].to_numpy() for name in ("src", "dst", "mult", "dead"))
        own = int(src[0] % blocks)
        nodes, start = np.unique(src, return_inverse=True)
        weight = mult / np.bincount(start, mult)[start]
        tile = dst % blocks * 2 + dead
        order = np.lexsort((dst, tile))
        rows = [(own, "nodes", own, False, nodes.tobytes(), b"", b"")]
        for part in np.split(order, np.flatnonzero(np.diff(tile[order])) + 1):
            other, is_dead = int(tile[part[0]] // 2), bool(tile[part[0]] % 2)
            ends, slot = np.unique(dst[part], return_inverse=True)
            rows.append((own, "to", other, is_dead, start[part].astype("i4").tobytes(), slot.astype("i4").tobytes(), weight[part].tobytes()))
            rows.append((other, "from", own, is_dead, ends.tobytes(), b"", b""))
        return _table(rows, TILES)

    return cut


def _place(tiles: pa.Table) -> pa.Table:
    """Number the nodes of a block, sources first, and say which of them each message is for."""
    rows = list(_rows(tiles, *tiles.column_names))
    sources = np.frombuffer(b"".join(row[4] for row in rows if row[1] == "nodes"), "i8")
    dead = np.unique(np.frombuffer(b"".join(row[4] for row in rows if row[1] == "from" and row[3]), "i8"))
    first = np.concatenate([np.ones(len(sources)), np.zeros(len(dead))])
    placed = [(rows[0][0], "nodes", rows[0][0], False, np.concatenate([sources, dead]).tobytes(), b"", first.tobytes())]
    for row in rows:
        if row[1] == "from":
            ends = np.frombuffer(row[4], "i8")
            at = len(sources) + np.searchsorted(dead, ends) if row[3] else np.searchsorted(sources, ends)
            placed.append((*row[:4], at.astype("i4").tobytes(), b"", b""))
        elif row[1] == "to":
            placed.append(row)
    return _table(placed, TILES)


def _round(damping: float, base: float, receive: bool, keep: bool):
    """What a block does in a round: add up its messages, then send its ranks along its tiles.

    Without ``receive`` it sends the ranks it is given, with ``keep`` it also passes them on.
    """

    def act(state: pa.Table, tiles: pa.Table) -> pa.Table:
        own, ranks, places, ways = None, None, {}, []
        for block, kind, other, dead, at, slot, weight in _rows(tiles, *tiles.column_names):
            if kind == "nodes":
                own, ranks = block, np.zeros(len(at) // 8)
            elif kind == "from":
                places[other, dead] = np.frombuffer(at, "i4")
            else:
                ways.append((other, dead, np.frombuffer(at, "i4"), np.frombuffer(slot, "i4"), np.frombuffer(weight)))
        before, change = None, None
        # In a fixed order, so that sums are the same in every run.
        for other, dead, amounts in sorted(_rows(state, "other", "dead", "amounts"), key=lambda row: row[:2]):
            if other == OWN:
                before = np.frombuffer(amounts)
            else:
                ranks[places[other, dead]] += np.frombuffer(amounts)
        if receive:
            # Every rank is above 0; 0 stands for a node without one.
            ranks = np.where(ranks > 0, base + damping * ranks, 0.0)
            if before is not None:
                moved = np.abs(ranks - before)[ranks > 0] / ranks[ranks > 0]
                change = float("inf") if ((ranks > 0) != (before > 0)).any() else float(moved.max(initial=0.0))
        else:
            ranks = before
        rows = [(own, OWN, False, ranks.tobytes(), change)] if keep else []
        for other, dead, start, slot, weight in ways:
            rows.append((other, own, dead, np.bincount(slot, weight * ranks[start]).tobytes(), None))
        return _table(rows, STATE)

    return act


def _ranked(state: pa.Table, tiles: pa.Table) -> pa.Table:
    ranks, nodes = np.frombuffer(state["amounts"][0].as_py()), np.frombuffer(tiles["at"][0].as_py(), "i8")
    return pa.table({"node": nodes[ranks > 0], "rank": ranks[ranks > 0]})


class LinkBlocks:
    """The tiles of a graph given as distinct edges ``(src, dst, mult)`` of 64-bit numbers, and rounds over them.

    ``fits`` is false if a source has too many links for one block; there are no tiles then.
    """

    def __init__(self, edges: DataFrame, damping: float, base: float):
        self.damping, self.base, self.tiles = damping, base, None
        self.spark = edges.sparkSession
        sources = edges.groupBy(F.col("src").alias("dst")).agg(F.count("*").alias("links")).persist(StorageLevel.MEMORY_AND_DISK)
        links, largest = sources.agg(F.coalesce(F.sum("links"), F.lit(0)), F.coalesce(F.max("links"), F.lit(0))).first()
        # Blocks grow with the graph as well, so that tiles never hold less than some thousand links.
        size = max(LINKS_PER_BLOCK, 50 * math.isqrt(links))
        self.fits = largest <= max(LARGEST_SOURCE, size // 5)
        if self.fits:
            blocks = max(2, math.ceil(links / size))
            marked = edges.join(sources, "dst", "left").select("src", "dst", "mult", F.col("links").isNull().alias("dead"))
            cut = marked.groupBy(F.pmod("src", F.lit(blocks)).alias("block")).applyInArrow(_cut(blocks), TILES)
            placed = cut.groupBy("block").applyInArrow(_place, TILES)
            self.tiles = placed.repartition(blocks, "block").sortWithinPartitions("block").persist(StorageLevel.MEMORY_AND_DISK)
            self.tiles.count()
            self.loop = loop_session(self.spark, blocks)
            self._view = f"rankfit_tiles_{uuid.uuid4().hex[:12]}"
            self.tiles.createGlobalTempView(self._view)
            self._shared = self.loop.table(f"global_temp.{self._view}")
        sources.unpersist()

    def first(self) -> DataFrame:
        """Rank 1 for every source."""
        nodes = self._shared.where("kind = 'nodes'")
        ranks = nodes.select("block", F.lit(OWN).alias("other"), "dead", F.col("weight").alias("amounts"), F.lit(None).cast("double").alias("change"))
        return checkpointed(ranks)

    def advance(self, ranks: DataFrame, rounds: int, read: bool = True) -> DataFrame:
        """The ranks ``rounds`` rounds later, and how far each block's ranks moved in the last one.

        Without ``read`` dead ends stay unranked, which changes no other rank of later rounds.
        """
        state = ranks
        for k in range(rounds + 1):
            # Two rounds in full: the last one is compared with the one before.
            sends = "false" if k == rounds else "true" if read and k >= rounds - 2 else "NOT dead"
            act = _round(self.damping, self.base, receive=k > 0, keep=k == rounds or read and k == rounds - 1)
            tiles = self._shared.where(f"kind <> 'to' OR {sends}")
            state = state.groupBy("block").cogroup(tiles.groupBy("block")).applyInArrow(act, STATE)
        return checkpointed(state)

    def ranked(self, ranks: DataFrame) -> DataFrame:
        """``(node, rank)`` of all ranked nodes."""
        nodes = self._shared.where("kind = 'nodes'")
        return ranks.groupBy("block").cogroup(nodes.groupBy("block")).applyInArrow(_ranked, "node long, rank double")

    def release(self) -> None:
        if self.tiles is not None:
            self.spark.catalog.dropGlobalTempView(self._view)
            self.tiles.unpersist()
