"""How many nodes each node of a large graph gets to, estimated in blocks of nodes.

A node's sketch is a HyperLogLog of the nodes it gets to.  Small ones are short: two bytes for each
register in use.  Nodes are dealt into blocks by their number.  In a round each block asks the others
for the sketches of the nodes it links to, each of them once however many of its links lead there, and
merges them for every source.  Spark groups the requests and answers by block; NumPy merges within one.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfit.operators.graph import node_hash
from rankfit.session import checkpointed, loop_session

LINKS_PER_BLOCK = 100_000
# A register's number and its value, of 5 bits, share 16 bits.
LARGEST_POWER = 11
SOURCES_AT_ONCE, LINKS_AT_ONCE = 1024, 4096

# Of a block's own links (`other` -1): sources, ends, and for each link the places of both.
# Of a request from block `other`: the nodes it wants to know about, in `ends`.
TILES = "block int, other int, sources binary, ends binary, start binary, slot binary"
# The answer of block `other`: the length of each sketch it was asked for, and the sketches.
ANSWERS = "block int, other int, lengths binary, registers binary"
OWN = -1


def _table(rows: list[tuple], like: str) -> pa.Table:
    names, kinds = zip(*(column.split() for column in like.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table([pa.array(v, pa.int32() if kind == "int" else pa.binary()) for v, kind in zip(columns, kinds)], names=list(names))


def _rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(table[name].to_pylist() for name in table.column_names)), key=lambda row: row[1])


def _cut(blocks: int):
    """The links of one block, and what it has to ask the other blocks."""

    def cut(links: pa.Table) -> pa.Table:
        src, dst = links["src"].to_numpy(), links["dst"].to_numpy()
        own = int(src[0] % blocks)
        sources, start = np.unique(src, return_inverse=True)
        ends, slot = np.unique(dst, return_inverse=True)
        # By block, so that the answers lie in the order of the ends.
        order = np.argsort(ends % blocks, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        ends = ends[order]
        pairs = np.unique(start * len(ends) + place[slot])
        start, slot = (part.astype("i4").tobytes() for part in np.divmod(pairs, len(ends)))
        rows = [(own, OWN, sources.tobytes(), ends.tobytes(), start, slot)]
        for part in np.split(ends, np.flatnonzero(np.diff(ends % blocks)) + 1):
            rows.append((int(part[0] % blocks), own, b"", part.tobytes(), b"", b""))
        return _table(rows, TILES)

    return cut


def _register(nodes: np.ndarray, power: int) -> np.ndarray:
    """The register that each node sets and its value: the place of the first 1 among the other bits."""
    bits = nodes.view("u8")
    rest = (bits << np.uint64(power)) >> np.uint64(11)
    value = np.minimum(54 - np.frexp(rest.astype("f8"))[1], 31)
    return ((bits >> np.uint64(64 - power)).astype("u2") << 5) | value.astype("u2")


def _spread(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The places of all runs that begin at ``first``, one after another."""
    return np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())


def _estimate(registers: np.ndarray) -> np.ndarray:
    """Distinct nodes by the registers of each row, by Ertl's formula, which holds for few and for many."""
    size = registers.shape[1]
    empty = (registers == 0).sum(1)
    share = empty / size
    low, weight = share.copy(), 1.0
    for _ in range(2 * size.bit_length()):
        share = share * share
        low += share * weight
        weight *= 2
    return size**2 / (2 * math.log(2)) / (size * low + np.exp2(-np.arange(32.0))[registers].sum(1) - empty)


def _merged(own: tuple, answers: list[tuple], blocks: int, power: int):
    """The registers of a block's sources, some sources at a time."""
    sources, ends = (np.frombuffer(part, "i8") for part in own[2:4])
    start, slot = (np.frombuffer(part, "i4") for part in own[4:])
    length = np.zeros(len(ends), "i8")
    for _, other, lengths, _ in answers:
        length[ends % blocks == other] = np.frombuffer(lengths, "u2")
    first, told = np.cumsum(length) - length, np.frombuffer(b"".join(row[3] for row in answers), "u2")
    of_source, of_end = _register(sources, power), _register(ends, power)
    for low in range(0, len(sources), SOURCES_AT_ONCE):
        high = min(low + SOURCES_AT_ONCE, len(sources))
        registers = np.zeros((high - low) << power, "u1")

        def add(row: np.ndarray, found: np.ndarray) -> None:
            np.maximum.at(registers, ((row - low).astype("i8") << power) + (found >> 5), (found & 31).astype("u1"))

        add(np.arange(low, high), of_source[low:high])
        begin, end = np.searchsorted(start, [low, high])
        for k in range(begin, end, LINKS_AT_ONCE):
            row, to = start[k : min(k + LINKS_AT_ONCE, end)], slot[k : min(k + LINKS_AT_ONCE, end)]
            add(row, of_end[to])
            add(np.repeat(row, length[to]), told[_spread(first[to], length[to])])
        yield sources[low:high], registers.reshape(high - low, -1)


def _round(blocks: int, power: int, last: bool):
    """Merge the answers to a block, then answer the others or, in the last round, estimate."""

    def act(answers: pa.Table, tiles: pa.Table) -> pa.Table:
        own, *asked = _rows(tiles)
        if own[1] != OWN:  # No node of this block links anywhere.
            own, asked = None, []
        parts = list(_answerable(own, _rows(answers), last)) if own else []
        if last:
            nodes, reach = (np.concatenate([part[k] for part in parts]) if parts else np.empty(0) for k in (0, 1))
            return pa.table({"number": pa.array(nodes, pa.int64()), "reach": pa.array(np.rint(reach), pa.float64()).cast(pa.int64())})
        if not own:
            return _table([], ANSWERS)
        sources, length, registers = (np.concatenate([part[k] for part in parts]) for k in range(3))
        first, rows = np.cumsum(length) - length, []
        for _, other, _, ends, _, _ in asked:
            wanted = np.frombuffer(ends, "i8")
            at = np.minimum(np.searchsorted(sources, wanted), len(sources) - 1)
            # A dead end gets nowhere, which needs no answer.
            size = np.where(sources[at] == wanted, length[at], 0)
            rows.append((other, own[0], size.astype("u2").tobytes(), registers[_spread(first[at], size)].tobytes()))
        return _table(rows, ANSWERS)

    def _answerable(own: tuple, answers: list[tuple], last: bool):
        for nodes, registers in _merged(own, answers, blocks, power):
            if last:
                yield nodes, _estimate(registers)
            else:
                row, number = np.nonzero(registers)
                yield nodes, np.bincount(row, minlength=len(nodes)), (number.astype("u2") << 5) | registers[row, number]

    return act


def reach_of_sources(edges: DataFrame, hops: int, power: int) -> DataFrame | None:
    """``(number, reach)`` of every source by its ``node_hash(0, ..)``, or None if a source has too many links for a block."""
    links, largest = edges.groupBy("src").count().agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    # Blocks grow with the graph as well, so that there are never more than some hundred links for each request.
    size = max(LINKS_PER_BLOCK, 12 * math.isqrt(links))
    if largest > size or power > LARGEST_POWER or hops < 1:
        return None
    blocks = max(2, math.ceil(links / size))
    numbered = edges.select(node_hash(0, "src").alias("src"), node_hash(0, "dst").alias("dst"))
    cut = numbered.groupBy(F.pmod("src", F.lit(blocks)).alias("block")).applyInArrow(_cut(blocks), TILES)
    tiles = cut.repartition(blocks, "block").sortWithinPartitions("block").persist(StorageLevel.MEMORY_AND_DISK)
    view = f"rankfit_reach_{uuid.uuid4().hex[:12]}"
    tiles.count()
    tiles.createGlobalTempView(view)
    try:
        loop = loop_session(edges.sparkSession, blocks)
        shared = loop.table(f"global_temp.{view}")
        answers = loop.createDataFrame([], ANSWERS)
        for k in range(1, hops + 1):
            act = _round(blocks, power, last=k == hops)
            answers = answers.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(act, "number long, reach long" if k == hops else ANSWERS)
        return checkpointed(answers)
    finally:
        edges.sparkSession.catalog.dropGlobalTempView(view)
        tiles.unpersist()
