"""Shared beginnings of conversations, for prefix caching and packed training.

All conversations form one tree: a node is a distinct sequence of first turns,
and its members are the conversations that begin with it.  Sorted sequences are
dealt over tasks by range, so that a task holds whole branches.  Each task
builds search trees over blocks of its range; only nodes on the edge between
two blocks have members in both, and are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextblock.llm.store import Scratch
from nextblock.plans.warehouse import shared_root

BLOCK_TURNS = 200_000  # a search tree takes whole sequences until they have this many turns
ID_RANGE = 4096  # conversation ids that travel in one row
SPREAD = 32  # parts over which the children of one node are dealt
NO_ENDS = sha256().hexdigest()

NODES = ("key binary, parent_key binary, parent_conv_id long, depth long, conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends binary")


def turn_sequences(messages: DataFrame) -> DataFrame:
    """One row per conv_id with its ``turns`` in order: a digest of role and text, and the text's length.

    NULL roles and texts count as empty.  A NULL turn number comes first; turns
    with equal numbers follow each other by digest.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    turn = F.struct("turn", digest.alias("id"), F.length(text).alias("chars"))
    in_order = F.array_sort(F.collect_list(turn))
    return messages.groupBy("conv_id").agg(F.transform(in_order, lambda t: F.struct(t["id"], t["chars"])).alias("turns"))


class SearchTree:
    """Ternary search tree over sequences of numbers, with one node for each distinct beginning.

    Siblings form a binary tree by ``low`` and ``high``; ``down`` leads to the
    next place of the sequence.  Node 0 is the empty beginning, and every node
    has a greater number than its ``parent``.
    """

    def __init__(self):
        self.value, self.parent = [-1], [-1]
        self.low, self.high, self.down = [0], [0], [0]

    def _add(self, value: int, parent: int) -> int:
        self.value.append(value)
        self.parent.append(parent)
        for links in (self.low, self.high, self.down):
            links.append(0)
        return len(self.value) - 1

    def insert(self, sequence: list[int]) -> int:
        """Add all beginnings of ``sequence``; the node of the whole one."""
        node = 0
        for value in sequence:
            at = self.down[node]
            if not at:
                at = self.down[node] = self._add(value, node)
            while value != self.value[at]:
                side = self.low if value < self.value[at] else self.high
                if not side[at]:
                    side[at] = self._add(value, node)
                at = side[at]
            node = at
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the empty beginning to ``node``."""
        found = []
        while node >= 0:
            found.append(node)
            node = self.parent[node]
        return found[::-1]


def medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every remaining stretch first, which keeps a search tree of sorted entries level."""
    stretches = [(0, n)]
    for start, end in stretches:
        if start < end:
            middle = (start + end) // 2
            yield middle
            stretches += [(start, middle), (middle + 1, end)]


@dataclass
class Ending:
    """The conversations that consist of exactly the turns ``ids``."""

    ids: list[bytes]
    chars: list[int]
    first: int
    n: int = 0
    digest: object = field(default_factory=sha256)

    def add(self, conv_ids: list[int]) -> None:
        """More conversations, with greater ids than those before."""
        self.digest.update((("," if self.n else "") + ",".join(map(str, conv_ids))).encode())
        self.n += len(conv_ids)


def common(a: list[bytes], b: list[bytes]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def block_nodes(block: list[Ending], before: int, after: int) -> pa.RecordBatch:
    """Nodes of a block of sorted endings.

    ``before`` and ``after`` say how many turns its first and last ending share
    with their neighbours outside (-1: there is none).  Nodes that the block
    before holds too add only what is new here, so that sums over blocks count
    every node once.  Nodes held elsewhere too carry a key to be summed by.
    """
    codes = {t: i for i, t in enumerate(sorted({t for e in block for t in e.ids}))}
    lengths = {codes[t]: c for e in block for t, c in zip(e.ids, e.chars)}
    tree, ends = SearchTree(), {}
    for i in medians(len(block)):
        ends[tree.insert([codes[t] for t in block[i].ids])] = i
    where = {i: node for node, i in ends.items()}
    size = len(tree.value)

    continued = set(tree.path(where[0])[:before + 1])
    keys: dict[int, bytes] = {}
    for ending, shared in ((0, before), (len(block) - 1, after)):
        digest = sha256()
        for depth, node in enumerate(tree.path(where[ending])[:shared + 1]):
            if depth:
                digest.update(block[ending].ids[depth - 1])
            keys[node] = digest.digest()
    last = where[len(block) - 1]
    goes_on = after == len(block[-1].ids)

    n, first = [0] * size, [None] * size
    children, leaves, saved, depth = [0] * size, [0] * size, [0] * size, [0] * size
    for node, i in ends.items():
        n[node], first[node] = block[i].n, block[i].first
    for node in range(1, size):
        depth[node] = depth[tree.parent[node]] + 1
    for node in range(size - 1, -1, -1):  # children before parents
        if not children[node] and not (goes_on and node == last) and node in ends:
            leaves[node] = 1
        if node:
            text = lengths[tree.value[node]]
            saved[node] += n[node] * text - (0 if node in continued else text)
            up = tree.parent[node]
            n[up] += n[node]
            first[up] = first[node] if first[up] is None else min(first[up], first[node])
            children[up] += node not in continued
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    parents = tree.parent
    return pa.RecordBatch.from_pydict({
        "key": pa.array([keys.get(i) for i in range(size)], pa.binary()),
        "parent_key": pa.array([keys.get(p) for p in parents], pa.binary()),
        "parent_conv_id": pa.array([None if p < 0 or p in keys else first[p] for p in parents], pa.int64()),
        "depth": pa.array(depth, pa.int64()), "conv_id": pa.array(first, pa.int64()), "n_convs": pa.array(n, pa.int64()),
        "n_children": pa.array(children, pa.int64()), "n_leaves": pa.array(leaves, pa.int64()),
        "saved_tokens": pa.array(saved, pa.int64()),
        "ends": pa.array([block[ends[i]].digest.digest() if i in ends else None for i in range(size)], pa.binary()),
    })


def _endings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Ending]]:
    """Partition and ending of each distinct sequence; its rows, one per range of ids, follow each other."""
    current = None
    for batch in batches:
        parts, turns, convs = (batch.column(i) for i in range(3))
        ids, chars = turns.flatten().field(0).to_pylist(), turns.flatten().field(1).to_pylist()
        conv_ids = convs.flatten().to_pylist()
        at = conv_at = 0
        for part, size, n in zip(parts.to_pylist(), turns.value_lengths().to_pylist(), convs.value_lengths().to_pylist()):
            sequence, members = ids[at:at + size], conv_ids[conv_at:conv_at + n]
            if current is None or sequence != current[1].ids:
                if current:
                    yield current
                current = part, Ending(sequence, chars[at:at + size], members[0])
            current[1].add(members)
            at, conv_at = at + size, conv_at + n
    if current:
        yield current


def _shared_turns(a: Column, b: Column) -> Column:
    """How many first turns two sequences share; -1 when one of them is NULL."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(a.isNull() | b.isNull(), -1).when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def _edges(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """Turns that each partition shares with the one before and the one after.  One small row per partition."""
    ends = ordered.groupBy("part").agg(F.min("turns").alias("least"), F.max("turns").alias("most"))
    by_part = Window.orderBy("part")
    rows = ends.select("part", _shared_turns(F.lag("most").over(by_part), F.col("least")).alias("before"),
                       _shared_turns(F.col("most"), F.lead("least").over(by_part)).alias("after"))
    return {r.part: (r.before, r.after) for r in rows.collect()}


def prefix_trie(sequences: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, from the columns conv_id (unique) and ``turns``.

    ``conv_id`` is the smallest member and, with ``depth``, names the node;
    ``parent_conv_id`` names the node one turn shorter.  ``saved_tokens`` are
    the characters that its branch need not process again, as turns shared by
    several conversations are processed once.  ``ends_sha256`` is a digest of
    the conversations that end here.

    Conversations without turns end at the root.  Without conversations there
    are no nodes.  Copies of a conversation are gathered into rows of ids
    before they are moved, and their digest is computed as they stream by.
    """
    shared_root(sequences.sparkSession)  # the checkpoint below needs the folder
    ids = F.array_sort(F.collect_list("conv_id")).alias("conv_ids")
    id_range = F.floor(F.col("conv_id") / ID_RANGE).alias("id_range")
    members = sequences.groupBy("turns", id_range).agg(ids)
    # A checkpoint, unlike a table, keeps partitions as they are.
    ordered = (members.repartitionByRange("turns").sortWithinPartitions("turns", "id_range").checkpoint()
               .select(F.spark_partition_id().alias("part"), "turns", "conv_ids"))
    edges = _edges(ordered)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, before, part = [], 0, -1, None
        for part, ending in _endings(batches):
            if not block:
                before = edges[part][0]
            elif size >= block_turns:
                shared = common(block[-1].ids, ending.ids)
                yield block_nodes(block, before, shared)
                block, size, before = [], 0, shared
            block.append(ending)
            size += len(ending.ids) + 1
        if block:
            yield block_nodes(block, before, edges[part][1])

    nodes = Scratch(sequences.sparkSession, "prefixes").keep(ordered.mapInArrow(run, NODES))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("key IS NOT NULL").groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums, F.max("ends").alias("ends"))
    whole = nodes.where("key IS NULL").drop("key")
    below = whole.where("parent_key IS NOT NULL").drop("parent_conv_id").unionByName(merged.drop("key"))
    part = F.pmod(F.xxhash64("conv_id"), F.lit(SPREAD)).alias("part")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias("part"))
    below = below.select("*", part).join(parents, ["parent_key", "part"], "left").drop("part")
    return whole.where("parent_key IS NULL").unionByName(below).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce(F.lower(F.hex("ends")), F.lit(NO_ENDS)).alias("ends_sha256"))
