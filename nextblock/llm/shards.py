"""Shards by weighted hash draws down a tree of regions, racks and shards.

At each level every child draws ``-ln(u) / weight`` with ``u`` hashed from the
row's key and the child's name, and the least draw wins, so a child gets rows
in proportion to its weight.  A draw depends on that child alone: when weights
change, rows move only into or out of the subtrees whose weights changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextblock.llm.store import Scratch

# Rows of a shard are numbered in this many independent buckets.
SLOT_BUCKETS = 512

# A tree maps names to subtrees; a leaf is a pair (shard number, weight).
Tree = dict


def even_tree(shards: int, racks: int = 2, per_rack: int = 4) -> Tree:
    """``shards`` equal shards in regions of ``racks`` racks with ``per_rack`` shards each."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        region = tree.setdefault(f"region {rack // racks}", {})
        region.setdefault(f"rack {rack}", {})[f"shard {shard}"] = (shard, 1.0)
    return tree


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard in a region of its own, so that rows move only into that shard."""
    name = f"region of shard {shard}"
    return {**tree, name: {f"{name}, rack": {f"shard {shard}": (shard, weight)}}}


def _weight(node) -> float:
    return node[1] if isinstance(node, tuple) else sum(_weight(child) for child in node.values())


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` falls into; a NULL key is a key like any other."""

    def pick(node) -> Column:
        if isinstance(node, tuple):
            return F.lit(node[0])
        draws = []
        for name, child in node.items():
            uniform = (F.xxhash64(F.lit(name), key).bitwiseAND(F.lit((1 << 53) - 1)) + F.lit(0.5)) / F.lit(float(1 << 53))
            draws.append(F.struct((-F.ln(uniform) / F.lit(_weight(child))).alias("draw"), pick(child).alias("shard")))
        return F.array_min(F.array(*draws))["shard"]

    return pick(tree)


def shard_documents(docs: DataFrame, tree: Tree, column: str = "shard") -> DataFrame:
    """All rows and columns of ``docs`` plus the shard of their ``doc_id``; an input column of that name is replaced."""
    return docs.withColumn(column, shard_of(F.col("doc_id"), tree))


def number_slots(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``slot``: 0, 1, 2, ... within each ``shard``, without gaps.

    Rows are numbered bucket by bucket, each bucket starting where the counts
    of the earlier ones end, so no task sees a whole shard.  Equal rows get
    different slots.  ``rows`` should be a stored table, as it is read twice.
    """
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(SLOT_BUCKETS)))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (bucketed.groupBy("shard", "_bucket").agg(F.count("*").alias("_rows"))
              .select("shard", "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("shard", "_bucket").orderBy(*order)
    numbered = bucketed.withColumn("_nth", F.row_number().over(within) - 1)
    return (numbered.join(starts, ["shard", "_bucket"])
            .withColumn("slot", F.col("_start") + F.col("_nth")).drop("_bucket", "_start", "_nth"))


def shard_manifest(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Where each document of ``docs`` is stored: shard, slot, and its shard after adding one more.

    ``size`` is the text's UTF-8 length plus one; a NULL text counts as empty.
    An empty table gives an empty manifest; repeated rows share a shard and
    get a slot each.
    """
    tree = even_tree(shards)
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), with_new_region(tree, shards)).alias("grown_shard"),
    )
    stored = Scratch(docs.sparkSession, "shard-manifest").keep(placed)
    return number_slots(stored, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
