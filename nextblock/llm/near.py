"""Near duplicates: an exact Jaccard join of documents on word shingles.

Documents and shingles form a sparse incidence matrix whose product with its
transpose holds the overlap of every pair.  The product is taken in blocks, and
bounds from the set sizes keep almost all of it from being computed:

1. Equal sets are one row of the matrix.
2. The shingle axis is cut into more column blocks than a similar pair can
   have differing shingles, so such a pair agrees on several whole blocks.  Rows
   that have fewer blocks in common with others are done.
3. Among the rest, rarest shingles first, a similar pair shares one of the
   first few; size and position bounds discard most pairs that do.
4. The overlap of the remaining pairs is counted in full.  Each document is
   first compared with one well-connected partner, then pairs already linked
   through others are skipped: they cannot change a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from nextblock.llm.components import connected_components
from nextblock.llm.keyed import rows_near, rows_without
from nextblock.llm.store import Scratch
from nextblock.llm.words import mix, shingle_hashes, word_hashes

# Similarity is a fraction of whole numbers, so that the threshold is exact.
Share = tuple[int, int]

_CLASS_GROWTH = 1.5  # size classes, each this much larger than the one before


def _largest_difference(size: int, share: Share) -> int:
    """Most shingles in which two similar sets of at most ``size`` can differ."""
    top, bottom = share
    return 2 * size * (bottom - top) // (bottom + top)


def _size_classes(n: int, share: Share) -> list[tuple[int, int]]:
    """Number and upper size of the class of ``n``, and of the next one if a similar, larger set may lie there."""
    number, upper = 0, 8
    while upper < n:
        number, upper = number + 1, int(upper * _CLASS_GROWTH) + 1
    own = [(number, upper)]
    if n * share[1] // share[0] > upper:
        own.append((number + 1, int(upper * _CLASS_GROWTH) + 1))
    return own


def block_signatures(shingles: np.ndarray, share: Share) -> list[tuple[int, np.ndarray]]:
    """Per size class: hashes of the column blocks of one sorted set, and how many a similar set must share.

    A similar pair differs in at most d shingles, so of d + spare blocks at
    least ``spare`` are equal.  Empty blocks are left out and not counted,
    unless a set has so many that nothing else might be shared.
    """
    found = []
    for number, upper in _size_classes(len(shingles), share):
        differ = _largest_difference(upper, share)
        spare = 3 + differ // 8
        blocks = differ + spare
        edges = np.searchsorted(shingles, (np.arange(1, blocks, dtype=np.float64) * (2.0**64 / blocks)).astype(np.uint64))
        edges = np.concatenate([[0], edges, [len(shingles)]])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
        full = edges[1:] > edges[:-1]
        needed = spare - int(blocks - full.sum())
        if needed < 1:
            full[:], needed = True, 1
        names = np.arange(blocks, dtype=np.uint64) + np.uint64(number << 40)
        found.append((needed, mix(mix(sums[edges[1:]] - sums[edges[:-1]]) + names)[full]))
    return found


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    flat = np.concatenate(rows) if rows else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(ends, flat.view(np.int64))


def _set_of(text: str | None, width: int) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(text), width))


def _names(shingles: np.ndarray) -> tuple[int, int]:
    """Two hashes of a whole set, 128 bits together."""
    a, b = mix(shingles), mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    return int(a.sum(dtype=np.uint64).view(np.int64)), int(b.sum(dtype=np.uint64).view(np.int64))


def _summaries(docs: DataFrame, width: int, share: Share) -> DataFrame:
    """doc_id, set size, set name and block signatures of every document, for its size class and the next."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                for start in range(0, batch.num_rows, 512):
                    part = batch.slice(start, 512)
                    sizes, names, signatures = [], [], []
                    for text in part.column(1):
                        s = _set_of(text.as_py(), width)
                        sizes.append(len(s))
                        names.append(_names(s))
                        found = block_signatures(s, share) if len(s) else []
                        signatures.append((found + [(0, s[:0])] * 2)[:2])
                    first, second = zip(*signatures)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(sizes, pa.int64()), *(pa.array(c, pa.int64()) for c in zip(*names)),
                         pa.array([n for n, _ in first], pa.int32()), _lists([x for _, x in first]),
                         pa.array([n for n, _ in second], pa.int32()), _lists([x for _, x in second])],
                        ["doc_id", "n", "name_a", "name_b", "needed", "blocks", "needed_next", "blocks_next"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        summarise, "doc_id long, n long, name_a long, name_b long, needed int, blocks array<long>, needed_next int, blocks_next array<long>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """row, and the shingles of the text if the set's name is the expected one (ids may repeat)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                for start in range(0, batch.num_rows, 512):
                    part = batch.slice(start, 512)
                    rows, sets = [], []
                    for row, a, b, text in zip(*(part.column(i).to_pylist() for i in range(4))):
                        s = _set_of(text, width)
                        if _names(s) == (a, b):
                            rows.append(row)
                            sets.append(s)
                    yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), _lists(sets)], ["row", "shingles"])

    return docs.select("row", "name_a", "name_b", "text").mapInArrow(build, "row long, shingles array<long>")


def _similar(overlap: Column, m: Column, n: Column, share: Share) -> Column:
    """overlap / union >= share, in whole numbers."""
    return overlap * (share[0] + share[1]) >= (m + n) * share[0]


def _count_overlaps(pairs: DataFrame, sets: DataFrame, share: Share) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar."""
    left = sets.select(F.col("row").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("row").alias("b"), F.col("shingles").alias("y"))
    met = pairs.join(left, "a").join(right, "b")
    return met.where(_similar(F.size(F.array_intersect("x", "y")), F.size("x"), F.size("y"), share)).select("a", "b")


def _first_shingles(sets: DataFrame, share: Share, scratch: Scratch) -> DataFrame:
    """The rarest shingles of each set, enough that a similar pair shares one: row, n, shingle, place."""
    each = sets.select("row", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    # Shingles of one set alone link nothing, but they count as places before the others.
    common = each.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    shared = each.join(common, "shingle").groupBy("row").agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("shared"))
    alone = F.col("n") - F.size("shared")
    needed = F.floor(F.col("n") * (share[1] - share[0]) / share[1]).cast("int") + 1 - alone
    return scratch.keep(shared.where(needed > 0).select(
        "row", "n", alone.alias("alone"), F.posexplode(F.slice("shared", F.lit(1), needed)).alias("nth", "s")).select(
        "row", "n", F.col("s.shingle").alias("shingle"), (F.col("alone") + F.col("nth")).alias("place")))


def _suspects(found: DataFrame, copies: DataFrame) -> DataFrame:
    """doc_id of the documents that share enough column blocks with others.  ``copies`` need not be looked at."""
    own = rows_without(found.where("n > 0"), copies)
    # the number of shared blocks that a partner implies is counted within a size class
    blocks = own.select("doc_id", (2 * F.col("needed")).alias("code"), F.explode("blocks").alias("block")).unionByName(
        own.select("doc_id", (2 * F.col("needed_next") + 1).alias("code"), F.explode("blocks_next").alias("block")))
    common = blocks.groupBy("block").count().where("count > 1").select("block")
    shared = blocks.join(common, "block").groupBy("doc_id", "code").count()
    return shared.where(F.col("count") >= F.floor(F.col("code") / 2)).select("doc_id").distinct()


def link_similar(named: DataFrame, docs: DataFrame, width: int, share: Share, scratch: Scratch) -> DataFrame:
    """Components of similar sets.  ``named`` are distinct sets: row, doc_id, name_a, name_b."""
    texts = rows_near(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), named).join(named, "doc_id")
    sets = scratch.keep(_sets(texts, width))
    if sets.groupBy("row").count().where("count > 1").limit(1).count():
        sets = scratch.keep(sets.dropDuplicates(["row"]))  # documents that repeat an id and its text
    firsts = _first_shingles(sets, share, scratch)

    # One partner for each set: the one for which a shared shingle ranks first, as it has the fewest rare ones.
    best = firsts.groupBy("shingle").agg(F.min(F.struct("place", "row")).alias("hub"))
    partner = firsts.join(best, "shingle").where("row <> hub.row").groupBy("row").agg(F.min("hub").alias("hub"))
    links = scratch.keep(_count_overlaps(partner.select(F.col("row").alias("a"), F.col("hub.row").alias("b")), sets, share))
    linked = connected_components(links, scratch)

    # What is left: pairs of different components that share a first shingle and pass the bounds.
    placed = firsts.join(linked.withColumnRenamed("node", "row"), "row", "left").withColumn("component", F.coalesce("component", "row"))
    placed = scratch.keep(placed)
    open_ = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    left = scratch.keep(placed.join(open_, "shingle"))
    x, y = left.alias("x"), left.alias("y")
    at_most = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.row") < F.col("y.row"))
                   & (F.col("x.component") != F.col("y.component"))
                   & _similar(at_most, F.col("x.n"), F.col("y.n"), share)
                   & _similar(F.least("x.n", "y.n"), F.col("x.n"), F.col("y.n"), share)
                   ).select(F.col("x.row").alias("a"), F.col("y.row").alias("b")).distinct()
    more = _count_overlaps(scratch.keep(pairs), sets, share)
    return connected_components(scratch.keep(links.unionByName(more)), scratch)


def _with_names(docs: DataFrame, width: int) -> DataFrame:
    """``docs`` with the name of each row's set, name_a and name_b."""
    at = docs.columns.index("text")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                names = [_names(_set_of(text.as_py(), width)) for text in batch.column(at)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *(pa.array([n[i] for n in names], pa.int64()) for i in range(2))], [*batch.schema.names, "name_a", "name_b"])

    return docs.mapInArrow(name, StructType([*docs.schema.fields, StructField("name_a", LongType()), StructField("name_b", LongType())]))


def _grouped(docs: DataFrame, width: int, share: Share) -> DataFrame:
    """doc_id, n, name_a, name_b, component_id of every row, and whether its set is the one of its group to keep."""
    scratch, wide = Scratch(docs.sparkSession, "near-duplicates"), Scratch(docs.sparkSession, "column-blocks")
    found = wide.keep(_summaries(docs, width, share))
    names = ["name_a", "name_b"]
    sizes = scratch.keep(found.select("doc_id", "n", *names))
    sets = scratch.keep(sizes.where("n > 0").groupBy(*names).agg(F.min("doc_id").alias("first_id")))
    repeated = sizes.groupBy("doc_id").count().where("count > 1").select("doc_id")
    copies = sizes.join(sets, names).where("doc_id <> first_id").select("doc_id").join(repeated, "doc_id", "left_anti")
    suspects = scratch.keep(_suspects(found, scratch.keep(copies)))
    wide.drop_last()  # the largest table of the job
    named = scratch.keep(sets.withColumnRenamed("first_id", "doc_id").join(suspects, "doc_id").withColumn("row", F.monotonically_increasing_id()))
    linked = scratch.keep(link_similar(named, docs, width, share, scratch).withColumnRenamed("node", "row").join(named, "row"))
    smallest = linked.groupBy("component").agg(F.min(F.struct("doc_id", *names)).alias("kept"))
    groups = sets.join(linked.join(smallest, "component").select(
        *names, "kept", (F.struct(*names) == F.struct("kept.name_a", "kept.name_b")).alias("stays")), names, "left").select(
        *names, F.coalesce("kept.doc_id", "first_id").alias("component_id"), F.coalesce("stays", F.lit(True)).alias("stays"))
    return sizes.join(groups, names, "left").select(
        "doc_id", "n", *names, F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce("stays", F.lit(True)).alias("stays"))


def near_duplicates(docs: DataFrame, width: int = 5, share: Share = (8, 10)) -> DataFrame:
    """Near-duplicate groups of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``share``; ``component_id`` is the smallest
    doc_id that links lead to.  A text with fewer words is one shingle; a
    text without words, or NULL, is empty and linked with nothing.  Every input
    row gives a row.  Documents without an id are grouped with their exact copies
    only, and have no component_id if none of these has an id.
    """
    return _grouped(docs, width, share).select("doc_id", F.col("n").alias("n_shingles"), "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 5, share: Share = (8, 10)) -> DataFrame:
    """``docs`` with the smallest doc_id of each near-duplicate group.

    Documents without words or without an id stay.  Rows that repeat an id are
    told apart by their texts; of those that repeat both one stays.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates-kept")
    groups = scratch.keep(_grouped(docs, width, share).where("doc_id IS NOT NULL"))
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    dropped, repeated = scratch.keep(dropped), scratch.keep(repeated)
    kept = rows_without(docs, dropped.unionByName(repeated))
    if repeated.isEmpty():
        return kept
    names = ["doc_id", "name_a", "name_b"]
    staying = groups.where("stays AND doc_id = component_id").join(repeated, "doc_id", "left_semi").select(*names)
    again = _with_names(rows_near(docs, repeated).join(repeated, "doc_id", "left_semi").select(
        "doc_id", "text", F.struct(*docs.columns).alias("whole")), width)
    return kept.unionByName(again.join(staying, names, "left_semi").dropDuplicates(names).select("whole.*"))
