"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item if tiles, longest first, cover enough of the
item.  Tiles are runs of equal words that do not overlap in either text, so a
passage is found whole, in pieces and with its sentences in another order.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextblock.llm.words import PUNCTUATION, shingle_hashes, word_hashes

# The benchmark is searched for in blocks of about this many characters, each sent to all tasks.
BLOCK_CHARS = 4_000_000
# Pairs of equal seeds that are looked at together.
PAIRS = 2_000_000


class Items:
    """Word-run seeds of one block of benchmark items, for lookup by hash."""

    def __init__(self, texts: list[tuple[int | None, str]], shortest: int):
        self.ids, self.lengths = [], []
        seeds: dict[int, list[np.ndarray]] = defaultdict(list)
        for item_id, text in texts:
            words = word_hashes(text, PUNCTUATION)
            if len(words):
                grams = shingle_hashes(words, shortest)
                place = np.arange(len(grams), dtype=np.int64)
                seeds[min(shortest, len(words))].append(np.stack([grams.view(np.int64), np.full_like(place, len(self.ids)), place]))
                self.ids.append(item_id)
                self.lengths.append(len(words))
        self.seeds = {}
        for width, rows in seeds.items():
            table = np.concatenate(rows, axis=1)
            self.seeds[width] = table[:, np.argsort(table[0].view(np.uint64), kind="stable")]

    def found_in(self, text: str | None) -> Iterator[tuple[int, int, int]]:
        """Item number, tiled words and tiles for each item that shares a seed with ``text``."""
        words = word_hashes(text, PUNCTUATION)
        for width, (grams, items, places) in self.seeds.items():
            if len(words) < width:
                continue
            here = shingle_hashes(words, width)
            known = grams.view(np.uint64)
            first = np.searchsorted(known, here)
            hits = np.flatnonzero(known[np.minimum(first, len(known) - 1)] == here)
            if not len(hits):
                continue
            first = first[hits]
            runs = _runs(items, places, hits, first, np.searchsorted(known, here[hits], side="right") - first)
            bounds = np.flatnonzero(np.diff(runs[0], prepend=-1, append=-1))
            for i, j in zip(bounds, bounds[1:]):
                item = int(runs[0][i])
                matches = [(start - end - width, start, offset) for offset, start, end in runs[1:, i:j].T.tolist()]
                yield item, *tile(matches, width, self.lengths[item])


def _runs(items: np.ndarray, places: np.ndarray, hits: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Seeds that follow each other in an item and in the text: rows of item, offset, first and last place in the item.

    A text that repeats a word of an item has a pair of seeds for each
    repetition, so pairs are made a part at a time and kept as runs only.
    """
    parts = []
    part_of = np.cumsum(counts) // PAIRS
    for part in np.unique(part_of):
        now = part_of == part
        n = counts[now]
        row = np.repeat(first[now] - np.cumsum(n) + n, n) + np.arange(n.sum())
        place = places[row]
        parts.append(_joined(np.stack([items[row], np.repeat(hits[now], n) - place, place, place])))
    return parts[0] if len(parts) == 1 else _joined(np.concatenate(parts, axis=1))


def _joined(runs: np.ndarray) -> np.ndarray:
    """Runs in order of item, offset and place, with those joined that touch."""
    runs = runs[:, np.lexsort(runs[2::-1])]
    item, offset, start, end = runs
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(item) != 0) | (np.diff(offset) != 0) | (start[1:] != end[:-1] + 1)]))
    return np.stack([item[begins], offset[begins], start[begins], end[np.append(begins[1:], len(end)) - 1]])


def tile(matches: list[tuple[int, int, int]], shortest: int, length: int) -> tuple[int, int]:
    """Words covered by greedy tiling of an item with ``length`` words, and the number of tiles.

    ``matches`` are runs of equal words: minus their length, place in the item,
    and how much further on they stand in the document.
    """
    heapq.heapify(matches)
    item_marked: set[int] = set()
    text_marked: set[int] = set()
    tiles = 0
    while matches and len(item_marked) < length:
        size, start, offset = heapq.heappop(matches)
        free = [p for p in range(start, start - size) if p not in item_marked and p + offset not in text_marked]
        if len(free) == -size:
            item_marked.update(free)
            text_marked.update(p + offset for p in free)
            tiles += 1
            continue
        # Partly taken by a longer match: what is left of it competes again.
        run: list[int] = []
        for p in [*free, None]:
            if run and p != run[-1] + 1:
                if len(run) >= shortest:
                    heapq.heappush(matches, (-len(run), run[0], offset))
                run = []
            if p is not None:
                run.append(p)
    return len(item_marked), tiles


def _blocks(benchmark: DataFrame, shortest: int) -> Iterator[Items]:
    """The benchmark in blocks of bounded size; as many passes over the documents as there are blocks."""
    named = benchmark.where("text IS NOT NULL").select("item_id", "text")
    chars = named.agg(F.sum(F.char_length("text"))).first()[0] or 0
    n = -(-chars // BLOCK_CHARS)
    for block in range(n):
        part = named.where(F.pmod(F.xxhash64("text"), F.lit(n)) == block)
        yield Items([(r["item_id"], r["text"]) for r in part.collect()], shortest)


def find_leaks(docs: DataFrame, benchmark: DataFrame, shortest: int = 4, coverage: float = 0.5) -> DataFrame:
    """Documents that hold benchmark items: doc_id, item_id, coverage, n_words (tiled), n_tiles.

    Tiles have at least ``shortest`` words (letters and digits, without regard
    to case or punctuation) and together cover at least ``coverage`` of the
    item.  An item shorter than that must appear whole.  NULL and empty texts
    leak nothing; repeated documents and items are reported each.
    """
    schema = "doc_id long, item_id long, coverage double, n_words long, n_tiles long"

    def search(items: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id.as_py(), items.ids[item], n / items.lengths[item], n, tiles)
                        for doc_id, text in zip(batch.column(0), batch.column(1))
                        for item, n, tiles in items.found_in(text.as_py()) if n >= coverage * items.lengths[item]]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                        ["doc_id", "item_id", "coverage", "n_words", "n_tiles"])
        return run

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark, shortest):
        found = found.unionByName(narrow.mapInArrow(search(items), schema))
    return found


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, shortest: int = 4, coverage: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.  Rows stay where they are; nothing is shuffled."""
    at = docs.columns.index("text")

    def clean(items: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = [not any(n >= coverage * items.lengths[item] for item, n, _ in items.found_in(text.as_py()))
                        for text in batch.column(at)]
                yield batch.filter(pa.array(keep, pa.bool_()))
        return run

    for items in _blocks(benchmark, shortest):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs
