"""Last-loaded-wins deduplication and the staged views it reads.

Each feed is deduplicated on its key by keeping the row with the greatest
ordering tuple (load time first, then lineage for ties).  This is written as a
hash aggregate ``max_by(row, order)`` rather than ``row_number()`` over a
window: the aggregate combines map-side, so a key repeated in many files (a hot
sequence, a block present in ten snapshots) is reduced before the shuffle and
no task has to sort a whole key group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextblock.functions.json import key_path, vget

STREAM_KEYS = ["sequence", "index_pos"]
CONVERSION_KEYS = ["conversion_time"]
BLOCK_KEYS = ["id"]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys`` (NULL forms one group): the row with the greatest ``order``.

    ``order`` is compared as a tuple, left to right.  Rows equal in every
    ordering field must be interchangeable.  Output columns are ``keys``
    followed by ``columns`` (default: every other column of ``df``).
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)])
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), ordering).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


def stage_stream_events(raw: DataFrame) -> DataFrame:
    """Staged stream events: rows with a sequence; NULL ``index_pos`` passes."""
    return raw.filter(F.col("sequence").isNotNull()).select(
        "ingested_at", "source_file", "line_no", "index_pos", "sequence", "delta", "raw"
    )


def stage_conversions(raw: DataFrame) -> DataFrame:
    """Staged conversions: every raw row, unfiltered."""
    return raw


def stage_blocks(raw: DataFrame) -> DataFrame:
    """Staged blocks: every raw row, unfiltered."""
    return raw


STREAM_ORDER = ["ingested_at", "source_file", "line_no"]
CONVERSION_ORDER = ["ingested_at", "source_file", "line_no"]


def block_order() -> list[Column | str]:
    return ["ingested_at", "source_file", F.to_json(F.col("raw"))]


def dedup_stream_events(raw: DataFrame) -> DataFrame:
    """Last-loaded row per ``(sequence, index_pos)`` of the staged stream events.

    The delta is a part of the record, so only the record is moved.
    """
    latest = latest_per_key(stage_stream_events(raw), STREAM_KEYS, STREAM_ORDER, ["ingested_at", "source_file", "line_no", "raw"])
    return latest.select(*STREAM_KEYS, "ingested_at", "source_file", "line_no",
                         vget("raw", key_path("payload", "projected-block-transactions") + ".delta").alias("delta"), "raw")


def dedup_conversions(raw: DataFrame) -> DataFrame:
    """Last-loaded row per ``conversion_time`` (NULL time is one group)."""
    return latest_per_key(
        stage_conversions(raw), CONVERSION_KEYS, CONVERSION_ORDER,
        ["ingested_at", "source_file", "line_no", "usd", "eur", "gbp", "cad", "chf", "aud",
         "jpy", "raw"],
    )


BLOCK_VALUE_COLUMNS = [
    "ingested_at", "source_file", "height", "version", "timestamp", "tx_count", "size",
    "weight", "merkle_root", "previousblockhash", "mediantime", "nonce", "bits", "difficulty",
]


def dedup_blocks(raw: DataFrame) -> DataFrame:
    """Last-loaded row per block ``id``; two blocks at one height both survive."""
    return latest_per_key(stage_blocks(raw), BLOCK_KEYS, block_order(), BLOCK_VALUE_COLUMNS)
