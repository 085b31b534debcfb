"""The model graph: raw, staged, deduplicated and fact models of the three feeds.

``Feeds`` wires the operators into one lazy plan per model over the landed
lines and block files.  Nothing runs until a model is used; shared models are
built once per ``Feeds`` object and reused by every consumer, so one Spark plan
serves all dashboard and analysis queries over the same inputs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextblock.operators import dedup, facts
from nextblock.operators.transactions import event_time
from nextblock.sources import landed, tables


def timed_transactions_from(events: DataFrame) -> DataFrame:
    """Transaction facts of deduplicated events that carry ``event_ts``, keeping it."""
    entries = facts.delta_entries(
        events.select("sequence", "index_pos", "ingested_at", "event_ts", "delta"),
        keep=["sequence", "index_pos", "ingested_at", "event_ts"],
    )
    return facts.decode_entries(entries).select(*facts.TRANSACTION_COLUMNS, "event_ts")


class Feeds:
    """Lazily built models over ``landed_lines`` and ``block_files`` DataFrames."""

    def __init__(self, landed_lines: DataFrame, block_files: DataFrame):
        self.landed = landed_lines
        self.block_files = block_files

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "Feeds":
        return cls(tables.landed_lines(spark, root), tables.block_files(spark, root))

    # raw -----------------------------------------------------------------
    @cached_property
    def raw_stream_events(self) -> DataFrame:
        return landed.load_stream_events(self.landed)

    @cached_property
    def raw_conversions(self) -> DataFrame:
        return landed.load_conversions(self.landed)

    @cached_property
    def raw_blocks(self) -> DataFrame:
        return landed.load_blocks(self.block_files)

    @cached_property
    def quarantine(self) -> DataFrame:
        return landed.quarantine(self.landed, self.block_files)

    # staged --------------------------------------------------------------
    @cached_property
    def staged_stream_events(self) -> DataFrame:
        return dedup.stage_stream_events(self.raw_stream_events)

    @cached_property
    def staged_conversions(self) -> DataFrame:
        return dedup.stage_conversions(self.raw_conversions)

    @cached_property
    def staged_blocks(self) -> DataFrame:
        return dedup.stage_blocks(self.raw_blocks)

    # deduplicated --------------------------------------------------------
    @cached_property
    def dedup_stream_events(self) -> DataFrame:
        return dedup.dedup_stream_events(self.raw_stream_events)

    @cached_property
    def dedup_events_for_facts(self) -> DataFrame:
        """Deduplicated events with the delta and receive time only, without ``raw``.

        The envelope time is read before the shuffle so the whole record never
        travels through the deduplication.
        """
        staged = self.staged_stream_events.withColumn("event_ts", event_time("raw"))
        return dedup.latest_per_key(
            staged, dedup.STREAM_KEYS, dedup.STREAM_ORDER,
            ["ingested_at", "source_file", "line_no", "delta", "event_ts"],
        )

    @cached_property
    def dedup_conversions(self) -> DataFrame:
        return dedup.dedup_conversions(self.raw_conversions)

    @cached_property
    def dedup_blocks(self) -> DataFrame:
        return dedup.dedup_blocks(self.raw_blocks)

    # facts ---------------------------------------------------------------
    @cached_property
    def timed_transactions(self) -> DataFrame:
        """Transaction facts with the event's receive time ``event_ts``."""
        return timed_transactions_from(self.dedup_events_for_facts)

    @cached_property
    def transactions(self) -> DataFrame:
        return self.timed_transactions.drop("event_ts")

    @cached_property
    def summary(self) -> DataFrame:
        return facts.sequence_summary(self.transactions)

    @cached_property
    def block_facts(self) -> DataFrame:
        return facts.fact_blocks(self.dedup_blocks)

    @cached_property
    def conversion_facts(self) -> DataFrame:
        return facts.fact_conversions(self.dedup_conversions)

    @cached_property
    def block_elements(self) -> DataFrame:
        """Block objects per file load with the file's landing time and decoded id."""
        el = landed.block_elements(self.block_files)
        return el.select("source_file", "landed_at", F.try_variant_get("element", "$.id", "string").alias("id"))

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)
