"""Scheduled incremental runs and backfills over keyed Parquet tables.

A scheduled run reads how far the last finished one came (its newest
``ingested_at``), loads only raw rows strictly newer than that, deduplicates
them and upserts them.  The cursor goes into the scan as a literal, so it reaches the
Parquet reader as a pushed filter and prunes load-date partitions of the raw
table.  A missing or empty target takes everything.

Derived tables (transaction facts, the summary) are partitioned by the same
sequence buckets as the events, and a run rewrites only the buckets it
touched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextblock.functions.time import ntz_literal
from nextblock.operators import dedup, facts
from nextblock.operators.quality import run_data_tests
from nextblock.plans.upsert import BUCKET, COMPRESSION, KeyedTable
from nextblock.plans.warehouse import Warehouse
from nextblock.sources import landed

# Sequences per bucket of the event, fact and summary tables.
SEQUENCE_BUCKET = 4096
# Buckets of the block table.
BLOCK_BUCKETS = 16
SECONDS_PER_DAY = 86400

EVENT_COLUMNS = ["sequence", "index_pos", "ingested_at", "source_file", "line_no", "delta"]
CONVERSION_COLUMNS = ["conversion_time", "ingested_at", "source_file", "line_no", "usd", "eur", "gbp", "cad",
                      "chf", "aud", "jpy"]


def sequence_bucket(col: str = "sequence") -> Column:
    return F.floor(F.col(col) / SEQUENCE_BUCKET)


def events_table(spark: SparkSession, path: str) -> KeyedTable:
    """Deduplicated events keyed by (sequence, index_pos); a NULL index is its own key."""
    return KeyedTable(spark, path, dedup.STREAM_KEYS, sequence_bucket(), dedup.STREAM_ORDER, null_safe=["index_pos"])


def conversions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Deduplicated conversions keyed by rate time, bucketed by rate day."""
    return KeyedTable(spark, path, dedup.CONVERSION_KEYS, F.floor(F.col("conversion_time") / SECONDS_PER_DAY),
                      dedup.CONVERSION_ORDER)


def blocks_table(spark: SparkSession, path: str) -> KeyedTable:
    """Deduplicated blocks keyed by id and bucketed by its hash, as a later load may bring another height."""
    return KeyedTable(spark, path, dedup.BLOCK_KEYS, F.pmod(F.xxhash64("id"), F.lit(BLOCK_BUCKETS)),
                      ["ingested_at", "source_file"])


def newer_than(raw: DataFrame, cursor) -> DataFrame:
    """Raw rows strictly newer than ``cursor``; all rows when there is no cursor."""
    if cursor is None:
        return raw
    return raw.filter(F.col("ingested_at") > ntz_literal(cursor))


def dedup_events_batch(raw: DataFrame) -> DataFrame:
    staged = dedup.stage_stream_events(raw)
    return dedup.latest_per_key(staged, dedup.STREAM_KEYS, dedup.STREAM_ORDER,
                                ["ingested_at", "source_file", "line_no", "delta"]).select(*EVENT_COLUMNS)


def dedup_conversions_batch(raw: DataFrame) -> DataFrame:
    return dedup.latest_per_key(raw, dedup.CONVERSION_KEYS, dedup.CONVERSION_ORDER,
                                CONVERSION_COLUMNS[1:]).select(*CONVERSION_COLUMNS)


def dedup_blocks_batch(raw: DataFrame) -> DataFrame:
    return dedup.dedup_blocks(raw)


def merge_incremental(table: KeyedTable, raw: DataFrame, dedup_batch) -> int:
    """One scheduled run: cursor, newer rows, dedup, upsert (batch rows replace)."""
    touched = table.upsert(dedup_batch(newer_than(raw, table.cursor())), rule="replace")
    table.save_cursor()
    return touched


def merge_latest(table: KeyedTable, raw: DataFrame, dedup_batch) -> int:
    """Upsert raw rows in any order: per key the last-loaded row wins."""
    return table.upsert(dedup_batch(raw), rule="latest")


@dataclass
class IncrementalTargets:
    """The three deduplicated tables of a warehouse."""

    events: KeyedTable
    conversions: KeyedTable
    blocks: KeyedTable

    @classmethod
    def in_warehouse(cls, wh: Warehouse) -> "IncrementalTargets":
        return cls(events_table(wh.spark, wh.path("dedup_stream_events")),
                   conversions_table(wh.spark, wh.path("dedup_conversions")),
                   blocks_table(wh.spark, wh.path("dedup_blocks")))


def rebuild_marts(wh: Warehouse, targets: IncrementalTargets) -> dict[str, DataFrame]:
    """Rebuild the fact and summary tables from the deduplicated tables."""
    events = targets.events.rows()
    txs = wh.write(facts.fact_transactions(events), "projected_block_transactions")
    summary = wh.write(facts.sequence_summary(txs), "projected_block_summary")
    blocks = wh.write(facts.fact_blocks(targets.blocks.rows()), "block_facts")
    rates = wh.write(facts.fact_conversions(targets.conversions.rows()), "conversion_facts")
    return {"dedup_stream_events": events, "dedup_conversions": targets.conversions.rows(),
            "dedup_blocks": targets.blocks.rows(), "projected_block_transactions": txs,
            "projected_block_summary": summary, "block_facts": blocks, "conversion_facts": rates}


def scheduled_run(
    wh: Warehouse, raw_events: DataFrame, raw_conversions: DataFrame, raw_blocks: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Merge the three feeds incrementally, rebuild the marts and run the data tests."""
    targets = IncrementalTargets.in_warehouse(wh)
    merge_incremental(targets.events, raw_events, dedup_events_batch)
    merge_incremental(targets.conversions, raw_conversions, dedup_conversions_batch)
    merge_incremental(targets.blocks, raw_blocks, dedup_blocks_batch)
    models = rebuild_marts(wh, targets)
    models.update({
        "staged_stream_events": dedup.stage_stream_events(raw_events),
        "staged_conversions": dedup.stage_conversions(raw_conversions),
        "staged_blocks": dedup.stage_blocks(raw_blocks),
    })
    tests = wh.write(run_data_tests(models), "data_test_results")
    return models, tests


def write_touched(df: DataFrame, path: str, touched: list[int], partition: str = BUCKET) -> None:
    """Replace the ``touched`` partitions by the rows of ``df``, also those that it has no row for.

    Dynamic overwrite leaves a partition alone that gets no row, so each gets
    one without values; ``read_touched`` leaves these out.
    """
    empty = df.sparkSession.createDataFrame([(t,) for t in touched], f"{partition} bigint")
    (df.unionByName(empty, allowMissingColumns=True).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION).partitionBy(partition).parquet(path))


def read_touched(spark: SparkSession, path: str, required: str) -> DataFrame:
    """A table kept by ``write_touched``; rows have a value in ``required``."""
    return spark.read.parquet(path).where(F.col(required).isNotNull())


def rebuild_sequence_buckets(events: KeyedTable, facts_path: str, summary_path: str, touched: DataFrame) -> None:
    """Rewrite the fact and summary partitions of the sequence buckets in ``touched``.

    ``touched`` holds a ``bucket`` column.  Only those buckets are read from
    the event table and replaced in the fact and summary tables.
    """
    spark = events.spark
    buckets = [r[0] for r in touched.select(BUCKET).distinct().collect()]
    if not buckets:
        return
    ev = events.read().filter(F.col(BUCKET).isin(buckets))
    txs = facts.fact_transactions(ev.drop(BUCKET)).withColumn(BUCKET, sequence_bucket())
    write_touched(txs, facts_path, buckets)
    written = read_touched(spark, facts_path, "sequence").filter(F.col(BUCKET).isin(buckets))
    summ = facts.sequence_summary(written.drop(BUCKET)).withColumn(BUCKET, sequence_bucket())
    write_touched(summ, summary_path, buckets)


def backfill_events(events: KeyedTable, raw_backfill: DataFrame, facts_path: str, summary_path: str) -> int:
    """Merge a late backfill into the events; rebuild facts and summary of touched buckets.

    The backfill row wins a key only when it was loaded later than the stored
    row, so applying the same backfill twice changes nothing.
    """
    batch = dedup.stage_stream_events(raw_backfill).select(*EVENT_COLUMNS)
    n = events.upsert(batch, rule="latest")
    rebuild_sequence_buckets(events, facts_path, summary_path, batch.select(sequence_bucket().alias(BUCKET)))
    return n


def backfill_misrouted(targets: IncrementalTargets, landed_lines: DataFrame, facts_path: str, summary_path: str) -> None:
    """Merge deltas that landed under ``conversions/`` and rates that landed under ``stream/`` into the stored tables.

    Facts and summaries of the sequences they touch are rebuilt.  A stored row
    that was loaded later stays, so running this again changes nothing.
    """
    deltas = landed.accepted(landed.stream_records(landed_lines, landed.CONVERSIONS_PREFIX))
    backfill_events(targets.events, deltas, facts_path, summary_path)
    rates = landed.accepted(landed.conversion_records(landed_lines, landed.STREAM_PREFIX)).where("conversion_time IS NOT NULL")
    merge_latest(targets.conversions, rates, dedup_conversions_batch)
