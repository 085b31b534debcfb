"""Materialised builds: the raw, deduplicated and fact tables written to a warehouse.

Each stage writes its table and the next stage reads that table back, which
cuts the lineage between stages (a lost executor recomputes one stage, not
the chain from the landing zone) and lets the scans prune columns: the fact
build reads only ``delta`` from the deduplicated events.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nextblock.operators import dedup, facts
from nextblock.operators.quality import ObservedTests
from nextblock.plans.incremental import sequence_bucket
from nextblock.plans.models import Feeds
from nextblock.plans.upsert import BUCKET
from nextblock.plans.warehouse import Warehouse, greatest_partition, load_date, publish_view
from nextblock.sources import landed, tables
from nextblock.sources.files import files_in

log = logging.getLogger(__name__)

LOAD_DATE = "load_date"


def append_records(wh: Warehouse, records: DataFrame, name: str) -> DataFrame:
    """Add a run's records to the lasting raw table ``name``, and return what loaded.

    One write puts good and rejected records in folders of their own, per load
    date; ``rejected_records`` reads the latter.  A repeated run adds nothing.
    """
    seen = Observation()
    counted = records.withColumn(LOAD_DATE, load_date()).observe(seen, F.count_if(F.col("outcome") == landed.REJECTED).alias("rejected"))
    table = wh.append(counted, name, [LOAD_DATE, "outcome"])
    log.info("%s: %d records rejected", name, seen.get["rejected"])
    return landed.accepted(table).drop(LOAD_DATE)


def rejected_records(wh: Warehouse, name: str) -> DataFrame:
    """Records of the raw table ``name`` that are not JSON, with their text."""
    return wh.read(name).where(F.col("outcome") == landed.REJECTED).select("source_file", "ingested_at", "text")


def write_quarantine(wh: Warehouse, bad: DataFrame, name: str = "quarantine") -> tuple[DataFrame, int]:
    """Write bad records in one folder per route; returns the table and this run's count."""
    obs = Observation(f"{name}_count")
    counted = bad.observe(obs, F.count(F.lit(1)).alias("bad_records"))
    table = wh.write(counted, name, ["route"])
    n = obs.get.get("bad_records", 0)
    log.info("quarantined %d bad records", n)
    return table, n


def stream_pipeline(feeds: Feeds, wh: Warehouse) -> dict[str, DataFrame]:
    """Landed stream lines to the summary table: raw with rejects, dedup, facts, summary."""
    raw = append_records(wh, landed.stream_records(feeds.landed), "raw_stream_events")
    events = wh.write(dedup.dedup_stream_events(raw), "dedup_stream_events")
    txs = wh.write(facts.fact_transactions(events), "projected_block_transactions")
    summary = wh.write(facts.sequence_summary(txs), "projected_block_summary")
    return {
        "raw_stream_events": raw, "dedup_stream_events": events,
        "projected_block_transactions": txs, "projected_block_summary": summary,
    }


def full_refresh(feeds: Feeds, wh: Warehouse, source: str = "") -> dict[str, DataFrame]:
    """Rebuild every model from the raw feeds, run the data tests and publish it all at once.

    Staged models are views over the raw tables, the others tables.  Transactions
    are kept by range of sequence, so that looking up the newest ones reads one
    range.  Row counts and not-null tests come from the writes themselves.
    ``source`` is remembered with the published tables.
    """
    tests = ObservedTests()

    def stage(rows: DataFrame, name: str, *partition_by: str) -> DataFrame:
        return wh.stage(tests.watch(rows, {name: None}), name, [*partition_by])

    def load(records: DataFrame, feed: str, staged: str, condition=F.lit(True)) -> DataFrame:
        return append_records(wh, tests.watch(records, {staged: (F.col("outcome") == landed.LOADED) & condition}), feed)

    raw = {
        "raw_stream_events": load(landed.stream_records(feeds.landed), "raw_stream_events", "staged_stream_events", F.col("sequence").isNotNull()),
        "raw_conversions": load(landed.conversion_records(feeds.landed), "raw_conversions", "staged_conversions"),
        "raw_blocks": load(landed.block_records(feeds.block_files), "raw_blocks", "staged_blocks"),
    }
    events = stage(dedup.dedup_stream_events(raw["raw_stream_events"]), "dedup_stream_events")
    rates = stage(dedup.dedup_conversions(raw["raw_conversions"]), "dedup_conversions")
    blocks = stage(dedup.dedup_blocks(raw["raw_blocks"]), "dedup_blocks")
    by_range = facts.fact_transactions(events).withColumn(BUCKET, sequence_bucket()).hint("rebalance", BUCKET)
    txs = stage(by_range, "projected_block_transactions", BUCKET)
    built = {
        **raw, **staged_views(raw), "dedup_stream_events": events, "dedup_conversions": rates, "dedup_blocks": blocks,
        "projected_block_transactions": txs,
        "projected_block_summary": stage(facts.sequence_summary(txs), "projected_block_summary"),
        "block_facts": stage(facts.fact_blocks(blocks), "block_facts"),
        "conversion_facts": stage(facts.fact_conversions(rates), "conversion_facts"),
    }
    results = tests.results(built)
    declared = results.collect()
    for test in declared:
        if not test.passed:
            log.warning("%s.%s fails its %s test in %d rows", test.model, test.column_name, test.test, test.failures)
    small = {"data_test_results": wh.spark.createDataFrame(declared, results.schema),
             "model_counts": wh.spark.createDataFrame(tests.counts(), "model string, rows bigint")}
    built |= {name: wh.stage(rows.coalesce(1), name) for name, rows in small.items()}
    wh.release(source)
    return built


def staged_views(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Staged models, published as views over the raw tables."""
    return {
        "staged_stream_events": publish_view(dedup.stage_stream_events(raw["raw_stream_events"]), "staged_stream_events"),
        "staged_conversions": publish_view(dedup.stage_conversions(raw["raw_conversions"]), "staged_conversions"),
        "staged_blocks": publish_view(dedup.stage_blocks(raw["raw_blocks"]), "staged_blocks"),
    }


def feeds_state(spark: SparkSession, data_dir: str) -> str:
    """A text that changes when files of the feeds are added, removed or rewritten."""
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in (tables.LANDED_LINES, tables.BLOCK_FILES)]
    found = files_in(spark, *paths).agg(
        F.count("*"), F.sum("length"), F.max(F.unix_micros("modificationTime")), F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    return " ".join(map(str, found.first()))


def refreshed(spark: SparkSession, data_dir: str, root: str | None = None) -> Warehouse:
    """The warehouse over the feeds in ``data_dir``, rebuilt first if they changed since the last refresh."""
    wh, state = Warehouse.of_feeds(spark, data_dir, root), feeds_state(spark, data_dir)
    last = wh.released().get("model_counts")
    if last is None or last.source != state:
        full_refresh(Feeds.from_folder(spark, data_dir), wh, state)
    return wh


def newest_transactions(wh: Warehouse) -> DataFrame:
    """The published transactions of the newest range of sequences; the other ranges are not read."""
    txs = wh.table("projected_block_transactions")
    newest = greatest_partition(txs, BUCKET)
    return txs if newest is None else txs.where(F.col(BUCKET) == newest)


def model_counts(models: dict[str, DataFrame]) -> DataFrame:
    """One row per model with its row count, in one union of counts."""
    parts = [rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("model"), "rows") for name, rows in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
