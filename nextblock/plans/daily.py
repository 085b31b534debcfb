"""The daily run of the warehouse: what was loaded on one day, brought into all tables.

Every step replaces or merges, none appends blindly, so a run that failed or
is repeated gives the same tables.  Costs follow the day's records and the
ranges of sequences that they touch, not the history.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextblock.operators import dashboard, dedup, facts
from nextblock.operators.quality import run_data_tests
from nextblock.plans import incremental as inc
from nextblock.plans.pipeline import LOAD_DATE, append_records, newest_transactions, staged_views
from nextblock.plans.upsert import BUCKET, KeyedTable
from nextblock.plans.warehouse import Warehouse
from nextblock.sources import landed

log = logging.getLogger(__name__)

FIGURES = "daily_figures"


def _of_day(rows: DataFrame, day: date) -> DataFrame:
    return rows.where(F.to_date("loaded_at") == F.lit(day))


def _day_of_raw(wh: Warehouse, name: str, raw: DataFrame, day: date) -> DataFrame:
    """The day's rows of a raw table, read from its own partition."""
    schema = raw.withColumns({"outcome": F.lit(""), "text": F.lit(""), LOAD_DATE: F.lit(day)}).schema
    return landed.accepted(wh.read(name, schema).where(F.col(LOAD_DATE) == F.lit(day))).drop(LOAD_DATE)


def _stored(table: KeyedTable, batch: DataFrame) -> DataFrame:
    """The rows of a keyed table, none if nothing was ever merged into it."""
    rows = table.rows()
    return batch.limit(0) if rows is None else rows


def run_day(wh: Warehouse, lines: DataFrame, block_files: DataFrame, day: date) -> DataFrame:
    """Bring the lines and block files loaded on ``day`` into the warehouse, test it, and publish it.

    Returns the dashboard's headline figures after the run, which are also
    added to the lasting table ``daily_figures``.
    """
    lines, block_files = _of_day(lines, day), _of_day(block_files, day)
    records = {"raw_stream_events": landed.stream_records(lines), "raw_conversions": landed.conversion_records(lines),
               "raw_blocks": landed.block_records(block_files)}
    raw = {name: append_records(wh, rows, name) for name, rows in records.items()}
    new = {name: _day_of_raw(wh, name, rows, day) for name, rows in raw.items()}

    tables = inc.IncrementalTargets.in_warehouse(wh)
    txs, summary = wh.path("projected_block_transactions"), wh.path("projected_block_summary")
    inc.backfill_events(tables.events, new["raw_stream_events"], txs, summary)
    inc.merge_latest(tables.conversions, new["raw_conversions"], inc.dedup_conversions_batch)
    inc.merge_latest(tables.blocks, new["raw_blocks"], inc.dedup_blocks_batch)
    events = _stored(tables.events, inc.dedup_events_batch(raw["raw_stream_events"]))
    rates = _stored(tables.conversions, inc.dedup_conversions_batch(raw["raw_conversions"]))
    blocks = _stored(tables.blocks, inc.dedup_blocks_batch(raw["raw_blocks"]))

    for name, path, build in (("projected_block_transactions", txs, facts.fact_transactions),
                              ("projected_block_summary", summary, lambda e: facts.sequence_summary(facts.fact_transactions(e)))):
        if wh.exists(name):
            wh.stage_in_place(name, path, required="sequence")
        else:  # no delta has been loaded yet
            wh.stage(build(events).withColumn(BUCKET, inc.sequence_bucket()), name, [BUCKET])
    wh.stage(facts.fact_blocks(blocks), "block_facts")
    wh.stage(facts.fact_conversions(rates), "conversion_facts")
    wh.release(str(day))

    models = {**staged_views(raw), "dedup_stream_events": events, "dedup_conversions": rates, "dedup_blocks": blocks} | {
        name: wh.table(name) for name in ("projected_block_transactions", "projected_block_summary", "block_facts", "conversion_facts")}
    tests = wh.append(run_data_tests(models).withColumn("day", F.lit(day)), "data_test_results", ["day"])
    log.info("%s: %d data tests failed", day, tests.where((F.col("day") == F.lit(day)) & ~F.col("passed")).count())

    figures = dashboard.dashboard_kpis(wh.table("block_facts"), wh.table("conversion_facts"), wh.table("projected_block_summary"), newest_transactions(wh))
    return wh.append(figures.withColumn("day", F.lit(day)), FIGURES, ["day"]).where(F.col("day") == F.lit(day))
