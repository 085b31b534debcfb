"""Jobs: one function per published result, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the input tables (``landed_lines``,
``block_files``, ``ws_frames``, ``tip_polls``).  Jobs that the pipeline
materialises write their tables into a fresh warehouse folder under the
session's shared root and return the table read back; the others return a
lazy DataFrame.  Dashboard jobs read published tables that outlast the session.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextblock.functions.json import parse_json, vget_array
from nextblock.operators import blocks as blk
from nextblock.operators import dashboard as dash
from nextblock.operators import dedup, events, facts, history, landing, polls, quality, rates
from nextblock.operators import transactions as tx
from nextblock.plans import incremental as inc
from nextblock.plans import pipeline
from nextblock.plans import history as replay
from nextblock.plans.history import next_block_history as build_history
from nextblock.plans.models import Feeds
from nextblock.plans.warehouse import Warehouse
from nextblock.sources import files, landed, tables


def _feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds.from_folder(spark, data_dir)


# Loading -----------------------------------------------------------------

def load_stream_events_raw(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append landed stream lines to the lasting raw table; lines that are not JSON are kept apart in the same write."""
    records = landed.stream_records(tables.landed_lines(spark, data_dir))
    return pipeline.append_records(Warehouse.of_feeds(spark, data_dir, root), records, "raw_stream_events")


def load_conversions_raw(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append landed rates to the lasting raw table."""
    records = landed.conversion_records(tables.landed_lines(spark, data_dir))
    return pipeline.append_records(Warehouse.of_feeds(spark, data_dir, root), records, "raw_conversions")


def load_blocks_raw(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append the block objects of landed snapshots to the lasting raw table."""
    records = landed.block_records(tables.block_files(spark, data_dir))
    return pipeline.append_records(Warehouse.of_feeds(spark, data_dir, root), records, "raw_blocks")


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unparseable line or snapshot, written under one error folder per route."""
    f = _feeds(spark, data_dir)
    wh = Warehouse.for_run(spark, "quarantine")
    table, _ = pipeline.write_quarantine(wh, f.quarantine, "errors")
    return table.select("route", "source_file", "line_no", "ingested_at", "reason")


def load_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rows loaded and quarantined per loader run and route, added to the lasting report of all runs."""
    report = landed.load_report(tables.landed_lines(spark, data_dir), tables.block_files(spark, data_dir))
    dated = report.withColumn(pipeline.LOAD_DATE, F.to_date("run_start"))
    return Warehouse.of_feeds(spark, data_dir, root).append(dated, "load_report", [pipeline.LOAD_DATE]).drop(pipeline.LOAD_DATE)


def uncastable_load_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields lost at load, written beside the raw tables."""
    f = _feeds(spark, data_dir)
    wh = Warehouse.for_run(spark, "uncastable_load_fields")
    return wh.write(landed.uncastable_fields(f.raw_stream_events, f.raw_conversions, f.raw_blocks), "uncastable_load_fields")


def uncastable_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta entries with a numeric slot that did not decode, written beside the fact table."""
    wh = Warehouse.for_run(spark, "uncastable_entries")
    txs = wh.write(_feeds(spark, data_dir).transactions, "projected_block_transactions")
    return wh.write(facts.uncastable_entries(txs), "uncastable_entries")


def records_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.records_per_file(tables.landed_lines(spark, data_dir))


def payload_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.payload_shapes(tables.landed_lines(spark, data_dir))


def raw_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feeds(spark, data_dir).raw_stream_events.agg(F.count(F.lit(1)).alias("raw_events"))


def latest_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.latest_file_records(tables.landed_lines(spark, data_dir))


def tail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.tail_records(tables.landed_lines(spark, data_dir))


def route_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.route_frames(tables.ws_frames(spark, data_dir))


# Deduplicated and fact models ---------------------------------------------

def dedup_stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    wh = Warehouse.for_run(spark, "dedup_stream_events")
    return wh.write(f.dedup_stream_events, "dedup_stream_events")


def dedup_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    wh = Warehouse.for_run(spark, "dedup_conversions")
    return wh.write(f.dedup_conversions, "dedup_conversions")


def dedup_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    wh = Warehouse.for_run(spark, "dedup_blocks")
    return wh.write(f.dedup_blocks, "dedup_blocks")


def projected_block_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction fact table, with a report of undecodable numeric slots."""
    f = _feeds(spark, data_dir)
    wh = Warehouse.for_run(spark, "projected_block_transactions")
    txs = wh.write(f.transactions, "projected_block_transactions")
    wh.write(facts.uncastable_entries(txs), "uncastable_entries")
    return txs


def projected_block_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: landed lines to the per-sequence summary, every stage written."""
    f = _feeds(spark, data_dir)
    wh = Warehouse.for_run(spark, "projected_block_summary")
    return pipeline.stream_pipeline(f, wh)["projected_block_summary"]


def block_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    wh = Warehouse.for_run(spark, "block_facts")
    return wh.write(f.block_facts, "block_facts")


def conversion_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    wh = Warehouse.for_run(spark, "conversion_facts")
    return wh.write(f.conversion_facts, "conversion_facts")


def refresh_all_models(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild and publish all models, whether or not the feeds changed; row count per model."""
    wh = Warehouse.of_feeds(spark, data_dir, root)
    return pipeline.full_refresh(_feeds(spark, data_dir), wh, pipeline.feeds_state(spark, data_dir))["model_counts"]


def data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results of the declared data tests, which every refresh runs over what it writes."""
    return _published(spark, data_dir, "data_test_results")


FRESHNESS_NOW = datetime(2026, 2, 5, 0, 0, 0)


def source_freshness(spark: SparkSession, data_dir: str, now: datetime = FRESHNESS_NOW) -> DataFrame:
    f = _feeds(spark, data_dir)
    return quality.source_freshness(spark, {
        "raw_stream_events": f.raw_stream_events.select("ingested_at"),
        "raw_conversions": f.raw_conversions.select("ingested_at"),
        "raw_blocks": f.raw_blocks.select("ingested_at"),
    }, now)


# Dashboard: reads published tables, which are refreshed first if the feeds changed ------

def _published(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return pipeline.refreshed(spark, data_dir).table(name)


def _newest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.newest_transactions(pipeline.refreshed(spark, data_dir))


def priced_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.priced_transactions(_published(spark, data_dir, "projected_block_transactions"))


def latest_sequence_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.latest_sequence_transactions(_newest_transactions(spark, data_dir))


def latest_sequence_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.latest_sequence_points(_newest_transactions(spark, data_dir))


def fee_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.fee_rate_histogram(_newest_transactions(spark, data_dir))


def vsize_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.vsize_histogram(_newest_transactions(spark, data_dir))


def recent_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.recent_blocks(_published(spark, data_dir, "block_facts"))


def recent_usd_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.recent_usd_rates(_published(spark, data_dir, "conversion_facts"))


def latest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.latest_summary(_published(spark, data_dir, "projected_block_summary"))


def latest_block(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.latest_block(_published(spark, data_dir, "block_facts"))


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = landed.accepted(pipeline.refreshed(spark, data_dir).read("raw_stream_events"))
    return dash.recent_events(dedup.stage_stream_events(raw))


def published_kpis(wh: Warehouse) -> DataFrame:
    """The dashboard's headline figures from the published tables of ``wh``."""
    return dash.dashboard_kpis(*(wh.table(name) for name in ("block_facts", "conversion_facts", "projected_block_summary")),
                               pipeline.newest_transactions(wh))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_kpis(pipeline.refreshed(spark, data_dir))


def tracked_index_summary(spark: SparkSession, data_dir: str, index: int = 0) -> DataFrame:
    return dash.tracked_index_summary(_feeds(spark, data_dir).transactions, index)


# Transactions ------------------------------------------------------------

def removed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.removed_transactions(_feeds(spark, data_dir).transactions)


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.event_type_counts(_feeds(spark, data_dir).transactions)


def transaction_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.transaction_dimension(_feeds(spark, data_dir).transactions)


def current_projected_block(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.current_projected_block(_feeds(spark, data_dir).transactions)


def hot_txids(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.hot_txids(_feeds(spark, data_dir).transactions)


def fee_bumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.fee_bumps(_feeds(spark, data_dir).transactions)


def txid_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.txid_residence(_feeds(spark, data_dir).timed_transactions)


def projected_stats_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.projected_stats_windows(_feeds(spark, data_dir).timed_transactions)


def distinct_txids_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.distinct_txids_hourly(_feeds(spark, data_dir).timed_transactions)


def fee_rate_quantiles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.fee_rate_quantiles_hourly(_feeds(spark, data_dir).timed_transactions)


def heavy_txids_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.heavy_txids_approx(_feeds(spark, data_dir).transactions)


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.sequence_gaps(_feeds(spark, data_dir).dedup_events_for_facts)


def full_list_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.full_list_frames(_feeds(spark, data_dir).dedup_stream_events)


def reused_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages lost because a later-loaded one reused their sequence and index."""
    wh = Warehouse.for_run(spark, "reused_event_keys")
    return events.reused_event_keys(wh.write(events.messages(_feeds(spark, data_dir).raw_stream_events), "messages"))


# History of the projected block ---------------------------------------------

def next_block_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole projected next block after every message, written as a table."""
    return build_history(_feeds(spark, data_dir).raw_stream_events, Warehouse.for_run(spark, "next_block_history"))


def projection_vs_mined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mined block with the projection at its time."""
    f, wh = _feeds(spark, data_dir), Warehouse.for_run(spark, "projection_vs_mined")
    return history.projection_vs_mined(wh.write(f.block_facts, "block_facts"), build_history(f.raw_stream_events, wh))


def next_block_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each transaction entered and left the projected next block."""
    return replay.next_block_stays(_feeds(spark, data_dir).raw_stream_events, Warehouse.for_run(spark, "next_block_stays"))


def block_fee_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a transaction had to pay to be in the projected next block when each block was mined."""
    f = _feeds(spark, data_dir)
    return replay.block_fee_levels(f.raw_stream_events, f.block_facts, Warehouse.for_run(spark, "block_fee_levels"))


def publish_hourly_history(wh: Warehouse, raw_events: DataFrame) -> DataFrame:
    """Publish the projected block's history, and the hourly table over it and the published blocks and rates."""
    projected = wh.stage(build_history(raw_events, Warehouse.for_run(wh.spark, "next_block_history")), "next_block_history")
    hourly = wh.stage(history.hourly_history(wh.table("block_facts"), projected, wh.table("conversion_facts")), "hourly_history")
    wh.release()
    return hourly


def hourly_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Blocks, projections and rates per hour, published with the tables that it is built from."""
    wh = pipeline.refreshed(spark, data_dir, root)
    return publish_hourly_history(wh, landed.accepted(wh.read("raw_stream_events")))


# Blocks and rates ----------------------------------------------------------

def block_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return blk.block_intervals(_feeds(spark, data_dir).block_facts)


def main_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return blk.main_chain(_feeds(spark, data_dir).block_facts)


def block_discovery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    return blk.block_discovery_delay(f.block_elements, f.block_facts)


def repeated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return blk.repeated_snapshots(tables.block_files(spark, data_dir))


def daily_block_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return blk.daily_block_stats(_feeds(spark, data_dir).block_facts)


def block_cadence_vs_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    return blk.block_cadence_vs_projected(f.block_facts, f.timed_transactions)


def usd_hourly_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.usd_hourly_ohlc(_feeds(spark, data_dir).conversion_facts)


def rates_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rates_long(_feeds(spark, data_dir).conversion_facts)


def price_vs_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    f, wh = _feeds(spark, data_dir), Warehouse.for_run(spark, "price_vs_congestion")
    return rates.price_vs_congestion(wh.write(f.summary, "projected_block_summary"), wh.write(f.conversion_facts, "conversion_facts"))


# Delivery and polling ------------------------------------------------------

def connection_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.connection_sessions(tables.ws_frames(spark, data_dir))


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.delivery_gaps(tables.ws_frames(spark, data_dir), tables.landed_lines(spark, data_dir))


def frame_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every received frame and whether it was lost, kept, replaced or ignored."""
    messages = Warehouse.for_run(spark, "frame_trace").write(landing.landed_messages(tables.landed_lines(spark, data_dir)), "messages")
    return landing.frame_trace(tables.ws_frames(spark, data_dir), messages)


def backfill_misrouted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both deduplicated tables after records from the wrong folder were merged into them."""
    f, wh = _feeds(spark, data_dir), Warehouse.for_run(spark, "backfill_misrouted_records")
    targets = inc.IncrementalTargets.in_warehouse(wh)
    facts_path, summary_path = wh.path("projected_block_transactions"), wh.path("projected_block_summary")
    inc.backfill_events(targets.events, f.raw_stream_events, facts_path, summary_path)
    inc.merge_latest(targets.conversions, f.raw_conversions.where("conversion_time IS NOT NULL"), inc.dedup_conversions_batch)
    inc.backfill_misrouted(targets, f.landed, facts_path, summary_path)
    return landing.with_origin(targets.events.rows(), targets.conversions.rows())


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.duplicate_deliveries(tables.landed_lines(spark, data_dir))


def load_latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.load_latency_hourly(tables.landed_lines(spark, data_dir), tables.block_files(spark, data_dir))


def tip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return polls.tip_changes(tables.tip_polls(spark, data_dir))


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return polls.poll_health(tables.tip_polls(spark, data_dir))


def block_snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each poll's block list as the JSON file ``block_date=<date>/blocks_<HHMMSS>.json``.

    The result lists the files of the archive with the number of blocks read back from each.
    """
    wh = Warehouse.for_run(spark, "block_snapshot_archive")
    lists = wh.write(blk.snapshot_archive(tables.block_files(spark, data_dir), tables.tip_polls(spark, data_dir)), "lists")
    files.write_named_files(lists.select("file", F.col("blocks_json").alias("value")), wh.path("batch"))
    back = files.read_block_files(spark, wh.root, "batch")
    return back.select(F.col("source_file").alias("file"), F.size(vget_array(parse_json("body"))).alias("blocks"))


# Analyst SQL -------------------------------------------------------------

# An analyst's question over the published facts: per hour of load time, how
# many deltas arrived, how many entries they carried and the mean USD rate.
HOURLY_ACTIVITY_SQL = """
WITH deltas AS (
  SELECT make_timestamp_ntz(year(last_seen_at), month(last_seen_at), day(last_seen_at), hour(last_seen_at), 0, 0) AS hour, *
  FROM nextblock.projected_block_summary
), rates AS (
  SELECT make_timestamp_ntz(year(conversion_time), month(conversion_time), day(conversion_time), hour(conversion_time), 0, 0) AS hour, usd
  FROM nextblock.conversion_facts WHERE usd IS NOT NULL
)
SELECT s.*, r.mean_usd
FROM (SELECT hour, count(*) AS sequences, sum(tx_count) AS entries, avg(avg_fee_rate) AS mean_fee_rate FROM deltas GROUP BY hour) s
LEFT JOIN (SELECT hour, avg(usd) AS mean_usd FROM rates GROUP BY hour) r ON s.hour = r.hour
"""


def mart_sql_query(spark: SparkSession, data_dir: str, sql: str = HOURLY_ACTIVITY_SQL) -> DataFrame:
    """Run analyst SQL over the published tables ``nextblock.<name>``; the result stays distributed."""
    pipeline.refreshed(spark, data_dir).register()
    return spark.sql(sql)
