"""Incremental merges against small hand-made loads."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from nextblock.functions.time import ntz_literal
from nextblock.plans import incremental as inc
from nextblock.plans.upsert import BUCKET, KeyedTable
from nextblock.plans.warehouse import Warehouse

RAW = ("ingested_at timestamp_ntz, source_file string, line_no bigint, index_pos bigint, sequence bigint, delta string, raw string")


def at(hour, minute=0):
    return datetime(2026, 1, 2, hour, minute)


def raw_events(spark, rows):
    df = spark.createDataFrame([(t, "f", n, i, s, d, None) for n, (t, i, s, d) in enumerate(rows)], RAW)
    return df.withColumn("delta", F.parse_json("delta")).withColumn("raw", F.parse_json("raw"))


def stored(table):
    return sorted((r.sequence, r.index_pos or 0, r.ingested_at) for r in table.rows().collect())


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_second_run_takes_all_newer_rows(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        raw = raw_events(spark, [(at(1), 0, 5, "{}"), (at(2), 0, 9000, "{}"), (at(2, 1), 0, 5, "{}"), (at(9), None, 7, "{}"), (at(20), 0, 8, "{}")])
        table = inc.events_table(spark, Warehouse.for_run(spark, "test").path("events"))
        inc.merge_incremental(table, raw.where(F.col("ingested_at") <= ntz_literal(at(2))), inc.dedup_events_batch)
        inc.merge_incremental(table, raw, inc.dedup_events_batch)
        assert stored(table) == [(5, 0, at(2, 1)), (7, 0, at(9)), (8, 0, at(20)), (9000, 0, at(2))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_rerun_after_a_run_that_replaced_only_some_partitions(spark):
    first, second = [(at(1), 0, 5, "{}"), (at(1), 0, 9000, "{}")], [(at(3), 0, 5, "{}"), (at(3), 0, 9001, "{}")]
    table = inc.events_table(spark, Warehouse.for_run(spark, "test").path("events"))
    inc.merge_incremental(table, raw_events(spark, first), inc.dedup_events_batch)
    # The unfinished run got as far as the partition of sequence 5.
    table.upsert(inc.dedup_events_batch(raw_events(spark, second[:1])))
    inc.merge_incremental(table, raw_events(spark, first + second), inc.dedup_events_batch)
    assert stored(table) == [(5, 0, at(3)), (9000, 0, at(1)), (9001, 0, at(3))]


def test_upsert_without_success_markers(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        table = inc.events_table(spark, Warehouse.for_run(spark, "test").path("events"))
        for rows in ([(at(1), 0, 5, "{}")], [(at(2), 0, 6, "{}")]):
            table.upsert(inc.dedup_events_batch(raw_events(spark, rows)))
        assert stored(table) == [(5, 0, at(1)), (6, 0, at(2))]
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_block_whose_height_changes_is_stored_once(spark):
    table = inc.blocks_table(spark, Warehouse.for_run(spark, "test").path("blocks"))
    schema = "id string, height bigint, ingested_at timestamp_ntz, source_file string"
    table.upsert(spark.createDataFrame([("b1", None, at(1), "f"), ("b2", 7, at(1), "f")], schema))
    table.upsert(spark.createDataFrame([("b1", 5000, at(2), "g")], schema))
    assert sorted((r.id, r.height) for r in table.rows().collect()) == [("b1", 5000), ("b2", 7)]


def test_summary_of_an_event_that_becomes_empty_is_removed(spark):
    wh = Warehouse.for_run(spark, "test")
    events, facts_path, summary_path = inc.events_table(spark, wh.path("events")), wh.path("facts"), wh.path("summary")
    empty = '{"added":[],"changed":[],"removed":[]}'
    counts = []
    # Made-up deltas: nothing, one removed transaction, nothing again.
    for hour, delta in ((1, empty), (2, '{"removed":["t1"]}'), (3, empty)):
        inc.backfill_events(events, raw_events(spark, [(at(hour), 0, 5, delta)]), facts_path, summary_path)
        counts.append(inc.read_touched(spark, summary_path, "sequence").drop(BUCKET).count())
    assert counts == [0, 1, 0]


def test_the_last_row_of_a_key_wins_within_a_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "keyed"), ["k"], F.col("k") % 2, ["n"])
    for numbers, last in (([1, 3, 2], 3), ([2], 3), ([5, 4], 5)):
        table.upsert(spark.createDataFrame([(7, n) for n in numbers], "k long, n long"), rule="latest")
        assert [tuple(r) for r in table.rows().collect()] == [(7, last)]
