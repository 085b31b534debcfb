"""Values of facts, dashboard figures and checks on a small feed made up for the test."""

import json
from datetime import datetime

import pytest
from conftest import landed_rows, ts

from nextblock.operators import dashboard, dedup, facts, quality
from nextblock.plans import incremental as inc
from nextblock.sources import landed

NOON = ts("2026-01-01 12:00:00")
LATER = ts("2026-01-02 12:00:00")
TRANSACTIONS = ("sequence long, index_pos long, event_type string, tx_index long, ingested_at timestamp_ntz, txid string, fee long, "
                "vsize double, value long, fee_rate double, unix_timestamp long")


@pytest.fixture(scope="module")
def txs(spark):
    rows = [(7, 0, "added", 0, NOON, "a", 5, 100.0, 9, 1.5, 1), (7, 0, "changed", 0, NOON, "b", 6, 200.0, 9, 2.5, 2),
            (7, 1, "added", 0, NOON, "c", 7, 300.0, 9, 3.5, 3), (7, 0, "removed", 0, NOON, "d", None, None, None, None, None),
            (7, 0, "added", 1, NOON, "e", None, 100.0, 9, 1.5, 1), (7, 0, "added", 2, NOON, "f", 5, None, 9, 1.5, 1),
            (7, 0, "added", 3, NOON, "g", 5, 100.0, 9, None, 1), (6, 0, "added", 0, NOON, "h", 5, 100.0, 9, 9.5, 1)]
    return spark.createDataFrame(rows, TRANSACTIONS)


@pytest.fixture(scope="module")
def raw_blocks(spark):
    block = lambda i, height, when, **more: {"id": i, "height": height, "timestamp": when, "tx_count": 3, "size": 1_500_000, "weight": 3_990_500, **more}
    files = [("batch/1", NOON, [block("a", 10, 1767268800), block("b", 11, 1767268860)]),
             ("batch/2", LATER, [block("b", 11, 1767268860, tx_count=4), block("c", 11, 1767268860), block("late", 9, None)]),
             ("batch/3", NOON, [block("b", 11, 1767268860, tx_count=5)])]
    return landed.load_blocks(spark.createDataFrame([(f, at, at, json.dumps(b)) for f, at, b in files],
                                                    "source_file string, landed_at timestamp_ntz, loaded_at timestamp_ntz, body string"))


def conversions(spark, *rates):
    """Raw rates from (time, USD, load time)."""
    lines = [(json.dumps({"payload": {"conversions": {"time": t, "USD": usd}}}), at) for t, usd, at in rates]
    return landed.load_conversions(landed_rows(spark, lines, source_file="conversions/x"))


def test_priced_rows_and_newest_sequence(txs):
    keys = lambda rows: [r.txid for r in rows.orderBy("txid").collect()]
    assert keys(dashboard.priced_transactions(txs)) == ["a", "b", "c", "h"]
    assert keys(dashboard.latest_sequence_transactions(txs)) == ["a", "b", "c", "d", "e", "f", "g"]
    assert [(r.index_pos, r.event_type) for r in dashboard.latest_sequence_points(txs).collect()] == [(0, "added"), (0, "changed"), (1, "added")]
    assert dashboard.latest_sequence_points(txs, 2).count() == 2


def test_summary_of_one_projected_block(txs):
    rows = {r.sequence: r for r in dashboard.tracked_index_summary(txs, 1).collect()}
    assert list(rows) == [7] and (rows[7].tx_count, rows[7].total_fee, rows[7].avg_fee_rate) == (1, 7, 3.5)


def test_the_last_load_of_a_block_wins(raw_blocks):
    kept = {r.id: (r.tx_count, r.source_file) for r in dedup.dedup_blocks(raw_blocks).collect()}
    assert kept == {"a": (3, "batch/1"), "b": (4, "batch/2"), "c": (3, "batch/2"), "late": (3, "batch/2")}


def test_block_facts_scale_units_and_times(raw_blocks):
    rows = {r.block_id: r for r in facts.fact_blocks(dedup.dedup_blocks(raw_blocks)).collect()}
    assert (rows["a"].size_mb, rows["a"].weight_kwu, rows["a"].block_time, rows["late"].block_time) == (1.5, 3990.5, datetime(2026, 1, 1, 12), None)


def test_newest_blocks(raw_blocks):
    blocks = facts.fact_blocks(dedup.dedup_blocks(raw_blocks))
    assert [(r["rank"], r.block_id) for r in dashboard.recent_blocks(blocks, 3).orderBy("rank").collect()] == [(1, "c"), (2, "b"), (3, "a")]
    assert tuple(dashboard.latest_block(blocks).first()) == (11, datetime(2026, 1, 1, 12, 1))


def test_rates(spark):
    raw = conversions(spark, (100, 5, LATER), (100, 6, NOON), (200, 7.5, NOON), (None, 8, NOON), (300, "n/a", NOON))
    rates = facts.fact_conversions(dedup.dedup_conversions(raw))
    assert {r.conversion_time: r.usd for r in rates.collect()} == {datetime(1970, 1, 1, 0, 1, 40): 5, datetime(1970, 1, 1, 0, 3, 20): 8, None: 8,
                                                                  datetime(1970, 1, 1, 0, 5): None}
    assert [r.usd for r in dashboard.recent_usd_rates(rates, 2).collect()] == [8, None]


def test_incremental_rates_equal_a_full_load(spark, tmp_path):
    first, second = [(100, 5, NOON), (200, 6, NOON)], [(100, 7, LATER), (90_000, 8, LATER)]
    table = inc.conversions_table(spark, str(tmp_path / "rates"))
    inc.merge_incremental(table, conversions(spark, *first), inc.dedup_conversions_batch)
    for _ in range(2):
        inc.merge_incremental(table, conversions(spark, *first, *second), inc.dedup_conversions_batch)
    assert {r.conversion_time: r.usd for r in table.rows().collect()} == {100: 7, 200: 6, 90_000: 8} and table.rows().count() == 3


def test_last_loaded_events(spark):
    line = lambda n: json.dumps({"payload": {landed.DELTA_KIND: {"sequence": n}}})
    raw = landed.load_stream_events(landed_rows(spark, [(line(3), NOON), (line(1), LATER), (line(2), LATER), ("{}", LATER)]))
    assert [r.sequence for r in dashboard.recent_events(dedup.stage_stream_events(raw), 3).collect()] == [2, 1, 3]


def test_freshness(spark):
    at = lambda *times: spark.createDataFrame([(t,) for t in times], "ingested_at timestamp_ntz")
    rows = quality.source_freshness(spark, {"old": at(NOON), "new": at(NOON, LATER), "none": at()}, datetime(2026, 1, 2, 13))
    assert {r.source: (r.age_hours, r.status) for r in rows.collect()} == {"old": (25.0, "warn"), "new": (1.0, "pass"), "none": (None, "warn")}
