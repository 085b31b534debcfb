"""The flagship chain on a hand-made feed: raw, staged, dedup, facts and summary."""

from pyspark.sql import functions as F

from conftest import landed_rows, ts
from nextblock.operators import dashboard, dedup, facts
from nextblock.sources import landed

T1, T2 = ts("2026-01-01 00:01:00"), ts("2026-01-01 00:02:00")
# Seven made-up deltas: removals, a later copy of (101, 0), a second block index,
# a short tuple, a fee of 10.5, an empty delta and a non-JSON frame.
LINES = [
    ('{"payload":{"projected-block-transactions":{"index":0,"sequence":100,"delta":{"added":[["a",1800,150.5,7000000,12.5,3,1760000000],["b",1000,100,50000,10,0,1760000040]],"removed":["z"],"changed":[]}}}}', T1),
    ('{"payload":{"projected-block-transactions":{"index":0,"sequence":101,"delta":{"added":[["c",1,1,1,1,0,1]]}}}}', T1),
    ('{"payload":{"projected-block-transactions":{"index":0,"sequence":102,"delta":{"added":[],"removed":[],"changed":[]}}}}', T1),
    ('{"payload":{"raw":"not json"}}', T1),
    ('{"payload":{"projected-block-transactions":{"index":0,"sequence":101,"delta":{"changed":[["a",3000,150,7000000,20,0,1760000000]]}}}}', T2),
    ('{"payload":{"projected-block-transactions":{"index":1,"sequence":101,"delta":{"added":[["d",10.5]]}}}}', T2),
    ('{"payload":{"projected-block-transactions":{"index":0,"sequence":103,"delta":{"removed":["a","b"]}}}}', T2),
]


def build(spark):
    raw = landed.load_stream_events(landed_rows(spark, LINES))
    staged = dedup.stage_stream_events(raw)
    events = dedup.dedup_stream_events(raw)
    txs = facts.fact_transactions(events)
    summary = facts.sequence_summary(txs)
    return raw, staged, events, txs, summary


def test_row_counts(spark):
    raw, staged, events, txs, summary = build(spark)
    assert [raw.count(), staged.count(), events.count(), txs.count(), summary.count()] == [7, 6, 5, 7, 3]


def test_summary_values(spark):
    *_, summary = build(spark)
    got = {r["sequence"]: r for r in summary.collect()}
    assert set(got) == {100, 101, 103}
    s100, s101, s103 = got[100], got[101], got[103]
    assert (s100.tx_count, s100.total_fee, s100.total_value) == (3, 2800, 7050000)
    assert abs(s100.total_vsize - 250.5) < 1e-9 and abs(s100.avg_fee_rate - 11.25) < 1e-9
    assert (s100.first_tx_unix_timestamp, s100.last_tx_unix_timestamp) == (1760000000, 1760000040)
    assert s100.last_seen_at == T1
    # The later copy of (101, 0) wins; index 1's short tuple gives NULL measures but fee 10.5 rounds to 11.
    assert (s101.tx_count, s101.total_fee, s101.total_value) == (2, 3011, 7000000)
    assert s101.total_vsize == 150.0 and s101.avg_fee_rate == 20.0 and s101.last_seen_at == T2
    assert s103.tx_count == 2 and s103.total_fee is None and s103.total_vsize is None and s103.avg_fee_rate is None


def test_latest_views(spark):
    *_, txs, summary = build(spark)
    latest = dashboard.latest_summary(summary).collect()
    assert len(latest) == 1 and latest[0].sequence == 103
    assert latest[0].total_fee == 0.0 and latest[0].total_vsize == 0.0
    # The newest sequence holds only removals, so no points.
    assert dashboard.latest_sequence_points(txs).count() == 0
    assert dashboard.fee_rate_histogram(txs).count() == 0


def test_one_scan_and_no_python_udf(spark):
    *_, txs, summary = build(spark)
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Scan ExistingRDD") + plan.count("FileScan") <= 1


def test_sum_of_counts_equals_fact_rows(spark):
    *_, txs, summary = build(spark)
    assert summary.agg(F.sum("tx_count")).first()[0] == txs.count()
