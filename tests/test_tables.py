"""Laws and brute-force checks on the smallest test tables."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from nextblock.operators import transactions as tx
from nextblock.operators import rates
from nextblock.plans.models import Feeds
from nextblock.plans import incremental as inc
from nextblock.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def feeds(spark, small_dir):
    return Feeds.from_folder(spark, small_dir)


def test_counts_agree(feeds):
    total = feeds.summary.agg(F.sum("tx_count")).first()[0]
    assert total == feeds.transactions.count()
    counts = tx.event_type_counts(feeds.transactions).join(feeds.summary, "sequence")
    assert counts.filter(F.col("added") + F.col("changed") + F.col("removed") != F.col("tx_count")).count() == 0


def test_dedup_keys_unique(feeds):
    d = feeds.dedup_stream_events
    assert d.count() == d.select("sequence", "index_pos").distinct().count()


def test_current_block_matches_replay(feeds):
    t = feeds.transactions.filter("txid is not null").select(
        "index_pos", "txid", "sequence", "event_type", "tx_index", "fee").toPandas()
    rank = {"added": 0, "changed": 1, "removed": 2}
    t["r"] = t["event_type"].map(rank)
    last = t.sort_values(["sequence", "r", "tx_index"]).groupby(["index_pos", "txid"], dropna=False).tail(1)
    want = set(map(tuple, last[last.event_type != "removed"][["index_pos", "txid", "sequence"]].values.tolist()))
    got = {(r.index_pos, r.txid, r.since_sequence) for r in tx.current_projected_block(feeds.transactions).collect()}
    assert got == want


def test_fee_bumps_match_brute_force(feeds):
    t = feeds.transactions.filter("event_type in ('added','changed') and txid is not null and fee is not null").select(
        "sequence", "index_pos", "tx_index", "event_type", "txid", "fee").toPandas()
    t["r"] = (t.event_type == "changed").astype(int)
    t = t.sort_values(["txid", "sequence", "r", "index_pos", "tx_index"])
    t["prev"] = t.groupby("txid")["fee"].shift(1)
    want = t[(t.event_type == "changed") & t.prev.notna() & (t.prev < t.fee)]
    got = tx.fee_bumps(feeds.transactions, chunk=2).toPandas()
    assert sorted(zip(want.sequence, want.index_pos, want.tx_index)) == sorted(
        zip(got.sequence, got.index_pos, got.tx_index))


def test_heavy_hitters_bounds(feeds):
    t = feeds.transactions.filter("txid is not null")
    n = t.count()
    exact = {r.txid: r.c for r in t.groupBy("txid").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.txid: r.est_entries for r in tx.heavy_txids_approx(feeds.transactions).collect()}
    assert {k for k, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(exact[k] >= 0.0005 * n and abs(v - exact[k]) <= 0.0001 * n for k, v in got.items())


def test_asof_matches_brute_force(feeds):
    got = rates.price_vs_congestion(feeds.summary, feeds.conversion_facts).toPandas()
    r = feeds.conversion_facts.filter("usd is not null and conversion_time is not null").toPandas()
    for row in got.itertuples():
        earlier = r[r.conversion_time <= row.last_seen_at]
        if earlier.empty:
            assert pd.isna(row.usd)
        else:
            best = earlier.sort_values("conversion_time").iloc[-1]
            assert row.usd == best.usd and row.usd_time == best.conversion_time


def test_incremental_equals_full_refresh(spark, feeds):
    wh = Warehouse.for_run(spark, "test_incremental")
    table = inc.events_table(spark, wh.path("events"))
    raw = feeds.raw_stream_events
    cutoff = raw.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    inc.merge_incremental(table, raw.filter(F.col("ingested_at") < F.lit(cutoff)), inc.dedup_events_batch)
    inc.merge_incremental(table, raw, inc.dedup_events_batch)
    cols = ["sequence", "index_pos", "ingested_at", "source_file", "line_no"]
    full = feeds.dedup_stream_events.select(*cols)
    got = table.rows().select(*cols)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    inc.merge_incremental(table, raw, inc.dedup_events_batch)
    assert table.rows().count() == full.count()
