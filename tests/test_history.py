"""The projected next block over time, against a replay in plain Python."""

import json
import random
from datetime import datetime, timedelta

import pytest
from conftest import landed_rows, ts
from pyspark.sql import functions as F

from nextblock.operators import dedup, events, history
from nextblock.operators.transactions import packed_txid, txid_text
from nextblock.plans import history as build
from nextblock.plans.warehouse import Warehouse
from nextblock.sources import landed


def _entry(rng):
    """A transaction made up for the test."""
    fee, size, rate = (rng.choice([None, "n/a", rng.randint(1, 900) / 4]) for _ in range(3))
    return [f"t{rng.randint(1, 12)}" if rng.random() > 0.05 else None, fee, size, 5, rate, 0, 7]


def _messages(rng, n):
    start = datetime(2026, 2, 2)
    for sequence in rng.sample(range(3 * n), n):
        body = {"index": 0, "sequence": sequence}
        if rng.random() < 0.15:
            body["blockTransactions"] = [_entry(rng) for _ in range(rng.randint(0, 9))]
        if rng.random() < 0.9:
            body["delta"] = {"added": [_entry(rng) for _ in range(rng.randint(0, 4))], "changed": [_entry(rng) for _ in range(rng.randint(0, 3))],
                             "removed": [f"t{rng.randint(1, 12)}" for _ in range(rng.randint(0, 4))]}
        yield sequence, start + timedelta(seconds=sequence), body


def _replay(messages, sets=None):
    block, out = {}, {}
    number = lambda x: x if isinstance(x, (int, float)) else None
    for sequence, at, body in sorted(messages, key=lambda m: m[0]):
        if "blockTransactions" in body:
            block = {t[0]: t for t in body["blockTransactions"] if t[0]}
        delta = body.get("delta", {})
        for t in delta.get("added", []) + delta.get("changed", []):
            if t[0]:
                block[t[0]] = t
        for txid in delta.get("removed", []):
            block.pop(txid, None)
        if sets is not None:
            sets[sequence] = dict(block)
        fees, sizes, rates = ([number(t[i]) for t in block.values() if number(t[i]) is not None] for i in (1, 2, 4))
        out[sequence] = (at, len(block), sum(int(f + 0.5) for f in fees), sum(sizes), sum(rates) / len(rates) if rates else None)
    return out


@pytest.mark.parametrize("chunk", [7, 4096])
def test_history_equals_a_replay(spark, tmp_path, monkeypatch, chunk):
    monkeypatch.setattr(build, "CHUNK", chunk)
    messages = list(_messages(random.Random(5), 60))
    lines = [json.dumps({"ts": at.isoformat() + "+00:00", "payload": {landed.DELTA_KIND: body}}) for _, at, body in messages]
    raw = landed.load_stream_events(landed_rows(spark, lines, ts("2026-02-03T00:00:00")))
    got = {r.sequence: tuple(r)[1:] for r in build.next_block_history(raw, Warehouse(spark, str(tmp_path))).collect()}
    expected = _replay(messages)
    assert got.keys() == expected.keys()
    for sequence, row in expected.items():
        assert got[sequence][:3] == row[:3]
        assert got[sequence][3:] == pytest.approx(row[3:], abs=1e-9)


def _raw(spark, messages):
    lines = [json.dumps({"ts": at.isoformat() + "+00:00", "payload": {landed.DELTA_KIND: body}}) for _, at, body in messages]
    return landed.load_stream_events(landed_rows(spark, lines, ts("2026-02-03T00:00:00")))


@pytest.mark.parametrize("chunk", [7, 4096])
def test_stays_and_fee_levels_equal_a_replay(spark, tmp_path, monkeypatch, chunk):
    monkeypatch.setattr(build, "CHUNK", chunk)
    messages = list(_messages(random.Random(8), 60))
    sets, at = {}, {sequence: when for sequence, when, _ in messages}
    _replay(messages, sets)
    number = lambda x: x if isinstance(x, (int, float)) else None

    stays, inside = [], {}
    for sequence, block in [*sorted(sets.items()), (None, {})]:
        for txid in set(inside) - set(block):
            stays.append((txid, inside[txid][0], sequence, at[inside[txid][0]], at.get(sequence), *inside.pop(txid)[1]))
        for txid, t in block.items():
            inside[txid] = (inside.get(txid, (sequence,))[0], (None if number(t[1]) is None else int(t[1] + 0.5), number(t[2]), number(t[4])))
    got = build.next_block_stays(_raw(spark, messages), Warehouse(spark, str(tmp_path / "stays")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(stays, key=str)

    start = datetime(2026, 2, 2)
    blocks = spark.createDataFrame([(f"b{i}", i, start + timedelta(seconds=5 * i - 20.5), 1, 4) for i in range(50)], BLOCKS)
    levels = build.block_fee_levels(_raw(spark, messages), blocks, Warehouse(spark, str(tmp_path / "levels")))
    expected = []
    for i in range(50):
        seen = [s for s in sets if s <= 5 * i - 20.5]
        rates = sorted(number(t[4]) for t in sets[max(seen)].values() if number(t[4]) is not None) if seen else []
        least = lambda percent: next((r for k, r in enumerate(rates, 1) if 100 * k >= percent * len(rates)), None)
        expected.append((f"b{i}", i, start + timedelta(seconds=5 * i - 20.5), max(seen, default=None), len(rates), least(0), least(10), least(50), least(90)))
    assert sorted(map(tuple, levels.collect()), key=lambda r: r[1]) == expected


def test_values_of_any_size_count(spark, tmp_path):
    def message(sequence, delta):
        return sequence, datetime(2026, 2, 2), {"index": 0, "sequence": sequence, "delta": delta}

    messages = [message(1, {"added": [["a", 1, 3e20, 1, 2e-15, 0, 0], ["b", 1, 0.25, 1, 4e-15, 0, 0]]}), message(2, {"removed": ["a"]})]
    rows = sorted(build.next_block_history(_raw(spark, messages), Warehouse(spark, str(tmp_path))).collect())
    assert [(r.total_vsize, r.avg_fee_rate) for r in rows] == [(3e20, pytest.approx(3e-15)), (0.25, pytest.approx(4e-15))]


HISTORY = "sequence bigint, received_at timestamp_ntz, tx_count bigint, total_fee bigint, total_vsize double, avg_fee_rate double"
BLOCKS = "block_id string, height bigint, block_time timestamp_ntz, tx_count bigint, weight bigint"


def test_projection_at_the_time_of_a_block(spark):
    a, b = ts("2026-02-02T10:00:00"), ts("2026-02-02T12:30:00")
    past = spark.createDataFrame([(1, a, 10, 1, 5.0, 1.0), (3, a, 30, 1, 7.0, 3.0), (2, a, 20, 1, 6.0, 2.0), (4, None, 1, 1, 1.0, 1.0)], HISTORY)
    blocks = spark.createDataFrame(
        [("early", 1, ts("2026-02-02T09:59:59"), 5, 10), ("same", 2, a, None, 6), ("late", 3, b, 7, None), ("none", 4, None, 1, 1)], BLOCKS)
    got = {r.block_id: tuple(r)[3:] for r in history.projection_vs_mined(blocks, past).collect()}
    assert got == {"early": (None, None, None, 5, None, 2.5), "same": (3, a, 30, None, 7.0, 1.5), "late": (3, a, 30, 7, 7.0, None)}

    rates = spark.createDataFrame([(a, 5), (b, None), (ts("2026-02-02T10:59:00"), 6)], "conversion_time timestamp_ntz, usd bigint")
    hours = {r.hour.hour: tuple(r)[1:] for r in history.hourly_history(blocks, past, rates).collect()}
    assert hours == {9: (1, 5, None, None, None, None), 10: (1, 0, 30, 7.0, 3.0, 6), 12: (1, 7, None, None, None, None)}


def test_messages_whose_key_was_reused(spark):
    def line(sequence, sent, added):
        return json.dumps({"ts": sent, "payload": {landed.DELTA_KIND: {"sequence": sequence, "delta": {"added": ["x"] * added}}}})

    one, two = ts("2026-02-02T01:00:00"), ts("2026-02-02T02:00:00")
    lines = [(line(1, "a", 1), one), (line(1, "a", 2), one), (line(1, "b", 3), two), (line(1, None, 4), one), (line(2, "a", 1), one), (line(2, "a", 1), two)]
    sent = events.messages(landed.load_stream_events(landed_rows(spark, lines)))
    got = {tuple(r) for r in events.reused_event_keys(sent).collect()}
    assert got == {(1, None, "a", "b", 2), (1, None, None, "b", 4)}


def test_a_message_is_moved_once_for_all_its_transactions(spark):
    rows = _raw(spark, _messages(random.Random(3), 5)).withColumns({"received_at": F.col("ingested_at"), "full_list": events.full_list()})
    latest = dedup.latest_per_key(rows, ["sequence"], dedup.STREAM_ORDER, ["received_at", "delta", "full_list"])
    plan = build._states(latest)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_packed_txids_are_exact(spark):
    txids = ["ab" * 32, "AB" * 32, "ab" * 32 + "\n", "ab" * 16, "x" * 31, "é", "", None]  # made up for the test
    rows = spark.createDataFrame([(t,) for t in txids], "txid string").select("txid", packed_txid("txid").alias("tx"))
    assert [r[0] for r in rows.select(txid_text("tx")).collect()] == txids
    assert rows.select("tx").distinct().count() == len(txids)
