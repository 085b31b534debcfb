"""Residence of txids against a plain-Python reading, with a txid that recurs very often."""

import random
from datetime import datetime, timedelta

from nextblock.operators.transactions import txid_residence


def test_residence_equals_brute_force(spark):
    rnd = random.Random(3)
    start = datetime(2026, 2, 2)
    rows = [("hot" if rnd.random() < 0.4 else f"t{rnd.randrange(60)}", s := rnd.randrange(200), rnd.choice(["added", "changed", "removed", "removed"]),
             start + timedelta(seconds=s)) for _ in range(600)]
    rows.append((None, 1, "added", start))
    timed = spark.createDataFrame(rows, "txid string, sequence bigint, event_type string, event_ts timestamp_ntz")
    expected = {}
    for txid in {r[0] for r in rows if r[0]}:
        added = min((r[1] for r in rows if r[0] == txid and r[2] == "added"), default=None)
        if added is not None:
            removed = min((r[1] for r in rows if r[0] == txid and r[2] == "removed" and r[1] > added), default=None)
            expected[txid] = (added, removed, None if removed is None else float(removed - added))
    for chunk in (4, 4096):
        got = {r.txid: (r.added_seq, r.removed_seq, r.residence_s) for r in txid_residence(timed, chunk).collect()}
        assert got == expected


def test_txids_are_not_gathered_on_the_driver(spark):
    timed = spark.sql("SELECT * FROM VALUES ('a', 1L, 'added', TIMESTAMP_NTZ'2026-02-02'), ('a', 2L, 'removed', TIMESTAMP_NTZ'2026-02-03') AS t(txid, sequence, event_type, event_ts)")
    found = txid_residence(timed)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r.added_seq, r.removed_seq, r.residence_s) for r in found.collect()] == [(1, 2, 86400.0)]
