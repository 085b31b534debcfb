"""Reports on what a load lost, from small made-up lines."""

from conftest import landed_rows, ts
from nextblock.operators import dedup, facts
from nextblock.sources import landed

T1, T2 = ts("2026-01-01 00:59:00"), ts("2026-01-01 01:00:00")


def delta(sequence, fee):
    return f'{{"payload":{{"projected-block-transactions":{{"index":0,"sequence":{sequence},"delta":{{"added":[["t",{fee},null]]}}}}}}}}'


def block_files(spark, bodies):
    rows = [("batch/f", T1, T1, b) for b in bodies]
    return spark.createDataFrame(rows, "source_file string, landed_at timestamp_ntz, loaded_at timestamp_ntz, body string")


def test_load_report(spark):
    lines = landed_rows(spark, [(delta(1, 5), T1), ("", T1), ("{broken", T1), (delta(2, 5), T2), ("{} {}", T2)])
    rows = landed.load_report(lines, block_files(spark, ["[]", '[{"id":"a"},{"id":"b"}]', "{}", "oops"])).collect()
    assert {(r.run_start, r.route, r.loaded, r.quarantined) for r in rows} == {
        (ts("2026-01-01 00:00:00"), "stream", 1, 1), (T2, "stream", 1, 1), (ts("2026-01-01 00:00:00"), "batch", 3, 1)}


def test_lost_fields_and_entries(spark):
    events = landed.load_stream_events(landed_rows(spark, [(delta('"n/a"', 5), T1), (delta(7, "true"), T1), (delta("null", 5), T1)]))
    rates = landed.load_conversions(landed_rows(spark, [('{"payload":{"conversions":{"time":1,"USD":{},"EUR":null}}}', T1)], source_file="conversions/f"))
    blocks = landed.load_blocks(block_files(spark, ['[{"id":1,"height":"x","bits":"7"}]']))
    lost = landed.uncastable_fields(events, rates, blocks).collect()
    assert {(r.route, r.line_no, r.column_name, str(r.raw_value.toPython())) for r in lost} == {
        ("stream", 1, "sequence", "n/a"), ("conversions", 1, "usd", "{}"), ("batch", None, "height", "x")}
    bad = facts.uncastable_entries(facts.fact_transactions(dedup.dedup_stream_events(events))).collect()
    assert [(r.sequence, r.tx_index, r.column_name, r.raw_value.toPython()) for r in bad] == [(7, 0, "fee", True)]
