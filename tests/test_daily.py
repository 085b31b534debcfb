"""Daily runs against a refresh over everything loaded until then."""

import json

from conftest import landed_rows, ts

from nextblock.functions.time import ntz_literal
from nextblock.operators import dashboard
from nextblock.plans.daily import FIGURES, run_day
from nextblock.plans.models import Feeds
from nextblock.plans.warehouse import Warehouse

BLOCK_SCHEMA = "source_file string, landed_at timestamp_ntz, loaded_at timestamp_ntz, body string"


def _delta(sequence, size):
    added = [["made-up", 10, size, 5, 1.5, 0, 0]]
    return json.dumps({"payload": {"projected-block-transactions": {"index": 0, "sequence": sequence, "delta": {"added": added}}}})


def test_figures_after_every_day(spark, tmp_path):
    one, two, three = (ts(f"2026-01-0{d} 23:59:59") for d in (1, 2, 3))
    rate = json.dumps({"payload": {"conversions": {"time": 1767312000, "USD": 90}}})
    lines = landed_rows(spark, [(_delta(1, 100), two), (_delta(9000, 200), two), (_delta(9000, 300), three), (_delta(2, 7), three), ("{", three)]).union(
        landed_rows(spark, [(rate, two)], source_file="conversions/x"))
    blocks = spark.createDataFrame([("batch/a", one, one, '[{"id": "a", "height": 5, "timestamp": 1767225600}]'),
                                    ("batch/b", one, three, '[{"id": "a", "height": 6, "timestamp": 1767225600}]')], BLOCK_SCHEMA)
    wh = Warehouse(spark, str(tmp_path), database="test_daily")
    for at, runs in ((one, 1), (two, 1), (three, 2)):
        for _ in range(runs):
            figures = run_day(wh, lines, blocks, at.date())
        upto = Feeds(*(rows.where(rows.loaded_at <= ntz_literal(at)) for rows in (lines, blocks)))
        expected = dashboard.dashboard_kpis(upto.block_facts, upto.conversion_facts, upto.summary, upto.transactions)
        assert [tuple(r) for r in figures.drop("day").collect()] == [tuple(r) for r in expected.collect()]
    assert wh.read(FIGURES).count() == 3 and wh.read("data_test_results").count() == 3 * 21
    assert spark.table("test_daily.projected_block_transactions").count() == 3
