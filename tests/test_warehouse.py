"""Lasting and published tables."""

import json

import pytest
from conftest import landed_rows, ts
from pyspark.sql import functions as F

from nextblock.operators import dashboard, quality
from nextblock.plans import jobs, pipeline
from nextblock.plans.models import Feeds
from nextblock.plans.upsert import BUCKET
from nextblock.plans.warehouse import Warehouse, greatest_partition
from nextblock.sources import landed

BLOCK_SCHEMA = "source_file string, landed_at timestamp_ntz, loaded_at timestamp_ntz, body string"


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), database="test_tables")


def delta_line(sequence, *txids):
    added = [[t, 10 * i, 100, 5, i + 0.5, 0, 0] for i, t in enumerate(txids, 1)]
    return json.dumps({"ts": "2026-01-01T00:00:00+00:00", "source": "s", "payload": {
        "projected-block-transactions": {"index": 0, "sequence": sequence, "delta": {"added": added}}}})


@pytest.fixture
def data_dir(spark, tmp_path):
    """Made-up feeds: two deltas far apart, a broken line, a block without an id and a broken list of blocks."""
    path, at = str(tmp_path / "feeds"), ts("2026-01-02 03:00:00")
    landed_rows(spark, [delta_line(5, "a", "b"), delta_line(900_000, "c"), "{broken", ""], at).write.parquet(f"{path}/landed_lines.parquet")
    spark.createDataFrame([("batch/x.json", at, at, '[{"id": "q", "height": 7, "timestamp": 1767312000}, {"height": 8}]'), ("batch/y.json", at, at, "[")],
                          BLOCK_SCHEMA).write.parquet(f"{path}/block_files.parquet")
    return path


def test_readers_see_whole_versions_of_all_tables_at_once(spark, wh):
    wh.stage(spark.range(3), "a")
    wh.stage(spark.range(3), "b")
    assert wh.released() == {}
    wh.release("first")
    reader = spark.newSession()
    wh.stage(spark.range(9), "a")
    assert reader.table("test_tables.a").count() == 3 and Warehouse(reader, wh.root).table("b").count() == 3
    wh.release("second")
    assert reader.table("test_tables.a").count() == 9 and reader.table("test_tables.b").count() == 3
    assert {name: v.source for name, v in wh.released().items()} == {"a": "second", "b": "first"}


def test_a_repeated_load_adds_nothing_and_one_write_keeps_rejects(spark, wh):
    lines = landed_rows(spark, [delta_line(1, "a"), "{broken", " "], ts("2026-01-01"))
    later = landed_rows(spark, [delta_line(2, "b")], ts("2026-01-02"))
    for load in (lines, lines, later):
        raw = pipeline.append_records(wh, landed.stream_records(load), "raw_stream_events")
    assert sorted(r.sequence for r in raw.collect()) == [1, 2]
    assert [r.text for r in pipeline.rejected_records(wh, "raw_stream_events").collect()] == ["{broken"]


def test_observed_tests_equal_scans(spark, data_dir, wh):
    feeds = Feeds.from_folder(spark, data_dir)
    built = pipeline.full_refresh(feeds, wh)
    scanned = quality.run_data_tests(built)
    assert sorted(map(tuple, built["data_test_results"].collect())) == sorted(map(tuple, scanned.collect()))
    assert {r.column_name for r in scanned.where("model = 'dedup_blocks' AND NOT passed").collect()} == {"id"}
    counts = pipeline.model_counts({r.model: built[r.model] for r in built["model_counts"].collect()})
    assert sorted(map(tuple, built["model_counts"].collect())) == sorted(map(tuple, counts.collect()))


def test_dashboard_reads_published_tables_only(spark, data_dir):
    first = jobs.refresh_all_models(spark, data_dir).inputFiles()
    for job in (jobs.data_tests, jobs.dashboard_kpis, jobs.mart_sql_query, jobs.fee_rate_histogram, jobs.recent_events):
        assert not any(data_dir in path for path in job(spark, data_dir).inputFiles())
    assert jobs.dashboard_kpis(spark, data_dir).first().sequence == 900_000
    assert dict(jobs.mart_sql_query(spark, data_dir).dtypes)["hour"] == "timestamp_ntz"
    landed_rows(spark, [delta_line(900_001, "d")], ts("2026-01-03")).write.mode("append").parquet(f"{data_dir}/landed_lines.parquet")
    assert jobs.dashboard_kpis(spark, data_dir).first().sequence == 900_001
    assert pipeline.refreshed(spark, data_dir).table("model_counts").inputFiles() != first


def test_newest_sequence_is_found_from_partition_names(spark, data_dir):
    wh = pipeline.refreshed(spark, data_dir)
    txs = wh.table("projected_block_transactions")
    newest = pipeline.newest_transactions(wh)
    assert greatest_partition(txs, BUCKET) == 900_000 // 4096 and greatest_partition(spark.range(1), BUCKET) is None
    assert f"PartitionFilters: [isnotnull({BUCKET}" in newest._jdf.queryExecution().executedPlan().toString()
    assert [r.txid for r in dashboard.latest_sequence_transactions(newest).collect()] == ["c"]


def test_empty_feeds(spark, data_dir, tmp_path):
    empty = str(tmp_path / "empty")
    for name in ("landed_lines", "block_files"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").where(F.lit(False)).write.parquet(f"{empty}/{name}.parquet")
    assert {r.rows for r in jobs.refresh_all_models(spark, empty).collect()} == {0}
    assert jobs.dashboard_kpis(spark, empty).first().points == 0
    assert jobs.fee_rate_histogram(spark, empty).count() == 0 and jobs.mart_sql_query(spark, empty).count() == 0
