"""Work on real landing folders."""

import os

import pytest
from nextblock.plans.warehouse import Warehouse
from nextblock.sources.files import landed_lines_of, write_named_files
from nextblock.streaming.folder import load_new_files, loaded_records
from conftest import ts

ODD_NAME = "stream/2026/01/02/a b+c%20 (1).ndjson"


@pytest.fixture
def landing(tmp_path):
    """Made-up files: a long one, one with an odd name and bytes that are not UTF-8, rates, and an older one."""
    texts = {
        "stream/2026/01/01/long.ndjson": (b"".join(b'{"payload": %d}\n' % i for i in range(4000)), 1_767_225_600_000),
        ODD_NAME: (b'{"ts": "t", "source": "s", "payload": [1]}\n\n{broken\n{"payload": "\xff"}\n', 1_767_312_000_123),
        "stream/2026/01/02/z.ndjson": (b'{"payload": 0}\n', 1_767_312_000_123),
        "conversions/r.ndjson": (b"  \n{}", 1_767_312_999_000),
    }
    for name, (data, millis) in texts.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
        os.utime(path, ns=(millis * 1_000_000,) * 2)
    return str(tmp_path / "landing")


def test_lines_are_numbered_across_splits(spark, landing):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    try:
        rows = landed_lines_of(spark, landing, "stream/2026/01/01")
        assert rows.rdd.getNumPartitions() > 5
        assert {(r.line_no, bytes(r.line)) for r in rows.collect()} == {(i + 1, b'{"payload": %d}' % i) for i in range(4000)}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_each_row_becomes_the_file_of_its_name(spark, tmp_path):
    rows = spark.createDataFrame([("day=1/a b%.json", "[1]"), ("day=1/b+c=.json", "[]"), ("day=2/a.json", "x")], "file string, value string")
    assert write_named_files(rows, str(tmp_path / "out")) == 3
    found = {os.path.relpath(os.path.join(d, f), tmp_path / "out"): (tmp_path / d / f).read_text() for d, _, fs in os.walk(tmp_path / "out") for f in fs if f[0] != "."}
    assert found == {"day=1/a b%.json": "[1]\n", "day=1/b+c=.json": "[]\n", "day=2/a.json": "x\n"}


def test_no_task_reads_the_lines_of_many_splits_to_number_them(spark, landing):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    try:
        rows = landed_lines_of(spark, landing)
        assert rows.count() == 4000 + 4 + 1 + 2
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _newest_stage(spark):
    spark.sparkContext.setJobGroup("newest stage", "")
    spark.range(1).collect()
    jobs = spark.sparkContext.statusTracker()
    return max(max(jobs.getJobInfo(j).stageIds) for j in jobs.getJobIdsForGroup("newest stage"))


def test_a_load_of_many_files_needs_few_tasks(spark, tmp_path):
    folder = tmp_path / "landing" / "stream"
    folder.mkdir(parents=True)
    for i in range(200):
        (folder / f"{i}.ndjson").write_bytes(b'{"payload": %d}\n' % i)
    wh = Warehouse(spark, str(tmp_path / "tables"))
    first = _newest_stage(spark)
    load_new_files(spark, str(tmp_path / "landing"), wh)
    stages = [spark.sparkContext.statusTracker().getStageInfo(i) for i in range(first + 1, _newest_stage(spark))]
    assert stages and max(s.numTasks for s in stages if s) < 200
    assert loaded_records(spark, wh).count() == 200
