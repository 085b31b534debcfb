"""Edge cases of the feed operators on small hand-made inputs."""

from datetime import datetime, timedelta

from conftest import ts
from nextblock.operators import dedup, polls, quality
from nextblock.plans.upsert import merge_replace
from nextblock.sources import landed

T0 = datetime(2026, 2, 2, 0, 0, 0)


def test_tip_changes_emits_first_and_each_change(spark):
    rows = [(i + 1, "prod", T0 + timedelta(minutes=i), h) for i, h in enumerate([10, 10, 11, 11, 10])]
    rows.append((6, "prod", T0 + timedelta(minutes=5), None))
    df = spark.createDataFrame(rows, "poll_id bigint, feed string, polled_at timestamp_ntz, tip_height bigint")
    got = polls.tip_changes(df).orderBy("poll_id").collect()
    assert [r.poll_id for r in got] == [1, 3, 5]
    assert [r.previous_height for r in got] == [None, 10, 11]


def test_block_files_split_arrays(spark):
    # Made-up snapshot bodies: an array, a bare object, an empty array, an error object and broken text.
    bodies = ['[{"id":"a","height":1,"nonce":4294967295},{"id":"b","height":1}]', '{"id":"c"}', "[]",
              '{"error":"rate limited"}', "[{"]
    df = spark.createDataFrame([(f"batch/f{i}", T0, T0, b) for i, b in enumerate(bodies)],
                               "source_file string, landed_at timestamp_ntz, loaded_at timestamp_ntz, body string")
    raw = landed.load_blocks(df)
    assert sorted(str(r.id) for r in raw.collect()) == ["None", "a", "b", "c"]
    assert raw.filter("id = 'a'").first().nonce == 4294967295
    bad = landed.quarantine(None, df).collect()
    assert [(r.route, r.source_file, r.line_no) for r in bad] == [("batch", "batch/f4", None)]
    d = dedup.dedup_blocks(raw)
    assert d.count() == 4  # two ids at one height both stay, the NULL id is one group


def test_unique_test_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,)], "k bigint")
    assert quality.unique_failures(df, "k").first().failures == 1
    assert quality.not_null_failures(df, ["k"]).first().failures == 2


def test_merge_replace_is_idempotent_and_null_keys_never_match(spark):
    schema = "k bigint, v string"
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], schema)
    batch = spark.createDataFrame([(2, "B"), (3, "C"), (None, "m")], schema)
    once = merge_replace(target, batch, ["k"])
    twice = merge_replace(once, batch, ["k"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(
        [(1, "a"), (2, "B"), (3, "C"), (None, "n"), (None, "m")], key=str)
    # Re-applying the batch keeps one row per non-NULL key.
    assert twice.filter("k is not null").count() == 3
