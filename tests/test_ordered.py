"""Rows met with the ones before them in their group."""

from pyspark.sql import functions as F

from nextblock.operators import ordered


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_chunks_are_not_gathered_on_the_driver(spark):
    rows = spark.sql("SELECT * FROM VALUES ('a', 1, 5), ('a', 9, 7), ('b', 2, 1) AS t(k, n, v)")
    chunk = F.floor(F.col("n") / 4)
    before = ordered.previous_in_group(rows, ["k"], ["n"], ["v"], chunk)
    sums = ordered.running(rows, ["k"], ["n"], ["v"], chunk)
    assert "Broadcast" not in _plan(before) + _plan(sums)
    assert {(r.k, r.n, r.prev_v) for r in before.collect()} == {("a", 1, None), ("a", 9, 5), ("b", 2, None)}
    assert {tuple(r) for r in sums.collect()} == {("a", 1, 5), ("a", 9, 12), ("b", 2, 1)}


def test_rows_are_moved_twice_only(spark):
    rows = spark.range(9).selectExpr("id % 2 AS k", "id AS n", "id AS v")
    plan = _plan(ordered.previous_in_group(rows, ["k"], ["n"], ["v"], F.floor(F.col("n") / 3)))
    assert plan.count("Exchange ") == 2
