"""Data tests: not-null and unique checks, and source freshness.

``run_data_tests`` scans each model once, however many columns it tests.
``ObservedTests`` counts while the models are written, so that only unique
columns are read again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nextblock.functions.time import seconds_between

# The declared tests: model -> (not-null columns, unique columns).
DECLARED_TESTS: dict[str, tuple[list[str], list[str]]] = {
    "staged_stream_events": (["sequence", "index_pos"], []),
    "staged_blocks": (["id", "height"], []),
    "staged_conversions": (["conversion_time", "usd"], []),
    "dedup_blocks": (["id"], ["id"]),
    "dedup_conversions": (["conversion_time"], ["conversion_time"]),
    "dedup_stream_events": (["sequence", "index_pos"], []),
    "block_facts": (["block_id", "height", "block_time"], ["block_id"]),
    "conversion_facts": (["conversion_time"], []),
    "projected_block_transactions": (["sequence", "event_type", "tx_index"], []),
    "projected_block_summary": (["sequence"], []),
}

RESULT_SCHEMA = "model string, column_name string, test string, failures bigint, passed boolean"


def not_null_failures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, failures)`` rows: NULL count per column, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "failures")


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """``(column_name, failures)``: distinct non-NULL values occurring more than once."""
    rep = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return rep.agg(F.count_if(F.col("n") > 1).alias("failures")).select(
        F.lit(column).alias("column_name"), "failures")


def _unique_tests(models: Mapping[str, DataFrame], tests) -> list[DataFrame]:
    return [_results(unique_failures(models[model], c), model, "unique") for model, (_, unique) in tests.items() for c in unique]


def _results(failures: DataFrame, model: str, test: str) -> DataFrame:
    return failures.select(F.lit(model).alias("model"), "column_name", F.lit(test).alias("test"), F.col("failures").cast("bigint").alias("failures"))


def _judged(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def run_data_tests(models: Mapping[str, DataFrame], tests=DECLARED_TESTS) -> DataFrame:
    """One row per declared test with its failure count and whether it passed."""
    not_null = [_results(not_null_failures(models[model], columns), model, "not_null") for model, (columns, _) in tests.items() if columns]
    return _judged(not_null + _unique_tests(models, tests))


class ObservedTests:
    """Row counts and not-null tests of models, counted on the way to their tables.

    Watch the rows last before they are written: counts taken before a shuffle
    could include a task twice when an executor is lost.
    """

    def __init__(self, tests=DECLARED_TESTS):
        self._tests = tests
        self._seen: dict[str, Observation] = {}

    def watch(self, rows: DataFrame, models: Mapping[str, Column | None]) -> DataFrame:
        """``rows`` that count for each of ``models``, as far as they meet the model's condition."""
        counts, seen = [], Observation()
        for model, condition in models.items():
            here = F.lit(True) if condition is None else condition
            counts.append(F.count_if(here).alias(model))
            counts += [F.count_if(here & F.col(c).isNull()).alias(f"{model}.{c}") for c in self._tests.get(model, ([], []))[0]]
            self._seen[model] = seen
        return rows.observe(seen, *counts)

    def counts(self) -> list[tuple[str, int]]:
        """Rows of every watched model."""
        return [(model, seen.get[model]) for model, seen in self._seen.items()]

    def results(self, models: Mapping[str, DataFrame]) -> DataFrame:
        """One row per declared test, as ``run_data_tests`` gives them.  ``models`` are the written ones with unique columns."""
        rows = [(model, c, "not_null", self._seen[model].get[f"{model}.{c}"]) for model, (columns, _) in self._tests.items() for c in columns]
        observed = next(iter(models.values())).sparkSession.createDataFrame(rows, "model string, column_name string, test string, failures bigint")
        return _judged([observed, *_unique_tests(models, self._tests)])


def source_freshness(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    now: datetime,
    hours: float = 24.0,
) -> DataFrame:
    """Per raw table: newest load time, its age in hours and 'warn' or 'pass'."""
    now_col = F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    parts = [
        df.agg(F.max("ingested_at").alias("last_ingested_at")).select(F.lit(name).alias("source"), "last_ingested_at")
        for name, df in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = seconds_between("last_ingested_at", now_col) / F.lit(3600.0)
    return out.select(
        "source", "last_ingested_at", age.alias("age_hours"),
        F.when(age.isNull() | (age > hours), F.lit("warn")).otherwise(F.lit("pass")).alias("status"),
    )
