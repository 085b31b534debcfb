"""Queries compared with their SQL statements run by DuckDB over the same tables."""

import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from nextblock.operators import transactions
from nextblock.plans.models import Feeds


def _norm(v):
    """One representation per value: None for any missing value, int for whole numbers."""
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def test_distinct_estimate_close_and_exact_when_small(spark, data_root):
    f = Feeds.from_folder(spark, os.path.join(data_root, "sf0.01"))
    t = f.timed_transactions.filter("txid is not null and event_ts is not null")
    from nextblock.functions.time import floor_to_minutes
    exact = {r.hour: r.n for r in t.groupBy(floor_to_minutes("event_ts", 60).alias("hour")).agg(
        F.count_distinct("txid").alias("n")).collect()}
    for r in transactions.distinct_txids_hourly(f.timed_transactions).collect():
        n = exact[r.hour]
        assert (r.distinct_txids == n) if n < 100 else abs(r.distinct_txids - n) <= 0.05 * n
