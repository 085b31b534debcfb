"""Currency-rate analyses over the conversion facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextblock.functions.time import floor_to_minutes
from nextblock.operators.ordered import running

# The seven currencies of a conversions message, as (column, label).
CURRENCIES = [("usd", "USD"), ("eur", "EUR"), ("gbp", "GBP"), ("cad", "CAD"), ("chf", "CHF"),
              ("aud", "AUD"), ("jpy", "JPY")]


def usd_hourly_ohlc(rates: DataFrame) -> DataFrame:
    """Hourly open, high, low and close of the USD rate."""
    r = rates.filter(F.col("conversion_time").isNotNull() & F.col("usd").isNotNull())
    return r.groupBy(floor_to_minutes("conversion_time", 60).alias("hour")).agg(
        F.min_by("usd", "conversion_time").alias("open"),
        F.max("usd").alias("high"),
        F.min("usd").alias("low"),
        F.max_by("usd", "conversion_time").alias("close"),
        F.count(F.lit(1)).alias("points"),
    ).select("hour", "open", "high", "low", "close", "points")


def rates_long(rates: DataFrame) -> DataFrame:
    """One row per rate time and currency with a non-NULL rate."""
    r = rates.filter(F.col("conversion_time").isNotNull()).select(
        "conversion_time", *[F.col(c).alias(label) for c, label in CURRENCIES])
    long = r.unpivot(["conversion_time"], [label for _, label in CURRENCIES], "currency", "rate")
    return long.filter(F.col("rate").isNotNull())


def asof_latest(
    left: DataFrame,
    left_time: str,
    right: DataFrame,
    right_time: str,
    values: Sequence[str],
    chunk_minutes: int = 60,
) -> DataFrame:
    """Attach to each left row the right row with the greatest time not after the left time.

    The search runs over the distinct times of both sides, in time chunks, so
    neither a reload that stamps all history with one time nor a busy hour
    gives one task much to sort.  Of right rows with equal times, the one with
    the greatest ``values`` counts.  Adds ``right_time`` and ``values`` of the
    matched row (NULL when there is none).
    """
    match = F.struct(F.col(right_time).alias("_t"), *values)
    points = right.select(F.col(right_time).alias("_time"), match.alias("_match"))
    asked = left.select(F.col(left_time).alias("_time")).distinct().withColumn("_match", F.lit(None).cast(points.schema["_match"].dataType))
    line = points.unionByName(asked).where("_time IS NOT NULL").groupBy("_time").agg(F.max("_match").alias("_match"))
    found = running(line, [], ["_time"], ["_match"], floor_to_minutes("_time", chunk_minutes), F.max)
    return left.join(found, F.col(left_time) == F.col("_time"), "left").select(
        *left.columns, F.col("_match._t").alias(right_time), *[F.col(f"_match.{v}").alias(v) for v in values])


def price_vs_congestion(summary: DataFrame, rates: DataFrame) -> DataFrame:
    """Each sequence summary with the latest USD rate at or before its load time."""
    r = rates.filter(F.col("conversion_time").isNotNull() & F.col("usd").isNotNull()).select(
        F.col("conversion_time").alias("usd_time"), "usd")
    s = summary.select("sequence", "last_seen_at", "tx_count", "total_vsize", "avg_fee_rate")
    j = asof_latest(s, "last_seen_at", r, "usd_time", ["usd"])
    return j.select("sequence", "last_seen_at", "tx_count", "total_vsize", "avg_fee_rate", "usd_time", "usd")
