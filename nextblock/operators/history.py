"""Comparisons and charts over the history of the projected next block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextblock.functions.time import floor_to_minutes
from nextblock.operators.rates import asof_latest


def projection_vs_mined(blocks: DataFrame, history: DataFrame) -> DataFrame:
    """Every mined block with the projected next block as it stood at the block's time."""
    mined = blocks.where("block_id IS NOT NULL AND block_time IS NOT NULL").select(
        "block_id", "height", "block_time", "tx_count", (F.col("weight") / F.lit(4.0)).alias("vsize"))
    projected = history.where("received_at IS NOT NULL").select(
        F.col("received_at").alias("projected_at"), F.col("sequence").alias("projected_sequence"),
        F.col("tx_count").alias("projected_tx_count"), F.col("total_vsize").alias("projected_vsize"))
    met = asof_latest(mined, "block_time", projected, "projected_at", ["projected_sequence", "projected_tx_count", "projected_vsize"])
    return met.select("block_id", "height", "block_time", "projected_sequence", "projected_at", "projected_tx_count", "tx_count",
                      "projected_vsize", "vsize")


def hourly_history(blocks: DataFrame, history: DataFrame, rates: DataFrame) -> DataFrame:
    """Mined blocks, the last projected next block and the last USD rate of every hour that has any of them."""
    mined = blocks.where("block_time IS NOT NULL").groupBy(floor_to_minutes("block_time", 60).alias("hour")).agg(
        F.count("*").alias("blocks"), F.sum("tx_count").alias("block_txs"))
    last = F.max_by(F.struct("tx_count", "total_vsize", "avg_fee_rate"), F.struct("received_at", "sequence"))
    projected = history.where("received_at IS NOT NULL").groupBy(floor_to_minutes("received_at", 60).alias("hour")).agg(last.alias("last"))
    usd = rates.where("conversion_time IS NOT NULL AND usd IS NOT NULL").groupBy(
        floor_to_minutes("conversion_time", 60).alias("hour")).agg(F.max_by("usd", "conversion_time").alias("usd"))
    return mined.join(projected, "hour", "full").join(usd, "hour", "full").select(
        "hour", F.coalesce("blocks", F.lit(0)).alias("blocks"), F.coalesce("block_txs", F.lit(0)).alias("block_txs"),
        F.col("last.tx_count").alias("next_tx_count"), F.col("last.total_vsize").alias("next_vsize"),
        F.col("last.avg_fee_rate").alias("next_fee_rate"), "usd")
