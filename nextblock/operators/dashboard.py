"""Dashboard figures: latest values, top-k lists and distributions.

Every "latest" is a total order (ties broken explicitly) so results are
repeatable.  Scalar lookups such as "the greatest sequence" are uncorrelated
scalar subqueries, which Spark evaluates once and inlines as a literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextblock.functions.bins import bin_edges, bin_of, interval_labels
from nextblock.operators.facts import sequence_summary

HISTOGRAM_SCHEMA = "bin bigint, label string, lower double, upper double, tx_count bigint"

PRICED_COLUMNS = ["sequence", "index_pos", "event_type", "tx_index", "txid", "fee", "vsize", "fee_rate"]


def priced_transactions(txs: DataFrame) -> DataFrame:
    """Added or changed facts with a fee, a vsize and a fee rate."""
    return txs.filter(
        F.col("event_type").isin("added", "changed")
        & F.col("fee").isNotNull()
        & F.col("vsize").isNotNull()
        & F.col("fee_rate").isNotNull()
    ).select(*PRICED_COLUMNS)


def latest_sequence_transactions(txs: DataFrame) -> DataFrame:
    """Every fact of the greatest sequence, all event types and indexes."""
    newest = txs.select(F.max("sequence")).scalar()
    return txs.filter(F.col("sequence") == newest).select(*PRICED_COLUMNS)


def newest_priced(txs: DataFrame) -> DataFrame:
    """Priced rows of the greatest sequence; the maximum is taken before filtering."""
    newest = txs.select(F.max("sequence")).scalar()
    return priced_transactions(txs.filter(F.col("sequence") == newest))


def latest_sequence_points(txs: DataFrame, n: int | None = 2000) -> DataFrame:
    """Up to ``n`` priced rows of the newest sequence, in key order."""
    pts = newest_priced(txs).select(
        "sequence", "index_pos", "event_type", "tx_index", "fee", "vsize", "fee_rate"
    )
    pts = pts.orderBy("index_pos", "event_type", "tx_index")
    return pts.limit(n) if n is not None else pts


def histogram(values: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width, right-closed bins over ``column``; empty bins included.

    One distributed aggregate finds the range; only its two numbers come to
    the driver, where the ``bins + 1`` edges and their labels are worked out.
    The per-bin counts are a distributed aggregate, joined to the ``bins``
    label rows.  Empty input gives no rows.
    """
    spark = values.sparkSession
    v = values.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    mn, mx = v.agg(F.min("v"), F.max("v")).first()
    if mn is None:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    lo, hi, edge_values, shown = bin_edges(mn, mx, bins)
    labels = interval_labels(shown)
    label_rows = spark.createDataFrame(
        [(i + 1, labels[i], shown[i], edge_values[i + 1]) for i in range(bins)],
        "bin bigint, label string, lower double, upper double",
    )
    counts = v.select(bin_of(F.col("v"), F.lit(lo), F.lit(hi), bins).alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("tx_count"))
    return (
        label_rows.join(counts, "bin", "left")
        .select("bin", "label", "lower", "upper", F.coalesce("tx_count", F.lit(0)).cast("bigint").alias("tx_count"))
        .orderBy("bin")
    )


def fee_rate_histogram(txs: DataFrame, bins: int = 10) -> DataFrame:
    return histogram(newest_priced(txs), "fee_rate", bins)


def vsize_histogram(txs: DataFrame, bins: int = 10) -> DataFrame:
    return histogram(newest_priced(txs), "vsize", bins)


def recent_blocks(blocks: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` newest block facts by block time (ties: height, then id), ranked."""
    order = [F.col("block_time").desc_nulls_last(), F.col("height").desc_nulls_last(),
             F.col("block_id").desc_nulls_last()]
    top = blocks.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "block_id", "block_time", "height", "tx_count", "size_mb", "weight_kwu",
    )


def recent_usd_rates(rates: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` newest USD rates, oldest first."""
    top = rates.filter(F.col("conversion_time").isNotNull()).orderBy(F.col("conversion_time").desc()).limit(n)
    return top.select("conversion_time", "usd").orderBy("conversion_time")


def latest_summary(summary: DataFrame) -> DataFrame:
    """The summary row with the greatest ``last_seen_at`` (ties: greater sequence).

    Totals become doubles and NULL totals 0.0.
    """
    top = summary.orderBy(F.col("last_seen_at").desc_nulls_last(), F.col("sequence").desc_nulls_last()).limit(1)
    return top.select(
        "sequence", "last_seen_at", "tx_count",
        F.coalesce(F.col("total_fee").cast("double"), F.lit(0.0)).alias("total_fee"),
        F.coalesce(F.col("total_vsize").cast("double"), F.lit(0.0)).alias("total_vsize"),
    )


def latest_block(blocks: DataFrame) -> DataFrame:
    """Height and time of the block with the newest block time."""
    return recent_blocks(blocks, 1).select("height", "block_time")


def recent_events(staged: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` last-loaded staged stream events."""
    order = [F.col(c).desc_nulls_last() for c in ("ingested_at", "sequence", "index_pos", "source_file", "line_no")]
    return staged.select("ingested_at", "sequence", "index_pos", "source_file", "line_no").orderBy(*order).limit(n)


def dashboard_kpis(blocks: DataFrame, rates: DataFrame, summary: DataFrame, txs: DataFrame) -> DataFrame:
    """One row of headline figures; missing parts give NULLs, ``points`` then 0."""
    lb = latest_block(blocks).select(
        F.col("height").alias("latest_height"), F.col("block_time").alias("latest_block_time"))
    lr = (rates.filter(F.col("conversion_time").isNotNull())
          .orderBy(F.col("conversion_time").desc()).limit(1)
          .select(F.col("usd").alias("latest_usd"), F.col("conversion_time").alias("usd_time")))
    ls = latest_summary(summary).drop("last_seen_at")
    pts = latest_sequence_points(txs).agg(F.count(F.lit(1)).alias("points"))
    one = pts.select(F.lit(1).alias("_k"), "points")
    out = one
    for part in (lb, lr, ls):
        out = out.join(F.broadcast(part.withColumn("_k", F.lit(1))), "_k", "left")
    return out.select(
        "latest_height", "latest_block_time", "latest_usd", "usd_time", "sequence", "tx_count",
        "total_fee", "total_vsize", F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
    )


def tracked_index_summary(txs: DataFrame, index: int = 0) -> DataFrame:
    """The sequence summary over one projected-block index."""
    return sequence_summary(txs.filter(F.col("index_pos") == index))
