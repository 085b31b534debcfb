"""Analyses over the transaction fact table.

Several of these group by ``txid``, and a few txids recur in every range of
the feed.  They are therefore written as aggregates that combine map-side
(``groupBy`` + ``max_by``/``min``/``count``) or, where an order within a txid
matters, with :func:`nextblock.operators.ordered.previous_in_group`, which
bounds the rows a single task sorts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextblock.functions.json import vget_text
from nextblock.functions.time import floor_to_minutes, iso_text_to_ntz, seconds_between
from nextblock.operators.ordered import previous_in_group


def event_time(raw: Column | str = "raw") -> Column:
    """The envelope ``ts`` of a raw record as a UTC TIMESTAMP_NTZ (NULL if unreadable)."""
    return iso_text_to_ntz(vget_text(raw, "$.ts"))


def packed_txid(txid: Column | str) -> Column:
    """A txid in half its bytes, for keys that move a lot: 64 hexadecimal digits become 32 bytes, other text stands behind 33 zero bytes."""
    text = F.col(txid) if isinstance(txid, str) else txid
    return F.when(text.rlike(r"\A[0-9a-f]{64}\z"), F.unhex(text)).otherwise(F.concat(F.lit(bytes(33)), text.cast("binary")))


def txid_text(packed: str) -> Column:
    """The txid that ``packed_txid`` packed."""
    return F.when(F.length(packed) == 32, F.lower(F.hex(packed))).otherwise(F.substring(packed, 34, (1 << 31) - 1).cast("string"))


def removed_transactions(txs: DataFrame) -> DataFrame:
    return txs.filter(F.col("event_type") == "removed").select(
        "sequence", "index_pos", "tx_index", "ingested_at", "txid"
    )


def event_type_counts(txs: DataFrame) -> DataFrame:
    """Per sequence, entries of each event type in separate columns."""
    return txs.groupBy("sequence").agg(
        *[F.count_if(F.col("event_type") == t).alias(t) for t in ("added", "changed", "removed")]
    )


def _type_rank(c: str = "event_type") -> Column:
    """Order of event types within one sequence: added, changed, removed."""
    return F.when(F.col(c) == "added", 0).when(F.col(c) == "changed", 1).otherwise(2)


def transaction_dimension(txs: DataFrame) -> DataFrame:
    """One row per txid: first and last sequence, counts, latest priced values."""
    t = txs.filter(F.col("txid").isNotNull())
    priced = F.col("event_type").isin("added", "changed")
    last_priced_order = F.when(
        priced, F.struct("sequence", _type_rank().alias("r"), "index_pos", "tx_index")
    )
    last_priced = F.max_by(F.struct("fee", "vsize", "fee_rate"), last_priced_order)
    agg = t.groupBy("txid").agg(
        F.min("sequence").alias("first_sequence"),
        F.max("sequence").alias("last_sequence"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("event_type") == "added").alias("times_added"),
        F.count_if(F.col("event_type") == "changed").alias("times_changed"),
        F.count_if(F.col("event_type") == "removed").alias("times_removed"),
        last_priced.alias("lp"),
        F.max(F.when(F.col("event_type") == "removed", F.col("sequence"))).alias("last_removed_seq"),
    )
    return agg.select(
        "txid", "first_sequence", "last_sequence", "entries", "times_added", "times_changed",
        "times_removed",
        F.col("lp.fee").alias("last_fee"),
        F.col("lp.vsize").alias("last_vsize"),
        F.col("lp.fee_rate").alias("last_fee_rate"),
        F.coalesce(F.col("last_removed_seq") == F.col("last_sequence"), F.lit(False)).alias("removed_last"),
    )


def current_projected_block(txs: DataFrame) -> DataFrame:
    """Replay deltas in sequence order: the txids now in each projected block index.

    Per ``(index_pos, txid)`` the deciding entry has the greatest sequence;
    within a sequence removed beats changed beats added, then the greater
    ``tx_index``.  Arrival order does not matter.
    """
    t = txs.filter(F.col("txid").isNotNull())
    order = F.struct("sequence", _type_rank().alias("r"), "tx_index")
    decided = t.groupBy("index_pos", "txid").agg(
        F.max_by(F.struct("event_type", "fee", "vsize", "fee_rate", "sequence"), order).alias("d")
    )
    return decided.filter(F.col("d.event_type") != "removed").select(
        "index_pos", "txid",
        F.col("d.fee").alias("fee"), F.col("d.vsize").alias("vsize"),
        F.col("d.fee_rate").alias("fee_rate"), F.col("d.sequence").alias("since_sequence"),
    )


def hot_txids(txs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` txids with the most entries (ties by txid), with their distinct sequences."""
    per_seq = txs.filter(F.col("txid").isNotNull()).groupBy("txid", "sequence").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_tx = per_seq.groupBy("txid").agg(
        F.sum("n").alias("entries"), F.count(F.lit(1)).alias("sequences")
    )
    top = per_tx.orderBy(F.col("entries").desc(), F.col("txid").asc()).limit(k)
    w = Window.orderBy(F.col("entries").desc(), F.col("txid").asc())
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "txid", "entries", "sequences")


def fee_bumps(txs: DataFrame, chunk: int = 4096) -> DataFrame:
    """Changed entries whose fee rose over the txid's previous priced entry.

    The previous entry is found per txid in (sequence, added before changed,
    index_pos, tx_index) order, in sequence chunks so a hot txid is spread
    over many tasks.
    """
    p = txs.filter(
        F.col("event_type").isin("added", "changed") & F.col("txid").isNotNull() & F.col("fee").isNotNull()
    ).select("sequence", "index_pos", "tx_index", "event_type", "txid", "fee", "fee_rate",
             _type_rank().alias("type_rank"))
    with_prev = previous_in_group(
        p, key=["txid"], order=["sequence", "type_rank", "index_pos", "tx_index"],
        carry=["fee", "fee_rate"], chunk=F.floor(F.col("sequence") / chunk),
    )
    return with_prev.filter(
        (F.col("event_type") == "changed") & F.col("prev_fee").isNotNull() & (F.col("prev_fee") < F.col("fee"))
    ).select(
        "sequence", "index_pos", "tx_index", "txid",
        F.col("prev_fee").alias("previous_fee"), "fee",
        (F.col("fee") - F.col("prev_fee")).alias("fee_increase"),
        F.col("prev_fee_rate").alias("previous_fee_rate"), "fee_rate",
    )


def txid_residence(timed: DataFrame, chunk: int = 4096) -> DataFrame:
    """Per added txid: time from its first addition to the first removal after it.

    Of the removals in later chunks of ``chunk`` sequences only the first of
    each chunk can matter, so a txid removed very often brings few rows to the
    join on txid alone.  There are as many txids as rows, so nothing is broadcast.
    """
    t = timed.filter(F.col("txid").isNotNull())
    # One row per (txid, sequence): collapses repeats before anything keyed by txid alone.
    per_seq = t.groupBy("txid", "sequence").agg(
        F.min("event_ts").alias("first_ts"),
        F.max((F.col("event_type") == "added").cast("int")).alias("has_added"),
        F.max((F.col("event_type") == "removed").cast("int")).alias("has_removed"),
    ).withColumn("part", F.floor(F.col("sequence") / chunk))
    seen = F.struct("sequence", "first_ts")
    added = per_seq.filter(F.col("has_added") == 1).groupBy("txid").agg(
        F.min_by(F.struct("sequence", "first_ts", "part"), F.col("sequence")).alias("a")
    ).select("txid", F.col("a.part").alias("part"), F.col("a.sequence").alias("added_seq"), F.col("a.first_ts").alias("added_at"))
    removals = per_seq.filter(F.col("has_removed") == 1).select("txid", "part", "sequence", seen.alias("r"))
    same_part = removals.join(added.select("txid", "part", "added_seq").hint("merge"), ["txid", "part"]).filter(
        F.col("sequence") > F.col("added_seq")).select("txid", "r")
    firsts = removals.groupBy("txid", "part").agg(F.min_by("r", "sequence").alias("r"))
    later = firsts.join(added.select("txid", F.col("part").alias("added_part")).hint("merge"), "txid").filter(
        F.col("part") > F.col("added_part")).select("txid", "r")
    first_removal = same_part.unionByName(later).groupBy("txid").agg(F.min_by("r", F.col("r.sequence")).alias("r")).select(
        "txid", F.col("r.sequence").alias("removed_seq"), F.col("r.first_ts").alias("removed_at"))
    out = added.join(first_removal.hint("merge"), "txid", "left")
    return out.select(
        "txid", "added_seq", "removed_seq", "added_at", "removed_at",
        seconds_between("added_at", "removed_at").alias("residence_s"),
    )


def projected_stats_windows(timed: DataFrame, minutes: int = 5) -> DataFrame:
    """Activity per ``minutes`` window of envelope receive time."""
    t = timed.filter(F.col("event_ts").isNotNull()).withColumn(
        "window_start", floor_to_minutes("event_ts", minutes))
    added = F.col("event_type") == "added"
    return t.groupBy("window_start").agg(
        F.count_distinct("sequence").alias("sequences"),
        F.count_if(added).alias("added"),
        F.count_if(F.col("event_type") == "removed").alias("removed"),
        F.coalesce(F.sum(F.when(added, F.col("vsize"))), F.lit(0.0)).alias("added_vsize"),
        F.avg(F.when(added, F.col("fee_rate"))).alias("avg_added_fee_rate"),
    )


def windows_of_totals(events: DataFrame) -> DataFrame:
    """``projected_stats_windows`` from events that have a ``window_start`` and the totals of their added entries."""
    return events.where("window_start IS NOT NULL AND added + changed + removed > 0").groupBy("window_start").agg(
        F.count_distinct("sequence").alias("sequences"),
        F.sum("added").alias("added"),
        F.sum("removed").alias("removed"),
        F.coalesce(F.sum("vsize"), F.lit(0.0)).alias("added_vsize"),
        (F.sum("rate") / F.nullif(F.sum("rates"), F.lit(0))).alias("avg_added_fee_rate"),
    )


def distinct_txids_hourly(timed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Entries and an HLL estimate of distinct txids per hour of receive time.

    ``hll_sketch_agg`` keeps an exact coupon list for small hours and a
    mergeable sketch for large ones (about 0.8% standard error at lgK 14), so
    hours can also be rolled up from stored sketches.
    """
    t = timed.filter(F.col("txid").isNotNull() & F.col("event_ts").isNotNull())
    return t.groupBy(floor_to_minutes("event_ts", 60).alias("hour")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.hll_sketch_estimate(F.hll_sketch_agg("txid", lg_config_k)).alias("distinct_txids"),
    )


def fee_rate_quantiles_hourly(timed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate p50/p90/p99 fee rate of added entries per hour."""
    t = timed.filter(
        (F.col("event_type") == "added") & F.col("fee_rate").isNotNull() & F.col("event_ts").isNotNull()
    )
    q = F.percentile_approx("fee_rate", [0.5, 0.9, 0.99], accuracy)
    return t.groupBy(floor_to_minutes("event_ts", 60).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("hour", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_txids_approx(txs: DataFrame, share: float = 0.001, max_tracked: int = 65536) -> DataFrame:
    """Txids holding at least ``share`` of all entries, from one frequent-items pass.

    One aggregate computes the total and a mergeable frequent-items sketch; its
    count error is about ``3.5 / max_tracked`` of the total, so reporting items
    above ``0.75 * share`` keeps every true heavy hitter and no item below half
    the share.
    """
    t = txs.filter(F.col("txid").isNotNull())
    cap = int(2 / share)
    agg = t.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(txid, {cap}, {max_tracked})").alias("top"),
    )
    items = agg.select("n", F.explode("top").alias("it"))
    return items.filter(F.col("it.count") >= F.col("n") * (0.75 * share)).select(
        F.col("it.item").alias("txid"), F.col("it.count").cast("bigint").alias("est_entries")
    )
