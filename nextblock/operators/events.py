"""Checks and decodings over the deduplicated stream events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextblock.functions.json import key_path, vget_array, vget_text
from nextblock.operators.dedup import STREAM_ORDER, stage_stream_events
from nextblock.operators.facts import EVENT_TYPES, decode_entries
from nextblock.operators.ordered import previous_in_group
from nextblock.sources.landed import DELTA_KIND


def sequence_gaps(events: DataFrame, index: int = 0, max_jump: int = 1000, chunk: int = 100_000) -> DataFrame:
    """Missing sequence numbers between consecutive index-``index`` sequences.

    Jumps above ``max_jump`` start a new numbering range and are not gaps.
    Consecutive values are paired in ranges of ``chunk`` sequences so no task
    sorts the whole history.
    """
    seqs = events.filter((F.col("index_pos") == index) & F.col("sequence").isNotNull()).select(
        "sequence").distinct().withColumn("_all", F.lit(0))
    prev = previous_in_group(seqs, key=["_all"], order=["sequence"], carry=["sequence"],
                             chunk=F.floor(F.col("sequence") / chunk))
    d = F.col("sequence") - F.col("prev_sequence")
    return prev.filter(F.col("prev_sequence").isNotNull() & (d > 1) & (d <= max_jump)).select(
        (F.col("prev_sequence") + 1).alias("gap_start"),
        (F.col("sequence") - 1).alias("gap_end"),
        (d - 1).alias("missing"),
    )


def list_entries(lists: DataFrame, keep: list[str]) -> DataFrame:
    """Typed rows of full next-block lists: the elements of the array column ``lst``, decoded like added entries."""
    entries = lists.select(*keep, F.posexplode("lst").alias("tx_index", "tx")).select(
        *keep, F.col("tx_index").cast("bigint").alias("tx_index"), F.lit("added").alias("event_type"), "tx")
    return decode_entries(entries)


def full_list(raw: str = "raw") -> Column:
    """The full next-block list (``blockTransactions``) of a raw record, NULL if it has none."""
    return vget_array(raw, key_path("payload", DELTA_KIND, "blockTransactions"))


def full_list_frames(events: DataFrame) -> DataFrame:
    """Typed rows of the full next-block lists of deduplicated events."""
    lists = events.select("sequence", "index_pos", full_list().alias("lst"))
    return list_entries(lists, ["sequence", "index_pos"]).select(
        "sequence", "index_pos", "tx_index", "txid", "fee", "vsize", "value", "fee_rate", "unix_timestamp")


def messages(raw: DataFrame) -> DataFrame:
    """One row per message of the raw stream events with a sequence, however often it was loaded.

    Rows equal in sequence, index and envelope time are one message.  ``loaded``
    orders its last load among those of all messages; ``entries`` counts the
    delta entries of that load.
    """
    sizes = [F.coalesce(F.size(vget_array("delta", f"$.{kind}")), F.lit(0)) for kind in EVENT_TYPES]
    order = F.struct(*STREAM_ORDER)
    return (stage_stream_events(raw)
            .select("sequence", "index_pos", vget_text("raw", "$.ts").alias("ts"), order.alias("loaded"), sum(sizes).cast("bigint").alias("entries"))
            .groupBy("sequence", "index_pos", "ts").agg(F.max("loaded").alias("loaded"), F.max_by("entries", "loaded").alias("entries")))


def reused_event_keys(sent: DataFrame) -> DataFrame:
    """Messages that deduplication drops for another, later-loaded one with the same sequence and index.

    ``sent`` is the stored result of :func:`messages`, which is read twice.
    """
    kept = sent.groupBy("sequence", "index_pos").agg(F.count("*").alias("n"), F.max_by("ts", "loaded").alias("kept_ts")).where("n > 1")
    k = kept.select(F.col("sequence").alias("s"), F.col("index_pos").alias("i"), "kept_ts")
    met = sent.join(k, (F.col("sequence") == F.col("s")) & F.col("index_pos").eqNullSafe(F.col("i")))
    return met.where(~F.col("ts").eqNullSafe(F.col("kept_ts"))).select("sequence", "index_pos", "ts", "kept_ts", "entries")
