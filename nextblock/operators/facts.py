"""Typed fact tables: transactions, blocks and conversion rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextblock.functions.json import compute_once, undecoded, vget_array, vget_double, vget_long, vget_text
from nextblock.functions.time import epoch_seconds_to_ntz

EVENT_TYPES = ["added", "changed", "removed"]

# Slots of an added or changed entry: [txid, fee, vsize, value, fee_rate, flags, first seen].
# Slot 5 is not decoded; it stays in raw_tx.
TX_SLOTS = {"txid": 0, "fee": 1, "vsize": 2, "value": 3, "fee_rate": 4, "unix_timestamp": 6}

TRANSACTION_COLUMNS = [
    "sequence", "index_pos", "event_type", "tx_index", "ingested_at", "txid", "fee", "vsize",
    "value", "fee_rate", "unix_timestamp", "raw_tx",
]


def delta_entries(events: DataFrame, delta_col: str = "delta", keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``delta.added``, ``delta.changed`` and ``delta.removed``.

    The three arrays are tagged and concatenated inside one projection, then
    exploded once, so the events are scanned a single time.  A missing, null
    or non-array member gives no rows.  Adds ``event_type``, ``tx_index``
    (0-based within its array, BIGINT) and ``tx`` (VARIANT).
    """
    keep = keep if keep is not None else [c for c in events.columns if c != delta_col]
    return events.select(*keep, F.inline(tagged_entries(delta_col)))


def tagged_entries(delta_col: str = "delta") -> Column:
    """All entries of a delta in one array, each with its ``event_type`` and ``tx_index``."""
    return F.concat(*[F.transform(_entries(delta_col, kind), _tag_entry(kind)) for kind in EVENT_TYPES])


def _entries(delta_col: str, kind: str) -> Column:
    return F.coalesce(vget_array(delta_col, f"$.{kind}"), F.array().cast("array<variant>"))


def _tag_entry(kind: str):
    def tag(x, i):
        return F.struct(F.lit(kind).alias("event_type"), i.cast("bigint").alias("tx_index"), x.alias("tx"))

    return tag


def _measures(tx: Column | str) -> dict[str, Column]:
    """The numbers of an added or changed entry."""
    decoders = {"fee": vget_long, "vsize": vget_double, "value": vget_long, "fee_rate": vget_double, "unix_timestamp": vget_long}
    return {name: decode(tx, f"$[{TX_SLOTS[name]}]") for name, decode in decoders.items()}


def decode_entries(entries: DataFrame) -> DataFrame:
    """Typed measures of delta entries.

    Added and changed entries decode slots 0-4 and 6; removed entries are a
    bare txid with NULL measures.
    """
    priced = F.col("event_type").isin("added", "changed")
    tx = "tx"
    return entries.select(
        *[c for c in entries.columns if c != tx],
        F.when(priced, vget_text(tx, "$[0]")).otherwise(vget_text(tx)).alias("txid"),
        *[F.when(priced, value).alias(name) for name, value in _measures(tx).items()],
        F.col(tx).alias("raw_tx"),
    )


def fact_transactions(events: DataFrame) -> DataFrame:
    """The transaction fact table from deduplicated stream events."""
    entries = delta_entries(
        events.select("sequence", "index_pos", "ingested_at", "delta"),
        keep=["sequence", "index_pos", "ingested_at"],
    )
    return decode_entries(entries).select(*TRANSACTION_COLUMNS)


EVENT_TOTALS = ["added", "changed", "removed", "fee", "vsize", "value", "rate", "rates", "first_time", "last_time"]


def with_totals(events: DataFrame, kinds: tuple[str, ...] = ("added", "changed")) -> DataFrame:
    """Events with what their delta adds up to, so that later sums need not decode it again.

    ``added``, ``changed`` and ``removed`` count entries.  The others sum up
    those of ``kinds``: ``rate`` is the sum of the ``rates`` fee rates that are
    known.  NULLs are skipped.
    """
    rows = compute_once(events, "_lists", F.struct(*[_entries("delta", kind).alias(kind) for kind in EVENT_TYPES]))
    decoded = F.transform(F.concat(*[F.col(f"_lists.{kind}") for kind in kinds]), lambda tx: F.struct(*[v.alias(n) for n, v in _measures(tx).items()]))
    rows = compute_once(rows, "_priced", decoded)

    def total(name: str, type_: str) -> Column:
        return F.aggregate(f"_priced.{name}", F.lit(None).cast(type_), lambda a, x: F.coalesce(a + x, a, x))

    return rows.select(
        *events.columns, *[F.size(f"_lists.{kind}").cast("bigint").alias(kind) for kind in EVENT_TYPES],
        total("fee", "bigint").alias("fee"), total("vsize", "double").alias("vsize"), total("value", "bigint").alias("value"),
        total("fee_rate", "double").alias("rate"), F.size(F.array_compact("_priced.fee_rate")).cast("bigint").alias("rates"),
        F.array_min("_priced.unix_timestamp").alias("first_time"), F.array_max("_priced.unix_timestamp").alias("last_time"))


def summary_of_totals(events: DataFrame) -> DataFrame:
    """``sequence_summary`` from events ``with_totals``.  A sequence without entries has a row with a ``tx_count`` of 0."""
    entries = F.col("added") + F.col("changed") + F.col("removed")
    return events.groupBy("sequence").agg(
        F.max(F.when(entries > 0, F.col("ingested_at"))).alias("last_seen_at"),
        F.sum(entries).alias("tx_count"),
        F.sum("fee").alias("total_fee"),
        F.sum("vsize").alias("total_vsize"),
        F.sum("value").alias("total_value"),
        (F.sum("rate") / F.nullif(F.sum("rates"), F.lit(0))).alias("avg_fee_rate"),
        F.min("first_time").alias("first_tx_unix_timestamp"),
        F.max("last_time").alias("last_tx_unix_timestamp"),
    )


def uncastable_entries(txs: DataFrame) -> DataFrame:
    """Added or changed entries whose numeric slot holds a value that did not decode.

    One row per (entry, slot) with the slot's JSON value: a fee of ``"n/a"`` or
    an object in the vsize slot lands here.
    """
    priced = txs.filter(F.col("event_type").isin("added", "changed"))
    slots = {name: f"$[{slot}]" for name, slot in TX_SLOTS.items() if name != "txid"}
    return undecoded(priced, "raw_tx", slots, ["sequence", "index_pos", "event_type", "tx_index"])


def fact_blocks(blocks: DataFrame) -> DataFrame:
    """Block facts from deduplicated blocks: block time, size in MB, weight in kWU."""
    return blocks.select(
        F.col("id").alias("block_id"),
        "height",
        epoch_seconds_to_ntz("timestamp").alias("block_time"),
        "tx_count",
        "size",
        "weight",
        (F.col("size") / F.lit(1_000_000.0)).alias("size_mb"),
        (F.col("weight") / F.lit(1_000.0)).alias("weight_kwu"),
        "version",
        "merkle_root",
        "previousblockhash",
        "mediantime",
        "nonce",
        "bits",
        "difficulty",
        "ingested_at",
        "source_file",
    )


def fact_conversions(conversions: DataFrame) -> DataFrame:
    """Rate facts from deduplicated conversions, with the rate time as a timestamp."""
    return conversions.select(
        epoch_seconds_to_ntz("conversion_time").alias("conversion_time"),
        "usd", "eur", "gbp", "cad", "aud", "chf", "jpy", "ingested_at", "source_file",
    )


def sequence_summary(txs: DataFrame) -> DataFrame:
    """Per sequence: what one delta changed in the projected block.

    ``tx_count`` counts every entry, removals included; sums and the mean skip
    NULLs, so a removals-only sequence has NULL totals.  Both block indexes
    fold into one row.
    """
    return txs.groupBy("sequence").agg(
        F.max("ingested_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("fee").alias("total_fee"),
        F.sum("vsize").alias("total_vsize"),
        F.sum("value").alias("total_value"),
        F.avg("fee_rate").alias("avg_fee_rate"),
        F.min("unix_timestamp").alias("first_tx_unix_timestamp"),
        F.max("unix_timestamp").alias("last_tx_unix_timestamp"),
    )
