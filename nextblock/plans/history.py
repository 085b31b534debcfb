"""The projected next block after every message, rebuilt from full lists and deltas.

Nothing is replayed row by row.  A full list starts an epoch.  Within an epoch,
each transaction's state after a message, less its state before, is what the
message changed; summed up in sequence order, the changes give the size of the
whole block.  Sums run in chunks of sequences, so neither a long epoch nor a
transaction that keeps coming back is one task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextblock.operators import dedup
from nextblock.operators.events import full_list
from nextblock.operators.facts import decode_entries, tagged_entries
from nextblock.operators.history import projection_vs_mined
from nextblock.operators.ordered import previous_in_group, running
from nextblock.operators.transactions import event_time, packed_txid, txid_text
from nextblock.plans.warehouse import Warehouse

CHUNK = 4096  # sequences
NO_LIST = -(1 << 63)  # epoch of the messages before the first full list

# Sums of decimals leave nothing behind when a transaction goes, unlike sums of doubles.
# What such a decimal cannot hold of a value is summed up beside it.
EXACT = "decimal(28,12)"
MEASURES = ["txs", "fee", "vsize", "vsize_rest", "rate", "rate_rest", "rates"]


def _chunk() -> Column:
    return F.floor(F.col("sequence") / CHUNK)


def _states(events: DataFrame) -> DataFrame:
    """Each transaction after each message that names it: whether it is in the block, and its values.

    Every message also has a row without transaction.  A message's entries all
    come from its own row, so ``events`` grouped by sequence are not moved again.
    """
    message = ["sequence", "received_at", "listed"]
    # A full list comes before the delta's entries, so it is numbered below 0.
    listed = F.transform(F.coalesce("full_list", F.array().cast("array<variant>")), lambda tx, i: F.struct(
        F.lit("added").alias("event_type"), (i.cast("bigint") - (1 << 31)).alias("tx_index"), tx.alias("tx")))
    rows = events.withColumn("listed", F.col("full_list").isNotNull()).select(*message, F.inline_outer(F.concat(listed, tagged_entries("delta"))))
    rank = F.when(F.col("event_type") == "added", 1).when(F.col("event_type") == "changed", 2).otherwise(3).alias("rank")
    entries = decode_entries(rows).select(*message, packed_txid("txid").alias("tx"), rank, "tx_index", "fee", "vsize", "fee_rate")
    last = F.max_by(F.struct("rank", "fee", "vsize", "fee_rate"), F.struct("rank", "tx_index")).alias("s")
    return entries.groupBy(*message, "tx").agg(last).select(*message, "tx", (F.col("s.rank") < 3).alias("present"), "s.fee", "s.vsize", "s.fee_rate")


def _amounts(prefix: str = "") -> dict[str, Column]:
    """What a transaction's state adds to the block; nothing without a state, or once it is removed."""
    def parts(name: str, value: Column) -> dict[str, Column]:
        exact = F.coalesce(value.try_cast(EXACT), F.lit(0).cast(EXACT))
        finite = F.when(F.abs(value) < float("inf"), value)
        return {name: exact, f"{name}_rest": finite - exact.cast("double")}

    fee, vsize, fee_rate = (F.col(f"{prefix}{name}") for name in ("fee", "vsize", "fee_rate"))
    values = {"txs": F.lit(1).cast("bigint"), "fee": fee, **parts("vsize", vsize), **parts("rate", fee_rate),
              "rates": (F.abs(fee_rate) < float("inf")).cast("bigint")}
    return {name: F.coalesce(F.when(F.col(f"{prefix}present"), v), F.lit(0)) for name, v in values.items()}


def _replayed(raw_events: DataFrame, wh: Warehouse, index: int) -> tuple[DataFrame, DataFrame]:
    """The messages about projected block ``index`` with the full list each builds on (``epoch``), and the transactions' states."""
    staged = dedup.stage_stream_events(raw_events).where(F.col("index_pos") == index).select(
        "sequence", *dedup.STREAM_ORDER, "delta", event_time("raw").alias("received_at"), full_list().alias("full_list"))
    events = dedup.latest_per_key(staged, ["sequence"], dedup.STREAM_ORDER, ["received_at", "delta", "full_list"])
    states = wh.write(_states(events), "next_block_states")
    starts = wh.write(states.select("sequence", "received_at", F.when(F.col("listed"), F.col("sequence")).alias("epoch")).distinct(), "next_block_messages")
    points = wh.write(running(starts, [], ["sequence"], ["epoch"], _chunk(), F.max).fillna(NO_LIST, "epoch"), "next_block_epochs")
    return points, states.where("tx IS NOT NULL").drop("listed")


def next_block_history(raw_events: DataFrame, wh: Warehouse, index: int = 0) -> DataFrame:
    """Size and fee rate of the projected block ``index`` after every deduplicated message, written to ``wh``."""
    return _history(*_replayed(raw_events, wh, index), wh)


def _history(points: DataFrame, states: DataFrame, wh: Warehouse) -> DataFrame:
    values = ["present", "fee", "vsize", "fee_rate"]
    rows = states.select("sequence", "tx", *values).join(points.select("sequence", "epoch"), "sequence")
    moved = previous_in_group(rows, ["epoch", "tx"], ["sequence"], values, _chunk())
    now, before = _amounts(), _amounts("prev_")
    changes = moved.groupBy("sequence").agg(*[F.sum(now[m] - before[m]).alias(m) for m in MEASURES])
    steps = wh.write(points.join(changes, "sequence", "left").fillna(0, MEASURES), "next_block_changes")
    history = running(steps, ["epoch"], ["sequence"], MEASURES, _chunk()).select(
        "sequence", "received_at", F.col("txs").alias("tx_count"), F.col("fee").alias("total_fee"),
        (F.col("vsize").cast("double") + F.col("vsize_rest")).alias("total_vsize"),
        ((F.col("rate").cast("double") + F.col("rate_rest")) / F.nullif(F.col("rates"), F.lit(0))).alias("avg_fee_rate"))
    return wh.write(history, "next_block_history")


def _bounded(points: DataFrame, states: DataFrame) -> DataFrame:
    """States with the next full list, which none outlasts, as ``to_sequence`` and ``left_at``; NULL if none follows."""
    lists = points.groupBy("epoch").agg(F.max(F.when(F.col("sequence") == F.col("epoch"), F.col("received_at"))).alias("left_at"))
    chained = previous_in_group(lists, [], ["epoch"], ["epoch"], F.floor(F.col("epoch") / CHUNK))
    following = chained.where("has_prev").select(F.col("prev_epoch").alias("epoch"), F.col("epoch").alias("to_sequence"), "left_at")
    return states.join(points.select("sequence", "epoch").join(following, "epoch", "left").drop("epoch"), "sequence")


def _spans(points: DataFrame, states: DataFrame) -> DataFrame:
    """How long each state of a transaction in the block held: up to the sequence ``until``, NULL while it lasts."""
    # Seen backwards, the state that follows is the one before.
    back = _bounded(points, states).select("tx", "sequence", "present", "fee_rate", "to_sequence", (-F.col("sequence")).alias("back"))
    met = previous_in_group(back, ["tx"], ["back"], ["sequence"], F.floor(F.col("back") / CHUNK))
    return met.where("present").select("sequence", "fee_rate", F.least("prev_sequence", "to_sequence").alias("until"))


def _joined(rows: DataFrame) -> DataFrame:
    """Stays of each transaction, joined where one goes on in the next of the same ``part``.

    A removal ends the stay before it.  One that comes first in its part is
    kept, as that stay is in another part.  ``edge`` marks the first and last
    rows of a part.
    """
    order = Window.partitionBy("tx", "part").orderBy("from_sequence")
    near = rows.select("*", F.lag(F.struct("present", "to_sequence")).over(order).alias("before"),
                       F.lead(F.struct("from_sequence", "entered_at")).over(order).alias("next"))
    reached = F.col("before.to_sequence").isNull() | (F.col("from_sequence") <= F.col("before.to_sequence"))
    goes_on = F.col("present") & F.coalesce(F.col("before.present") & reached, F.lit(False))
    cut = F.col("next").isNotNull() & (F.col("to_sequence").isNull() | (F.col("next.from_sequence") <= F.col("to_sequence")))
    end = F.struct("present", F.when(cut, F.col("next.from_sequence")).otherwise(F.col("to_sequence")).alias("to_sequence"),
                   F.when(cut, F.col("next.entered_at")).otherwise(F.col("left_at")).alias("left_at"), "last")
    numbered = near.select("tx", "part", "from_sequence", "entered_at", end.alias("end"), F.col("before").isNull().alias("first"), F.col("next").isNull().alias("final"),
                           F.sum((~goes_on).cast("bigint")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("stay"))
    return numbered.where("end.present OR first").groupBy("tx", "part", "stay").agg(
        F.min(F.struct("from_sequence", "entered_at")).alias("start"), F.max_by("end", "from_sequence").alias("end"), F.bool_or(F.col("first") | F.col("final")).alias("edge"),
    ).select("tx", "part", "start.*", "end.*", "edge")


def next_block_stays(raw_events: DataFrame, wh: Warehouse, index: int = 0) -> DataFrame:
    """Every stay of every transaction in the projected block ``index``, written to ``wh``.

    A transaction is in the block from ``from_sequence`` up to, and not with,
    ``to_sequence``.  A full list that still holds it continues its stay.  The
    fee, size and fee rate are the last ones of the stay.

    States are joined to stays in each chunk of sequences first, then the outer
    ones of all chunks, so a transaction that keeps coming back is many tasks' work.
    """
    states = _bounded(*_replayed(raw_events, wh, index)).select(
        "tx", _chunk().alias("part"), F.col("sequence").alias("from_sequence"), F.col("received_at").alias("entered_at"), "present", "to_sequence", "left_at",
        F.struct("fee", "vsize", "fee_rate").alias("last"))
    stays = _joined(_joined(states).withColumn("part", F.when(~F.col("edge"), F.col("part"))).drop("edge"))
    return wh.write(stays.where("present").select(
        txid_text("tx").alias("txid"), "from_sequence", "to_sequence", "entered_at", "left_at", "last.*"), "next_block_stays")


def _numbered(sequences: DataFrame) -> DataFrame:
    """Distinct sequences with their place in ascending order, from 1."""
    return running(sequences.withColumn("place", F.lit(1).cast("bigint")), [], ["sequence"], ["place"], _chunk())


def block_fee_levels(raw_events: DataFrame, blocks: DataFrame, wh: Warehouse) -> DataFrame:
    """For every mined block, the fee rates in the projected next block at its time.

    A level of 10% is the least rate that a tenth of the transactions pay at
    most.  Each state of a transaction meets the blocks mined while it held,
    found by their places in order, so nothing is compared that doesn't match.
    """
    points, states = _replayed(raw_events, wh, 0)
    mined = wh.write(projection_vs_mined(blocks, _history(points, states, wh)).select("block_id", "height", "block_time", "projected_sequence"), "projections")
    moments = wh.write(_numbered(mined.where("projected_sequence IS NOT NULL").select(F.col("projected_sequence").alias("sequence")).distinct()), "moments")
    spans = wh.write(_spans(points, states).where("fee_rate IS NOT NULL").select(
        (F.col("sequence") - 1).alias("before"), (F.col("until") - 1).alias("last"), "fee_rate"), "rate_spans")

    # The number of moments up to each sequence where a span begins or ends.
    asked = spans.select(F.explode(F.array("before", "last")).alias("sequence")).where("sequence IS NOT NULL").distinct()
    line = moments.unionByName(asked.withColumn("place", F.lit(None).cast("bigint"))).groupBy("sequence").agg(F.max("place").alias("place"))
    upto = wh.write(running(line, [], ["sequence"], ["place"], _chunk(), F.max), "moments_upto")
    first, last = upto.toDF("before", "first"), upto.toDF("last", "final")
    everything = moments.select(F.max("place")).scalar()
    met = spans.join(first, "before").join(last, "last", "left").select(
        "fee_rate", (F.coalesce("first", F.lit(0)) + 1).alias("first"),
        F.when(F.col("last").isNull(), everything).otherwise(F.coalesce("final", F.lit(0))).alias("final")).where("first <= final")
    rates = met.select("fee_rate", F.explode(F.sequence("first", "final")).alias("place")).groupBy("place").agg(F.sort_array(F.collect_list("fee_rate")).alias("rates"))

    def level(percent: int) -> Column:
        return F.get("rates", F.floor((F.size("rates") * percent + 99) / 100).cast("int") - 1)

    levels = rates.join(moments, "place").select(
        F.col("sequence").alias("projected_sequence"), F.size("rates").cast("bigint").alias("priced"), F.get("rates", F.lit(0)).alias("lowest_fee_rate"),
        level(10).alias("p10_fee_rate"), level(50).alias("median_fee_rate"), level(90).alias("p90_fee_rate"))
    return wh.write(mined.join(levels, "projected_sequence", "left").select(
        "block_id", "height", "block_time", "projected_sequence", F.coalesce("priced", F.lit(0).cast("bigint")).alias("priced"),
        "lowest_fee_rate", "p10_fee_rate", "median_fee_rate", "p90_fee_rate"), "block_fee_levels")
