"""Mix sources towards target weights by Pareto order sampling.

A source whose target exceeds its size is first taken whole, as often as it
fits.  What is left is a sample: each document gets the key

    (u / (1 - u)) / (p / (1 - p))

of a uniform hash ``u`` and its inclusion probability ``p``, and the smallest
keys are taken until the source's words are reached.  The order gives samples
of a fixed size in which documents keep their unequal inclusion odds.  One more
document per source closes the gap that the last one leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextblock.llm.store import Scratch

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Keys of a source are first summed in this many ranges; only the range that holds the cut is sorted.
KEY_RANGES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _pareto_key(doc_id: Column, size: Column, share: Column, seed: int) -> Column:
    """Key in [0, 1), monotone in the Pareto ratio.  Odds grow with the logarithm of the length: whole
    documents are worth more to a mixture than fragments."""
    u = (F.xxhash64(F.lit(seed), doc_id).bitwiseAND(F.lit((1 << 53) - 1)) + F.lit(0.5)) / F.lit(float(1 << 53))
    # sources without a sample have share 0, and their keys are not used
    odds = F.greatest(share, F.lit(1e-12)) / (F.lit(1.0) - share) * F.log2(size + F.lit(2))
    ratio = u / (F.lit(1.0) - u) / odds
    return ratio / (ratio + F.lit(1.0))


def source_targets(sources: DataFrame, max_copies: int = 3, cycle: int = 3) -> DataFrame:
    """Target words per source.

    ``sources`` has ``source`` and ``source_size``.  Sources by name, NULL
    last, weigh 1, 2, ..., ``cycle``, repeating, and share all words by
    weight; a target stops at ``max_copies`` times its source's size, and the
    excess is shared again by weight.  Sources that fill up first are settled
    first, so one ordered pass over the sources finds all targets.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    capped = sources.withColumn("weight", (F.row_number().over(by_name) - 1) % cycle + 1).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_copies)))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, everyone = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
    settled = capped.withColumn("full", level >= F.col("cap") / F.col("weight"))
    left = (F.sum("source_size").over(everyone) - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everyone))
    weights = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0)).over(everyone)
    return settled.select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(
        F.col("weight") * left / F.nullif(weights, F.lit(0))).alias("target"))


def plan_mixture(sizes: DataFrame, scratch: Scratch, seed: int) -> DataFrame:
    """One row per source: target, whole copies, and the key up to which documents are taken once more.

    ``sizes`` is a stored table of doc_id, source and size.
    """
    totals = scratch.keep(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    copies = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    targets = scratch.keep(source_targets(totals).withColumn("whole", F.floor(copies)).withColumn(
        "share", copies - F.floor(copies)).withColumn("rest", F.col("share") * F.col("source_size")))
    named = targets.select(F.col("source").alias("of"), "share", "rest").where("share > 0")
    keyed = (sizes.join(named, F.col("source").eqNullSafe(F.col("of")))
             .select("source", "size", "rest", _pareto_key(F.col("doc_id"), F.col("size"), F.col("share"), seed).alias("key"))
             .withColumn("range", F.floor(F.col("key") * KEY_RANGES)))
    upward = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (keyed.groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
              .withColumn("before", F.coalesce(F.sum("words").over(upward), F.lit(0)))
              .where("before <= rest AND rest < before + words")
              .select(F.col("source").alias("of"), F.col("range").alias("cut_range"), "before"))
    ranges = scratch.keep(ranges)
    fill = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    fits = F.col("sum") <= F.col("rest")
    cuts = (keyed.join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("cut_range")))
            .withColumn("sum", F.col("before") + F.sum("size").over(fill))
            .groupBy("source").agg(
                F.coalesce(F.max(F.when(fits, F.col("key"))), F.first("cut_range") / F.lit(float(KEY_RANGES)) - F.lit(1e-12)).alias("cut"),
                (F.first("rest") - F.coalesce(F.max(F.when(fits, F.col("sum"))), F.first("before"))).alias("gap")))
    cuts = scratch.keep(cuts.select(F.col("source").alias("of"), "cut", "gap"))
    # One more document per source, the one that best fills what the cut leaves open.
    miss = F.abs(F.col("size") - F.col("gap"))
    closing = (keyed.join(cuts, F.col("source").eqNullSafe(F.col("of"))).where((F.col("key") > F.col("cut")) & (miss < F.col("gap")))
               .groupBy("source").agg(F.min_by("key", F.struct(miss, "key")).alias("closing")))
    cuts = (cuts.join(closing, F.col("source").eqNullSafe(F.col("of")), "left")
            .select(F.col("of").alias("cut_of"), "cut", "closing"))
    return scratch.keep(targets.join(cuts, F.col("source").eqNullSafe(F.col("cut_of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "whole", "share", "closing",
        # without a cut the rest takes every document (or there is no rest)
        F.coalesce("cut", F.when(F.col("share") > 0, F.lit(1.0)).otherwise(F.lit(-1.0))).alias("cut")))


def _copies(seed: int) -> Column:
    key = _pareto_key(F.col("doc_id"), F.col("size"), F.col("share"), seed)
    extra = (key <= F.col("cut")) | key.eqNullSafe(F.col("closing"))
    return F.col("whole") + F.when((F.col("share") > 0) & extra, F.lit(1)).otherwise(F.lit(0))


def _sizes(docs: DataFrame, scratch: Scratch) -> DataFrame:
    return scratch.keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mixture_report(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Words that the mixture takes of each document: doc_id, size, source_size, target, taken.

    A NULL text has size 0, a NULL source is a source of its own, and an empty
    table gives an empty report.  Equal doc_ids within a source are taken or
    left together.  The same input gives the same mixture on every run.
    """
    scratch = Scratch(docs.sparkSession, "mixture")
    sizes = _sizes(docs, scratch)
    plan = plan_mixture(sizes, scratch, seed)
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies(seed)).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mixture itself: every row of ``docs`` as often as it is taken, with the columns of ``docs``."""
    scratch = Scratch(docs.sparkSession, "mixture")
    plan = plan_mixture(_sizes(docs, scratch), scratch, seed)
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select("doc", _copies(seed).cast("int").alias("copies"))
    return taken.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
