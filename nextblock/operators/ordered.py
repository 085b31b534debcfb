"""Skew-safe "previous row within a group".

``lag()`` over ``Window.partitionBy(key)`` sorts each key's rows in one task,
so a key holding a large share of the rows becomes one huge task.  Here the
rows of a key are split into chunks (for example ranges of sequence numbers);
``lag()`` runs within ``(key, chunk)``.  The first row of every chunk finds its
predecessor, the last row of the key's previous non-empty chunk, in a second
``lag()`` over the first and last rows of the key's chunks.  No task sorts more
than one chunk of one key, or two rows for each of its chunks, and the rows are
moved twice, however many chunks there are.

Running sums join their chunks by sorting.  Left to itself Spark may broadcast
them: it takes rows read out of JSON values for far smaller than they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_group(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    chunk: Column,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the previous row of the key.

    Rows of a key are ordered by ``order`` (ascending, NULLs first); ``chunk``
    must not decrease along that order.  ``prev_*`` is NULL on a key's first
    row.  ``has_prev`` tells whether a previous row exists.
    """
    here = Window.partitionBy(*key, "_chunk").orderBy(*order)
    within = df.withColumn("_chunk", chunk).select(
        "*", F.lag(F.struct(*carry)).over(here).alias("_prev"), F.lead(F.lit(True)).over(here).isNull().alias("_ends"))
    first = F.col("_prev").isNull()
    # Of rows equal in order, the one that was first in its chunk stays before the others.
    edges = Window.partitionBy(*key, F.when(~first & ~F.col("_ends"), F.col("_chunk"))).orderBy(*order, first.desc())
    met = within.withColumn("_prev", F.when(first, F.lag(F.struct(*carry)).over(edges)).otherwise(F.col("_prev")))
    return met.select(*df.columns, F.col("_prev").isNotNull().alias("has_prev"), *[F.col(f"_prev.{c}").alias(f"prev_{c}") for c in carry])


def running(
    df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str], chunk: Column, how=F.sum,
) -> DataFrame:
    """``df`` with each of ``values`` replaced by its sum (or ``F.max``) up to the row, within the key.

    Chunks work as in :func:`previous_in_group`.  NULLs are skipped.  ``df`` is
    read twice, so it should be a stored table where it is costly.
    """
    key = list(key)
    base = df.withColumn("_chunk", chunk)
    upto = Window.partitionBy(*key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = base.groupBy(*key, "_chunk").agg(*[how(v).alias(v) for v in values]).select(
        *key, "_chunk", *[how(v).over(earlier).alias(f"_before_{v}") for v in values])
    met = base.select("*", *[how(v).over(upto).alias(f"_in_{v}") for v in values]).join(before.hint("merge"), [*key, "_chunk"], "left")

    def together(v: str) -> Column:
        a, b = F.col(f"_before_{v}"), F.col(f"_in_{v}")
        return F.greatest(a, b) if how is F.max else F.coalesce(a + b, a, b)

    return met.select(*[together(c).alias(c) if c in values else F.col(c) for c in df.columns])
