"""Joins of wide documents with a list of ids that move few documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ids fall into this many buckets.  The set of used buckets is sent to all tasks, so this bounds its size.
BUCKETS = 1 << 20


def _by_bucket(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    used = ids.select(F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(BUCKETS)).alias("bucket")).distinct()
    return docs.join(F.broadcast(used), F.pmod(F.xxhash64(docs["doc_id"].cast("long")), F.lit(BUCKETS)) == used["bucket"], how)


def rows_near(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows of ``docs`` whose doc_id is among ``ids`` (column doc_id), and some others.

    What it leaves out need not be shuffled by the exact join that follows.
    With far more ids than buckets nothing is left out, and nothing is lost.
    """
    return _by_bucket(docs, ids, "left_semi")


def rows_without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not among ``ids``; a NULL doc_id never is."""
    doubtful = rows_near(docs, ids)
    listed = ids.select("doc_id").distinct()
    return _by_bucket(docs, ids, "left_anti").unionByName(doubtful.join(listed, doubtful["doc_id"] == listed["doc_id"], "left_anti"))
