"""Keyed tables on plain Parquet, maintained by upserts.

Parquet has no ``MERGE``, and Spark can overwrite a table it is reading only by
partition.  A keyed table is therefore partitioned by a *bucket* derived from its key
(a range of sequence numbers, a rate day, a range of heights), so that new
data touches few partitions.  An upsert:

1. reads only the target partitions the batch touches,
2. merges them with the batch, and
3. replaces exactly those partitions with dynamic partition overwrite, which
   writes all new files before it puts them in the place of the old ones.

Two merge rules exist.  ``replace`` lets a batch row replace the stored row
with an equal key (the incremental loader, whose batches are newer than the
target by construction); ``latest`` keeps whichever row orders last (streams,
where batches arrive in any order).  Both are idempotent, so a batch that is
applied again, or a run that died before or during step 3, can simply be rerun.
How far the scheduled loader has read is kept beside the table and saved only
after step 3, as partitions replaced by an unfinished run prove nothing about
the others.  The table is single-writer.

Small batches that touch most partitions would rewrite the table each time.
``add`` therefore appends them beside the table, and merges them all once they
have grown as large as it.  So a row is rewritten a few times only, however
many batches come.  Readers see added rows at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextblock.operators.dedup import latest_per_key

BUCKET = "bucket"
# Feeds are mostly hexadecimal ids, which this halves.
COMPRESSION = "zstd"


def merge_replace(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], null_safe: Sequence[str] = ()
) -> DataFrame:
    """Target rows without a matching batch key, plus every batch row.

    Keys in ``null_safe`` match NULL to NULL; other keys never match NULL, so a
    NULL-keyed batch row is always inserted.
    """
    t, b = target.alias("t"), batch.select(*keys).distinct().alias("b")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}").eqNullSafe(F.col(f"b.{k}")) if k in null_safe else F.col(f"t.{k}") == F.col(f"b.{k}")
        cond = c if cond is None else cond & c
    kept = t.join(b, cond, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def merge_latest(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Per key, whichever of the stored and batch rows orders last."""
    both = target.unionByName(batch.select(*target.columns))
    values = [c for c in target.columns if c not in keys]
    return latest_per_key(both, keys, order, values).select(*target.columns)


class KeyedTable:
    """A Parquet table keyed by ``keys`` and partitioned by the ``bucket`` expression."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        bucket: Column,
        order: Sequence[Column | str] = ("ingested_at",),
        null_safe: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.bucket = bucket
        self.order = list(order)
        self.null_safe = list(null_safe)
        self._added = f"{self.path}__added"

    def exists(self) -> bool:
        """Whether the table holds data.  Markers such as ``_SUCCESS`` may be switched off, so they don't count."""
        return holds_data(self.spark, self.path)

    def _parts(self) -> list[DataFrame]:
        """The merged rows, and those added since, if any; nothing when the table holds no data."""
        if not self.exists():
            return []
        merged = self.spark.read.parquet(self.path)
        if not holds_data(self.spark, self._added):
            return [merged]
        return [merged, self.spark.read.parquet(self._added).withColumn(BUCKET, self.bucket)]

    def read(self, columns: Sequence[str] = (), matching: DataFrame | None = None) -> DataFrame | None:
        """The stored rows with their bucket; None when the table holds no data.  Read errors are raised.

        With ``columns``, only the keys, the order and these are read.  With
        ``matching``, which has some of the keys as columns, only rows whose
        keys are in it.
        """
        parts = self._parts()
        if columns:
            parts = [p.select(*dict.fromkeys([BUCKET, *self.keys, *self.order, *columns])) for p in parts]
        if matching is not None:
            parts = [p.join(matching, matching.columns, "left_semi") for p in parts]
        if len(parts) < 2:
            return parts[0] if parts else None
        return merge_latest(*parts, [BUCKET, *self.keys], self.order)

    def versions(self, columns: Sequence[str]) -> DataFrame | None:
        """Some columns of all rows that are kept, also of those that a later one replaces."""
        parts = [p.select(*columns) for p in self._parts()]
        return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0] if parts else None

    def rows(self) -> DataFrame | None:
        t = self.read()
        return None if t is None else t.drop(BUCKET)

    def cursor(self):
        """Newest ``ingested_at`` of the last finished run; None before the first one."""
        path = f"{self.path}__cursor"
        return self.spark.read.parquet(path).agg(F.max("ingested_at")).first()[0] if holds_data(self.spark, path) else None

    def save_cursor(self) -> None:
        """Remember the stored rows' newest ``ingested_at``.  Without a cursor the next run takes all rows again."""
        t = self.read()
        if t is not None:
            t.agg(F.max("ingested_at").alias("ingested_at")).write.mode("overwrite").parquet(f"{self.path}__cursor")

    def add(self, batch: DataFrame) -> None:
        """Take in an already deduplicated ``batch`` by the rule ``latest``, at a cost that follows the batch, not the table."""
        if not self.exists():
            self.upsert(batch, rule="latest")
            return
        batch.write.mode("append").option("compression", COMPRESSION).parquet(self._added)
        if stored_bytes(self.spark, self._added) >= stored_bytes(self.spark, self.path):
            write_buckets(self.read(), self.path)
            self.spark.createDataFrame([], batch.schema).write.mode("overwrite").parquet(self._added)

    def upsert(self, batch: DataFrame, rule: str = "replace") -> int:
        """Merge ``batch`` into the table; returns touched buckets.

        Only with the rule ``latest`` may a key have several rows in it.
        """
        b = batch.withColumn(BUCKET, self.bucket)
        target = self.read()
        if target is None:
            self._write_latest(b) if rule == "latest" else write_buckets(b, self.path)
            return -1
        # The list of touched partitions is all that reaches the driver; filtering
        # on it prunes the target scan to those partitions.
        touched = [r[0] for r in b.select(BUCKET).distinct().collect()]
        if not touched:
            return 0
        in_touched = F.col(BUCKET).isin([t for t in touched if t is not None])
        if any(t is None for t in touched):
            in_touched = in_touched | F.col(BUCKET).isNull()
        old = target.filter(in_touched)
        cols = target.columns
        if rule == "replace":
            write_buckets(merge_replace(old, b.select(*cols), self.keys, self.null_safe), self.path)
        else:
            self._write_latest(old.unionByName(b.select(*cols)))
        return len(touched)

    def _write_latest(self, rows: DataFrame) -> None:
        """Replace the buckets that ``rows`` holds by the last row of each key.

        All rows of a key are in one bucket, so they are moved once, to their bucket.
        """
        values = [c for c in rows.columns if c not in (BUCKET, *self.keys)]
        latest = latest_per_key(rows.repartition(BUCKET), [BUCKET, *self.keys], self.order, values)
        _overwrite_buckets(latest.select(*rows.columns), self.path)


def write_buckets(df: DataFrame, path: str) -> None:
    """Replace the buckets that ``df`` holds.  Rows are gathered by bucket first, large ones in several files."""
    _overwrite_buckets(df.hint("rebalance", BUCKET), path)


def _overwrite_buckets(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
     .partitionBy(BUCKET).parquet(path))


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists and has more in it than markers and hidden files."""
    folder, fs = _folder(spark, path)
    return fs.exists(folder) and any(s.getPath().getName()[0] not in "_." for s in fs.listStatus(folder))


def stored_bytes(spark: SparkSession, path: str) -> int:
    folder, fs = _folder(spark, path)
    return fs.getContentSummary(folder).getLength()
