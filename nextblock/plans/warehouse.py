"""Where tables live, and how they are published.

Tables are Parquet folders under one root on a shared file system.  Jobs take
the root from the session (``spark.checkpoint.dir``, the folder the cluster
shares between executors) unless the caller passes one.

Readers find published tables by name in the session's catalog.  A new version
is written beside the old one, and the names are switched once every table of
the run is complete, so nobody reads half a table or tables of different runs.
"""

from __future__ import annotations

import tempfile
import uuid
from zlib import crc32

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from nextblock.functions.time import utc_now
from nextblock.plans.upsert import COMPRESSION, holds_data
from nextblock.sources.files import folder_exists

DATABASE = "nextblock"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir`` or the context's checkpoint dir.

    Only a local-mode session without either gets a fresh temporary folder;
    on a cluster the setting is required, as a machine-local folder would not
    be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="nextblock-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


class Warehouse:
    """A folder of named Parquet tables."""

    def __init__(self, spark: SparkSession, root: str, database: str = DATABASE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._staged: dict[str, tuple[str, str | None]] = {}
        self._current: dict[str, Row] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, job: str, root: str | None = None) -> "Warehouse":
        """A fresh folder for one run of ``job`` under ``root`` (default: the shared root)."""
        base = root or shared_root(spark)
        return cls(spark, f"{base}/nextblock/{job}-{uuid.uuid4().hex[:12]}")

    @classmethod
    def of_feeds(cls, spark: SparkSession, data_dir: str, root: str | None = None) -> "Warehouse":
        """The lasting tables over the feeds in ``data_dir``, in ``root`` or in a folder of their own under the shared root."""
        return cls(spark, root or f"{shared_root(spark)}/nextblock/tables-{crc32(data_dir.rstrip('/').encode()):08x}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
        """Write ``df`` as table ``name`` and return the table read back."""
        w = df.write.mode(mode).option("compression", COMPRESSION)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        return self.read(name, df.schema)

    def append(self, df: DataFrame, name: str, partition_by: list[str]) -> DataFrame:
        """Add the rows of one run to the lasting table ``name`` and return the table.

        They take the place of earlier rows in the same partitions, so a run
        that is repeated adds nothing twice.
        """
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION).partitionBy(*partition_by).parquet(self.path(name))
        self._keep_schema(df, self.path(name))
        return self.read(name, df.schema)

    def read(self, name: str, schema=None) -> DataFrame:
        """Table ``name``; pass the schema to read a table that may hold no file."""
        r = self.spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        return folder_exists(self.spark, self.path(name))

    def _keep_schema(self, df: DataFrame, path: str) -> None:
        """Partitioned writes without rows leave no file; add an empty one, so that the table has columns."""
        if not holds_data(self.spark, path):
            self.spark.createDataFrame([], df.schema).write.mode("append").parquet(path)

    # Published tables ----------------------------------------------------

    def stage(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write the next version of the published table ``name``; readers see it after ``release``.

        Earlier versions stay, as queries may still read them.
        """
        path = self.path(f"published/{name}/{uuid.uuid4().hex[:12]}")
        df.write.option("compression", COMPRESSION).partitionBy(*partition_by or []).parquet(path)
        self._keep_schema(df, path)
        self._staged[name] = path, None
        return self.spark.read.schema(df.schema).parquet(path)

    def stage_in_place(self, name: str, path: str, required: str) -> None:
        """Publish with the next ``release`` a table that is kept up to date part by part in one folder.

        Rows without a value in ``required`` don't count.  A reader that starts
        during an update may miss the parts that are being replaced.
        """
        self._staged[name] = path, required

    def release(self, source: str = "") -> None:
        """Make all staged tables current, at once.  ``source`` tells what they were built from."""
        rows = self.spark.createDataFrame([(name, path, required, source) for name, (path, required) in self._staged.items()],
                                          "name string, path string, required string, source string")
        rows.coalesce(1).withColumn("released_at", utc_now()).write.mode("append").parquet(self.path("releases"))
        self._staged, self._current = {}, {}
        self.register()

    def released(self) -> dict[str, Row]:
        """``path``, ``required`` column and ``source`` of the current version of every published table.

        Looked up once, so that all tables read through one object belong together.
        """
        if not self._current and self.exists("releases"):
            newest = self.read("releases").groupBy("name").agg(F.max_by(F.struct("path", "required", "source"), "released_at").alias("v"))
            self._current = {r["name"]: r["v"] for r in newest.collect()}
        return self._current

    def register(self) -> None:
        """Give the current versions their names in the catalog (``nextblock.<table>``), for every session that shares it."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.path('catalog')}'")
        for name, v in self.released().items():
            rows = f" WHERE {v.required} IS NOT NULL" if v.required else ""
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS SELECT * FROM parquet.`{v.path}`{rows}")

    def table(self, name: str) -> DataFrame:
        """The current version of a published table."""
        v = self.released()[name]
        rows = self.spark.read.parquet(v.path)
        return rows.where(F.col(v.required).isNotNull()) if v.required else rows


def greatest_partition(table: DataFrame, column: str) -> int | None:
    """The greatest value of a whole-number partition column, from the names of the table's files; None without any."""
    names = (part for path in table.inputFiles() for part in path.split("/") if part.startswith(f"{column}="))
    values = {name.split("=", 1)[1] for name in names}
    return max((int(v) for v in values if v.lstrip("-").isdigit()), default=None)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a temporary view (staged models are views)."""
    df.createOrReplaceTempView(name)
    return df


def load_date(ts_col: str = "ingested_at"):
    """Partition value of a load time: its UTC date."""
    return F.to_date(F.col(ts_col))
