"""Intermediate tables of one job, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nextblock.plans.warehouse import Warehouse


class Scratch:
    """A fresh folder under the cluster's shared folder.

    Writing a result and reading it back cuts its lineage: a lost executor
    costs the running stage, never the steps before it.
    """

    def __init__(self, spark, job: str):
        self._spark = spark
        self._tables = Warehouse.for_run(spark, job)
        self._written = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self._written += 1
        return self._tables.write(df, f"step-{self._written}")

    def drop_last(self) -> None:
        """Delete the table that ``keep`` wrote last, once nothing reads it any more."""
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._tables.path(f"step-{self._written}"))
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
