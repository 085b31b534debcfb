"""Scheduled loads of a landing folder into lasting raw tables, each file once.

A run is a set of streaming queries that stop once they have read every file
found at their start.  Their checkpoints, kept beside the tables, remember which
files were loaded.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from nextblock.plans.warehouse import Warehouse
from nextblock.sources import files
from nextblock.streaming.jobs import read_raw, start_ingest

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Raw table by the folder it is loaded from.
FEEDS = {"stream": "stream_events", "conversions": "conversions", "batch": "blocks"}


def load_new_files(spark: SparkSession, root: str, wh: Warehouse) -> None:
    """Append the files under ``root`` that no earlier run loaded to the raw tables of ``wh``.

    Tables are named ``raw_<feed>``; lines and files that are not JSON go to
    ``quarantine_<feed>`` with their text.  A run that died is completed by the
    next one.  A route whose folder does not exist yet is left for later.
    """
    running = []
    with _shared_listing_tasks(spark):
        for folder, feed in FEEDS.items():
            if Warehouse(spark, root).exists(folder):
                read = files.stream_block_files if feed == "blocks" else files.stream_landed_lines
                running.append(start_ingest(read(spark, root, folder), feed, wh.path(f"raw_{feed}"), wh.path(f"quarantine_{feed}"),
                                            wh.path(f"_checkpoints/{feed}"), available_now=True))
        for query in running:
            query.awaitTermination()


@contextmanager
def _shared_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let each task look up many files of a batch; Spark would start one per file, and each reports to the driver."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def loaded_records(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The raw tables of ``wh`` together; columns that a feed lacks are NULL."""
    out = None
    for feed in FEEDS.values():
        if wh.exists(f"raw_{feed}"):
            rows = read_raw(spark, wh.path(f"raw_{feed}"))
            out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    if out is None:
        raise FileNotFoundError(f"no raw tables under {wh.root}")
    return out
