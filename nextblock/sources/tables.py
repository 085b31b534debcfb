"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_LINES = "landed_lines"
BLOCK_FILES = "block_files"
WS_FRAMES = "ws_frames"
TIP_POLLS = "tip_polls"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDED_LINES)


def block_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BLOCK_FILES)


def ws_frames(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WS_FRAMES)


def tip_polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TIP_POLLS)
