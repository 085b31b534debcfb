"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard documents.

Each stage takes the session, the documents that the stage before kept, and the
folder with the other tables.  Its result is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextblock.llm.mixture import mix_documents
from nextblock.llm.near import drop_near_duplicates
from nextblock.llm.rules import keep_good_documents
from nextblock.llm.shards import even_tree, shard_documents
from nextblock.llm.store import Scratch
from nextblock.llm.tiling import drop_leaking_documents


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the base limits or the learned quality rules reject."""
    return keep_good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_leaking_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def source_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample or repeat documents until each source has its share of the words."""
    return mix_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard in which each document is stored."""
    return shard_documents(docs, even_tree(16))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mixture", source_mixture),
    ("sharding", sharding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, data_dir))
    return docs
