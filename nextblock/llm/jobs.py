"""Corpus jobs over a folder of Parquet tables.

Each job takes the session and the folder, and returns the result for the
whole table that it is about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextblock.llm import licences, mixture, near, pages, pii, rules, shards, tiling, toxicity, webquality, whitening


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_main_text(_table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    return near.near_duplicates(_table(spark, data_dir, "documents"), width=3, share=(90, 100))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return tiling.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture by source weight takes."""
    return mixture.mixture_report(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in documents."""
    return pii.find_personal_data(_table(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in documents."""
    return licences.scan_licences(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of documents, and whether they pass the quality rules."""
    return rules.quality_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of documents."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return shards.shard_manifest(_table(spark, data_dir, "documents"))


def document_web_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of documents, learned from good ones and unlabelled text."""
    return webquality.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of every embedding."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))
