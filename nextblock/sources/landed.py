"""Loaders: landed NDJSON lines and block snapshot files into the raw tables.

The landing zone holds three routes under one root: ``stream/`` and
``conversions/`` (NDJSON envelopes ``{"ts", "source", "payload"}``, one per line)
and ``batch/`` (one JSON array of block objects per file).  A *load* is one
read of one file by the loader; the raw tables keep every load, so a file
loaded twice appears twice, and deduplication happens downstream.

Input frames have the landed-lines layout
``source_file, line_no, landed_at, loaded_at, line`` (bytes) or the block-files
layout ``source_file, landed_at, loaded_at, body``.  ``nextblock.sources.files``
builds both from landed files; loads recorded as tables have them already.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextblock.functions.time import micros_to_ntz, ntz_to_micros
from nextblock.functions.json import (
    compute_once, is_blank, key_path, parse_json, undecoded, utf8_text, vget, vget_array, vget_double, vget_long,
    vget_text,
)

STREAM_PREFIX = "stream/"
CONVERSIONS_PREFIX = "conversions/"
BATCH_PREFIX = "batch/"

DELTA_KIND = "projected-block-transactions"

# Rate fields of a conversions message: (column, JSON key).  Keys are spelled as
# the feed sends them, currencies in upper case and the time in lower case.
RATE_FIELDS = [
    ("conversion_time", "time"),
    ("usd", "USD"),
    ("eur", "EUR"),
    ("gbp", "GBP"),
    ("cad", "CAD"),
    ("chf", "CHF"),
    ("aud", "AUD"),
    ("jpy", "JPY"),
]

# Typed fields of a block object: (column, JSON key, kind).
BLOCK_FIELDS = [
    ("id", "id", "text"),
    ("height", "height", "long"),
    ("version", "version", "long"),
    ("timestamp", "timestamp", "long"),
    ("tx_count", "tx_count", "long"),
    ("size", "size", "long"),
    ("weight", "weight", "long"),
    ("merkle_root", "merkle_root", "text"),
    ("previousblockhash", "previousblockhash", "text"),
    ("mediantime", "mediantime", "long"),
    ("nonce", "nonce", "long"),
    ("bits", "bits", "long"),
    ("difficulty", "difficulty", "double"),
]

_DECODERS = {"text": vget_text, "long": vget_long, "double": vget_double}


def route_of(source_file: Column | str) -> Column:
    """The route of a landed object key: its first path segment."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.substring_index(c, "/", 1)


def under_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Rows whose ``source_file`` lies under ``prefix`` (pushed to the scan)."""
    return df.filter(F.col("source_file").startswith(prefix))


def parse_lines(landed: DataFrame) -> DataFrame:
    """Add ``text`` (UTF-8, bad bytes replaced), ``blank`` and ``record`` (VARIANT).

    ``record`` is NULL for blank lines and for lines that are not one JSON value.
    """
    lines = landed.withColumn("text", utf8_text("line")).withColumn("blank", is_blank("text"))
    return compute_once(lines, "record", parse_json("text"))


def parsed_records(landed: DataFrame) -> DataFrame:
    """Landed rows whose line parses, with ``record`` and lineage, bytes dropped."""
    return (
        parse_lines(landed)
        .filter(F.col("record").isNotNull())
        .select("source_file", "line_no", "landed_at", "loaded_at", "record")
    )


LOADED, REJECTED = "loaded", "rejected"


def _outcome(rejected: Column) -> Column:
    return F.when(rejected, REJECTED).otherwise(LOADED).alias("outcome")


def _typed_lines(landed: DataFrame, prefix: str, fields: list[Column]) -> DataFrame:
    """Lines under ``prefix`` that are not blank, with typed ``fields``; those that are not JSON keep their text."""
    lines = parse_lines(under_prefix(landed, prefix)).where(~F.col("blank"))
    rejected = F.col("record").isNull()
    return lines.select(F.col("loaded_at").alias("ingested_at"), "source_file", "line_no", *fields, F.col("record").alias("raw"),
                        _outcome(rejected), F.when(rejected, F.col("text")).alias("text"))


def accepted(records: DataFrame) -> DataFrame:
    """The records that loaded, without the columns about rejection."""
    return records.where(F.col("outcome") == LOADED).drop("outcome", "text")


def stream_records(landed: DataFrame, prefix: str = STREAM_PREFIX) -> DataFrame:
    """All records under ``prefix`` read as stream events, those that load and those that are rejected.

    ``index_pos``, ``sequence`` and ``delta`` come from
    ``payload["projected-block-transactions"]``; other message kinds have
    NULLs.  ``ingested_at`` is the load time.
    """
    p = key_path("payload", DELTA_KIND)
    return _typed_lines(landed, prefix, [
        vget_long("record", p + ".index").alias("index_pos"),
        vget_long("record", p + ".sequence").alias("sequence"),
        vget("record", p + ".delta").alias("delta"),
    ])


def load_stream_events(landed: DataFrame) -> DataFrame:
    """The raw stream-events table: one row per parseable line under ``stream/``."""
    return accepted(stream_records(landed))


def conversion_records(landed: DataFrame, prefix: str = CONVERSIONS_PREFIX) -> DataFrame:
    """All records under ``prefix`` read as rates, those that load and those that are rejected."""
    base = key_path("payload", "conversions")
    return _typed_lines(landed, prefix, [vget_long("record", f"{base}[\"{key}\"]").alias(col) for col, key in RATE_FIELDS])


def load_conversions(landed: DataFrame) -> DataFrame:
    """The raw conversions table: one row per parseable line under ``conversions/``."""
    return accepted(conversion_records(landed))


def parse_block_bodies(files: DataFrame) -> DataFrame:
    """Block files with ``body_json`` (VARIANT, NULL when the body is not JSON)."""
    return compute_once(files, "body_json", parse_json("body"))


def _elements(parsed: DataFrame, *columns) -> DataFrame:
    """One row per block object: an array gives its elements, a bare value itself, ``[]`` nothing, a bad body one NULL."""
    elements = F.coalesce(vget_array("body_json"), F.array(F.col("body_json")))
    return parsed.select("source_file", "landed_at", "loaded_at", *columns, F.explode(elements).alias("element"))


def block_elements(files: DataFrame) -> DataFrame:
    """One row per block object of each parseable file load: ``element`` VARIANT."""
    return _elements(parse_block_bodies(files).filter(F.col("body_json").isNotNull()))


def block_records(files: DataFrame) -> DataFrame:
    """All block objects with 13 typed fields, and one rejected record per body that is not JSON."""
    rejected = F.col("body_json").isNull()
    el = _elements(parse_block_bodies(files), _outcome(rejected), F.when(rejected, F.col("body")).alias("text"))
    fields = [_DECODERS[kind]("element", key_path(key)).alias(col) for col, key, kind in BLOCK_FIELDS]
    return el.select(F.col("loaded_at").alias("ingested_at"), "source_file", *fields, F.col("element").alias("raw"), "outcome", "text")


def load_blocks(files: DataFrame) -> DataFrame:
    """The raw blocks table: one row per block object per file load."""
    return accepted(block_records(files))


def quarantine(landed: DataFrame | None, block_files: DataFrame | None) -> DataFrame:
    """Every non-blank landed line and every block body that is not one JSON value, with its text."""
    parts = []
    if landed is not None:
        bad = parse_lines(landed).filter(~F.col("blank") & F.col("record").isNull())
        parts.append(
            bad.select(
                route_of("source_file").alias("route"),
                "source_file",
                "line_no",
                F.col("loaded_at").alias("ingested_at"),
                F.lit("unparseable").alias("reason"),
                "text",
            )
        )
    if block_files is not None:
        bad = parse_block_bodies(block_files).filter(F.col("body_json").isNull())
        parts.append(
            bad.select(
                route_of("source_file").alias("route"),
                "source_file",
                F.lit(None).cast("bigint").alias("line_no"),
                F.col("loaded_at").alias("ingested_at"),
                F.lit("unparseable").alias("reason"),
                F.col("body").alias("text"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def uncastable_fields(events: DataFrame, conversions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Typed fields of the raw tables that were lost because their value did not decode.

    A ``sequence`` of ``"n/a"`` loads as NULL, and staging then drops the row;
    this report keeps the value.
    """
    delta = key_path("payload", DELTA_KIND)
    rates = key_path("payload", "conversions")
    keep = ["source_file", "line_no", "ingested_at"]
    parts = [
        undecoded(events, "raw", {"index_pos": f"{delta}.index", "sequence": f"{delta}.sequence"}, keep),
        undecoded(conversions, "raw", {col: f'{rates}["{key}"]' for col, key in RATE_FIELDS}, keep),
        undecoded(blocks.withColumn("line_no", F.lit(None).cast("bigint")), "raw",
                  {col: key_path(key) for col, key, kind in BLOCK_FIELDS if kind != "text"}, keep),
    ]
    lost = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return lost.select(route_of("source_file").alias("route"), *keep, "column_name", "raw_value")


def load_report(lines: DataFrame, block_files: DataFrame) -> DataFrame:
    """Rows loaded and records quarantined per hour of loading and route.

    Blank lines and empty block lists count in neither.
    """
    hour = 3_600_000_000
    run_start = micros_to_ntz(F.floor(ntz_to_micros("loaded_at") / hour) * hour).alias("run_start")
    loads = route_of("source_file").isin("stream", "conversions")
    parsed = parse_lines(lines).select(
        run_start, route_of("source_file").alias("route"),
        (loads & F.col("record").isNotNull()).cast("bigint").alias("loaded"),
        (~F.col("blank") & F.col("record").isNull()).cast("bigint").alias("quarantined"))
    body = F.col("body_json")
    files = parse_block_bodies(block_files).select(
        run_start, route_of("source_file").alias("route"),
        F.when(body.isNull(), 0).when(vget_array("body_json").isNull(), 1).otherwise(F.size(vget_array("body_json"))).cast("bigint").alias("loaded"),
        body.isNull().cast("bigint").alias("quarantined"))
    return parsed.unionByName(files).groupBy("run_start", "route").agg(
        F.coalesce(F.sum("loaded"), F.lit(0)).alias("loaded"), F.coalesce(F.sum("quarantined"), F.lit(0)).alias("quarantined"))
