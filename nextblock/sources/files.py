"""Landed files: NDJSON lines and block snapshots, read at once or as a stream, and written by name.

``source_file`` is the object key relative to the landing root, ``landed_at``
the file's modification time and ``loaded_at`` the UTC time of the read.  Files
in nested date folders are found.  The ``route=`` folders that the delivery job
writes count as route prefixes.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextblock.functions.time import micros_to_ntz, utc_now

SPLIT_START = "split_start"


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)


def _read(reader, root: str, folder: str, whole: bool) -> DataFrame:
    """Text of the files under ``root/folder`` with lineage: ``value`` is a line, or a whole file."""
    root = root.rstrip("/")
    files = reader.option("recursiveFileLookup", "true").text(
        f"{root}/{folder}" if folder else root, wholetext=whole, lineSep="\n")
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))  # a plus sign is no space in a path
    above_root = r"^.*?" + _regex_escape(root.split(":", 1)[-1]) + "/(route=)?"
    return files.select(
        F.regexp_replace(path, above_root, "").alias("source_file"),
        F.col("_metadata.file_block_start").alias(SPLIT_START),
        micros_to_ntz(F.unix_micros("_metadata.file_modification_time")).alias("landed_at"),
        utc_now().alias("loaded_at"),
        "value",
    )


def _lines(files: DataFrame) -> DataFrame:
    return files.withColumn("line", F.col("value").cast("binary")).drop("value")


def number_lines(lines: DataFrame) -> DataFrame:
    """Landed lines with ``line_no``; rows that already have one are returned as they are.

    Large files are read in splits, by several tasks, so no task knows how many
    lines come before its own.  Every line takes a byte at least, so the
    split's offset plus the line's place in the task rises along the file.  A
    file that a task reads alone is numbered from 1 without gaps.
    """
    if "line_no" in lines.columns:
        return lines
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return lines.withColumn("line_no", 2 * F.col(SPLIT_START) + place + 1).select(
        "source_file", "line_no", "landed_at", "loaded_at", "line")


def exact_line_numbers(lines: DataFrame) -> DataFrame:
    """Landed lines with ``line_no`` counting from 1 in every file, also where several tasks read one.

    Reads the files twice: first to learn where each split begins and how many
    lines it has.  Lines are then spread by split, so that no task reads many
    large ones.
    """
    placed = lines.withColumn("place", F.monotonically_increasing_id())
    splits = placed.groupBy("source_file", SPLIT_START).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("source_file").orderBy(SPLIT_START).rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("source_file", SPLIT_START, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("offset"))
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = placed.repartition(tasks, "source_file", SPLIT_START)
    return spread.join(offsets.hint("shuffle_hash"), ["source_file", SPLIT_START]).select(
        "source_file", (F.col("place") + F.col("offset")).alias("line_no"), "landed_at", "loaded_at", "line")


def newest_file(spark: SparkSession, root: str, folder: str = "") -> str | None:
    """Path below ``root`` of the file in ``folder`` that was modified last, the least path in a tie.  Opens no file."""
    if not folder_exists(spark, f"{root}/{folder}"):
        return None
    newest = files_in(spark, f"{root}/{folder}").orderBy(F.col("modificationTime").desc(), "path").first()
    return newest and _below(newest.path, root)


def _below(path: str, root: str) -> str:
    return path.split(":", 1)[-1].split(root.rstrip("/").split(":", 1)[-1] + "/", 1)[1]


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def files_in(spark: SparkSession, *paths: str) -> DataFrame:
    """``path``, ``modificationTime`` and ``length`` of all files in some folders.  No file is opened."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths)).select(
        "path", "modificationTime", "length")


def landed_lines_of(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """NDJSON files as landed lines with exact line numbers."""
    return exact_line_numbers(_lines(_read(spark.read, root, folder, whole=False)))


def read_landed_lines(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """NDJSON files as landed lines, one row per line with its raw bytes."""
    return number_lines(_lines(_read(spark.read, root, folder, whole=False)))


def read_block_files(spark: SparkSession, root: str, folder: str = "batch") -> DataFrame:
    """Block snapshot files, one row per file with its text."""
    return _read(spark.read, root, folder, whole=True).withColumnRenamed("value", "body").drop(SPLIT_START)


def stream_landed_lines(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """New NDJSON files as a stream of lines; the streaming jobs number them per micro-batch."""
    return _lines(_read(spark.readStream, root, folder, whole=False))


def stream_block_files(spark: SparkSession, root: str, folder: str = "batch") -> DataFrame:
    """New block snapshot files as a stream, one row per file."""
    return _read(spark.readStream, root, folder, whole=True).withColumnRenamed("value", "body").drop(SPLIT_START)


def write_named_files(rows: DataFrame, root: str) -> int:
    """Write the column ``value`` of each row as the file ``file`` below the new folder ``root``; returns how many.

    ``file`` is unique.  Tasks write the contents in parallel; the files then
    get their names one by one, which moves no data.
    """
    spark = rows.sparkSession
    draft = f"{root.rstrip('/')}/_draft"
    rows.select("file", "value").repartition("file").write.partitionBy("file").text(draft)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = spark.read.text(draft).inputFiles()
    for part in written:
        # Once for the URI, once for the folder's name.
        name = unquote(unquote(part.split("/file=", 1)[1].split("/", 1)[0]))
        target = path(f"{root.rstrip('/')}/{name}")
        fs.mkdirs(target.getParent())
        if not fs.rename(path(unquote(part)), target):
            raise FileExistsError(str(target))
    fs.delete(path(draft), True)  # made above
    return len(written)
