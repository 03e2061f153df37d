"""Ingest raw inputs into tables: the download folder and text manifests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackprep.functions.text import is_blank, ustrip
from trackprep.plans.media import line_video_id
from trackprep.session import materialise, run_dir
from trackprep.sources.folder import read_folder


def file_kind(name: str = "file_name"):
    """``audio``, ``metadata``, ``subtitles`` or ``other`` from the file name's suffix."""
    n = F.col(name)
    return (
        F.when(n.endswith(".mp3"), "audio")
        .when(n.endswith(".info.json"), "metadata")
        .when(n.endswith(".vtt"), "subtitles")
        .otherwise("other")
    )


def ingest_download_folder(spark: SparkSession, folder: str, table: str, suffixes=()) -> DataFrame:
    """Write every file of the download folder (names with a leading ``_`` and empty files
    included) to the ``media_files`` table at ``table`` and return it.

    The table is partitioned by file ``kind``, so jobs that need only metadata or subtitles
    never read audio bytes: their kind filter prunes the other partitions.
    """
    files = read_folder(spark, folder, suffixes).withColumn("kind", file_kind())
    files.write.mode("overwrite").partitionBy("kind").parquet(table)
    return spark.read.parquet(table).select("file_name", "size_bytes", "modified_at", "content")


def read_manifest(spark: SparkSession, folder: str, manifest: str) -> DataFrame:
    """The lines of a manifest folder (its part files in name order, hidden names included) as
    ``manifest_lines`` rows; ``line_no`` counts from 0 over the whole manifest.

    Lines end at ``\\r\\n``, ``\\r`` or ``\\n``; a final line break does not start another line.
    Only the per-file line counts (one number per file) are ranked across files.  Checksum
    files and the job-success marker of a folder written by Spark are not manifest parts.
    """
    files = read_folder(spark, folder, skip_suffixes=(".crc",), skip_names=("_SUCCESS",))
    text = F.regexp_replace(F.col("content").cast("string"), r"(\r\n|\r|\n)\z", "")
    split = F.when(F.length(text) == 0, F.array().cast("array<string>")).otherwise(F.split(text, r"\r\n|\r|\n"))
    per_file = files.select("file_name", split.alias("lines"))
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "file_name", F.coalesce(F.sum(F.size("lines")).over(before), F.lit(0)).alias("offset")
    )
    lines = per_file.select("file_name", F.posexplode("lines").alias("i", "line"))
    return lines.join(offsets, "file_name").select(
        (F.col("offset") + F.col("i")).cast("bigint").alias("line_no"), F.lit(manifest).alias("manifest"), "line"
    )


def read_manifest_files(spark: SparkSession, folders: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """The non-blank lines of text manifests that earlier runs left as folders of part files, with the
    video IDs they name.

    ``folders`` has the folder of each manifest by name.  ``line_no`` counts a manifest's lines from 1
    through its files in name order, blank ones too.  Lines end at ``\\n``, ``\\r\\n`` or ``\\r``.  Large
    files are read in pieces by many tasks: every piece numbers its own lines, and only the pieces'
    line counts are added up in order.  Files whose names start with ``_`` or ``.`` are not read.
    """
    out_dir = out_dir or run_dir(spark, "read_manifest_files")
    piece = ["manifest", "file", "start"]
    place = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    parts = [
        spark.read.text(folder).select(F.lit(name).alias("manifest"), *place, F.monotonically_increasing_id().alias("at"), "value")
        for name, folder in folders.items()
    ]
    lines = materialise(reduce(DataFrame.union, parts), f"{out_dir}/lines")
    counts = lines.groupBy(*piece).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("manifest").orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*piece, "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = lines.filter(~is_blank("value")).join(offsets, piece).select(
        "manifest", (F.col("offset") + F.col("at") - F.col("first") + 1).alias("line_no"), ustrip("value").alias("line")
    )
    return numbered.withColumn("video_id", line_video_id())
