"""One full enrichment round over the work table, stage by stage, each stage saved as its own
snapshot so a stopped run resumes at the next stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.plans.catalog import build_song_catalog
from trackprep.plans.enrich import WORK_COLUMNS, attach_features, clean_titles, match_tracks, merge_new_titles
from trackprep.plans.lyrics import resolve_lyrics
from trackprep.session import is_complete_table, path_exists, run_dir
from trackprep.sources.tables import read_table


def _completed_attempt(spark: SparkSession, stage: str) -> str | None:
    """A finished attempt folder of ``stage`` (one holding the job-success marker), if any."""
    if not path_exists(spark, stage):
        return None
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(stage)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(root):
        attempt = status.getPath().toString()
        if status.isDirectory() and is_complete_table(spark, attempt):
            return attempt
    return None


def _stage(spark: SparkSession, stage: str, build) -> DataFrame:
    """Read a finished attempt of a stage, or build the stage into a new attempt folder.

    An interrupted attempt is left where it is (never removed or overwritten); the next run
    writes a fresh attempt beside it.
    """
    done = _completed_attempt(spark, stage)
    if done is None:
        done = f"{stage}/attempt-{uuid.uuid4().hex[:12]}"
        build().select(*WORK_COLUMNS).write.parquet(done)
    return spark.read.parquet(done)


def enrich_work_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None, preset: str = "A") -> DataFrame:
    """Add new cleaned titles, choose lyrics from the ranked sites, match tracks and attach
    features; every stage reads the previous stage's snapshot and writes a new one.  Rerunning
    with the same ``out_dir`` skips the stages already saved."""
    out_dir = out_dir or run_dir(spark, "enrich_work_table")
    saved = read_table(spark, tables_dir, "title_snapshot")
    replies = read_table(spark, tables_dir, "api_replies")
    sites = read_table(spark, tables_dir, "lyric_sites").filter(F.col("preset") == preset)
    pages = read_table(spark, tables_dir, "lyric_pages").filter(F.col("status") == 200)

    merged = _stage(
        spark,
        f"{out_dir}/1_titles",
        lambda: merge_new_titles(saved, clean_titles(build_song_catalog(spark, tables_dir, write=False), saved, replies)),
    )
    with_lyrics = _stage(spark, f"{out_dir}/2_lyrics", lambda: resolve_lyrics(merged, pages, sites))
    with_tracks = _stage(spark, f"{out_dir}/3_tracks", lambda: match_tracks(with_lyrics, replies))
    return _stage(spark, f"{out_dir}/4_features", lambda: attach_features(with_tracks, replies))
