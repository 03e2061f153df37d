"""Audio-side jobs over decoded clips and spoken-language scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.operators.audio import clip_window, top_language
from trackprep.sources.tables import read_table


def clip_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30-second language-detection window of every decoded clip (seconds 60 to 90 when the
    clip is long enough, else from the start), zero-padded to exactly 30 seconds."""
    clips = read_table(spark, tables_dir, "clip_samples").filter(F.col("samples").isNotNull())
    return clips.select("video_id", clip_window().alias("window"))


def top_language_per_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest-scoring spoken language of every scored track and whether it is Vietnamese."""
    return top_language(read_table(spark, tables_dir, "lang_scores"))
