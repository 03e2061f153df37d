"""The finished dataset: the work table reduced to one row per video, joined with the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.functions import presets
from trackprep.plans.catalog import catalog_rows, grade_lyrics
from trackprep.plans.enrich import WORK_COLUMNS
from trackprep.plans.media import manifest_ids
from trackprep.session import materialise, run_dir
from trackprep.sources.files import write_csv
from trackprep.sources.tables import read_table

TRACK_COLUMNS = ["track_id", "track_name", "track_artists", *presets.FEATURE_COLUMNS]


def _latest(*columns: str, where: Column | None = None) -> Column:
    row = F.struct("saved_at", *columns)
    return F.max(row if where is None else F.when(where, row))


def consolidate(work: DataFrame) -> DataFrame:
    """One row per video from its repeated, differently filled work rows.

    Title, uploader and lyric are the latest that are filled, each by itself.  A track and its features
    come from one row: the latest with both, else the latest with a track.
    """
    filled = {name: F.col(name).isNotNull() & (F.col(name) != "") for name in ("clean_title", "uploader", "lyric", "track_id")}
    finished = F.when(filled["track_id"] & F.col("valence").isNotNull(), 2).when(filled["track_id"], 1).otherwise(0)
    merged = work.groupBy("video_id").agg(
        _latest("raw_title").alias("row"),
        *(_latest(name, where=filled[name]).alias(f"of_{name}") for name in ("clean_title", "uploader", "lyric")),
        F.max(F.struct(finished.alias("finished"), "saved_at", *TRACK_COLUMNS)).alias("track"),
    )
    return merged.select(
        "video_id",
        "row.raw_title",
        *(F.col(f"of_{name}.{name}").alias(name) for name in ("clean_title", "uploader", "lyric")),
        *(f"track.{name}" for name in TRACK_COLUMNS),
        "row.saved_at",
    ).select(*WORK_COLUMNS)


def consolidate_work_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The work table with one row per video, saved as a new snapshot."""
    out_dir = out_dir or run_dir(spark, "consolidate_work_table")
    return materialise(consolidate(read_table(spark, tables_dir, "title_snapshot")), f"{out_dir}/snapshot")


def publish_song_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per accepted song: catalogue fields, its best lyric, and the track and audio features of the
    work table where there are any.

    Good subtitle lyrics come first, then a long lyric found by search.  Also written as CSV.
    """
    out_dir = out_dir or run_dir(spark, "publish_song_dataset")
    accepted = manifest_ids(spark, tables_dir, "accepted").select(F.col("video_id").alias("Video_ID")).distinct()
    songs = grade_lyrics(catalog_rows(spark, tables_dir, accepted))
    work = consolidate(read_table(spark, tables_dir, "title_snapshot")).select(
        F.col("video_id").alias("Video_ID"),
        F.col("clean_title").alias("Clean_Title"),
        F.col("lyric").alias("searched"),
        "track_id",
        *presets.FEATURE_COLUMNS,
    )
    source = F.when(~F.col("Is_Noisy_Lyric"), "subtitle").when(F.length("searched") > presets.GOOD_LYRIC_CHARS, "search")
    rows = songs.join(work, "Video_ID", "left").withColumn("lyric_source", source)
    lyric = F.when(F.col("lyric_source") == "subtitle", F.col("Lyrics")).when(
        F.col("lyric_source") == "search", F.col("searched")
    )
    rows = rows.select(
        "Video_ID", "Title", "Clean_Title", "Uploader", "Duration_Sec", "Views", "Tags", lyric.alias("Lyric"),
        "lyric_source", "track_id", *presets.FEATURE_COLUMNS,
    )
    dataset = materialise(rows, f"{out_dir}/dataset")
    write_csv(dataset, f"{out_dir}/dataset_csv")
    return dataset
