"""The work table: cleaned titles, track matches and audio features, resumed from the saved
snapshot.  Every stage reads a snapshot and writes a new one, never over the one it reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.functions import presets
from trackprep.functions.text import clean_reply_title, clean_search_text, is_blank, percent_encode, ustrip
from trackprep.operators.curate import first_per
from trackprep.operators.ranking import with_row_number
from trackprep.plans import replies as RP
from trackprep.plans.catalog import build_song_catalog
from trackprep.session import cut_lineage, is_complete_table, materialise, run_dir
from trackprep.sources.tables import SCHEMAS, read_table

WORK_COLUMNS = [c.strip().split(" ")[0] for c in SCHEMAS["title_snapshot"].split(",")]
TITLE_COLUMNS = ["Video_ID", "Raw_Title", "Clean_Title", "Uploader"]


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "title_snapshot")


def _replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_replies")


def lyric_pending(lyric: Column | str = "lyric") -> Column:
    c = F.col(lyric) if isinstance(lyric, str) else lyric
    return c.isNull() | (F.length(c) <= presets.GOOD_LYRIC_CHARS)


def track_pending() -> Column:
    return F.col("track_id").isNull() | (F.col("track_id") == "")


def features_pending() -> Column:
    return F.col("track_id").isNotNull() & (F.col("track_id") != "") & F.col("valence").isNull()


def clean_titles(catalog: DataFrame, saved: DataFrame, replies: DataFrame, retry_failed: bool = False) -> DataFrame:
    """Cleaned titles for catalogue songs without a saved row: first catalogue row per ID, the
    latest usable model reply tidied into a title, ``""`` when there is none.

    A failed clean-up is saved as ``""`` and counts as done; with ``retry_failed`` an ID whose
    saved rows all have an empty title is cleaned again.
    """
    done = saved.filter(F.col("clean_title") != "") if retry_failed else saved
    pending = catalog.join(done.select(F.col("video_id").alias("Video_ID")).distinct(), "Video_ID", "left_anti")
    pending = first_per(pending.select("rank", "Video_ID", "Title", "Uploader"), "Video_ID", order=("rank",))
    texts = RP.latest_title_replies(replies).withColumnRenamed("video_id", "Video_ID")
    rows = pending.join(texts, "Video_ID", "left")
    return rows.select(
        "Video_ID",
        F.col("Title").alias("Raw_Title"),
        F.coalesce(clean_reply_title("text"), F.lit("")).alias("Clean_Title"),
        "Uploader",
    )


def clean_titles_from_replies(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, retry_failed: bool = False
) -> DataFrame:
    """Titles for catalogue songs without a saved row, appended to the saved title table; a
    rerun adds nothing for IDs already saved there."""
    out_dir = out_dir or run_dir(spark, "clean_titles_from_replies")
    catalog = build_song_catalog(spark, tables_dir, write=False)
    rows = clean_titles(catalog, _snapshot(spark, tables_dir), _replies(spark, tables_dir), retry_failed)
    rows = materialise(rows, f"{out_dir}/new_titles")
    append_titles(spark, rows, f"{out_dir}/titles")
    return rows


def append_titles(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Append title rows whose ID the table does not hold yet."""
    if is_complete_table(spark, table):
        held = spark.read.parquet(table).select("Video_ID")
        rows = cut_lineage(rows.join(held, "Video_ID", "left_anti"))
    rows.write.mode("append").parquet(table)


def merge_new_titles(saved: DataFrame, titles: DataFrame, retry_failed: bool = False) -> DataFrame:
    """Saved rows unchanged, plus one row per new title whose ID has no saved row.  With
    ``retry_failed`` a saved empty title is replaced by a new non-empty one."""
    if retry_failed:
        fixes = titles.filter(F.col("Clean_Title") != "").groupBy("Video_ID").agg(F.min("Clean_Title").alias("_fix"))
        saved = (
            saved.join(fixes.withColumnRenamed("Video_ID", "video_id"), "video_id", "left")
            .withColumn(
                "clean_title",
                F.when((F.coalesce(F.col("clean_title"), F.lit("")) == "") & F.col("_fix").isNotNull(), F.col("_fix"))
                .otherwise(F.col("clean_title")),
            )
            .select(*WORK_COLUMNS)
        )
    new = titles.join(saved.select(F.col("video_id").alias("Video_ID")).distinct(), "Video_ID", "left_anti")
    new = first_per(new.withColumn("_o", F.lit(0)), "Video_ID", order=("_o",)).drop("_o")
    added = new.select(
        F.col("Video_ID").alias("video_id"),
        F.col("Raw_Title").alias("raw_title"),
        F.col("Clean_Title").alias("clean_title"),
        F.col("Uploader").alias("uploader"),
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("lyric", "string"), ("track_id", "string"), ("track_name", "string"), ("track_artists", "string"),
            *[(f, "double") for f in presets.FEATURE_COLUMNS],
        )],
        F.current_timestamp().alias("saved_at"),
    )
    return saved.select(*WORK_COLUMNS).unionByName(added.select(*WORK_COLUMNS))


def resume_enrichment_merge(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, retry_failed: bool = False
) -> DataFrame:
    """The saved work table plus newly cleaned titles, written to a new snapshot."""
    out_dir = out_dir or run_dir(spark, "resume_enrichment_merge")
    saved = _snapshot(spark, tables_dir)
    catalog = build_song_catalog(spark, tables_dir, write=False)
    titles = clean_titles(catalog, saved, _replies(spark, tables_dir), retry_failed)
    return materialise(merge_new_titles(saved, titles, retry_failed), f"{out_dir}/snapshot")


def track_query(clean_title: str = "clean_title", raw_title: str = "raw_title", uploader: str = "uploader") -> Column:
    """Search text: the cleaned title unless blank (else the raw title), a space, and the
    uploader without ``Official`` and ``Channel``, stripped."""
    title = F.when(F.col(clean_title).isNull() | is_blank(clean_title), F.col(raw_title)).otherwise(F.col(clean_title))
    artist = F.coalesce(F.col(uploader), F.lit(""))
    for word in ("Official", "Channel"):
        artist = F.replace(artist, F.lit(word), F.lit(""))
    return F.concat(F.coalesce(title, F.lit("")), F.lit(" "), ustrip(artist))


def track_search_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _snapshot(spark, tables_dir).select("video_id", track_query().alias("query"))


def match_tracks(work: DataFrame, replies: DataFrame) -> DataFrame:
    """Work rows with ``query`` and, for rows without a track, the first track of the latest
    search reply for their query filled in (unchanged when there is none)."""
    found = RP.latest_track_replies(replies)
    rows = work.withColumn("query", track_query()).withColumn("_pending", track_pending())
    rows = rows.join(found, "query", "left")
    hit = F.col("_pending") & F.col("found_id").isNotNull()
    for c, f in (("track_id", "found_id"), ("track_name", "found_name"), ("track_artists", "found_artists")):
        rows = rows.withColumn(c, F.when(hit, F.col(f)).otherwise(F.col(c)))
    return rows.drop("found_id", "found_name", "found_artists")


def lookup_track_info(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tracks for work rows still missing a track ID; merged into a new snapshot."""
    out_dir = out_dir or run_dir(spark, "lookup_track_info")
    matched = materialise(match_tracks(_snapshot(spark, tables_dir), _replies(spark, tables_dir)), f"{out_dir}/matched")
    matched.select(*WORK_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/snapshot")
    return matched.filter("_pending").select("video_id", "query", "track_id", "track_name", "track_artists")


def attach_features(work: DataFrame, replies: DataFrame, first_only: bool = False) -> DataFrame:
    """Fill the five features on every pending row whose track ID has a stored reply (every
    such row, not only the first one holding the ID).  ``first_only`` fills only the earliest
    pending row per track ID (by ``saved_at``, then video ID), the older behaviour.

    Only pending rows are joined; the others, among them all without a track ID, stay where they are."""
    feats = RP.latest_features(replies).select(
        "track_id", F.lit(True).alias("_found"), *[F.col(c).alias(f"_new_{c}") for c in presets.FEATURE_COLUMNS]
    )
    done = work.filter(~features_pending()).select(*WORK_COLUMNS)
    rows = work.filter(features_pending()).join(feats, "track_id", "left")
    hit = F.col("_found").isNotNull()
    if first_only:
        first = (
            rows.filter(hit)
            .groupBy("track_id")
            .agg(F.min(F.struct("saved_at", "video_id")).alias("_first"))
        )
        rows = rows.join(first, "track_id", "left")
        hit = hit & (F.struct("saved_at", "video_id") == F.col("_first"))
    for c in presets.FEATURE_COLUMNS:
        rows = rows.withColumn(c, F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)))
    return done.unionByName(rows.select(*WORK_COLUMNS))


def attach_audio_features(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, first_only: bool = False
) -> DataFrame:
    """Every work row, with features filled on pending rows; written as a new snapshot."""
    out_dir = out_dir or run_dir(spark, "attach_audio_features")
    filled = attach_features(_snapshot(spark, tables_dir), _replies(spark, tables_dir), first_only)
    return materialise(filled, f"{out_dir}/snapshot")


def enrichment_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and rows still pending per enrichment stage."""
    agg = _snapshot(spark, tables_dir).agg(
        F.count("*").alias("total"),
        F.count_if(lyric_pending()).alias("lyrics"),
        F.count_if(track_pending()).alias("track"),
        F.count_if(features_pending()).alias("features"),
    )
    return agg.select("total", F.expr("stack(3, 'lyrics', lyrics, 'track', track, 'features', features) as (stage, pending)")).select(
        "stage", "total", "pending"
    )


def lyric_search_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two lyric-site search texts per work row (title with uploader, then title alone) with
    their percent-encoded forms; rows whose cleaned title is empty give none."""
    rows = _snapshot(spark, tables_dir).select(
        "video_id", clean_search_text("clean_title").alias("t"), clean_search_text("uploader").alias("u")
    ).filter(F.col("t") != "")
    variants = F.array(
        F.struct(F.lit(1).alias("variant"), F.concat("t", F.lit(" "), "u").alias("query")),
        F.struct(F.lit(2).alias("variant"), F.col("t").alias("query")),
    )
    out = rows.select("video_id", F.inline(variants))
    return out.select("video_id", "variant", "query", percent_encode("query").alias("encoded"))


def feature_request_batches(work: DataFrame, size: int = presets.FEATURE_BATCH) -> DataFrame:
    """Distinct pending track IDs grouped into requests of ``size`` IDs (the last may be short)."""
    ids = work.filter(F.col("track_id").isNotNull() & (F.col("track_id") != "") & F.col("valence").isNull())
    ids = with_row_number(ids.select("track_id").distinct(), ["track_id"], "n")
    batches = ids.groupBy(F.floor((F.col("n") - 1) / size).alias("batch")).agg(
        F.array_join(F.sort_array(F.collect_list("track_id")), ",").alias("request_key"),
        F.count("*").cast("int").alias("n_ids"),
    )
    return batches.select("request_key", "n_ids")


def audio_feature_request_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_request_batches(_snapshot(spark, tables_dir))
