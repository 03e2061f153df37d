"""The song catalogue: accepted audio lines joined with metadata and subtitle lyrics, ranked by
views, graded for lyric quality, cut into work chunks and exported for spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.functions import media as M
from trackprep.functions import presets
from trackprep.functions.text import contains_any, ustrip, word_count
from trackprep.operators.ranking import chunk_of, row_in_chunk, with_row_number
from trackprep.plans.media import AUDIO, METADATA, files_with_suffix, manifest_ids, music_audio, subtitles_to_lyrics
from trackprep.session import materialise, run_dir
from trackprep.sources.files import read_csv, write_csv, write_manifest

CATALOG_SCHEMA = (
    "rank BIGINT, Video_ID STRING, Title STRING, Uploader STRING, Duration_Sec DOUBLE, Views BIGINT, "
    "Tags STRING, Lyrics STRING, Emotion_Label STRING"
)
CATALOG_COLUMNS = ["rank", "Video_ID", "Title", "Uploader", "Duration_Sec", "Views", "Tags", "Lyrics", "Emotion_Label"]


def _catalog_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue fields per metadata file.  A key present in an object takes its value (a JSON
    null stays null); an absent key, or a file that is not a JSON object, gets the default."""
    meta = files_with_suffix(spark, tables_dir, METADATA).withColumn("_doc", M.json_doc())
    doc = F.col("_doc")
    obj = M.is_json_object(doc)

    def pick(name, cast, default):
        value = F.try_variant_get(doc, f"$.{name}", cast)
        return F.when(obj & M.has_key(doc, name), value).otherwise(F.lit(default).cast(cast))

    tags = M.string_array_field(doc, "tags")
    tag_text = F.when(
        obj & tags.isNotNull() & ~F.exists(tags, lambda t: t.isNull()), F.array_join(tags, ", ")
    ).otherwise(F.lit(""))
    return meta.select(
        "video_id",
        pick("title", "string", "Unknown").alias("Title"),
        pick("uploader", "string", "Unknown").alias("Uploader"),
        pick("duration", "double", 0).alias("Duration_Sec"),
        pick("view_count", "bigint", 0).alias("Views"),
        tag_text.alias("Tags"),
    )


def catalog_rows(spark: SparkSession, tables_dir: str, songs: DataFrame) -> DataFrame:
    """``songs`` (rows with a ``Video_ID``) with the catalogue fields from their metadata and subtitles."""
    meta = _catalog_metadata(spark, tables_dir).withColumnRenamed("video_id", "Video_ID")
    subs = subtitles_to_lyrics(spark, tables_dir).withColumnRenamed("video_id", "Video_ID")
    lyrics = (
        F.when(F.col("read_ok").isNull(), F.lit(presets.NO_SUBTITLES))
        .when(~F.col("read_ok"), F.lit(presets.UNREADABLE_SUBTITLES))
        .otherwise(F.col("lyrics"))
    )
    found = F.col("_found").isNotNull()

    def or_default(name, default):
        return F.when(found, F.col(name)).otherwise(F.lit(default)).alias(name)

    rows = songs.join(meta.withColumn("_found", F.lit(True)), "Video_ID", "left").join(subs, "Video_ID", "left")
    return rows.select(
        *songs.columns,
        or_default("Title", "Unknown"),
        or_default("Uploader", "Unknown"),
        F.when(found, F.col("Duration_Sec")).otherwise(F.lit(0.0)).alias("Duration_Sec"),
        F.when(found, F.col("Views")).otherwise(F.lit(0).cast("bigint")).alias("Views"),
        or_default("Tags", ""),
        lyrics.alias("Lyrics"),
    )


def build_song_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """One row per non-blank accepted line (repeats stay), ranked by views (nulls last), then
    video ID, then line order.  Writes a UTF-8 CSV with byte-order mark in rank order."""
    lines = manifest_ids(spark, tables_dir, "accepted").select("line_no", F.col("video_id").alias("Video_ID"))
    rows = catalog_rows(spark, tables_dir, lines).withColumn("Emotion_Label", F.lit(""))
    ranked = with_row_number(rows, [F.desc_nulls_last("Views"), F.asc("Video_ID"), F.asc("line_no")])
    catalog = ranked.select(*CATALOG_COLUMNS)
    if not write:
        return catalog
    out_dir = out_dir or run_dir(spark, "build_song_catalog")
    catalog = materialise(catalog, f"{out_dir}/catalog_table")
    write_csv(catalog, f"{out_dir}/catalog_csv", order=("rank",))
    return catalog


def grade_lyrics(catalog: DataFrame, min_words: int = presets.MIN_LYRIC_WORDS) -> DataFrame:
    """Add ``Word_Count`` and ``Is_Noisy_Lyric`` to catalogue rows."""
    text = ustrip("Lyrics")
    sentinel = text.isin("", presets.NO_SUBTITLES, presets.UNREADABLE_SUBTITLES)
    notes = F.size(F.split(F.col("Lyrics"), "♪", -1)) - 1
    noisy = (
        F.col("Lyrics").isNull()
        | sentinel
        | (word_count("Lyrics") < min_words)
        | contains_any("Lyrics", presets.AUTO_CAPTION_MARKERS)
        | (notes > presets.MAX_NOTE_SIGNS)
    )
    return catalog.withColumn("Word_Count", word_count("Lyrics")).withColumn(
        "Is_Noisy_Lyric", F.coalesce(noisy, F.lit(True))
    )


def grade_catalog_lyrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts and noise flags per catalogue row; writes the refetch list CSV and the
    quality counts."""
    out_dir = out_dir or run_dir(spark, "grade_catalog_lyrics")
    graded = materialise(grade_lyrics(build_song_catalog(spark, tables_dir, write=False)), f"{out_dir}/graded")
    refetch = refetch_rows(graded).orderBy("rank").select("Video_ID", "Title", "Uploader")
    write_csv(refetch, f"{out_dir}/refetch_csv")
    quality_counts(graded).write.mode("overwrite").parquet(f"{out_dir}/quality")
    return graded.select("rank", "Video_ID", "Word_Count", "Is_Noisy_Lyric")


def refetch_rows(graded: DataFrame) -> DataFrame:
    return graded.filter(F.col("Is_Noisy_Lyric")).select("rank", "Video_ID", "Title", "Uploader")


def quality_counts(graded: DataFrame) -> DataFrame:
    agg = graded.agg(F.count("*").alias("total"), F.count_if(F.col("Is_Noisy_Lyric")).alias("noisy"))
    return agg.select("total", (F.col("total") - F.col("noisy")).alias("good"), "noisy")


def lyric_refetch_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalogue songs with noisy subtitle lyrics, written as a fresh UTF-8 CSV."""
    out_dir = out_dir or run_dir(spark, "lyric_refetch_list")
    rows = materialise(refetch_rows(grade_lyrics(build_song_catalog(spark, tables_dir, write=False))), f"{out_dir}/refetch")
    write_csv(rows, f"{out_dir}/refetch_csv", order=("rank",))
    return rows


def unranked_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue's rows without their rank, for jobs that only count them."""
    lines = manifest_ids(spark, tables_dir, "accepted").select(F.col("video_id").alias("Video_ID"))
    return catalog_rows(spark, tables_dir, lines)


def lyric_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_counts(grade_lyrics(unranked_catalog(spark, tables_dir)))


def write_chunks(rows: DataFrame, path: str) -> None:
    """One CSV with header per ``chunk``, in rank order."""
    ordered = rows.repartition("chunk").sortWithinPartitions("chunk", "rank")
    options = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    ordered.write.mode("overwrite").partitionBy("chunk").options(**options).csv(path)


def chunk_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None, size: int = presets.CHUNK_ROWS) -> DataFrame:
    """Consecutive chunks of ``size`` catalogue rows, each exported as its own CSV with header."""
    out_dir = out_dir or run_dir(spark, "chunk_catalog")
    catalog = build_song_catalog(spark, tables_dir, write=False)
    chunked = catalog.withColumn("chunk", chunk_of("rank", size)).withColumn("row_in_chunk", row_in_chunk("rank", size))
    chunked = materialise(chunked, f"{out_dir}/chunked")
    write_chunks(chunked.drop("row_in_chunk"), f"{out_dir}/chunks")
    return chunked.select("rank", "Video_ID", "chunk", "row_in_chunk")


def catalog_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalogue as spreadsheet CSV and read it back with the declared schema."""
    out_dir = out_dir or run_dir(spark, "catalog_csv_roundtrip")
    catalog = build_song_catalog(spark, tables_dir, write=False)
    write_csv(catalog, f"{out_dir}/catalog_csv", order=("rank",))
    return read_csv(spark, f"{out_dir}/catalog_csv", CATALOG_SCHEMA)


def curate_download_folder(spark: SparkSession, tables_dir: str, out_dir: str | None = None, size: int = presets.CHUNK_ROWS) -> DataFrame:
    """From the download folder to a graded, ranked song catalogue in one run.

    Selects the music audio, assembles one row per accepted file, grades its lyrics and cuts the
    ranking into chunks.  Writes the accepted manifest, the catalogue as CSV, the list of songs that
    need other lyrics and one CSV per chunk.
    """
    out_dir = out_dir or run_dir(spark, "curate_download_folder")
    accepted = music_audio(spark, tables_dir).select("file_name", F.col("video_id").alias("Video_ID"))
    graded = grade_lyrics(catalog_rows(spark, tables_dir, accepted))
    ranked = with_row_number(graded, [F.desc_nulls_last("Views"), F.asc("Video_ID"), F.asc("file_name")])
    columns = ["rank", *graded.columns]
    catalog = materialise(ranked.select(*columns, chunk_of("rank", size).alias("chunk")), f"{out_dir}/catalog")
    lines = catalog.select("rank", F.concat("Video_ID", F.lit(AUDIO)).alias("line"))
    write_manifest(lines, "line", f"{out_dir}/accepted", order=("rank",))
    write_csv(catalog, f"{out_dir}/catalog_csv", order=("rank",))
    write_csv(refetch_rows(catalog), f"{out_dir}/refetch_csv", order=("rank",))
    write_chunks(catalog, f"{out_dir}/chunks")
    return catalog
