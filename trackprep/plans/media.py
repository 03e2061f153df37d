"""The download folder: manifests, metadata JSON, subtitles, audio selection and summaries.

The folder is ingested once into the ``media_files`` table (name, size, time, bytes), so file
names starting with ``_`` or ``-`` and empty files are ordinary rows.  Binary content is only
read by the jobs that need it; the others prune it away at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.functions import media as M
from trackprep.functions import presets
from trackprep.functions.text import contains_any, is_blank, video_id_from_file, video_id_from_url, watch_url
from trackprep.operators.audio import top_language
from trackprep.session import materialise, run_dir
from trackprep.sources.files import write_manifest
from trackprep.sources.tables import SCHEMAS, read_table, table_path

AUDIO = ".mp3"
METADATA = ".info.json"
SUBTITLES = ".vi.vtt"
MEDIA_COLUMNS = [tuple(c.strip().split(" ", 1)) for c in SCHEMAS["media_files"].split(",")]


KINDS = {AUDIO: "audio", METADATA: "metadata", SUBTITLES: "subtitles"}


def _files(spark: SparkSession, tables_dir: str, suffix: str | None = None) -> DataFrame:
    """The download-folder table.  When it is partitioned by file ``kind`` (as the folder
    ingest writes it), a suffix also selects its partition, so other kinds are never read."""
    files = spark.read.parquet(table_path(tables_dir, "media_files"))
    if suffix is not None and "kind" in files.columns and suffix in KINDS:
        files = files.filter(F.col("kind") == KINDS[suffix])
    return files.select(*[F.col(c).cast(t) for c, t in MEDIA_COLUMNS])


def files_with_suffix(spark: SparkSession, tables_dir: str, suffix: str, with_content: bool = True) -> DataFrame:
    """``video_id`` (the name without ``suffix``) of every file named ``<ID><suffix>``."""
    cols = ["file_name", "content"] if with_content else ["file_name"]
    df = _files(spark, tables_dir, suffix).select(*cols).filter(M.name_with_suffix("file_name", suffix))
    return df.withColumn("video_id", M.strip_suffix("file_name", suffix))


def line_video_id() -> Column:
    """The video ID that a manifest ``line`` names, by the kind of ``manifest``."""
    return F.when(F.col("manifest") == "links", video_id_from_url("line")).when(
        F.col("manifest") == "accepted", video_id_from_file("line")
    )


def parse_manifest_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video IDs of the non-blank manifest lines, in file order with repeats.

    Link lines give the text after the last ``v=`` (or the whole stripped line); audio lines give
    the stripped line with every ``.mp3`` removed.
    """
    lines = read_table(spark, tables_dir, "manifest_lines").filter(~is_blank("line"))
    return lines.select("line_no", "manifest", line_video_id().alias("video_id"))


def manifest_ids(spark: SparkSession, tables_dir: str, manifest: str) -> DataFrame:
    return parse_manifest_ids(spark, tables_dir).filter(F.col("manifest") == manifest)


def parse_media_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``.info.json`` file as typed columns; a bad file gives ``parse_ok = false``."""
    files = files_with_suffix(spark, tables_dir, METADATA).withColumn("_doc", M.json_doc())
    doc = F.col("_doc")
    ok = M.is_json_object(doc)

    def when_ok(c):
        return F.when(ok, c)

    return files.select(
        "video_id",
        ok.alias("parse_ok"),
        when_ok(F.json_object_keys(M.text_of())).alias("keys"),
        when_ok(M.string_field(doc, "title")).alias("title"),
        when_ok(M.string_field(doc, "uploader")).alias("uploader"),
        when_ok(M.integer_field(doc, "view_count")).alias("view_count"),
        when_ok(M.number_field(doc, "duration")).alias("duration"),
        when_ok(M.string_array_field(doc, "tags")).alias("tags"),
    )


def metadata_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title text of metadata files that parse as an object holding a ``title`` key: the string
    itself, ``None`` for a JSON null, else the value's JSON text."""
    files = files_with_suffix(spark, tables_dir, METADATA).withColumn("_doc", M.json_doc())
    doc = F.col("_doc")
    title = M.field(doc, "title")
    text = (
        F.when(F.is_variant_null(title), F.lit("None"))
        .when(M.field_type(doc, "title") == "STRING", F.variant_get(doc, "$.title", "string"))
        .otherwise(F.to_json(title))
    )
    return files.filter(M.is_json_object(doc) & M.has_key(doc, "title")).select("video_id", text.alias("title_text"))


def subtitles_to_lyrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ``.vi.vtt`` file reduced to one lyric line; invalid UTF-8 gives ``read_ok = false``."""
    subs = files_with_suffix(spark, tables_dir, SUBTITLES)
    subs = subs.withColumn("read_ok", M.is_utf8()).withColumn(
        "_lines", F.when(F.col("read_ok"), M.vtt_lines(M.text_of()))
    )
    lyrics = F.array_join(M.collapse_repeats("_lines"), M.LYRIC_SEPARATOR)
    return subs.select("video_id", "read_ok", lyrics.alias("lyrics"))


def pending_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked videos still missing their audio file or their metadata file."""
    ids = manifest_ids(spark, tables_dir, "links").select("video_id").distinct()
    audio = files_with_suffix(spark, tables_dir, AUDIO, False).select("video_id", F.lit(True).alias("a"))
    meta = files_with_suffix(spark, tables_dir, METADATA, False).select("video_id", F.lit(True).alias("m"))
    have = audio.unionByName(meta, allowMissingColumns=True).groupBy("video_id").agg(
        F.bool_or(F.coalesce("a", F.lit(False))).alias("has_audio"),
        F.bool_or(F.coalesce("m", F.lit(False))).alias("has_metadata"),
    )
    out = ids.join(have, "video_id", "left").select(
        "video_id",
        F.coalesce("has_audio", F.lit(False)).alias("has_audio"),
        F.coalesce("has_metadata", F.lit(False)).alias("has_metadata"),
    )
    return out.filter(~(F.col("has_audio") & F.col("has_metadata")))


def broken_files(files: DataFrame) -> DataFrame:
    """Files that are half-finished, empty or unreadable, with the first ``fault`` that applies.

    ``counts_as_done`` tells whether the video has both its audio and its metadata file, so that a resumed
    download passes over it.
    """
    name = F.col("file_name")
    files = files.withColumn("video_id", F.substring_index(name, ".", 1))
    no_keys = F.coalesce(F.size(F.json_object_keys(M.text_of())), F.lit(0)) < 1
    fault = (
        F.when(name.endswith(".part"), "partial")
        .when(F.coalesce(F.octet_length("content"), F.lit(0)) == 0, "empty")
        .when(name.endswith(METADATA) & (~M.is_json_object(M.json_doc()) | no_keys), "bad_metadata")
        .when(name.endswith(".vtt") & ~M.is_utf8(), "bad_subtitles")
    )
    faulty = files.select("file_name", "video_id", fault.alias("fault")).filter("fault is not null")
    wanted = [F.concat("video_id", F.lit(suffix)) for suffix in (AUDIO, METADATA)]
    done = files.filter(name.isin(*wanted)).groupBy("video_id").agg(F.countDistinct("file_name").alias("found"))
    return faulty.join(done, "video_id", "left").select(
        "file_name", "video_id", "fault", (F.coalesce("found", F.lit(0)) == len(wanted)).alias("counts_as_done")
    )


def find_broken_downloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Faulty files of the download folder.  The videos to fetch again, those with a faulty audio or metadata file
    or only a half-finished one, are written as a manifest of links."""
    out_dir = out_dir or run_dir(spark, "find_broken_downloads")
    broken = materialise(broken_files(_files(spark, tables_dir)), f"{out_dir}/broken")
    name = F.col("file_name")
    unfinished = (F.col("fault") == "partial") & ~F.col("counts_as_done") & ~name.contains(".vtt")
    again = broken.filter(name.endswith(AUDIO) | name.endswith(METADATA) | unfinished).select("video_id").distinct()
    write_manifest(again.select("video_id", watch_url("video_id").alias("url")), "url", f"{out_dir}/links", order=("video_id",))
    return broken


def music_metadata(spark: SparkSession, tables_dir: str, words=presets.AUDIO_WORDS) -> DataFrame:
    """IDs whose metadata parses as an object and whose title is absent, or a string free of
    the gate words."""
    meta = files_with_suffix(spark, tables_dir, METADATA).withColumn("_doc", M.json_doc())
    doc = F.col("_doc")
    title = M.string_field(doc, "title")
    ok = M.is_json_object(doc) & (~M.has_key(doc, "title") | (title.isNotNull() & ~contains_any(title, words)))
    return meta.filter(ok).select("video_id")


def select_music_audio(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    words=presets.AUDIO_WORDS,
    language: str = "vi",
) -> DataFrame:
    """Downloaded audio whose metadata title is clean and whose top spoken language is
    ``language``.  Writes the accepted manifest and the accepted audio bytes."""
    out_dir = out_dir or run_dir(spark, "select_music_audio")
    kept = materialise(music_audio(spark, tables_dir, words, language), f"{out_dir}/accepted_table")
    lines = kept.select("file_name", F.concat("video_id", F.lit(AUDIO)).alias("line"))
    write_manifest(lines, "line", f"{out_dir}/accepted", order=("file_name",))
    export_audio(spark, tables_dir, kept).write.mode("overwrite").parquet(f"{out_dir}/audio")
    return kept


def music_audio(
    spark: SparkSession, tables_dir: str, words=presets.AUDIO_WORDS, language: str = "vi"
) -> DataFrame:
    """The rows of :func:`select_music_audio`, without writing anything."""
    audio = _files(spark, tables_dir, AUDIO).select("file_name").filter(M.name_with_suffix("file_name", AUDIO))
    audio = audio.withColumn("video_id", F.replace("file_name", F.lit(AUDIO), F.lit("")))
    langs = top_language(read_table(spark, tables_dir, "lang_scores")).filter(F.col("top_lang") == language)
    kept = audio.join(music_metadata(spark, tables_dir, words), "video_id", "left_semi").join(
        langs.select("video_id"), "video_id", "left_semi"
    )
    return kept.select("video_id", "file_name")


def export_audio(spark: SparkSession, tables_dir: str, accepted: DataFrame) -> DataFrame:
    files = _files(spark, tables_dir, AUDIO).select("file_name", "content")
    return accepted.join(files, "file_name").select("video_id", "file_name", "content")


def export_selected_audio(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The audio bytes of the accepted tracks as their own Parquet table."""
    out_dir = out_dir or run_dir(spark, "export_selected_audio")
    kept = select_music_audio(spark, tables_dir, out_dir=out_dir)
    return spark.read.parquet(f"{out_dir}/audio")


def uploader_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploader (exact text): videos, total views and mean duration of parsed metadata."""
    meta = parse_media_metadata(spark, tables_dir).filter(F.col("parse_ok") & F.col("uploader").isNotNull())
    return meta.groupBy("uploader").agg(
        F.count("*").alias("videos"),
        F.sum("view_count").alias("total_views"),
        F.avg("duration").alias("mean_duration"),
    )


def metadata_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag (exact text): distinct videos whose metadata tags contain it."""
    meta = parse_media_metadata(spark, tables_dir).filter(F.col("parse_ok") & F.col("tags").isNotNull())
    tags = meta.select("video_id", F.explode("tags").alias("tag")).filter(F.col("tag").isNotNull())
    return tags.distinct().groupBy("tag").agg(F.count("*").alias("n_videos"))


def subtitle_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct accepted video ID: ``no_sub``, ``read_error``, ``empty`` or ``has_text``."""
    ids = manifest_ids(spark, tables_dir, "accepted").select("video_id").distinct()
    subs = subtitles_to_lyrics(spark, tables_dir)
    status = (
        F.when(F.col("read_ok").isNull(), "no_sub")
        .when(~F.col("read_ok"), "read_error")
        .when(F.col("lyrics") == "", "empty")
        .otherwise("has_text")
    )
    return ids.join(subs, "video_id", "left").select("video_id", status.alias("status"))


def subtitle_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subtitle_states(spark, tables_dir).groupBy("status").agg(F.count("*").alias("n"))
