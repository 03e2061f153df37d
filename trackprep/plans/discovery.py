"""Discovery: stored listings to the link manifest, its top-up, and listing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.functions import presets
from trackprep.functions.text import title_key_ascii, title_key_vi, video_id_from_url, watch_url, with_computed
from trackprep.operators import curate
from trackprep.plans import media
from trackprep.session import materialise, path_exists, run_dir
from trackprep.sources.files import write_manifest
from trackprep.sources.tables import read_table


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_entries")


def build_link_list(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    target: int = presets.LINK_TARGET,
    limits: dict[str, int] | None = None,
    words=presets.INITIAL_WORDS,
) -> DataFrame:
    """Distinct clean song videos from channel and artist-search listings, softly capped.

    Per source the first entries by position are kept (1,000 per channel, 200 per artist
    search), then rows without an ID or title go, the candidate gate applies, and titles are
    keyed.  The first row per key wins, then the first per video ID; sources are taken whole
    until ``target`` IDs are reached.  The manifest of watch URLs is written in arrival order.
    """
    out_dir = out_dir or run_dir(spark, "build_link_list")
    links = materialise(link_list(spark, tables_dir, target, limits, words), f"{out_dir}/links_table")
    write_manifest(links, "url", f"{out_dir}/links", order=("source_rank", "pos"))
    return links


def link_list(
    spark: SparkSession,
    tables_dir: str,
    target: int = presets.LINK_TARGET,
    limits: dict[str, int] | None = None,
    words=presets.INITIAL_WORDS,
) -> DataFrame:
    """The rows of :func:`build_link_list`, without writing anything."""
    limits = limits or presets.FIRST_PASS_LIMITS
    rows = curate.limit_per_source(_listings(spark, tables_dir), limits)
    rows = curate.drop_copies(rows)
    rows = rows.filter(curate.has_id_and_title(rows) & curate.passes_gate(words))
    keyed = with_computed(rows.select("source_rank", "pos", "video_id", "title"), "title_key", title_key_ascii("title"))
    keyed = keyed.filter(F.col("title_key") != "").drop("title")
    first = curate.first_per(curate.first_per(keyed, "title_key"), "video_id")
    kept = curate.cap_sources_at_target(first, target)
    return kept.select("video_id", watch_url("video_id").alias("url"), "source_rank", "pos")


def known_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDs already linked: links-manifest lines containing ``v=``, text after the last one."""
    lines = read_table(spark, tables_dir, "manifest_lines")
    return (
        lines.filter((F.col("manifest") == "links") & F.col("line").contains("v="))
        .select(video_id_from_url("line").alias("video_id"))
        .distinct()
    )


def known_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title keys of downloaded videos: ``title_key_vi`` of each metadata file's title, when the
    file parses as an object holding a title key (a JSON null title is keyed as ``none``)."""
    meta = media.metadata_titles(spark, tables_dir)
    return meta.select(title_key_vi("title_text").alias("title_key")).distinct()


def _supplement_candidates(df: DataFrame, words) -> DataFrame:
    gated = df.filter(curate.has_id_and_title(df) & curate.passes_gate(words))
    keyed = with_computed(gated, "title_key", title_key_vi("title"))
    return keyed.filter(F.length("title_key") >= presets.MIN_KEY_CHARS).select(
        "video_id", "title_key", "source_rank", "pos"
    )


def supplement_link_list(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    limits: dict[str, int] | None = None,
    words=presets.SUPPLEMENT_WORDS,
) -> DataFrame:
    """Top up the links from topic searches with songs whose ID and title key are not held yet.

    Held IDs come from the links manifest, held keys from downloaded metadata.  Candidates that
    pass the supplement gate are accepted in arrival order, each acceptance holding its ID and
    key (rejected rows hold nothing).  URLs of videos that the manifest in ``out_dir`` doesn't list yet
    are appended to it, so a rerun adds nothing twice.
    """
    out_dir = out_dir or run_dir(spark, "supplement_link_list")
    out = materialise(supplement_links(spark, tables_dir, limits, words), f"{out_dir}/added_table")
    new, manifest = out, f"{out_dir}/links"
    if path_exists(spark, manifest):
        listed = spark.read.text(manifest).select(video_id_from_url("value").alias("video_id"))
        new = out.join(listed, "video_id", "left_anti")
    write_manifest(new, "url", manifest, order=("source_rank", "pos"), mode="append")
    return out


def supplement_links(
    spark: SparkSession, tables_dir: str, limits: dict[str, int] | None = None, words=presets.SUPPLEMENT_WORDS
) -> DataFrame:
    """The rows of :func:`supplement_link_list`, without writing anything."""
    limits = limits or presets.SUPPLEMENT_LIMITS
    rows = curate.drop_copies(curate.limit_per_source(_listings(spark, tables_dir), limits))
    cands = _supplement_candidates(rows, words)
    cands = cands.join(known_ids(spark, tables_dir), "video_id", "left_anti")
    cands = cands.join(known_keys(spark, tables_dir), "title_key", "left_anti")
    accepted = curate.greedy_two_key(cands)
    return accepted.select("video_id", "title_key", "source_rank", "pos", watch_url("video_id").alias("url"))


def greedy_two_key_dedupe(
    spark: SparkSession, tables_dir: str, words=presets.SUPPLEMENT_WORDS
) -> DataFrame:
    """All listing candidates accepted in arrival order so that no two accepted rows share a
    video ID or a title key; rejected rows reserve nothing."""
    rows = curate.drop_copies(_listings(spark, tables_dir))
    return curate.greedy_two_key(_supplement_candidates(rows, words))


def curation_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many items survive each curation stage, from kept links to exported catalogue rows."""
    from trackprep.plans import catalog

    audio = media.files_with_suffix(spark, tables_dir, media.AUDIO, with_content=False)
    stages = [
        ("links_kept", link_list(spark, tables_dir)),
        ("known_ids", known_ids(spark, tables_dir)),
        ("known_keys", known_keys(spark, tables_dir)),
        ("links_added", supplement_links(spark, tables_dir)),
        ("audio_scanned", audio),
        ("audio_kept", media.music_audio(spark, tables_dir)),
        ("rows_exported", catalog.unranked_catalog(spark, tables_dir)),
    ]
    counts = [df.agg(F.lit(name).alias("stage"), F.count("*").alias("n")) for name, df in stages]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
