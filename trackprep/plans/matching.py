"""Track matching against the track catalogue, without a search service.

Each work row's search text and each catalogue track (name and artists) become sets of
lower-cased word tokens; a row matches the track with the highest Jaccard similarity, at least
``threshold``.  Tracks with equal token sets are searched for as one, the most popular.

Candidates share up to three rare tokens.  Two sets of ``n`` and ``m`` tokens that reach the threshold have
at least ``c = ceil(threshold / (1 + threshold) * (n + m))`` in common; with tokens ordered rarest first,
the first ``k`` of these are among the first ``n - c + k`` of the one and ``m - c + k`` of the other.  So every
set is filed under the groups of ``k`` tokens from there, once for each length that a match can have.
Every candidate's similarity is then computed exactly, so the result equals comparing all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackprep.functions.text import WORD_CHARS, composed, title_key_vi
from trackprep.plans.enrich import track_pending, track_query
from trackprep.functions.replies import join_names
from trackprep.plans.media import parse_media_metadata
from trackprep.sources.tables import read_table


def tokens(text: Column) -> Column:
    """Distinct lower-cased runs of letters, digits and underscores."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(f"[{WORD_CHARS}]+"), 0))


def _groups(toks: Column, k: int, after: Column | int = 0, so_far: tuple[Column, ...] = ()) -> Column:
    """Every group of ``k`` tokens in their order, joined by spaces."""
    rest = F.slice(toks, F.lit(after) + 1, F.size(toks))
    if k == 1:
        return F.transform(rest, lambda token: F.concat_ws(" ", *so_far, token))
    return F.flatten(F.transform(rest, lambda token, at: _groups(toks, k - 1, after + at + 1, (*so_far, token))))


def _index(sets: DataFrame, key: str, freq: DataFrame, threshold: float) -> DataFrame:
    """(key, n, other, entry): the groups of rare tokens that a match with ``other`` tokens shares."""
    toks = sets.select(key, "n", F.explode("toks").alias("token")).join(freq, "token", "left")
    rarest = F.array_sort(F.collect_list(F.struct(F.coalesce("df", F.lit(0)).alias("df"), "token")))
    ordered = toks.groupBy(key, "n").agg(F.transform(rarest, lambda t: t["token"]).alias("toks"))
    lengths = F.sequence(
        F.ceil(F.round(F.col("n") * threshold, 9)).cast("int"), F.floor(F.round(F.col("n") / threshold, 9)).cast("int")
    )
    rows = ordered.select(key, "n", "toks", F.explode(lengths).alias("other"))
    common = F.ceil(F.round((F.col("n") + F.col("other")) * (threshold / (1 + threshold)), 9)).cast("int")
    # Long sets have many groups, and fewer tokens tell them apart.
    longest = F.greatest("n", "other")
    k = F.least(common, F.when(longest <= 10, 3).when(longest <= 20, 2).otherwise(1))
    rows = rows.select(key, "n", "other", k.alias("k"), F.slice("toks", 1, F.col("n") - common + k).alias("first"))
    first = F.col("first")
    entries = F.when(F.col("k") == 3, _groups(first, 3)).when(F.col("k") == 2, _groups(first, 2)).otherwise(first)
    return rows.select(key, "n", "other", F.explode(entries).alias("entry"))


def catalog_sets(tracks: DataFrame) -> DataFrame:
    """Distinct token sets of the catalogue, each with its most popular track (then the smallest ID)."""
    text = F.concat_ws(" ", F.col("name"), F.array_join(F.transform("artists", lambda a: a["name"]), " "))
    sets = tracks.select("track_id", "popularity", F.array_sort(tokens(text)).alias("toks"))
    first = F.min(F.struct((-F.coalesce("popularity", F.lit(-1))).alias("rank"), "track_id")).alias("best")
    return sets.groupBy("toks").agg(first).select("best.*", "toks", F.size("toks").alias("n")).filter("n > 0")


def candidates(queries: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """(query, track_id) of all sets that may reach ``threshold``."""
    freq = sets.select(F.explode("toks").alias("token")).groupBy("token").agg(F.count("*").alias("df"))
    asked = _index(queries, "query", freq, threshold)
    held = _index(sets, "track_id", freq, threshold)
    held = held.select("track_id", "entry", F.col("n").alias("other"), F.col("other").alias("n"))
    return asked.join(held, ["entry", "n", "other"]).select("query", "track_id").distinct()


def match_catalog(queries: DataFrame, tracks: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Best catalogue track per distinct ``query`` with token Jaccard at least ``threshold``
    (ties: higher popularity, then smaller track ID)."""
    q = queries.select("query", tokens(F.col("query")).alias("toks")).withColumn("n", F.size("toks")).filter("n > 0")
    t = catalog_sets(tracks)
    scored = (
        candidates(q, t, threshold)
        .join(q.select("query", F.col("toks").alias("qt")), "query")
        .join(t.select("track_id", "rank", F.col("toks").alias("tt")), "track_id")
        .withColumn("jaccard", F.size(F.array_intersect("qt", "tt")) / F.size(F.array_union("qt", "tt")))
        .filter(F.col("jaccard") >= threshold)
    )
    best = scored.groupBy("query").agg(F.min(F.struct(-F.col("jaccard"), F.col("rank"), F.col("track_id"))).alias("_b"))
    return best.select("query", F.col("_b.track_id").alias("track_id"), (-F.col("_b.col1")).alias("jaccard"))


def match_tracks_to_catalog(
    spark: SparkSession, tables_dir: str, threshold: float = 0.5, market: str | None = "VN"
) -> DataFrame:
    """Catalogue tracks for work rows still missing a track ID, by token-set similarity of the
    track-search text with the track name and artists.  Rows without a match keep nulls."""
    work = read_table(spark, tables_dir, "title_snapshot").filter(track_pending())
    rows = work.select("video_id", track_query().alias("query"))
    tracks = read_table(spark, tables_dir, "tracks")
    if market is not None:
        tracks = tracks.filter(F.array_contains("markets", market))
    best = match_catalog(rows.select("query").distinct(), tracks, threshold)
    info = tracks.select(
        "track_id",
        F.col("name").alias("track_name"),
        join_names(F.transform("artists", lambda a: a["name"])).alias("track_artists"),
    )
    matched = best.join(info, "track_id")
    return rows.join(matched, "query", "left").select("video_id", "query", "track_id", "track_name", "track_artists", "jaccard")


def _title_words(text: str) -> Column:
    return F.array_distinct(F.array_remove(F.split(title_key_vi(text), " "), ""))


def compare_matches(work: DataFrame, tracks: DataFrame, durations: DataFrame) -> DataFrame:
    """Per video and track of ``work``, how well they fit: the share of the track's words that the video's title
    has, and how much longer the video is (``durations``: ``video_id``, ``duration`` in seconds)."""
    rows = work.filter("track_id != ''").select("video_id", "track_id", "raw_title").distinct()
    videos = rows.select("video_id", "track_id").distinct().groupBy("track_id").agg(F.count("*").alias("n_videos"))
    names = tracks.select("track_id", composed("name").alias("name"), "duration_ms").select(
        "track_id", _title_words("name").alias("name_words"), "duration_ms", F.lit(True).alias("in_catalog")
    )
    known = videos.join(names, "track_id", "left")
    titles = rows.withColumn("title", composed("raw_title")).withColumn("words", _title_words("title"))
    found = F.size(F.array_intersect("name_words", F.coalesce("words", F.array().cast("array<string>"))))
    score = F.when(F.size("name_words") > 0, found / F.size("name_words"))
    pairs = titles.join(known, "track_id").groupBy("video_id", "track_id").agg(
        F.first("in_catalog").alias("in_catalog"),
        F.first("n_videos").alias("n_videos"),
        F.max(score).alias("name_score"),
        F.first("duration_ms").alias("duration_ms"),
    )
    return pairs.join(durations, "video_id", "left").select(
        "video_id", "track_id", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), "n_videos", "name_score",
        (F.col("duration") - F.col("duration_ms") / 1000).alias("duration_gap"),
    )


def check_track_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matched track beside the video it was matched to, to find labels of the wrong recording."""
    durations = parse_media_metadata(spark, tables_dir).select("video_id", "duration").filter("duration is not null")
    work, tracks = (read_table(spark, tables_dir, name) for name in ("title_snapshot", "tracks"))
    return compare_matches(work, tracks, durations)
