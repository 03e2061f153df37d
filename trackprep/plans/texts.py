"""Lyric and title text jobs: translation pieces, translation, bare song names and
near-duplicate lyrics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.functions import presets
from trackprep.functions.text import BRACKETS_PATTERN, SPACE_CHARS, WORD_CHARS, composed, drop_lines_containing, ustrip
from trackprep.operators.callbacks import text_pieces, transform_long_text
from trackprep.plans.affect import in_unit
from trackprep.session import cut_lineage
from trackprep.sources.tables import read_table


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "title_snapshot")


def lyric_translation_chunks(spark: SparkSession, tables_dir: str, size: int = presets.TRANSLATE_PIECE_CHARS) -> DataFrame:
    """The fixed-size pieces of every lyric that a translator receives, numbered from 0."""
    return text_pieces(_snapshot(spark, tables_dir), "video_id", "lyric", size)


def keep_text(text: str) -> str:
    """The translator for text that is already Vietnamese: the text itself."""
    return text


def translate_lyrics(
    spark: SparkSession,
    tables_dir: str,
    translate: Callable[[str], str] = keep_text,
    size: int = presets.TRANSLATE_PIECE_CHARS,
) -> DataFrame:
    """Every lyric translated piece by piece with ``translate`` and rejoined; when any piece
    fails the original lyric is kept."""
    rows = _snapshot(spark, tables_dir).select("video_id", "lyric")
    return transform_long_text(rows, "lyric", translate, size, "translated")


PROMO_WORDS = (
    "official music video", "official lyric video", "official video", "official audio", "official mv",
    "music video", "lyric video", "lyrics video", "visualizer", "official", "lyrics", "lyric", "audio",
    "video", "mv", "4k", "hd",
)

# Version tags that follow a song name but are not part of it.
VERSION_WORDS = (
    "karaoke tone nữ", "karaoke tone nam", "karaoke", "remix", "cover", "live", "acoustic", "lofi",
    "1 hour", "1 giờ", "beat", "instrumental", "slowed", "reverb", "sped up", "speed up",
)

SEPARATORS = r"\s+[-–—|~♪]\s+|\||♪|\s+x\s+"
MAX_TITLE_WORDS = 8


def title_parts(raw: Column) -> Column:
    """Candidate name parts of a video title: bracketed text, hashtags, promotional words,
    version tags, years and featured artists removed, then cut at dash, bar or note
    separators."""
    t = F.regexp_replace(raw, BRACKETS_PATTERN, " ")
    t = F.regexp_replace(t, r"#\S+", " ")
    words = "|".join(w.replace(" ", r"\s+") for w in PROMO_WORDS + VERSION_WORDS)
    t = F.regexp_replace(t, rf"(?i)(?<![{WORD_CHARS}])(?:{words})(?![{WORD_CHARS}])", " ")
    t = F.regexp_replace(t, r"(?<!\p{Nd})\p{Nd}{4}(?!\p{Nd})", " ")
    t = F.regexp_replace(t, rf"(?i)[{SPACE_CHARS}]+(?:ft|feat)\.?[{SPACE_CHARS}][^-–—|~♪]*", " ")
    parts = F.transform(F.split(t, SEPARATORS), lambda p: ustrip(F.regexp_replace(p, f"[{SPACE_CHARS}]+", " ")))
    return F.filter(parts, lambda p: F.length(F.regexp_replace(p, rf"[^{WORD_CHARS}]", "")) > 0)


def artist_hint(uploader: Column) -> Column:
    """The uploader without channel words, lower-cased: often the artist's name."""
    return F.lower(ustrip(F.regexp_replace(F.coalesce(uploader, F.lit("")), r"(?i)official|channel|music", "")))


def song_titles(rows: DataFrame) -> DataFrame:
    """``song_title`` for each row of ``rows(video_id, raw_title, uploader, track_artists)``.

    Among a title's parts, one naming the uploader or a known track artist is not the song, nor
    is a long descriptive tail (more than ``MAX_TITLE_WORDS`` words).  Of the rest, the part
    found in the fewest distinct titles of the whole table wins (an artist's name recurs
    across that artist's songs), then the earlier part.  The per-part counts are one grouped
    aggregation, reduced map-side.
    """
    parts = rows.select(
        "video_id",
        "raw_title",
        artist_hint(F.col("uploader")).alias("_up"),
        F.lower(F.coalesce("track_artists", F.lit(""))).alias("_known"),
        F.posexplode(title_parts(F.col("raw_title"))).alias("_i", "_part"),
    ).withColumn("_lp", F.lower("_part"))
    freq = parts.select("_lp", "raw_title").distinct().groupBy("_lp").agg(F.count("*").alias("_n"))
    named = parts.join(freq, "_lp")
    by_uploader = (F.col("_up") != "") & (F.col("_lp").contains(F.col("_up")) | F.col("_up").contains(F.col("_lp")))
    by_track = (F.col("_known") != "") & F.col("_known").contains(F.col("_lp"))
    best = named.groupBy("video_id", "raw_title").agg(
        F.min(
            F.struct(
                (by_uploader | by_track).alias("a"),
                (F.size(F.split("_part", " ")) > MAX_TITLE_WORDS).alias("long"),
                F.col("_n"),
                F.col("_i"),
                F.col("_part"),
            )
        ).alias("_b")
    )
    picked = best.select("video_id", "raw_title", F.col("_b._part").alias("_song"))
    out = rows.join(picked, ["video_id", "raw_title"], "left")
    return out.withColumn("song_title", F.coalesce(F.col("_song"), ustrip(F.col("raw_title")))).drop("_song")


def extract_song_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bare song name of every work row's raw title, without artist names, promotional
    words or bracketed text."""
    rows = _snapshot(spark, tables_dir).select("video_id", "raw_title", "uploader", "track_artists")
    return song_titles(rows).select("video_id", "raw_title", "uploader", "song_title")


def words_of(text: Column) -> Column:
    """Lower-cased white-space-separated words."""
    return F.filter(F.split(F.lower(text), f"[{SPACE_CHARS}]+"), lambda w: w != "")


def shingles(words_col: str, n: int = 3) -> Column:
    """Distinct, sorted runs of ``n`` consecutive words.  Takes a column name so the word list
    is computed once, not once per shingle."""
    words = F.col(words_col)
    starts = F.sequence(F.lit(0), F.size(words) - n)
    grams = F.transform(starts, lambda i: F.array_join(F.slice(words, i + 1, n), " "))
    return F.array_sort(F.array_distinct(F.when(F.size(words) >= n, grams).otherwise(F.array().cast("array<string>"))))


def minhash_signature(shingle_col: str, size: int) -> Column:
    """``size`` MinHash values of a shingle set, one seeded 64-bit hash per position."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)),
        lambda j: F.array_min(F.transform(F.col(shingle_col), lambda s: F.xxhash64(s, j))),
    )


def band_hashes(signature_col: str, bands: int, rows: int) -> Column:
    """One hash per band of ``rows`` consecutive signature values."""
    sig = F.col(signature_col)
    return F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(F.slice(sig, b * rows + 1, rows), b))


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicate_lyrics(
    spark: SparkSession,
    tables_dir: str,
    threshold: float = 0.8,
    bands: int = 10,
    rows: int = 4,
) -> DataFrame:
    """Pairs of work rows of different videos whose lyric shingle sets have Jaccard similarity
    of at least ``threshold``.

    Identical shingle sets are grouped first.  Distinct sets are bucketed by MinHash bands
    (locality-sensitive hashing): only sets sharing a band bucket are compared, and every
    candidate's similarity is computed exactly, so no pair below the threshold is returned.
    With 10 bands of 4 rows a pair at 0.8 becomes a candidate with probability above 0.99.
    """
    work = _snapshot(spark, tables_dir).filter(F.length("lyric") > presets.GOOD_LYRIC_CHARS)
    # Filter on the word count, not on the shingle array: a predicate on the array would be
    # pushed below the projection with the word list inlined into the shingle lambda.
    words = work.select("video_id", words_of(F.col("lyric")).alias("w")).filter(F.size("w") >= 3)
    docs = words.select("video_id", shingles("w").alias("sh")).distinct()
    docs = cut_lineage(docs.withColumn("set_id", F.xxhash64("sh")))
    sets = docs.select("set_id", "sh").dropDuplicates(["set_id"])
    signed = sets.select("set_id", minhash_signature("sh", bands * rows).alias("sig"))
    buckets = cut_lineage(signed.select("set_id", F.posexplode(band_hashes("sig", bands, rows)).alias("band", "bucket")))
    a, b = buckets.alias("a"), buckets.alias("b")
    candidates = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.set_id") < F.col("b.set_id")))
        .select(F.col("a.set_id").alias("s1"), F.col("b.set_id").alias("s2"))
        .distinct()
    )
    s1 = sets.select(F.col("set_id").alias("s1"), F.col("sh").alias("sh1"))
    s2 = sets.select(F.col("set_id").alias("s2"), F.col("sh").alias("sh2"))
    scored = candidates.join(s1, "s1").join(s2, "s2").select("s1", "s2", jaccard(F.col("sh1"), F.col("sh2")).alias("j"))
    similar = scored.filter(F.col("j") >= threshold)
    same = docs.select(F.col("set_id").alias("s1"), F.col("set_id").alias("s2"), F.lit(1.0).alias("j")).distinct()
    set_pairs = similar.unionByName(same)
    va = docs.select(F.col("set_id").alias("s1"), F.col("video_id").alias("va"))
    vb = docs.select(F.col("set_id").alias("s2"), F.col("video_id").alias("vb"))
    pairs = set_pairs.join(va, "s1").join(vb, "s2").filter(F.col("va") != F.col("vb"))
    ordered = pairs.select(
        F.least("va", "vb").alias("video_a"), F.greatest("va", "vb").alias("video_b"), F.col("j").alias("jaccard")
    )
    return ordered.groupBy("video_a", "video_b").agg(F.max("jaccard").alias("jaccard"))


def word_affect(work: DataFrame) -> DataFrame:
    """Per lyric word the songs that hold it, and their mean valence and energy.

    A song is a track with labels; its words come from the lyrics of all its rows, without section lines such
    as ``[Chorus]``.
    """
    work = work.filter("track_id != ''")
    labels = work.filter(in_unit("valence") & in_unit("energy")).select("track_id", "valence", "energy").distinct()
    songs = labels.groupBy("track_id").agg(F.avg("valence").alias("valence"), F.avg("energy").alias("energy"))
    lyrics = work.filter("lyric is not null").select("track_id", "lyric").distinct()
    lyrics = lyrics.join(songs.select("track_id"), "track_id", "left_semi")
    text = composed(F.lower(drop_lines_containing("lyric")))
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}]+"), 0))
    words = lyrics.select("track_id", text.alias("text")).select("track_id", F.explode(words).alias("word")).distinct()
    return words.join(songs, "track_id").groupBy("word").agg(
        F.count("*").alias("n_songs"), F.avg("valence").alias("mean_valence"), F.avg("energy").alias("mean_energy")
    )


def lyric_word_affect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lyric words go with happy, sad, calm or intense songs."""
    return word_affect(read_table(spark, tables_dir, "title_snapshot"))
