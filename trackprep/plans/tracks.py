"""Reports over the track catalogue: markets, artists and collaboration groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.operators.graph import connected_components
from trackprep.sources.tables import read_table


def _tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracks")


def track_market_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks per market code (once per track), plus a null-market row for tracks without any."""
    tracks = _tracks(spark, tables_dir).select("track_id", "markets")
    listed = (
        tracks.select("track_id", F.explode("markets").alias("market"))
        .filter(F.col("market").isNotNull())
        .distinct()
        .groupBy("market")
        .agg(F.count("*").alias("n_tracks"))
    )
    none = tracks.filter(F.col("markets").isNull() | (F.size("markets") == 0)).agg(
        F.lit(None).cast("string").alias("market"), F.count("*").alias("n_tracks")
    )
    return listed.unionByName(none)


def _track_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (track, distinct non-null artist name) with whether it is listed first."""
    tracks = _tracks(spark, tables_dir)
    named = tracks.select("track_id", "popularity", F.posexplode("artists").alias("i", "artist")).select(
        "track_id", "popularity", F.col("artist.name").alias("artist"), (F.col("i") == 0).alias("main")
    )
    return (
        named.filter(F.col("artist").isNotNull())
        .groupBy("track_id", "artist")
        .agg(F.bool_or("main").alias("main"), F.first("popularity").alias("popularity"))
    )


def track_artist_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist: tracks listing it, tracks listing it first, mean popularity of its tracks."""
    return _track_artists(spark, tables_dir).groupBy("artist").agg(
        F.count("*").alias("n_tracks"),
        F.count_if("main").alias("n_main"),
        F.avg("popularity").alias("mean_popularity"),
    )


def artist_collaboration_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists connected through shared tracks, directly or through chains.

    Each track links its artists to its smallest artist name (a star, not every pair), which
    joins the same artists into a group.
    """
    pairs = _track_artists(spark, tables_dir).select("track_id", "artist")
    hub = pairs.groupBy("track_id").agg(F.min("artist").alias("hub"))
    edges = pairs.join(hub, "track_id").filter(F.col("artist") != F.col("hub")).select(
        F.col("artist").alias("src"), F.col("hub").alias("dst")
    )
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count("*").alias("group_size"))
    return comps.join(sizes, "component").filter(F.col("group_size") >= 2).select(
        F.col("node").alias("artist"), F.col("component").alias("group_id"), "group_size"
    )
