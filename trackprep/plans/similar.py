"""Songs that sound and read alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackprep.operators.neighbours import nearest
from trackprep.plans.affect import fused_vectors
from trackprep.session import materialise, run_dir, ship_package
from trackprep.sources.tables import read_table


def rank_similar(songs: DataFrame, out_dir: str, size: int = 10) -> DataFrame:
    """For every row of ``songs`` (distinct ``video_id``, ``features``) the ``size`` others most like it.

    Songs with equal features are searched for as one, and only ``size`` + 1 of them are kept as each
    other's and others' neighbours, so a song uploaded a million times costs no more than one.
    """
    ship_package(songs.sparkSession)
    usable = F.forall("features", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    songs = songs.filter(usable & F.exists("features", lambda v: v != 0))
    key = F.concat_ws(" ", F.xxhash64("features"), F.xxhash64("features", F.lit(1)))
    songs = materialise(songs.select("video_id", "features", key.alias("id")), f"{out_dir}/songs")

    order = Window.partitionBy("id").orderBy("video_id")
    few = songs.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= size + 1)
    groups = few.groupBy("id").agg(F.collect_list("video_id").alias("songs"), F.any_value("features").alias("vector"))
    groups = materialise(groups, f"{out_dir}/distinct")

    found = nearest(groups.select("id", "vector"), size)
    own = groups.select("id", F.col("id").alias("neighbour"), F.lit(1.0).alias("cosine"))
    found = found.unionByName(own).join(groups.select(F.col("id").alias("neighbour"), "songs"), "neighbour")
    one = F.transform("songs", lambda song: F.struct((-F.col("cosine")).alias("far"), song.alias("song")))
    lists = found.groupBy("id").agg(F.array_sort(F.flatten(F.collect_list(one))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["song"] != F.col("video_id")), 1, size)
    ranked = songs.select("id", "video_id").join(lists, "id").select("video_id", F.posexplode(others).alias("at", "other"))
    return ranked.select(
        "video_id",
        (F.col("at") + 1).cast("int").alias("rank"),
        F.col("other.song").alias("neighbour_id"),
        (-F.col("other.far")).alias("cosine"),
    )


def similar_songs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten songs most like each song, by the cosine of their latest audio and text vectors."""
    out_dir = out_dir or run_dir(spark, "similar_songs")
    return rank_similar(fused_vectors(read_table(spark, tables_dir, "song_vectors")), out_dir)
