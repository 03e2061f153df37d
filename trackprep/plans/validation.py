"""Cross-validation of the valence and arousal model, with all uploads of a song in one fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.functions.text import title_key_vi
from trackprep.operators.graph import connected_components
from trackprep.operators.ranking import with_row_number
from trackprep.operators.regression import fit_least_squares, predict
from trackprep.plans.affect import PREDICTIONS, TARGETS, VECTOR_SIZE, affect_dataset, regression_metrics
from trackprep.session import materialise, run_dir
from trackprep.sources.tables import read_table

FOLDS = 5
#: Shorter title keys say too little to link two videos.
KEY_CHARS = 3


def song_groups(songs: DataFrame, work: DataFrame) -> DataFrame:
    """``video_id`` and ``song``, the same for videos that share a track or a title, directly or through others."""
    rows = work.join(songs.select("video_id"), "video_id", "left_semi")
    key = title_key_vi("raw_title")
    marks = F.array(
        F.when(F.col("track_id") != "", F.concat(F.lit("track "), "track_id")),
        F.when(F.length(key) >= KEY_CHARS, F.concat(F.lit("title "), key)),
    )
    edges = rows.select(F.concat(F.lit("video "), "video_id").alias("src"), F.explode(marks).alias("dst"))
    groups = connected_components(edges.filter("dst is not null").distinct())
    found = groups.filter(F.col("node").startswith("video ")).select(
        F.expr("substring(node, 7)").alias("video_id"), F.col("component").alias("song")
    )
    return songs.select("video_id").join(found, "video_id", "left").withColumn(
        "song", F.coalesce("song", F.concat(F.lit("video "), "video_id"))
    )


def with_folds(groups: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``video_id`` and ``fold``: songs are dealt out by falling size, so that no two folds differ by more than the
    largest song has videos."""
    sizes = groups.groupBy("song").agg(F.count("*").alias("n"))
    dealt = with_row_number(sizes, [F.desc("n"), F.asc("song")], "place")
    fold = F.pmod(F.col("place") - 1, F.lit(folds)).cast("int")
    return groups.join(dealt.select("song", fold.alias("fold")), "song").select("video_id", "fold")


def cross_validated(data: DataFrame, folds: int = FOLDS, penalty: float = 1.0) -> DataFrame:
    """``data`` with predictions of each row by a model fitted to the rows of the other folds; null if they are empty."""
    filled = {row["fold"] for row in data.select("fold").distinct().collect()}
    columns = [F.lit(None).cast("double")] * len(PREDICTIONS)
    for fold in sorted(filled) if len(filled) > 1 else ():
        others = data.filter(F.col("fold") != fold)
        model = fit_least_squares(others, "features", list(TARGETS), 2 * VECTOR_SIZE, penalty)
        columns = [F.when(F.col("fold") == fold, predict("features", *fit)).otherwise(c) for fit, c in zip(model, columns)]
    return data.select("*", *(column.alias(name) for name, column in zip(PREDICTIONS, columns)))


def cross_validate_affect_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valence and arousal of every labelled song, predicted by a model that saw no upload of it.  The errors over
    all songs are saved as ``metrics``."""
    out_dir = out_dir or run_dir(spark, "cross_validate_affect_model")
    work, vectors = (read_table(spark, tables_dir, name) for name in ("title_snapshot", "song_vectors"))
    songs = materialise(affect_dataset(work, vectors).drop("split", "track_id"), f"{out_dir}/songs")
    data = materialise(songs.join(with_folds(song_groups(songs, work)), "video_id"), f"{out_dir}/folds")
    predicted = cross_validated(data).select("video_id", "fold", *TARGETS, *PREDICTIONS)
    predicted = materialise(predicted, f"{out_dir}/predictions")
    regression_metrics(predicted.withColumn("split", F.lit("all"))).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return predicted
