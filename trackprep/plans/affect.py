"""Training data and the valence/arousal model: labels from the work table, the latest encoder
vectors per video, a stable split, a two-output linear fit and its evaluation.

Valence comes from the track's ``valence``; ``energy`` stands in for arousal.  The audio and
text encoders run elsewhere; their vectors arrive in ``song_vectors``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.operators.regression import fit_least_squares, predict
from trackprep.session import materialise, run_dir
from trackprep.sources.tables import read_table

VECTOR_SIZE = 32
TARGETS = ("valence_spotify", "energy_spotify")
PREDICTIONS = ("valence_pred", "arousal_pred")


def last_per(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The row with the largest ``order`` per ``keys``, as a partial aggregation."""
    others = [c for c in df.columns if c not in keys and c != order]
    packed = F.struct(F.col(order), *[F.col(c) for c in others])
    return df.groupBy(*keys).agg(F.max(packed).alias("_l")).select(*keys, "_l.*").select(df.columns)


def in_unit(c: str) -> Column:
    return F.col(c).isNotNull() & F.col(c).between(0.0, 1.0)


def full_vector(c: str = "vector", size: int = VECTOR_SIZE) -> Column:
    v = F.col(c)
    return v.isNotNull() & (F.size(v) == size) & ~F.exists(v, lambda x: x.isNull())


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "title_snapshot")


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "song_vectors")


def latest_vectors(vectors: DataFrame, encoder: str | None = None) -> DataFrame:
    """The latest vector per video and encoder, or per video of one ``encoder``.

    One encoder is grouped by video alone, so its rows are already where a join by ``video_id`` needs them.
    """
    rows = vectors.select("video_id", "encoder", "made_at", "vector")
    if encoder is None:
        return last_per(rows, ["video_id", "encoder"], "made_at")
    latest = last_per(rows.filter(F.col("encoder") == encoder).drop("encoder"), ["video_id"], "made_at")
    return latest.select("video_id", F.lit(encoder).alias("encoder"), "made_at", "vector")


def latest_song_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest vector per video and encoder, as stored."""
    return latest_vectors(_vectors(spark, tables_dir))


def fused_vectors(vectors: DataFrame) -> DataFrame:
    """Per video whose latest audio and text vectors are both complete: audio then text."""
    audio = latest_vectors(vectors, "audio").filter(full_vector()).select("video_id", F.col("vector").alias("a"))
    text = latest_vectors(vectors, "text").filter(full_vector()).select("video_id", F.col("vector").alias("t"))
    return audio.join(text, "video_id").select("video_id", F.concat("a", "t").alias("features"))


def fuse_song_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fused_vectors(_vectors(spark, tables_dir))


def affect_labels(work: DataFrame) -> DataFrame:
    """Per video, valence and energy of its latest work row holding both within [0, 1]."""
    rows = work.filter(in_unit("valence") & in_unit("energy")).select("video_id", "saved_at", "track_id", "valence", "energy")
    latest = last_per(rows, ["video_id"], "saved_at")
    return latest.select(
        "video_id", "track_id", F.col("valence").alias("valence_spotify"), F.col("energy").alias("energy_spotify")
    )


def build_affect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return affect_labels(_snapshot(spark, tables_dir))


def split_of(key: Column, train: int = 8, valid: int = 1) -> Column:
    """``train``, ``valid`` or ``test`` from a stable hash of ``key`` into ten buckets."""
    bucket = F.pmod(F.xxhash64(key), F.lit(10))
    return F.when(bucket < train, "train").when(bucket < train + valid, "valid").otherwise("test")


def affect_dataset(work: DataFrame, vectors: DataFrame) -> DataFrame:
    labels = affect_labels(work)
    rows = labels.join(fused_vectors(vectors), "video_id")
    key = F.coalesce(F.col("track_id"), F.col("video_id"))
    return rows.select("video_id", "track_id", "features", *TARGETS, split_of(key).alias("split"))


def build_affect_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled videos with both vectors, split about 80/10/10 by track; writes one table per
    split."""
    out_dir = out_dir or run_dir(spark, "build_affect_dataset")
    data = materialise(affect_dataset(_snapshot(spark, tables_dir), _vectors(spark, tables_dir)), f"{out_dir}/dataset")
    for name in ("train", "valid", "test"):
        data.filter(F.col("split") == name).write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return data


def fit_affect(dataset: DataFrame) -> list[tuple[float, list[float]]]:
    """Least-squares fits of valence and of energy (arousal) on the train rows."""
    return fit_least_squares(dataset.filter(F.col("split") == "train"), "features", list(TARGETS), 2 * VECTOR_SIZE)


def with_predictions(df: DataFrame, model: list[tuple[float, list[float]]]) -> DataFrame:
    for name, (b0, w) in zip(PREDICTIONS, model):
        df = df.withColumn(name, predict("features", b0, w))
    return df


def save_model(spark: SparkSession, model, path: str) -> None:
    rows = [(t, b0, w) for t, (b0, w) in zip(TARGETS, model)]
    spark.createDataFrame(rows, "target STRING, intercept DOUBLE, coefficients ARRAY<DOUBLE>").write.mode(
        "overwrite"
    ).parquet(path)


def train_affect_regression(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit valence and arousal on the train split and predict every dataset row; the fitted
    coefficients are saved as the model."""
    out_dir = out_dir or run_dir(spark, "train_affect_regression")
    data = materialise(affect_dataset(_snapshot(spark, tables_dir), _vectors(spark, tables_dir)), f"{out_dir}/dataset")
    model = fit_affect(data)
    save_model(spark, model, f"{out_dir}/model")
    out = with_predictions(data, model).select("video_id", "split", *TARGETS, *PREDICTIONS)
    return materialise(out, f"{out_dir}/predictions")


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """MSE, RMSE, R squared and Pearson correlation per target and split."""
    pairs = predictions.select(
        "split",
        F.inline(
            F.array(
                F.struct(F.lit("valence").alias("target"), F.col("valence_spotify").alias("y"), F.col("valence_pred").alias("p")),
                F.struct(F.lit("arousal").alias("target"), F.col("energy_spotify").alias("y"), F.col("arousal_pred").alias("p")),
            )
        ),
    )
    agg = pairs.groupBy("target", "split").agg(
        F.count("*").alias("n"),
        F.avg((F.col("y") - F.col("p")) ** 2).alias("mse"),
        F.var_pop("y").alias("vy"),
        F.stddev_pop("y").alias("sy"),
        F.stddev_pop("p").alias("sp"),
        F.covar_pop("y", "p").alias("cov"),
    )
    r2 = F.when(F.col("vy") != 0, 1 - F.col("mse") / F.col("vy"))
    pearson = F.when((F.col("sy") != 0) & (F.col("sp") != 0), F.col("cov") / (F.col("sy") * F.col("sp")))
    return agg.select("target", "split", "n", "mse", F.sqrt("mse").alias("rmse"), r2.alias("r2"), pearson.alias("pearson"))


def evaluate_affect_regression(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return regression_metrics(train_affect_regression(spark, tables_dir, out_dir))


def predict_affect_unlabelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores for videos with both vectors but no usable label, from the fitted model."""
    work, vectors = _snapshot(spark, tables_dir), _vectors(spark, tables_dir)
    data = affect_dataset(work, vectors)
    model = fit_affect(data)
    labelled = work.filter(in_unit("valence") & in_unit("energy")).select("video_id")
    unlabelled = fused_vectors(vectors).join(labelled, "video_id", "left_anti")
    return with_predictions(unlabelled, model).select("video_id", *PREDICTIONS)


def vector_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per encoder: rows, null vectors, wrong lengths, videos, re-encoded videos and videos whose
    latest vector is complete."""
    vectors = _vectors(spark, tables_dir)
    per_video = vectors.groupBy("encoder", "video_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("vector").isNull()).alias("nulls"),
        F.count_if(F.col("vector").isNotNull() & (F.size("vector") != VECTOR_SIZE)).alias("wrong"),
        F.max(F.struct("made_at", full_vector().alias("ok"))).alias("_l"),
    )
    return per_video.groupBy("encoder").agg(
        F.sum("rows").alias("rows"),
        F.sum("nulls").alias("null_vectors"),
        F.sum("wrong").alias("wrong_length"),
        F.count("*").alias("videos"),
        F.count_if(F.col("rows") > 1).alias("reencoded"),
        F.count_if(F.col("_l.ok")).alias("usable_latest"),
    )


def label_distribution(spark: SparkSession, tables_dir: str, buckets: int = 10) -> DataFrame:
    """Histogram of valence and energy in ``buckets`` equal buckets over [0, 1], empty buckets
    included."""
    work = _snapshot(spark, tables_dir)
    values = work.select(
        F.inline(F.array(F.struct(F.lit("valence").alias("label"), F.col("valence").alias("x")),
                         F.struct(F.lit("energy").alias("label"), F.col("energy").alias("x"))))
    ).filter(in_unit("x"))
    bucket = F.least(F.floor(F.col("x") * buckets), F.lit(buckets - 1)).cast("int")
    counts = values.groupBy("label", bucket.alias("bucket")).agg(F.count("*").alias("n"))
    grid = spark.range(2 * buckets).select(
        F.when(F.col("id") < buckets, "valence").otherwise("energy").alias("label"),
        F.pmod(F.col("id"), F.lit(buckets)).cast("int").alias("bucket"),
    )
    out = grid.join(counts, ["label", "bucket"], "left")
    return out.select(
        "label", "bucket", (F.col("bucket") / buckets).alias("lower"), F.coalesce("n", F.lit(0)).alias("n")
    )


def training_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct catalogue songs reach each step toward a training row: a saved work
    row, a usable lyric (more than 100 characters), a track ID, valence and energy labels, both
    encoder vectors, and a row of the affect dataset.  Each step counts songs that also passed
    the steps before it."""
    from trackprep.plans.catalog import build_song_catalog

    songs = build_song_catalog(spark, tables_dir, write=False).select(F.col("Video_ID").alias("video_id")).distinct()
    work = _snapshot(spark, tables_dir)
    per_video = work.groupBy("video_id").agg(
        F.lit(True).alias("saved"),
        F.bool_or(F.length("lyric") > 100).alias("lyric"),
        F.bool_or(F.col("track_id").isNotNull() & (F.col("track_id") != "")).alias("track"),
        F.bool_or(in_unit("valence") & in_unit("energy")).alias("labels"),
    )
    vectors = fused_vectors(_vectors(spark, tables_dir)).select("video_id", F.lit(True).alias("vectors"))
    dataset = affect_dataset(work, _vectors(spark, tables_dir)).select("video_id", F.lit(True).alias("dataset"))
    flags = songs.join(per_video, "video_id", "left").join(vectors, "video_id", "left").join(dataset, "video_id", "left")
    steps = ["saved", "lyric", "track", "labels", "vectors", "dataset"]
    reached, counts = F.lit(True), [F.count("*").alias("catalog")]
    for step in steps:
        reached = reached & F.coalesce(F.col(step), F.lit(False))
        counts.append(F.count_if(reached).alias(step))
    totals = flags.agg(*counts)
    pairs = ", ".join(f"'{c}', {c}" for c in ["catalog", *steps])
    return totals.select(F.expr(f"stack({len(steps) + 1}, {pairs}) as (stage, songs)"))
