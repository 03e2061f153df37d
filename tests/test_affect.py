"""Labels, vectors, the least-squares fit and its metrics."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackprep.plans import affect as A
from trackprep.sources.tables import SCHEMAS


def test_metric_examples(spark):
    one = spark.createDataFrame([("train", 0.72, 0.5, 0.68, 0.5)], "split STRING, valence_spotify DOUBLE, energy_spotify DOUBLE, valence_pred DOUBLE, arousal_pred DOUBLE")
    r = A.regression_metrics(one).filter("target = 'valence'").first()
    assert r.n == 1 and r.mse == pytest.approx(0.0016) and r.rmse == pytest.approx(0.04)
    assert r.r2 is None and r.pearson is None
    three = spark.createDataFrame(
        [("test", y, y, y + 0.1, y + 0.1) for y in (0.2, 0.4, 0.6)],
        "split STRING, valence_spotify DOUBLE, energy_spotify DOUBLE, valence_pred DOUBLE, arousal_pred DOUBLE",
    )
    r = A.regression_metrics(three).filter("target = 'arousal'").first()
    assert (r.mse, r.r2, r.pearson) == (pytest.approx(0.01), pytest.approx(0.625), pytest.approx(1.0))


def lstsq_predictions(rows, target):
    train = [r for r in rows if r.split == "train"]
    x = np.array([[1.0] + list(r.features) for r in train])
    beta = np.linalg.lstsq(x, np.array([getattr(r, target) for r in train]), rcond=None)[0]
    return {r.video_id: float(np.dot([1.0] + list(r.features), beta)) for r in rows}


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_fit_matches_least_squares(spark, data_root, sf, tmp_path):
    d = f"{data_root}/{sf}"
    preds = {r.video_id: r for r in A.train_affect_regression(spark, d, out_dir=str(tmp_path / "o")).collect()}
    data = A.affect_dataset(A._snapshot(spark, d), A._vectors(spark, d)).collect()
    assert set(preds) == {r.video_id for r in data}
    for target, col in (("valence_spotify", "valence_pred"), ("energy_spotify", "arousal_pred")):
        ref = lstsq_predictions(data, target)
        worst = max(abs(getattr(preds[v], col) - ref[v]) for v in ref)
        assert worst < 1e-6
    model = spark.read.parquet(str(tmp_path / "o" / "model")).collect()
    assert sorted(r.target for r in model) == ["energy_spotify", "valence_spotify"]


def test_split_is_stable_and_shared_by_track(spark, sf001, tmp_path):
    a = A.build_affect_dataset(spark, sf001, out_dir=str(tmp_path / "a")).select("video_id", "track_id", "split").collect()
    b = A.build_affect_dataset(spark, sf001, out_dir=str(tmp_path / "b")).select("video_id", "split").collect()
    assert {r.video_id: r.split for r in a} == {r.video_id: r.split for r in b}
    by_track = {}
    for r in a:
        if r.track_id is not None:
            by_track.setdefault(r.track_id, set()).add(r.split)
    assert all(len(s) == 1 for s in by_track.values())
    for name in ("train", "valid", "test"):
        assert spark.read.parquet(str(tmp_path / "a" / name)).filter(F.col("split") != name).count() == 0


def test_unlabelled_excludes_dataset(spark, sf001):
    data = {r.video_id for r in A.affect_dataset(A._snapshot(spark, sf001), A._vectors(spark, sf001)).collect()}
    scored = {r.video_id for r in A.predict_affect_unlabelled(spark, sf001).collect()}
    assert scored and not (scored & data)


def test_training_coverage_is_a_funnel(spark, sf001):
    from trackprep.plans import catalog

    rows = {r.stage: r.songs for r in A.training_coverage_report(spark, sf001).collect()}
    order = ["catalog", "saved", "lyric", "track", "labels", "vectors", "dataset"]
    assert list(rows) == order
    counts = [rows[s] for s in order]
    assert counts == sorted(counts, reverse=True)
    songs = catalog.build_song_catalog(spark, sf001, write=False).select("Video_ID").distinct().count()
    assert rows["catalog"] == songs
    dataset = {r.video_id for r in A.affect_dataset(A._snapshot(spark, sf001), A._vectors(spark, sf001)).collect()}
    assert rows["dataset"] <= len(dataset)


def test_fused_vectors_of_odd_rows(spark):
    def row(video, encoder, hour, vector):
        return (video, encoder, datetime.datetime(2026, 1, 5, hour), vector)

    one, two, short, gap = [1.0] * 32, [2.0] * 32, [1.0] * 31, [None] + [1.0] * 31
    rows = [
        row("re-encoded", "audio", 2, two), row("re-encoded", "audio", 1, one), row("re-encoded", "text", 1, one),
        row("stored twice", "audio", 1, one), row("stored twice", "audio", 1, one), row("stored twice", "text", 1, two),
        row("latest is short", "audio", 1, one), row("latest is short", "audio", 2, short), row("latest is short", "text", 1, one),
        row("latest is null", "audio", 1, one), row("latest is null", "text", 1, one), row("latest is null", "text", 2, None),
        row("null inside", "audio", 1, gap), row("null inside", "text", 1, one),
        row("no text", "audio", 1, one), row("no text", "other", 1, one), row("no text", None, 1, one),
        row(None, "audio", 1, one), row(None, "text", 1, one),
        row("", "audio", 1, one), row("", "text", 1, one),
    ]
    fused = A.fused_vectors(spark.createDataFrame(rows, SCHEMAS["song_vectors"])).collect()
    assert sorted(map(tuple, fused)) == [("", one + one), ("re-encoded", two + one), ("stored twice", one + two)]
    assert A.fused_vectors(spark.createDataFrame([], SCHEMAS["song_vectors"])).isEmpty()
