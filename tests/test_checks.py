"""Checks of downloads and track matches, words and labels, and cross-validation, on small made-up tables."""

import datetime
import unicodedata

import numpy as np
import pytest

from tables import T0, media, write_tables
from trackprep.plans import matching, texts, validation
from trackprep.plans import media as downloads


def work(video_id, title, track=None, valence=None, energy=None, lyric=None, day=0):
    saved = T0 + datetime.timedelta(days=day)
    return (video_id, title, None, None, lyric, track, None, None, valence, energy, None, None, None, saved)


def test_broken_downloads(spark, tmp_path):
    files = [
        media("a.mp3", b"sound"), media("a.info.json", b"{}"), media("a.vi.vtt", b"\xff"),
        media("b.mp3", b""), media("b.info.json", b'{"title": "B"}'), media("b.en.vtt", b"WEBVTT"),
        media("c.webm.part", b"x"), media("c.INFO.json", b"no"), media("d.info.json", b'{"title": '),
        media("a.webm.part", b""), media("e.mp3.info.json", b"[1]"), media("plain", b""),
    ]
    folder = write_tables(spark, str(tmp_path / "tables"), {"media_files": files})
    rows = downloads.find_broken_downloads(spark, folder, str(tmp_path / "out")).collect()
    assert {(r.file_name, r.video_id, r.fault, r.counts_as_done) for r in rows} == {
        ("a.info.json", "a", "bad_metadata", True), ("a.vi.vtt", "a", "bad_subtitles", True), ("b.mp3", "b", "empty", True),
        ("c.webm.part", "c", "partial", False), ("d.info.json", "d", "bad_metadata", False),
        ("a.webm.part", "a", "partial", True), ("e.mp3.info.json", "e", "bad_metadata", False), ("plain", "plain", "empty", False),
    }
    links = [r.value.split("v=")[1] for r in spark.read.text(str(tmp_path / "out" / "links")).collect()]
    assert sorted(links) == ["a", "b", "c", "d", "e"]


def test_track_matches(spark, tmp_path):
    name = "Đêm Trăng Sáng"
    rows = [
        work("a", unicodedata.normalize("NFD", "ĐÊM trăng (Official)"), "t1"), work("a", "nothing", "t1", day=1),
        work("b", "đêm trăng sáng", "t1"), work("b", "đêm trăng sáng", "t1"), work("b", "x", "gone"), work("c", "x", ""),
        work("c", "x"), work("d", "x", "t2"),
    ]
    tracks = [("t1", name, [("A",)], None, 1, 180_500), ("t2", "(live)", [], None, 1, 1000)]
    files = [media("a.info.json", b'{"duration": 200}'), media("b.info.json", b'{"title": "no duration"}')]
    folder = write_tables(spark, str(tmp_path), {"title_snapshot": rows, "tracks": tracks, "media_files": files})
    found = {tuple(r)[:2]: tuple(r)[2:] for r in matching.check_track_matches(spark, folder).collect()}
    assert found == {
        ("a", "t1"): (True, 2, pytest.approx(2 / 3), 19.5), ("b", "t1"): (True, 2, 1.0, None),
        ("b", "gone"): (False, 1, None, None), ("d", "t2"): (True, 1, None, None),
    }


def test_word_affect(spark, tmp_path):
    rows = [
        work("a", "x", "t1", 0.2, 0.4, "[Chorus] out\nYêu em, em"), work("a", "x", "t1", 0.2, 0.4, "[Chorus] out\nYêu em, em"),
        work("b", "x", "t1", 0.4, 0.6, None), work("b", "x", "t1", None, 0.1, unicodedata.normalize("NFD", "YÊU mãi")),
        work("c", "x", "t2", 1.0, 1.0, "em2em"), work("d", "x", "t3", 1.5, 1.0, "unlabelled"), work("e", "x", "", 0.5, 0.5, "none"),
    ]
    folder = write_tables(spark, str(tmp_path), {"title_snapshot": rows})
    found = {r.word: tuple(r)[1:] for r in texts.lyric_word_affect(spark, folder).collect()}
    one = (1, pytest.approx(0.3), pytest.approx(0.5))
    assert found == {"yêu": one, "mãi": one, "em": (2, pytest.approx(0.65), pytest.approx(0.75))}


def test_cross_validation(spark, tmp_path):
    random = np.random.default_rng(5)
    rows, vectors = [], []
    for n in range(60):
        track = f"t{n // 3}" if n < 30 else None
        title = "One and the same song" if n in (0, 40, 41) else f"Song number {n}"
        rows.append(work(f"v{n}", title, track, *random.random(2).tolist()))
        vectors += [(f"v{n}", encoder, T0, random.random(32).tolist()) for encoder in ("audio", "text")]
    folder = write_tables(spark, str(tmp_path / "tables"), {"title_snapshot": rows, "song_vectors": vectors})
    found = validation.cross_validate_affect_model(spark, folder, str(tmp_path / "out"))
    folds = {r.video_id: r for r in found.collect()}
    assert len(folds) == 60
    assert len({folds[f"v{n}"].fold for n in (0, 1, 2, 40, 41)}) == 1
    assert all(folds[f"v{n}"].fold == folds[f"v{n // 3 * 3}"].fold for n in range(30))
    sizes = np.bincount([r.fold for r in folds.values()], minlength=5)
    assert sizes.max() - sizes.min() <= 5
    x = {f"v{n}": np.array([*vectors[2 * n][3], *vectors[2 * n + 1][3]], np.float32).astype(float) for n in range(60)}
    for fold in range(5):
        train = [r for r in folds.values() if r.fold != fold]
        a = np.array([[1.0, *x[r.video_id]] for r in train])
        y = np.array([[r.valence_spotify, r.energy_spotify] for r in train])
        beta = np.linalg.solve(a.T @ a + np.diag([0.0] + [1.0] * 64), a.T @ y)
        for r in folds.values():
            if r.fold == fold:
                assert [r.valence_pred, r.arousal_pred] == pytest.approx(list(np.array([1.0, *x[r.video_id]]) @ beta), abs=1e-8)
    assert spark.read.parquet(str(tmp_path / "out" / "metrics")).count() == 2
    alone = write_tables(spark, str(tmp_path / "alone"), {"title_snapshot": rows[:3], "song_vectors": vectors[:6]})
    assert {r.valence_pred for r in validation.cross_validate_affect_model(spark, alone).collect()} == {None}
