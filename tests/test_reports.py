"""Reports with stated error bounds, small examples, and jobs composed of other jobs.

The small clips and language scores here are made up for the tests.
"""

import os

import pytest

from tables import T0, write_tables
from trackprep.plans import audio, discovery, media, rounds
from trackprep.sources.tables import read_table


def test_clip_window_examples(spark, tmp_path):
    clips = [("a", 1, [float(i) for i in range(1, 101)]), ("b", 1, [float(i) for i in range(1, 62)]),
             ("c", 1, [float(i) for i in range(1, 61)]), ("d", 1, [float(i) for i in range(1, 11)]),
             ("e", 2, []), ("f", 1, None)]
    d = write_tables(spark, str(tmp_path / "t"), {"clip_samples": clips})
    got = {r.video_id: r.window for r in audio.clip_windows(spark, d).collect()}
    assert got["a"] == [float(i) for i in range(61, 91)]
    assert got["b"] == [61.0] + [0.0] * 29
    assert got["c"] == [float(i) for i in range(1, 31)]
    assert got["d"] == [float(i) for i in range(1, 11)] + [0.0] * 20
    assert got["e"] == [0.0] * 60 and "f" not in got


def test_top_language_ties_and_nulls(spark, tmp_path):
    scores = [("a", T0, {"vi": 0.3, "en": 0.2}), ("b", T0, {"vi": 0.4, "en": 0.5}), ("c", T0, None), ("d", T0, {})]
    d = write_tables(spark, str(tmp_path / "t"), {"lang_scores": scores})
    got = {r.video_id: (r.top_lang, r.passes) for r in audio.top_language_per_track(spark, d).collect()}
    assert got == {"a": ("vi", True), "b": ("en", False), "c": (None, False), "d": (None, False)}


def test_enrichment_round_resumes_from_saved_stages(spark, sf001, tmp_path):
    out = str(tmp_path / "round")
    first = sorted((tuple(r) for r in rounds.enrich_work_table(spark, sf001, out_dir=out).drop("saved_at").collect()), key=repr)
    again = sorted((tuple(r) for r in rounds.enrich_work_table(spark, sf001, out_dir=out).drop("saved_at").collect()), key=repr)
    assert first == again
    saved = read_table(spark, sf001, "title_snapshot").count()
    assert len(first) >= saved
    for stage in ("1_titles", "2_lyrics", "3_tracks", "4_features"):
        attempts = os.listdir(os.path.join(out, stage))
        assert len(attempts) == 1 and os.path.exists(os.path.join(out, stage, attempts[0], "_SUCCESS"))


def test_funnel_counts_match_the_jobs(spark, sf001, tmp_path):
    got = {r.stage: r.n for r in discovery.curation_funnel(spark, sf001).collect()}
    assert got["links_kept"] == discovery.build_link_list(spark, sf001, out_dir=str(tmp_path / "l")).count()
    assert got["audio_kept"] == media.select_music_audio(spark, sf001, out_dir=str(tmp_path / "a")).count()
    assert set(got) == {"links_kept", "known_ids", "known_keys", "links_added", "audio_scanned", "audio_kept", "rows_exported"}
