"""Work-table stages: titles from replies, track matches, features and the resume merge.

The service replies here are made up for the tests, including the malformed ones.
"""

import datetime

from tables import T0, write_tables
from trackprep.plans import enrich as E
from trackprep.plans.services import merge_features
from trackprep.sources.tables import SCHEMAS

T1 = T0 + datetime.timedelta(hours=1)
SCHEMA = SCHEMAS["title_snapshot"]


def work_row(vid, track=None, valence=None, clean="c", raw="r", uploader="u", lyric=None):
    return (vid, raw, clean, uploader, lyric, track, None, None, valence, None, None, None, None, T0)


def feature_reply(ids, elements, at=T0, status=200):
    import json
    return (",".join(ids), "audio_features", at, status, json.dumps({"audio_features": elements}))


def test_features_fill_every_pending_row(spark, tmp_path):
    work = [work_row("a", "t1"), work_row("b", "t1"), work_row("c", "t2", 0.5), work_row("d", ""), work_row("e", "t3")]
    replies = [
        feature_reply(["t1", "t2"], [{"id": "t1", "valence": 0.1, "energy": 0.2}, None, {"id": None, "valence": 9}], T0),
        feature_reply(["t1"], [{"id": "t1", "valence": 0.3, "energy": 0.4}], T1),
        feature_reply(["t3"], [{"id": "t3", "valence": 0.9}], T1, status=500),
    ]
    d = write_tables(spark, str(tmp_path / "t"), {"title_snapshot": work, "api_replies": replies})
    rows = {r.video_id: (r.valence, r.energy) for r in E.attach_audio_features(spark, d, out_dir=str(tmp_path / "o")).collect()}
    assert rows == {"a": (0.3, 0.4), "b": (0.3, 0.4), "c": (0.5, None), "d": (None, None), "e": (None, None)}


def test_track_lookup_uses_latest_reply(spark, tmp_path):
    import json
    hit = {"tracks": {"items": [{"id": "T", "name": "N", "artists": [{"name": "A"}, {"name": "B"}]}]}}
    none = {"tracks": {"items": []}}
    null_artist = {"tracks": {"items": [{"id": "U", "name": "M", "artists": [{"name": None}]}]}}
    work = [work_row("a", clean="Song", uploader="X Official"), work_row("b", clean="Old", uploader="Y"),
            work_row("c", clean="Null", uploader="Z"), work_row("d", track="keep", clean="Song", uploader="X")]
    replies = [
        ("Song X", "track_search", T0, 200, json.dumps(hit)),
        ("Old Y", "track_search", T0, 200, json.dumps(hit)),
        ("Old Y", "track_search", T1, 200, json.dumps(none)),
        ("Null Z", "track_search", T0, 200, json.dumps(null_artist)),
        ("Null Z", "track_search", T1, 503, "{}"),
    ]
    d = write_tables(spark, str(tmp_path / "t"), {"title_snapshot": work, "api_replies": replies})
    got = {r.video_id: (r.query, r.track_id, r.track_name, r.track_artists)
           for r in E.lookup_track_info(spark, d, out_dir=str(tmp_path / "o")).collect()}
    assert got == {"a": ("Song X", "T", "N", "A, B"), "b": ("Old Y", None, None, None), "c": ("Null Z", "U", "M", "")}


def test_merge_keeps_saved_rows_and_is_idempotent(spark):
    saved = spark.createDataFrame([work_row("a", "t", 0.1), work_row("a", None)], SCHEMA)
    titles = spark.createDataFrame([("a", "R", "C", "U"), ("n", "R2", "C2", "U2")], "Video_ID STRING, Raw_Title STRING, Clean_Title STRING, Uploader STRING")
    once = E.merge_new_titles(saved, titles)
    rows = sorted(((r.video_id, r.clean_title, r.track_id or "") for r in once.collect()))
    assert rows == [("a", "c", ""), ("a", "c", "t"), ("n", "C2", "")]
    twice = E.merge_new_titles(once, titles)
    assert twice.count() == once.count()


def test_feature_merge_only_on_success(spark):
    work = spark.createDataFrame([work_row("a", "t1"), work_row("b", "t2"), work_row("c", "t3", 0.7)], SCHEMA)
    results = spark.createDataFrame(
        [("t1", "ok", 0.1, 0.2, 0.3, 100.0, 0.4), ("t2", "failed", None, None, None, None, None), ("t3", "ok", 0.9, 0.9, 0.9, 9.0, 0.9)],
        "track_id STRING, status STRING, valence DOUBLE, energy DOUBLE, danceability DOUBLE, tempo DOUBLE, acousticness DOUBLE",
    )
    got = {r.video_id: r.valence for r in merge_features(work, results).collect()}
    assert got == {"a": 0.1, "b": None, "c": 0.7}


def test_request_batches(spark, tmp_path):
    work = [work_row(f"v{i}", f"t{i % 12}") for i in range(30)] + [work_row("x", "t0", 0.5), work_row("y", "")]
    d = write_tables(spark, str(tmp_path / "t"), {"title_snapshot": work})
    rows = E.audio_feature_request_batches(spark, d).collect()
    ids = [i for r in rows for i in r.request_key.split(",")]
    assert sorted(ids) == sorted(f"t{i}" for i in range(12))
    assert sorted(r.n_ids for r in rows) == [2, 5, 5]


def test_first_only_fills_one_row_per_track(spark, tmp_path):
    work = [work_row("a", "t1"), work_row("b", "t1")]
    replies = [feature_reply(["t1"], [{"id": "t1", "valence": 0.3, "energy": 0.4}], T0)]
    d = write_tables(spark, str(tmp_path / "t"), {"title_snapshot": work, "api_replies": replies})
    from trackprep.sources.tables import read_table

    rows = E.attach_features(read_table(spark, d, "title_snapshot"), read_table(spark, d, "api_replies"), first_only=True)
    assert {r.video_id: r.valence for r in rows.collect()} == {"a": 0.3, "b": None}


def test_retry_failed_titles(spark):
    saved = spark.createDataFrame([work_row("a", clean=""), work_row("b", clean="Done")], SCHEMA)
    titles = spark.createDataFrame([("a", "R", "Fixed", "U"), ("b", "R", "Other", "U")],
                                   "Video_ID STRING, Raw_Title STRING, Clean_Title STRING, Uploader STRING")
    kept = {r.video_id: r.clean_title for r in E.merge_new_titles(saved, titles).collect()}
    retried = {r.video_id: r.clean_title for r in E.merge_new_titles(saved, titles, retry_failed=True).collect()}
    assert kept == {"a": "", "b": "Done"} and retried == {"a": "Fixed", "b": "Done"}
