"""The download folder: metadata JSON, subtitles, catalogue rows, grading and chunks.

Every file content here is made up for the tests, including the deliberately corrupted JSON
and the invalid UTF-8 bytes.
"""

from pyspark.sql import functions as F

from tables import T0, media, write_tables
from trackprep.functions import presets
from trackprep.operators.ranking import chunk_of, row_in_chunk, with_row_number
from trackprep.plans import catalog as C
from trackprep.plans import media as M

VTT = """WEBVTT
Kind: captions
Language: vi

00:00:01.000 --> 00:00:02.000
<c.red>mưa rơi</c>

00:00:02.000 --> 00:00:03.000
mưa rơi

3
00:00:03.000 --> 00:00:04.000
anh &amp; em
mưa rơi
"""


def folder(spark, tmp_path, files, manifest=(), scores=()):
    return write_tables(
        spark,
        str(tmp_path / "tables"),
        {
            "media_files": [media(n, c) for n, c in files],
            "manifest_lines": [(i, kind, line) for i, (kind, line) in enumerate(manifest)],
            "lang_scores": [(v, T0, p) for v, p in scores],
        },
    )


def test_subtitles(spark, tmp_path):
    d = folder(spark, tmp_path, [
        ("a.vi.vtt", VTT.encode()),
        ("b.vi.vtt", b"WEBVTT\n\n"),
        ("c.vi.vtt", b""),
        ("d.vi.vtt", b"WEBVTT\n\n1\n\xff\xfe bad\n"),
        ("e.vi.vtt", "x\r\ny\r\ny\rx\n<b> </b>\n".encode()),
    ])
    got = {r.video_id: (r.read_ok, r.lyrics) for r in M.subtitles_to_lyrics(spark, d).collect()}
    assert got == {
        "a": (True, "mưa rơi | 3 | anh &amp; em | mưa rơi"),
        "b": (True, ""),
        "c": (True, ""),
        "d": (False, None),
        "e": (True, "x | y | x |  "),
    }


def test_metadata_parsing(spark, tmp_path):
    d = folder(spark, tmp_path, [
        ("_a.info.json", b'{"title": "T", "uploader": "U", "view_count": 7, "duration": 250, "tags": ["x", null]}'),
        ("-b.info.json", b'{"title": null, "duration": 212.5, "view_count": 1.5}'),
        ("c.info.json", b"{}"),
        ("d.info.json", b'{"title": "tr'),
        ("e.info.json", b""),
        ("f.info.json", b"[1, 2]"),
        ("g.info.json", b'{"title": 5}'),
    ])
    rows = {r.video_id: r for r in M.parse_media_metadata(spark, d).collect()}
    assert set(rows) == {"_a", "-b", "c", "d", "e", "f", "g"}
    a = rows["_a"]
    assert (a.parse_ok, a.keys, a.title, a.uploader, a.view_count, a.duration, a.tags) == (
        True, ["title", "uploader", "view_count", "duration", "tags"], "T", "U", 7, 250.0, ["x", None])
    b = rows["-b"]
    assert (b.parse_ok, b.title, b.duration, b.view_count) == (True, None, 212.5, None)
    assert rows["c"].parse_ok and rows["c"].keys == []
    assert [rows[k].parse_ok for k in "defg"] == [False, False, False, True]
    assert rows["g"].title is None


def test_music_gate(spark, tmp_path):
    d = folder(
        spark,
        tmp_path,
        [
            ("a.mp3", b"1"), ("b.mp3", b"2"), ("c.mp3", b"3"), ("d.mp3", b"4"), ("e.mp3", b""), ("f.mp3", b"6"),
            ("b.info.json", b"not json"), ("c.info.json", b"{}"), ("d.info.json", b'{"title": null}'),
            ("e.info.json", b'{"title": "Song"}'), ("f.info.json", b'{"title": "Song (Dance Practice)"}'),
        ],
        scores=[("c", {"vi": 0.3, "en": 0.2}), ("e", {"vi": 0.4, "en": 0.5}), ("e", {"vi": 0.4, "en": 0.5})],
    )
    kept = M.select_music_audio(spark, d, out_dir=str(tmp_path / "o")).collect()
    assert [(r.video_id, r.file_name) for r in kept] == [("c", "c.mp3")]
    assert [r.value for r in spark.read.text(str(tmp_path / "o" / "accepted")).collect()] == ["c.mp3"]
    d2 = folder(spark, tmp_path / "2", [("e.mp3", b""), ("e.info.json", b'{"title": "Song"}')], scores=[("e", {"vi": 0.6})])
    audio = M.export_selected_audio(spark, d2, out_dir=str(tmp_path / "o3")).collect()
    assert [(r.video_id, bytes(r.content)) for r in audio] == [("e", b"")]


def test_catalog_defaults_and_order(spark, tmp_path):
    d = folder(
        spark,
        tmp_path,
        [
            ("j.info.json", b'{"title": null, "view_count": 7, "tags": null}'),
            ("k.info.json", b'{"title": "K", "uploader": "U", "view_count": 9, "duration": 200, "tags": ["a", "b"]}'),
            ("k.vi.vtt", VTT.encode()),
            ("m.info.json", b'{"title": "M", "view_count": null}'),
            ("m.vi.vtt", b"\xff bad"),
        ],
        manifest=[("accepted", "n.mp3"), ("accepted", " k.mp3\r"), ("accepted", "  "), ("accepted", "j.mp3"),
                  ("accepted", "m.mp3"), ("accepted", "k.mp3"), ("links", "https://x/watch?v=q")],
    )
    rows = C.build_song_catalog(spark, d, out_dir=str(tmp_path / "o")).orderBy("rank").collect()
    assert [(r.rank, r.Video_ID) for r in rows] == [(1, "k"), (2, "k"), (3, "j"), (4, "n"), (5, "m")]
    n = rows[3]
    assert (n.Title, n.Uploader, n.Duration_Sec, n.Views, n.Tags, n.Lyrics, n.Emotion_Label) == (
        "Unknown", "Unknown", 0.0, 0, "", presets.NO_SUBTITLES, "")
    j = rows[2]
    assert (j.Title, j.Uploader, j.Views, j.Tags, j.Duration_Sec) == (None, "Unknown", 7, "", 0.0)
    assert rows[0].Tags == "a, b" and rows[0].Lyrics == "mưa rơi | 3 | anh &amp; em | mưa rơi"
    assert rows[4].Lyrics == presets.UNREADABLE_SUBTITLES and rows[4].Views is None


def test_empty_manifest_gives_empty_catalog(spark, tmp_path):
    d = folder(spark, tmp_path, [("a.mp3", b"1")], manifest=[("links", "https://x/watch?v=a")])
    assert C.build_song_catalog(spark, d, out_dir=str(tmp_path / "o")).count() == 0
    assert C.lyric_quality_report(spark, d).collect()[0].asDict() == {"total": 0, "good": 0, "noisy": 0}


def test_grading(spark):
    fifty = " ".join(["lời"] * 50)
    cases = [
        (" ".join(["lời"] * 49), True),
        (fifty, False),
        (fifty + " ♪♪♪", False),
        (fifty + " ♪♪♪♪", True),
        (fifty + " [Âm Nhạc]", True),
        (presets.NO_SUBTITLES, True),
        ("   ", True),
        (None, True),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "rank BIGINT, Lyrics STRING")
    got = [r.Is_Noisy_Lyric for r in C.grade_lyrics(df).orderBy("rank").collect()]
    assert got == [noisy for _, noisy in cases]


def test_global_row_numbers_and_chunks(spark):
    for n in (0, 500, 1001):
        df = spark.range(n).repartition(7).withColumn("k", F.col("id") * 3 % 1001)
        ranked = with_row_number(df, ["k", "id"], "rank")
        rows = ranked.select("rank", "k", "id", chunk_of("rank", 500).alias("c"), row_in_chunk("rank", 500).alias("r")).collect()
        assert sorted(r.rank for r in rows) == list(range(1, n + 1))
        by_rank = sorted(rows, key=lambda r: r.rank)
        assert [(r.k, r.id) for r in by_rank] == sorted((r.k, r.id) for r in rows)
        sizes = {}
        for r in rows:
            sizes[r.c] = sizes.get(r.c, 0) + 1
        assert sizes == ({} if n == 0 else {1: 500} if n == 500 else {1: 500, 2: 500, 3: 1})
