"""Consolidated work rows, the published dataset, curation of a folder and text manifests, on small made-up
tables."""

import datetime
import os

import pytest

from tables import T0, media, write_tables
from trackprep.plans import catalog, ingest, publish
from trackprep.sources.files import read_csv

LONG = "la " * 60
FEATURES = (0.5, 0.6, 0.7, 120.0, 0.1)


def work(video_id, day, clean=None, uploader=None, lyric=None, track=None, features=(None,) * 5):
    saved = T0 + datetime.timedelta(days=day)
    return (video_id, f"raw {day}", clean, uploader, lyric, track, track and f"name {track}", None, *features, saved)


WORK = [
    work("a", 1, "Old", "Up", LONG, "t1", FEATURES),
    work("a", 2, "", None, "", "t2"),
    work("a", 3, "New", "", None, ""),
    work("b", 1, None, None, "short", "t3"),
    work("b", 2, None, None, None, "t4"),
    work("c", 1),
    work("c", 1),
    work("other", 1, "Elsewhere", None, LONG),
]


def subtitles(text):
    return f"WEBVTT\n\n00:00.000 --> 00:02.000\n{text}\n".encode()


SUNG = " ".join(f"từ{n}" for n in range(60))
FILES = [
    media("a.info.json", b'{"title": "Song A", "uploader": "U", "view_count": 5, "duration": 200, "tags": ["x", "y"]}'),
    media("a.mp3", b"sound"),
    media("b.info.json", b'{"title": "Song B", "view_count": 9}'),
    media("b.vi.vtt", subtitles(SUNG)),
    media("b.mp3", b"sound"),
    media("c.info.json", b'{"view_count": null}'),
    media("c.mp3", b""),
    media("d.mp3", b"no metadata"),
    media("e.info.json", b'{"title": "Karaoke"}'),
    media("e.mp3", b"sound"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    lines = [(n, "accepted", line) for n, line in enumerate(["a.mp3", "b.mp3\r", " ", "a.mp3", "c.mp3", "gone.mp3"])]
    scores = [(name, T0, {"vi": 0.9, "en": 0.1}) for name in "abce"] + [("d", T0, None)]
    rows = {"title_snapshot": WORK, "media_files": FILES, "manifest_lines": lines, "lang_scores": scores}
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")), rows)


def test_consolidate(spark, tables, out_dir):
    merged = publish.consolidate_work_table(spark, tables, out_dir)
    found = {row["video_id"]: row for row in merged.collect()}
    assert len(found) == merged.count() == 4
    a = found["a"]
    assert (a["raw_title"], a["clean_title"], a["uploader"], a["lyric"]) == ("raw 3", "New", "Up", LONG)
    assert (a["track_id"], a["track_name"], a["valence"], a["tempo"]) == ("t1", "name t1", 0.5, 120.0)
    assert (found["b"]["track_id"], found["b"]["lyric"]) == ("t4", "short")
    assert found["c"]["track_id"] is None
    assert sorted(publish.consolidate(merged).collect()) == sorted(merged.collect())


def test_publish(spark, tables, out_dir):
    found = {row["Video_ID"]: row for row in publish.publish_song_dataset(spark, tables, out_dir).collect()}
    assert sorted(found) == ["a", "b", "c", "gone"]
    a, b = found["a"], found["b"]
    assert (a["Title"], a["Clean_Title"], a["Tags"], a["Views"]) == ("Song A", "New", "x, y", 5)
    assert (a["Lyric"], a["lyric_source"], a["track_id"], a["energy"]) == (LONG, "search", "t1", 0.6)
    assert (b["Lyric"], b["lyric_source"], b["track_id"], b["valence"]) == (SUNG, "subtitle", "t4", None)
    assert (found["gone"]["Title"], found["gone"]["Lyric"], found["gone"]["lyric_source"]) == ("Unknown", None, None)
    with open(next(f"{out_dir}/dataset_csv/{n}" for n in os.listdir(f"{out_dir}/dataset_csv") if n.endswith(".csv")), "rb") as file:
        assert file.read(3) == b"\xef\xbb\xbf"


def test_curate_folder(spark, tables, out_dir):
    rows = catalog.curate_download_folder(spark, tables, out_dir, size=2).orderBy("rank").collect()
    found = [(row["rank"], row["file_name"], row["Views"], row["Is_Noisy_Lyric"], row["chunk"]) for row in rows]
    assert found == [(1, "b.mp3", 9, False, 1), (2, "a.mp3", 5, True, 1), (3, "c.mp3", None, True, 2)]
    assert [row["value"] for row in spark.read.text(f"{out_dir}/accepted").collect()] == ["b.mp3", "a.mp3", "c.mp3"]
    refetch = read_csv(spark, f"{out_dir}/refetch_csv", "rank BIGINT, Video_ID STRING, Title STRING, Uploader STRING")
    assert sorted(row["Video_ID"] for row in refetch.collect()) == ["a", "c"]
    assert {name for name in os.listdir(f"{out_dir}/chunks") if "=" in name} == {"chunk=1", "chunk=2"}


@pytest.mark.parametrize("n_files", [1, 2, 7])
def test_manifest_lines_keep_their_numbers(spark, tmp_path, n_files):
    text = "https://x/watch?v=one\r\n\r\n two \n\rthree\r\n   \nhttps://x/watch?v=one\n" + "line\n" * 50 + "last"
    lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    folder = tmp_path / "links"
    folder.mkdir()
    cuts = text.splitlines(keepends=True)
    for n in range(n_files):
        part = cuts[n * len(cuts) // n_files : (n + 1) * len(cuts) // n_files]
        (folder / f"part-{n:05d}.txt").write_bytes("".join(part).encode())
    (folder / "part-00003b.txt").write_bytes(b"")
    (folder / "_SUCCESS").write_bytes(b"")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64b")
    try:
        found = ingest.read_manifest_files(spark, {"links": str(folder)}, str(tmp_path / "out")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [(n, line.strip(), line.strip().rsplit("v=", 1)[-1]) for n, line in enumerate(lines, 1) if line.strip()]
    assert sorted((row["line_no"], row["line"], row["video_id"]) for row in found) == want
