"""Ingesting a download folder and reading manifests written by the jobs.

Files written by hand here are made up for the tests.
"""

import os

from trackprep.plans import discovery
from trackprep.plans.ingest import ingest_download_folder, read_manifest
from trackprep.sources.tables import read_table


def test_folder_ingest_keeps_hidden_and_empty_files(spark, tmp_path):
    folder = tmp_path / "downloads"
    folder.mkdir()
    files = {"_a.mp3": b"ID3x", "-b.info.json": b'{"title": "T"}', "c.vi.vtt": b"", ".d.webm.part": b"zz"}
    for name, data in files.items():
        (folder / name).write_bytes(data)
    table = ingest_download_folder(spark, str(folder), str(tmp_path / "media_files"))
    got = {r.file_name: (r.size_bytes, bytes(r.content)) for r in table.collect()}
    assert got == {n: (len(d), d) for n, d in files.items()}


def test_folder_round_trip_of_stored_media(spark, data_root, tmp_path):
    rows = read_table(spark, os.path.join(data_root, "sf0.001"), "media_files").collect()
    folder = tmp_path / "downloads"
    folder.mkdir()
    for r in rows:
        (folder / r.file_name).write_bytes(bytes(r.content))
    table = ingest_download_folder(spark, str(folder), str(tmp_path / "media_files"))
    assert sorted((r.file_name, bytes(r.content)) for r in table.collect()) == sorted(
        (r.file_name, bytes(r.content)) for r in rows)


def test_link_manifest_reads_back_in_order(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    links = discovery.build_link_list(spark, sf001, out_dir=out)
    expected = [r.url for r in links.orderBy("source_rank", "pos").collect()]
    lines = read_manifest(spark, os.path.join(out, "links"), "links").orderBy("line_no").collect()
    assert [r.line for r in lines] == expected
    assert [r.line_no for r in lines] == list(range(len(expected)))


def test_manifest_line_breaks(spark, tmp_path):
    folder = tmp_path / "m"
    folder.mkdir()
    (folder / "_part-0").write_bytes(b"a\r\nb\rc\n")
    (folder / "part-1").write_bytes(b"")
    (folder / "part-2").write_bytes(b"\nd")
    got = [(r.line_no, r.line) for r in read_manifest(spark, str(folder), "links").orderBy("line_no").collect()]
    assert got == [(0, "a"), (1, "b"), (2, "c"), (3, ""), (4, "d")]


def test_jobs_read_the_partitioned_ingest_and_prune_audio(spark, data_root, tmp_path):
    import shutil

    from trackprep.plans import catalog, media

    source = os.path.join(data_root, "sf0.001")
    rows = read_table(spark, source, "media_files").collect()
    folder = tmp_path / "downloads"
    folder.mkdir()
    for r in rows:
        (folder / r.file_name).write_bytes(bytes(r.content))
    tables = tmp_path / "tables"
    tables.mkdir()
    shutil.copy(os.path.join(source, "manifest_lines.parquet"), tables / "manifest_lines.parquet")
    ingest_download_folder(spark, str(folder), str(tables / "media_files.parquet"))
    got = catalog.build_song_catalog(spark, str(tables), write=False).collect()
    expected = catalog.build_song_catalog(spark, source, write=False).collect()
    assert got == expected
    plan = media.parse_media_metadata(spark, str(tables))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(kind" in plan and "(kind#" in plan and "= metadata)" in plan
