"""Jobs over tables that arrive in several files, in any order, or start from nothing."""

import datetime
import os

import pytest

from tables import write_tables
from trackprep.functions.text import video_id_from_url
from trackprep.plans import discovery
from trackprep.sources.tables import MOST_BATCHES, SCHEMAS
from trackprep.streaming import jobs

NEW = datetime.datetime(2026, 3, 30, 10, 5)
OLD = datetime.datetime(2026, 1, 6, 9, 30)  # much later than a month behind


def song(pos, title, fetched_at=NEW, video=None):
    return (0, "topic_search", "songs", pos, fetched_at, video or f"video{pos:06d}", title, 240.0, 5_000_000, "Singer")


@pytest.fixture
def folder(spark, tmp_path):
    def write(*files, **tables):
        write_tables(spark, str(tmp_path), {"manifest_lines": [], "media_files": [], **tables})
        for number, rows in enumerate(files):
            frame = spark.createDataFrame(rows, SCHEMAS["listing_entries"]).coalesce(1)
            frame.write.mode("append").parquet(str(tmp_path / "listing_entries.parquet"))
            for name in os.listdir(tmp_path / "listing_entries.parquet"):
                path = tmp_path / "listing_entries.parquet" / name
                if os.path.getmtime(path) > 1_750_000_000:
                    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))
        return str(tmp_path)

    return write


@pytest.mark.parametrize("turned", [False, True])
def test_late_rows_count_in_any_file_order(spark, folder, tmp_path, turned):
    files = [[song(1, "A song"), song(1, "A song")], [song(2, "Old song", OLD)], [song(1, "A song"), song(2, "Old song", OLD)]]
    tables = folder(*(files[::-1] if turned else files))
    unique = jobs.stream_dedupe_listing_entries(spark, tables, str(tmp_path / "d")).collect()
    assert sorted(row["pos"] for row in unique) == [1, 2]
    hours = jobs.stream_hourly_listing_counts(spark, tables, str(tmp_path / "h")).collect()
    assert sorted(row["entries"] for row in hours) == [2, 3]


def test_ingest_starts_from_nothing(spark, folder, tmp_path):
    tables = folder([song(1, "karaoke")], [song(2, "Một bài hát hay")])
    accepted = jobs.ingest_candidate_stream(spark, tables, str(tmp_path / "o")).collect()
    assert [row["pos"] for row in accepted] == [2]


def test_ingest_may_accept_nothing(spark, folder, tmp_path):
    assert jobs.ingest_candidate_stream(spark, folder([song(1, "karaoke")]), str(tmp_path / "o")).isEmpty()


def test_manifest_lists_each_video_once(spark, folder, tmp_path):
    tables, out = folder([song(n, f"Bài hát số {'abcdef'[n]}") for n in range(5)]), str(tmp_path / "o")
    for _ in range(2):
        discovery.supplement_link_list(spark, tables, out)
    listed = spark.read.text(f"{out}/links").select(video_id_from_url("value").alias("id"))
    assert listed.count() == listed.distinct().count() > 0


def test_many_files_make_few_batches(spark, folder, tmp_path):
    tables = folder(*([song(n, f"Bài hát số {'abcdefghi'[n]}")] for n in range(9)))
    accepted = jobs.ingest_candidate_stream(spark, tables, str(tmp_path / "o")).collect()
    assert sorted(row["pos"] for row in accepted) == [*range(9)]
    batches = [name for name in os.listdir(tmp_path / "o" / "accepted") if name.startswith("batch_id=")]
    assert 1 < len(batches) <= MOST_BATCHES


def test_repeats_in_many_files_are_compared_in_few_batches(spark, folder, tmp_path):
    tables = folder(*([song(1, "A song"), song(n, "A song")] for n in range(2, 11)))
    unique = jobs.stream_dedupe_listing_entries(spark, tables, str(tmp_path / "d")).collect()
    assert sorted(row["pos"] for row in unique) == [*range(1, 11)]
    batches = [name for name in os.listdir(tmp_path / "d" / "rows") if name.startswith("batch_id=")]
    assert 1 < len(batches) <= MOST_BATCHES


def test_large_days_are_compared_in_shares(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "ROWS_OF_A_SHARE", 5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [song(n, "A song") for n in range(60)]
        unique = jobs.stream_dedupe_listing_entries(spark, folder(rows + rows[:9], rows), str(tmp_path / "d")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(row["pos"] for row in unique) == [*range(60)]
    assert len([*(tmp_path / "d" / "rows" / "batch_id=0").glob("day=*/*.parquet")]) > 1
