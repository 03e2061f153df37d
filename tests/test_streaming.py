"""Streaming jobs: results equal the batch definitions, and reruns or replays add nothing."""

import datetime
import shutil

from pyspark.sql import functions as F

from trackprep.operators import curate
from trackprep.plans import discovery
from trackprep.sources.tables import MOST_BATCHES, SCHEMAS, read_table
from trackprep.streaming import jobs
from trackprep.streaming.sinks import KeyedTable


def test_dedupe_stream_equals_distinct_rows(spark, sf001, tmp_path):
    got = jobs.stream_dedupe_listing_entries(spark, sf001, out_dir=str(tmp_path / "o"))
    assert got.count() == read_table(spark, sf001, "listing_entries").distinct().count()
    assert got.distinct().count() == got.count()


def test_hourly_counts_equal_batch_counts(spark, sf001, tmp_path):
    rows = jobs.stream_hourly_listing_counts(spark, sf001, out_dir=str(tmp_path / "o")).collect()
    got = {(r.window_start, r.source_kind): (r.entries, r.null_ids) for r in rows}
    assert len(got) == len(rows)
    rerun = jobs.stream_hourly_listing_counts(spark, sf001, out_dir=str(tmp_path / "o")).collect()
    assert sorted(rows) == sorted(rerun)
    rows = read_table(spark, sf001, "listing_entries")
    no_id = F.col("video_id").isNull() | (F.col("video_id") == "")
    expected = rows.groupBy(F.date_trunc("hour", "fetched_at").alias("w"), "source_kind").agg(
        F.count("*").alias("n"), F.count_if(no_id).alias("z"))
    assert got == {(r.w, r.source_kind): (r.n, r.z) for r in expected.collect()}


def test_latest_replies_equal_batch_latest(spark, sf001, tmp_path):
    got = {(r.kind, r.request_key): r.requested_at for r in jobs.stream_latest_replies(spark, sf001, out_dir=str(tmp_path / "o")).collect()}
    ok = read_table(spark, sf001, "api_replies").filter("status = 200").groupBy("kind", "request_key").agg(F.max("requested_at").alias("t"))
    assert got == {(r.kind, r.request_key): r.t for r in ok.collect()}


def test_ingest_accepts_like_one_batch_and_replays_add_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "o")
    first = sorted(tuple(r) for r in jobs.ingest_candidate_stream(spark, sf001, out_dir=out).collect())
    rows = curate.drop_copies(read_table(spark, sf001, "listing_entries"))
    cands = discovery._supplement_candidates(rows, discovery.presets.SUPPLEMENT_WORDS)
    cands = cands.join(discovery.known_ids(spark, sf001), "video_id", "left_anti").join(
        discovery.known_keys(spark, sf001), "title_key", "left_anti")
    expected = sorted(tuple(r) for r in curate.greedy_two_key(cands).select("video_id", "title_key", "source_rank", "pos").collect())
    assert first == expected
    again = sorted(tuple(r) for r in jobs.ingest_candidate_stream(spark, sf001, out_dir=out).collect())
    assert again == first
    # Forget that batch 0 was committed, as after a crash before the commit: the replay rewrites it.
    shutil.rmtree(tmp_path / "o" / "checkpoint" / "commits")
    replayed = sorted(tuple(r) for r in jobs.ingest_candidate_stream(spark, sf001, out_dir=out).collect())
    assert replayed == first
    ids = [r[0] for r in first]
    keys = [r[1] for r in first]
    assert len(set(ids)) == len(ids) and len(set(keys)) == len(keys)


def test_ingest_laws_hold_over_several_batches(spark, sf001, tmp_path):
    import os
    import shutil

    from trackprep.functions import presets
    from trackprep.sources.tables import table_path

    tables = tmp_path / "tables"
    folder = tables / "listing_entries.parquet"
    rows = read_table(spark, sf001, "listing_entries")
    for i in range(3):
        part = rows.filter(F.pmod(F.col("pos"), F.lit(3)) == i)
        part.coalesce(1).write.parquet(str(tmp_path / f"p{i}"))
        os.makedirs(folder, exist_ok=True)
        src = next(p for p in os.listdir(tmp_path / f"p{i}") if p.endswith(".parquet"))
        shutil.copy(tmp_path / f"p{i}" / src, folder / f"part-{i}.parquet")
        os.utime(folder / f"part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    for name in ("manifest_lines", "media_files"):
        shutil.copy(table_path(sf001, name), table_path(str(tables), name))
    got = jobs.ingest_candidate_stream(spark, str(tables), out_dir=str(tmp_path / "o")).collect()
    assert len({p for p in os.listdir(tmp_path / "o" / "accepted") if p.startswith("batch_id=")}) == 3
    ids = [r.video_id for r in got]
    keys = [r.title_key for r in got]
    assert len(set(ids)) == len(ids) and len(set(keys)) == len(keys)
    start_ids = {r.video_id for r in discovery.known_ids(spark, sf001).collect()}
    start_keys = {r.title_key for r in discovery.known_keys(spark, sf001).collect()}
    assert not (set(ids) & start_ids) and not (set(keys) & start_keys)
    cands = discovery._supplement_candidates(curate.drop_copies(rows), presets.SUPPLEMENT_WORDS).collect()
    held_ids, held_keys = set(ids) | start_ids, set(keys) | start_keys
    accepted = set(zip(ids, keys))
    for c in cands:
        if (c.video_id, c.title_key) not in accepted:
            assert c.video_id in held_ids or c.title_key in held_keys


def test_keyed_table_keeps_one_row_per_key(spark, tmp_path):
    import os

    table = KeyedTable(spark, str(tmp_path / "t"), "name STRING, at INT, value STRING", ["name"], buckets=3)
    assert table.read().isEmpty()

    def merge(batch_id, *rows):
        table.merge(spark.createDataFrame(rows, table.schema), batch_id, F.struct("at", "value"))
        return {tuple(row) for row in table.read().collect()}

    merge(0, ("a", 1, "x"), ("b", 5, "x"), (None, 1, "n"))
    expected = {("a", 2, "y"), ("b", 5, "x"), ("c", 1, "z"), (None, 1, "n")}
    again = [("a", 2, "y"), ("b", 4, "late"), ("c", 1, "z"), ("c", 0, "w"), (None, None, None)]
    assert merge(1, *again) == expected
    assert merge(1, *again) == expected  # a replay
    for batch_id in range(2, 6):
        found = merge(batch_id, ("a", batch_id, "v"))
    assert found == expected - {("a", 2, "y")} | {("a", 5, "v")}
    stored = [name for bucket in os.listdir(tmp_path / "t") if "=" in bucket for name in os.listdir(tmp_path / "t" / bucket)]
    assert len([name for name in stored if name.startswith("version=")]) <= 6


def reply_files(spark, folder, n):
    """``n`` files with one made-up reply each, all for one request, and the time of the last."""
    for at in range(n):
        body = '{"choices": [{"message": {"content": "Song %d"}}]}' % at
        row = ("video", "title_clean", datetime.datetime(2026, 1, 1 + at), 200, body)
        spark.createDataFrame([row], SCHEMAS["api_replies"]).coalesce(1).write.mode("append").parquet(f"{folder}/api_replies.parquet")
    return datetime.datetime(2026, 1, n)


def merges(table):
    return {path.name for path in table.glob("bucket=*/version=*")}


def test_latest_replies_of_many_files_take_few_merges(spark, tmp_path):
    last = reply_files(spark, tmp_path, 9)
    rows = jobs.stream_latest_replies(spark, str(tmp_path), str(tmp_path / "o")).collect()
    assert [(row.request_key, row.requested_at) for row in rows] == [("video", last)]
    assert max(int(name.removeprefix("version=")) for name in merges(tmp_path / "o" / "latest")) < MOST_BATCHES


def test_titles_of_many_files_take_few_merges(spark, tmp_path):
    last = reply_files(spark, tmp_path, 9)
    rows = jobs.stream_title_upserts(spark, str(tmp_path), str(tmp_path / "o")).collect()
    assert [tuple(row) for row in rows] == [("video", "Song 8", last)]
    assert max(int(name.removeprefix("version=")) for name in merges(tmp_path / "o" / "titles")) < MOST_BATCHES


def test_a_merge_shuffles_rows_once(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "name STRING, at INT, value STRING", ["name"], buckets=3)
    order = F.struct("at", "value")
    table.merge(spark.createDataFrame([("a", 1, "x"), ("b", 5, "x")], table.schema), 0, order)
    rows = spark.createDataFrame([("a", 2, "y"), ("b", 4, "late")], table.schema)
    merged = table.merged(rows, [0, 1, 2], 1, order)
    assert {tuple(row) for row in merged.select("name", "at", "value").collect()} == {("a", 2, "y"), ("b", 5, "x")}
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
