"""Declared schemas of the input tables and a reader that applies them.

Every table is read with its schema spelled out, so a job never depends on inference and a
drifting file fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: A stream takes the files that its table has in at most so many batches.
MOST_BATCHES = 4

SCHEMAS: dict[str, str] = {
    "listing_entries": (
        "source_rank BIGINT, source_kind STRING, source_name STRING, pos BIGINT, fetched_at TIMESTAMP, "
        "video_id STRING, title STRING, duration DOUBLE, view_count BIGINT, uploader STRING"
    ),
    "manifest_lines": "line_no BIGINT, manifest STRING, line STRING",
    "media_files": "file_name STRING, size_bytes BIGINT, modified_at TIMESTAMP, content BINARY",
    "lang_scores": "video_id STRING, scored_at TIMESTAMP, probs MAP<STRING, DOUBLE>",
    "clip_samples": "video_id STRING, sample_rate INT, samples ARRAY<FLOAT>",
    "api_replies": "request_key STRING, kind STRING, requested_at TIMESTAMP, status INT, body STRING",
    "tracks": (
        "track_id STRING, name STRING, artists ARRAY<STRUCT<name: STRING>>, markets ARRAY<STRING>, "
        "popularity INT, duration_ms BIGINT"
    ),
    "lyric_sites": (
        "site STRING, preset STRING, source_rank INT, host STRING, hit_rule STRING, host_prefix STRING, "
        "container_rule STRING, all_containers BOOLEAN, result_kind STRING"
    ),
    "lyric_pages": (
        "video_id STRING, site STRING, variant INT, page_kind STRING, url STRING, fetched_at TIMESTAMP, "
        "status INT, body STRING"
    ),
    "song_vectors": "video_id STRING, encoder STRING, made_at TIMESTAMP, vector ARRAY<FLOAT>",
    "title_snapshot": (
        "video_id STRING, raw_title STRING, clean_title STRING, uploader STRING, lyric STRING, "
        "track_id STRING, track_name STRING, track_artists STRING, valence DOUBLE, energy DOUBLE, "
        "danceability DOUBLE, tempo DOUBLE, acousticness DOUBLE, saved_at TIMESTAMP"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read one input table as a stream of its Parquet files, oldest first.

    A table stored as a folder of part files streams from that folder; a table stored as one
    file streams from its parent folder, filtered to that file name.

    Without ``files_per_batch`` a batch takes an equal share of the files, so that all of them make at
    most ``MOST_BATCHES``.  What a job does once per batch, such as merging into a stored table, is then
    done as often for many files as for few.
    """
    path = table_path(tables_dir, name)
    if files_per_batch is None:
        files = len(spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles())
        files_per_batch = max(1, -(-files // MOST_BATCHES))
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)
