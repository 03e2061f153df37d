"""Ingest a download folder (per-video files named by video ID) into one table.

Spark's file readers skip names starting with ``_`` or ``.`` and empty files, and video IDs may
start with ``_``.  This Python data source lists the folder itself and reads every regular
file, many files per partition, so the folder is ingested once into the ``media_files`` table
and never scanned again.  The folder must be reachable from every executor (a shared mount).
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FOLDER_SCHEMA = "file_name STRING, size_bytes BIGINT, modified_at TIMESTAMP, content BINARY"


class FileGroup(InputPartition):
    def __init__(self, folder: str, names: list[str]):
        self.folder = folder
        self.names = names


class FolderReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.folder = options["path"]
        self.suffixes = tuple(s for s in options.get("suffixes", "").split(",") if s)
        self.skip_suffixes = tuple(s for s in options.get("skipSuffixes", "").split(",") if s)
        self.skip_names = {s for s in options.get("skipNames", "").split(",") if s}
        self.files_per_partition = int(options.get("filesPerPartition", "256"))

    def partitions(self):
        names = sorted(
            e.name
            for e in os.scandir(self.folder)
            if e.is_file()
            and (not self.suffixes or e.name.endswith(self.suffixes))
            and not (self.skip_suffixes and e.name.endswith(self.skip_suffixes))
            and e.name not in self.skip_names
        )
        step = self.files_per_partition
        return [FileGroup(self.folder, names[i : i + step]) for i in range(0, len(names), step)] or [
            FileGroup(self.folder, [])
        ]

    def read(self, partition: FileGroup):
        for name in partition.names:
            path = os.path.join(partition.folder, name)
            with open(path, "rb") as fh:
                data = fh.read()
            modified = datetime.datetime.fromtimestamp(os.stat(path).st_mtime, tz=datetime.timezone.utc)
            yield (name, len(data), modified, bytearray(data))


class FolderSource(DataSource):
    """``spark.read.format("trackprep_folder").option("path", folder).load()``."""

    @classmethod
    def name(cls):
        return "trackprep_folder"

    def schema(self):
        return FOLDER_SCHEMA

    def reader(self, schema):
        return FolderReader(self.options, schema)


def read_folder(
    spark: SparkSession,
    folder: str,
    suffixes=(),
    files_per_partition: int = 256,
    skip_suffixes=(),
    skip_names=(),
) -> DataFrame:
    """Every regular file of ``folder`` (optionally only those ending with ``suffixes``, and
    without those ending with ``skip_suffixes`` or named in ``skip_names``)."""
    from trackprep.session import ship_package

    ship_package(spark)
    spark.dataSource.register(FolderSource)
    return (
        spark.read.format(FolderSource.name())
        .option("path", folder)
        .option("suffixes", ",".join(suffixes))
        .option("filesPerPartition", str(files_per_partition))
        .option("skipSuffixes", ",".join(skip_suffixes))
        .option("skipNames", ",".join(skip_names))
        .load()
    )
