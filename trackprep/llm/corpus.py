"""Schemas of the corpus tables and their reader."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table of ``tables_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def one_text_each(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with one row per ``doc_id``: the first of its texts in sort order.  Rows
    without ``doc_id`` are left out."""
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    return docs.groupBy("doc_id").agg(F.min("text").alias("text"))


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs now.

    It does so when their plans are collected as garbage, which a driver with free memory may put off
    until the executors' disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
