"""Prepares ``documents`` for training a language model, from quality rules to token files.

``STAGES`` lists the steps in order.  Each is a function of the session, the documents that are left
and the folder of input tables.  All but the last return documents with the same columns; the last
writes the token file and describes each document in it.  :func:`run` saves the result of every
stage, so a later one never repeats the work of an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trackprep.llm import leak_scan, line_rules, near_copies, source_mix, token_blocks
from trackprep.llm.corpus import read_corpus
from trackprep.session import materialise, run_dir


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that fail a quality rule."""
    return line_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.keep_one_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the ``benchmark`` table."""
    return leak_scan.drop_leaks(docs, read_corpus(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents until languages and sources have their target shares, as far as their texts go."""
    targets = source_mix.target_table(spark, source_mix.TARGETS)
    return source_mix.mix_sources(docs, targets=targets).select("row.*")


def write_token_file(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as a token file and describe what it holds."""
    return token_blocks.tokenize_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token file", write_token_file),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the ``documents`` of ``tables_dir`` through all stages."""
    out_dir = run_dir(spark, "corpus-pipeline")
    docs = read_corpus(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialise(stage(spark, docs, tables_dir), f"{out_dir}/stage-{number}")
    return docs
