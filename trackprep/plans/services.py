"""Jobs that call a caller-supplied service: audio features for pending tracks, in batches.

The service is a plain Python function given by the caller (this package ships no client).
Results are written before they are merged, so a retried task never merges twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.functions import presets
from trackprep.operators.callbacks import enrich_in_batches
from trackprep.plans.enrich import WORK_COLUMNS, features_pending
from trackprep.session import materialise, run_dir
from trackprep.sources.tables import read_table

FEATURE_SCHEMA = ", ".join(f"{c} DOUBLE" for c in presets.FEATURE_COLUMNS)


def merge_features(work: DataFrame, results: DataFrame) -> DataFrame:
    """Fill the features of pending work rows whose track ID came back ``ok``; every other row
    and every failed or missing ID stays as it was (pending)."""
    ok = results.filter(F.col("status") == "ok").select(
        "track_id", F.lit(True).alias("_ok"), *[F.col(c).alias(f"_new_{c}") for c in presets.FEATURE_COLUMNS]
    )
    rows = work.withColumn("_pending", features_pending()).join(ok, "track_id", "left")
    hit = F.col("_pending") & F.col("_ok").isNotNull()
    for c in presets.FEATURE_COLUMNS:
        rows = rows.withColumn(c, F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)))
    return rows.select(*WORK_COLUMNS)


def call_feature_service(
    spark: SparkSession,
    tables_dir: str,
    service: Callable[[list[str]], list[dict]],
    out_dir: str | None = None,
    batch_size: int = presets.FEATURE_BATCH,
    attempts: int = 3,
    partitions: int | None = None,
) -> DataFrame:
    """Send the distinct pending track IDs of the work table to ``service`` in batches.

    ``service(ids)`` returns dicts with ``key`` (a track ID) and the five feature values.  A
    transient error is retried; a batch that still fails leaves its IDs pending.  The per-ID
    results are saved, then merged into a new snapshot of the work table.
    """
    out_dir = out_dir or run_dir(spark, "call_feature_service")
    work = read_table(spark, tables_dir, "title_snapshot")
    pending = work.filter(features_pending()).select("track_id")
    results = enrich_in_batches(pending, "track_id", service, FEATURE_SCHEMA, batch_size, attempts, partitions)
    results = materialise(results, f"{out_dir}/results")
    merge_features(work, results).write.mode("overwrite").parquet(f"{out_dir}/snapshot")
    return results
