"""Streaming versions of the incremental jobs.  Each reads its input table as a stream of
files, keeps its progress in a checkpoint under ``out_dir`` (rerunning with the same
``out_dir`` resumes after the last committed batch) and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.functions import presets
from trackprep.functions import replies as R
from trackprep.functions.text import clean_reply_title, watch_url
from trackprep.operators import curate
from trackprep.plans.discovery import _supplement_candidates, known_ids, known_keys
from trackprep.session import cut_lineage, is_complete_table, run_dir
from trackprep.sources.tables import SCHEMAS, stream_table
from trackprep.streaming.sinks import (
    KeyedTable,
    batch_path,
    latest_per_key,
    read_batches,
    run_available,
    write_batch,
)

ACCEPTED_SCHEMA = "video_id STRING, title_key STRING, source_rank BIGINT, pos BIGINT"
#: Version of a keyed table from before the first batch.
START = -1
#: New listing rows of one day that a task compares with the stored ones, about.
ROWS_OF_A_SHARE = 200_000


def ingest_candidate_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    words=presets.SUPPLEMENT_WORDS,
    files_per_batch: int | None = None,
    state_buckets: int = 32,
) -> DataFrame:
    """Accept song links as listing entries arrive, against everything accepted so far.

    The held state starts with the linked IDs and downloaded title keys.  Each micro-batch
    accepts its gate-passing candidates in arrival order with the two-key greedy rule, against
    all that was accepted before it; accepted rows and their watch URLs are written to the
    batch's own folder, so a replayed batch rewrites rather than adds.  Held IDs and keys are
    keyed tables of ``state_buckets`` buckets: a batch reads only the buckets its candidates fall in,
    in their latest version, however many batches came before.
    """
    out_dir = out_dir or run_dir(spark, "ingest_candidate_stream")
    held_ids = KeyedTable(spark, f"{out_dir}/held_ids", "video_id STRING", ["video_id"], state_buckets)
    held_keys = KeyedTable(spark, f"{out_dir}/held_keys", "title_key STRING", ["title_key"], state_buckets)
    started = f"{out_dir}/started"
    if not is_complete_table(spark, started):
        held_ids.merge(cut_lineage(known_ids(spark, tables_dir)), START)
        held_keys.merge(cut_lineage(known_keys(spark, tables_dir)), START)
        spark.range(0).write.mode("overwrite").parquet(started)
    accepted_table, links_table = f"{out_dir}/accepted", f"{out_dir}/links"

    def accept(batch: DataFrame, batch_id: int) -> None:
        cands = cut_lineage(_supplement_candidates(curate.drop_copies(batch), words))
        ids = held_ids.read(held_ids.touched(cands), before=batch_id)
        keys = held_keys.read(held_keys.touched(cands), before=batch_id)
        fresh = cands.join(ids, "video_id", "left_anti").join(keys, "title_key", "left_anti")
        write_batch(curate.greedy_two_key(fresh.select(*ACCEPTED_COLUMNS)), accepted_table, batch_id)
        new = batch.sparkSession.read.schema(ACCEPTED_SCHEMA).parquet(batch_path(accepted_table, batch_id))
        held_ids.merge(new, batch_id)
        held_keys.merge(new, batch_id)
        write_batch(new.orderBy("source_rank", "pos").select(watch_url("video_id").alias("value")), links_table, batch_id)

    stream = stream_table(spark, tables_dir, "listing_entries", files_per_batch)
    run_available(stream.writeStream.foreachBatch(accept), f"{out_dir}/checkpoint")
    return read_batches(spark, accepted_table, ACCEPTED_SCHEMA).select(*ACCEPTED_COLUMNS)


ACCEPTED_COLUMNS = ["video_id", "title_key", "source_rank", "pos"]


def stream_hourly_listing_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entries and entries without an ID per UTC clock hour of ``fetched_at`` and source kind.

    Each micro-batch stores its own counts per hour; reading adds them up.  Entries count however
    late they arrive, and the stream holds no state.
    """
    out_dir = out_dir or run_dir(spark, "stream_hourly_listing_counts")
    table = f"{out_dir}/counts"
    stream = stream_table(spark, tables_dir, "listing_entries")
    no_id = F.col("video_id").isNull() | (F.col("video_id") == "")

    def count(batch: DataFrame, batch_id: int) -> None:
        hours = batch.groupBy(F.date_trunc("hour", "fetched_at").alias("window_start"), "source_kind")
        write_batch(hours.agg(F.count("*").alias("entries"), F.count_if(no_id).alias("null_ids")), table, batch_id)

    run_available(stream.writeStream.foreachBatch(count), f"{out_dir}/checkpoint")
    parts = read_batches(spark, table, "window_start TIMESTAMP, source_kind STRING, entries BIGINT, null_ids BIGINT")
    return parts.groupBy("window_start", "source_kind").agg(
        F.sum("entries").alias("entries"), F.sum("null_ids").alias("null_ids")
    )


def stream_dedupe_listing_entries(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Listing rows passed on as they arrive, without exact repeats of rows already passed.

    Repeats are dropped however far apart they arrive: each micro-batch is compared with the rows
    stored by earlier ones.  Rows are stored by fetch day, and only the days that a batch has
    are read.  Old and new rows are shuffled once, by day, large days in several shares.
    """
    out_dir = out_dir or run_dir(spark, "stream_dedupe_listing_entries")
    table, schema = f"{out_dir}/rows", SCHEMAS["listing_entries"]
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    stream = stream_table(spark, tables_dir, "listing_entries")

    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(F.date_format("fetched_at", "yyyy-MM-dd"), F.lit("none"))
        rows = batch.select(*columns, day.alias("day"))
        days = {row["day"]: row["count"] for row in rows.groupBy("day").count().collect()}
        held = read_batches(batch.sparkSession, table, f"{schema}, day STRING", before=batch_id)
        held = held.filter(F.col("day").isin(list(days))).select(*columns, "day")
        both = rows.withColumn("held", F.lit(False)).unionByName(held.withColumn("held", F.lit(True)))
        shares = 1 + max(days.values(), default=0) // ROWS_OF_A_SHARE
        place = ["day", "share"]
        both = both.withColumn("share", F.pmod(F.xxhash64("source_rank", "pos"), F.lit(shares))).repartition(*place)
        new = both.groupBy(*place, *columns).agg(F.max("held").alias("held")).filter("not held").drop("share", "held")
        new.write.mode("overwrite").partitionBy("day").parquet(batch_path(table, batch_id))

    run_available(stream.writeStream.foreachBatch(write), f"{out_dir}/checkpoint")
    return read_batches(spark, table, schema).select(*columns)


def stream_latest_replies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest successful reply per service request, merged into one table as replies arrive in any
    order."""
    out_dir = out_dir or run_dir(spark, "stream_latest_replies")
    schema = "kind STRING, request_key STRING, requested_at TIMESTAMP, body STRING"
    table = KeyedTable(spark, f"{out_dir}/latest", schema, ["kind", "request_key"])
    order = F.struct("requested_at", "body")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch, table.keys, order, ["requested_at", "body"])
        table.merge(cut_lineage(latest), batch_id, order)

    stream = stream_table(spark, tables_dir, "api_replies").filter(F.col("status") == 200)
    run_available(stream.writeStream.foreachBatch(upsert), f"{out_dir}/checkpoint")
    return table.read()


def stream_title_upserts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned titles merged into one table per video as title-cleaning replies arrive: the latest usable
    reply wins; a video with replies but none usable gets ``""``."""
    out_dir = out_dir or run_dir(spark, "stream_title_upserts")
    schema = "video_id STRING, Clean_Title STRING, replied_at TIMESTAMP, usable BOOLEAN"
    table = KeyedTable(spark, f"{out_dir}/titles", schema, ["video_id"])
    order, values = F.struct("usable", "replied_at", "Clean_Title"), ["Clean_Title", "replied_at", "usable"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        text = F.when(F.col("status") == 200, R.title_text(R.body_doc()))
        usable = F.col("text").isNotNull()
        titles = batch.select(F.col("request_key").alias("video_id"), "requested_at", text.alias("text")).select(
            "video_id",
            F.when(usable, clean_reply_title("text")).otherwise("").alias("Clean_Title"),
            F.when(usable, F.col("requested_at")).alias("replied_at"),
            usable.alias("usable"),
        )
        latest = latest_per_key(titles, table.keys, order, values)
        table.merge(cut_lineage(latest), batch_id, order)

    stream = stream_table(spark, tables_dir, "api_replies").filter(F.col("kind") == R.TITLE_CLEAN)
    run_available(stream.writeStream.foreachBatch(upsert), f"{out_dir}/checkpoint")
    return table.read().select("video_id", "Clean_Title", "replied_at")
