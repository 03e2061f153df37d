"""Caller-supplied functions applied at scale: long texts mapped piece by piece, and keyed
look-ups sent in small batches with retries.

Callbacks run at least once per row (a retried task calls them again), so they must be
idempotent; results are written before they are merged anywhere.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackprep.session import cut_lineage, ship_package


class TransientError(Exception):
    """A failure worth retrying (rate limit, time-out, unavailable service)."""


RETRYABLE = (TransientError, TimeoutError, ConnectionError)


def text_pieces(df: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Consecutive ``size``-character pieces of each text (an empty text is one empty piece)."""
    n = F.greatest(F.lit(1), F.ceil(F.length(text_col) / size)).cast("int")
    rows = df.filter(F.col(text_col).isNotNull()).select(id_col, text_col, n.alias("n_pieces"))
    rows = rows.select(id_col, text_col, "n_pieces", F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1)).alias("piece_no"))
    piece = F.substring(F.col(text_col), F.col("piece_no") * size + 1, size)
    return rows.select(id_col, F.col("piece_no").cast("int").alias("piece_no"), piece.alias("piece"), "n_pieces")


def _map_pieces(fn: Callable[[str], str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out, failed = [], []
            for text in b["piece"]:
                try:
                    out.append(fn(text))
                    failed.append(False)
                except Exception:
                    out.append(None)
                    failed.append(True)
            yield pd.DataFrame({"_rid": b["_rid"], "piece_no": b["piece_no"], "mapped": out, "failed": failed})

    return run


def transform_long_text(
    df: DataFrame, text_col: str, fn: Callable[[str], str], size: int, out_col: str, done_col: str | None = None
) -> DataFrame:
    """Map each text piece by piece with ``fn`` and rejoin with no separator; when any piece
    fails, the whole original text is kept.  Rows with a null text keep null.  ``done_col`` says whether
    every piece of a text was mapped."""
    ship_package(df.sparkSession)
    # Row IDs are saved once, so both branches below (and any retried task) see the same IDs.
    rows = cut_lineage(df.withColumn("_rid", F.monotonically_increasing_id()))
    pieces = text_pieces(rows, "_rid", text_col, size)
    mapped = pieces.select("_rid", "piece_no", "piece").mapInPandas(
        _map_pieces(fn), "_rid BIGINT, piece_no INT, mapped STRING, failed BOOLEAN"
    )
    joined = mapped.groupBy("_rid").agg(
        F.array_sort(F.collect_list(F.struct("piece_no", "mapped"))).alias("_parts"),
        F.bool_or("failed").alias("_failed"),
    )
    text = F.array_join(F.transform("_parts", lambda p: p["mapped"]), "")
    out = rows.join(joined, "_rid", "left")
    failed = F.coalesce("_failed", F.lit(True))
    value = F.when(failed, F.col(text_col)).otherwise(text)
    if done_col:
        out = out.withColumn(done_col, ~failed)
    return out.withColumn(out_col, value).drop("_rid", "_parts", "_failed")


def _call_batches(fn, columns: list[str], batch_size: int, attempts: int, pause: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            keys = list(b["key"])
            for start in range(0, len(keys), batch_size):
                chunk = keys[start : start + batch_size]
                result, status = None, "failed"
                for attempt in range(attempts):
                    try:
                        result = fn(chunk)
                        status = "ok"
                        break
                    except RETRYABLE:
                        if attempt + 1 < attempts:
                            time.sleep(pause * (2**attempt))
                    except Exception:
                        break
                by_key = {}
                for row in result or []:
                    if row and row.get("key") is not None:
                        by_key.setdefault(row["key"], row)
                data = {"key": chunk, "status": []}
                for c in columns:
                    data[c] = []
                for k in chunk:
                    row = by_key.get(k)
                    data["status"].append(status if status != "ok" else ("ok" if row else "missing"))
                    for c in columns:
                        data[c].append(row.get(c) if row else None)
                yield pd.DataFrame(data)

    return run


def enrich_in_batches(
    keys: DataFrame,
    key_col: str,
    fn: Callable[[list[str]], list[dict]],
    value_schema: str,
    batch_size: int = 5,
    attempts: int = 3,
    partitions: int | None = None,
    pause: float = 0.0,
) -> DataFrame:
    """Send the distinct keys to ``fn`` in batches of ``batch_size``.

    ``fn`` takes a list of keys and returns dicts holding ``key`` and the value columns.
    Transient errors are retried up to ``attempts`` times; any other error, or running out of
    attempts, marks the whole batch ``failed`` so its keys stay pending.  A key the service did
    not answer is ``missing``.  Returns ``key_col``, ``status`` and the value columns.
    """
    ship_package(keys.sparkSession)
    distinct = keys.select(F.col(key_col).alias("key")).filter(F.col("key").isNotNull()).distinct()
    if partitions:
        distinct = distinct.repartition(partitions, "key")
    columns = [c.strip().split(" ")[0] for c in value_schema.split(",")]
    schema = f"key STRING, status STRING, {value_schema}"
    out = distinct.sortWithinPartitions("key").mapInPandas(_call_batches(fn, columns, batch_size, attempts, pause), schema)
    return out.withColumnRenamed("key", key_col)
