"""Global row numbers and fixed-size groups without funnelling rows into one task.

An unpartitioned window would move every row to a single task.  Instead the rows are range-
sorted across many partitions and saved once; each partition is counted, the per-partition
offsets (one number per partition, so bounded by the partition count) are broadcast, and each
row's number is its partition offset plus its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackprep.session import cut_lineage


def with_row_number(df: DataFrame, order: list[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which must be a total order)."""
    ordered = cut_lineage(df.orderBy(*order))
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
        .drop("_pid", "_mid", "_off")
    )


def chunk_of(number: Column | str, size: int) -> Column:
    """1-based chunk of a 1-based row number for chunks of ``size`` rows."""
    n = F.col(number) if isinstance(number, str) else number
    return (F.floor((n - 1) / size) + 1).cast("int")


def row_in_chunk(number: Column | str, size: int) -> Column:
    n = F.col(number) if isinstance(number, str) else number
    return (F.pmod(n - 1, F.lit(size)) + 1).cast("int")
