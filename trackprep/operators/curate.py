"""Candidate selection: per-source limits, the candidate gate, first-seen deduplication, the
soft target cap and the two-key greedy acceptance.

Order is data here: "first" always means smallest ``(source_rank, pos)``.  First-per-key is an
aggregation (``min`` of an ordered struct), not a window, so a hot key is reduced map-side
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackprep.functions import presets
from trackprep.functions.text import contains_any
from trackprep.session import cut_lineage

ORDER = ("source_rank", "pos")


def drop_copies(df: DataFrame, keys=ORDER) -> DataFrame:
    """Keep one row of each group of stored copies (rows equal in ``keys`` are copies)."""
    return df.dropDuplicates(list(keys))


def limit_per_source(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Rows of the listed kinds among the ``limits[kind]`` smallest ``pos`` of their source.

    ``dense_rank`` gives stored copies the same rank, so copies never push a real entry out.  A
    literal limit per kind lets Spark apply the limit per group before the shuffle
    (WindowGroupLimit), so a hot source ships at most ``limit`` rows per map task.
    """
    w = Window.partitionBy("source_rank").orderBy("pos")
    parts = [
        df.filter(F.col("source_kind") == kind)
        .withColumn("_rk", F.dense_rank().over(w))
        .filter(F.col("_rk") <= n)
        .drop("_rk")
        for kind, n in limits.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def has_id_and_title(df: DataFrame) -> Column:
    return F.col("video_id").isNotNull() & (F.col("video_id") != "") & F.col("title").isNotNull()


def passes_gate(
    words,
    title: str = "title",
    duration: str = "duration",
    views: str = "view_count",
    min_duration: float = presets.MIN_DURATION,
    max_duration: float = presets.MAX_DURATION,
    min_views: int = presets.MIN_VIEWS,
) -> Column:
    """Candidate gate: non-empty title without any gate word (substring, lower-cased), duration
    present and within the inclusive bounds, views (null as 0) at least ``min_views``."""
    t = F.col(title)
    return (
        t.isNotNull()
        & (t != "")
        & F.col(duration).isNotNull()
        & F.col(duration).between(min_duration, max_duration)
        & (F.coalesce(F.col(views), F.lit(0)) >= min_views)
        & ~contains_any(t, words)  # last, as it takes longest
    )


def first_per(df: DataFrame, key: str, order=ORDER) -> DataFrame:
    """The first row (smallest ``order``) of each ``key`` group, as a partial aggregation."""
    others = [c for c in df.columns if c not in order and c != key]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])
    return df.groupBy(key).agg(F.min(packed).alias("_first")).select(key, "_first.*").select(df.columns)


def cap_sources_at_target(df: DataFrame, target: int, id_col: str = "video_id") -> DataFrame:
    """Soft cap: keep a source's rows only if fewer than ``target`` IDs were kept in earlier
    sources, so the last source taken is taken whole.

    Every source that keeps a row adds at least one ID, so the cut falls within the first
    ``target`` such sources.  Only that bounded list (at most ``target`` rows) is ranked and
    broadcast back, whatever the size of the input.  ``df`` holds one row per ID.
    """
    per_source = df.groupBy("source_rank").agg(F.count(id_col).alias("n"))
    head = per_source.orderBy("source_rank").limit(target)
    running = Window.orderBy("source_rank").rowsBetween(Window.unboundedPreceding, -1)
    kept_sources = (
        head.withColumn("before", F.coalesce(F.sum("n").over(running), F.lit(0)))
        .filter(F.col("before") < target)
        .select("source_rank")
    )
    return df.join(F.broadcast(kept_sources), "source_rank", "left_semi")


def greedy_two_key(
    df: DataFrame, id_col: str = "video_id", key_col: str = "title_key", order=ORDER
) -> DataFrame:
    """Walk rows in ``order`` and accept a row when no earlier accepted row shares its ID or key;
    a rejected row reserves nothing.

    Rounds of set operations give the same answer as the walk: a row that is first both among
    the remaining rows of its ID and of its key is accepted by the walk whatever came before,
    and every remaining row sharing an ID or key with it comes later and is rejected.  Removing
    both leaves a smaller problem with the same answer.  Each round cuts the lineage so long
    chains stay cheap to plan.
    """
    o = F.struct(*[F.col(c) for c in order])
    remaining = cut_lineage(df.withColumn("_o", o))
    accepted = []
    while True:
        by_id = remaining.groupBy(id_col).agg(F.min("_o").alias("_id_first"))
        by_key = remaining.groupBy(key_col).agg(F.min("_o").alias("_key_first"))
        winners = (
            remaining.join(by_id, id_col)
            .join(by_key, key_col)
            .filter((F.col("_o") == F.col("_id_first")) & (F.col("_o") == F.col("_key_first")))
            .drop("_id_first", "_key_first")
        )
        winners = cut_lineage(winners)
        if winners.isEmpty():
            break
        accepted.append(winners)
        remaining = remaining.join(winners.select(id_col), id_col, "left_anti").join(
            winners.select(key_col), key_col, "left_anti"
        )
        remaining = cut_lineage(remaining)
        if remaining.isEmpty():
            break
    if not accepted:
        return df.limit(0)
    out = accepted[0]
    for part in accepted[1:]:
        out = out.unionByName(part)
    return out.drop("_o").select(df.columns)
