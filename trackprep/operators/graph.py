"""Connected components of an edge table with the large-star / small-star rounds of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014).

Each round is two aggregations and two joins on the edge table, so a hub node is reduced
map-side and a skewed join is split by adaptive execution.  The rounds stop when the edges form
stars: every edge points from a node to the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackprep.session import cut_lineage


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a > b, without self loops or repeats."""
    return (
        edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    mins = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return (
        both.join(mins, "u")
        .filter(F.col("v") > F.col("u"))
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    mins = e.groupBy("a").agg(F.min("b").alias("m"))
    leaves = e.join(mins, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter(F.col("a") != F.col("b"))
    return leaves.unionByName(mins.select("a", F.col("m").alias("b"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    if not e.groupBy("a").count().filter(F.col("count") > 1).isEmpty():
        return False
    centers = e.select(F.col("b").alias("a")).distinct()
    return centers.join(e.select("a"), "a", "left_semi").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``; ``component`` is the
    smallest node of the node's component."""
    e = cut_lineage(_canonical(edges))
    while not _is_star_forest(e):
        e = cut_lineage(_small_star(_large_star(e)))
    leaves = e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centers = e.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return leaves.unionByName(centers)
