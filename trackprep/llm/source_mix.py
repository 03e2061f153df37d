"""Mixes sources to target weights along a tree of domain, language and source.

Every node shares its token budget among its children by their target shares; children without a
target split what the others leave by size.  A child can't take more than its
texts give in ``max_epochs`` passes; what it leaves goes to its siblings, and only what all of
them together can't take counts against their parent, whose own siblings then get it.

Each source is read in epochs.  Whole epochs take every document; the last takes the documents
that come first in an order seeded by epoch, up to the tokens that are left.  The document that
crosses the limit is taken, with ``taken`` saying how many of its tokens the budget covers.

Tokens are counted as words.  Null texts and texts without words have none and come along with
every whole epoch.  Null languages and sources are nodes of their own.  Rows with equal ids and
texts fall next to each other in the order.  An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackprep.llm.corpus import read_corpus
from trackprep.session import materialise, run_dir

TREE = ("domain", "lang", "source")
#: A source's random order is cut into 2 ** SLICE_BITS slices, so that only one has to be sorted.
SLICE_BITS = 12
#: Share of a domain, a language or a source in the tokens of the node above it.
TARGETS = (
    ("src", "en", None, 0.42),
    ("src", "es", None, 0.3),
    ("src", "de", None, 0.16),
    ("src", "de", "src7", 0.25),
)


def with_tree(docs: DataFrame) -> DataFrame:
    """``docs`` as a ``row`` beside its place in the tree and its tokens.  A source's domain is its
    name without the number at its end, so that ``news1`` and ``news2`` are of one domain."""
    name = F.coalesce("source", F.lit(""))
    return docs.select(
        F.regexp_replace(name, "[0-9]+$", "").alias("domain"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        name.alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("tokens"),
        F.xxhash64("doc_id", "text").alias("key"),
        F.struct("*").alias("row"),
    )


def target_table(spark: SparkSession, targets: Iterable[tuple[str, str | None, str | None, float]]) -> DataFrame:
    """``targets`` as a table of ``domain``, ``lang``, ``source`` and ``share``."""
    rows = [F.struct(*(F.lit(v).alias(name) for name, v in zip((*TREE, "share"), row, strict=True))) for row in targets]
    kind = "array<struct<domain: string, lang: string, source: string, share: double>>"
    return spark.range(1).select(F.inline(F.array(*rows).cast(kind)))


def _shared(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``budget``: what each node gets of its parent's ``room``, at most its ``most``."""
    siblings = Window.partitionBy(parent)
    order = siblings.orderBy(F.col("most") / F.col("weight"), "weight", *[c for c in TREE if c in nodes.columns])
    before = F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.withColumn("level", (F.col("room") - F.coalesce(before, F.lit(0.0))) / after)
    full = F.col("most") <= F.col("level") * F.col("weight")
    # those that don't fill up share what is left: the first of them has the common level
    level = F.max(F.when(~full, F.col("level"))).over(siblings)
    return nodes.withColumn("budget", F.when(full, F.col("most")).otherwise(level * F.col("weight"))).drop("level")


def plan_budgets(
    sizes: DataFrame,
    targets: DataFrame | None = None,
    exponent: float = 0.9,
    max_epochs: int = 4,
    budget: float | None = None,
) -> DataFrame:
    """The token ``budget`` of each source of ``sizes`` (the tree's columns and ``tokens``).

    ``targets`` has a ``share`` of the parent's tokens for any node of the tree; ``source``, or
    ``lang`` and ``source``, are null for the nodes above.  Siblings without a target split the rest
    by their tokens to the power ``exponent``: below 1, small ones gain.  Without ``budget`` it is the
    least that uses every document once.
    """
    nodes = sizes.filter("tokens > 0")
    shares = F.lit(1.0)
    for depth in range(1, len(TREE) + 1):
        own, parent = list(TREE[:depth]), list(TREE[: depth - 1])
        tokens = F.sum("tokens").over(Window.partitionBy(own))
        one_each = F.row_number().over(Window.partitionBy(own).orderBy(*TREE)) == 1
        nodes = nodes.withColumn("size", F.pow(tokens, F.lit(exponent))).withColumn("first", one_each)
        given = F.lit(None).cast("double")
        if targets is not None:
            of_level = F.col(own[-1]).isNotNull()
            for below in TREE[depth:]:
                of_level &= F.col(below).isNull()
            nodes = nodes.join(targets.filter(of_level).groupBy(own).agg(F.max("share").alias("given")), own, "left")
            given = F.col("given")
        siblings = Window.partitionBy(parent)
        taken = F.coalesce(F.sum(F.when(F.col("first"), given)).over(siblings), F.lit(0.0))
        others = F.sum(F.when(F.col("first") & given.isNull(), F.col("size"))).over(siblings)
        rest = F.greatest(1 - taken, F.lit(1e-9)) * F.col("size") / others
        nodes = nodes.withColumn(f"weight{depth}", F.coalesce(given, rest)).drop("given", "size")
        nodes = nodes.withColumn("first", F.when(F.col("first"), F.col(f"weight{depth}")))
        share = F.col(f"weight{depth}") / F.sum("first").over(Window.partitionBy(parent))
        nodes = nodes.withColumn(f"share{depth}", share)
        shares = shares * F.col(f"share{depth}")
    everything = Window.partitionBy(F.lit(0))
    least = F.max(F.col("tokens") / shares).over(everything) if budget is None else F.lit(float(budget))
    nodes = nodes.withColumn("room", F.least(least, max_epochs * F.sum("tokens").over(everything)))
    for depth in range(1, len(TREE) + 1):
        own, parent = list(TREE[:depth]), list(TREE[: depth - 1])
        level = nodes.groupBy(own).agg(
            F.first("room").alias("room"),
            F.first(f"weight{depth}").alias("weight"),
            (max_epochs * F.sum("tokens")).cast("double").alias("most"),
        )
        level = _shared(level, parent).select(*own, F.col("budget").alias("room"))
        nodes = nodes.drop("room").join(level, own)
    return nodes.select(*TREE, "tokens", F.col("room").alias("budget"))


def mix_sources(docs: DataFrame, seed: int = 0, out_dir: str | None = None, **plan) -> DataFrame:
    """The chosen documents as ``row``, one for each ``epoch`` that takes them, with their place in
    the tree, ``tokens`` and ``taken``.  ``plan``: see :func:`plan_budgets`."""
    out_dir = out_dir or run_dir(docs.sparkSession, "source-mix")
    placed = with_tree(docs)
    sizes = materialise(placed.groupBy(*TREE).agg(F.sum("tokens").alias("tokens")), f"{out_dir}/sizes")
    budgets = plan_budgets(sizes, **plan)
    whole = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    budgets = sizes.select(*TREE).join(budgets, list(TREE), "left").select(
        *TREE,
        F.coalesce(whole, F.lit(1)).cast("int").alias("whole"),
        F.coalesce(F.round(F.col("budget") - whole * F.col("tokens")), F.lit(0)).cast("long").alias("rest"),
    )
    budgets = materialise(budgets, f"{out_dir}/budgets")  # its size on disk tells Spark how to join

    order = F.xxhash64(F.lit(seed), "whole", "key")
    cut = F.shiftrightunsigned(order, 64 - SLICE_BITS)
    slices = placed.drop("row").join(budgets, list(TREE)).filter("rest > 0").groupBy(*TREE, cut.alias("slice"))
    slices = slices.agg(F.sum("tokens").alias("in_slice"), F.first("rest").alias("rest"))
    before = F.sum("in_slice").over(Window.partitionBy(*TREE).orderBy("slice")) - F.col("in_slice")
    last = slices.withColumn("before", before).filter("before < rest").groupBy(*TREE)
    last = last.agg(F.max("slice").alias("last"), F.max("before").alias("before"))
    plans = materialise(budgets.join(last, list(TREE), "left"), f"{out_dir}/plans")

    rows = placed.join(plans, list(TREE)).withColumn("order", order).withColumn("slice", cut)
    columns = [*TREE, "tokens", "row"]
    repeats = rows.filter("whole > 0").select(
        *columns, F.explode(F.sequence(F.lit(0), F.col("whole") - 1)).alias("epoch"), F.col("tokens").alias("taken")
    )
    surely = rows.filter("slice < last").select(*columns, F.col("whole").alias("epoch"), F.col("tokens").alias("taken"))
    edge = rows.filter("slice = last")
    used = F.sum("tokens").over(
        Window.partitionBy(*TREE).orderBy("order", "key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    edge = edge.withColumn("left", F.col("rest") - F.col("before") - (used - F.col("tokens"))).filter("left > 0")
    edge = edge.select(*columns, F.col("whole").alias("epoch"), F.least("tokens", "left").alias("taken"))
    return repeats.unionByName(surely).unionByName(edge)


def mix_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all of ``documents`` to ``TARGETS``: which document is read in which epoch."""
    mixed = mix_sources(read_corpus(spark, tables_dir, "documents"), targets=target_table(spark, TARGETS))
    return mixed.select(F.col("row.doc_id").alias("doc_id"), *TREE, "epoch", "tokens", "taken")
