"""Quality rules for texts, the main one being how often a line occurs across documents.

A line that many different texts of one host share is boilerplate (menus, notices, licence terms),
however long it is.  Such lines are removed, and a document is rejected when too little else is left of it.  Copies of one text count once, so a page that was crawled a thousand times doesn't
turn its own lines into boilerplate; near copies are different texts.

Beside that, a document fails on its own when it is very short or mostly repeats itself.

Null and empty texts have no words and fail.  Rows without a host share one.  Repeated rows are
judged alike; rows that share a ``doc_id`` are judged each by its own text.  The measures are those
of the text as it came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.functions.text import with_computed
from trackprep.llm.corpus import read_corpus

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
#: Words in the windows whose repeats are counted.
WINDOW = 8


def split_words(text: Column) -> Column:
    """The words of ``text``: runs of characters other than ASCII white space."""
    plain = F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " ")  # far cheaper than a pattern
    return F.array_remove(F.when(text.rlike(r"[\x09\x0B-\x0D]"), F.split(text, f"[{SPACE}]")).otherwise(plain), "")


def _repeats(order: Column) -> Column:
    """Of (value, place) pairs in order, those whose value occurs twice or more."""

    def shared(pair: Column, n: Column) -> Column:
        value = pair["value"]
        return (value == F.get(order, n - 1)["value"]) | (value == F.get(order, n + 1)["value"])

    return F.filter(order, shared)


def _covered_words(windows: Column) -> Column:
    """Words that lie in a repeated window; windows come as hashes in text order."""
    pairs = F.array_sort(F.transform(windows, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))
    # a one-element array binds the sorted pairs to a name, so they are sorted once
    repeated = F.flatten(F.transform(F.array(pairs), _repeats))
    places = F.array_sort(F.transform(repeated, lambda pair: pair["at"]))

    def add(seen: Column, at: Column) -> Column:
        fresh = at + WINDOW - F.greatest(at, seen["end"])
        return F.struct((seen["words"] + fresh).alias("words"), (at + WINDOW).alias("end"))

    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(places, start, add, lambda seen: seen["words"])


def _joined(items: Column, *ahead: int) -> Column:
    """A hash of each item together with the items so many places ahead."""
    return F.transform(items, lambda item, at: F.xxhash64(item, *(F.get(items, at + n) for n in ahead)))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs twice or more in the text."""

    def count(words: Column) -> Column:
        triples = F.transform(F.array(_joined(words, 1, 2)), lambda three: _joined(three, 3, 5))  # words 0-2, 3-5, 5-7
        windows = F.slice(F.get(triples, F.lit(0)), F.lit(1), F.size(words) - WINDOW + 1)
        return F.get(
            F.transform(
                F.array(windows), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered_words(w)).otherwise(0)
            ),
            F.lit(0),
        )

    return F.when(F.size(words) > WINDOW, count(words)).otherwise(0)


def with_measures(docs: DataFrame, min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``
    and ``base_failed``: under ``min_words`` words, or over ``max_repeated`` % of them repeated."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    found = with_computed(docs, "_words", split_words(text))
    found = with_computed(found, "_lines", lines)
    found = found.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.when(text.rlike(f"[{SYMBOLS}]"), symbols).otherwise(0).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    )
    found = with_computed(found, "n_repeat_words", _repeated_words(F.col("_words")).cast("long"))
    repeats = 100 * F.col("n_repeat_words") > max_repeated * F.col("n_words")
    return found.withColumn("base_failed", (F.col("n_words") < min_words) | repeats).drop("_words", "_lines")


def boilerplate_places(docs: DataFrame, host: str = "source", max_texts: int = 20, min_left: float = 0.5) -> DataFrame:
    """``doc_id`` and ``text_hash`` of documents with boilerplate, the ``places`` of those lines in order
    (from 0), and ``depleted``: whether less than ``min_left`` of the characters are outside them.

    A line is boilerplate when more than ``max_texts`` different texts of its host have it, in
    whatever case and spacing.
    """
    lines = docs.select(
        "doc_id",
        F.coalesce(F.col(host), F.lit("")).alias("host"),
        F.xxhash64("text").alias("text_hash"),
        F.length("text").alias("chars"),
        F.posexplode(F.split("text", "\n")).alias("at", "line"),
    )
    lines = lines.filter(F.col("line").rlike(f"[^{SPACE}]"))
    plain = F.lower(F.trim(F.regexp_replace("line", f"[{SPACE}]+", " ")))
    lines = lines.withColumn("line_chars", F.length("line")).withColumn("line", F.xxhash64(plain))
    texts = lines.select("host", "line", "text_hash").distinct().groupBy("host", "line").count()
    boilerplate = texts.filter(F.col("count") > max_texts).select("host", "line")
    found = lines.join(boilerplate, ["host", "line"]).groupBy("doc_id", "text_hash", "chars")
    found = found.agg(F.array_sort(F.collect_set(F.struct("at", "line_chars"))).alias("gone"))  # once for repeated rows
    left = F.col("chars") - F.aggregate("gone", F.lit(0), lambda total, line: total + line["line_chars"])
    return found.select(
        "doc_id", "text_hash", F.col("gone.at").alias("places"), (left < min_left * F.col("chars")).alias("depleted")
    )


def without_lines(text: Column, places: Column) -> Column:
    """``text`` without its lines at ``places``, which are in order; as it is where they are null."""

    def kept(lines: Column) -> Column:
        def before(end: Column, n: Column) -> Column:
            start = F.when(n > 0, F.get(places, n - 1) + 1).otherwise(0)
            return F.slice(lines, start + 1, end - start)

        return F.array_join(F.flatten(F.transform(F.concat(places, F.array(F.size(lines))), before)), "\n")

    # a one-element array binds the lines to a name, so the text is split once
    return F.when(places.isNull(), text).otherwise(F.get(F.transform(F.array(F.split(text, "\n")), kept), F.lit(0)))


def _cleaned(measured: DataFrame, docs: DataFrame) -> DataFrame:
    """``measured`` with its ``text`` rid of boilerplate, and ``kept``: whether it passes every rule."""
    found = boilerplate_places(docs).withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    kept = ~F.col("base_failed") & ~F.coalesce("depleted", F.lit(False))
    cleaned = measured.join(found, same, "left").withColumn("kept", kept)
    return cleaned.withColumn("text", without_lines(F.col("text"), F.col("places"))).drop(*found.columns)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with all their columns.  Their ``text`` has no
    boilerplate lines any more, and ``n_chars``, if there, is its new length."""
    others = F.struct(*(name for name in docs.columns if name != "text")).alias("row")
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), others)
    passed = with_measures(rows).filter(~F.col("base_failed")).select("doc_id", "text", "text_hash", "row", "base_failed")
    good = _cleaned(passed, docs).filter("kept")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return good.select(*(new.get(name, F.col("row")[name]).alias(name) for name in docs.columns))


def judge_documents(docs: DataFrame) -> DataFrame:
    """The measures of every document, its ``text`` without boilerplate lines, and ``kept``: whether it
    passes every rule."""
    return _cleaned(with_measures(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))), docs)


def judge_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure, clean and judge every document of ``documents``; its ``source`` is the host."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judge_documents(read_corpus(spark, tables_dir, "documents")).select("doc_id", *measures, "kept", "text")
