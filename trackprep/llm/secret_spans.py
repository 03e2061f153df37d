"""Finds credentials in texts: known shapes first, then strings too random to be language.

Known shapes are assignments to secret-looking names, cloud access keys and long hexadecimal
strings.  Beyond them, strings of letters and digits or of both cases are measured by the Shannon entropy
of every window of ``WINDOW`` characters.  The counts behind it change by one character in and
one out per step.  Each character class has its own threshold, as hexadecimal strings can't be as
random as those of all letters.  Identifiers and placeholders of common harmless forms are let off.

Positions count code points, ends are exclusive.  Null and empty texts have no spans.  Repeated
rows are each searched.  Everything runs as column expressions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.functions.text import with_computed
from trackprep.llm.corpus import read_corpus

#: Kind, pattern, group that must reach a length, and that length; in order of precedence.
KNOWN = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
WINDOW = 20
#: Character class, its characters, and the bits per character from which a window is random.
CLASSES = (("hexadecimal", "0-9a-fA-F", 3.0), ("base64", "A-Za-z0-9+/_=-", 3.8))
#: Words as in names like ``readHTTPReplyOf``: lower case of three letters or more, short ones with a
#: vowel, and capitals.  Six consonants of one case in a row are no word.
WORDS = (
    r"(?!.*(?:[b-df-hj-np-tv-xz]{6}|[B-DF-HJ-NP-TV-XZ]{6}))"
    r"(?:[A-Z]?[a-z]{3,}+|(?:[A-Z]?(?:[aeiouy][a-z]?|[a-z][aeiouy])|[AEIOU][a-z]{1,2})(?![a-z])"
    r"|[A-Z]{2,}(?![a-z])|[AI](?=[A-Z])|[-_/=+]++)*+"
)
#: Strings that are no secrets: UUIDs, dates and versions, words with a short number, and placeholders.
HARMLESS = (
    rf"(?i)^([0-9a-f]{{8}}(-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}|v?[0-9]+([-_/][0-9a-z]{{1,4}})+|(?-i:{WORDS})[0-9]{{0,4}}"
    r"|.*(example|sample|placeholder|x{6}|0{6}|123456).*)$"
)
_SPANS = "array<struct<start: int, kind: int, end: int, name: string>>"


def _matches(text: Column, pattern: str, group: int, keep, kind: int, name: str) -> Column:
    """Spans of the matches of ``pattern`` for whose ``group`` ``keep`` holds."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def add(seen: Column, part: Column) -> Column:
        start = seen["end"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.lit(name).alias("name"))
        found = F.when(keep(part["value"]), F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        return F.struct(end.alias("end"), found.alias("spans"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(parts, start, add, lambda seen: seen["spans"])


def _reaches(least: int, value: Column) -> Column:
    return F.length(value) >= least


def window_entropy(value: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of ``WINDOW`` characters in a row."""

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def over(chars: Column) -> Column:
        alphabet = F.array_distinct(chars)

        def step(seen: Column, at: Column) -> Column:
            new, old = F.get(chars, at), F.get(chars, at - WINDOW)
            into, out = F.array_position(alphabet, new) - 1, F.coalesce(F.array_position(alphabet, old) - 1, F.lit(-1))
            more, less = F.get(seen["counts"], into), F.coalesce(F.get(seen["counts"], out), F.lit(0))
            same = into == out
            total = seen["total"] + F.when(same, 0.0).otherwise(
                weight(more + 1) - weight(more) + F.when(out >= 0, weight(less - 1) - weight(less)).otherwise(0.0)
            )
            counts = F.transform(
                seen["counts"], lambda n, i: n + (i == into).cast("int") - (i == out).cast("int")
            )
            bits = F.log2(F.lit(float(WINDOW))) - total / WINDOW
            best = F.when(at >= WINDOW - 1, F.greatest(seen["best"], bits)).otherwise(seen["best"])
            return F.struct(counts.alias("counts"), total.alias("total"), best.alias("best"))

        start = F.struct(
            F.transform(alphabet, lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best")
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, step, lambda seen: seen["best"])

    return F.get(F.transform(F.array(F.split(value, "")), over), F.lit(0))


def _is_random(value: Column) -> Column:
    """Whether a candidate string has a window above the threshold of its character class."""
    limit = F.lit(CLASSES[-1][2])
    for _, chars, bits in reversed(CLASSES[:-1]):
        limit = F.when(value.rlike(f"^[{chars}]+$"), bits).otherwise(limit)
    return F.when(value.isNotNull() & ~value.rlike(HARMLESS), window_entropy(value) >= limit).otherwise(False)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: per secret its ``start``, ``kind`` (number), ``end`` and ``name``,
    by start, then kind.  Random strings within a known shape aren't reported again."""
    long_string = rf"[{CLASSES[-1][1]}]"
    with_digit, both_cases = "(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])", "(?=[A-Z+/_=-]*[a-z])(?=[a-z+/_=-]*[A-Z])"
    candidate = rf"(?<!{long_string})(?:{with_digit}|{both_cases}){long_string}{{{WINDOW},}}"
    text, nothing = F.coalesce("text", F.lit("")), F.array().cast(_SPANS)
    found = []
    for kind, (name, pattern, group, least) in enumerate(KNOWN):
        # hexadecimal runs are everywhere; only long ones are worth taking the text apart
        worth = pattern.replace("+", f"{{{least},}}") if name == "hex" else pattern
        spans = _matches(text, worth, group, partial(_reaches, least), kind, name)
        found.append(F.when(text.rlike(worth), spans).otherwise(nothing))
    rows = with_computed(docs.select("doc_id", text.alias("text")), "known", F.flatten(F.array(*found)))
    random = _matches(F.col("text"), candidate, 0, _is_random, len(KNOWN), "random")
    rows = with_computed(rows, "random", F.when(F.col("text").rlike(candidate), random).otherwise(nothing))
    fresh = F.filter(
        "random",
        lambda new: ~F.exists("known", lambda old: (old["start"] <= new["start"]) & (new["end"] <= old["end"])),
    )
    return rows.select("doc_id", F.array_sort(F.concat("known", fresh)).alias("spans"))


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")


def scan_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document of ``documents``: counts by kind, all spans, and a digest of the
    known shapes, by which two scans can be compared."""
    found = find_secrets(read_corpus(spark, tables_dir, "documents"))
    names = F.transform("spans", lambda s: s["name"])
    counts = [
        (F.size("spans") - F.size(F.array_remove(names, name))).cast("long").alias(f"n_{name}") for name, *_ in KNOWN
    ]
    known = F.filter("spans", lambda s: s["kind"] < len(KNOWN))
    return found.select(
        "doc_id", *counts, F.sha2(_listing(known), 256).alias("base_sha256"), _listing(F.col("spans")).alias("spans")
    )
