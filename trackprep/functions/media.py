"""Expressions over the stored per-video files: file-name roles, JSON metadata fields and
WebVTT subtitles.  JSON is parsed with Spark's variant type, so an absent key, a JSON null and
a value of the wrong type stay distinguishable and a corrupt file is just a null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackprep.functions.text import LINE_BREAK_PATTERN, ustrip

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def text_of(content: str = "content") -> Column:
    return F.col(content).cast("string")


def is_utf8(content: str = "content") -> Column:
    return F.is_valid_utf8(text_of(content))


def json_doc(content: str = "content") -> Column:
    """The content parsed as JSON (variant), null when it is not valid UTF-8 JSON."""
    return F.when(is_utf8(content), F.try_parse_json(text_of(content)))


def is_json_object(doc: Column) -> Column:
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def field(doc: Column, name: str) -> Column:
    """A top-level field as variant: SQL null when absent, a variant null for JSON null."""
    return F.variant_get(doc, f"$.{name}", "variant")


def field_type(doc: Column, name: str) -> Column:
    return F.schema_of_variant(field(doc, name))


def has_key(doc: Column, name: str) -> Column:
    return field(doc, name).isNotNull()


def string_field(doc: Column, name: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(field_type(doc, name) == "STRING", F.variant_get(doc, f"$.{name}", "string"))


def integer_field(doc: Column, name: str) -> Column:
    return F.when(field_type(doc, name).isin(*INTEGER_TYPES), F.try_variant_get(doc, f"$.{name}", "bigint"))


def number_field(doc: Column, name: str) -> Column:
    t = field_type(doc, name)
    numeric = t.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(doc, f"$.{name}", "double"))


def string_array_field(doc: Column, name: str) -> Column:
    """The field when it is an array of strings (nulls allowed), else null."""
    t = field_type(doc, name)
    return F.when(t.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.try_variant_get(doc, f"$.{name}", "array<string>"))


def name_with_suffix(file_name: str, suffix: str) -> Column:
    return F.col(file_name).endswith(suffix)


def strip_suffix(file_name: str, suffix: str) -> Column:
    return F.expr(f"substring({file_name}, 1, length({file_name}) - {len(suffix)})")


def vtt_lines(text: Column) -> Column:
    """WebVTT text to its lyric lines: strip lines, drop blanks, headers and timings, delete
    ``<...>`` tags (no second strip) and drop lines left empty."""
    lines = F.transform(F.split(text, LINE_BREAK_PATTERN), lambda l: ustrip(l))
    lines = F.filter(
        lines,
        lambda l: (l != "")
        & ~l.contains("WEBVTT")
        & ~l.contains("-->")
        & ~l.startswith("Kind:")
        & ~l.startswith("Language:"),
    )
    return F.filter(F.transform(lines, lambda l: F.regexp_replace(l, "<[^>]+>", "")), lambda l: l != "")


def collapse_repeats(lines_col: str) -> Column:
    """Drop an element equal to the previous kept element (equal neighbours collapse to one, a
    value returning later stays).  Takes a column name so the array is computed once."""
    lines = F.col(lines_col)
    return F.filter(lines, lambda l, i: (i == 0) | (l != F.get(lines, i - 1)))


LYRIC_SEPARATOR = " | "
