"""Text column expressions, all evaluated inside the JVM.

Spark's regex engine is Java's, where ``\\w`` and ``\\s`` are ASCII-only.  The classes below give
the Unicode meaning the curation rules need: a word character is a letter, a number or ``_``;
white space includes the Unicode separators and the C0/C1 separators that ``str.isspace`` knows.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from trackprep.functions import presets

WORD_CHARS = r"\p{L}\p{N}_"
SPACE_CHARS = r"\s\p{Z}\x1c-\x1f\x85"
STRIP_PATTERN = rf"^[{SPACE_CHARS}]+|[{SPACE_CHARS}]+\z"
PUNCT_PATTERN = rf"[^{WORD_CHARS}{SPACE_CHARS}]"
PAREN_PATTERN = r"\([^)\n]*\)"
SQUARE_PATTERN = r"\[[^\]\n]*\]"
BRACKETS_PATTERN = f"{PAREN_PATTERN}|{SQUARE_PATTERN}"
LINE_BREAK_PATTERN = r"\r\n|\r|\n"
LETTER_RANGE = "À-ỹ"  # U+00C0 to U+1EF9 holds every Vietnamese letter outside a-z


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or only white space; null stays null."""
    return F.length(ustrip(c)) == 0


def stop_word_pattern(words=presets.TITLE_STOP_WORDS) -> str:
    alternation = "|".join(sorted(words, key=len, reverse=True))
    return rf"(?<![{WORD_CHARS}])(?:{alternation})(?![{WORD_CHARS}])"


def title_key_ascii(c: Column | str) -> Column:
    """First-pass duplicate key: lower-case, drop (..) then [..] spans, stop words and runs of
    four digits, keep only runs of a-z and 0-9 joined by single spaces.  Accents are lost."""
    t = F.lower(_col(c))
    t = F.regexp_replace(t, PAREN_PATTERN, "")
    t = F.regexp_replace(t, SQUARE_PATTERN, "")
    t = F.regexp_replace(t, stop_word_pattern(), "")
    t = F.regexp_replace(t, r"\p{Nd}{4}", "")
    t = F.regexp_replace(t, "[^a-z0-9]+", " ")
    return F.trim(t)


def title_key_vi(c: Column | str) -> Column:
    """Second-pass duplicate key: lower-case, drop (..) or [..] spans in one pass, stop words,
    keep runs of a-z, 0-9 and the Vietnamese letters joined by single spaces."""
    t = F.lower(_col(c))
    t = F.regexp_replace(t, BRACKETS_PATTERN, "")
    t = F.regexp_replace(t, stop_word_pattern(), "")
    # Same as one pass of [^a-z0-9<letters>]+ -> " ", but a character class listing 67 letters
    # is slow to test; a range pass first, then the listed letters only inside that range.
    t = F.regexp_replace(t, f"[^a-z0-9{LETTER_RANGE}]+", " ")
    t = F.regexp_replace(t, f"[{LETTER_RANGE}&&[^{presets.VIETNAMESE_LETTERS}]]+", " ")
    return F.trim(F.regexp_replace(t, " {2,}", " "))


def contains_any(c: Column | str, words) -> Column:
    """True when the lower-cased text contains any of ``words`` as a substring.

    The text is the one element of an array, so that it is lower-cased once and not for every word.
    """
    return F.exists(F.array(F.lower(_col(c))), lambda text: reduce(lambda a, b: a | b, [text.contains(w) for w in words]))


def delete_punctuation(c: Column | str) -> Column:
    """Remove every character that is not a word character or white space."""
    return F.regexp_replace(_col(c), PUNCT_PATTERN, "")


def word_count(c: Column | str) -> Column:
    """Words after deleting punctuation (so ``re-up`` is one word); null counts 0."""
    counted = F.regexp_count(delete_punctuation(c), F.lit(rf"[^{SPACE_CHARS}]+"))
    return F.coalesce(counted.cast("bigint"), F.lit(0).cast("bigint"))


def clean_search_text(c: Column | str) -> Column:
    """Search text: null as empty, bracket spans and punctuation deleted, stripped; case and
    inner spaces stay."""
    t = F.coalesce(_col(c), F.lit(""))
    t = F.regexp_replace(t, BRACKETS_PATTERN, "")
    return ustrip(delete_punctuation(t))


def percent_encode(c: Column | str) -> Column:
    """UTF-8 percent-encoding keeping ASCII letters, digits and ``_.-~/``; space is ``%20``.

    ``url_encode`` is form encoding, so the few characters where the two differ are mapped back.
    """
    t = F.url_encode(_col(c))
    for a, b in (("+", "%20"), ("*", "%2A"), ("%2F", "/"), ("%7E", "~")):
        t = F.replace(t, F.lit(a), F.lit(b))
    return t


def composed(c: Column | str) -> Column:
    """The text in composed Unicode form (NFC), which Spark has no function for."""

    def compose(texts: pd.Series) -> pd.Series:
        import unicodedata

        return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")

    return F.pandas_udf(compose, "string")(_col(c))


def split_lines(c: Column | str) -> Column:
    """Split text at ``\\r\\n``, ``\\r`` or ``\\n``."""
    return F.split(_col(c), LINE_BREAK_PATTERN)


def drop_lines_containing(c: Column | str, marker: str = "[") -> Column:
    """Delete every whole line (split at ``\\n``) that contains ``marker``; other lines stay."""
    lines = F.split(_col(c), "\n")
    kept = F.filter(lines, lambda line: ~line.contains(marker))
    return F.when(_col(c).isNull(), None).otherwise(F.array_join(kept, "\n"))


def video_id_from_url(c: Column | str) -> Column:
    """Link line to video ID: the stripped line after its last ``v=``, or the whole line."""
    s = ustrip(c)
    return F.when(s.contains("v="), F.substring_index(s, "v=", -1)).otherwise(s)


def video_id_from_file(c: Column | str) -> Column:
    """Audio file line to video ID: the stripped line with every ``.mp3`` removed."""
    return F.replace(ustrip(c), F.lit(".mp3"), F.lit(""))


def watch_url(video_id: Column | str, prefix: str = presets.WATCH_URL_PREFIX) -> Column:
    return F.concat(F.lit(prefix), _col(video_id))


def clean_reply_title(c: Column | str) -> Column:
    """Tidy a model reply into a title: strip, delete quotes, keep the first line, strip."""
    t = ustrip(c)
    t = F.translate(t, "\"'", "")
    t = F.substring_index(t, "\n", 1)
    return ustrip(t)


def with_computed(df, name: str, expr: Column):
    """Add ``name = expr`` so that ``expr`` is evaluated once per row.

    A filter on a projected column is pushed below the projection with the expression copied
    into it, so an expensive expression (a chain of regular expressions) would run twice.  A
    one-element generator produces the column instead; filters on it stay above.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
