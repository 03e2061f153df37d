"""Column expressions for titles, gates and search texts."""

import pytest
from pyspark.sql import functions as F

from trackprep.functions import presets
from trackprep.functions.text import (
    clean_reply_title,
    clean_search_text,
    drop_lines_containing,
    percent_encode,
    title_key_ascii,
    title_key_vi,
    ustrip,
    video_id_from_file,
    video_id_from_url,
    word_count,
)
from trackprep.operators.curate import passes_gate
from trackprep.plans.enrich import track_query


def one(spark, expr, value, schema="s STRING"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


KEYS = [
    ("Mưa Đêm (Official MV) [4K]", "m a m", "mưa đêm"),
    ("Múa Đêm - Lyrics Video", "m a m", "múa đêm"),
    ("Hello 2024 HD", "hello", "hello 2024"),
    ("Track 123456", "track 56", "track 123456"),
    ("[a(b]c)d", "ad", "c d"),
    ("(Audio)", "", ""),
    ("đhd hd", "hd", "đhd"),
    ("Ừ", "", "ừ"),
    ("hd hd hd live", "live", "live"),
]


@pytest.mark.parametrize("title,ascii_key,vi_key", KEYS)
def test_title_keys(spark, title, ascii_key, vi_key):
    assert one(spark, title_key_ascii("s"), title) == ascii_key
    assert one(spark, title_key_vi("s"), title) == vi_key


def test_decomposed_marks_split_vietnamese_key(spark):
    # "Mưa" written with a combining horn (decomposed), made up for the test.
    assert one(spark, title_key_vi("s"), "Mưa") == "mu a"


@pytest.mark.parametrize("text,count", [("don't re-up", 2), ("", 0), (None, 0), ("  a b\tc\n", 3)])
def test_word_count(spark, text, count):
    assert one(spark, word_count("s"), text) == count


def test_strip_uses_unicode_space(spark):
    assert one(spark, ustrip("s"), " \t x y \r\n　") == "x y"


def test_search_text_example(spark):
    assert one(spark, clean_search_text("s"), "Mưa Đêm (Live) - M-TP!") == "Mưa Đêm   MTP"
    assert one(spark, clean_search_text("s"), None) == ""


def test_percent_encoding_matches_path_quoting(spark):
    assert one(spark, percent_encode("s"), "Mưa a/b~c*d+e f_g.h-i") == "M%C6%B0a%20a/b~c%2Ad%2Be%20f_g.h-i"


def test_track_query(spark):
    df = spark.createDataFrame(
        [("T", None, "An Official Channel"), ("  ", "R", "An OFFICIAL"), (None, "Raw ", None)],
        "clean_title STRING, raw_title STRING, uploader STRING",
    ).select(track_query().alias("q"))
    assert [r.q for r in df.collect()] == ["T An", "R An OFFICIAL", "Raw  "]


def test_reply_title_cleanup(spark):
    assert one(spark, clean_reply_title("s"), '  "Don\'t Go"\nextra') == "Dont Go"


def test_section_lines_are_dropped(spark):
    assert one(spark, drop_lines_containing("s", "["), "[Chorus]\nla [x2]\n\nla") == "\nla"


def test_video_ids(spark):
    assert one(spark, video_id_from_url("s"), " https://x/watch?a=1&v=abc&t=30s\r") == "abc&t=30s"
    assert one(spark, video_id_from_url("s"), "short/abc") == "short/abc"
    assert one(spark, video_id_from_file("s"), " _a.mp3.mp3 ") == "_a"


GATE = [
    ("Mưa", 150.0, 30000, True, True),
    ("Mưa", 360.0, 30000, True, True),
    ("Mưa", 149.0, 30000, False, False),
    ("Mưa", 360.5, 30000, False, False),
    ("Mưa", None, 30000, False, False),
    ("Mưa", 200.0, 29999, False, False),
    ("Mưa", 200.0, None, False, False),
    ("Alive", 200.0, 50000, False, False),
    ("Last Dance", 200.0, 50000, True, False),
    ("Backstage", 200.0, 50000, False, True),
    ("", 200.0, 50000, False, False),
    (None, 200.0, 50000, False, False),
]


@pytest.mark.parametrize("title,duration,views,initial,supplement", GATE)
def test_gate(spark, title, duration, views, initial, supplement):
    df = spark.createDataFrame([(title, duration, views)], "title STRING, duration DOUBLE, view_count BIGINT")
    got = df.select(
        F.coalesce(passes_gate(presets.INITIAL_WORDS), F.lit(False)).alias("i"),
        F.coalesce(passes_gate(presets.SUPPLEMENT_WORDS), F.lit(False)).alias("s"),
    ).first()
    assert (got.i, got.s) == (initial, supplement)
