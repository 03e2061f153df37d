"""Near-duplicate lyrics against exhaustive pair comparison; translation pieces."""

import itertools

from pyspark.sql import functions as F

from trackprep.operators.callbacks import text_pieces, transform_long_text
from trackprep.plans import texts


def shingle_set(text):
    words = text.lower().split()
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def test_near_duplicates_against_all_pairs(spark, sf001):
    rows = texts._snapshot(spark, sf001).filter(F.length("lyric") > 100).select("video_id", "lyric").collect()
    sets = [(r.video_id, shingle_set(r.lyric)) for r in rows]
    truth = {}
    for (a, sa), (b, sb) in itertools.combinations(sets, 2):
        if a == b or not sa or not sb:
            continue
        j = len(sa & sb) / len(sa | sb)
        key = (min(a, b), max(a, b))
        truth[key] = max(truth.get(key, 0.0), j)
    true_pairs = {k for k, j in truth.items() if j >= 0.8}
    got = {(r.video_a, r.video_b): r.jaccard for r in texts.near_duplicate_lyrics(spark, sf001).collect()}
    assert true_pairs, "the table should hold near-duplicate lyrics"
    assert len(true_pairs & set(got)) >= 0.95 * len(true_pairs)
    for pair, j in got.items():
        assert j >= 0.8 and abs(j - truth[pair]) < 1e-9


def test_pieces_rejoin_to_the_text(spark):
    long_text = "ạ" * 9001
    df = spark.createDataFrame([("a", long_text), ("b", ""), ("c", None), ("d", "x" * 4500)], "video_id STRING, lyric STRING")
    pieces = text_pieces(df, "video_id", "lyric", 4500).collect()
    by_id = {}
    for p in pieces:
        by_id.setdefault(p.video_id, []).append(p)
    assert {k: len(v) for k, v in by_id.items()} == {"a": 3, "b": 1, "d": 1}
    assert "".join(p.piece for p in sorted(by_id["a"], key=lambda p: p.piece_no)) == long_text
    assert by_id["b"][0].piece == "" and by_id["a"][0].n_pieces == 3


def test_translation_keeps_original_on_any_failure(spark):
    def upper_unless_marked(text):
        if "FAIL" in text:
            raise RuntimeError("made-up failure for the test")
        return text.upper()

    df = spark.createDataFrame([("a", "ab" * 3000), ("b", "x" * 4500 + "FAIL"), ("c", None)], "video_id STRING, lyric STRING")
    got = {r.video_id: r.translated for r in transform_long_text(df, "lyric", upper_unless_marked, 4500, "translated").collect()}
    assert got == {"a": "AB" * 3000, "b": "x" * 4500 + "FAIL", "c": None}


def test_identity_translation_is_a_round_trip(spark, sf001):
    rows = texts.translate_lyrics(spark, sf001).collect()
    assert all(r.translated == r.lyric for r in rows)


def test_song_titles_agree_with_stored_clean_titles(spark, sf001):
    rows = texts.extract_song_title(spark, sf001).join(
        texts._snapshot(spark, sf001).select("video_id", "clean_title"), "video_id"
    ).filter(F.length("clean_title") > 1).collect()
    agree = sum(1 for r in rows if r.song_title.lower() == r.clean_title.lower())
    assert agree >= 0.8 * len(rows)
