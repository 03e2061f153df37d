"""Catalogue matching equals an exhaustive comparison of every query with every track."""

import re

import pytest
from pyspark.sql import functions as F

from trackprep.plans import matching
from trackprep.plans.enrich import track_pending, track_query
from trackprep.sources.tables import SCHEMAS, read_table

WORD = re.compile(r"[^\W]+", re.UNICODE)


def toks(text):
    return set(WORD.findall(text.lower()))


@pytest.mark.parametrize("threshold", [0.5, 0.56, 0.8])
def test_index_finds_what_all_pairs_have(spark, sf001, threshold):
    queries = [r.query for r in read_table(spark, sf001, "title_snapshot").filter(track_pending())
               .select(track_query().alias("query")).distinct().collect()]
    tracks = read_table(spark, sf001, "tracks").filter(F.array_contains("markets", "VN")).collect()
    expected = {}
    for q in queries:
        qt = toks(q)
        best = None
        for t in tracks:
            tt = toks(" ".join([t.name] + [a.name for a in t.artists if a.name is not None]))
            if not qt or not tt:
                continue
            j = len(qt & tt) / len(qt | tt)
            if j >= threshold:
                key = (-j, -(t.popularity if t.popularity is not None else -1), t.track_id)
                best = min(best, key) if best else key
        if best:
            expected[q] = (best[2], -best[0])
    got = {r.query: (r.track_id, r.jaccard) for r in matching.match_catalog(
        spark.createDataFrame([(q,) for q in queries], "query STRING"),
        read_table(spark, sf001, "tracks").filter(F.array_contains("markets", "VN")), threshold).collect()}
    assert expected
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in expected.items()}


def test_short_sets_match_by_one_token(spark):
    tracks = [("t1", "One", 5), ("t2", "one", 7), ("t3", "one two", 9), ("t4", "", 9), ("t5", None, None)]
    rows = [(track_id, name, [], [], popularity, 0) for track_id, name, popularity in tracks]
    tracks = spark.createDataFrame(rows, SCHEMAS["tracks"])
    queries = spark.createDataFrame([("one",), ("two",), ("one three",), ("?",)], "query string")
    found = {row["query"]: (row["track_id"], row["jaccard"]) for row in matching.match_catalog(queries, tracks).collect()}
    assert found == {"one": ("t2", 1.0), "two": ("t3", 0.5), "one three": ("t2", 0.5)}


def test_candidates_hardly_grow_with_the_catalogue(spark, data_root):
    def per_query(tables):
        work = read_table(spark, tables, "title_snapshot").filter(track_pending())
        queries = work.select(track_query().alias("query")).distinct()
        queries = queries.select("query", matching.tokens(F.col("query")).alias("toks")).withColumn("n", F.size("toks"))
        sets = matching.catalog_sets(read_table(spark, tables, "tracks"))
        return matching.candidates(queries.filter("n > 0"), sets, 0.5).count() / queries.count()

    assert per_query(f"{data_root}/sf0.1") < 4 * per_query(f"{data_root}/sf0.01") + 1
