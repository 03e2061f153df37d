"""CSV and manifest sinks keep values exactly.  The rows are made up for the tests."""

from trackprep.plans.catalog import CATALOG_SCHEMA
from trackprep.sources.files import read_csv, write_csv, write_manifest


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    rows = [
        (1, "_lead", 'He said "hi", then\nleft', "  padded  ", 1.5, 7, "", "line1\r\nline2", ""),
        (2, "-dash", "NA", "null", 0.1 + 0.2, None, None, None, ""),
        (3, "x", None, "Ünïcödé ♪", None, 0, "a, b", "", None),
    ]
    df = spark.createDataFrame(rows, CATALOG_SCHEMA)
    path = str(tmp_path / "csv")
    write_csv(df, path, order=("rank",))
    back = {r.rank: tuple(r) for r in read_csv(spark, path, CATALOG_SCHEMA).collect()}
    for r in rows:
        got = back[r[0]]
        for want, have in zip(r, got):
            assert have == want or (want is None and have in (None, ""))
    first_part = sorted(p for p in (tmp_path / "csv").iterdir() if p.name.endswith(".csv"))[0]
    assert first_part.read_bytes().startswith("﻿".encode())


def test_manifest_append_only_when_rows(spark, tmp_path):
    path = str(tmp_path / "m")
    df = spark.createDataFrame([(2, "b"), (1, "a")], "o INT, url STRING")
    assert write_manifest(df, "url", path, order=("o",))
    assert not write_manifest(df.limit(0), "url", path, order=("o",), mode="append")
    assert write_manifest(df.filter("o = 1"), "url", path, order=("o",), mode="append")
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["a", "a", "b"]
