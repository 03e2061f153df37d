"""Similar songs against an exact search over all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from trackprep.operators import neighbours
from trackprep.plans import affect, similar


def exact(features, size=10):
    ids = [*features]
    rows = np.array([features[name] for name in ids], float)
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    cosines = rows @ rows.T
    return {
        name: dict(zip(np.delete(ids, n), np.delete(cosines[n], n))) for n, name in enumerate(ids)
    }


def check(found, features, share, size=10):
    want, hits, rows = exact(features), 0, 0
    by_song = {}
    for row in found:
        by_song.setdefault(row["video_id"], []).append(row)
    assert set(by_song) == set(features) or len(features) == 1
    for name, near in by_song.items():
        assert sorted(row["rank"] for row in near) == [*range(1, min(size, len(features) - 1) + 1)]
        assert len({row["neighbour_id"] for row in near}) == len(near)
        least = sorted(want[name].values())[-len(near)]
        for row in near:
            assert row["cosine"] == pytest.approx(want[name][row["neighbour_id"]], abs=1e-9)
            hits, rows = hits + (row["cosine"] >= least - 1e-6), rows + 1
    assert hits >= share * rows


def test_similar_songs(spark, data_root, out_dir):
    tables = f"{data_root}/sf0.1"
    features = {row["video_id"]: row["features"] for row in affect.fuse_song_vectors(spark, tables).collect()}
    assert len(features) > neighbours.SMALL
    check(similar.similar_songs(spark, tables, out_dir).collect(), features, 0.95)


def test_copies_cut_cells_and_odd_rows(spark, out_dir, monkeypatch):
    monkeypatch.setattr(neighbours, "SMALL", 10)
    monkeypatch.setattr(neighbours, "BLOCK", 7)
    chance = np.random.default_rng(3)
    features = {f"song{n}": chance.normal(size=4).tolist() for n in range(60)}
    features |= {f"copy{n}": [1.0, 2.0, 3.0, 4.0] for n in range(30)}
    features |= {"double": [2.0, 4.0, 6.0, 8.0], "huge": [1e200, 0.0, 0.0, 0.0]}
    unusable = [("zero", [0.0] * 4), ("nan", [float("nan"), 1.0, 1.0, 1.0]), ("null", [None, 1.0, 1.0, 1.0]), ("none", None)]
    rows = spark.createDataFrame([*features.items(), *unusable], "video_id string, features array<double>")
    check(similar.rank_similar(rows, out_dir).collect(), features, 0.9)


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_songs(spark, out_dir, n):
    features = {f"s{k}": [1.0, float(k)] for k in range(n)}
    rows = spark.createDataFrame([*features.items()], "video_id string, features array<double>")
    found = similar.rank_similar(rows, out_dir).collect()
    assert len(found) == n * (n - 1)
    if n > 1:
        check(found, features, 1.0)


@pytest.mark.parametrize("others", [0, 1, 1000, 20_000, 10_000_000])
def test_tasks_compute_a_bounded_number_of_cosines_at_once(others):
    rows = pa.table({"id": range(10_000)})
    parts = [*neighbours._slices(rows, others)]
    assert pa.concat_tables(parts) == rows
    assert all(part.num_rows == 1 or part.num_rows * others <= neighbours.AT_ONCE for part in parts)
