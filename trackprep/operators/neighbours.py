"""Nearest neighbours by cosine similarity, without comparing everything with everything.

Vectors are filed under the nearest of some hundred to thousand centres, fitted on a bounded sample.
A vector is compared with those filed under the centres closest to itself.  How many centres that
takes follows from the data: some vectors are compared with all others, and the number is the one
that would have found the wanted share of their true neighbours.

Cells with many vectors are cut into blocks and compared block by block, so no task holds a whole one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: At most so many centres, fitted on so many vectors each.
MAX_CENTRES, PER_CENTRE = 4096, 32
#: Fewer vectors than this are filed under one centre, so that all are compared.
SMALL = 1000
#: Vectors that are compared with all others to find out how many centres to look under.
PROBED = 200
#: Vectors of a cell that go to one task.
BLOCK = 20_000
#: Cosines that a task computes at once.
AT_ONCE = 1 << 20


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of length 1, from lists of equal length that aren't all 0."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small values stay in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _slices(rows: pa.RecordBatch | pa.Table, others: int) -> Iterator[pa.RecordBatch | pa.Table]:
    """``rows`` in parts that have at most ``AT_ONCE`` cosines with so many ``others``."""
    size = max(1, AT_ONCE // max(1, others))
    return (rows.slice(at, size) for at in range(0, rows.num_rows, size))


def _sample(points: DataFrame, rows: int, seed: int) -> pa.Table:
    return points.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(rows).toArrow()


def fit_centres(sample: np.ndarray, n: int, steps: int = 8) -> np.ndarray:
    """Centres of ``n`` groups of similar directions (spherical k-means)."""
    centres = sample[:n].copy()
    for _ in range(steps):
        nearest = np.concatenate([(part @ centres.T).argmax(1) for part in np.array_split(sample, len(sample) // 5000 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


def _best(cosines: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``size`` largest values of each row, leaving out those of -2."""
    size = min(size, cosines.shape[1])
    columns = np.argpartition(-cosines, size - 1, axis=1)[:, :size].ravel()
    rows = np.repeat(np.arange(len(cosines)), size)
    real = cosines[rows, columns] > -2
    return rows[real], columns[real]


def centres_needed(points: DataFrame, centres: np.ndarray, size: int, share: float) -> int:
    """How many of its closest centres a vector must look under to meet ``share`` of its neighbours."""
    probed = _sample(points, PROBED, seed=1)
    ids, queries = np.array(probed["id"].to_pylist(), object), _matrix(probed["vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole, max(len(queries), len(centres)))):
            rows = _matrix(batch["vector"])
            cosines = queries @ rows.T
            cosines[ids[:, None] == np.array(batch["id"].to_pylist(), object)[None, :]] = -2
            query, found = _best(cosines, size)
            cells = (rows @ centres.T).argmax(1)
            arrays = [pa.array(query), pa.array(cosines[query, found]), pa.array(cells[found])]
            yield pa.record_batch(arrays, ["query", "cosine", "cell"])

    order = Window.partitionBy("query").orderBy(F.desc("cosine"))
    true = points.mapInArrow(compare, "query long, cosine double, cell long").withColumn("n", F.row_number().over(order))
    true = true.filter(F.col("n") <= size).select("query", "cell").toPandas()  # PROBED * size rows
    if true.empty:
        return 1
    place = np.argsort(np.argsort(-(queries @ centres.T), axis=1), axis=1)
    return int(np.quantile(place[true["query"], true["cell"]], share, method="higher")) + 1


def nearest(points: DataFrame, size: int, share: float = 0.98) -> DataFrame:
    """``id``, ``neighbour`` and ``cosine``: for each of ``points`` (distinct ``id``, ``vector``) the ``size``
    others most like it, or all if there are fewer.

    At least about ``share`` of them are the true ones; every cosine is exact.  ``points`` is read several
    times, so pass a saved table.
    """
    n = points.count()
    n_centres = min(int(n**0.5), MAX_CENTRES) if n >= SMALL else 1
    sample = _sample(points, n_centres * PER_CENTRE, seed=0)
    if not n:
        return points.select("id", F.col("id").alias("neighbour"), F.lit(0.0).alias("cosine"))
    centres = fit_centres(_matrix(sample["vector"]), n_centres)
    needed = centres_needed(points, centres, size, share) if n_centres > 1 else 1

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole, n_centres)):
            cells = (_matrix(batch["vector"]) @ centres.T).argmax(1)
            yield pa.record_batch([batch["id"], batch["vector"], pa.array(cells)], ["id", "vector", "cell"])

    element = points.schema["vector"].dataType.simpleString()
    kind = points.schema["id"].dataType.simpleString()
    filed = points.select("id", "vector").mapInArrow(file, f"id {kind}, vector {element}, cell long")
    held = np.zeros(n_centres, np.int64)
    for cell, count in filed.groupBy("cell").count().collect():  # a row per centre
        held[cell] = count

    def look_under(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole, n_centres)):
            order = np.argsort(-(_matrix(batch["vector"]) @ centres.T), axis=1)
            enough = (np.cumsum(held[order], axis=1) <= size).sum(1) + 1  # cells that hold size others
            taken = np.arange(n_centres)[None, :] < np.maximum(needed, enough)[:, None]
            taken &= held[order] > 0
            row, place = np.nonzero(taken)
            arrays = [batch["id"].take(pa.array(row)), batch["vector"].take(pa.array(row)), pa.array(order[row, place])]
            yield pa.record_batch(arrays, ["id", "vector", "cell"])

    queries = points.select("id", "vector").mapInArrow(look_under, f"id {kind}, vector {element}, cell long")
    asking = np.zeros(n_centres, np.int64)
    for cell, count in queries.groupBy("cell").count().collect():  # a row per centre
        asking[cell] = count
    # Both sides of a large cell are cut into parts, and every part of one meets every part of the other.
    held_parts, asking_parts = (
        F.get(F.lit((-(-counts // BLOCK)).tolist()), F.col("cell").cast("int")) for counts in (held, asking)
    )

    def one_of(parts: Column) -> Column:
        return F.pmod(F.xxhash64("id"), parts)

    def each_of(parts: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))

    filed = filed.filter(asking_parts > 0)
    filed = filed.withColumn("held_part", one_of(held_parts)).withColumn("asking_part", each_of(asking_parts))
    queries = queries.withColumn("asking_part", one_of(asking_parts)).withColumn("held_part", each_of(held_parts))

    def compare(held: pa.Table, asking: pa.Table) -> pa.Table:
        out = []
        if held.num_rows:
            rows, names = _matrix(held["vector"]), np.array(held["id"].to_pylist(), object)
            for part in _slices(asking, held.num_rows):
                cosines = _matrix(part["vector"]) @ rows.T
                who = np.array(part["id"].to_pylist(), object)
                # Leave a vector out of its own neighbours; it occurs once at most.
                cosines[who[:, None] == names[None, :]] = -2
                query, found = _best(cosines, size)
                out.append((who[query], names[found], cosines[query, found]))
        columns = [np.concatenate(column) for column in zip(*out)] if out else [[], [], []]
        types = [held.schema.field("id").type, held.schema.field("id").type, pa.float64()]
        arrays = [pa.array(column, type_) for column, type_ in zip(columns, types, strict=True)]
        return pa.table(arrays, ["id", "neighbour", "cosine"])

    keys = ["cell", "held_part", "asking_part"]
    found = filed.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        compare, f"id {kind}, neighbour {kind}, cosine double"
    )
    order = Window.partitionBy("id").orderBy(F.desc("cosine"), "neighbour")
    return found.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= size).drop("n")
