"""Ordinary least squares for a few targets over array features, by the normal equations.

Each partition adds up its own Gram matrix ``A'A`` and moments ``A'y`` (``A`` is the feature
matrix with a leading column of ones) in one Arrow pass; Spark sums the partial results by
position, so the Spark driver only ever receives ``(d + 1)^2`` numbers, whatever the row count.  The
solve returns the minimum-norm solution, which is the ordinary least-squares fit also when
there are fewer rows than features.  Predictions are a plain column expression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackprep.session import ship_package

RCOND = 1e-10


def _partial_sums(dim: int, n_targets: int):
    size = (dim + 1) * (dim + 1) + (dim + 1) * n_targets

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for b in batches:
            if len(b) == 0:
                continue
            x = np.vstack([np.asarray(v, dtype=np.float64) for v in b["x"]])
            a = np.hstack([np.ones((len(b), 1)), x])
            y = np.column_stack([b[f"y{i}"].to_numpy(dtype=np.float64) for i in range(n_targets)])
            total += np.concatenate([(a.T @ a).ravel(), (a.T @ y).ravel()])
        yield pd.DataFrame({"pos": np.arange(size, dtype=np.int64), "value": total})

    return run


def fit_least_squares(
    df: DataFrame, features: str, targets: list[str], dim: int, penalty: float = 0.0
) -> list[tuple[float, list[float]]]:
    """``(intercept, coefficients)`` per target, minimising squared error over ``df`` plus ``penalty`` times the
    summed squares of the coefficients."""
    ship_package(df.sparkSession)
    rows = df.select(F.col(features).alias("x"), *[F.col(t).cast("double").alias(f"y{i}") for i, t in enumerate(targets)])
    sums = rows.mapInPandas(_partial_sums(dim, len(targets)), "pos BIGINT, value DOUBLE").groupBy("pos").agg(
        F.sum("value").alias("value")
    )
    values = np.zeros((dim + 1) * (dim + 1) + (dim + 1) * len(targets))
    for r in sums.collect():
        values[r["pos"]] = r["value"]
    k = dim + 1
    gram = values[: k * k].reshape(k, k) + np.diag([0.0] + [penalty] * dim)
    moments = values[k * k :].reshape(k, len(targets))
    beta = np.linalg.pinv(gram, rcond=RCOND, hermitian=True) @ moments
    return [(float(beta[0, j]), [float(v) for v in beta[1:, j]]) for j in range(len(targets))]


def predict(features: str, intercept: float, coefficients: list[float]) -> Column:
    """``intercept + features . coefficients`` as a column expression."""
    w = F.array(*[F.lit(c) for c in coefficients])
    products = F.zip_with(F.col(features), w, lambda x, c: x.cast("double") * c)
    return F.lit(intercept) + F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)
