"""Scores the quality of texts by the votes of similar labelled texts.

A text is described by its words, by their shapes (``Word,`` has the shape ``Aa,``) and by how often a
word repeats the one before.  In scripts without spaces every character is a word.  Weighted by how rare they are, these terms span a space of a few
latent dimensions, found by singular value decomposition of a labelled sample.  Each text is
compared by cosine with all labelled texts, in blocks, and the ``NEIGHBOURS`` nearest vote with
their similarity as weight.

The sample has at most ``PER_LABEL`` texts of each label, so that what is sent to the workers
stays below 4 MB.  The same rows are chosen at every run.  Null and empty texts are all described
alike, by no term.  Repeated rows get equal scores.  Labels that are null or have no document are
ignored.  Without any label all scores are 0.5.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.llm.corpus import read_corpus
from trackprep.llm.word_runs import spaced
from trackprep.session import ship_package

PER_LABEL = 2_000
#: Terms for shapes, then for the words themselves, both by checksum.
SHAPES, WORDS = 1_024, 4_096
TERMS = SHAPES + WORDS
DIMENSIONS = 32
NEIGHBOURS = 15
#: Texts compared with the sample at once.
BLOCK = 512
#: Longer words count as several, so that each part of an unspaced string has its weight.
PIECE = 40


def _words(text: str | None) -> list[str]:
    """The words of ``text``, long ones in pieces."""
    words = spaced(text or "").split()
    if max(map(len, words), default=0) <= PIECE:
        return words
    return [word[at : at + PIECE] for word in words for at in range(0, len(word), PIECE)]


class _Terms(dict):
    """The two terms of each word, as one number: its shape times ``WORDS``, and the word without marks.
    Remembered for words seen before."""

    runs = re.compile(r"([^\W\d_])\1+|(\d)\d+|([^\w\s])\3+")
    marks = re.compile(r"^\W+|\W+$")

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        letters = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word)
        shape = self.runs.sub(lambda run: run[0][0], letters)
        name = self.marks.sub("", word.lower())
        number = (1 + crc32(shape.encode()) % (SHAPES - 1)) * WORDS + crc32(name.encode()) % WORDS
        self[word] = number
        return number


_terms = _Terms()


def term_weights(texts: list[str | None]) -> np.ndarray:
    """One row per text: the root of each term's share among the words."""
    out = np.zeros((len(texts), TERMS), np.float32)
    for n, text in enumerate(texts):
        words = _words(text)
        if words:
            shapes, names = np.divmod(np.fromiter(map(_terms.__getitem__, words), np.int64, len(words)), WORDS)
            out[n, :SHAPES] = np.bincount(shapes, minlength=SHAPES)
            out[n, SHAPES:] = np.bincount(names, minlength=WORDS)
            out[n, 0] = sum(map(eq, words, words[1:]))
            out[n] /= len(words)
    return np.sqrt(out)


def main_axes(rows: np.ndarray, rounds: int = 8) -> np.ndarray:
    """The ``DIMENSIONS`` main right singular vectors of ``rows``, by subspace iteration."""
    axes = np.random.default_rng(0).standard_normal((rows.shape[1], 2 * DIMENSIONS), np.float32)
    for _ in range(rounds):
        axes, _ = np.linalg.qr(rows.T @ (rows @ axes))
    _, _, turn = np.linalg.svd(rows @ axes, full_matrices=False)
    return np.ascontiguousarray(axes @ turn[:DIMENSIONS].T)


class Voters:
    """The labelled texts in their latent space."""

    def __init__(self, weights: np.ndarray, labels: np.ndarray):
        self.labels = labels.astype(np.float32)
        self.rarity = np.log((1 + len(weights)) / (1 + (weights > 0).sum(0))).astype(np.float32) + 1
        self.axes = main_axes(weights * self.rarity)
        self.vectors = self.place(weights)

    def place(self, weights: np.ndarray) -> np.ndarray:
        vectors = (weights * self.rarity) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The weighted share of ones among each text's neighbours; 0.5 where none is similar."""
        if not len(self.labels):
            return np.full(len(weights), 0.5)
        likeness = self.place(weights) @ self.vectors.T
        count = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(likeness, -count, axis=1)[:, -count:]
        votes = np.maximum(np.take_along_axis(likeness, near, 1), 0)
        total = votes.sum(1)
        return np.where(total > 0, (votes * self.labels[near]).sum(1) / np.maximum(total, 1e-9), 0.5).clip(0, 1)


def fit_voters(docs: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = PER_LABEL) -> Voters:
    """Voters from ``labels`` (``doc_id`` and the 0/1 column ``label``) and the texts of ``docs``."""
    ship_package(docs.sparkSession)
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).alias("label"))
    order = F.xxhash64("doc_id")
    chosen = [known.filter(F.col("label") == value).orderBy(order, "doc_id").limit(per_label) for value in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for row in term_weights(batch["text"].to_pylist())]
            yield pa.record_batch([batch["doc_id"], batch["label"], pa.array(rows, pa.binary())], ["doc_id", "label", "terms"])

    rows = sample.mapInArrow(describe, "doc_id long, label int, terms binary").dropDuplicates(["doc_id"]).toPandas()
    rows = rows.sort_values("doc_id")
    weights = np.frombuffer(b"".join(rows["terms"]), np.float32).reshape(-1, TERMS)
    return Voters(weights, rows["label"].to_numpy())


def score_texts(docs: DataFrame, voters: Voters) -> DataFrame:
    """``doc_id`` and ``score``: 0 to 1, higher the likelier label 1 is."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                scores = shared.value.scores(term_weights(part["text"].to_pylist()))
                yield pa.record_batch([part["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def score_corpus(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score all of ``documents`` by ``labels.quality``.  A quarter of the ids, by checksum, is held out:
    their labels are never learnt from, so they can measure the scores."""
    docs, labels = (read_corpus(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scored = score_texts(docs, fit_voters(docs, labels.filter(~held_out)))
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))
