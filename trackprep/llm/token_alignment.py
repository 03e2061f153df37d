"""Aligns the tokens that two vocabularies give the same text.

Both tokenizers are seen as sparse matrices over the bytes of the text, in compressed rows: A has a row
per token of the first and a column per byte, B likewise.  The row products of A and B transposed hold
the bytes that two tokens share, so their entries are the links.  Where tokens of both end together,
the text falls into groups; the same product over tokens and groups links all tokens of a group.

Two passes cover a corpus.  The first saves every document's links and counts how often each pair of
ids is linked anywhere; the second looks these counts up.  Pairs are as many as two vocabularies allow,
so only the ``FREQUENT`` commonest go to every worker, and the rest are joined, of which none can be
common enough to crowd a task.

A text is read with a space before it.  Texts that are null, empty, or can't be put together again from
either tokens have no tokens: their counts are 0 and their groups ''.  Rows with equal or null
``doc_id`` all stay.  An empty table gives an empty table.  Long texts are aligned in stretches.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.llm.corpus import read_corpus
from trackprep.llm.token_blocks import TextEncoder
from trackprep.session import materialise, run_dir, ship_package

#: Words that are aligned at a time, and letters in the words whose tokens a worker remembers.
STRETCH, REMEMBERED = 100_000, 7_000_000
#: Pairs of ids whose counts go to every worker.
FREQUENT = 1 << 20
#: Links that a worker sorts at a time.
LINKS_HELD = 4_000_000


class Rows(NamedTuple):
    """A sparse matrix in compressed rows: row i has the ``columns`` from ``ends[i]`` to ``ends[i + 1]``."""

    ends: np.ndarray
    columns: np.ndarray


def row_products(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gustavson's product of two matrices of ones: rows, columns and values of its entries.

    Each row of the result adds up the rows of ``right`` that a row of ``left`` names.  Tokens, bytes
    and groups all follow the text, so equal entries come one after the other.
    """
    sizes = np.diff(right.ends)[left.columns]
    row = np.repeat(np.repeat(np.arange(len(left.ends) - 1), np.diff(left.ends)), sizes)
    within = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    column = right.columns[np.repeat(right.ends[left.columns], sizes) + within]
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (column[1:] != column[:-1])
    starts = np.flatnonzero(first)
    return row[starts], column[starts], np.diff(np.append(starts, len(row)))


def transposed(rows: Rows, n_columns: int) -> Rows:
    """``rows`` by column, where the columns of each row follow those of the row before."""
    row = np.repeat(np.arange(len(rows.ends) - 1), np.diff(rows.ends))
    return Rows(np.searchsorted(rows.columns, np.arange(n_columns + 1)), row)


class Aligned(NamedTuple):
    """Tokens of a stretch of text: the group of each, and the links (positions in either list)."""

    groups_a: np.ndarray
    groups_b: np.ndarray
    links: tuple[np.ndarray, np.ndarray]


def align(lengths_a: np.ndarray, lengths_b: np.ndarray) -> Aligned:
    """Align two cuts of the same bytes, given the bytes of every token."""
    ends_a, ends_b = (np.concatenate([[0], np.cumsum(lengths)]) for lengths in (lengths_a, lengths_b))
    places = np.arange(ends_a[-1])
    links = row_products(Rows(ends_a, places), transposed(Rows(ends_b, places), len(places)))[:2]
    ending = np.zeros(len(places) + 1, np.int8)
    ending[ends_a[1:]] += 1
    ending[ends_b[1:]] += 1
    before = np.cumsum(ending == 2)  # groups that end at or before a byte
    return Aligned(before[ends_a[1:] - 1], before[ends_b[1:] - 1], links)


def group_links(aligned: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of tokens that lie in one group, as positions in either list."""
    n = int(aligned.groups_a[-1]) + 1 if len(aligned.groups_a) else 0
    by_token = Rows(np.arange(len(aligned.groups_a) + 1), aligned.groups_a)
    by_group = transposed(Rows(np.arange(len(aligned.groups_b) + 1), aligned.groups_b), n)
    return row_products(by_token, by_group)[:2]


class WordTokens(dict):
    """The packed ids that both tokenizers give a word after a space, or None where the second's don't give
    the word back.  (Byte-level ids always do.)

    Neither joins a space to what stands before it, so words can be taken apart and remembered.
    """

    gap = re.compile(r"(?<=\S) ")
    run = re.compile(r"\s\s")

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece

        super().__init__()
        self.letters = 0
        self.first = TextEncoder(byte_file, control_as_text=True)
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        ids = range(len(self.second))
        pieces = [self.second.id_to_piece(n) for n in ids]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError(f"{piece_file} joins words")
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(n) else piece.replace("▁", " ").encode()
            for n, piece in enumerate(pieces)
        ]
        self.lengths_b = np.array([*map(len, self.bytes_b)])
        spelt = self.first.tokenizer.get_vocab(with_added_tokens=False)
        self.lengths_a = np.zeros(max(spelt.values()) + 1, np.int64)
        for piece, n in spelt.items():
            self.lengths_a[n] = len(piece)  # a letter per byte
        self.space = self.second.piece_to_id("▁")
        #: Decimal ids by id and what follows: "," within a group, "|" or ";" after it.
        longest = max(len(self.lengths_a), len(self.lengths_b))
        self.names = [f"{n}{mark}" for n in range(longest) for mark in ",|;"]

    def cut(self, text: str) -> list[str]:
        """The words of ``text``, each without the space before it."""
        return self.gap.split(text) if self.run.search(" " + text) else text.split(" ")

    def learn(self, texts: list[list[str]]) -> None:
        """Remember the ids of all words of ``texts``; those of earlier texts go when they take too much
        room."""
        if self.letters > REMEMBERED:
            self.clear()
            self.letters = 0
        words = list({word for text in texts for word in text if word not in self})
        self.letters += sum(map(len, words))
        for word, ids in zip(words, self.second.encode(words, num_threads=1), strict=True):
            ids = ids or [self.space]  # of a space with nothing after it
            first = self.first.later.encode_word(word)
            data = (" " + word).encode()
            whole = b"".join(map(self.bytes_b.__getitem__, ids)) == data
            self[word] = (first, array("i", ids).tobytes()) if whole else None

    def stretches(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of a text, some words at a time; none if it can't be put together again."""
        found = [*map(self.__getitem__, words)]
        if None in found:
            return
        for at in range(0, len(found), STRETCH):
            a = b"".join([first for first, _ in found[at : at + STRETCH]])
            b = b"".join([second for _, second in found[at : at + STRETCH]])
            yield np.frombuffer(a, self.first.kind), np.frombuffer(b, "<i4")

    def spell_groups(self, a: np.ndarray, b: np.ndarray, aligned: Aligned) -> str:
        """``a1,a2|b1;a3|b2;``: the ids of every group."""
        ends_a = np.append(np.diff(aligned.groups_a) > 0, True)
        ends_b = np.append(np.diff(aligned.groups_b) > 0, True)
        names = np.empty(len(a) + len(b), np.int64)
        before_a = np.append(0, np.flatnonzero(ends_b)[:-1] + 1)[aligned.groups_a]
        before_b = (np.flatnonzero(ends_a) + 1)[aligned.groups_b]
        names[np.arange(len(a)) + before_a] = a * np.int64(3) + ends_a
        names[np.arange(len(b)) + before_b] = b * np.int64(3) + ends_b * 2
        return "".join(map(self.names.__getitem__, names.tolist()))


@lru_cache(1)
def _words(byte_file: str, piece_file: str) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(byte_file, piece_file)


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary, wide boolean"


def align_texts(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per document the number of tokens of either kind, ``groups`` (``a1,a2|b1;a3|b2,b3``: decimal ids)
    and ``links``: an integer for every two tokens that share a byte, the first's id in its upper half.
    They take 64 bits if ``wide``, else 32, which is enough for ids below 65,536.

    ``byte_file`` is a byte-level BPE file of the tokenizers library, ``piece_file`` a sentencepiece
    model with byte fallback; both must be readable under the same path on every worker.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(byte_file, piece_file)

        wide = max(len(words.lengths_a), len(words.lengths_b)) > 1 << 16
        kind, half = (np.int64, 32) if wide else (np.uint32, 16)

        def read(text: list[str]) -> tuple[int, int, int, str, bytes, bool]:
            n_a = n_b = n_groups = 0
            groups, links = [], []
            for a, b in words.stretches(text):
                aligned = align(words.lengths_a[a], words.lengths_b[b])
                n_a, n_b, n_groups = n_a + len(a), n_b + len(b), n_groups + int(aligned.groups_a[-1]) + 1
                groups.append(words.spell_groups(a, b, aligned))
                links.append((a[aligned.links[0]].astype(kind) << half | b[aligned.links[1]].astype(kind)).tobytes())
            return n_a, n_b, n_groups, "".join(groups)[:-1], b"".join(links), wide

        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = [words.cut(text) if text else [] for text in part["text"].to_pylist()]
                words.learn(texts)
                columns = zip(*map(read, texts), strict=True)
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.bool_()]
                arrays = [pa.array(column, type_) for column, type_ in zip(columns, kinds, strict=True)]
                names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "links", "wide"]
                yield pa.record_batch([part["doc_id"], *arrays], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _ALIGNED)


def _links(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Each row's links as 64-bit pairs of ids."""
    for links, wide in zip(batch["links"], batch["wide"].to_pylist(), strict=True):
        found = np.frombuffer(links.as_buffer(), "<i8" if wide else "<u4").astype(np.int64)
        yield found if wide else (found >> 16 << 32) | (found & 0xFFFF)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``n``: how many links of the corpus hold two ids.  Every task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0

        def total() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_counts=True)
            return pa.record_batch([pa.array(pairs), pa.array(n)], ["pair", "n"])

        for batch in batches:
            for links in _links(batch):
                held.append(links)
                n_held += len(links)
                if n_held > LINKS_HELD:
                    yield total()
                    held, n_held = [], 0
        yield total()

    return aligned.select("links", "wide").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def frequent_from(counts: DataFrame) -> int:
    """The least power of two such that at most ``FREQUENT`` pairs are linked so often."""
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    taken, least = 0, 62
    for row in sizes:  # one row per power of two
        taken += row["count"]
        if taken > FREQUENT:
            break
        least = row["power"]
    return 1 << least


def add_counts(aligned: DataFrame, out_dir: str) -> DataFrame:
    """``aligned`` (a saved table with ``row``, ``links``, ``wide`` and others) with ``n_links``, ``n_best`` and
    ``count_sum`` in place of the links.

    A link's count is how many links of the corpus hold the same two ids.  It is one of the best where no
    other id of the first vocabulary is linked with the same id of the second more often.
    """
    spark = aligned.sparkSession
    counts = materialise(pair_counts(aligned), f"{out_dir}/pairs")
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    best = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))  # a row per id of a vocabulary
    counts = counts.join(F.broadcast(best), second == F.col("second"))
    counts = counts.select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    least = frequent_from(counts)
    frequent = counts.filter(F.col("n") >= least).orderBy("pair").toPandas()  # FREQUENT rows at most
    known = spark.sparkContext.broadcast([frequent[name].to_numpy() for name in ("pair", "n", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = (np.append(column, -1) for column in known.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                links = [*_links(part)]
                ends = np.cumsum([0, *map(len, links)])
                joined = np.concatenate(links)
                place = np.searchsorted(pairs[:-1], joined)
                found = pairs[place] == joined
                sums = [np.concatenate([[0], np.cumsum(np.where(found, column[place], 0))]) for column in (best, n)]
                rare_ends = np.concatenate([[0], np.cumsum(~found)])[ends].astype(np.int32)
                arrays = [
                    part["row"],
                    pa.array(np.diff(ends)),
                    *(pa.array(np.diff(total[ends])) for total in sums),
                    pa.ListArray.from_arrays(rare_ends, joined[~found]),
                ]
                yield pa.record_batch(arrays, ["row", "n_links", "n_best", "count_sum", "rare"])

    schema = "row long, n_links long, n_best long, count_sum long, rare array<long>"
    sums = materialise(aligned.select("row", "links", "wide").mapInArrow(look_up, schema), f"{out_dir}/sums")
    rare = sums.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
    rare = rare.join(counts.filter(F.col("n") < least), "pair").select(
        "row",
        F.lit(0).cast("long").alias("n_links"),
        (F.col("best") * F.col("times")).alias("n_best"),
        (F.col("n") * F.col("times")).alias("count_sum"),
    )
    sums = sums.drop("rare").union(rare).groupBy("row").agg(
        *(F.sum(name).alias(name) for name in ("n_links", "n_best", "count_sum"))
    )
    return aligned.drop("links", "wide").join(sums, "row").drop("row")


def align_corpus(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Align the byte-level and the sentencepiece tokens of all ``documents``, and tell for each how usual
    its links are in the corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    out_dir = out_dir or run_dir(spark, "token-alignment")
    docs = read_corpus(spark, tables_dir, "documents")
    aligned = align_texts(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    aligned = aligned.withColumns({"row": F.monotonically_increasing_id(), "groups": _digest("groups")})
    counted = add_counts(materialise(aligned, f"{out_dir}/aligned"), out_dir)
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def _digest(name: str):
    """The SHA-256 of a string column, or '' where it is empty."""
    return F.when(F.col(name) == "", "").otherwise(F.sha2(name, 256))
