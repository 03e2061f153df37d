"""Removes passages that an earlier document has too: exact substrings of ``LENGTH`` bytes or more.

A byte goes when some string of ``LENGTH`` bytes over it also starts in a document with a smaller
``doc_id``.  Matches don't cross documents, and all are judged on the input, so the order of work
doesn't matter.

Equal strings have to meet without every string being sent around.  Each string of ``LENGTH``
bytes is filed under the least hash among its substrings of ``SEED`` bytes, its key.  Neighbouring
strings mostly share their key, so a text becomes a few keyed pieces:

1. keys alone, packed, show which of them more than one document has;
2. pieces under such keys are sorted by key and content, on disk where they don't fit into memory;
3. of equal pieces, all but that of the first document are repeats as a whole; what remains, one
   piece of each content, is compared string by string.

Null and empty texts stay empty.  Rows with equal ``doc_id`` count as one document with the first of
their texts; rows without ``doc_id`` are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackprep.llm.corpus import free_shuffles, one_text_each, read_corpus
from trackprep.session import materialise, run_dir, ship_package

LENGTH = 50
SEED = 24
#: Documents per group of keys that one task looks at together.
_GROUP_DOCS = 2_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Pieces are sorted and compared in so many turns, each with its share of the keys, to need less disk.
TURNS = 2
#: Bytes whose strings are compared at once.
_CHUNK = 8 << 20


def _spread(values: np.ndarray) -> np.ndarray:
    """Hashes whose order says nothing about the order of ``values``."""
    values = values * _FACTOR
    return (values ^ (values >> np.uint64(32))) * _FACTOR


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every substring of ``size`` bytes, put together from ever longer halves."""
    powers, step = {1: data.astype(np.uint64) + np.uint64(1)}, 1
    while step * 2 <= size:
        half = powers[step]
        powers[step * 2] = half[:-step] * np.uint64(pow(int(_FACTOR), step, 1 << 64)) + half[step:]
        step *= 2
    out, done = None, 0
    count = len(data) - size + 1
    for step in sorted(powers, reverse=True):
        if size - done >= step:
            part = powers[step][done : done + count]
            out = part if out is None else out * np.uint64(pow(int(_FACTOR), step, 1 << 64)) + part
            done += step
    return _spread(out)


def string_keys(data: np.ndarray) -> np.ndarray:
    """The key of every string of ``LENGTH`` bytes."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64)
    least, width, wanted = _hashes(data, SEED), 1, LENGTH - SEED + 1
    while width * 2 <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(data) - LENGTH + 1], least[wanted - width :])


def short_keys(keys: np.ndarray) -> np.ndarray:
    """Half of each key's hash: enough to tell keys of a group or of a document apart, at half the size.

    The few different keys that look the same so only add pieces that match nothing.
    """
    return _spread(keys).astype(np.uint32)


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


def _bytes(text: pa.StringScalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)


def shared_keys(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``keys``: packed lists of the document's short keys that other documents have too, by ``part`` of all keys."""
    groups = 1 << max(6, (docs.count() // _GROUP_DOCS).bit_length())
    shift = np.uint64(64 - groups.bit_length() + 1)

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _GROUP_DOCS):
                part = batch.slice(at, _GROUP_DOCS)
                found = [np.unique(string_keys(_bytes(text))) for text in part["text"]]
                keys = np.concatenate(found)
                owners = np.repeat(part["doc_id"].to_numpy(), [len(k) for k in found])
                group = (_spread(keys) >> shift).astype(np.int32)  # keys themselves are mostly small
                order = np.argsort(group, kind="stable")
                cuts = np.searchsorted(group[order], np.arange(groups + 1))
                packed, owners = short_keys(keys)[order], owners[order]
                rows = [(packed[a:b].tobytes(), owners[a:b].tobytes()) for a, b in zip(cuts, cuts[1:], strict=False)]
                columns = [pa.array(range(groups), pa.int32()), *(pa.array(c, pa.binary()) for c in zip(*rows, strict=True))]
                yield pa.record_batch(columns, ["part", "keys", "owners"])

    def compare(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(k.as_buffer(), np.uint32) for k in table["keys"]])
        owners = np.concatenate([np.frombuffer(o.as_buffer(), np.int64) for o in table["owners"]])
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]  # a document has a key once
        shared = np.zeros(len(keys), bool)
        shared[1:] |= same
        shared[:-1] |= same
        keys, owners = keys[order][shared], owners[order][shared]
        order = np.argsort(owners, kind="stable")
        keys, owners = keys[order], owners[order]
        starts = _runs(owners)
        lists = [k.tobytes() for k in np.split(keys, starts[1:])] if len(starts) else []
        part = pa.repeat(table["part"][0], len(lists))
        return pa.table({"part": part, "doc_id": pa.array(owners[starts]), "keys": pa.array(lists, pa.binary())})

    listed = docs.mapInArrow(list_keys, "part int, keys binary, owners binary")
    return listed.groupBy("part").applyInArrow(compare, "part int, doc_id long, keys binary")


def keyed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` (``doc_id``, ``text``, ``keys``) that are filed under a shared key."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                columns: tuple[list, ...] = ([], [], [], [])
                part = batch.slice(at, 200)
                for doc_id, text, shared in zip(part["doc_id"], part["text"], part["keys"], strict=True):
                    data = text.as_buffer()
                    keys = string_keys(np.frombuffer(data, np.uint8))
                    starts = _runs(keys)
                    ends = np.append(starts[1:], len(keys)) + LENGTH - 1
                    wanted = np.isin(short_keys(keys[starts]), np.frombuffer(b"".join(shared.as_py()), np.uint32))
                    starts, ends = starts[wanted], ends[wanted]
                    columns[0].append(np.full(len(starts), doc_id.as_py()))
                    columns[1].append(starts)
                    columns[2].append(keys[starts].view(np.int64))
                    whole = data.to_pybytes()
                    columns[3].extend(whole[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True))
                arrays = [pa.array(np.concatenate(c).astype(np.int64)) for c in columns[:3]]
                yield pa.record_batch([*arrays, pa.array(columns[3], pa.binary())], ["doc_id", "start", "key", "piece"])

    return docs.mapInArrow(cut, "doc_id long, start long, key long, piece binary")


def _string_repeats(pieces: pa.Table) -> list[np.ndarray]:
    """``doc_id``, ``start`` and ``end`` of what repeats an earlier document, string by string."""
    keys = pieces["key"].to_numpy()
    starts = _runs(keys)
    alone = np.diff(np.append(starts, len(keys))) == 1  # no other content under this key
    pieces = pieces.filter(pa.array(~np.repeat(alone, np.diff(np.append(starts, len(keys))))))
    if not len(pieces):
        return [np.zeros(0, np.int64)] * 3
    contents = pieces["piece"].to_pylist()
    lengths = np.array([len(c) for c in contents])
    strings = lengths - LENGTH + 1
    piece = np.repeat(np.arange(len(pieces)), strings)
    at = np.arange(len(piece)) - np.repeat(np.cumsum(strings) - strings, strings)
    values = _hashes(np.frombuffer(b"".join(contents), np.uint8), LENGTH)[(np.cumsum(lengths) - lengths)[piece] + at]
    docs, places = pieces["doc_id"].to_numpy()[piece], pieces["start"].to_numpy()[piece] + at

    order = np.lexsort((docs, values))
    group = np.zeros(len(order), np.int64)
    heads = _runs(values[order])
    group[heads] = heads
    later = np.zeros(len(order), bool)
    later[order] = docs[order] > docs[order][np.maximum.accumulate(group)]
    piece, docs, places = piece[later], docs[later], places[later]
    if not len(places):
        return [np.zeros(0, np.int64)] * 3
    heads = np.flatnonzero(np.append(True, (np.diff(places) != 1) | (np.diff(piece) != 0)))
    tails = np.append(heads[1:], len(places)) - 1
    return [docs[heads], places[heads], places[tails] + LENGTH]


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated ranges among pieces that come sorted by key, with the ``first`` document of each content.

    Only one piece of each content is held, until all others of its key have come.
    """
    names = ["doc_id", "start", "end"]
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        docs, starts = table["doc_id"].to_numpy(), table["start"].to_numpy()
        copy = docs > table["first"].to_numpy()
        ends = starts + np.array([len(p.as_buffer()) for p in batch["piece"]], np.int64)
        yield pa.record_batch([pa.array(c[copy]) for c in (docs, starts, ends)], names)
        fresh = table.filter(pa.array(~copy))
        held = fresh if held is None else pa.concat_tables([held, fresh])
        if held.nbytes > _CHUNK:
            keys = held["key"].to_numpy()
            cut = int(np.flatnonzero(keys == keys[-1])[0])
            yield pa.record_batch([pa.array(c) for c in _string_repeats(held.slice(0, cut))], names)
            held = held.slice(cut).combine_chunks()
    if held is not None:
        yield pa.record_batch([pa.array(c) for c in _string_repeats(held)], names)


def repeated_ranges(docs: DataFrame, out_dir: str) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of byte ranges that repeat earlier documents.  They may overlap."""
    keys = materialise(shared_keys(docs), f"{out_dir}/keys")
    free_shuffles(docs.sparkSession)
    found = []
    for turn in range(TURNS):
        own = keys.filter(F.col("part") % TURNS == turn).groupBy("doc_id").agg(F.collect_list("keys").alias("keys"))
        pieces = keyed_pieces(docs.join(own, "doc_id")).repartition("key")
        first = F.min("doc_id").over(Window.partitionBy("key", "piece"))
        pieces = pieces.withColumn("first", first).sortWithinPartitions("key", "piece")
        ranges = pieces.mapInArrow(_find_repeats, "doc_id long, start long, end long")
        found.append(materialise(ranges, f"{out_dir}/repeats-{turn}"))
        free_shuffles(docs.sparkSession)
    return reduce(DataFrame.unionByName, found)


def remove_repeats(docs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """``doc_id``, the bytes ``kept``, and ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs)."""
    spark = docs.sparkSession
    ship_package(spark)
    docs, out_dir = one_text_each(docs), out_dir or run_dir(spark, "repeated-text")
    ranges = repeated_ranges(docs, out_dir).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    ranges = materialise(ranges, f"{out_dir}/ranges")
    free_shuffles(spark)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"], batch["ranges"], strict=True):
                data = _bytes(text)
                if not found.is_valid:
                    rows.append((data.tobytes(), len(data), 0, 0))
                    continue
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, found.values.field("start").to_numpy(), 1)
                np.add.at(edges, found.values.field("end").to_numpy(), -1)
                gone = np.cumsum(edges)[:-1] > 0
                runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), runs))
            kept, *counts = zip(*rows, strict=True) if rows else ([], [], [], [])
            columns = [batch["doc_id"], pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)]
            yield pa.record_batch(columns, ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    return docs.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(strip, schema)


def strip_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each of ``documents`` without the passages of earlier ones."""
    stripped = remove_repeats(read_corpus(spark, tables_dir, "documents"))
    return stripped.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
