"""Finds test items of benchmarks in texts, also when some of their words were changed.

An item that may differ in ``errors`` words is split into ``errors + 1`` pieces: wherever it occurs
with so few errors, at least one piece is intact.  Exact piece hits are looked up by hash, and the
text around each hit is compared with the whole item by Myers' bit-parallel edit distance, where a
change is a word put in, left out or replaced.  Case and punctuation don't count.

The items are sent to the workers in blocks of ``BLOCK_ITEMS``, with one pass over the texts for
each block, so any number of them is searched with bounded memory.

Items under ``FUZZY_WORDS`` words must occur unchanged, as phrases like them occur in clean texts.  In
scripts without spaces, such as Chinese or Thai, every character is a word.

Null and empty texts hold nothing, and items without a word are nowhere.  Repeated items and rows are each reported; an item
that occurs several times in a text is reported once, at its best match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.llm.corpus import read_corpus
from trackprep.llm.word_runs import run_hashes, spaced
from trackprep.session import ship_package

ERROR_RATE = 0.15
FUZZY_WORDS = 8
BLOCK_ITEMS = 5_000
#: Words handled at once by the vectorised search.
SLICE_WORDS = 1 << 20
MARKS = str.maketrans(dict.fromkeys(".,;:!?\"'()[]{}<>«»“”„‘’…*#|。、，．！？：；「」『』（）【】《》・", " "))
_RESULT = "doc_id long, item_id long, distance int, start int, end int"


def plain_words(text: str | None) -> list[str]:
    return spaced((text or "").lower().translate(MARKS)).split()


def best_match(item: list[int], text: list[int]) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``text``, and where that part ends."""
    size = len(item)
    places: dict[int, int] = {}
    for n, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << n
    full, top = (1 << size) - 1, 1 << size - 1
    more, less, distance, best = full, 0, size, (size, 0)
    for end, word in enumerate(text, 1):
        equal = places.get(word, 0)
        same = equal | less
        across = (((equal & more) + more) ^ more) | equal
        up, down = less | (full & ~(across | more)), more & across
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        more, less = down | (full & ~(same | up)), up & same
        best = min(best, (distance, end))
    return best


class ItemIndex:
    """The pieces of a block of items, ready to be found in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids: dict[str, int] = {}
        self.items, pieces = [], {}
        for item_id, text in items:
            words = [self.ids.setdefault(word, len(self.ids) + 1) for word in plain_words(text)]
            if not words:
                continue
            errors = int(len(words) * ERROR_RATE) if len(words) >= FUZZY_WORDS else 0
            cuts = [len(words) * n // (errors + 1) for n in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                key = int(run_hashes(np.array(words[start:end], np.uint64), end - start)[0])
                pieces.setdefault(end - start, {}).setdefault(key, []).append((len(self.items), start))
            self.items.append((item_id, words, errors))
        self.pieces = {}
        for size, found in pieces.items():
            keys = np.array(sorted(found), np.uint64)
            sieve = np.zeros(1 << 16, bool)
            sieve[keys >> np.uint64(48)] = True
            self.pieces[size] = sieve, keys, found

    def search(self, texts: list[np.ndarray]) -> dict[tuple[int, int], tuple[int, int, int]]:
        """(text, item) -> (distance, start, end) of the best match within the item's errors."""
        ends = np.cumsum([len(text) for text in texts])
        words = np.concatenate(texts) if texts else np.zeros(0, np.uint64)
        spots = set()
        for size, (sieve, keys, found) in self.pieces.items():
            hashes = run_hashes(words, size)
            likely = np.flatnonzero(sieve[hashes >> np.uint64(48)])
            hits = likely[np.isin(hashes[likely], keys)]
            for at, text in zip(hits.tolist(), np.searchsorted(ends, hits, "right").tolist(), strict=True):
                spots.update((text, item, at - start) for item, start in found[int(hashes[at])])
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, at in sorted(spots):
            if best.get((text, item), (1,))[0] == 0:
                continue  # the first exact match is the best
            _, wanted, errors = self.items[item]
            first = int(ends[text]) - len(texts[text])
            start = max(at - errors, first)
            distance, end = best_match(wanted, words[start : min(at + len(wanted) + errors, ends[text])].tolist())
            if distance <= errors:
                match = distance, max(at - first, 0), start + end - first
                best[text, item] = min(best.get((text, item), match), match)
        return best


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id`` and ``item_id`` wherever a document holds an item, with the ``distance`` in words and
    the words ``start`` to ``end`` of the document."""
    spark = docs.sparkSession
    ship_package(spark)
    blocks = -(-items.count() // BLOCK_ITEMS) or 1
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = spark.createDataFrame([], _RESULT)
    for block in range(blocks):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = [(row["item_id"], row["text"]) for row in chosen.select("item_id", "text").collect()]
        found = found.unionByName(texts.mapInArrow(_searcher(rows), _RESULT))
    return found


def _searcher(rows: list[tuple[int, str]]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(rows)

        def report(doc_ids: list[int], texts: list[np.ndarray]) -> pa.RecordBatch:
            found = index.search(texts)
            columns = list(zip(*((doc_ids[t], index.items[i][0], *match) for (t, i), match in found.items()), strict=True))
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            arrays = [pa.array(c, kind) for c, kind in zip(columns or [[]] * 5, kinds, strict=True)]
            return pa.record_batch(arrays, ["doc_id", "item_id", "distance", "start", "end"])

        doc_ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                words = plain_words(text.as_py())
                # other words are 0; one more 0 keeps runs of words from crossing into the next text
                ids = np.fromiter(map(index.ids.get, words, repeat(0)), np.uint64, len(words))
                doc_ids.append(doc_id)
                texts.append(np.append(ids, np.uint64(0)))
                held += len(ids)
                if held >= SLICE_WORDS:
                    yield report(doc_ids, texts)
                    doc_ids, texts, held = [], [], 0
        yield report(doc_ids, texts)

    return search


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item.  Rows without ``doc_id`` go if any of them holds one."""
    leaks = find_leaks(docs, items).select("doc_id").distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")


def scan_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return find_leaks(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
