"""Token files: texts as token ids, packed with one Huffman code into blocks that decode alone.

The writer counts every id over the whole corpus, builds a canonical code whose words have at most
``MAX_BITS`` bits, and packs documents in ascending ``doc_id`` order into blocks of about
``BLOCK_TOKENS`` ids.  A token file is a folder of two Parquet tables:

``code``
    ``id``, ``bits``: the length of each id's code word.  Canonical codes need nothing else.
``blocks``
    ``part``, ``start`` (ids before the block within its part), ``doc_ids``, ``lengths`` (ids of
    each document), ``checkpoints`` (bit offset of every ``STRIDE``-th id) and ``payload``.

Blocks hold whole documents, so any block can be read without its neighbours; the checkpoints let
the reader decode all strides of a block side by side through one lookup table.

Null and empty texts become the end id alone.  Rows with equal or null ``doc_id`` all stay, nulls
first, ordered by their ids.  An empty table gives empty tables.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.session import materialise, run_dir, ship_package
from trackprep.llm.corpus import read_corpus

MAX_BITS = 20
BLOCK_TOKENS = 1 << 18
STRIDE = 256
#: Distinct words in each half of a worker's memory of token ids.
REMEMBERED_WORDS = 600_000


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: visible Latin-1 bytes are
    themselves, the others follow from code point 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(256 + n) for n, byte in enumerate(hidden)}


class _WordIds(dict):
    """Token ids, as bytes, of words with a fixed prefix; asks the tokenizer for new words.

    When full, the words become the older half, from which those still in use come back.
    """

    letters_then_marks = re.compile(r"([^\W\d_]+)([.,;:!?*#$%&|]{1,8})")

    def __init__(self, tokenizer, prefix: str, kind: str):
        super().__init__()
        self.kind = kind
        self.tokenizer, self.model, self.prefix, self.older = tokenizer, tokenizer.model, prefix, {}
        self.letters = byte_letters()
        self.spelt_prefix = prefix.translate(self.letters)
        self.marks: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word)
        if packed is None:
            packed = self.encode_word(word)
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = packed
        return packed

    def encode_word(self, word: str) -> bytes:
        if marked := self.letters_then_marks.fullmatch(word):  # these never share a token
            letters, marks = marked.groups()
            if marks not in self.marks:
                self.marks[marks] = self.encode(marks)
            return self[letters] + self.marks[marks]
        if not word.isalpha():
            return self.encode(self.prefix + word)
        spelt = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        ids = [token.id for token in self.model.tokenize(self.spelt_prefix + spelt)]
        return struct.pack(f"<{len(ids)}{'H' if self.kind == '<u2' else 'I'}", *ids)


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer file, one space-separated word at a time.

    Such tokenizers never merge across a space or line end that follows a visible character, so
    words can be encoded apart and remembered.  Texts with runs of white space are encoded whole.
    """

    _whole = re.compile(r"\s\s")

    def __init__(self, tokenizer_file: str, control_as_text: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = control_as_text
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.first, self.later = (_WordIds(self.tokenizer, prefix, self.kind) for prefix in ("", " "))
        self.line_end = self.first.encode("\n")

    def __call__(self, text: str) -> bytes:
        if self._whole.search(text):
            return self.first.encode(text)
        return self.line_end.join(map(self.encode_line, text.split("\n")))

    def encode_line(self, line: str) -> bytes:
        first, *later = line.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))


@lru_cache(1)
def _encoder(tokenizer_file: str, control_as_text: bool) -> TextEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(tokenizer_file, control_as_text)


def encode_texts(docs: DataFrame, tokenizer_file: str, end_id: int = 0, control_as_text: bool = True) -> DataFrame:
    """``doc_id``, ``ids`` of each whole text with the end id, and ``wide``: whether they take 32 bits
    each (little-endian, unsigned) or 16, which is enough for vocabularies up to 65,536.

    With ``control_as_text``, control strings such as ``<|endoftext|>`` inside a text are spelt like
    other words, so no text can end a document; without, they become their own ids.
    ``tokenizer_file`` must be readable under the same path on every worker.
    """
    ship_package(docs.sparkSession)
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file, control_as_text)
        end = np.array([end_id], encoder.kind).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [(encoder(t.as_py()) if t.is_valid else b"") + end for t in part["text"]]
                wide = pa.array([encoder.kind == "<u4"] * len(ids))
                yield pa.record_batch([part["doc_id"], pa.array(ids, pa.binary()), wide], ["doc_id", "ids", "wide"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary, wide boolean")


def _unpacked(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for ids, wide in zip(batch["ids"], batch["wide"], strict=True):
        yield np.frombuffer(ids.as_buffer(), "<u4" if wide.as_py() else "<u2")


def id_counts(encoded: DataFrame) -> DataFrame:
    """``id`` and ``n``: how often each id occurs; every task adds up its own rows first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            seen = np.bincount(np.concatenate([total[:0], *_unpacked(batch)]))
            if len(seen) > len(total):
                seen, total = total, seen
            total[: len(seen)] += seen
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "n"])

    return encoded.select("ids", "wide").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits per symbol of the best prefix code within ``max_bits`` (package-merge).  Counts above 0."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.uint8)
    if n > 1 << max_bits:
        raise ValueError(f"{n} ids don't fit into code words of {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    merged, from_leaf = leaves, []
    for _ in range(max_bits):
        is_leaf = np.arange(len(merged)) < n if not from_leaf else is_leaf
        from_leaf.append(is_leaf)
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, pairs])
        rank = np.argsort(both, kind="stable")
        merged, is_leaf = both[rank], rank < n
    bits, taken = np.zeros(n, np.uint8), 2 * n - 2
    for is_leaf in reversed(from_leaf):
        chosen = int(is_leaf[:taken].sum())
        bits[:chosen] += 1
        taken = 2 * (taken - chosen)
    out = np.empty(n, np.uint8)
    out[order] = bits
    return out


class BlockCode:
    """The canonical code given by ``ids`` and ``bits``: packs and unpacks blocks of ids."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort((ids, bits))
        self.ids, self.bits = ids[order].astype(np.uint32), bits[order].astype(np.int64)
        self.width = int(self.bits[-1]) if len(bits) else 1
        self.room = np.left_shift(1, self.width - self.bits)
        self.tables: tuple[np.ndarray, ...] = ()

    def _writer(self) -> tuple[np.ndarray, ...]:
        if not self.tables:
            size = int(self.ids.max()) + 1
            code, bits = np.zeros(size, np.uint64), np.zeros(size, np.int64)
            code[self.ids] = (np.cumsum(self.room) - self.room) >> (self.width - self.bits)
            bits[self.ids] = self.bits
            self.tables = code, bits
        return self.tables

    def _reader(self) -> tuple[np.ndarray, ...]:
        if not self.tables:
            self.tables = np.repeat(self.ids, self.room), np.repeat(self.bits, self.room)
            gap = (1 << self.width) - len(self.tables[0])  # a lone id leaves half of the words unused
            self.tables = tuple(np.pad(t, (0, gap), "edge") for t in self.tables)
        return self.tables

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bits, and the bit offset of every ``STRIDE``-th id."""
        code, bits = self._writer()
        length = bits[ids]
        ends = np.cumsum(length)
        at = ends - length
        word = at >> 5
        pair = code[ids] << (64 - length - (at & 31)).astype(np.uint64)  # over two 32-bit words
        size = int(ends[-1] >> 5) + 2
        words = np.bincount(word, pair >> np.uint64(32), size)  # no two ids share a bit: sums are exact
        words += np.bincount(word + 1, pair & np.uint64(0xFFFFFFFF), size)
        return words.astype(">u4").tobytes(), at[::STRIDE]

    def unpack(self, payload: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block; one step decodes one id of every stride."""
        symbol, bits = self._reader()
        words = np.pad(np.frombuffer(payload, ">u4").astype(np.uint64), (0, STRIDE * self.width // 32 + 2))
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        at, out = checkpoints.astype(np.int64), np.empty((STRIDE, len(checkpoints)), np.uint32)
        mask = np.uint64((1 << self.width) - 1)
        for step in range(min(STRIDE, n)):
            word = (pairs[at >> 5] >> (64 - self.width - (at & 31)).astype(np.uint64)) & mask
            out[step] = symbol[word]
            at += bits[word]
        return out.T.ravel()[:n]


def _code(table: DataFrame) -> BlockCode:
    """The code of a token file; its table has one row per id of the vocabulary at most."""
    rows = table.toPandas()
    return BlockCode(rows["id"].to_numpy(), rows["bits"].to_numpy())


def write_token_blocks(encoded: DataFrame, path: str) -> None:
    """Write ``encoded`` (see :func:`encode_texts`) as a token file in the folder ``path``.

    ``encoded`` is read three times, so pass a saved table.
    """
    spark = encoded.sparkSession
    counts = id_counts(encoded).orderBy("id").toPandas()
    lengths = code_lengths(counts["n"].to_numpy())
    ids = counts["id"].to_numpy()
    table = pa.table({"id": ids.astype(np.int64), "bits": lengths.astype(np.int32)})
    spark.createDataFrame(table).coalesce(1).write.mode("overwrite").parquet(f"{path}/code")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, start = BlockCode(ids, lengths), TaskContext.get().partitionId(), 0
        doc_ids, docs, held = [], [], 0

        def block() -> pa.RecordBatch:
            payload, checkpoints = code.pack(np.concatenate(docs))
            values = [part, start, doc_ids, [len(d) for d in docs], checkpoints.tolist(), payload]
            return pa.RecordBatch.from_pylist([dict(zip(_BLOCKS.names, values, strict=True))], _BLOCKS)

        for batch in batches:
            for doc_id, document in zip(batch["doc_id"].to_pylist(), _unpacked(batch), strict=True):
                doc_ids.append(doc_id)
                docs.append(document)
                held += len(docs[-1])
                if held >= BLOCK_TOKENS:
                    yield block()
                    start += held
                    doc_ids, docs, held = [], [], 0
        if docs:
            yield block()

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(pack, _BLOCKS_DDL).write.mode("overwrite").parquet(f"{path}/blocks")


_BLOCKS_DDL = "part int, start long, doc_ids array<long>, lengths array<long>, checkpoints array<long>, payload binary"
_BLOCKS = pa.schema(
    [
        ("part", pa.int32()),
        ("start", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("checkpoints", pa.list_(pa.int64())),
        ("payload", pa.binary()),
    ]
)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file: ``doc_id``, ``start`` (ids before it) and ``ids`` as bytes."""
    ship_package(spark)
    code = spark.read.parquet(f"{path}/code").toPandas()
    ids, bits = code["id"].to_numpy(), code["bits"].to_numpy()
    blocks = spark.read.parquet(f"{path}/blocks")
    size = F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n))
    before, parts = 0, {}
    for row in blocks.groupBy("part").agg(size.alias("n")).orderBy("part").collect():  # a row per written file
        parts[row["part"]] = before
        before += row["n"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = BlockCode(ids, bits)
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch[name][row] for name in _BLOCKS.names}
                lengths = np.array(block["lengths"].as_py(), np.int64)
                ends = np.cumsum(lengths)
                checkpoints = np.array(block["checkpoints"].as_py(), np.int64)
                found = code.unpack(block["payload"].as_py(), checkpoints, int(ends[-1])).astype("<u4")
                start = ends - lengths + block["start"].as_py() + parts[block["part"].as_py()]
                texts = [d.tobytes() for d in np.split(found, ends[:-1])]
                arrays = [block["doc_ids"].values, pa.array(start), pa.array(texts, pa.binary())]
                yield pa.record_batch(arrays, ["doc_id", "start", "ids"])

    return blocks.mapInArrow(unpack, "doc_id long, start long, ids binary")


def document_summary(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document read from a token file."""
    columns = ["doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")]
    return documents.select(*columns)


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, out_dir: str | None = None, control_as_text: bool = True
) -> DataFrame:
    """Encode ``docs``, write them as a token file, read it back and describe each document.

    The file goes to ``out_dir``, by default a fresh folder under the session's checkpoint folder.
    """
    spark = docs.sparkSession
    out_dir = out_dir or run_dir(spark, "token-blocks")
    encoded = materialise(encode_texts(docs, tokenizer_file, control_as_text=control_as_text), f"{out_dir}/ids")
    write_token_blocks(encoded, f"{out_dir}/file")
    return document_summary(read_token_blocks(spark, f"{out_dir}/file"))


def tokenize_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all of ``documents`` as a token file and report where each document lies in it.  Texts are
    encoded as the tokenizer does by default, control strings included."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_corpus(spark, tables_dir, "documents")
    return tokenize_documents(docs, f"{folder}/byte_bpe_50k.json", control_as_text=False)
