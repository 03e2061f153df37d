"""Encodes and decodes texts of any length with a BPE vocabulary, in memory that doesn't grow with them.

The encoder reads a word symbol by symbol and emits a token as soon as nothing that may follow can
change it.  How far it must look ahead for that follows from the merge list alone: what comes next
can only undo a token through a chain of merges, each of lower priority than the one before, and
:func:`sufficient_lookahead` takes the longest such chain.  The decoder turns ids into bytes and
bytes into text as they come, whatever tokens a character is spread over.

Both read tokenizer files with a byte-level BPE model whose words end in a marked symbol and whose
texts are composed (NFC), lower-cased and split at white space.  Results equal those of the
``tokenizers`` library with its default settings: control strings inside texts become their ids.

Null and empty texts have no ids.  Rows with equal or null ``doc_id`` all stay.  An empty table gives
an empty table.  Very long words are encoded in steps of ``STEP`` symbols.
"""

from __future__ import annotations

import codecs
import heapq
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackprep.llm.corpus import read_corpus
from trackprep.llm.token_blocks import byte_letters
from trackprep.session import ship_package

#: Symbols of a long word that are encoded at a time, besides those looked ahead at.
STEP = 4096
#: Words whose ids a worker remembers, and the longest such word.
REMEMBERED, LONGEST_REMEMBERED = 600_000, 60
#: Texts are taken in sections of about so many characters, and ids decoded so many at a time.
SECTION = 1 << 16


def sufficient_lookahead(merges: Iterable[tuple[str, str]], word_end: str) -> int:
    """Symbols after the end of a token beyond which nothing can change the token.

    Suppose two texts agree up to some point.  Their tokens before it can differ only where a merge
    (u, v) joins the last common token u to what follows, in one text alone; then they agree up to
    the start of u.  A later merge (u', v') moves that point on by the length of u' if v' starts with
    u.  The answer is the greatest total length of such a chain, plus the symbol whose word end isn't
    known yet.
    """
    reach: dict[str, int] = {}
    for left, right in merges:
        stem = right.removesuffix(word_end)
        before = max((reach.get(stem[:n], 0) for n in range(1, len(stem) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), before + len(left))
    return max(reach.values(), default=0) + 1


class Transducer:
    """Turns the symbols of one word at a time into ids: :meth:`feed` any number of times, then
    :meth:`finish`."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        self.word_end, self.base = word_end, vocabulary
        #: By pair (left id in the upper bits): the merge's priority, and in the lower 32 bits its token.
        self.rules = {
            vocabulary[left] << 32 | vocabulary[right]: rank << 32 | vocabulary[left + right]
            for rank, (left, right) in enumerate(merges)
        }
        self.lookahead = sufficient_lookahead(merges, word_end)
        self.held = ""

    def feed(self, symbols: str) -> list[int]:
        """Take in more of the word and return the ids that are final."""
        self.held += symbols
        if len(self.held) < self.lookahead + STEP:
            return []
        stable, at, out = len(self.held) - self.lookahead, 0, []
        for token, size in self.merge([self.base[s] for s in self.held[:-1]]):
            if at + size > stable:
                break
            out.append(token)
            at += size
        self.held = self.held[at:]
        return out

    def finish(self) -> list[int]:
        """End the word and return its remaining ids."""
        word, self.held = self.held, ""
        if not word:
            return []
        tokens = [*map(self.base.__getitem__, word[:-1]), self.base[word[-1] + self.word_end]]
        if len(tokens) <= 64:
            return self.merge_few(tokens)
        return [token for token, _ in self.merge(tokens)]

    def merge_few(self, tokens: list[int]) -> list[int]:
        """Apply the merges by priority, leftmost first, looking at all pairs for each."""
        rule, none = self.rules.get, 1 << 62
        rules = [rule(left << 32 | right, none) for left, right in zip(tokens, tokens[1:])]
        while rules and (first := min(rules)) < none:
            at = rules.index(first)
            merged = tokens[at] = first & 0xFFFFFFFF
            del tokens[at + 1], rules[at]
            if at < len(rules):
                rules[at] = rule(merged << 32 | tokens[at + 1], none)
            if at:
                rules[at - 1] = rule(tokens[at - 1] << 32 | merged, none)
        return tokens

    def merge(self, tokens: list[int]) -> list[tuple[int, int]]:
        """The same for many tokens, with a queue of pairs; returns the tokens and their sizes."""
        end, rules = len(tokens), self.rules
        size, before = [1] * end, list(range(-1, end - 1))
        waiting = []

        def offer(at: int, after: int) -> None:
            pair = tokens[at] << 32 | tokens[after]
            if rule := rules.get(pair):
                heapq.heappush(waiting, (rule, at, pair))

        for at in range(end - 1):
            offer(at, at + 1)
        while waiting:
            rule, at, pair = heapq.heappop(waiting)
            after = at + size[at]
            if after >= end or tokens[at] << 32 | tokens[after] != pair:
                continue  # one of the two has gone into another token since
            tokens[at], tokens[after] = rule & 0xFFFFFFFF, -1
            size[at] += size[after]
            after = at + size[at]
            if after < end:
                before[after] = at
                offer(at, after)
            if at:
                offer(before[at], at)
        return [(token, n) for token, n in zip(tokens, size, strict=True) if token >= 0]


class Vocabulary:
    """What a tokenizer file says."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.merges = [tuple(pair) for pair in model["merges"]]
        self.word_end: str = model["end_of_word_suffix"]
        self.control: dict[str, int] = {token["content"]: token["id"] for token in content["added_tokens"]}


class WordReader:
    """Cuts a text into normalised words and control strings, a section at a time.

    Latin text takes a short way.  For other scripts the ``tokenizers`` library says what a letter
    is, as that depends on the version of Unicode.
    """

    latin = {kind: "".join(c for c in map(chr, range(0x370)) if unicodedata.category(c)[0] == kind) for kind in "LN"}
    blank = "\t-\r \x85\xa0"
    latin_words = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[{L}]+|[{N}]|[^{blank}{L}{N}]+".format(blank=blank, **latin))
    beyond_latin = re.compile("[^\x00-\u0233]")
    space = re.compile("[ \n]")

    def __init__(self, tokenizer_file: str, control: Iterable[str]):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(tokenizer_file)
        self.normalise, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.control = re.compile("(" + "|".join(map(re.escape, control)) + ")")
        self.byte_of = {ord(letter): byte for byte, letter in byte_letters().items()}

    def sections(self, text: str) -> Iterator[str]:
        """``text`` cut before spaces, where no word, character or control string is split."""
        at = 0
        while at < len(text):
            cut = self.space.search(text, at + SECTION)
            end = cut.start() if cut else len(text)
            yield text[at:end]
            at = end

    def __call__(self, text: str) -> Iterator[list[str]]:
        for section in self.sections(text):
            for n, part in enumerate(self.control.split(section)):
                if n % 2:
                    yield [part]
                elif self.beyond_latin.search(part):
                    spelt = self.split(self.normalise(part))
                    yield [word.translate(self.byte_of).encode("latin-1").decode() for word, _ in spelt]
                else:
                    yield self.latin_words.findall(unicodedata.normalize("NFC", part).lower())


class TextEncoder(dict):
    """Packed 32-bit ids by word; short words are remembered."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        vocabulary = Vocabulary(tokenizer_file)
        self.transducer = Transducer(vocabulary.ids, vocabulary.merges, vocabulary.word_end)
        self.control, self.letters = vocabulary.control, byte_letters()
        self.words = WordReader(tokenizer_file, self.control)

    def __missing__(self, word: str) -> bytes:
        packed = array("i", self.read(word)).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = packed
        return packed

    def read(self, word: str) -> list[int]:
        if word in self.control:
            return [self.control[word]]
        ids = []
        for at in range(0, len(word), STEP):
            symbols = word[at : at + STEP]
            if not (symbols.isascii() and symbols.isalnum()):  # those stand for themselves
                symbols = symbols.encode().decode("latin-1").translate(self.letters)
            ids += self.transducer.feed(symbols)
        return ids + self.transducer.finish()

    def encode(self, text: str) -> bytes:
        return b"".join([b"".join(map(self.__getitem__, words)) for words in self.words(text)])


class TextDecoder:
    """Turns ids into text as they come.

    ``pieces`` holds each id's bytes.  A space at the end of the last piece is held back until more
    follows, and so are the bytes of an unfinished character.
    """

    def __init__(self, pieces: list[bytes]):
        self.pieces, self.pending = pieces, b""
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        data = self.pending + b"".join(map(self.pieces.__getitem__, ids))
        self.pending = b" " if data.endswith(b" ") else b""
        return self.characters.decode(data[: len(data) - len(self.pending)])

    def finish(self) -> str:
        self.pending = b""
        return self.characters.decode(b"", final=True)


def id_pieces(vocabulary: Vocabulary, marked: bool) -> list[bytes]:
    """The bytes of every id: those of its text with a space after each word, or, if ``marked``, the
    vocabulary's own spelling with word ends and a space after each token."""
    pieces = [b""] * (max([*vocabulary.ids.values(), *vocabulary.control.values()]) + 1)
    byte_of = {ord(letter): byte for byte, letter in byte_letters().items()}
    for piece, token in vocabulary.ids.items():
        if marked:
            pieces[token] = piece.encode() + b" "
        else:
            stem = piece.removesuffix(vocabulary.word_end)
            pieces[token] = stem.translate(byte_of).encode("latin-1") + b" " * (stem != piece)
    for piece, token in vocabulary.control.items():
        pieces[token] = piece.encode() + b" "
    return pieces


@lru_cache(1)
def _encoder(tokenizer_file: str) -> TextEncoder:
    return TextEncoder(tokenizer_file)


@lru_cache(1)
def _pieces(tokenizer_file: str, marked: bool) -> list[bytes]:
    return id_pieces(Vocabulary(tokenizer_file), marked)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each whole text.

    ``tokenizer_file`` must be readable under the same path on every worker.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                packed = [encoder.encode(text.as_py() or "") for text in part["text"]]
                ends = np.cumsum([0, *map(len, packed)]) // 4
                ids = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(packed), "<i4"))
                yield pa.record_batch([part["doc_id"], ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str, marked: bool = False) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for in their place.

    ``marked`` gives the vocabulary's own spelling of every token, with a space between tokens, as
    the ``tokenizers`` library does for files that name no decoder.
    """
    ship_package(encoded.sparkSession)
    others = [name for name in encoded.columns if name not in ("ids", "text")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = TextDecoder(_pieces(tokenizer_file, marked))
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = []
                for row in part["ids"]:
                    ids = row.values.to_numpy(zero_copy_only=False)
                    steps = [decoder.feed(ids[n : n + SECTION].tolist()) for n in range(0, len(ids), SECTION)]
                    texts.append("".join(steps) + decoder.finish())
                arrays = [*(part[name] for name in others), pa.array(texts, pa.string())]
                yield pa.record_batch(arrays, [*others, "text"])

    kept = encoded.select(*others, "ids")
    schema = T.StructType([*kept.schema.fields[:-1], T.StructField("text", T.StringType())])
    return kept.mapInArrow(decode, schema)


def round_trip_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all of ``documents``, decode the ids again and give digests of both for every document."""
    tokenizer_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    encoded = encode_texts(read_corpus(spark, tables_dir, "documents"), tokenizer_file)
    described = encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
    )
    decoded = decode_ids(described, tokenizer_file, marked=True)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
