"""Streaming BPE and token alignment against the tokenizers themselves."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from trackprep.llm import corpus, streaming_bpe, token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
WORD_FILE, BYTE_FILE, PIECE_FILE = (
    os.path.join(FOLDER, name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")
)
TEXTS = [
    "Hello, worlds! It's café time;  we'll see.",
    None,
    "",
    " ",
    "a ",
    "  two  spaces \n\n and\tlines\n",
    "a\n b\n  c  d\x1ce \x85f",
    "<|endoftext|> a<|startoftext|>b <s>c</s>",
    "ΑΣ Σ. İstanbul Việt Nam ở đâu 中文字符 ①² \U0001f600é",
    "has a ▁ mark",
    "x" * 3000 + "中文" * 700,
    "nul\x00byte",
    "the same text",
    "the same text",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "en", "web", 0) for n, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None)], corpus.SCHEMAS["documents"])


def test_encodes_and_decodes_like_the_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(WORD_FILE)
    encoded = streaming_bpe.encode_texts(docs, WORD_FILE)
    both = encoded.withColumn("kept", F.col("ids"))
    found = {row["doc_id"]: row for row in streaming_bpe.decode_ids(both, WORD_FILE, marked=True).collect()}
    assert len(found) == len(TEXTS) + 1
    for n, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[n]["kept"] == ids, n
        assert found[n]["text"] == library.decode(ids, skip_special_tokens=False), n
    plain = {row["doc_id"]: row["text"] for row in streaming_bpe.decode_ids(encoded, WORD_FILE).collect()}
    assert plain[12] == "the same text"
    assert plain[8].endswith("\U0001f600 é")


def test_tokens_are_final_when_emitted(monkeypatch):
    from tokenizers import Tokenizer

    library, chance = Tokenizer.from_file(WORD_FILE), random.Random(5)
    vocabulary = streaming_bpe.Vocabulary(WORD_FILE)
    pieces = [piece for piece in vocabulary.ids if piece.isascii() and piece.isalpha() and piece.islower()]
    monkeypatch.setattr(streaming_bpe, "STEP", 5)
    transducer = streaming_bpe.Transducer(vocabulary.ids, vocabulary.merges, vocabulary.word_end)
    for _ in range(10):
        word = "".join(chance.choices(pieces, k=400))
        ids = [token for at in range(0, len(word), 5) for token in transducer.feed(word[at : at + 5])]
        assert ids and len(transducer.held) <= transducer.lookahead + 45
        assert ids + transducer.finish() == library.encode(word, add_special_tokens=False).ids


def test_lookahead_follows_chains_of_merges():
    assert streaming_bpe.sufficient_lookahead([], "</w>") == 1
    assert streaming_bpe.sufficient_lookahead([("a", "b")], "</w>") == 2
    assert streaming_bpe.sufficient_lookahead([("a", "b"), ("cc", "ab"), ("d", "cc</w>")], "</w>") == 5


def plain_alignment(text):
    """Ids of both kinds, groups and links by walking through the tokens."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(BYTE_FILE), sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    first.encode_special_tokens = True
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    size_a = [len(first.id_to_token(n)) for n in a]
    size_b = [1 if second.is_byte(n) else len(second.id_to_piece(n).replace("▁", " ").encode()) for n in b]
    ends_a, ends_b = ([sum(sizes[: n + 1]) for n in range(len(sizes))] for sizes in (size_a, size_b))
    links = [
        (i, j)
        for i in range(len(a))
        for j in range(len(b))
        if ends_a[i] - size_a[i] < ends_b[j] and ends_b[j] - size_b[j] < ends_a[i]
    ]
    cuts = [0, *sorted({*ends_a} & {*ends_b})]
    groups = [
        ",".join(str(n) for n, end in zip(a, ends_a) if low < end <= high)
        + "|"
        + ",".join(str(n) for n, end in zip(b, ends_b) if low < end <= high)
        for low, high in zip(cuts, cuts[1:])
    ]
    return a, b, groups, [(a[i], b[j]) for i, j in links]


@pytest.mark.parametrize("frequent", [1 << 20, 10])
def test_alignment(spark, docs, out_dir, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    short = docs.filter("doc_id <> 10")
    short.write.parquet(f"{out_dir}/documents.parquet")
    found = {row["doc_id"]: row for row in token_alignment.align_corpus(spark, out_dir, FOLDER, f"{out_dir}/run").collect()}
    plain = {n: plain_alignment(text) for n, text in enumerate(TEXTS) if text and n not in (9, 10)}
    links = [link for *_, pairs in plain.values() for link in pairs]
    for n, text in enumerate(TEXTS):
        if n == 10:
            continue
        row = found[n]
        if n not in plain:
            assert [*row][1:] == [0, 0, 0, 0, 0, 0, ""]
            continue
        a, b, groups, pairs = plain[n]
        best = [pair for pair in pairs if links.count(pair) == max(links.count(x) for x in links if x[1] == pair[1])]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        counts = sum(map(links.count, pairs))
        assert [*row][1:] == [len(a), len(b), len(groups), len(pairs), len(best), counts, digest], text


def test_links_of_a_group():
    import numpy as np

    aligned = token_alignment.align(np.array([2, 1, 2]), np.array([1, 2, 2]))
    assert [*zip(*(side.tolist() for side in aligned.links))] == [(0, 0), (0, 1), (1, 1), (2, 2)]
    assert [*zip(*(side.tolist() for side in token_alignment.group_links(aligned)))] == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2)]


def test_empty_table(spark, out_dir):
    empty = spark.createDataFrame([], corpus.SCHEMAS["documents"])
    empty.write.parquet(f"{out_dir}/documents.parquet")
    assert streaming_bpe.round_trip_corpus(spark, out_dir, FOLDER).count() == 0
    assert token_alignment.align_corpus(spark, out_dir, FOLDER, f"{out_dir}/run").count() == 0
