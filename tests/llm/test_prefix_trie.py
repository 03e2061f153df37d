"""The prefix trie against one built from all prefixes."""

import hashlib
from collections import Counter, defaultdict

import pytest

from trackprep.llm import prefix_trie

# Made-up chat turns.
HELLO, YES, NO, NULL = ("user", "hello"), ("assistant", "yes"), ("assistant", "no é"), (None, None)
CONVERSATIONS = [
    (1, [HELLO, YES, HELLO]),
    (2, [HELLO, YES]),
    (3, [HELLO, NO, HELLO, YES]),
    (4, []),
    (5, None),
    (7, [HELLO, YES]),
    (7, [HELLO, YES]),
    (9, [NULL, YES]),
    (10, [("", ""), YES]),
    (12, [HELLO] * 60),
    (100, [HELLO, YES, HELLO]),
]


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, depth == len(turns)))
    nodes = set()
    for prefix, held in members.items():
        below = [other for other in members if other[: len(prefix)] == prefix]
        children = Counter(other[:-1] for other in members if other)
        nodes.add(
            (
                min(held)[0],
                len(prefix),
                min(members[prefix[:-1]])[0] if prefix else None,
                len(held),
                children[prefix],
                sum(not children[other] for other in below),
                sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
                hashlib.sha256(",".join(str(c) for c, ends in sorted(held) if ends).encode()).hexdigest(),
            )
        )
    return nodes


@pytest.mark.parametrize("shard_rows", [2, 2048])
def test_trie(spark, out_dir, monkeypatch, shard_rows):
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", shard_rows)
    schema = "conv_id long, turns array<struct<role: string, text: string>>, node string"
    rows = [(conv_id, turns, "clash") for conv_id, turns in CONVERSATIONS]
    frame = spark.createDataFrame([*rows, (None, [HELLO], None)], schema)
    found = [tuple(row) for row in prefix_trie.prefix_trie(frame, out_dir).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(CONVERSATIONS)


def test_empty_table(spark, out_dir):
    empty = spark.createDataFrame([], "conv_id long, turns array<struct<role: string, text: string>>")
    assert prefix_trie.prefix_trie(empty, out_dir).count() == 0
