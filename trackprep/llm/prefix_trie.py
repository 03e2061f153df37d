"""The trie of shared conversation beginnings, with what a cache of common prefixes would save.

Conversations are cut into shards of neighbouring ids.  A shard is indexed vertically: for every
position and turn, a bitset of the conversations that have the turn there.  Its part of the trie is
walked depth first: the conversations of a child are those of its parent that also stand under the
child's turn.  Shards describe their nodes by a digest of the whole prefix, so equal prefixes of
different shards meet again in one grouping each for members, children and subtree sums.

For the subtree sums every node lies with one owner, the shard of its smallest member.  A shard adds
up the nodes it owns below each of its nodes; the sum over shards is the node's, at any depth, with no
loop over levels.

Every row is one member, also where ``conv_id`` repeats.  Null roles and texts are empty, null arrays
have no turns, rows without ``conv_id`` are left out.  An empty table has no nodes.  One conversation
must fit into a task's memory.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackprep.session import materialise, run_dir, ship_package

#: A shard ends at so many conversations or turns.
SHARD_ROWS, SHARD_TURNS = 2048, 100_000

_PARTS = pa.schema(
    [
        ("shard", pa.int64()),
        ("place", pa.int32()),  # number in depth-first order
        ("up", pa.int32()),  # place of the parent
        ("node", pa.binary()),  # digest of the whole prefix
        ("parent", pa.binary()),
        ("depth", pa.int64()),
        ("n_convs", pa.int64()),
        ("conv_id", pa.int64()),  # smallest member
        ("inner", pa.bool_()),  # whether it has children
        ("last_bytes", pa.int64()),
        ("ends", pa.string()),  # ids of members that end here, ascending, or null
    ]
)
_PARTS_DDL = (
    "shard long, place int, up int, node binary, parent binary, depth long, n_convs long, conv_id long, "
    "inner boolean, last_bytes long, ends string"
)


def rows_of(members: int) -> Iterator[int]:
    """The positions of the bits that are set, ascending."""
    while members:
        lowest = members & -members
        yield lowest.bit_length() - 1
        members ^= lowest


def walk_shard(shard: int, ids: list[int], turns: list[list[bytes]], sizes: list[list[int]]) -> list[dict]:
    """The trie of some conversations, in depth-first order.  ``ids`` ascend; ``turns`` has a digest per
    turn and ``sizes`` the bytes of its text."""
    holders: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for row, sequence in enumerate(turns):
        ending[len(sequence)] |= 1 << row
        for position, turn in enumerate(sequence):
            holders[position, turn] |= 1 << row

    nodes: list[dict] = []
    waiting = [((1 << len(ids)) - 1, 0, b"", None, None, 0)]
    while waiting:
        members, depth, node, parent, up, last_bytes = waiting.pop()
        place, ended = len(nodes), members & ending[depth]
        going_on = members ^ ended
        nodes.append(
            {
                "shard": shard,
                "place": place,
                "up": up,
                "node": node,
                "parent": parent,
                "depth": depth,
                "n_convs": members.bit_count(),
                "conv_id": ids[next(rows_of(members))],
                "inner": going_on > 0,
                "last_bytes": last_bytes,
                "ends": ",".join(str(ids[row]) for row in rows_of(ended)) or None,
            }
        )
        while going_on:
            row = next(rows_of(going_on))
            turn = turns[row][depth]
            child = members & holders[depth, turn]
            key = hashlib.blake2b(node + turn, digest_size=16).digest()
            waiting.append((child, depth + 1, key, node, place, sizes[row][depth]))
            going_on &= ~child
    return nodes


def shard_tries(conversations: DataFrame) -> DataFrame:
    """The nodes of every shard's trie."""
    turns = F.expr("coalesce(turns, array())")

    def digest(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))

    indexed = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.transform(turns, digest).alias("turns"),
        F.transform(turns, lambda turn: F.coalesce(F.octet_length(turn["text"]), F.lit(0))).alias("sizes"),
    )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, n_turns = TaskContext.get().partitionId() << 32, [], 0

        def tries() -> Iterator[pa.RecordBatch]:
            nodes = walk_shard(shard, *map(list, zip(*held, strict=True)))
            for at in range(0, len(nodes), 10_000):
                yield pa.RecordBatch.from_pylist(nodes[at : at + 10_000], _PARTS)

        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in ("conv_id", "turns", "sizes")), strict=True):
                held.append(row)
                n_turns += len(row[1])
                if len(held) >= SHARD_ROWS or n_turns >= SHARD_TURNS:
                    yield from tries()
                    shard, held, n_turns = shard + 1, [], 0
        if held:
            yield from tries()

    return indexed.repartitionByRange("conv_id").sortWithinPartitions("conv_id").mapInArrow(walk, _PARTS_DDL)


def end_digests(parts: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: one SHA-256 over the ids that end at a node, read shard by shard, so
    that no list of them is ever held."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def results(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
            nodes, values = [node for node, _ in done], [value for _, value in done]
            return pa.record_batch([pa.array(nodes, pa.binary()), pa.array(values, pa.string())], ["node", "ends_sha256"])

        for batch in batches:
            done = []
            for node, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True):
                if node == current:
                    state.update(b"," + ends.encode())
                    continue
                if state:
                    done.append((current, state.hexdigest()))
                current, state = node, hashlib.sha256(ends.encode())
            yield results(done)
        if state:
            yield results([(current, state.hexdigest())])

    ended = parts.filter("ends is not null").select("node", "shard", "ends")
    ordered = ended.repartition("node").sortWithinPartitions("node", "shard")
    return ordered.mapInArrow(digest, "node binary, ends_sha256 string")


def subtree_parts(shard: pa.Table) -> pa.Table:
    """What one shard adds to the subtree sums of its nodes, and the smallest member of their parents."""
    shard = shard.sort_by("place")
    up = shard["up"].fill_null(0).to_numpy()
    conv_id = shard["conv_id"].to_numpy()
    below = np.ones(len(up), np.int64)  # nodes of each subtree; children come after their parent
    for place in range(len(up) - 1, 0, -1):
        below[up[place]] += below[place]
    places = np.arange(len(up))

    def subtree(name: str) -> np.ndarray:
        so_far = np.concatenate([[0], np.cumsum(shard[name].to_numpy())])
        return so_far[places + below] - so_far[places]

    parents = pa.array(conv_id[up], mask=places == 0)
    columns = [shard["node"], parents, pa.array(subtree("saved")), pa.array(subtree("leaves"))]
    return pa.table(columns, ["node", "parent_conv_id", "saved_tokens", "n_leaves"])


def prefix_trie(conversations: DataFrame, out_dir: str | None = None) -> DataFrame:
    """One row per node of the trie of ``conversations`` (``conv_id``, ``turns`` as an array of ``role``
    and ``text``).

    A node stands for the conversations that begin with the same ``depth`` turns: ``conv_id`` is the
    smallest of them and ``n_convs`` their number; ``parent_conv_id``, ``n_children`` and ``n_leaves``
    place it in the trie.  ``saved_tokens`` adds up, over its subtree, the bytes of text that need no
    second reading when prefixes are cached.  ``ends_sha256`` digests the members that end here.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    out_dir = out_dir or run_dir(spark, "prefix-trie")
    parts = materialise(shard_tries(conversations), f"{out_dir}/parts")
    merged = parts.groupBy("node").agg(
        F.max("parent").alias("parent"),
        F.max("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.min("shard").alias("owner"),
        ((F.sum("n_convs") - 1) * F.max("last_bytes")).alias("saved"),
        F.when(F.max("inner"), 0).otherwise(1).alias("leaf"),
    )
    merged = materialise(merged, f"{out_dir}/nodes")
    owned = F.col("shard") == F.col("owner")
    placed = parts.select("shard", "place", "up", "node").join(
        merged.select("node", "conv_id", "owner", "saved", "leaf"), "node"
    )
    placed = placed.select(
        "shard",
        "place",
        "up",
        "node",
        "conv_id",
        F.when(owned, F.col("saved")).otherwise(0).alias("saved"),
        F.when(owned, F.col("leaf")).otherwise(0).cast("long").alias("leaves"),
    )
    sums = placed.groupBy("shard").applyInArrow(
        subtree_parts, "node binary, parent_conv_id long, saved_tokens long, n_leaves long"
    )
    children = merged.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    facts = merged.select("node", "conv_id", "depth", "n_convs")
    pieces = [facts, children, end_digests(parts)]
    for piece in pieces:
        sums = sums.unionByName(piece, allowMissingColumns=True)
    return sums.groupBy("node").agg(
        F.max("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.max("parent_conv_id").alias("parent_conv_id"),
        F.max("n_convs").alias("n_convs"),
        F.coalesce(F.max("n_children"), F.lit(0)).alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"),
        F.coalesce(F.max("ends_sha256"), F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    ).drop("node")
