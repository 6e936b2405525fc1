"""A trie of conversations by their first turns, with figures for every node.

Conversations that begin with the same turns share nodes, and training on the trie reads
every shared turn once.  Spark sorts the conversations by their turns and cuts them into
shards of neighbours.  Each shard is packed into a double-array trie, whose nodes are
counted by walking all its conversations through it.  Only nodes on the way to a shard's
first and last conversation can also lie in other shards; their figures are merged globally.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.double_array import DoubleArrayTrie
from reelcast.llm.shared import in_batches, written
from reelcast.llm.source_mixing import count_words

#: Turns in a shard, at most, unless a single conversation has more.
SHARD_TURNS = 1 << 17
_TURN = 20  # bytes of a turn in a path: a digest and the number of words
_NOTHING = hashlib.sha256().hexdigest()
_FIGURES = [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
            ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())]
_PARTS = pa.schema([("node", pa.binary()), ("parent", pa.binary()), *_FIGURES, ("words", pa.int64())])
_NODES = "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, " \
         "n_leaves long, saved_tokens long, ends_sha256 string"


@dataclass
class _Node:
    depth: int = 0
    words: int = 0
    convs: int = 0
    first: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None
    path: bytes | None = field(default=None)  # set for nodes that other shards may hold too


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, a digest and word count of each turn in order."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    step = F.concat(digest, F.lpad(F.hex(count_words(text)), 8, "0"))
    own = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", step.alias("step"))
    joined = own.groupBy("conv_id").agg(F.unhex(F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("known"), "turn", "step"))),
                    lambda t: t["step"]), "")).alias("path"))
    if conversations is None:
        return joined
    every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return every.join(joined, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def _endings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int, int, str]]:
    """Each different path with its number of conversations, the smallest, and the digest of all."""
    rows = (row for batch in batches for row in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()))
    for path, own in groupby(rows, lambda row: row[0]):
        first = next(own)[1]
        count, digest = 1, hashlib.sha256(b"%d" % first)
        for _, conv in own:
            count += 1
            digest.update(b",%d" % conv)
        yield path, count, first, digest.hexdigest()


def _shards(endings: Iterator[tuple]) -> Iterator[list[tuple]]:
    held: list[tuple] = []
    turns = 0
    for row in endings:
        own = len(row[0]) // _TURN
        if held and turns + own > SHARD_TURNS:
            yield held
            held, turns = [], 0
        held.append(row)
        turns += own
    if held:
        yield held


def shard_nodes(shard: list[tuple[bytes, int, int, str]]) -> Iterator[tuple]:
    """Figures of the nodes of one shard; those of border nodes leave out other border nodes."""
    sequences = [[path[i:i + _TURN] for i in range(0, len(path), _TURN)] for path, *_ in shard]
    trie = DoubleArrayTrie(sequences)
    found = {0: _Node()}
    for number, (sequence, (path, count, first, ends)) in enumerate(zip(sequences, shard)):
        border = number in (0, len(shard) - 1)
        place = 0
        for depth in range(len(sequence) + 1):
            if depth:
                place = trie.child(place, sequence[depth - 1])
            node = found.setdefault(place, _Node())
            node.convs += count
            node.first = first if node.first is None else min(node.first, first)
            node.depth = depth
            node.words = int.from_bytes(sequence[depth - 1][16:], "big") if depth else 0
            if border:
                node.path = path[:depth * _TURN]
        node.ends = ends
    for place in reversed(trie.nodes):  # children before their parents
        node, parent = found[place], found[trie.check[place]]
        if node.path is None:
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * node.words
            parent.children += 1
            parent.leaves += node.leaves
            parent.saved += node.saved
    for place in trie.nodes:
        node, parent = found[place], found[trie.check[place]]
        above = node.path[:-_TURN] if node.path else parent.path
        yield (None if node.path is None else _name(node.path), None if above is None or node.path == b"" else _name(above),
               node.first, node.depth, parent.first if above is None else None, node.convs, node.children, node.leaves,
               node.saved, node.ends, node.words)


def _name(path: bytes) -> bytes:
    return hashlib.blake2b(path, digest_size=16).digest()


def _merged_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the border nodes, given with the deepest first, by those below and above them."""
    rows = {row["node"]: row for batch in batches for row in batch.to_pylist()}
    for row in rows.values():
        row["n_leaves"] = row["n_leaves"] or int(not row["n_children"])
        row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
        if row["parent"] is not None:
            above = rows[row["parent"]]
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
            row["parent_conv_id"] = above["conv_id"]
    names = [name for name in _PARTS.names if name != "words"]
    yield from in_batches((tuple(row[name] for name in names) for row in rows.values()),
                          pa.schema([_PARTS.field(name) for name in names]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: each different sequence of first turns, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns do not matter.
    ``conversations`` may name ids that count even without a turn.  Turns are equal when role
    and text are; null counts as empty.  They are ordered by ``turn``, nulls first, and equal
    numbers by content; repeated rows are turns of their own.  Rows without a conversation are
    left out, and an empty table has no node.

    A node is named by ``conv_id``, its smallest conversation, and ``depth``.  ``n_leaves``
    counts childless nodes at or below it; ``saved_tokens`` the words that its subtree's
    conversations share.  ``ends_sha256`` is a digest of the ids that end there, which are read
    one after another: the copies of a conversation stream through one task.
    """
    found = written(paths(turns, conversations), "conversation-paths")
    ordered = found.repartitionByRange("path").sortWithinPartitions("path", "conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches((row for shard in _shards(_endings(batches)) for row in shard_nodes(shard)), _PARTS)

    nodes = written(ordered.mapInArrow(run, _NODES + ", words long"), "shard-nodes")
    # As many rows as shards have on two paths each, so one task can hold them.
    borders = nodes.where("node is not null").groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"), F.first("words").alias("words"))
    borders = borders.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_merged_borders, _NODES)
    borders = written(borders, "border-nodes")
    above = borders.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    inner = (nodes.where("node is null").drop("words").join(above, "parent", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")))
    return inner.unionByName(borders, allowMissingColumns=True).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_NOTHING)).alias("ends_sha256"))
