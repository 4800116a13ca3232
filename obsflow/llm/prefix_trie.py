"""The trie of all beginnings that conversations share.

A node is a sequence of first turns.  Turns are represented by digests, and
conversations are sorted by their digests and dealt out in ranges, so every node
lies in one range or at the edge of neighbouring ones.  Each range (a shard)
numbers its turns and builds a ternary search tree of them: per level, the turns
that follow the same beginning form a binary search tree.  Inserting the median
first keeps that balanced.  One pass over the nodes adds up members, leaves and
savings.

Nodes on the first and last path of a shard may go on in the next one.  Only
their sums are joined across shards, at most two paths per shard.  Copies of a
conversation are ordered by id, so a large group of them is split over shards too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.sources.tables import new_work_dir

DIGEST = 16
WORD = r"[^\x20\x09-\x0D]+"

INNER = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
PARTS = f"{INNER}, ends_sha256 string, node binary, parent binary, above array<binary>, words long, first_end long, ends string"


class PrefixTree:
    """A ternary search tree over sequences of turn numbers.

    Node 0 is the beginning without turns.  ``less``, ``more`` and ``down`` lead
    to a smaller turn, a greater turn and the turns that follow; ``above`` is the
    node one turn shorter.
    """

    def __init__(self) -> None:
        self.turn, self.less, self.more, self.down, self.above, self.depth = [-1], [-1], [-1], [-1], [-1], [0]

    def _add(self, turn: int, above: int) -> int:
        for column, value in ((self.turn, turn), (self.less, -1), (self.more, -1), (self.down, -1), (self.above, above), (self.depth, self.depth[above] + 1)):
            column.append(value)
        return len(self.turn) - 1

    def way_up(self, at: int) -> Iterator[int]:
        """The node and all above it."""
        while at >= 0:
            yield at
            at = self.above[at]

    def insert(self, turns: list[int]) -> int:
        """The node of the whole sequence; missing nodes are made."""
        at = 0
        for turn in turns:
            links, place, found = self.down, at, self.down[at]
            while found >= 0 and self.turn[found] != turn:
                links, place = (self.less if turn < self.turn[found] else self.more), found
                found = links[found]
            if found < 0:
                found = links[place] = self._add(turn, at)
            at = found
        return at


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every stretch before the rest of it."""
    stretches = [(0, n)]
    while stretches:
        low, high = stretches.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            stretches += [(middle + 1, high), (low, middle)]


def shard_nodes(paths: list[bytes], convs: np.ndarray, words: list[list[int]]) -> list[dict]:
    """Nodes of a shard: conversations sorted by path and id, with the words of each turn.

    Nodes that may go on in other shards have a ``node``, the digest of their
    path, and only the sums of what lies below them in this shard alone.  Nodes
    right below those name them as ``parent``.
    """
    heads = [i for i in range(len(paths)) if i == 0 or paths[i] != paths[i - 1]]
    members_of = list(zip(heads, [*heads[1:], len(paths)], strict=True))
    turns = np.frombuffer(b"".join(paths[i] for i in heads), f"S{DIGEST}")
    _, numbers = np.unique(turns, return_inverse=True)
    offsets = np.cumsum([0, *(len(paths[i]) // DIGEST for i in heads)]).tolist()
    tree, cost, last = PrefixTree(), {0: 0}, [0] * len(heads)
    for i in medians_first(len(heads)):
        at = last[i] = tree.insert(numbers[offsets[i] : offsets[i + 1]].tolist())
        while at not in cost:
            cost[at] = words[heads[i]][tree.depth[at] - 1]
            at = tree.above[at]

    edge: dict[int, bytes] = {}
    for i in (0, -1):
        for at in tree.way_up(last[i]):
            edge[at] = hashlib.blake2b(paths[heads[i]][: DIGEST * tree.depth[at]], digest_size=DIGEST).digest()
    n, ends = len(tree.turn), dict(zip(last, members_of, strict=True))
    members, least, children, leaves, saved = [0] * n, [2**63 - 1] * n, [0] * n, [0] * n, [0] * n
    # A node is made after the one above it, so going backwards meets whole subtrees.
    for at in range(n - 1, -1, -1):
        low, high = ends.get(at, (0, 0))
        members[at] += high - low
        if high > low:
            least[at] = min(least[at], int(convs[low]))
        if at not in edge:
            leaves[at] += not children[at]
            saved[at] += (members[at] - 1) * cost[at]
        above = tree.above[at]
        if above >= 0:
            members[above] += members[at]
            least[above] = min(least[above], least[at])
            if at not in edge:
                children[above] += 1
                leaves[above] += leaves[at]
                saved[above] += saved[at]

    rows = []
    for at in range(n):
        low, high = ends.get(at, (0, 0))
        ids, above = ",".join(map(str, convs[low:high].tolist())), tree.above[at]
        row = {"conv_id": least[at], "depth": tree.depth[at], "n_convs": members[at], "n_children": children[at],
               "n_leaves": leaves[at], "saved_tokens": saved[at], "parent": edge.get(above)}
        if at in edge:
            row |= {"node": edge[at], "above": [edge[x] for x in tree.way_up(at)], "words": cost[at], "ends": ids, "first_end": int(convs[low]) if ids else None}
        else:
            row |= {"parent_conv_id": None if above in edge else least[above], "ends_sha256": hashlib.sha256(ids.encode()).hexdigest()}
        rows.append(row)
    return rows


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of conversations."""
    held = list(batches)
    if not any(batch.num_rows for batch in held):
        return
    table = pa.Table.from_batches(held)
    rows = shard_nodes(table["path"].to_pylist(), table["conv_id"].to_numpy(), table["words"].to_pylist())
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<binary>": pa.list_(pa.binary())}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in PARTS.split(", "))])
    for a in range(0, len(rows), 10_000):
        yield pa.RecordBatch.from_pylist(rows[a : a + 10_000], schema=schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per ``node`` over its lists of ids, which come in order; only one list is held at a time."""
    node, digest = None, None
    for batch in batches:
        for name, ends in zip(batch.column("node").to_pylist(), batch.column("ends"), strict=True):
            if name != node:
                if node is not None:
                    yield _digest_row(node, digest)
                node, digest = name, hashlib.sha256(ends.as_py().encode())
            else:
                digest.update(b"," + ends.as_py().encode())
    if node is not None:
        yield _digest_row(node, digest)


def _digest_row(node: bytes, digest) -> pa.RecordBatch:
    return pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation the digests of its turns end to end, and the words of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("own"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    own = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("own")).alias("own"))
    return own.select("conv_id", F.unhex(F.array_join("own.digest", "")).alias("path"), F.col("own.words").alias("words"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of a conversation, with what sharing it would save.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may name conversations without turns by ``conv_id``.  A node of depth d is a
    distinct sequence of d first turns (role and text), depth 0 being common to
    all.  Per node: ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id`` (the same of the node one turn shorter), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (nodes without children in its
    subtree), ``saved_tokens`` (words that one stored copy of each turn saves in
    its subtree) and ``ends_sha256`` (digest of the ids, in order and joined by
    commas, of the conversations that end there).

    Null roles and texts count as empty, a null turn number comes first, and
    turns with equal numbers go by a digest, so repeated rows are repeated
    turns.  Rows without a conversation id belong to none and don't count.
    Other columns are ignored; without conversations there is no node.
    """
    spark, folder = turns.sparkSession, new_work_dir(turns.sparkSession, "prefix-trie")
    ranges = _paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    ranges.mapInArrow(_shards, PARTS).write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")

    shared = parts.where("node IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *[F.any_value(c).alias(c) for c in ("depth", "parent", "above", "words")],
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    shared.write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    below = shared.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    shared = shared.join(below, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    leaves = F.col("n_leaves") + (F.col("n_children") == 0).cast("long")
    saved = F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")
    totals = shared.select(F.explode("above").alias("node"), leaves.alias("n_leaves"), saved.alias("saved_tokens"))
    totals = totals.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    ends = parts.where("first_end IS NOT NULL").select("node", "first_end", "ends").repartition("node").sortWithinPartitions("node", "first_end")
    ends = ends.select("node", "ends").mapInArrow(_digests, "node binary, ends_sha256 string")
    names = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("over"))
    shared = shared.drop("n_leaves", "saved_tokens").join(totals, "node").join(ends, "node", "left").join(names, "parent", "left")
    shared = shared.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
    inner = parts.where("node IS NULL").join(names, "parent", "left").withColumn("over", F.coalesce("parent_conv_id", "over"))
    columns = ["conv_id", "depth", F.col("over").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return inner.select(columns).unionByName(shared.select(columns))
