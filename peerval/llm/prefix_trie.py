"""The trie of conversations that start with the same turns.

A container holds conversations under one head, the path of turns from the root
to its first turn.  A container with too many turns bursts: the turns that all
its members share become nodes, and the members go on to one container for each
next turn.  What is left is small; each such container is sorted, and one sweep
over its conversations closes the nodes one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval.llm.mixing import word_count
from peerval.session import materialize

COUNTS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
# ``above`` is the head of the burst container that a topmost node hangs on.
NODE = pa.schema([*((c, pa.int64()) for c in (*COUNTS, "above")), ("ends_sha256", pa.string())])
NODE_DDL = ", ".join(f"{c} long" for c in (*COUNTS, "above")) + ", ends_sha256 string"
NO_ENDS = hashlib.sha256().hexdigest()


def _node_batch(rows: Iterable[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(NODE)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, NODE)], schema=NODE)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, ids, words): each conversation's turns after the root, by their hashes."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("id"), word_count(text).alias("words"))
    held = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        held = held.join(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), "conv_id", "full")
    after_root = lambda c: F.concat(F.array(F.lit(0).cast("long")), F.coalesce(F.col(c), F.array().cast("array<long>")))
    return held.where("conv_id is not null").select("conv_id", after_root("turns.id").alias("ids"), after_root("turns.words").alias("words"))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted conv_ids of equal conversations, in one piece for each batch they stand in."""
    for batch in batches:
        a, b, conv = (c.to_numpy() for c in batch.columns)
        starts = np.concatenate(([0], np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1))[: len(a)]
        stops = np.append(starts[1:], len(a))[: len(starts)]
        text = [",".join(map(str, conv[i:j].tolist())) for i, j in zip(starts.tolist(), stops.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a[starts], b[starts], conv[starts], stops - starts)] + [pa.array(text, pa.string())], ["a", "b", "conv_id", "n", "text"])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Least conv_id, number and digest of each group of equal conversations, from its sorted pieces."""
    key = group = digest = None
    rows: list[tuple] = []
    for batch in batches:
        for a, b, conv, n, text in zip(*(c.to_pylist() for c in batch.columns)):
            if (a, b) != key:
                if group:
                    rows.append((*group, digest.hexdigest()))
                key, group, digest = (a, b), (conv, 0), hashlib.sha256()
            else:
                digest.update(b",")
            group = (group[0], group[1] + n)
            digest.update(text.encode())
        yield _ends_batch(rows)
        rows = []
    if group:
        yield _ends_batch([(*group, digest.hexdigest())])


def _ends_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["conv_id", "n", "ends"])


class _Node:
    __slots__ = ("turn", "depth", "words", "conv", "convs", "children", "leaves", "saved", "ends", "parent")

    def __init__(self, turn: int, depth: int, words: int, parent: _Node | None):
        self.turn, self.depth, self.words, self.parent = turn, depth, words, parent
        self.conv, self.ends = None, None
        self.convs = self.children = self.leaves = self.saved = 0

    def take(self, conv: int, convs: int) -> None:
        self.conv = conv if self.conv is None else min(self.conv, conv)
        self.convs += convs

    def close(self) -> None:
        """Finish the node's own sums and add them to its parent's."""
        self.saved += (self.convs - 1) * self.words
        self.leaves = self.leaves or 1
        if up := self.parent:
            up.take(self.conv, self.convs)
            up.children += 1
            up.leaves += self.leaves
            up.saved += self.saved


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each container, whose conversations come sorted by their turns."""
    head = place = None
    path: list[_Node] = []
    closed: list[_Node] = []

    def close_to(depth: int) -> None:
        while len(path) > depth:
            path[-1].close()
            closed.append(path.pop())

    def rows() -> list[tuple]:
        """The finished container's nodes; by now each parent's least conv_id is known."""
        above, parent = place
        return [
            (x.conv, x.depth, x.parent.conv if x.parent else parent, x.convs, x.children, x.leaves, x.saved, None if x.parent else above, x.ends)
            for x in closed
        ]

    for batch in batches:
        out: list[tuple] = []
        for next_head, above, parent, depth, conv, n, ends, ids, words in zip(*(c.to_pylist() for c in batch.columns)):
            if next_head != head:
                close_to(0)
                out += rows() if closed else []
                closed.clear()
                head, place = next_head, (above, parent)
            same = 0
            for node, turn in zip(path, ids):
                if node.turn != turn:
                    break
                same += 1
            close_to(same)
            for i in range(same, len(ids)):
                path.append(_Node(ids[i], depth + i, words[i], path[-1] if path else None))
            path[-1].take(conv, n)
            path[-1].ends = ends
        yield _node_batch(out)
    close_to(0)
    if closed:
        yield _node_batch(rows())


def _unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes for the turns that all members of a burst container share, from the last one up."""
    for batch in batches:
        for above, parent, depth, conv, n, ends, words, children, leaves, saved in zip(*(c.to_pylist() for c in batch.columns)):
            last, out = len(words) - 1, []
            for i in range(last, -1, -1):
                saved += (n - 1) * words[i]
                end = i == last
                out.append((conv, depth + i, conv if i else parent, n, children if end else 1, leaves, saved, None if i else above, ends if end else None))
            yield _node_batch(out)


def build_prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = 20_000) -> DataFrame:
    """One row for each distinct start of a conversation, from the textless root on.

    ``turns`` has conv_id, turn, role and text.  A conversation's turns are taken
    by ``turn``, null first; turns with the same number are ordered by a hash of
    role and text.  Null roles and texts count as empty; repeated rows are turns
    of their own; rows without a conv_id are left out; other columns are not
    read.  ``conversations`` may name conversations by conv_id that have no turns;
    they end at the root.  Without any conversation there is no node.

    A node is the first ``depth`` turns (role and text) of its members, the
    conversations that start with them.  Columns: conv_id, the smallest member;
    depth; parent_conv_id, that of the node one turn shorter, null at the root;
    n_convs, its members; n_children; n_leaves, the childless nodes in its
    subtree, itself included; saved_tokens, the words that need no second reading
    if members share what they have in common, summed over the subtree; and
    ends_sha256, the SHA-256 in hex of the comma-joined ascending conv_ids that
    end here.  Turn ``depth`` of conversation conv_id is the node's own turn.

    Turns are told apart by 64-bit hashes among those that follow the same path.
    A container bursts while it holds several different conversations with more
    than ``container_turns`` turns in all; this divides the work only.
    """
    held = materialize(_sequences(turns, conversations), spark, "conversations")
    keys = held.select(F.xxhash64("ids").alias("a"), F.xxhash64(F.lit(1), "ids").alias("b"), "conv_id")
    pieces = keys.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_join_ids, "a long, b long, conv_id long, n long, text string")
    ends = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_digest_ids, "conv_id long, n long, ends string")

    nothing = F.lit(None).cast("long")
    members = held.join(ends, "conv_id").select(F.lit(0).cast("long").alias("head"), nothing.alias("above"), nothing.alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n", "ends", "ids", "words")
    columns, small, bursts = members.columns, [], []
    while True:
        members = materialize(members, spark, "trie-members")
        # The root always bursts, so that the rest is spread over tasks.
        most = container_turns if bursts else 0
        sizes = members.groupBy("head").agg(F.count("*").alias("rows"), F.sum(F.size("ids")).alias("turns"))
        large = materialize(sizes.where((F.col("rows") > 1) & (F.col("turns") > most)).select("head"), spark, "trie-heads")
        small.append(members.join(large, "head", "left_anti").select(columns))
        if large.isEmpty():
            break
        found = members.join(large, "head", "left_semi").groupBy("head").agg(
            *(F.first(c).alias(c) for c in ("above", "parent", "depth")), F.min("conv_id").alias("conv_id"), F.sum("n").alias("n"),
            F.min(F.struct("ids", "words", "ends")).alias("low"), F.max("ids").alias("high"),
        )
        # All members share what the least and the greatest have in common.
        shared = F.array_position(F.zip_with("low.ids", "high", lambda x, y: x.eqNullSafe(y)), False).cast("int") - 1
        burst = found.withColumn("shared", shared).select(
            "head", "above", "parent", "depth", "conv_id", "n", F.when(F.size("low.ids") == F.col("shared"), F.col("low.ends")).alias("ends"),
            F.slice("low.words", F.lit(1), F.col("shared")).alias("words"), "shared",
        )
        burst = materialize(burst, spark, "trie-bursts")
        bursts.append(burst)
        rest = lambda c: F.slice(c, F.col("shared") + 1, F.size("ids") - F.col("shared")).alias(c)
        members = members.drop("above", "parent").join(burst.select("head", "shared", F.col("conv_id").alias("parent")), "head").where(F.size("ids") > F.col("shared")).select(
            F.xxhash64("head", F.slice("ids", F.lit(2), F.col("shared"))).alias("head"), F.col("head").alias("above"), "parent",
            (F.col("depth") + F.col("shared")).alias("depth"), "conv_id", "n", "ends", rest("ids"), rest("words"),
        )

    containers = small[0]
    for more in small[1:]:
        containers = containers.unionByName(more)
    nodes = materialize(containers.repartition("head").sortWithinPartitions("head", "ids").mapInArrow(_sweep, NODE_DDL), spark, "trie-nodes")
    tops = lambda x: x.where("above is not null").select("above", "n_leaves", "saved_tokens")
    below = tops(nodes)
    for burst in reversed(bursts):
        sums = below.groupBy("above").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")).withColumnRenamed("above", "head")
        joined = burst.join(sums, "head").select("above", "parent", "depth", "conv_id", "n", "ends", "words", "n_children", "n_leaves", "saved_tokens")
        upper = materialize(joined.mapInArrow(_unfold, NODE_DDL), spark, "trie-nodes")
        nodes, below = nodes.unionByName(upper), below.unionByName(tops(upper))
    return nodes.select(*COUNTS, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
