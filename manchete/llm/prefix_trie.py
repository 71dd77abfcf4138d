"""The trie of conversation prefixes, with totals of every subtree.

Conversations that begin alike share nodes. A node's totals need those of its
children first, so nodes are sorted deepest level first and their totals travel
forward to the parents in a priority queue, which spills to disk. Subtrees of few
conversations are shards that tasks work off by themselves; the totals of shard
roots then travel through the few nodes above them in the same way.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from manchete.session import cut_lineage

SHARD_CONVERSATIONS = 50_000
"""Conversations of a shard at most; fewer nodes than turns / this lie above all shards."""

BLOCK = 4_096
"""Turns of one conversation that are put in order together."""

QUEUED = 200_000
"""Messages that a priority queue holds in memory."""

KEY, PARENT = ["a", "b"], ["up_a", "up_b"]


class SpillingQueue:
    """A priority queue that keeps at most ``limit`` items in memory and the rest in sorted files."""

    def __init__(self, limit: int = QUEUED):
        self.limit, self.heap, self.runs, self.made = limit, [], [], 0

    def push(self, item: tuple) -> None:
        heappush(self.heap, item)
        if len(self.heap) > self.limit:
            file = tempfile.TemporaryFile()
            rest = iter(sorted(self.heap))
            while part := list(islice(rest, 1_000)):
                pickle.dump(part, file)
            file.seek(0)
            self.heap = []
            self._open(_stored(file))

    def _open(self, run: Iterator[tuple]) -> None:
        if (item := next(run, None)) is not None:
            self.made += 1
            heappush(self.runs, (item, self.made, run))

    def first(self) -> tuple | None:
        """The least item, which stays in the queue."""
        heads = [queue[0] for queue in (self.heap, [self.runs[0][0]] if self.runs else []) if queue]
        return min(heads, default=None)

    def pop(self) -> tuple:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            item, _, run = heappop(self.runs)
            self._open(run)
            return item
        return heappop(self.heap)


def _stored(file) -> Iterator[tuple]:
    with file:
        while True:
            try:
                yield from pickle.load(file)
            except EOFError:
                return


def _earlier(rows: DataFrame, combine: Callable[[str], Column], *columns: str) -> DataFrame:
    """For each ``block`` of a conversation, ``columns`` combined over its earlier blocks."""
    blocks = rows.groupBy("conv_id", "block").agg(*[combine(c).alias(c) for c in columns])
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.coalesce(combine(c).over(before), F.lit(0)).alias(f"{c}_before") for c in columns]
    return blocks.select("conv_id", "block", *sums)


def ordered_turns(
    conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``mark`` and ``chars`` of every turn.

    Turns are in order of ``turn``, null first; ties by role, then text. Null roles and
    texts are empty. Equal marks mean equal role and text; ``chars`` counts the
    text's code points. Long conversations are put in order in blocks.
    """
    rows = conversations.select(
        F.col(key).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col(turn) / BLOCK), F.lit(-(2**62))).alias("block"),
        F.lit(1).alias("turns"),
    )
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    content = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    return rows.join(_earlier(rows, F.sum, "turns"), ["conv_id", "block"]).select(
        "conv_id",
        (F.col("turns_before") + F.row_number().over(inside)).alias("place"),
        F.unhex(F.md5(content)).alias("mark"),
        F.length("text").cast("long").alias("chars"),
    )


def _with_prefixes(turns: DataFrame) -> DataFrame:
    """``turns`` with the keys of the node that each one leads to, and of the node above.

    A key combines the marks of all turns so far with their places, in any order, so
    that blocks of a long conversation can be combined apart.
    """
    rows = turns.select(
        "conv_id",
        F.col("place").alias("depth"),
        "chars",
        F.xxhash64("place", "mark").alias("x"),
        F.xxhash64("mark", F.col("place") + 1).alias("y"),
        F.floor(F.col("place") / BLOCK).alias("block"),
    )
    inside = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = rows.join(_earlier(rows, F.bit_xor, "x", "y"), ["conv_id", "block"]).withColumns(
        {
            "a": F.col("x_before").bitwiseXOR(F.bit_xor("x").over(inside)),
            "b": F.col("y_before").bitwiseXOR(F.bit_xor("y").over(inside)),
        }
    )
    return keyed.select(
        "conv_id", "depth", "chars", *KEY,
        F.col("a").bitwiseXOR(F.col("x")).alias("up_a"), F.col("b").bitwiseXOR(F.col("y")).alias("up_b"),
    )


def _end_digests(ends: DataFrame) -> DataFrame:
    """The digest of the sorted ids of the conversations that end at each node.

    Ids stream through the digest in order, so a node at which a great many end
    takes no more memory than others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, key in zip(*(batch.column(c).to_pylist() for c in (*KEY, "conv_id")), strict=True):
                if (a, b) == node:
                    digest.update(b",%d" % key)
                    continue
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(b"%d" % key)
            yield _batch(done, *KEY, "ends_sha256")
        if node is not None:
            yield _batch([(*node, digest.hexdigest())], *KEY, "ends_sha256")

    ordered = ends.select(*KEY, "conv_id").repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
    return ordered.mapInArrow(run, "a long, b long, ends_sha256 string")


def _batch(rows: list[tuple], *names: str) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    kinds = [pa.string() if name == "ends_sha256" else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def subtree_totals(nodes: DataFrame, queued: int = QUEUED) -> DataFrame:
    """``conv_id``, ``depth``, ``n_leaves`` and ``saved`` of each node, summed over its subtree.

    ``nodes`` have ``shard``, ``depth``, ``conv_id`` (unique by depth), ``up`` (the
    parent's ``conv_id``, null if it is not in the shard) and their own ``n_leaves``
    and ``saved``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue, names = SpillingQueue(queued), ("shard", "depth", "conv_id", "up", "n_leaves", "saved")
        for batch in batches:
            done = []
            for shard, depth, node, up, leaves, saved in zip(
                *(batch.column(name).to_pylist() for name in names), strict=True
            ):
                here = (shard, -depth, node)
                while (item := queue.first()) and item[:3] == here:
                    queue.pop()
                    leaves, saved = leaves + item[3], saved + item[4]
                done.append((node, depth, leaves, saved))
                if up is not None:
                    queue.push((shard, 1 - depth, up, leaves, saved))
            yield _batch(done, "conv_id", "depth", "n_leaves", "saved")

    ordered = nodes.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "conv_id")
    return ordered.mapInArrow(run, "conv_id long, depth long, n_leaves long, saved long")


def trie_nodes(
    turns: DataFrame, conversations: DataFrame, shard_conversations: int = SHARD_CONVERSATIONS
) -> DataFrame:
    """One row per distinct sequence of first turns.

    ``turns`` are like those of :func:`ordered_turns`, with gapless places;
    ``conversations`` has each ``conv_id`` once, those without turns included.

    Nodes are named by their least ``conv_id`` and their ``depth``, parents by
    ``parent_conv_id`` (null for the root, at depth 0). ``n_convs`` counts the
    conversations that begin so, ``n_children`` the next turns that differ, ``n_leaves``
    the childless nodes of the subtree. ``saved_tokens`` sums over the subtree what
    sharing saves: the code points of a node's last turn for every conversation but
    one. ``ends_sha256`` digests the ids of the conversations that end at the node.
    Without conversations there are no nodes, not even a root.
    """
    keyed = cut_lineage(_with_prefixes(turns))
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = cut_lineage(
        keyed.groupBy("depth", *KEY, *PARENT)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("chars").alias("chars"))
        .unionByName(
            root.selectExpr("0L depth", "0L a", "0L b", "null up_a", "null up_b", "conv_id", "n_convs", "0L chars")
        )
    )
    last = keyed.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "depth").alias("end"))
    ends = conversations.select("conv_id").join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("end.a", F.lit(0)).alias("a"), F.coalesce("end.b", F.lit(0)).alias("b")
    )
    below = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("alone")
    )
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    facts = cut_lineage(
        nodes.join(below, KEY, "left").join(_end_digests(ends), KEY, "left").join(parents, PARENT, "left")
        .fillna(0, ["n_children", "alone"])
        .fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])
    )

    # From a node of one conversation, a single line leads to a single leaf, and
    # nothing is saved there. Only shared nodes need the totals of others.
    shared = facts.where("n_convs > 1 or depth = 0").select(
        "depth", "conv_id", "n_convs", *KEY, F.col("parent_conv_id").alias("up"),
        (F.col("alone") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    above = (F.col("n_convs") > shard_conversations) | (F.col("depth") == 0)
    tops = keyed.select("conv_id", "depth", *KEY).join(shared.where(above).select(*KEY), KEY, "left_anti")
    tops = tops.groupBy("conv_id").agg(F.min_by(F.struct("depth", "a"), "depth").alias("top"))
    within = shared.where(~above).join(tops, "conv_id").withColumn("shard", F.col("top.a"))
    is_top = F.col("depth") == F.col("top.depth")
    totals = cut_lineage(
        subtree_totals(within.withColumn("up", F.when(~is_top, F.col("up"))))
    )
    sent = within.where(is_top).select("conv_id", "depth", "up").join(totals, ["conv_id", "depth"])
    sent = sent.groupBy(F.col("up").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")
    )
    upper = shared.where(above).join(sent, ["conv_id", "depth"], "left").fillna(0, ["more_leaves", "more_saved"])
    upper = upper.withColumns({
        "shard": F.lit(0).cast("long"),
        "n_leaves": F.col("n_leaves") + F.col("more_leaves"),
        "saved": F.col("saved") + F.col("more_saved"),
    })
    totals = totals.unionByName(subtree_totals(upper))
    return facts.join(totals, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
        "ends_sha256",
    )
