"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and splits space into leaves; every vector
is then filed under its leaf. A query visits leaves best-bin-first: a priority
queue holds the branches seen so far by the distance to their centre. How many
rows a query has to see is calibrated on the sample until the wanted recall is
reached. Leaves and their visitors are joined in blocks of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from manchete.llm.samples import bounded_sample

SAMPLE_ROWS = 20_000
"""Vectors, picked by a hash of their ids, on which the tree is fitted."""

BRANCHES, LEAF_SAMPLES = 8, 40
BUNDLE = 64
"""Neighbouring leaves that are searched together."""

BLOCK_VECTORS, BLOCK_QUERIES = 4_000, 1_000


@dataclass
class Tree:
    """Centres of all nodes, the children of inner ones, and the leaf number of others."""

    centres: np.ndarray
    children: list[np.ndarray] = field(default_factory=list)
    leaf: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @property
    def leaves(self) -> int:
        return int(self.leaf.max()) + 1

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: at every node the nearest child."""
        found = np.zeros(len(vectors), np.int64)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if self.leaf[node] >= 0 or not len(rows):
                found[rows] = self.leaf[node]
                continue
            children = self.children[node]
            nearest = distances(vectors[rows], self.centres[children]).argmin(axis=1)
            todo += [(child, rows[nearest == at]) for at, child in enumerate(children)]
        return found

    def visit(self, vector: np.ndarray, rows_in: np.ndarray, wanted: int) -> list[int]:
        """Leaves in best-bin-first order until they hold ``wanted`` rows."""
        heap, found, rows = [(0.0, 0)], [], 0
        while heap and rows < wanted:
            _, node = heappop(heap)
            if self.leaf[node] >= 0:
                leaf = int(self.leaf[node])
                if rows_in[leaf]:
                    found.append(leaf)
                    rows += int(rows_in[leaf])
                continue
            children = self.children[node]
            for far, child in zip(
                ((self.centres[children] - vector) ** 2).sum(axis=1), children, strict=True
            ):
                heappush(heap, (float(far), int(child)))
        return found


def distances(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances between all of ``some`` and all of ``others``, nearly exact."""
    return (some**2).sum(1)[:, None] - 2 * some @ others.T + (others**2).sum(1)


def fit_tree(sample: np.ndarray, seed: int = 5) -> Tree:
    """Split the sample by k-means, and each part again, down to small leaves."""
    draw = np.random.default_rng(seed)
    centres, children, leaf = [sample.mean(axis=0)], [np.empty(0, np.int64)], [-1]
    todo, leaves = [(0, np.arange(len(sample)))], 0
    while todo:
        node, rows = todo.pop()
        part = sample[rows]
        different = np.unique(part, axis=0) if len(rows) > LEAF_SAMPLES else part[:1]
        if len(different) < 2:
            leaf[node], leaves = leaves, leaves + 1
            continue
        means = draw.permutation(different)[:BRANCHES]
        for _ in range(12):
            nearest = distances(part, means).argmin(axis=1)
            used = np.unique(nearest)
            means = np.stack([part[nearest == at].mean(axis=0) for at in used])
        nearest = distances(part, means).argmin(axis=1)
        if (nearest == nearest[0]).all():
            leaf[node], leaves = leaves, leaves + 1
            continue
        first = len(centres)
        children[node] = np.arange(first, first + len(means))
        for at, mean in enumerate(means):
            centres.append(mean)
            children.append(np.empty(0, np.int64))
            leaf.append(-1)
            todo.append((first + at, rows[nearest == at]))
    return Tree(np.array(centres), children, np.array(leaf))


def calibrate(
    tree: Tree, sample: np.ndarray, recall: float, neighbours: int, tries: int = 150
) -> float:
    """Share of all rows a query has to see for the wanted recall on the sample."""
    rows_in = np.bincount(tree.file(sample), minlength=tree.leaves)
    filed = tree.file(sample)
    queries = np.random.default_rng(11).permutation(len(sample))[:tries]
    nearest = []
    for at in queries:
        far = ((sample - sample[at]) ** 2).sum(axis=1)
        far[at] = np.inf
        nearest.append(np.argsort(far, kind="stable")[:neighbours])
    # Rows seen until the leaf of each true neighbour has been visited.
    seen = []
    for at, true in zip(queries, nearest, strict=True):
        order = tree.visit(sample[at], rows_in, len(sample))
        after = np.zeros(tree.leaves)
        after[order] = np.cumsum(rows_in[order])
        seen += list(after[filed[true]])
    return float(np.quantile(seen, recall)) / len(sample) if seen else 1.0


def nearest(
    df: DataFrame,
    is_query: str,
    key: str = "vec_id",
    vector: str = "embedding",
    neighbours: int = 10,
    recall: float = 0.97,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The nearest rows to each query row: ``query_id``, ``rank``, ``key``, ``score``.

    ``is_query`` is a condition on the rows of ``df`` that picks the queries; all
    rows but the query itself are candidates. ``score`` is the Euclidean distance
    in double precision; ties go to the smaller key. Vectors that are null, zero,
    hold nulls or non-finite numbers, or differ in length from most, take no part.
    """
    kind = df.schema[key].dataType.simpleString()
    rows = df.select(
        F.col(key).alias("_id"),
        F.col(vector).cast("array<double>").alias("_vector"),
        F.expr(is_query).alias("_query"),
    ).where(
        "forall(_vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
        " and exists(_vector, x -> x <> 0)"
    )
    result = f"query_id {kind}, rank int, {key} {kind}, score double"
    picked = bounded_sample(rows, "_id", sample_rows).select("_vector").toArrow()
    vectors = picked.column("_vector").combine_chunks()
    lengths = np.asarray(vectors.value_lengths(), np.int64)
    if not len(lengths):
        return df.sparkSession.createDataFrame([], result)
    width = int(np.bincount(lengths).argmax())
    sample = np.stack([np.asarray(v.values) for v, n in zip(vectors, lengths, strict=True) if n == width])
    rows = rows.where(F.size("_vector") == width)
    tree = fit_tree(sample)
    share = calibrate(tree, sample, recall, neighbours)

    def matrix(column: pa.Array) -> np.ndarray:
        return np.asarray(column.flatten()).reshape(-1, width)

    def file(batches):
        for batch in batches:
            leaf = pa.array(tree.file(matrix(batch.column("_vector"))), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, leaf], names=[*batch.schema.names, "_leaf"])

    filed = rows.mapInArrow(file, f"_id {kind}, _vector array<double>, _query boolean, _leaf int")
    rows_in = np.zeros(tree.leaves, np.int64)
    for row in filed.groupBy("_leaf").count().collect():
        rows_in[row["_leaf"]] = row["count"]
    wanted = max(int(share * rows_in.sum()), 2 * neighbours)

    def visits(batches):
        for batch in batches:
            owner, bundles, leaves = [], [], []
            for at, query in enumerate(matrix(batch.column("_vector"))):
                found = np.sort(tree.visit(query, rows_in, wanted))
                named, first = np.unique(found // BUNDLE, return_index=True)
                owner += [at] * len(named)
                bundles += named.tolist()
                leaves += np.split(found, first[1:])
            asked = batch.select(["_id", "_vector"]).take(pa.array(owner, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*asked.columns, pa.array(bundles, pa.int32()), pa.array(leaves, pa.list_(pa.int32()))],
                names=["_id", "_vector", "_bundle", "_leaves"],
            )

    visiting = rows.where("_query").mapInArrow(
        visits, f"_id {kind}, _vector array<double>, _bundle int, _leaves array<int>"
    )
    rows_in_bundle = np.add.reduceat(rows_in, np.arange(0, tree.leaves, BUNDLE))
    guests = np.zeros(len(rows_in_bundle), np.int64)
    for row in visiting.groupBy("_bundle").count().collect():
        guests[row["_bundle"]] = row["count"]
    # Each bundle is cut into a grid: some of its vectors meet some of its visitors.
    tall, wide = (
        F.lit([int(n) for n in np.maximum(1, -(-counts // most))])
        for counts, most in ((rows_in_bundle, BLOCK_VECTORS), (guests, BLOCK_QUERIES))
    )
    filed = filed.withColumn("_bundle", F.expr(f"_leaf div {BUNDLE}").cast("int"))
    at = F.col("_bundle")
    spread = F.xxhash64("_id")
    held = filed.select("_id", "_vector", "_leaf", "_bundle", F.pmod(spread, tall[at]).alias("_a")).withColumn(
        "_b", F.explode(F.sequence(F.lit(0).cast("long"), wide[at].cast("long") - 1))
    )
    asked = (
        visiting.withColumn("_b", F.pmod(spread, wide[at]))
        .withColumn("_a", F.explode(F.sequence(F.lit(0).cast("long"), tall[at].cast("long") - 1)))
    )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = np.asarray(right.column("_id").combine_chunks())
        data = matrix(right.column("_vector").combine_chunks())
        leaf = np.asarray(right.column("_leaf").combine_chunks()) % BUNDLE
        visited = left.column("_leaves").to_pylist()
        queries = np.asarray(left.column("_id").combine_chunks())
        found: list[list[np.ndarray]] = [[np.empty(0, ids.dtype)], [np.empty(0, ids.dtype)], [np.empty(0)]]
        vectors = matrix(left.column("_vector").combine_chunks())
        for query, vector, leaves in zip(queries, vectors, visited, strict=True):
            open_leaves = np.zeros(BUNDLE, bool)
            open_leaves[np.array(leaves) % BUNDLE] = True
            far = ((data - vector) ** 2).sum(axis=1)
            far[~open_leaves[leaf] | (ids == query)] = np.inf
            near = np.arange(len(far))
            if len(far) > neighbours:
                near = np.flatnonzero(far <= np.partition(far, neighbours - 1)[neighbours - 1])
            near = near[np.lexsort((ids[near], far[near]))][:neighbours]
            near = near[np.isfinite(far[near])]
            for part, values in zip(
                found, (np.full(len(near), query), ids[near], np.sqrt(far[near])), strict=True
            ):
                part.append(values)
        return pa.table(dict(zip(("query_id", key, "score"), map(np.concatenate, found), strict=True)))

    block = ["_bundle", "_a", "_b"]
    best = asked.groupBy(*block).cogroup(held.groupBy(*block)).applyInArrow(
        search, f"query_id {kind}, {key} {kind}, score double"
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", key))
    return best.withColumn("rank", place).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", key, "score"
    )
