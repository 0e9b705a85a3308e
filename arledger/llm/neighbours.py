"""Approximate nearest neighbours by inner product, from a forest of random-projection trees.

Each tree halves a sample of the vectors again and again with planes between two random
members. All vectors are sent down all trees and lie in one leaf of each. A query looks at
the leaves it is nearest to, in all trees together: one priority queue holds the branches
still open, ordered by how far the query is from the planes before them. Leaves become the
groups of a join, where queries meet the vectors and exact inner products are taken.

Trees find near points, not large inner products. So every vector gets one more coordinate
that brings all to the same length, and a query has 0 there; then the order is the same.
It stays so when a query is brought to that length too, which the cuts between leaves need.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arledger.session import checkpoint_root

TREES = 12
#: About as many vectors lie in a leaf, until there are more than SAMPLE / 8 leaves.
LEAF_ROWS = 1024
#: A query looks at this share of all trees' leaves, and at VISITS of them at least. On
#: vectors without any clusters, the hardest case, that finds 19 of 20 neighbours.
VISIT_SHARE, VISITS = 0.08, 48
#: The trees are fitted to about as many vectors, on the driver.
SAMPLE = 50_000
#: Copies of a vector are first thinned out in so many groups.
SALTS = 12


@dataclass
class Forest:
    """planes, cuts: of the inner nodes of each tree, from the root down; the children of node i
    are 2i + 1 and 2i + 2. A point is on the second side if its product with the plane is
    over the cut."""

    planes: np.ndarray
    cuts: np.ndarray
    depth: int

    @classmethod
    def fit(cls, sample: np.ndarray, leaves: float, trees: int = TREES, seed: int = 1) -> Forest:
        draw = np.random.default_rng(seed)
        depth = max(0, int(np.ceil(np.log2(max(1.0, min(leaves, len(sample) / 8))))))
        planes, cuts = np.zeros((trees, 2**depth - 1, sample.shape[1])), np.zeros((trees, 2**depth - 1))
        for tree in range(trees):
            members = {0: np.arange(len(sample))}
            for node in range(2**depth - 1):
                own = members.pop(node)
                ends = sample[draw.choice(own, 2)] if len(own) else np.zeros((2, sample.shape[1]))
                plane = ends[0] - ends[1]
                if not plane.any():
                    plane = draw.normal(size=len(plane))
                plane /= np.linalg.norm(plane)
                along = sample[own] @ plane
                planes[tree, node], cuts[tree, node] = plane, np.median(along) if len(own) else 0.0
                members[2 * node + 1], members[2 * node + 2] = own[along <= cuts[tree, node]], own[along > cuts[tree, node]]
        return cls(planes, cuts, depth)

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point (column) in each tree (row), numbered through all trees."""
        out = np.zeros((len(self.planes), len(points)), np.int64)
        for tree, node in enumerate(out):
            for _ in range(self.depth):
                node[:] = 2 * node + 1 + (np.einsum("nd,nd->n", points, self.planes[tree, node]) > self.cuts[tree, node])
        return out - (2**self.depth - 1) + np.arange(len(out))[:, None] * 2**self.depth

    def visited(self, point: np.ndarray, visits: int) -> list[int]:
        """The leaves to look at, most promising first."""
        inner, trees = 2**self.depth - 1, len(self.planes)
        side = self.planes @ point - self.cuts
        queue, out = [(-np.inf, tree, 0) for tree in range(trees)], []
        while queue and len(out) < visits:
            far, tree, node = heapq.heappop(queue)
            while node < inner:
                along = side[tree, node]
                heapq.heappush(queue, (max(far, abs(along)), tree, 2 * node + 1 + (along <= 0)))
                node = 2 * node + 1 + (along > 0)
            out.append(tree * (inner + 1) + node - inner)
        return out


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, infinite or missing component, and not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def distinct_vectors(rows: DataFrame, copies: int) -> DataFrame:
    """vector and ids (its `copies` smallest) of each distinct vector. Copies are thinned out
    in salted groups first, so that a vector that most rows have is no task's alone."""
    order = [F.col("id")]
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
    for keys in (["vector", "salt"], ["vector"]):
        salted = salted.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("place") <= copies)
    return salted.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))


def _best(k: int):
    """For mapping over a leaf's vectors and queries: each query's k best in the leaf."""

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query", "number", "score"]
        if not len(vectors) or not len(queries):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names=names)
        points, number = matrix(vectors.column("vector")), vectors.column("number").to_numpy()
        out = []
        for at in range(0, len(queries), 512):
            some = queries.slice(at, 512)
            score = matrix(some.column("vector")) @ points.T
            few = min(k, score.shape[1])
            # Ties at the end of the list are settled by id later, so all of them go on.
            least = np.partition(score, -few, axis=1)[:, -few]
            row, col = np.nonzero(score >= least[:, None])
            out.append(pa.table([some.column("number").take(pa.array(row)), pa.array(number[col]), pa.array(score[row, col])], names=names))
        return pa.concat_tables(out)

    return run


def nearest(rows: DataFrame, queries: Column, k: int, key: str = "vec_id", vector: str = "embedding", trees: int = TREES, visit_share: float = VISIT_SHARE, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """query_id, rank (from 1), the key and score of the k vectors found with the largest inner
    product for every row for which `queries` is true, the row itself left out.

    Products are taken in double precision; on a tie the smaller key comes first. Rows whose
    vector or key is null, or whose vector is empty, zero or has a null or non-finite component,
    take no part. All vectors must have one length. Of copies of a vector only the k + 1 smallest
    keys are compared, which gives the same result.
    """
    checkpoint_root(rows.sparkSession)
    all_rows = rows.select(F.col(f"`{key}`").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    all_rows = all_rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    asked = all_rows.where("asks").select("vector").distinct().withColumn("asks", F.lit(True))
    known = distinct_vectors(all_rows.select("id", "vector"), k + 1).join(asked, "vector", "left")
    known = known.select(F.monotonically_increasing_id().alias("number"), "vector", "ids", F.coalesce("asks", F.lit(False)).alias("asks")).checkpoint()
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    count, longest = known.agg(F.count("*"), F.max(norm)).first()
    part = min(1.0, SAMPLE / max(1, count))
    sample = known.where(F.pmod(F.xxhash64("number", F.lit("sample")), F.lit(1_000_000)) < part * 1_000_000).select("vector").toArrow()

    def lengthened(points: np.ndarray) -> np.ndarray:
        return np.hstack([points, np.sqrt(np.maximum((longest or 0) - (points**2).sum(1), 0))[:, None]])

    def stretched(points: np.ndarray) -> np.ndarray:
        points = points / np.abs(points).max(1, keepdims=True)  # squares of tiny numbers would be 0
        return np.hstack([points * (np.sqrt(longest or 0) / np.linalg.norm(points, axis=1))[:, None], np.zeros((len(points), 1))])

    forest = Forest.fit(lengthened(matrix(sample.column("vector"))), count / leaf_rows, trees)
    visits = max(VISITS, round(visit_share * trees * 2**forest.depth))

    def in_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                batch = whole.slice(at, 2048)
                for leaf in forest.leaves(lengthened(matrix(batch.column("vector")))) if batch.num_rows else []:
                    yield pa.RecordBatch.from_arrays([pa.array(leaf), batch.column("number"), batch.column("vector")], names=["leaf", "number", "vector"])

    def to_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                found = [forest.visited(p, visits) for p in stretched(matrix(batch.column("vector")))]
                row = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).astype(np.int64)), batch.column("number").take(row), batch.column("vector").take(row)], names=["leaf", "number", "vector"])

    fields = "leaf long, number long, vector array<double>"
    points = known.select("number", "vector").mapInArrow(in_leaves, fields)
    asking = known.where("asks").select("number", "vector").mapInArrow(to_leaves, fields)
    pairs = points.groupBy("leaf").cogroup(asking.groupBy("leaf")).applyInArrow(_best(k + 1), "query long, number long, score double")
    # A pair is found once per tree; its scores may differ in the last digit.
    pairs = pairs.groupBy("query", "number").agg(F.max("score").alias("score"))
    found = pairs.join(known.select("number", "ids"), "number").select("query", "score", F.explode("ids").alias("id"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    lists = found.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("found"))
    lists = known.where("asks").join(lists, known.number == lists["query"]).select("vector", "found")
    own = all_rows.where("asks").join(lists, "vector").select(F.col("id").alias("query_id"), F.slice(F.filter("found", lambda f: f.id != F.col("id")), 1, k).alias("found"))
    listed = own.select("query_id", F.posexplode("found").alias("at", "one"))
    return listed.select("query_id", (F.col("at") + 1).alias("rank"), F.col("one.id").alias(key), F.col("one.score").alias("score"))
