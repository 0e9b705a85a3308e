"""Near-duplicate vectors: groups linked by cosine, found through Euclidean hashing.

Vectors are brought to length 1, where a cosine is a distance. A table projects them on
random directions and cuts each projection into steps, so near vectors often share all
steps, which name their bucket, and far ones hardly ever do. The number of directions grows
with the logarithm of the number of vectors, to keep chance meetings rare, and the number of
tables follows from that and from how many links may be missed.

The vectors of a bucket are compared exactly. A bucket too large for one task is compared by a
join, and not one by one where many vectors are alike: those within half the linking angle of
their common centre are all linked to one another, so only the others need comparing.
Vectors joined by links form components, and the same comparison inside components counts
each vector's links, so a link counts even if no table had both its ends in one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.llm.components import components
from arledger.llm.neighbours import matrix, usable
from arledger.llm.simhash import join_sets
from arledger.llm.words import mix, ranges
from arledger.session import checkpoint_root

#: The length of a step on a projection.
STEP = 2.0
#: Vectors that a vector meets by chance in a table, on average.
CHANCE = 0.1
#: The share of links just over the limit that all tables may miss.
MISSED = 0.01
MARGIN = 1e-9
#: Up to so many vectors of a bucket are compared in one task.
PLACE_ROWS = 2048
#: Vectors read and products held at once.
CHUNK_ROWS, PRODUCTS = 1 << 15, 1 << 22


def same_step(distance: float, step: float = STEP) -> float:
    """The probability that two points at a distance fall into one step of a random projection."""
    t = step / distance
    return erf(t / sqrt(2)) - 2 / (sqrt(2 * pi) * t) * (1 - exp(-t * t / 2))


def tables_for(vectors: int, cosine: float) -> tuple[int, int]:
    """Directions in a table, and tables."""
    directions = max(1, ceil(log(max(2, vectors) / CHANCE) / -log(same_step(sqrt(2)))))
    found = same_step(sqrt(2 - 2 * min(cosine, 1 - 1e-6))) ** directions
    return directions, max(1, ceil(log(MISSED) / log(1 - found)))


def _by_length(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows in small batches whose vectors have one length, and those as a matrix."""
    for whole in batches:
        for at in range(0, whole.num_rows, rows):
            batch = whole.slice(at, rows)
            sizes = pc.list_value_length(batch.column("vector"))
            for size in pc.unique(sizes).to_pylist():
                same = batch.filter(pc.equal(sizes, size))
                yield same, matrix(same.column("vector"))


def _normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, points in _by_length(batches):
        points = points / np.abs(points).max(1, keepdims=True)  # squares of tiny numbers would be 0
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        vectors = pa.ListArray.from_arrays(np.arange(len(points) + 1, dtype=np.int32) * points.shape[1], points.ravel())
        yield pa.RecordBatch.from_arrays([batch.column("key"), vectors], names=["key", "vector"])


def _in_buckets(directions: int, tables: int, seed: int = 1):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {}
        for batch, points in _by_length(batches):
            size = points.shape[1]
            if size not in planes:
                draw = np.random.default_rng(seed)
                planes[size] = draw.normal(size=(size, tables * directions)), draw.random(tables * directions) * STEP
            steps = np.floor((points @ planes[size][0] + planes[size][1]) / STEP).astype(np.int64).astype(np.uint64).reshape(len(points), tables, directions)
            bucket = mix(np.broadcast_to(np.arange(tables, dtype=np.uint64) + np.uint64(size << 32), steps.shape[:2]))
            for k in range(directions):
                bucket = mix(bucket * np.uint64(3) + steps[:, :, k])
            row = pa.array(np.repeat(np.arange(len(points)), tables))
            yield pa.RecordBatch.from_arrays([pa.array(bucket.ravel().view(np.int64)), batch.column("number").take(row)], names=["place", "number"])

    return run


def _compared_in_tasks(cosine: float):
    """A function for mapInArrow over rows sorted by place: number, other and n of every vector
    with links, where the links to `other` join all that belongs together in a place."""

    def search(place: np.ndarray, number: np.ndarray, copies: np.ndarray, vectors: pa.Array) -> pa.RecordBatch:
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        sizes = np.diff(np.r_[first, len(place)])
        label, n = np.arange(len(place)), np.zeros(len(place), np.int64)
        for size in np.unique(sizes[sizes > 1]).tolist():
            starts = first[sizes == size]
            for at in range(0, len(starts), max(1, PRODUCTS // size**2)):
                some = starts[at:at + max(1, PRODUCTS // size**2)]
                rows = ranges(some, np.full(len(some), size))
                points = matrix(vectors.take(pa.array(rows))).reshape(len(some), size, -1)
                linked = points @ points.transpose(0, 2, 1) >= cosine
                linked[:, np.arange(size), np.arange(size)] = False
                n[rows] = (linked @ copies[rows].reshape(len(some), size, 1).astype(np.float64)).ravel()
                group, a, b = np.nonzero(np.triu(linked))
                join_sets(label, some[group] + a, some[group] + b)
        found = np.flatnonzero(n)
        return pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (number, number[label], n)], names=["number", "other", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if len(held) >= CHUNK_ROWS:
                place = held.column("place").to_numpy()
                cut = int(np.searchsorted(place, place[-1]))  # the last place may go on
                if cut:
                    yield search(*columns(held.slice(0, cut)))
                    held = held.slice(cut)
        if held is not None and len(held):
            yield search(*columns(held))

    def columns(table: pa.Table) -> tuple:
        return *[table.column(c).to_numpy() for c in ("place", "number", "copies")], table.column("vector").combine_chunks()

    return run


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def _compared_by_joins(members: DataFrame, cosine: float) -> DataFrame:
    """The same as `_compared_in_tasks` for places of any size."""
    centre = members.select("place", F.posexplode("vector")).groupBy("place", "pos").agg(F.avg("col").alias("x"))
    centre = centre.groupBy("place").agg(F.transform(F.sort_array(F.collect_list(F.struct("pos", "x"))), lambda p: p.x).alias("centre"))
    near = _dot(F.col("vector"), F.col("centre")) >= (sqrt((1 + cosine) / 2) + MARGIN) * F.sqrt(_dot(F.col("centre"), F.col("centre")))
    placed = members.join(centre, "place").withColumn("near", near).drop("centre").checkpoint()
    core = placed.where("near").groupBy("place").agg(F.min("number").alias("other"), F.sum("copies").alias("all"))
    inner = placed.where("near").join(core, "place").select("number", "other", (F.col("all") - F.col("copies")).alias("n"))
    apart = placed.where("NOT near").select("place", F.col("number").alias("other"), F.col("vector").alias("there"), F.col("copies").alias("n"))
    linked = (F.col("number") != F.col("other")) & (_dot(F.col("vector"), F.col("there")) >= cosine)
    outer = placed.join(apart, (placed.place == apart.place) & linked).select("number", "other", "near", "copies", "n")
    back = outer.where("near").select(F.col("other").alias("number"), F.col("number").alias("other"), F.col("copies").alias("n"))
    return inner.union(outer.select("number", "other", "n")).union(back)


def compared(members: DataFrame, cosine: float, place_rows: int = PLACE_ROWS) -> DataFrame:
    """number, other and n: links that join all that belongs together in each place, and how
    many copies a vector is linked to there, in one row or spread over several.

    `members` has place, number, copies and vector, of length 1."""
    large = members.groupBy("place").count().where(F.col("count") > place_rows).select("place").checkpoint()
    some = large.isEmpty()
    dealt = (members if some else members.join(large, "place", "left_anti")).select("place", "number", "copies", "vector")
    out = dealt.repartition("place").sortWithinPartitions("place").mapInArrow(_compared_in_tasks(cosine), "number long, other long, n long")
    return out if some else out.union(_compared_by_joins(members.join(large, "place", "left_semi"), cosine))


def near_duplicate_vectors(rows: DataFrame, cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding", place_rows: int = PLACE_ROWS) -> DataFrame:
    """The key, n_links, component (the smallest key reachable over links, its own included) and
    kept (whether that is its own) of every row.

    Vectors are linked if their cosine, in double precision, is `cosine` or more. Vectors that
    are null, empty or zero or hold null or non-finite components link with nothing, nor do
    vectors of different lengths. Copies link with one another. Rows with a null key stay, and
    name no component unless no other key is there.
    """
    checkpoint_root(rows.sparkSession)
    given = rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    unit = given.where(usable(F.col("vector"))).mapInArrow(_normalised, given.schema).checkpoint()
    known = unit.groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("least"))
    known = known.select(F.monotonically_increasing_id().alias("number"), "vector", "copies", "least").checkpoint()

    places = known.select("number", "vector").mapInArrow(_in_buckets(*tables_for(known.count(), cosine)), "place long, number long")
    shared = places.groupBy("place").count().where("count > 1").select("place")
    met = places.join(shared, "place").join(known.select("number", "vector", "copies"), "number").checkpoint()
    found = components(compared(met, cosine, place_rows).select("number", "other"))

    members = found.join(known, found.node == known.number).select(F.col("component").alias("place"), "number", "vector", "copies").checkpoint()
    links = compared(members, cosine, place_rows).groupBy("number").agg(F.sum("n").alias("links"))
    named = known.join(found, known.number == found.node, "left").withColumn("set", F.coalesce("component", "number"))
    least = named.groupBy("set").agg(F.min("least").alias("component"))
    ends = named.drop("component").join(least, "set").join(links, "number", "left")
    ends = ends.select("vector", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = given.where(~usable(F.col("vector"))).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component"))
    out = unit.join(ends, "vector").select("key", "n_links", "component").union(alone)
    return out.select(F.col("key").alias(key), "n_links", "component", F.col("key").eqNullSafe(F.col("component")).alias("kept"))
