"""Clustering around centroids, with exact nearest-centroid search by the
threshold algorithm.

For every dimension the centroids are kept in a list sorted by their value
there. From a vector's own value the lists are walked outward together, one
centroid a step, nearest first, and each centroid met for the first time is
measured in full. One that no list has shown yet is at least as far away as
the last steps of all lists together; once that exceeds the best distance,
the search ends. Components are whole numbers, so distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.session import shared_folder

#: Vectors that are searched together.
BLOCK = 2048
#: Components beyond are taken as this, with either sign.
LARGEST = 2.0**62
LONG = np.iinfo(np.int64).max


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    scaled = np.floor(vectors.astype(np.float64) * scale)
    return np.clip(scaled, -LARGEST, LARGEST).astype(np.int64)


class Centroids:
    """Centroids as rows of whole numbers, with their sorted lists."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.order = np.argsort(rows.T, axis=1, kind="stable")
        self.values = np.take_along_axis(rows.T, self.order, 1)
        #: Up to here, squared distances fit into 64 bits.
        self.safe = int((2.0**61 / rows.shape[1]) ** 0.5)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest centroid, ties
        to the smaller number. Distances are Python integers where they might
        not fit into 64 bits."""
        numbers = np.zeros(len(points), np.int64)
        distances = np.zeros(len(points), object)
        small = np.abs(points).max(axis=1, initial=0) <= self.safe
        small &= bool(np.abs(self.rows).max() <= self.safe)
        for rows, kind in ((np.flatnonzero(small), np.int64), (np.flatnonzero(~small), object)):
            for start in range(0, len(rows), BLOCK):
                block = rows[start : start + BLOCK]
                numbers[block], distances[block] = self._walk(points[block].astype(kind))
        return numbers, distances

    def _walk(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kind, k, dims = points.dtype, len(self.rows), np.arange(points.shape[1])
        rows, values = self.rows.astype(kind), self.values.astype(kind)
        far = LONG if kind != object else 1 << 200
        after = np.stack([np.searchsorted(self.values[d], points[:, d]) for d in dims], axis=1)
        before = after - 1
        seen = np.zeros((len(points), k), bool)
        number = np.zeros(len(points), np.int64)
        best = np.full(len(points), far, kind)
        open_ = np.arange(len(points))
        for _ in range(k):
            here, low, high = points[open_], before[open_], after[open_]
            below = np.where(low >= 0, here - values[dims, low], far)
            above = np.where(high < k, values[dims, np.minimum(high, k - 1)] - here, far)
            down = below <= above
            step = np.where(down, below, above)
            met = np.zeros((len(open_), k), bool)
            met[np.arange(len(open_))[:, None], self.order[dims, np.where(down, low, high)]] = True
            before[open_], after[open_] = low - down, high + ~down

            at, centroid = np.nonzero(met & ~seen[open_])
            seen[open_] |= met
            apart = here[at] - rows[centroid]
            measured = np.full((len(open_), k), far, kind)
            measured[at, centroid] = (apart * apart).sum(axis=1)
            first = measured.argmin(axis=1)
            least = measured[np.arange(len(open_)), first]
            old = best[open_]
            better = (least < old) | ((least == old) & (first < number[open_]))
            best[open_] = np.where(better, least, old)
            number[open_] = np.where(better, first, number[open_])
            # A centroid as far away as the best may have a smaller number.
            open_ = open_[(step * step).sum(axis=1) <= best[open_]]
            if not len(open_):
                break
        return number, best


def _points(vectors: pa.Array, dims: int, scale: int) -> np.ndarray:
    return whole_numbers(vectors.flatten().to_numpy(zero_copy_only=False), scale).reshape(-1, dims)


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; one
    without vectors stays. Every task adds up its own vectors first, so only
    sums are exchanged, and a sum for each centroid and dimension comes to
    the driver."""
    k, dims = centroids.shape
    lists = Centroids(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dims), object)
        for batch in batches:
            points = _points(batch.column(0), dims, scale)
            numbers, _ = lists.nearest(points)
            # Halves of 31 bits and more, so that sums of a batch fit.
            for part, weight in ((points >> 31, 1 << 31), (points & ((1 << 31) - 1), 1)):
                added = np.zeros((k, dims), np.int64)
                np.add.at(added, numbers, part)
                sums += added.astype(object) * weight
            counts += np.bincount(numbers, minlength=k)
        used = np.flatnonzero(counts)
        totals = [[Decimal(int(x)) for x in sums[c]] for c in used]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(used, pa.int32()),
                pa.array(counts[used]),
                pa.array(totals, pa.list_(pa.decimal128(38, 0))),
            ],
            ["cluster", "n", "sums"],
        )

    parts = vectors.select("vector").mapInArrow(add_up, "cluster int, n long, sums array<decimal(38,0)>")
    totals = (
        parts.select("cluster", "n", F.posexplode("sums").alias("dim", "sum"))
        .groupBy("cluster", "dim")
        .agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
    )
    moved = centroids.copy()
    for cluster, dim, n, total in totals.collect():
        moved[cluster, dim] = int(total) // n
    return moved


def first_centroids(vectors: DataFrame, k: int, seed: int) -> DataFrame:
    """The k vectors whose ids have the smallest hashes, in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(k)


def cluster_vectors(
    vectors: DataFrame,
    k: int = 16,
    rounds: int = 3,
    dims: int = 64,
    scale: int = 64,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """(id_col, cluster, distance) for every vector, and for every cluster
    (cluster, centroid, size, inertia).

    Components x count as floor(scale * x). The k vectors whose ids have the
    smallest hashes are the first centroids; in each round every vector goes
    to its nearest centroid, by squared distance, and centroids move to the
    mean of their vectors, rounded down. Then vectors are assigned once more.
    inertia is the sum of a cluster's distances.

    Vectors that don't have exactly dims components, or have one that is null
    or not finite, take no part. Repeated rows count each time; rows without
    an id are clustered, but become first centroids last. Fewer than k vectors
    make fewer clusters, and none make an empty result. Scaled components
    beyond 2^62 count as 2^62; a distance or sum too large for a long is null.
    Other columns are ignored. Memory is bounded by k * dims.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    kept = vectors.where((F.size(vector_col) == dims) & F.forall(vector_col, finite)).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector")
    )
    drawn = np.array([row["vector"] for row in first_centroids(kept, k, seed).collect()], np.float64)
    centroids = whole_numbers(drawn.reshape(-1, dims), scale)
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(kept, centroids, scale)
    lists = Centroids(centroids) if len(centroids) else None

    @F.arrow_udf("struct<cluster: int, distance: long>")
    def nearest(found: pa.Array) -> pa.Array:
        numbers, distances = lists.nearest(_points(found, dims, scale))
        fitting = [int(x) if x <= LONG else None for x in distances]
        return pa.StructArray.from_arrays(
            [pa.array(numbers, pa.int32()), pa.array(fitting, pa.int64())], ["cluster", "distance"]
        )

    shared_folder(vectors.sparkSession)  # a local session gets its folder here
    # Small columns only; the vectors are searched once for both results.
    assigned = kept.select(F.col("id").alias(id_col), nearest("vector").alias("found"))
    assigned = assigned.select(id_col, "found.*").checkpoint()
    totals = assigned.groupBy("cluster").agg(F.count("*").alias("size"), long_sum("distance").alias("inertia"))
    rows = [(c, [int(x) for x in row]) for c, row in enumerate(centroids)]
    known = vectors.sparkSession.createDataFrame(rows, "cluster int, centroid array<long>")
    return assigned, known.join(totals, "cluster")


def long_sum(column: str) -> Column:
    """The sum of a long column; null if one value is, or if it is too large."""
    total = F.sum(F.col(column).cast("decimal(38,0)")).try_cast("long")
    return F.when(F.count(column) == F.count("*"), total)
