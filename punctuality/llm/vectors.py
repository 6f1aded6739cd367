"""Exact top-k search by inner product with two cover trees.

Query vectors and candidates are packed into trees of bounded size, whose
nodes are balls: a centre, a radius, and children that cover the node with
half the radius. Both trees are searched together. No product between two
balls exceeds the product of their centres plus what the radii can add; if
that is below the worst k-th score in the query ball, the pair is dropped.

The same bound keeps whole trees apart. Vectors near the same pivot share
trees, and a bounded sample of the vectors gives each query tree a score that
the k best of all its queries reach at least. Spark joins only pairs of trees
that can reach it. Vectors are whole numbers, so scores are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates in a tree, queries in a tree, and vectors in a node that is
#: compared as a whole.
TREE_POINTS = 2048
QUERY_TREE_POINTS = 256
LEAF_POINTS = 64
#: Sampled vectors, how many of them serve as pivots at most, and the greatest
#: length of a sampled vector: at most 64 MB in all.
SAMPLE = 2048
PIVOTS = 256
SAMPLED_LENGTH = 4096
#: Trees that a task builds when there are more than cores.
TASK_TREES = 64
#: Candidates that are joined in one task, in bytes.
PART_BYTES = 1 << 28
#: Products of norms up to which scores are exact as doubles and as longs.
EXACT_FLOAT, EXACT_LONG = 2.0**53, 2.0**62
#: Vectors with larger norms have trees of their own.
LARGE = 2.0**26
#: Greatest and least score, and a mark below every score.
MOST = (1 << 63) - 1
LEAST, NONE = -MOST, -MOST - 1
TREE_COLUMNS = """dim int, ids binary, points binary, nodes binary,
    centre array<double>, norm double, radius double, reached double"""
TREE_SCHEMA = pa.schema(
    [("dim", pa.int32()), *((c, pa.binary()) for c in ("ids", "points", "nodes"))]
    + [("centre", pa.list_(pa.float64())), *((c, pa.float64()) for c in ("norm", "radius", "reached"))]
)


class CoverTree:
    """Points in the order of a depth-first walk. A node is a row of nodes:
    first point, end, the row after its descendants, and radius. Its centre
    is its first point."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, nodes: np.ndarray):
        self.ids, self.points, self.nodes = ids, points, nodes
        self.low, self.high, self.skip = nodes[:, :3].astype(np.int64).T
        self.radius = nodes[:, 3]
        self.norm = np.sqrt((points * points).sum(axis=1))

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> CoverTree:
        order: list[np.ndarray] = []
        nodes: list[list[float]] = []
        placed = 0

        def grow(members: np.ndarray, distance: np.ndarray) -> None:
            """Adds the node whose centre is the first member."""
            nonlocal placed
            row, radius = len(nodes), float(distance.max())
            nodes.append([placed, placed + len(members), 0, radius])
            if len(members) <= LEAF_POINTS or radius == 0:
                order.append(members)
                placed += len(members)
            else:
                small = []
                while len(members):
                    near = distance <= radius / 2
                    if near.sum() > LEAF_POINTS // 4:
                        grow(members[near], distance[near])
                    else:
                        small.append(members[near])
                    members = members[~near]
                    if len(members):
                        distance = _distance(points, members)
                loose = np.concatenate(small) if small else members
                for start in range(0, len(loose), LEAF_POINTS):
                    part = loose[start : start + LEAF_POINTS]
                    grow(part, _distance(points, part))
            nodes[row][2] = len(nodes)

        everyone = np.arange(len(ids))
        grow(everyone, _distance(points, everyone))
        walk = np.concatenate(order)
        return cls(ids[walk], points[walk], np.array(nodes))

    def children(self, node: int) -> list[int]:
        found, child = [], node + 1
        while child < self.skip[node]:
            found.append(child)
            child = self.skip[child]
        return found


def _distance(points: np.ndarray, members: np.ndarray) -> np.ndarray:
    apart = points[members] - points[members[0]]
    return np.sqrt(np.einsum("ij,ij->i", apart, apart))


class Best:
    """The k best (score, id) of each query so far, best first."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), NONE)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, rows: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        better = np.flatnonzero((scores >= self.scores[rows, -1:]).any(axis=1))
        if not len(better):
            return
        at = np.arange(rows.start, rows.stop)[better]
        new_ids = np.broadcast_to(ids, scores.shape)[better]
        all_scores = np.concatenate([self.scores[at], scores[better]], axis=1)
        all_ids = np.concatenate([self.ids[at], new_ids], axis=1)
        order = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]
        self.scores[at] = np.take_along_axis(all_scores, order, 1)
        self.ids[at] = np.take_along_axis(all_ids, order, 1)


def _slack(most: float) -> float:
    """More than rounding can add to a product of vectors whose norms have
    the product most."""
    return 1e-12 * most + 1e-3


_whole = np.frompyfunc(int, 1, 1)


def _scores(queries: np.ndarray, candidates: np.ndarray, most: float) -> np.ndarray:
    """All products, exact; those beyond a long are its greatest or least."""
    if most < EXACT_FLOAT:
        return (queries @ candidates.T).astype(np.int64)
    if most < EXACT_LONG:
        return queries.astype(np.int64) @ candidates.astype(np.int64).T
    return np.clip(_whole(queries) @ _whole(candidates).T, LEAST, MOST).astype(np.int64)


def search(queries: CoverTree, candidates: CoverTree, best: Best, reached: float = -np.inf) -> None:
    """Adds to best what candidates hold, except a query's own id. Pairs of
    nodes with the highest possible scores come first; those that stay below
    reached are left out."""

    def bound(q: int, c: int) -> float:
        a, b = queries.low[q], candidates.low[c]
        most_q, most_c = queries.norm[a] + queries.radius[q], candidates.norm[b] + candidates.radius[c]
        spread = most_q * most_c - queries.norm[a] * candidates.norm[b]
        highest = float(queries.points[a] @ candidates.points[b]) + spread + _slack(most_q * most_c)
        return max(highest, float(LEAST))

    most_product = queries.norm.max() * candidates.norm.max()
    waiting = [(-bound(0, 0), 0, 0)]
    while waiting:
        most, q, c = heapq.heappop(waiting)
        rows = slice(queries.low[q], queries.high[q])
        worst = max(float(best.scores[rows, -1].min()), reached)
        if -most < worst:
            continue
        q_children, c_children = queries.children(q), candidates.children(c)
        if not q_children and not c_children:
            columns = slice(candidates.low[c], candidates.high[c])
            scores = _scores(queries.points[rows], candidates.points[columns], most_product)
            own = queries.ids[rows, None] == candidates.ids[None, columns]
            scores[own] = NONE
            best.add(rows, scores, candidates.ids[None, columns])
        elif not c_children or (q_children and queries.radius[q] >= candidates.radius[c]):
            for child in q_children:
                heapq.heappush(waiting, (-bound(child, c), child, c))
        else:
            for child in c_children:
                heapq.heappush(waiting, (-bound(q, child), q, child))


class Sample:
    """A bounded sample of the vectors. Its first vectors are the pivots."""

    def __init__(self, rows: list[tuple[int, list[int]]], pivots: int):
        self.pivots = pivots
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in {len(vector) for _, vector in rows}:
            ids, points = zip(*(row for row in rows if len(row[1]) == size))
            self.by_length[size] = np.array(ids), np.array(points, np.float64)

    @classmethod
    def draw(cls, vectors: DataFrame, pivots: int) -> Sample:
        """The vectors with the smallest hashes. Every partition would send a
        whole sample to the driver, so larger hashes are left out first."""
        short = vectors.where(F.size("vector").between(1, SAMPLED_LENGTH))
        hashed = F.xxhash64("id", "vector")
        share = min(1.0, 4 * SAMPLE / max(1, short.count()))
        few = short.where(hashed <= int(share * (2**64 - 1)) - 2**63) if share < 1 else short
        drawn = few.orderBy(hashed, "id", "vector").limit(SAMPLE)
        return cls([tuple(row) for row in drawn.select("id", "vector").collect()], pivots)

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Each point's nearest pivot, or 0 if none has its length."""
        if points.shape[1] not in self.by_length:
            return np.zeros(len(points), np.int32)
        pivots = self.by_length[points.shape[1]][1][: self.pivots]
        return ((pivots * pivots).sum(axis=1) - 2 * (points @ pivots.T)).argmin(axis=1).astype(np.int32)

    def reached(self, ids: np.ndarray, points: np.ndarray, k: int) -> float:
        """A score that the k best of every one of these queries reach."""
        known, others = self.by_length.get(points.shape[1], (ids[:0], points[:0]))
        if len(known) <= k:
            return -np.inf
        scores = points @ others.T
        scores[ids[:, None] == known] = -np.inf
        worst = float(np.partition(scores, -k, axis=1)[:, -k].min())
        most = np.linalg.norm(points, axis=1).max() * np.linalg.norm(others, axis=1).max()
        lowest = worst - _slack(most)
        return min(lowest, float(MOST)) if lowest > LEAST else -np.inf


def _by_length(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every length of list, the rows that have it and their values."""
    bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
    sizes = np.diff(bounds)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, values[bounds[rows][:, None] + np.arange(size)].astype(np.float64)


def _tree_row(ids: np.ndarray, points: np.ndarray, reached: float) -> dict:
    tree = CoverTree.build(ids, points)
    centre = points.mean(axis=0)
    return {
        "dim": points.shape[1],
        **{name: getattr(tree, name).tobytes() for name in ("ids", "points", "nodes")},
        "centre": centre,
        "norm": np.linalg.norm(centre),
        "radius": np.linalg.norm(points - centre, axis=1).max(),
        "reached": reached,
    }


def pack_trees(vectors: DataFrame, sample: Sample, per_tree: int, k: int | None = None) -> DataFrame:
    """Cover trees over (id, vector) with whole numbers as components. Each
    tree holds vectors of one length that are nearest to the same pivot, about
    per_tree of them or fewer, and has a ball around all of them. With k, it
    also has a score that the k best of each of its vectors reach."""
    trees = max(1, -(-vectors.count() // per_tree))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    tasks = max(min(trees, 4 * cores), trees // TASK_TREES)

    @F.arrow_udf("int")
    def pivot(lists: pa.Array) -> pa.Array:
        found = np.zeros(len(lists), np.int32)
        for rows, points in _by_length(lists):
            found[rows] = sample.nearest(points)
        return pa.array(found)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, pivots = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
            for rows, points in _by_length(batch.column(1)):
                groups = 2 * pivots[rows] + (np.linalg.norm(points, axis=1) >= LARGE)
                for group in np.unique(groups):
                    chosen = groups == group
                    own, members = ids[rows[chosen]], points[chosen]
                    for at in range(0, len(own), per_tree):
                        part = slice(at, at + per_tree)
                        reached = sample.reached(own[part], members[part], k) if k else None
                        yield pa.RecordBatch.from_pylist([_tree_row(own[part], members[part], reached)], TREE_SCHEMA)

    # Equal ranges of rows: a pivot with many vectors is split by their hashes.
    placed = vectors.select("id", "vector", pivot("vector").alias("pivot"))
    order = ("pivot", F.xxhash64("id", "vector"))
    dealt = placed.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    return dealt.mapInArrow(build, TREE_COLUMNS)


def tree_pairs(queries: DataFrame, candidates: DataFrame, parts: int) -> DataFrame:
    """Pairs of a query tree and a candidate tree that can hold one of the k
    best scores of a query. Queries go to all parts, candidates to one."""
    ball = ("centre", "norm", "radius")
    spread = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        "dim",
        "reached",
        *(F.col(c).alias(f"query_{c}") for c in ("ids", "points", "nodes", *ball)),
    )
    dealt = candidates.select(
        F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int").alias("part"),
        "dim",
        *(F.col(c).alias(f"candidate_{c}") for c in ("ids", "points", "nodes", *ball)),
    )
    both = spread.alias("q").join(
        dealt.alias("c"),
        (F.col("q.part") == F.col("c.part")) & (F.col("q.dim") == F.col("c.dim")) & _can_reach(),
    )
    return both.select(
        "q.dim", "reached", *(f"{side}_{c}" for side in ("query", "candidate") for c in ("ids", "points", "nodes"))
    )


def _can_reach() -> Column:
    """Whether a product between two balls can be as high as the query tree's
    score."""
    products = F.zip_with("query_centre", "candidate_centre", lambda a, b: a * b)
    centres = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    norms = F.col("query_norm") * F.col("candidate_norm")
    most = (F.col("query_norm") + F.col("query_radius")) * (F.col("candidate_norm") + F.col("candidate_radius"))
    # Rounding of centres and radii is far below this share.
    return centres + (most - norms) + most * 1e-9 + 1 >= F.col("reached")


def _unpacked(dim: int, ids: bytes, points: bytes, nodes: bytes) -> CoverTree:
    keys = np.frombuffer(ids, np.int64)
    return CoverTree(
        keys,
        np.frombuffer(points, np.float64).reshape(len(keys), dim),
        np.frombuffer(nodes, np.float64).reshape(-1, 4),
    )


def top_products(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, id_col, score): for every row of vectors that is a
    query, the k other rows with the highest inner product, ties to the
    smaller id; fewer if there are no more.

    Components x count as floor(scale * x), or as the nearest long. Scores
    beyond a long count as its greatest or least value. Vectors that are null
    or hold null or a number that is not finite take no part, nor do rows
    without an id. Vectors are compared with those of their own length. Of
    query rows that share an id the greatest vector is searched; candidates
    that share an id count one by one. Other columns are ignored.
    """
    component = lambda x: F.floor(x.cast("double") * scale)
    usable = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    whole = (
        vectors.where(F.col(id_col).isNotNull() & F.forall(vector_col, usable))
        .select(
            F.col(id_col).cast("long").alias("id"),
            F.transform(vector_col, component).alias("vector"),
            is_query.alias("is_query"),
        )
    )
    count, components = whole.agg(F.count("*"), F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()
    sample = Sample.draw(whole, min(PIVOTS, 1 + count // TREE_POINTS))
    candidates = pack_trees(whole.select("id", "vector"), sample, TREE_POINTS)
    asked = whole.where("is_query").groupBy("id").agg(F.max("vector").alias("vector"))
    queries = pack_trees(asked, sample, QUERY_TREE_POINTS, k)
    # A join holds the candidates of a part in memory.
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(parts, 8 * components // PART_BYTES + 1)
    pairs = tree_pairs(queries, candidates, parts)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, queries, best = None, None, None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                dim, reached, asked_ids = row[:3]
                if known != (dim, asked_ids):
                    if best:
                        yield found(queries, best)
                    known, queries = (dim, asked_ids), _unpacked(dim, *row[2:5])
                    best = Best(len(queries.ids), k)
                search(queries, _unpacked(dim, *row[5:]), best, reached)
        if best:
            yield found(queries, best)

    def found(queries: CoverTree, best: Best) -> pa.RecordBatch:
        filled = best.scores > NONE
        asked_ids = np.broadcast_to(queries.ids[:, None], filled.shape)
        return pa.RecordBatch.from_arrays(
            [pa.array(x[filled]) for x in (asked_ids, best.ids, best.scores)],
            ["query_id", "id", "score"],
        )

    best = pairs.mapInArrow(searched, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
