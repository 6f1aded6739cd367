"""SimHash fingerprints and near-duplicate groups by a binary trie self-join.

Fingerprints are 64-bit votes over word shingles. Two texts are linked when
their fingerprints differ in few bits, and groups are everything that links
reach. The join walks a binary trie of the fingerprints against itself: it
descends into pairs of nodes at once, counts the bits in which the two paths
differ, and drops a pair as soon as the count exceeds its budget.

The bits are cut into max_distance + 1 blocks, and the trie is built once
from each block on, wrapping around. If two fingerprints differ in at most
max_distance bits, then from at least one of these starts the first j blocks
hold at most j - 1 differing bits, for every j (the cycle lemma: one minus
the bits per block sums to at least one around the ring). So the budget is 0
in the first block, 1 in the second and so on; the first block must be
equal, which lets Spark deal the walk out over tasks by that block without
losing a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.llm.components import connected_components
from punctuality.session import shared_folder

BITS = 64
SEED = 42
#: Shingle hashes that vote at once.
VOTES = 1 << 16
#: Node pairs that are held at once; more are walked in halves.
FRONTIER = 1 << 20
#: Fingerprints with an equal first block that one task may hold (16 bytes
#: each); larger groups are dealt out by their second block as well.
GROUP_LIMIT = 1 << 20


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a UTF-8 text. Words are runs without
    ASCII white space, A-Z in lower case. Null and wordless texts give 0; a
    text with fewer words than a shingle is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[k : k + count] for k in range(size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    votes = np.zeros(BITS, np.int64)
    for start in range(0, count, VOTES):
        part = np.fromiter(hashes, np.uint64, min(VOTES, count - start))
        rows = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += rows.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """fingerprint() of a text column."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = texts.cast(pa.binary()).to_pylist()
        return pa.array([fingerprint(v, shingle_words) for v in values], pa.int64())

    return fingerprints(text)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """(id_col, fingerprint, component_id) for every row of docs.

    component_id is the smallest id that links reach, the row's own included.
    Equal fingerprints are reduced to one before the join, so a group of
    copies costs one row per task. Rows without an id take part with the id
    of their equals; where no equal has one, component_id is null. Repeated
    rows are returned as often as they occur. Other columns are ignored.
    """
    shared_folder(docs.sparkSession)
    marked = docs.select(
        F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("fingerprint")
    ).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("id"))
    links = trie_links(distinct.where(F.col("id").isNotNull()), max_distance, group_limit)
    reached = connected_components(links)
    classes = distinct.join(reached, distinct["id"] == reached["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(classes, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )


def trie_links(codes: DataFrame, max_distance: int, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (a, b) between ids of codes (fingerprint, id) that connect
    exactly what pairs within max_distance connect: each task returns one
    link per fingerprint and group instead of every pair."""
    widths = [len(x) for x in np.array_split(np.arange(BITS), max_distance + 1)]
    starts = [sum(widths[:k]) for k in range(len(widths))]

    def turned(start: int) -> Column:
        if not start:
            return F.col("fingerprint")
        return F.shiftleft("fingerprint", start).bitwiseOR(
            F.shiftrightunsigned("fingerprint", BITS - start)
        )

    turns = F.array(
        *(
            F.struct(
                F.lit(k).alias("turn"),
                turned(start).alias("code"),
                F.shiftrightunsigned(turned(start), BITS - widths[k]).alias("block"),
            )
            for k, start in enumerate(starts)
        )
    )
    dealt = codes.select("id", F.explode(turns).alias("t")).select("id", "t.*")
    # At most (max_distance + 1) * 2 ** width rows, so its size is bounded.
    crowded = dealt.groupBy("turn", "block").count().where(F.col("count") > group_limit)
    parts = dealt.join(F.broadcast(crowded), ["turn", "block"], "left")
    parts = parts.select(
        "id",
        "turn",
        "code",
        "block",
        F.explode(
            F.when(F.col("count").isNull(), F.array(F.lit(-1).cast("long"))).otherwise(
                _second_blocks(widths)
            )
        ).alias("part"),
    )
    found = parts.repartition("turn", "block", "part").sortWithinPartitions(
        "turn", "block", "part", "code"
    )
    return found.select("turn", "block", "part", "code", "id").mapInArrow(
        _linker(widths, max_distance), "a long, b long"
    )


def _second_blocks(widths: list[int]) -> Column:
    """Keys that fingerprints share if their second blocks differ in one bit
    at most: the block with each of its bits cleared in turn, and which."""
    if len(widths) == 1:
        return F.array(F.lit(-1).cast("long"))
    choices = []
    for turn, width in enumerate(widths):
        follower = widths[(turn + 1) % len(widths)]
        block = F.shiftrightunsigned("code", BITS - width - follower).bitwiseAND(
            F.lit((1 << follower) - 1)
        )
        keys = [
            block.bitwiseAND(F.lit(~(1 << bit))) * F.lit(BITS) + F.lit(bit)
            for bit in range(follower)
        ]
        choices.append(F.when(F.col("turn") == turn, F.array(*keys)))
    return F.coalesce(*choices)


def _linker(widths: list[int], max_distance: int):
    """A function over Arrow batches sorted by group: it links whole groups
    and carries the last, perhaps unfinished one over to the next batch."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            if not len(rows):
                continue
            last = np.flatnonzero((rows[:, :3] != rows[-1, :3]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0
            if cut or (held and (held[-1][-1, :3] != rows[0, :3]).any()):
                yield from linked(np.concatenate([*held, rows[:cut]]))
                held = []
            held.append(rows[cut:])
        if held:
            yield from linked(np.concatenate(held))

    def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        for turn in np.unique(rows[:, 0]):
            own = rows[rows[:, 0] == turn]
            edges = np.flatnonzero((own[1:, :3] != own[:-1, :3]).any(axis=1)) + 1
            bounds = np.concatenate([[0], edges, [len(own)]])
            order = widths[turn:] + widths[:turn]
            budget = np.repeat(np.arange(len(order)), order)
            ids = own[:, 4]
            labels = link_within(
                own[:, 3].view(np.uint64), ids, bounds, order[0], budget, max_distance
            )
            moved = np.flatnonzero(labels != np.arange(len(own)))
            if len(moved):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[moved]), pa.array(ids[labels[moved]])], ["a", "b"]
                )

    return link


def link_within(
    codes: np.ndarray,
    ids: np.ndarray,
    bounds: np.ndarray,
    depth: int,
    budget: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """For every code the position that stands for its group of linked codes.

    codes differ and are sorted within each stretch between bounds, whose codes agree in
    the first depth bits. budget has the differing bits allowed at each
    depth. Pairs of nodes that are already one group are dropped, and close
    pairs are linked first, so a dense cloud of near copies collapses before
    its many pairs are visited.
    """
    labels = np.arange(len(codes))
    roots = np.column_stack([bounds[:-1], bounds[1:], bounds[:-1], bounds[1:]])
    roots = roots[roots[:, 1] - roots[:, 0] > 1]
    roots = np.column_stack([roots, np.zeros(len(roots), np.int64)])
    for allowed in sorted({min(1, max_distance), max_distance}):
        todo = [(depth, roots)]
        while todo:
            level, pairs = todo.pop()
            if len(pairs) > FRONTIER:
                half = len(pairs) // 2
                todo += [(level, pairs[:half]), (level, pairs[half:])]
                continue
            pairs = pairs[~_one_group(labels, pairs)]
            single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
            if single.any():
                a, b = pairs[single, 0], pairs[single, 2]
                near = np.bitwise_count(codes[a] ^ codes[b]) <= allowed
                labels = _united(labels, a[near], b[near])
                pairs = pairs[~single]
            if len(pairs):
                errors = min(allowed, budget[level])
                todo.append((level + 1, _children(codes, pairs, level, errors)))
    root = np.full(len(codes), -1)
    order = np.lexsort((ids, labels))
    first = np.concatenate([[True], labels[order][1:] != labels[order][:-1]])
    root[labels[order][first]] = order[first]
    return root[labels]


def _children(codes: np.ndarray, pairs: np.ndarray, level: int, allowed: int) -> np.ndarray:
    """The pairs of child nodes that stay within the allowed differing bits."""
    bit = (codes >> np.uint64(BITS - 1 - level)) & np.uint64(1)
    ones = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
    a_lo, a_hi, b_lo, b_hi, errors = pairs.T
    a_mid = a_hi - (ones[a_hi] - ones[a_lo])
    b_mid = b_hi - (ones[b_hi] - ones[b_lo])
    same = a_lo == b_lo
    children = [
        np.column_stack([a_lo, a_mid, b_lo, b_mid, errors]),
        np.column_stack([a_mid, a_hi, b_mid, b_hi, errors]),
        np.column_stack([a_lo, a_mid, b_mid, b_hi, errors + 1]),
        np.column_stack([a_mid, a_hi, b_lo, b_mid, errors + 1])[~same],
    ]
    found = np.concatenate(children)
    filled = (found[:, 1] > found[:, 0]) & (found[:, 3] > found[:, 2])
    return found[filled & (found[:, 4] <= allowed)]


def _one_group(labels: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Whether all codes below both nodes of a pair have one label."""
    changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
    a_lo, a_hi, b_lo, b_hi, _ = pairs.T
    return (
        (changes[a_lo] == changes[a_hi - 1])
        & (changes[b_lo] == changes[b_hi - 1])
        & (labels[a_lo] == labels[b_lo])
    )


def _united(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking a[i] with b[i]; a label is the smallest position
    of its group."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        labels = parent[labels]
    return labels
