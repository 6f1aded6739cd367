"""Document fingerprints from content-defined chunks.

A gear hash over the last 32 bytes decides where a text is cut, so an
insertion moves only the cuts near it. Cutting is normalised: before a
chunk reaches its normal size few hash values cut it, afterwards many do,
which keeps chunk sizes close to normal. A fingerprint is the set of chunk
digests with the bytes that each stands for; the share of one fingerprint's
bytes that another holds measures containment.
"""

from __future__ import annotations

import base64
import struct
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_CHUNK, NORMAL_CHUNK, MAX_CHUNK = 16, 48, 192
#: Hash bits that must be zero to cut before and after the normal size.
STRICT = np.uint32(0b1111111 << 25)
LOOSE = np.uint32(0b1111 << 28)
#: Bytes hashed at once; the window of 32 bytes overlaps.
BLOCK = 1 << 20
WINDOW = 32
#: One pseudorandom 32-bit number per byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)
ENTRY = struct.Struct(">QI")


def _cut_points(data: bytes) -> tuple[list[int], list[int]]:
    """Ends of possible chunks under the strict and the loose mask. The sum
    of the last 32 shifted gear values is built by doubling its window."""
    strict, loose = [], []
    for start in range(0, len(data), BLOCK):
        before = min(start, WINDOW - 1)
        block = np.frombuffer(data, np.uint8, min(BLOCK, len(data) - start) + before, start - before)
        value = GEAR[block]
        width = 1
        while width < WINDOW:
            longer = value.copy()
            longer[width:] += value[:-width] << np.uint32(width)
            value, width = longer, 2 * width
        value = value[before:]
        ends = np.flatnonzero((value & LOOSE) == 0)
        loose += (ends + start + 1).tolist()
        strict += (ends[(value[ends] & STRICT) == 0] + start + 1).tolist()
    return strict, loose


def chunk_set(text: str) -> dict[int, int]:
    """Digest of each distinct chunk of text -> bytes that it stands for."""
    data = text.encode()
    strict, loose = _cut_points(data)
    found: dict[int, int] = {}
    start, size = 0, len(data)
    while start < size:
        end = min(start + MAX_CHUNK, size)
        k = bisect_left(strict, start + MIN_CHUNK)
        if k < len(strict) and strict[k] < start + NORMAL_CHUNK:
            end = min(end, strict[k])
        else:
            k = bisect_left(loose, start + NORMAL_CHUNK)
            if k < len(loose):
                end = min(end, loose[k])
        digest = xxhash.xxh64_intdigest(data[start:end])
        found[digest] = found.get(digest, 0) + end - start
        start = end
    return found


def containment(own: dict[int, int], other: dict[int, int]) -> float:
    """Share of own's bytes in chunks that other has too; two empty sets are
    alike."""
    total = sum(own.values())
    if not total:
        return float(not other)
    return sum(size for digest, size in own.items() if digest in other) / total


def as_text(chunks: dict[int, int]) -> str:
    """The chunk set as base64 text: sorted digests with their bytes."""
    return base64.b64encode(b"".join(ENTRY.pack(*x) for x in sorted(chunks.items()))).decode()


def from_text(fingerprint: str) -> dict[int, int]:
    return dict(ENTRY.iter_unpack(base64.b64decode(fingerprint)))


def with_successors(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """docs dealt out in ascending id order, one range of ids per task, for
    functions that need each row's successor.

    Columns place, id, text. place is twice the range of ids; the first row
    of the next range follows as a guest, marked by an odd place, and the
    very first row follows the last. The driver sees range bounds only.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    steps = [k / parts for k in range(1, parts)]
    bounds = np.unique(rows.approxQuantile("id", steps, 0.2 / parts) if steps else [])
    order_id = F.coalesce("id", F.lit(-(2**63)))

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        found = np.searchsorted(bounds, ids.to_numpy(zero_copy_only=False), "right")
        return pa.array(found, pa.int32())

    ranges = rows.groupBy(range_of(order_id).alias("range")).agg(F.min(order_id).alias("first"))
    firsts = sorted(tuple(r) for r in ranges.collect())
    # The first row of each range is also the guest of the range before it.
    guest_of = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}

    @F.arrow_udf("array<int>")
    def places_of(ids: pa.Array) -> pa.Array:
        values = ids.to_numpy(zero_copy_only=False)
        own = (np.searchsorted(bounds, values, "right") * 2).tolist()
        guest = map(guest_of.get, values.tolist())
        places = [[o] if g is None else [o, g * 2 + 1] for o, g in zip(own, guest)]
        return pa.array(places, pa.list_(pa.int32()))

    placed = rows.select(F.explode(places_of(order_id)).alias("place"), "id", "text")
    dealt = placed.repartitionById(parts, F.expr("place div 2").cast("int"))
    return dealt.sortWithinPartitions("place", "id", "text")


SUCCESSOR_COLUMNS = (
    "id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def edit_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, whose last quarter
    is replaced by the beginning of the next document (ascending id; the
    first follows the last), to see how far an edit moves a fingerprint.

    Columns id_col, n_chars, edited (the edited text), fingerprint,
    edited_fingerprint, near_edited and near_next: the share of the text's
    chunks, by length, that the edited copy and the next document hold.

    Null texts count as empty; an empty text has an empty fingerprint, which
    is like another empty one only. Rows without an id come first, rows with
    equal ids are ordered by text. Other columns are ignored.
    """
    paired = with_successors(docs, id_col, text_col).mapInArrow(_compare, SUCCESSOR_COLUMNS)
    return paired.withColumnRenamed("id", id_col)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("id", pa.int64()), ("n_chars", pa.int64())]
        + [(name, pa.string()) for name in ("edited", "fingerprint", "edited_fingerprint")]
        + [(name, pa.float64()) for name in ("near_edited", "near_next")]
    )
    last = None
    for batch in batches:
        done = []
        for place, key, text in zip(*(column.to_pylist() for column in batch.columns)):
            chunks = None
            if last and last[0] == place // 2:
                chunks = chunk_set(text)
                done.append(_compared(*last[1:], text, chunks))
            last = None
            if place % 2 == 0:
                last = (place // 2, key, text, chunk_set(text) if chunks is None else chunks)
        if done:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema
            )


def _compared(key, text, chunks, next_text, next_chunks) -> tuple:
    moved = len(text) // 4
    edited = text[: len(text) - moved] + next_text[:moved]
    edited_chunks = chunk_set(edited)
    return (
        key,
        len(text),
        edited,
        as_text(chunks),
        as_text(edited_chunks),
        containment(chunks, edited_chunks),
        containment(chunks, next_chunks),
    )
