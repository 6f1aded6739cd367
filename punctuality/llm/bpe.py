"""Byte-level byte-pair encoding and decoding.

A text is first cut into slices: contractions, words, numbers and other
runs, each with one space before it, and white space. The equivalent regular
expression is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Here whole arrays of code points are classified at once. Each code point
then acts on the scanner's state, the start of the open run, either by
resetting it or by keeping it. Such functions compose associatively (the
last reset wins), so a running maximum scans them without a loop. The bytes
of each distinct slice are merged once, by rank, and kept in a cache.
"""

from __future__ import annotations

import base64
import heapq
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

OTHER, LETTER, NUMBER, WHITE = range(4)
SPACE, APOSTROPHE = ord(" "), ord("'")
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Code points with the White_Space property, as ranges.
WHITE_SPACE = (
    (0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
    (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000),
)
#: Bytes from which a heap pays off.
LONG_SLICE = 500
#: Distinct slices that a worker remembers before it starts afresh.
CACHE_SLICES = 300_000
#: Documents that are returned at once.
BATCH_ROWS = 256


@cache
def code_point_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    found = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
        np.uint8,
        sys.maxunicode + 1,
    )
    for first, last in WHITE_SPACE:
        found[first : last + 1] = WHITE
    return found


def slice_starts(text: str) -> np.ndarray:
    """Code point offsets at which the slices of a text start."""
    if not text:
        return np.zeros(0, np.int64)
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = code_point_classes()[points]
    white = kind == WHITE
    at = np.arange(len(points), dtype=np.int32)
    reset = np.concatenate([[True], kind[1:] != kind[:-1]])
    run_start = np.maximum.accumulate(np.where(reset, at, 0))

    opens = run_start == at
    # A single space goes with the run after it; of a longer white run the
    # last code point stands alone or, if it is a space, goes with that run.
    after_space = np.concatenate([[False], (points[:-1] == SPACE)]) & ~white
    last_white = white & np.concatenate([~white[1:], [False]])
    opens = (opens & ~after_space) | last_white

    for i in np.flatnonzero((points == APOSTROPHE) & opens).tolist():
        for ending in CONTRACTIONS:
            if text.startswith(ending, i + 1):
                opens[i + 1] = False
                if i + 1 + len(ending) < len(text):
                    opens[i + 1 + len(ending)] = True
                break
    return np.flatnonzero(opens)


def slices(text: str) -> Iterator[str]:
    """The slices of a text, in order."""
    starts = slice_starts(text).tolist()
    return map(text.__getitem__, map(slice, starts, [*starts[1:], len(text)]))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> rank, from a file with a base64 token and its rank per
    line. path is local or a URI."""
    if "://" in path:
        files, inner = pyarrow.fs.FileSystem.from_uri(path)
    else:
        files, inner = pyarrow.fs.LocalFileSystem(), path
    with files.open_input_stream(inner) as source:
        lines = source.read().splitlines()
    return {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line)}


class SliceTokens(dict):
    """Slice -> its token ids as bytes of little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], limit: int = CACHE_SLICES):
        super().__init__()
        self.ranks, self.limit = ranks, limit

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        found = np.array(merge(piece.encode(), self.ranks), "<i4").tobytes()
        if len(piece) <= 64:
            self[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, slices(text)))


def merge(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one slice: neighbouring parts whose union has the lowest
    rank are merged first, the leftmost of equals, until none has a rank."""
    if data in ranks:
        return [ranks[data]]
    if len(data) > LONG_SLICE:
        return merge_long(data, ranks)
    rank_of, none = ranks.get, len(ranks) + 1
    cuts = list(range(len(data) + 1))
    pairs = [rank_of(data[i : i + 2], none) for i in cuts[:-2]]
    while pairs:
        lowest = min(pairs)
        if lowest == none:
            break
        i = pairs.index(lowest)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = rank_of(data[cuts[i] : cuts[i + 2]], none)
        if i:
            pairs[i - 1] = rank_of(data[cuts[i - 1] : cuts[i + 1]], none)
    return [ranks[data[a:b]] for a, b in zip(cuts, cuts[1:])]


def merge_long(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """merge() with a heap, which stays near linear for very long slices."""
    size = len(data)
    end = list(range(1, size + 1))  # end of the part that starts here, 0 once merged away
    previous = list(range(-1, size - 1))
    waiting = [(ranks[data[i : i + 2]], i, i + 2) for i in range(size - 1) if data[i : i + 2] in ranks]
    heapq.heapify(waiting)
    while waiting:
        _, start, stop = heapq.heappop(waiting)
        middle = end[start]
        if not middle or middle >= size or end[middle] != stop:
            continue  # a part changed since this pair was noted
        end[start], end[middle] = stop, 0
        if stop < size:
            previous[stop] = start
            rank = ranks.get(data[start : end[stop]])
            if rank is not None:
                heapq.heappush(waiting, (rank, start, end[stop]))
        before = previous[start]
        if before >= 0:
            rank = ranks.get(data[before:stop])
            if rank is not None:
                heapq.heappush(waiting, (rank, before, stop))
    parts, start = [], 0
    while start < size:
        parts.append(ranks[data[start : end[start]]])
        start = end[start]
    return parts


class Vocabulary:
    """The bytes of each token id, and their number."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.fromiter(map(len, self.tokens), np.int32, len(self.tokens))

    def starts(self, ids: np.ndarray) -> np.ndarray:
        """Byte offsets at which the tokens of one text start."""
        lengths = self.lengths[ids]
        return np.cumsum(lengths, dtype=np.int32) - lengths

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_worker_tables: dict[int, tuple[SliceTokens, Vocabulary]] = {}


def _tables(shared) -> tuple[SliceTokens, Vocabulary]:
    """The caches of this worker for a broadcast rank table; tasks that
    follow in the same worker find them warm."""
    key = id(shared.value)  # the tables below keep this object alive
    if key not in _worker_tables:
        _worker_tables.clear()
        _worker_tables[key] = SliceTokens(shared.value), Vocabulary(shared.value)
    return _worker_tables[key]


def encode_documents(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id_col, ids, offsets, decoded) for every row of docs: the token ids
    of the whole text, the byte offset at which each token starts, and the
    bytes that the ids decode to. Null and empty texts have no tokens. Other
    columns are ignored; repeated rows are returned as often as they occur.

    The rank table goes to each worker once; its size is that of the
    vocabulary. Results leave a worker in small batches.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, vocabulary = _tables(shared)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                texts = part.column(1).to_pylist()
                ids = [np.frombuffer(tokens.encode(text or ""), "<i4") for text in texts]
                bounds = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                columns = [
                    part.column(0),
                    pa.ListArray.from_arrays(bounds, np.concatenate(ids)),
                    pa.ListArray.from_arrays(bounds, np.concatenate([*map(vocabulary.starts, ids)])),
                    pa.array(map(vocabulary.decode, ids), pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "ids", "offsets", "decoded"])

    texts = docs.select(id_col, text_col)
    schema = texts.select(id_col).schema.add("ids", ArrayType(IntegerType()))
    schema = schema.add("offsets", ArrayType(IntegerType())).add("decoded", BinaryType())
    return texts.mapInArrow(encode, schema)
