"""Token ids as Parquet files that allow selective reads.

One row per document in ascending id order: doc_id, n_tokens, file_start
(tokens before the document in its file) and the ids as a list column. Ids
are stored delta or dictionary encoded in row groups and pages of a set
size, with page indexes, so a reader can fetch metadata columns alone or
the pages of a few documents.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.llm.bpe import slice_starts

#: Distinct pieces of text that a worker remembers before it starts afresh.
CACHE_PIECES = 400_000
#: Characters of texts that are cut and looked up at once; a longer text is
#: taken whole.
GROUP_CHARS = 4 << 20
TOKEN_COLUMNS = "doc_id long, n_tokens long, file_start long, ids array<int>"
ENCODINGS = {
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "PARQUET_2_0"},
    "dictionary": {"parquet.enable.dictionary": "true", "parquet.writer.version": "PARQUET_2_0"},
}
#: The alphabet of byte-level tokenizers: visible Latin-1 characters stand for
#: themselves, other bytes for the characters from 256 on, in order.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
ALPHABET = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in VISIBLE)}


def read_text(path: str) -> str:
    """A small file, by local path or URI."""
    if "://" in path:
        files, inner = pyarrow.fs.FileSystem.from_uri(path)
    else:
        files, inner = pyarrow.fs.LocalFileSystem(), path
    with files.open_input_stream(inner) as source:
        return source.read().decode()


class Pieces(dict):
    """Piece of text -> ids from the tokenizers library, as bytes of
    little-endian 32-bit integers.

    A byte-level tokenizer cuts a text into slices first and never joins
    them, so each distinct slice goes to the library's model once, in the
    alphabet that it has for bytes, and is looked up from then on. Other
    tokenizers get whole texts.
    """

    def __init__(self, definition: str, limit: int = CACHE_PIECES):
        from tokenizers import Tokenizer

        super().__init__()
        self.limit = limit
        # Workers know a definition by its address, which must not be reused.
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        parts = json.loads(definition)
        before = parts.get("pre_tokenizer") or {}
        self.separable = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not parts.get("normalizer")
            and not parts.get("post_processor")
        )

    def whole(self, text: str) -> bytes:
        return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            letters = piece.replace(" ", chr(ALPHABET[ord(" ")]))
        else:
            letters = piece.encode().decode("latin-1").translate(ALPHABET)
        found = array("i", [t.id for t in self.model.tokenize(letters)]).tobytes()
        if len(piece) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = found
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if not self.separable:
            return list(map(self.whole, texts))
        groups = (np.cumsum([len(t) for t in texts], dtype=np.int64) // GROUP_CHARS).tolist()
        together = groupby(zip(groups, texts), key=itemgetter(0))
        return [ids for _, group in together for ids in self._encode_group([t for _, t in group])]

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        """Arrow finds the distinct slices of all texts, which are looked up
        once, and puts their ids back in place."""
        data = [t.encode() for t in texts]
        at = np.cumsum([0, *map(len, data)], dtype=np.int64)
        starts = [byte_starts(t) + a for t, a in zip(texts, at)]
        ends = np.cumsum([0, *map(len, starts)])
        offsets = pa.py_buffer(np.concatenate([*starts, at[-1:]]))
        buffers = [None, offsets, pa.py_buffer(b"".join(data))]
        cut = pa.Array.from_buffers(pa.large_string(), int(ends[-1]), buffers).dictionary_encode()
        distinct = cut.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = pa.array([self[piece] for piece in distinct], pa.large_binary())
        placed = known.take(cut.indices)
        bounds = np.concatenate([[0], np.cumsum(pc.binary_length(placed).to_numpy())])[ends].tolist()
        ids = memoryview(placed.buffers()[2] or b"")
        return (bytes(ids[a:b]) for a, b in zip(bounds, bounds[1:]))


def byte_starts(text: str) -> np.ndarray:
    """UTF-8 offsets at which the slices of a text start."""
    starts = slice_starts(text)
    if text.isascii():
        return starts
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    widths = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
    return (np.cumsum(widths) - widths)[starts]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    encoding: str = "delta",
    row_group_bytes: int = 64 << 20,
    page_bytes: int = 256 << 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenise whole texts with a tokenizers definition, without special
    tokens, end each document with end_id and write it to a new folder.

    Files hold ascending id ranges. A null or empty text is end_id alone;
    rows without an id come first; equal ids are ordered by text. encoding
    is "delta" or "dictionary".
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_text(tokenizer_path))
    ending = np.array([end_id], "<i4").tobytes()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(shared)
        start = 0
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [ids + ending for ids in pieces.encode([t or "" for t in texts])]
            sizes = np.fromiter((len(x) // 4 for x in found), np.int64, len(found))
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            ids = pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), np.frombuffer(b"".join(found), "<i4")
            )
            columns = [batch.column(0), pa.array(sizes), pa.array(bounds[:-1] + start), ids]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "file_start", "ids"])
            start += int(bounds[-1])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(tokenise, TOKEN_COLUMNS).write.options(
        **ENCODINGS[encoding],
        **{"parquet.block.size": str(row_group_bytes), "parquet.page.size": str(page_bytes)},
        compression="zstd",
        maxRecordsPerFile="0",
    ).parquet(path)


_worker_pieces: dict[int, Pieces] = {}


def _pieces(shared) -> Pieces:
    """This worker's cache for a broadcast tokenizer definition."""
    if id(shared.value) not in _worker_pieces:
        _worker_pieces.clear()
        _worker_pieces[id(shared.value)] = Pieces(shared.value)
    return _worker_pieces[id(shared.value)]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, n_tokens, file_start and ids as stored, and the file. Selecting
    no ids reads the other columns only."""
    return spark.read.schema(TOKEN_COLUMNS).parquet(path).select("*", F.col("_metadata.file_path").alias("file"))


def with_starts(tokens: DataFrame, stored: DataFrame) -> DataFrame:
    """tokens, which have file and file_start, with start instead: the tokens
    of all documents before, over all files of stored. Select what is needed
    before, so that ids stay where they are read."""
    # One row per file.
    files = stored.groupBy("file").agg(F.sum("n_tokens").alias("size"), F.min("doc_id").alias("low"))
    files = files.select(
        "file",
        F.expr(
            "sum(size) over (order by low, file rows between unbounded preceding and current row)"
            " - size"
        ).alias("before"),
    )
    placed = tokens.join(files, "file").withColumn("start", F.col("before") + F.col("file_start"))
    return placed.drop("file", "file_start", "before")


def checksum(ids: Column) -> Column:
    """Unsigned CRC-32 of a list of ids as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def crc(lists: pa.Array) -> pa.Array:
        values = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<i4")).cast("B")
        bounds = (lists.offsets.to_numpy() * 4).tolist()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())

    return crc(ids)
