"""Flight archives: ZIP files of comma-separated flight lines.

Reading happens in two steps. read_zip_archives turns every entry of every
archive into raw text lines (archive, entry, line_no, line, loaded_at);
this is the only place where Python runs on executors, because Spark has
no ZIP codec. classify_lines then does all parsing with built-in column
expressions, so the same code serves archives read from ZIP files, lines
already stored as a table, and lines arriving as a stream.

A line is, after removing one trailing carriage return and, on an entry's
first line, a leading byte-order mark:

* blank, if nothing is left;
* a header, if its first CSV field is exactly YEAR (anywhere in an entry);
* accepted, if it is valid UTF-8 and has at least 25 CSV fields and an
  integer year, month and cancelled flag;
* rejected otherwise, with the first failing check as its reason.

Fields follow CSV rules with double-quote quoting, so a quoted tail number
may contain a comma. Optional integer fields that are not integers (12.0,
NA, empty) become NULL without rejecting the line.
"""

from __future__ import annotations

import os
import zipfile
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.parsing import is_integer_text, parse_integer
from punctuality.schema import (
    ARCHIVE_FIELD_COUNT,
    ARCHIVE_LINE_DDL,
    ARCHIVE_MIN_FIELDS,
    ARCHIVE_POSITIONS,
    FLIGHT_FIELDS,
    HEADER_MARKER,
    INGESTED_FLIGHT_NAMES,
)
from punctuality.session import shared_folder
from punctuality.sources.files import open_input

BYTE_ORDER_MARK = "\ufeff"
# A double-quoted CSV field, with "" as an escaped quote inside it. A quote
# inside an unquoted field is text.
QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"'
RAW_FIELDS_DDL = ", ".join(f"f{i} string" for i in range(ARCHIVE_FIELD_COUNT))
# Bytes of an entry that the ZIP reader hands to Spark at once.
ZIP_BLOCK_BYTES = 4 << 20


def _field(i: int) -> Column:
    return F.col("__fields").getField(f"f{i}")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add to each archive line: crlf, bom (raw line flags), text (the
    prepared line), kind (blank, header, accepted, rejected), reason (for
    rejected lines) and the typed flight fields (NULL unless accepted)."""
    line = F.col("line")
    crlf = F.coalesce(line.endswith("\r"), F.lit(False))
    without_cr = F.when(crlf, F.expr("substring(line, 1, char_length(line) - 1)")).otherwise(line)
    first_line_bom = (F.col("line_no") == 1) & without_cr.startswith(BYTE_ORDER_MARK)
    text = F.when(first_line_bom, F.expr("substring(__no_cr, 2)")).otherwise(F.col("__no_cr"))

    prepared = (
        lines.withColumn("crlf", crlf)
        .withColumn("bom", F.coalesce(line.startswith(BYTE_ORDER_MARK), F.lit(False)))
        .withColumn("__no_cr", without_cr)
        .withColumn("text", text)
    )
    # The split happens inside a generator (inline of a one-element array):
    # filters on the parsed fields cannot be pushed below it, so Catalyst
    # never copies the CSV parse into each predicate that uses a field and
    # every line is parsed exactly once.
    parsed = F.struct(
        F.from_csv(F.col("text"), RAW_FIELDS_DDL, {"escape": '"'}).alias("__fields"),
        F.size(F.split(F.regexp_replace(F.col("text"), QUOTED_FIELD, ""), ",", -1)).alias(
            "__field_count"
        ),
    )
    staged = prepared.select("*", F.inline(F.array(parsed)))
    # The CSV parser skips a byte-order mark at the start of its input; one
    # left on a later line belongs to the first field, so put it back.
    staged = staged.withColumn(
        "__first",
        F.when(
            F.col("text").startswith(BYTE_ORDER_MARK),
            F.concat(F.lit(BYTE_ORDER_MARK), F.coalesce(_field(0), F.lit(""))),
        ).otherwise(_field(0)),
    )

    year, month, cancelled = (
        F.col("__first"),
        _field(ARCHIVE_POSITIONS["month"]),
        _field(ARCHIVE_POSITIONS["cancelled"]),
    )
    kind = (
        F.when(F.col("text") == "", "blank")
        .when(F.col("__first").eqNullSafe(HEADER_MARKER), "header")
        .when(
            F.is_valid_utf8("line")
            & (F.col("__field_count") >= ARCHIVE_MIN_FIELDS)
            & is_integer_text(year)
            & is_integer_text(month)
            & is_integer_text(cancelled),
            "accepted",
        )
        .otherwise("rejected")
    )
    reason = (
        F.when(F.col("kind") != "rejected", F.lit(None).cast("string"))
        .when(~F.is_valid_utf8("line"), "bad_encoding")
        .when(F.col("__field_count") < ARCHIVE_MIN_FIELDS, "too_few_fields")
        .when(~is_integer_text(year), "bad_year")
        .when(~is_integer_text(month), "bad_month")
        .otherwise("bad_cancelled")
    )
    accepted = F.col("kind") == "accepted"
    typed = []
    for name, kind_name in FLIGHT_FIELDS:
        position = ARCHIVE_POSITIONS[name]
        raw = F.col("__first") if position == 0 else _field(position)
        if kind_name == "string":
            # The CSV parser reads an empty field as NULL; a code keeps its
            # exact text, so a field present on the line stays ''.
            value = F.when(
                raw.isNull() & (F.col("__field_count") > position), F.lit("")
            ).otherwise(raw)
        else:
            value = parse_integer(raw, kind_name)
        typed.append(F.when(accepted, value).alias(name))

    return (
        staged.withColumn("kind", kind)
        .withColumn("reason", reason)
        .select(*lines.columns, "crlf", "bom", "text", "kind", "reason", *typed)
    )


# Columns of a classified line that ingest keeps for its two outputs.
INGEST_COLUMNS = ["archive", "entry", "line_no", "line", "kind", "reason"] + [
    name for name, _ in FLIGHT_FIELDS
] + ["loaded_at"]


def accepted_flights(classified: DataFrame) -> DataFrame:
    """Typed flight rows of the accepted lines, with their line address."""
    return classified.where(F.col("kind") == "accepted").select(*INGESTED_FLIGHT_NAMES)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that are neither blank, a header nor accepted, with the reason.
    Bytes that are no valid UTF-8 are shown as replacement characters."""
    return classified.where(F.col("kind") == "rejected").select(
        "archive", "entry", "line_no", F.make_valid_utf8("line").alias("line"), "reason"
    )


def entry_summary(classified: DataFrame) -> DataFrame:
    """Per (archive, entry): line counts by class and by raw-line flag."""

    def kind_count(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind).cast("bigint").alias(f"{kind}_lines")

    return classified.groupBy("archive", "entry").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count("*").cast("bigint").alias("lines"),
        kind_count("header"),
        kind_count("blank"),
        kind_count("accepted"),
        kind_count("rejected"),
        F.count_if("bom").cast("bigint").alias("bom_lines"),
        F.count_if("crlf").cast("bigint").alias("crlf_lines"),
    )


# Listing of the entries of every archive, one row per entry.
ZIP_ENTRY_DDL = "path string, archive string, entry string, loaded_at timestamp"


def _zip_entries(batches: Iterator) -> Iterator:
    """mapInArrow body: list the file entries of each archive from its
    central directory, without decompressing anything."""
    import pyarrow as pa

    for batch in batches:
        paths, names, archives, times = [], [], [], []
        for path, stamp in zip(
            batch.column("path").to_pylist(), batch.column("modificationTime").to_pylist()
        ):
            with open_input(path) as handle, zipfile.ZipFile(handle) as bundle:
                for info in bundle.infolist():
                    if not info.is_dir():
                        paths.append(path)
                        names.append(info.filename)
                        archives.append(os.path.basename(path))
                        times.append(stamp)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(paths, pa.string()),
                pa.array(archives, pa.string()),
                pa.array(names, pa.string()),
                pa.array(times, pa.timestamp("us", tz="UTC")),
            ],
            names=["path", "archive", "entry", "loaded_at"],
        )


def _whole_lines(stream) -> Iterator[bytes]:
    """The bytes of a stream in blocks of whole lines, of about ZIP_BLOCK_BYTES
    or one longer line."""
    parts: list[bytes] = []
    while block := stream.read(ZIP_BLOCK_BYTES):
        end = block.rfind(b"\n") + 1
        if end:
            yield b"".join([*parts, block[:end]])
            parts = []
        parts.append(block[end:])
    if rest := b"".join(parts):
        yield rest + b"\n"


def _line_batches(bundle: zipfile.ZipFile, entry: str, archive: str, loaded_at) -> Iterator:
    """The lines of one entry of an open archive as an Arrow batch for each
    block of it, so memory does not grow with the entry. Lines are cut by
    their offsets; no line is touched on its own, and bytes that are no valid
    UTF-8 arrive as they are."""
    import numpy as np
    import pyarrow as pa

    number = 1
    with bundle.open(entry) as stream:
        for block in _whole_lines(stream):
            ends = np.flatnonzero(np.frombuffer(block, np.uint8) == ord("\n"))
            n = len(ends)
            # Ends move forward by the line feeds that are taken out before them.
            offsets = np.concatenate([[0], ends - np.arange(n)]).astype(np.int32)
            text = [None, pa.py_buffer(offsets), pa.py_buffer(block.replace(b"\n", b""))]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(pa.scalar(archive, pa.string()), n),
                    pa.repeat(pa.scalar(entry, pa.string()), n),
                    pa.array(np.arange(number, number + n)),
                    pa.Array.from_buffers(pa.string(), n, text),
                    pa.repeat(pa.scalar(loaded_at, pa.timestamp("us", tz="UTC")), n),
                ],
                names=["archive", "entry", "line_no", "line", "loaded_at"],
            )
            number += n


def _entry_lines(batches: Iterator) -> Iterator:
    """mapInArrow body: stream the lines of each listed entry, opening its
    archive from storage."""
    for batch in batches:
        for row in batch.to_pylist():
            with open_input(row["path"]) as handle, zipfile.ZipFile(handle) as bundle:
                yield from _line_batches(bundle, row["entry"], row["archive"], row["loaded_at"])


def _whole_file_lines(batches: Iterator) -> Iterator:
    """mapInArrow body: stream the lines of every entry of archives whose
    bytes Spark has already read (binaryFile content)."""
    import io

    for batch in batches:
        for path, stamp, content in zip(
            batch.column("path").to_pylist(),
            batch.column("modificationTime").to_pylist(),
            batch.column("content"),
        ):
            with zipfile.ZipFile(io.BytesIO(content.as_py())) as bundle:
                for info in bundle.infolist():
                    if not info.is_dir():
                        yield from _line_batches(bundle, info.filename, os.path.basename(path), stamp)


def is_seen(name: Column, loaded_at: Column) -> Column:
    """Whether an archive is one of those joined as (seen, until): by its name
    and, where until is given, delivered until then."""
    return (name == F.col("seen")) & (F.col("until").isNull() | (loaded_at <= F.col("until")))


def _archive_files(
    spark: SparkSession, folder: str, known: DataFrame | None, *columns: str
) -> DataFrame:
    """The *.zip files under folder, at any depth, without those that
    known (seen, until) holds; file contents are read only when the content
    column is selected."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    if known is not None:
        name = F.substring_index("path", "/", -1)
        files = files.join(known, is_seen(name, F.col("modificationTime")), "left_anti")
    return files.select(*columns)


def zip_entries(spark: SparkSession, folder: str, known: DataFrame | None = None) -> DataFrame:
    """(path, archive, entry, loaded_at) for every file entry of every *.zip
    archive under folder. Only the archives' central directories are read;
    the file listing itself never loads file contents."""
    files = _archive_files(spark, folder, known, "path", "modificationTime")
    return files.mapInArrow(_zip_entries, ZIP_ENTRY_DDL)


def read_zip_archives(
    spark: SparkSession, folder: str, whole_files: bool = False, known: DataFrame | None = None
) -> DataFrame:
    """Raw lines of every *.zip archive under folder, whatever the entries
    are called. loaded_at is the archive file's modification time. Archives
    that known (seen, until) holds are not opened.

    Work is spread per entry, not per archive: the entries are listed
    first and range-partitioned so that each task streams its own entries
    straight from storage. One large archive with many entries is read by
    many tasks; a single compressed entry is one sequential stream and so
    one task. Archives are never loaded whole into memory, so their size
    is not limited by Spark's 2 GB binary column. A corrupt archive fails
    the read rather than being skipped silently.

    Streaming from storage opens the files with pyarrow's file systems
    (local, HDFS, S3, GCS) on the executors. Where those cannot reach the
    files, whole_files=True lets Spark read each archive as one binary
    value instead: one task per archive, archives up to 2 GB.
    """
    if whole_files:
        files = _archive_files(spark, folder, known, "path", "modificationTime", "content")
        return files.mapInArrow(_whole_file_lines, ARCHIVE_LINE_DDL)
    # The listing (one row per entry) is checkpointed to the shared folder,
    # so the archives' directories are read once for sizing and reading.
    shared_folder(spark)
    entries = zip_entries(spark, folder, known).checkpoint()
    # An explicit number of range partitions keeps adaptive execution from
    # folding the tiny listing into one partition, which would serialise
    # all decompression; up to four tasks per core keeps many small
    # entries from becoming as many tiny tasks.
    count = entries.count()
    tasks = max(1, min(count, 4 * spark.sparkContext.defaultParallelism))
    spread = entries.repartitionByRange(tasks, "path", "entry")
    return spread.mapInArrow(_entry_lines, ARCHIVE_LINE_DDL)
