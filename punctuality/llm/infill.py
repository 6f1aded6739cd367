"""Fill-in-the-middle rearrangement of documents.

A text is cut at two unit boundaries into prefix, middle and suffix, which
are put in another order behind markers, so that a model learns to write the
middle. The boundaries of a text form a set of offsets, held in containers of
65,536 offsets each: a list, a bitmap or runs, whichever is smallest. Counts
added up over the containers lead to the one that holds the n-th boundary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Offsets in a container, and the bytes of its bitmap.
SPAN = 1 << 16
BITMAP_BYTES = SPAN // 8
#: Markers before prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


class Listed:
    """Few offsets, as a list."""

    def __init__(self, flags: np.ndarray):
        self.offsets = np.flatnonzero(flags).astype(np.uint16)

    def select(self, n: int) -> int:
        return int(self.offsets[n])


class Bitmap:
    """Many offsets, one bit each, in words of 64."""

    def __init__(self, flags: np.ndarray):
        bits = np.zeros(SPAN, bool)
        bits[: len(flags)] = flags
        self.words = np.packbits(bits, bitorder="little").view("<u8")

    def select(self, n: int) -> int:
        counts = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        word = int(np.searchsorted(counts, n, side="right"))
        before = int(counts[word - 1]) if word else 0
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return word * 64 + int(np.flatnonzero(bits)[n - before])


class Runs:
    """Offsets in a few unbroken runs, as starts and the offsets so far."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        self.starts, self.ends = starts, np.cumsum(ends - starts)

    def select(self, n: int) -> int:
        run = int(np.searchsorted(self.ends, n, side="right"))
        before = int(self.ends[run - 1]) if run else 0
        return int(self.starts[run]) + n - before


def container(flags: np.ndarray) -> Listed | Bitmap | Runs:
    """The smallest container for the offsets whose flag is set."""
    steps = np.diff(flags.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    listed, runs = 2 * np.count_nonzero(flags), 4 * len(starts)
    if runs < min(listed, BITMAP_BYTES):
        return Runs(starts, ends)
    return Listed(flags) if listed <= BITMAP_BYTES else Bitmap(flags)


class BoundarySet:
    """The offsets in code points at which the units of a text start or end,
    0 and the text's length included.

    A unit is a single character, or a word: a run without ASCII white space
    together with the white space before it; white space at the end of the
    text is a word of its own.
    """

    def __init__(self, text: str, by_word: bool = True):
        self.containers, counts = [], []
        for start in range(0, len(text) + 1, SPAN):
            flags = _word_ends(text, start) if by_word else np.ones(min(SPAN, len(text) + 1 - start), bool)
            self.containers.append(container(flags))
            counts.append(np.count_nonzero(flags))
        self.counts = np.cumsum(counts)

    def __len__(self) -> int:
        return int(self.counts[-1])

    def select(self, n: int) -> int:
        """The n-th smallest offset, from 0."""
        at = int(np.searchsorted(self.counts, n, side="right"))
        before = int(self.counts[at - 1]) if at else 0
        return at * SPAN + self.containers[at].select(n - before)


def _word_ends(text: str, start: int) -> np.ndarray:
    """For SPAN offsets of a text from start on, or those that it has,
    whether a word starts or ends there."""
    part = text[max(start - 1, 0) : start + SPAN]
    points = np.frombuffer(part.encode("utf-32-le"), np.uint32)
    white = (points == 0x20) | ((points >= 0x09) & (points <= 0x0D))
    if start == 0:
        white = np.concatenate([[True], white])
    at_end = start + SPAN > len(text)
    after = np.concatenate([white[1:], [True]]) if at_end else white[1:]
    flags = ~white[: len(after)] & after
    if start == 0:
        flags[0] = True
    if at_end:
        flags[-1] = True
    return flags


def cuts(text: Column, first: Column, second: Column, by_word: bool = True) -> Column:
    """struct<n, low, high>: the units of a text, and the offsets in code
    points after the smaller and the larger of first % (n + 1) and
    second % (n + 1) units."""

    @F.arrow_udf("struct<n: long, low: long, high: long>")
    def found(texts: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        rows = []
        for value, a, b in zip(texts, firsts.to_pylist(), seconds.to_pylist()):
            ends = BoundarySet(value.as_py(), by_word)
            low, high = sorted((a % len(ends), b % len(ends)))
            rows.append((len(ends) - 1, ends.select(low), ends.select(high)))
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
        return pa.StructArray.from_arrays(columns or [pa.array([], pa.int64())] * 3, ["n", "low", "high"])

    return found(text, first, second)


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 50,
    suffix_first_percent: int = 80,
    seed: int = 42,
    by_word: bool = True,
) -> DataFrame:
    """(id_col, n, form, prefix_chars, middle_chars, output) for every row of
    docs: its number of units, its form, the lengths of the first two parts in
    code points and the rearranged text.

    percent of the documents are rearranged, and of these suffix_first_percent
    have the suffix first ("spm"), the others the prefix ("psm"). Both choices
    and the cuts follow from a hash of seed and id, so reruns and repeated
    rows agree; rows without an id share one hash. Empty and null texts, and
    those that hold a marker, stay as they are ("plain", without lengths; null
    becomes empty). Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), digest.alias("digest")
    ).select("id", "text", *(h.alias(f"h{i}") for i, h in enumerate(draws, 1)))
    cut = rows.withColumn("cut", cuts(F.col("text"), F.col("h1"), F.col("h2"), by_word))
    marked = F.lit(False)
    for marker in MARKERS:
        marked |= F.contains("text", F.lit(marker))
    form = (
        F.when((F.col("text") == "") | marked | (F.col("h3") % 100 >= percent), PLAIN)
        .when(F.col("h4") % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    low, high = F.col("cut.low").cast("int"), F.col("cut.high").cast("int")
    text = F.col("text")
    before, within, after = (F.lit(m) for m in (MARKERS[0], MARKERS[2], MARKERS[1]))
    prefix = F.concat(before, text.substr(F.lit(1), low))
    middle = F.concat(within, text.substr(low + 1, high - low))
    suffix = F.concat(after, text.substr(high + 1, F.char_length(text)))
    rearranged = F.col("form") != PLAIN
    return cut.withColumn("form", form).select(
        F.col("id").alias(id_col),
        F.col("cut.n").alias("n"),
        "form",
        F.when(rearranged, F.col("cut.low")).alias("prefix_chars"),
        F.when(rearranged, F.col("cut.high") - F.col("cut.low")).alias("middle_chars"),
        F.when(F.col("form") == PREFIX_FIRST, F.concat(prefix, suffix, middle))
        .when(F.col("form") == SUFFIX_FIRST, F.concat(suffix, prefix, middle))
        .otherwise(text)
        .alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text from which an output of this form was made. The parts hold no
    marker, so each marker stands where it was put."""
    before, after, within = (F.lit(m) for m in MARKERS)

    def part(start: Column, end: Column | None) -> Column:
        rest = F.split_part(output, start, F.lit(2))
        return rest if end is None else F.split_part(rest, end, F.lit(1))

    middle = part(within, None)
    return (
        F.when(form == PREFIX_FIRST, F.concat(part(before, after), middle, part(after, within)))
        .when(form == SUFFIX_FIRST, F.concat(part(before, within), middle, part(after, before)))
        .otherwise(output)
    )
