"""Removal of lines that many documents share.

Only hashes of lines are exchanged between tasks, never their text. A line's
key is the line without ASCII white space at its ends and with A-Z in lower
case; it is identified by two 64-bit hashes with different seeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE = " \t\n\x0b\f\r"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all else as it is. Plain lower() does that for
    text without other alphabets, and faster."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def drop_shared_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """(id_col, n_lines, n_dropped, kept) for every row of docs: kept is the
    text without the lines whose key has min_chars code points or more and
    occurs in min_documents rows or more. The row with the largest id among
    them keeps its lines.

    A null or empty text is one empty line, which always stays. Each row
    counts as a document of its own, repeated rows too; rows that share the
    largest id all keep the line, a row without an id keeps it only where no
    holder has one. A struct column carried holds the columns named so; all
    others are ignored.
    """
    extra = [F.struct(*carried).alias("carried")] if carried else []
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), *extra
    )
    rows = rows.withColumns(
        {"k1": F.xxhash64("id", "text"), "k2": F.xxhash64(F.lit(1), "text", "id")}
    )
    keys = F.transform(
        F.split(lower_ascii(F.col("text")), "\n"), lambda line: F.btrim(line, F.lit(WHITE))
    )
    hashed = F.transform(
        keys,
        lambda key, at: F.struct(
            F.xxhash64(key).alias("h1"),
            F.xxhash64(F.lit(1), key).alias("h2"),
            F.char_length(key).alias("size"),
            at.alias("at"),
        ),
    )
    long_enough = F.filter(hashed, lambda line: line["size"] >= min_chars)
    lines = rows.select("id", "k1", "k2", long_enough.alias("lines"))

    held = lines.select("id", F.explode(_first_of_equals(F.col("lines"))).alias("line"))
    shared = (
        held.groupBy("line.h1", "line.h2")
        .agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
        .where((F.col("documents") >= min_documents) & F.col("keeper").isNotNull())
    )
    dropped = (
        lines.select("id", "k1", "k2", F.explode("lines").alias("line"))
        .select("id", "k1", "k2", "line.h1", "line.h2", "line.at")
        # Rebalanced, so that the join exchanges this side anew: only then does
        # Spark split a hash that very many documents share over several tasks.
        .join(shared.select("h1", "h2", "keeper").hint("rebalance"), ["h1", "h2"])
        .where(F.col("id").isNull() | (F.col("id") < F.col("keeper")))
        .groupBy("k1", "k2")
        .agg(F.collect_set("at").alias("dropped"))
    )
    texts = rows.join(dropped, ["k1", "k2"], "left")
    n_lines = F.char_length("text") - F.char_length(F.translate("text", "\n", "")) + 1
    return texts.select(
        F.col("id").alias(id_col),
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(_without(F.col("text"), F.col("dropped")))
        .alias("kept"),
        *(["carried"] if carried else []),
    )


def _first_of_equals(lines: Column) -> Column:
    """The hashes (h1, h2) of lines, each once. Sorting keeps this near
    linear in a document's lines."""
    hashes = F.sort_array(
        F.transform(lines, lambda x: F.struct(x["h1"].alias("h1"), x["h2"].alias("h2")))
    )
    return F.flatten(
        F.transform(
            F.array(hashes),
            lambda s: F.filter(s, lambda x, i: (i == 0) | (x != F.get(s, i - 1))),
        )
    )


def _without(text: Column, dropped: Column) -> Column:
    """text without the lines at the positions dropped. The one-element
    array binds the split lines to a name, so they are split once."""
    lines = F.split(text, "\n")
    bound = F.array(F.struct(lines.alias("lines"), dropped.alias("dropped")))
    return F.element_at(
        F.transform(
            bound,
            lambda s: F.array_join(
                F.transform(
                    F.array_except(F.sequence(F.lit(0), F.size(s["lines"]) - 1), s["dropped"]),
                    lambda i: F.get(s["lines"], i),
                ),
                "\n",
            ),
        ),
        1,
    )
