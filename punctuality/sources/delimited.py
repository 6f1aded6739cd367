"""Delimited text sources: code dictionaries delivered as CSV files.

Files are read under a fixed all-text schema (columns beyond it are
ignored, missing ones are NULL) with CSV quoting, so a quoted name may hold
a comma. Header lines are recognised by a marker word in their first field
and dropped wherever they occur, also when files were concatenated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.operators.dimensions import one_name_per_code

# First field of the header line of the airport and carrier dictionaries.
DICTIONARY_HEADER_MARKER = "IATA_CODE"


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: list[str],
    sep: str = ",",
    header_marker: str | None = None,
) -> DataFrame:
    """Rows of the delimited files at path as text columns, without any
    line whose first field equals header_marker."""
    schema = ", ".join(f"{c} string" for c in columns)
    rows = spark.read.schema(schema).option("sep", sep).option("header", False).option("escape", '"').csv(path)
    if header_marker is not None:
        rows = rows.where(~F.col(columns[0]).eqNullSafe(header_marker))
    return rows


def read_dictionary(
    spark: SparkSession, path: str, header_marker: str = DICTIONARY_HEADER_MARKER
) -> DataFrame:
    """(code, name) from the first two fields of a dictionary file, one name
    per code (the greatest in code-point order). Lines without a code are
    dropped."""
    rows = read_delimited(spark, path, ["code", "name"], header_marker=header_marker)
    return one_name_per_code(rows.where(F.col("code").isNotNull()))
