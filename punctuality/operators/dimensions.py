"""Code dictionaries and name lookups.

A dictionary is reduced to one name per code before any lookup, so a code
listed twice can never multiply the rows it is joined to. The greatest name
in code-point order wins, which does not depend on row order.

Lookups are left joins: a code that no dictionary lists keeps its row and
gets an 'Unknown code (X)' label. The dictionaries are small reference
tables (hundreds of codes), so Spark's size-checked automatic broadcast
(spark.sql.autoBroadcastJoinThreshold, re-checked at run time by adaptive
execution) ships them to every task; a dictionary that outgrows the
threshold falls back to a shuffled join instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.functions.labels import unknown_code


def one_name_per_code(dictionary: DataFrame) -> DataFrame:
    """(code, name) with one row per exact code and its greatest name."""
    return dictionary.groupBy("code").agg(F.max("name").alias("name"))


def attach_name(
    df: DataFrame,
    dictionary: DataFrame,
    code_col: str,
    name_col: str,
    lang: str = "en",
) -> DataFrame:
    """Add name_col, the dictionary name of code_col, to every row of df.

    dictionary must already hold one row per code (see one_name_per_code).
    """
    names = dictionary.select(
        F.col("code").alias(f"__{name_col}_code"), F.col("name").alias(f"__{name_col}_name")
    )
    joined = df.join(names, F.col(code_col) == F.col(f"__{name_col}_code"), "left")
    return joined.withColumn(
        name_col, F.coalesce(F.col(f"__{name_col}_name"), unknown_code(F.col(code_col), lang))
    ).drop(f"__{name_col}_code", f"__{name_col}_name")


def duplicate_codes(dictionary: DataFrame, label: str) -> DataFrame:
    """Codes listed with at least two distinct names, and the name kept."""
    return (
        dictionary.groupBy("code")
        .agg(F.count_distinct("name").alias("names"), F.max("name").alias("chosen_name"))
        .where(F.col("names") >= 2)
        .select(
            F.lit(label).alias("dictionary"),
            "code",
            F.col("names").cast("bigint").alias("names"),
            "chosen_name",
        )
    )


def unlisted(df: DataFrame, code_col: str, dictionary: DataFrame) -> DataFrame:
    """Rows of df whose code_col is absent from the dictionary's codes."""
    codes = dictionary.select(F.col("code").alias("__listed")).distinct()
    return df.join(codes, F.col(code_col) == F.col("__listed"), "left_anti")


def _loose(code: Column) -> Column:
    """A code without spaces at its ends, A-Z in lower case."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.trim(code), letters, letters.lower())


def corrected_code(df: DataFrame, code_col: str, dictionary: DataFrame) -> DataFrame:
    """df with codes of code_col replaced by the listed code that they misspell.

    A listed code stays. Any other is compared with the listed ones without
    spaces at the ends and without regard to the case of A-Z; it is replaced if
    exactly one of them matches. The dictionary is reduced to a row per code."""
    codes = dictionary.select(F.col("code").alias("__code")).distinct()
    loose = codes.groupBy(_loose(F.col("__code")).alias("__loose")).agg(
        F.collect_set("__code").alias("__codes")
    )
    listed = F.array_contains("__codes", F.col(code_col))
    single = F.when((F.size("__codes") == 1) & ~listed, F.get("__codes", F.lit(0)))
    joined = df.join(loose, _loose(F.col(code_col)) == F.col("__loose"), "left")
    return joined.withColumn(code_col, F.coalesce(single, F.col(code_col))).select(*df.columns)
