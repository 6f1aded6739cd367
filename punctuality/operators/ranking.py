"""Ordering operators: global top-N, ranks within a group and top-N per
group.

Global top-N is an ordered limit, which Spark plans as a per-task top-N
followed by one merge of N rows per task (TakeOrderedAndProject); nothing
is fully sorted. Ranking within a group is a window partitioned by the
group key; with a rank cut Spark inserts a per-task group limit before the
shuffle (WindowGroupLimit), so each task forwards at most the leading rows
of each group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _by_count(count_col: str, ascending: bool) -> Column:
    return F.col(count_col).asc() if ascending else F.col(count_col).desc()


def global_top_n(
    df: DataFrame, count_col: str, code_col: str, n: int = 10, ascending: bool = False
) -> DataFrame:
    """The n rows with the most (or, ascending, fewest) count_col; ties are
    broken by code in code-point order, so the cut is deterministic."""
    return df.orderBy(_by_count(count_col, ascending), F.col(code_col).asc()).limit(n)


def rank_in_group(
    df: DataFrame, group_col: str, count_col: str, ascending: bool = False
) -> DataFrame:
    """Add rank: 1 + number of rows of the same group with a larger (or,
    ascending, smaller) count. Ties share a rank and leave a gap (1, 1, 3).

    No tie-breaker is added on purpose: it would turn rank into row number.
    """
    window = Window.partitionBy(group_col).orderBy(_by_count(count_col, ascending))
    return df.withColumn("rank", F.rank().over(window).cast("bigint"))


def top_n_per_group(
    df: DataFrame, group_col: str, count_col: str, n: int = 10, ascending: bool = False
) -> DataFrame:
    """Rows ranked 1 to n within their group; ties can give more than n."""
    return rank_in_group(df, group_col, count_col, ascending).where(F.col("rank") <= n)


def first_n_per_group(
    df: DataFrame,
    group_col: str,
    count_col: str,
    code_col: str,
    n: int = 10,
    ascending: bool = False,
) -> DataFrame:
    """Exactly the first n rows of each group by count then code, numbered
    1 to n in column position (the per-group form of global_top_n)."""
    window = Window.partitionBy(group_col).orderBy(
        _by_count(count_col, ascending), F.col(code_col).asc()
    )
    return df.withColumn("position", F.row_number().over(window).cast("int")).where(
        F.col("position") <= n
    )


def in_one_part(df: DataFrame) -> DataFrame:
    """df as one partition in its present order, for a single output file. The
    rows are gathered by an exchange, so the steps before keep their tasks."""
    numbered = df.withColumn("__row", F.monotonically_increasing_id())
    return numbered.repartition(1).sortWithinPartitions("__row").drop("__row")
