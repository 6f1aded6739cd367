"""Bounded-memory summaries by Spark's own sketches: frequent items, distinct
counts (HyperLogLog++) and quantiles (Greenwald-Khanna). All aggregate inside
each task before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def frequent_items(column: str, k: int, tracked: int) -> Column:
    """The k most frequent values of column with estimated counts, as an array
    of (item, count), from tracked counters."""
    return F.expr(f"approx_top_k({column}, {k}, {tracked})")


def approx_distinct(column: str, relative_error: float = 0.01) -> Column:
    return F.approx_count_distinct(column, rsd=relative_error).cast("bigint")


def approx_quantiles(column: str, quantiles: list[float], accuracy: int = 10000) -> Column:
    """Values of column at the given quantiles; rank error 1 / accuracy."""
    return F.percentile_approx(column, quantiles, accuracy)
