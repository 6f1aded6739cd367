"""Row predicates and derived keys of flight rows, as column expressions.

"On time" has three meanings, each used by a different report: a flight
that took no longer than scheduled, one that departed on time or early,
and one that arrived on time or early. Zero counts as on time. These three are
NULL where a time is unknown; filters and count_if() take NULL for false, and
plain comparisons reach the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from punctuality.schema import CAUSES


def flown() -> Column:
    """Rows whose cancelled flag is anything but 1 (2 counts as flown)."""
    return ~F.col("cancelled").eqNullSafe(1)


def on_time_duration() -> Column:
    """Took no longer than scheduled; both durations must be known."""
    return F.col("elapsed_time") <= F.col("scheduled_time")


def on_time_departure() -> Column:
    """Departed on time or early; an unknown delay is not on time."""
    return F.col("departure_delay") <= 0


def on_time_arrival() -> Column:
    """Arrived on time or early; a flight without arrival is not."""
    return F.col("arrival_delay") <= 0


def has_breakdown() -> Column:
    """Carries delay minutes by cause: at least one cause is filled."""
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in CAUSES])


def period(year: str = "year", month: str = "month") -> Column:
    """A calendar month as the integer yyyymm."""
    return (F.col(year) * 100 + F.col(month)).cast("int")


def period_after(mark: int) -> Column:
    """Rows of months strictly after the yyyymm mark.

    Written on the year and month columns themselves so that Parquet
    statistics and year/month partition folders can prune the scan.
    """
    year, month = divmod(int(mark), 100)
    return (F.col("year") > year) | ((F.col("year") == year) & (F.col("month") > month))


def period_at_or_before(mark: int) -> Column:
    """Rows of months at or before the yyyymm mark."""
    year, month = divmod(int(mark), 100)
    return (F.col("year") < year) | ((F.col("year") == year) & (F.col("month") <= month))


def flight_date() -> Column:
    """The date of a flight; NULL if year, month and day form none."""
    text = F.format_string("%04d-%02d-%02d", "year", "month", "day")
    in_range = F.col("year").between(1, 9999) & F.col("month").between(1, 12) & F.col("day").between(1, 31)
    return F.when(in_range, text.try_cast("date"))
