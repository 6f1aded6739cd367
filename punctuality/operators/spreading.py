"""Rows dealt to tasks in parts of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a part. A grouping by all flight columns takes some 300 bytes a row.
PART_ROWS = 2_000_000


def in_bounded_parts(rows: DataFrame, part_rows: int | None = None) -> DataFrame:
    """The same rows, exchanged if some task would hold more than part_rows of
    them (PART_ROWS by default).

    Flights compress to a few bytes a row, so one split of a file may hold ten
    million. Rows are dealt by position, not by value: copies of one flight,
    however many, go to all parts, and each part can merge its own."""
    most = part_rows or PART_ROWS
    per_task = rows.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("rows"))
    largest, total = per_task.agg(F.max("rows"), F.sum("rows")).first()
    if not total or largest <= most:
        return rows
    return rows.repartition(-(-total // most), F.monotonically_increasing_id())
