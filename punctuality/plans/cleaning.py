"""One clean row per flight from rows as they were delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.functions.predicates import flight_date
from punctuality.operators.dimensions import corrected_code
from punctuality.operators.spreading import in_bounded_parts
from punctuality.schema import FLIGHT_FIELD_NAMES


def clean_flights(flights: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Distinct flights with corrected codes and weekdays, how many delivered
    rows each stands for (copies) and when the first of them arrived
    (first_loaded_at).

    Misspelt codes become the listed ones they stand for, unlisted ones stay
    (plans.audits.unknown_codes reports them), and the weekday is that of the
    date, NULL if there is no such date. Tasks merge their own copies before
    rows are exchanged, so a flight delivered very often costs a row a task."""
    rows = corrected_code(in_bounded_parts(flights), "airline", airlines)
    rows = corrected_code(corrected_code(rows, "origin", airports), "dest", airports)
    rows = rows.withColumn("day_of_week", F.weekday(flight_date()) + 1)
    return rows.groupBy(*FLIGHT_FIELD_NAMES).agg(
        F.count("*").alias("copies"), F.min("loaded_at").alias("first_loaded_at")
    )
