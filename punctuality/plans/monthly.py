"""The reports broken down by calendar month (period = yyyymm).

Each is the one-shot report with the period added to its grouping key; the
per-period cut uses a window partitioned by period, so each month is
ranked independently and in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctuality.functions.labels import percent_share, weekday_name
from punctuality.functions.predicates import (
    flown,
    has_breakdown,
    on_time_arrival,
    on_time_duration,
    period,
)
from punctuality.operators.aggregates import airport_ends, cause_sums, causes_long
from punctuality.operators.dimensions import attach_name, one_name_per_code
from punctuality.operators.ranking import first_n_per_group


def _flown_with_period(flights: DataFrame) -> DataFrame:
    return flights.where(flown()).withColumn("period", period())


def airport_monthly_traffic(flights: DataFrame) -> DataFrame:
    """Per (period, airport): flights through it, split into departures
    and arrivals."""
    ends = airport_ends(_flown_with_period(flights), "period")
    return ends.groupBy("period", "airport").agg(
        F.count("*").cast("bigint").alias("flights"),
        F.count_if(F.col("end") == "departure").cast("bigint").alias("departures"),
        F.count_if(F.col("end") == "arrival").cast("bigint").alias("arrivals"),
    )


def monthly_top_airports(
    flights: DataFrame, airports: DataFrame, n: int = 10, ascending: bool = False, lang: str = "en"
) -> DataFrame:
    counts = (
        airport_ends(_flown_with_period(flights), "period")
        .groupBy("period", "airport")
        .agg(F.count("*").cast("bigint").alias("flights"))
    )
    top = first_n_per_group(counts, "period", "flights", "airport", n, ascending)
    named = attach_name(top, one_name_per_code(airports), "airport", "airport_name", lang)
    return named.select("period", "position", "airport", "airport_name", "flights").orderBy(
        "period", "position"
    )


def monthly_top_on_time_airlines(
    flights: DataFrame, airlines: DataFrame, n: int = 10, ascending: bool = False, lang: str = "en"
) -> DataFrame:
    counts = (
        _flown_with_period(flights)
        .where(on_time_duration())
        .groupBy("period", "airline")
        .agg(F.count("*").cast("bigint").alias("flights"))
    )
    top = first_n_per_group(counts, "period", "flights", "airline", n, ascending)
    named = attach_name(top, one_name_per_code(airlines), "airline", "airline_name", lang)
    return named.select("period", "position", "airline", "airline_name", "flights").orderBy(
        "period", "position"
    )


def monthly_delay_cause_shares(flights: DataFrame) -> DataFrame:
    """Five rows per month with breakdowns: flights delayed by the cause,
    its minutes and its share of the month's cause minutes."""
    breakdowns = _flown_with_period(flights).where(has_breakdown())
    long = causes_long(cause_sums(breakdowns, "period"), "period")
    total = F.sum("minutes").over(Window.partitionBy("period"))
    return long.select(
        "period",
        "cause",
        "flights",
        "minutes",
        percent_share(F.col("minutes"), total).alias("share"),
    )


def monthly_weekday_on_time_arrivals(flights: DataFrame, lang: str = "en") -> DataFrame:
    return (
        _flown_with_period(flights)
        .where(on_time_arrival())
        .groupBy("period", "day_of_week")
        .agg(F.count("*").cast("bigint").alias("flights"))
        .select(
            "period",
            F.col("day_of_week").cast("int").alias("day_of_week"),
            weekday_name(F.col("day_of_week"), lang).alias("day_name"),
            "flights",
        )
    )
