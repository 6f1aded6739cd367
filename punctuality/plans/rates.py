"""Punctuality as rates and per-carrier cause breakdowns.

The main reports rank by counts, which favours large airports and
carriers. These views put the counts next to the flights they come from:
each airport's share of departures that left on time, and each carrier's
delay minutes split by cause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctuality.functions.labels import percent_share
from punctuality.functions.predicates import (
    flown,
    has_breakdown,
    on_time_departure,
    on_time_duration,
    period,
)
from punctuality.operators.aggregates import cause_sums, causes_long
from punctuality.operators.dimensions import attach_name, one_name_per_code


def airport_on_time_departure_rates(
    flights: DataFrame, airports: DataFrame, lang: str = "en"
) -> DataFrame:
    """Per origin airport: flown flights with a known departure delay, those
    that left on time or early, and that share as text ('87.50%'). Ordered
    by the share, highest first, then by code."""
    counts = (
        flights.where(flown() & F.col("departure_delay").isNotNull())
        .groupBy("origin")
        .agg(
            F.count("*").cast("bigint").alias("flights"),
            F.count_if(on_time_departure()).cast("bigint").alias("on_time_departures"),
        )
    )
    named = attach_name(counts, one_name_per_code(airports), "origin", "origin_name", lang)
    # Exact ordering by on_time / flights without floating point: compare
    # the fractions as decimals with enough digits.
    ratio = (F.col("on_time_departures").cast("decimal(38,18)") / F.col("flights")).alias("__r")
    return named.select(
        "origin",
        "origin_name",
        "flights",
        "on_time_departures",
        percent_share(F.col("on_time_departures"), F.col("flights")).alias("on_time_share"),
        ratio,
    ).orderBy(F.col("__r").desc(), F.col("origin").asc()).drop("__r")


def carrier_delay_causes(flights: DataFrame, airlines: DataFrame, lang: str = "en") -> DataFrame:
    """Per carrier and cause over flown flights with a breakdown: flights
    delayed by the cause, its minutes and its share of the carrier's cause
    minutes. Five rows per carrier that has breakdowns."""
    breakdowns = flights.where(flown() & has_breakdown())
    long = causes_long(cause_sums(breakdowns, "airline"), "airline")
    total = F.sum("minutes").over(Window.partitionBy("airline"))
    shares = long.select(
        "airline",
        "cause",
        "flights",
        "minutes",
        percent_share(F.col("minutes"), total).alias("share"),
    )
    named = attach_name(shares, one_name_per_code(airlines), "airline", "airline_name", lang)
    return named.select("airline", "airline_name", "cause", "flights", "minutes", "share")


def route_on_time_departure_rates(flights: DataFrame) -> DataFrame:
    """Per route, in its direction: flown flights with a known departure delay,
    those that left on time or early, and their share from 0 to 1."""
    known = flights.where(flown() & F.col("departure_delay").isNotNull())
    counts = known.groupBy("origin", "dest").agg(
        F.count("*").alias("flights"), F.count_if(on_time_departure()).alias("on_time_departures")
    )
    return counts.withColumn("on_time_share", F.col("on_time_departures") / F.col("flights"))


def carrier_monthly_on_time_rates(flights: DataFrame) -> DataFrame:
    """Per carrier and flight month: flown flights with both durations known,
    those that took no longer than scheduled, and their share from 0 to 1."""
    known = flights.where(
        flown() & F.col("elapsed_time").isNotNull() & F.col("scheduled_time").isNotNull()
    )
    counts = known.groupBy("airline", period().cast("int").alias("period")).agg(
        F.count("*").alias("flights"), F.count_if(on_time_duration()).alias("on_time_flights")
    )
    return counts.withColumn("on_time_share", F.col("on_time_flights") / F.col("flights"))


def adjusted_carrier_punctuality(flights: DataFrame) -> DataFrame:
    """Carriers' on-time departures against those expected from where and when
    they fly: (airline, flights, on_time_departures, expected_departures,
    ratio) over flown flights with a known departure delay.

    A flight is expected to leave on time as often as all carriers' flights
    from the same airport in the same month. A ratio above 1 means more punctual
    than usual there; it is NULL if nothing was expected. Flights are counted per
    airport, month and carrier first, so no group of them meets in one task."""
    known = flights.where(flown() & F.col("departure_delay").isNotNull())
    place = ["origin", "year", "month"]
    counts = known.groupBy(*place, "airline").agg(
        F.count("*").alias("flights"), F.count_if(on_time_departure()).alias("on_time")
    )
    there = Window.partitionBy(*place)
    usual = F.sum("on_time").over(there) / F.sum("flights").over(there)
    expected = counts.withColumn("expected", F.col("flights") * usual)
    carriers = expected.groupBy("airline").agg(
        F.sum("flights").alias("flights"),
        F.sum("on_time").alias("on_time_departures"),
        F.sum("expected").alias("expected_departures"),
    )
    ratio = F.col("on_time_departures") / F.nullif(F.col("expected_departures"), F.lit(0.0))
    return carriers.withColumn("ratio", ratio)


def carrier_schedule_padding(flights: DataFrame) -> DataFrame:
    """How far carriers' on-time record rests on long timetables: (airline,
    flights, on_time_flights, usual_time_flights, mean_padding) over flown
    flights with both durations.

    A route's usual time is the median duration of all carriers' flights on it,
    in its direction. usual_time_flights took no longer than that, and
    mean_padding is by how many minutes timetables exceed it. Flights are reduced
    to counts per route, carrier and pair of durations before the exchange."""
    known = flights.where(
        flown() & F.col("elapsed_time").isNotNull() & F.col("scheduled_time").isNotNull()
    )
    counts = known.groupBy("origin", "dest", "airline", "elapsed_time", "scheduled_time").agg(
        F.count("*").alias("n")
    )
    usual = counts.groupBy("origin", "dest").agg(F.expr("percentile(elapsed_time, 0.5, n)").alias("usual"))
    n = F.col("n")
    return (
        counts.join(usual, ["origin", "dest"])
        .groupBy("airline")
        .agg(
            F.sum("n").alias("flights"),
            F.sum(F.when(on_time_duration(), n).otherwise(0)).alias("on_time_flights"),
            F.sum(F.when(F.col("elapsed_time") <= F.col("usual"), n).otherwise(0)).alias("usual_time_flights"),
            (F.sum((F.col("scheduled_time") - F.col("usual")) * n) / F.sum("n")).alias("mean_padding"),
        )
    )
