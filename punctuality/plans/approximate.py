"""Approximate airport and carrier statistics for very large inputs.

Each answer comes with a stated error bound and uses memory that does not
grow with the number of flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.functions.predicates import flown
from punctuality.operators.aggregates import airport_ends
from punctuality.operators.sketches import approx_distinct, approx_quantiles, frequent_items

# Busy airports: report every airport with at least REPORT_SHARE of all
# flight ends, none with less than half of it, each count within
# ERROR_SHARE of all flight ends.
REPORT_SHARE = 0.01
ERROR_SHARE = 0.001


def approx_top_airports(
    flights: DataFrame, report_share: float = REPORT_SHARE, error_share: float = ERROR_SHARE
) -> DataFrame:
    """Airports carrying at least report_share of flown departures plus
    arrivals, with estimated counts, from one bounded-memory pass.

    At most 1 / report_share airports reach the share; twice as many are
    asked for. With 10 / error_share counters an estimate is off by less than
    error_share of all flight ends. The cut at three quarters of report_share
    therefore keeps every airport at or above it and drops those below half.
    """
    ends = airport_ends(flights.where(flown()))
    top = frequent_items("airport", int(2 / report_share), int(10 / error_share))
    found = ends.agg(top.alias("top"), F.count("airport").alias("total"))
    return (
        found.select("total", F.explode("top").alias("t"))
        .where(F.col("t.count") >= 0.75 * report_share * F.col("total"))
        .select(F.col("t.item").alias("airport"), F.col("t.count").alias("flights"))
    )


def approx_destinations_per_airport(flights: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per origin: exact flown flights and the estimated number of distinct
    destinations (HyperLogLog++, relative standard error relative_error)."""
    return flights.where(flown()).groupBy("origin").agg(
        F.count("*").cast("bigint").alias("flights"),
        approx_distinct("dest", relative_error).alias("destinations"),
    )


def approx_arrival_delay_quantiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per carrier: flown flights with an arrival and the 50th, 90th and
    99th percentile of their arrival delay (rank error 1 / accuracy)."""
    with_arrival = flights.where(flown() & F.col("arrival_delay").isNotNull())
    q = approx_quantiles("arrival_delay", [0.5, 0.9, 0.99], accuracy)
    return (
        with_arrival.groupBy("airline")
        .agg(F.count("*").cast("bigint").alias("flights"), q.alias("__q"))
        .select(
            "airline",
            "flights",
            F.col("__q")[0].cast("int").alias("p50"),
            F.col("__q")[1].cast("int").alias("p90"),
            F.col("__q")[2].cast("int").alias("p99"),
        )
    )
