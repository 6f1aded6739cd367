"""Counting operators shared by the reports and the stored history.

Every aggregate here is additive (counts and sums), so Spark computes it
with a partial aggregate inside each task before the shuffle: a hot airport
or carrier sends one partial row per task, not its flights.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.schema import CAUSES


def airport_ends(df: DataFrame, *keep: str) -> DataFrame:
    """One row per end of each flight: (airport, end) for origin and dest.

    A flight whose origin equals its dest still gives two rows.
    """
    ends = F.explode(
        F.array(
            F.struct(F.col("origin").alias("airport"), F.lit("departure").alias("end")),
            F.struct(F.col("dest").alias("airport"), F.lit("arrival").alias("end")),
        )
    ).alias("__end")
    return df.select(*keep, ends).select(*keep, "__end.airport", "__end.end")


def airport_flight_counts(flights: DataFrame) -> DataFrame:
    """(airport, flights): departures plus arrivals per exact code."""
    return airport_ends(flights).groupBy("airport").agg(F.count("*").alias("flights"))


def count_by(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows per key combination, as a bigint column called name."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def merge_counts(parts: list[DataFrame], keys: list[str], values: list[str]) -> DataFrame:
    """Add partial counts by key; a key may occur in only some parts."""
    union = reduce(lambda a, b: a.unionByName(b), parts)
    return union.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])


def _cause_value(cause: str) -> Column:
    return F.coalesce(F.col(cause), F.lit(0))


def cause_sums(breakdowns: DataFrame, *keys: str) -> DataFrame:
    """Wide per-cause aggregates over rows that carry a breakdown.

    For each cause c: c_flights counts rows with c > 0, c_minutes sums c
    (NULL as 0, negatives included). breakdowns counts the rows.
    """
    aggs = [F.count("*").alias("breakdowns")]
    for c in CAUSES:
        aggs.append(F.count_if(F.col(c) > 0).alias(f"{c}_flights"))
        aggs.append(F.sum(_cause_value(c)).alias(f"{c}_minutes"))
    grouped = breakdowns.groupBy(*keys) if keys else breakdowns
    return grouped.agg(*aggs)


def causes_long(wide: DataFrame, *keys: str) -> DataFrame:
    """Turn cause_sums output into one row per cause:
    (*keys, cause, flights, minutes, breakdowns), zeros where empty."""
    per_cause = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("cause"),
                    F.coalesce(F.col(f"{c}_flights"), F.lit(0)).cast("bigint").alias("flights"),
                    F.coalesce(F.col(f"{c}_minutes"), F.lit(0)).cast("bigint").alias("minutes"),
                )
                for c in CAUSES
            ]
        )
    ).alias("__c")
    return wide.select(
        *keys, per_cause, F.coalesce(F.col("breakdowns"), F.lit(0)).cast("bigint").alias("breakdowns")
    ).select(*keys, "__c.cause", "__c.flights", "__c.minutes", "breakdowns")


def cause_totals(breakdowns: DataFrame) -> DataFrame:
    """Five rows (cause, flights, minutes, breakdowns) over all breakdowns."""
    return causes_long(cause_sums(breakdowns))


def period_range(df: DataFrame, period_col: str = "period") -> DataFrame:
    """One row: first and last period and the number of distinct periods."""
    return df.agg(
        F.min(period_col).cast("int").alias("first_period"),
        F.max(period_col).cast("int").alias("last_period"),
        F.count_distinct(period_col).cast("bigint").alias("periods"),
    )
