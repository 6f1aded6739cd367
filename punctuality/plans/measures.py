"""Stored history in one long form, for comparing two versions of it.

A row is (measure, code, second_code, value). The measures and their codes:
airports by airport, airlines by carrier, weekdays by number, carriers and
destinations by origin and partner, cause_flights and cause_minutes by cause.
second_code is null but for the pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.functions.predicates import flown, period_at_or_before
from punctuality.plans.incremental import flight_summary, partials_from_summary
from punctuality.session import shared_folder

KEYS = ["measure", "code", "second_code"]
#: Measure -> state table, its code columns and its value.
MEASURES = {
    "airports": ("airport_counts", ["airport"], "flights"),
    "airlines": ("airline_counts", ["airline"], "flights"),
    "weekdays": ("weekday_counts", ["day_of_week"], "flights"),
    "carriers": ("carrier_pairs", ["airport", "airline"], "departures"),
    "destinations": ("route_pairs", ["origin", "dest"], "departures"),
    "cause_flights": ("cause_totals", ["cause"], "flights"),
    "cause_minutes": ("cause_totals", ["cause"], "minutes"),
}


def measures(state: dict[str, DataFrame]) -> DataFrame:
    """State tables (schema.STATE_DDL) as rows of measures."""
    parts = []
    for measure, (table, codes, value) in MEASURES.items():
        second = F.col(codes[1]) if len(codes) > 1 else F.lit(None).cast("string")
        parts.append(
            state[table].select(
                F.lit(measure).alias("measure"),
                F.col(codes[0]).cast("string").alias("code"),
                second.alias("second_code"),
                F.col(value).cast("bigint").alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def side_by_side(**versions: dict[str, DataFrame]) -> DataFrame:
    """Measures of several states with a column for each, named like it. A key
    that only some of them have is 0 in the others."""
    parts = [
        measures(state).select(
            *KEYS, *[(F.col("value") if name == own else F.lit(0)).cast("bigint").alias(name) for name in versions]
        )
        for own, state in versions.items()
    ]
    united = reduce(DataFrame.unionByName, parts)
    return united.groupBy(*KEYS).agg(*[F.sum(name).alias(name) for name in versions])


def counted_state(flown_rows: DataFrame) -> dict[str, DataFrame]:
    """The state of flown rows, all tables from one pass over them: the rows are
    reduced to the refresh's per-route summary, which is checkpointed."""
    shared_folder(flown_rows.sparkSession)  # a local session gets its folder here
    return partials_from_summary(flight_summary(flown_rows).checkpoint())


def reconcile_history(stored: dict[str, DataFrame], flights: DataFrame, mark: int) -> DataFrame:
    """Stored history against a recount of the flown flights of months up to
    the mark: (measure, code, second_code, stored, recounted, difference) for
    every key of either side. A positive difference points to flights counted
    twice, a negative one to lost or late flights."""
    recounted = counted_state(flights.where(flown() & period_at_or_before(mark)))
    return side_by_side(stored=stored, recounted=recounted).withColumn(
        "difference", F.col("stored") - F.col("recounted")
    )
