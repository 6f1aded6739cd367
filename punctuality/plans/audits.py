"""Data-quality audits over flights, dictionaries and stored history.

These tell users what the reports leave out or count twice: codes no
dictionary lists, dictionary codes with several names, rows delivered more
than once, fields a report needs but a row lacks, and history rows that a
refresh should not merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.functions.predicates import (
    flown,
    has_breakdown,
    period,
)
from punctuality.operators.dimensions import attach_name, duplicate_codes, one_name_per_code
from punctuality.operators.spreading import in_bounded_parts
from punctuality.schema import CAUSES, FLIGHT_COLUMN_NAMES, FLIGHT_FIELD_NAMES


def dictionary_duplicate_codes(airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Codes listed with two or more distinct names, and the name used."""
    return duplicate_codes(airports, "airports").unionByName(duplicate_codes(airlines, "airlines"))


def named_flights(
    flights: DataFrame, airports: DataFrame, airlines: DataFrame, lang: str = "en"
) -> DataFrame:
    """Every flown flight with origin, dest and carrier names attached."""
    airport_names = one_name_per_code(airports)
    named = attach_name(flights.where(flown()), airport_names, "origin", "origin_name", lang)
    named = attach_name(named, airport_names, "dest", "dest_name", lang)
    named = attach_name(named, one_name_per_code(airlines), "airline", "airline_name", lang)
    order = []
    for column in FLIGHT_COLUMN_NAMES:
        order.append(column)
        if column in ("airline", "origin", "dest"):
            order.append(f"{column}_name")
    return named.select(*order)


def unknown_codes(flights: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per (role, code) absent from its dictionary: uses and month range.

    One pass over the flights: each flown row yields its carrier and both
    airport ends as (role, code) uses. They are counted first, so that only
    one row per code meets the dictionaries."""
    uses = flights.where(flown()).select(
        period().alias("period"),
        F.explode(
            F.array(
                F.struct(F.lit("airline").alias("role"), F.col("airline").alias("code")),
                F.struct(F.lit("airport").alias("role"), F.col("origin").alias("code")),
                F.struct(F.lit("airport").alias("role"), F.col("dest").alias("code")),
            )
        ).alias("__use"),
    ).select("period", "__use.role", "__use.code")
    listed = (
        airports.select(F.lit("airport").alias("__role"), F.col("code").alias("__code"))
        .unionByName(airlines.select(F.lit("airline").alias("__role"), F.col("code").alias("__code")))
        .distinct()
    )
    counted = uses.groupBy("role", "code").agg(
        F.count("*").cast("bigint").alias("occurrences"),
        F.min("period").cast("int").alias("first_period"),
        F.max("period").cast("int").alias("last_period"),
    )
    return counted.join(
        listed, (F.col("role") == F.col("__role")) & (F.col("code") == F.col("__code")), "left_anti"
    )


# Fields each report needs; a flown row lacking any of them is left out.
REPORT_NEEDS = {
    "top_on_time_airlines": ["elapsed_time", "scheduled_time"],
    "departures_per_airport": ["departure_delay"],
    "weekday_on_time_arrivals": ["arrival_delay"],
}


def report_exclusions(flights: DataFrame) -> DataFrame:
    """Per report: flown rows, rows it leaves out for missing fields, and
    rows it can use. One pass over the flights."""

    def lacking(fields: list[str]) -> Column:
        return reduce(lambda a, b: a | b, [F.col(f).isNull() for f in fields])

    aggs = [F.count("*").alias("flown_rows")]
    for report, fields in REPORT_NEEDS.items():
        aggs.append(F.count_if(lacking(fields)).alias(report))
    aggs.append(F.count_if(~has_breakdown()).alias("delay_causes"))
    wide = flights.where(flown()).agg(*aggs)
    reports = list(REPORT_NEEDS) + ["delay_causes"]
    long = wide.select(
        F.col("flown_rows").cast("bigint").alias("flown_rows"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r).alias("report"), F.col(r).cast("bigint").alias("excluded"))
                    for r in reports
                ]
            )
        ).alias("__r"),
    )
    return long.select(
        F.col("__r.report").alias("report"),
        "flown_rows",
        F.col("__r.excluded").alias("excluded_rows"),
        (F.col("flown_rows") - F.col("__r.excluded")).alias("usable_rows"),
    )


def archive_delivery_summary(flights: DataFrame) -> DataFrame:
    """Per archive: rows, flown rows, month range and rows older than the
    archive's latest month."""
    with_period = flights.withColumn("period", period())
    per_period = with_period.groupBy("archive", "period").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count("*").alias("rows"),
        F.count_if(flown()).alias("flown_rows"),
    )
    # Months per archive are few, so the second step works on a handful of
    # rows per archive rather than on its flights.
    from pyspark.sql import Window

    last = F.max("period").over(Window.partitionBy("archive"))
    return (
        per_period.withColumn("__last", last)
        .groupBy("archive")
        .agg(
            F.max("loaded_at").alias("loaded_at"),
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("flown_rows").cast("bigint").alias("flown_rows"),
            F.min("period").cast("int").alias("first_period"),
            F.max("period").cast("int").alias("last_period"),
            F.sum(F.when(F.col("period") < F.col("__last"), F.col("rows")).otherwise(0))
            .cast("bigint")
            .alias("late_rows"),
        )
    )


def duplicate_flight_rows(flights: DataFrame) -> DataFrame:
    """Rows identical in all columns (NULL equal to NULL) that occur twice
    or more, with their number of copies."""
    return (
        in_bounded_parts(flights)
        .groupBy(*FLIGHT_COLUMN_NAMES)
        .agg(F.count("*").cast("bigint").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def redelivered_flights(flights: DataFrame) -> DataFrame:
    """Flights equal in every flight field that came in two or more
    archives. Rows are first reduced per (flight, archive), so a flight
    repeated many times inside one archive costs one row downstream."""
    per_archive = in_bounded_parts(flights).groupBy(*FLIGHT_FIELD_NAMES, "archive").agg(
        F.count("*").alias("__rows"),
        F.min("loaded_at").alias("__first"),
        F.max("loaded_at").alias("__last"),
    )
    return (
        per_archive.groupBy(*FLIGHT_FIELD_NAMES)
        .agg(
            F.count("*").cast("bigint").alias("archives"),
            F.sum("__rows").cast("bigint").alias("rows"),
            F.min("__first").alias("first_loaded_at"),
            F.max("__last").alias("last_loaded_at"),
        )
        .where(F.col("archives") >= 2)
    )


def monthly_flight_counts(flights: DataFrame) -> DataFrame:
    """Per month present: all rows, flown rows and cancelled rows."""
    return flights.groupBy("year", "month").agg(
        F.count("*").cast("bigint").alias("rows"),
        F.count_if(flown()).cast("bigint").alias("flown_rows"),
        F.count_if(~flown()).cast("bigint").alias("cancelled_rows"),
    ).select(
        period().alias("period"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "rows",
        "flown_rows",
        "cancelled_rows",
    )


def flight_period_range(flights: DataFrame) -> DataFrame:
    """First and last flown month and the number of distinct flown months.

    Months are reduced per task first, so the final single-row aggregate
    sees at most one row per month and task.
    """
    months = flights.where(flown()).select(period().alias("period")).distinct()
    return months.agg(
        F.min("period").cast("int").alias("first_period"),
        F.max("period").cast("int").alias("last_period"),
        F.count("*").cast("bigint").alias("periods"),
    )


def history_validation(
    airport_history: DataFrame,
    airline_history: DataFrame,
    weekday_history: DataFrame,
    carrier_history: DataFrame,
    route_history: DataFrame,
    cause_history: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
) -> DataFrame:
    """One row per (history_table, check) with the table's row count and
    the rows failing the check; every check is listed even when nothing
    fails."""
    airport_codes = airports.select(F.col("code").alias("__code")).distinct()
    airline_codes = airlines.select(F.col("code").alias("__code")).distinct()

    def known(df: DataFrame, column: str, codes: DataFrame, flag: str) -> DataFrame:
        listed = codes.select(F.col("__code").alias(f"__{flag}"), F.lit(True).alias(flag))
        return df.join(listed, F.col(column) == F.col(f"__{flag}"), "left").drop(f"__{flag}")

    def key_repeats(df: DataFrame, key: str) -> DataFrame:
        counts = df.groupBy(key).agg(F.count("*").alias("__n"))
        return df.join(counts, key, "left")

    def checks(table: str, df: DataFrame, named: dict[str, Column]) -> DataFrame:
        aggs = [F.count("*").cast("bigint").alias("rows")]
        aggs += [F.count_if(cond).cast("bigint").alias(name) for name, cond in named.items()]
        wide = df.agg(*aggs)
        return wide.select(
            F.lit(table).alias("history_table"),
            "rows",
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(n).alias("check"), F.col(n).alias("failing_rows"))
                        for n in named
                    ]
                )
            ).alias("__c"),
        ).select("history_table", "__c.check", "rows", "__c.failing_rows")

    airport_h = known(key_repeats(airport_history, "airport"), "airport", airport_codes, "__a")
    airline_h = known(key_repeats(airline_history, "airline"), "airline", airline_codes, "__a")
    weekday_h = key_repeats(weekday_history, "day_of_week")
    carrier_h = known(
        known(carrier_history, "airport", airport_codes, "__a"), "airline", airline_codes, "__b"
    )
    route_h = known(known(route_history, "origin", airport_codes, "__a"), "dest", airport_codes, "__b")

    parts = [
        checks(
            "airport_history",
            airport_h,
            {
                "negative": F.col("flights") < 0,
                "duplicate_key": F.col("__n") > 1,
                "unknown_code": F.col("__a").isNull(),
            },
        ),
        checks(
            "airline_history",
            airline_h,
            {
                "negative": F.col("flights") < 0,
                "duplicate_key": F.col("__n") > 1,
                "unknown_code": F.col("__a").isNull(),
            },
        ),
        checks(
            "weekday_history",
            weekday_h,
            {
                "negative": F.col("flights") < 0,
                "duplicate_key": F.col("__n") > 1,
                "bad_weekday": ~F.coalesce(
                    F.col("day_of_week").isin("1", "2", "3", "4", "5", "6", "7"), F.lit(False)
                ),
            },
        ),
        checks(
            "carrier_history",
            carrier_h,
            {"unknown_code": F.col("__a").isNull() | F.col("__b").isNull()},
        ),
        checks(
            "route_history",
            route_h,
            {"unknown_code": F.col("__a").isNull() | F.col("__b").isNull()},
        ),
        checks(
            "cause_history",
            cause_history,
            {
                "negative": reduce(lambda a, b: a | b, [F.col(c) < 0 for c in CAUSES]),
                "all_zero": reduce(lambda a, b: a & b, [F.col(c) == 0 for c in CAUSES]),
            },
        ),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
