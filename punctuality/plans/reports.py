"""The seven punctuality reports.

Each report is split into an additive *partial* step, which counts flight
rows per key, and a *finish* step, which ranks, cuts, names and formats.
A one-shot report runs both over the flight rows; an incremental refresh
runs the partial step over new months only, merges the counts into the
stored history and runs the same finish step over the merged counts.

All reports count flown flights (cancelled other than 1); repeated rows
count each time, and codes are compared exactly as stored.

* top_airports: airports by departures plus arrivals.
* top_on_time_airlines: carriers by flights no longer than scheduled.
* top_airlines_per_airport: per origin, carriers ranked by on-time
  departures, ties kept.
* top_destinations_per_airport: per origin, destinations ranked the same
  way.
* weekday_on_time_arrivals: weekdays by on-time arrivals.
* delay_cause_counts / delay_cause_shares: flights delayed by each cause
  and each cause's share of all cause minutes.

Every report takes n and ascending: ascending turns a top list into a
bottom list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.functions.labels import percent_share, weekday_name
from punctuality.functions.predicates import (
    flown,
    has_breakdown,
    on_time_arrival,
    on_time_departure,
    on_time_duration,
)
from punctuality.operators.aggregates import airport_flight_counts, cause_totals, count_by
from punctuality.operators.dimensions import attach_name, one_name_per_code
from punctuality.operators.ranking import global_top_n, rank_in_group, top_n_per_group
from punctuality.schema import CAUSES

@dataclass(frozen=True)
class ReportSettings:
    """How long a report is and which end it shows."""

    n: int = 10
    ascending: bool = False


# Display titles of the reports by language, for the descending and ascending
# order.
TITLES = {
    "en": {
        "top_airports": ("Top {n} most popular airports", "Top {n} least popular airports"),
        "top_on_time_airlines": ("Top {n} best on-time airlines", "Top {n} worst on-time airlines"),
        "top_airlines_per_airport": (
            "Top {n} largest carriers per airport",
            "Top {n} smallest carriers per airport",
        ),
        "top_destinations_per_airport": (
            "Top {n} largest destinations per airport",
            "Top {n} smallest destinations per airport",
        ),
        "weekday_on_time_arrivals": (
            "Weekdays by on-time arrivals, most first",
            "Weekdays by on-time arrivals, fewest first",
        ),
        "delay_cause_counts": ("Flights delayed by each cause",) * 2,
        "delay_cause_shares": ("Share of all delay minutes by cause",) * 2,
    },
    "ru": {
        "top_airports": ("Самые загруженные аэропорты: {n}", "Самые тихие аэропорты: {n}"),
        "top_on_time_airlines": (
            "Перевозчики с наибольшим числом рейсов в срок: {n}",
            "Перевозчики с наименьшим числом рейсов в срок: {n}",
        ),
        "top_airlines_per_airport": (
            "Главные перевозчики каждого аэропорта: {n}",
            "Наименее заметные перевозчики каждого аэропорта: {n}",
        ),
        "top_destinations_per_airport": (
            "Главные направления из каждого аэропорта: {n}",
            "Самые редкие направления из каждого аэропорта: {n}",
        ),
        "weekday_on_time_arrivals": (
            "Дни недели по прилётам без опоздания, от большего",
            "Дни недели по прилётам без опоздания, от меньшего",
        ),
        "delay_cause_counts": ("Рейсы, задержанные по каждой причине",) * 2,
        "delay_cause_shares": ("Доля каждой причины в минутах задержек",) * 2,
    },
}
REPORT_NAMES = list(TITLES["en"])


def report_title(report: str, n: int = 10, ascending: bool = False, lang: str = "en") -> str:
    return TITLES[lang][report][1 if ascending else 0].format(n=n)


def all_settings(
    settings: dict[str, ReportSettings] | None, n: int = 10, ascending: bool = False
) -> dict[str, ReportSettings]:
    """Settings of every report; those left out take n and ascending."""
    unknown = set(settings or ()) - set(REPORT_NAMES)
    if unknown:
        raise ValueError(f"no such report: {', '.join(sorted(unknown))}")
    return {name: ReportSettings(n, ascending) for name in REPORT_NAMES} | (settings or {})


# ---------------------------------------------------------------- partials


def flown_flights(flights: DataFrame) -> DataFrame:
    return flights.where(flown())


def airport_counts(flights: DataFrame) -> DataFrame:
    """(airport, flights) over flown rows: departures plus arrivals."""
    return airport_flight_counts(flown_flights(flights))


def airline_on_time_counts(flights: DataFrame) -> DataFrame:
    """(airline, flights): flown flights no longer than scheduled."""
    return count_by(flown_flights(flights).where(on_time_duration()), ["airline"], "flights")


def carrier_departures(flights: DataFrame) -> DataFrame:
    """(origin, airline, departures): flown flights that left on time."""
    return count_by(
        flown_flights(flights).where(on_time_departure()), ["origin", "airline"], "departures"
    )


def route_departures(flights: DataFrame) -> DataFrame:
    """(origin, dest, departures): flown flights that left on time."""
    return count_by(
        flown_flights(flights).where(on_time_departure()), ["origin", "dest"], "departures"
    )


def weekday_arrivals(flights: DataFrame) -> DataFrame:
    """(day_of_week, flights): flown flights that arrived on time."""
    return count_by(flown_flights(flights).where(on_time_arrival()), ["day_of_week"], "flights")


def breakdown_rows(flights: DataFrame) -> DataFrame:
    """Flown rows that carry delay minutes by cause."""
    return flown_flights(flights).where(has_breakdown())


def cause_state(flights: DataFrame) -> DataFrame:
    """(cause, flights, minutes, breakdowns), five rows, zeros when empty."""
    return cause_totals(breakdown_rows(flights))


# ---------------------------------------------------------------- finishes


def rank_airports(
    counts: DataFrame, airports: DataFrame, n: int = 10, ascending: bool = False, lang: str = "en"
) -> DataFrame:
    named = attach_name(counts, one_name_per_code(airports), "airport", "airport_name", lang)
    return global_top_n(named, "flights", "airport", n, ascending).select(
        "airport", "airport_name", F.col("flights").cast("bigint").alias("flights")
    )


def rank_airlines(
    counts: DataFrame, airlines: DataFrame, n: int = 10, ascending: bool = False, lang: str = "en"
) -> DataFrame:
    named = attach_name(counts, one_name_per_code(airlines), "airline", "airline_name", lang)
    return global_top_n(named, "flights", "airline", n, ascending).select(
        "airline", "airline_name", F.col("flights").cast("bigint").alias("flights")
    )


def rank_carriers(
    pairs: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    n: int = 10,
    ascending: bool = False,
    lang: str = "en",
) -> DataFrame:
    """pairs: (origin, airline, departures)."""
    ranked = top_n_per_group(pairs, "origin", "departures", n, ascending)
    named = attach_name(ranked, one_name_per_code(airports), "origin", "origin_name", lang)
    named = attach_name(named, one_name_per_code(airlines), "airline", "airline_name", lang)
    return named.select(
        "origin",
        "origin_name",
        "airline",
        "airline_name",
        "rank",
        F.col("departures").cast("bigint").alias("departures"),
    ).orderBy("origin", "rank", "airline")


def rank_routes(
    pairs: DataFrame, airports: DataFrame, n: int = 10, ascending: bool = False, lang: str = "en"
) -> DataFrame:
    """pairs: (origin, dest, departures)."""
    ranked = top_n_per_group(pairs, "origin", "departures", n, ascending)
    names = one_name_per_code(airports)
    named = attach_name(ranked, names, "origin", "origin_name", lang)
    named = attach_name(named, names, "dest", "dest_name", lang)
    return named.select(
        "origin",
        "origin_name",
        "dest",
        "dest_name",
        "rank",
        F.col("departures").cast("bigint").alias("departures"),
    ).orderBy("origin", "rank", "dest")


def order_weekdays(counts: DataFrame, ascending: bool = False, lang: str = "en") -> DataFrame:
    """counts: (day_of_week, flights); all weekdays, named and ordered."""
    order = F.col("flights").asc() if ascending else F.col("flights").desc()
    return counts.select(
        F.col("day_of_week").cast("int").alias("day_of_week"),
        weekday_name(F.col("day_of_week"), lang).alias("day_name"),
        F.col("flights").cast("bigint").alias("flights"),
    ).orderBy(order, F.col("day_of_week").asc())


def cause_counts_report(state: DataFrame) -> DataFrame:
    """state: (cause, flights, ...) five rows -> (cause, flights)."""
    return state.select("cause", F.col("flights").cast("bigint").alias("flights"))


def cause_shares_report(state: DataFrame) -> DataFrame:
    """state: (cause, minutes, ...) five rows -> (cause, minutes, share).

    The total is a window over the five rows, so it stays one small task.
    """
    total = F.sum("minutes").over(_all_rows())
    return state.select(
        "cause",
        F.col("minutes").cast("bigint").alias("minutes"),
        percent_share(F.col("minutes"), total).alias("share"),
    )


def _all_rows():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(0))


def cause_wide_report(state: DataFrame) -> DataFrame:
    """Two rows, 'flights' and 'share', one text column per cause."""
    shares = cause_shares_report(state)
    long = shares.join(state.select("cause", "flights"), "cause").select(
        "cause", F.col("flights").cast("string").alias("flights"), F.col("share")
    )
    stacked = long.select(
        "cause",
        F.explode(
            F.array(
                F.struct(F.lit("flights").alias("metric"), F.col("flights").alias("value")),
                F.struct(F.lit("share").alias("metric"), F.col("share").alias("value")),
            )
        ).alias("__m"),
    ).select("cause", "__m.metric", "__m.value")
    return (
        stacked.groupBy("metric")
        .pivot("cause", CAUSES)
        .agg(F.first("value"))
        .select("metric", *CAUSES)
        .orderBy(F.col("metric").asc())
    )


# ---------------------------------------------------------------- reports


def top_airports(
    flights: DataFrame, airports: DataFrame, n: int = 10, ascending: bool = False, lang: str = "en"
) -> DataFrame:
    return rank_airports(airport_counts(flights), airports, n, ascending, lang)


def top_on_time_airlines(
    flights: DataFrame, airlines: DataFrame, n: int = 10, ascending: bool = False, lang: str = "en"
) -> DataFrame:
    return rank_airlines(airline_on_time_counts(flights), airlines, n, ascending, lang)


def top_airlines_per_airport(
    flights: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    n: int = 10,
    ascending: bool = False,
    lang: str = "en",
) -> DataFrame:
    return rank_carriers(carrier_departures(flights), airports, airlines, n, ascending, lang)


def top_destinations_per_airport(
    flights: DataFrame, airports: DataFrame, n: int = 10, ascending: bool = False, lang: str = "en"
) -> DataFrame:
    return rank_routes(route_departures(flights), airports, n, ascending, lang)


def weekday_on_time_arrivals(
    flights: DataFrame, ascending: bool = False, lang: str = "en"
) -> DataFrame:
    return order_weekdays(weekday_arrivals(flights), ascending, lang)


def delay_cause_counts(flights: DataFrame) -> DataFrame:
    return cause_counts_report(cause_state(flights))


def delay_cause_shares(flights: DataFrame) -> DataFrame:
    return cause_shares_report(cause_state(flights))


def delay_cause_wide_report(flights: DataFrame) -> DataFrame:
    return cause_wide_report(cause_state(flights))


def full_ranking(pairs: DataFrame, partner: str, count_col: str, total_name: str) -> DataFrame:
    """Every (origin, partner) pair ranked within its origin, no cut, with
    the number of partners ranked at that origin."""
    from pyspark.sql import Window

    ranked = rank_in_group(pairs, "origin", count_col)
    partners = F.count("*").over(Window.partitionBy("origin")).cast("bigint")
    return ranked.select(
        "origin",
        partner,
        F.col(count_col).cast("bigint").alias(count_col),
        "rank",
        partners.alias(total_name),
    )


def carrier_departure_ranks(flights: DataFrame) -> DataFrame:
    return full_ranking(carrier_departures(flights), "airline", "departures", "carriers")


def destination_departure_ranks(flights: DataFrame) -> DataFrame:
    return full_ranking(route_departures(flights), "dest", "departures", "destinations")
