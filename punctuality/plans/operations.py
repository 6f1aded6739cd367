"""Views for planning refreshes and running airports: how complete each month
is, when an airport was disrupted, and how much the network depends on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctuality.functions.predicates import flight_date, flown, period
from punctuality.schema import CAUSES
from punctuality.session import shared_folder


def month_completeness_forecast(flights: DataFrame) -> DataFrame:
    """How many flown flights each month will have once all have arrived:
    (period, arrived_flights, expected_flights, completeness).

    Months grow with age alike: growth from one month of age to the next is
    measured over all months that are old enough, and a month's arrived flights
    are multiplied by the growth of every age still ahead of it. Everything
    after the first count works on a row per month and age."""
    month = F.col("year") * 12 + F.col("month")
    arrived = F.year("loaded_at") * 12 + F.month("loaded_at")
    counts = (
        flights.where(flown())
        .groupBy(period().alias("period"), month.alias("month"), arrived.alias("arrived"))
        .agg(F.count("*").alias("n"))
    )
    everything = Window.partitionBy(F.lit(0))
    aged = counts.select(
        "period",
        "n",
        F.greatest(F.col("arrived") - F.col("month"), F.lit(0)).alias("lag"),
        F.greatest(F.max("arrived").over(everything) - F.col("month"), F.lit(0)).alias("age"),
    )
    per_month = aged.groupBy("period", "age").agg(
        F.sum("n").alias("arrived_flights"), F.collect_list(F.struct("lag", "n")).alias("lags")
    )

    def within(k: Column) -> Column:
        return F.aggregate("lags", F.lit(0).cast("bigint"), lambda total, x: total + F.when(x["lag"] <= k, x["n"]).otherwise(0))

    ages = per_month.where("age > 0").select("lags", F.explode(F.sequence(F.lit(0), F.col("age") - 1)).alias("k"))
    growth = ages.groupBy("k").agg(F.sum(within(F.col("k"))).alias("now"), F.sum(within(F.col("k") + 1)).alias("later"))
    # Growth still ahead at age k: the product over k and all later ages.
    by = F.when(F.col("now") > 0, F.col("later") / F.col("now")).otherwise(1.0)
    onward = Window.partitionBy(F.lit(0)).orderBy(F.desc("k"))
    ahead = growth.select(F.col("k").alias("age"), F.exp(F.sum(F.ln(by)).over(onward)).alias("ahead"))
    expected = F.col("arrived_flights") * F.coalesce("ahead", F.lit(1.0))
    return (
        per_month.join(ahead, "age", "left")
        .select("period", "arrived_flights", expected.alias("expected_flights"))
        .withColumn("completeness", F.col("arrived_flights") / F.col("expected_flights"))
    )


def airport_disruptions(flights: DataFrame) -> DataFrame:
    """Unbroken runs of days on which more than half of an airport's planned
    departures were cancelled or left late: (origin, first_day, last_day, days,
    planned, cancelled, late, main_cause).

    main_cause is the delay cause with most minutes over the run, ties to the
    alphabetically first; NULL without minutes. Flights are counted per airport
    and day before anything else, so windows hold a row a day."""
    cancelled = F.col("cancelled").eqNullSafe(1)
    minutes = [F.sum(F.when(~cancelled, F.coalesce(F.col(c), F.lit(0))).otherwise(0)).alias(c) for c in CAUSES]
    daily = (
        flights.withColumn("date", flight_date())
        .where(F.col("date").isNotNull())
        .groupBy("origin", "date")
        .agg(
            F.count("*").alias("planned"),
            F.count_if(cancelled).alias("cancelled"),
            F.count_if(~cancelled & (F.col("departure_delay") > 0)).alias("late"),
            *minutes,
        )
    )
    disrupted = daily.where((F.col("cancelled") + F.col("late")) * 2 > F.col("planned"))
    # Dates less their place in the row of disrupted days stay the same in a run.
    place = F.row_number().over(Window.partitionBy("origin").orderBy("date"))
    runs = disrupted.withColumn("run", F.date_sub("date", place))
    found = runs.groupBy("origin", "run").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count("*").alias("days"),
        *[F.sum(c).alias(c) for c in ("planned", "cancelled", "late", *CAUSES)],
    )
    # The smallest of (-minutes, name) has the most minutes and the first name.
    top = F.array_min(F.array(*[F.struct((-F.col(c)).alias("less"), F.lit(c).alias("cause")) for c in CAUSES]))
    return found.select(
        "origin", "first_day", "last_day", "days", "planned", "cancelled", "late",
        F.when(top["less"] < 0, top["cause"]).alias("main_cause"),
    )


def airport_network_importance(
    flights: DataFrame, follow: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """How much the flown network depends on each airport: (airport,
    departures, arrivals, importance).

    importance is where a traveller is in the long run who takes any flown
    departure of the airport with probability follow, and otherwise, or where
    nothing departs, goes to any airport. It is worked out in rounds over the
    routes, counted once; each round is checkpointed and the last one changes
    all shares together by less than tolerance."""
    shared_folder(flights.sparkSession)  # a local session gets its folder here
    routes = flights.where(flown()).groupBy("origin", "dest").agg(F.count("*").alias("n")).checkpoint()
    ends = routes.select(F.col("origin").alias("airport"), F.col("n").alias("departures"), F.lit(0).alias("arrivals"))
    ends = ends.union(routes.select("dest", F.lit(0), "n"))
    airports = ends.groupBy("airport").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    airports = airports.checkpoint()
    size, leaving = airports.agg(F.count("*"), F.count_if(F.col("departures") > 0)).first()
    if not size:
        return airports.withColumn("importance", F.lit(0.0))
    taken = (
        routes.join(airports, routes["origin"] == airports["airport"])
        .select("origin", "dest", (F.col("n") / F.col("departures")).alias("odds"))
        .checkpoint()
    )
    ranked, change = airports.withColumn("importance", F.lit(1.0 / size)), 1.0
    # The share of travellers at airports with departures. All shares add up to
    # 1, so those whom no flight carries are the rest.
    carried = leaving / size
    while change >= tolerance:
        flown_in = (
            taken.join(ranked.select(F.col("airport").alias("origin"), "importance"), "origin")
            .groupBy(F.col("dest").alias("airport"))
            .agg(F.sum(F.col("odds") * F.col("importance")).alias("flown_in"))
        )
        share = F.coalesce("flown_in", F.lit(0.0)) * follow + (1 - follow * carried) / size
        moved = ranked.join(flown_in, "airport", "left").withColumn("next", share).checkpoint()
        at_departures = F.sum(F.when(F.col("departures") > 0, F.col("next")).otherwise(0.0))
        change, carried = moved.agg(
            F.sum(F.abs(F.col("next") - F.col("importance"))), at_departures
        ).first()
        ranked = moved.select("airport", "departures", "arrivals", F.col("next").alias("importance"))
    return ranked
