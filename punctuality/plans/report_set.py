"""All seven reports as one table, for users who load them elsewhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctuality.plans.reports import ReportSettings, all_settings, report_title

#: Report -> its columns for airport, code, name, value and share.
LAYOUT = {
    "top_airports": (None, "airport", "airport_name", "flights", None),
    "top_on_time_airlines": (None, "airline", "airline_name", "flights", None),
    "top_airlines_per_airport": ("origin", "airline", "airline_name", "departures", None),
    "top_destinations_per_airport": ("origin", "dest", "dest_name", "departures", None),
    "weekday_on_time_arrivals": (None, "day_of_week", "day_name", "flights", None),
    "delay_cause_counts": (None, "cause", None, "flights", None),
    "delay_cause_shares": (None, "cause", None, "minutes", "share"),
}


def report_rows(
    built: dict[str, DataFrame],
    settings: dict[str, ReportSettings] | None = None,
    lang: str = "en",
) -> DataFrame:
    """One row per row of the reports: (report, title, airport, code, name,
    rank, value, share).

    airport is the origin in reports per airport. rank is the one that those
    reports define; elsewhere it is the place from 1 in the report's direction,
    ties by code, and NULL for causes. Only delay_cause_shares has a share, and
    its value is in minutes. Flights without a weekday have no row."""
    chosen = all_settings(settings)
    parts = []
    for report, df in built.items():
        airport, code, name, value, share = LAYOUT[report]
        # The reports without groups are short: N rows, seven or five.
        up = chosen[report].ascending
        order = Window.partitionBy(F.lit(report)).orderBy(F.asc(value) if up else F.desc(value), code)
        if airport:
            rank = F.col("rank")
        else:
            rank = F.row_number().over(order) if name else F.lit(None)
        text = lambda c: F.lit(None).cast("string") if c is None else F.col(c).cast("string")
        parts.append(
            df.where(F.col(code).isNotNull()).select(
                F.lit(report).alias("report"),
                F.lit(report_title(report, chosen[report].n, up, lang)).alias("title"),
                text(airport).alias("airport"),
                text(code).alias("code"),
                text(name).alias("name"),
                rank.cast("bigint").alias("rank"),
                F.col(value).cast("bigint").alias("value"),
                text(share).alias("share"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
