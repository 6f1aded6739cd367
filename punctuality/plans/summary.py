"""A monthly summary of flights from which every report can be drawn.

One row per month, weekday, carrier and route holds all counts and sums that
the reports need. Summaries are additive and stored by month: a month can be
replaced on its own, and reports over any months, carriers or airports read the
summary instead of the flights.

Each write adds a folder version=<v>/period=<yyyymm>/ and then lists its months
in months/, which commits it. Readers take the newest listed version of each
month, so a stopped write changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.predicates import (
    flown,
    has_breakdown,
    on_time_arrival,
    on_time_departure,
    on_time_duration,
    period,
)
from punctuality.operators.spreading import in_bounded_parts
from punctuality.plans.incremental import partials_from_summary, reports_from_state
from punctuality.plans.reports import ReportSettings
from punctuality.schema import CAUSES
from punctuality.sources.tables import read_or_empty

KEYS = ["period", "day_of_week", "airline", "origin", "dest"]
#: Summary column -> the same count in the refresh's per-route summary.
COUNTS = {
    "flights": "rows",
    "on_time_durations": "duration_ok",
    "on_time_departures": "departure_ok",
    "on_time_arrivals": "arrival_ok",
    "breakdowns": "breakdowns",
}
COUNTS |= {c.replace("_delay", "_flights"): f"{c}_flights" for c in CAUSES}
COUNTS |= {c.replace("_delay", "_minutes"): f"{c}_minutes" for c in CAUSES}
SUMMARY_DDL = "period int, day_of_week int, airline string, origin string, dest string, " + ", ".join(
    f"{name} bigint" for name in COUNTS
)
MONTHS_DDL = "period int, version int, rows bigint"


def punctuality_summary(flights: DataFrame) -> DataFrame:
    """The summary of the flown rows among flights. Tasks count their own rows
    first, so only counts are exchanged."""
    counts = [
        F.count("*"),
        F.count_if(on_time_duration()),
        F.count_if(on_time_departure()),
        F.count_if(on_time_arrival()),
        F.count_if(has_breakdown()),
        *[F.count_if(F.col(c) > 0) for c in CAUSES],
        *[F.sum(F.coalesce(F.col(c), F.lit(0))) for c in CAUSES],
    ]
    named = [count.cast("bigint").alias(name) for count, name in zip(counts, COUNTS, strict=True)]
    rows = in_bounded_parts(flights.where(flown()))
    return rows.groupBy(period().alias("period"), *KEYS[1:]).agg(*named)


@dataclass
class SummaryStore:
    spark: SparkSession
    root: str

    def _listed(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/months", MONTHS_DDL)

    def months(self) -> dict[int, int]:
        """Stored month -> version that holds it; months left without flights
        are not among them."""
        newest = self._listed().groupBy("period").agg(F.max(F.struct("version", "rows")).alias("at"))
        return {r["period"]: r["at"]["version"] for r in newest.collect() if r["at"]["rows"]}

    def replace_months(self, flights: DataFrame, months: list[int] | None = None) -> None:
        """Summarise flights and put the result in place of the given months, by
        default of those that occur in flights. A given month without flown
        flights becomes empty."""
        version = (self._listed().agg(F.max("version")).first()[0] or 0) + 1
        chosen = flights if months is None else flights.where(period().isin(months))
        path = f"{self.root}/version={version}"
        punctuality_summary(chosen).repartition("period").write.mode("overwrite").partitionBy(
            "period"
        ).parquet(path)
        written = read_or_empty(self.spark, path, SUMMARY_DDL)
        rows = written.groupBy("period").agg(F.count("*").alias("rows"))
        if months is not None:
            asked = self.spark.createDataFrame([(m,) for m in months], "period int").distinct()
            rows = asked.join(rows, "period", "left")
        listed = rows.select("period", F.lit(version).alias("version"), F.coalesce("rows", F.lit(0)).alias("rows"))
        listed.repartition(1).write.mode("append").parquet(f"{self.root}/months")

    def read(self, months: list[int] | None = None) -> DataFrame:
        """The summary of the given months, by default of all stored ones."""
        stored = self.months()
        paths = [
            f"{self.root}/version={stored[m]}/period={m}"
            for m in sorted(stored if months is None else set(months) & set(stored))
        ]
        if not paths:
            return self.spark.createDataFrame([], SUMMARY_DDL)
        read = self.spark.read.schema(SUMMARY_DDL).option("basePath", self.root)
        return read.parquet(*paths).select(*KEYS, *COUNTS)

    def reports(
        self,
        airports: DataFrame,
        airlines: DataFrame,
        months: list[int] | None = None,
        where: Column | None = None,
        lang: str = "en",
        settings: dict[str, ReportSettings] | None = None,
    ) -> dict[str, DataFrame]:
        """The seven reports over chosen months, drawn from the summary alone;
        where may choose carriers, origins or destinations as well."""
        rows = self.read(months)
        return reports_from_summary(rows if where is None else rows.where(where), airports, airlines, lang, settings)


def reports_from_summary(
    summary: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    lang: str = "en",
    settings: dict[str, ReportSettings] | None = None,
) -> dict[str, DataFrame]:
    per_route = summary.select(*KEYS[1:], *[F.col(name).alias(old) for name, old in COUNTS.items()])
    state = partials_from_summary(per_route)
    return reports_from_state(state, airports, airlines, lang=lang, settings=settings)
