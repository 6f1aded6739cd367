"""Report export: every report written whole, with display headers and a
title column, as CSV files users open.

An export run writes every report into a new version folder,
<out>/version=<v>/<report>/, and only then appends one line per report to
the manifest <out>/manifest/ (CSV: version, report, rows). Readers take the
newest version the manifest lists (read_export), so an export that fails
part way leaves the previous version in place and a finished one replaces
all seven reports at once. Nothing is cut at a display limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.operators.ranking import in_one_part
from punctuality.plans import reports

# Display headers of the report columns by language; "report" heads the titles.
HEADERS = {
    "en": {
        "report": "Report",
        "airport": "Airport",
        "airport_name": "Airport name",
        "airline": "Airline",
        "airline_name": "Airline name",
        "origin": "Origin",
        "origin_name": "Origin name",
        "dest": "Destination",
        "dest_name": "Destination name",
        "rank": "Rank",
        "departures": "Departures",
        "flights": "Flights",
        "day_of_week": "Weekday number",
        "day_name": "Weekday",
        "cause": "Cause",
        "minutes": "Minutes",
        "share": "Share",
    },
    "ru": {
        "report": "Отчёт",
        "airport": "Аэропорт",
        "airport_name": "Название аэропорта",
        "airline": "Перевозчик",
        "airline_name": "Название перевозчика",
        "origin": "Вылет",
        "origin_name": "Аэропорт вылета",
        "dest": "Назначение",
        "dest_name": "Аэропорт назначения",
        "rank": "Место",
        "departures": "Вылеты",
        "flights": "Рейсы",
        "day_of_week": "Номер дня недели",
        "day_name": "День недели",
        "cause": "Причина",
        "minutes": "Минуты",
        "share": "Доля",
    },
}
# Quotes in names are doubled, as spreadsheets write and read them.
CSV_OPTIONS = {"header": True, "escape": '"'}


def presentable(
    report: str, df: DataFrame, n: int = 10, ascending: bool = False, lang: str = "en"
) -> DataFrame:
    """The report with a leading title column and display headers."""
    headers = HEADERS[lang]
    title = F.lit(reports.report_title(report, n, ascending, lang)).alias(headers["report"])
    return df.select(title, *[F.col(c).alias(headers.get(c, c)) for c in df.columns])


def all_reports(
    flights: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    n: int = 10,
    ascending: bool = False,
    lang: str = "en",
    settings: dict[str, reports.ReportSettings] | None = None,
) -> dict[str, DataFrame]:
    """The seven reports from one pass over the flights.

    Flown rows are reduced once to the per-route summary the refresh also
    uses (bounded by routes x carriers x weekdays, not by flights), which is
    checkpointed to the shared folder; every report is then finished from
    it, so the flights are scanned once instead of once per report.
    """
    from punctuality.functions.predicates import flown
    from punctuality.plans.incremental import (
        flight_summary,
        partials_from_summary,
        reports_from_state,
    )
    from punctuality.session import shared_folder

    shared_folder(flights.sparkSession)
    summary = flight_summary(flights.where(flown())).checkpoint()
    return reports_from_state(
        partials_from_summary(summary), airports, airlines, n, ascending, lang, settings
    )


def write_report(df: DataFrame, path: str) -> None:
    """Write one report as a single CSV file with a header line."""
    in_one_part(df).write.mode("overwrite").options(
        **CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A report as write_report wrote it, with text columns."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)


MANIFEST_DDL = "version bigint, report string, rows bigint"


def _manifest(spark: SparkSession, out: str) -> DataFrame:
    from pyspark.errors import AnalysisException

    try:
        df = spark.read.schema(MANIFEST_DDL).option("header", True).csv(f"{out}/manifest")
        df.schema
        return df
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error) and "Path does not exist" not in str(error):
            raise
        return spark.createDataFrame([], MANIFEST_DDL)


def read_export(spark: SparkSession, out: str, report: str) -> DataFrame:
    """The newest committed export of one report, with its display headers."""
    latest = _manifest(spark, out).where(F.col("report") == report).agg(F.max("version")).first()[0]
    if latest is None:
        raise FileNotFoundError(f"no committed export of {report} under {out}")
    path = f"{out.rstrip('/')}/version={latest}/{report}"
    return read_report(spark, path)


def export_reports(
    spark: SparkSession,
    flights: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    out: str,
    n: int = 10,
    ascending: bool = False,
    lang: str = "en",
    settings: dict[str, reports.ReportSettings] | None = None,
) -> DataFrame:
    """Write all seven reports as a new version under out and commit it;
    returns (report, rows) as committed, counted from the written files."""
    chosen = reports.all_settings(settings, n, ascending)
    built = all_reports(flights, airports, airlines, lang=lang, settings=chosen)
    return write_export(spark, built, out, lang, chosen)


def write_export(
    spark: SparkSession,
    built: dict[str, DataFrame],
    out: str,
    lang: str = "en",
    settings: dict[str, reports.ReportSettings] | None = None,
) -> DataFrame:
    """Write finished reports as export_reports does."""
    out = out.rstrip("/")
    chosen = reports.all_settings(settings)
    version = (_manifest(spark, out).agg(F.max("version")).first()[0] or 0) + 1
    counts = []
    for name, df in built.items():
        path = f"{out}/version={version}/{name}"
        shown = chosen[name]
        write_report(presentable(name, df, shown.n, shown.ascending, lang), path)
        written = read_report(spark, path)
        counts.append(written.select(F.lit(name).alias("report")).groupBy("report").count())
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    order = spark.createDataFrame([(r,) for r in built], "report string")
    committed = order.join(result, "report", "left").select(
        F.lit(version).cast("bigint").alias("version"),
        "report",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("rows"),
    )
    # The manifest line is the commit: written last, as one part file.
    committed.coalesce(1).write.mode("append").option("header", True).csv(f"{out}/manifest")
    return _manifest(spark, out).where(F.col("version") == version).select("report", "rows")
