"""Command line: run a report, go from delivered archives to history and
reports, or do so in steps: ingest archives, take over the history of an older
installation, refresh a history store and correct it.

Run it with python -m punctuality for a local session, or on a cluster
with the package shipped as a zip:

    spark-submit --py-files punctuality.zip punctuality/__main__.py report top_airports \
        --tables /data/tables --out /data/reports/top_airports
    spark-submit --py-files punctuality.zip punctuality/__main__.py ingest \
        --archives /data/inbox --out /data/ingested
    spark-submit --py-files punctuality.zip punctuality/__main__.py refresh \
        --airports /data/airports.csv --airlines /data/airlines.csv \
        --flights /data/ingested/flights --store /data/punctuality

The session comes from the environment; nothing here sets a master.
"""

from __future__ import annotations

import argparse
import re
import sys

from pyspark.sql import SparkSession

from punctuality import jobs
from punctuality.plans import corrections, incremental
from punctuality.plans.archive_run import run_archives
from punctuality.plans.export import export_reports, presentable, write_report
from punctuality.plans.ingest import (
    ingest_zip_archives,
    new_zip_lines,
    read_ingested_flights,
    withdraw_ingested,
)
from punctuality.plans.reports import REPORT_NAMES, ReportSettings, all_settings
from punctuality.schema import LEGACY_HISTORY_DDL
from punctuality.sources.delimited import read_dictionary
from punctuality.sources.journal import no_journal, read_journal
from punctuality.sources.tables import Tables

REPORTS = [
    "top_airports",
    "bottom_airports",
    "top_on_time_airlines",
    "worst_on_time_airlines",
    "top_airlines_per_airport",
    "smallest_carriers_per_airport",
    "top_destinations_per_airport",
    "smallest_destinations_per_airport",
    "weekday_on_time_arrivals",
    "weekday_on_time_arrivals_ru",
    "delay_cause_counts",
    "delay_cause_shares",
    "delay_cause_wide_report",
    "unknown_codes",
    "report_exclusions",
    "history_validation",
]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="punctuality")
    commands = parser.add_subparsers(dest="command", required=True)

    report = commands.add_parser("report", help="compute one report over a folder of tables")
    report.add_argument("name", choices=REPORTS)
    report.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    report.add_argument("--out", help="write the report here as CSV instead of printing it")

    ingest = commands.add_parser("ingest", help="ingest ZIP flight archives")
    ingest.add_argument("--archives", required=True, help="folder of *.zip archives")
    ingest.add_argument("--out", required=True, help="folder for flights and quarantine")
    ingest.add_argument(
        "--whole-files",
        action="store_true",
        help="let Spark read each archive whole (for storage the executors' pyarrow cannot open)",
    )

    refresh = commands.add_parser("refresh", help="add new months to a history store")
    refresh.add_argument("--tables", help="folder holding <table>.parquet")
    refresh.add_argument("--airports", help="CSV dictionary (default: the one in --tables)")
    refresh.add_argument("--airlines", help="CSV dictionary (default: the one in --tables)")
    refresh.add_argument(
        "--flights", help="ingested flight table (default: <tables>/flight_records.parquet)"
    )
    refresh.add_argument("--store", required=True, help="history store folder")
    _add_settings(refresh)

    run = commands.add_parser(
        "run", help="from ZIP archives to history and reports in one command"
    )
    run.add_argument("--archives", required=True, help="folder of *.zip archives")
    run.add_argument("--out", required=True, help="folder for flights and quarantine")
    run.add_argument("--store", required=True, help="history store folder")
    run.add_argument("--airports", required=True, help="CSV dictionary")
    run.add_argument("--airlines", required=True, help="CSV dictionary")
    run.add_argument("--journal", help="CSV run journal that a new store takes over")
    run.add_argument("--history", help="folder with the six history tables it takes over")
    run.add_argument("--whole-files", action="store_true", help="as for ingest")
    _add_settings(run)

    export = commands.add_parser("export", help="write all seven reports as CSV files")
    export.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    export.add_argument("--out", required=True, help="folder for the exports")
    _add_settings(export)

    late = commands.add_parser("correct", help="add flights that came too late for their month")
    out = commands.add_parser("withdraw", help="take a delivered archive out again")
    for command in (late, out):
        command.add_argument("--store", required=True, help="history store folder")
        command.add_argument("--flights", required=True, help="ingested flight table")
    out.add_argument("--archive", required=True, help="name of the archive")

    old = commands.add_parser("import-history", help="start a store from an older installation")
    old.add_argument("--tables", required=True, help="folder holding the six history tables")
    old.add_argument("--journal", help="CSV run journal (default: run_journal in --tables)")
    old.add_argument("--store", required=True, help="history store folder, without any run yet")
    return parser


def _add_settings(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--top", type=int, default=10, help="length of the reports")
    parser.add_argument("--ascending", action="store_true", help="show the other end")
    parser.add_argument("--lang", choices=["en", "ru"], default="en", help="display language")
    parser.add_argument(
        "--set",
        dest="settings",
        metavar="REPORT=N[:asc|:desc]",
        type=_setting,
        action="append",
        default=[],
        help="length and direction of one report; may be repeated",
    )


def _setting(text: str) -> tuple[str, ReportSettings]:
    found = re.fullmatch(r"(\w+)=(\d+)(?::(asc|desc))?", text)
    if not found or found[1] not in REPORT_NAMES:
        raise argparse.ArgumentTypeError(f"{text!r} is not REPORT=N[:asc|:desc] with a known report")
    return found[1], ReportSettings(int(found[2]), found[3] == "asc")


def _settings(args: argparse.Namespace) -> dict[str, ReportSettings]:
    return all_settings(dict(args.settings), args.top, args.ascending)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "refresh" and not (
        args.tables or (args.flights and args.airports and args.airlines)
    ):
        parser.error("refresh needs --tables, or --flights, --airports and --airlines")
    spark = spark or SparkSession.builder.appName(f"punctuality-{args.command}").getOrCreate()

    if args.command == "report":
        df = getattr(jobs, args.name)(spark, args.tables)
        if args.out:
            write_report(presentable(args.name, df) if args.name in REPORT_NAMES else df, args.out)
        else:
            df.show(50, truncate=False)
    elif args.command == "ingest":
        stored = ingest_zip_archives(spark, args.archives, args.out, args.whole_files)
        print(f"flights: {stored.flights.count()} quarantined: {stored.rejects.count()}")
    elif args.command == "refresh":
        tables = Tables(spark, args.tables)
        flights = (
            read_ingested_flights(spark, args.flights) if args.flights else tables.flight_records
        )
        airports = read_dictionary(spark, args.airports) if args.airports else tables.airports
        airlines = read_dictionary(spark, args.airlines) if args.airlines else tables.airlines
        store = incremental.HistoryStore(spark, args.store)
        result = incremental.refresh(
            store, flights, airports, airlines, lang=args.lang, settings=_settings(args)
        )
        if result.line is not None:
            result.line.show(truncate=False)
        print(f"run {result.run_id}: {result.new_rows} new flown rows")
    elif args.command == "run":
        tables = Tables(spark, args.history)
        done = run_archives(
            incremental.HistoryStore(spark, args.store),
            new_zip_lines(spark, args.archives, args.out, args.whole_files),
            args.out,
            read_dictionary(spark, args.airports),
            read_dictionary(spark, args.airlines),
            read_journal(spark, args.journal) if args.journal else no_journal(spark),
            {name: getattr(tables, name) for name in LEGACY_HISTORY_DDL} if args.history else None,
            settings=_settings(args),
            lang=args.lang,
        )
        print(f"{done.new_rows} new flown rows, {done.ingested.rejects.count()} lines in quarantine")
    elif args.command == "export":
        tables = Tables(spark, args.tables)
        export_reports(
            spark, tables.flight_records, tables.airports, tables.airlines, args.out,
            lang=args.lang, settings=_settings(args),
        ).show(truncate=False)
    elif args.command in ("correct", "withdraw"):
        store = incremental.HistoryStore(spark, args.store)
        flights = read_ingested_flights(spark, args.flights)
        if args.command == "correct":
            changed = corrections.correct_late_flights(store, flights).where("added != 0")
        else:
            changed = corrections.withdraw_archive(store, flights, args.archive).where("withdrawn != 0")
        changed.groupBy("measure").count().orderBy("measure").show(truncate=False)
        if args.command == "withdraw":
            # Otherwise the next correction would add it again.
            withdraw_ingested(spark, args.flights, args.archive)
    elif args.command == "import-history":
        tables = Tables(spark, args.tables)
        store = incremental.HistoryStore(spark, args.store)
        if not store.journal().isEmpty():
            parser.error(f"{args.store} already has runs")
        journal = read_journal(spark, args.journal) if args.journal else tables.run_journal
        legacy = {name: getattr(tables, name) for name in LEGACY_HISTORY_DDL}
        incremental.import_legacy_history(store, journal, legacy)
    return 0


if __name__ == "__main__":
    sys.exit(main())
