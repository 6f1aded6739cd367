"""Ready-to-run jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the tables as
<folder>/<table>.parquet (flight_records, archive_lines, airports,
airlines, run_journal and the six legacy history tables) and returns a
DataFrame. Jobs that store results (history, journal, exports, ingested
flights) write into a fresh folder under the session's shared checkpoint
folder and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.operators.dimensions import one_name_per_code
from punctuality.plans import audits, corrections, incremental, monthly, operations, reports
from punctuality.plans.archive_run import run_archives
from punctuality.plans.cleaning import clean_flights
from punctuality.plans.measures import reconcile_history
from punctuality.plans.report_set import report_rows
from punctuality.plans.reports import ReportSettings
from punctuality.plans.summary import SummaryStore
from punctuality.session import new_work_folder
from punctuality.sources import archive
from punctuality.sources.journal import (
    append_journal,
    journal_lines,
    latest_mark,
    latest_mark_frame,
    read_journal,
)
from punctuality.sources.tables import Tables


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# ---------------------------------------------------------------- reports


def top_airports(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.top_airports(t.flight_records, t.airports)


def bottom_airports(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.top_airports(t.flight_records, t.airports, ascending=True)


def top_on_time_airlines(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.top_on_time_airlines(t.flight_records, t.airlines)


def worst_on_time_airlines(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.top_on_time_airlines(t.flight_records, t.airlines, ascending=True)


def top_airlines_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.top_airlines_per_airport(t.flight_records, t.airports, t.airlines)


def smallest_carriers_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.top_airlines_per_airport(
        t.flight_records, t.airports, t.airlines, ascending=True
    )


def top_destinations_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.top_destinations_per_airport(t.flight_records, t.airports)


def smallest_destinations_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.top_destinations_per_airport(t.flight_records, t.airports, ascending=True)


def weekday_on_time_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_on_time_arrivals(_t(spark, folder).flight_records)


def weekday_on_time_arrivals_ru(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_on_time_arrivals(_t(spark, folder).flight_records, lang="ru")


def delay_cause_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_cause_counts(_t(spark, folder).flight_records)


def delay_cause_shares(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_cause_shares(_t(spark, folder).flight_records)


def delay_cause_wide_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_cause_wide_report(_t(spark, folder).flight_records)


def airport_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.airport_counts(_t(spark, folder).flight_records).select(
        "airport", F.col("flights").cast("bigint").alias("flights")
    )


def airline_on_time_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.airline_on_time_counts(_t(spark, folder).flight_records).select(
        "airline", F.col("flights").cast("bigint").alias("flights")
    )


def carrier_departure_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.carrier_departure_ranks(_t(spark, folder).flight_records)


def destination_departure_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.destination_departure_ranks(_t(spark, folder).flight_records)


# ---------------------------------------------------------------- dictionaries, audits


def airport_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return one_name_per_code(_t(spark, folder).airports)


def airline_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return one_name_per_code(_t(spark, folder).airlines)


def dictionary_duplicate_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audits.dictionary_duplicate_codes(t.airports, t.airlines)


def unknown_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audits.unknown_codes(t.flight_records, t.airports, t.airlines)


def named_flights(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audits.named_flights(t.flight_records, t.airports, t.airlines)


def report_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.report_exclusions(_t(spark, folder).flight_records)


def archive_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audits.archive_delivery_summary(_t(spark, folder).flight_records)


def duplicate_flight_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_flight_rows(_t(spark, folder).flight_records)


def redelivered_flights(spark: SparkSession, folder: str) -> DataFrame:
    return audits.redelivered_flights(_t(spark, folder).flight_records)


def monthly_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.monthly_flight_counts(_t(spark, folder).flight_records)


def flight_period_range(spark: SparkSession, folder: str) -> DataFrame:
    return audits.flight_period_range(_t(spark, folder).flight_records)


def history_validation(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audits.history_validation(
        t.airport_history,
        t.airline_history,
        t.weekday_history,
        t.carrier_history,
        t.route_history,
        t.cause_history,
        t.airports,
        t.airlines,
    )


# ---------------------------------------------------------------- monthly


def airport_monthly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.airport_monthly_traffic(_t(spark, folder).flight_records)


def monthly_top_airports(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return monthly.monthly_top_airports(t.flight_records, t.airports)


def monthly_top_on_time_airlines(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return monthly.monthly_top_on_time_airlines(t.flight_records, t.airlines)


def monthly_delay_cause_shares(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_delay_cause_shares(_t(spark, folder).flight_records)


def monthly_weekday_on_time_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_weekday_on_time_arrivals(_t(spark, folder).flight_records)


# ---------------------------------------------------------------- archives


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return archive.classify_lines(_t(spark, folder).archive_lines)


def archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest archive lines into a flight table partitioned by year and
    month, with rejected lines in a quarantine table; returns the stored
    flights."""
    from punctuality.plans.ingest import ingest_lines

    out = new_work_folder(spark, "archive-ingest")
    stored = ingest_lines(_t(spark, folder).archive_lines, out)
    return stored.flights


def archive_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return archive.rejected_lines(_classified(spark, folder))


def archive_entry_summary(spark: SparkSession, folder: str) -> DataFrame:
    return archive.entry_summary(_classified(spark, folder))


def archive_top_airports(spark: SparkSession, folder: str) -> DataFrame:
    flights = archive.accepted_flights(_classified(spark, folder))
    return reports.top_airports(flights, _t(spark, folder).airports)


def archive_delay_cause_shares(spark: SparkSession, folder: str) -> DataFrame:
    flights = archive.accepted_flights(_classified(spark, folder))
    return reports.delay_cause_shares(flights)


# ---------------------------------------------------------------- journal


def journal_scan(spark: SparkSession, folder: str) -> DataFrame:
    return journal_lines(_t(spark, folder).run_journal)


def journal_latest_mark(spark: SparkSession, folder: str) -> DataFrame:
    return latest_mark_frame(_t(spark, folder).run_journal).select(
        "first_period", "last_period", "journal_lines"
    )


def pending_period_flights(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    mark = latest_mark(t.run_journal).last_period
    return (
        incremental.new_flown_rows(t.flight_records, mark)
        .groupBy("year", "month")
        .agg(F.count("*").cast("bigint").alias("flown_rows"))
        .select((F.col("year") * 100 + F.col("month")).cast("int").alias("period"), "flown_rows")
    )


def late_rows_skipped(spark: SparkSession, folder: str) -> DataFrame:
    from punctuality.functions.predicates import flown, period_at_or_before

    t = _t(spark, folder)
    mark = latest_mark(t.run_journal).last_period
    return (
        t.flight_records.where(flown() & period_at_or_before(mark))
        .groupBy("year", "month", "archive")
        .agg(F.count("*").cast("bigint").alias("skipped_rows"))
        .select(
            (F.col("year") * 100 + F.col("month")).cast("int").alias("period"),
            "archive",
            "skipped_rows",
        )
    )


def run_journal_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the folder's run journal into a fresh journal folder, append the
    line a refresh of the flights would record, and return that line
    (without its run date). Nothing is appended when neither the journal
    nor the flights hold a month."""
    t = _t(spark, folder)
    path = f"{new_work_folder(spark, 'journal')}/journal"
    # Journal files always carry run_id; these lines commit no snapshot.
    no_run = F.lit(None).cast("bigint").alias("run_id")
    append_journal(t.run_journal.select("*", no_run), path)
    line = incremental.journal_entry_after(spark, t.flight_records, read_journal(spark, path))
    if not line.isEmpty():
        append_journal(line.select("*", no_run), path)
    return line.drop("processed")


# ---------------------------------------------------------------- history and refresh


def _legacy(t: Tables) -> dict[str, DataFrame]:
    return {
        name: getattr(t, name)
        for name in (
            "airport_history",
            "airline_history",
            "weekday_history",
            "carrier_history",
            "route_history",
            "cause_history",
        )
    }


def _refreshed_state(spark: SparkSession, folder: str) -> tuple[Tables, dict[str, DataFrame]]:
    t = _t(spark, folder)
    mark = latest_mark(t.run_journal).last_period
    return t, incremental.refreshed_state(t.flight_records, mark, _legacy(t))


def merged_airport_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_state(spark, folder, "airport_counts")


def merged_airline_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_state(spark, folder, "airline_counts")


def merged_weekday_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_state(spark, folder, "weekday_counts")


def merged_carrier_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_state(spark, folder, "carrier_pairs")


def merged_route_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_state(spark, folder, "route_pairs")


def merged_cause_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_state(spark, folder, "cause_totals")


def _stored_state(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Merge new months into the legacy history and store the result as
    the next state snapshot; returns the stored table."""
    _, state = _refreshed_state(spark, folder)
    store = incremental.HistoryStore(spark, new_work_folder(spark, f"merged-{table}"))
    store.write_snapshot(table, state[table], 1)
    return store.snapshot(table, 1)


def _refreshed_report(spark: SparkSession, folder: str, report: str) -> DataFrame:
    t, state = _refreshed_state(spark, folder)
    return incremental.reports_from_state(state, t.airports, t.airlines)[report]


def refreshed_top_airports(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed_report(spark, folder, "top_airports")


def refreshed_top_on_time_airlines(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed_report(spark, folder, "top_on_time_airlines")


def refreshed_top_airlines_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed_report(spark, folder, "top_airlines_per_airport")


def refreshed_top_destinations_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed_report(spark, folder, "top_destinations_per_airport")


def refreshed_weekday_on_time_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed_report(spark, folder, "weekday_on_time_arrivals")


def refreshed_delay_cause_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed_report(spark, folder, "delay_cause_counts")


def refreshed_delay_cause_shares(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed_report(spark, folder, "delay_cause_shares")


def _compaction(spark: SparkSession, folder: str, legacy_table: str, state_table: str) -> DataFrame:
    t = _t(spark, folder)
    compacted = incremental.compact_legacy_history({**_legacy(t)})[state_table]
    store = incremental.HistoryStore(spark, new_work_folder(spark, f"compact-{legacy_table}"))
    store.write_snapshot(state_table, compacted, 0)
    return store.snapshot(state_table, 0)


def carrier_history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    return _compaction(spark, folder, "carrier_history", "carrier_pairs")


def route_history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    return _compaction(spark, folder, "route_history", "route_pairs")


def cause_history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    return _compaction(spark, folder, "cause_history", "cause_totals")


def backfill_airport_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild airport history from flight records for the months the
    journal marks as counted, and store it as an airport state table."""
    from punctuality.functions.predicates import flown, period_at_or_before

    t = _t(spark, folder)
    mark = latest_mark(t.run_journal).last_period
    counted = t.flight_records.where(flown() & period_at_or_before(mark))
    counts = reports.airport_counts(counted)
    store = incremental.HistoryStore(spark, new_work_folder(spark, "backfill"))
    store.write_snapshot("airport_counts", counts, 0)
    return store.snapshot("airport_counts", 0)


def _installed_store(spark: SparkSession, t: Tables, label: str) -> incremental.HistoryStore:
    """A store holding the folder's journal and legacy history as run 0."""
    store = incremental.HistoryStore(spark, new_work_folder(spark, label))
    incremental.import_legacy_history(store, t.run_journal, _legacy(t))
    return store


def refresh_installation(
    spark: SparkSession, t: Tables, flights: DataFrame, label: str = "refresh"
) -> DataFrame:
    """Install the folder's journal and legacy history in a fresh store,
    refresh it with the given flights and return the appended journal line
    with the number of stored state rows the run changed."""
    store = _installed_store(spark, t, label)
    before = store.committed_state()
    result = incremental.refresh(store, flights, t.airports, t.airlines)
    changed = incremental.state_rows_changed(before, store.committed_state())
    return (
        incremental.typed_line(result.line)
        .drop("processed")
        .withColumn("stored_rows_changed", F.lit(changed).cast("bigint"))
    )


def incremental_refresh(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    t = _t(spark, folder)
    store = _installed_store(spark, t, "refresh")
    result = incremental.refresh(store, t.flight_records, t.airports, t.airlines, run_date)
    return incremental.typed_line(result.line)


def first_run_refresh(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    store = incremental.HistoryStore(spark, new_work_folder(spark, "first-run"))
    result = incremental.refresh(store, t.flight_records, t.airports, t.airlines)
    total = incremental.state_total(store.snapshot("airport_counts", result.run_id), "flights")
    return incremental.typed_line(result.line).drop("processed").withColumn(
        "airport_total", F.lit(total).cast("bigint")
    )


def month_by_month_replay(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    store = incremental.HistoryStore(spark, new_work_folder(spark, "replay"))
    return incremental.replay_months(store, t.flight_records, t.airports, t.airlines)


def refresh_restart_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Start a refresh that stops after storing half the history tables,
    then run it again: the rerun recomputes from the last committed
    snapshot, so nothing is counted twice."""
    t = _t(spark, folder)
    store = _installed_store(spark, t, "restart")
    stopped = incremental.Refresh(store, t.flight_records, t.airports, t.airlines)
    stopped.write_state(incremental.STATE_TABLES[:3])
    result = incremental.refresh(store, t.flight_records, t.airports, t.airlines)
    return incremental.consistency_check(store, result)


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    from punctuality.plans.export import export_reports

    t = _t(spark, folder)
    out = new_work_folder(spark, "export")
    return export_reports(spark, t.flight_records, t.airports, t.airlines, out)


def late_flight_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Take over the folder's journal and history, and add the flights that
    arrived after their month had been counted."""
    t = _t(spark, folder)
    store = _installed_store(spark, t, "late-flights")
    return corrections.correct_late_flights(store, t.flight_records)


def archive_withdrawal(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Fill an empty store from the flights and take an archive out again, by
    default the largest one."""
    t = _t(spark, folder)
    store = incremental.HistoryStore(spark, new_work_folder(spark, "withdrawal"))
    incremental.refresh(store, t.flight_records, t.airports, t.airlines, with_reports=False)
    chosen = archive or corrections.largest_archive(t.flight_records)
    return corrections.withdraw_archive(store, t.flight_records, chosen)


def history_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's history against a recount of the flights up to its journal's
    mark."""
    t = _t(spark, folder)
    stored = incremental.compact_legacy_history(_legacy(t))
    return reconcile_history(stored, t.flight_records, latest_mark(t.run_journal).last_period)


def archive_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run over the folder's archive lines, journal and history;
    returns the rows of all seven reports."""
    t = _t(spark, folder)
    work = new_work_folder(spark, "archive-run")
    store = incremental.HistoryStore(spark, f"{work}/store")
    run = run_archives(
        store, t.archive_lines, f"{work}/ingested", t.airports, t.airlines, t.run_journal, _legacy(t)
    )
    return report_rows(run.reports).drop("title")


#: Lengths and directions of the reports in configured_report_set.
REPORT_SET = {
    "top_airports": ReportSettings(20),
    "top_on_time_airlines": ReportSettings(5, ascending=True),
    "top_airlines_per_airport": ReportSettings(3),
    "top_destinations_per_airport": ReportSettings(5, ascending=True),
    "weekday_on_time_arrivals": ReportSettings(ascending=True),
}


def configured_report_set(
    spark: SparkSession, folder: str, settings: dict[str, ReportSettings] = REPORT_SET, lang: str = "ru"
) -> DataFrame:
    """Export all reports, each with its own settings, and return their rows."""
    from punctuality.plans.export import all_reports, write_export

    t = _t(spark, folder)
    built = all_reports(t.flight_records, t.airports, t.airlines, lang=lang, settings=settings)
    write_export(spark, built, new_work_folder(spark, "report-set"), lang, settings)
    return report_rows(built, settings, lang)


def punctuality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Store the monthly summary of the flights and return it."""
    store = SummaryStore(spark, new_work_folder(spark, "summary"))
    store.replace_months(_t(spark, folder).flight_records)
    return store.read()


def clean_flight_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store one clean row per flight, as a table that reports can read."""
    t = _t(spark, folder)
    path = f"{new_work_folder(spark, 'clean')}/flight_records.parquet"
    clean_flights(t.flight_records, t.airports, t.airlines).write.parquet(path)
    return spark.read.parquet(path)


def month_completeness_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return operations.month_completeness_forecast(_t(spark, folder).flight_records)


def airport_disruptions(spark: SparkSession, folder: str) -> DataFrame:
    return operations.airport_disruptions(_t(spark, folder).flight_records)


def airport_network_importance(spark: SparkSession, folder: str) -> DataFrame:
    return operations.airport_network_importance(_t(spark, folder).flight_records)


# ---------------------------------------------------------------- approximate and learned


def approx_top_airports(spark: SparkSession, folder: str) -> DataFrame:
    from punctuality.plans.approximate import approx_top_airports as run

    return run(_t(spark, folder).flight_records)


def approx_destinations_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    from punctuality.plans.approximate import approx_destinations_per_airport as run

    return run(_t(spark, folder).flight_records)


def approx_arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from punctuality.plans.approximate import approx_arrival_delay_quantiles as run

    return run(_t(spark, folder).flight_records)


def late_arrival_classifier(spark: SparkSession, folder: str) -> DataFrame:
    from punctuality.plans.classifier import late_arrival_classifier as run

    return run(_t(spark, folder).flight_records)


# ---------------------------------------------------------------- rates


def airport_on_time_departure_rates(spark: SparkSession, folder: str) -> DataFrame:
    from punctuality.plans.rates import airport_on_time_departure_rates as run

    t = _t(spark, folder)
    return run(t.flight_records, t.airports)


def route_on_time_departure_rates(spark: SparkSession, folder: str) -> DataFrame:
    from punctuality.plans.rates import route_on_time_departure_rates as run

    return run(_t(spark, folder).flight_records)


def carrier_monthly_on_time_rates(spark: SparkSession, folder: str) -> DataFrame:
    from punctuality.plans.rates import carrier_monthly_on_time_rates as run

    return run(_t(spark, folder).flight_records)


def adjusted_carrier_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    from punctuality.plans.rates import adjusted_carrier_punctuality as run

    return run(_t(spark, folder).flight_records)


def carrier_schedule_padding(spark: SparkSession, folder: str) -> DataFrame:
    from punctuality.plans.rates import carrier_schedule_padding as run

    return run(_t(spark, folder).flight_records)


def carrier_delay_causes(spark: SparkSession, folder: str) -> DataFrame:
    from punctuality.plans.rates import carrier_delay_causes as run

    t = _t(spark, folder)
    return run(t.flight_records, t.airlines)
