"""Incremental refresh: month-by-month loading equals one full load, a
rerun after a stopped attempt counts nothing twice, a run with nothing new
changes nothing, and refreshed reports equal one-shot reports."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from punctuality import jobs
from punctuality.functions.predicates import period
from punctuality.plans import incremental, reports
from punctuality.sources.tables import Tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def tables(spark, sf0001):
    return Tables(spark, sf0001)


def _store(spark, scratch, name):
    return incremental.HistoryStore(spark, f"{scratch}/{name}")


def test_first_run_equals_one_shot_reports(spark, tables, scratch):
    store = _store(spark, scratch, "first")
    result = incremental.refresh(store, tables.flight_records, tables.airports, tables.airlines)
    flights = tables.flight_records
    assert _rows(result.reports["top_airports"]) == _rows(reports.top_airports(flights, tables.airports))
    assert _rows(result.reports["top_airlines_per_airport"]) == _rows(
        reports.top_airlines_per_airport(flights, tables.airports, tables.airlines)
    )
    assert _rows(result.reports["delay_cause_shares"]) == _rows(reports.delay_cause_shares(flights))
    assert _rows(result.reports["weekday_on_time_arrivals"]) == _rows(
        reports.weekday_on_time_arrivals(flights)
    )
    flown = flights.where("cancelled <=> 1 = false").count()
    total = incremental.state_total(store.snapshot("airport_counts", result.run_id), "flights")
    assert total == 2 * flown
    assert {p.name for p in Path(store.root).iterdir()} == {"journal", "ledger", "reports", "state"}


def test_imported_history_without_journal_lines_is_kept(spark, tables, scratch):
    store = _store(spark, scratch, "imported")
    names = ["airport", "airline", "weekday", "carrier", "route", "cause"]
    legacy = {f"{n}_history": getattr(tables, f"{n}_history") for n in names}
    incremental.import_legacy_history(store, tables.run_journal.limit(0), legacy)
    stored = tables.airport_history.agg(F.sum("flights")).first()[0]
    flights = tables.flight_records.where(period() == 201601)
    result = incremental.refresh(store, flights, tables.airports, tables.airlines, with_reports=False)
    total = incremental.state_total(store.committed_state()["airport_counts"], "flights")
    assert total == stored + 2 * result.new_rows


def test_first_run_without_flown_flights_reports_five_causes(spark, tables, scratch):
    store = _store(spark, scratch, "none")
    nothing = tables.flight_records.where("cancelled = 1")
    result = incremental.refresh(store, nothing, tables.airports, tables.airlines)
    assert result.line is None
    assert result.reports["delay_cause_counts"].count() == 5


def test_missing_committed_snapshot_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException):
        _store(spark, scratch, "lost").snapshot("airport_counts", 3)


def test_month_by_month_equals_full_load(spark, tables, scratch):
    flights = tables.flight_records.where(period() <= 201412)
    full = _store(spark, scratch, "full")
    incremental.refresh(full, flights, tables.airports, tables.airlines, with_reports=False)
    steps = _store(spark, scratch, "steps")
    replay = incremental.replay_months(steps, flights, tables.airports, tables.airlines)
    assert [r["last_period"] for r in replay.orderBy("step").collect()] == [201410, 201411, 201412]
    full_state, step_state = full.committed_state(), steps.committed_state()
    for table in incremental.STATE_TABLES:
        assert _rows(full_state[table]) == _rows(step_state[table]), table


def test_rerun_after_stopped_attempt_counts_once(spark, tables, scratch):
    flights = tables.flight_records
    store = _store(spark, scratch, "restart")
    stopped = incremental.Refresh(store, flights, tables.airports, tables.airlines)
    stopped.write_state(incremental.STATE_TABLES[:3])
    # Nothing is committed yet: a reader still sees empty history.
    assert store.committed_state()["airport_counts"].count() == 0
    incremental.refresh(store, flights, tables.airports, tables.airlines, with_reports=False)
    clean = _store(spark, scratch, "clean")
    incremental.refresh(clean, flights, tables.airports, tables.airlines, with_reports=False)
    for table in incremental.STATE_TABLES:
        assert _rows(store.committed_state()[table]) == _rows(clean.committed_state()[table])


def test_nothing_new_repeats_range_and_keeps_state(spark, tables, scratch):
    store = _store(spark, scratch, "repeat")
    flights = tables.flight_records
    first = incremental.refresh(store, flights, tables.airports, tables.airlines, with_reports=False)
    before = store.committed_state()
    again = incremental.refresh(
        store, flights, tables.airports, tables.airlines, run_date=dt.date(2020, 2, 3),
        with_reports=False,
    )
    assert again.new_rows == 0
    assert incremental.state_rows_changed(before, store.committed_state()) == 0
    line = again.line.first()
    assert line["processed"] == "03.02.2020"
    assert (line["first_month"], line["last_year"]) == tuple(
        first.line.select("first_month", "last_year").first()
    )
    assert store.journal().count() == 2


def test_refreshed_reports_equal_merged_sql_shape(spark, sf0001):
    merged = jobs.merged_airport_counts(spark, sf0001)
    t = Tables(spark, sf0001)
    stored = t.airport_history.agg(F.sum("flights")).first()[0]
    mark = 201506
    new = t.flight_records.where((period() > mark) & ~F.col("cancelled").eqNullSafe(1)).count()
    assert merged.agg(F.sum("flights")).first()[0] == stored + 2 * new


def test_journal_label_and_first_line(spark, sf0001):
    line = jobs.first_run_refresh(spark, sf0001).first()
    assert line["collected"] == "октябрь 2014 года - март 2016 года"
    assert (line["first_month"], line["first_year"], line["last_month"], line["last_year"]) == (
        10, 2014, 3, 2016,
    )
