"""Corrections of stored history, stores shared by streams and batch runs, and
runs that stop early, on a few made-up flights with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from punctuality.plans import corrections, incremental
from punctuality.plans.archive_run import run_archives
from punctuality.plans.export import read_report, write_report
from punctuality.plans.ingest import read_ingested_flights, stage_lines
from punctuality.plans.measures import measures, reconcile_history
from punctuality.plans.rates import adjusted_carrier_punctuality
from punctuality.plans.reports import ReportSettings
from punctuality.plans.summary import SummaryStore
from punctuality.schema import ARCHIVE_LINE_DDL, FLIGHT_DDL, JOURNAL_DDL, LEGACY_HISTORY_DDL
from punctuality.streaming.refresh import refresh_from_batch


def flights(spark, *rows):
    """Made-up flown flights (archive, day of arrival, yyyymm, origin, dest) of
    carrier C1 that left and arrived on time."""
    found = []
    for archive, loaded, month, origin, dest in rows:
        flight = (month // 100, month % 100, 1, 1, "C1", 7, origin, dest, 0, 60, 60, 0, 0, *[None] * 5)
        found.append((*flight, archive, dt.datetime.fromisoformat(loaded)))
    return spark.createDataFrame(found, FLIGHT_DDL)


@pytest.fixture(scope="module")
def names(spark):
    airports = spark.createDataFrame([("A", 'The "Old" Field, North'), ("B", "B")], "code string, name string")
    return airports, spark.createDataFrame([("C1", "One")], "code string, name string")


def state_rows(store) -> set[tuple]:
    return {tuple(r) for r in measures(store.committed_state()).where("value != 0").collect()}


def changed(result, column: str) -> dict[tuple, int]:
    rows = result.where(f"{column} != 0").collect()
    return {tuple(v for v in r[:3] if v is not None): r[column] for r in rows}


def test_late_flights_of_imported_months_are_added_once(spark, names, scratch):
    store = incremental.HistoryStore(spark, scratch)
    journal = spark.createDataFrame([("x", "10.02.2015", "1", "2015", "1", "2015")], JOURNAL_DDL)
    legacy = {name: spark.createDataFrame([], ddl) for name, ddl in LEGACY_HISTORY_DDL.items()}
    legacy["airport_history"] = spark.createDataFrame([("A", 5)], LEGACY_HISTORY_DDL["airport_history"])
    incremental.import_legacy_history(store, journal, legacy)
    table = flights(
        spark,
        ("first.zip", "2015-02-05", 201501, "A", "B"),
        ("same-day.zip", "2015-02-10T23:00", 201501, "A", "B"),
        ("late.zip", "2015-02-11", 201501, "A", "B"),
        ("late.zip", "2015-02-11", 201502, "B", "B"),
    )
    result = corrections.correct_late_flights(store, table, dt.date(2015, 3, 1))
    assert changed(result, "added") == {
        ("airports", "A"): 1, ("airports", "B"): 1, ("airlines", "C1"): 1, ("weekdays", "1"): 1,
        ("carriers", "A", "C1"): 1, ("destinations", "A", "B"): 1,
    }
    assert ("airports", "A", None, 6) in state_rows(store)
    assert changed(corrections.correct_late_flights(store, table), "added") == {}
    # The next month is new to the refresh, which the correction doesn't repeat.
    assert incremental.refresh(store, table, *names, with_reports=False).new_rows == 1
    assert changed(corrections.correct_late_flights(store, table), "added") == {}
    assert ("airports", "B", None, 3) in state_rows(store)
    recount = reconcile_history(store.committed_state(), table, 201502)
    assert changed(recount, "difference")[("airports", "A")] == 6 - 3


def test_withdrawn_archive_leaves_no_trace_and_may_return(spark, names, scratch):
    good = [("good.zip", "2015-02-05", 201501, "A", "B"), ("good.zip", "2015-02-05", 201502, "B", "A")]
    wrong = ("wrong.zip", "2015-02-05", 201501, "X", "A")
    store = incremental.HistoryStore(spark, f"{scratch}/all")
    table = flights(spark, *good, wrong)
    incremental.refresh(store, table, *names, with_reports=False)
    with pytest.raises(ValueError, match="other flights"):
        corrections.withdraw_archive(store, flights(spark, *good), "wrong.zip")
    result = corrections.withdraw_archive(store, table, "wrong.zip")
    assert changed(result, "withdrawn")[("airports", "X")] == 1
    clean = incremental.HistoryStore(spark, f"{scratch}/clean")
    incremental.refresh(clean, flights(spark, *good), *names, with_reports=False)
    assert state_rows(store) == state_rows(clean)
    assert store.committed_state()["airport_counts"].where("airport = 'X'").isEmpty()
    assert changed(corrections.withdraw_archive(store, table, "wrong.zip"), "withdrawn") == {}
    corrected = flights(spark, *good, ("wrong.zip", "2015-02-05", 201501, "A", "A"))
    added = changed(corrections.correct_late_flights(store, corrected), "added")
    assert added[("airports", "A")] == 2 and ("airports", "X") not in added


def test_stream_and_batch_refresh_take_turns(spark, names, scratch):
    store = incremental.HistoryStore(spark, scratch)
    batch = lambda number, *rows: refresh_from_batch(store, flights(spark, *rows), number, "s", 0, *names)
    total = lambda: incremental.state_total(store.committed_state()["airport_counts"], "flights")
    batch(0, ("1.zip", "2015-02-05", 201501, "A", "B"))
    batch(1, ("2.zip", "2015-02-06", 201501, "A", "B"))
    assert total() == 4
    shared = flights(spark, ("2.zip", "2015-02-06", 201501, "A", "B"), ("3.zip", "2015-03-06", 201502, "A", "B"))
    incremental.refresh(store, shared, *names)
    assert total() == 6
    # A month of its own, one that the refresh has counted, and one of its own from before.
    last = [("3.zip", "2015-03-06", 201502, "A", "B"), ("4.zip", "2015-04-06", 201503, "A", "B")]
    last += [("4.zip", "2015-04-06", 201501, "A", "B")]
    batch(2, *last)
    assert total() == 10
    batch(2, *last)
    batch(1, ("2.zip", "2015-02-06", 201501, "A", "B"))
    assert total() == 10
    # What the stream had to leave out as late is added by a correction, once.
    late = flights(spark, ("5.zip", "2015-05-06", 201502, "A", "B"))
    batch(3, ("5.zip", "2015-05-06", 201502, "A", "B"))
    assert total() == 10
    corrections.correct_late_flights(store, late)
    corrections.correct_late_flights(store, late)
    assert total() == 12


def archive_lines(spark, *rows):
    """Made-up archive lines (archive, yyyymm, origin, dest)."""
    line = "{},{},2,5,C1,12,N12,{},{},,,-3,,,100,90,,,,,,,-4,,0"
    found = [
        (archive, "part.csv", k, line.format(month // 100, month % 100, origin, dest), dt.datetime(2015, 5, 1))
        for k, (archive, month, origin, dest) in enumerate(rows, 1)
    ]
    return spark.createDataFrame(found, ARCHIVE_LINE_DDL)


def test_flights_of_a_stopped_first_ingest_stay_invisible(spark, scratch):
    staged = stage_lines(archive_lines(spark, ("a.zip", 201501, "A", "B")), scratch)
    assert read_ingested_flights(spark, f"{scratch}/flights").isEmpty()
    assert staged.commit().flights.count() == 1


def test_stopped_archive_run_leaves_nothing_and_is_repeated(spark, names, scratch, monkeypatch):
    store = incremental.HistoryStore(spark, f"{scratch}/store")
    lines = archive_lines(spark, ("a.zip", 201501, "A", "B"), ("a.zip", 201502, "A", "B"))
    journal = spark.createDataFrame([("x", "10.02.2015", "1", "2015", "1", "2015")], JOURNAL_DDL)
    legacy = {name: spark.createDataFrame([], ddl) for name, ddl in LEGACY_HISTORY_DDL.items()}
    run = lambda: run_archives(
        store, lines, f"{scratch}/out", *names, journal, legacy,
        settings={"top_airports": ReportSettings(1)}, lang="ru",
    )

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr("punctuality.plans.ingest.StagedIngest.commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            run()
    assert store.journal().isEmpty() and state_rows(store) == set()
    assert read_ingested_flights(spark, f"{scratch}/out/flights").isEmpty()
    assert run().new_rows == 1
    assert store.journal().count() == 2
    again = run()
    assert again.new_rows == 0 and again.ingested.flights.count() == 2
    assert ("airports", "A", None, 1) in state_rows(store)
    shown = read_report(spark, f"{store.root}/exports/run_id=1/top_airports")
    assert shown.columns == ["Отчёт", "Аэропорт", "Название аэропорта", "Рейсы"]
    assert [r[2] for r in shown.collect()] == ['The "Old" Field, North']


def test_report_files_keep_names_and_order(spark, scratch):
    rows = [(k, f'{k} "quoted", and\nmore') for k in range(50)]
    table = spark.createDataFrame(rows, "rank int, name string").repartition(5).orderBy("rank")
    write_report(table, scratch + "/r")
    assert [(int(r[0]), r[1]) for r in read_report(spark, scratch + "/r").collect()] == rows


def test_summary_months_are_replaced_on_their_own(spark, names, scratch):
    store = SummaryStore(spark, scratch)
    january = ("a.zip", "2015-02-05", 201501, "A", "B")
    store.replace_months(flights(spark, january, january, ("a.zip", "2015-02-05", 201502, "B", "B")))
    assert store.months() == {201501: 1, 201502: 1}
    store.replace_months(flights(spark, january, ("a.zip", "2015-02-05", 201502, "A", "A")), [201501])
    assert store.months() == {201501: 2, 201502: 1}
    assert {(r["period"], r["origin"], r["flights"]) for r in store.read().collect()} == {
        (201501, "A", 1), (201502, "B", 1),
    }
    found = store.reports(*names, months=[201502])
    assert [tuple(r) for r in found["top_airports"].collect()] == [("B", "B", 2)]
    store.replace_months(flights(spark), [201502])
    assert store.months() == {201501: 2}


def test_adjusted_punctuality_by_hand(spark):
    """At A half of four flights leave on time, at B all; C2 flies at A only."""
    rows = [("C1", "A", 0), ("C1", "A", 0), ("C2", "A", 9), ("C2", "A", 5), ("C1", "B", -1), ("C3", "D", 3)]
    table = flights(spark, *[("a", "2015-02-05", 201501, o, "Z") for _, o, _ in rows]).limit(0)
    made = spark.createDataFrame(
        [(2015, 1, 1, 1, c, 7, o, "Z", d, 60, 60, 0, 0, *[None] * 5, "a", dt.datetime(2015, 2, 1)) for c, o, d in rows],
        table.schema,
    )
    got = {r["airline"]: tuple(r)[1:] for r in adjusted_carrier_punctuality(made).collect()}
    assert got == {"C1": (3, 3, 2.0, 1.5), "C2": (2, 0, 1.0, 0.0), "C3": (1, 0, 0.0, None)}
