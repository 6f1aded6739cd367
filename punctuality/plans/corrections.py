"""Corrections of stored history: adding flights that came too late for their
month, and taking a wrongly delivered archive out again.

A correction is a run like a refresh: it writes the next snapshot and its
ledger, and a journal line with an unchanged range commits it. Thanks to the
ledgers no archive's month is added or taken out twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.functions.predicates import flown, period, period_at_or_before
from punctuality.operators.aggregates import merge_counts
from punctuality.plans.incremental import (
    STATE_TABLES,
    HistoryStore,
    journal_line,
    ledger_entries,
    merge_state,
)
from punctuality.plans.measures import counted_state, side_by_side
from punctuality.schema import STATE_KEYS
from punctuality.sources.journal import append_journal, latest_mark, typed_journal


def counted_on(journal: DataFrame) -> Column:
    """The day on which a flight's month was counted, as a column of flights:
    the earliest run date among journal lines that reach the month. NULL for
    months that no line reaches."""
    lines = typed_journal(journal).groupBy("last_period").agg(F.min("processed_on").alias("day"))
    # One row per month that was ever the last one.
    found = lines.where("last_period is not null and day is not null").collect()
    steps: list[tuple[int, dt.date]] = []
    for last, day in sorted(map(tuple, found), reverse=True):
        if steps and day >= steps[-1][1]:
            continue  # a later line reached this month on an earlier day
        steps.append((last, day))
    days = F.lit(None).cast("date")
    for last, day in steps:
        days = F.when(period() <= last, F.lit(day)).otherwise(days)
    return days


def held_archives(ledger: DataFrame) -> DataFrame:
    """(archive, period, flights) that the history holds according to its
    ledgers."""
    held = merge_counts([ledger.select("archive", "period", "flights")], ["archive", "period"], ["flights"])
    return held.where("flights > 0")


def missed_flights(flights: DataFrame, journal: DataFrame, ledger: DataFrame) -> DataFrame:
    """Flown flights of counted months that are not in the history.

    Where a ledger covers a month, those are the flights of archives that it
    doesn't hold for the month. Months counted by an older installation have no
    ledger; there, flights are missed that arrived after the day on which their
    month was counted, unless a correction has added them since."""
    mark = latest_mark(journal).last_period
    # One number per month.
    covered = [r["period"] for r in ledger.where("whole_month").select("period").distinct().collect()]
    late = F.to_date("loaded_at") > counted_on(journal)
    if covered:
        late = period().isin(covered) | late
    held = held_archives(ledger).select(F.col("archive").alias("__archive"), F.col("period").alias("__period"))
    return flights.where(flown() & period_at_or_before(mark) & late).join(
        held, (F.col("archive") == F.col("__archive")) & (period() == F.col("__period")), "left_anti"
    )


def _commit(
    store: HistoryStore,
    state: dict[str, DataFrame],
    ledger: DataFrame,
    run_id: int,
    run_date: dt.date | None,
) -> None:
    mark = latest_mark(store.journal())
    store.write_run(state, ledger, run_id)
    append_journal(
        journal_line(store.spark, mark, None, None, run_id, run_date), store.journal_path
    )


def correct_late_flights(
    store: HistoryStore, flights: DataFrame, run_date: dt.date | None = None
) -> DataFrame:
    """Add the missed flights to the store's history. Returns (measure, code,
    second_code, stored, added, corrected) for every key in the history or the
    missed flights. Without missed flights the store stays as it is."""
    journal = store.journal()
    previous = store.committed_run(latest_mark(journal))
    stored = store.state(previous)
    missed = missed_flights(flights, journal, store.ledger())
    added = counted_state(missed)
    if not added["airport_counts"].isEmpty():
        merged = {t: merge_state(stored[t], added[t], t) for t in STATE_TABLES}
        _commit(store, merged, ledger_entries(missed, whole_month=False), (previous or 0) + 1, run_date)
    return side_by_side(stored=stored, added=added).withColumn(
        "corrected", F.col("stored") + F.col("added")
    )


def _negative(table: str, counts: DataFrame) -> DataFrame:
    keys = STATE_KEYS[table]
    return counts.select(*keys, *[(-F.col(c)).alias(c) for c in counts.columns if c not in keys])


def _remaining(table: str, counts: DataFrame) -> DataFrame:
    """Counts without keys that have no flight left; causes always stay."""
    value = "departures" if table.endswith("_pairs") else "flights"
    return counts if table == "cause_totals" else counts.where(F.col(value) != 0)


def withdraw_archive(
    store: HistoryStore, flights: DataFrame, archive: str, run_date: dt.date | None = None
) -> DataFrame:
    """Take an archive's flights out of the store's history, as if it had never
    arrived. Returns (measure, code, second_code, before, withdrawn, after) for
    every key of the history before.

    flights must still hold the archive as it was counted; if its flights of a
    month differ in number from the ledger, nothing is changed and an error
    raised. An archive that the history doesn't hold, or no longer, changes
    nothing. correct_late_flights takes a corrected archive in again, also under
    the same name."""
    previous = store.committed_run(latest_mark(store.journal()))
    before = store.state(previous)
    held = held_archives(store.ledger()).where(F.col("archive") == archive)
    # An archive has a few months.
    expected = {row["period"]: row["flights"] for row in held.collect()}
    rows = flights.where(flown() & (F.col("archive") == archive) & period().isin(list(expected)))
    entries = ledger_entries(rows, whole_month=False)
    found = {row["period"]: row["flights"] for row in entries.collect()}
    if found != expected:
        raise ValueError(f"{archive} has other flights than those counted: {found}, not {expected}")
    withdrawn = counted_state(rows)
    if expected:
        left = {
            t: _remaining(t, merge_state(before[t], _negative(t, withdrawn[t]), t)) for t in STATE_TABLES
        }
        taken = entries.withColumn("flights", -F.col("flights"))
        _commit(store, left, taken, (previous or 0) + 1, run_date)
    return side_by_side(before=before, withdrawn=withdrawn).withColumn(
        "after", F.col("before") - F.col("withdrawn")
    )


def largest_archive(flights: DataFrame) -> str | None:
    """The archive with most rows, ties by the smallest name."""
    top = flights.groupBy("archive").count().orderBy(F.desc("count"), "archive").first()
    return None if top is None else top["archive"]
