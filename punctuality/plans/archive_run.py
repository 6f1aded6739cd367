"""The whole run at once: delivered archives to stored history and reports.

Everything that a run stores waits for the two small writes at its end: the
list of its archives, and the journal line. A run that stops before them leaves
nothing that readers see, and the next one replaces it. If it stops between
the two, the next run finds the flights and counts them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from punctuality.plans.export import presentable, write_report
from punctuality.plans.incremental import HistoryStore, Refresh, take_over_history
from punctuality.plans.ingest import IngestResult, stage_lines
from punctuality.plans.reports import ReportSettings, all_settings
from punctuality.sources.journal import latest_mark


@dataclass
class ArchiveRun:
    new_rows: int
    line: DataFrame | None
    reports: dict[str, DataFrame]
    ingested: IngestResult


def run_archives(
    store: HistoryStore,
    lines: DataFrame,
    out: str,
    airports: DataFrame,
    airlines: DataFrame,
    journal: DataFrame | None = None,
    legacy: dict[str, DataFrame] | None = None,
    settings: dict[str, ReportSettings] | None = None,
    lang: str = "en",
    run_date: dt.date | None = None,
) -> ArchiveRun:
    """Store the lines of new archives in out as typed flights and rejected
    lines, add the months after the store's mark to its history and write the
    seven reports, as Parquet and, for readers, as CSV in <store>/exports.

    A store without runs first takes over the journal and the six history tables
    of an older installation, if they are given; later runs ignore them."""
    staged = stage_lines(lines, out)
    new_store = store.committed_run(latest_mark(store.journal())) is None
    takeover = take_over_history(store, journal, legacy) if legacy and new_store else None
    attempt = Refresh(
        store, staged.flights, airports, airlines, run_date, lang=lang, settings=settings, takeover=takeover
    )
    attempt.write_state()
    reports = attempt.write_reports()
    for name, shown in all_settings(settings).items():
        path = f"{store.root}/exports/run_id={attempt.run_id}/{name}"
        write_report(presentable(name, reports[name], shown.n, shown.ascending, lang), path)
    ingested = staged.commit()
    return ArchiveRun(attempt.new_rows, attempt.commit(), reports, ingested)
