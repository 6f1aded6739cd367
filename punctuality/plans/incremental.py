"""Incremental refresh: add new months to stored history and rebuild the
reports from it.

Stored history holds only additive counts and sums (schema.STATE_DDL), one
snapshot per committed run under <store>/state/<table>/run_id=<n>/. The
run journal (<store>/journal/) is the commit record: a snapshot counts only
once a journal line names its run_id. A refresh

1. reads the journal once for the high-water mark (the greatest last month
   already counted) and the last committed run;
2. scans only flown rows of months after the mark, filtered on year and
   month literals so that the Parquet scan prunes older months, and
   reduces them in one pass to a compact per-route summary written to the
   store (this cuts the lineage, so a lost executor never re-reads the
   flights);
3. merges the summary into the last committed snapshot and writes snapshot
   run n+1 of all six tables, then the seven reports;
4. appends the journal line for run n+1 last.

A run that stops before step 4 leaves an uncommitted snapshot that nobody
reads; the next attempt recomputes run n+1 from snapshot n and overwrites
it, so no flight is counted twice. A run with nothing new appends a line
with the same range that points at the unchanged snapshot n.

Each snapshot comes with a ledger of what its run added, per archive and
month (schema.LEDGER_DDL). It tells a stream which batches are stored, keeps
streams and batch runs from counting a month twice, and lets
plans.corrections add late flights and take archives out again.

History written by older installations (per-key counts, but one row per
departure or per delayed flight for three tables) is converted once by
import_legacy_history into snapshot 0.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.labels import period_label
from punctuality.functions.parsing import parse_integer
from punctuality.functions.predicates import (
    flown,
    has_breakdown,
    on_time_arrival,
    on_time_departure,
    on_time_duration,
    period,
    period_after,
    period_at_or_before,
)
from punctuality.operators.aggregates import cause_totals, causes_long, merge_counts
from punctuality.operators.ranking import in_one_part
from punctuality.plans import reports
from punctuality.plans.reports import ReportSettings
from punctuality.schema import CAUSES, LEDGER_DDL, STATE_DDL, STATE_KEYS
from punctuality.session import shared_folder
from punctuality.sources.journal import Mark, append_journal, latest_mark, read_journal
from punctuality.sources.tables import read_or_empty, read_parquet

STATE_TABLES = list(STATE_DDL)

# ------------------------------------------------------------ state algebra


def compact_airport_history(history: DataFrame) -> DataFrame:
    return merge_counts([history.select("airport", "flights")], ["airport"], ["flights"])


def compact_airline_history(history: DataFrame) -> DataFrame:
    return merge_counts([history.select("airline", "flights")], ["airline"], ["flights"])


def compact_weekday_history(history: DataFrame) -> DataFrame:
    """Weekday history keyed by day text; the text is read as an integer."""
    typed = history.select(
        parse_integer(F.col("day_of_week")).alias("day_of_week"), F.col("flights")
    )
    return merge_counts([typed], ["day_of_week"], ["flights"])


def compact_carrier_history(history: DataFrame) -> DataFrame:
    """One row per stored departure -> departures per (airport, airline)."""
    return history.groupBy("airport", "airline").agg(F.count("*").cast("bigint").alias("departures"))


def compact_route_history(history: DataFrame) -> DataFrame:
    """One row per stored departure -> departures per (origin, dest)."""
    return history.groupBy("origin", "dest").agg(F.count("*").cast("bigint").alias("departures"))


def compact_cause_history(history: DataFrame) -> DataFrame:
    """One row per stored breakdown -> five per-cause totals."""
    return cause_totals(history)


def compact_legacy_history(legacy: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Legacy history tables (schema.LEGACY_HISTORY_DDL) as state tables."""
    return {
        "airport_counts": compact_airport_history(legacy["airport_history"]),
        "airline_counts": compact_airline_history(legacy["airline_history"]),
        "weekday_counts": compact_weekday_history(legacy["weekday_history"]),
        "carrier_pairs": compact_carrier_history(legacy["carrier_history"]),
        "route_pairs": compact_route_history(legacy["route_history"]),
        "cause_totals": compact_cause_history(legacy["cause_history"]),
    }


def new_flown_rows(flights: DataFrame, mark: int) -> DataFrame:
    """Flown rows of months strictly after the mark."""
    return flights.where(period_after(mark) & flown())


def flight_summary(flown_rows: DataFrame) -> DataFrame:
    """One pass over flown rows, reduced per (origin, dest, airline,
    day_of_week): every count the six state tables need, plus the month
    range. Its size is bounded by routes x carriers x 7, not by flights."""
    aggs = [
        F.count("*").alias("rows"),
        F.count_if(on_time_duration()).alias("duration_ok"),
        F.count_if(on_time_departure()).alias("departure_ok"),
        F.count_if(on_time_arrival()).alias("arrival_ok"),
        F.count_if(has_breakdown()).alias("breakdowns"),
        F.min(period()).alias("first_period"),
        F.max(period()).alias("last_period"),
    ]
    for c in CAUSES:
        aggs.append(F.count_if(F.col(c) > 0).alias(f"{c}_flights"))
        aggs.append(F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"{c}_minutes"))
    return flown_rows.groupBy("origin", "dest", "airline", "day_of_week").agg(*aggs)


def partials_from_summary(summary: DataFrame) -> dict[str, DataFrame]:
    """The six state tables' contributions of the summarised rows."""

    def positive(df: DataFrame, column: str) -> DataFrame:
        return df.where(F.col(column) > 0)

    ends = summary.select(
        F.explode(
            F.array(
                F.struct(F.col("origin").alias("airport"), F.col("rows").alias("flights")),
                F.struct(F.col("dest").alias("airport"), F.col("rows").alias("flights")),
            )
        ).alias("__e")
    ).select("__e.airport", "__e.flights")
    summed_causes = summary.agg(
        F.sum("breakdowns").alias("breakdowns"),
        *[F.sum(f"{c}_{kind}").alias(f"{c}_{kind}") for c in CAUSES for kind in ("flights", "minutes")],
    )
    return {
        "airport_counts": merge_counts([ends], ["airport"], ["flights"]),
        "airline_counts": positive(
            merge_counts(
                [summary.select("airline", F.col("duration_ok").alias("flights"))],
                ["airline"],
                ["flights"],
            ),
            "flights",
        ),
        "weekday_counts": positive(
            merge_counts(
                [summary.select("day_of_week", F.col("arrival_ok").alias("flights"))],
                ["day_of_week"],
                ["flights"],
            ),
            "flights",
        ),
        "carrier_pairs": positive(
            merge_counts(
                [
                    summary.select(
                        F.col("origin").alias("airport"),
                        "airline",
                        F.col("departure_ok").alias("departures"),
                    )
                ],
                ["airport", "airline"],
                ["departures"],
            ),
            "departures",
        ),
        "route_pairs": positive(
            merge_counts(
                [summary.select("origin", "dest", F.col("departure_ok").alias("departures"))],
                ["origin", "dest"],
                ["departures"],
            ),
            "departures",
        ),
        "cause_totals": causes_long(summed_causes),
    }


def partials_from_flights(flown_rows: DataFrame) -> dict[str, DataFrame]:
    """The six state contributions computed straight from flown rows."""
    return partials_from_summary(flight_summary(flown_rows))


def merge_state(stored: DataFrame, new: DataFrame, table: str) -> DataFrame:
    """Stored state plus new contributions, by key."""
    keys = STATE_KEYS[table]
    columns = [c.split()[0] for c in STATE_DDL[table].split(", ")]
    values = [c for c in columns if c not in keys]
    return merge_counts([stored.select(*columns), new.select(*columns)], keys, values)


def reports_from_state(
    state: dict[str, DataFrame],
    airports: DataFrame,
    airlines: DataFrame,
    n: int = 10,
    ascending: bool = False,
    lang: str = "en",
    settings: dict[str, ReportSettings] | None = None,
) -> dict[str, DataFrame]:
    """The seven reports built from state tables instead of flight rows. A
    report that settings leave out takes n and ascending."""
    chosen = reports.all_settings(settings, n, ascending)
    cut = {name: (s.n, s.ascending, lang) for name, s in chosen.items()}
    carriers = state["carrier_pairs"].withColumnRenamed("airport", "origin")
    return {
        "top_airports": reports.rank_airports(state["airport_counts"], airports, *cut["top_airports"]),
        "top_on_time_airlines": reports.rank_airlines(
            state["airline_counts"], airlines, *cut["top_on_time_airlines"]
        ),
        "top_airlines_per_airport": reports.rank_carriers(
            carriers, airports, airlines, *cut["top_airlines_per_airport"]
        ),
        "top_destinations_per_airport": reports.rank_routes(
            state["route_pairs"], airports, *cut["top_destinations_per_airport"]
        ),
        "weekday_on_time_arrivals": reports.order_weekdays(
            state["weekday_counts"], chosen["weekday_on_time_arrivals"].ascending, lang
        ),
        "delay_cause_counts": reports.cause_counts_report(state["cause_totals"]),
        "delay_cause_shares": reports.cause_shares_report(state["cause_totals"]),
    }


def partials_per_table(flown_rows: DataFrame) -> dict[str, DataFrame]:
    """The six state contributions, each counted straight from the flown
    rows with one aggregate. Used when only some tables are evaluated (a
    single refreshed report); a full refresh, which needs all six, goes
    through the shared summary instead."""
    return {
        "airport_counts": reports.airport_counts(flown_rows),
        "airline_counts": reports.airline_on_time_counts(flown_rows),
        "weekday_counts": reports.weekday_arrivals(flown_rows),
        "carrier_pairs": reports.carrier_departures(flown_rows).withColumnRenamed(
            "origin", "airport"
        ),
        "route_pairs": reports.route_departures(flown_rows),
        "cause_totals": reports.cause_state(flown_rows),
    }


def refreshed_state(
    flights: DataFrame, mark: int, legacy: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """State after adding months past the mark to legacy history, as a
    lazy plan (nothing is written); each table costs one pass over the new
    months."""
    stored = compact_legacy_history(legacy)
    new = partials_per_table(new_flown_rows(flights, mark))
    return {t: merge_state(stored[t], new[t], t) for t in STATE_TABLES}


# ------------------------------------------------------------ journal lines


def journal_line(spark: SparkSession, mark: Mark, new_first: int | None, new_last: int | None,
                 run_id: int | None, run_date: dt.date | None = None) -> DataFrame | None:
    """The journal line recording the cumulative range after this run, or
    None when neither the journal nor the new rows hold any month."""
    firsts = [p for p in (mark.first_period if mark.last_period else 0, new_first or 0) if p]
    lasts = [p for p in (mark.last_period, new_last or 0) if p]
    if not firsts or not lasts:
        return None
    first, last = min(firsts), max(lasts)
    processed = (
        F.lit(run_date.strftime("%d.%m.%Y"))
        if run_date is not None
        else F.date_format(F.current_date(), "dd.MM.yyyy")
    )
    row = spark.range(1).select(
        F.lit(first).alias("first_period"), F.lit(last).alias("last_period")
    )
    return row.select(
        period_label(F.col("first_period"), F.col("last_period")).alias("collected"),
        processed.alias("processed"),
        F.lit(first % 100).alias("first_month"),
        F.lit(first // 100).alias("first_year"),
        F.lit(last % 100).alias("last_month"),
        F.lit(last // 100).alias("last_year"),
        F.lit(run_id).cast("bigint").alias("run_id"),
    )


def typed_line(line: DataFrame) -> DataFrame:
    """A journal line with its numbers as integers."""
    return line.select(
        "collected",
        "processed",
        *[F.col(c).cast("int").alias(c) for c in ("first_month", "first_year", "last_month", "last_year")],
    )


def journal_entry_after(
    spark: SparkSession, flights: DataFrame, journal: DataFrame, run_date: dt.date | None = None
) -> DataFrame:
    """The line a refresh would append, without writing anything."""
    mark = latest_mark(journal)
    rng = new_flown_rows(flights, mark.last_period).agg(
        F.min(period()).alias("first"), F.max(period()).alias("last")
    ).first()
    line = journal_line(spark, mark, rng["first"], rng["last"], None, run_date)
    if line is None:
        return spark.createDataFrame(
            [], "collected string, processed string, first_month int, first_year int, "
            "last_month int, last_year int"
        )
    return typed_line(line)


# ------------------------------------------------------------ the store


@dataclass
class HistoryStore:
    """Folder holding the journal, state snapshots and report outputs."""

    spark: SparkSession
    root: str

    @property
    def journal_path(self) -> str:
        return f"{self.root}/journal"

    def snapshot_path(self, table: str, run_id: int) -> str:
        return f"{self.root}/state/{table}/run_id={run_id}"

    @property
    def import_path(self) -> str:
        """Present if history was imported without any journal line."""
        return f"{self.root}/imported"

    def ledger_path(self, run_id: int) -> str:
        return f"{self.root}/ledger/run_id={run_id}"

    def ledger(self) -> DataFrame:
        """The ledgers of all committed runs, with their run_id."""
        found = read_or_empty(self.spark, f"{self.root}/ledger", f"{LEDGER_DDL}, run_id bigint")
        committed = self.journal().select(parse_integer(F.col("run_id"), "bigint").alias("run_id"))
        return found.join(committed.distinct(), "run_id", "left_semi")

    def report_path(self, report: str, run_id: int) -> str:
        return f"{self.root}/reports/run_id={run_id}/{report}"

    def journal(self) -> DataFrame:
        return read_journal(self.spark, self.journal_path)

    def snapshot(self, table: str, run_id: int | None) -> DataFrame:
        """A run's table; empty before the first run. A snapshot that is
        missing is an error, not an empty history."""
        if run_id is None:
            return self.spark.createDataFrame([], STATE_DDL[table])
        return read_parquet(self.spark, self.snapshot_path(table, run_id), STATE_DDL[table])

    def state(self, run_id: int | None) -> dict[str, DataFrame]:
        return {t: self.snapshot(t, run_id) for t in STATE_TABLES}

    def committed_state(self) -> dict[str, DataFrame]:
        return self.state(self.committed_run(latest_mark(self.journal())))

    def committed_run(self, mark: Mark) -> int | None:
        """The run whose snapshot holds the history up to the mark."""
        if mark.run_id is not None:
            return mark.run_id
        imported = read_or_empty(self.spark, self.import_path, "run_id bigint").first()
        return None if imported is None else imported["run_id"]

    def write_snapshot(self, table: str, df: DataFrame, run_id: int) -> None:
        # A repartition, not coalesce: the final aggregate keeps its own tasks.
        df.select(*[c.split()[0] for c in STATE_DDL[table].split(", ")]).repartition(
            _state_files(table)
        ).write.mode("overwrite").parquet(self.snapshot_path(table, run_id))

    def write_run(
        self, state: dict[str, DataFrame], ledger: DataFrame, run_id: int
    ) -> None:
        """Tables of a run and its ledger. They count once a journal line
        names the run; what a stopped run left under its number is replaced."""
        columns = [c.split()[0] for c in LEDGER_DDL.split(", ")]
        writes = [lambda t=table: self.write_snapshot(t, state[t], run_id) for table in state]
        writes.append(
            lambda: ledger.select(*columns)
            .repartition(1)
            .write.mode("overwrite")
            .parquet(self.ledger_path(run_id))
        )
        _run_together(writes)


def ledger_entries(
    flown_rows: DataFrame, source: str = "", batch: int | None = None, whole_month: bool = True
) -> DataFrame:
    """The ledger of a run that adds these flown rows; its size is bounded by
    archives and months."""
    return (
        flown_rows.groupBy("archive", period().alias("period"))
        .agg(F.count("*").alias("flights"))
        .select(
            F.lit(source).alias("source"),
            F.lit(batch).cast("bigint").alias("batch"),
            F.lit(whole_month).alias("whole_month"),
            "archive",
            "period",
            "flights",
        )
    )


def _run_together(actions) -> None:
    """Run independent Spark writes from parallel threads, so their small
    jobs share the cluster instead of queueing one after another."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        for future in [pool.submit(action) for action in actions]:
            future.result()


def _state_files(table: str) -> int:
    """State tables are bounded by their key counts; pair tables get a few
    files so that readers can split them, the others one."""
    return 8 if table in ("carrier_pairs", "route_pairs") else 1


@dataclass
class Takeover:
    """Journal and history of an older installation, stored as snapshot 0 but
    not committed yet. Its journal lines get run_id 0; they are appended
    together with the line of the refresh that follows, if there is one."""

    journal: DataFrame

    def commit(self, store: HistoryStore, line: DataFrame | None = None) -> None:
        lines = self.journal if line is None else self.journal.unionByName(_as_text(line))
        if lines.isEmpty():
            # Without any line a marker commits the snapshot.
            run_id = F.lit(0).cast("bigint").alias("run_id")
            store.spark.range(1).select(run_id).write.mode("overwrite").parquet(store.import_path)
        else:
            append_journal(lines, store.journal_path)


def _as_text(line: DataFrame) -> DataFrame:
    return line.select(*[F.col(c).cast("string").alias(c) for c in line.columns])


def take_over_history(
    store: HistoryStore, journal: DataFrame, legacy: dict[str, DataFrame]
) -> Takeover:
    """Convert an older installation's history into snapshot 0 of a store
    without runs. Nothing counts before the result is committed."""
    compacted = compact_legacy_history(legacy)
    _run_together(
        [lambda t=table: store.write_snapshot(t, compacted[t], 0) for table in compacted]
    )
    run_id = F.lit("0").alias("run_id")
    return Takeover(journal.select(*journal.columns[:6], run_id))


def import_legacy_history(
    store: HistoryStore, journal: DataFrame, legacy: dict[str, DataFrame]
) -> None:
    """Take over an older installation's journal and history as a run of its
    own."""
    take_over_history(store, journal, legacy).commit(store)


# ------------------------------------------------------------ the refresh


@dataclass
class RefreshResult:
    run_id: int
    mark: Mark
    new_rows: int
    line: DataFrame | None
    reports: dict[str, DataFrame] = field(default_factory=dict)


class Refresh:
    """One refresh attempt, in steps: plan (read mark, summarise new
    rows), write_state, write_reports, commit. refresh() runs them all."""

    def __init__(
        self,
        store: HistoryStore,
        flights: DataFrame,
        airports: DataFrame,
        airlines: DataFrame,
        run_date: dt.date | None = None,
        n: int = 10,
        ascending: bool = False,
        after: int | None = None,
        source: str = "",
        batch: int | None = None,
        lang: str = "en",
        settings: dict[str, ReportSettings] | None = None,
        takeover: Takeover | None = None,
    ):
        self.store = store
        self.spark = store.spark
        self.airports = airports
        self.airlines = airlines
        self.run_date = run_date
        self.settings = reports.all_settings(settings, n, ascending)
        self.lang = lang
        self.takeover = takeover
        journal = takeover.journal if takeover else store.journal()
        self.mark = latest_mark(journal)
        self.previous_run = 0 if takeover else store.committed_run(self.mark)
        self.run_id = (self.previous_run or 0) + 1
        # A stream moves the journal's mark with every batch but goes on
        # adding to the months after the mark it started from.
        new_rows = new_flown_rows(flights, self.mark.last_period if after is None else after)
        self.ledger = ledger_entries(new_rows, source, batch)
        # Later steps read the checkpointed summary, a small table, instead
        # of scanning the flights again.
        shared_folder(self.spark)
        self.summary = flight_summary(new_rows).checkpoint()
        totals = self.summary.agg(
            F.sum("rows").alias("rows"),
            F.min("first_period").alias("first"),
            F.max("last_period").alias("last"),
        ).first()
        self.new_rows = int(totals["rows"] or 0)
        self.new_first = totals["first"]
        self.new_last = totals["last"]

    @property
    def has_new_rows(self) -> bool:
        return self.new_rows > 0

    @property
    def changes_state(self) -> bool:
        """A first run stores its state even if no flight was flown."""
        return self.has_new_rows or self.previous_run is None

    def merged_state(self) -> dict[str, DataFrame]:
        stored = self.store.state(self.previous_run)
        new = partials_from_summary(self.summary)
        return {t: merge_state(stored[t], new[t], t) for t in STATE_TABLES}

    def write_state(self, tables: list[str] | None = None) -> None:
        if not self.changes_state:
            return
        merged = self.merged_state()
        chosen = {t: merged[t] for t in tables or STATE_TABLES}
        self.store.write_run(chosen, self.ledger, self.run_id)

    @property
    def committed_run(self) -> int | None:
        """The snapshot this run's journal line points at."""
        return self.run_id if self.changes_state else self.previous_run

    def write_reports(self) -> dict[str, DataFrame]:
        state = self.store.state(self.committed_run)
        built = reports_from_state(
            state, self.airports, self.airlines, lang=self.lang, settings=self.settings
        )

        def write(name: str) -> None:
            in_one_part(built[name]).write.mode("overwrite").parquet(
                self.store.report_path(name, self.run_id)
            )

        _run_together([lambda n=name: write(n) for name in built])
        return {
            name: self.spark.read.parquet(self.store.report_path(name, self.run_id))
            for name in built
        }

    def commit(self) -> DataFrame | None:
        line = journal_line(
            self.spark, self.mark, self.new_first, self.new_last, self.committed_run, self.run_date
        )
        if self.takeover:
            self.takeover.commit(self.store, line)
        elif line is not None:
            append_journal(line, self.store.journal_path)
        return line


def refresh(
    store: HistoryStore,
    flights: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    run_date: dt.date | None = None,
    n: int = 10,
    ascending: bool = False,
    with_reports: bool = True,
    lang: str = "en",
    settings: dict[str, ReportSettings] | None = None,
) -> RefreshResult:
    """Run a whole refresh: summarise, store history, write reports (unless
    with_reports is False, as in a backfill), then commit the journal
    line."""
    attempt = Refresh(
        store, flights, airports, airlines, run_date, n, ascending, lang=lang, settings=settings
    )
    attempt.write_state()
    written = attempt.write_reports() if with_reports else {}
    line = attempt.commit()
    return RefreshResult(attempt.committed_run, attempt.mark, attempt.new_rows, line, written)


def state_total(df: DataFrame, column: str) -> int:
    return int(df.agg(F.sum(column)).first()[0] or 0)


def replay_months(
    store: HistoryStore, flights: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Load the flown months one after another through repeated refreshes
    into store, as a backfill would: step i offers the rows of months up to
    the i-th month, so only that month is new. Returns one row per step
    with the journal range, the rows added and the stored airport total.

    The list of months is one small aggregate; every step is a normal
    distributed refresh.
    """
    spark = store.spark
    months = [
        r["period"]
        for r in flights.where(flown()).select(period().alias("period")).distinct().orderBy("period").collect()
    ]
    steps = []
    for step, month in enumerate(months, start=1):
        offered = flights.where(period_at_or_before(month))
        result = refresh(store, offered, airports, airlines, with_reports=False)
        line = result.line.first()
        total = state_total(store.snapshot("airport_counts", result.run_id), "flights")
        steps.append(
            (
                step,
                int(line["first_year"]) * 100 + int(line["first_month"]),
                int(line["last_year"]) * 100 + int(line["last_month"]),
                result.new_rows,
                total,
            )
        )
    return spark.createDataFrame(
        steps,
        "step int, first_period int, last_period int, added_rows bigint, airport_total bigint",
    )


def consistency_check(store: HistoryStore, result: RefreshResult) -> DataFrame:
    """After a refresh, compare each committed state table with its
    predecessor: the airport total must have grown by exactly two per new
    flight. One row per table with its stored row count and totals."""
    spark = store.spark
    previous = store.state(store.committed_run(result.mark))
    current = store.state(result.run_id)
    rows = []
    for table in STATE_TABLES:
        value = "departures" if table.endswith("_pairs") else "flights"
        rows.append(
            (
                table,
                current[table].count(),
                state_total(previous[table], value),
                state_total(current[table], value),
            )
        )
    checked = spark.createDataFrame(
        rows, "state_table string, rows bigint, total_before bigint, total_after bigint"
    )
    return checked.withColumn(
        "counted_once",
        F.when(
            F.col("state_table") == "airport_counts",
            F.col("total_after") - F.col("total_before") == F.lit(2 * result.new_rows),
        ),
    )


def state_rows_changed(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> int:
    """Rows that differ between two states, counted in both directions over
    all six tables (duplicates respected)."""
    changed = 0
    for table in STATE_TABLES:
        changed += before[table].exceptAll(after[table]).count()
        changed += after[table].exceptAll(before[table]).count()
    return changed
