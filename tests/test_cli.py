"""The command line runs reports, ingest and refreshes end to end."""

from __future__ import annotations

import zipfile
from pathlib import Path

import pandas as pd
import pytest

from punctuality.__main__ import main
from punctuality.plans.export import read_export, read_report
from punctuality.plans.incremental import HistoryStore
from punctuality.sources.journal import read_journal


def test_report_to_csv(spark, sf0001, tmp_path):
    out = str(Path(tmp_path) / "top")
    assert main(["report", "top_airports", "--tables", sf0001, "--out", out], spark) == 0
    written = spark.read.option("header", True).csv(out)
    assert written.columns == ["Report", "Airport", "Airport name", "Flights"]
    assert written.count() == 10


def test_ingest_then_refresh(spark, sf0001, tmp_path):
    lines = pd.read_parquet(f"{sf0001}/archive_lines.parquet")
    inbox = Path(tmp_path) / "inbox"
    inbox.mkdir()
    for name, group in lines.groupby("archive"):
        with zipfile.ZipFile(inbox / name, "w") as bundle:
            for entry, part in group.groupby("entry"):
                bundle.writestr(entry, "\n".join(part.sort_values("line_no").line) + "\n")
    ingested = str(Path(tmp_path) / "ingested")
    assert main(["ingest", "--archives", str(inbox), "--out", ingested], spark) == 0
    store = str(Path(tmp_path) / "store")
    args = ["refresh", "--tables", sf0001, "--flights", f"{ingested}/flights", "--store", store]
    assert main(args, spark) == 0
    assert main(args, spark) == 0
    journal = read_journal(spark, f"{store}/journal")
    assert journal.count() == 2
    assert journal.select("last_year", "last_month").distinct().count() == 1


def test_archives_and_csv_dictionaries_to_reports(spark, sf0001, tmp_path):
    # A made-up flight after the imported months, between made-up airports.
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    with zipfile.ZipFile(inbox / "new.zip", "w") as bundle:
        bundle.writestr("part.csv", "2016,1,2,5,Q1,12,N12,Q2,Q3,,,-3,,,100,90,,,,,,,-4,,0\n")
    (tmp_path / "airports.csv").write_text('IATA_CODE,AIRPORT\nQ2,"First, made up"\nQ3,Second\n')
    (tmp_path / "airlines.csv").write_text("IATA_CODE,AIRLINE\nQ1,Made up\n")
    store, out = str(tmp_path / "store"), str(tmp_path / "out")
    assert main(["import-history", "--tables", sf0001, "--store", store], spark) == 0
    assert main(["ingest", "--archives", str(inbox), "--out", out], spark) == 0
    dictionaries = [x for n in ("airports", "airlines") for x in (f"--{n}", str(tmp_path / f"{n}.csv"))]
    args = ["refresh", "--flights", f"{out}/flights", "--store", store, "--lang", "ru", *dictionaries]
    assert main(args, spark) == 0
    routes = spark.read.parquet(f"{store}/reports/run_id=1/top_destinations_per_airport")
    new = routes.where("origin = 'Q2'").first().asDict()
    assert "First, made up" in new.values() and "Second" in new.values()
    days = spark.read.parquet(f"{store}/reports/run_id=1/weekday_on_time_arrivals")
    assert "пятница" in {str(v).lower() for row in days.collect() for v in row}


def test_export_versions_commit_together(spark, sf0001, tmp_path):
    from punctuality.plans.export import export_reports, read_export
    from punctuality.sources.tables import Tables

    t = Tables(spark, sf0001)
    out = str(Path(tmp_path) / "export")
    first = dict(tuple(r) for r in export_reports(spark, t.flight_records, t.airports, t.airlines, out).collect())
    assert first["top_airports"] == 10 and len(first) == 7
    # A second export with other settings replaces what readers see.
    export_reports(spark, t.flight_records, t.airports, t.airlines, out, n=3)
    assert read_export(spark, out, "top_airports").count() == 3
    assert (Path(out) / "version=1" / "top_airports").exists()


def test_run_correct_withdraw_and_export(spark, sf0001, tmp_path):
    # Made-up flights of two months and made-up dictionaries.
    inbox, out, store = tmp_path / "inbox", str(tmp_path / "out"), str(tmp_path / "store")
    inbox.mkdir()
    line = "2016,{},2,5,Q1,12,N12,Q2,Q3,,,-3,,,100,90,,,,,,,-4,,0\n"
    (tmp_path / "airports.csv").write_text("IATA_CODE,AIRPORT\nQ2,First\nQ3,Second\n")
    (tmp_path / "airlines.csv").write_text("IATA_CODE,AIRLINE\nQ1,Made up\n")
    common = ["--archives", str(inbox), "--out", out, "--store", store]
    common += [x for n in ("airports", "airlines") for x in (f"--{n}", str(tmp_path / f"{n}.csv"))]

    def deliver(name: str, text: str) -> None:
        with zipfile.ZipFile(inbox / name, "w") as bundle:
            bundle.writestr("part.csv", text)

    airports = lambda: {
        r["airport"]: r["flights"]
        for r in HistoryStore(spark, store).committed_state()["airport_counts"].collect()
    }
    deliver("1.zip", line.format(1) + line.format(2) + "short line\n")
    assert main(["run", *common, "--lang", "ru", "--set", "top_airports=1:asc"], spark) == 0
    assert airports() == {"Q2": 2, "Q3": 2}
    shown = read_report(spark, f"{store}/exports/run_id=1/top_airports").collect()
    assert [r[1] for r in shown] == ["Q2"]
    deliver("2.zip", line.format(1))
    assert main(["run", *common], spark) == 0
    assert airports() == {"Q2": 2, "Q3": 2}
    history = ["--store", store, "--flights", f"{out}/flights"]
    assert main(["correct", *history], spark) == 0
    assert airports() == {"Q2": 3, "Q3": 3}
    assert main(["withdraw", *history, "--archive", "1.zip"], spark) == 0
    assert airports() == {"Q2": 1, "Q3": 1}
    # The withdrawn archive still lies in the inbox.
    assert main(["run", *common], spark) == main(["correct", *history], spark) == 0
    assert airports() == {"Q2": 1, "Q3": 1}
    exported = str(tmp_path / "exported")
    assert main(["export", "--tables", sf0001, "--out", exported, "--set", "top_airports=3"], spark) == 0
    assert read_export(spark, exported, "top_airports").count() == 3
    with pytest.raises(SystemExit):
        main(["export", "--tables", sf0001, "--out", exported, "--set", "no_report=3"], spark)
