"""Archive line parsing against a plain-Python classifier, and the ZIP
reader against the lines it was built from."""

from __future__ import annotations

import csv
import datetime as dt
import re
import zipfile
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F

from punctuality import jobs
from punctuality.plans import ingest
from punctuality.schema import ARCHIVE_LINE_DDL
from punctuality.sources import archive
from punctuality.sources.tables import Tables

INTEGER = re.compile(r"^-?[0-9]+$")


def brute_force(line: str, line_no: int):
    """(kind, reason, fields) of one archive line, by the documented rules."""
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1 and text.startswith("﻿"):
        text = text[1:]
    if text == "":
        return "blank", None, []
    fields = next(csv.reader([text]))
    if fields and fields[0] == "YEAR":
        return "header", None, fields
    if len(fields) < 25:
        return "rejected", "too_few_fields", fields
    for pos, reason in ((0, "bad_year"), (1, "bad_month"), (24, "bad_cancelled")):
        if not INTEGER.match(fields[pos].strip(" ")):
            return "rejected", reason, fields
    return "accepted", None, fields


def _expected(lines: pd.DataFrame) -> pd.DataFrame:
    out = lines.copy()
    parsed = [brute_force(l, n) for l, n in zip(out.line, out.line_no)]
    out["kind"] = [p[0] for p in parsed]
    out["reason"] = [p[1] for p in parsed]
    out["fields"] = [p[2] for p in parsed]
    return out


def _int_or_none(fields, pos):
    if pos >= len(fields):
        return None
    value = fields[pos].strip(" ")
    return int(value) if INTEGER.match(value) else None


# Lines made up for the test, covering each kind of damage.
MADE_UP_LINES = [
    "﻿YEAR,MONTH,DAY,DAY_OF_WEEK,AIRLINE,FLIGHT_NUMBER,TAIL_NUMBER,ORIGIN_AIRPORT",
    '2015,1,2,5,AA,12,"N1,2",AAA,BBB,,,-3,,,100,90,,,,,,,-5,,0,,,,,,',
    "2015,1,2,5,AA,12,N12,AAA,BBB,,,12.0,,,100,NA,,,,,,, -5,,0,,1,0,0,20,0\r",
    "",
    "\r",
    "2015,1,2,5,AA,12,N12,AAA,BBB,,,3,,,100",
    "20l5,1,2,5,AA,12,N12,AAA,BBB,,,3,,,100,90,,,,,,,4,,0",
    "2015,O1,2,5,AA,12,N12,AAA,BBB,,,3,,,100,90,,,,,,,4,,0",
    "2015,1,2,5,AA,12,N12,AAA,BBB,,,3,,,100,90,,,,,,,4,,",
    "2015,1,2,5,aa ,12,N12,AAA,AAA,,,3,,,100,90,,,,,,,4,,2,Bxxxxxxxxxxxxxxxxxxxxxxxx",
    "YEAR,MONTH,DAY",
    "﻿2015,1,2,5,AA,12,N12,AAA,BBB,,,3,,,100,90,,,,,,,4,,0",
    "2015,1,2,5,AA,12,N12,AAA,BBB,,,3,,,100,90,,,,,,,20,,0,,-5,,10,,",
    "2015,1,2,5,,12,N12,,BBB,,,3,,,100,90,,,,,,,20,,0",
    '2015,1,2,5,AA,12,"N""1,2",AAA,BBB,,,-3,,,100,90,,,,,,,-5,,0,,,,,,',
    '2015,1,2,5,AA,12,N"1"2,AAA,BBB,,,-3,,,100,90,,,,,,,-5,,0,,,,,,',
]


def _made_up_frame():
    rows = [
        ("made_up.zip", "made_up/part_001.csv", i + 1, line, dt.datetime(2015, 2, 1))
        for i, line in enumerate(MADE_UP_LINES)
    ]
    return pd.DataFrame(rows, columns=["archive", "entry", "line_no", "line", "loaded_at"])


def _check_classification(spark, lines_pd: pd.DataFrame):
    lines = spark.createDataFrame(lines_pd, ARCHIVE_LINE_DDL)
    got = archive.classify_lines(lines).toPandas().sort_values(["archive", "entry", "line_no"])
    want = _expected(lines_pd).sort_values(["archive", "entry", "line_no"])
    assert list(got.kind) == list(want.kind)
    assert [r if isinstance(r, str) else None for r in got.reason] == list(want.reason)
    accepted = want[want.kind == "accepted"]
    got_acc = got[got.kind == "accepted"]
    for pos, name in ((7, "origin"), (8, "dest"), (4, "airline")):
        assert list(got_acc[name]) == [f[pos] for f in accepted.fields]
    for pos, name in ((11, "departure_delay"), (22, "arrival_delay"), (15, "elapsed_time"),
                      (26, "air_system_delay"), (29, "late_aircraft_delay")):
        got_values = [None if pd.isna(v) else int(v) for v in got_acc[name]]
        assert got_values == [_int_or_none(f, pos) for f in accepted.fields], name


def test_made_up_lines(spark):
    _check_classification(spark, _made_up_frame())


def test_table_lines(spark, sf0001, odd):
    for folder in (sf0001, odd):
        _check_classification(spark, pd.read_parquet(f"{folder}/archive_lines.parquet"))


def test_entry_summary_adds_up(spark, odd):
    summary = jobs.archive_entry_summary(spark, odd).toPandas()
    parts = summary[["header_lines", "blank_lines", "accepted_lines", "rejected_lines"]].sum(axis=1)
    assert (parts == summary.lines).all()
    raw = pd.read_parquet(f"{odd}/archive_lines.parquet")
    assert summary.lines.sum() == len(raw)
    assert summary.crlf_lines.sum() == raw.line.str.endswith("\r").sum()


def test_ingest_writes_partitioned_flights_and_quarantine(spark, sf0001, scratch):
    from punctuality.plans.ingest import ingest_lines

    lines = Tables(spark, sf0001).archive_lines
    stored = ingest_lines(lines, scratch)
    assert {p.name.split("=")[0] for p in Path(scratch, "flights", "run=1").iterdir() if p.is_dir()} == {"year"}
    classified = archive.classify_lines(lines)
    assert stored.flights.count() == classified.where("kind = 'accepted'").count()
    assert stored.rejects.count() == classified.where("kind = 'rejected'").count()


def test_ingest_adds_new_archives_only(spark, tmp_path):
    # Made-up archives with characters that a URI would escape.
    from punctuality.plans.ingest import ingest_zip_archives, read_ingested_flights

    inbox, out = tmp_path / "in box", str(tmp_path / "out")
    inbox.mkdir()
    good = "2015,1,2,5,AA,{},N12,AAA,BBB,,,3,,,100,90,,,,,,,4,,0\n"
    for number, name in enumerate(["a b.zip", "50%20.zip", "c#1.zip"]):
        with zipfile.ZipFile(inbox / name, "w") as bundle:
            bundle.writestr("part.csv", good.format(number) + "broken\n")
        for _ in range(2):
            stored = ingest_zip_archives(spark, str(inbox), out)
            assert stored.rejects.count() == number + 1
            flights = read_ingested_flights(spark, f"{out}/flights")
            got = sorted(r.flight_number for r in flights.collect())
            assert got == list(range(number + 1))


def test_withdrawn_archive_may_be_delivered_again(spark, tmp_path):
    # Made-up lines: one flight and one broken line in each archive.
    out = str(tmp_path)

    def deliver(day, **flight_of):
        stamp = dt.datetime(2015, 2, day)
        good = "2015,1,2,5,AA,{},N12,AAA,BBB,,,3,,,100,90,,,,,,,4,,0"
        rows = [
            (f"{name}.zip", "part.csv", line_no, line, stamp)
            for name, flight in flight_of.items()
            for line_no, line in enumerate([good.format(flight), f"broken {flight}"], 1)
        ]
        return numbers(ingest.ingest_lines(spark.createDataFrame(rows, ARCHIVE_LINE_DDL), out))

    def numbers(stored):
        broken = sorted(int(r["line"].split()[1]) for r in stored.rejects.collect())
        assert sorted(r["flight_number"] for r in stored.flights.collect()) == broken
        return broken

    assert deliver(1, a=1, b=2) == [1, 2]
    assert deliver(2, b=3) == [1, 2]
    for _ in range(2):
        ingest.withdraw_ingested(spark, f"{out}/flights", "b.zip")
        assert numbers(ingest.read_ingest(spark, out)) == [1]
    assert deliver(1, b=2) == [1]
    assert deliver(2, b=3) == [1, 3]
    ingest.withdraw_ingested(spark, f"{out}/flights", "b.zip")
    ingest.withdraw_ingested(spark, f"{out}/flights", "a.zip")
    assert numbers(ingest.read_ingest(spark, out)) == []
    assert deliver(3, a=4, b=5) == [4, 5]


def test_zip_round_trip(spark, sf0001, tmp_path):
    raw = pd.read_parquet(f"{sf0001}/archive_lines.parquet")
    folder = tmp_path / "archives"
    folder.mkdir()
    for name, group in raw.groupby("archive"):
        with zipfile.ZipFile(folder / name, "w", zipfile.ZIP_DEFLATED) as bundle:
            for entry, lines in group.groupby("entry"):
                ordered = lines.sort_values("line_no")
                assert list(ordered.line_no) == list(range(1, len(ordered) + 1))
                bundle.writestr(entry, "\n".join(ordered.line) + "\n")
    (folder / "notes.txt").write_text("not an archive\n")
    want = sorted(tuple(r) for r in raw[["archive", "entry", "line_no", "line"]].itertuples(index=False))
    for whole_files in (False, True):
        read = archive.read_zip_archives(spark, str(folder), whole_files=whole_files)
        got = sorted(tuple(r) for r in read.select("archive", "entry", "line_no", "line").collect())
        assert got == want


def test_zip_entries_spread_over_tasks_and_stream_long_entries(spark, tmp_path):
    # Made-up archive: one long entry (more than one block),
    # several short ones, a folder entry, an empty entry and CRLF lines.
    folder = tmp_path / "archives"
    folder.mkdir()
    long_lines = [f"line {i} " + "x" * 100 for i in range(archive.ZIP_BLOCK_BYTES // 100)]
    with zipfile.ZipFile(folder / "big.zip", "w", zipfile.ZIP_DEFLATED) as bundle:
        bundle.writestr("part_0/", "")
        bundle.writestr("part_0/long.csv", "\n".join(long_lines) + "\n")
        for i in range(1, 6):
            bundle.writestr(f"part_{i}.csv", f"a{i}\r\nb{i}\n")
        bundle.writestr("empty.csv", "")
    entries = archive.zip_entries(spark, str(folder))
    assert sorted(r.entry for r in entries.collect()) == sorted(
        ["part_0/long.csv", "empty.csv"] + [f"part_{i}.csv" for i in range(1, 6)]
    )
    read = archive.read_zip_archives(spark, str(folder))
    tasks = read.groupBy(F.spark_partition_id().alias("task")).count().count()
    assert tasks > 1
    rows = read.select("entry", "line_no", "line").collect()
    long_read = sorted((r.line_no, r.line) for r in rows if r.entry == "part_0/long.csv")
    assert long_read == [(i + 1, text) for i, text in enumerate(long_lines)]
    short = sorted(
        (r.entry, r.line_no, r.line)
        for r in rows
        if r.entry.startswith("part_") and r.entry != "part_0/long.csv"
    )
    assert short == [
        (f"part_{i}.csv", n, text)
        for i in range(1, 6)
        for n, text in ((1, f"a{i}\r"), (2, f"b{i}"))
    ]
    assert not [r for r in rows if r.entry == "empty.csv"]


def test_large_month_is_written_by_several_tasks(spark, sf0001, scratch):
    from punctuality.plans.ingest import ingest_lines

    lines = Tables(spark, sf0001).archive_lines
    accepted = archive.accepted_flights(archive.classify_lines(lines))
    per_month = {(r.year, r.month): r["count"] for r in accepted.groupBy("year", "month").count().collect()}
    rows_per_file = max(per_month.values()) // 4
    # Adaptive execution merges small shuffle partitions (below 1 MB by
    # default), which at this size would hide the buckets; turn that off
    # for this run.
    key_conf = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key_conf)
    spark.conf.set(key_conf, "false")
    try:
        stored = ingest_lines(lines, scratch, rows_per_file=rows_per_file)
    finally:
        spark.conf.set(key_conf, before)
    for (year, month), rows in per_month.items():
        folder = Path(scratch, "flights", "run=1", f"year={year}", f"month={month}")
        files = [p for p in folder.iterdir() if p.name.endswith(".parquet")]
        buckets = -(-rows // rows_per_file)
        assert 1 <= len(files) <= buckets
        if buckets >= 4:
            assert len(files) >= 2
    key = ["archive", "entry", "line_no"]
    got = sorted(tuple(r) for r in stored.flights.select(*key).collect())
    assert got == sorted(tuple(r) for r in accepted.select(*key).collect())


def test_entry_listing_does_not_read_file_contents(spark, tmp_path):
    folder = tmp_path / "archives"
    folder.mkdir()
    with zipfile.ZipFile(folder / "one.zip", "w") as bundle:
        bundle.writestr("one.csv", "a\n")
    plan = archive.zip_entries(spark, str(folder))._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "binaryFile" in line or "BinaryFile" in line]
    assert scan, plan
    assert all("content" not in line for line in scan), scan


def test_zip_lines_in_blocks_and_invalid_bytes(spark, tmp_path, monkeypatch):
    # Made-up lines: blocks end within lines, a line is longer than a block,
    # and one has bytes that are no valid UTF-8.
    flight = b"2015,1,2,5,C1,12,N12,A,B,,,-3,,,100,90,,,,,,,-4,,0"
    lines = [flight, b"", flight.replace(b"N12", b"\xff\xfe"), "é,ß".encode(), b"x" * 300, flight + b"\r", b"end"]
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as bundle:
        bundle.writestr("part.csv", b"\n".join(lines))
        bundle.writestr("empty.csv", b"")
    for size in (1, 7, 64, 1 << 20):
        monkeypatch.setattr(archive, "ZIP_BLOCK_BYTES", size)
        with zipfile.ZipFile(tmp_path / "a.zip") as bundle:
            found = list(archive._line_batches(bundle, "part.csv", "a.zip", dt.datetime(2015, 2, 1)))
        texts = [t for b in found for t in b.column("line").cast("binary").to_pylist()]
        assert texts == lines
        assert [n for b in found for n in b.column("line_no").to_pylist()] == list(range(1, 8))
    stored = ingest.ingest_zip_archives(spark, str(tmp_path), str(tmp_path / "out"))
    assert stored.flights.count() == 2
    rejects = {r["line_no"]: (r["reason"], r["line"]) for r in stored.rejects.collect()}
    assert rejects[3] == ("bad_encoding", flight.decode().replace("N12", "��"))
    assert {n: reason for n, (reason, _) in rejects.items() if n != 3} == dict.fromkeys((4, 5, 7), "too_few_fields")
