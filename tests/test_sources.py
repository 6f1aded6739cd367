"""Sources and sinks: dictionary files, the run journal, absent state."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from punctuality.plans.export import write_report
from punctuality.plans.incremental import journal_line
from punctuality.sources.delimited import read_dictionary
from punctuality.sources.journal import Mark, append_journal, latest_mark, read_journal
from punctuality.sources.tables import read_or_empty


def test_dictionary_file(spark, tmp_path):
    path = Path(tmp_path) / "airports.csv"
    # Made-up dictionary lines: a quoted name with a comma, a repeated code,
    # a header repeated mid-file and a line without a name.
    path.write_text(
        "IATA_CODE,AIRPORT,CITY,STATE,COUNTRY,LATITUDE,LONGITUDE\n"
        'AAA,"Alpha, International",Town,ST,US,1.0,2.0\n'
        "BBB,Beta,Town,ST,US,,\n"
        "IATA_CODE,AIRPORT,CITY\n"
        "BBB,Beta Field,Town,ST,US,,\n"
        "CCC\n"
    )
    got = sorted(tuple(r) for r in read_dictionary(spark, str(path)).collect())
    assert got == [("AAA", "Alpha, International"), ("BBB", "Beta Field"), ("CCC", None)]


def test_journal_appends_and_reads_back(spark, tmp_path):
    path = str(Path(tmp_path) / "journal")
    assert read_journal(spark, path).count() == 0
    empty = Mark(0, 0, 0, None)
    first = journal_line(spark, empty, 201410, 201412, 1, dt.date(2015, 1, 25))
    append_journal(first, path)
    mark = latest_mark(read_journal(spark, path))
    assert (mark.first_period, mark.last_period, mark.run_id) == (201410, 201412, 1)
    second = journal_line(spark, mark, 201501, 201502, 2, dt.date(2015, 3, 9))
    append_journal(second, path)
    rows = read_journal(spark, path).orderBy("run_id").collect()
    assert [r["collected"] for r in rows] == [
        "октябрь 2014 года - декабрь 2014 года",
        "октябрь 2014 года - февраль 2015 года",
    ]
    assert [r["processed"] for r in rows] == ["25.01.2015", "09.03.2015"]
    # Only the file that began the journal has a header, which isn't read as data.
    parts = [part.read_text(encoding="utf-8") for part in Path(path).glob("part-*.csv")]
    assert sorted(p.startswith('"collected"') for p in parts) == [False, True]


def test_journal_of_six_columns_is_read(spark, tmp_path):
    """A made-up journal file as older installations write it."""
    path = tmp_path / "journal.csv"
    path.write_text(
        "collected,processed,first_month,first_year,last_month,last_year\n"
        '"a ""b"", c",25.01.2015,10,2014,12,2014\n',
        encoding="utf-8",
    )
    (row,) = read_journal(spark, str(path)).collect()
    assert (row["collected"], row["last_month"], row["run_id"]) == ('a "b", c', "12", None)


def test_dictionary_names_with_doubled_quotes(spark, tmp_path):
    """Made-up lines with quotes, a comma and a backslash in quoted names."""
    path = tmp_path / "airports.csv"
    path.write_text('IATA_CODE,AIRPORT\nAA,"The ""Old"" Field, West"\nBB,"back\\"\n', encoding="utf-8")
    got = {r["code"]: r["name"] for r in read_dictionary(spark, str(path)).collect()}
    assert got == {"AA": 'The "Old" Field, West', "BB": "back\\"}


def test_reports_keep_spaces_in_codes(spark, tmp_path):
    table = spark.createDataFrame([(" A", 'x "y"'), ("A ", "z\\")], "code string, name string")
    write_report(table, f"{tmp_path}/report")
    back = spark.read.options(header=True, escape='"').csv(f"{tmp_path}/report")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, table.collect()))


def test_mark_is_greatest_period_not_last_line(spark):
    journal = spark.createDataFrame(
        [
            ("a", "01.01.2015", "10", "2014", "6", "2015"),
            ("b", "02.01.2015", "11", "2014", "6", "2015"),
            ("c", "03.01.2015", "10", "2014", "3", "2015"),
        ],
        "collected string, processed string, first_month string, first_year string, "
        "last_month string, last_year string",
    )
    mark = latest_mark(journal)
    assert (mark.first_period, mark.last_period, mark.journal_lines) == (201410, 201506, 3)


def test_absent_state_reads_empty(spark, tmp_path):
    df = read_or_empty(spark, str(Path(tmp_path) / "missing"), "airport string, flights bigint")
    assert df.count() == 0 and df.columns == ["airport", "flights"]
