"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
from pathlib import Path

import duckdb

TABLES = [
    "flight_records",
    "archive_lines",
    "airports",
    "airlines",
    "run_journal",
    "airport_history",
    "airline_history",
    "weekday_history",
    "carrier_history",
    "route_history",
    "cause_history",
]
SQL_DIR = Path(__file__).resolve().parents[1] / "punctuality" / "plans" / "sql"


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")  # sums of doubles depend on their order
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same_rows(spark_df, names_rows):
    names, rows = names_rows
    assert spark_df.columns == names, (spark_df.columns, names)
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(rows)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)


def oracle_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
