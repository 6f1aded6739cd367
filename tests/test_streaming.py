"""Streaming operators over deliveries the test writes itself: results
equal a brute-force computation whatever the batch size, and a query
restarted from its checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os
import time
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from punctuality.schema import FLIGHT_COLUMN_NAMES
from punctuality.streaming import counts

# Deliveries made up for the test: (archive, loaded_at, [(year, month, origin, dest, cancelled)]).
# B brings a late January row, D a January row more than three months late,
# E arrives at the same time as D in a separate file, and rows repeat.
DELIVERIES = [
    ("A", dt.datetime(2015, 2, 1, 3), [(2015, 1, "AAA", "BBB", 0), (2015, 1, "AAA", "BBB", 0)]),
    ("B", dt.datetime(2015, 3, 1, 3), [(2015, 2, "BBB", "CCC", 0), (2015, 1, "CCC", "AAA", 0)]),
    ("C", dt.datetime(2015, 7, 1, 3), [(2015, 2, "AAA", "AAA", 0), (2015, 6, "AAA", "CCC", 1)]),
    ("D", dt.datetime(2015, 9, 1, 3), [(2015, 1, "CCC", "BBB", 0), (2015, 8, "BBB", "AAA", 2)]),
    ("E", dt.datetime(2015, 9, 1, 3), [(2015, 7, "AAA", "BBB", 0)]),
    ("F", dt.datetime(2015, 10, 1, 3), [(2015, 9, "BBB", "CCC", 0), (2015, 8, "AAA", "AAA", 0)]),
]


def _frame(archive, loaded_at, rows):
    records = []
    for year, month, origin, dest, cancelled in rows:
        record = dict.fromkeys(FLIGHT_COLUMN_NAMES)
        record.update(year=year, month=month, day=1, day_of_week=1, airline="XA",
                      flight_number=1, origin=origin, dest=dest, cancelled=cancelled,
                      archive=archive, loaded_at=loaded_at)
        records.append(record)
    return pd.DataFrame(records, columns=FLIGHT_COLUMN_NAMES)


SCHEMA = pa.schema(
    [(c, pa.int32()) for c in ("year", "month", "day", "day_of_week")]
    + [("airline", pa.string()), ("flight_number", pa.int32()), ("origin", pa.string()), ("dest", pa.string())]
    + [(c, pa.int32()) for c in ("departure_delay", "scheduled_time", "elapsed_time", "arrival_delay", "cancelled")]
    + [(c, pa.int64()) for c in ("air_system_delay", "security_delay", "airline_delay", "late_aircraft_delay", "weather_delay")]
    + [("archive", pa.string()), ("loaded_at", pa.timestamp("us"))]
)


def _land(folder: Path, deliveries) -> None:
    folder.mkdir(exist_ok=True)
    base = time.time() - 1000
    for i, (archive, loaded_at, rows) in enumerate(DELIVERIES):
        if archive not in deliveries:
            continue
        path = folder / f"delivery-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pandas(_frame(archive, loaded_at, rows), schema=SCHEMA, preserve_index=False), path)
        os.utime(path, (base + i, base + i))


def _all_rows():
    return pd.concat([_frame(*d) for d in DELIVERIES], ignore_index=True)


def _expected_late():
    f = _all_rows()
    f["period"] = f.year * 100 + f.month
    prior = f.groupby("loaded_at").period.max().sort_index().cummax().shift(1)
    f["late"] = f.period < f.loaded_at.map(prior)
    return {a: (len(g), int(g.late.sum())) for a, g in f.groupby("archive")}


def _expected_lateness():
    f = _all_rows()
    times = sorted(f.loaded_at.unique())
    earlier = {t: max([u for u in times if u < t], default=pd.NaT) for t in times}
    f = f[f.cancelled != 1].copy()
    deadline = pd.to_datetime(pd.DataFrame({"year": f.year, "month": f.month, "day": 1})) + pd.DateOffset(months=3)
    f["late"] = deadline < f.loaded_at.map(earlier)
    f["period"] = f.year * 100 + f.month
    out = {}
    for p, g in f.groupby("period"):
        if (~g.late).sum() > 0:
            out[p] = (int((~g.late).sum()), int(g.late.sum()))
    return out


def _run(spark, tmp_path, files_per_batch, start, result):
    landing, work = Path(tmp_path) / "landing", str(Path(tmp_path) / "work")
    _land(landing, {"A", "B", "C"})
    start(counts.flight_stream(spark, str(landing), files_per_batch), f"{work}/out", f"{work}/cp").awaitTermination()
    _land(landing, {"D", "E", "F"})
    start(counts.flight_stream(spark, str(landing), files_per_batch), f"{work}/out", f"{work}/cp").awaitTermination()
    return result(spark, f"{work}/out")


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_late_row_audit(spark, tmp_path, files_per_batch):
    got = _run(spark, tmp_path, files_per_batch, counts.start_late_row_audit, counts.late_row_audit)
    assert {r["archive"]: (r["rows"], r["late_rows"]) for r in got.collect()} == _expected_late()


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_monthly_counts_with_lateness(spark, tmp_path, files_per_batch):
    got = _run(spark, tmp_path, files_per_batch, counts.start_monthly_counts_with_lateness,
               counts.monthly_counts_with_lateness)
    assert {r["period"]: (r["flown_rows"], r["dropped_rows"]) for r in got.collect()} == _expected_lateness()


def test_airport_counts_survive_restart(spark, tmp_path):
    got = _run(spark, tmp_path, 2, counts.start_airport_counts, counts.running_totals)
    f = _all_rows()
    f = f[f.cancelled != 1]
    want = pd.concat([f.origin, f.dest]).value_counts().to_dict()
    assert {r["airport"]: r["flights"] for r in got.collect()} == want


def test_airport_totals_are_kept_in_few_parts(spark, tmp_path):
    """Every batch opens all parts, however many the session's shuffles have."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        _land(tmp_path / "landing", {"A", "B"})
        flights = counts.flight_stream(spark, str(tmp_path / "landing"))
        counts.start_airport_counts(flights, str(tmp_path / "out"), str(tmp_path / "cp")).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [p for p in (tmp_path / "cp" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(parts) == counts.AIRPORT_PARTS


def test_totals_stay_readable_while_the_stream_goes_on(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")

    def run():
        flights = counts.flight_stream(spark, str(landing))
        counts.start_cause_totals(flights, out, str(tmp_path / "cp")).awaitTermination()
        return counts.running_totals(spark, out)

    _land(landing, {"A", "B"})
    early = run()
    _land(landing, {"C", "D"})
    late = run()
    assert early.count() == late.count() == 5
