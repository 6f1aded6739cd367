"""Reports on a small hand-made fixture with worked-out results, edge
cases of the share formula, and the shape of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from punctuality.plans import approximate, reports
from punctuality.schema import FLIGHT_DDL

# Flights made up for the test: boundaries, ties, missing values, unknown
# codes (ZZZ, XQ), a cancelled flight and a share of exactly 3.125%.
# year, month, dow, airline, origin, dest, dep, sched, elapsed, arr, cancelled, 5 causes
FIXTURE = [
    (2014, 12, 1, "XA", "AAA", "BBB", 0, 100, 100, 0, 0, None, None, None, None, None),
    (2014, 12, 1, "XA", "AAA", "BBB", -5, 100, 104, -1, 0, None, None, None, None, None),
    (2014, 12, 2, "XB", "AAA", "CCC", -1, 90, 80, -11, 0, None, None, None, None, None),
    (2015, 1, 2, "XB", "AAA", "BBB", 0, 90, 120, 30, 0, 30, 0, 0, 0, 0),
    (2015, 1, 3, "XC", "AAA", "ZZZ", -2, 60, None, None, 0, None, None, None, None, None),
    (2015, 1, 7, "XA", "BBB", "AAA", 70, 100, 90, 60, 0, 0, 0, 20, 40, 0),
    (2015, 1, 7, "XB", "BBB", "CCC", -3, 50, None, None, 1, None, None, None, None, None),
    (2015, 1, 5, "XQ", "CCC", "AAA", None, 80, 75, -5, 0, None, None, None, None, None),
    (2015, 2, 1, "XC", "AAA", "CCC", -4, 60, 55, -9, 0, None, None, None, None, None),
    (2015, 2, 6, "XB", "BBB", "AAA", 65, 50, 55, 70, 0, 5, 5, 10, 0, 50),
]


@pytest.fixture()
def flights(spark):
    rows = [
        (y, m, 1, dow, al, 1, o, d, dep, s, e, arr, c, *causes, "a.zip", None)
        for (y, m, dow, al, o, d, dep, s, e, arr, c, *causes) in FIXTURE
    ]
    return spark.createDataFrame(rows, FLIGHT_DDL)


@pytest.fixture()
def airports(spark):
    return spark.createDataFrame(
        [("AAA", "Alpha"), ("BBB", "Beta"), ("CCC", "Gamma"), ("AAA", "Aardvark")], "code string, name string"
    )


@pytest.fixture()
def airlines(spark):
    return spark.createDataFrame([("XA", "Ex A"), ("XB", "Ex B"), ("XC", "Ex C")], "code string, name string")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_airports(flights, airports):
    got = _rows(reports.top_airports(flights, airports))
    assert got == [("AAA", "Alpha", 9), ("BBB", "Beta", 5), ("CCC", "Gamma", 3), ("ZZZ", "Unknown code (ZZZ)", 1)]
    bottom = _rows(reports.top_airports(flights, airports, n=2, ascending=True))
    assert bottom == [("ZZZ", "Unknown code (ZZZ)", 1), ("CCC", "Gamma", 3)]


def test_top_on_time_airlines(flights, airlines):
    got = _rows(reports.top_on_time_airlines(flights, airlines))
    assert got == [("XA", "Ex A", 2), ("XB", "Ex B", 1), ("XC", "Ex C", 1), ("XQ", "Unknown code (XQ)", 1)]


def test_carriers_per_airport_keep_ties(flights, airports, airlines):
    got = _rows(reports.top_airlines_per_airport(flights, airports, airlines).select("origin", "airline", "rank", "departures"))
    assert got == [("AAA", "XA", 1, 2), ("AAA", "XB", 1, 2), ("AAA", "XC", 1, 2)]


def test_destinations_per_airport(flights, airports):
    got = _rows(reports.top_destinations_per_airport(flights, airports).select("origin", "dest", "rank", "departures"))
    assert got == [("AAA", "BBB", 1, 3), ("AAA", "CCC", 2, 2), ("AAA", "ZZZ", 3, 1)]


def test_weekdays(flights):
    got = _rows(reports.weekday_on_time_arrivals(flights))
    assert got == [(1, "Monday", 3), (2, "Tuesday", 1), (5, "Friday", 1)]


def test_delay_causes(flights):
    assert [r[1] for r in _rows(reports.delay_cause_counts(flights))] == [2, 1, 2, 1, 1]
    shares = [r[2] for r in _rows(reports.delay_cause_shares(flights))]
    assert shares == ["21.88%", "3.13%", "18.75%", "25.00%", "31.25%"]


def test_shares_with_negative_minutes_and_empty_input(spark, flights):
    negative = flights.withColumn("weather_delay", F.when(F.col("weather_delay") == 50, -50).otherwise(F.col("weather_delay")))
    got = dict((r[0], r[2]) for r in _rows(reports.delay_cause_shares(negative)))
    # total = 35 + 5 + 30 + 40 - 50 = 60
    assert got["weather_delay"] == "-83.33%"
    assert got["air_system_delay"] == "58.33%"
    empty = flights.where(F.lit(False))
    assert [r[2] for r in _rows(reports.delay_cause_shares(empty))] == [None] * 5
    assert [r[1] for r in _rows(reports.delay_cause_counts(empty))] == [0] * 5
    assert _rows(reports.top_airports(empty, spark.createDataFrame([], "code string, name string"))) == []


def test_weekday_outside_range_keeps_row(flights):
    odd = flights.withColumn("day_of_week", F.when(F.col("day_of_week") == 5, 0).otherwise(F.col("day_of_week")))
    got = dict((r[0], r[1]) for r in _rows(reports.weekday_on_time_arrivals(odd, lang="ru")))
    assert got == {1: "понедельник", 2: "вторник", 0: None}


def test_approximate_top_airports_bounds(spark, sf0001):
    from punctuality.sources.tables import Tables

    flights = Tables(spark, sf0001).flight_records
    exact = {r["airport"]: r["flights"] for r in reports.airport_counts(flights).collect()}
    total = sum(exact.values())
    got = {r["airport"]: r["flights"] for r in approximate.approx_top_airports(flights).collect()}
    for code, count in exact.items():
        if count >= 0.01 * total:
            assert code in got
        if count < 0.005 * total:
            assert code not in got
    for code, estimate in got.items():
        assert abs(estimate - exact[code]) <= 0.001 * total


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_limits_and_group_limits(spark, sf0001):
    from punctuality.sources.tables import Tables

    t = Tables(spark, sf0001)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "TakeOrderedAndProject" in _plan(reports.top_airports(t.flight_records, t.airports))
        ranked = reports.top_airlines_per_airport(t.flight_records, t.airports, t.airlines)
        plan = _plan(ranked)
        assert "WindowGroupLimit" in plan
        assert "BroadcastHashJoin" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        scan = _plan(reports.airport_counts(t.flight_records))
        assert "ReadSchema: struct<origin:string,dest:string,cancelled:int>" in scan
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_refresh_scan_prunes_by_month(spark, sf0001):
    from punctuality.plans.incremental import new_flown_rows
    from punctuality.sources.tables import Tables

    plan = _plan(new_flown_rows(Tables(spark, sf0001).flight_records, 201506))
    assert "PushedFilters: [" in plan and "GreaterThan(year,2015)" in plan


def test_approximate_distinct_and_quantiles(spark, sf0001):
    from punctuality.sources.tables import Tables

    flights = Tables(spark, sf0001).flight_records
    flown = flights.where(~F.col("cancelled").eqNullSafe(1))
    exact = {
        r["origin"]: r["n"]
        for r in flown.groupBy("origin").agg(F.count_distinct("dest").alias("n")).collect()
    }
    for r in approximate.approx_destinations_per_airport(flights).collect():
        truth = exact[r["origin"]]
        assert abs(r["destinations"] - truth) <= max(0.05 * truth, 1 if truth < 20 else 0)

    values = {}
    for r in flown.where(F.col("arrival_delay").isNotNull()).select("airline", "arrival_delay").collect():
        values.setdefault(r["airline"], []).append(r["arrival_delay"])
    for r in approximate.approx_arrival_delay_quantiles(flights).collect():
        delays = values[r["airline"]]
        n = len(delays)
        assert r["flights"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in delays
            assert sum(d < v for d in delays) <= (q + 0.01) * n
            assert sum(d <= v for d in delays) >= (q - 0.01) * n


def test_reports_do_not_depend_on_partitioning(spark, sf0001):
    from punctuality.sources.tables import Tables

    t = Tables(spark, sf0001)
    base = t.flight_records
    shuffled = base.repartition(13, "archive")
    for build in (
        lambda f: reports.top_airports(f, t.airports),
        lambda f: reports.top_airlines_per_airport(f, t.airports, t.airlines),
        lambda f: reports.delay_cause_shares(f),
        lambda f: reports.weekday_on_time_arrivals(f),
    ):
        assert _rows(build(base)) == _rows(build(shuffled))


@pytest.mark.parametrize("n,ascending", [(10, False), (3, True)])
def test_reports_from_one_summary_equal_direct_reports(spark, odd, n, ascending):
    from punctuality.plans.export import all_reports
    from punctuality.sources.tables import Tables

    t = Tables(spark, odd)
    f = t.flight_records
    direct = {
        "top_airports": reports.top_airports(f, t.airports, n, ascending),
        "top_on_time_airlines": reports.top_on_time_airlines(f, t.airlines, n, ascending),
        "top_airlines_per_airport": reports.top_airlines_per_airport(
            f, t.airports, t.airlines, n, ascending
        ),
        "top_destinations_per_airport": reports.top_destinations_per_airport(
            f, t.airports, n, ascending
        ),
        "weekday_on_time_arrivals": reports.weekday_on_time_arrivals(f, ascending),
        "delay_cause_counts": reports.delay_cause_counts(f),
        "delay_cause_shares": reports.delay_cause_shares(f),
    }
    built = all_reports(f, t.airports, t.airlines, n, ascending)
    assert sorted(built) == sorted(direct)
    for name, df in direct.items():
        assert built[name].columns == df.columns, name
        assert sorted(map(tuple, built[name].collect()), key=str) == sorted(
            map(tuple, df.collect()), key=str
        ), name


def test_exported_reports_do_not_rescan_flights(spark, sf0001):
    from punctuality.plans.export import all_reports
    from punctuality.sources.tables import Tables

    t = Tables(spark, sf0001)
    built = all_reports(t.flight_records, t.airports, t.airlines)
    for name, df in built.items():
        assert "flight_records" not in _plan(df), name
    assert "flight_records" in _plan(reports.top_airports(t.flight_records, t.airports))
