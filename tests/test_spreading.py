"""Large tasks are split before flights are grouped or learned from."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from punctuality.operators import spreading
from punctuality.plans import audits, classifier, cleaning, summary
from punctuality.schema import FLIGHT_COLUMN_NAMES


def _codes(rows, *codes):
    return rows.sparkSession.createDataFrame([(c, c) for c in codes], "code string, name string")


QUERIES = {
    "duplicate_flight_rows": audits.duplicate_flight_rows,
    "redelivered_flights": audits.redelivered_flights,
    "clean_flights": lambda rows: cleaning.clean_flights(rows, _codes(rows, "LAX", "JFK"), _codes(rows, "AA")),
    "punctuality_summary": summary.punctuality_summary,
}


@pytest.fixture(scope="module")
def flights(spark):
    """Made-up flights, each delivered four times, twice in the same archive."""
    n = F.col("id") % 150
    given = {
        "year": 2015 + n % 2, "month": 1 + n % 12, "day": 1 + n % 28, "flight_number": n, "cancelled": F.lit(0),
        "airline": F.lit("AA"), "origin": F.lit("JFK"), "dest": F.when(n % 3 == 0, " lax").otherwise("LAX"),
        "departure_delay": n - 75, "arrival_delay": n - 70, "scheduled_time": F.lit(90), "elapsed_time": 60 + n,
        "archive": F.when(F.col("id") < 300, "a.zip").otherwise("b.zip"),
        "loaded_at": F.when(F.col("id") < 300, F.lit("2016-01-01")).otherwise(F.lit("2016-02-01")).cast("timestamp"),
    }
    rows = spark.range(600).select(*[given.get(c, F.lit(1)).alias(c) for c in FLIGHT_COLUMN_NAMES])
    numbers = [c for c, kind in rows.dtypes if kind == "bigint" and not c.endswith("_delay")]
    return rows.withColumns({c: F.col(c).cast("int") for c in numbers}).coalesce(1)


def test_copies_of_one_row_are_split_too(spark):
    rows = spark.range(1000).select(F.lit("same").alias("x")).coalesce(1)
    parts = spreading.in_bounded_parts(rows, 100)
    sizes = [r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) < 200
    assert spreading.in_bounded_parts(rows, 1000) is rows


@pytest.mark.parametrize("name", QUERIES)
def test_groupings_split_large_tasks(flights, monkeypatch, name):
    whole = QUERIES[name](flights)
    monkeypatch.setattr(spreading, "PART_ROWS", 50)
    split = QUERIES[name](flights)
    assert "monotonically_increasing_id" in split._jdf.queryExecution().toString()
    assert sorted(map(str, split.collect())) == sorted(map(str, whole.collect())) != []


def test_classifier_splits_large_tasks(flights, monkeypatch):
    split = []
    deal = spreading.in_bounded_parts
    monkeypatch.setattr(classifier, "in_bounded_parts", lambda rows: split.append(deal(rows, 100)) or split[-1])
    found = classifier.late_arrival_classifier(flights).first()
    assert split[0].rdd.getNumPartitions() > 1 and found["auc"] >= 0.8
