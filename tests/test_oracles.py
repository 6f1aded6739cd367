"""Every query with reference SQL returns exactly the rows DuckDB computes
from the same tables, on the regular and on the deliberately dirty data."""

from __future__ import annotations

import pytest

from punctuality import jobs
from tests.helpers import SQL_DIR, assert_same_rows, duckdb_rows, oracle_sql

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    assert_same_rows(df, duckdb_rows(sf0001, oracle_sql(name)))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_on_dirty_tables(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, duckdb_rows(odd, oracle_sql(name)))
