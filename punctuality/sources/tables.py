"""Parquet sources: flight rows, dictionaries, journal and history tables.

Every table is read under its declared schema; Spark then prunes columns
and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from punctuality.schema import (
    AIRLINES_DDL,
    AIRPORTS_DDL,
    ARCHIVE_LINE_DDL,
    FLIGHT_DDL,
    JOURNAL_DDL,
    LEGACY_HISTORY_DDL,
)

TABLE_DDL = {
    "flight_records": FLIGHT_DDL,
    "archive_lines": ARCHIVE_LINE_DDL,
    "airports": AIRPORTS_DDL,
    "airlines": AIRLINES_DDL,
    "run_journal": JOURNAL_DDL,
    **LEGACY_HISTORY_DDL,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet under a fixed DDL schema."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables stored as <folder>/<name>.parquet."""
    return read_parquet(spark, table_path(folder, name), TABLE_DDL[name])


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet, or an empty table of that schema if nothing is stored
    at path yet (a first run)."""
    try:
        df = read_parquet(spark, path, schema)
        df.schema  # resolves the path now, so a missing one is caught here
        return df
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error) and "Path does not exist" not in str(error):
            raise
        return spark.createDataFrame([], schema)


class Tables:
    """Lazy access to the tables of one folder: tables.flight_records, ..."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_DDL:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
