"""The run journal: one quoted CSV line per successful run.

The journal is the commit record of the stored history. Its lines are not
in period order, so the high-water mark is the greatest last period over
all lines, never the last line. Lines written by this engine also carry
run_id, the history snapshot they commit; older lines have none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.parsing import parse_date, parse_integer
from punctuality.schema import JOURNAL_FIELDS, JOURNAL_WITH_RUN_DDL


def read_journal(spark: SparkSession, path: str) -> DataFrame:
    """The journal at path as text columns plus run_id; an absent journal
    reads as empty (no run yet). Header lines are dropped wherever they stand,
    and run_id is NULL in files that have the first six columns only."""
    try:
        lines = spark.read.schema(JOURNAL_WITH_RUN_DDL).option("escape", '"').csv(path)
        return lines.where(~F.col(JOURNAL_FIELDS[0]).eqNullSafe(JOURNAL_FIELDS[0]))
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error) and "Path does not exist" not in str(error):
            raise
        return no_journal(spark)


def no_journal(spark: SparkSession) -> DataFrame:
    """The journal before the first run."""
    return spark.createDataFrame([], JOURNAL_WITH_RUN_DDL)


def append_journal(line: DataFrame, path: str) -> None:
    """Append journal lines as one quoted CSV part file; the first file of a
    journal starts with a header.

    The write goes through Spark's output committer, so a line is either
    fully present or absent.
    """
    columns = JOURNAL_FIELDS + (["run_id"] if "run_id" in line.columns else [])
    (
        line.select(*[F.col(c).cast("string") for c in columns])
        .coalesce(1)
        .write.mode("append")
        .option("header", read_journal(line.sparkSession, path).isEmpty())
        .option("quoteAll", True)
        .option("escape", '"')
        .csv(path)
    )


def typed_journal(journal: DataFrame, *keep: str) -> DataFrame:
    """Journal lines with periods as yyyymm integers and the run date."""
    first = parse_integer(F.col("first_year")) * 100 + parse_integer(F.col("first_month"))
    last = parse_integer(F.col("last_year")) * 100 + parse_integer(F.col("last_month"))
    run_id = (
        parse_integer(F.col("run_id"), "bigint")
        if "run_id" in journal.columns
        else F.lit(None).cast("bigint")
    )
    return journal.select(
        "collected",
        "processed",
        parse_date(F.col("processed")).alias("processed_on"),
        first.cast("int").alias("first_period"),
        last.cast("int").alias("last_period"),
        run_id.alias("run_id"),
        *keep,
    )


def journal_lines(journal: DataFrame) -> DataFrame:
    """One row per distinct journal line (all six fields equal) with how
    often it was written."""
    counted = journal.groupBy(*JOURNAL_FIELDS).agg(F.count("*").cast("bigint").alias("lines"))
    return typed_journal(counted, "lines").select(
        "collected", "processed_on", "first_period", "last_period", "lines"
    )


def latest_mark_frame(journal: DataFrame) -> DataFrame:
    """One row: the greatest last period (0 when none), the smallest first
    period among lines holding it (0 when none), the line count and the
    greatest committed run_id (NULL when no line carries one)."""
    typed = typed_journal(journal)
    # (last_period, -first_period) packs "greatest last, then smallest
    # first" into one max over a struct.
    best = F.max(F.struct(F.col("last_period"), (-F.col("first_period")).alias("neg_first")))
    return typed.agg(
        best.alias("__best"),
        F.count("*").cast("bigint").alias("journal_lines"),
        F.max("run_id").alias("run_id"),
    ).select(
        F.coalesce(-F.col("__best.neg_first"), F.lit(0)).cast("int").alias("first_period"),
        F.coalesce(F.col("__best.last_period"), F.lit(0)).cast("int").alias("last_period"),
        "journal_lines",
        "run_id",
    )


@dataclass(frozen=True)
class Mark:
    """The journal's high-water mark: months up to last_period are counted."""

    first_period: int
    last_period: int
    journal_lines: int
    run_id: int | None

    @property
    def year(self) -> int:
        return self.last_period // 100


def latest_mark(journal: DataFrame) -> Mark:
    """Read the mark once, as one aggregated row, so that the refresh can
    filter the flight scan with literals the Parquet reader can prune on."""
    row = latest_mark_frame(journal).first()
    return Mark(
        int(row["first_period"]),
        int(row["last_period"]),
        int(row["journal_lines"]),
        None if row["run_id"] is None else int(row["run_id"]),
    )
