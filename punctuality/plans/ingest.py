"""Archive ingest: raw archive lines to a typed flight table.

Accepted lines are stored as Parquet partitioned by year and month, so a
refresh that adds months after its mark reads only those months' folders.
Rejected lines go to a quarantine table with their reason. Each ingest adds
the archives that are new.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.schema import INGESTED_FLIGHT_COLUMNS, ddl
from punctuality.session import shared_folder
from punctuality.sources import archive
from punctuality.sources.tables import read_or_empty

ARCHIVES_DDL = "archive string, run int, loaded_at timestamp"
QUARANTINE_DDL = "archive string, entry string, line_no bigint, line string, reason string"


@dataclass
class IngestResult:
    flights: DataFrame
    rejects: DataFrame


# Rows per written flight file; a month with more rows is written by
# several tasks.
ROWS_PER_FILE = 4_000_000


def spread_by_month(flights: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Flights shuffled so that each month is written by
    ceil(rows / rows_per_file) tasks: a small month becomes one file, and a
    month holding a large share of all rows is split over many tasks
    instead of one. The bucket of a row is a hash of its line address, so
    a retried task gets the same rows. The per-month counts are one row per
    month present, which bounds the broadcast side."""
    per_month = flights.groupBy(F.col("year").alias("__year"), F.col("month").alias("__month")).agg(
        F.ceil(F.count("*") / F.lit(rows_per_file)).cast("int").alias("__buckets")
    )
    bucket = F.pmod(F.xxhash64("archive", "entry", "line_no"), F.col("__buckets"))
    return (
        flights.join(
            F.broadcast(per_month),
            flights["year"].eqNullSafe(per_month["__year"])
            & flights["month"].eqNullSafe(per_month["__month"]),
        )
        .withColumn("__bucket", bucket)
        .repartition("year", "month", "__bucket")
        .select(*flights.columns)
    )


@dataclass
class StagedIngest:
    """Lines that a run has stored but not committed. flights has those of all
    committed runs too."""

    spark: SparkSession
    out: str
    run: int
    archives: DataFrame

    @property
    def flights(self) -> DataFrame:
        return _flights(self.spark, f"{self.out}/flights", self.run)

    def commit(self) -> IngestResult:
        """List the run's archives, from which on readers see it."""
        self.archives.write.mode("append").parquet(_archives_path(f"{self.out}/flights"))
        return read_ingest(self.spark, self.out)


def stage_lines(lines: DataFrame, out: str, rows_per_file: int = ROWS_PER_FILE) -> StagedIngest:
    """Classify the lines of archives that <out> does not hold yet and store
    accepted flights in <out>/flights (by run, year and month) and rejected
    lines in <out>/quarantine. An archive is known by its name; after
    a withdrawal, a later one of that name is new.

    Every run writes folders of its own. Readers never see one that was not
    committed, and the next run replaces it. One ingest at a time may write to a
    folder."""
    path = f"{out}/flights"
    run = (_listed(lines.sparkSession, path).agg(F.max("run")).first()[0] or 0) + 1
    new = lines.join(
        seen_archives(lines.sparkSession, path),
        archive.is_seen(F.col("archive"), F.col("loaded_at")),
        "left_anti",
    )
    return _stage(new, out, run, rows_per_file)


def ingest_batch(lines: DataFrame, out: str, batch_id: int) -> None:
    """Store and commit one batch of a stream of archive lines, whose archives
    may go on in later batches. A batch that is committed already is skipped.
    The stream needs a folder of its own."""
    run = batch_id + 1
    if _listed(lines.sparkSession, f"{out}/flights").where(F.col("run") == run).isEmpty():
        _stage(lines, out, run, ROWS_PER_FILE).commit()


def _stage(lines: DataFrame, out: str, run: int, rows_per_file: int) -> StagedIngest:
    spark = lines.sparkSession
    flights_path, quarantine_path = f"{out}/flights", f"{out}/quarantine"
    # Checkpointed, so that the archives are parsed once for all outputs.
    shared_folder(spark)
    stored = archive.classify_lines(lines).select(*archive.INGEST_COLUMNS).checkpoint()

    spread_by_month(archive.accepted_flights(stored), rows_per_file).write.mode(
        "overwrite"
    ).partitionBy("year", "month").parquet(f"{flights_path}/run={run}")
    archive.rejected_lines(stored).write.mode("overwrite").parquet(f"{quarantine_path}/run={run}")
    names = stored.groupBy("archive").agg(F.lit(run).alias("run"), F.max("loaded_at").alias("loaded_at"))
    return StagedIngest(spark, out, run, names)


def ingest_lines(lines: DataFrame, out: str, rows_per_file: int = ROWS_PER_FILE) -> IngestResult:
    """Store the lines of new archives as stage_lines does, and commit them."""
    return stage_lines(lines, out, rows_per_file).commit()


def _archives_path(flights_path: str) -> str:
    return f"{flights_path.rstrip('/')}-archives"


def _withdrawn_path(flights_path: str) -> str:
    return f"{flights_path.rstrip('/')}-withdrawn"


def _listed(spark: SparkSession, flights_path: str) -> DataFrame:
    """(archive, run, loaded_at) for every archive of a committed run, withdrawn
    or not."""
    return read_or_empty(spark, _archives_path(flights_path), ARCHIVES_DDL)


def _without_withdrawn(spark: SparkSession, flights_path: str, rows: DataFrame) -> DataFrame:
    """rows, with columns archive and run, but those of withdrawn archives."""
    withdrawn = read_or_empty(spark, _withdrawn_path(flights_path), "archive string, run int")
    return rows if withdrawn.isEmpty() else rows.join(withdrawn, ["archive", "run"], "left_anti")


def ingested_archives(spark: SparkSession, flights_path: str) -> DataFrame:
    """(archive, run, loaded_at) for every archive in a flight table stored by
    ingest."""
    return _without_withdrawn(spark, flights_path, _listed(spark, flights_path))


def seen_archives(spark: SparkSession, flights_path: str) -> DataFrame:
    """(seen, until) for the archives that an ingest leaves out: those that the
    table holds, whenever delivered, and withdrawn ones as they were delivered
    until then."""
    held = ingested_archives(spark, flights_path)
    seen = held.select(F.col("archive").alias("seen"), F.lit(None).cast("timestamp").alias("until"))
    withdrawn = read_or_empty(spark, _withdrawn_path(flights_path), ARCHIVES_DDL)
    # Spark takes a table without files for a huge one, so it is left out.
    return seen if withdrawn.isEmpty() else seen.union(withdrawn.select("archive", "loaded_at"))


def withdraw_ingested(spark: SparkSession, flights_path: str, archive: str) -> None:
    """Take an archive out of a flight table stored by ingest, with its rejected
    lines. Its files stay, but readers leave its rows out. The next ingest reads
    an archive of that name again if it was delivered later. An archive that the
    table doesn't hold changes nothing."""
    held = ingested_archives(spark, flights_path).where(F.col("archive") == archive)
    # Few rows, read before the table that they depend on is written.
    rows = [tuple(row) for row in held.select("archive", "run", "loaded_at").collect()]
    if rows:
        gone = spark.createDataFrame(rows, ARCHIVES_DDL)
        gone.repartition(1).write.mode("append").parquet(_withdrawn_path(flights_path))


def _runs(spark: SparkSession, path: str, schema: str, runs: list[int]) -> DataFrame:
    """The rows of some runs, with their run; none if there is no run."""
    if not runs:
        return spark.createDataFrame([], f"{schema}, run int")
    folders = [f"{path.rstrip('/')}/run={run}" for run in sorted(runs)]
    return spark.read.schema(f"{schema}, run int").option("basePath", path).parquet(*folders)


def _flights(spark: SparkSession, path: str, *more_runs: int) -> DataFrame:
    """Flights of the committed runs and some others, in the declared order of
    columns, with their run last."""
    names = [name for name, _ in INGESTED_FLIGHT_COLUMNS]
    runs = {*_committed(ingested_archives(spark, path)), *more_runs}
    found = _runs(spark, path, ddl(INGESTED_FLIGHT_COLUMNS), list(runs))
    return _without_withdrawn(spark, path, found).select(*names, "run")


def _committed(archives: DataFrame) -> list[int]:
    return [row["run"] for row in archives.select("run").distinct().collect()]


def read_ingested_flights(spark: SparkSession, path: str, with_run: bool = False) -> DataFrame:
    """Flights stored by ingest, with columns in their declared order and, if
    wanted, the run that brought them; none before the first run is committed."""
    found = _flights(spark, path)
    return found if with_run else found.drop("run")


def read_ingest(spark: SparkSession, out: str) -> IngestResult:
    """Flights and rejected lines of all committed runs."""
    path = f"{out}/flights"
    rejects = _runs(spark, f"{out}/quarantine", QUARANTINE_DDL, _committed(ingested_archives(spark, path)))
    rejects = _without_withdrawn(spark, path, rejects).select("archive", "entry", "line_no", "line", "reason")
    return IngestResult(read_ingested_flights(spark, path), rejects)


def new_zip_lines(
    spark: SparkSession, archives: str, out: str, whole_files: bool = False
) -> DataFrame:
    """Lines of the *.zip archives under a folder that <out> does not hold yet:
    entries spread over tasks, or one task per archive with whole_files."""
    known = seen_archives(spark, f"{out}/flights")
    return archive.read_zip_archives(spark, archives, whole_files, known)


def ingest_zip_archives(
    spark: SparkSession, archives: str, out: str, whole_files: bool = False
) -> IngestResult:
    """Ingest the new *.zip archives under a folder."""
    return ingest_lines(new_zip_lines(spark, archives, out, whole_files), out)
