"""Running counts over a stream of flight rows.

Airport counts and delay-cause totals are Structured Streaming
aggregations: Spark keeps the running totals in its checkpointed state
store, so a restarted query continues from the last committed batch. Each
batch writes the complete, current totals (one row per airport or five cause
rows) under its batch id, so a replayed batch overwrites its own output, and
whoever reads earlier totals is not disturbed.

The two lateness audits compare each row with rows that arrived strictly
before it. Spark's watermark relates event times to the largest event time
seen, not to arrival order, so these run in foreachBatch with an explicit
state of three values carried from batch to batch. Every batch writes its
partial counts under its batch id, so a replayed batch overwrites its own
output instead of adding to it; the final answer sums the batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctuality.functions.predicates import flown, has_breakdown, period
from punctuality.operators.aggregates import airport_ends, cause_sums, causes_long
from punctuality.schema import FLIGHT_DDL


def flight_stream(spark: SparkSession, landing: str, files_per_batch: int = 4) -> DataFrame:
    """Flight rows landing as Parquet files (one per delivery), oldest first."""
    return (
        spark.readStream.schema(FLIGHT_DDL)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _totals_writer(out: str, shape=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        totals = shape(batch) if shape else batch
        # One file, so readers find a batch's totals whole or not at all.
        totals.repartition(1).write.mode("overwrite").parquet(f"{out}/batches/batch_id={batch_id}")

    return write


def running_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals of the latest batch that start_airport_counts or
    start_cause_totals has written to out."""
    batches = spark.read.parquet(f"{out}/batches")
    latest = batches.agg(F.max("batch_id")).first()[0]
    return batches.where(F.col("batch_id").eqNullSafe(F.lit(latest))).drop("batch_id")


#: Parts of the stored airport totals. Every batch opens each of them, so their
#: number follows the airports, a few thousand at most, not the flights.
AIRPORT_PARTS = 8


@contextmanager
def _state_parts(spark: SparkSession, parts: int) -> Iterator[None]:
    """Streams that start meanwhile keep their state in so many parts at most. A
    stream takes the session's setting over when it starts and stays with it."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, min(parts, int(before)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def start_airport_counts(
    flights: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep (airport, flights) for flown rows up to date in out."""
    counts = airport_ends(flights.where(flown())).groupBy("airport").agg(
        F.count("*").cast("bigint").alias("flights")
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_totals_writer(out))
    )
    with _state_parts(flights.sparkSession, AIRPORT_PARTS):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_cause_totals(
    flights: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep (cause, flights, minutes) over flown breakdowns up to date."""
    wide = cause_sums(flights.where(flown() & has_breakdown()))

    def shape(batch: DataFrame) -> DataFrame:
        return causes_long(batch).select("cause", "flights", "minutes")

    writer = (
        wide.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_totals_writer(out, shape))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# ------------------------------------------------------------ arrival-order audits

ARRIVAL_STATE_DDL = "batch_id bigint, last_loaded_at timestamp, before_last timestamp, " \
    "period_before_last int, period_at_last int"


def _previous_state(spark: SparkSession, state_path: str, batch_id: int):
    """The arrival state left by the latest batch before batch_id."""
    try:
        states = spark.read.schema(ARRIVAL_STATE_DDL).parquet(state_path)
        # Batches with data follow each other, so the previous batch's
        # folder is read first; earlier ones only if it left no state.
        row = states.where(F.col("batch_id") == batch_id - 1).first()
        if row is None:
            row = (
                states.where(F.col("batch_id") < batch_id)
                .orderBy(F.col("batch_id").desc())
                .first()
            )
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error) and "Path does not exist" not in str(error):
            raise
        row = None
    return row


def _arrivals(batch: DataFrame, prior) -> DataFrame:
    """Per distinct loaded_at of the batch: its greatest period, the greatest
    period and the greatest loaded_at of all rows that arrived strictly
    earlier (this batch and all before it). A batch holds a bounded number
    of deliveries (maxFilesPerTrigger), so this frame is small."""
    per_arrival = batch.groupBy("loaded_at").agg(F.max(period()).alias("max_period"))
    earlier = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    in_batch_period = F.max("max_period").over(earlier)
    in_batch_time = F.max("loaded_at").over(earlier)
    if prior is None:
        stored_period = F.lit(None).cast("int")
        stored_time = F.lit(None).cast("timestamp")
    else:
        same = F.col("loaded_at") == F.lit(prior["last_loaded_at"])
        stored_period = F.when(same, F.lit(prior["period_before_last"])).otherwise(
            F.greatest(F.lit(prior["period_before_last"]), F.lit(prior["period_at_last"]))
        )
        stored_time = F.when(same, F.lit(prior["before_last"])).otherwise(
            F.lit(prior["last_loaded_at"])
        )
    return per_arrival.select(
        "loaded_at",
        "max_period",
        F.greatest(in_batch_period, stored_period).alias("earlier_period"),
        F.greatest(in_batch_time, stored_time).alias("earlier_loaded_at"),
    )


def _next_state(arrivals: DataFrame, prior, batch_id: int) -> DataFrame:
    """Carry the arrival state forward: the latest loaded_at, the one before
    it, and the greatest periods before and at the latest loaded_at."""
    last = arrivals.orderBy(F.col("loaded_at").desc()).limit(1)
    row = last.first()
    spark = arrivals.sparkSession
    if row is None:
        values = (batch_id, *(tuple(prior)[1:] if prior else (None, None, None, None)))
    else:
        at_last = row["max_period"]
        if prior is not None and prior["last_loaded_at"] == row["loaded_at"]:
            at_last = max(v for v in (at_last, prior["period_at_last"]) if v is not None)
        values = (batch_id, row["loaded_at"], row["earlier_loaded_at"], row["earlier_period"], at_last)
    return spark.createDataFrame([values], ARRIVAL_STATE_DDL)


def _arrival_order_batch(out: str, state_path: str, per_batch):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = _previous_state(spark, state_path, batch_id)
        arrivals = _arrivals(batch, prior).cache()
        result = per_batch(batch.join(F.broadcast(arrivals), "loaded_at"))
        result.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        _next_state(arrivals, prior, batch_id).write.mode("overwrite").parquet(
            f"{state_path}/batch_id={batch_id}"
        )
        arrivals.unpersist()

    return run


def start_late_row_audit(
    flights: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per batch and archive: rows, and rows whose month is older than the
    greatest month of any row that arrived strictly earlier."""

    def per_batch(rows: DataFrame) -> DataFrame:
        late = F.coalesce(period() < F.col("earlier_period"), F.lit(False))
        return rows.groupBy("archive").agg(
            F.max("loaded_at").alias("loaded_at"),
            F.count("*").cast("bigint").alias("rows"),
            F.count_if(late).cast("bigint").alias("late_rows"),
        )

    writer = (
        flights.writeStream.option("checkpointLocation", f"{checkpoint}/query")
        .foreachBatch(_arrival_order_batch(f"{out}/batches", f"{checkpoint}/arrivals", per_batch))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def late_row_audit(spark: SparkSession, out: str) -> DataFrame:
    """Final per-archive audit from the batches written so far."""
    parts = spark.read.parquet(f"{out}/batches")
    return parts.groupBy("archive").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
    )


# Rows may arrive up to this many calendar months after their month began.
ALLOWED_LATENESS_MONTHS = 3


def start_monthly_counts_with_lateness(
    flights: DataFrame,
    out: str,
    checkpoint: str,
    months: int = ALLOWED_LATENESS_MONTHS,
    available_now: bool = True,
) -> StreamingQuery:
    """Per batch and month: flown rows accepted and flown rows dropped as
    too late. A row is too late when the first day of the month `months`
    after its own month is earlier than the latest arrival time of the rows
    that arrived strictly before it."""

    def per_batch(rows: DataFrame) -> DataFrame:
        month_start = F.make_date(F.col("year"), F.col("month"), F.lit(1))
        deadline = F.add_months(month_start, months).cast("timestamp")
        too_late = F.coalesce(deadline < F.col("earlier_loaded_at"), F.lit(False))
        return (
            rows.where(flown())
            .groupBy(period().alias("period"))
            .agg(
                F.count_if(~too_late).cast("bigint").alias("flown_rows"),
                F.count_if(too_late).cast("bigint").alias("dropped_rows"),
            )
        )

    writer = (
        flights.writeStream.option("checkpointLocation", f"{checkpoint}/query")
        .foreachBatch(_arrival_order_batch(f"{out}/batches", f"{checkpoint}/arrivals", per_batch))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def monthly_counts_with_lateness(spark: SparkSession, out: str) -> DataFrame:
    parts = spark.read.parquet(f"{out}/batches")
    return (
        parts.groupBy("period")
        .agg(
            F.sum("flown_rows").cast("bigint").alias("flown_rows"),
            F.sum("dropped_rows").cast("bigint").alias("dropped_rows"),
        )
        .where(F.col("flown_rows") > 0)
    )
