"""The incremental refresh driven by arriving flight rows.

Each micro-batch is one refresh run: its flown rows are merged into the
stored history, the reports are rebuilt and a journal line is appended. A
stream and scheduled batch refreshes may take turns on one store.

The store's month mark at the stream's first start is saved beside the
stream's checkpoint, with a name for the stream. Months up to that mark are
left out; later ones are counted from all archives that bring them, unless a
batch refresh or another stream has counted them: flights that arrive for
such a month are late, and plans.corrections adds them. The ledger of each run
names the stream and the batch that it holds. A batch that is replayed after a
failure is skipped if it is in the ledger; if its run stopped before the
journal line, it is computed anew from the last committed snapshot. No flight is
counted twice either way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctuality.functions.predicates import period
from punctuality.plans.incremental import HistoryStore, Refresh
from punctuality.sources.journal import latest_mark
from punctuality.sources.tables import read_or_empty

START_DDL = "after int, stream string"


def _starting_point(store: HistoryStore, checkpoint: str) -> tuple[int, str]:
    """The month mark and the name of the stream with this checkpoint, saved
    when it first starts."""
    path = f"{checkpoint.rstrip('/')}-start"
    saved = read_or_empty(store.spark, path, START_DDL).first()
    if saved is None:
        saved = (latest_mark(store.journal()).last_period, uuid.uuid4().hex)
        store.spark.createDataFrame([saved], START_DDL).write.mode("overwrite").parquet(path)
    return saved[0], saved[1]


def refresh_from_batch(
    store: HistoryStore,
    batch: DataFrame,
    batch_id: int,
    stream: str,
    after: int,
    airports: DataFrame,
    airlines: DataFrame,
) -> None:
    """Add one batch of a stream to store, once, as a run of its own."""
    ledger = store.ledger()
    mine = F.col("source") == stream
    if not ledger.where(mine & (F.col("batch") == batch_id)).isEmpty():
        return
    others = ledger.where(~mine)
    months = others.where("whole_month").select("period").distinct()
    # One number per month.
    counted = [row["period"] for row in months.collect()]
    added_later = others.select(F.col("archive").alias("__archive"), F.col("period").alias("__period"))
    rows = batch.where(~period().isin(counted)) if counted else batch
    rows = rows.join(
        added_later.distinct(),
        (F.col("archive") == F.col("__archive")) & (period() == F.col("__period")),
        "left_anti",
    )
    attempt = Refresh(store, rows, airports, airlines, after=after, source=stream, batch=batch_id)
    attempt.write_state()
    attempt.write_reports()
    attempt.commit()


def start_streaming_refresh(
    flights: DataFrame,
    store: HistoryStore,
    airports: DataFrame,
    airlines: DataFrame,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Refresh store from every micro-batch of the flight stream."""
    after, stream = _starting_point(store, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        refresh_from_batch(store, batch, batch_id, stream, after, airports, airlines)

    writer = flights.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
