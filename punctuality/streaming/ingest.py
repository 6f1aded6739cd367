"""Continuous archive ingest with Structured Streaming.

Archive lines arriving in a folder (one file per delivery) are stored as batch
ingest stores them (plans.ingest): each micro-batch is one run, parsed once for
both the flight table and the quarantine, and committed by the list of its
archives. A stopped query resumes from its checkpoint; a batch that is replayed
after its commit is skipped, and one that stopped before is written anew, so no
line is lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from punctuality.plans.ingest import ingest_batch
from punctuality.schema import ARCHIVE_LINE_DDL


def archive_line_stream(spark: SparkSession, landing: str, files_per_batch: int = 4) -> DataFrame:
    """Archive lines landing as Parquet files, oldest file first."""
    return (
        spark.readStream.schema(ARCHIVE_LINE_DDL)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def start_archive_ingest(
    lines: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Ingest a stream of archive lines into the folder out, which no other
    ingest may use; plans.ingest.read_ingest reads it.

    With available_now the query processes everything that has landed and
    stops; otherwise it keeps running."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: ingest_batch(batch, out, batch_id)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()
