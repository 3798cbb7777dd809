"""Viewer playback messages -> Bronze events and a quarantine, as a restartable stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.operators.events import parse_messages
from courtside.sources.schemas import BRONZE_EVENTS, PLAYBACK_MESSAGES
from courtside.sources.tables import spread


def read_messages_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PLAYBACK_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _write_batch(bronze_root: str, quarantine_root: str, partitions: int | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        bronze = os.path.join(bronze_root, f"batch={batch_id}")
        parse_messages(spread(batch, partitions)).write.mode("overwrite").parquet(bronze)
        # Read back from Bronze, where the reader skips well-formed messages and no task holds a whole input file parsed.
        malformed = batch.sparkSession.read.schema(BRONZE_EVENTS).parquet(bronze).where(F.col("reason").isNotNull())
        malformed.write.mode("overwrite").parquet(os.path.join(quarantine_root, f"batch={batch_id}"))

    return write


def start_ingest(
    spark: SparkSession,
    source: str,
    bronze_root: str,
    quarantine_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Parse each micro-batch into Bronze (every message) and quarantine (malformed ones).

    Each batch is written to ``batch=<id>`` folders with overwrite, so a
    batch replayed after a failure replaces its own output: no message is
    lost or repeated across restarts. ``partitions`` deals a batch over so
    many tasks before it is parsed.
    """
    writer = (
        read_messages_stream(spark, source)
        .writeStream.foreachBatch(_write_batch(bronze_root, quarantine_root, partitions))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_bronze_events(spark: SparkSession, bronze_root: str) -> DataFrame:
    return spark.read.parquet(bronze_root).drop("batch")
