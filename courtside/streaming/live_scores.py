"""Live score polls -> the live scoreboard, merged per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courtside.operators.live import SNAPSHOT_COLUMNS, scoreboard
from courtside.sources.schemas import SCORE_SNAPSHOTS
from courtside.sources.snapshots import batch_snapshot_id, read_latest, write_snapshot


def merge_batch(spark: SparkSession, batch: DataFrame, board_root: str, batch_id: int) -> None:
    """Merge one batch of polls into the newest scoreboard snapshot, as snapshot ``batch_id``.

    The merge keeps per game the poll with the greatest (updated_at, seq,
    received_at), so a late poll never replaces a newer one and merging the
    same batch twice gives the same board.
    """
    current = read_latest(spark, board_root, before_batch=batch_id)
    polls = batch.select(*SNAPSHOT_COLUMNS)
    merged = scoreboard(polls if current is None else polls.unionByName(current.select(*SNAPSHOT_COLUMNS)))
    write_snapshot(merged, board_root, batch_snapshot_id(batch_id))


def start_scoreboard(
    spark: SparkSession, source: str, board_root: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream polls from ``source`` and keep the scoreboard under ``board_root`` current."""
    reader = spark.readStream.schema(SCORE_SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, i: merge_batch(spark, df, board_root, i))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 minutes")
    return writer.start()
