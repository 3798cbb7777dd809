"""Viewers' events with the score of their moment, from the streams of messages and of score polls."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.operators.live import SNAPSHOT_COLUMNS, events_with_live_score, usable_snapshots
from courtside.sources.schemas import SCORE_SNAPSHOTS
from courtside.streaming.carried import Carried, new_events
from courtside.streaming.viewer_events import read_messages_stream

EVENT = "event_id long, game_id string, event_time timestamp"
SCORED = f"{EVENT}, seq long, status string, home_score long, away_score long"


def _needed(polls: DataFrame, since: int) -> DataFrame:
    """The polls that events at or after ``since`` can meet: later ones, and each game's newest before."""
    newest_first = Window.partitionBy("game_id").orderBy(F.desc("updated_at"), F.desc("seq"))
    past = F.unix_micros("updated_at") <= since
    last = polls.where(past).withColumn("_n", F.row_number().over(newest_first)).where("_n = 1").drop("_n")
    return polls.where(~past).unionByName(last)


def start_live_events(
    spark: SparkSession,
    messages: str,
    polls: str,
    root: str,
    late_s: int = 600,
    remember_s: int = 86_400,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Streams both sources and adds each event to ``root`` once, as soon as its score is settled.

    Each stream has a watermark, its latest time so far less ``late_s`` seconds;
    rows behind the one of the batches before are dropped. An event waits until
    the polls' watermark has passed it, since a poll that would change its score
    may still arrive. Polls are kept only as far back as waiting and coming events
    reach, with each game's newest poll before that, however old. While no game
    is polled, events wait for the next poll or the end of the streams.
    """
    delay = late_s * 1_000_000
    reader = spark.readStream.schema(SCORE_SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    both = (
        read_messages_stream(spark, messages, max_files_per_trigger)
        .select(F.struct("*").alias("message"))
        .unionByName(reader.parquet(polls).select(F.struct("*").alias("poll")), allowMissingColumns=True)
    )

    def step(batch: DataFrame, batch_id: int) -> None:
        carried = Carried(batch.sparkSession, os.path.join(root, "carried"), batch_id)
        events = new_events(batch.where("message is not null").select("message.*"), carried, remember_s)
        event_then, event_now = carried.clock("events", events, F.least("event_time", "kafka_ts"))
        arrived = carried.leave("new-polls", batch.where("poll is not null").select("poll.*").select(*SNAPSHOT_COLUMNS))
        poll_then, poll_now = carried.clock("polls", arrived, F.least("updated_at", "received_at"))

        in_time = arrived.where(F.unix_micros("updated_at") >= poll_then - delay)
        kept = usable_snapshots(carried.before("polls", SCORE_SNAPSHOTS).select(*SNAPSHOT_COLUMNS).unionByName(in_time))
        usable = carried.leave("known-polls", kept)
        carried.leave("polls", _needed(usable, min(event_now, poll_now) - delay))

        in_time = events.where(F.col("game_id").isNotNull() & (F.unix_micros("event_time") >= event_then - delay))
        asked = carried.leave("asked", carried.before("waiting", EVENT).unionByName(in_time.select("event_id", "game_id", "event_time")))
        settled = F.unix_micros("event_time") < poll_now - delay
        carried.leave("waiting", asked.where(~settled))
        scored = events_with_live_score(asked.where(settled), usable)
        scored.write.mode("overwrite").parquet(os.path.join(root, "scored", f"batch={batch_id}"))

    writer = both.writeStream.foreachBatch(step).option("checkpointLocation", os.path.join(root, "checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_live_events(spark: SparkSession, root: str, ended: bool = False) -> DataFrame:
    """Events with their settled scores; once both streams have ``ended``, waiting events get theirs as well."""
    scored = spark.read.schema(SCORED).parquet(os.path.join(root, "scored")).drop("batch")
    if not ended:
        return scored
    carried = Carried(spark, os.path.join(root, "carried"), 1 << 62)
    return scored.unionByName(events_with_live_score(carried.before("waiting", EVENT), carried.before("polls", SCORE_SNAPSHOTS)))
