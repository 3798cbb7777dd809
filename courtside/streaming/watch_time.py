"""Watch time of viewing sessions, published from the message stream as each session closes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.operators.events import length_s
from courtside.streaming.carried import Carried, new_events
from courtside.streaming.viewer_events import read_messages_stream

SPAN = "session_id string, game_id string, start_time timestamp, end_time timestamp"


def joined_spans(spans: DataFrame, gap_s: int) -> DataFrame:
    """Joins spans of a (session_id, game_id) that are at most ``gap_s`` seconds apart.

    Spans are stretches of viewing from ``start_time`` to ``end_time``; a single
    event is a span that ends where it starts.
    """
    order = Window.partitionBy("session_id", "game_id").orderBy("start_time", "end_time")
    reached = F.max("end_time").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("start_time") - F.unix_micros(reached) > gap_s * 1_000_000
    numbered = spans.withColumn("_starts", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "_span", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    ends = [F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")]
    return numbered.groupBy("session_id", "game_id", "_span").agg(*ends).drop("_span")


def start_watch_time(
    spark: SparkSession,
    source: str,
    root: str,
    gap_s: int = 1800,
    late_s: int = 600,
    remember_s: int = 86_400,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Streams messages from ``source`` and adds each closed session to ``root`` once.

    The watermark is the latest event time so far less ``late_s`` seconds. A
    device clock ahead of the topic counts with the time of arrival, so it
    closes nobody's session. Events behind the watermark of the batches before
    are dropped, and a session closes when its last event lies more than
    ``gap_s`` seconds behind the watermark: no event that still counts could
    continue it. Between batches only open sessions and the ids of the last
    ``remember_s`` seconds are kept.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        carried = Carried(batch.sparkSession, os.path.join(root, "carried"), batch_id)
        events = new_events(batch, carried, remember_s)
        then, now = carried.clock("events", events, F.least("event_time", "kafka_ts"))
        in_time = events.where(F.col("game_id").isNotNull() & (F.unix_micros("event_time") >= then - late_s * 1_000_000))
        spans = in_time.select("session_id", "game_id", F.col("event_time").alias("start_time"), F.col("event_time").alias("end_time"))
        closed = F.unix_micros("end_time") < now - (late_s + gap_s) * 1_000_000
        sessions = carried.leave("sessions", joined_spans(carried.before("open", SPAN).unionByName(spans), gap_s))
        carried.leave("open", sessions.where(~closed))
        sessions.where(closed).write.mode("overwrite").parquet(os.path.join(root, "closed", f"batch={batch_id}"))

    writer = (
        read_messages_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(step)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_watch_time(spark: SparkSession, root: str, ended: bool = False) -> DataFrame:
    """Closed sessions with their length ``watch_s``; once the topic has ``ended``, open ones count as closed."""
    sessions = spark.read.schema(SPAN).parquet(os.path.join(root, "closed")).select("session_id", "game_id", "start_time", "end_time")
    if ended:
        sessions = sessions.unionByName(Carried(spark, os.path.join(root, "carried"), 1 << 62).before("open", SPAN))
    return sessions.withColumn("watch_s", length_s(F.col("start_time"), F.col("end_time")))
