"""Streaming audience metrics and Silver events over the viewer message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.operators.events import SILVER_EVENT_COLUMNS, attach_games, parse_messages


def stream_silver_events(messages: DataFrame, games: DataFrame, watermark: str = "2 hours") -> DataFrame:
    """Silver events on a stream: well-formed messages, first copy per event id, game attributes.

    Repeats of an event id are dropped within the watermark (later repeats
    stay in Bronze for a batch rerun); game attributes come from a
    stream-static join against the Silver games table.
    """
    bronze = parse_messages(messages)
    ok = bronze.where(F.col("reason").isNull()).withColumn("event_time", F.col("event_time").cast("timestamp"))
    deduped = ok.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(["event_id"])
    return attach_games(deduped.select(*SILVER_EVENT_COLUMNS, "bitrate_kbps"), games)


def stream_concurrent_viewers(events: DataFrame, watermark: str | None = "10 minutes") -> DataFrame:
    """Distinct sessions and events per game and one-minute tumbling window.

    Two chained aggregations keep the count exact: first one row per
    (game, minute, session), then sessions and events per (game, minute).
    Windows are emitted once the watermark passes their end; pass
    ``watermark=None`` when the input stream already carries one.
    """
    e = events.where(F.col("game_id").isNotNull() & F.col("session_id").isNotNull())
    if watermark is not None:
        e = e.withWatermark("event_time", watermark)
    per_session = e.groupBy("game_id", F.window("event_time", "1 minute").alias("w"), "session_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_minute = per_session.groupBy("game_id", F.window(F.window_time("w"), "1 minute").alias("w2")).agg(
        F.count(F.lit(1)).alias("viewers"), F.sum("n").alias("events")
    )
    return per_minute.select("game_id", F.col("w2.start").alias("minute"), "viewers", "events")


def write_stream(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Append a stream to files with Spark's exactly-once file sink."""
    writer = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path)


def stream_heartbeat_messages(events: DataFrame) -> DataFrame:
    """One JSON heartbeat message per Silver event, in the simulator's message format."""
    from courtside.functions.time import iso_utc_text
    from courtside.operators.messages import heartbeat_json
    from courtside.session import ship_package

    ship_package(events.sparkSession)
    message = heartbeat_json(F.col("event_type"), F.col("session_id"), F.col("region"), iso_utc_text(F.col("event_time")))
    return events.select("event_id", message.alias("message"))


def stream_viewing_sessions(events: DataFrame, gap: str = "30 minutes", watermark: str | None = "1 hour") -> DataFrame:
    """Closed viewing sessions per (session_id, game_id) from the event stream.

    Session windows with a ``gap`` inactivity gap are emitted once the
    watermark passes their end; averaging them per game gives watch time
    over closed sessions. Sessions still open when the stream stops are
    emitted only after later events move the watermark.
    """
    e = events.where(F.col("session_id").isNotNull() & F.col("game_id").isNotNull())
    if watermark is not None:
        e = e.withWatermark("event_time", watermark)
    s = e.groupBy("session_id", "game_id", F.session_window("event_time", gap).alias("sw")).agg(
        F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"), F.count(F.lit(1)).alias("events")
    )
    watch = (F.unix_micros("end_time") - F.unix_micros("start_time")).cast("double") / F.lit(1_000_000.0)
    return s.select("session_id", "game_id", "start_time", "end_time", watch.alias("watch_s"), "events")
