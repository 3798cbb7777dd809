"""Viewer playback messages: parsing, Silver events and viewing sessions.

Messages are parsed once with the declared schema; a field whose JSON type
does not fit is null, so ``"session_id": 5`` yields null rather than the
text ``5``. Everything downstream keys on ``(session_id, game_id)`` or
adds the minute, never on the game alone, because one game can hold a large
share of all events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.json import json_object
from courtside.functions.time import parse_utc_iso
from courtside.sources.schemas import PLAYBACK_EVENT

DECLARED_FIELDS = [f.name for f in PLAYBACK_EVENT.fields]

BRONZE_EVENT_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "kafka_ts",
    "raw_value",
    "event_id",
    "event_type",
    "session_id",
    "user_id",
    "game_id",
    "region",
    "device",
    "position_s",
    "bitrate_kbps",
    "client_ip",
    "event_time",
    "reason",
]


# Declared fields with text fields read as VARIANT, so a field's JSON type survives the parse.
_TYPED_READ = T.StructType(
    [
        T.StructField(f.name, T.VariantType() if f.dataType == T.StringType() else f.dataType)
        for f in PLAYBACK_EVENT.fields
    ]
)


def _declared(p: Column, field: T.StructField) -> Column:
    """A parsed field, null when its JSON type does not fit the declared one."""
    value = p[field.name]
    if field.dataType == T.StringType():
        return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.variant_get(value, "$", "string"))
    return value


def parse_messages(messages: DataFrame) -> DataFrame:
    """One Bronze event row per message, with the raw text and a quarantine ``reason``.

    The value is parsed once with the declared schema. Numbers that do not
    fit a long field come back null from the parser; text fields are read as
    VARIANT first, so ``"session_id": 5`` gives null instead of the text
    ``5``. ``reason`` is the first of: unparseable (null, empty or anything
    but one JSON object), no_event_id, no_session, bad_time; null for a well-formed event.
    """
    parsed = messages.select(
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
        F.col("value").alias("raw_value"),
        json_object(F.col("value"), _TYPED_READ).alias("_p"),
    ).select(
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
        "raw_value",
        F.col("_p").isNotNull().alias("_object"),
        *[_declared(F.col("_p"), f).alias(f.name) for f in PLAYBACK_EVENT.fields],
    )
    parsed = parsed.withColumn("event_time", parse_utc_iso(F.col("timestamp"), max_fraction_digits=9))
    reason = (
        F.when(~F.col("_object"), "unparseable")
        .when(F.col("event_id").isNull(), "no_event_id")
        .when(F.col("session_id").isNull(), "no_session")
        .when(F.col("event_time").isNull(), "bad_time")
    )
    return parsed.withColumn("reason", reason).select(*BRONZE_EVENT_COLUMNS)


SILVER_EVENT_COLUMNS = [
    "event_id",
    "event_type",
    "session_id",
    "user_id",
    "game_id",
    "region",
    "device",
    "position_s",
    "event_time",
    "kafka_ts",
]


def dedupe_events(bronze: DataFrame) -> DataFrame:
    """Well-formed events, one per ``event_id``: the copy that reached the topic first.

    The pick is ``min`` over a struct led by a malformed flag and then the
    arrival order, an aggregate that combines repeats map-side before the
    shuffle. Keeping the quarantine test inside the aggregate, rather than
    filtering before it, stops the optimizer from copying the JSON parse
    into a pushed-down filter once per field it reads.
    """
    order = ["kafka_ts", "kafka_partition", "kafka_offset"]
    rest = [c for c in SILVER_EVENT_COLUMNS if c not in ("event_id", "kafka_ts")] + ["bitrate_kbps"]
    malformed = F.col("reason").isNotNull().alias("malformed")
    first = bronze.groupBy("event_id").agg(F.min(F.struct(malformed, *order, *rest)).alias("e"))
    return first.where(~F.col("e.malformed")).select("event_id", *[F.col(f"e.{c}").alias(c) for c in order + rest])


def attach_games(events: DataFrame, games: DataFrame) -> DataFrame:
    """Left-join game attributes on the trimmed ``game_id``; unknown games keep null columns.

    Silver games are one row per game, far smaller than the events; AQE turns
    this into a broadcast join when the game side measures under the
    threshold, and splits a hot game's partition when it stays a shuffle join.
    """
    g = games.select(
        F.col("game_id").alias("_gid"),
        "home_team",
        "away_team",
        F.col("event_time").alias("game_time"),
    )
    return events.join(g, F.trim(events["game_id"]) == g["_gid"], "left").drop("_gid")


def silver_viewer_events(bronze: DataFrame, games: DataFrame) -> DataFrame:
    """Deduplicated well-formed events with game attributes (``bitrate_kbps`` kept for quality reports)."""
    return attach_games(dedupe_events(bronze), games).select(
        *SILVER_EVENT_COLUMNS, "home_team", "away_team", "game_time", "bitrate_kbps"
    )


def sessionize(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Number viewing sessions within each (session_id, game_id).

    A new viewing session starts when the gap to the previous event is more
    than ``gap_seconds``; a gap of exactly that length stays in the session.
    The window is keyed by the playback session, so a popular game spreads
    over as many tasks as it has sessions.
    """
    e = events.where(F.col("session_id").isNotNull() & F.col("game_id").isNotNull())
    w = Window.partitionBy("session_id", "game_id").orderBy("event_time", "event_id")
    gap = F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(w))
    starts = F.when(gap.isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0)
    return e.withColumn("_start", starts).withColumn(
        "seq", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    ).drop("_start")


def length_s(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(1_000_000.0)


def viewing_sessions(sessionized: DataFrame) -> DataFrame:
    """One row per viewing session: user, start, end, length, events and whether it stopped.

    ``user_id`` is the most frequent non-null user of the session's events,
    ties to the smaller id. Both aggregations group by keys that extend
    (session_id, game_id), so they reuse the sessionising shuffle.
    """
    per_user = sessionized.groupBy("session_id", "game_id", "seq", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.max(F.col("event_type") == F.lit("stop")).alias("stop"),
    )
    s = per_user.groupBy("session_id", "game_id", "seq").agg(
        F.min(F.when(F.col("user_id").isNotNull(), F.struct((-F.col("n")).alias("neg"), "user_id"))).alias("u"),
        F.min("first").alias("start_time"),
        F.max("last").alias("end_time"),
        F.sum("n").alias("events"),
        F.coalesce(F.max("stop"), F.lit(False)).alias("stopped"),
    )
    return s.select(
        "session_id",
        "game_id",
        "seq",
        F.col("u.user_id").alias("user_id"),
        "start_time",
        "end_time",
        length_s(F.col("start_time"), F.col("end_time")).alias("watch_s"),
        "events",
        "stopped",
    )


def watch_time(sessions: DataFrame) -> DataFrame:
    """Viewing sessions, total and average length per game."""
    return sessions.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("watch_s").alias("total_watch_s"),
        F.avg("watch_s").alias("avg_watch_s"),
    )


def watch_time_percentiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of session length per game.

    ``percentile_approx`` keeps a bounded sketch per game and merges partial
    sketches, so a very popular game costs no more memory than any other;
    with ``accuracy`` 10,000 the rank error is at most 0.01% of the sessions.
    """
    q = F.percentile_approx("watch_s", [0.5, 0.9], accuracy)
    return sessions.groupBy("game_id").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q")).select(
        "game_id", "sessions", F.col("q")[0].alias("p50_watch_s"), F.col("q")[1].alias("p90_watch_s")
    )


def user_watch_history(sessionized: DataFrame) -> DataFrame:
    """Per (user, game): viewing sessions holding the user's events, their length, first and last event."""
    per_user = sessionized.groupBy("session_id", "game_id", "seq", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
    )
    w = Window.partitionBy("session_id", "game_id", "seq")
    lengths = per_user.withColumn("watch_s", length_s(F.min("first").over(w), F.max("last").over(w)))
    return (
        lengths.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "game_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("watch_s").alias("watch_s"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
            F.sum("n").alias("events"),
        )
    )
