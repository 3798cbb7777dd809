"""Jobs over viewer playback messages and viewer profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.time import iso_utc_text, utc_timestamp
from courtside.operators import audience as A
from courtside.operators import events as E
from courtside.operators import recommend as R
from courtside.operators.live import events_with_live_score as as_of_join
from courtside.operators.live import usable_snapshots
from courtside.plans.common import bronze_events, events, games, sessionized
from courtside.session import ship_package, stage
from courtside.sources.tables import read_table


def ingest_viewer_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze events: one row per message, parsed by the declared schema, with a quarantine reason."""
    return bronze_events(spark, tables_dir)


def silver_viewer_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed events, one per event id, with game attributes."""
    return events(spark, tables_dir).drop("bitrate_kbps")


def viewing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per viewing session (30-minute gap)."""
    return E.viewing_sessions(sessionized(spark, tables_dir))


def watch_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average viewing-session length per game."""
    return E.watch_time(E.viewing_sessions(sessionized(spark, tables_dir)))


def watch_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of session length per game."""
    return E.watch_time_percentiles(E.viewing_sessions(sessionized(spark, tables_dir)))


def user_watch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per viewer and game: sessions, watch time, first and last event."""
    return E.user_watch_history(sessionized(spark, tables_dir))


def concurrent_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sessions per game and minute."""
    return A.concurrent_viewers(events(spark, tables_dir))


def peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game's peak minute audience."""
    return A.peak_concurrency(A.concurrent_viewers(events(spark, tables_dir)))


def simultaneous_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many streams each account runs at once, for plan limits and shared accounts."""
    return A.simultaneous_streams(E.viewing_sessions(sessionized(spark, tables_dir)))


def audience_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, sessions and events per game and region."""
    return A.audience_by_region(events(spark, tables_dir))


def approx_unique_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct viewers per game from fixed-size sketches."""
    return A.approx_unique_viewers(events(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late events reach the topic, per hour."""
    return A.late_event_report(bronze_events(spark, tables_dir))


def malformed_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined messages per day and reason."""
    return A.malformed_message_report(bronze_events(spark, tables_dir))


def message_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message fields the declared schema does not know."""
    return A.message_schema_drift(read_table(spark, tables_dir, "playback_messages"))


def event_rate_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic throughput per minute and its busiest second."""
    return A.event_rate_bursts(read_table(spark, tables_dir, "playback_messages"))


def stream_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bitrate and low-bitrate share per game and device."""
    return A.stream_quality(events(spark, tables_dir))


def events_with_live_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with the live score its game showed at that moment."""
    usable = usable_snapshots(read_table(spark, tables_dir, "score_snapshots"))
    narrow = stage(events(spark, tables_dir).select("event_id", "game_id", "event_time"), "asof-events")
    return as_of_join(narrow, usable)


def favourite_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each viewer's most-watched team."""
    history = E.user_watch_history(sessionized(spark, tables_dir))
    return A.favourite_team(history, games(spark, tables_dir))


def plan_country_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers, games and watch hours per plan and country."""
    history = E.user_watch_history(sessionized(spark, tables_dir))
    return A.plan_country_audience(history, read_table(spark, tables_dir, "viewers"))


def signup_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly activity of each signup cohort."""
    return A.signup_cohort_retention(events(spark, tables_dir), read_table(spark, tables_dir, "viewers"))


def lapsed_viewers(spark: SparkSession, tables_dir: str, as_of: str = "2026-05-01T00:00:00", days: int = 14) -> DataFrame:
    """Opted-in viewers with no event in the ``days`` before ``as_of``."""
    return A.lapsed_viewers(events(spark, tables_dir), read_table(spark, tables_dir, "viewers"), utc_timestamp(as_of), days)


def co_watched_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers-also-watched list per game."""
    return R.co_watched_games(stage(R.views(events(spark, tables_dir), games(spark, tables_dir)), "views"))


def recommend_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five unseen matches per viewer from co-viewing."""
    return R.recommend_matches(stage(R.views(events(spark, tables_dir), games(spark, tables_dir)), "views"))


def recommendation_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each viewer's last match would have been recommended; ``operators.recommend.hit_rates`` sums it up."""
    return R.backtest(stage(R.views(events(spark, tables_dir), games(spark, tables_dir)), "views"))


def recommend_matches_learned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five unseen matches per viewer from an implicit-feedback factor model."""
    history = E.user_watch_history(sessionized(spark, tables_dir))
    history = history.join(games(spark, tables_dir).select("game_id"), "game_id", "left_semi")
    return R.recommend_learned(history)[0]


def encode_heartbeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON heartbeat message per Silver event, in the simulator's format."""
    from courtside.operators.messages import heartbeat_json

    ship_package(spark)
    e = events(spark, tables_dir)
    return e.select(
        "event_id",
        heartbeat_json(F.col("event_type"), F.col("session_id"), F.col("region"), iso_utc_text(F.col("event_time"))).alias(
            "message"
        ),
    )


def ingest_viewer_events_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the topic's messages into Bronze (and quarantine) and return Bronze once caught up."""
    from courtside.session import work_dir
    from courtside.sources.tables import message_partitions, table_stream_path
    from courtside.streaming.viewer_events import read_bronze_events, start_ingest

    base = root or work_dir(spark, "bronze-events")
    start_ingest(
        spark, table_stream_path(tables_dir, "playback_messages"), f"{base}/bronze", f"{base}/quarantine", f"{base}/checkpoint",
        partitions=message_partitions(spark),
    ).awaitTermination()
    return read_bronze_events(spark, f"{base}/bronze")


def session_watch_time_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Watch time per viewing session, streamed from the topic as sessions close; all of them once it has ended."""
    from courtside.session import work_dir
    from courtside.sources.tables import table_stream_path
    from courtside.streaming.watch_time import read_watch_time, start_watch_time

    base = root or work_dir(spark, "watch-time")
    start_watch_time(spark, table_stream_path(tables_dir, "playback_messages"), base).awaitTermination()
    return read_watch_time(spark, base, ended=True)


def live_score_events_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each event with the live score of its moment, from both streams; all of them once these have ended."""
    from courtside.session import work_dir
    from courtside.sources.tables import table_stream_path
    from courtside.streaming.live_events import read_live_events, start_live_events

    base = root or work_dir(spark, "live-events")
    messages, polls = (table_stream_path(tables_dir, t) for t in ("playback_messages", "score_snapshots"))
    start_live_events(spark, messages, polls, base).awaitTermination()
    return read_live_events(spark, base, ended=True)


def ingest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewer messages into Bronze as a restartable stream (see ``ingest_viewer_events_stream``)."""
    return ingest_viewer_events_stream(spark, tables_dir)


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed events, one per event id: the copy that reached the topic first."""
    return E.dedupe_events(bronze_events(spark, tables_dir))


def enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated events with the attributes of their Silver game; unknown games kept."""
    return E.attach_games(E.dedupe_events(bronze_events(spark, tables_dir)), games(spark, tables_dir))


def encode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON message per Silver event (the heartbeat message format)."""
    return encode_heartbeats(spark, tables_dir)


def publish_silver_events(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the Silver events table, partitioned by the UTC date of the event."""
    from courtside.functions.time import utc_date

    silver = silver_viewer_events(spark, tables_dir).withColumn("event_date", utc_date(F.col("event_time")))
    silver.write.mode("overwrite").partitionBy("event_date").parquet(path)


def publish_viewing_sessions(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the Silver viewing-sessions table."""
    viewing_sessions(spark, tables_dir).write.mode("overwrite").parquet(path)
