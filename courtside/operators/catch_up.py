"""Bringing what has arrived lately through the published tables.

Each table is built from the published ones before it, and only from rows that
arrived since a given time: new messages are parsed once, new events join
Silver, and only sessions and teams that they touch are computed again. Every
step compares its rows with what is published and writes nothing where they
agree, so a run that failed midway is simply run again.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.time import utc_date, utc_month
from courtside.operators import events as E
from courtside.operators import games as G
from courtside.operators import inference as I
from courtside.operators import vectors as V
from courtside.session import stage
from courtside.sources.parts import PartTable, compare
from courtside.sources.schemas import (
    BRONZE_EVENTS,
    GOLD_FEATURES,
    SILVER_EVENTS,
    SILVER_GAMES,
    VECTOR_INDEX,
    VIEWING_SESSIONS,
)

#: Buckets of the vector index; an upsert rewrites those that hold its ids.
INDEX_BUCKETS = 256


def _day(column: str):
    return lambda: utc_date(F.col(column))


def _month(column: str):
    return lambda: utc_month(F.col(column))


@dataclass(frozen=True)
class Lake:
    """The published tables under one folder."""

    root: str
    index_buckets: int = INDEX_BUCKETS

    def _table(self, name: str, schema: T.StructType, keys: tuple[str, ...], part, fixed: bool = False) -> PartTable:
        return PartTable(os.path.join(self.root, name), schema, keys, part, fixed)

    @property
    def bronze_events(self) -> PartTable:
        return self._table("bronze_events", BRONZE_EVENTS, ("kafka_partition", "kafka_offset"), _day("kafka_ts"), True)

    @property
    def silver_games(self) -> PartTable:
        return self._table("silver_games", SILVER_GAMES, ("game_id",), _month("event_time"))

    @property
    def gold_features(self) -> PartTable:
        return self._table("gold_features", GOLD_FEATURES, ("game_id",), _month("event_time"))

    @property
    def silver_events(self) -> PartTable:
        return self._table("silver_events", SILVER_EVENTS, ("event_id",), _day("event_time"))

    @property
    def viewing_sessions(self) -> PartTable:
        return self._table("viewing_sessions", VIEWING_SESSIONS, ("session_id", "game_id", "seq"), _day("start_time"))

    @property
    def vector_index(self) -> PartTable:
        def bucket() -> Column:
            return F.pmod(F.xxhash64("id"), F.lit(self.index_buckets))

        return self._table("vector_index", VECTOR_INDEX, ("id",), bucket, True)


def since(column: str, start: Column | None) -> Column:
    return F.lit(True) if start is None else F.col(column) >= start


def add_messages(lake: Lake, messages: DataFrame) -> None:
    """Parses the messages that Bronze lacks and appends them."""
    lake.bronze_events.append(lake.bronze_events.missing(messages), E.parse_messages)


def add_games(lake: Lake, landed: DataFrame) -> None:
    """Puts landed games into Silver where they are new or landed later than the published row."""
    newest = G.silver_games(landed)
    known = lake.silver_games.read(landed.sparkSession).select("game_id", F.col("ingested_at").alias("_known"))
    later = newest.join(known, "game_id", "left").where(F.col("_known").isNull() | (F.col("ingested_at") > F.col("_known")))
    lake.silver_games.change(later.drop("_known"))


def update_gold(spark: SparkSession, lake: Lake, start: Column | None) -> None:
    """Computes Gold again for teams whose home games changed, those a corrected game has left included."""
    games = lake.silver_games.read(spark)
    landed = games.where(since("ingested_at", start)).select("game_id", "home_team")
    left = lake.gold_features.read(spark).join(landed.select("game_id"), "game_id", "left_semi")
    teams = landed.select("home_team").union(left.select("home_team")).distinct()
    lake.gold_features.change(G.gold_features(games.join(teams, "home_team", "left_semi"), by_month=True))


def update_silver_events(spark: SparkSession, lake: Lake, start: Column | None) -> None:
    """Adds events whose id Silver lacks, and gives published ones the attributes of games that changed."""
    games, published = lake.silver_games.read(spark), lake.silver_events.read(spark)
    arrived = E.dedupe_events(lake.bronze_events.read(spark).where(since("kafka_ts", start)))
    new = arrived.join(published.select("event_id"), "event_id", "left_anti")
    columns = [*E.SILVER_EVENT_COLUMNS, "bitrate_kbps"]
    landed = games.where(since("ingested_at", start)).select(F.col("game_id").alias("_landed"))
    changed = published.join(landed, F.trim("game_id") == F.col("_landed"), "left_semi")
    rows = new.select(*columns).union(changed.select(*columns))
    lake.silver_events.change(E.attach_games(rows, games))


def update_sessions(spark: SparkSession, lake: Lake, start: Column | None) -> None:
    """Cuts the sessions of newly arrived events again, from all of their events."""
    events = lake.silver_events.read(spark)
    named = F.col("session_id").isNotNull() & F.col("game_id").isNotNull()
    touched = stage(events.where(since("kafka_ts", start) & named).select("session_id", "game_id").distinct(), "touched-sessions")
    again = events.join(touched, ["session_id", "game_id"], "left_semi")
    lake.viewing_sessions.change(E.viewing_sessions(E.sessionize(again)), scope=touched)


def update_index(spark: SparkSession, lake: Lake, embedder=None) -> None:
    """Brings the vector index up to date with Gold; only new and changed sentences are embedded."""
    index = lake.vector_index.read(spark)
    todo = stage(V.refresh_actions_of(lake.gold_features.read(spark), index).where("action <> 'unchanged'"), "refresh-actions")
    embedded = stage(I.embed_text(todo.where("action <> 'metadata_only'"), "ai_feature_text", embedder), "refresh-embed")
    stored = index.select(F.col("id").alias("game_id"), F.col("values").alias("vector"))
    moved = todo.where("action = 'metadata_only'").join(stored, "game_id")
    ready = embedded.where("vector is not null").unionByName(moved, allowMissingColumns=True)
    lake.vector_index.change(V.records_from_embedded(ready, F.current_timestamp()))


def catch_up(lake: Lake, landed_games: DataFrame, messages: DataFrame, start: Column | None = None, embedder=None) -> DataFrame:
    """Brings games landed and messages logged since ``start`` through all published tables.

    Without ``start`` everything is taken, which also builds the tables at
    first. Returns, for each table but the vector index, the number of rows
    before and after and of keys added, removed and changed.
    """
    spark = landed_games.sparkSession
    tables = {
        "ingest_viewer_events": lake.bronze_events,
        "validate_silver_games": lake.silver_games,
        "gold_features": lake.gold_features,
        "silver_viewer_events": lake.silver_events,
        "viewing_sessions": lake.viewing_sessions,
    }
    before = {name: table.pieces(spark) for name, table in tables.items()}
    add_messages(lake, messages.where(since("kafka_ts", start)))
    add_games(lake, landed_games.where(since("ingested_at", start)))
    update_gold(spark, lake, start)
    update_silver_events(spark, lake, start)
    update_sessions(spark, lake, start)
    update_index(spark, lake, embedder)
    report = None
    for name, table in tables.items():
        one = compare(table, spark, before[name], table.pieces(spark), ignored=("source_file",))
        one = one.select(F.lit(name).alias("table_name"), "*")
        report = one if report is None else report.union(one)
    return report
