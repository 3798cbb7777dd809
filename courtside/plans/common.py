"""Shared inputs of the jobs: games, features and viewer events.

They are computed from the landed tables, or read from the published ones
where ``spark.courtside.publishedTables`` names the folder that
``operators.catch_up`` keeps them in. Then no message is parsed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators.catch_up import Lake
from courtside.operators.events import parse_messages, sessionize, silver_viewer_events
from courtside.operators.games import gold_features, silver_games
from courtside.sources.tables import message_partitions, read_table, spread


def published(spark: SparkSession) -> Lake | None:
    """The published tables that this session's jobs read, if it names any."""
    root = spark.conf.get("spark.courtside.publishedTables", None)
    return Lake(root) if root else None


def games(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = published(spark)
    return lake.silver_games.read(spark) if lake else silver_games(read_table(spark, tables_dir, "games_raw"))


def gold(spark: SparkSession, tables_dir: str, by_month: bool = False) -> DataFrame:
    lake = published(spark)
    return lake.gold_features.read(spark) if lake else gold_features(games(spark, tables_dir), by_month)


def bronze_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = published(spark)
    if lake:
        return lake.bronze_events.read(spark)
    return parse_messages(spread(read_table(spark, tables_dir, "playback_messages"), message_partitions(spark)))


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = published(spark)
    if lake:
        return lake.silver_events.read(spark)
    return silver_viewer_events(bronze_events(spark, tables_dir), games(spark, tables_dir))


def vector_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = published(spark)
    return lake.vector_index.read(spark) if lake else read_table(spark, tables_dir, "vector_index")


def sessionized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessionize(events(spark, tables_dir))
