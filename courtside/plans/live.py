"""Jobs over live score polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.time import utc_timestamp
from courtside.operators import live as L
from courtside.operators import win_probability as P
from courtside.plans.common import games
from courtside.sources.tables import read_table


def _usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.usable_snapshots(read_table(spark, tables_dir, "score_snapshots"))


def ingest_live_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live scoreboard: newest usable snapshot per game (batch form of the stream)."""
    return L.scoreboard(read_table(spark, tables_dir, "score_snapshots"))


def lead_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead changes and largest leads per live-tracked game."""
    return L.lead_changes(_usable(spark, tables_dir))


def comeback_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games won after trailing by 15 or more."""
    return L.comeback_games(_usable(spark, tables_dir))


def live_final_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final live score against the historical record."""
    return L.live_final_reconciliation(_usable(spark, tables_dir), games(spark, tables_dir))


def ingest_live_scores_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the polls into the live scoreboard and return the board once caught up."""
    from courtside.session import work_dir
    from courtside.sources.snapshots import read_latest
    from courtside.sources.tables import table_stream_path
    from courtside.streaming.live_scores import start_scoreboard

    base = root or work_dir(spark, "scoreboard")
    start_scoreboard(spark, table_stream_path(tables_dir, "score_snapshots"), f"{base}/board", f"{base}/checkpoint").awaitTermination()
    board = read_latest(spark, f"{base}/board")
    return board if board is not None else L.scoreboard(read_table(spark, tables_dir, "score_snapshots").limit(0))


def live_win_probability(
    spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-01T00:00:00", root: str | None = None
) -> DataFrame:
    """The home side's chance of winning at every poll since ``cutoff``, by a model of the games before it.

    The model is stored in ``root/model``, where ``LogisticRegressionModel.load``
    finds it for new polls, and its log loss since the cutoff in ``root/log_loss``.
    """
    from pyspark.ml.classification import LogisticRegressionModel

    from courtside.session import work_dir

    base, at = root or work_dir(spark, "win-probability"), utc_timestamp(cutoff)
    usable, played = _usable(spark, tables_dir), games(spark, tables_dir)
    past = P.finished_before(usable, played, at)
    P.train(past).write().save(f"{base}/model")
    later = usable.where(F.col("updated_at") >= at).select(*L.SNAPSHOT_COLUMNS)
    scored = P.win_probability(LogisticRegressionModel.load(f"{base}/model"), later)
    share = past.agg(F.avg("home_won")).first()[0]
    P.log_loss(scored, played, 0.5 if share is None else share).write.parquet(f"{base}/log_loss")
    return scored.select("game_id", "seq", "updated_at", "home_score", "away_score", "home_win_prob")
