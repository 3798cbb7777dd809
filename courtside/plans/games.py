"""Jobs over historical games, box scores and rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.functions.time import utc_timestamp
from courtside.operators import games as G
from courtside.operators import stats as S
from courtside.plans.common import games, gold
from courtside.sources.tables import read_table


def validate_silver_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver games: trimmed, typed, valid and one row per game."""
    return games(spark, tables_dir)


def quarantined_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed games that failed validation, with every reason that applies."""
    return G.validate_silver_games(read_table(spark, tables_dir, "games_raw"))[1]


def silver_games_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, valid, quarantined and deduplicated by the Silver step."""
    return G.silver_report(read_table(spark, tables_dir, "games_raw"))


def rolling_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-game rolling mean of home points per home team."""
    return G.rolling_momentum(games(spark, tables_dir)).select(
        "game_id", "home_team", "event_time", "home_score", "momentum_score"
    )


def gold_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver games with momentum and one descriptive sentence each (the Gold features table)."""
    return gold(spark, tables_dir)


def game_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner, loser, margin and tie flag per game; a tie names the away team."""
    return G.game_outcome(games(spark, tables_dir))


def match_narrative(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """One templated narrative per scored game, picked by a seeded hash of the game id."""
    return G.match_narrative(games(spark, tables_dir), seed)


def roster_lookup(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """A featured home-team player per game, or Unknown Player."""
    return G.roster_lookup(games(spark, tables_dir), read_table(spark, tables_dir, "rosters"), seed)


def key_performer_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key performer checked against the home roster."""
    return G.key_performer_check(games(spark, tables_dir), read_table(spark, tables_dir, "rosters"))


def latest_features(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-01T00:00:00") -> DataFrame:
    """Newest Gold momentum per team as of a date, ranked."""
    return G.latest_features(gold(spark, tables_dir), utc_timestamp(as_of))


def with_lineage(spark: SparkSession, tables_dir: str, run_id: str = "manual") -> DataFrame:
    """Source file, landing time and run id of every Gold row."""
    return G.lineage(gold(spark, tables_dir), run_id)


def score_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games whose landed record changed between deliveries."""
    return G.score_corrections(read_table(spark, tables_dir, "games_raw"))


def team_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season statistics per team, split home and away."""
    return S.team_stats(games(spark, tables_dir))


def standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League table by win percentage, then point difference."""
    return S.standings(S.team_stats(games(spark, tables_dir)))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record of every pair of teams that met."""
    return S.head_to_head(games(spark, tables_dir))


def win_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest and current winning runs per team."""
    return S.win_streaks(games(spark, tables_dir))


def team_power_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares margin ratings per team and the home advantage."""
    return S.team_power_ratings(games(spark, tables_dir))


def team_feature_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sentence per team from its season statistics."""
    return S.team_feature_text(S.team_stats(games(spark, tables_dir)))


def player_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appearances and total, mean and best points per player and team."""
    return S.player_stats(read_table(spark, tables_dir, "player_boxscores"))


def player_feature_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sentence per player and team from their statistics."""
    return S.player_feature_text(S.player_stats(read_table(spark, tables_dir, "player_boxscores")))


def search_matches(
    spark: SparkSession, tables_dir: str, as_of: str = "2026-06-30T23:59:59", min_points: int = 50, months: int = 24
) -> DataFrame:
    """Every player game of ``min_points`` or more in the ``months`` before ``as_of``.

    Restrict the result to one player and opponent with a filter; Catalyst
    pushes it below the join.
    """
    box = read_table(spark, tables_dir, "player_boxscores")
    return S.search_matches(box, games(spark, tables_dir), utc_timestamp(as_of), min_points, months)


def player_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling five-game scoring form per player."""
    return S.player_form(read_table(spark, tables_dir, "player_boxscores"), games(spark, tables_dir))


def game_top_scorer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top scorer of every game."""
    return S.game_top_scorer(read_table(spark, tables_dir, "player_boxscores"))


def boxscore_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game score against the sum of box-score points, per side."""
    return S.boxscore_reconciliation(games(spark, tables_dir), read_table(spark, tables_dir, "player_boxscores"))


def publish_silver_games(spark: SparkSession, tables_dir: str, silver_path: str, quarantine_path: str) -> dict:
    """Write Silver games and the quarantine table; return the step's counts."""
    raw = read_table(spark, tables_dir, "games_raw")
    silver, quarantine = G.validate_silver_games(raw)
    silver.write.mode("overwrite").parquet(silver_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return G.silver_report(raw).first().asDict()


def publish_gold_features(spark: SparkSession, tables_dir: str, gold_path: str) -> None:
    """Overwrite the Gold features table, clustered by team and time for Parquet statistics.

    Each Gold column carries the landed columns it derives from in its field metadata.
    """
    g = G.with_lineage_metadata(gold(spark, tables_dir, by_month=True))
    g.sortWithinPartitions("home_team", "event_time").write.mode("overwrite").parquet(gold_path)


def publish_team_stats(spark: SparkSession, tables_dir: str, path: str) -> None:
    team_stats(spark, tables_dir).write.mode("overwrite").parquet(path)


def publish_player_stats(spark: SparkSession, tables_dir: str, path: str) -> None:
    player_stats(spark, tables_dir).write.mode("overwrite").parquet(path)


def land_historical_games(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Land the incoming game files into the Bronze JSON Lines store and read the store back.

    A source file already in the store is skipped, so landing twice adds
    nothing. The store defaults to a fresh folder under the session's
    checkpoint folder.
    """
    from courtside.session import work_dir
    from courtside.sources.bronze import CORRUPT, land_games, read_bronze_games

    root = store or work_dir(spark, "bronze-games")
    land_games(spark, read_table(spark, tables_dir, "games_raw"), root)
    return read_bronze_games(spark, root).drop(CORRUPT)


def gold_features_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Gold kept current by streaming the landed games; returns the Gold table once caught up."""
    from courtside.session import work_dir
    from courtside.sources.tables import table_stream_path
    from courtside.streaming.gold import read_gold_stream_table, start_gold_stream

    base = root or work_dir(spark, "gold-stream")
    q = start_gold_stream(
        spark, table_stream_path(tables_dir, "games_raw"), f"{base}/landed", f"{base}/gold", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return read_gold_stream_table(spark, f"{base}/gold")


def validate_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver games (the validated, deduplicated landed games)."""
    return games(spark, tables_dir)


def feature_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Gold feature sentence of every Silver game, null when any part is null."""
    return gold(spark, tables_dir).select("game_id", "ai_feature_text")


def write_gold(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Overwrite a Gold features table as Parquet and scan it back."""
    from courtside.session import work_dir
    from courtside.sources.bronze import read_gold
    from courtside.sources.bronze import write_gold as write

    target = path or work_dir(spark, "gold-features")
    write(gold(spark, tables_dir), target)
    return read_gold(spark, target)


def read_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan a written Gold features table (written first from the given tables)."""
    return write_gold(spark, tables_dir)


def write_bronze(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Append the landed games as JSON Lines and read them back with the declared schema."""
    from courtside.session import work_dir
    from courtside.sources.bronze import TIME_FORMAT
    from courtside.sources.bronze import write_bronze as write
    from courtside.sources.schemas import GAMES_RAW

    target = path or work_dir(spark, "bronze-json")
    write(read_table(spark, tables_dir, "games_raw"), target)
    return spark.read.schema(GAMES_RAW).option("timestampFormat", TIME_FORMAT).json(target)
