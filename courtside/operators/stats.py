"""Team and player statistics from Silver games and box scores.

Every statistic is a grouped aggregate, so partial aggregation combines rows
map-side and a team or player that holds a large share of the rows costs one
partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.text import one_decimal, render
from courtside.operators.games import scored


def team_sides(games: DataFrame) -> DataFrame:
    """Each scored game twice, once from each team's side, in one scan."""
    sides = F.explode(
        F.array(
            F.struct(
                F.col("home_team").alias("team"),
                F.col("away_team").alias("opponent"),
                F.col("home_score").alias("scored"),
                F.col("away_score").alias("conceded"),
                F.lit(True).alias("home"),
            ),
            F.struct(
                F.col("away_team").alias("team"),
                F.col("home_team").alias("opponent"),
                F.col("away_score").alias("scored"),
                F.col("home_score").alias("conceded"),
                F.lit(False).alias("home"),
            ),
        )
    )
    return scored(games).select("game_id", "event_time", sides.alias("s")).select("game_id", "event_time", "s.*")


def team_stats(games: DataFrame) -> DataFrame:
    """Games, wins, losses, ties and points for and against per team, split home and away."""
    s = team_sides(games)
    win = F.col("scored") > F.col("conceded")
    return s.groupBy("team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(win).alias("wins"),
        F.count_if(F.col("scored") < F.col("conceded")).alias("losses"),
        F.count_if(F.col("scored") == F.col("conceded")).alias("ties"),
        F.sum("scored").alias("points_for"),
        F.sum("conceded").alias("points_against"),
        F.count_if(F.col("home")).alias("home_games"),
        F.count_if(~F.col("home")).alias("away_games"),
        F.count_if(F.col("home") & win).alias("home_wins"),
        F.count_if(~F.col("home") & win).alias("away_wins"),
    )


def standings(stats: DataFrame) -> DataFrame:
    """League table from ``team_stats``: win percentage, then point difference, then name.

    The position is numbered over one row per team, a table bounded by the
    size of the league.
    """
    t = stats.select(
        "team",
        "games",
        "wins",
        "losses",
        "ties",
        ((F.col("wins") + F.col("ties") * 0.5) / F.col("games")).alias("win_pct"),
        (F.col("points_for") - F.col("points_against")).alias("point_diff"),
    )
    w = Window.orderBy(F.col("win_pct").desc(), F.col("point_diff").desc(), F.col("team").asc())
    return t.select(F.row_number().over(w).alias("position"), *t.columns)


def head_to_head(games: DataFrame) -> DataFrame:
    """Record of every pair of teams that met; ``team_a`` is the smaller name."""
    g = scored(games)
    home_is_a = F.col("home_team") < F.col("away_team")
    a_score = F.when(home_is_a, F.col("home_score")).otherwise(F.col("away_score"))
    b_score = F.when(home_is_a, F.col("away_score")).otherwise(F.col("home_score"))
    pairs = g.select(
        F.least("home_team", "away_team").alias("team_a"),
        F.greatest("home_team", "away_team").alias("team_b"),
        a_score.alias("a"),
        b_score.alias("b"),
        "event_time",
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("a") > F.col("b")).alias("a_wins"),
        F.count_if(F.col("b") > F.col("a")).alias("b_wins"),
        F.count_if(F.col("a") == F.col("b")).alias("ties"),
        F.sum("a").alias("a_points"),
        F.sum("b").alias("b_points"),
        F.max("event_time").alias("last_met"),
    )


def win_streaks(games: DataFrame) -> DataFrame:
    """Longest run of consecutive wins per team, where it ran, and the current run.

    A running count of non-wins labels each run of wins; runs are then plain
    aggregates. The window is per team, over that team's schedule.
    """
    s = team_sides(games).withColumn("win", F.col("scored") > F.col("conceded"))
    w = Window.partitionBy("team").orderBy("event_time", "game_id")
    labelled = s.withColumn(
        "run", F.sum(F.when(F.col("win"), 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    last = labelled.groupBy("team").agg(F.max(F.struct("event_time", "game_id", "win", "run")).alias("last"))
    runs = (
        labelled.where("win")
        .groupBy("team", "run")
        .agg(
            F.count(F.lit(1)).alias("length"),
            F.min(F.struct("event_time", "game_id")).alias("first"),
            F.max(F.struct("event_time", "game_id")).alias("final"),
        )
    )
    best = runs.groupBy("team").agg(
        F.min(F.struct((-F.col("length")).alias("neg"), F.col("first"), F.col("final"))).alias("best")
    )
    current = runs.select("team", "run", F.col("length").alias("current_length"))
    out = (
        last.join(best, "team", "left")
        .join(current, (last["team"] == current["team"]) & (F.col("last.run") == current["run"]), "left")
        .select(
            last["team"],
            F.coalesce(-F.col("best.neg"), F.lit(0)).cast("long").alias("longest_streak"),
            F.col("best.first.game_id").alias("start_game"),
            F.col("best.final.game_id").alias("end_game"),
            F.when(F.col("last.win"), F.col("current_length")).otherwise(F.lit(0)).cast("long").alias("current_streak"),
        )
    )
    return out


def team_feature_text(stats: DataFrame) -> DataFrame:
    """One sentence per team from ``team_stats``, for embedding next to game sentences."""
    def c(name: str) -> Column:
        return F.col(name).cast("string")

    text = render(
        F.col("team"), " have played ", c("games"), " games: ", c("wins"), " wins, ", c("losses"), " losses and ",
        c("ties"), " ties, scoring ", c("points_for"), " and conceding ", c("points_against"), " points.",
    )
    return stats.select("team", text.alias("text"))


def clean_boxscores(box: DataFrame, trim_team: bool = True) -> DataFrame:
    """Box-score rows with names trimmed; rows identical after trimming count once."""
    cols = [
        "game_id",
        F.trim("player").alias("player"),
        (F.trim("team") if trim_team else F.col("team")).alias("team"),
        "opponent",
        "points",
        "minutes",
        "starter",
    ]
    return box.select(*cols).dropDuplicates()


def player_stats(box: DataFrame) -> DataFrame:
    """Appearances and total, mean and best points per (player, team)."""
    b = clean_boxscores(box, trim_team=False)
    return b.groupBy("player", "team").agg(
        F.count_distinct("game_id").alias("appearances"),
        F.sum("points").alias("total_points"),
        F.avg("points").alias("mean_points"),
        F.max("points").alias("best_points"),
    )


def player_feature_text(stats: DataFrame) -> DataFrame:
    """One sentence per (player, team) from ``player_stats``; null when any part is null."""
    text = render(
        F.col("player"), " of the ", F.col("team"), " has ", F.col("appearances").cast("string"),
        " appearances, ", F.col("total_points").cast("string"), " points in all, ", one_decimal(F.col("mean_points")),
        " a game and a best of ", F.col("best_points").cast("string"), ".",
    )
    return stats.select("player", "team", text.alias("text"))


def search_matches(box: DataFrame, games: DataFrame, as_of: Column, min_points: int = 50, months: int = 24) -> DataFrame:
    """Every (game, player) with ``min_points`` or more in the ``months`` up to ``as_of``.

    Bounds are inclusive. Filtering the box scores on points before the join
    keeps the join input to the few qualifying rows.
    """
    start = as_of - F.make_ym_interval(F.lit(0), F.lit(months))
    b = clean_boxscores(box).where(F.col("points") >= min_points)
    g = games.select("game_id", F.col("event_time").alias("game_time")).where(
        F.col("game_time").between(start, as_of)
    )
    best = b.groupBy("game_id", "player").agg(F.max(F.struct("points", "opponent")).alias("v"))
    return best.join(g, "game_id").select(
        "game_id", "player", F.col("v.opponent").alias("opponent"), F.col("v.points").alias("points"), "game_time"
    )


def player_form(box: DataFrame, games: DataFrame, n: int = 5) -> DataFrame:
    """Mean points over each game and the player's ``n - 1`` games before it, by game time."""
    b = clean_boxscores(box).groupBy("game_id", "player").agg(F.max("points").alias("points"))
    g = games.select("game_id", F.col("event_time").alias("game_time"))
    j = b.join(g, "game_id")
    w = Window.partitionBy("player").orderBy("game_time", "game_id").rowsBetween(1 - n, 0)
    return j.select("player", "game_id", "game_time", "points", F.avg("points").over(w).alias("form_points"))


def game_top_scorer(box: DataFrame) -> DataFrame:
    """Top scorer of every game; ties go to the smaller name."""
    b = clean_boxscores(box).where(F.col("points").isNotNull())
    agg = b.groupBy("game_id").agg(
        F.min(F.struct((-F.col("points")).alias("neg"), "player", "team")).alias("top"),
        F.count_distinct(F.when(F.col("points") > 0, F.col("player"))).alias("players_scoring"),
    )
    return agg.select(
        "game_id",
        F.col("top.player").alias("player"),
        F.col("top.team").alias("team"),
        (-F.col("top.neg")).alias("points"),
        "players_scoring",
    )


def boxscore_reconciliation(games: DataFrame, box: DataFrame) -> DataFrame:
    """Per game and side, the game's score against the sum of its players' points.

    Box scores are reduced to one row per (game, team) before they meet the
    games, so the join moves two rows per game.
    """
    per_team = (
        clean_boxscores(box)
        .groupBy("game_id", "team")
        .agg(
            F.sum("points").alias("box_points"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("points").isNull()).alias("null_rows"),
        )
    )
    g = scored(games).select("game_id", "home_team", "away_team", "home_score", "away_score")
    j = per_team.join(g, "game_id")
    side = F.when(F.col("team") == F.col("home_team"), "home").when(F.col("team") == F.col("away_team"), "away")
    j = j.withColumn("side", side).where(F.col("side").isNotNull())
    score = F.when(F.col("side") == "home", F.col("home_score")).otherwise(F.col("away_score"))
    return j.select(
        "game_id",
        "side",
        score.alias("game_score"),
        "box_points",
        "rows",
        "null_rows",
        (score == F.col("box_points")).alias("agrees"),
    )


def power_rating_system(games: DataFrame) -> DataFrame:
    """Sufficient statistics of the margin least-squares problem: one row per (home, away).

    The table is bounded by the square of the number of teams, whatever the
    number of games, so it is the only thing the solver needs to see.
    """
    g = scored(games)
    return g.groupBy("home_team", "away_team").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("home_score") - F.col("away_score")).alias("margin")
    )


def solve_power_ratings(pairs: list, tol: float = 1e-13, max_iter: int = 10_000):
    """Conjugate gradient on the normal equations, ratings constrained to sum to zero.

    ``pairs`` holds (home, away, games, margin sum). Returns (ratings by team,
    home advantage). The constraint is added as a penalty on the ratings'
    sum, which leaves the least-squares optimum unchanged and makes the
    system positive definite when all teams are connected.
    """
    import numpy as np

    teams = sorted({p[0] for p in pairs} | {p[1] for p in pairs})
    index = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    a = np.zeros((n + 1, n + 1))
    b = np.zeros(n + 1)
    for home, away, count, margin in pairs:
        x = np.zeros(n + 1)
        x[index[home]] += 1.0
        x[index[away]] -= 1.0
        x[n] = 1.0
        a += count * np.outer(x, x)
        b += margin * x
    ones = np.zeros(n + 1)
    ones[:n] = 1.0
    a += np.outer(ones, ones)
    sol = np.zeros(n + 1)
    r = b - a @ sol
    p = r.copy()
    rs = r @ r
    scale = max(np.linalg.norm(b), 1.0)
    for _ in range(max_iter):
        if np.sqrt(rs) <= tol * scale:
            break
        ap = a @ p
        alpha = rs / (p @ ap)
        sol += alpha * p
        r -= alpha * ap
        rs_new = r @ r
        p = r + (rs_new / rs) * p
        rs = rs_new
    return {t: float(sol[index[t]]) for t in teams}, float(sol[n])


def team_power_ratings(games: DataFrame) -> DataFrame:
    """Least-squares margin ratings per team and the league's home advantage."""
    spark = games.sparkSession
    pairs = [tuple(r) for r in power_rating_system(games).collect()]
    ratings, home = solve_power_ratings(pairs)
    rows = [(t, v, home) for t, v in ratings.items()]
    return spark.createDataFrame(rows, "team string, rating double, home_advantage double")
