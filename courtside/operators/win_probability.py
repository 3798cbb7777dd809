"""The home side's chance of winning during a game, learned from how earlier games went.

The lead decides a game the more, the less time is left, so the model is a
logistic regression on the lead divided by the root of the minutes left, on that
root alone (home advantage) and on who leads at the end. It is fitted to counts
of outcomes per lead and minute: a table whose size does not grow with the
number of games, and from which every run gets the same model.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIODS = 4
PERIOD_MINUTES = 12
#: Leads beyond this many points count as this many.
LARGEST_LEAD = 60


def situation(polls: DataFrame) -> DataFrame:
    """``polls`` with ``lead``, the home side's, and ``minutes_left``, whole minutes to the end and -1 once it is over.

    Where the clock or period is missing or unreadable, half of the period or
    of the game counts as left.
    """
    lead = F.greatest(F.least(F.col("home_score") - F.col("away_score"), F.lit(LARGEST_LEAD)), F.lit(-LARGEST_LEAD))
    clock = F.coalesce(F.try_to_number(F.substring_index("clock", ":", 1), F.lit("99")).cast("int"), F.lit(PERIOD_MINUTES // 2))
    in_period = F.greatest(F.least(clock, F.lit(PERIOD_MINUTES)), F.lit(0))
    whole = F.lit(PERIODS * PERIOD_MINUTES)
    left = (
        F.when(F.col("status") == "final", -1)
        .when((F.col("status") == "scheduled") | (F.col("period") < 1), whole)
        .when(F.col("period").isNull(), whole / 2)
        .otherwise(F.greatest(PERIODS - F.col("period"), F.lit(0)) * PERIOD_MINUTES + in_period)
    )
    return polls.withColumn("lead", lead).withColumn("minutes_left", left.cast("int"))


def _features() -> Column:
    over = F.col("minutes_left") < 0
    root = F.sqrt(F.greatest("minutes_left", F.lit(0)) + F.lit(0.5))
    lead = F.col("lead").cast("double")
    zero = F.lit(0.0)
    return array_to_vector(
        F.array(F.when(over, zero).otherwise(lead / root), F.when(over, zero).otherwise(root), F.when(over, F.signum(lead)).otherwise(zero))
    )


def finished_before(usable: DataFrame, games: DataFrame, cutoff: Column) -> DataFrame:
    """Polls of games whose polls all came before ``cutoff``, with ``home_won`` by the games' final scores."""
    past = usable.groupBy("game_id").agg(F.max("updated_at").alias("last")).where(F.col("last") < cutoff).select("game_id")
    return with_outcome(usable.join(past, "game_id", "left_semi"), games)


def with_outcome(polls: DataFrame, games: DataFrame) -> DataFrame:
    """``polls`` of games with a final score, and ``home_won``, 1 or 0; a tie counts as not won."""
    known = games.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    won = known.select("game_id", (F.col("home_score") > F.col("away_score")).cast("int").alias("home_won"))
    return polls.join(won, "game_id")


def train(polls: DataFrame) -> LogisticRegressionModel:
    """Fits the model to polls with a known outcome.

    One tied start with either outcome is added to them, so that a few games,
    games with one outcome or none at all still give a model.
    """
    seen = situation(polls).groupBy("lead", "minutes_left", "home_won").agg(F.count(F.lit(1)).alias("n"))
    start = polls.sparkSession.createDataFrame(
        [(0, PERIODS * PERIOD_MINUTES, won, 1) for won in (0, 1)], "lead long, minutes_left int, home_won int, n long"
    )
    counts = seen.unionByName(start).groupBy("lead", "minutes_left", "home_won").agg(F.sum("n").cast("double").alias("n"))
    rows = counts.coalesce(1).sortWithinPartitions("lead", "minutes_left", "home_won")
    fitted = rows.select(_features().alias("features"), F.col("home_won").cast("double").alias("label"), "n")
    return LogisticRegression(weightCol="n", regParam=1e-4, maxIter=50).fit(fitted)


def win_probability(model: LogisticRegressionModel, polls: DataFrame) -> DataFrame:
    """``polls`` with ``home_win_prob``, each from that poll alone."""
    scored = model.transform(situation(polls).withColumn("features", _features()))
    return scored.select(*polls.columns, vector_to_array("probability")[1].alias("home_win_prob"))


def log_loss(scored: DataFrame, games: DataFrame, share: float) -> DataFrame:
    """One row: polls with a known outcome, their mean log loss, and that of always predicting ``share``."""

    def loss(p: Column) -> Column:
        p = F.greatest(F.least(p, F.lit(1 - 1e-15)), F.lit(1e-15))
        return F.avg(-F.log(F.when(F.col("home_won") == 1, p).otherwise(1 - p)))

    known = with_outcome(scored, games)
    return known.agg(
        F.count(F.lit(1)).alias("polls"), loss(F.col("home_win_prob")).alias("log_loss"), loss(F.lit(share)).alias("constant_log_loss")
    )
