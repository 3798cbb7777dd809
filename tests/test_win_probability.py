import datetime as dt
import os

from pyspark.sql import functions as F

from courtside.operators.win_probability import situation, train, win_probability
from courtside.plans import live as L
from courtside.sources.schemas import SCORE_SNAPSHOTS

T0 = dt.datetime(2026, 1, 1)


def _polls(spark, rows):
    return spark.createDataFrame([("g", i, T0, T0, *r, "feed") for i, r in enumerate(rows)], SCORE_SNAPSHOTS)


def test_minutes_left_follow_period_and_clock(spark):
    rows = [("scheduled", 0, "12:00", 0, 0), ("live", 1, "10:59", 0, 0), ("halftime", 3, "12:00", 0, 0), ("live", 4, "01:30", 99, 0),
            ("final", 4, "00:00", 0, 1), ("live", None, None, 0, 0), ("live", 4, "soon", 0, 0)]
    found = [(r["minutes_left"], r["lead"]) for r in situation(_polls(spark, rows)).orderBy("seq").collect()]
    assert found == [(48, 0), (46, 0), (24, 0), (1, 60), (-1, -1), (24, 0), (6, 0)]


def test_no_games_to_learn_from_gives_even_chances(spark):
    polls = _polls(spark, [("live", 2, "06:00", 50, 40)])
    model = train(polls.withColumn("home_won", F.lit(1)).limit(0))
    assert abs(win_probability(model, polls).first()["home_win_prob"] - 0.5) < 1e-6


def test_model_beats_the_constant_guess_and_ignores_what_comes_later(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.1")
    first = L.live_win_probability(spark, tables, root=str(tmp_path / "first"))
    report = spark.read.parquet(str(tmp_path / "first" / "log_loss")).first()
    assert report["polls"] > 1000 and report["log_loss"] < 0.9 * report["constant_log_loss"]

    # The same tables, where every score since the cutoff is made up: home wins all.
    altered, cutoff = str(tmp_path / "altered"), "2026-03-01T00:00:00"
    games = spark.read.parquet(f"{tables}/games_raw.parquet")
    late = F.col("timestamp") >= cutoff
    games.withColumn("home_score", F.when(late, 500).otherwise(F.col("home_score")).cast("long")).write.parquet(f"{altered}/games_raw.parquet")
    polls = spark.read.parquet(f"{tables}/score_snapshots.parquet")
    late = (F.date_format("updated_at", "yyyy-MM-dd") >= cutoff[:10]) & (F.col("seq") > 10)
    polls.withColumn("home_score", F.when(late, 500).otherwise(F.col("home_score"))).write.parquet(f"{altered}/score_snapshots.parquet")
    second = L.live_win_probability(spark, altered, root=str(tmp_path / "second"))
    early = [{tuple(r) for r in df.where("seq <= 10").collect()} for df in (first, second)]
    assert early[0] and early[0] == early[1]
