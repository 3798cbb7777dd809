"""Live score polls: the usable snapshot sequence and what it says about each game."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = [
    "game_id",
    "seq",
    "updated_at",
    "received_at",
    "status",
    "period",
    "clock",
    "home_score",
    "away_score",
    "provider",
]


def usable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Polls with both scores, one per (game_id, seq): the correction received last."""
    rest = [c for c in SNAPSHOT_COLUMNS if c not in ("game_id", "seq", "received_at")]
    s = snapshots.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    latest = s.groupBy("game_id", "seq").agg(F.max(F.struct("received_at", *rest)).alias("v"))
    return latest.select("game_id", "seq", *[F.col(f"v.{c}").alias(c) for c in ["received_at", *rest]]).select(
        *SNAPSHOT_COLUMNS
    )


def scoreboard(snapshots: DataFrame) -> DataFrame:
    """The newest usable snapshot per game by (updated_at, seq, received_at).

    Polls with a missing score are ignored; a late poll never wins over a
    newer one, whatever order the polls arrive in.
    """
    s = snapshots.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    rest = [c for c in SNAPSHOT_COLUMNS if c not in ("game_id", "updated_at", "seq", "received_at")]
    newest = s.groupBy("game_id").agg(F.max(F.struct("updated_at", "seq", "received_at", *rest)).alias("v"))
    return newest.select("game_id", *[F.col(f"v.{c}").alias(c) for c in SNAPSHOT_COLUMNS if c != "game_id"])


def lead_changes(usable: DataFrame) -> DataFrame:
    """Lead changes between home and away (level polls skipped) and the largest leads per game."""
    diff = F.col("home_score") - F.col("away_score")
    leader = F.signum(diff).cast("int")
    w = Window.partitionBy("game_id").orderBy("seq")
    s = usable.select("game_id", "seq", diff.alias("diff"), F.when(leader != 0, leader).alias("leader"))
    s = s.withColumn("prev", F.last("leader", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    changed = F.col("leader").isNotNull() & F.col("prev").isNotNull() & (F.col("leader") != F.col("prev"))
    return s.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(changed).alias("lead_changes"),
        F.greatest(F.max("diff"), F.lit(0)).alias("max_home_lead"),
        F.greatest(F.max(-F.col("diff")), F.lit(0)).alias("max_away_lead"),
    )


def comeback_games(usable: DataFrame, min_deficit: int = 15) -> DataFrame:
    """Games won by a side that trailed by ``min_deficit`` or more at some poll."""
    final = F.when(F.col("status") == "final", F.struct("seq", "home_score", "away_score"))
    per_game = usable.groupBy("game_id").agg(
        F.max(final).alias("f"),
        F.max(F.col("away_score") - F.col("home_score")).alias("home_deficit"),
        F.max(F.col("home_score") - F.col("away_score")).alias("away_deficit"),
    )
    fh, fa = F.col("f.home_score"), F.col("f.away_score")
    side = F.when(fh > fa, "home").when(fa > fh, "away")
    deficit = F.when(side == "home", F.col("home_deficit")).when(side == "away", F.col("away_deficit"))
    out = per_game.select(
        "game_id", side.alias("winner_side"), deficit.alias("max_deficit"), fh.alias("final_home"), fa.alias("final_away")
    )
    return out.where(F.col("winner_side").isNotNull() & (F.col("max_deficit") >= min_deficit))


def live_final_reconciliation(usable: DataFrame, games: DataFrame) -> DataFrame:
    """Final live score per game next to the historical record; ``agrees`` null when unknown."""
    finals = (
        usable.where(F.col("status") == "final")
        .groupBy("game_id")
        .agg(F.max(F.struct("updated_at", "seq", "home_score", "away_score")).alias("f"))
        .select("game_id", F.col("f.home_score").alias("live_home"), F.col("f.away_score").alias("live_away"))
    )
    g = games.select("game_id", F.col("home_score").alias("game_home"), F.col("away_score").alias("game_away"))
    j = finals.join(g, "game_id", "left")
    known = (
        F.col("live_home").isNotNull()
        & F.col("live_away").isNotNull()
        & F.col("game_home").isNotNull()
        & F.col("game_away").isNotNull()
    )
    same = (F.col("live_home") == F.col("game_home")) & (F.col("live_away") == F.col("game_away"))
    return j.select(
        "game_id",
        "live_home",
        "live_away",
        "game_home",
        "game_away",
        F.when(known, same).alias("agrees"),
    )


def events_with_live_score(events: DataFrame, usable: DataFrame, bucket_s: int = 600) -> DataFrame:
    """As-of join: for each event, the game's newest usable poll with ``updated_at <= event_time``.

    Spark has no as-of join, and a window over each game's events would put
    a hot game in one task. Time is cut into ``bucket_s`` buckets instead:

    * within the event's bucket, an equi-join on (game_id, bucket) pairs the
      event with the few polls of that bucket (AQE splits a hot bucket);
    * from earlier buckets, each (game, bucket) hands its newest poll on to the
      buckets after it, in one window over a table with a row per bucket.

    The larger of the two candidates, by (updated_at, seq), is the answer.
    """
    bucket_us = bucket_s * 1_000_000
    e = events.where(F.col("game_id").isNotNull()).select(
        "event_id",
        "game_id",
        "event_time",
        F.floor(F.unix_micros("event_time") / F.lit(bucket_us)).alias("bucket"),
    )
    snap = F.struct("updated_at", "seq", "status", "home_score", "away_score")
    s = usable.select(
        "game_id",
        F.floor(F.unix_micros("updated_at") / F.lit(bucket_us)).alias("s_bucket"),
        F.col("updated_at").alias("s_time"),
        snap.alias("snap"),
    )
    within = (
        e.join(
            s,
            (e["game_id"] == s["game_id"]) & (e["bucket"] == s["s_bucket"]) & (s["s_time"] <= e["event_time"]),
            "left",
        )
        .groupBy(e["game_id"], e["bucket"], e["event_id"], e["event_time"])
        .agg(F.max("snap").alias("inside"))
    )
    asked = e.select(F.col("game_id").alias("b_game"), F.col("bucket").alias("b_bucket")).distinct()
    polled = s.select(F.col("game_id").alias("b_game"), F.col("s_bucket").alias("b_bucket"), "snap")
    newest = asked.unionByName(polled, allowMissingColumns=True).groupBy("b_game", "b_bucket").agg(F.max("snap").alias("snap"))
    earlier = Window.partitionBy("b_game").orderBy("b_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = newest.select("b_game", "b_bucket", F.max("snap").over(earlier).alias("carried"))
    j = within.join(
        before, (within["game_id"] == before["b_game"]) & (within["bucket"] == before["b_bucket"]), "left"
    )
    best = F.coalesce(F.greatest("inside", "carried"), F.col("inside"), F.col("carried"))
    return j.select(
        "event_id",
        "game_id",
        "event_time",
        best["seq"].alias("seq"),
        best["status"].alias("status"),
        best["home_score"].alias("home_score"),
        best["away_score"].alias("away_score"),
    )
