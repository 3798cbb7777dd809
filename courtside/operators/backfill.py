"""Month-partitioned Gold and the backfill of a date range.

A late or corrected game changes its own momentum and that of its home
team's next two home games, however far away in time. A backfill therefore
recomputes momentum over Silver, marks the rows whose three-game frame
holds a game of the range, and rewrites exactly the months holding them
with dynamic partition overwrite; other months keep their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.time import utc_month
from courtside.operators.games import gold_features

GOLD_MONTH_COLUMNS = ["game_id", "event_time", "home_team", "momentum_score", "ai_feature_text", "month"]


def monthly_gold(silver: DataFrame) -> DataFrame:
    """Gold features with ``month`` (``YYYY-MM`` of event_time, UTC)."""
    return gold_features(silver).withColumn("month", utc_month(F.col("event_time")))


def touched_months(gold: DataFrame, start: Column, end: Column, n: int = 3) -> DataFrame:
    """Months holding a game in [start, end) or a home game whose frame includes one."""
    w = Window.partitionBy("home_team").orderBy("event_time", "game_id")
    inside = (F.col("event_time") >= start) & (F.col("event_time") < end)
    flagged = gold.withColumn("_in", inside.cast("int"))
    hits = flagged.withColumn("_hit", F.max("_in").over(w.rowsBetween(1 - n, 0)))
    return hits.where(F.col("_hit") == 1).select("month").distinct()


def write_monthly(df: DataFrame, root: str) -> None:
    """Overwrite only the months present in ``df``."""
    (
        df.select(*GOLD_MONTH_COLUMNS)
        .repartition("month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(root)
    )


def backfill(silver: DataFrame, root: str, start: Column, end: Column) -> DataFrame:
    """Recompute Gold and rewrite the touched months under ``root``; returns the touched months.

    Running it again with the same input rewrites the same months with the
    same rows, so a rerun changes nothing.
    """
    gold = monthly_gold(silver)
    months = touched_months(gold, start, end)
    months_list = [r["month"] for r in months.collect()]
    if months_list:
        write_monthly(gold.where(F.col("month").isin(months_list)), root)
    return months
