"""Landed games -> Gold, kept current per micro-batch.

Gold is stored partitioned by home team, because momentum is a window over
each home team's games: a late or corrected game can only change rows of
its own team (its own row and the next two home games). Each micro-batch
appends its rows to a landed store and recomputes only the partitions of
the teams it touches, including the team a resent game used to belong to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.operators.games import gold_features, silver_games
from courtside.sources.schemas import GAMES_RAW

GOLD_STREAM_COLUMNS = ["game_id", "event_time", "home_team", "momentum_score", "ai_feature_text"]


def apply_batch(spark: SparkSession, batch: DataFrame, landed_root: str, gold_root: str, batch_id: int) -> None:
    """Land the batch, then recompute Gold for the home teams it touches."""
    rows = batch.select(*[f.name for f in GAMES_RAW.fields])
    rows.write.mode("overwrite").parquet(os.path.join(landed_root, f"batch={batch_id}"))
    landed = spark.read.schema(GAMES_RAW).parquet(landed_root)
    ids = rows.select(F.trim("game_id").alias("gid")).distinct()
    touched = (
        landed.join(ids, F.trim(landed["game_id"]) == ids["gid"], "left_semi")
        .select(F.trim("home_team").alias("home_team"))
        .where(F.col("home_team").isNotNull())
        .distinct()
    )
    teams = [r["home_team"] for r in touched.collect()]
    if not teams:
        return
    gold = gold_features(silver_games(landed).where(F.col("home_team").isin(teams))).select(*GOLD_STREAM_COLUMNS)
    # A touched team left with no Silver game (its only game was resent under
    # another team) gets a placeholder row, so its partition is overwritten too;
    # readers drop rows without a game_id.
    placeholders = (
        spark.createDataFrame([(t,) for t in teams], "home_team string")
        .join(gold.select("home_team").distinct(), "home_team", "left_anti")
        .select(*[F.lit(None).cast(gold.schema[c].dataType).alias(c) if c != "home_team" else F.col(c) for c in GOLD_STREAM_COLUMNS])
    )
    (
        gold.unionByName(placeholders)
        .repartition("home_team")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("home_team")
        .parquet(gold_root)
    )


def start_gold_stream(
    spark: SparkSession,
    source: str,
    landed_root: str,
    gold_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream landed game files and keep Gold current."""
    reader = spark.readStream.schema(GAMES_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, i: apply_batch(spark, df, landed_root, gold_root, i))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_gold_stream_table(spark: SparkSession, gold_root: str) -> DataFrame:
    return spark.read.parquet(gold_root).where(F.col("game_id").isNotNull()).select(*GOLD_STREAM_COLUMNS)
