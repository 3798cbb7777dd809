"""Vector index refresh per micro-batch of Gold changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.operators import inference as I
from courtside.operators import vectors as V
from courtside.session import stage
from courtside.sources.schemas import VECTOR_INDEX
from courtside.sources.snapshots import batch_snapshot_id, read_latest, write_snapshot

GOLD_CHANGE_COLUMNS = [
    "game_id",
    "home_team",
    "away_team",
    "momentum_score",
    "ai_feature_text",
    "timestamp",
    "ingested_at",
]


def refresh_batch(spark: SparkSession, changes: DataFrame, index_root: str, batch_id: int, embedder=None) -> None:
    """Apply one batch of Gold rows to the newest index snapshot, as snapshot ``batch_id``.

    New ids and changed texts are embedded; rows whose text is unchanged but
    whose metadata moved keep their stored vector; ids not in the batch are
    left alone. Of a game that comes several times the row landed last counts.
    Replaying the batch rewrites the same snapshot.
    """
    index = read_latest(spark, index_root, VECTOR_INDEX, before_batch=batch_id)
    if index is None:
        index = spark.createDataFrame([], VECTOR_INDEX)
    newest = F.max(F.struct("ingested_at", *[c for c in GOLD_CHANGE_COLUMNS if c not in ("game_id", "ingested_at")]))
    g = changes.groupBy("game_id").agg(newest.alias("g")).select("game_id", "g.*").select(*GOLD_CHANGE_COLUMNS)
    acts = V.refresh_actions_of(g, index)
    todo = acts.where(F.col("action").isin("new", "changed")).select(*GOLD_CHANGE_COLUMNS)
    embedded = stage(I.embed_text(todo, "ai_feature_text", embedder), "refresh-batch")
    run_time = F.current_timestamp()
    fresh = V.records_from_embedded(embedded.where(F.col("vector").isNotNull()), run_time)
    reuse = (
        acts.where(F.col("action") == "metadata_only")
        .select(*GOLD_CHANGE_COLUMNS)
        .join(index.select(F.col("id").alias("game_id"), F.col("values").alias("vector")), "game_id")
    )
    updates = fresh.unionByName(V.records_from_embedded(reuse, run_time))
    write_snapshot(V.upsert(index, updates), index_root, batch_snapshot_id(batch_id))


def start_refresh_stream(
    spark: SparkSession, gold_source: str, gold_schema, index_root: str, checkpoint: str, embedder=None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the vector index fresh from a stream of Gold rows landed under ``gold_source``."""
    writer = (
        spark.readStream.schema(gold_schema)
        .parquet(gold_source)
        .writeStream.foreachBatch(lambda df, i: refresh_batch(spark, df, index_root, i, embedder))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
