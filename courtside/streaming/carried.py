"""What a stream's micro-batches hand on to each other, as small tables.

A step reads what the batch before it left, and writes its own under its batch
number. A batch that runs again after a failure therefore starts from the same
tables as the first time and replaces its own output, so nothing is lost or
repeated.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.events import dedupe_events, parse_messages
from courtside.sources.snapshots import batch_snapshot_id, read_latest, write_snapshot
from courtside.sources.tables import message_partitions, spread

#: A clock that has not started, in microseconds; it stays in range when a delay is taken off.
NOT_STARTED = -(1 << 62)


@dataclass(frozen=True)
class Carried:
    """The tables under ``root``, as micro-batch ``batch_id`` sees them."""

    spark: SparkSession
    root: str
    batch_id: int

    def before(self, name: str, schema: str) -> DataFrame:
        """Table ``name`` as the batch before left it; empty at first."""
        found = read_latest(self.spark, os.path.join(self.root, name), before_batch=self.batch_id)
        return self.spark.createDataFrame([], schema) if found is None else found

    def leave(self, name: str, rows: DataFrame) -> DataFrame:
        """Writes table ``name`` for the next batch and returns a scan of it."""
        return self.spark.read.parquet(write_snapshot(rows, os.path.join(self.root, name), batch_snapshot_id(self.batch_id)))

    def clock(self, name: str, rows: DataFrame, time: Column) -> tuple[int, int]:
        """The greatest ``time`` up to the batch before and up to this one, in microseconds."""
        kept = self.before(f"clock-{name}", "at long").first()
        then = kept["at"] if kept else NOT_STARTED
        latest = rows.agg(F.max(F.unix_micros(time)).alias("at")).first()["at"]
        now = then if latest is None else max(then, latest)
        self.leave(f"clock-{name}", self.spark.createDataFrame([(now,)], "at long").coalesce(1))
        return then, now


def new_events(messages: DataFrame, carried: Carried, remember_s: int) -> DataFrame:
    """Well-formed events of a batch of messages: event_id, session_id, game_id, event_time, kafka_ts.

    Of repeated event ids the copy that reached the topic first counts. Ids are
    remembered for ``remember_s`` seconds of topic time after they arrived, so
    that a repeat in a later batch is left out as well.
    """
    parsed = parse_messages(spread(messages, message_partitions(carried.spark)))
    first = dedupe_events(parsed).select("event_id", "session_id", "game_id", "event_time", "kafka_ts")
    seen = carried.before("seen", "event_id long, kafka_ts timestamp")
    fresh = carried.leave("events", first.join(seen, "event_id", "left_anti"))
    _, now = carried.clock("topic", fresh, F.col("kafka_ts"))
    ids = seen.unionByName(fresh.select("event_id", "kafka_ts"))
    carried.leave("seen", ids.where(F.unix_micros("kafka_ts") >= now - remember_s * 1_000_000))
    return fresh
