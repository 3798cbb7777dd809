"""Versioned Parquet snapshots of a table that is rewritten as a whole.

Plain Parquet has no MERGE, and a job must never overwrite the files it is
reading. An upsert therefore writes the whole new table to a fresh snapshot
folder; Spark's committer writes ``_SUCCESS`` only after every task has
committed, so a reader that picks the newest folder with ``_SUCCESS`` never
sees a half-written snapshot. Naming snapshots by batch id makes a replayed
micro-batch rewrite the same folder instead of adding another. A table written
as a whole between two batches is named for the batch it follows, so all
snapshots form one sequence.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession


def new_snapshot_id() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def batch_snapshot_id(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _age(path: str) -> tuple[int, str]:
    """Sorts snapshots by the last micro-batch they include, then whole tables written after it by time."""
    batch, _, written = path.rstrip("/").rsplit("snapshot=", 1)[1].rpartition("-")
    if not batch and written.isdigit():
        batch, written = written, ""
    return int(batch or -1), written


def _next_id(spark: SparkSession, root: str) -> str:
    """A name that sorts after every snapshot under ``root`` and before the next micro-batch."""
    done = complete_snapshots(spark, root)
    batch = _age(done[-1])[0] if done else -1
    return new_snapshot_id() if batch < 0 else f"{batch_snapshot_id(batch)}-{new_snapshot_id()}"


def write_snapshot(df: DataFrame, root: str, snapshot_id: str | None = None) -> str:
    """Write ``df`` as snapshot ``snapshot_id``, by default as the newest one, under ``root``; returns its path."""
    path = os.path.join(root, f"snapshot={snapshot_id or _next_id(df.sparkSession, root)}")
    df.write.mode("overwrite").parquet(path)
    return path


def _hadoop_fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(root)
    return p.getFileSystem(conf), p, jvm


def complete_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Paths of the finished snapshots under ``root``, oldest first."""
    fs, p, jvm = _hadoop_fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(status.getPath().toString())
    return sorted(out, key=_age)


def read_latest(spark: SparkSession, root: str, schema=None, before_batch: int | None = None) -> DataFrame | None:
    """The newest finished snapshot under ``root``, or None when there is none.

    With ``before_batch`` only snapshots older than that micro-batch's count,
    so a batch that runs again starts from what it started from the first
    time and never reads the folder that it is about to replace.
    """
    done = complete_snapshots(spark, root)
    if before_batch is not None:
        done = [p for p in done if _age(p) < (before_batch, "")]
    if not done:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(done[-1])
