"""Read the platform's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courtside.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``{tables_dir}/{name}.parquet`` with its declared schema.

    The scan is lazy: callers select the columns they need and Catalyst
    prunes the rest and pushes filters into the Parquet reader.
    """
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def table_stream_path(tables_dir: str, name: str) -> str:
    """A path a file stream can watch for the table: a glob when the table is a single file."""
    path = table_path(tables_dir, name)
    return path if os.path.isdir(path) else os.path.join(tables_dir, f"{name}.parque[t]")


def spread(df: DataFrame, partitions: int | None) -> DataFrame:
    """``df`` dealt evenly over ``partitions`` tasks, or as it was read where none are given.

    A file written as one row group is read by one task; CPU-heavy steps such
    as JSON parsing then use one core. Whoever knows the input says so.
    """
    return df if partitions is None else df.repartition(partitions)


def message_partitions(spark: SparkSession) -> int | None:
    """The session's ``spark.courtside.messagePartitions``: tasks that parse messages; unset, as read."""
    named = spark.conf.get("spark.courtside.messagePartitions", None)
    return None if named is None else int(named)
