"""The Bronze store of landed game files: append-only JSON Lines, one folder per ingest date.

Files are landed once: a source file already present in the store is
skipped, so re-running a landing adds nothing. Records are written as
landed (no trimming or typing) and read back with the declared schema; a
line that does not fit surfaces in ``_corrupt_record`` instead of vanishing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.time import utc_date
from courtside.sources.schemas import GAMES_RAW

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT = "_corrupt_record"


def read_json_array(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read files that each hold one JSON array of records (one row per element).

    Such files cannot be split, so land new data as JSON Lines instead.
    """
    reader = spark.read.option("multiLine", True).option("timestampFormat", TIME_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def _store_schema() -> T.StructType:
    return T.StructType(list(GAMES_RAW.fields) + [T.StructField(CORRUPT, T.StringType())])


def read_bronze_games(spark: SparkSession, store: str) -> DataFrame:
    """The Bronze games store with the declared schema, ``ingest_date`` and ``_corrupt_record``."""
    if not _exists(spark, store):
        return spark.createDataFrame([], T.StructType(list(_store_schema().fields) + [T.StructField("ingest_date", T.DateType())]))
    return (
        spark.read.schema(_store_schema())
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("timestampFormat", TIME_FORMAT)
        .json(store)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether the store holds any landed file yet."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.format("binaryFile").load(os.path.join(path, "ingest_date=*")).select("path").limit(1).collect()
        return True
    except AnalysisException:
        return False


def land_games(spark: SparkSession, incoming: DataFrame, store: str) -> DataFrame:
    """Append the incoming games of source files not yet in the store; returns what was landed.

    A file lands once, whatever day it is delivered again: files already in
    the store are dropped with a left anti join on source_file.
    """
    cols = [f.name for f in GAMES_RAW.fields]
    rows = incoming.select(*cols).withColumn("ingest_date", utc_date(F.col("ingested_at")))
    if _exists(spark, store):
        landed = read_bronze_games(spark, store).select("source_file").distinct()
        rows = rows.join(landed, "source_file", "left_anti").select(*cols, "ingest_date")
    rows.write.mode("append").partitionBy("ingest_date").option("timestampFormat", TIME_FORMAT).json(store)
    return rows


def write_gold(df: DataFrame, path: str) -> None:
    """Replace the Gold table with ``df`` as Parquet."""
    df.write.mode("overwrite").parquet(path)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_bronze(df: DataFrame, path: str) -> None:
    """Append raw records as JSON Lines."""
    df.write.mode("append").option("timestampFormat", TIME_FORMAT).json(path)


def store_path(root: str, name: str) -> str:
    return os.path.join(root, name)


def bronze_corrupt_records(spark: SparkSession, store: str) -> DataFrame:
    """Lines of the store that do not fit the declared schema, with their ingest date.

    Spark refuses a JSON scan that reads nothing but the corrupt-record
    column, so the source file name is read alongside it.
    """
    rows = read_bronze_games(spark, store).select("source_file", CORRUPT, "ingest_date")
    return rows.where(F.col(CORRUPT).isNotNull())
