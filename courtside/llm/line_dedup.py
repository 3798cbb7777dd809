"""Removal of lines that earlier documents already hold, by levelled sorted runs of line hashes.

Documents are taken in batches of ascending id, as a growing corpus would
deliver them. Every batch

1. reduces its lines to 128-bit hashes, each with the smallest document
   holding it,
2. merge-anti-joins them with the runs of earlier batches, so only hashes
   never seen before remain, and
3. writes these as a sorted run of its own.

A line stays exactly when its hash and document are in the batch's own run.
Once a level holds ``fanout`` runs they are compacted into one run of the next
level, so a batch never meets more than a few runs. Everything is DataFrame
functions; runs are Parquet in the session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.words import BLANKS, lower_ascii, without
from courtside.session import stage, work_dir

HASH = ["hash_a", "hash_b"]


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without blanks at its ends, A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


def _lines(df: DataFrame, min_length: int) -> DataFrame:
    """(doc_id, copy, at, hash) of each line that is long enough to be compared."""
    lines = df.select("doc_id", "copy", F.posexplode("lines").alias("at", "line"))
    keyed = lines.select("doc_id", "copy", "at", line_key(F.col("line")).alias("key"))
    return keyed.where(F.length("key") >= min_length).select(
        "doc_id", "copy", "at", F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b")
    )


class SortedRuns:
    """Hashes seen so far, as sorted runs on levels."""

    def __init__(self, fanout: int):
        self.fanout, self.levels = fanout, [[]]

    def unseen(self, hashes: DataFrame) -> DataFrame:
        for run in (run for level in self.levels for run in level):
            hashes = hashes.join(run.select(*HASH).hint("merge"), HASH, "left_anti")
        return hashes

    def add(self, run: DataFrame) -> None:
        self.levels[0].append(run)
        for i, level in enumerate(self.levels):
            if len(level) < self.fanout:
                break
            merged = reduce(DataFrame.union, level).repartition(*HASH).sortWithinPartitions(*HASH)
            self.levels[i] = []
            if i + 1 == len(self.levels):
                self.levels.append([])
            self.levels[i + 1].append(stage(merged, "line-run"))


def _batches(docs: DataFrame, batches: int) -> list[Column]:
    """Conditions that split the ids into ascending ranges of about equal counts."""
    shares = [i / batches for i in range(1, batches)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 1000).alias("b")).first()["b"] if shares else []
    bounds = sorted(set(bounds or []))
    lows, highs = [None, *bounds], [*bounds, None]
    within = []
    for low, high in zip(lows, highs):
        above = F.lit(True) if low is None else F.col("doc_id") > low
        within.append(above if high is None else above & (F.col("doc_id") <= high))
    return within


def dedupe_lines(
    df: DataFrame,
    min_length: int = 10,
    batches: int = 3,
    fanout: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``df`` with every repeated line removed from ``text`` except in the first document holding it.

    Lines end at a line feed. Those whose key (see ``line_key``) has at least
    ``min_length`` code points and is found in several documents stay only in
    the document of smallest id, there as often as they occur. All others stay,
    in order. Adds n_lines (before) and n_dropped, replacing columns of these
    names.

    A null text stays null and counts as one empty line. Rows without an id
    are kept whole and own no lines. Rows that repeat an id are one document.
    Only comparisons of whole lines count, so very long ones cost their length.
    """
    own = without(df, "n_lines", "n_dropped", "lines", "copy", "dropped", "owner_id")
    docs = own.withColumns(
        {
            "owner_id": F.col(doc_id),
            "lines": F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1),
            "copy": F.xxhash64(F.col(text)),
        }
    )
    keys = docs.select(F.col("owner_id").alias("doc_id"), "lines", "copy").where("doc_id is not null")
    spark = df.sparkSession
    path = work_dir(spark, "lines")
    ranges = _batches(df.select(F.col(doc_id).alias("doc_id")), batches)
    number = reduce(lambda rest, i: F.when(ranges[i], i).otherwise(rest), range(len(ranges)), F.lit(0))
    _lines(keys, min_length).withColumn("batch", number).write.partitionBy("batch").parquet(path)
    schema = "doc_id long, copy long, at int, hash_a long, hash_b long, batch int"
    lines = spark.read.schema(schema).parquet(path)

    runs, dropped = SortedRuns(fanout), []
    for i in range(len(ranges)):
        batch = lines.where(F.col("batch") == i)
        first = batch.groupBy(*HASH).agg(F.min("doc_id").alias("doc_id"))
        run = stage(runs.unseen(first).sortWithinPartitions(*HASH), "line-run")
        dropped.append(batch.join(run, [*HASH, "doc_id"], "left_anti").select("doc_id", "copy", "at"))
        if i + 1 < len(ranges):
            runs.add(run)
    cuts = (
        reduce(DataFrame.union, dropped)
        .groupBy(F.col("doc_id").alias("owner_id"), "copy")
        .agg(F.array_sort(F.collect_set("at")).alias("dropped"))
    )
    joined = docs.join(cuts, ["owner_id", "copy"], "left")
    total, gone = F.size("lines"), F.coalesce(F.size("dropped"), F.lit(0))
    # The stretches of lines between two dropped ones, put together again.
    stretches = F.zip_with(
        F.concat(F.array(F.lit(-1)), "dropped"),
        F.concat("dropped", F.array(total)),
        lambda a, b: F.slice("lines", a + 2, b - a - 1),
    )
    kept = F.when(F.col("dropped").isNull(), F.col(text)).otherwise(F.array_join(F.flatten(stretches), "\n"))
    columns = [kept.alias(c) if c == text else F.col(f"`{c}`") for c in own.columns]
    return joined.select(*columns, total.cast("long").alias("n_lines"), gone.cast("long").alias("n_dropped"))
