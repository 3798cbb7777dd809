"""Published tables in parts, of which a change rewrites only those it touches.

The rows of a part (a day, a month or a bucket of ids) lie in folders of their
own, and a small list names the folders that are current. A change writes new
folders for the parts it touches and then a new list. Readers take the newest
complete list, so a change shows as a whole or not at all, other parts keep
their files, and a job that fails midway leaves only folders that nobody reads.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.session import stage
from courtside.sources.snapshots import new_snapshot_id, read_latest, write_snapshot

#: Part and folder of each current piece of a table.
Pieces = frozenset[tuple[str, str]]


def same_row(a: str, b: str, columns: list[str]) -> Column:
    """Whether two joined rows agree in ``columns``, null equal to null."""
    return F.struct(*[f"{a}.{c}" for c in columns]).eqNullSafe(F.struct(*[f"{b}.{c}" for c in columns]))


@dataclass(frozen=True)
class PartTable:
    """A table under ``root`` with one row per ``keys``, cut into parts by ``part``, an expression of its columns.

    ``fixed`` says that rows with equal keys always belong to the same part,
    so only the parts of new rows are searched for them.
    """

    root: str
    schema: T.StructType
    keys: tuple[str, ...]
    part: Callable[[], Column]
    fixed: bool = False

    def pieces(self, spark: SparkSession) -> Pieces:
        """The current folders; one for each part, or a few after appends."""
        found = read_latest(spark, os.path.join(self.root, "current"))
        return frozenset() if found is None else frozenset((r["part"], r["folder"]) for r in found.collect())

    def read(self, spark: SparkSession, pieces: Pieces | None = None) -> DataFrame:
        """The rows of ``pieces``, or of the whole current table."""
        if pieces is None:
            pieces = self.pieces(spark)
        paths = sorted(os.path.join(self.root, "files", folder, f"part={part}") for part, folder in pieces)
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def _parts(self, rows: DataFrame) -> set[str]:
        return {r[0] for r in rows.select(self.part().cast("string")).distinct().collect()}

    def _holding(self, rows: DataFrame, pieces: Pieces) -> DataFrame:
        """The rows of ``pieces``, less parts that cannot hold a key of ``rows``."""
        if self.fixed and pieces:
            parts = self._parts(rows)
            pieces = frozenset(p for p in pieces if p[0] in parts)
        return self.read(rows.sparkSession, pieces)

    def _write(self, rows: DataFrame, kept: Pieces, dealt: bool = False) -> None:
        """Makes ``rows`` and the pieces ``kept`` the current table; ``dealt`` says that few tasks hold rows of the same part."""
        spark, folder = rows.sparkSession, new_snapshot_id()
        path = os.path.join(self.root, "files", folder)
        filed = rows.select(*self.schema.names).withColumn("part", self.part().cast("string"))
        # Rebalancing gives small parts one file and spreads a large part over several tasks.
        filed = filed if dealt else filed.hint("rebalance", "part")
        filed.write.partitionBy("part").option("compression", "zstd").parquet(path)
        written = spark.read.schema("part string").parquet(path).distinct().collect()
        if not written and not self.pieces(spark):
            return
        listed = sorted(kept | {(r["part"], folder) for r in written})
        write_snapshot(spark.createDataFrame(listed, "part string, folder string").coalesce(1), os.path.join(self.root, "current"))

    def missing(self, rows: DataFrame) -> DataFrame:
        """Those of ``rows`` whose keys the table lacks."""
        now = self.pieces(rows.sparkSession)
        if not now:
            return rows
        held = self._holding(rows, now)
        return rows.join(held.select(*self.keys), list(self.keys), "left_anti")

    def append(self, rows: DataFrame, made: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Adds what ``made`` makes of ``rows``; the table must lack their keys, and no file is rewritten.

        ``rows`` must have the columns that ``part`` reads. They are dealt to
        their parts before anything is made of them, while they are small. A
        log is read in the order of time, so its tasks hold few days each and
        file them as they are.
        """
        placed = rows.select(F.spark_partition_id().alias("task"), self.part().cast("string").alias("part")).distinct()
        tasks, parts, both = placed.agg(F.count_distinct("task"), F.count_distinct("part"), F.count(F.lit(1))).first()
        if both:
            in_order = both < 2 * (tasks + parts)
            rows = rows if in_order else rows.withColumn("_part", self.part()).hint("rebalance", "_part").drop("_part")
            self._write(made(rows), self.pieces(rows.sparkSession), dealt=True)

    def change(self, rows: DataFrame, scope: DataFrame | None = None) -> None:
        """Puts ``rows`` in place of those with the same keys; writes nothing if the table holds all of them already.

        With ``scope``, a table of some of the key columns, rows that agree
        with it and are not among ``rows`` are removed.
        """
        keys, names = list(self.keys), self.schema.names
        now = self.pieces(rows.sparkSession)
        if not now:
            self._write(rows, now)
            return
        rows = stage(rows.select(*names), "published-rows")
        # The table is first cut down to the rows in question, which needs no shuffle of it while these are few.
        wanted = rows.select(*keys) if scope is None else scope
        held = self._holding(rows, now).join(wanted, wanted.columns, "left_semi").withColumn("_part", self.part().cast("string"))
        on = [F.col(f"n.{k}") == F.col(f"o.{k}") for k in keys]
        met = rows.withColumn("_new", F.lit(True)).alias("n").join(held.alias("o"), on, "full")
        differs = met.where(F.col("_new").isNull() | F.col("_part").isNull() | ~same_row("n", "o", names))
        values = [F.when(F.col("_new"), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in names]
        changed = stage(differs.select("_new", "_part", *values), "changed-rows")
        fresh = changed.where("_new")
        touched = {r[0] for r in changed.select("_part").distinct().collect()} | self._parts(fresh)
        if touched:
            replaced = frozenset(p for p in now if p[0] in touched)
            kept = self.read(rows.sparkSession, replaced).join(changed.select(*keys), keys, "left_anti")
            self._write(kept.unionByName(fresh.select(*names)), now - replaced)


def compare(table: PartTable, spark: SparkSession, before: Pieces, after: Pieces, ignored: tuple[str, ...] = ()) -> DataFrame:
    """One row: rows_before, rows_after, added, removed and changed keys; only pieces that differ are compared."""
    names = [c for c in table.schema.names if c not in ignored]
    old, new = (table.read(spark, p).withColumn("_here", F.lit(True)) for p in (before - after, after - before))
    on = [F.col(f"n.{k}").eqNullSafe(F.col(f"o.{k}")) for k in table.keys]
    met = new.alias("n").join(old.alias("o"), on, "full")
    here, there = F.col("n._here").isNotNull(), F.col("o._here").isNotNull()
    return met.agg(
        F.lit(table.read(spark, before).count()).alias("rows_before"),
        F.lit(table.read(spark, after).count()).alias("rows_after"),
        F.count_if(here & ~there).alias("added"),
        F.count_if(there & ~here).alias("removed"),
        F.count_if(here & there & ~same_row("n", "o", names)).alias("changed"),
    )
