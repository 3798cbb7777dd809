"""Chat transcripts for training, without the snapshots that longer logs continue.

Chat services often log a conversation again after every turn, so one
conversation appears as many growing snapshots. Each turn gets the hash of
everything said up to it; a conversation whose last hash is also an inner
hash of another one is a snapshot of it and is dropped. Of equal
conversations the one with the smallest id stays. The rest is rendered with a
marker for each speaker.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import stage

#: Turns that are hashed and rendered together; longer conversations take several parts.
PART = 1000


def _running(df: DataFrame, order: list[str], aggregate: Callable, join: Callable, **values: Column) -> DataFrame:
    """Adds each of ``values`` aggregated over the conversation's turns up to the present one in ``order``.

    Works part by part and carries the totals of earlier parts forward with
    ``join``, so a conversation of any length is spread over tasks.
    """
    block = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy("conv_id", "block").agg(*[aggregate(v).alias(n) for n, v in values.items()])
    before = [F.coalesce(aggregate(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in values]
    inner = df.select("*", *[aggregate(v).over(block).alias(n) for n, v in values.items()])
    joined = inner.join(totals.select("conv_id", "block", *before), ["conv_id", "block"])
    return joined.withColumns({n: join(F.col(n), F.col(f"{n}_before")) for n in values}).drop(
        *[f"{n}_before" for n in values]
    )


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``turns`` with ``position`` (from 1) and two 64-bit hashes of all turns up to each.

    A turn is hashed with its position, role and text; the exclusive-or of the
    turns so far depends on their order through the positions.
    """
    counted = _running(turns, ["turn", "role", "text"], F.sum, operator.add, position=F.lit(1))
    said = ["position", "role", "text"]
    hashes = {"hash_a": F.xxhash64(*said), "hash_b": F.xxhash64(F.lit(1), *said)}
    return _running(counted, ["position"], F.bit_xor, Column.bitwiseXOR, **hashes)


def maximal_conversations(hashed: DataFrame) -> DataFrame:
    """conv_id of conversations that no longer one starts with, one of each group of equal ones."""
    key = ["position", "hash_a", "hash_b"]
    lengths = hashed.groupBy("conv_id").agg(F.max("position").alias("turns"))
    known = hashed.select("conv_id", *key).join(lengths, "conv_id")
    whole = known.where(F.col("position") == F.col("turns")).groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    inner = known.where(F.col("position") < F.col("turns")).select(*key).distinct()
    return whole.join(inner, key, "left_anti").select("conv_id")


def rendered(role: Column, text: Column) -> Column:
    """One turn; markers that occur in the text are broken up so that they cannot end it."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), F.replace(text, F.lit("<|"), F.lit("< |")), F.lit("\n<|end|>\n"))


def format_conversations(df: DataFrame) -> DataFrame:
    """Training transcripts of the conversations in (conv_id, turn, role, text).

    Returns (conv_id, part, n_turns, text), parts from 0 in order; only
    conversations over ``PART`` turns have more than one, and joining them
    gives the whole. Turns are ordered by number (null first), then role and
    text; exact repeats of a row count once. A null text is empty, a null role
    is "unknown", rows without conv_id belong to no conversation and are left
    out. Other columns are ignored.
    """
    turns = (
        df.where("conv_id is not null")
        .select(
            "conv_id",
            "turn",
            F.coalesce("role", F.lit("unknown")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .distinct()
        .withColumn("block", F.coalesce(F.floor(F.col("turn") / PART), F.lit(-(2**62))))
    )
    hashed = stage(prefix_hashes(turns).drop("block"), "turns")  # read three times, twice without the texts
    kept = hashed.join(maximal_conversations(hashed), "conv_id", "left_semi")
    part = F.floor((F.col("position") - 1) / PART).cast("int")
    line = F.struct("position", rendered(F.col("role"), F.col("text")).alias("said"))
    return (
        kept.groupBy("conv_id", part.alias("part"))
        .agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(line)).alias("lines"))
        .select("conv_id", "part", "n_turns", F.array_join("lines.said", "").alias("text"))
    )
