"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. Whole passes over the source come first
as often as the budget holds them; what is left is filled by an
Efraimidis-Spirakis sample: each document draws an exponential key whose rate
is its quality weight, and documents are taken in order of their keys until
the budget is reached. The draw is a hash of the document's id, so reruns
agree.

Keys are cut into ascending ranges within each source. The totals of the
ranges tell where each one starts, so a source is sorted in many tasks
however large it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.words import WORD, without

#: Ranges into which a source's keys are cut.
RANGES = 64


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """The words to take from each source.

    ``sizes`` has one row per source (source, source_size). Sources in order
    of code points, null last, weigh ``weights`` in turn and divide ``share``
    times all words among them. No target exceeds ``most`` times its source;
    what is above goes to the others by weight. That comes to one level: a
    source gets its weight times the level, or its cap if that is less.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    capped = sizes.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("cap"))
    # Sources reach their caps in order of cap / weight; the level is found at the first that does not.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    below = F.col("level") <= F.col("cap") / F.col("weight")
    leveled = capped.withColumns({"level": level, "at": F.row_number().over(order)})
    first = F.min(F.when(below, F.struct("at", "level"))).over(everything)
    return leveled.withColumn("level", first["level"]).select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(F.col("weight") * F.col("level"), F.col("cap"))).alias("target"),
    )


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(
    df: DataFrame,
    size: Column,
    quality: Column | None = None,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 42,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """``df`` with how often each document enters the mix.

    ``size`` is a document's number of words, see ``word_count``; the text
    itself is not needed, so leave it out of ``df`` where it can be. Adds
    size, source_size, target (words to take from
    the source), copies (times the document is taken) and taken (words, that
    is size times copies), replacing columns of these names. ``quality`` is a
    positive weight; documents of double weight are drawn about twice as
    soon. The words taken from a source miss its target by at most half a
    document.

    A null size is 0, a null or non-positive quality counts as 1, and rows
    without a source form a source of their own. Repeated rows are separate
    documents. Ties are broken by size.
    """
    own = without(df.withColumn("_size", F.coalesce(size, F.lit(0)).cast("long")), "size", "source_size", "target", "copies", "taken")
    weight = F.lit(1.0) if quality is None else F.when(quality > 0, quality.cast("double")).otherwise(1.0)
    # 53 random bits as a number between 0 and 1, never either of them.
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 11) + 0.5) / float(2**53)
    keyed = own.withColumnRenamed("_size", "size").withColumns({"_key": -F.log(draw) / weight, "_source": F.col(source)})
    keyed = keyed.withColumn("_range", F.floor((1 - F.exp(-F.col("_key"))) * RANGES).cast("int"))

    parts = keyed.groupBy("_source", "_range").agg(F.sum("size").alias("words"))
    sizes = parts.groupBy(F.col("_source").alias("source")).agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "of")
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    budgets = (
        parts.select(
            F.col("_source").alias("part"),
            F.col("_range").alias("part_range"),
            F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("_start"),
        )
        .join(targets, F.col("part").eqNullSafe(F.col("of")))
        .drop("of")
    )
    order = Window.partitionBy("_source", "_range").orderBy("_key", "size")
    placed = keyed.withColumn("_end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))).join(
        budgets, F.col("_source").eqNullSafe(F.col("part")) & (F.col("_range") == F.col("part_range"))
    )
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - passes * F.col("source_size")
    middle = F.col("_start") + F.col("_end") - F.col("size") / 2
    copies = (passes + F.when(middle < rest, 1).otherwise(0)).cast("int")
    return placed.select(
        *[F.col(f"`{c}`") for c in own.columns if c != "_size"],
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )
