"""Blocked comparison of all rows with all others that can be near them.

Rows are sorted and packed into tiles, one row of bytes each. Tiles that may
hold near rows are paired by an equi-join on small integers, and a numpy
function compares the two tiles of a pair at once. What a pair returns is
bounded by its rows, not by its links: a spanning forest of the links found.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Forest:
    """Keeps which of n items are linked so far, by the least item of each group."""

    def __init__(self, n: int):
        self.least = np.arange(n)

    def link(self, item: int, others: np.ndarray) -> None:
        """Joins ``item`` with all of ``others``."""
        groups = np.unique(self.least[np.append(others, item)])
        for g in groups[1:]:
            self.least[self.least == g] = groups[0]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Every item that has joined another, and the least item of its group."""
        items = np.flatnonzero(self.least != np.arange(len(self.least)))
        return items, self.least[items]


def tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """(a, b) ids of tiles whose ranges come within ``radius``, each pair once, a tile with itself included.

    ``tiles`` has (tile, part, low, high); only tiles of equal part pair. A
    range is spread over the integers it covers, and a pair is taken at the
    first integer that both share.
    """
    a = tiles.select(F.col("tile").alias("a"), "part", F.col("low").alias("a_low"), F.explode(F.sequence("low", "high")).alias("at"))
    reach = F.sequence(F.col("low") - radius, F.col("high") + radius)
    b = tiles.select(F.col("tile").alias("b"), "part", (F.col("low") - radius).alias("b_low"), F.explode(reach).alias("at"))
    first = F.col("at") == F.greatest("a_low", "b_low")
    return a.join(b, ["part", "at"]).where(first & (F.col("a") <= F.col("b"))).select("a", "b")


def with_data(pairs: DataFrame, tiles: DataFrame) -> DataFrame:
    """``pairs`` with both tiles' bytes as ``left`` and ``right``, spread evenly over tasks."""
    left = tiles.select(F.col("tile").alias("a"), F.col("data").alias("left"))
    right = tiles.select(F.col("tile").alias("b"), F.col("data").alias("right"))
    return pairs.join(left, "a").join(right, "b")
