"""Connected components of links that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import stage


def _stars(links: DataFrame, every: DataFrame) -> DataFrame:
    """Each node's larger or smaller neighbours in ``links`` (node, other), moved to the least node seen in ``every``."""
    least = every.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least.select("node", F.least("node", "least").alias("least")), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    Alternates two steps until nothing changes: every node passes its least
    neighbour to its larger neighbours, then to its smaller ones. Each round
    at least halves the distance to the smallest node, and there are never
    more links than at the start. Rounds are written to the shared checkpoint
    folder, which ends their lineage. Links may repeat, in either direction;
    links of a node to itself are ignored.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    now, seen = stage(ordered.distinct(), "links"), None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == seen:
            return now.select("node", F.col("other").alias("component")).union(
                now.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            )
        seen = state
        both = now.union(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            _stars(both, both)
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .distinct()
        )
        small = _stars(large, large)
        moved = small.select(F.col("other").alias("node"), F.col("least").alias("other"))
        own = small.select("node", F.col("least").alias("other"))
        now = stage(moved.union(own).where(F.col("node") != F.col("other")).distinct(), "links")
