"""A dataset's manifest: a tree of digests over its rows, with a proof for every row.

Rows are the leaves of one tree per group; the trees' roots, in the order of
their groups, are the leaves of one more tree, whose root stands for the whole
dataset. A node is the digest of its two children, or of the only one where a
run ends early.

Only every fourth level is written. A proof needs the levels between, so each
run of sixteen neighbouring nodes of a written level grows its part of the
tree again, hands out the siblings on the way up, and lets the rest go. Every
step therefore works on runs of sixteen, however many rows one group has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import stage

#: Levels from one written level to the next; a run has 2 ** SPACING nodes.
SPACING = 4

_STEPS = "array<struct<left:string,right:string>>"


def row_digest(*columns: str | Column) -> Column:
    """Digest of one row: each value's length in bytes, a colon and its text; a null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def siblings_digest(proof: Column) -> Column:
    """Digest of a proof's siblings, from the leaf's level up to the dataset's root."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof; equal to the manifest's if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


@dataclass
class Trees:
    """Written levels of a set of trees, leaves first, and (tree, height, root) of each."""

    levels: list[DataFrame]
    roots: DataFrame


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, at, node, item) with each one's place in its tree and the tree's height.

    Rows are sorted over all tasks at once, so a large tree spreads over many
    of them; a place is the row's number in its task plus the rows of the
    tasks before it.
    """
    ordered = leaves.repartitionByRange("tree", "at", "node").sortWithinPartitions("tree", "at", "node")
    filed = stage(
        ordered.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "manifest-leaves"
    )
    runs = filed.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    size = F.sum("n").over(tree)
    height = F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)
    starts = runs.select("tree", "part", (before - F.col("first")).alias("shift"), height.alias("height"))
    placed = filed.join(starts, ["tree", "part"])
    return placed.select("tree", "height", (F.col("row") + F.col("shift")).alias("pos"), "node", "item")


def _parents(nodes: Column) -> Column:
    """The digests of each two neighbours in ``nodes``, or of the last one alone."""
    pairs = F.sequence(F.lit(0), F.shiftright(F.size(nodes) - 1, 1))
    return F.transform(
        pairs, lambda i: F.sha2(F.concat(F.get(nodes, i * 2), F.coalesce(F.get(nodes, i * 2 + 1), F.lit(""))), 256)
    )


def _grown(level: DataFrame, at: int) -> DataFrame:
    """Runs of neighbouring nodes of the level ``at``, with the levels above as up0 to up4.

    A tree grows no higher than its root: from there on the levels repeat it.
    """
    runs = level.groupBy("tree", "height", F.shiftright("pos", SPACING).alias("run")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "node", "item"))).alias("rows")
    )
    runs = runs.withColumns(
        {"climb": F.least(F.lit(SPACING), F.col("height") - at), "up0": F.transform("rows", lambda r: r["node"])}
    )
    for i in range(SPACING):
        below = F.col(f"up{i}")
        runs = runs.withColumn(f"up{i + 1}", F.when(F.col("climb") > i, _parents(below)).otherwise(below))
    return runs


def grow(leaves: DataFrame) -> Trees:
    """Trees over ``leaves`` (tree, at, node, item): one per value of tree, in the order of at, then of node.

    ``item`` is what proofs are to carry for each leaf. Rows with a null tree
    are left out; a null ``at`` comes first.
    """
    levels = [stage(_numbered(leaves.where("tree is not null")), "manifest-level")]
    highest = levels[0].agg(F.max("height")).first()[0] or 0
    roots = None
    for at in range(0, max(highest, 1), SPACING):
        top, nothing = F.col(f"up{SPACING}")[0].alias("node"), F.lit(None).cast("boolean").alias("item")
        tops = stage(_grown(levels[-1], at).select("tree", "height", F.col("run").alias("pos"), top, nothing), "manifest-level")
        done = tops.where(F.col("height") <= at + SPACING).select("tree", "height", F.col("node").alias("root"))
        roots = done if roots is None else roots.union(done)
        levels.append(tops.where(F.col("height") > at + SPACING))
    return Trees(levels[:-1], roots)


def _siblings(i: Column) -> Column:
    """Steps from the node at place ``i`` of a run up to the run's top."""
    steps = []
    for k in range(SPACING):
        nodes, place = F.col(f"up{k}"), F.shiftright(i, k)
        odd = place % 2 == 1
        left = F.when(odd, F.get(nodes, place - 1)).otherwise("")
        right = F.when(odd, "").otherwise(F.coalesce(F.get(nodes, place + 1), F.lit("")))
        steps.append(F.struct(left.alias("left"), right.alias("right")))
    return F.slice(F.array(*steps), F.lit(1), F.col("climb"))


def prove(trees: Trees, above: DataFrame) -> DataFrame:
    """(tree, node, item, proof) of every leaf; ``above`` (tree, proof) leads on from each tree's root."""
    known = None
    for k, level in reversed(list(enumerate(trees.levels))):
        low, high = k * SPACING, (k + 1) * SPACING
        ends = trees.roots.where((F.col("height") <= high) & ((F.col("height") > low) | F.lit(k == 0)))
        tops = ends.select("tree").join(above, "tree").select("tree", F.lit(0).cast("long").alias("run"), "proof")
        if known is not None:
            tops = tops.union(known.select("tree", F.col("pos").alias("run"), "proof"))
        met = _grown(level, low).join(tops, ["tree", "run"])
        each = met.select("*", F.posexplode("rows").alias("i", "leaf"))
        known = each.select("tree", "leaf.*", F.concat(_siblings(F.col("i")), "proof").alias("proof"))
    return known.drop("pos")


def dataset_proofs(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """``rows`` with subroot (its group's root), root (the dataset's) and proof, the siblings on the way there.

    Groups come in the order of their UTF-8 bytes, null first; inside a group
    rows ascend by ``order``, null first, then by their digest in ``leaf``.
    Equal rows are separate leaves. An empty table gives an empty result.
    Columns named subroot, root or proof are replaced.
    """
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    item = F.struct(*[F.col(f"`{c}`") for c in kept])
    trees = grow(rows.select(tree.alias("tree"), F.col(f"`{order}`").alias("at"), F.col(f"`{leaf}`").alias("node"), item.alias("item")))

    whole = F.lit("").alias("tree")
    top = grow(trees.roots.select(whole, F.col("tree").alias("at"), F.col("root").alias("node"), F.struct("tree").alias("item")))
    nothing = top.roots.select("tree", F.array().cast(_STEPS).alias("proof"))
    above = prove(top, nothing).join(top.roots.select("tree", "root"), "tree")
    above = stage(above.select("item.tree", F.col("node").alias("subroot"), "root", "proof"), "manifest-roots")
    proved = prove(trees, above.select("tree", "proof"))
    return proved.join(above.select("tree", "subroot", "root"), "tree").select("item.*", "subroot", "root", "proof")
