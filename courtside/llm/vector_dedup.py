"""Near-duplicate vectors by a pigeonhole join over subspaces.

Two unit vectors of cosine c or more are at most D = 2 - 2c apart in squared
distance. After a rotation the vectors are split into low-dimensional blocks;
if the whole distance is at most D, at least one block holds no more than its
proportional share of D. So the pairs within their share in some block are the
only candidates, and an exact comparison in double precision decides.

Vectors of one label are sorted by a coarse position in the first block and
packed into tiles. Each pair of tiles is joined block by block with numpy; a
block in which the tiles lie further apart than its share is skipped whole.
A pair of tiles returns how many links each vector has and a spanning forest
of them, so large groups of copies never become pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.graph import connected_components
from courtside.llm.tiles import Forest, tile_pairs, with_data
from courtside.session import ship_package, stage

#: Vectors in a tile, vectors of a tile compared at once, and the most dimensions of a block.
TILE, ROWS, BLOCK = 1_024, 256, 8


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def rotation(dim: int, seed: int = 42) -> np.ndarray:
    """A random orthonormal matrix, which spreads every difference evenly over the blocks."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of extreme numbers stay in range
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def near_vectors(a: bytes, b: bytes, same: bool, dim: int, real: str, cosine: float) -> tuple[list, list]:
    """Link counts and a spanning forest of the links between two tiles (or within one)."""
    kind = np.dtype([("id", "<i8"), ("vector", real, (dim,))])
    left, right = np.frombuffer(a, kind), np.frombuffer(b, kind)
    x, y = unit(left["vector"].astype(float)), unit(right["vector"].astype(float))
    turn = rotation(dim)
    u, v = (x @ turn).astype(np.float32), (y @ turn).astype(np.float32)
    blocks = [slice(i, min(i + BLOCK, dim)) for i in range(0, dim, BLOCK)]
    limit = 2 - 2 * cosine
    links = np.zeros(len(x) + len(y), np.int64)
    forest = Forest(len(x) + len(y))
    for start in range(0, len(x), ROWS):
        part = slice(start, start + ROWS)
        candidate = np.zeros((len(x[part]), len(y)), bool)
        for k in blocks:
            share = limit * (k.stop - k.start) / dim + 1e-5  # single precision may be off by less
            p, q = u[part, k], v[:, k]
            gap = np.maximum(0, np.maximum(p.min(0) - q.max(0), q.min(0) - p.max(0)))
            if (gap**2).sum() <= share:
                apart = (p**2).sum(1)[:, None] + (q**2).sum(1) - 2 * (p @ q.T)
                candidate |= apart <= share
        rows, columns = np.flatnonzero(candidate.any(axis=1)), np.flatnonzero(candidate.any(axis=0))
        if not len(rows):
            continue
        near = (x[start + rows] @ y[columns].T >= cosine) & candidate[np.ix_(rows, columns)]
        if same:  # each pair is met from both sides, and every vector meets itself
            near &= (start + rows)[:, None] != columns
        links[start + rows] += near.sum(axis=1)
        if not same:
            links[len(x) + columns] += near.sum(axis=0)
        for i in np.flatnonzero(near.any(axis=1)):
            others = columns[near[i]]
            forest.link(start + int(rows[i]), others if same else others + len(x))
    ids = np.concatenate([left["id"], right["id"]])
    linked = np.flatnonzero(links)
    items, least = forest.edges()
    counts = [(int(i), int(n)) for i, n in zip(ids[linked], links[linked])]
    return counts, [(int(i), int(j)) for i, j in zip(ids[items], ids[least])]


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tiles of the sorted rows (label, dim, packed), none across labels or lengths."""
    held: list[bytes] = []
    key = None

    def tile() -> pd.DataFrame:
        return pd.DataFrame({"part": [key[0]], "dim": [key[1]], "data": [b"".join(held)]})

    for batch in batches:
        for now, rows in groupby(zip(batch.label, batch.dim, batch.packed), key=lambda r: r[:2]):
            if held and now != key:
                yield tile()
                held = []
            key = now
            for _, _, packed in rows:
                held.append(packed)
                if len(held) == TILE:
                    yield tile()
                    held = []
    if held:
        yield tile()


def near_duplicate_vectors(
    df: DataFrame, cosine: float = 0.93, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row.

    Vectors of equal label and length are linked when their cosine is at least
    ``cosine``. n_links counts the other vectors linked directly, component_id
    is the smallest vec_id reachable, and ``kept`` marks the vector that has
    its own. Vectors that are null, all zero or hold a null or non-finite
    component, and rows without a label or id, link with nothing.

    vec_id is taken as unique: rows that repeat one are counted as separate
    vectors but share one result. Other columns are ignored.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"), F.col(label).cast("long").alias("label"))

    real = "<f4" if dict(rows.dtypes)["vector"] == "array<float>" else "<f8"

    @F.pandas_udf("cell int, packed binary")
    def pack(ids: pd.Series, vectors: pd.Series) -> pd.DataFrame:
        packed, cells = [], []
        for i, x in zip(ids, vectors):
            x = np.asarray(x, np.float64)
            first = unit(x[None])[0] @ rotation(len(x))[:, : min(4, len(x))]
            cells.append(int("".join(map(str, np.digitize(first, [-0.1, 0, 0.1])))))
            packed.append(np.int64(i).tobytes() + x.astype(real).tobytes())
        return pd.DataFrame({"cell": cells, "packed": packed})

    good = rows.where("vec_id is not null and label is not null").where(usable(F.col("vector")))
    laid = good.select("label", F.size("vector").alias("dim"), pack("vec_id", "vector").alias("row")).select("label", "dim", "row.*")
    order = ["label", "dim", "cell", "packed"]
    packed = laid.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_pack, "part long, dim int, data binary")
    spread = {"tile": F.monotonically_increasing_id(), "low": F.col("dim"), "high": F.col("dim")}
    tiles = stage(packed.withColumns(spread), "tiles")
    found = "struct<counts: array<struct<vec_id: long, n: long>>, links: array<struct<a: long, b: long>>>"

    @F.udf(found, useArrow=False)
    def compare(a: bytes, b: bytes, same: bool, dim: int):
        return near_vectors(a, b, same, dim, real, cosine)

    pairs = with_data(tile_pairs(tiles, 0), tiles).join(tiles.select(F.col("tile").alias("a"), "dim"), "a")
    compared = stage(pairs.select(compare("left", "right", F.col("a") == F.col("b"), "dim").alias("found")).select("found.*"), "links")
    counts = compared.select(F.explode("counts").alias("c")).groupBy("c.vec_id").agg(F.sum("c.n").alias("n_links"))
    groups = connected_components(compared.select(F.explode("links").alias("l")).select("l.a", "l.b"))
    joined = rows.select("vec_id").join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
