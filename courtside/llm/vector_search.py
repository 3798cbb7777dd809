"""Approximate nearest neighbours by cross-polytope hashing.

The search is for the largest inner product. Vectors are filed in bands of
similar length, and every query searches all bands. One more coordinate gives
every vector the length of the longest of its band, which turns the search into
one by angle; a few very long vectors do not blur the others. Each hash table rotates the vectors pseudo-randomly (random signs and fast Hadamard
transforms, three times) and files a vector under the signed axis nearest to
it. A query looks under its ``probes`` nearest axes in each of ``tables``
tables, and all it finds is ranked by the exact inner product.

Axes that hold many vectors are dealt out in blocks of bounded size, each
searched by every query that probes the axis, so nothing is cut short. Queries
that find fewer vectors than they should are compared with all of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.vector_dedup import usable
from courtside.session import ship_package, stage

#: Vectors or queries of one axis that meet in one task.
BLOCK = 8_192


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Hadamard transform of each row; its length is a power of two."""
    n = x.shape[1]
    step = 1
    while step < n:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def nearest_axes(vectors: np.ndarray, longest: np.ndarray, query: bool, table: int, probes: int, seed: int = 42) -> np.ndarray:
    """The ``probes`` signed axes nearest to each vector after the rotation of ``table``."""
    norms = np.linalg.norm(vectors, axis=1)
    width = 1 << int(vectors.shape[1]).bit_length()  # room for at least one more coordinate
    x = np.zeros((len(vectors), width))
    x[:, : vectors.shape[1]] = vectors / (norms if query else longest)[:, None]
    if not query:
        x[:, -1] = np.sqrt(np.maximum(0, 1 - (norms / longest) ** 2))
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, width))
    for s in signs:
        x = hadamard(x * s)
    along = np.concatenate([x, -x], axis=1)
    return np.argsort(-along, axis=1, kind="stable")[:, :probes]


def _filed(rows: DataFrame, longest: dict[tuple[int, int], float], query: bool, tables: int, probes: int) -> DataFrame:
    """(id, dim, band, packed, slot) for every axis under which a vector is filed or a query looks; slot is table and axis.

    ``longest`` has the greatest norm of each number of components and band.
    """

    @F.pandas_udf("slots array<int>, packed binary")
    def file(vectors: pd.Series, bands: pd.Series) -> pd.DataFrame:
        slots: list = [None] * len(vectors)
        lengths = vectors.map(len)
        for dim in lengths.unique():  # vectors of other lengths are searched among themselves
            at = np.flatnonzero(lengths == dim)
            x = np.stack([np.asarray(v, np.float64) for v in vectors.iloc[at]])
            most = np.array([longest[dim, band] for band in bands.iloc[at]])
            found = [nearest_axes(x, most, query, t, probes) + t * 4 * dim for t in range(tables)]
            for i, row in zip(at, np.concatenate(found, axis=1).tolist()):
                slots[i] = row
        return pd.DataFrame({"slots": slots, "packed": [np.asarray(v, np.float64).tobytes() for v in vectors]})

    made = rows.select("id", "dim", "band", file("vector", "band").alias("f"))
    return made.select("id", "dim", "band", F.col("f.packed").alias("packed"), F.posexplode("f.slots").alias("place", "slot"))


def _blocks(filed: DataFrame, name: str, *key: str) -> DataFrame:
    """How many blocks each ``key`` needs: at most tables x axes rows for each vector length and band."""
    return filed.groupBy(*(F.col(k).alias(k) for k in key)).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))


def best_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` rows of largest inner product with each query, ties to the smaller id, never the query itself."""
    ids = rows.id.to_numpy(np.int64)
    x = np.frombuffer(b"".join(rows.packed), np.float64).reshape(len(rows), -1)
    out = []
    for start in range(0, len(queries), 256):
        part = queries.iloc[start : start + 256]
        q = np.frombuffer(b"".join(part.packed), np.float64).reshape(len(part), -1)
        scores = q @ x.T
        for query, score in zip(part.id.to_numpy(np.int64), scores):
            score = np.where(ids == query, -np.inf, score)
            bound = np.partition(score, -k)[-k] if len(score) > k else -np.inf
            near = np.flatnonzero((score >= bound) & (ids != query))
            near = near[np.lexsort((ids[near], -score[near]))[:k]]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": score[near]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _meet(asked: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score): the ``k`` best of every block for each query that looks under its slot."""
    sizes = _blocks(index, "of_rows", "dim", "band", "slot").join(_blocks(asked, "of_queries", "dim", "slot"), ["dim", "slot"])

    def dealt(side: DataFrame, own: str, other: str, *on: str) -> DataFrame:
        """Each row in one block of its side, once for every block of the other."""
        salt = F.pmod(F.xxhash64("id"), F.col(own)).alias(own)
        cut = side.join(F.broadcast(sizes), [*on]).withColumn("each", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return cut.select("dim", "band", "slot", salt, F.col("each").cast("long").alias(other), "id", "packed")

    key = ["dim", "band", "slot", "of_rows", "of_queries"]
    a = dealt(asked, "of_queries", "of_rows", "dim", "slot").groupBy(*key)
    b = dealt(index, "of_rows", "of_queries", "dim", "band", "slot").groupBy(*key)
    return a.cogroup(b).applyInPandas(
        lambda q, r: best_in_block(q, r, k) if len(q) and len(r) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}),
        "query_id long, vec_id long, score double",
    )


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k)


def nearest_neighbours(
    df: DataFrame,
    queries: Column,
    k: int = 20,
    tables: int = 8,
    probes: int = 32,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``queries`` holds, its ``k`` nearest other rows.

    score is the inner product of the two vectors in double precision; ranks
    start at 1, ties go to the smaller vec_id. More ``tables`` or ``probes``
    find more of the true neighbours and cost in proportion. A query that finds
    fewer than ``k`` is compared with all vectors. Vectors that are
    null, all zero or hold a null or non-finite component, and rows without an
    id, take no part; vectors meet only those of their own length. With at
    most ``k`` other vectors all of them are returned. Rows that
    repeat an id are one vector. Other columns are ignored.
    """
    spark = df.sparkSession
    ship_package(spark)
    good = df.where(usable(F.col(vector)) & F.col(vec_id).isNotNull())
    rows = good.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), queries.alias("asked"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    band = F.coalesce(F.round(F.log2("norm")), F.lit(0)).cast("int")  # norms of a band differ by a factor of 2 at most
    rows = rows.withColumns({"dim": F.size("vector"), "norm": norm}).withColumn("band", band)
    longest = {(r["dim"], r["band"]): r["norm"] or 1.0 for r in rows.groupBy("dim", "band").agg(F.max("norm").alias("norm")).collect()}
    index = stage(_filed(rows, longest, False, tables, 1), "hash-index")
    asked = stage(_filed(rows.where("asked"), longest, True, tables, probes), "hash-queries")
    asked = asked.drop("band")  # queries look in all bands
    near = stage(_best(_meet(asked, index, k), k), "hash-neighbours")
    # the first slot of each row stands for the whole row
    every = index.where("place = 0").withColumns({"band": F.lit(0), "slot": F.lit(-1)})
    others = every.groupBy(F.col("dim").alias("dim")).agg((F.countDistinct("id") - 1).alias("others"))
    have = near.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("have"))
    once = asked.where("place = 0").withColumn("slot", F.lit(-1))
    counted = once.join(F.broadcast(others), "dim").join(have, "id", "left")
    short = counted.where(F.coalesce("have", F.lit(0)) < F.least(F.lit(k), "others")).select(*once.columns)
    exact = _meet(stage(short, "short-queries"), every, k)
    return _best(near.drop("rank").union(exact), k).select("query_id", "rank", "vec_id", "score")
