"""The vector index: validity, upserts, nearest-neighbour search and housekeeping.

Nearest-neighbour search groups records into cells around sampled directions.
A request only meets the records of cells that can still hold one of its k best
matches, using the bound ``q . x <= q . m + |q| r`` for a cell with middle ``m``
and radius ``r`` (Cauchy-Schwarz); see ``operators.nearest``. The directions are
a fixed number of small arrays.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.time import seconds_between, utc_trunc
from courtside.functions.vectors import all_finite, dot, is_valid_vector, norm
from courtside.operators.nearest import nearest
from courtside.session import stage

#: Length of the vectors where a caller names no other.
DIM = 64


def valid_index(index: DataFrame, dim: int = DIM) -> DataFrame:
    """Index rows whose ``values`` are ``dim`` finite numbers with a non-zero norm, plus ``norm``."""
    return index.where(is_valid_vector(F.col("values"), dim)).withColumn("norm", norm(F.col("values")))


def cosine(a: Column, b: Column, na: Column, nb: Column) -> Column:
    """Dot product over the product of norms, in double; null when a norm is zero."""
    return F.try_divide(dot(a, b), na * nb)


#: Measures of similarity; the greater, the nearer. Distances are negated.
METRICS = ("cosine", "dot", "euclidean")


def similarity(a: Column, b: Column, metric: str = "cosine") -> Column:
    """Similarity of two vectors by one of ``METRICS``, in double."""
    if metric == "dot":
        return dot(a, b)
    if metric == "euclidean":
        gaps = F.zip_with(a, b, lambda x, y: x.cast("double") - y.cast("double"))
        return -F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda s, d: s + d * d))
    return cosine(a, b, norm(a), norm(b))


def embedding_failures(requests: DataFrame, dim: int = DIM) -> DataFrame:
    """Why a stored query embedding cannot be used: missing, wrong_length, not_finite, zero, else ok."""
    v = F.col("query_vector")
    status = (
        F.when(v.isNull(), "missing")
        .when(F.size(v) != dim, "wrong_length")
        .when(~all_finite(v), "not_finite")
        .when(F.forall(v, lambda x: x == F.lit(0.0)), "zero")
        .otherwise("ok")
    )
    return requests.select("request_id", F.when(v.isNotNull(), F.size(v)).alias("dims"), status.alias("status"))


def top_k(index: DataFrame, query: list[float], k: int = 10, dim: int = DIM, metric: str = "cosine") -> DataFrame:
    """The ``k`` valid records nearest one query vector by ``metric``, ties to the smaller id.

    The query travels as a literal; ``orderBy().limit()`` plans as a
    distributed take-ordered, so each task keeps only its own k best.
    """
    q = F.array(*[F.lit(float(x)) for x in query])
    scored = valid_index(index, dim).select("id", "metadata", similarity(F.col("values"), q, metric).alias("score"))
    best = scored.orderBy(F.col("score").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("score").desc(), F.col("id").asc())
    return best.select(F.row_number().over(w).alias("rank"), "id", "score", "metadata")


def unit(v: Column, n: Column) -> Column:
    return F.transform(v, lambda x: x.cast("double") / n)


def kmeans_cells(valid: DataFrame, k: int = 32, seed: int = 17, max_iter: int = 50, starts: int = 10):
    """k-means on unit vectors with Spark ML; returns (assignments, centres).

    ``assignments`` has ``id``, ``cell`` and ``distance`` (Euclidean, to the
    cell's centre); ``centres`` is a list of ``k`` lists. Lloyd iterations stop
    when no centre moves or after ``max_iter`` rounds. A start that leaves a
    cell empty is replaced by one from the next seed, up to ``starts`` times.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    def filled(model) -> int:
        return sum(n > 0 for n in model.summary.clusterSizes)

    u = valid.select("id", unit(F.col("values"), F.col("norm")).alias("u"))
    feats = u.select("id", "u", array_to_vector("u").alias("features"))
    model = None
    for start in range(starts):
        tried = KMeans(k=k, seed=seed + start, maxIter=max_iter, tol=0.0, initMode="k-means||").fit(feats)
        if model is None or filled(tried) > filled(model):
            model = tried
        if filled(model) == k:
            break
    centres = [[float(x) for x in c] for c in model.clusterCenters()]
    assigned = model.transform(feats).select("id", "u", F.col("prediction").cast("int").alias("cell"))
    centre_lit = F.array(*[F.array(*[F.lit(x) for x in c]) for c in centres])
    c = F.element_at(centre_lit, F.col("cell") + 1)
    dist = F.sqrt(F.aggregate(F.zip_with("u", c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    return assigned.select("id", "cell", dist.alias("distance")), centres


def centres_table(spark, centres: list[list[float]]) -> DataFrame:
    """The k-means centres as a side table ``(cell, centre)``."""
    return spark.createDataFrame(list(enumerate(centres)), "cell int, centre array<double>")


def prepare_requests(requests: DataFrame, default_k: int = 3, dim: int = DIM, with_filter: bool = False) -> DataFrame:
    """Requests with a valid vector and their k (``top_k`` when at least 1, else ``default_k``)."""
    r = requests.where(is_valid_vector(F.col("query_vector"), dim))
    k = F.when(F.col("top_k") >= 1, F.col("top_k")).otherwise(F.lit(default_k))
    cols = ["request_id", "query_vector", k.alias("k")]
    cols.append((F.trim("team_filter") if with_filter else F.lit(None).cast("string")).alias("team_filter"))
    return r.select(*cols)


def sample_centres(valid: DataFrame, cells: int = 32, seed: int = 17) -> list[list[float]]:
    """``cells`` unit vectors of the index picked by a seeded hash of the id (a bounded driver-side list)."""
    picked = (
        valid.select(unit(F.col("values"), F.col("norm")).alias("u"), F.xxhash64(F.lit(seed), "id").alias("h"), "id")
        .orderBy("h", "id")
        .limit(cells)
        .collect()
    )
    return [[float(x) for x in r["u"]] for r in picked]


def search_by_metrics(
    requests: DataFrame,
    index: DataFrame,
    metrics: tuple[str, ...] = METRICS,
    cells: int = 32,
    default_k: int = 3,
    probes: int | None = None,
    team_filter: bool = False,
    block_rows: int = 131_072,
    seed: int = 17,
    dim: int = DIM,
) -> DataFrame:
    """(request_id, metric, rank, id, score, team): the k nearest valid records per request by each metric."""
    valid = valid_index(index, dim)
    asked = prepare_requests(requests, default_k, dim, with_filter=team_filter)
    asked = asked.select("request_id", F.col("query_vector").alias("vector"), "k", F.col("team_filter").alias("team"))
    records = valid.select("id", F.col("values").alias("vector"), F.col("metadata.team").alias("team"))
    found = nearest(asked, records, sample_centres(valid, cells, seed), metrics, probes, block_rows)
    w = Window.partitionBy("request_id", "metric").orderBy(F.col("score").desc(), F.col("id").asc())
    ranked = found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("k"))
    return ranked.select("request_id", "metric", F.col("rank").cast("int").alias("rank"), "id", "score", "team")


def similarity_join(
    requests: DataFrame,
    index: DataFrame,
    cells: int = 32,
    default_k: int = 3,
    probes: int = 4,
    team_filter: bool = False,
    exact: bool = True,
    block_rows: int = 131_072,
    seed: int = 17,
    dim: int = DIM,
    metric: str = "cosine",
) -> DataFrame:
    """The k nearest valid records per request by ``metric``, ranked, ties to the smaller id.

    Records are split into ``cells`` cells around sampled centre directions.
    With ``exact`` false only the ``probes`` most promising cells are
    searched: an approximate join whose scores are still exact. With
    ``team_filter`` only records whose team equals the request's trimmed
    filter are candidates. Vectors of requests and records have ``dim``
    numbers; others take no part. A task holds about ``block_rows`` requests
    and as many records at most.
    """
    looked = None if exact else probes
    found = search_by_metrics(requests, index, (metric,), cells, default_k, looked, team_filter, block_rows, seed, dim)
    return found.select("request_id", "rank", "id", "score", "team")


def attach_metadata(matches: DataFrame, index: DataFrame) -> DataFrame:
    """Matches with the full metadata struct of each matched record."""
    return matches.join(index.select("id", "metadata"), "id")


def upsert(current: DataFrame, updates: DataFrame, key: str = "id", order_by: str = "indexed_at") -> DataFrame:
    """Insert new keys, replace existing ones, keep the rest; never deletes.

    Repeated keys in the batch resolve to the row with the greatest
    ``order_by``. An empty batch returns ``current`` unchanged, and applying
    the same batch twice gives the same table.
    """
    cols = current.columns
    winners = (
        updates.groupBy(key)
        .agg(F.max(F.struct(order_by, *[c for c in cols if c not in (key, order_by)])).alias("w"))
        .select(key, *[F.col(f"w.{c}").alias(c) for c in cols if c != key])
        .select(*cols)
    )
    kept = current.join(winners.select(key), key, "left_anti")
    return kept.unionByName(winners)


def grid_axes(dim: int, n: int, seed: int = 17) -> list[list[float]]:
    """``n`` random directions at right angles to each other, the same for one seed."""
    import numpy as np

    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, n)))[0].T.tolist()


def near_duplicate_pairs(index: DataFrame, threshold: float = 0.999, grid_dims: int = 4, dim: int = DIM, more: int = 12) -> DataFrame:
    """Pairs of valid records with cosine at least ``threshold``; ``id_a`` is the smaller id.

    For unit vectors, cosine >= t means Euclidean distance <= sqrt(2 (1 - t)),
    so they differ by at most that much along any direction. Records are
    placed in a grid of that width over ``grid_dims`` random directions, which
    spreads them even where single coordinates are mostly equal. Each record
    looks into its own cell and half of the neighbouring ones, which look no
    further than their own other half: every near pair is met once. Records
    that meet are compared at once along ``more`` further directions, and only
    those near along all of them become pairs. Ids and places take part in
    this; vectors are joined to the few pairs that are left.
    """
    width = math.sqrt(2.0 * (1.0 - threshold)) * 1.0001
    v = valid_index(index, dim).select("id", "values", "norm", F.col("metadata.team").alias("team"))
    axes = grid_axes(dim, min(dim, grid_dims + more))
    along = [dot(F.col("u"), F.array(*map(F.lit, axis))) for axis in axes]
    cell = F.array(*[F.floor(x / F.lit(width)) for x in along[:grid_dims]])
    places = [x.cast("float").alias(f"p{i}") for i, x in enumerate(along[grid_dims:])]
    placed = stage(v.select("id", unit(F.col("values"), F.col("norm")).alias("u")).select("id", cell.alias("cell"), *places), "grid")
    own = (0,) * len(axes[:grid_dims])
    ahead = F.array(*[F.array(*map(F.lit, o)) for o in product((-1, 0, 1), repeat=len(own)) if o >= own])
    looked = placed.withColumnRenamed("cell", "home").withColumn("step", F.explode(ahead))
    looked = looked.withColumn("cell", F.zip_with("home", "step", lambda x, y: x + y)).withColumn("inside", F.col("cell") == F.col("home"))
    looked = looked.drop("home", "step").alias("x")
    near = [F.abs(F.col(f"x.p{i}") - F.col(f"y.p{i}")) <= width + 1e-6 for i in range(len(places))]
    first = ~F.col("x.inside") | (F.col("x.id") < F.col("y.id"))
    met = looked.join(placed.alias("y"), reduce(and_, near, (F.col("x.cell") == F.col("y.cell")) & first))
    met = met.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    pairs = met.select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"))
    for side in "ab":
        pairs = pairs.join(v.select(*[F.col(c).alias(f"{c}_{side}") for c in v.columns]), f"id_{side}")
    scored = pairs.select(
        "id_a", "id_b",
        cosine(F.col("values_a"), F.col("values_b"), F.col("norm_a"), F.col("norm_b")).alias("score"),
        F.when(F.col("team_a").isNotNull() & F.col("team_b").isNotNull(), F.col("team_a") == F.col("team_b")).alias("same_team"),
    )
    return scored.where(F.col("score") >= threshold)


def index_health(index: DataFrame, games: DataFrame, dim: int = DIM) -> DataFrame:
    """Per metadata team: records, invalid vectors, orphan ids, null momentum, oldest and newest write."""
    g = games.select(F.col("game_id").alias("id")).withColumn("known", F.lit(True))
    j = index.join(g, "id", "left")
    return j.groupBy(F.col("metadata.team").alias("team")).agg(
        F.count(F.lit(1)).alias("vectors"),
        F.count_if(~is_valid_vector(F.col("values"), dim)).alias("invalid"),
        F.count_if(F.col("known").isNull()).alias("orphans"),
        F.count_if(F.col("metadata.momentum").isNull()).alias("null_momentum"),
        F.min("indexed_at").alias("oldest_indexed_at"),
        F.max("indexed_at").alias("newest_indexed_at"),
    )


def stale_vectors(index: DataFrame, gold: DataFrame) -> DataFrame:
    """Index ids to prune: orphan (no Gold row), no_text (empty Gold text) or text_changed."""
    g = gold.select(F.col("game_id").alias("id"), "ai_feature_text", F.lit(True).alias("known"))
    j = index.select("id", "metadata", "indexed_at").join(g, "id", "left")
    text = F.col("ai_feature_text")
    reason = (
        F.when(F.col("known").isNull(), "orphan")
        .when(text.isNull() | (text == ""), "no_text")
        .when(~F.col("metadata.context").eqNullSafe(text), "text_changed")
    )
    return j.select("id", reason.alias("reason"), "indexed_at").where(F.col("reason").isNotNull())


def freshness_sla(index: DataFrame, limit_s: float = 300.0) -> DataFrame:
    """Per UTC hour of writing: rows, p95 and maximum lag from source change, and breaches.

    The p95 is exact, interpolated between the two lags around it. Lags are
    first counted by the second; only the seconds that hold those two are
    then looked at by the microsecond, so no task sorts an hour's rows.
    """
    lag = seconds_between(F.col("indexed_at"), F.col("event_time"))
    x = index.select(utc_trunc("hour", F.col("indexed_at")).alias("hour"), lag.alias("lag_s"), F.floor(lag).alias("second"))
    seconds = x.groupBy("hour", "second").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("lag_s").alias("n"),
        F.max("lag_s").alias("most"),
        F.count_if(F.col("lag_s") >= limit_s).alias("breaches"),
    )
    hours = seconds.groupBy("hour").agg(
        F.sum("rows").alias("rows"), F.max("most").alias("max_lag_s"), F.sum("breaches").alias("breaches"), F.sum("n").alias("n")
    )
    place = F.lit(0.95) * (F.col("n") - 1)
    wanted = hours.select("hour", place.alias("place"), F.floor(place).alias("low"), F.ceil(place).alias("high"))
    upto = F.sum("n").over(Window.partitionBy("hour").orderBy("second"))
    ranked = seconds.select("hour", "second", (upto - F.col("n")).alias("before"), upto.alias("upto")).join(wanted, "hour")
    holding = ranked.where((F.col("before") <= F.col("high")) & (F.col("upto") > F.col("low"))).drop("upto")
    lags = x.join(holding, ["hour", "second"]).groupBy("hour", "second", "before", "place", "low", "high", "lag_s").agg(F.count("*").alias("n"))
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("hour", "second").orderBy("lag_s"))
    around = lags.withColumn("reached", reached).groupBy("hour", "place", "low").agg(
        F.min(F.when(F.col("reached") > F.col("low"), F.col("lag_s"))).alias("a"),
        F.min(F.when(F.col("reached") > F.col("high"), F.col("lag_s"))).alias("b"),
    )
    p95 = F.col("a") + (F.col("place") - F.col("low")) * (F.col("b") - F.col("a"))
    return hours.join(around.select("hour", p95.alias("p95_lag_s")), "hour", "left").select(
        "hour", "rows", "p95_lag_s", "max_lag_s", "breaches"
    )


def prune(index: DataFrame, stale: DataFrame, reasons: tuple[str, ...] = ("orphan", "no_text", "text_changed")) -> DataFrame:
    """The index without the stale ids of the given reasons; run only on request."""
    return index.join(stale.where(F.col("reason").isin(*reasons)).select("id"), "id", "left_anti")


def refresh_actions_of(gold: DataFrame, index: DataFrame) -> DataFrame:
    """Per Gold row with text: new, changed, metadata_only or unchanged against the index.

    ``changed`` means the stored context differs from the Gold sentence;
    ``metadata_only`` means the sentence is equal but team, away team,
    momentum (null equal to null) or landed timestamp differ.
    """
    e = gold.where(F.col("ai_feature_text").isNotNull() & (F.length("ai_feature_text") > 0))
    i = index.select(F.col("id").alias("game_id"), F.col("metadata").alias("_meta"), F.lit(True).alias("_indexed"))
    j = e.join(i, "game_id", "left")
    m = F.col("_meta")
    meta_same = (
        m["team"].eqNullSafe(F.col("home_team"))
        & m["away_team"].eqNullSafe(F.col("away_team"))
        & m["momentum"].eqNullSafe(F.col("momentum_score"))
        & m["timestamp"].eqNullSafe(F.col("timestamp"))
    )
    action = (
        F.when(F.col("_indexed").isNull(), "new")
        .when(~m["context"].eqNullSafe(F.col("ai_feature_text")), "changed")
        .when(~meta_same, "metadata_only")
        .otherwise("unchanged")
    )
    return j.withColumn("action", action).drop("_meta", "_indexed")


#: Metadata field, the Gold column it comes from, and its value where a table lacks that column.
METADATA_SOURCES = [
    ("team", "home_team", "Unknown"),
    ("away_team", "away_team", "Unknown"),
    ("momentum", "momentum_score", 0.0),
    ("context", "ai_feature_text", ""),
    ("timestamp", "timestamp", ""),
]


def records_from_embedded(embedded: DataFrame, indexed_at: Column) -> DataFrame:
    """Index records from embedded Gold rows: id, values, metadata, event_time, indexed_at."""
    have = set(embedded.columns)
    meta = F.struct(*[(F.col(c) if c in have else F.lit(absent)).alias(name) for name, c, absent in METADATA_SOURCES])
    return embedded.select(
        F.col("game_id").alias("id"),
        F.col("vector").alias("values"),
        meta.alias("metadata"),
        F.col("ingested_at").alias("event_time"),
        indexed_at.alias("indexed_at"),
    )


def indexing_counts(gold: DataFrame, embedded: DataFrame, text: str = "ai_feature_text", out: str = "vector") -> DataFrame:
    """One row: Gold rows read, skipped for missing text, failed to embed, and written."""
    has_text = F.col(text).isNotNull() & (F.length(text) > 0)
    read = gold.agg(F.count(F.lit(1)).alias("read"), F.count_if(~F.coalesce(has_text, F.lit(False))).alias("skipped"))
    done = embedded.agg(
        F.count_if(F.col(out).isNull()).alias("failed"), F.count_if(F.col(out).isNotNull()).alias("written")
    )
    both = read.unionByName(done, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in ("read", "skipped", "failed", "written")])
