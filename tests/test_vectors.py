"""Cosine top-k, the exact similarity join, upserts and near duplicates on small built vectors."""

import datetime as dt

import numpy as np
import pytest

from courtside.operators import vectors as V
from courtside.sources.schemas import SEARCH_REQUESTS, VECTOR_INDEX

T0 = dt.datetime(2026, 1, 1)


def pad(v):
    return [float(x) for x in v] + [0.0] * (64 - len(v))


def index(spark, vectors, when=T0):
    rows = [(i, pad(v) if v is not None else None, ("T" + i, None, 1.0, "text " + i, "t"), when, when) for i, v in vectors.items()]
    return spark.createDataFrame(rows, VECTOR_INDEX)


GOLDEN = {"a": [1, 0], "b": [2, 0], "c": [3, 4], "d": [0, 1], "z": [0, 0]}


def test_top_k_golden(spark):
    got = [(r["id"], round(r["score"], 9)) for r in V.top_k(index(spark, GOLDEN), pad([1, 0]), 3).orderBy("rank").collect()]
    assert got == [("a", 1.0), ("b", 1.0), ("c", 0.6)]
    assert V.top_k(index(spark, GOLDEN), pad([1, 0]), 10).count() == 4


def test_upsert_golden_and_idempotent(spark):
    current = index(spark, GOLDEN)
    updates = index(spark, {"b": [0, 2], "e": [4, 3]}, when=T0 + dt.timedelta(days=1))
    once = V.upsert(current, updates)
    assert once.count() == 6
    got = [(r["id"], round(r["score"], 9)) for r in V.top_k(once, pad([1, 0]), 3).orderBy("rank").collect()]
    assert got == [("a", 1.0), ("e", 0.8), ("c", 0.6)]
    twice = V.upsert(once, updates)
    assert sorted(map(lambda r: (r["id"], tuple(r["values"])), twice.collect())) == sorted(
        map(lambda r: (r["id"], tuple(r["values"])), once.collect())
    )
    assert V.upsert(once, updates.limit(0)).count() == 6


def brute(requests, vectors, k_default=3):
    out = set()
    ids = sorted(vectors)
    for rid, q, k in requests:
        k = k if k and k >= 1 else k_default
        qa = np.asarray(pad(q))
        scored = []
        for i in ids:
            x = np.asarray(pad(vectors[i]))
            if not np.any(x):
                continue
            scored.append((-(qa @ x) / (np.linalg.norm(qa) * np.linalg.norm(x)), i))
        for rank, (s, i) in enumerate(sorted(scored)[:k], 1):
            out.add((rid, rank, i))
    return out


def test_similarity_join_is_exact_against_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = {f"v{i:03d}": rng.normal(size=8).round(2).tolist() for i in range(300)}
    vectors["dup1"] = vectors["v001"]
    vectors["dup2"] = vectors["v001"]
    vectors["zero"] = [0.0] * 8
    reqs = [(i, rng.normal(size=8).round(2).tolist(), [None, 0, 3, 5, 10][i % 5]) for i in range(40)]
    reqs.append((99, vectors["v001"], 2))
    rdf = spark.createDataFrame(
        [(rid, None, T0, "made-up question", k, None, pad(q)) for rid, q, k in reqs]
        + [(500, None, T0, "bad", 3, None, [1.0] * 32), (501, None, T0, "none", 3, None, None)],
        SEARCH_REQUESTS,
    )
    exact = V.similarity_join(rdf, index(spark, vectors), cells=8, probes=2, block_rows=64)
    got = {(r["request_id"], r["rank"], r["id"]) for r in exact.collect()}
    assert got == brute(reqs, vectors)
    approx = V.similarity_join(rdf, index(spark, vectors), cells=8, probes=2, exact=False).collect()
    ks = {rid: (k if k and k >= 1 else 3) for rid, _, k in reqs}
    per_request = {}
    for r in approx:
        per_request[r["request_id"]] = per_request.get(r["request_id"], 0) + 1
        q = np.asarray(pad(dict((a, b) for a, b, _ in reqs)[r["request_id"]]), dtype=np.float32).astype(np.float64)
        x = np.asarray(pad(vectors[r["id"]]), dtype=np.float32).astype(np.float64)
        assert abs(r["score"] - q @ x / (np.linalg.norm(q) * np.linalg.norm(x))) < 1e-9
    assert all(n <= ks[rid] for rid, n in per_request.items())


def test_near_duplicates_found_by_grid_equal_all_pairs(spark):
    rng = np.random.default_rng(9)
    base = {f"v{i:02d}": rng.normal(size=64).tolist() for i in range(60)}
    base["copy"] = list(base["v03"])
    base["close"] = (np.asarray(base["v07"]) + rng.normal(scale=0.001, size=64)).tolist()
    rows = [(i, v, ("T", None, None, None, None), T0, T0) for i, v in base.items()]
    got = {(r["id_a"], r["id_b"]) for r in V.near_duplicate_pairs(spark.createDataFrame(rows, VECTOR_INDEX)).collect()}
    want = set()
    for a in base:
        for b in base:
            x, y = np.asarray(base[a]), np.asarray(base[b])
            if a < b and x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= 0.999:
                want.add((a, b))
    assert got == want and ("copy", "v03") in got


def test_near_duplicates_among_crowded_vectors_of_few_numbers(spark):
    x = np.float32(np.random.default_rng(12).normal(size=(300, 3)))
    rows = [(f"v{i:03d}", v.tolist(), ("T", None, None, None, None), T0, T0) for i, v in enumerate(x)]
    got = [(r["id_a"], r["id_b"]) for r in V.near_duplicate_pairs(spark.createDataFrame(rows, VECTOR_INDEX), dim=3).collect()]
    u = x / np.linalg.norm(x.astype(float), axis=1)[:, None]
    want = [(f"v{a:03d}", f"v{b:03d}") for a, b in np.argwhere(u @ u.T >= 0.999) if a < b]
    assert len(want) > 10 and sorted(got) == want


def test_embedding_failure_status(spark):
    rows = [(1, [1.0] * 64), (2, None), (3, [1.0] * 32), (4, [float("nan")] + [1.0] * 63), (5, [0.0] * 64)]
    df = spark.createDataFrame([(i, None, T0, "q", None, None, v) for i, v in rows], SEARCH_REQUESTS)
    got = {r["request_id"]: (r["dims"], r["status"]) for r in V.embedding_failures(df).collect()}
    assert got == {1: (64, "ok"), 2: (None, "missing"), 3: (32, "wrong_length"), 4: (64, "not_finite"), 5: (64, "zero")}


def test_search_over_vectors_of_another_length(spark):
    rng = np.random.default_rng(3)
    vectors = {f"v{i:02d}": rng.normal(size=1024) for i in range(50)}
    query = rng.normal(size=1024)
    records = [(i, v.tolist(), ("T", None, None, None, None), T0, T0) for i, v in vectors.items()]
    request = [(1, None, T0, "made-up question", 5, None, query.tolist())]
    found = V.similarity_join(
        spark.createDataFrame(request, SEARCH_REQUESTS), spark.createDataFrame(records, VECTOR_INDEX), cells=4, dim=1024
    )
    want = sorted(vectors, key=lambda i: -(vectors[i] @ query) / np.linalg.norm(vectors[i]))[:5]
    assert [r["id"] for r in found.orderBy("rank").collect()] == want


def test_no_search_cell_is_empty(spark):
    rng = np.random.default_rng(4)
    some = {f"v{i:03d}": rng.normal(size=8).tolist() for i in range(200)}
    valid = V.valid_index(index(spark, some | {f"copy{i}": some["v000"] for i in range(100)}))
    cells, centres = V.kmeans_cells(valid, k=32)
    rows = cells.collect()
    assert {r["cell"] for r in rows} == set(range(32)) and len(rows) == 300
    units = {i: np.float32(pad(v)).astype(float) / np.linalg.norm(np.float32(v).astype(float)) for i, v in some.items()}
    for r in rows:
        gaps = np.linalg.norm(np.array(centres) - units.get(r["id"], units["v000"]), axis=1)
        assert abs(gaps.min() - r["distance"]) < 1e-9 and gaps[r["cell"]] < gaps.min() + 1e-9


def test_freshness_percentile_is_interpolated_between_neighbours(spark):
    rng = np.random.default_rng(6)
    lags = [*rng.exponential(100, 300).round(6), *[250.0] * 20, 250.5]
    written = dt.datetime(2026, 1, 1, 12, 30)
    rows = [(str(i), None, None, written - dt.timedelta(seconds=float(x)), written) for i, x in enumerate(lags)]
    rows.append(("alone", None, None, written, written + dt.timedelta(hours=1)))
    got = {r["hour"].hour: r for r in V.freshness_sla(spark.createDataFrame(rows, VECTOR_INDEX)).collect()}
    busy, quiet = (got[h] for h in sorted(got))
    assert busy["rows"] == len(lags) and abs(busy["p95_lag_s"] - np.percentile(lags, 95)) < 1e-5
    assert busy["breaches"] == sum(x >= 300 for x in lags) and (quiet["rows"], quiet["p95_lag_s"]) == (1, 3600.0)


@pytest.mark.parametrize("metric", V.METRICS)
def test_every_metric_equals_brute_force_on_vectors_of_unequal_length(spark, metric):
    rng = np.random.default_rng(11)
    vectors = {f"v{i:03d}": (rng.normal(size=6) * rng.choice([0.1, 1, 30])).round(2).tolist() for i in range(250)}
    vectors |= {"twin": vectors["v007"], "zero": [0.0] * 6}
    asked = [(i, (rng.normal(size=6) * rng.choice([0.2, 5])).round(2).tolist()) for i in range(30)] + [(99, vectors["v007"])]
    requests = spark.createDataFrame([(i, None, T0, "made-up question", 4, None, pad(q)) for i, q in asked], SEARCH_REQUESTS)

    def score(q, x):
        q, x = np.float32(q).astype(float), np.float32(x).astype(float)
        if metric == "euclidean":
            return -np.linalg.norm(q - x)
        return q @ x / (np.linalg.norm(q) * np.linalg.norm(x) if metric == "cosine" else 1)

    found = {}
    for r in V.similarity_join(requests, index(spark, vectors), cells=8, probes=1, block_rows=50, metric=metric).collect():
        found.setdefault(r["request_id"], []).append((r["rank"], r["id"], r["score"]))
    for i, q in asked:
        best = sorted(((-round(score(q, x), 9), name) for name, x in vectors.items() if any(x)))[:4]
        assert [name for _, name, _ in sorted(found[i])] == [name for _, name in best]
        assert np.allclose([s for _, _, s in sorted(found[i])], [-s for s, _ in best], atol=1e-8)
    one = V.top_k(index(spark, vectors), pad(asked[0][1]), 4, metric=metric).orderBy("rank").collect()
    assert [r["id"] for r in one] == [name for _, name, _ in sorted(found[0])]


def test_absent_metadata_columns_have_defaults(spark):
    from pyspark.sql import functions as F

    embedded = spark.createDataFrame([("g", [1.0], "Owls", T0)], "game_id string, vector array<float>, home_team string, ingested_at timestamp")
    (record,) = V.records_from_embedded(embedded, F.lit(T0)).collect()
    assert tuple(record["metadata"]) == ("Owls", "Unknown", 0.0, "", "")
