import numpy as np
from pyspark.sql import functions as F
from samples import frame

from courtside.llm import vector_search


def search(df, **options):
    found = vector_search.nearest_neighbours(df, F.col("vec_id") % 20 == 0, **options).collect()
    out = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 16)  # small blocks, so that axes take several
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 32)).astype(np.float32) * rng.uniform(0.5, 2, (1500, 1)).astype(np.float32)
    x[700:760] = x[0]  # one group of copies
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0]]
    rows += [(2000 + 20 * i, v) for i, v in enumerate(odd)]
    found = search(frame(spark, rows, "vec_id long, embedding array<float>"))
    hits = 0
    x = x.astype(float)
    for q in range(0, 1500, 20):
        score = x @ x[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(1500), -score))[:20]
        assert len(found[q]) == 20
        assert all(np.isclose(s, score[i], rtol=1e-12) for i, s in found[q])
        assert [i for i, _ in found[q]] == sorted((i for i, _ in found[q]), key=lambda i: (-score[i], i))
        hits += len(set(best) & {i for i, _ in found[q]})
    assert hits >= 0.9 * 20 * 75
    assert set(found) == set(range(0, 1500, 20))


def test_a_few_very_long_vectors_do_not_hide_the_others(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[[5, 1001, 2002]] *= [[10], [40], [1000]]
    found = search(frame(spark, [(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"), probes=16)
    hits = 0
    for q in range(0, 3000, 20):
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(set(np.argsort(-score)[:20]) & {i for i, _ in found[q]})
    assert hits >= 0.9 * 20 * 150


def test_fewer_vectors_than_asked_for_and_none(spark):
    rows = [(i, [float(i), 1.0]) for i in range(5)]
    schema = "vec_id long, embedding array<float>"
    assert [i for i, _ in search(frame(spark, rows, schema), probes=8)[0]] == [1, 2, 3, 4]
    assert search(frame(spark, [], schema)) == {}


def test_few_vectors_are_all_found(spark):
    x = np.random.default_rng(5).normal(size=(15, 64))
    found = search(frame(spark, [(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"), probes=4)
    score = x @ x[0]
    assert [i for i, _ in found[0]] == [i for i in np.argsort(-score) if i != 0]
