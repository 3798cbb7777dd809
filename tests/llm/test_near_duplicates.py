import re

import numpy as np
import xxhash
from samples import documents, frame

from courtside.llm.graph import connected_components
from courtside.llm.simhash import near_duplicate_groups
from courtside.llm.vector_dedup import near_duplicate_vectors


def components(n: int, links) -> list[int]:
    group = list(range(n))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in links:
        a, b = top(a), top(b)
        group[max(a, b)] = min(a, b)
    return [top(i) for i in range(n)]


def fingerprint(text: str | None, k: int = 3) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == 61 + 40 + 2
    assert all(r["component"] == (0 if r["node"] <= 60 else 100 if r["node"] < 200 else 200) for r in found)


def test_groups_equal_comparing_all_fingerprints(spark):
    rows = documents()
    found = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in near_duplicate_groups(frame(spark, rows)).collect()}
    marks = [fingerprint(text) for _, text, _ in rows]
    near = [(i, j) for i in range(len(rows)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 3]
    group = components(len(rows), near)
    least = {}
    for (key, _, _), g in zip(rows, group):
        if key is not None:
            least[g] = min(least.get(g, key), key)
    assert found == {(key, f"{m:016x}"): least.get(g) for (key, _, _), m, g in zip(rows, marks, group)}
    assert len(set(found.values())) < len(rows) - 10


def test_groups_of_an_empty_table(spark):
    assert near_duplicate_groups(frame(spark, [])).collect() == []


def vectors(n: int = 300, dim: int = 24) -> list[tuple]:
    rng = np.random.default_rng(5)
    base = rng.normal(size=(n, dim))
    for i in range(0, n, 3):  # near copies at all distances around the threshold
        base[i] = base[i - i % 30] * rng.uniform(0.5, 2) + rng.normal(size=dim) * rng.uniform(0, 0.6)
    rows = [(i, [float(x) for x in np.float32(v)], int(i % 30 == 0 or rng.integers(3))) for i, v in enumerate(base)]
    odd = [None, [0.0] * dim, [float("nan")] + [1.0] * (dim - 1), [None] + [1.0] * (dim - 1), [float("inf")] * dim, []]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    rows += [(2000, rows[0][1], None), (2001, rows[0][1], rows[0][2]), (2002, rows[0][1], rows[0][2]), (2003, [1.0, 2.0], 1)]
    return rows


def test_vector_links_equal_comparing_all_pairs(spark):
    rows = vectors()
    df = frame(spark, rows, "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(df).collect()}
    links = []
    for i, (_, v, a) in enumerate(rows):
        for j, (_, w, b) in enumerate(rows[:i]):
            if v and w and len(v) == len(w) and a == b and a is not None and None not in v + w and np.isfinite(v + w).all():
                if (m := np.linalg.norm(v) * np.linalg.norm(w)) and np.dot(v, w) / m >= 0.93:
                    links.append((i, j))
    degree = np.bincount(np.array(links).ravel(), minlength=len(rows))
    group = components(len(rows), links)
    assert found == {r[0]: (degree[i], rows[group[i]][0], group[i] == i) for i, r in enumerate(rows)}
    assert len(links) > 50


def test_vectors_of_an_empty_table(spark):
    df = frame(spark, [], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(df).collect() == []
