import hashlib
import itertools

from pyspark.sql import functions as F

from courtside.llm import merkle


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``nodes`` and each one's siblings on the way there."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            path += nodes[at ^ 1 : (at ^ 1) + 1]
        places = [at // 2 for at in places]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def rows() -> list[tuple]:
    """(doc_id, lang, text): groups of 1 to 300 rows, one of each size around a power of two."""
    sizes = {"en": 300, "de": 17, "fr": 16, "es": 15, "ñ": 2, "": 1, None: 33, "z": 1, "-": 256}
    found, key = [], 0
    for lang, n in sizes.items():
        for i in range(n):
            key += 1
            found.append((key * 7919 % 10007, lang, None if i % 13 == 5 else "é" * (i % 5) + "x:1"))
    return found + [(None, "de", "no id"), (1, "de", "twice"), (1, "de", "twice"), (1, "de", "x" * 100_000)]


def proofs(spark, data):
    df = spark.createDataFrame(data, "doc_id long, lang string, text string").repartition(5)
    df = df.withColumns({"leaf": merkle.row_digest("doc_id", "lang", "text"), "Root": F.lit("other")})
    return merkle.dataset_proofs(df, "lang", "doc_id", "leaf")


def test_proofs_equal_whole_trees(spark):
    data = rows()
    by_lang = sorted(data, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), (r[0] is not None, r[0] or 0), leaf(r)))
    groups = [list(g) for _, g in itertools.groupby(by_lang, key=lambda r: r[1])]
    trees = [climb([leaf(r) for r in g]) for g in groups]
    root, tops = climb([subroot for subroot, _ in trees])
    expected = []
    for group, (subroot, paths), top in zip(groups, trees, tops):
        expected += [(leaf(r), subroot, root, digest(*path, *top)) for r, path in zip(group, paths)]

    out = proofs(spark, data).withColumns(
        {"siblings": merkle.siblings_digest(F.col("proof")), "again": merkle.root_from(F.col("leaf"), F.col("proof"))}
    )
    found = out.collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in found) == sorted(expected)
    assert {r["again"] for r in found} == {root}


def test_a_changed_row_leads_to_another_root(spark):
    out = proofs(spark, rows())
    changed = merkle.row_digest("doc_id", "lang", F.concat(F.coalesce("text", F.lit("")), F.lit(".")))
    assert out.where(merkle.root_from(changed, F.col("proof")) == F.col("root")).isEmpty()


def test_one_row_and_no_row(spark):
    (only,) = proofs(spark, [(3, "en", "a")]).collect()
    assert only["root"] == only["subroot"] == only["leaf"] and only["proof"] == []
    assert proofs(spark, []).collect() == []
