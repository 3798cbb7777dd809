import random
import re
from collections import Counter

from pyspark.sql import functions as F

from courtside.llm.spelling import near_words, spelling_variants


def edits(word: str, letters: str) -> set[str]:
    """All words one edit away, made one by one."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def judge(texts: list[str | None]) -> dict[str, tuple]:
    count = Counter()
    for text in texts:
        count.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))
    count = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    letters = "".join(sorted(set("".join(count))))
    form, near = {}, {}
    for w, n in count.items():
        near[w] = sorted(edits(w, letters) & set(count), key=lambda o: (-count[o], o))
        form[w] = near[w][0] if near[w] and count[near[w][0]] >= 2 * n else None
    found = {}
    for w, n in count.items():
        root = w
        while form[root]:
            root = form[root]
        found[w] = (form[w], root, n, len(near[w]), count[form[w]] if form[w] else None)
    return found


def texts() -> list[str | None]:
    rng = random.Random(3)
    stems = ["".join(rng.choices("aeßrÉén", k=rng.choice([4, 5, 6, 9]))) for _ in range(60)]
    words = []
    for i, stem in enumerate(stems):
        words += [stem] * (3 * 2 ** (i % 6))
        for _ in range(12):
            at = rng.randrange(len(stem))
            words += [rng.choice([stem[:at] + stem[at + 1 :], stem[:at] + "a" + stem[at:], stem[:at] + "r" + stem[at + 1 :]])] * rng.randrange(1, 6)
    rng.shuffle(words)
    lines = [" ".join(words[i : i + 40]).upper().replace("SS", "ß") if i % 80 else "-".join(words[i : i + 40]) for i in range(0, len(words), 40)]
    return lines + [None, "", "12 \U0001f600 ab", "x" * 50_000 + " y" * 50_000] + ["x" * 300, "x" * 301] * 3


def test_forms_equal_trying_every_edit(spark):
    rows = texts()
    expected = judge(rows)
    assert sum(v[0] is not None for v in expected.values()) > 50 and sum(v[0] != v[1] != w for w, v in expected.items() if v[0]) > 0
    df = spark.createDataFrame([(t,) for t in rows], "text string").repartition(4).withColumn("word", F.lit("other"))
    for block in (1024, 7):
        found = {r["word"]: tuple(r)[1:] for r in spelling_variants(df, block=block).collect()}
        assert found == expected


def test_pairs_are_taken_by_one_half_only():
    words = ["there", "where", "thery", "three"]
    by_start, by_end = (near_words(words, words, 5, starts).tolist() for starts in (True, False))
    assert by_start == [[False, False, True, False], [False] * 4, [True, False, False, False], [False] * 4]
    assert by_end == [[False, True, False, False], [True, False, False, False], [False] * 4, [False] * 4]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).collect() == []
