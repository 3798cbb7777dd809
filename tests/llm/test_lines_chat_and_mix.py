import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from samples import documents, frame

from courtside.llm.chat import format_conversations
from courtside.llm.line_dedup import dedupe_lines
from courtside.llm.mixing import mix_sources, word_count





def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))


def test_lines_stay_in_their_first_document_only(spark):
    rows = documents()
    owner, holders = {}, defaultdict(set)
    for doc, text, _ in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(k := key(line)) >= 10:
                owner[k] = min(doc, owner.get(k, doc))
                holders[k].add(doc)
    expected = []
    for doc, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(holders[key(x)]) < 2 or owner[key(x)] == doc]
        expected.append((doc, len(lines), len(lines) - len(kept), None if text is None else "\n".join(kept)))
    for batches, fanout in ((1, 2), (5, 2)):
        found = dedupe_lines(frame(spark, rows), batches=batches, fanout=fanout)
        got = [tuple(r) for r in found.select("doc_id", "n_lines", "n_dropped", "text").collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(e[2] for e in expected) > 20
    assert dedupe_lines(frame(spark, [])).collect() == []


def test_targets_and_words_taken(spark):
    rows = documents()
    mixed = mix_sources(frame(spark, rows), word_count(F.col("text"))).collect()
    again = mix_sources(frame(spark, rows[::-1]), word_count(F.col("text"))).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again))
    size = Counter()
    for _, text, source in rows:
        size[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    names = sorted((s for s in size if s is not None), key=lambda s: s.encode()) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, rest, free = dict.fromkeys(names, 0.0), 1.5 * sum(size.values()), set(names)
    while rest > 1e-6:  # share out by weight, cut at twice the source, share the excess again
        whole = sum(weight[s] for s in free)
        for s in free:
            target[s] += rest * weight[s] / whole
        rest = sum(max(0, target[s] - 2 * size[s]) for s in names)
        target = {s: min(t, 2 * size[s]) for s, t in target.items()}
        free = {s for s in free if target[s] < 2 * size[s]}
    taken, longest = Counter(), Counter()
    for r in mixed:
        assert math.isclose(r["target"], target[r["source"]], rel_tol=1e-9)
        assert r["taken"] == r["copies"] * r["size"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        longest[r["source"]] = max(longest[r["source"]], r["size"])
    assert all(abs(taken[s] - target[s]) <= longest[s] / 2 + 1e-6 for s in names)
    assert mix_sources(frame(spark, []), word_count(F.col("text"))).collect() == []


def test_documents_of_higher_quality_are_drawn_sooner(spark):
    rows = [(i, "a b c d", f"s{i % 2}") for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    quality = F.when(F.col("doc_id") % 4 < 2, 3.0).otherwise(1.0)
    mixed = mix_sources(df, word_count(F.col("text")), quality, weights=(1,), share=0.5)
    taken = {r["good"]: r["n"] for r in mixed.groupBy((F.col("doc_id") % 4 < 2).alias("good")).agg(F.sum("copies").alias("n")).collect()}
    assert 700 < taken[False] * 2 < taken[True]


def test_only_the_longest_log_of_a_conversation_is_rendered(spark):
    # Invented chat turns.
    said = [("user", "hello"), ("assistant", "hi <|end|>"), ("user", None), (None, "bye")]
    logs = {1: said[:2], 2: said[:3], 3: said, 4: said, 5: [("user", "hello"), ("user", "hi")], 6: said[:1] * 2}
    rows = [(c, i, role, text) for c, turns in logs.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "lost"), (5, 0, "user", "hello"), (7, None, "user", "first"), (7, 1, "user", "second")]
    df = frame(spark, rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: (r["n_turns"], r["text"]) for r in format_conversations(df).collect()}
    assert set(found) == {3, 5, 6, 7}
    assert found[3] == (4, "<|user|>\nhello\n<|end|>\n<|assistant|>\nhi < |end|>\n<|end|>\n<|user|>\n\n<|end|>\n<|unknown|>\nbye\n<|end|>\n")
    assert found[7][1].index("first") < found[7][1].index("second")


def test_long_conversations_are_rendered_in_parts(spark):
    # Invented chat turns: a log of 2,500 turns and a snapshot of its first 1,200.
    rows = [(c, i, "user", f"turn {i}") for c, n in ((1, 1200), (2, 2500)) for i in range(n)]
    found = format_conversations(frame(spark, rows, "conv_id long, turn long, role string, text string")).orderBy("part").collect()
    assert [(r["conv_id"], r["part"], r["n_turns"]) for r in found] == [(2, 0, 1000), (2, 1, 1000), (2, 2, 500)]
    assert re.findall(r"turn (\d+)", "".join(r["text"] for r in found)) == [str(i) for i in range(2500)]
