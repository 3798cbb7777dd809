import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from samples import documents, frame, words

from courtside.llm import suffix_tree, toxicity
from courtside.llm.words import remainder


def test_gradients_equal_differences_of_the_loss():
    rng = np.random.default_rng(2)
    names = [b"alpha", b"be", b"c", b"alphabet", b""]
    windows = rng.integers(0, len(names) + 1, (6, 5)).astype(np.int32)
    windows[:, 0] = rng.integers(0, len(names), 6)
    labels = np.array([0, 1, 1, 0, 1, 0], np.float32)
    net = toxicity.Network({b"alpha": 0, b"c": 1}, 3)
    net.p = {k: v.astype(np.float64) + rng.normal(0, 0.2, v.shape) * (k != "letters") for k, v in net.p.items()}

    def loss() -> float:
        z = net.logits(net.inputs(names)[0].astype(np.float64), windows).astype(np.float64)
        return float(np.mean(np.logaddexp(0, z) - labels * z))

    before = {k: v.copy() for k, v in net.p.items()}
    net.inputs(names)
    net.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    net.learn(names, windows, labels, 0.0)
    for k, (first, _) in net.moments.items():
        slope = first * 10  # Adam's first step keeps a tenth of the gradient
        at = np.unravel_index(np.argmax(np.abs(slope)), slope.shape)
        step = 1e-2
        net.p[k][at] = before[k][at] + step
        up = loss()
        net.p[k][at] = before[k][at] - step
        down = loss()
        net.p[k][at] = before[k][at]
        assert math.isclose((up - down) / (2 * step), slope[at], rel_tol=0.05, abs_tol=1e-4), k


def test_held_out_texts_are_told_apart(spark):
    # Invented insults: any word that begins with one of two made-up stems.
    rng = random.Random(4)
    rows = []
    for i in range(700):
        text, toxic = words(rng, rng.choice([1, 8, 60, 400])), rng.random() < 0.4
        if toxic:
            for _ in range(1 + len(text) // 40):
                text.insert(rng.randrange(len(text) + 1), rng.choice(["zog", "Vux"]) + rng.choice(words(rng, 3)) + rng.choice(["", "!"]))
        rows.append((i, " ".join(text), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    held_out = remainder(F.col("doc_id"), 4) == 2
    network = toxicity.fit(df, df.where(~held_out))
    found = df.where(held_out).withColumn("score", toxicity.toxicity(network, spark, F.col("text"))).collect()
    assert np.mean([(r["score"] >= 0.3) == r["label"] for r in found]) >= 0.93
    odd = frame(spark, documents()).withColumn("score", toxicity.toxicity(network, spark, F.col("text"))).collect()
    assert all(0 <= r["score"] <= 1 and (r["score"] == 0 or r["text"].strip()) for r in odd)


def test_training_needs_both_labels(spark):
    assert toxicity.text_scores(toxicity.train(["a b"], np.zeros(1)), ["a b", None, ""]).max() < 0.01
    assert toxicity.text_scores(toxicity.train([], np.zeros(0)), ["a b"]).max() < 0.01


def test_windows_cover_the_whole_text():
    text = " ".join(map(str, range(1000)))
    names, windows, _ = toxicity.windows_of([text, None, "one"])
    assert {int(names[i]) for i in windows[:-1].ravel() if i < len(names)} >= set(range(1000))


def tokens(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()) + [b"\n"]


@pytest.mark.parametrize("block", [4_000_000, 700])
def test_counts_and_base_scores(spark, monkeypatch, block):
    monkeypatch.setattr(suffix_tree, "BLOCK", block)
    rows = documents()
    held = lambda key: key is not None and zlib.crc32(str(key).encode()) % 7 == 2
    count = Counter(t for key, text, _ in rows if not held(key) for t in tokens(text))
    n, v = sum(count.values()), len(count)
    expected = []
    for key, text, _ in rows:
        own = tokens(text)
        base = sum(math.log10((count[t] + 1) / (n + v + 1)) for t in own)
        expected.append((str(key), held(key), len(own), sum(count[t] > 0 for t in own), n, round(base, 6)))
    found = suffix_tree.text_log_probabilities(frame(spark, rows), remainder(F.col("doc_id"), 7) == 2).collect()
    got = [(str(r["doc_id"]), *tuple(r)[1:5], round(r["base_score"], 6)) for r in found]
    assert sorted(got) == sorted(expected)
    assert sum(r["score"] - r["base_score"] for r in found if r["held_out"]) > 0
    assert all(r["score"] < 0 for r in found)


def test_repeated_passages_are_expected(spark):
    rng = random.Random(3)
    passage = words(rng, 40)
    rows = [(i, " ".join(words(rng, 50) + passage + words(rng, 50))) for i in range(40)]
    rows += [(100, " ".join(passage)), (101, " ".join(rng.sample(passage, 40)))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in suffix_tree.text_log_probabilities(df, F.col("doc_id") >= 100).collect()}
    assert found[100]["score"] > found[100]["base_score"] + 10
    assert found[100]["score"] > found[101]["score"] + 10


def test_every_follower_of_a_state_counts(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(words(rng, 30) + ["left", ["right", "wrong", "over"][i % 3]] + words(rng, 30))) for i in range(90)]
    rows += [(100 + i, f"left {w}") for i, w in enumerate(["right", "wrong", "over"])]
    found = suffix_tree.text_log_probabilities(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100)
    gains = [r["score"] - r["base_score"] for r in found.where("held_out").collect()]
    assert len(gains) == 3 and min(gains) > 1 and max(gains) - min(gains) < 0.01


def test_scores_do_not_depend_on_blocks(spark):
    rng = random.Random(6)
    rows = [(i, " ".join([*words(rng, 9), "left", rng.choice(["right", "wrong"]), *words(rng, 9)])) for i in range(120)]
    df = spark.createDataFrame(rows, "doc_id long, text string")

    def scores(partitions: int) -> list[float]:  # each partition has blocks of its own
        found = suffix_tree.text_log_probabilities(df.repartition(partitions), F.col("doc_id") % 7 == 2).collect()
        return [r["score"] for r in sorted(found, key=lambda r: r["doc_id"])]

    assert np.allclose(scores(1), scores(12), rtol=1e-9)


def test_empty_tables(spark):
    assert suffix_tree.text_log_probabilities(frame(spark, []), F.lit(False)).collect() == []
    alone = suffix_tree.text_log_probabilities(frame(spark, [(1, "ab", "s")]), F.lit(True)).first()
    assert alone["train_tokens"] == 0 and alone["n_known"] == 0 and alone["score"] == 0


def plain_tree(rows: list[tuple], longest: int, penalty: float) -> dict:
    """log10 probabilities of all texts, by counting every context of every length in dictionaries."""
    learned = [tokens(text) for _, text, held_out in rows if not held_out]
    counts = [Counter() for _ in range(longest + 1)]  # (context, word) for each length of context
    for text in learned:
        text = [b"\n", *text]
        for k in range(longest + 1):
            counts[k].update((tuple(text[i - k : i]), text[i]) for i in range(max(k, 1), len(text)))
    total, distinct = sum(counts[0].values()), len(counts[0])
    after = [{} for _ in counts]
    for k, pairs in enumerate(counts):
        for (context, word), n in pairs.items():
            after[k].setdefault(context, {})[word] = n

    def single(word):
        return (counts[0][(), word] + 1) / (total + distinct + 1)

    def gain(n, size, expected):
        rest = size - n
        return n * math.log(n / size / expected) + (rest * math.log(rest / size / (1 - expected)) if rest else 0)

    states, discounts = {(): None}, [0.0]

    def probability(context, word):
        if not context:
            return single(word)
        k, followers = len(context), after[len(context)].get(context, {})
        size = sum(followers.values())
        rest = discounts[k] * len(followers) / size
        return max(followers.get(word, 0) - discounts[k], 0) / size + rest * probability(context[1:], word)

    for k in range(1, longest + 1):
        # Sequences are counted only after contexts that repeat and may follow a state.
        wanted = {c: f for c, f in after[k].items() if k == 1 or (sum(f.values()) > 1 and c[2:] in states)}
        seen = [n for f in wanted.values() for n in f.values()]
        discounts.append((seen.count(1) + 1) / (seen.count(1) + 2 * seen.count(2) + 2))
        found = []
        for context, followers in wanted.items():
            size = sum(followers.values())
            if size > 1 and context[1:] in states:
                likely = [(n, probability(context[1:], w)) for w, n in followers.items() if n > 1]
                if any(n > e * size and gain(n, size, e) > penalty for n, e in likely):
                    found.append(context)
        states |= dict.fromkeys(found)

    scores = {}
    for key, text, _ in rows:
        text, score = [b"\n", *tokens(text)], 0.0
        for i in range(1, len(text)):
            k = 0
            while k < min(longest, i) and tuple(text[i - k - 1 : i]) in states:
                k += 1
            score += math.log10(probability(tuple(text[i - k : i]), text[i]))
        scores[key] = score
    return scores, max(map(len, states))


@pytest.mark.parametrize("block", [2_000_000, 900])
def test_scores_equal_a_plain_tree(spark, monkeypatch, block):
    monkeypatch.setattr(suffix_tree, "BLOCK", block)
    rng = random.Random(8)
    phrases = [words(rng, n) for n in (3, 4, 5, 9)]
    # Each word of context halves the number of ways in which these may end.
    phrases += [[f"a{i}", f"b{j}", "way", f"end{i}{j}"] for i in range(2) for j in range(2)]
    rows = []
    for i in range(150):
        text = [w for _ in range(6) for w in rng.choice([words(rng, 3), *phrases])]
        rows.append((i, " ".join(text), i % 5 == 0))
    rows += [(200, None, False), (201, "", True), (202, rows[3][1], True)]
    expected, deepest = plain_tree(rows, 4, 6.0)
    assert deepest >= 3
    df = spark.createDataFrame(rows, "doc_id long, text string, held boolean").repartition(3)
    found = suffix_tree.text_log_probabilities(df, F.col("held"), longest=4, penalty=6.0).collect()
    assert len(found) == len(rows)
    for r in found:
        assert math.isclose(r["score"], expected[r["doc_id"]], rel_tol=1e-9), r


def test_longer_contexts_tell_a_passage_from_its_pairs(spark):
    """Two sequences share all pairs of neighbours; only contexts of two words know which one was seen."""
    rng = random.Random(9)
    rows = [(i, " ".join(words(rng, 20) + rng.choice([["ax", "mid", "by"], ["cu", "mid", "do"]]) + words(rng, 20))) for i in range(80)]
    rows += [(100, "ax mid by"), (101, "ax mid do")]
    found = suffix_tree.text_log_probabilities(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100)
    score = {r["doc_id"]: r["score"] for r in found.where("held_out").collect()}
    assert score[100] > score[101] + 1
