"""Toxicity scores by a bidirectional gated recurrent network over windows of words.

A word enters the network as two vectors: one of its own, if the training
sample has it often enough, and the mean of vectors of its letter sequences,
which also speaks for words never seen. A forward and a backward gated
recurrent unit read each window of 32 words, attention weighs their states,
and a logistic unit scores the result. A text is as toxic as the worst of its
overlapping windows, which cover it whole.

Labels mark whole texts, not windows. Training therefore alternates: score all
windows of the sample, then learn from each text's worst ones. That shows the
network the passages that make a text toxic, and the harmless ones it takes
for such.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.session import ship_package

#: Words in a window, and words from one window's start to the next one's.
WINDOW, STRIDE = 32, 24
#: Sizes of a word's own vector, of its letters' vector and of each direction's state.
OWN, LETTERS, STATE = 8, 8, 8
#: Letter sequences share this many vectors.
BUCKETS = 8192
#: Words whose windows are laid out together, and windows that are read at once (their states stay in cache).
BATCH, SLICE = 150_000, 512


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def letter_buckets(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all sequences of 3 and 4 bytes of each word, where each word begins, and how many it has.

    Words are bounded by spaces, which belong to the sequences. BUCKETS
    stands for sequences that would run into the next word.
    """
    flat = np.frombuffer(b" " + b" ".join(words) + b"    ", np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    n = int(lengths.sum()) + len(words)
    three = flat[:n] | flat[1 : n + 1] << np.uint64(8) | flat[2 : n + 2] << np.uint64(16)
    four = three | flat[3 : n + 3] << np.uint64(24)
    found = (np.stack([three, four]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(BUCKETS)
    found = found.astype(np.int32)
    last = starts + lengths
    found[:, last] = BUCKETS
    found[1, last[lengths > 0] - 1] = BUCKETS
    return found, starts, np.maximum(2 * lengths - 1, 1)


def gathered(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of ``values`` by row number, for ``n`` rows."""
    order = np.argsort(rows, kind="stable")
    used, starts = np.unique(rows[order], return_index=True)
    out = np.zeros((n, values.shape[1]), np.float32)
    out[used] = np.add.reduceat(values[order], starts)
    return out


class Network:
    """The network's parameters and its forward and backward passes."""

    def __init__(self, vocabulary: dict[bytes, int], seed: int):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.vocabulary = vocabulary
        self.p = {"own": normal(len(vocabulary) + 1, OWN) * 0, "letters": rng.normal(0, 0.05, (BUCKETS + 1, LETTERS)).astype(np.float32)}
        self.p["letters"][BUCKETS] = 0
        for side in "fb":
            self.p |= {f"in_{side}": normal(OWN + LETTERS, 3 * STATE), f"state_{side}": normal(STATE, 3 * STATE), f"bias_{side}": np.zeros(3 * STATE, np.float32)}
        self.p |= {"attend": normal(2 * STATE), "out": normal(2 * STATE), "base": np.zeros(1, np.float32)}
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self.steps = 0

    def inputs(self, words: list[bytes]) -> tuple[np.ndarray, tuple]:
        """The input vector of each distinct word; a last row of zeros fills up short windows."""
        own = np.fromiter((self.vocabulary.get(w, len(self.vocabulary)) for w in words), np.int64, len(words))
        buckets, starts, counts = letter_buckets(words)
        table = self.p["letters"]
        letters = np.add.reduceat(table[buckets[0]] + table[buckets[1]], starts) / counts[:, None] ** 0.5
        x = np.concatenate([self.p["own"][own], letters], axis=1)
        return np.concatenate([x, np.zeros((1, OWN + LETTERS), np.float32)]).astype(np.float32), (own, buckets, starts, counts)

    def ahead(self, x: np.ndarray) -> dict[str, np.ndarray]:
        """What each distinct word adds to the gates of either direction."""
        return {side: x @ self.p[f"in_{side}"] + self.p[f"bias_{side}"] for side in "fb"}

    def read(self, ahead: np.ndarray, windows: np.ndarray, side: str, trace: list | None = None) -> np.ndarray:
        """States of one direction, (word, window, state); ``windows`` holds rows of ``ahead``, the last one for no word."""
        h = np.zeros((len(windows), STATE), np.float32)
        states = np.empty((windows.shape[1], len(windows), STATE), np.float32)
        order = range(windows.shape[1]) if side == "f" else range(windows.shape[1] - 1, -1, -1)
        for t in order:
            a, b = ahead[windows[:, t]], h @ self.p[f"state_{side}"]
            gates = sigmoid(a[:, : 2 * STATE] + b[:, : 2 * STATE])
            keep, reset = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(a[:, 2 * STATE :] + reset * b[:, 2 * STATE :])
            if trace is not None:
                trace.append((t, h, keep, reset, new, b[:, 2 * STATE :]))
            h = new + keep * (h - new)
            states[t] = h
        return states

    def pool(self, states: np.ndarray, windows: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention over the words of each window: its weights, the pooled state and the score's logit."""
        weight = states @ self.p["attend"]
        weight[(windows == none).T] = -1e9
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbs->bs", weight, states)
        return weight, pooled, pooled @ self.p["out"] + self.p["base"]

    def logits(self, x: np.ndarray, windows: np.ndarray) -> np.ndarray:
        out, ahead = [np.empty(0, np.float32)], self.ahead(x)
        for at in range(0, len(windows), SLICE):
            w = windows[at : at + SLICE]
            states = np.concatenate([self.read(ahead[s], w, s) for s in "fb"], axis=2)
            out.append(self.pool(states, w, len(x) - 1)[2])
        return np.concatenate(out)

    def learn(self, words: list[bytes], windows: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step of gradient descent (Adam) on the logistic loss."""
        x, (own, buckets, starts, counts) = self.inputs(words)
        traces: dict[str, list] = {"f": [], "b": []}
        ahead = self.ahead(x)
        states = np.concatenate([self.read(ahead[s], windows, s, traces[s]) for s in "fb"], axis=2)
        weight, pooled, logit = self.pool(states, windows, len(x) - 1)
        error = (sigmoid(logit) - labels) / len(labels)
        g = {"base": error.sum(keepdims=True), "out": pooled.T @ error}
        d_pooled = error[:, None] * self.p["out"]
        d_weight = weight * (np.einsum("tbs,bs->tb", states, d_pooled) - (pooled * d_pooled).sum(axis=1))
        g["attend"] = np.einsum("tb,tbs->s", d_weight, states)
        d_states = weight[:, :, None] * d_pooled + d_weight[:, :, None] * self.p["attend"]
        d_x = np.zeros_like(x)
        for side, part in (("f", slice(0, STATE)), ("b", slice(STATE, None))):
            d_h = np.zeros((len(windows), STATE), np.float32)
            d_gates = np.empty((*windows.T.shape, 3 * STATE), np.float32)
            g[f"state_{side}"] = np.zeros_like(self.p[f"state_{side}"])
            for t, h, keep, reset, new, carried in reversed(traces[side]):
                d_h = d_h + d_states[t][:, part]
                d_new = d_h * (1 - keep) * (1 - new**2)
                d_keep = d_h * (h - new) * keep * (1 - keep)
                d_reset = d_new * carried * reset * (1 - reset)
                d_gates[t] = np.concatenate([d_keep, d_reset, d_new], axis=1)
                d_b = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
                g[f"state_{side}"] += h.T @ d_b
                d_h = d_h * keep + d_b @ self.p[f"state_{side}"].T
            d_ahead = gathered(windows.T.ravel(), d_gates.reshape(-1, 3 * STATE), len(x))
            g[f"in_{side}"], g[f"bias_{side}"] = x.T @ d_ahead, d_ahead.sum(axis=0)
            d_x += d_ahead @ self.p[f"in_{side}"].T
        g["own"] = gathered(own, d_x[:-1, :OWN], len(self.p["own"]))
        spread = np.repeat(d_x[:-1, OWN:] / counts[:, None] ** 0.5, np.diff(np.append(starts, buckets.shape[1])), axis=0)
        g["letters"] = gathered(buckets.ravel(), np.concatenate([spread, spread]).astype(np.float32), BUCKETS + 1)
        g["own"][-1] = g["letters"][-1] = 0  # unknown words and no letters stay without a vector
        self.steps += 1
        for k, v in g.items():
            first, second = self.moments[k]
            first += 0.1 * (v - first)
            second += 0.01 * (v**2 - second)
            fair = np.sqrt(second / (1 - 0.99**self.steps)) + 1e-6
            self.p[k] -= rate * (first / (1 - 0.9**self.steps)) / fair


def windows_of(texts: Iterable[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of ``texts``, all their windows as numbers of words, and each window's text."""
    number: dict[bytes, int] = {}
    rows, owners = [], []
    for i, text in enumerate(texts):
        words = [number.setdefault(w, len(number)) for w in (text or "").lower().encode().split()]
        if not words:
            continue
        n = 1 + max(0, -(-(len(words) - WINDOW) // STRIDE))
        padded = np.full((n - 1) * STRIDE + WINDOW, -1, np.int32)
        padded[: len(words)] = words
        rows.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE])
        owners.append(np.full(n, i))
    if not rows:
        return [], np.empty((0, WINDOW), np.int32), np.empty(0, np.int64)
    windows = np.concatenate(rows)
    windows[windows < 0] = len(number)
    return [w.strip(b".,;:!?\"'()") for w in number], windows, np.concatenate(owners)


def text_scores(network: Network, texts: list[str | None]) -> np.ndarray:
    """The score of each text's worst window; 0 for a text without words."""
    scores = np.zeros(len(texts))
    start, held = 0, 0
    for end, text in enumerate(texts, 1):
        held += len(text or "") // 6
        if held < BATCH and end < len(texts):
            continue
        words, windows, owners = windows_of(texts[start:end])
        if len(windows):
            np.maximum.at(scores, owners + start, sigmoid(network.logits(network.inputs(words)[0], windows).astype(float)))
        start, held = end, 0
    return scores


def train(texts: list[str | None], labels: np.ndarray, rounds: int = 4, rate: float = 0.01, seed: int = 42) -> Network:
    """A network fitted to labelled texts (1: toxic)."""
    rng = np.random.default_rng(seed)
    words, windows, owners = windows_of(texts)
    texts_with = Counter(w for ids in pd.Series(list(windows)).groupby(owners).agg(lambda v: set(np.concatenate(list(v)))) for w in ids)
    seen = Counter()
    for i, n in texts_with.items():
        if i < len(words):
            seen[words[i]] += n
    network = Network({w: i for i, w in enumerate(sorted(w for w, n in seen.items() if n >= 5))}, seed)
    if not len(windows) or labels.min() == labels.max():
        network.p["base"][:] = -5 if not len(labels) or labels.max() == 0 else 5
        network.p["out"][:] = 0
        return network
    passes = max(2, 5000 // len(texts))
    for i in range(rounds):
        guess = rng.random(len(windows)) if i == 0 else network.logits(network.inputs(words)[0], windows)
        order = np.lexsort((-guess, owners))
        place = np.arange(len(order)) - np.searchsorted(owners[order], owners[order])
        chosen = order[place < np.where(labels[owners[order]] == 1, 1 + (i == 0), 2)]
        for _ in range(passes):
            rng.shuffle(chosen)
            for at in range(0, len(chosen), 64):
                part = chosen[at : at + 64]
                used, small = np.unique(windows[part], return_inverse=True)
                known = used[used < len(words)]
                network.learn([words[w] for w in known], small.reshape(-1, WINDOW), labels[owners[part]], rate * 0.7**i)
    return network


def fit(docs: DataFrame, labels: DataFrame, sample: int = 3000, seed: int = 42) -> Network:
    """A network trained on at most ``sample`` labelled documents, half of them of either label where possible.

    ``docs`` has (doc_id, text), ``labels`` has (doc_id, label) with labels 0
    and 1; others do not count. Rows are drawn by a hash of their id, so
    reruns agree.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id")
    halves = [labels.where(F.col("label") == y).orderBy(draw, "doc_id").limit(sample // 2) for y in (0, 1)]
    chosen = halves[0].union(halves[1]).select("doc_id", "label").distinct()
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(draw, "text").collect()
    return train([r["text"] for r in rows], np.array([r["label"] for r in rows], np.float32), seed=seed)


def toxicity(network: Network, spark, text: Column) -> Column:
    """The score (0 to 1) of a text column; 0 for a null or wordless text."""
    ship_package(spark)
    network.moments = {}
    shared = spark.sparkContext.broadcast(network)  # under 2 MB: the sample bounds its vocabulary

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(text_scores(shared.value, texts.tolist()))

    return score(text)
