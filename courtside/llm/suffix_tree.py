"""Log-probabilities of texts under a probabilistic suffix tree over words.

A text is a sequence of words and one end. The tree predicts each of them from
the longest suffix of what came before that is one of its states. The empty
context is always a state: single words by their counts, one added, with one
share for all words never seen. Contexts grow by one word at a time. One becomes
a state only if the context without its first word is a state already, and if a
word that follows it repeatedly does so more often than that shorter state
expects, by more than chance explains; the measure is the gain in
log-likelihood. A state keeps the counts of all its followers, slightly
discounted, and spreads the mass taken off them as the shorter state has it, so
every distribution adds up to one. The discounts follow from how many sequences
of a length occur once and how many twice.

Documents are laid out in blocks: the block's distinct words, and its texts as
numbers of them. Words and sequences are counted by 64-bit hashes. Every block
sends its own counts, sorted by hash and cut into parts of the range of hashes;
each part is summed over all blocks, and the sums go back in the order in which
the counts came. So no part of the model passes through the driver or is
broadcast, a frequent word is no more work than a rare one, and scores do not
depend on how documents are dealt into blocks. Each round of this settles the
contexts of one length and counts the sequences for the next, which only
repeated contexts need: the longer they are, the fewer are left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.session import ship_package, stage

#: Words of a block, and blocks for each part of the range of hashes.
BLOCK, SHARE = 1_000_000, 4
#: The end of a text, counted as a word and the first of every block; no word holds a line break.
END = b"\n"
#: Counts on their way to a part, and sums on their way back. Level 0 has single words, level k words after a
#: context of k words, and level -k those contexts with their number of followers and of diverging ones.
SENT = "level int, part int, block long, hashes binary, counts binary"
SUMMED = "level int, part int, block long, sums binary, total double, known long, once long, twice long"


def pack(values: np.ndarray) -> bytes:
    """Numbers, compressed byte by byte of equal rank."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], size, codec="zstd", asbytes=True) if size else b"", np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def previous(tokens: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
    """The token before each one; texts of the given ``lengths`` lie end to end, and one begins after an end."""
    before = np.roll(tokens, 1)
    before[np.cumsum(lengths) - lengths] = end
    return before


def _lay_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks, one in a row."""
    partition, block = TaskContext.get().partitionId(), 0
    number, docs, held = {END: 0}, [], 0

    def close() -> pd.DataFrame:
        ids, held_out, texts = zip(*docs)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, number), np.uint64, len(number))
        row = {
            "block": partition << 32 | block,
            "words": hashes.tobytes(),
            "tokens": pack(np.concatenate(texts)),
            "lengths": pack(np.array([len(t) for t in texts], np.int64)),
            "held_out": pack(np.array(held_out, np.int8)),
            "doc_ids": pack(np.array([0 if pd.isna(i) else i for i in ids], np.int64)),
            "no_id": pack(np.array([pd.isna(i) for i in ids], np.int8)),
        }
        return pd.DataFrame([row])

    for batch in batches:
        for key, text, held_out in zip(batch.doc_id, batch.text, batch.held_out):
            words = (text or b"").lower().split()
            words.append(END)
            docs.append((key, held_out, np.array([number.setdefault(w, len(number)) for w in words], np.int32)))
            held += len(words)
            if held >= BLOCK:
                yield close()
                number, docs, held, block = {END: 0}, [], 0, block + 1
    if docs:
        yield close()


@dataclass(frozen=True)
class Model:
    """What a block needs to know of the whole corpus, and how contexts are chosen."""

    longest: int
    penalty: float
    parts: int
    tokens: int = 0
    distinct: int = 0
    #: The discount of each length of context counted so far.
    discounts: tuple[float, ...] = ()


def divergence(pair: np.ndarray, context: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Gain in log-likelihood, in nats, of a follower's own share after a context over the ``expected`` one."""
    rest = context - pair
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(pair > 0, pair * np.log(pair / context / expected), 0)
        return gain + np.where(rest > 0, rest * np.log(rest / context / (1 - expected)), 0)


class Block:
    """The texts of a block, and the sums over all blocks that it has received."""

    def __init__(self, row, sums: pd.DataFrame):
        self.id, self.sums = row.block, sums
        self.levels = set(sums.level)
        self.words = np.frombuffer(row.words, np.uint64)
        self.lengths = unpack(row.lengths, np.int64)
        self.tokens = unpack(row.tokens, np.int32)
        self.learned = np.repeat(unpack(row.held_out, np.int8) == 0, self.lengths)

    def send(self, level: int, parts: int, hashes: np.ndarray, *counts: np.ndarray) -> pd.DataFrame:
        """``counts`` of ``hashes``, cut into parts of the range of hashes."""
        order = np.argsort(hashes)
        hashes, counts = hashes[order], np.array(counts, float)[:, order]
        edges = np.searchsorted(hashes, np.array([(i << 64) // parts for i in range(parts)], np.uint64))
        rows = []
        for part, (start, end) in enumerate(zip(edges, [*edges[1:], len(hashes)])):
            if end > start:
                steps = np.diff(hashes[start:end], prepend=np.uint64(0))
                rows.append((level, part, self.id, pack(steps), pack(counts[:, start:end].ravel())))
        return pd.DataFrame(rows, columns=["level", "part", "block", "hashes", "counts"])

    def receive(self, level: int, hashes: np.ndarray, width: int = 1) -> np.ndarray:
        """The sums over all blocks that belong to ``hashes``, in ``width`` rows."""
        own = self.sums[self.sums.level == level].sort_values("part")
        out = np.empty((width, len(hashes)))
        if len(hashes):
            out[:, np.argsort(hashes)] = np.concatenate([unpack(s, np.float64).reshape(width, -1) for s in own.sums], axis=1)
        return out

    def walk(self, model: Model) -> tuple[np.ndarray, np.ndarray, list[pd.DataFrame]]:
        """Each token's count and probability by the longest context settled so far, and the counts to send next."""
        tokens, distinct = self.tokens, len(self.words)
        sent = []
        if 0 in self.levels:
            count = self.receive(0, self.words)[0]
        else:
            count = np.full(distinct, 2.0)
            sent.append(self.send(0, model.parts, self.words, np.bincount(tokens[self.learned], minlength=distinct)))
        n = count[tokens]
        p = (n + 1) / (model.tokens + model.distinct + 1)
        ends, hashes = tokens, self.words  # the sequence that ends at each token, and each sequence's hash
        inside = settled = np.ones(len(tokens), bool)  # tokens after a state of the length before, and of the one before that
        for k in range(1, model.longest + 1):
            before = previous(ends, self.lengths, 0 if k == 1 else -1)
            at = np.flatnonzero(settled & (before >= 0) & (count[before] > 1)) if k > 1 else np.arange(len(tokens))
            keys, which = np.unique(before[at] * np.int64(distinct) + tokens[at], return_inverse=True)
            context, follower = np.divmod(keys, distinct)
            mixed = hashes[context] * np.uint64(0x9E3779B97F4A7C15) + self.words[follower] * np.uint64(0xC2B2AE3D27D4EB4F)
            longer = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            if k not in self.levels:
                sent.append(self.send(k, model.parts, longer, np.bincount(which, self.learned[at], len(keys))))
                break
            found, size = self.receive(k, longer)[0], count[context]
            mine, found = found < 0, np.abs(found)
            open_ = np.zeros(len(keys), bool)  # sequences whose context may be a state
            open_[which[inside[at]]] = True
            open_ &= size > 1
            asked = np.unique(context[open_])
            settled = inside
            if -k in self.levels:
                followers, diverging = np.zeros((2, len(count)))
                followers[asked], diverging[asked] = self.receive(-k, hashes[asked], 2)
                state = (open_ & (diverging[context] > 0))[which]
                there, seq = at[state], which[state]
                rest = model.discounts[k - 1] * followers[context[seq]]
                p[there] = (np.maximum(found[seq] - model.discounts[k - 1], 0) + rest * p[there]) / size[seq]
                inside = np.zeros(len(tokens), bool)
                inside[there] = True
            else:
                expected = np.ones(len(keys))
                expected[which] = p[at]
                more = open_ & (found > 1) & (found > expected * size)
                more[more] = divergence(found[more], size[more], expected[more]) > model.penalty
                counted = [np.bincount(context[mine & kind], minlength=len(count))[asked] for kind in (open_, more)]
                sent.append(self.send(-k, model.parts, hashes[asked], *counted))
            ends = np.full(len(tokens), -1, np.int64)
            ends[at] = which
            count, hashes = found, longer
        return n, p, sent


def _sum_part(sent: pd.DataFrame) -> pd.DataFrame:
    """Counts of one part summed over all blocks, for each block in its own order; the first row also describes the part.

    Of the blocks that hold a sequence, one gets its sum as a negative number:
    the one that counts it among the followers of its context.
    """
    hashes = [np.cumsum(unpack(h, np.uint64), dtype=np.uint64) for h in sent.hashes]
    distinct, first, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    counts = np.concatenate([unpack(c, np.float64).reshape(-1, len(h)) for c, h in zip(sent.counts, hashes)], axis=1)
    sums = np.array([np.bincount(place, c, len(distinct)) for c in counts])
    each = sums[:, place]
    if sent.level.iloc[0] > 0:
        each[:, first] *= -1
    back = np.split(each, np.cumsum([len(h) for h in hashes])[:-1], axis=1)
    out = sent[["level", "part", "block"]].assign(sums=[pack(s.ravel()) for s in back], total=0.0, known=0, once=0, twice=0)
    about = [sums[0].sum(), (sums[0] > 0).sum(), (sums[0] == 1).sum(), (sums[0] == 2).sum()]
    for name, value in zip(["total", "known", "once", "twice"], about):
        out[name] = [value] + [0] * (len(out) - 1)
    return out


def _asker(model: Model):
    def ask(blocks: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        """The counts that a block sends in the next round."""
        return pd.concat(Block(next(blocks.itertuples()), sums).walk(model)[2])

    return ask


def _scorer(model: Model):
    def score(blocks: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        """Scores of a block's texts from what the corpus knows of its words and sequences."""
        row = next(blocks.itertuples())
        block = Block(row, sums)
        n, p, _ = block.walk(model)
        starts = np.cumsum(block.lengths) - block.lengths
        out = {
            "doc_id": pd.array(unpack(row.doc_ids, np.int64), "Int64"),
            "held_out": unpack(row.held_out, np.int8) == 1,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat((n > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10((n + 1) / (model.tokens + model.distinct + 1)), starts),
            "score": np.add.reduceat(np.log10(p), starts),
        }
        out["doc_id"][unpack(row.no_id, np.int8) == 1] = pd.NA
        return pd.DataFrame(out)

    return score


def _known(model: Model, sums: DataFrame) -> Model:
    """``model`` with the totals of all levels summed so far."""
    totals = sums.groupBy("level").agg(*(F.sum(c).alias(c) for c in ("total", "known", "once", "twice"))).collect()
    about = {r["level"]: r for r in totals}
    if not about:
        return model
    pairs = [about[k] for k in range(1, max(about) + 1)]
    discounts = tuple((r["once"] + 1) / (r["once"] + 2 * r["twice"] + 2) for r in pairs)
    return replace(model, tokens=int(about[0]["total"]), distinct=about[0]["known"], discounts=discounts)


def text_log_probabilities(
    df: DataFrame, held_out: Column, longest: int = 2, penalty: float = 12.0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Scores every row's text by a suffix tree learned from the rows where ``held_out`` is false.

    Words are separated by ASCII white space, A-Z in lower case; every text
    has one more token, its end. Returns doc_id, held_out, n_tokens, n_known
    (tokens that the training rows hold), train_tokens, base_score (log10
    probability by the empty context alone) and score (log10 probability by
    the tree). ``penalty`` is the gain, in nats, by which a follower makes its
    context a state, and ``longest`` the words that a context may have; each
    of them costs one more pass over the blocks.

    A null text is empty, a null ``held_out`` is false, repeated rows count
    and are scored as often as they occur, and other columns are ignored.
    """
    ship_package(df.sparkSession)
    rows = df.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(text).cast("binary").alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    schema = "block long, words binary, tokens binary, lengths binary, held_out binary, doc_ids binary, no_id binary"
    blocks = stage(rows.mapInPandas(_lay_out, schema), "word-blocks")
    model = Model(longest, penalty, parts=math.ceil(blocks.count() / SHARE) or 1)
    grouped = blocks.groupBy("block")
    sums = df.sparkSession.createDataFrame([], SUMMED)
    for _ in range(longest + 1):
        asked = grouped.cogroup(sums.groupBy("block")).applyInPandas(_asker(model), SENT)
        sums = sums.union(stage(asked.groupBy("level", "part").applyInPandas(_sum_part, SUMMED), "sequence-counts"))
        model = _known(model, sums)
    result = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    scored = grouped.cogroup(sums.groupBy("block")).applyInPandas(_scorer(model), result)
    tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", tokens, "base_score", "score")
