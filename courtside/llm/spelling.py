"""Groups words that differ by one letter, so that rare misspellings find their common form.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. That is so exactly if their common prefix and common suffix
together reach the longer word's length minus one. Blocks of words are
compared with each other as padded matrices of code points.

A single edit leaves one half of the longer word as it is. So only words that
share their first or their last half meet, and a pair that shares both is
taken in the first place only. Groups too large for one block are cut into
several, and each two blocks are compared in a task of their own; what a task
returns has one row for each of its words, however many pairs it finds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.session import ship_package, stage

#: A run of letters of the Latin alphabet with the accents of western Europe.
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Words of a block.
BLOCK = 1024


def _count(least: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text in batch.text:
                if text:
                    # Bytes are lower-cased in A-Z only.
                    found.update(LETTERS.findall(text.lower().decode()))
            words = [w for w in found if len(w) >= least]
            if words:
                yield pd.DataFrame({"word": words, "n": [found[w] for w in words]})

    return run


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 5) -> DataFrame:
    """(word, n): how often each run of letters occurs in all texts, A-Z in lower case; a null text has none."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(text).cast("binary").alias("text"))
    return texts.mapInPandas(_count(least_length), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_start(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row of code points in ``a`` with each in ``b``."""
    same = np.ones((len(a), len(b)), bool)
    length = np.zeros(same.shape, np.int32)
    for i in range(a.shape[1]):
        same &= a[:, i, None] == b[None, :, i]
        if not same.any():
            break
        length += same
    return length


def _matrix(words: list[str], width: int) -> np.ndarray:
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def near_words(a: list[str], b: list[str], longest: int, starts: bool) -> np.ndarray:
    """Which words of ``a`` and ``b`` are one edit apart, the longer of the two having ``longest`` letters.

    With ``starts``, only pairs that share the first half of the longer word; without, only the others.
    """
    start = common_start(_matrix(a, longest), _matrix(b, longest))
    end = common_start(_matrix([w[::-1] for w in a], longest), _matrix([w[::-1] for w in b], longest))
    long_a, long_b = np.array([len(w) == longest for w in a]), np.array([len(w) == longest for w in b])
    near = (start + end >= longest - 1) & (start < longest) & (long_a[:, None] | long_b)
    return near & ((start >= longest // 2) == starts)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each word of two blocks that has near ones in the other: their number and the most frequent of them."""
    for batch in batches:
        out = []
        for row in batch.itertuples():
            sides = []
            for words, counts in ((row.a, row.a_n), (row.b, row.b_n)):
                if words is not None:
                    sides.append(sorted(zip(words, counts), key=lambda x: (-x[1], x[0])))
            names = [[w for w, _ in side] for side in sides]
            near = near_words(names[0], names[-1], row.longest, row.starts)
            for side, other, links in ((0, -1, near), (1, 0, near.T))[: len(sides)]:
                number = links.sum(1)
                for i in np.flatnonzero(number):
                    form, n = sides[other][links[i].argmax()]
                    out.append((names[side][i], int(number[i]), -int(n), form))
        if out:
            yield pd.DataFrame(out, columns=["word", "near", "less", "form"])


def near_forms(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """(word, n_near, best) for every word with near ones; best has the most frequent, ties to the first in order.

    ``words`` has each word once, with its frequency n.
    """
    ship_package(words.sparkSession)
    # A word is the longer of a pair, or one letter shorter than that.
    longest = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longest")
    keyed = words.select("word", "n", longest).select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("starts"))
    half = F.floor(F.col("longest") / 2).cast("int")
    part = F.when(F.col("starts"), F.left("word", half)).otherwise(F.right("word", F.col("longest") - half))
    keyed = keyed.withColumn("half", F.xxhash64(part))
    group = ["longest", "starts", "half"]
    sizes = keyed.groupBy(*group).agg(F.ceil(F.count("*") / block).alias("blocks"), F.count("*").alias("size")).where("size > 1")
    dealt = keyed.join(sizes.drop("size"), group).withColumn("block", F.pmod(F.xxhash64("word"), "blocks"))
    tiles = dealt.groupBy(*group, "blocks", "block").agg(F.collect_list(F.struct("word", "n")).alias("rows"))
    tiles = stage(tiles.select(*group, "blocks", "block", F.col("rows.word").alias("a"), F.col("rows.n").alias("a_n")), "word-tiles")

    nothing = [F.lit(None).cast("array<string>").alias("b"), F.lit(None).cast("array<long>").alias("b_n")]
    columns = ["longest", "starts", "a", "a_n", "b", "b_n"]
    within = tiles.select("longest", "starts", "a", "a_n", *nothing)
    later = F.explode(F.sequence(F.col("block") + 1, F.col("blocks") - 1)).alias("other")
    first = tiles.where(F.col("block") + 1 < F.col("blocks")).select("*", later)
    second = tiles.select(*group, F.col("block").alias("other"), F.col("a").alias("b"), F.col("a_n").alias("b_n"))
    across = first.join(second, [*group, "other"]).select(*columns)
    found = within.union(across).mapInPandas(_compare, "word string, near long, less long, form string")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct("less", "form")).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for every row of ``forms`` (word, form): where following the forms ends.

    Each round doubles the steps taken. A form is at least twice as frequent as
    its word, so no chain is longer than the logarithm of the largest count.
    """
    now = stage(forms.select("word", F.coalesce("form", "word").alias("root")), "word-roots")
    while True:
        ahead = now.where("word <> root").select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = F.col("next").isNotNull().alias("moved")
        moved = now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), further)
        moved = stage(moved, "word-roots")
        now = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return now


def spelling_variants(
    docs: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3, ratio: float = 2.0, block: int = BLOCK
) -> DataFrame:
    """Each word with the form it is probably a variant of: (word, form, root, n, n_near, form_n).

    Words are runs of letters with ``least_length`` or more of them that occur
    ``least_count`` times or more in all texts. A word's form is its near word
    of largest count, ties to the first in code-point order, if that is at
    least ``ratio`` times the word's own; otherwise null. ``root`` follows the
    forms to the last. A null or empty text has no words, repeated rows count
    as often as they occur, other columns are ignored, and an empty table has
    no words.
    """
    words = stage(word_counts(docs, text, least_length).where(F.col("n") >= least_count), "words")
    joined = words.join(near_forms(words, block), "word", "left")
    form_n = -F.col("best.less")
    enough: Column = form_n >= F.col("n") * ratio
    judged = joined.select(
        "word",
        F.when(enough, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, form_n).alias("form_n"),
    )
    judged = stage(judged, "word-forms")
    return judged.join(last_forms(judged), "word").select("word", "form", "root", "n", "n_near", "form_n")
