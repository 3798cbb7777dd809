"""Packing token sequences into as few fixed-length training sequences as possible.

The work is split by what grows. Tokenising, cutting and numbering pieces
run in Spark. The packing itself is a question of how many pieces of each
length there are: at most ``capacity`` counts, whatever the corpus, so the
driver solves it on that histogram with a linear grouping scheme:

1. Pieces over a given share of the capacity are large. Sorted by length they
   are cut into groups of equal cardinality, and every length is rounded up
   to its group's longest.
2. For these few sizes the best mix of configurations (sets of sizes that
   fit one sequence) is found by linear programming with column generation.
3. Actual lengths take the places of the rounded ones, which leaves room.
4. The small pieces, longest first, go where they fit best.

Which share serves best depends on how many small pieces there are to fill
the gaps, so a half, a third, a quarter and an eighth are tried and the plan
with the fewest sequences is used.

The result is a plan of runs: "pieces number a to b of length L go to
sequences s onwards at offset o". Joining pieces to the plan by length and
number places each of them; the plan's size follows the capacity, not the
corpus.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.token_counts import SharedTable, WordTable, byte_letters
from courtside.session import ship_package, stage

#: Parts into which each length's pieces are split for numbering, so that no length meets in one task.
SALTS = 64


class TokenIds(WordTable):
    """Token identifiers, as little-endian 32-bit numbers."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__(definition)
        self.model = Tokenizer.from_str(definition).model
        self.letters = {b: letter for letter, b in byte_letters().items()}

    def word(self, word: str) -> bytes:
        tokens = self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def special(self, text: str) -> bytes:
        return struct.pack("<I", self.specials[text])

    total = staticmethod(b"".join)


def token_pieces(df: DataFrame, vocabulary: str, capacity: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token sequence of every document, closed by identifier 0 and cut at ``capacity``.

    Returns (doc_id, piece, start, length, ids_crc32). White space never
    takes part in a merge of this vocabulary, so words are encoded once and
    remembered.
    """
    table = SharedTable(df.sparkSession, TokenIds, vocabulary)
    step = 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = table.get()
        for batch in batches:
            rows = []
            for key, value in zip(batch.doc_id, batch.text):
                encoded = ids.of(value or "") + b"\0\0\0\0"
                for piece, at in enumerate(range(0, len(encoded), step)):
                    part = encoded[at : at + step]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    rows = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how often to use each, rounded down, for the least number of sequences.

    The linear program "cover the demand with as few configurations as can
    be" is solved by the simplex method; a knapsack over the dual prices
    names the next configuration to enter until none helps.
    """
    m = len(sizes)
    basis = np.diag((capacity // sizes).astype(float))
    for _ in range(40 * m):
        inverse = np.linalg.inv(basis)
        price = inverse.sum(axis=0)
        best = np.zeros(capacity + 1)
        taken = np.zeros((m, capacity + 1), np.int16)
        for i, size in enumerate(sizes):
            if price[i] <= 1e-12:
                continue
            grown, count = best.copy(), taken[i]
            for k in range(1, capacity // size + 1):
                value = best[: capacity + 1 - k * size] + k * price[i]
                better = value > grown[k * size :] + 1e-12
                grown[k * size :][better] = value[better]
                count[k * size :][better] = k
            best = grown
        if best[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(m), capacity
        for i in range(m - 1, -1, -1):
            column[i] = taken[i, room]
            room -= int(column[i]) * sizes[i]
        entering, level = inverse @ column, inverse @ demand
        ratio = np.where(entering > 1e-9, level / np.maximum(entering, 1e-9), np.inf)
        basis[:, int(np.argmin(ratio))] = column
    used = np.floor(np.linalg.solve(basis, demand) + 1e-6).astype(int)
    return [(basis[:, i].astype(int), int(n)) for i, n in enumerate(used) if n > 0]


class _Plan:
    """Runs of equally filled sequences, and the placements that filled them."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = dict(counts)
        self.number = dict.fromkeys(counts, 0)  # the next piece of each length
        self.open: dict[int, list[tuple[int, int]]] = {}  # room left: (first sequence, sequences)
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.capacity, self.sequences = capacity, 0

    def put(self, length: int, first: int, n: int, room: int) -> None:
        """One piece of ``length`` into each of ``n`` sequences from ``first`` on."""
        at = self.number[length]
        self.rows.append((length, at, at + n, first, self.capacity - room))
        self.number[length] += n
        self.left[length] -= n

    def keep(self, first: int, n: int, room: int) -> None:
        if n and room:
            self.open.setdefault(room, []).append((first, n))

    def fill(self, places: list[list[int]], n: int) -> None:
        """``n`` new sequences, each with one piece in each place; a place lists the lengths it takes."""
        runs = [(self.sequences, n, self.capacity)]
        self.sequences += n
        for group in places:
            after = []
            for start, count, room in runs:
                while count:
                    length = next((x for x in group if self.left[x] and x <= room), None)
                    if length is None:
                        after.append((start, count, room))
                        break
                    k = min(count, self.left[length])
                    self.put(length, start, k, room)
                    after.append((start, k, room - length))
                    start, count = start + k, count - k
            runs = after
        for run in runs:
            self.keep(*run)

    def best_fit(self, length: int) -> None:
        """All remaining pieces of ``length``, each into the fullest sequence that still takes it."""
        while self.left[length]:
            room = min((r for r in self.open if r >= length), default=None)
            if room is None:
                k = self.capacity // length
                n = -(-self.left[length] // k)
                self.keep(self.sequences, n, self.capacity)
                self.sequences += n
                continue
            first, count = self.open[room].pop()
            if not self.open[room]:
                del self.open[room]
            n = min(count, self.left[length])
            self.put(length, first, n, room)
            self.keep(first, n, room - length)
            self.keep(first + n, count - n, room)


def _plan(counts: dict[int, int], capacity: int, groups: int, parts: int) -> _Plan:
    """A plan in which pieces over ``capacity`` / ``parts`` are large."""
    plan = _Plan(counts, capacity)
    large = sorted((x for x in counts if capacity // parts < x < capacity), reverse=True)
    if large:
        each = max(1, -(-sum(counts[x] for x in large) // groups))
        members: list[list[int]] = []
        size, full = [], each
        for x in large:  # a length stays whole; a group closes once it has its share
            if full >= each:
                members.append([])
                size.append(x)
                full = 0
            members[-1].append(x)
            full += counts[x]
        demand = np.array([sum(counts[x] for x in g) for g in members], float)
        for column, n in _configurations(np.array(size), demand, capacity):
            plan.fill([g for g, k in zip(members, column) for _ in range(k)], n)
    for x in sorted(counts, reverse=True):
        plan.best_fit(x)
    return plan


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 64) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go, given how many there are of each length.

    Returns runs (length, from, to, first_sequence, offset): of the pieces of
    that length, numbers ``from`` to ``to`` - 1 go one each to the sequences
    from ``first_sequence`` on, at ``offset``.
    """
    plans = (_plan(counts, capacity, groups, parts) for parts in (2, 3, 4, 8))
    return min(plans, key=lambda p: p.sequences).rows


def _numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` with a gapless number within each length, counted in salted parts."""
    order = ["doc_id", "piece", "start", "ids_crc32"]
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64(*order), F.lit(SALTS)).cast("int"))
    part = Window.partitionBy("length", "salt")
    counts = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # One row per length and salt: at most capacity x SALTS, whatever the corpus.
    return (
        salted.withColumn("number", F.row_number().over(part.orderBy(*order)) - 1)
        .join(F.broadcast(starts), ["length", "salt"])
        .withColumn("number", F.col("number") + F.col("before"))
        .drop("salt", "before")
    )


def pack_sequences(
    df: DataFrame, vocabulary: str, capacity: int = 2048, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's tokens placed in training sequences of at most ``capacity`` tokens.

    A document is its token identifiers (``vocabulary``: path of a
    ``tokenizers`` JSON file) and a closing 0; only documents longer than
    ``capacity`` are cut. Returns one row per piece: doc_id, piece, start,
    length, ids_crc32, sequence_id, offset.

    A null or empty text is the closing 0 alone. Repeated rows are packed as
    often as they occur, a null id stays null, other columns are ignored, and
    an empty table gives no rows.
    """
    spark = df.sparkSession
    ship_package(spark)
    pieces = stage(token_pieces(df, vocabulary, capacity, doc_id, text), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    rows = plan_sequences(counts, capacity)
    schema = "length long, first long, until long, first_sequence long, offset long"
    plan = spark.createDataFrame(pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]), schema)
    at = (F.col("number") >= F.col("first")) & (F.col("number") < F.col("until"))
    placed = _numbered(pieces).join(F.broadcast(plan), "length").where(at)
    return placed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("first_sequence") + F.col("number") - F.col("first")).alias("sequence_id"),
        "offset",
    )
