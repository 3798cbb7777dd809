"""Token counts of whole texts by heap-and-linked-list byte-pair merging.

A vocabulary file of the ``tokenizers`` library (lower-casing byte-level BPE
with word ends) gives the merge ranks. A word starts as its UTF-8 bytes; the
adjacent pair of lowest rank is popped from a heap and merged in a doubly
linked list until no pair has a rank. Every merge removes one symbol, so a
word's count is its bytes minus its merges and no identifier is ever built.

Words repeat far more often than they are new, so each Python worker keeps
the counts of recent chunks in a table of bounded size.
"""

from __future__ import annotations

import heapq
import json
import string
import unicodedata
import zlib

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.words import chunks
from courtside.session import ship_package

#: Chunks whose counts a worker remembers, and the longest chunk it remembers.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 64


def merges(symbols: list[int], pairs: dict[int, int]) -> int:
    """Merges that byte-pair encoding makes in ``symbols``.

    ``pairs`` maps an adjacent pair, packed as ``left << 20 | right``, to its
    rank and the symbol it becomes, packed as ``rank << 20 | symbol``.
    """
    n = len(symbols)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = []
    for i in range(n - 1):
        found = pairs.get(symbols[i] << 20 | symbols[i + 1])
        if found is not None:
            heap.append((found, i))
    heapq.heapify(heap)
    done = 0
    while heap:
        found, i = heapq.heappop(heap)
        j = after[i]
        if j >= n or symbols[i] < 0 or pairs.get(symbols[i] << 20 | symbols[j]) != found:
            continue  # one of the two has merged with another neighbour since
        done += 1
        symbols[i] = left = found & 0xFFFFF
        symbols[j] = -1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            found = pairs.get(left << 20 | symbols[k])
            if found is not None:
                heapq.heappush(heap, (found, i))
        h = before[i]
        if h >= 0:
            found = pairs.get(symbols[h] << 20 | left)
            if found is not None:
                heapq.heappush(heap, (found, h))
    return done


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class WordTable(dict):
    """Maps a chunk of text without white space to what its words come to.

    Splits a chunk as the vocabulary's own rules do: special strings, then
    normalised words, digits and runs of punctuation. ``word`` and
    ``special`` value one of them, ``total`` joins the values.
    """

    def __init__(self, definition: str):
        self.spec = json.loads(definition)
        split = next(p for p in self.spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"])
        self.specials = {t["content"]: t["id"] for t in self.spec["added_tokens"]}
        self.apart = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")" if self.specials else r"(?!)")
        self.words: dict = {}

    def _known(self, word: str):
        value = self.words.get(word)
        if value is None:
            value = self.word(word)
            if len(word) <= REMEMBERED_LENGTH:
                if len(self.words) >= REMEMBERED:
                    self.words.clear()
                self.words[word] = value
        return value

    def _plain(self, text: str) -> list:
        if not text.isascii():
            # Letter by letter: a capital sigma at a word's end gives the same small letter as elsewhere.
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        text = text.lower()
        word = text.rstrip(string.punctuation)
        if word.isalpha():  # the usual chunk: letters, then at most one run of punctuation
            return [self._known(word), self._known(text[len(word) :])] if len(word) < len(text) else [self._known(word)]
        return [self._known(w) for w in self.split.findall(text)]

    def __missing__(self, chunk: str):
        values = []
        for part in self.apart.split(chunk):
            values += [self.special(part)] if part in self.specials else self._plain(part)
        value = self.total(values)
        if len(chunk) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = value
        return value

    def of(self, text: str):
        return self.total(map(self.__getitem__, chunks(text)))


class TokenCounter(WordTable):
    """Numbers of tokens."""

    def __init__(self, definition: str):
        super().__init__(definition)
        model = self.spec["model"]
        end = model["end_of_word_suffix"]
        # Symbols 0 to 255 are bytes, 256 to 511 the same bytes at a word's end.
        symbols = byte_letters()
        symbols |= {letter + end: 256 + b for letter, b in symbols.items()}
        self.pairs = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            became = symbols.setdefault(a + b, len(symbols))
            self.pairs[symbols[a] << 20 | symbols[b]] = rank << 20 | became

    def word(self, word: str) -> int:
        symbols = list(word.encode())
        symbols[-1] += 256
        return len(symbols) - merges(symbols, self.pairs)

    def special(self, _: str) -> int:
        return 1

    total = staticmethod(sum)


class SharedTable:
    """A vocabulary file, read on the driver and broadcast; each Python worker makes one table of it."""

    made: dict = {}

    def __init__(self, spark: SparkSession, kind: type, path: str):
        with open(path, encoding="utf-8") as f:
            text = f.read()
        self.kind, self.text, self.key = kind, spark.sparkContext.broadcast(text), (kind.__name__, zlib.crc32(text.encode()))

    def get(self) -> WordTable:
        made = SharedTable.made
        if self.key not in made:
            made.clear()
            made[self.key] = self.kind(self.text.value)
        return made[self.key]


def token_counts(df: DataFrame, vocabulary: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens of column ``text`` as ``into`` (long).

    ``vocabulary`` is the path of a ``tokenizers`` JSON file, read on the
    driver (a few MB) and broadcast. Special strings inside a text count as
    one token each; nothing is added at either end and nothing is cut. A null
    text counts as empty: 0 tokens. An existing column ``into`` is replaced;
    repeated rows and all other columns are kept as they are.
    """
    ship_package(df.sparkSession)
    table = SharedTable(df.sparkSession, TokenCounter, vocabulary)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = table.get()
        return texts.map(lambda t: counter.of(t) if t else 0).astype("int64")

    return df.withColumn(into, count(F.col(text)))
