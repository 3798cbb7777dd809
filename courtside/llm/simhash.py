"""Near-duplicate documents by SimHash fingerprints, compared exactly.

A fingerprint has 64 bits; bit i is set if it is set in over half of the
hashes of the document's word shingles. Distinct fingerprints are sorted by
their number of set bits and packed into tiles. Fingerprints within a radius
differ in their counts by no more than that, so only tiles whose counts come
that near are compared, all against all, by exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.graph import connected_components
from courtside.llm.tiles import Forest, tile_pairs, with_data
from courtside.session import ship_package, stage

#: Fingerprints in a tile, and rows of a tile that are compared at once.
TILE, ROWS = 16_384, 32


def fingerprint_of(text: bytes, words: int, seed: int) -> int:
    """The fingerprint of a UTF-8 text, as a signed 64-bit number."""
    found = text.lower().split()  # of bytes: A-Z, and ASCII white space
    if not found:
        return 0
    n = max(1, len(found) - words + 1)
    shingles = map(b" ".join, zip(*(found[i : i + n] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, seed) for s in shingles), np.uint64, n)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > n
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, words: int = 3, seed: int = 42) -> Column:
    """The SimHash fingerprint of a text column (long); 0 for a text without words or null."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint_of(t or b"", words, seed)).astype("int64")

    return of(F.coalesce(text, F.lit("")).cast("binary"))


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tiles of sorted fingerprints: (low, high, data) with the range of their bit counts."""
    held = np.empty(0, np.int64)

    def tile(part: np.ndarray) -> pd.DataFrame:
        counts = np.bitwise_count(part.view(np.uint64))
        return pd.DataFrame({"low": [int(counts.min())], "high": [int(counts.max())], "data": [part.tobytes()]})

    for batch in batches:
        held = np.concatenate([held, batch.fingerprint.to_numpy(np.int64)])
        while len(held) >= TILE:
            yield tile(held[:TILE])
            held = held[TILE:]
    if len(held):
        yield tile(held)


def near_fingerprints(a: bytes, b: bytes, radius: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of two tiles as all their near pairs would."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    forest = Forest(len(x) + len(y))
    for start in range(0, len(x), ROWS):
        near = np.bitwise_count(x[start : start + ROWS, None] ^ y) <= radius
        for i in np.flatnonzero(near.any(axis=1)):
            forest.link(start + int(i), np.flatnonzero(near[i]) + len(x))
    values = np.concatenate([x, y]).view(np.int64)
    items, least = forest.edges()
    return [(int(u), int(v)) for u, v in zip(values[items], values[least]) if u != v]


def near_duplicate_groups(
    df: DataFrame, words: int = 3, radius: int = 3, seed: int = 42, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row: its group of near-duplicates.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; component_id is the smallest id reachable over links, so a group's
    first document has its own. fingerprint is 16 hex digits. Shingles have
    ``words`` words, A-Z in lower case. A text with fewer words is one
    shingle; texts without words, null ones included, have fingerprint zero
    and are linked like any other. Rows without an id take part and get the
    component of the others, null if none has an id. Repeated rows give
    repeated rows. Other columns are ignored.
    """
    ship_package(df.sparkSession)
    of = fingerprints(F.col(text), words, seed)
    marks = stage(df.select(F.col(doc_id).alias("doc_id"), of.alias("fingerprint")), "fingerprints")
    firsts = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    order = [F.bit_count("fingerprint"), F.col("fingerprint")]
    packed = firsts.select("fingerprint").repartitionByRange(*order).sortWithinPartitions(*order)
    tiles = packed.mapInPandas(_pack, "low int, high int, data binary")
    tiles = stage(tiles.withColumns({"tile": F.monotonically_increasing_id(), "part": F.lit(0)}), "tiles")
    compare = F.udf(lambda a, b: near_fingerprints(a, b, radius), "array<struct<a: long, b: long>>", useArrow=False)
    pairs = with_data(tile_pairs(tiles, radius), tiles)
    links = pairs.select(F.explode(compare("left", "right")).alias("link")).select("link.a", "link.b")
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    joined = firsts.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    found = joined.select("fingerprint", "component").join(named, "component").drop("component")
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return marks.join(found, "fingerprint").select("doc_id", hexed, "component_id")
