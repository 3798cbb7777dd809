import zlib
from collections import defaultdict

import numpy as np
import pytest
from samples import documents, frame

from courtside.llm.packing import pack_sequences, plan_sequences
from courtside.llm.token_counts import token_counts


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return pytest.importorskip("tokenizers").Tokenizer.from_file(vocabulary)


def test_counts_equal_the_tokenizer_library(spark, vocabulary, tokenizer):
    odd = ["a\x1cb \x1f", "ΑΣ İx", "é é ﬁ ² ½", "漢字 1234c,,;;!!", "I'LL we've '", "<|ENDOFTEXT|>"]
    rows = documents() + [(1000 + i, t, "s0") for i, t in enumerate(odd)]
    counted = token_counts(frame(spark, rows), vocabulary).collect()
    assert len(counted) == len(rows)
    for r in counted:
        assert r["n_tokens"] == len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids), r["text"][:80]
        assert r["Size"] == "other"


def test_packing_places_every_token_once(spark, vocabulary, tokenizer):
    rows, capacity = documents(), 256
    packed = pack_sequences(frame(spark, rows), vocabulary, capacity).collect()
    expected = []
    for key, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start : start + capacity]
            expected.append((key, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    order = lambda rows: sorted(rows, key=str)
    assert order(tuple(r)[:5] for r in packed) == order(expected)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    total = sum(r["length"] for r in packed)
    assert len(sequences) <= 1.03 * total / capacity + 1


def test_packing_of_an_empty_table(spark, vocabulary):
    assert pack_sequences(frame(spark, []), vocabulary).collect() == []


@pytest.mark.parametrize("low, high, most", [(1, 2049, 1.03), (400, 800, 1.08), (1025, 1400, 2.0), (2048, 2049, 1.0)])
def test_plans_come_near_the_least_number_of_sequences(low, high, most):
    lengths = np.random.default_rng(low).integers(low, high, 4000)
    counts = dict(zip(*map(np.ndarray.tolist, np.unique(lengths, return_counts=True))))
    rows = plan_sequences(counts, 2048)
    filled = defaultdict(int)
    for length, first, until, sequence, offset in sorted(rows, key=lambda r: r[4]):
        for s in range(sequence, sequence + until - first):
            assert filled[s] == offset
            filled[s] += length
    assert max(filled.values()) <= 2048
    assert sum(filled.values()) == lengths.sum()
    assert len(filled) <= most * -(-lengths.sum() // 2048) + 1
