"""Packing: whole pieces, gapless places, and no more sequences than plain best fit needs."""

from __future__ import annotations

import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parkflow.llm import packing
from parkflow.llm.encoding import default_tokenizer
from parkflow.llm.packing import best_fit, pack, token_pieces
from tests.llm.rows import ODD, documents, prose


def plain_best_fit(sizes, capacity):
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [r for r in rooms if r >= size]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - size)
    return sorted(rooms)


def check_places(rows, capacity):
    """Every sequence is filled from 0 without a gap and within its capacity."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_best_fit_equals_the_plain_form():
    rng = random.Random(4)
    for capacity in (1, 10, 97):
        sizes = [rng.randint(1, capacity) for _ in range(300)]
        groups = best_fit(np.array(sizes), capacity)
        assert sorted(row for g in groups for row in g) == list(range(300))
        assert sorted(capacity - sum(sizes[r] for r in g) for g in groups) == plain_best_fit(sizes, capacity)


@pytest.mark.parametrize("at_once", [40, 500_000])
def test_few_sequences(spark, monkeypatch, at_once):
    monkeypatch.setattr(packing, "PIECES_AT_ONCE", at_once)
    rng = random.Random(5)
    for lengths in ([rng.randint(1, 100) for _ in range(800)], [60] * 200, [51] * 100 + [49] * 100, [100] * 9, [7], []):
        rows = [(i // 2, n, "clash") for i, n in enumerate(lengths)]
        packed = pack(spark.createDataFrame(rows, "doc_id long, length long, offset string").repartition(5), 100)
        assert packed.columns == ["doc_id", "length", "sequence_id", "offset"]
        found = packed.collect()
        assert sorted((r["doc_id"], r["length"]) for r in found) == sorted((d, n) for d, n, _ in rows)
        needed = len(plain_best_fit(lengths, 100))
        assert needed <= check_places(found, 100) <= needed * 1.03 + 1


def test_unusable_lengths(spark):
    for length in (0, 101, None):
        with pytest.raises(PySparkException):
            pack(spark.createDataFrame([(length,)], "length long"), 100).collect()


def test_pieces_of_texts(spark):
    texts = [t for _, t in ODD] + [prose(40, 3), prose(40, 3), "a<|endoftext|>b"]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = []
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 512)):
            part = np.array(ids[start : start + 512], "<u4")
            want.append((doc_id, piece, start, len(part), crc32(part.tobytes())))
    docs = documents(spark, list(enumerate(texts))).withColumn("piece", F.lit("clash"))
    pieces = token_pieces(docs, 512)
    assert sorted(map(tuple, pieces.collect())) == want
    assert sorted(tuple(r)[:5] for r in pack(pieces, 512).collect()) == want
    assert pack(token_pieces(docs.limit(0))).count() == 0
