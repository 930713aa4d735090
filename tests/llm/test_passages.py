"""Repeated passages against a plain search over the same chunks, with repeated rows and shared ids."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from parkflow.llm.passages import cut_positions, repeated_passages, without_passages
from tests.llm.rows import ODD, documents, prose


def plain_passages(rows, least_bytes=100):
    """``{(doc_id, text): [(start, size, first_doc)]}`` found by looking up every chunk in turn."""
    texts = {(i, t) for i, t in rows if t}
    where = {}
    for i, text in texts:
        data = text.encode()
        at = cut_positions(data).tolist()
        for a, b in zip(at, at[1:]):
            where.setdefault(data[a:b], []).append((i, a, text))
    found = {}
    for chunk, places in where.items():
        first = min(places)
        for i, a, text in places:
            if (i, a) > first[:2]:
                found.setdefault((i, text), []).append((a, a + len(chunk), first[0]))
    out = {}
    for key, spans in found.items():
        joined = []
        for start, end, first in sorted(spans):
            if joined and joined[-1][1] == start:
                joined[-1][1] = end
            else:
                joined.append([start, end, first])
        if kept := [(a, b - a, f) for a, b, f in joined if b - a >= least_bytes]:
            out[key] = kept
    return out


def test_passages_equal_plain_search(spark):
    rng, shared, rows = random.Random(3), [prose(70, 900 + i) for i in range(4)], []
    for i in range(60):
        parts = [prose(rng.randint(5, 90), i), *rng.sample(shared, rng.randint(0, 2)), prose(rng.randint(5, 40), 200 + i)]
        rows.append((i, " ".join(parts)))
    rows += ODD + rows[10:20] + [rows[3]] * 5
    found = {}
    for r in repeated_passages(documents(spark, rows)).collect():
        found.setdefault(r["doc_id"], []).append((r["start"], r["size"], r["first_doc"]))
    want = {i: spans for (i, _), spans in plain_passages(rows).items()}
    assert len(want) > 20 and {i: sorted(spans) for i, spans in found.items()} == want


def test_cuts_reach_the_right_text(spark):
    """Two texts share an id, one row is stored twice, and the caller's columns have the names used inside."""
    passage = prose(80, 1)
    repeat, other = f"{prose(30, 2)} {passage} {prose(30, 3)}", prose(120, 4)
    rows = [(1, f"{passage} {prose(20, 5)}"), (2, repeat), (2, repeat), (2, other), (3, None)]
    docs = documents(spark, rows).withColumns({"spans": F.lit("s"), "version": F.lit("v"), "others": F.col("doc_id") * 2})
    found = repeated_passages(docs)
    spans = {(r["doc_id"], r["start"], r["size"], r["first_doc"]) for r in found.collect()}
    assert found.count() == len(spans) == 1
    [(_, start, size, first)] = spans
    assert first == 1 and repeat.encode()[start : start + size].decode() in passage and size > 0.8 * len(passage.encode())
    left = without_passages(docs, found)
    assert left.columns == docs.columns
    shorter = (repeat.encode()[:start] + repeat.encode()[start + size :]).decode()
    assert sorted((r["doc_id"], r["text"] or "", r["others"], r["spans"], r["version"]) for r in left.collect()) == sorted(
        (i, t or "", 2 * i, "s", "v") for i, t in [rows[0], (2, shorter), (2, shorter), (2, other), (3, None)]
    )
