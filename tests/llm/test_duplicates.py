"""Near-duplicates, repeated passages, benchmark items and neighbours against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from parkflow.llm import corpus, duplicates
from parkflow.llm.decontamination import contaminated, without_benchmark
from parkflow.llm.neighbours import nearest_vectors
from parkflow.llm.passages import repeated_passages, without_passages
from tests.llm.rows import ODD, documents, prose


def brute_components(rows, words_each, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + words_each]) for j in range(max(1, len(words) - words_each + 1))} if words else set()
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("block", [2048, 12])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(duplicates, "BLOCK_DOCUMENTS", block)
    rng, base, rows = random.Random(4), prose(120, 1).split(), []
    for i in range(70):
        words = list(base)
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    rows += [(100, rows[3][1].upper()), (101, "two words"), (102, "Two  words"), (103, prose(50, 8)), *ODD, (907, " ")]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in duplicates.near_duplicates(documents(spark, rows), 4).collect()}
    assert got == brute_components(rows, 4, 80)


@pytest.mark.parametrize("sent", [0, 100])
def test_removal_by_either_join(spark, monkeypatch, sent):
    monkeypatch.setattr(corpus, "SENT_IDS", sent)
    docs = documents(spark, [(i, None) for i in (1, 2, 2, 3, None)])
    left = corpus.without(docs, spark.createDataFrame([(2,), (2,), (9,), (None,)], "doc_id long"))
    assert sorted(str(r["doc_id"]) for r in left.collect()) == ["1", "3", "None"]


def test_rows_without_id_and_empty_tables(spark):
    docs = documents(spark, [(1, prose(30, 1)), (2, prose(30, 1)), (None, prose(30, 1)), (None, None)])
    assert duplicates.without_near_duplicates(docs).count() == 3
    assert duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_passages_survive_shifts(spark):
    passage = prose(60, 5)
    rows = [(1, f"{prose(100, 1)} {passage} {prose(50, 2)}"), (2, f"{prose(33, 3)} {passage} {prose(70, 4)}"), (3, prose(200, 6)), *ODD]
    docs = documents(spark, rows)
    found = repeated_passages(docs)
    assert {(r["doc_id"], r["first_doc"]) for r in found.collect()} == {(2, 1)}
    left = {r["doc_id"]: r["text"] for r in without_passages(docs, found).collect()}
    assert len(left[2]) < len(rows[1][1]) - 150 and left[2].startswith(prose(33, 3)) and left[1] == rows[0][1] and left[901] is None
    assert repeated_passages(docs.limit(0)).count() == 0


def test_changed_benchmark_question(spark):
    """The question is made up; its variants change names and numbers."""
    item = "A shop sells pears. When Anna buys 12 pears for 3 dollars and Tom gives Anna another 12 pears how many pears does the shop sell today"
    changed = item.replace("Anna", "Mia").replace("12", "40").replace("Tom", "Bob")
    mixed_up = item.replace("12 pears for", "40 pears for").replace("another 12", "another 41")
    rows = [(1, f"{prose(40, 1)}. {item} {prose(30, 2)}"), (2, changed + " now"), (3, mixed_up + " now"), (4, prose(80, 3)), *ODD]
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    docs = documents(spark, rows)
    assert {(r["doc_id"], r["item_id"], r["changed"]) for r in contaminated(docs, benchmark).collect()} == {(1, 7, False), (2, 7, True)}
    assert without_benchmark(docs, benchmark).count() == len(rows) - 2
    assert contaminated(docs, benchmark.limit(0)).count() == 0 and contaminated(docs.limit(0), benchmark).count() == 0


def leaks(spark, items, texts):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"], r["changed"]) for r in contaminated(documents(spark, list(enumerate(texts))), benchmark).collect()}


def test_benchmark_question_with_uneven_changes(spark):
    """The questions are made up; one copy changes one of two equal numbers, one makes two numbers equal."""
    long = f"{prose(20, 1)} 12 {prose(20, 2)} 12 {prose(20, 3)}"
    fruit = "there were 3 apples and 5 pears in the old basket on the table by the door"
    assert leaks(spark, [long, fruit], [long.replace(" 12 ", " 13 ", 1), fruit.replace("3", "5")]) == {(0, 0, True), (1, 1, True)}


def test_short_questions_amounts_and_first_names(spark):
    """The questions are made up; their copies change names and amounts."""
    items = ["What is 5 + 3?", "Tom has 5 apples. Tom buys 3 more.", "a coat costs £5 and a hat costs €7 in the shop at the corner of this street", "Mary Jones"]
    texts = [
        f"{prose(9, 1)}. What is 8 + 4? {prose(9, 2)}", f"{prose(9, 3)}. Mia has 7 apples. Mia buys 2 more. {prose(9, 4)}",
        items[2].replace("£5", "$9").replace("€7", "12"), "what is 5 + 3", "What was 5 + 3?", "we met John Smith", "we met Mary Jones",
    ]
    assert leaks(spark, items, texts) == {(0, 0, True), (1, 1, True), (2, 2, True), (3, 0, False), (6, 3, False)}


def test_nearest_vectors_recall_and_odd_vectors(spark):
    points = np.random.default_rng(1).normal(size=(3000, 16)).round(3)
    points[50:90] = points[50]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(4000, None), (4020, [0.0] * 16), (4040, [float("nan")] * 16), (4060, [1.0, None] * 8), (4080, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors(vectors, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for q, found in got.items():
        scores = points @ points[q]
        scores[q] = -np.inf
        hits += len({v for v, _ in found.values()} & set(np.lexsort((np.arange(3000), -scores))[:20].tolist()))
        assert all(s == pytest.approx(float(points[v] @ points[q])) for v, s in found.values())
    assert hits / (20 * len(got)) >= 0.9
    assert [got[60][r][0] for r in range(1, 21)] == [i for i in range(50, 71) if i != 60] or got[60][1][1] > points[50] @ points[50]
    assert nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


def nearest_ids(spark, points, asks):
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors(vectors, asks).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    return got


def true_nearest(points, q):
    scores = points @ points[q]
    scores[q] = -np.inf
    return set(np.argsort(-scores)[: min(20, len(points) - 1)].tolist())


def test_nearest_vectors_of_uneven_norms(spark):
    points = np.random.default_rng(2).normal(size=(2000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    one_long, spread = points.copy(), points * np.random.default_rng(3).lognormal(0, 0.5, (2000, 1))
    one_long[7] *= 5
    for case in (one_long, spread):
        got = nearest_ids(spark, case, F.col("vec_id") % 20 == 0)
        assert len(got) == 100 and all(len(found) == 20 for found in got.values())
        assert sum(len(found & true_nearest(case, q)) for q, found in got.items()) / 2000 >= 0.9


def test_recall_at_every_size(spark):
    """Few vectors lie farther apart than many, which the search has to learn from the table."""
    for n in (300, 500, 1000, 3000):
        points = np.random.default_rng(n).normal(size=(n, 64))
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        got = nearest_ids(spark, points, F.col("vec_id") % 20 == 0)
        assert sum(len(found & true_nearest(points, q)) for q, found in got.items()) >= 0.9 * 20 * len(got)


def test_nearest_vectors_of_tiny_tables(spark):
    for n in (2, 15, 30):
        points = np.random.default_rng(n).normal(size=(n, 64))
        assert nearest_ids(spark, points, F.lit(True)) == {q: true_nearest(points, q) for q in range(n)}
