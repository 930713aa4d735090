"""Language, quality and toxicity scores on made-up rows and on held-out documents."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from parkflow.llm import jobs
from parkflow.llm.language import ByteTagger, fit_language_model, identify_language
from parkflow.llm.quality import classify_quality
from parkflow.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.rows import ODD, documents, prose


def test_gradients_match_finite_differences():
    net = ByteTagger(["a", "b"], hidden=3)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    codes, label = np.array([[97, 98], [99, 100], [101, 97]]), np.array([0, 1])
    grads = net.gradients(codes, label)[1]
    for name, at in (("ahead_rec", (1, 4)), ("back_rec", (2, 7)), ("ahead_in", (98, 2)), ("back_out", (0, 1)), ("bias", (0,))):
        w, step = net.weights[name], 1e-3
        w[at] += step
        up = net.gradients(codes, label)[0]
        w[at] -= 2 * step
        down = net.gradients(codes, label)[0]
        w[at] += step
        assert grads[name][at] == pytest.approx((up - down) / (2 * step), abs=2e-3)


def test_language_of_odd_rows_and_empty_tables(spark):
    rows = [(i, prose(60, i, lang), lang) for i, lang in enumerate(["en", "fr"] * 30)]
    docs = documents(spark, rows + [(*r, None) for r in ODD]).withColumn("score", F.lit("clash"))
    model = fit_language_model(docs)
    got = {r["doc_id"]: r for r in identify_language(docs, model).collect()}
    assert sum(got[i]["lang_pred"] == lang for i, _, lang in rows) >= 58
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (901, 902, 903, 904))
    assert all(0 <= r["score"] <= 1 for r in got.values())
    empty = docs.limit(0)
    assert fit_language_model(empty) is None
    assert identify_language(docs, None).where("lang_pred <> 'und'").count() == 0
    assert identify_language(empty, model).count() == 0


def test_held_out_accuracy(spark, small_dir):
    languages = jobs.document_languages(spark, small_dir).where("held_out")
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    assert languages.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    for scored, label in ((jobs.document_quality(spark, small_dir), "quality"), (jobs.document_toxicity(spark, small_dir), "toxic")):
        right = (F.col(label) == F.col("predicted")).cast("int")
        assert scored.where("held_out").join(labels, "doc_id").agg(F.avg(right)).first()[0] > 0.9


def test_disguised_toxic_words(spark):
    """The insults are made up into random prose for the test."""
    rows, labels = [], []
    for i in range(240):
        toxic = i % 2
        words = prose(40, i).split()
        if toxic:
            words[7 + i % 20] = ["idiot", "worthless"][i // 2 % 2]
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    hidden = ["1d10t", "i d i o t", "i.d.i.o.t", "idiooooot", "IDIOT!!", "w0rthless", '"1d10t"', "(1d10t)", "ti-1d10t"]
    hidden.append(" ".join(f"{prose(4, 3)} idiot {prose(4, 4)}".replace(" ", "")))
    docs = documents(spark, rows + [(500 + i, f"{prose(20, i)} {w} {prose(20, i + 9)}") for i, w in enumerate(hidden)] + [(600, prose(90, 777)), *ODD])
    model = fit_toxicity_model(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r["doc_id"]: r["predicted"] for r in score_toxicity(docs, model).collect()}
    assert [got[500 + i] for i in range(len(hidden))] == [1] * len(hidden)
    assert got[600] == 0 and all(got[i] == 0 for i, _ in ODD)
    nothing = fit_toxicity_model(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(docs, nothing).where("predicted = 1").count() == 0


def test_quality_separates_shouting_from_prose(spark):
    rows = [(i, prose(80, i) + "." if i % 3 else prose(80, i).upper().replace(" ", "!! ")) for i in range(90)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)], "doc_id long, quality int")
    got = {r["doc_id"]: r["score"] for r in classify_quality(documents(spark, rows + ODD), labels, ["doc_id"]).collect()}
    assert all((got[i] >= 0.3) == (i % 3 > 0) for i in range(60, 90))
    assert all(0 <= got[i] <= 1 for i, _ in ODD)
    alone = classify_quality(documents(spark, rows), labels.where("quality = 1"), ["doc_id"])
    assert {r["score"] for r in alone.collect()} == {0.5}
