"""Token records, source mixing, the token ledger and the whole pipeline."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from parkflow.llm.encoding import count_tokens, default_tokenizer
from parkflow.llm.ledger import TokenLedger
from parkflow.llm.mixing import choose_weights, mix_sources, passes_of
from parkflow.llm.records import CorruptRecord, read_at, read_sequences, write_records
from parkflow.sources.files import file_store
from tests.llm.rows import ODD, documents, prose

TEXTS = ["It's 12.5 km, isn't it? ΣΑΣ İ. été x\x1cy", "<|endoftext|> ab,cd., ...", "a<|endoftext|>b <|startoftext|>. <|ENDOFTEXT|> <|endoftext|", *(t for _, t in ODD)]


def test_records_round_trip(spark, scratch):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    docs = documents(spark, [(i * 7, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (3, "a"), (3, "b")])
    manifest = write_records(docs, f"{scratch}/records")
    rows = sorted(read_sequences(spark, f"{scratch}/records").collect(), key=lambda r: r["start"])
    ids = [np.frombuffer(r["ids"], "<u4").tolist() for r in rows]
    assert [r["doc_id"] for r in rows] == [None, 0, 3, 3, *(i * 7 for i in range(1, len(TEXTS)))]
    assert [r["start"] for r in rows] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    by_id = {r["doc_id"]: x for r, x in zip(rows, ids)}
    for i, text in enumerate(TEXTS):
        assert by_id[i * 7] == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    store, first = file_store(spark, f"{scratch}/records"), manifest.orderBy(F.desc("records")).first()
    forwards = list(read_at(store, first["file"], range(first["records"])))
    assert list(read_at(store, first["file"], reversed(range(first["records"])))) == forwards[::-1]
    path = f"{scratch}/records/{first['file']}.records"
    with open(path, "r+b") as f:
        f.seek(20)
        f.write(b"\xff\xfe")
    with pytest.raises(CorruptRecord):
        list(read_at(store, first["file"], [0]))


def test_file_cut_at_the_end_of_a_record(spark, scratch):
    manifest = write_records(documents(spark, [(i, "a b") for i in range(9)]).coalesce(1), f"{scratch}/cut")
    longest = manifest.orderBy(F.desc("records")).first()
    path = f"{scratch}/cut/{longest['file']}.records"
    with open(path, "r+b") as f:
        # All records are equally long here.
        f.truncate(f.seek(0, 2) // longest["records"] * (longest["records"] - 1))
    with pytest.raises(PySparkException, match="of .* records"):
        read_sequences(spark, f"{scratch}/cut").collect()


def test_records_of_an_empty_table(spark, scratch):
    write_records(documents(spark, ODD).limit(0), f"{scratch}/none")
    assert read_sequences(spark, f"{scratch}/none").count() == 0


def test_weights_meet_limits():
    tokens = {"a": 1000.0, "b": 100.0, "c": 10.0}
    assert max(passes_of(tokens, choose_weights(tokens), None).values()) == pytest.approx(2)
    weights = choose_weights(tokens, entropy=0.9)
    assert -sum(w * math.log(w) for w in weights.values()) == pytest.approx(0.9, abs=1e-6)
    assert choose_weights(tokens, entropy=5) == pytest.approx({s: 1 / 3 for s in tokens})


def test_mix_keeps_every_document_and_the_budget(spark):
    rows = [(i, prose(30, i), "en", "big" if i % 10 else ("small" if i % 20 else None)) for i in range(600)]
    docs = documents(spark, rows + [(*r, "en", "odd") for r in ODD]).withColumn("mix_pass", F.lit("clash"))
    for clash in ("size", "block", "src", "_n", "room", "row"):
        docs = docs.withColumn(clash, F.lit("own"))
    mixed = mix_sources(docs)
    assert mixed.columns == [*docs.drop("mix_pass").columns, "mix_pass", "mix_position"] and mixed.where("size = 'own' and room = 'own'").count() == mixed.count()
    assert mixed.select("doc_id").distinct().count() == 606
    reads = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert reads["big"] == 540 and 50 <= reads["small"] <= 60 and 50 <= reads[None] <= 60
    tokens = F.sum(F.ceil(F.length("text") / 4))
    prose_only = docs.where("source is null or source <> 'odd'")
    budget = prose_only.agg(tokens).first()[0] / 2
    half = mix_sources(prose_only, budget=budget, most_passes=1.0)
    longest = prose_only.agg(F.max(F.length("text") / 4)).first()[0]
    assert budget - 3 <= half.agg(tokens).first()[0] <= budget + 3 * longest + 3
    assert half.count() == half.select("doc_id").distinct().count()
    assert mix_sources(docs.limit(0)).count() == 0


def test_counts_decide_like_sizes(spark):
    docs = documents(spark, [(i // 2 if i else None, prose(30, i), "en", "a" if i % 5 else "b") for i in range(300)])
    counts = docs.select("doc_id", "source", F.length("text").cast("long").alias("n_tokens"))
    by_size = mix_sources(docs, F.length("text"), budget=20_000.0)
    by_counts = mix_sources(docs, budget=20_000.0, counts=counts)
    assert 0 < by_size.count() == by_counts.count() and by_size.exceptAll(by_counts).isEmpty()


def test_ledger_counts_each_batch_once(spark, scratch):
    schema = "change string, source string, lang string, tokenizer string, n_tokens long, old_tokens long"
    ledger = TokenLedger(spark, f"{scratch}/ledger")
    assert ledger.totals().count() == 0
    load = spark.createDataFrame([("insert", "a", "en", "v1", 10, None), ("insert", "a", "en", "v1", 5, None), ("insert", None, None, "v1", None, None)], schema)
    fix = spark.createDataFrame([("revise", "a", "en", "v1", 12, 10), ("delete", "a", "en", "v1", 5, None), ("other", "a", "en", "v1", 99, None)], schema)
    assert [ledger.commit("1", load), ledger.commit("2", fix), ledger.commit("2", fix)] == [True, True, False]
    assert {tuple(r) for r in ledger.totals().collect()} == {("a", "en", "v1", 1, 12), (None, None, "v1", 1, 0)}
    counted = count_tokens(documents(spark, ODD[:2]), ["doc_id"]).collect()
    assert {r["n_tokens"] for r in counted} == {0}


def test_pipeline_decisions(spark, scratch):
    leak, copied = prose(40, 50), prose(120, 60)
    rows = [(i, prose(60, i)) for i in range(20)] + [(30, f"{prose(20, 70)} {leak} {prose(20, 71)}"), (31, copied), (32, f"{copied} end"), *ODD]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()}
    assert got == {*range(20), 31, 905, 906}


def test_mix_stage_counts_tokens(spark):
    """Both sources have as many characters, but not as many tokens."""
    rows = [(i, "the house and the garden " * 8, "en", "words") for i in range(40)] + [(100 + i, "7 " * 100, "en", "digits") for i in range(40)]
    mixed = corpus_pipeline.mixed(spark, documents(spark, rows), "")
    reads = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert reads["digits"] == 40 and reads["words"] > 60


def test_unlabelled_documents_stay(spark):
    rows = [(i, prose(60, i, lang), lang) for i, lang in enumerate(["en", "fr"] * 30)]
    unlabelled = documents(spark, [(i, t, None) for i, t, _ in rows] + ODD[:4])
    kept = corpus_pipeline.known_language(spark, unlabelled.withColumn("lang", F.lit(None).cast("string")), "")
    assert kept.count() == 60
    half = documents(spark, [(i, t, lang if i < 40 else None) for i, t, lang in rows])
    told = {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_language(spark, half, "").collect()}
    assert sum(told[i] == lang for i, _, lang in rows) >= 58


def test_records_follow_the_mix(spark):
    docs = documents(spark, [(i, prose(30, i), "en", "a" if i < 200 else "b") for i in range(400)])
    records = corpus_pipeline.encoded(spark, corpus_pipeline.mixed(spark, docs, ""), "").orderBy("start").collect()
    assert {r["doc_id"] for r in records} == set(range(400)) and 60 < sum(r["doc_id"] < 200 for r in records[:200]) < 140
