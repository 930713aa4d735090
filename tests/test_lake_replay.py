"""Snapshots rebuilt from raw lake documents: which document counts, and how often it is parsed."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from parkflow.plans.pipeline import lake_snapshot
from parkflow.sources.lake import poll_documents

RELAY = '{"realtime":[{"idparc":"r"}],"topology":[{"commune":"Rennes","idparc":"r"}]}'


def lake(spark, documents):
    return spark.createDataFrame(documents, "object_key string, body string")


def test_newest_usable_document_of_a_poll_counts(spark):
    """Made-up documents: later ones of the same poll are cut off, of the wrong type, or missing."""
    documents = [
        ("n/citedia/citedia_20241110_120000.json", '\n\t [{"id":"a"}]'), ("n/citedia/citedia_20241110_120100.json", '[{"id":"b"}] '),
        ("n/citedia/citedia_20241110_120200.json", '[{"id":"c"'), ("n/citedia/citedia_20241110_120300.json", '{"id":"d"}'),
        ("n/citedia/citedia_20241110_120400.json", None), ("n/citedia/citedia_20241110_120500.json", "[1] [2]"),
        ("n/star/star_20241110_120000.json", RELAY), ("n/star/star_20241110_120100.json", "[]"), ("n/star/star_20241110_130000.json", '"{}"'),
        ("n/weather/weather_20241110_120000.json", " "), ("n/weather/no_time.json", "{}"), ("notes.json", "{}"), (None, "{}"),
    ]
    found = poll_documents(lake(spark, documents)).select("source", F.hour("cycle_ts").alias("hour"), F.to_json("doc").alias("doc")).collect()
    assert sorted(map(tuple, found)) == [("citedia", 12, '[{"id":"b"}]'), ("star", 12, RELAY)]


def test_documents_are_parsed_once(spark):
    objects = lake(spark, [("n/star/star_20241110_120000.json", RELAY), ("n/citedia/citedia_20241110_120000.json", '[{"id":"a"}]')])
    snapshot, _ = lake_snapshot(objects, spark.createDataFrame([], "parking_id string, lat double, lon double"))
    assert sorted((r["parking_id"], r["city"]) for r in snapshot.collect()) == [("a", None), ("r", "Rennes")]
    plan = snapshot._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert not [line for line in plan.splitlines() if re.search(r"Filter .*parseJson", line)]
    assert "ReusedExchange" in plan
