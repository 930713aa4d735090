"""The unified snapshot job: its rows, the published CSV, and one pass over the responses."""

from __future__ import annotations

import datetime as dt
import json

from parkflow.plans.pipeline import unified_snapshot
from parkflow.sources.csv import read_latest_csv
from parkflow.streaming.ingest_stream import RESPONSE_SCHEMA

NOON = dt.datetime(2024, 11, 10, 12, tzinfo=dt.timezone.utc)


def test_responses_are_decoded_once(spark, scratch):
    """Made-up polls: the newest one of ``a`` is empty, ``b`` repeats a response, a third network has no name."""
    def parks(*ids):
        return json.dumps({"parks": [{"id": i, "parkInformation": {"name": None, "max": 9, "free": 3}} for i in ids]})

    polls = [("a", 0, parks("p", "p", None)), ("a", 1, parks()), ("b", 0, parks("q")), ("b", 1, parks("r", "")), ("b", 1, parks("s")), (None, 0, parks("t"))]
    rows = [(i, n, NOON + dt.timedelta(hours=h), NOON, "citedia", "parks", 0, 200, body) for i, (n, h, body) in enumerate(polls)]
    spark.createDataFrame(rows, RESPONSE_SCHEMA).write.parquet(f"{scratch}/feed_responses.parquet")
    spark.createDataFrame([("p", 48.1, -1.6)], "parking_id string, lat double, lon double").write.parquet(f"{scratch}/centre_coordinates.parquet")

    snapshot = unified_snapshot(spark, scratch, root=f"{scratch}/run")
    found = sorted((r["network"] or "", r["parking_id"] or "", r["snapshot_time"].hour, r["lat"]) for r in snapshot.collect())
    assert found == [("", "t", 12, None), ("a", "", 12, None), ("a", "p", 12, 48.1), ("a", "p", 12, 48.1), ("b", "", 13, None), ("b", "q", 12, None), ("b", "r", 13, None)]
    published = sorted((r["network"], r["parking_id"] or "") for r in read_latest_csv(spark, f"{scratch}/run/latest_csv").collect())
    assert published == [("a", ""), ("a", "p"), ("a", "p"), ("b", ""), ("b", "r")]
    assert not [f for f in snapshot.inputFiles() if "feed_responses" in f]
