"""Feed, lake and forecast checks on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from parkflow.operators.fields import field_drift
from parkflow.operators.forecast import backtest
from parkflow.operators.quality import constraint_violations
from parkflow.plans import audits, facts
from parkflow.sources.feeds import poll_completeness
from parkflow.sources.lake import compact, preview
from parkflow.sources.versioned import DatedTable
from tests.test_feeds import responses

GOOD_WEATHER = json.dumps({"current": {"temperature_2m": 5.0, "relative_humidity_2m": 80, "wind_speed_10m": 3.0}})


def page(n: int) -> str:
    return json.dumps({"results": [{"idparc": str(i)} for i in range(n)]})


def test_poll_is_complete_with_its_last_part(spark):
    rows = [
        ("citedia", "parks", 0, 200, "oops"),
        ("star", "realtime", 100, 200, page(3)),
        ("star", "topology", 0, 200, "no json"),
        ("star", "topology", 100, 200, page(100)),
        ("open_meteo", "current", 0, 500, GOOD_WEATHER),
        ("star", "realtime", 0, 200, page(100)),
        ("wttr", "current", 0, 503, "oops"),
        ("wttr", "current", 0, 200, "{}"),
    ]

    def parts(n):
        r = poll_completeness(responses(spark, rows[:n])).first()
        return [r[c] for c in ("parks_by", "realtime_by", "topology_by", "weather_by", "complete")]

    assert parts(8) == [1, 6, 3, 7, True]
    assert parts(6) == [1, 6, 3, None, False]
    assert parts(5) == [1, None, 3, None, False]
    assert poll_completeness(responses(spark, [("open_meteo", "current", 0, 200, GOOD_WEATHER)])).first()["weather_by"] == 1


def test_fields_of_all_depths(spark):
    bodies = [{"parks": [{"id": "a", "parkInformation": {"free": 1, "more": {"x": [1]}}}, {"id": 5, "parkInformation": None}, 7]}, {"parks": [{"id": None}]}]
    rows = responses(spark, [("citedia", "parks", i, 200, json.dumps(b)) for i, b in enumerate(bodies)] + [("citedia", "parks", 0, 200, json.dumps(bodies[1]))])
    rows = rows.withColumn("cycle_ts", F.when(F.col("page_offset") == 1, F.col("cycle_ts") + F.expr("interval 1 day")).otherwise(F.col("cycle_ts")))
    got = {(r["day"].day, r["field"]): (r["records"], r["present"], r["nulls"], r["types"]) for r in field_drift(rows).collect()}
    assert got[10, "id"] == (2, 2, 0, ["number", "string"])
    assert got[10, "parkInformation"] == (2, 2, 1, ["object"])
    assert got[10, "parkInformation.more.x"] == (2, 1, 0, ["array"])
    assert got[11, "id"] == (1, 1, 1, []) and got[11, "parkInformation.free"] == (1, 0, 0, [])
    assert len(got) == 10


LAKE = [
    ("n/citedia/citedia_20241110_120000.json", " [ {\"id\": 1.0} ]\n"),
    ("n/star/star_20241110_120000.json", "[1]"),
    ("n/weather/weather_20241110_120000.json", "{} x"),
    ("n/weather/weather.json", "{}"),
    ("n/Star/star_20241110_120000.json", "{}"),
    ("notes", ""),
]


def test_compacted_lake_loses_nothing(spark, scratch):
    lake = spark.createDataFrame(LAKE, "object_key string, body string")
    for _ in range(2):
        got = {r["object_key"]: r for r in compact(lake, f"{scratch}/lake").collect()}
        assert [(k, got[k]["body"]) for k, _ in LAKE] == LAKE and len(got) == len(LAKE)
        assert [got[k]["problem"] for k, _ in LAKE] == [None, "type", "json", "time", "source", "source"]
    assert got["notes"]["network"] is None and got[LAKE[0][0]]["source"] == "citedia"


def test_preview_keeps_value_types(spark):
    lake = spark.createDataFrame([("a", '[{"x": 1.0}, "1", null, 2.0, [1.0]]'), ("b", ' {"y": 1.0} ')], "object_key string, body string")
    items = [json.loads(r["item"], parse_float=str) for r in preview(lake).orderBy("object_key", "position").collect()]
    assert items == [{"x": "1.0"}, "1", None, "2.0", ["1.0"], {"y": "1.0"}]


def test_backtest_learns_from_the_past_only(spark, small_dir):
    rows = facts.dedup_facts(spark, small_dir)
    start = "2024-11-10 00:00:00"
    got = backtest(rows, start)
    known = F.col("naive_free").isNotNull()
    errors = got.where(known).agg(F.avg(F.abs(F.col("predicted_free") - F.col("actual_free"))), F.avg(F.abs(F.col("naive_free") - F.col("actual_free")))).first()
    assert errors[0] <= 0.95 * errors[1]
    changed = backtest(rows.withColumn("free_spaces", F.when(F.col("snapshot_time") >= start, 0).otherwise(F.col("free_spaces"))), start)
    columns = ["parking_id", "hour_bucket", F.round("predicted_free", 6)]
    assert got.select(*columns).exceptAll(changed.select(*columns)).isEmpty()


def test_forecast_of_a_site_silent_for_years(spark):
    """A made-up facility: two readings years ago, one on the day of the forecast."""
    times = [dt.datetime(2020, 1, 1, 5), dt.datetime(2022, 6, 1, 5), dt.datetime(2024, 11, 10, 5), dt.datetime(2024, 11, 10, 7)]
    rows = spark.createDataFrame([("p", t, n) for t, n in zip(times, (10, 30, 70, 80))], "parking_id string, snapshot_time timestamp, free_spaces int")
    got = backtest(rows, "2024-11-10 00:00:00").orderBy("hour_bucket").collect()
    assert [(r["actual_free"], r["naive_free"]) for r in got] == [(70, None), (80, None)]
    # Six o'clock in Paris was last seen in the winter of 2020; eight o'clock never, so it takes the facility's mean.
    assert [round(r["predicted_free"], 3) for r in got] == [10, 30]


def test_reconciled_layers_match_their_sources(spark, tiny_dir):
    got = audits.storage_reconciliation(spark, tiny_dir)
    assert got.where("in_feed and in_lake and in_warehouse or not (in_feed or in_lake or in_warehouse)").isEmpty()
    stored = spark.read.parquet(f"{tiny_dir}/availability_snapshots.parquet").select(
        "parking_id", F.timestamp_seconds(F.floor(F.unix_seconds("snapshot_time") / 900) * 900).alias("poll_slot")
    )
    assert got.where("in_warehouse").join(stored, ["parking_id", "poll_slot"], "left_anti").isEmpty()
    assert got.where("not in_warehouse").join(stored, ["parking_id", "poll_slot"], "left_semi").isEmpty()


def test_run_replaces_whole_dates(spark, scratch):
    day = dt.date(2024, 11, 9)
    schema = "source string, n int, date date"
    table = DatedTable(spark, f"{scratch}/dated", ("date", "source"))
    for rows in ([("a", 1, day), ("b", 2, day), ("a", 3, day + dt.timedelta(days=1))], [("a", 4, day)], []):
        assert table.write(spark.createDataFrame(rows, schema)).count() == len(rows)
    left = table.read(spark.createDataFrame([], schema).schema)
    assert sorted((r["source"], r["n"]) for r in left.collect()) == [("a", 3), ("a", 4)]


def test_broken_rules(spark):
    when = dt.datetime(2024, 11, 10)
    parkings = spark.createDataFrame([("p", "P", "star"), ("p", None, "star"), ("x" * 21, "X", "star")], "parking_id string, name string, source string").selectExpr(
        "*", "'' type", "'' address", "'' city"
    )
    readings = spark.createDataFrame([(1, "p", when), (2, "gone", when), (3, "p", None)], "id long, parking_id string, snapshot_time timestamp").selectExpr("*", "'' status", "'' weather_desc")
    weather = spark.createDataFrame([(1, None, "N", "x" * 101)], "id long, scraped_at timestamp, wind_direction string, weather_description string")
    got = sorted((r["rule"], r["column_name"], r["row_key"]) for r in constraint_violations(parkings, readings, weather).collect())
    assert got == [
        ("foreign_key", "parking_id", "2"), ("length", "parking_id", "x" * 21), ("length", "weather_description", "1"),
        ("not_null", "name", "p"), ("not_null", "scraped_at", "1"), ("not_null", "snapshot_time", "3"), ("primary_key", "parking_id", "p"),
    ]
