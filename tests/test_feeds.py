"""Decoding of landed responses and raw lake keys, on small made-up bodies."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from parkflow.functions import timefmt
from parkflow.operators.load import fact_rows, upsert_dimension
from parkflow.plans.pipeline import lake_snapshot, snapshot_from_responses
from parkflow.sources import feeds as Fd
from parkflow.sources import lake

T0 = dt.datetime(2024, 11, 10, 12, 0)
SCHEMA = "response_id long, network string, cycle_ts timestamp, received_at timestamp, feed string, dataset string, page_offset int, http_status int, body string"


def responses(spark, rows):
    return spark.createDataFrame(
        [(i + 1, "net", T0, T0, feed, ds, off, status, body) for i, (feed, ds, off, status, body) in enumerate(rows)], SCHEMA
    )


def test_centre_absent_and_null_counts(spark):
    body = json.dumps({"parks": [{"id": "a", "parkInformation": {"name": "A", "status": None, "max": 100, "free": None}},
                                 {"id": "b", "parkInformation": {"name": "B"}}, 5]})
    out = Fd.centre_items(responses(spark, [("citedia", "parks", 0, 200, body)])).orderBy("position").collect()
    assert [(r["position"], r["id"], r["max"], r["free"]) for r in out] == [(0, "a", 100, None), (1, "b", 0, 0)]


def test_relay_pages_stop_after_first_short_page(spark):
    def page(n, start):
        return json.dumps({"results": [{"idparc": str(start + i)} for i in range(n)]})

    rows = [("star", "realtime", 0, 200, page(100, 0)), ("star", "realtime", 100, 200, page(40, 100)), ("star", "realtime", 200, 200, page(100, 200))]
    out = Fd.relay_records(responses(spark, rows))
    assert out.count() == 140
    assert out.agg(F.max("position")).first()[0] == 139


def test_weather_primary_codes_and_fallback(spark):
    def primary(**cur):
        base = {"temperature_2m": 5.25, "relative_humidity_2m": 79.5, "wind_speed_10m": 13.34}
        base.update(cur)
        return json.dumps({"current": {k: v for k, v in base.items() if v != "absent"}})

    rows = [("open_meteo", "current", 0, 200, primary(weather_code="absent", wind_direction_10m="absent"))]
    out = Fd.weather_readings(responses(spark, rows)).first()
    assert (out["weather_description"], out["wind_direction"], out["humidity_pct"], out["scrape_error"]) == ("Ciel dégagé", "0°", 79, False)
    out = Fd.weather_readings(responses(spark, [("open_meteo", "current", 0, 200, primary(weather_code=4))])).first()
    assert out["weather_description"] == "Code 4"
    wttr = json.dumps({"current_condition": [{"temp_C": "", "humidity": "0", "windspeedKmph": "12", "winddir16Point": "S", "weatherDesc": []}]})
    rows = [("open_meteo", "current", 0, 200, primary(weather_code=None)), ("wttr", "current", 0, 200, wttr)]
    out = Fd.weather_readings(responses(spark, rows)).first()
    assert (out["temperature_c"], out["humidity_pct"], out["weather_description"], out["scrape_error"]) == (0.0, None, None, False)
    rows = [("open_meteo", "current", 0, 500, "oops"), ("wttr", "current", 0, 503, "oops")]
    out = Fd.weather_readings(responses(spark, rows)).first()
    assert out["scrape_error"] is True and out["temperature_c"] is None


def test_key_timestamps(spark):
    df = spark.createDataFrame([("x_20241399_000000.json",), ("notes.json",), ("n/weather/weather_20241110_120005.json",)], "k string")
    out = [r[0] for r in df.select(timefmt.key_time(F.col("k"))).collect()]
    assert out[:2] == [None, None] and out[2] == dt.datetime(2024, 11, 10, 12, 0, 5)


def test_dimension_keeps_first_attributes(spark):
    dim = spark.createDataFrame([], "parking_id string, name string, source string, type string, lat double, lon double, total_spaces int, address string, city string, last_seen timestamp")
    snap = spark.createDataFrame(
        [("p", "A", "star", "Parc-Relais", None, None, 10, "x", "c", T0), ("p", "B", "star", "Parc-Relais", 48.1, -1.6, 12, "y", "d", T0 + dt.timedelta(minutes=15))],
        "parking_id string, name string, source string, type string, lat double, lon double, total_spaces int, address string, city string, snapshot_time timestamp",
    )
    once = upsert_dimension(dim, snap)
    row = once.first()
    assert (row["name"], row["lat"], row["total_spaces"], row["address"]) == ("B", None, 12, "x")
    twice = upsert_dimension(once, snap).first()
    assert tuple(twice) == tuple(row)


def test_odd_values_stop_no_job(spark):
    """Made-up bodies with numbers beyond the integer range, NaN and repeated keys."""
    centre = '{"parks":[{"id":"a","id":"b","parkInformation":{"max":3000000000,"free":"NaN"}},{"id":"c","parkInformation":{"max":-2147483648,"free":5}}]}'
    items = Fd.centre_items(responses(spark, [("citedia", "parks", 0, 200, centre)])).orderBy("position").collect()
    assert [(r["id"], r["max"], r["free"]) for r in items] == [("b", None, None), ("c", -(2**31), 5)]

    def primary(**changed):
        return ("open_meteo", "current", 0, 200, json.dumps({"current": {"temperature_2m": 5.0, "relative_humidity_2m": 80, "wind_speed_10m": 3.0} | changed}))

    wttr = {"temp_C": "7", "humidity": "NaN", "windspeedKmph": "1"}
    for bad in ({"relative_humidity_2m": 3e9}, {"temperature_2m": "NaN"}, {"weather_code": 1e10}, {"wind_direction_10m": "Infinity"}):
        for humidity, failed in (("NaN", True), ("3000000000", True), ("81.9", False)):
            rows = [primary(**bad), ("wttr", "current", 0, 200, json.dumps({"current_condition": [wttr | {"humidity": humidity}]}))]
            out = Fd.weather_readings(responses(spark, rows)).first()
            assert (out["scrape_error"], out["humidity_pct"]) == (failed, None if failed else 81)

    relay = json.dumps({"results": [{"idparc": "r", "capacitesoliste": 2147483647, "jrdinfosoliste": -5, "nbascenseurdispo": 1e300}]})
    rows = responses(spark, [("citedia", "parks", 0, 200, centre), ("star", "realtime", 0, 200, relay), primary(temperature_2m=123456.0)])
    coords = spark.createDataFrame([], "parking_id string, lat double, lon double")
    loaded = {r["parking_id"]: r for r in fact_rows(snapshot_from_responses(rows, coords)).collect()}
    assert loaded["r"]["occupied_spaces"] is None and loaded["b"]["total_spaces"] == 0 and loaded["c"]["temperature_c"] is None


def test_odd_lake_documents_stop_no_job(spark):
    bodies = {"citedia": '[{"id":"a","id":"b","max":3000000000}]', "star": '{"realtime":[{"idparc":"r","jrdinfosoliste":"NaN"}],"topology":[]}', "weather": '{"humidity_pct":3000000000}'}
    objects = spark.createDataFrame([(f"n/{s}/{s}_20241110_120000.json", b) for s, b in bodies.items()], "object_key string, body string")
    assert sorted((r["parking_id"], r["max"], r["free"]) for r in lake.parking_history(objects, "2024-11-11", 24).collect()) == [("b", None, 0), ("r", 0, None)]
    assert lake.weather_history(objects, "2024-11-11", 24).first()["humidity_pct"] is None
    snapshot, readings = lake_snapshot(objects, spark.createDataFrame([], "parking_id string, lat double, lon double"))
    assert snapshot.count() == 2 and readings.first()["humidity_pct"] is None
