"""Hand-worked cases for the dashboard's search, card, freshness, heatmap, series, weather and special spaces."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from parkflow.operators import analytics as A
from parkflow.operators import display as D
from parkflow.operators import snapshot as Sn
from parkflow.operators import warehouse as W

HISTORY = (
    "parking_id string, snapshot_time timestamp, free_spaces int, occupied_spaces int, "
    "occupancy_rate decimal(5,1), temperature_c decimal(4,1), name string"
)


def tuples(df):
    return [tuple(r) for r in df.collect()]


def reading(parking_id, time, free, rate, name):
    return parking_id, time, free, 5, None if rate is None else Decimal(rate), None, name


def test_search_folds_case_but_keeps_accents(spark):
    names = ["HÔTEL de ville", "hotel", "Gares Sud", "  gare", "Colombier", None]
    df = spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "parking_id string, name string")

    def found(pattern):
        return {r["parking_id"] for r in D.search_by_name(df, pattern).collect()}

    assert found("gare|h.tel") == {"0", "1", "2", "3"}
    assert found("hôtel") == {"0"} and found("^gare") == {"2"} and found("") == set("012345")


def test_card_of_usual_full_and_negative_rates(spark):
    rows = [("a", "94.5", "Centre-ville", 11, 200), ("b", "125.0", "Parc relais", 0, 80), ("c", "-20.0", None, 120, 100)]
    df = spark.createDataFrame(
        [(i, Decimal(r), t, f, n) for i, r, t, f, n in rows],
        "parking_id string, occupancy_rate decimal(5,1), type string, free_spaces int, total_spaces int",
    )
    cards = D.with_card(df).select("parking_id", "progress", "percent", "badge", "rate_text", "gauge", "free_text")
    assert sorted(tuples(cards)) == [
        ("a", 0.945, 94, "CV", "94 %", "█" * 9 + "░", "11 / 200"),
        ("b", 1.0, 100, "P+R", "125 %", "█" * 12, "0 / 80"),
        ("c", -0.2, -20, "P+R", "-20 %", "░" * 12, "120 / 100"),
    ]


def test_local_time_around_the_change_of_clocks(spark):
    summer, winter = dt.datetime(2024, 10, 27, 0, 30), dt.datetime(2024, 10, 27, 1, 30, 40)
    rows = [reading("a", summer, 1, "10.0", "Gare"), reading("b", winter, 2, "10.1", "Gare"), reading("a", winter, 3, None, "Gare"), reading("c", winter, 4, "50.0", None)]
    history = spark.createDataFrame(rows, HISTORY)
    # Both readings show 02:30 on the wall; their mean of 10.05 goes to the even tenth.
    assert [(n, s, float(r)) for n, s, r in tuples(A.occupancy_heatmap(history))] == [("Gare", "02:30", 10.0)]
    assert tuples(A.data_freshness(history)) == [(winter, dt.datetime(2024, 10, 27, 2, 30, 40), "27/10/2024 à 02:30")]
    assert tuples(A.data_freshness(history.limit(0))) == [(None, None, None)]


def test_series_pools_facilities_of_one_name(spark):
    early, late = dt.datetime(2024, 11, 10, 8), dt.datetime(2024, 11, 10, 9)
    rows = [reading("b", late, 7, "1.0", "Gare"), reading("b", early, 9, "1.0", "Gare"), reading("a", late, 8, "1.0", "Gare"), reading("a", late, 2, "1.0", "Gare"), reading("c", early, 1, "1.0", "gare")]
    series = A.facility_series(spark.createDataFrame(rows, HISTORY), "Gare")
    assert sorted((r["position"], r["parking_id"], r["free_spaces"]) for r in series.collect()) == [(1, "b", 9), (2, "a", 2), (3, "a", 8), (4, "b", 7)]


def test_sidebar_weather_takes_the_newest_of_each_kind(spark):
    t, before = dt.datetime(2024, 11, 10, 9), dt.datetime(2024, 11, 10, 8)
    values = "humidity_pct int, wind_speed_kmh double, weather_description string"
    weather = spark.createDataFrame([(1, t, 5.0, 80, 9.0, "Pluie"), (2, t, 6.0, 81, 9.0, "Couvert"), (3, before, 7.0, 82, 9.0, "Neige")], f"id long, scraped_at timestamp, temperature_c double, {values}")
    current = spark.createDataFrame([("b", t, 1.0, 50, 2.0, "x"), ("a", t, None, None, None, None), ("0", None, 3.0, 50, 2.0, "y")], f"parking_id string, snapshot_time timestamp, temperature_c double, {values}")
    assert sorted(tuples(W.current_weather(weather, current))) == [("current_state", t, None, None, None, None), ("weather_history", t, 6.0, 81, 9.0, "Couvert")]
    assert W.current_weather(weather.limit(0), current.where("snapshot_time is null")).count() == 0


def test_special_spaces_of_the_newest_poll(spark):
    new, old = dt.datetime(2024, 11, 10, 9), dt.datetime(2024, 11, 10, 8)
    columns = [f.split()[0] for f in Sn.UNIFIED_DDL.split(", ")]

    def row(**given):
        return tuple(given.get(c) for c in columns)

    site = row(network="n", parking_id="p", name="Site", source="star", snapshot_time=new, free_ev=None, total_ev=4, free_carpool=3, total_carpool=0, free_pmr=1, total_pmr=2)
    others = [
        row(network="n", parking_id="p", source="star", snapshot_time=old, total_ev=9),
        row(network="n", parking_id="q", source="citedia", snapshot_time=new, total_ev=9),
        row(network="m", parking_id="r", source="star", snapshot_time=old, total_ev=9),
        row(network="m", parking_id="s", source="citedia", snapshot_time=new),
    ]
    found = tuples(Sn.special_spaces(spark.createDataFrame([site, site, *others], Sn.UNIFIED_DDL)))
    assert sorted(found, key=str) == sorted([("n", "p", "Site", "ev", None, 4), ("n", "p", "Site", "pmr", 1, 2)] * 2, key=str)
