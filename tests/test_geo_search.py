"""Nearest-facility search and detours on made-up places, against every distance computed."""

from __future__ import annotations

import datetime as dt
import math
import random

from parkflow.operators import geo as G

NOON = dt.datetime(2024, 11, 10, 12)


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 6371000 * 2 * math.atan2(math.sqrt(min(h, 1)), math.sqrt(max(1 - h, 0)))


def test_closest_all_over_the_globe(spark):
    """Towns, lone sites, both poles, the date line and sites that share a position."""
    rng = random.Random(6)
    towns = [(48.1, -1.7), (0.0, 179.99), (-0.01, -179.99), (89.9, 10.0), (-90.0, 0.0), (90.0, 50.0), (65.0, 25.0)]
    sites = [(max(-90.0, min(90.0, a + rng.gauss(0, 0.02))), max(-180.0, min(180.0, b + rng.gauss(0, 0.02)))) for a, b in towns for _ in range(25)]
    sites += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(25)] + [(48.1, -1.7)] * 4
    asked = towns + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)] + sites[::9]
    members = spark.createDataFrame([("all", f"p{i:03d}", *p) for i, p in enumerate(sites)] + [("few", "p000", *sites[0])], "combo string, parking_id string, lat double, lon double")
    rows = [(i, *p, "all") for i, p in enumerate(asked)] + [(1000, 10.0, 10.0, "few"), (1001, 10.0, 10.0, "none")]
    for k in (1, 3, 40):
        found = {}
        for r in G.closest(spark.createDataFrame(rows, "request_id long, lat double, lon double, combo string"), members, k).orderBy("request_id", "rank").collect():
            found.setdefault(r["request_id"], []).append((r["parking_id"], r["d"]))
        assert [p for p, _ in found.pop(1000)] == ["p000"] and len(found) == len(asked)
        for i, p in enumerate(asked):
            want = sorted(metres(p, s) for s in sites)[:k]
            assert all(abs(d - w) < 0.01 for (_, d), w in zip(found[i], want, strict=True))


def detours(spark, readings, searches, first_look=1):
    """Sites a, b and c lie 1, 2 and 3 km and half a metre north of the searches; c is of another type."""
    sites = spark.createDataFrame([(n, 48 + (i + 0.0005) / 111.194927, 2.0, t) for i, (n, t) in enumerate((("a", "x"), ("b", "x"), ("c", None)), 1)] + [("d", None, 2.0, "x")], "parking_id string, lat double, lon double, type string")
    facts = spark.createDataFrame([(i, n, NOON + dt.timedelta(hours=h), o, f) for i, (n, h, o, f) in enumerate(readings)], "id long, parking_id string, snapshot_time timestamp, is_open boolean, is_full boolean")
    points = spark.createDataFrame([(i, 48.0, 2.0, t, NOON + dt.timedelta(hours=h)) for i, (h, t) in enumerate(searches)], "request_id long, lat double, lon double, types array<string>, requested_at timestamp")
    return {r[0]: tuple(r)[1:] for r in G.detours(points, sites, G.availability_changes(facts), first_look).collect()}


def test_detours_follow_the_state_at_the_time(spark):
    readings = [("a", 0, True, True), ("a", 0, True, False), ("a", 30, True, None), ("b", 1, True, False), ("c", 2, None, False), ("c", 50, True, False), ("d", 0, True, False)]
    searches = [(-1, []), (0, []), (1, ["x"]), (29.9, []), (30, ["x", "x"]), (3, ["y"]), (49, ["x"])]
    got = detours(spark, readings, searches)
    # Of two facts at one time the smaller id counts, so a is full until hour 30; type y admits no site.
    assert got == {
        1: ("a", 1000, None, None, None), 2: ("a", 1000, "b", 2000, 1000), 3: ("a", 1000, "b", 2000, 1000),
        4: ("a", 1000, "a", 1000, 0), 6: ("a", 1000, "a", 1000, 0),
    }
    later = [*readings, ("a", 31, False, True), ("b", 31, False, None)]
    assert {k: v for k, v in detours(spark, later, searches, 2).items() if k < 6} == {k: v for k, v in got.items() if k < 6}
    assert detours(spark, [], searches) == {}
