"""Hand-worked cases for the KPI, status, rounding, rollup and nearest-facility rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parkflow.functions import status as S
from parkflow.operators import geo as G
from parkflow.operators.snapshot import with_kpis


def test_kpis_and_statuses(spark):
    rows = [
        (100, 30, True, 70.0, False, False, "yellow", "Disponible", "Quasi-plein"),
        (400, 40, True, 90.0, False, False, "red", "Disponible", "Complet"),
        (400, 21, True, 94.8, False, False, "red", "Disponible", "Complet"),
        (400, 20, True, 95.0, True, False, "red", "Critique", "Complet"),
        (400, 0, True, 100.0, True, True, "red", "Complet", "Complet"),
        (400, 0, False, 100.0, False, False, "red", "Disponible", "Fermé"),
        (0, 0, True, 0.0, True, True, "green", "Complet", "Complet"),
        (100, 120, True, -20.0, False, False, "green", "Disponible", "Disponible"),
        (16, 15, True, 6.2, True, False, "green", "Critique", "Disponible"),
        (2000, 1997, True, 0.1, False, False, "green", "Disponible", "Disponible"),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "total_spaces int, free_spaces int, is_open boolean")
    out = with_kpis(df).select(
        "occupancy_rate", "is_critical", "is_full",
        S.occupancy_band(F.col("occupancy_rate")).alias("band"),
        S.availability_label(F.col("is_full"), F.col("is_critical")).alias("label"),
        S.facility_status(F.col("occupancy_rate"), F.col("is_full"), F.col("is_open"))["label_statut"].alias("status"),
    ).collect()
    assert [tuple(r) for r in out] == [r[3:] for r in rows]


def _nearest(spark, sites, only_open=True):
    fac = spark.createDataFrame(sites, "parking_id string, lat double, lon double, type string, is_open boolean, is_full boolean")
    pts = spark.createDataFrame([(1, 48.11, -1.68, [], only_open, False)], "request_id long, lat double, lon double, types array<string>, only_open boolean, hide_full boolean")
    return [(r["rank"], r["parking_id"], r["distance_m"]) for r in G.nearest(pts, fac, 3).orderBy("rank").collect()]


def test_nearest_pool_and_fallback(spark):
    a = ("a", 48.111, -1.68, "Centre-ville", False, False)
    b = ("b", 48.112, -1.68, "Centre-ville", True, True)
    c = ("c", 48.11, -1.67, "Centre-ville", True, False)
    d = ("d", 48.12, -1.68, "Centre-ville", True, False)
    assert _nearest(spark, [a, b, c, d]) == [(1, "c", 742), (2, "d", 1111)]
    assert _nearest(spark, [a, b]) == [(1, "b", 222)]
    assert _nearest(spark, [a, b], only_open=False) == [(1, "a", 111), (2, "b", 222)]


def test_nearest_far_and_empty(spark):
    far = ("z", -33.86, 151.2, None, True, False)
    assert _nearest(spark, [far])[0][1] == "z"
    fac = spark.createDataFrame([], "parking_id string, lat double, lon double, type string, is_open boolean, is_full boolean")
    pts = spark.createDataFrame([(1, 48.11, -1.68, [], True, False)], "request_id long, lat double, lon double, types array<string>, only_open boolean, hide_full boolean")
    assert G.nearest(pts, fac, 3).count() == 0
