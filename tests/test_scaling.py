"""Work that must not grow faster than the tables: columns shuffled, rows sorted, dates reread, places compared."""

from __future__ import annotations

from pyspark.sql import functions as F

from parkflow.operators import geo as G
from parkflow.operators import warehouse as W
from parkflow.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unused_columns_are_not_read(spark, tiny_dir):
    facts = read_table(spark, tiny_dir, "availability_snapshots")
    plan = plan_of(W.deduplicate_facts(facts).groupBy("parking_id").agg(F.sum("free_spaces")))
    assert "free_spaces" in plan and "weather_desc" not in plan


def test_only_newest_times_are_compared_as_a_whole(spark, tiny_dir):
    plan = plan_of(W.newest_facts(read_table(spark, tiny_dir, "availability_snapshots")))
    assert plan.index("SortAggregate") < plan.index("BroadcastHashJoin")


def test_dense_towns_get_small_cells(spark):
    """400 made-up sites within 600 m; a search for three looks at a small part of them."""
    sites = [("all", f"p{i}", 48.1 + i // 20 * 0.00027, 2.0 + i % 20 * 0.0004) for i in range(400)]
    cell = G._finest_cell(F.col("lat"), F.col("lon"))
    members = spark.createDataFrame(sites, "combo string, parking_id string, lat double, lon double").select("*", *cell)
    points = spark.createDataFrame([("all", 48.1027, 2.004)], "combo string, lat double, lon double").select("*", *cell)
    level = G._with_level(points, members, 3).first()["level"]
    assert G.FINEST_DEGREES * 2**level < 0.003


def test_searches_do_not_meet_a_dense_town_they_pass_by(spark):
    """Three made-up sites near a search, 400 in a town 60 km away that lies in the same wide cells."""
    sites = [("all", f"p{i}", 48.1 + i // 20 * 0.0003, 2.0 + i % 20 * 0.0004) for i in range(400)]
    sites += [("all", f"q{i}", 48.6 + i * 0.01, 2.3) for i in range(3)]
    cell = G._finest_cell(F.col("lat"), F.col("lon"))
    members = spark.createDataFrame(sites, "combo string, parking_id string, lat double, lon double").select("*", *cell)
    asked = spark.createDataFrame([("all", 48.61, 2.31)], "combo string, lat double, lon double").select("*", *cell)
    wide = asked.select("combo", "lat", "lon", F.lit(13).alias("level"), F.expr("shiftright(cy, 13)").alias("ly"), F.expr("shiftright(cx, 13)").alias("lx"))
    assert members.where((F.expr("shiftright(cy, 13)") == wide.first()["ly"]) & (F.expr("shiftright(cx, 13)") == wide.first()["lx"])).count() == 403
    assert G._refined(wide, members, 3).count() == 3
