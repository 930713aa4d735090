"""Positions at size, strict JSON, and jobs whose second run must change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from parkflow.operators.common import with_position
from parkflow.operators.components import connected_components
from parkflow.operators.geo import nearby_zones
from parkflow.plans import facts, pipeline
from parkflow.sources.feeds import strict_json
from parkflow.sources.files import file_store


@pytest.mark.parametrize("parts", ["4", "16"])
def test_positions_equal_row_number(spark, parts):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    rows = spark.range(300_000).select("id", F.xxhash64("id").alias("x"), (F.col("id") % 3).alias("g"))
    for group in ((), ("g",)):
        want = F.row_number().over(Window.partitionBy(*group).orderBy("x"))
        got = with_position(rows, [F.col("x").asc()], group)
        assert got.withColumn("want", want).where("position <> want").count() == 0
        assert got.count() == 300_000
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_strict_json(spark):
    bodies = ['{"a":1}', '{"a":1} xyz', "[1] [2]", "[1],[2]", "1,2", "", None, "[]", '{"a":', " [1.0, null] \n"]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    assert [r["i"] for r in rows.where(strict_json("body").isNotNull()).orderBy("i").collect()] == [0, 7, 9]


def test_chain_is_one_component(spark):
    chain = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert connected_components(chain).select("component").distinct().collect() == [(0,)]
    sites = spark.range(40).select(F.format_string("p%03d", "id").alias("parking_id"), (F.lit(48.0) + F.col("id") * 0.004).alias("lat"), F.lit(2.0).alias("lon"))
    zones = nearby_zones(sites.union(spark.sql("select 'alone', 10.0D, 10.0D")), 500.0).collect()
    assert {(r["zone_id"], r["zone_size"]) for r in zones} == {("p000", 40), ("alone", 1)}


def test_second_cycle_changes_nothing(spark, tiny_dir, scratch):
    first = pipeline.etl_cycle(spark, tiny_dir, root=f"{scratch}/run")
    assert first.count() > 0
    quarantine = spark.read.parquet(f"{scratch}/run/warehouse/quarantine/feeds").count()
    assert pipeline.etl_cycle(spark, tiny_dir, root=f"{scratch}/run").count() == 0
    assert spark.read.parquet(f"{scratch}/run/warehouse/quarantine/feeds").count() == quarantine
    status = spark.read.parquet(f"{scratch}/run/sink_status")
    assert status.where("status <> 'ok'").count() == 0 and status.groupBy("sink").count().where("count <> 2").count() == 0
    polls = spark.read.parquet(f"{tiny_dir}/feed_responses.parquet").where("feed = 'citedia'").select("network", "cycle_ts").distinct().count()
    lake = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{scratch}/run/lake")
    assert lake.where("path like '%/citedia/%'").count() == polls


def test_forecast_without_history_of_the_hour(spark, tiny_dir):
    rows = facts.occupancy_forecast(spark, tiny_dir)
    assert rows.where("expected_free_spaces > total_spaces").count() == 0
    assert rows.where("expected_free_spaces > 0").count() > 0
    assert rows.where("expected_free_spaces is null and warn_critical").count() == 0


def test_object_store_paths_are_accepted(spark):
    assert file_store(spark, "s3a://bucket/lake").object_store is not None
    assert file_store(spark, "/data/lake").open()[1] == "/data/lake"
    assert file_store(spark, "file:///data/lake").open()[1] == "/data/lake"
