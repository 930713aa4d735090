"""Whole-job properties: bucket splitting, idempotent loads, CSV round trip, forecast accuracy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parkflow.operators import forecast as Fc
from parkflow.operators import snapshot as Sn
from parkflow.plans import facts, pipeline
from parkflow.sources.csv import read_latest_csv, write_latest_csv
from tests.compare import  rows_of_spark


def test_etl_cycle_twice_appends_nothing(spark, tiny_dir, scratch):
    first = pipeline.etl_cycle(spark, tiny_dir, root=scratch)
    n = first.count()
    assert n > 0
    keys = first.groupBy("parking_id", "snapshot_time").count()
    assert keys.filter(F.col("count") > 1).count() == 0
    again = pipeline.etl_cycle(spark, tiny_dir, root=scratch)
    assert again.count() == 0


def test_lake_replay_twice_appends_nothing(spark, tiny_dir, scratch):
    assert pipeline.lake_replay_backfill(spark, tiny_dir, root=scratch).count() > 0
    assert pipeline.lake_replay_backfill(spark, tiny_dir, root=scratch).count() == 0


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    cols = Sn.UNIFIED_DDL
    t = dt.datetime(2024, 11, 10, 12, 0, 0, 123456)
    # made-up rows with commas, quotes, line breaks, padding and empty versus NULL text
    odd = ['a, "quoted"\nline', "  padded  ", "", None, "Hôtel-Dieu", "\\N", "\\\\N", "a\\N"]
    rows = []
    for i, text in enumerate(odd):
        r = {f.split()[0]: None for f in cols.split(", ")}
        r.update(network="net", parking_id=f"p{i}", name=text, address=text, snapshot_time=t, is_open=i % 2 == 0, lat=48.1 + i / 3, occupancy_rate=0.1 * i)
        rows.append(tuple(r.values()))
    df = spark.createDataFrame(rows, cols)
    write_latest_csv(df, f"{scratch}/csv")
    back = read_latest_csv(spark, f"{scratch}/csv")
    assert rows_of_spark(back) == rows_of_spark(df)


def test_forecast_beats_flat_mean_on_held_out_day(spark, small_dir):
    dedup = facts.dedup_facts(spark, small_dir)
    cut = dt.datetime(2024, 11, 10, 6, 0, tzinfo=dt.timezone.utc)
    train = dedup.filter(F.col("snapshot_time") <= F.lit(cut))
    weather = spark.read.parquet(f"{small_dir}/weather_snapshots.parquet")
    parkings = spark.read.parquet(f"{small_dir}/parkings.parquet")
    pred = Fc.forecast(train, weather, parkings, horizon_hours=6)
    actual = dedup.filter((F.col("snapshot_time") > F.lit(cut)) & (F.col("snapshot_time") <= F.lit(cut + dt.timedelta(hours=6)))).select(
        "parking_id", F.date_trunc("hour", "snapshot_time").alias("forecast_time"), F.col("free_spaces").cast("double").alias("y")
    ).groupBy("parking_id", "forecast_time").agg(F.avg("y").alias("y"))
    flat = train.groupBy("parking_id").agg(F.avg("free_spaces").alias("flat"))
    scored = actual.join(pred, ["parking_id", "forecast_time"]).join(flat, "parking_id")
    errs = scored.agg(F.avg(F.abs(F.col("expected_free_spaces") - F.col("y"))).alias("model"), F.avg(F.abs(F.col("flat") - F.col("y"))).alias("flat")).first()
    assert errs["model"] < errs["flat"]
