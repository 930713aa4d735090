"""Checks on what was sent, what was stored and how far forecasts can be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.operators import fields, forecast
from parkflow.plans.facts import dedup_facts
from parkflow.plans.pipeline import lake_snapshot
from parkflow.session import run_folder, prepare_session
from parkflow.sources import feeds, lake
from parkflow.sources.tables import Tables


def _tables(spark: SparkSession, table_dir: str) -> Tables:
    prepare_session(spark)
    return Tables(spark, table_dir)


def poll_completeness(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether every expected response of each network poll has landed, and which one completed it."""
    return feeds.poll_completeness(_tables(spark, table_dir).feed_responses)


def feed_field_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fields and types of the providers' records per day, to notice silent changes."""
    return fields.field_drift(_tables(spark, table_dir).feed_responses)


def lake_compaction(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    """The lake's small documents in few columnar files, unusable ones set aside."""
    return lake.compact(_tables(spark, table_dir).lake_objects, root or run_folder(spark, "compact_lake"))


def forecast_backtest(spark: SparkSession, table_dir: str, as_of: str = "2024-11-10 00:00:00") -> DataFrame:
    """A day's forecast made from earlier facts, beside what happened."""
    return forecast.backtest(dedup_facts(spark, table_dir), as_of)


def storage_reconciliation(spark: SparkSession, table_dir: str, slot_seconds: int = 900) -> DataFrame:
    """Readings that some of feed, lake and warehouse hold and others lack.

    Only time slots with landed responses count. Each layer is reduced to one
    row per facility and slot before the layers meet.
    """
    t = _tables(spark, table_dir)

    def slot(ts: str) -> Column:
        return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / slot_seconds) * slot_seconds).alias("poll_slot")

    relay = feeds.relay_records(t.feed_responses).where("dataset = 'realtime'")
    sent = feeds.centre_items(t.feed_responses).select(F.col("id").alias("parking_id"), slot("cycle_ts")).union(relay.select("idparc", slot("cycle_ts")))
    replayed, _ = lake_snapshot(t.lake_objects, t.centre_coordinates)
    layers = {
        "in_feed": sent,
        "in_lake": replayed.select("parking_id", slot("snapshot_time")),
        "in_warehouse": t.availability_snapshots.select("parking_id", slot("snapshot_time")),
    }
    held = None
    for name, readings in layers.items():
        marked = readings.where("parking_id <> ''").select("parking_id", "poll_slot", *[F.lit(n == name).alias(n) for n in layers])
        held = marked if held is None else held.union(marked)
    polled = t.feed_responses.select(slot("cycle_ts")).distinct()
    merged = held.join(polled, "poll_slot", "left_semi").groupBy("parking_id", "poll_slot").agg(*[F.bool_or(n).alias(n) for n in layers])
    return merged.where("not (in_feed and in_lake and in_warehouse)")
