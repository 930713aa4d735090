"""Warehouse loading rules: dimension upsert and idempotent fact appends.

The dimension keeps the first-seen ``source, type, lat, lon, address, city``
of a facility (even NULL) and takes ``name, total_spaces, last_seen`` from
the newest loaded poll. Facts and weather readings are appended only for
keys not already stored, so loading the same polls twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.sources.tables import FACT_COLUMNS

DIMENSION_COLUMNS = ["parking_id", "name", "source", "type", "lat", "lon", "total_spaces", "address", "city", "last_seen"]
APPENDED_FACT_COLUMNS = [c for c in FACT_COLUMNS if c != "id"]
WEATHER_FACT_COLUMNS = ["scraped_at", "temperature_c", "humidity_pct", "wind_speed_kmh", "wind_direction", "weather_description", "scrape_error"]


def loadable(snapshot: DataFrame) -> DataFrame:
    """Rows that can be loaded: a non-empty ``parking_id``."""
    return snapshot.filter(F.col("parking_id").isNotNull() & (F.col("parking_id") != ""))


def quarantined(snapshot: DataFrame) -> DataFrame:
    return snapshot.filter(F.col("parking_id").isNull() | (F.col("parking_id") == ""))


def facility_changes(snapshot: DataFrame) -> DataFrame:
    """What the polls of ``snapshot`` say of each facility: ``parking_id, first, last``.

    ``first`` holds the place attributes of its earliest poll and ``last`` the
    name and capacity of its newest one, each led by the poll's time.
    """
    return loadable(snapshot).groupBy("parking_id").agg(
        F.min(F.struct("snapshot_time", "source", "type", "lat", "lon", "address", "city")).alias("first"),
        F.max(F.struct("snapshot_time", "name", F.col("total_spaces").cast("int").alias("total_spaces"))).alias("last"),
    )


def merged_changes(changes: DataFrame, more: DataFrame) -> DataFrame:
    """The changes of two sets of polls together, in whatever order they were loaded."""
    return changes.unionByName(more).groupBy("parking_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def changed_dimension(parkings: DataFrame, changes: DataFrame) -> DataFrame:
    """The dimension after loading the polls behind ``changes`` one by one in time order.

    A new facility takes everything from its first poll; a known one keeps its
    place attributes. Rows are chosen by presence on each side of the join.
    """
    dim = parkings.select(*DIMENSION_COLUMNS).withColumn("_in_dim", F.lit(True))
    j = dim.join(changes, "parking_id", "full_outer")
    known, changed = F.col("_in_dim").isNotNull(), F.col("last").isNotNull()

    def kept(c: str):
        return F.when(known, F.col(c)).otherwise(F.col(f"first.{c}")).alias(c)

    def updated(c: str, newest: str):
        return F.when(changed, F.col(f"last.{newest}")).otherwise(F.col(c)).alias(c)

    return j.select(
        "parking_id", updated("name", "name"), kept("source"), kept("type"), kept("lat"), kept("lon"),
        updated("total_spaces", "total_spaces"), kept("address"), kept("city"), updated("last_seen", "snapshot_time"),
    )


def upsert_dimension(parkings: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The dimension after loading ``snapshot`` poll by poll in time order."""
    return changed_dimension(parkings, facility_changes(snapshot))


def fact_rows(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows in the fact table's columns and types (one row per key of the input)."""
    rows = loadable(snapshot).select(
        "parking_id", "snapshot_time",
        F.col("free_spaces").cast("int"), F.col("occupied_spaces").cast("int"), F.col("total_spaces").cast("int"),
        F.col("occupancy_rate").try_cast("decimal(5,1)"), "is_open", "is_critical", "is_full", "status",
        F.col("free_ev").cast("int"), F.col("free_carpool").cast("int"), F.col("free_pmr").cast("int"),
        F.col("temperature_c").try_cast("decimal(4,1)"), F.col("humidity_pct").cast("int"),
        F.col("wind_speed_kmh").try_cast("decimal(5,1)"), F.col("weather_description").alias("weather_desc"),
    )
    others = [c for c in APPENDED_FACT_COLUMNS if c not in ("parking_id", "snapshot_time")]
    # one fact per key; repeated topology records make identical copies
    return rows.groupBy("parking_id", "snapshot_time").agg(F.min(F.struct(*others)).alias("_f")).select(
        "parking_id", "snapshot_time", *[F.col(f"_f.{c}").alias(c) for c in others]
    )


def new_facts(snapshot: DataFrame, stored: DataFrame) -> DataFrame:
    """Facts whose ``(parking_id, snapshot_time)`` is not stored yet.

    The stored side is cut to the batch's time range first, so on a date
    partitioned or time-sorted fact table only the touched files are read.
    """
    rows = fact_rows(snapshot)
    bounds = rows.agg(F.min("snapshot_time").alias("lo"), F.max("snapshot_time").alias("hi")).first()
    if bounds["lo"] is None:
        return rows
    touched = stored.filter(F.col("snapshot_time").between(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).select("parking_id", "snapshot_time")
    return rows.join(touched, ["parking_id", "snapshot_time"], "left_anti").select(*APPENDED_FACT_COLUMNS)


def weather_fact_rows(readings: DataFrame, home_network: str) -> DataFrame:
    return readings.filter(F.col("network") == home_network).select(
        F.col("cycle_ts").alias("scraped_at"),
        F.col("temperature_c").try_cast("decimal(4,1)"), F.col("humidity_pct").cast("int"),
        F.col("wind_speed_kmh").try_cast("decimal(5,1)"), "wind_direction", "weather_description",
        F.col("scrape_error").cast("boolean"),
    )


def new_weather(readings: DataFrame, stored: DataFrame, home_network: str) -> DataFrame:
    """Home-network readings whose ``scraped_at`` is not stored yet, failed polls included."""
    rows = weather_fact_rows(readings, home_network).dropDuplicates(["scraped_at"])
    return rows.join(stored.select("scraped_at"), "scraped_at", "left_anti").select(*WEATHER_FACT_COLUMNS)
