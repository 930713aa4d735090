"""The poll cycle as batch jobs: ingest landed responses, build the unified
snapshot, publish it, and load the warehouse; plus the lake replay jobs.

Every job reads whole tables and writes below a run folder of the shared
workspace (or an explicit ``root``). Writes that several sinks depend on are
materialised once as Parquet and read back, which also cuts the lineage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.operators import load as L
from parkflow.operators import rollup as R
from parkflow.operators import snapshot as Sn
from parkflow.operators import warehouse as W
from parkflow.operators.common import DEFAULT_AS_OF, stored
from parkflow.session import run_folder, prepare_session
from parkflow.sources import feeds as Fd
from parkflow.sources import lake as Lk
from parkflow.sources.csv import read_latest_csv, write_latest_csv
from parkflow.sources.fallback import first_available
from parkflow.sources.tables import FACT_SCHEMA, PARKINGS_SCHEMA, Tables
from parkflow.sources.versioned import path_exists
from parkflow.sources.warehouse_store import WarehouseStore

log = logging.getLogger(__name__)

HOME_NETWORK = "net-00-000"
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _tables(spark: SparkSession, table_dir: str) -> Tables:
    prepare_session(spark)
    return Tables(spark, table_dir)


# --- raw documents -------------------------------------------------------

def feed_polls(responses: DataFrame, feed: str) -> DataFrame:
    """The network polls for which a feed has landed anything."""
    return responses.where(F.col("feed") == feed).select("network", "cycle_ts").distinct()


def centre_documents(items: DataFrame, polls: DataFrame) -> DataFrame:
    """One centre document per network poll: the array of its items (may be empty), every key written."""
    item = F.struct(
        "id", "name", "status", "max", "free", F.date_format("fetched_at", ISO_MICROS).alias("fetched_at")
    )
    docs = items.groupBy("network", "cycle_ts").agg(F.sort_array(F.collect_list(F.struct("position", item.alias("i")))).alias("_items"))
    body = F.coalesce(F.to_json(F.transform("_items", lambda x: x["i"]), {"ignoreNullFields": "false"}), F.lit("[]"))
    return polls.join(docs, ["network", "cycle_ts"], "left").select(Lk.object_key(F.col("network"), "citedia", F.col("cycle_ts")).alias("object_key"), body.alias("body"))


def relay_documents(records: DataFrame, polls: DataFrame) -> DataFrame:
    """One relay document per network poll: ``{"realtime": [...], "topology": [...]}``."""
    def listed(dataset: str):
        return F.sort_array(F.collect_list(F.when(F.col("dataset") == dataset, F.struct("position", "record"))))

    docs = records.groupBy("network", "cycle_ts").agg(listed("realtime").alias("_rt"), listed("topology").alias("_tp"))

    def joined(c: str):
        return F.coalesce(F.array_join(F.transform(c, lambda x: x["record"]), ","), F.lit(""))

    body = F.concat(F.lit('{"realtime":['), joined("_rt"), F.lit('],"topology":['), joined("_tp"), F.lit("]}"))
    return polls.join(docs, ["network", "cycle_ts"], "left").select(Lk.object_key(F.col("network"), "star", F.col("cycle_ts")).alias("object_key"), body.alias("body"))


def weather_documents(readings: DataFrame) -> DataFrame:
    """One flat weather document per network poll, every field present."""
    body = F.to_json(
        F.struct(
            F.date_format("cycle_ts", ISO_MICROS).alias("scraped_at"), "scrape_error", "temperature_c",
            "humidity_pct", "wind_speed_kmh", "wind_direction", "weather_description",
        ),
        {"ignoreNullFields": "false"},
    )
    return readings.select(Lk.object_key(F.col("network"), "weather", F.col("cycle_ts")).alias("object_key"), body.alias("body"))


# --- sink bookkeeping ------------------------------------------------------

@dataclass
class SinkReport:
    best_effort: bool = False
    status: dict = field(default_factory=dict)

    def run(self, name: str, action):
        try:
            result = action()
            self.status[name] = "ok"
            return result
        except Exception as exc:  # a failed sink fails the job unless best effort is chosen
            self.status[name] = f"failed: {type(exc).__name__}: {exc}"
            if not self.best_effort:
                raise
            log.warning("sink %s failed: %s", name, exc)
            return None


# --- ingest jobs -----------------------------------------------------------

def centre_ingest(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    """Centre responses flattened to one row per car park and poll; raw documents landed."""
    root = root or run_folder(spark, "centre_ingest")
    responses = _tables(spark, table_dir).feed_responses
    items = Fd.centre_items(responses)
    Lk.run_write(Lk.write_objects(centre_documents(items, feed_polls(responses, "citedia")), f"{root}/lake"))
    return items


def relay_ingest(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    """Relay pages assembled into complete record lists; raw documents landed."""
    root = root or run_folder(spark, "relay_ingest")
    responses = _tables(spark, table_dir).feed_responses
    records = Fd.relay_records(responses)
    Lk.run_write(Lk.write_objects(relay_documents(records, feed_polls(responses, "star")), f"{root}/lake"))
    return records.select("network", "cycle_ts", "dataset", "position", "idparc", "record")


def weather_scrape(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    """One weather reading per network poll (primary, else fallback, else failure); landed."""
    root = root or run_folder(spark, "weather_scrape")
    readings = Fd.weather_readings(_tables(spark, table_dir).feed_responses)
    Lk.run_write(Lk.write_objects(weather_documents(readings), f"{root}/lake"))
    return readings.select("network", "cycle_ts", "scrape_error", *Fd.WEATHER_FIELDS)


def snapshot_from_responses(responses: DataFrame, coords: DataFrame) -> DataFrame:
    records = Fd.relay_records(responses)
    return Sn.unified_snapshot(
        Fd.centre_items(responses),
        records.filter(F.col("dataset") == "realtime"),
        records.filter(F.col("dataset") == "topology"),
        Fd.weather_readings(responses),
        coords,
    )


def unified_snapshot_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _tables(spark, table_dir)
    return snapshot_from_responses(t.feed_responses, t.centre_coordinates)


def unified_snapshot(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    """The unified snapshot of every network poll; the newest poll per network published as CSV."""
    root = root or run_folder(spark, "unified_snapshot")
    snapshot = stored(unified_snapshot_rows(spark, table_dir), "snapshot")
    write_latest_csv(Sn.latest_poll(snapshot), f"{root}/latest_csv")
    return snapshot


def special_spaces(spark: SparkSession, table_dir: str) -> DataFrame:
    return Sn.special_spaces(unified_snapshot_rows(spark, table_dir))


def snapshot_hourly_rollup(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """The batch job's rollup of unified snapshots, written partitioned by date and source."""
    from parkflow.plans.facts import write_rollup

    rollup = R.snapshot_hourly_rollup(unified_snapshot_rows(spark, table_dir))
    return write_rollup(rollup, output or run_folder(spark, "snapshot_rollup"))


def csv_scan(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    """Publish the latest snapshot CSV per network, then read it back with the declared schema."""
    root = root or run_folder(spark, "csv_scan")
    snapshot = unified_snapshot_rows(spark, table_dir)
    write_latest_csv(Sn.latest_poll(snapshot), f"{root}/latest_csv")
    return read_latest_csv(spark, f"{root}/latest_csv")


# --- loading ---------------------------------------------------------------

def load_dimension(store: WarehouseStore, snapshot: DataFrame) -> None:
    """Bring the dimension to where loading all polls so far in time order would have left it."""
    changes, before = L.facility_changes(snapshot), store.facility_changes()
    changes = store.write_facility_changes(changes if before is None else L.merged_changes(before, changes))
    store.write_parkings(L.changed_dimension(store.first_parkings(), changes))


def publish_latest(snapshot: DataFrame, path: str) -> None:
    """Write each network's newest poll as CSV, unless a newer one is published already."""
    spark, latest = snapshot.sparkSession, Sn.latest_poll(snapshot)
    if path_exists(spark, path):
        # One row per network, stored because the files that it comes from are replaced.
        published = stored(read_latest_csv(spark, path).groupBy("network").agg(F.max("snapshot_time").alias("_published")), "published-polls")
        latest = latest.join(published, "network", "left").where("_published is null or snapshot_time >= _published").drop("_published")
    write_latest_csv(latest, path)


def load_snapshot(store: WarehouseStore, snapshot: DataFrame, readings: DataFrame | None, home_network: str, report: SinkReport, tag: str) -> DataFrame:
    """Dimension first, then facts, then the home network's weather; returns appended facts."""
    report.run("parkings", lambda: load_dimension(store, snapshot))
    report.run("quarantine", lambda: store.quarantine(L.quarantined(snapshot), tag))
    appended = report.run("availability_snapshots", lambda: store.append_facts(L.new_facts(snapshot, store.facts())))
    if readings is not None:
        report.run("weather_snapshots", lambda: store.append_weather(L.new_weather(readings, store.weather(), home_network)))
    if appended is None:
        return store.facts().select(*L.APPENDED_FACT_COLUMNS).limit(0)
    return appended.select(*L.APPENDED_FACT_COLUMNS)


def warehouse_load(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the dimension and append new facts from the unified snapshot; returns the dimension."""
    root = root or run_folder(spark, "warehouse_load")
    store = WarehouseStore(spark, table_dir, f"{root}/warehouse")
    snapshot = stored(unified_snapshot_rows(spark, table_dir), "snapshot")
    load_snapshot(store, snapshot, None, HOME_NETWORK, SinkReport(), "feeds")
    return store.parkings()


def weather_load(spark: SparkSession, table_dir: str, root: str | None = None, home_network: str = HOME_NETWORK) -> DataFrame:
    """Append the home network's readings not stored yet; returns the appended rows."""
    root = root or run_folder(spark, "weather_load")
    store = WarehouseStore(spark, table_dir, f"{root}/warehouse")
    readings = Fd.weather_readings(_tables(spark, table_dir).feed_responses)
    appended = store.append_weather(L.new_weather(readings, store.weather(), home_network))
    return appended.select(*L.WEATHER_FACT_COLUMNS)


def run_cycle(spark: SparkSession, responses: DataFrame, coords: DataFrame, store: WarehouseStore, root: str,
              home_network: str = HOME_NETWORK, best_effort: bool = False) -> tuple[DataFrame, SinkReport]:
    """One pass of the poll cycle over any set of landed responses."""
    report = SinkReport(best_effort)
    items = Fd.centre_items(responses)
    records = Fd.relay_records(responses)
    readings = stored(Fd.weather_readings(responses), "weather-readings")
    report.run("lake_citedia", lambda: Lk.run_write(Lk.write_objects(centre_documents(items, feed_polls(responses, "citedia")), f"{root}/lake")))
    report.run("lake_star", lambda: Lk.run_write(Lk.write_objects(relay_documents(records, feed_polls(responses, "star")), f"{root}/lake")))
    report.run("lake_weather", lambda: Lk.run_write(Lk.write_objects(weather_documents(readings), f"{root}/lake")))
    snapshot = Sn.unified_snapshot(
        items, records.filter(F.col("dataset") == "realtime"), records.filter(F.col("dataset") == "topology"), readings, coords
    )
    snapshot = stored(snapshot, "snapshot")
    report.run("latest_csv", lambda: publish_latest(snapshot, f"{root}/latest_csv"))
    appended = load_snapshot(store, snapshot, readings, home_network, report, "feeds")
    return appended, report


def etl_cycle(spark: SparkSession, table_dir: str, root: str | None = None, best_effort: bool = False) -> DataFrame:
    """The whole poll cycle over every landed response; returns the facts appended.

    Each run adds every sink's outcome to ``<root>/sink_status``.
    """
    root = root or run_folder(spark, "etl_cycle")
    t = _tables(spark, table_dir)
    store = WarehouseStore(spark, table_dir, f"{root}/warehouse")
    appended, report = run_cycle(spark, t.feed_responses, t.centre_coordinates, store, root, best_effort=best_effort)
    status = spark.createDataFrame(list(report.status.items()), "sink string, status string").withColumn("finished_at", F.current_timestamp())
    status.coalesce(1).write.mode("append").parquet(f"{root}/sink_status")
    return appended


# --- lake replay -----------------------------------------------------------

def lake_snapshot(lake: DataFrame, coords: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unified snapshot rows and weather readings rebuilt from raw lake documents."""
    inputs = Lk.snapshot_inputs(lake)
    snapshot = Sn.unified_snapshot(inputs["centre"], inputs["realtime"], inputs["topology"], inputs["weather"], coords)
    return snapshot, inputs["weather"]


def hourly_job(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """Lake documents to the hourly rollup, written partitioned by date and source."""
    from parkflow.plans.facts import write_rollup

    t = _tables(spark, table_dir)
    snapshot, _ = lake_snapshot(t.lake_objects, t.centre_coordinates)
    counted = Observation("hourly job")
    rollup = R.snapshot_hourly_rollup(snapshot).observe(counted, F.count(F.lit(1)).alias("rollup_rows"))
    written = write_rollup(rollup, output or run_folder(spark, "hourly_job"))
    log.info("hourly job counts: %s", {"raw_documents": t.lake_objects.count(), **counted.get, "written_rows": written.count()})
    return written


def lake_replay_backfill(spark: SparkSession, table_dir: str, root: str | None = None, home_network: str = HOME_NETWORK) -> DataFrame:
    """Rebuild facts, dimension and weather from the lake alone; returns the facts appended."""
    root = root or run_folder(spark, "lake_replay")
    t = _tables(spark, table_dir)
    store = WarehouseStore(spark, table_dir, f"{root}/warehouse")
    snapshot, readings = lake_snapshot(t.lake_objects, t.centre_coordinates)
    snapshot, readings = stored(snapshot, "snapshot"), stored(readings, "weather-readings")
    return load_snapshot(store, snapshot, readings, home_network, SinkReport(), "lake")


# --- lake reads --------------------------------------------------------------

def key_timestamp(spark: SparkSession, table_dir: str) -> DataFrame:
    return Lk.key_timestamps(_tables(spark, table_dir).lake_objects)


def lake_inventory(spark: SparkSession, table_dir: str) -> DataFrame:
    return Lk.inventory(_tables(spark, table_dir).lake_objects)


def lake_latest_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    return Lk.latest_documents(_tables(spark, table_dir).lake_objects)


def lake_preview(spark: SparkSession, table_dir: str, keys: list[str] | None = None) -> DataFrame:
    return Lk.preview(_tables(spark, table_dir).lake_objects, keys)


def lake_weather_history(spark: SparkSession, table_dir: str, as_of: str = "2024-11-11 00:00:00", hours: float = 24) -> DataFrame:
    return Lk.weather_history(_tables(spark, table_dir).lake_objects, as_of, hours)


def lake_parking_history(spark: SparkSession, table_dir: str, as_of: str = "2024-11-11 00:00:00", hours: float = 24) -> DataFrame:
    return Lk.parking_history(_tables(spark, table_dir).lake_objects, as_of, hours)



# --- dashboard loaders with fallback ------------------------------------------

HISTORY_SCHEMA = T.StructType([
    T.StructField("parking_id", T.StringType()),
    T.StructField("snapshot_time", T.TimestampType()),
    T.StructField("free_spaces", T.IntegerType()),
])

WEATHER_HISTORY_SCHEMA = T.StructType([
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("humidity_pct", T.IntegerType()),
    T.StructField("wind_speed_kmh", T.DoubleType()),
    T.StructField("weather_description", T.StringType()),
])

def _current_state_schema() -> T.StructType:
    fields = {f.name: f for f in list(PARKINGS_SCHEMA.fields) + list(FACT_SCHEMA.fields)}
    fields["weather_description"] = T.StructField("weather_description", T.StringType())
    return T.StructType([T.StructField(c, fields[c].dataType) for c in W.CURRENT_STATE_COLUMNS])


CURRENT_STATE_SCHEMA = _current_state_schema()


def dashboard_source_fallback(spark: SparkSession, table_dir: str, as_of: str = DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    """Recent availability from the warehouse, else from the lake."""
    t = _tables(spark, table_dir)
    return first_available(spark, [
        ("warehouse", lambda: W.availability_history(t.availability_snapshots, as_of, hours)),
        ("lake", lambda: Lk.parking_history(t.lake_objects, as_of, hours).withColumnRenamed("free", "free_spaces")),
    ], HISTORY_SCHEMA)


def weather_source_fallback(spark: SparkSession, table_dir: str, as_of: str = DEFAULT_AS_OF, hours: float = 24, home_network: str = HOME_NETWORK) -> DataFrame:
    """Recent weather from the warehouse, else the home network's lake documents."""
    t = _tables(spark, table_dir)
    return first_available(spark, [
        ("warehouse", lambda: W.weather_history(t.weather_snapshots, as_of, hours)),
        ("lake", lambda: Lk.weather_history(t.lake_objects, as_of, hours).filter(F.col("network") == home_network)),
    ], WEATHER_HISTORY_SCHEMA)


def current_state_fallback(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    """Current state from the warehouse, else from the latest published snapshot CSV."""
    root = root or run_folder(spark, "current_state_fallback")
    t = _tables(spark, table_dir)

    def from_csv() -> DataFrame:
        csv_path = f"{root}/latest_csv"
        write_latest_csv(Sn.latest_poll(snapshot_from_responses(t.feed_responses, t.centre_coordinates)), csv_path)
        return read_latest_csv(spark, csv_path)

    return first_available(spark, [
        ("warehouse", lambda: W.current_state(t.parkings, t.availability_snapshots)),
        ("csv", from_csv),
    ], CURRENT_STATE_SCHEMA)
