"""The unified snapshot: centre and relay readings of each network poll in one table.

Centre rows take their position from the coordinate lookup; relay rows are
left-joined to the same poll's topology for address and city; every row gets
the poll's weather and the occupancy KPIs. The same builder serves landed
API responses and raw lake documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.functions import status as S
from parkflow.sources.feeds import int_absent_zero, int_or_zero, present, vget, whole_number

UNIFIED_COLUMNS = [
    "network", "parking_id", "name", "source", "type", "lat", "lon", "total_spaces", "free_spaces",
    "occupied_spaces", "status", "is_open", "snapshot_time", "free_ev", "total_ev", "free_carpool",
    "total_carpool", "free_pmr", "total_pmr", "elevators_total", "elevators_available", "address", "city",
    "temperature_c", "humidity_pct", "wind_speed_kmh", "weather_description", "occupancy_rate",
    "is_critical", "is_full",
]

UNIFIED_DDL = (
    "network string, parking_id string, name string, source string, type string, lat double, lon double, "
    "total_spaces int, free_spaces int, occupied_spaces int, status string, is_open boolean, "
    "snapshot_time timestamp, free_ev int, total_ev int, free_carpool int, total_carpool int, free_pmr int, "
    "total_pmr int, elevators_total int, elevators_available int, address string, city string, "
    "temperature_c double, humidity_pct int, wind_speed_kmh double, weather_description string, "
    "occupancy_rate double, is_critical boolean, is_full boolean"
)

RELAY_ONLY = [
    "free_ev", "total_ev", "free_carpool", "total_carpool", "free_pmr", "total_pmr",
    "elevators_total", "elevators_available", "address", "city",
]

DEFAULT_CITY = "Rennes"


def centre_rows(items: DataFrame, coords: DataFrame) -> DataFrame:
    """Centre items (network, cycle_ts, id, name, status, max, free) as snapshot rows."""
    rows = items.select(
        "network", "cycle_ts",
        F.col("id").alias("parking_id"), "name",
        F.lit("citedia").alias("source"), F.lit("Centre-ville").alias("type"),
        F.coalesce(F.col("max"), F.lit(0)).cast("int").alias("total_spaces"),
        F.coalesce(F.col("free"), F.lit(0)).cast("int").alias("free_spaces"),
        "status",
        (~F.col("status").eqNullSafe(F.lit("CLOSED"))).alias("is_open"),
    )
    pos = coords.select("parking_id", F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"))
    rows = rows.join(pos, "parking_id", "left")
    return rows.withColumns({c: F.lit(None).cast("string" if c in ("address", "city") else "int") for c in RELAY_ONLY})


def relay_rows(realtime: DataFrame, topology: DataFrame, default_city: str = DEFAULT_CITY) -> DataFrame:
    """Relay realtime records left-joined to the poll's topology records (duplicates multiply)."""
    r = F.col("item")
    rows = realtime.select(
        "network", "cycle_ts",
        vget(r, "$.idparc", "string").alias("parking_id"),
        vget(r, "$.nom", "string").alias("name"),
        F.lit("star").alias("source"), F.lit("Parc-Relais").alias("type"),
        vget(r, "$.coordonnees.lat", "double").alias("lat"),
        vget(r, "$.coordonnees.lon", "double").alias("lon"),
        int_or_zero(r, "$.capacitesoliste").alias("total_spaces"),
        int_or_zero(r, "$.jrdinfosoliste").alias("free_spaces"),
        vget(r, "$.etatremplissage", "string").alias("status"),
        F.coalesce(vget(r, "$.etatouverture", "string") == "OUVERT", F.lit(False)).alias("is_open"),
        int_absent_zero(r, "$.jrdinfoelectrique").alias("free_ev"),
        int_absent_zero(r, "$.capaciteve").alias("total_ev"),
        int_absent_zero(r, "$.jrdinfocovoiturage").alias("free_carpool"),
        int_absent_zero(r, "$.capacitecovoiturage").alias("total_carpool"),
        int_absent_zero(r, "$.jrdinfopmr").alias("free_pmr"),
        int_absent_zero(r, "$.capacitepmr").alias("total_pmr"),
        int_absent_zero(r, "$.nbascenseur").alias("elevators_total"),
        whole_number(r, "$.nbascenseurdispo").alias("elevators_available"),
    )
    t = F.col("item")
    adresse = vget(t, "$.adresse", "string")
    voie = F.when(~present(t, "$.adressevoie"), F.lit("")).otherwise(vget(t, "$.adressevoie", "string"))
    city = F.when(~present(t, "$.commune"), F.lit(default_city)).otherwise(vget(t, "$.commune", "string"))
    topo = topology.filter(F.col("idparc").isNotNull()).select(
        "network", "cycle_ts", F.col("idparc").alias("parking_id"),
        F.when(adresse.isNull() | (adresse == ""), voie).otherwise(adresse).alias("address"),
        city.alias("city"),
    )
    # relay ids can be NULL; a NULL id never matches a topology record
    return rows.join(topo, ["network", "cycle_ts", "parking_id"], "left")


def with_kpis(rows: DataFrame) -> DataFrame:
    occupied = F.try_subtract("total_spaces", "free_spaces")
    return rows.withColumn("occupied_spaces", occupied).withColumns({
        "occupancy_rate": S.occupancy_rate(F.col("occupied_spaces"), F.col("total_spaces")),
        "is_critical": S.is_critical(F.col("free_spaces"), F.col("is_open")),
        "is_full": S.is_full(F.col("free_spaces"), F.col("is_open")),
    })


def unified_snapshot(centre_items: DataFrame, realtime: DataFrame, topology: DataFrame, weather: DataFrame, coords: DataFrame) -> DataFrame:
    """All readings of every network poll with addresses, coordinates, weather and KPIs."""
    rows = centre_rows(centre_items, coords).unionByName(relay_rows(realtime, topology))
    w = weather.select("network", "cycle_ts", "temperature_c", "humidity_pct", "wind_speed_kmh", "weather_description")
    rows = rows.join(w, ["network", "cycle_ts"], "left").withColumn("snapshot_time", F.col("cycle_ts"))
    return with_kpis(rows).select(*UNIFIED_COLUMNS)


def latest_poll(snapshot: DataFrame) -> DataFrame:
    """Rows of each network's newest poll."""
    newest = snapshot.groupBy("network").agg(F.max("snapshot_time").alias("_newest"))
    return snapshot.join(newest, "network").filter(F.col("snapshot_time") == F.col("_newest")).drop("_newest")


def special_spaces(snapshot: DataFrame) -> DataFrame:
    """EV, carpool and accessible spaces of relay sites in each network's newest poll."""
    def kind(name: str, free: str, total: str) -> Column:
        return F.struct(F.lit(name).alias("kind"), F.col(free).alias("free"), F.col(total).alias("total"))

    rows = latest_poll(snapshot).filter(F.col("source") == "star")
    exploded = rows.select(
        "network", "parking_id", "name",
        F.explode(F.array(kind("ev", "free_ev", "total_ev"), kind("carpool", "free_carpool", "total_carpool"), kind("pmr", "free_pmr", "total_pmr"))).alias("k"),
    )
    return exploded.filter(F.coalesce(F.col("k.total"), F.lit(0)) > 0).select(
        "network", "parking_id", "name", F.col("k.kind").alias("kind"), F.col("k.free").cast("int").alias("free"), F.col("k.total").cast("int").alias("total")
    )
