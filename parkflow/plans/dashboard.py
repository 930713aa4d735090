"""Jobs behind the dashboard and the map, over the warehouse tables.

Each job takes a session and the folder holding the tables, and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over tables registered under their own names; the tests compare both.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from parkflow.operators import analytics as A
from parkflow.operators import display as D
from parkflow.operators import warehouse as W
from parkflow.operators.common import DEFAULT_AS_OF
from parkflow.session import run_folder, prepare_session
from parkflow.sources.tables import Tables
from parkflow.sources.versioned import VersionedTable

AsOf = str | _dt.datetime


def _tables(spark: SparkSession, table_dir: str) -> Tables:
    prepare_session(spark)
    return Tables(spark, table_dir)


def current_state(spark: SparkSession, table_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Every facility with its newest reading, as the dashboards load it."""
    t = _tables(spark, table_dir)
    return W.current_state(t.parkings, t.availability_snapshots, as_of)


def coerced_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current state with display defaults (missing counts 0, flags false)."""
    return W.coerce_defaults(current_state(spark, table_dir))


def coerce_defaults(spark: SparkSession, table_dir: str) -> DataFrame:
    return coerced_state(spark, table_dir)


def filter_facilities(spark: SparkSession, table_dir: str, types: tuple[str, ...] = (), only_open: bool = True, hide_full: bool = False) -> DataFrame:
    return D.filter_facilities(coerced_state(spark, table_dir), types, only_open, hide_full)


def search_by_name(spark: SparkSession, table_dir: str, pattern: str = "gare|h.tel") -> DataFrame:
    return D.search_by_name(coerced_state(spark, table_dir), pattern)


def filter_geolocated(spark: SparkSession, table_dir: str) -> DataFrame:
    return D.filter_geolocated(coerced_state(spark, table_dir)).select("parking_id", "lat", "lon")


def occupancy_band(spark: SparkSession, table_dir: str) -> DataFrame:
    return D.with_band(coerced_state(spark, table_dir)).select("parking_id", "occupancy_rate", "band")


def availability_label(spark: SparkSession, table_dir: str) -> DataFrame:
    return D.with_label(coerced_state(spark, table_dir)).select("parking_id", "is_full", "is_critical", "label")


def facility_status(spark: SparkSession, table_dir: str) -> DataFrame:
    return D.with_status(coerced_state(spark, table_dir)).select("parking_id", "hex_color", "label_statut", "css_class")


def marker_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = D.with_marker_weights(D.filter_geolocated(coerced_state(spark, table_dir)))
    return rows.select("parking_id", "free_weight", "capacity_weight")


def facility_card(spark: SparkSession, table_dir: str) -> DataFrame:
    return D.with_card(coerced_state(spark, table_dir)).select(
        "parking_id", "progress", "percent", "badge", "rate_text", "gauge", "free_text"
    )


def map_serving_table(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """The map's serving table, written as a new version that replaces the previous one."""
    table = D.map_serving_table(coerced_state(spark, table_dir))
    return VersionedTable(spark, output or run_folder(spark, "map_serving_table")).write(table)


def network_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    return A.network_kpis(current_state(spark, table_dir))


def capacity_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    return A.capacity_kpis(coerced_state(spark, table_dir))


def kpis_by_type(spark: SparkSession, table_dir: str) -> DataFrame:
    return A.kpis_by_type(current_state(spark, table_dir))


def data_freshness(spark: SparkSession, table_dir: str) -> DataFrame:
    return A.data_freshness(current_state(spark, table_dir))


def rank_by_occupancy(spark: SparkSession, table_dir: str, observed_only: bool = False) -> DataFrame:
    return D.rank_by_occupancy(current_state(spark, table_dir), observed_only)


def rank_by_free_spaces(spark: SparkSession, table_dir: str) -> DataFrame:
    return D.rank_by_free_spaces(current_state(spark, table_dir))


def availability_history(spark: SparkSession, table_dir: str, as_of: AsOf = DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    t = _tables(spark, table_dir)
    return W.availability_history(t.availability_snapshots, as_of, hours)


def history_with_names(spark: SparkSession, table_dir: str, as_of: AsOf = DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    t = _tables(spark, table_dir)
    return W.history_with_names(W.availability_history(t.availability_snapshots, as_of, hours), t.parkings)


def free_spaces_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    return A.free_spaces_trend(history_with_names(spark, table_dir))


def temperature_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    return A.temperature_trend(history_with_names(spark, table_dir))


def occupancy_heatmap(spark: SparkSession, table_dir: str) -> DataFrame:
    return A.occupancy_heatmap(history_with_names(spark, table_dir))


def facility_series(spark: SparkSession, table_dir: str, name: str = "Parking de l'Esplanade") -> DataFrame:
    return A.facility_series(history_with_names(spark, table_dir), name)


def distinct_names(spark: SparkSession, table_dir: str) -> DataFrame:
    return A.distinct_names(history_with_names(spark, table_dir))


def weather_history(spark: SparkSession, table_dir: str, as_of: AsOf = DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    t = _tables(spark, table_dir)
    return W.weather_history(t.weather_snapshots, as_of, hours)


def recent_weather(spark: SparkSession, table_dir: str, n: int = 10) -> DataFrame:
    return W.recent_weather(_tables(spark, table_dir).weather_snapshots, n)


def current_weather(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _tables(spark, table_dir)
    good = W.good_weather(t.weather_snapshots)
    return W.current_weather(good, W.current_state(t.parkings, t.availability_snapshots))


def stale_facilities(spark: SparkSession, table_dir: str, as_of: AsOf = DEFAULT_AS_OF, hours: float = 2) -> DataFrame:
    t = _tables(spark, table_dir)
    return A.stale_facilities(t.parkings, t.availability_snapshots, as_of, hours)


CURRENT_STATE_SQL = """
WITH newest AS (
  SELECT * FROM (
    SELECT f.*, row_number() OVER (PARTITION BY parking_id ORDER BY snapshot_time DESC, id ASC) AS rn
    FROM availability_snapshots f) WHERE rn = 1)
SELECT p.parking_id, p.name, p.source, p.type, p.lat, p.lon, p.total_spaces, p.address, p.city,
       n.free_spaces, n.occupied_spaces, n.occupancy_rate, n.is_open, n.is_critical, n.is_full, n.status,
       n.free_ev, n.free_carpool, n.free_pmr, n.snapshot_time, n.temperature_c, n.humidity_pct,
       n.wind_speed_kmh, n.weather_desc AS weather_description
FROM parkings p LEFT JOIN newest n USING (parking_id)
"""

COERCED_STATE_SQL = f"""
SELECT parking_id, name, source, type, lat, lon, coalesce(total_spaces, 0) AS total_spaces, address, city,
       coalesce(free_spaces, 0) AS free_spaces, coalesce(occupied_spaces, 0) AS occupied_spaces,
       coalesce(occupancy_rate, 0.0)::DECIMAL(5,1) AS occupancy_rate, coalesce(is_open, false) AS is_open,
       coalesce(is_critical, false) AS is_critical, coalesce(is_full, false) AS is_full, status,
       free_ev, free_carpool, free_pmr, snapshot_time, temperature_c, humidity_pct, wind_speed_kmh, weather_description
FROM ({CURRENT_STATE_SQL})
"""

FILTER_FACILITIES_SQL = f"""
SELECT parking_id, name, type, is_open, is_full, free_spaces, occupancy_rate
FROM ({COERCED_STATE_SQL}) WHERE is_open
"""

FILTER_GEOLOCATED_SQL = f"""
SELECT parking_id, lat, lon FROM ({COERCED_STATE_SQL}) WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

OCCUPANCY_BAND_SQL = f"""
SELECT parking_id, occupancy_rate,
       CASE WHEN occupancy_rate >= 90.0 THEN 'red' WHEN occupancy_rate >= 70.0 THEN 'yellow' ELSE 'green' END AS band
FROM ({COERCED_STATE_SQL})
"""

AVAILABILITY_LABEL_SQL = f"""
SELECT parking_id, is_full, is_critical,
       CASE WHEN is_full THEN 'Complet' WHEN is_critical THEN 'Critique' ELSE 'Disponible' END AS label
FROM ({COERCED_STATE_SQL})
"""

FACILITY_STATUS_SQL = f"""
SELECT parking_id,
  CASE WHEN NOT is_open THEN '#95a5a6' WHEN is_full OR occupancy_rate >= 90.0 THEN '#e74c3c'
       WHEN occupancy_rate >= 70.0 THEN '#f39c12' ELSE '#2ecc71' END AS hex_color,
  CASE WHEN NOT is_open THEN 'Fermé' WHEN is_full OR occupancy_rate >= 90.0 THEN 'Complet'
       WHEN occupancy_rate >= 70.0 THEN 'Quasi-plein' ELSE 'Disponible' END AS label_statut,
  CASE WHEN NOT is_open THEN 'gray' WHEN is_full OR occupancy_rate >= 90.0 THEN 'red'
       WHEN occupancy_rate >= 70.0 THEN 'yellow' ELSE 'green' END AS css_class
FROM ({COERCED_STATE_SQL})
"""

MARKER_WEIGHTS_SQL = f"""
SELECT parking_id, greatest(free_spaces, 10)::INTEGER AS free_weight,
       greatest(28.0, least(56.0, least(total_spaces, 1200)::DOUBLE / 26.0 + 18.0)) AS capacity_weight
FROM ({COERCED_STATE_SQL}) WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

NETWORK_KPIS_SQL = f"""
SELECT count_if(coalesce(is_open, false))::BIGINT AS sites_open,
       coalesce(sum(free_spaces), 0)::BIGINT AS free_spaces,
       coalesce(sum(occupied_spaces), 0)::BIGINT AS occupied_spaces,
       count_if(coalesce(is_critical, false))::BIGINT AS sites_critical,
       count_if(coalesce(is_full, false))::BIGINT AS sites_full
FROM ({CURRENT_STATE_SQL})
"""

CAPACITY_KPIS_SQL = f"""
SELECT coalesce(sum(total_spaces), 0)::BIGINT AS total_capacity,
       coalesce(sum(free_spaces), 0)::BIGINT AS free_spaces,
       (coalesce(sum(total_spaces), 0) - coalesce(sum(free_spaces), 0))::BIGINT AS occupied_spaces,
       count_if(is_open)::BIGINT AS sites_open, count_if(is_critical)::BIGINT AS sites_critical,
       count_if(is_full)::BIGINT AS sites_full
FROM ({COERCED_STATE_SQL})
"""

KPIS_BY_TYPE_SQL = f"""
SELECT type, count(*)::BIGINT AS sites, count_if(coalesce(is_open, false))::BIGINT AS sites_open,
       coalesce(sum(free_spaces), 0)::BIGINT AS free_spaces,
       coalesce(sum(occupied_spaces), 0)::BIGINT AS occupied_spaces,
       count_if(coalesce(is_critical, false))::BIGINT AS sites_critical,
       count_if(coalesce(is_full, false))::BIGINT AS sites_full
FROM ({CURRENT_STATE_SQL}) GROUP BY type
"""

RANK_BY_OCCUPANCY_SQL = f"""
SELECT row_number() OVER (ORDER BY occupancy_rate DESC NULLS LAST, parking_id)::INTEGER AS position,
       parking_id, name, occupancy_rate, free_spaces, total_spaces, status
FROM ({CURRENT_STATE_SQL})
"""

RANK_BY_FREE_SPACES_SQL = f"""
SELECT type, row_number() OVER (PARTITION BY type ORDER BY free_spaces ASC NULLS LAST, parking_id)::INTEGER AS position,
       parking_id, name, free_spaces, total_spaces
FROM ({CURRENT_STATE_SQL})
"""

AVAILABILITY_HISTORY_SQL = """
SELECT parking_id, snapshot_time, free_spaces, occupied_spaces, occupancy_rate, temperature_c
FROM availability_snapshots
WHERE snapshot_time > TIMESTAMPTZ '2024-11-11 00:00:00+00' - INTERVAL 24 HOUR
"""

HISTORY_WITH_NAMES_SQL = f"""
SELECT h.parking_id, h.snapshot_time, h.free_spaces, h.occupied_spaces, h.occupancy_rate, h.temperature_c, n.name
FROM ({AVAILABILITY_HISTORY_SQL}) h LEFT JOIN (SELECT DISTINCT parking_id, name FROM parkings) n USING (parking_id)
"""

FREE_SPACES_TREND_SQL = f"""
SELECT snapshot_time, round_even(avg(free_spaces), 0)::DOUBLE AS avg_free_spaces
FROM ({HISTORY_WITH_NAMES_SQL}) GROUP BY snapshot_time
"""

TEMPERATURE_TREND_SQL = f"""
SELECT snapshot_time, round_even(sum((temperature_c * 10)::BIGINT) / count(*), 0) / 10.0 + 0.0 AS avg_temperature_c
FROM ({HISTORY_WITH_NAMES_SQL}) WHERE temperature_c IS NOT NULL GROUP BY snapshot_time
"""

DISTINCT_NAMES_SQL = f"""
SELECT row_number() OVER (ORDER BY name)::INTEGER AS position, name
FROM (SELECT DISTINCT name FROM ({HISTORY_WITH_NAMES_SQL}) WHERE name IS NOT NULL)
"""

WEATHER_HISTORY_SQL = """
SELECT scraped_at, temperature_c, humidity_pct, wind_speed_kmh, weather_description
FROM weather_snapshots
WHERE scraped_at > TIMESTAMPTZ '2024-11-11 00:00:00+00' - INTERVAL 24 HOUR AND scrape_error = false
"""

RECENT_WEATHER_SQL = """
SELECT row_number() OVER (ORDER BY scraped_at DESC, id DESC)::INTEGER AS position, id, scraped_at, temperature_c,
       humidity_pct, wind_speed_kmh, wind_direction, weather_description, scrape_error
FROM weather_snapshots ORDER BY scraped_at DESC, id DESC LIMIT 10
"""

STALE_FACILITIES_SQL = """
WITH newest AS (
  SELECT parking_id, max(snapshot_time) AS newest FROM availability_snapshots
  WHERE snapshot_time <= TIMESTAMPTZ '2024-11-11 00:00:00+00' GROUP BY parking_id)
SELECT p.parking_id, p.name, p.source, n.newest,
       (epoch_us(TIMESTAMPTZ '2024-11-11 00:00:00+00') - epoch_us(n.newest)) / 3.6e9 AS silent_hours
FROM parkings p LEFT JOIN newest n USING (parking_id)
WHERE n.newest IS NULL OR n.newest <= TIMESTAMPTZ '2024-11-11 00:00:00+00' - INTERVAL 2 HOUR
"""

# Query name -> SQL stating the same result, for the comparison tests.
ORACLES = {
    "current_state": CURRENT_STATE_SQL,
    "coerce_defaults": COERCED_STATE_SQL,
    "filter_facilities": FILTER_FACILITIES_SQL,
    "filter_geolocated": FILTER_GEOLOCATED_SQL,
    "occupancy_band": OCCUPANCY_BAND_SQL,
    "availability_label": AVAILABILITY_LABEL_SQL,
    "facility_status": FACILITY_STATUS_SQL,
    "marker_weights": MARKER_WEIGHTS_SQL,
    "network_kpis": NETWORK_KPIS_SQL,
    "capacity_kpis": CAPACITY_KPIS_SQL,
    "kpis_by_type": KPIS_BY_TYPE_SQL,
    "rank_by_occupancy": RANK_BY_OCCUPANCY_SQL,
    "rank_by_free_spaces": RANK_BY_FREE_SPACES_SQL,
    "availability_history": AVAILABILITY_HISTORY_SQL,
    "history_with_names": HISTORY_WITH_NAMES_SQL,
    "free_spaces_trend": FREE_SPACES_TREND_SQL,
    "temperature_trend": TEMPERATURE_TREND_SQL,
    "distinct_names": DISTINCT_NAMES_SQL,
    "weather_history": WEATHER_HISTORY_SQL,
    "recent_weather": RECENT_WEATHER_SQL,
    "stale_facilities": STALE_FACILITIES_SQL,
}
