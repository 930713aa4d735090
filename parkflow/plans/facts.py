"""Jobs over the fact tables: de-duplication, rollups, sequences, profiles and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.operators import analytics as A
from parkflow.operators import quality as Q
from parkflow.operators import rollup as R
from parkflow.operators import sequences as Sq
from parkflow.operators import warehouse as W
from parkflow.session import run_folder, prepare_session
from parkflow.sources.tables import ALL_TABLES, Tables
from parkflow.sources.versioned import DatedTable, VersionedTable


def _tables(spark: SparkSession, table_dir: str) -> Tables:
    prepare_session(spark)
    return Tables(spark, table_dir)


def dedup_facts(spark: SparkSession, table_dir: str) -> DataFrame:
    return W.deduplicate_facts(_tables(spark, table_dir).availability_snapshots)


def fact_deduplicate(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """Replayed readings removed; the result is written as a new version of the fact table."""
    target = output or run_folder(spark, "facts_dedup")
    return VersionedTable(spark, target).write(dedup_facts(spark, table_dir))


def cycle_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return A.cycle_summary(dedup_facts(spark, table_dir))


def local_time(spark: SparkSession, table_dir: str) -> DataFrame:
    return A.local_time(_tables(spark, table_dir).availability_snapshots)


def late_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    return Sq.late_readings(_tables(spark, table_dir).availability_snapshots)


def fill_speed(spark: SparkSession, table_dir: str) -> DataFrame:
    return Sq.fill_speed(_tables(spark, table_dir).availability_snapshots)


def full_episodes(spark: SparkSession, table_dir: str) -> DataFrame:
    return Sq.full_episodes(_tables(spark, table_dir).availability_snapshots)


def capacity_history(spark: SparkSession, table_dir: str) -> DataFrame:
    return Sq.capacity_history(_tables(spark, table_dir).availability_snapshots)


def weekly_occupancy_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    return A.weekly_occupancy_profile(dedup_facts(spark, table_dir))


def peak_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    return A.peak_hour(dedup_facts(spark, table_dir))


def site_service_level(spark: SparkSession, table_dir: str) -> DataFrame:
    return A.site_service_level(dedup_facts(spark, table_dir))


def temperature_occupancy_correlation(spark: SparkSession, table_dir: str) -> DataFrame:
    return A.temperature_occupancy_correlation(dedup_facts(spark, table_dir))


def approx_reporting_sites(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _tables(spark, table_dir)
    return A.reporting_sites(t.availability_snapshots, t.parkings)


def occupancy_percentiles(spark: SparkSession, table_dir: str) -> DataFrame:
    return A.occupancy_percentiles(dedup_facts(spark, table_dir))


def hourly_rollup_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _tables(spark, table_dir)
    return R.warehouse_hourly_rollup(W.deduplicate_facts(t.availability_snapshots), t.parkings)


def write_rollup(rollup: DataFrame, output: str) -> DataFrame:
    """Write the rollup by date and source, replacing the dates it covers; returns what was written."""
    return DatedTable(rollup.sparkSession, output, ("date", "source")).write(rollup)


def warehouse_hourly_rollup(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """Hourly rollup of the warehouse facts, written partitioned by date and source."""
    return write_rollup(hourly_rollup_rows(spark, table_dir), output or run_folder(spark, "hourly_rollup"))


def row_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _tables(spark, table_dir)
    counted = {name: getattr(t, name) for name in ALL_TABLES}
    counted["hourly_rollup"] = hourly_rollup_rows(spark, table_dir)
    return Q.row_counts(counted)


def constraint_violations(spark: SparkSession, table_dir: str) -> DataFrame:
    t = _tables(spark, table_dir)
    return Q.constraint_violations(t.parkings, t.availability_snapshots, t.weather_snapshots)


def name_collisions(spark: SparkSession, table_dir: str) -> DataFrame:
    return Q.name_collisions(_tables(spark, table_dir).parkings)


def feed_health(spark: SparkSession, table_dir: str) -> DataFrame:
    return Q.feed_health(_tables(spark, table_dir).feed_responses)


DEDUP_FACTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY parking_id, snapshot_time ORDER BY id) AS rn FROM availability_snapshots)
WHERE rn = 1
"""

CYCLE_SUMMARY_SQL = f"""
SELECT snapshot_time, count(*)::BIGINT AS sites, coalesce(sum(free_spaces), 0)::BIGINT AS free_spaces,
       count_if(coalesce(is_critical, false))::BIGINT AS sites_critical, max(temperature_c) AS temperature_c
FROM ({DEDUP_FACTS_SQL}) GROUP BY snapshot_time
"""

LATE_READINGS_SQL = """
SELECT id, parking_id, snapshot_time, newest_before,
       (epoch_us(newest_before) - epoch_us(snapshot_time)) / 6e7 AS lateness_minutes
FROM (SELECT *, max(snapshot_time) OVER (PARTITION BY parking_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
      FROM availability_snapshots)
WHERE newest_before > snapshot_time
"""

FILL_SPEED_SQL = f"""
SELECT parking_id, snapshot_time, prev_time, (epoch_us(snapshot_time) - epoch_us(prev_time)) / 6e7 AS minutes,
       (free_spaces - prev_free)::INTEGER AS free_change
FROM (SELECT parking_id, snapshot_time, free_spaces,
             lag(snapshot_time) OVER w AS prev_time, lag(free_spaces) OVER w AS prev_free
      FROM ({DEDUP_FACTS_SQL}) WINDOW w AS (PARTITION BY parking_id ORDER BY snapshot_time))
WHERE prev_time IS NOT NULL
"""

FULL_EPISODES_SQL = f"""
WITH r AS (
  SELECT parking_id, snapshot_time, coalesce(is_full, false) AS f,
         lag(coalesce(is_full, false)) OVER w AS prev_full, lead(snapshot_time) OVER w AS next_time
  FROM ({DEDUP_FACTS_SQL}) WINDOW w AS (PARTITION BY parking_id ORDER BY snapshot_time)),
s AS (
  SELECT *, max(CASE WHEN f AND (prev_full IS NULL OR NOT prev_full) THEN snapshot_time END)
              OVER (PARTITION BY parking_id ORDER BY snapshot_time ROWS UNBOUNDED PRECEDING) AS started_at
  FROM r)
SELECT parking_id, started_at, max(snapshot_time) AS last_full_at, arg_max_null(next_time, snapshot_time) AS ended_at,
       count(*)::BIGINT AS readings
FROM s WHERE f GROUP BY parking_id, started_at
"""

CAPACITY_HISTORY_SQL = f"""
WITH r AS (
  SELECT parking_id, snapshot_time, total_spaces,
         lag(total_spaces) OVER w AS prev_total, lead(snapshot_time) OVER w AS next_time
  FROM ({DEDUP_FACTS_SQL}) WHERE total_spaces IS NOT NULL
  WINDOW w AS (PARTITION BY parking_id ORDER BY snapshot_time)),
s AS (
  SELECT *, max(CASE WHEN prev_total IS NULL OR prev_total <> total_spaces THEN snapshot_time END)
              OVER (PARTITION BY parking_id ORDER BY snapshot_time ROWS UNBOUNDED PRECEDING) AS valid_from
  FROM r)
SELECT parking_id, any_value(total_spaces) AS total_spaces, valid_from, arg_max_null(next_time, snapshot_time) AS valid_to,
       count(*)::BIGINT AS readings
FROM s GROUP BY parking_id, valid_from
"""

SITE_SERVICE_LEVEL_SQL = f"""
SELECT parking_id, count(*)::BIGINT AS readings, count_if(coalesce(is_open, false))::BIGINT AS open_readings,
       count_if(coalesce(is_full, false))::BIGINT AS full_readings,
       count_if(coalesce(is_critical, false))::BIGINT AS critical_readings,
       count_if(coalesce(is_open, false) AND NOT coalesce(is_full, false)) / count(*) AS available_share
FROM ({DEDUP_FACTS_SQL}) GROUP BY parking_id
"""

WEEKLY_OCCUPANCY_PROFILE_SQL = f"""
SELECT parking_id, isodow(timezone('Europe/Paris', snapshot_time))::INTEGER AS weekday,
       hour(timezone('Europe/Paris', snapshot_time))::INTEGER AS hour, count(*)::BIGINT AS readings,
       sum((occupancy_rate * 10)::BIGINT)::DOUBLE / (count(*) * 10.0) AS avg_occupancy_rate
FROM ({DEDUP_FACTS_SQL}) WHERE occupancy_rate IS NOT NULL GROUP BY ALL
"""

NAME_COLLISIONS_SQL = """
SELECT name_norm, count(*)::BIGINT AS facilities, list_sort(list(parking_id)) AS parking_ids
FROM (SELECT parking_id, lower(regexp_replace(trim(name), '\\s+', ' ', 'g')) AS name_norm FROM parkings WHERE name IS NOT NULL)
WHERE name_norm <> '' GROUP BY name_norm HAVING count(*) >= 2
"""

FEED_HEALTH_SQL = """
WITH p AS (
  SELECT network, feed, dataset, cycle_ts, page_offset, count(*) AS n,
         count_if(http_status <> 200) AS non_ok, count_if(try(json(body)) IS NULL) AS unparsable,
         count_if(epoch_us(received_at) - epoch_us(cycle_ts) > 900000000) AS late
  FROM feed_responses GROUP BY ALL)
SELECT network, feed, dataset, sum(n)::BIGINT AS responses, count(DISTINCT cycle_ts)::BIGINT AS polls,
       sum(n - 1)::BIGINT AS repeats, sum(non_ok)::BIGINT AS non_ok, sum(unparsable)::BIGINT AS unparsable,
       sum(late)::BIGINT AS late, min(cycle_ts) AS first_cycle, max(cycle_ts) AS last_cycle
FROM p GROUP BY network, feed, dataset
"""

# Query name -> SQL stating the same result, for the comparison tests.
ORACLES = {
    "cycle_summary": CYCLE_SUMMARY_SQL,
    "late_readings": LATE_READINGS_SQL,
    "fill_speed": FILL_SPEED_SQL,
    "full_episodes": FULL_EPISODES_SQL,
    "capacity_history": CAPACITY_HISTORY_SQL,
    "site_service_level": SITE_SERVICE_LEVEL_SQL,
    "weekly_occupancy_profile": WEEKLY_OCCUPANCY_PROFILE_SQL,
    "name_collisions": NAME_COLLISIONS_SQL,
    "feed_health": FEED_HEALTH_SQL,
}


# --- relational database round trips ------------------------------------------

def _local_database(spark: SparkSession) -> str:
    """A private embedded database for one run (no server, visible to this process only)."""
    import uuid

    return f"jdbc:derby:memory:parkflow_{uuid.uuid4().hex[:10]};create=true"


def jdbc_sink(spark: SparkSession, table_dir: str, url: str | None = None, table: str = "availability_snapshots",
              batch_size: int = 1000) -> DataFrame:
    """Append the fact table to a database table in batches and read it back."""
    from parkflow.sources import jdbc

    facts = _tables(spark, table_dir).availability_snapshots
    driver = None if url else jdbc.DERBY_DRIVER
    # the embedded database binds NULL text as CLOB, so its text columns keep the default type
    column_types = jdbc.FACT_COLUMN_TYPES if url else None
    url = url or _local_database(spark)
    jdbc.write_table(facts, url, table, driver, batch_size, column_types)
    return jdbc.read_table(spark, url, table, driver).select(*facts.columns)


def jdbc_scan(spark: SparkSession, table_dir: str, url: str | None = None, table: str = "availability_snapshots",
              lower: str = "2024-11-10 00:00:00", upper: str = "2024-11-11 00:00:00") -> DataFrame:
    """A time range of the facts read back from a database table in parallel range queries."""
    from parkflow.sources import jdbc

    facts = _tables(spark, table_dir).availability_snapshots
    driver = None if url else jdbc.DERBY_DRIVER
    if url is None:
        url = _local_database(spark)
        jdbc.write_table(facts, url, table, driver, column_types=None)
    return jdbc.read_time_range(spark, url, table, lower, upper, driver).select(*facts.columns)


# --- forecasting and clustering --------------------------------------------------

def occupancy_forecast(spark: SparkSession, table_dir: str, horizon_hours: int = 6) -> DataFrame:
    """Expected free spaces per facility for the coming hours, flagged when they look critical."""
    from parkflow.operators import forecast

    t = _tables(spark, table_dir)
    return forecast.forecast(dedup_facts(spark, table_dir), t.weather_snapshots, t.parkings, horizon_hours)


def occupancy_profile_clusters(spark: SparkSession, table_dir: str, k: int = 4) -> DataFrame:
    """Facilities grouped by the shape of their typical week."""
    from parkflow.operators import forecast

    return forecast.profile_clusters(dedup_facts(spark, table_dir), k)


JDBC_SINK_SQL = "SELECT * FROM availability_snapshots"

JDBC_SCAN_SQL = """
SELECT * FROM availability_snapshots
WHERE snapshot_time >= TIMESTAMPTZ '2024-11-10 00:00:00+00' AND snapshot_time < TIMESTAMPTZ '2024-11-11 00:00:00+00'
"""

ORACLES.update({"jdbc_sink": JDBC_SINK_SQL, "jdbc_scan": JDBC_SCAN_SQL})
