"""Warehouse reads: de-duplicated facts, current state and recent history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import Window

from parkflow.operators.common import DAY_SECONDS, DEFAULT_AS_OF, hours_before, time_bucket, ts_lit

FACT_VALUE_COLUMNS = [
    "free_spaces", "occupied_spaces", "occupancy_rate", "is_open", "is_critical", "is_full", "status",
    "free_ev", "free_carpool", "free_pmr", "snapshot_time", "temperature_c", "humidity_pct", "wind_speed_kmh",
]

CURRENT_STATE_COLUMNS = [
    "parking_id", "name", "source", "type", "lat", "lon", "total_spaces", "address", "city",
    "free_spaces", "occupied_spaces", "occupancy_rate", "is_open", "is_critical", "is_full", "status",
    "free_ev", "free_carpool", "free_pmr", "snapshot_time", "temperature_c", "humidity_pct",
    "wind_speed_kmh", "weather_description",
]


def _fact_order() -> Column:
    # newest reading first; among equal times the earliest load (smallest id)
    return F.struct(F.col("snapshot_time"), -F.col("id"))


def daily_facts(facts: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """One fact per ``(parking_id, snapshot_time)``, the smallest id, with its time ``bucket``.

    The rows are dealt once by facility and bucket, so later steps within a
    bucket need no further shuffle, and a facility that holds a large share of
    the readings does not end up in one task. Columns that are not used later
    are never shuffled.
    """
    dealt = facts.withColumn("bucket", time_bucket(F.col("snapshot_time"), bucket_seconds)).repartition("parking_id", "bucket")
    same_time = Window.partitionBy("parking_id", "bucket", "snapshot_time").orderBy(F.col("id").asc_nulls_last())
    return dealt.withColumn("_nth", F.row_number().over(same_time)).where("_nth = 1").drop("_nth")


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """One fact per ``(parking_id, snapshot_time)``: the smallest id, all columns unchanged.

    Applying it twice gives the same rows.
    """
    return daily_facts(facts).select(*facts.columns)


def newest_facts(facts: DataFrame, as_of: str | _dt.datetime | None = None) -> DataFrame:
    """Each facility's newest fact (greatest time, then smallest id).

    The newest times, one small row per facility, are found first. Only facts of
    these times are then compared as a whole, so no task has to sort its facts.
    """
    if as_of is not None:
        facts = facts.filter(F.col("snapshot_time") <= ts_lit(as_of))
    others = [c for c in facts.columns if c != "parking_id"]
    newest = facts.groupBy(F.col("parking_id").alias("_site")).agg(F.max("snapshot_time").alias("_newest"))
    at_newest = F.col("parking_id").eqNullSafe(F.col("_site")) & F.col("snapshot_time").eqNullSafe(F.col("_newest"))
    return (
        facts.join(F.broadcast(newest), at_newest, "left_semi")
        .groupBy("parking_id")
        .agg(F.max_by(F.struct(*others), _fact_order()).alias("_f"))
        .select("parking_id", "_f.*")
    )


def current_state(parkings: DataFrame, facts: DataFrame, as_of: str | _dt.datetime | None = None) -> DataFrame:
    """Every facility with its newest fact; facilities never observed keep NULL facts.

    ``total_spaces`` comes from the dimension, the rest of the reading from
    the fact, ``weather_desc`` shown as ``weather_description``.
    """
    newest = newest_facts(facts, as_of).select(
        "parking_id", *[c for c in FACT_VALUE_COLUMNS], F.col("weather_desc").alias("weather_description")
    )
    dim = parkings.select("parking_id", "name", "source", "type", "lat", "lon", "total_spaces", "address", "city")
    return dim.join(newest, "parking_id", "left").select(*CURRENT_STATE_COLUMNS)


def coerce_defaults(current: DataFrame) -> DataFrame:
    """Display defaults: missing counts 0, missing rate 0.0, missing flags false."""
    zero = F.lit(0)
    return current.withColumns({
        "free_spaces": F.coalesce("free_spaces", zero).cast("int"),
        "total_spaces": F.coalesce("total_spaces", zero).cast("int"),
        "occupied_spaces": F.coalesce("occupied_spaces", zero).cast("int"),
        "occupancy_rate": F.coalesce(F.col("occupancy_rate"), F.lit(0).cast("decimal(5,1)")).cast("decimal(5,1)"),
        "is_open": F.coalesce("is_open", F.lit(False)),
        "is_critical": F.coalesce("is_critical", F.lit(False)),
        "is_full": F.coalesce("is_full", F.lit(False)),
    })


def availability_history(facts: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    """Facts strictly after ``as_of - hours`` (no upper bound), repeated readings kept."""
    return facts.filter(F.col("snapshot_time") > hours_before(as_of, hours)).select(
        "parking_id", "snapshot_time", "free_spaces", "occupied_spaces", "occupancy_rate", "temperature_c"
    )


def good_weather(weather: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    """Stored weather rows strictly after ``as_of - hours`` whose scrape succeeded (NULL status dropped)."""
    return weather.filter((F.col("scraped_at") > hours_before(as_of, hours)) & (F.col("scrape_error") == F.lit(False)))


def weather_history(weather: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    """Successful weather readings of the window, as the trend charts use them."""
    return good_weather(weather, as_of, hours).select(
        "scraped_at", "temperature_c", "humidity_pct", "wind_speed_kmh", "weather_description"
    )


def history_with_names(history: DataFrame, parkings: DataFrame) -> DataFrame:
    """Attach each facility's present name to its readings (left join, row count kept)."""
    names = parkings.select("parking_id", "name").distinct()
    return history.join(names, "parking_id", "left").select(
        "parking_id", "snapshot_time", "free_spaces", "occupied_spaces", "occupancy_rate", "temperature_c", "name"
    )


def recent_weather(weather: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest weather rows, failed polls included, numbered from the newest."""
    order = [F.col("scraped_at").desc(), F.col("id").desc()]
    top = weather.orderBy(*order).limit(n)
    cols = ["id", "scraped_at", "temperature_c", "humidity_pct", "wind_speed_kmh", "wind_direction", "weather_description", "scrape_error"]
    # the top-n result is bounded by n, so one ordered window over it is fine
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *cols)


def current_weather(weather_hist_with_id: DataFrame, current: DataFrame) -> DataFrame:
    """Sidebar weather: the last good stored reading and the weather of the newest reading.

    Both sides are top-1 selections (``TakeOrderedAndProject``), so no data
    is gathered beyond one row per input partition.
    """
    cols = ["temperature_c", "humidity_pct", "wind_speed_kmh", "weather_description"]
    good = weather_hist_with_id.orderBy(F.col("scraped_at").desc(), F.col("id").desc()).limit(1).select(
        F.lit("weather_history").alias("origin"), F.col("scraped_at").alias("observed_at"), *cols
    )
    newest = (
        current.filter(F.col("snapshot_time").isNotNull())
        .orderBy(F.col("snapshot_time").desc(), F.col("parking_id").asc())
        .limit(1)
        .select(F.lit("current_state").alias("origin"), F.col("snapshot_time").alias("observed_at"), *cols)
    )
    return good.unionByName(newest)
