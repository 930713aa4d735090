"""Headline figures, trends, heatmap and per-facility profiles."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.functions import timefmt
from parkflow.functions.rounding import mean_half_even, mean_tenths_half_even, tenths
from parkflow.operators.common import count_true, hours_before, sum_or_zero, ts_lit, with_position


def network_kpis(current: DataFrame) -> DataFrame:
    """Open sites, free and occupied spaces, critical and full sites over the raw current state."""
    return current.agg(
        count_true(F.col("is_open")).alias("sites_open"),
        sum_or_zero(F.col("free_spaces")).alias("free_spaces"),
        sum_or_zero(F.col("occupied_spaces")).alias("occupied_spaces"),
        count_true(F.col("is_critical")).alias("sites_critical"),
        count_true(F.col("is_full")).alias("sites_full"),
    )


def capacity_kpis(coerced: DataFrame) -> DataFrame:
    """The map's figures after display defaults; occupied is capacity minus free."""
    return coerced.agg(
        sum_or_zero(F.col("total_spaces")).alias("total_capacity"),
        sum_or_zero(F.col("free_spaces")).alias("free_spaces"),
        count_true(F.col("is_open")).alias("sites_open"),
        count_true(F.col("is_critical")).alias("sites_critical"),
        count_true(F.col("is_full")).alias("sites_full"),
    ).select(
        "total_capacity", "free_spaces",
        (F.col("total_capacity") - F.col("free_spaces")).alias("occupied_spaces"),
        "sites_open", "sites_critical", "sites_full",
    )


def kpis_by_type(current: DataFrame) -> DataFrame:
    return current.groupBy("type").agg(
        F.count(F.lit(1)).alias("sites"),
        count_true(F.col("is_open")).alias("sites_open"),
        sum_or_zero(F.col("free_spaces")).alias("free_spaces"),
        sum_or_zero(F.col("occupied_spaces")).alias("occupied_spaces"),
        count_true(F.col("is_critical")).alias("sites_critical"),
        count_true(F.col("is_full")).alias("sites_full"),
    )


def cycle_summary(facts: DataFrame) -> DataFrame:
    """Per poll time: readings, free spaces, critical sites and the highest temperature."""
    return facts.groupBy("snapshot_time").agg(
        F.count(F.lit(1)).alias("sites"),
        sum_or_zero(F.col("free_spaces")).alias("free_spaces"),
        count_true(F.col("is_critical")).alias("sites_critical"),
        F.max("temperature_c").alias("temperature_c"),
    )


def data_freshness(current: DataFrame) -> DataFrame:
    newest = current.agg(F.max("snapshot_time").alias("newest"))
    local = timefmt.to_local(F.col("newest"))
    return newest.select("newest", local.alias("local"), timefmt.long_label(local).alias("label"))


def local_time(facts: DataFrame) -> DataFrame:
    """Every distinct reading time as Paris wall-clock time with the three display labels."""
    times = facts.select("snapshot_time").distinct()
    local = timefmt.to_local(F.col("snapshot_time"))
    return times.select(
        "snapshot_time",
        local.alias("local"),
        timefmt.long_label(local).alias("long_label"),
        timefmt.short_label(local).alias("short_label"),
        timefmt.time_label(local).alias("time_label"),
    )


def free_spaces_trend(history: DataFrame) -> DataFrame:
    """Mean free spaces per reading time (UTC), half-even to an integer value."""
    return history.groupBy("snapshot_time").agg(
        F.sum("free_spaces").alias("_s"), F.count("free_spaces").alias("_n")
    ).select("snapshot_time", mean_half_even(F.col("_s"), F.col("_n")).cast("double").alias("avg_free_spaces"))


def temperature_trend(history: DataFrame) -> DataFrame:
    """Mean attached temperature per reading time, half-even to one decimal."""
    return (
        history.filter(F.col("temperature_c").isNotNull())
        .groupBy("snapshot_time")
        .agg(F.sum(tenths(F.col("temperature_c"))).alias("_s"), F.count(F.lit(1)).alias("_n"))
        .select("snapshot_time", mean_tenths_half_even(F.col("_s"), F.col("_n")).alias("avg_temperature_c"))
    )


def occupancy_heatmap(history_named: DataFrame, slot_format: str = "HH:mm") -> DataFrame:
    """Mean rate by facility name and Paris wall-clock slot (long form; pivot for a wide view)."""
    slot = F.date_format(timefmt.to_local(F.col("snapshot_time")), slot_format)
    return (
        history_named.filter(F.col("name").isNotNull() & F.col("occupancy_rate").isNotNull())
        .groupBy(F.col("name"), slot.alias("slot"))
        .agg(F.sum(tenths(F.col("occupancy_rate"))).alias("_s"), F.count(F.lit(1)).alias("_n"))
        .select("name", "slot", mean_tenths_half_even(F.col("_s"), F.col("_n")).alias("avg_occupancy_rate"))
    )


def facility_series(history_named: DataFrame, name: str = "Parking de l'Esplanade") -> DataFrame:
    rows = history_named.filter(F.col("name") == F.lit(name))
    order = [F.col("snapshot_time").asc(), F.col("parking_id").asc(), F.col("free_spaces").asc()]
    return with_position(rows, order).select(
        "position", "parking_id", "snapshot_time", "free_spaces", "occupied_spaces", "occupancy_rate", "temperature_c", "name"
    )


def distinct_names(history_named: DataFrame) -> DataFrame:
    names = history_named.filter(F.col("name").isNotNull()).select("name").distinct()
    return with_position(names, [F.col("name").asc()]).select("position", "name")


def _exact_mean(sum_tenths, count):
    return sum_tenths.cast("double") / (count.cast("double") * 10.0)


def weekly_occupancy_profile(facts: DataFrame, zone: str = timefmt.LOCAL_ZONE) -> DataFrame:
    """Mean rate per facility, local weekday (1 = Monday) and local hour."""
    local = timefmt.to_local(F.col("snapshot_time"), zone)
    return (
        facts.filter(F.col("occupancy_rate").isNotNull())
        .groupBy(
            "parking_id",
            (F.pmod(F.dayofweek(local) + 5, F.lit(7)) + 1).alias("weekday"),
            F.hour(local).alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("readings"), F.sum(tenths(F.col("occupancy_rate"))).alias("_s"))
        .select("parking_id", "weekday", "hour", "readings", _exact_mean(F.col("_s"), F.col("readings")).alias("avg_occupancy_rate"))
    )


def peak_hour(facts: DataFrame, zone: str = timefmt.LOCAL_ZONE) -> DataFrame:
    """The local hour with the highest mean rate per facility, ties by the earliest hour."""
    hourly = (
        facts.filter(F.col("occupancy_rate").isNotNull())
        .groupBy("parking_id", F.hour(timefmt.to_local(F.col("snapshot_time"), zone)).alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"), F.sum(tenths(F.col("occupancy_rate"))).alias("_s"))
        .withColumn("mean", _exact_mean(F.col("_s"), F.col("readings")))
    )
    best = F.max_by(F.struct("hour", "mean", "readings"), F.struct(F.col("mean"), -F.col("hour")))
    return hourly.groupBy("parking_id").agg(best.alias("b")).select(
        "parking_id", F.col("b.hour").alias("peak_hour"), F.col("b.mean").alias("avg_occupancy_rate"), F.col("b.readings").alias("readings")
    )


def site_service_level(facts: DataFrame) -> DataFrame:
    available = F.coalesce(F.col("is_open"), F.lit(False)) & ~F.coalesce(F.col("is_full"), F.lit(False))
    return facts.groupBy("parking_id").agg(
        F.count(F.lit(1)).alias("readings"),
        count_true(F.col("is_open")).alias("open_readings"),
        count_true(F.col("is_full")).alias("full_readings"),
        count_true(F.col("is_critical")).alias("critical_readings"),
        F.count_if(available).alias("_avail"),
    ).select(
        "parking_id", "readings", "open_readings", "full_readings", "critical_readings",
        (F.col("_avail") / F.col("readings")).alias("available_share"),
    )


def temperature_occupancy_correlation(facts: DataFrame) -> DataFrame:
    """Pearson correlation of attached temperature and rate per facility."""
    t = F.col("temperature_c").cast("double")
    r = F.col("occupancy_rate").cast("double")
    agg = (
        facts.filter(F.col("temperature_c").isNotNull() & F.col("occupancy_rate").isNotNull())
        .groupBy("parking_id")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.regr_sxy(r, t).alias("_tr"),
            F.regr_sxx(r, t).alias("_tt"),
            F.regr_syy(r, t).alias("_rr"),
            (F.min("temperature_c") == F.max("temperature_c")).alias("_flat_t"),
            (F.min("occupancy_rate") == F.max("occupancy_rate")).alias("_flat_r"),
        )
    )
    ok = (F.col("pairs") >= 2) & ~F.col("_flat_t") & ~F.col("_flat_r")
    # F.corr would stop the job with a division by zero at the first facility whose values never change.
    return agg.select("parking_id", "pairs", F.when(ok, F.col("_tr") / F.sqrt(F.col("_tt") * F.col("_rr"))).alias("correlation"))


def reporting_sites(facts: DataFrame, parkings: DataFrame, zone: str = timefmt.LOCAL_ZONE) -> DataFrame:
    """Distinct reporting facilities per local day and feed.

    Readings are reduced to one row per facility and day before the shuffle,
    so the exact count costs about as much as an estimate.
    """
    rows = facts.select("parking_id", F.to_date(timefmt.to_local(F.col("snapshot_time"), zone)).alias("day")).distinct()
    return rows.join(parkings.select("parking_id", "source"), "parking_id").groupBy("day", "source").agg(F.count(F.lit(1)).alias("sites"))


def occupancy_percentiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile rate per facility from a mergeable quantile summary."""
    rows = facts.filter(F.col("occupancy_rate").isNotNull())
    return rows.groupBy("parking_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("occupancy_rate", [0.5, 0.9], accuracy).alias("_p"),
    ).select(
        "parking_id", "readings",
        F.col("_p")[0].cast("decimal(5,1)").alias("p50"),
        F.col("_p")[1].cast("decimal(5,1)").alias("p90"),
    )


def stale_facilities(parkings: DataFrame, facts: DataFrame, as_of: str | _dt.datetime, hours: float = 2) -> DataFrame:
    """Facilities with no reading in the ``hours`` before ``as_of`` (or none at all)."""
    as_of_c = ts_lit(as_of)
    newest = facts.filter(F.col("snapshot_time") <= as_of_c).groupBy("parking_id").agg(F.max("snapshot_time").alias("newest"))
    rows = parkings.select("parking_id", "name", "source").join(newest, "parking_id", "left")
    silent = (F.unix_micros(as_of_c) - F.unix_micros(F.col("newest"))).cast("double") / 3.6e9
    return rows.filter(F.col("newest").isNull() | (F.col("newest") <= hours_before(as_of, hours))).select(
        "parking_id", "name", "source", "newest", silent.alias("silent_hours")
    )
