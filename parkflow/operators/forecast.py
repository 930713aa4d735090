"""Occupancy forecast and profile clustering.

The forecast is a per-facility seasonal model fitted with grouped
aggregates only: the mean free spaces per local (weekday, hour), plus a
linear temperature effect on what is left over, fitted per facility from
the same means (covariance over variance). Future hours take the latest good weather
reading as their temperature. Every step is a grouped aggregate or a join,
so a facility with very many readings is reduced before any shuffle.

Clustering groups facilities by their weekly occupancy profile (168 local
weekday-hour means) with Spark ML's k-means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.functions import timefmt
from parkflow.operators.common import stored

CRITICAL_FREE = 20


def _slot(ts, zone: str = timefmt.LOCAL_ZONE):
    local = timefmt.to_local(ts, zone)
    return (F.pmod(F.dayofweek(local) + 5, F.lit(7)) + 1).alias("weekday"), F.hour(local).alias("hour")


def weekly_cells(facts: DataFrame) -> DataFrame:
    """Per facility, local weekday and hour: what the forecast needs to know of the readings.

    ``base`` and ``n`` are of all readings with free spaces; the ``m`` of them that
    carry a temperature give the means ``y`` and ``t``, covariance and variance.
    """
    free, temperature = F.col("free_spaces").cast("double"), F.col("temperature_c").cast("double")
    paired = F.when(free.isNotNull(), temperature)
    return facts.groupBy("parking_id", *_slot(F.col("snapshot_time"))).agg(
        F.max("snapshot_time").alias("last_reading"), F.avg(free).alias("base"), F.count(free).alias("n"),
        F.count(paired).alias("m"), F.avg(F.when(temperature.isNotNull(), free)).alias("y"), F.avg(paired).alias("t"),
        F.covar_pop(free, temperature).alias("cov"), F.var_pop(paired).alias("var"),
        F.min(paired).alias("t_min"), F.max(paired).alias("t_max"),
    )


def fit_profile(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Seasonal means per (facility, weekday, hour) and a temperature slope per facility.

    The slope is that of each reading's distance from its seasonal mean, put
    together from the cells' own means, covariances and variances.
    """
    profile = cells.where("n > 0").select("parking_id", "weekday", "hour", "base", "n")
    off, t, m = F.col("y") - F.col("base"), F.col("t"), F.col("m")

    def mean(c):
        return F.sum(m * c) / F.sum(m)

    slope = cells.where("m > 0").groupBy("parking_id").agg(
        (mean(F.col("cov") + off * t) - mean(off) * mean(t)).alias("cov"), (mean(F.col("var") + t * t) - mean(t) * mean(t)).alias("var"),
        (F.min("t_min") < F.max("t_max")).alias("varies"), mean(t).alias("t_mean"),
    ).select("parking_id", F.when(F.col("varies") & (F.col("var") > 0), F.col("cov") / F.col("var")).otherwise(0.0).alias("slope"), "t_mean")
    return profile, slope


def forecast(facts: DataFrame, weather: DataFrame, parkings: DataFrame, horizon_hours: int = 6, as_of=None) -> DataFrame:
    """Expected free spaces per facility for each of the next ``horizon_hours`` hours.

    An hour of the week without history takes the facility's mean for that
    hour of day, else its overall mean; without any history the expectation
    is NULL and there is no warning.
    """
    history = facts if as_of is None else facts.filter(F.col("snapshot_time") <= as_of)
    cells = stored(weekly_cells(history), "weekly-cells")
    profile, slope = fit_profile(cells)
    good = weather.filter(F.col("scrape_error") == F.lit(False))
    if as_of is not None:
        good = good.filter(F.col("scraped_at") <= as_of)
    # two scalars (one aggregated row each) anchor the forecast grid
    t0 = cells.agg(F.date_trunc("hour", F.max("last_reading"))).first()[0]
    temp_now = good.agg(F.max_by("temperature_c", "scraped_at").cast("double")).first()[0]
    if t0 is None:
        t0 = 0
    grid = cells.select("parking_id").distinct().select(
        "parking_id", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("horizon_hours"),
    ).withColumns({
        "forecast_time": F.lit(t0).cast("timestamp") + F.make_dt_interval(hours=F.col("horizon_hours")),
        "temp_now": F.lit(temp_now).cast("double"),
    })
    wd, hr = _slot(F.col("forecast_time"))
    grid = grid.select("parking_id", "horizon_hours", "forecast_time", "temp_now", wd, hr)
    by_hour = profile.groupBy("parking_id", "hour").agg((F.sum(F.col("base") * F.col("n")) / F.sum("n")).alias("hour_mean"))
    overall = profile.groupBy("parking_id").agg((F.sum(F.col("base") * F.col("n")) / F.sum("n")).alias("mean"))
    pred = grid.join(profile, ["parking_id", "weekday", "hour"], "left").join(slope, "parking_id", "left")
    pred = pred.join(by_hour, ["parking_id", "hour"], "left").join(overall, "parking_id", "left")
    pred = pred.withColumn("base", F.coalesce("base", "hour_mean", "mean"))
    cap = parkings.select("parking_id", "total_spaces")
    value = F.col("base") + F.coalesce(F.col("slope"), F.lit(0.0)) * (F.coalesce(F.col("temp_now"), F.col("t_mean")) - F.col("t_mean"))
    value = F.coalesce(value, F.col("base"))
    out = pred.join(cap, "parking_id", "left").select(
        "parking_id", "forecast_time", "horizon_hours",
        F.when(value.isNotNull(), F.least(F.greatest(F.lit(0.0), value), F.col("total_spaces").cast("double"))).alias("expected_free_spaces"),
        "total_spaces",
    )
    return out.withColumn("warn_critical", F.coalesce(F.col("expected_free_spaces") <= CRITICAL_FREE, F.lit(False)))


def _faded_mean(hours: DataFrame, keys: list[str], days: float, name: str) -> DataFrame:
    """Mean of ``free`` per ``keys`` in which a value's weight fades over ``days``.

    Ages count from the newest value of each group: that changes no mean, and
    the weights of a group that ended long ago do not vanish together.
    """
    weight = F.exp((F.min("age").over(Window.partitionBy(*keys)) - F.col("age")) / days)
    hours = hours.select(*keys, "free", weight.alias("weight"))
    weight = F.col("weight")
    return hours.groupBy(*keys).agg((F.sum(weight * F.col("free")) / F.sum(weight)).alias(name))


def backtest(facts: DataFrame, as_of, fade_days: float = 20.0, recent_days: float = 0.7, seasonal_share: float = 0.75) -> DataFrame:
    """Forecast the 24 hours from ``as_of`` on from earlier facts only, beside what happened.

    The forecast mixes the faded mean of the same hour of the week with that
    of the same hour of the last days. An hour without either takes the
    facility's mean; a facility without earlier readings has no forecast.
    ``naive_free`` repeats the value of 24 hours before.
    """
    start = F.lit(as_of).cast("timestamp")
    end = start + F.make_dt_interval(days=F.lit(1))
    rows = facts.where(F.col("free_spaces").isNotNull() & (F.col("snapshot_time") < end))
    hour = F.date_trunc("hour", "snapshot_time")
    # An as_of within an hour splits that hour's readings.
    means = rows.groupBy("parking_id", hour.alias("hour_bucket"), (F.col("snapshot_time") >= start).alias("later")).agg(F.avg("free_spaces").alias("free"))
    means = stored(means.select("*", *_slot(F.col("hour_bucket"))), "hourly-means")
    past = means.where("not later").withColumn("age", (F.unix_seconds(start) - F.unix_seconds("hour_bucket")) / 86400)
    naive = past.select("parking_id", (F.col("hour_bucket") + F.make_dt_interval(days=F.lit(1))).alias("hour_bucket"), F.col("free").alias("naive_free"))
    joined = (
        means.where("later")
        .join(naive, ["parking_id", "hour_bucket"], "left")
        .join(_faded_mean(past, ["parking_id", "weekday", "hour"], fade_days, "weekly"), ["parking_id", "weekday", "hour"], "left")
        .join(_faded_mean(past, ["parking_id", "hour"], recent_days, "recent"), ["parking_id", "hour"], "left")
        .join(_faded_mean(past, ["parking_id"], fade_days, "overall"), "parking_id", "left")
    )
    mixed = seasonal_share * F.col("weekly") + (1 - seasonal_share) * F.col("recent")
    expected = F.coalesce(mixed, "recent", "overall")
    return joined.select(
        "parking_id", "hour_bucket", F.col("free").alias("actual_free"), "naive_free",
        F.when(expected.isNotNull(), F.greatest(expected, F.lit(0.0))).alias("predicted_free"),
    )


def profile_clusters(facts: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means over each facility's 168-slot weekly occupancy profile (gaps filled with its mean)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    rows = facts.filter(F.col("occupancy_rate").isNotNull())
    wd, hr = _slot(F.col("snapshot_time"))
    cells = rows.groupBy("parking_id", wd, hr).agg(F.avg(F.col("occupancy_rate").cast("double")).alias("m"))
    cells = cells.withColumn("slot", (F.col("weekday") - 1) * 24 + F.col("hour"))
    overall = cells.groupBy("parking_id").agg(F.avg("m").alias("mean"), F.map_from_entries(F.collect_list(F.struct("slot", "m"))).alias("cells"))
    vec = F.transform(F.sequence(F.lit(0), F.lit(167)), lambda s: F.coalesce(F.element_at(F.col("cells"), s), F.col("mean")) / 100.0)
    # The clustering reads the profiles many times.
    profiles = stored(overall.select("parking_id", vec.alias("profile")), "weekly-profiles")
    feats = profiles.select("parking_id", array_to_vector("profile").alias("features"))
    n = feats.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    return model.transform(feats).select("parking_id", F.col("cluster").cast("int").alias("cluster"))
