"""Daily demand forecasting and back-testing on the daily trip series.

The daily series has one row per calendar day, so these operators work on a
table of a few thousand rows at most, whatever the trip volume. The modelled
period runs from the first to the last day with a regular count, or as the
caller sets it; stray records outside it are left out and counted. Quiet days
inside it stay, and missing ones count as zero.

Methods:

* ``weekday_mean``: mean of the same weekday over the last ``weeks`` weeks,
  (the planning default).
* ``seasonal_naive``: the latest observed value of the same weekday.
* ``moving_avg_7d``: the mean of the last seven days, flat.

Bands hold about 95% of days. Their width comes from the spread of all recent
days around their weekday's mean, as one weekday has too few values of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Student's t for about 20 degrees of freedom: four weeks less a mean per weekday.
BAND_WIDTH = 2.1

METHODS = ("weekday_mean", "seasonal_naive", "moving_avg_7d")


def core_series(
    daily: DataFrame, min_share: float = 0.2, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Continuous ``(trip_date, trips)`` from ``start`` to ``end``.

    By default these are the first and the last regular day: one with at least
    ``min_share`` of the trips of a typical day, that on which the median trip
    falls when days are ordered by their count. Stray dates hold few trips, so
    they don't move it however many there are. Days without trips get 0.
    """
    known = daily.filter(F.col("trip_date").isNotNull()).select(
        "trip_date", F.col("daily_trip_count").cast("double").alias("trips")
    )
    typical = known.agg(F.percentile("trips", 0.5, F.col("trips").cast("long")).alias("m")).scalar()
    regular = known.filter(F.col("trips") >= F.lit(float(min_share)) * typical)
    span = regular.agg(
        F.coalesce(F.lit(start).cast("date"), F.min("trip_date")).alias("start"),
        F.coalesce(F.lit(end).cast("date"), F.max("trip_date")).alias("end"),
    ).where("start <= end")
    calendar = span.select(F.explode(F.sequence("start", "end")).alias("trip_date"))
    return (
        calendar.join(known, "trip_date", "left")
        .select("trip_date", F.coalesce("trips", F.lit(0.0)).alias("trips"))
    )


def trips_left_out(daily: DataFrame, series: DataFrame) -> DataFrame:
    """One row: the trips outside the modelled period, those without a date included."""
    total = daily.agg(F.coalesce(F.sum("daily_trip_count"), F.lit(0)).alias("n"))
    used = series.agg(F.coalesce(F.sum("trips"), F.lit(0.0)).alias("m"))
    return total.crossJoin(used).select((F.col("n") - F.col("m")).cast("long").alias("trips_left_out"))


def _weekday(c: Column) -> Column:
    return F.weekday(c)


def forecast(
    series: DataFrame,
    horizon: int = 7,
    weeks: int = 4,
    method: str = "weekday_mean",
    origin: Column | None = None,
) -> DataFrame:
    """Forecast the ``horizon`` days after ``origin`` (default: the series' last day).

    Only days up to the origin are used. Returns ``(forecast_date, horizon,
    method, forecast_trips, lower, upper)``.
    """
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}; use one of {METHODS}")
    if origin is None:
        origin = series.agg(F.max("trip_date")).scalar()
    history = series.filter(F.col("trip_date") <= origin)
    recent = history.filter(F.col("trip_date") > F.date_sub(origin, 7 * weeks))
    weekdays = recent.groupBy(_weekday(F.col("trip_date")).alias("wd")).agg(
        F.avg("trips").alias("mean"),
        F.max_by("trips", "trip_date").alias("latest"),
        F.count("trips").alias("n"),
        F.var_pop("trips").alias("var"),
    )
    spread = weekdays.agg(
        F.sqrt(F.try_divide(F.sum(F.col("var") * F.col("n")), F.sum(F.col("n") - 1).cast("double"))).alias("sd")
    ).scalar()
    future = series.sparkSession.range(1, horizon + 1).select(
        F.col("id").cast("int").alias("horizon"),
        F.date_add(origin, F.col("id").cast("int")).alias("forecast_date"),
    )
    if method == "moving_avg_7d":
        last7 = history.filter(F.col("trip_date") > F.date_sub(origin, 7))
        own = last7.agg(F.struct(F.avg("trips").alias("f"), F.stddev_samp("trips").alias("s")).alias("st")).scalar()
        out = future.select("*", own["f"].alias("forecast_trips"), own["s"].alias("sd"), F.lit(8 / 7).alias("more"))
    else:
        point, more = ("latest", F.lit(2.0)) if method == "seasonal_naive" else ("mean", 1 + 1 / F.col("n"))
        out = future.join(F.broadcast(weekdays), _weekday(F.col("forecast_date")) == F.col("wd"), "left").select(
            "forecast_date", "horizon", F.col(point).alias("forecast_trips"), spread.alias("sd"), more.alias("more")
        )
    # without two values of any weekday, the spread of a plain count
    sd = F.coalesce("sd", F.sqrt("forecast_trips"))
    band = BAND_WIDTH * sd * F.sqrt("more")
    return out.select(
        "forecast_date",
        "horizon",
        F.lit(method).alias("method"),
        F.col("forecast_trips").cast("double").alias("forecast_trips"),
        F.greatest(F.col("forecast_trips") - band, F.lit(0.0)).cast("double").alias("lower"),
        (F.col("forecast_trips") + band).cast("double").alias("upper"),
    )


def daily_demand_forecast(
    daily: DataFrame,
    horizon: int = 7,
    weeks: int = 4,
    min_share: float = 0.2,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Trips expected on each of the next ``horizon`` days, for driver planning."""
    series = core_series(daily, min_share, start, end)
    return (
        forecast(series, horizon, weeks, "weekday_mean")
        .crossJoin(trips_left_out(daily, series))
        .select(
            "forecast_date",
            F.date_format("forecast_date", "EEE").alias("day_of_week"),
            "horizon",
            "method",
            "forecast_trips",
            "lower",
            "upper",
            "trips_left_out",
        )
    )


def forecast_evaluation(daily: DataFrame, holdout: int = 14, weeks: int = 4, min_share: float = 0.2) -> DataFrame:
    """Back-test every method: forecast the last ``holdout`` days from the days
    before them and score against the actual counts.

    Returns per method: days scored, MAE, RMSE, MAPE (over days with trips),
    bias (mean forecast minus actual) and WAPE.
    """
    series = core_series(daily, min_share)
    end = series.agg(F.max("trip_date")).scalar()
    cutoff = F.date_sub(end, holdout)
    actual = series.filter(F.col("trip_date") > cutoff).select(
        F.col("trip_date").alias("forecast_date"), F.col("trips").alias("actual")
    )
    parts = [forecast(series, holdout, weeks, m, origin=cutoff) for m in METHODS]
    fc = parts[0]
    for p in parts[1:]:
        fc = fc.unionByName(p)
    err = F.col("forecast_trips") - F.col("actual")
    scored = fc.join(actual, "forecast_date", "inner")
    return scored.groupBy("method").agg(
        F.min("forecast_date").alias("holdout_start"),
        F.max("forecast_date").alias("holdout_end"),
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(F.col("actual") > 0, F.abs(err) / F.col("actual"))).alias("mape"),
        F.avg(err).alias("bias"),
        (F.sum(F.abs(err)) / F.sum("actual")).alias("wape"),
    )
