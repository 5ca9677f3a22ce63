"""Daily demand forecasting, checked on held-out days of a made-up series."""

import datetime as dt

import pytest

from fareflow.operators import forecast
from fareflow.plans import jobs

WEEKLY = [300, 320, 330, 340, 380, 260, 200]  # Monday..Sunday pattern


def _series(spark, days=70, stray=True):
    start = dt.date(2024, 1, 1)  # a Monday
    rows = [(start + dt.timedelta(days=i), WEEKLY[i % 7] + (i % 3)) for i in range(days)]
    if stray:  # a few stray records far from the period, and one without a date
        rows += [(dt.date(2009, 5, 1), 1), (dt.date(2031, 6, 6), 2), (None, 3)]
    return spark.createDataFrame(rows, "trip_date date, daily_trip_count long")


def test_forecast_follows_the_weekly_pattern(spark):
    out = forecast.daily_demand_forecast(_series(spark), horizon=7).orderBy("horizon").collect()
    assert [r["horizon"] for r in out] == list(range(1, 8))
    assert out[0]["forecast_date"] == dt.date(2024, 3, 11) and out[0]["day_of_week"] == "Mon"
    for r in out:
        wd = r["forecast_date"].weekday()
        assert abs(r["forecast_trips"] - WEEKLY[wd]) <= 3
        assert r["lower"] <= r["forecast_trips"] <= r["upper"]


def test_evaluation_scores_every_method_on_held_out_days(spark):
    scores = {r["method"]: r for r in forecast.forecast_evaluation(_series(spark), holdout=14).collect()}
    assert set(scores) == set(forecast.METHODS)
    for r in scores.values():
        assert r["days"] == 14 and r["holdout_end"] == dt.date(2024, 3, 10)
    # The weekly pattern is learnt by the weekday methods, not by a flat average.
    assert scores["weekday_mean"]["mape"] < 0.02
    assert scores["seasonal_naive"]["mape"] < 0.02
    assert scores["moving_avg_7d"]["mape"] > scores["weekday_mean"]["mape"]


def test_missing_days_count_as_zero(spark):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), 100) for i in range(28) if i != 10]
    daily = spark.createDataFrame(rows, "trip_date date, daily_trip_count long")
    series = forecast.core_series(daily).orderBy("trip_date").collect()
    assert len(series) == 28 and series[10]["trips"] == 0.0


def test_many_stray_dates_do_not_move_the_period(spark):
    stray = [(dt.date(2030, 1, 1) + dt.timedelta(days=i), 1) for i in range(400)]
    daily = _series(spark).unionByName(spark.createDataFrame(stray, "trip_date date, daily_trip_count long"))
    out = forecast.daily_demand_forecast(daily).orderBy("horizon").collect()
    assert out[0]["forecast_date"] == dt.date(2024, 3, 11)
    assert out[0]["trips_left_out"] == 400 + 6
    assert all(r["lower"] < r["forecast_trips"] < r["upper"] for r in out)


def test_the_caller_can_set_the_period(spark):
    daily = _series(spark, stray=False)
    series = forecast.core_series(daily, start="2024-01-08", end="2024-02-04")
    assert series.count() == 28
    out = forecast.daily_demand_forecast(daily, end="2024-02-04").orderBy("horizon").first()
    assert out["forecast_date"] == dt.date(2024, 2, 5)


def test_forecast_of_given_tables_starts_after_their_quarter(spark, data_root):
    for size in ("sf0.001", "sf0.1"):
        first = jobs.daily_demand_forecast(spark, f"{data_root}/{size}").orderBy("horizon").first()
        assert first["forecast_date"] == dt.date(2020, 1, 1)
