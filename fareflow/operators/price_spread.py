"""Quantiles of prices in any period, from one small stored summary a day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from fareflow.schema import PICKUP

#: Accuracy of the daily sketches: ranks are off by 0.3% at most in 99 of 100 cases, at some 40 KB a day.
SKETCH_SIZE = 2048
PROBS = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def daily_prices(silver: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``trip_date``, ``trips`` and a quantile sketch of what they cost, ``prices``.

    Summaries of separate days can be stored by separate runs, as days only ever
    meet in :func:`price_quantiles`.
    """
    return (
        silver.where(F.col(PICKUP).isNotNull())
        .groupBy(F.to_date(PICKUP).alias("trip_date"))
        .agg(
            F.count("total_amount").alias("trips"),
            F.kll_sketch_agg_double(F.col("total_amount").cast("double"), size).alias("prices"),
        )
    )


def price_quantiles(daily: DataFrame, periods: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """Trips and five quantiles of their price for each period, both ends included.

    Only merges the sketches of the period's days. Periods may overlap; those without
    trips have NULL quantiles. Each value is the price of some trip.
    """
    wanted = daily.sparkSession.createDataFrame(list(dict.fromkeys(periods)), "first_day date, last_day date")
    # one row for each period and day, so that days are matched by equality
    days = wanted.where("first_day <= last_day").select(
        "*", F.explode(F.sequence("first_day", "last_day")).alias("trip_date")
    )
    merged = (
        days.join(daily, "trip_date")
        .groupBy("first_day", "last_day")
        .agg(F.sum("trips").alias("n"), F.kll_merge_agg_double("prices").alias("prices"))
    )
    return wanted.join(merged, ["first_day", "last_day"], "left").select(
        "first_day",
        "last_day",
        F.coalesce("n", F.lit(0)).alias("trips"),
        *[F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(p))).alias(c) for c, p in PROBS.items()],
    )
