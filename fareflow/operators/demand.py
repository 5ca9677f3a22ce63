"""Hourly demand per zone over all periods: kept current, summed at every level, watched for shifts.

Earlier periods survive as counts, recent ones as trips. Both become rows of one kind:
``trip_date``, ``hour``, ``PULocationID``, ``trips`` and ``revenue``. Several rows of
the same cell add up, so a correction is one more row, which may be negative.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fareflow.functions.trip import weekday_name
from fareflow.operators.broadcast import broadcast_if_small
from fareflow.operators.planning import with_zone
from fareflow.schema import PICKUP

CELL = ("trip_date", "hour", "PULocationID")
_COLUMNS = (*CELL, "trips", "revenue")


def trip_demand(silver: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One demand row for each cleaned trip picked up from ``first`` to ``last``."""
    date = F.to_date(PICKUP)
    return silver.where(date.between(F.lit(first), F.lit(last))).select(
        date.alias("trip_date"),
        F.hour(PICKUP).alias("hour"),
        "PULocationID",
        F.lit(1).cast("long").alias("trips"),
        F.col("total_amount").cast("double").alias("revenue"),
    )


def originals_and_corrections(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first row of each cell by ``history_id``, and those that came later to correct it."""
    first = F.min("history_id").over(Window.partitionBy(*CELL))
    marked = history.withColumn("_later", F.col("history_id") > first)
    return marked.where("not _later").select(*_COLUMNS), marked.where("_later").select(*_COLUMNS)


def add_up(rows: DataFrame) -> DataFrame:
    """One row for each cell; ``trips_without_revenue`` are those whose revenue is NULL or NaN.

    Takes demand rows, of which none needs that column, or cells from before.
    """
    if "trips_without_revenue" not in rows.columns:
        paid = F.col("revenue").isNotNull() & ~F.isnan("revenue")
        rows = rows.withColumn("trips_without_revenue", F.when(paid, 0).otherwise(F.col("trips"))).withColumn(
            "revenue", F.when(paid, F.col("revenue"))
        )
    return rows.groupBy(*CELL).agg(*[F.sum(c).alias(c) for c in ("trips", "revenue", "trips_without_revenue")])


def current(cells: DataFrame) -> DataFrame:
    """Cells with demand. Those that corrections brought to 0 are stored, as more may follow."""
    return cells.where("trips != 0")


def _newest(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The stored cells of each date from its newest load, or its newest before one."""
    stored = spark.read.parquet(path)
    if before is not None:
        stored = stored.where(F.col("load") < before)
    newest = stored.groupBy("trip_date").agg(F.max("load").alias("load"))
    return stored.join(broadcast_if_small(newest), ["trip_date", "load"])


def work_in(spark: SparkSession, path: str, rows: DataFrame, load: int) -> None:
    """Add demand rows to the table at ``path``, writing only the dates they touch.

    ``load`` numbers the deliveries upwards, from 0 for the first, which makes the
    table. Each has a folder with all cells of the dates it touches, and reads take
    every date from the newest one that has it. So other dates stay as stored, a load
    that broke off can be repeated, and readers never miss a date. Rows without a date
    count nowhere.
    """
    cells = add_up(rows.where("trip_date is not null"))
    if load > 0:
        dates = broadcast_if_small(rows.select("trip_date").distinct())
        before = _newest(spark, path, before=load).join(dates, "trip_date", "left_semi")
        cells = add_up(before.select(*cells.columns).unionByName(cells))
    cells.sortWithinPartitions("trip_date").write.mode("overwrite").parquet(f"{path}/load={int(load)}")


def hourly_demand(spark: SparkSession, path: str) -> DataFrame:
    """The current demand table: a row for each date, hour and zone with demand."""
    return current(_newest(spark, path)).select(*CELL, "trips", "revenue", "trips_without_revenue")


def demand_cube(demand: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per zone, borough and city, by month and weekday, with all subtotals.

    ``month`` and ``day_of_week`` are NULL in totals over all of them. Revenue is NULL
    where none is known. Zones that the zone table lacks form a borough NULL.
    """
    sums = demand.groupBy(
        "PULocationID", F.trunc("trip_date", "month").alias("month"), weekday_name("trip_date").alias("day_of_week")
    ).agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
    placed = with_zone(sums, zones, "PULocationID", {"Borough": "Borough"})
    areas = (("Borough", "PULocationID"), ("Borough",), ())
    times = ((), ("month",), ("day_of_week",), ("month", "day_of_week"))
    level = (
        F.when(F.grouping("PULocationID") == 0, "zone").when(F.grouping("Borough") == 0, "borough").otherwise("city")
    )
    return (
        placed.groupingSets([[*a, *t] for a in areas for t in times], "Borough", "PULocationID", "month", "day_of_week")
        .agg(level.alias("level"), F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
        .select("level", "Borough", "PULocationID", "month", "day_of_week", "trips", "revenue")
    )


def level_changes(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where to cut a series so that squared distances to stretch means, plus a penalty a cut, are least.

    Stretches have at least ``shortest`` values; a shorter series isn't cut.
    """
    n = len(values)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    best = np.full(n + 1, np.inf)
    best[0], came_from = -penalty, np.zeros(n + 1, int)
    for end in range(min(shortest, n), n + 1):
        starts = np.arange(max(end - shortest, 0) + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = best[starts] + spread + penalty
        came_from[end] = int(total.argmin())
        best[end] = total[came_from[end]]
    cuts, at = [], came_from[n]
    while at > 0:
        cuts.append(int(at))
        at = came_from[at]
    return cuts[::-1]


def demand_shifts(
    demand: DataFrame, first_monday: dt.date, weeks: int, shortest: int = 4, penalty: float = 12.0
) -> DataFrame:
    """The weeks in which a zone's demand moved to another lasting level.

    Levels are compared by twice the square root of weekly trips, whose scatter is
    alike for busy and quiet zones. Weeks without demand count as 0. Each zone's
    weeks, ``weeks`` numbers, are cut in one go.
    """
    if first_monday.weekday() != 0:
        raise ValueError(f"{first_monday} is no Monday")
    week = F.floor(F.datediff("trip_date", F.lit(first_monday)) / 7).cast("int")
    weekly = (
        demand.withColumn("week", week)
        .where(F.col("week").between(0, weeks - 1))
        .groupBy("PULocationID", "week")
        .agg(F.sum("trips").alias("trips"))
    )

    def cut(zone: pd.DataFrame) -> pd.DataFrame:
        trips = np.zeros(weeks)
        trips[zone["week"]] = zone["trips"].clip(lower=0)
        cuts = level_changes(2 * np.sqrt(trips), shortest, penalty)
        means = [part.mean() for part in np.split(trips, cuts)]
        return pd.DataFrame(
            {
                "PULocationID": zone["PULocationID"].iloc[0],
                "week_start": pd.Series([first_monday + dt.timedelta(weeks=c) for c in cuts], dtype=object),
                "trips_before": means[:-1],
                "trips_after": means[1:],
            }
        )

    return weekly.groupBy("PULocationID").applyInPandas(
        cut, "PULocationID int, week_start date, trips_before double, trips_after double"
    )
