"""How many drivers are busy, and how many tomorrow needs.

A trip keeps one driver busy from its pickup up to its dropoff. Trips are cut at
hour boundaries and summed per instant before any ordering, and running totals
are kept minute by minute, so a busy hour never meets in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from fareflow.functions.values import is_floating
from fareflow.operators.cleaning import all_of, business_rules_condition
from fareflow.schema import DROPOFF, EHAIL_FEE, PICKUP, numeric_columns

MAX_MINUTES = 1440
#: Past days that a plan looks back on.
PLAN_DAYS = 28

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MINUTE = 60_000_000
HOUR = 60 * MINUTE


def micros(name: str) -> Column:
    return (F.expr(f"CAST({name} - {_EPOCH} AS DECIMAL(20, 6))") * 1_000_000).cast("long")


def real_trips(raw: DataFrame, max_minutes: int = MAX_MINUTES) -> DataFrame:
    """Each trip once, recorded with or without codes, if it took a believable time.

    Rows equal in all columns are one trip. The cleaning rules apply, but a NULL
    passes them: many real trips come without codes. NaN fails.
    """
    fields = {f.name: f.dataType for f in raw.schema.fields}
    not_negative = all_of(
        F.coalesce((F.col(c) >= 0) & ~F.isnan(c) if is_floating(fields[c]) else F.col(c) >= 0, F.lit(True))
        for c in numeric_columns(raw.schema, (EHAIL_FEE,))
    )
    length = F.col(DROPOFF) - F.col(PICKUP)
    return raw.dropDuplicates().where(
        not_negative
        & F.coalesce(business_rules_condition(), F.lit(True))
        & (F.col(DROPOFF) > F.col(PICKUP))
        & (length <= F.expr(f"INTERVAL '{int(max_minutes)}' MINUTE"))
    )


def busy_drivers(trips: DataFrame) -> DataFrame:
    """Per hour with a trip under way: the most at one instant, driving time and pickups.

    ``trips`` need both timestamps, the dropoff after the pickup.
    """
    p, d, hour = F.col("p"), F.col("d"), F.col("hour")
    start, end = F.greatest(p, hour), F.least(d, hour + HOUR)
    pieces = trips.select(micros(PICKUP).alias("p"), micros(DROPOFF).alias("d")).select(
        "p", "d", F.explode(F.sequence(p - F.pmod(p, F.lit(HOUR)), d - 1, F.lit(HOUR).cast("long"))).alias("hour")
    )

    def change(at: Column, by: int, busy: Column, started: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(by).alias("change"), busy.alias("busy"), started.alias("started"))

    none = F.lit(0)
    changes = pieces.select(
        "hour",
        F.inline(
            F.array(
                change(start, 1, end - start, (p >= hour).cast("int")),
                change(end, -1, none.cast("long"), none),
            )
        ),
    )
    instants = changes.groupBy("hour", "at").agg(*[F.sum(c).alias(c) for c in ("change", "busy", "started")])
    minute = F.floor((F.col("at") - hour) / MINUTE)
    in_minute = Window.partitionBy("hour", "minute").orderBy("at")
    minutes = (
        instants.withColumn("minute", minute)
        .withColumn("level", F.sum("change").over(in_minute))
        .groupBy("hour", "minute")
        .agg(F.max("level").alias("top"), *[F.sum(c).alias(c) for c in ("change", "busy", "started")])
    )
    before = F.sum("change").over(Window.partitionBy("hour").orderBy("minute")) - F.col("change")
    return (
        minutes.withColumn("top", F.col("top") + before)
        .groupBy("hour")
        .agg(F.max("top").alias("peak"), F.sum("busy").alias("busy"), F.sum("started").alias("started"))
        .select(
            F.expr(f"{_EPOCH} + make_dt_interval(0, CAST(hour DIV {HOUR} AS INT))").alias("hour_start"),
            F.col("peak").alias("peak_drivers"),
            (F.col("busy") / float(HOUR)).alias("busy_hours"),
            F.col("started").alias("trips_started"),
        )
    )


def plan_days(first: dt.date, last: dt.date) -> tuple[dt.date, list[dt.date]]:
    """The day after a period, and the days to learn from: its weekday in the last four weeks.

    A period of under a week has no such day, so all its days count.
    """
    if last < first:
        raise ValueError("the period ends before it starts")
    plan_date = last + dt.timedelta(days=1)
    weeks = [plan_date - dt.timedelta(days=n) for n in range(7, PLAN_DAYS + 1, 7)]
    days = [d for d in weeks if d >= first] or [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    return plan_date, days


def driver_plan(trips: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Expected pickups and drivers needed in each hour of the day after ``last``.

    Both are the mean of the same hour on the same weekday over the last four
    weeks of the period, drivers rounded up; hours without trips count as 0. See
    ``plan_days`` for short periods.
    """
    plan_date, days = plan_days(first, last)
    day = F.to_date(PICKUP)
    hours = busy_drivers(trips.where(day.between(F.lit(first), F.lit(last))))
    known = (
        hours.where(F.to_date("hour_start").isin(days))
        .groupBy(F.hour("hour_start").alias("hour"))
        .agg(F.sum("trips_started").alias("trips"), F.sum("peak_drivers").alias("drivers"))
    )
    clock = trips.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    mean = {c: F.coalesce(F.col(c), F.lit(0)) / float(len(days)) for c in ("trips", "drivers")}
    return clock.join(known, "hour", "left").select(
        F.lit(plan_date).alias("plan_date"),
        "hour",
        mean["trips"].alias("expected_trips"),
        F.ceil(mean["drivers"]).alias("drivers_needed"),
    )


def zone_forecast(trips: DataFrame, zones: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Expected pickups on the day after ``last`` per zone, per borough and for the city.

    The mean of the days that ``plan_days`` names, for all known zones and any other
    with a trip in the period. Every zone uses the same days, so that zones add up to
    their borough and boroughs to the city, and no total leaves the range of those days.
    """
    plan_date, days = plan_days(first, last)
    day = F.to_date(PICKUP)
    counts = (
        trips.where(day.between(F.lit(first), F.lit(last)))
        .groupBy("PULocationID")
        .agg((F.count_if(day.isin(days)) / float(len(days))).alias("mean"))
    )
    places = zones.select(F.col("LocationID").alias("PULocationID"), "Borough")
    expected = places.join(counts, "PULocationID", "full").withColumn("mean", F.coalesce("mean", F.lit(0.0)))
    level = (
        F.when(F.grouping("PULocationID") == 0, "zone").when(F.grouping("Borough") == 0, "borough").otherwise("city")
    )
    return (
        expected.groupingSets([["Borough", "PULocationID"], ["Borough"], []], "Borough", "PULocationID")
        .agg(level.alias("level"), F.sum("mean").alias("expected_trips"))
        .select(F.lit(plan_date).alias("plan_date"), "level", "Borough", "PULocationID", "expected_trips")
    )
