"""Trip feature expressions: duration, calendar parts, speed and CO2.

Timestamps are naive wall-clock values (``timestamp_ntz``); all arithmetic is
done on them directly, so the session time zone and daylight-saving changes
never shift a result.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from fareflow.schema import DROPOFF, PICKUP

# Grams-sized CO2 factor per distance unit used by the standard profile; the
# output keeps its historical "kg" name. Pass 0.170 for kilograms.
CO2_FACTOR = 170.0

def _epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 of a naive timestamp, exact to the microsecond."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (ts - epoch).cast("decimal(20,6)")


def trip_minutes(
    pickup: Column | str = PICKUP, dropoff: Column | str = DROPOFF, whole_seconds: bool = False
) -> Column:
    """Dropoff minus pickup in fractional minutes; NULL if either is NULL.

    With ``whole_seconds`` each timestamp is first cut to its whole second.
    Zero and negative durations are kept.
    """
    p = F.col(pickup) if isinstance(pickup, str) else pickup
    d = F.col(dropoff) if isinstance(dropoff, str) else dropoff
    if whole_seconds:
        secs = F.floor(_epoch_seconds(d)) - F.floor(_epoch_seconds(p))
    else:
        secs = (d - p).cast("decimal(20,6)")
    return (secs.cast("double") / F.lit(60.0)).cast("double")


def pickup_hour(ts: str = PICKUP) -> Column:
    """Wall-clock hour 0 to 23."""
    return F.hour(F.col(ts)).cast("int")


def weekday_name(ts: str = PICKUP) -> Column:
    """English three-letter weekday name, Mon to Sun, independent of locale."""
    names = F.array(*[F.lit(n) for n in ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")])
    day = F.weekday(F.col(ts))
    # element_at with a NULL index does not give NULL here, so guard it.
    return F.when(day.isNotNull(), F.element_at(names, day + 1))


def weekday_index(ts: str = PICKUP) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(F.col(ts)).cast("int")


def is_weekend(ts: str = PICKUP) -> Column:
    """Saturday or Sunday; false (never NULL) for a missing pickup."""
    return F.coalesce(F.weekday(F.col(ts)) >= 5, F.lit(False))


def weekend_int(ts: str = PICKUP) -> Column:
    return is_weekend(ts).cast("int")


def speed_per_hour(distance: str, minutes: str) -> Column:
    """Distance per hour; 0 when the duration is missing or not positive."""
    m = F.col(minutes)
    return F.when(m > 0, F.col(distance).cast("double") / (m / F.lit(60.0))).otherwise(F.lit(0.0))


def speed_per_minute(distance: str, minutes: str) -> Column:
    """Distance per minute; NULL when the duration is missing or not positive."""
    m = F.col(minutes)
    return F.when(m > 0, F.col(distance).cast("double") / m)


def co2(distance: str = "trip_distance", factor: float = CO2_FACTOR) -> Column:
    return F.col(distance).cast("double") * F.lit(float(factor))


def pickup_year(ts: str = PICKUP) -> Column:
    return F.year(F.col(ts)).cast("int")


def trip_date(ts: str = PICKUP) -> Column:
    return F.col(ts).cast("date")
