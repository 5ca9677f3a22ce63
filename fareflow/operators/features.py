"""Operators that add derived trip columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fareflow.functions import trip as X
from fareflow.schema import DROPOFF, PICKUP


def with_trip_duration(
    df: DataFrame, name: str = "trip_duration", whole_seconds: bool = False
) -> DataFrame:
    """Add dropoff minus pickup in minutes (fractional; NULL if either is NULL)."""
    return df.withColumn(name, X.trip_minutes(PICKUP, DROPOFF, whole_seconds))


def with_weekday_calendar(df: DataFrame) -> DataFrame:
    """Add ``hour``, ``day_of_week`` (Mon..Sun) and integer ``weekend``."""
    return df.withColumns(
        {"hour": X.pickup_hour(), "day_of_week": X.weekday_name(), "weekend": X.weekend_int()}
    )


def with_index_calendar(df: DataFrame) -> DataFrame:
    """Add ``hour``, ``day_of_week`` (Monday 0 .. Sunday 6) and boolean ``is_weekend``."""
    return df.withColumns(
        {"hour": X.pickup_hour(), "day_of_week": X.weekday_index(), "is_weekend": X.is_weekend()}
    )


def with_speed_per_hour(
    df: DataFrame, minutes: str = "trip_duration", name: str = "avg_speed_kmh"
) -> DataFrame:
    return df.withColumn(name, X.speed_per_hour("trip_distance", minutes))


def with_speed_per_minute(
    df: DataFrame, minutes: str = "trip_duration", name: str = "avg_speed"
) -> DataFrame:
    return df.withColumn(name, X.speed_per_minute("trip_distance", minutes))


def with_co2(
    df: DataFrame, factor: float = X.CO2_FACTOR, name: str = "co2_emissions_kg", as_float: bool = False
) -> DataFrame:
    """Add distance times ``factor``; ``as_float`` stores it as 32-bit float."""
    value = X.co2("trip_distance", factor)
    return df.withColumn(name, value.cast("float") if as_float else value)


def with_date_parts(df: DataFrame) -> DataFrame:
    return df.withColumns({"pickup_year": X.pickup_year(), "trip_date": X.trip_date()})
