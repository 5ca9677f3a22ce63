"""The strict profile: double-precision bronze and silver with exact clipping,
the surcharge-era rule and checks before every store; daily gold."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from fareflow.functions.text import parse_timestamp
from fareflow.operators import cleaning, features, marts, outliers, quality
from fareflow.plans.standard import published_counts
from fareflow.schema import DROPOFF, EHAIL_FEE, PICKUP, require_columns
from fareflow.sources import layers, relational

DURATION = "trip_duration_min"


@dataclass(frozen=True)
class StrictOutputs:
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root.rstrip('/')}/bronze/taxi_trips"

    @property
    def silver(self) -> str:
        return f"{self.root.rstrip('/')}/silver/taxi_trips"


def _as_timestamp(df: DataFrame, name: str) -> DataFrame:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return df
    if isinstance(dtype, T.StringType):
        return df.withColumn(name, parse_timestamp(F.col(name)))
    return df.withColumn(name, F.col(name).try_cast("timestamp_ntz"))


def bronze_strict(raw: DataFrame) -> DataFrame:
    """Drop ``ehail_fee`` (it must exist), reject missing or negative numbers,
    read timestamps (unreadable ones become NULL), keep double precision."""
    require_columns(raw.columns, where="trip input")
    df = cleaning.drop_columns(raw, [EHAIL_FEE], strict=True)
    df = cleaning.non_negative_rows(df)
    for ts in (PICKUP, DROPOFF):
        df = _as_timestamp(df, ts)
    return df


def silver_strict(bronze: DataFrame) -> DataFrame:
    """Duration and speed, exact clipping of fare and duration over all bronze
    rows, then the business and surcharge-era rules."""
    df = features.with_trip_duration(bronze, name=DURATION)
    df = features.with_speed_per_hour(df, minutes=DURATION)
    df = outliers.clip(df, ["fare_amount", DURATION], 0.05, 0.95, method="linear")
    df = cleaning.business_rules(df)
    return cleaning.surcharge_era(df)


def daily_gold(silver: DataFrame) -> DataFrame:
    return marts.daily_trips(silver)


def run_bronze(raw: DataFrame, out: StrictOutputs) -> None:
    layers.write_parquet(bronze_strict(raw), out.bronze)


def run_silver(spark: SparkSession, out: StrictOutputs) -> DataFrame:
    """Build silver from the stored bronze; return the stored rows, or raise and keep the old ones."""
    silver = silver_strict(layers.read_parquet(spark, out.bronze))
    return layers.write_checked(silver, out.silver, lambda rows: quality.enforce(quality.silver_checks(rows)))


def publish_strict(spark: SparkSession, raw: DataFrame, out: StrictOutputs, target) -> DataFrame:
    """Bronze, silver, daily gold; replace ``silver_taxi_trips`` and
    ``gold_daily_trips`` in batches of 10,000 rows; report their row counts."""
    run_bronze(raw, out)
    silver = run_silver(spark, out)
    relational.publish_stored(spark, target, "silver_taxi_trips", out.silver)
    relational.publish(daily_gold(silver), target, "gold_daily_trips", mode="replace", batch_size=relational.BATCH_SIZE)
    return published_counts(spark, target, ["silver_taxi_trips", "gold_daily_trips"])
