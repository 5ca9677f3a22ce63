"""Small hand-made trip tables for tests (all rows are made up)."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import DataFrame, SparkSession

from fareflow.schema import RAW_COLUMNS, RAW_SCHEMA

BASE = {
    "VendorID": 1,
    "lpep_pickup_datetime": dt.datetime(2021, 7, 3, 10, 0, 0),
    "lpep_dropoff_datetime": dt.datetime(2021, 7, 3, 10, 30, 0),
    "store_and_fwd_flag": "N",
    "RatecodeID": 1,
    "PULocationID": 74,
    "DOLocationID": 75,
    "passenger_count": 1,
    "trip_distance": 6.0,
    "fare_amount": 20.0,
    "extra": 0.0,
    "mta_tax": 0.0,
    "tip_amount": 0.0,
    "tolls_amount": 0.0,
    "ehail_fee": None,
    "improvement_surcharge": 0.3,
    "total_amount": 20.3,
    "payment_type": 1,
    "trip_type": 1,
    "congestion_surcharge": 0.0,
}


def trip(**changes) -> tuple:
    row = dict(BASE)
    row.update(changes)
    return tuple(row[c] for c in RAW_COLUMNS)


def trips(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMA)


def plan_text(df: DataFrame) -> str:
    """The formatted physical plan of ``df``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()
