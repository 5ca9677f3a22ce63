"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIPS = "trip_records"
TEXT_LINES = "trip_text_rows"
ZONES = "taxi_zones"
HISTORY = "demand_history"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a table read as fewer tasks than the cluster has cores.

    A small table stored as one Parquet row group is read by a single task,
    leaving every other core idle for CPU-heavy steps such as text parsing.
    Tables read as many tasks (any large table) are returned unchanged, and
    filters and column pruning still reach the scan below the exchange. Light
    row work is better left unspread: the exchange would cost more than it
    saves.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, TRIPS)


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing-file lines, spread over all cores: parsing them is CPU-bound."""
    return spread(load(spark, data_dir, TEXT_LINES))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, ZONES)
