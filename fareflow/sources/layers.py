"""Stored medallion layers: whole-table overwrite and read-back by path.

The table format is a parameter. Parquet is the default; a transactional
format such as ``delta`` is passed straight to Spark and needs its connector
on the classpath. Overwrites are unpartitioned unless a layout is asked for.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

DEFAULT_FORMAT = "parquet"


class LayerNotFoundError(FileNotFoundError):
    """Raised when a layer is read before it has been built."""


def write_layer(
    df: DataFrame,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
) -> None:
    """Replace the layer at ``path`` with ``df``'s rows and schema.

    Parent folders are created; no index column is added. Earlier rows and
    columns are gone afterwards, even when the schema changed.
    """
    writer_df = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = writer_df.write.format(fmt).mode("overwrite")
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_layer(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The latest stored snapshot of a layer; raises naming the path if it is missing."""
    try:
        df = spark.read.format(fmt).load(path)
        df.schema  # resolve now so a missing layer fails here, not in a later action
    except Exception as exc:
        text = str(exc)
        if any(k in text for k in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "does not exist", "is not a Delta table")):
            raise LayerNotFoundError(f"layer not built yet: no {fmt} data at {path}") from exc
        raise
    return df


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace a Parquet folder with ``df`` (parents created, no index column)."""
    write_layer(df, path, "parquet")


def write_checked(df: DataFrame, path: str, check: Callable[[DataFrame], None]) -> DataFrame:
    """Replace a Parquet folder with ``df`` if its rows pass ``check``; return the stored rows.

    ``df`` is computed once, into a folder beside ``path``, and ``check`` gets what is
    stored there. If it raises, the rows are removed and ``path`` stays as it was. A new
    folder then takes its place by renaming; an existing one is overwritten from it.
    """
    spark = df.sparkSession
    beside = f"{path.rstrip('/')}-unchecked-{uuid.uuid4().hex[:12]}"
    paths = spark._jvm.org.apache.hadoop.fs.Path
    files = paths(path).getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        df.write.parquet(beside)
        stored = spark.read.parquet(beside)
        check(stored)
        if files.exists(paths(path)) or not files.rename(paths(beside), paths(path)):
            write_parquet(stored, path)
    finally:
        files.delete(paths(beside), True)  # only if it is still there
    return read_parquet(spark, path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, "parquet")


def write_lookup_layout(df: DataFrame, path: str, key: str = "passenger_count", fmt: str = DEFAULT_FORMAT) -> None:
    """Store rows laid out by ``key`` so an equality lookup reads one folder.

    Rows are rebalanced by key before the write, so each task writes few files
    per key value; adaptive execution splits the partition of a key holding a
    large share of the rows over several tasks instead of one. A filter
    ``key = v`` on the stored table becomes a partition filter and skips every
    other value's files.
    """
    clustered = df.hint("rebalance", key)
    write_layer(clustered, path, fmt, partition_by=[key])


def read_lookup_layout(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    return read_layer(spark, path, fmt)
