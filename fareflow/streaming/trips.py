"""Continuous ingest and counting of trip files as they arrive.

All three jobs read Parquet trip files from a folder as a file stream and
keep their progress in a checkpoint folder, so a stopped job restarts where it
left off and every file is processed exactly once:

* bronze ingest appends each micro-batch to the bronze layer with Spark's file
  sink, whose commit log makes the appends exactly-once;
* the daily and hourly counts are streaming aggregations without a
  watermark, because every late row must still count (their state holds one
  entry per day or per hour, which stays small). Each micro-batch writes the
  groups it changed to a change log folder named by the batch id, replacing
  that folder if the batch is replayed after a failure; the current table is
  the latest change of every group.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from fareflow.functions.trip import trip_date
from fareflow.operators import cleaning
from fareflow.operators.broadcast import broadcast_if_small
from fareflow.operators.planning import with_zone
from fareflow.schema import EHAIL_FEE, PICKUP, RAW_SCHEMA, require_columns

BATCH_COLUMN = "batch_id"


@dataclass(frozen=True)
class StreamPaths:
    """Output table and checkpoint folder of one streaming job."""

    table: str
    checkpoint: str


def _folder_and_pattern(spark: SparkSession, source: str, pattern: str) -> tuple[str, str]:
    """What to watch: Spark streams folders only, so a single file is watched in its folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(path):
        return path.getParent().toString(), path.getName()
    return source, pattern


def trip_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Trip rows from the Parquet files under the folder ``source_dir``, oldest file first.

    ``source_dir`` may also be one file; ``pattern`` is then ignored.

    Every file present at start must carry the required ingest columns; the
    check runs before the first batch and names the file that lacks one. Runs
    that process what is available and stop so check each file before its rows.
    """
    schema = RAW_SCHEMA
    folder, pattern = _folder_and_pattern(spark, source_dir, pattern)
    try:
        existing = spark.read.option("pathGlobFilter", pattern).parquet(folder)
        check_files(spark, existing.inputFiles())
        schema = existing.schema
    except Exception as exc:
        if "UNABLE_TO_INFER_SCHEMA" not in str(exc) and "PATH_NOT_FOUND" not in str(exc):
            raise
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def check_files(spark: SparkSession, files: list[str]) -> None:
    """Fail if a file lacks a required column, whose rows would all be rejected.

    Reads the files' footers only, several at a time.
    """
    with ThreadPoolExecutor(16) as pool:
        for file, columns in zip(files, pool.map(lambda f: spark.read.parquet(f).columns, files)):
            require_columns(columns, where=file)


def bronze_rows(trips: DataFrame) -> DataFrame:
    """The bronze row rule and types with a fixed column set (no ``ehail_fee``)."""
    kept = cleaning.non_negative_rows(cleaning.drop_columns(trips, [EHAIL_FEE]))
    return cleaning.cast_measures(kept)


def _run(writer, available_now: bool, timeout: float | None):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        if not query.awaitTermination(timeout) and timeout is not None:
            query.stop()
            raise TimeoutError(f"the stream was still running after {timeout} s; start it again to go on")
        if query.exception() is not None:
            raise query.exception()
    return query


def ingest_bronze(
    trips: DataFrame, paths: StreamPaths, available_now: bool = True, timeout: float | None = None
):
    """Append the bronze rows of every micro-batch to the Parquet table at ``paths.table``."""
    writer = (
        bronze_rows(trips)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .option("path", paths.table)
    )
    return _run(writer, available_now, timeout)


def _changelog_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.write.mode("overwrite")
            .parquet(f"{table}/{BATCH_COLUMN}={int(batch_id)}")
        )

    return write


def latest_changes(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The current value of every group: its change from the latest batch."""
    log = spark.read.parquet(table)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def daily_counts_stream(
    trips: DataFrame, paths: StreamPaths, available_now: bool = True, timeout: float | None = None
):
    """Keep ``(trip_date, daily_trip_count)`` current for bronze-valid trips that
    pass the business rules; late rows count toward their own day."""
    valid = cleaning.business_rules(cleaning.non_negative_rows(trips))
    counts = valid.groupBy(trip_date().alias("trip_date")).agg(F.count(F.lit(1)).alias("daily_trip_count"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_changelog_writer(paths.table))
    )
    return _run(writer, available_now, timeout)


def hourly_counts_stream(
    trips: DataFrame, paths: StreamPaths, available_now: bool = True, timeout: float | None = None
):
    """Trips and revenue per one-hour pickup window; late rows count into their window."""
    valid = cleaning.non_negative_rows(trips).filter(F.col(PICKUP).isNotNull())
    counts = valid.groupBy(F.window(PICKUP, "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    flat = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips", "revenue"
    )
    writer = (
        flat.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_changelog_writer(paths.table))
    )
    return _run(writer, available_now, timeout)


def daily_counts_table(spark: SparkSession, table: str) -> DataFrame:
    return latest_changes(spark, table, ["trip_date"]).select("trip_date", "daily_trip_count")


def hourly_counts_table(spark: SparkSession, table: str) -> DataFrame:
    return latest_changes(spark, table, ["window_start"]).select(
        "window_start", "window_end", "trips", "revenue"
    )


def usual_demand(history: DataFrame) -> DataFrame:
    """Mean ``usual_trips`` of each zone in each hour of the week, from hourly counts.

    The mean is over all dates of that weekday on which anything was counted anywhere.
    """
    day = F.weekday("trip_date")
    dates = history.select("trip_date").distinct().groupBy(day.alias("weekday")).agg(F.count(F.lit(1)).alias("days"))
    sums = history.groupBy("PULocationID", day.alias("weekday"), "hour").agg(F.sum("trips").alias("n"))
    return sums.join(broadcast_if_small(dates), "weekday").select(
        "PULocationID", "weekday", "hour", (F.col("n") / F.col("days")).alias("usual_trips")
    )


def surge_alerts_stream(
    trips: DataFrame,
    usual: DataFrame,
    paths: StreamPaths,
    factor: float = 2.0,
    extra: float = 3.0,
    available_now: bool = True,
    timeout: float | None = None,
):
    """Report each zone and hour with far more pickups than usual, while they still arrive.

    An hour is reported by the first micro-batch that brings it to ``factor`` times
    the usual trips and ``extra`` more, and again whenever its count grows. Without a
    watermark, late rows count and rows dated years ahead hold nothing up; the state
    is one number for each zone and hour. ``usual`` is read by every batch.
    """
    valid = cleaning.business_rules(cleaning.non_negative_rows(trips)).filter(F.col(PICKUP).isNotNull())
    counts = valid.groupBy(F.window(PICKUP, "1 hour").start.alias("hour_start"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips")
    )
    write = _changelog_writer(paths.table)
    levels = broadcast_if_small(usual)

    def report(batch: DataFrame, batch_id: int) -> None:
        timed = batch.withColumns({"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start")})
        known = timed.join(levels, ["PULocationID", "weekday", "hour"], "left")
        known = known.withColumn("usual_trips", F.coalesce("usual_trips", F.lit(0.0)))
        surges = (F.col("trips") >= factor * F.col("usual_trips")) & (F.col("trips") - F.col("usual_trips") >= extra)
        write(known.where(surges).select("hour_start", "PULocationID", "trips", "usual_trips"), batch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(report)
    )
    return _run(writer, available_now, timeout)


def surge_alerts_table(spark: SparkSession, table: str, zones: DataFrame) -> DataFrame:
    """The latest report of every alert, with the zone's borough and name."""
    latest = latest_changes(spark, table, ["hour_start", "PULocationID"])
    named = with_zone(latest, zones, "PULocationID", {"Borough": "Borough", "Zone": "Zone"})
    return named.select("hour_start", "PULocationID", "Borough", "Zone", "trips", "usual_trips")
