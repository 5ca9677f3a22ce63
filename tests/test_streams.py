"""Streaming jobs: results after restarts equal the batch results."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fareflow.operators import cleaning, marts
from fareflow.plans import jobs, standard
from fareflow.streaming import trips as streams
from tests.trips import trip, trips


def _land(source_dir, table, parts, first, last):
    """Write slices ``first..last-1`` of ``table`` as separate files, oldest first."""
    size = -(-table.num_rows // parts)
    for i in range(first, last):
        pq.write_table(table.slice(i * size, size), f"{source_dir}/trips_{i:03d}.parquet")


@pytest.fixture()
def landing(tmp_path, data_root):
    table = pq.read_table(f"{data_root}/sf0.001/trip_records.parquet")
    source = tmp_path / "landing"
    source.mkdir()
    return str(source), table


def _rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_bronze_ingest_survives_restarts(spark, tmp_path, landing):
    source, table = landing
    paths = streams.StreamPaths(str(tmp_path / "bronze"), str(tmp_path / "ckpt"))
    _land(source, table, 4, 0, 2)
    streams.ingest_bronze(streams.trip_stream(spark, source, max_files_per_trigger=1), paths)
    # A restart with nothing new changes nothing.
    streams.ingest_bronze(streams.trip_stream(spark, source, max_files_per_trigger=1), paths)
    _land(source, table, 4, 2, 4)
    streams.ingest_bronze(streams.trip_stream(spark, source, max_files_per_trigger=1), paths)
    got = spark.read.parquet(paths.table)
    batch = standard.bronze_standard(spark.read.parquet(source))
    assert got.columns == batch.columns
    assert _rows(got) == _rows(batch)


def test_daily_and_hourly_counts_survive_restarts(spark, tmp_path, landing):
    source, table = landing
    daily = streams.StreamPaths(str(tmp_path / "daily"), str(tmp_path / "ckpt_daily"))
    hourly = streams.StreamPaths(str(tmp_path / "hourly"), str(tmp_path / "ckpt_hourly"))
    for first, last in ((0, 1), (1, 3), (3, 4)):
        _land(source, table, 4, first, last)
        streams.daily_counts_stream(streams.trip_stream(spark, source, max_files_per_trigger=1), daily)
        streams.hourly_counts_stream(streams.trip_stream(spark, source, max_files_per_trigger=1), hourly)
    raw = spark.read.parquet(source)
    want_daily = marts.daily_trips(standard.silver_features(standard.bronze_standard(raw)))
    assert _rows(streams.daily_counts_table(spark, daily.table)) == _rows(want_daily)
    valid = raw.transform(streams.bronze_rows).filter(F.col("lpep_pickup_datetime").isNotNull())
    want_hourly = (
        raw.filter(F.col("lpep_pickup_datetime").isNotNull())
        .transform(lambda d: d.filter(cleaning.non_negative_condition(d)))
        .groupBy(F.window("lpep_pickup_datetime", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips", "revenue")
    )
    got = streams.hourly_counts_table(spark, hourly.table)
    assert got.count() == want_hourly.count() and valid.count() == got.agg(F.sum("trips")).first()[0]
    joined = got.join(want_hourly.withColumnRenamed("trips", "t2").withColumnRenamed("revenue", "r2"), ["window_start", "window_end"])
    assert joined.filter((F.col("trips") != F.col("t2")) | (F.abs(F.col("revenue") - F.col("r2")) > 1e-6)).count() == 0


def test_surges_are_reported_while_trips_arrive(spark, tmp_path):
    """Made-up trips: three hours in one zone, arriving out of order in two files."""
    source = str(tmp_path / "landing")
    day = dt.datetime(2021, 7, 5)  # a Monday

    def land(*hours):
        rows = [trip(lpep_pickup_datetime=day.replace(hour=h, minute=m), PULocationID=1) for h, n in hours for m in range(n)]
        ahead = trip(lpep_pickup_datetime=day.replace(year=2040), PULocationID=1)
        trips(spark, [*rows, ahead, trip(total_amount=-1.0)]).coalesce(1).write.mode("append").parquet(source)

    counts = [(dt.date(2020, 7, d), 8, 1, 4) for d in (6, 13)] + [(dt.date(2020, 7, 20), 9, 2, 1)]
    usual = streams.usual_demand(spark.createDataFrame(counts, "trip_date date, hour int, PULocationID int, trips long"))
    assert {tuple(r) for r in usual.collect()} == {(1, 0, 8, 8 / 3), (2, 0, 9, 1 / 3)}
    zones = spark.createDataFrame([(1, "A", "one")], "LocationID int, Borough string, Zone string")
    paths = streams.StreamPaths(str(tmp_path / "alerts"), str(tmp_path / "ckpt"))

    def alerts():
        streams.surge_alerts_stream(streams.trip_stream(spark, source), usual, paths)
        found = streams.surge_alerts_table(spark, paths.table, zones).collect()
        return {r["hour_start"].hour: (r["Borough"], r["trips"], round(r["usual_trips"], 3)) for r in found}

    land((8, 5), (10, 3))
    assert alerts() == {10: ("A", 3, 0.0)}
    land((10, 1), (8, 1), (11, 2))
    assert alerts() == {8: ("A", 6, 2.667), 10: ("A", 4, 0.0)}


@pytest.fixture()
def divided(tmp_path, landing):
    """A data folder whose trip table is a folder of several files."""
    _, table = landing
    folder = tmp_path / "data" / "trip_records.parquet"
    folder.mkdir(parents=True)
    _land(folder, table, 3, 0, 3)
    return str(tmp_path / "data")


def test_bronze_ingest_reads_a_table_of_several_files(spark, divided):
    want = standard.bronze_standard(spark.read.parquet(f"{divided}/trip_records.parquet"))
    assert _rows(jobs.bronze_stream_ingest(spark, divided)) == _rows(want)


def test_daily_counts_read_a_table_of_several_files(spark, divided):
    assert _rows(jobs.daily_trips_stream(spark, divided)) == _rows(jobs.daily_trips(spark, divided))


def test_hourly_counts_read_a_table_of_several_files(spark, divided, data_root):
    got = jobs.hourly_trip_counts_stream(spark, divided).select("window_start", "trips")
    assert _rows(got) == _rows(jobs.hourly_trip_counts_stream(spark, f"{data_root}/sf0.001").select("window_start", "trips"))
    assert got.count() > 0


def test_surge_alerts_read_a_table_of_several_files(spark, tmp_path, landing):
    table = pa.concat_tables([landing[1]] * 4)  # enough trips for alerts
    found = {}
    for parts in (1, 3):
        data = tmp_path / f"in_{parts}"
        data.mkdir()
        if parts == 1:
            pq.write_table(table, data / "trip_records.parquet")
        else:
            (data / "trip_records.parquet").mkdir()
            _land(data / "trip_records.parquet", table, parts, 0, parts)
        history = spark.createDataFrame([(dt.date(2018, 10, 1), 8, 1, 4)], "trip_date date, hour int, PULocationID int, trips long")
        history.write.parquet(f"{data}/demand_history.parquet")
        zones = spark.createDataFrame([(1, "A", "one")], "LocationID int, Borough string, Zone string")
        zones.write.parquet(f"{data}/taxi_zones.parquet")
        found[parts] = _rows(jobs.surge_alerts(spark, str(data)))
    assert found[1] and found[1] == found[3]
