"""Stage jobs of the standard and strict profiles: rerun and resume."""

import os

import pytest

from fareflow.plans import standard, strict, tables
from fareflow.sources import layers, relational


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def _rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_publish_standard_reruns_and_resumes(spark, data_root, tmp_path):
    raw = tables.trips(spark, f"{data_root}/sf0.001")
    target = relational.CatalogTarget(location=str(tmp_path / "published"))
    full = standard.Warehouse(str(tmp_path / "full"))
    first = _counts(standard.publish_standard(spark, raw, full, target, scenario="t"))
    again = _counts(standard.publish_standard(spark, raw, full, target, scenario="t"))
    assert first == again
    bronze_rows = standard.bronze_standard(raw).count()
    assert first["bronze_t"] == first["bronze_rev_lookup_t"] == bronze_rows
    silver_first = _rows(spark.table("default.silver_t"))

    # A run that stopped after bronze resumes from the stored layer.
    stopped = standard.Warehouse(str(tmp_path / "stopped"))
    standard.run_bronze(raw, stopped)
    resumed = _counts(standard.publish_standard(spark, raw, stopped, target, scenario="t", resume=True))
    assert resumed == first
    assert _rows(spark.table("default.silver_t")) == silver_first


def test_gold_overwrites_instead_of_appending(spark, data_root, tmp_path):
    raw = tables.trips(spark, f"{data_root}/sf0.001")
    wh = standard.Warehouse(str(tmp_path / "wh"))
    standard.run_bronze(raw, wh)
    standard.run_silver(spark, wh)
    once = _rows(standard.run_gold(spark, wh))
    twice = _rows(standard.run_gold(spark, wh))
    assert once == twice
    hourly = layers.read_layer(spark, wh.path(wh.HOURLY))
    silver = layers.read_layer(spark, wh.path(wh.SILVER))
    assert _rows(hourly) == _rows(standard.gold_tables(silver)[1])


def test_publish_strict_counts(spark, data_root, tmp_path):
    raw = tables.trips(spark, f"{data_root}/sf0.001")
    target = relational.CatalogTarget(location=str(tmp_path / "published"))
    counts = _counts(strict.publish_strict(spark, raw, strict.StrictOutputs(str(tmp_path / "s")), target))
    silver = strict.silver_strict(strict.bronze_strict(raw))
    assert counts["silver_taxi_trips"] == silver.count()
    daily = spark.table("default.gold_daily_trips")
    assert daily.agg({"daily_trip_count": "sum"}).first()[0] == counts["silver_taxi_trips"]


def test_rows_that_fail_a_check_are_never_published(spark, scratch):
    """Made-up rows: a bad batch between two good ones."""
    path = f"{scratch}/silver/trips"

    def check(rows):
        if rows.where("id < 0").count():
            raise ValueError("negative id")

    assert layers.write_checked(spark.range(3), path, check).count() == 3
    with pytest.raises(ValueError, match="negative id"):
        layers.write_checked(spark.range(-1, 9), path, check)
    assert spark.read.parquet(path).count() == 3
    assert layers.write_checked(spark.range(5), path, check).count() == 5
    with pytest.raises(ValueError):
        layers.write_checked(spark.range(-1, 9), f"{scratch}/silver/new", check)
    assert os.listdir(f"{scratch}/silver") == ["trips"]
