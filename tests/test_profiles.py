"""Which edge-case trips each cleaning profile keeps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareflow.operators import marts
from fareflow.plans import explore, standard, strict
from tests.trips import plan_text, trip, trips

D = dt.datetime
# case id (stored in PULocationID) -> (changes, kept by standard, strict, explore, complete_rows)
CASES = {
    1: ({}, "SPEN"),
    2: ({}, "SPEN"),  # the same trip twice, see below
    3: ({"tip_amount": -1.0}, ""),
    4: ({"VendorID": None}, ""),
    5: ({"VendorID": 6}, "SPEN"),
    6: ({"store_and_fwd_flag": None}, "SPE"),
    7: ({"total_amount": 5.0}, ""),
    8: ({"total_amount": 5.01}, "SPEN"),
    9: ({"trip_distance": 0.0}, ""),
    10: ({"passenger_count": 0}, ""),
    11: ({"RatecodeID": 3}, ""),
    12: ({"RatecodeID": 4}, ""),
    13: ({"payment_type": 4}, ""),
    14: ({"payment_type": 5}, ""),
    15: ({"improvement_surcharge": 0.0}, "SE"),
    16: ({"lpep_pickup_datetime": D(2014, 12, 31, 10), "lpep_dropoff_datetime": D(2014, 12, 31, 10, 30),
          "improvement_surcharge": 0.0}, "SPEN"),
    17: ({"lpep_pickup_datetime": D(2014, 12, 31, 10), "lpep_dropoff_datetime": D(2014, 12, 31, 10, 30)}, "SE"),
    18: ({"lpep_pickup_datetime": D(2015, 1, 1, 10), "lpep_dropoff_datetime": D(2015, 1, 1, 10, 30)}, "SPEN"),
    19: ({"lpep_dropoff_datetime": D(2021, 7, 3, 10, 0)}, "SPN"),
    20: ({"lpep_dropoff_datetime": D(2021, 7, 3, 9, 50)}, "SPN"),
    21: ({"lpep_pickup_datetime": None}, "S"),
    22: ({"lpep_dropoff_datetime": None}, "SP"),
}


@pytest.fixture(scope="module")
def edge_trips(spark):
    rows = [trip(PULocationID=i, **changes) for i, (changes, _) in CASES.items()]
    rows.append(trip(PULocationID=2))
    return trips(spark, rows)


def _kept(df):
    return sorted(r[0] for r in df.select("PULocationID").collect())


def _expected(profile):
    ids = [i for i, (_, keep) in CASES.items() if profile in keep]
    return sorted(ids + ([2] if 2 in ids else []))


def test_standard_profile(edge_trips):
    silver = standard.silver_standard(standard.bronze_standard(edge_trips))
    assert _kept(silver) == _expected("S")


def test_strict_profile(edge_trips):
    silver = strict.silver_strict(strict.bronze_strict(edge_trips))
    assert _kept(silver) == _expected("P")


def test_explore_profile(edge_trips):
    assert _kept(explore.clean_explore(edge_trips)) == _expected("E")


def test_complete_rows_profile(edge_trips):
    assert _kept(explore.clean_complete_rows(edge_trips)) == _expected("N")


def test_standard_features_of_base_trip(edge_trips):
    silver = standard.silver_features(standard.bronze_standard(edge_trips.filter("PULocationID = 1")))
    row = silver.first()
    assert row["trip_duration"] == 30.0
    assert (row["hour"], row["day_of_week"], row["weekend"]) == (10, "Sat", 1)
    assert row["avg_speed_kmh"] == pytest.approx(12.0)
    assert row["co2_emissions_kg"] == pytest.approx(1020.0)


def test_non_positive_duration_gives_zero_speed(edge_trips):
    silver = standard.silver_features(standard.bronze_standard(edge_trips))
    speeds = {r[0]: r[1] for r in silver.select("PULocationID", "avg_speed_kmh").collect()}
    assert speeds[19] == 0.0 and speeds[20] == 0.0 and speeds[22] == 0.0


def test_null_pickup_group_counts_no_trips(edge_trips):
    silver = standard.silver_standard(standard.bronze_standard(edge_trips))
    hourly = marts.hourly_traffic(silver)
    null_group = hourly.filter(F.col("hour").isNull()).collect()
    assert len(null_group) == 1 and null_group[0]["total_trips"] == 0
    assert null_group[0]["day_of_week"] is None and null_group[0]["weekend"] == 0


def test_vendor_enrich_keeps_every_row(spark, edge_trips):
    bronze = standard.bronze_standard(edge_trips)
    enriched = marts.vendor_enrich(bronze, marts.vendor_lookup(spark))
    assert enriched.count() == bronze.count()
    names = {r[0]: r[1] for r in enriched.select("PULocationID", "VendorName").collect()}
    assert names[1] == "Uber" and names[5] is None
    assert enriched.columns == bronze.columns + ["VendorName"]
    assert "BroadcastHashJoin" in plan_text(enriched)
