"""Waiting and driving times, prices and zone forecasts, on made-up trips."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.operators import drivers, price_spread, travel, waiting
from fareflow.operators.exact_quantiles import group_quantiles
from tests.trips import trip, trips

DAY = dt.datetime(2021, 7, 5)
ZONES = "LocationID int, Borough string, Zone string"


def ride(start: str, end: str, zone_from: int = 1, zone_to: int = 2, day: int = 0, **changes):
    a, b = (dt.datetime.combine(DAY + dt.timedelta(days=day), dt.time.fromisoformat(t)) for t in (start, end))
    return trip(lpep_pickup_datetime=a, lpep_dropoff_datetime=b, PULocationID=zone_from, DOLocationID=zone_to, **changes)


@pytest.fixture(scope="module")
def zones(spark):
    rows = [(1, "A", "one"), (2, "A", "two"), (3, "B", "three"), (4, "B", "four"), (9, "Unknown", None)]
    return spark.createDataFrame(rows, ZONES)


def test_group_quantiles_interpolate_like_numpy(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), rng.choice([1, 2]), round(rng.random(), 1), rng.randint(1, 3)) for _ in range(900)]
    rows += [("lonely", 1, 5.0, 1), ("nothing", 1, None, 4)]
    table = spark.createDataFrame(rows, "x string, y int, v double, n int")
    for few in (True, False):
        found = group_quantiles(table, ["x", "y"], F.col("v"), [0.0, 0.33, 0.5, 1.0], count=F.col("n"), few_groups=few)
        groups = {(r["x"], r["y"]): r for r in found.collect()}
        assert set(groups) == {r[:2] for r in rows if r[2] is not None}
        for key, row in groups.items():
            values = np.repeat(*zip(*[(r[2], r[3]) for r in rows if r[:2] == key]))
            assert row["n"] == len(values)
            assert row["quantiles"] == pytest.approx(np.quantile(values, [0.0, 0.33, 0.5, 1.0]).tolist())


def test_a_wait_ends_with_the_next_pickup_in_the_zone(spark, zones):
    rows = [
        ride("08:00", "08:30", 1, 2),
        ride("08:10", "08:30", 3, 2),  # both drivers wait for the same pickup
        ride("08:40", "08:50", 2, 2),  # picks up at once where it ended: the next one
        ride("08:50", "09:10", 2, 3),  # nobody is picked up in 3 later
        ride("08:20", "08:55", 1, 4),
        ride("13:00", "13:10", 4, 77),  # hours later, and to an unknown zone
    ]
    found = waiting.driver_idle_time(drivers.real_trips(trips(spark, rows + rows)), zones).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == {
        (2, 8): ("A", "two", 3, 0, 10.0, 10.0),
        (3, 9): ("B", "three", 1, 1, None, None),
        (4, 8): ("B", "four", 1, 0, 245.0, 245.0),
        (77, 13): (None, None, 1, 1, None, None),
    }


def test_driving_times_follow_chains_where_no_trip_was_recorded(spark, zones):
    rows = [
        ride("08:00", "08:10", 1, 2),
        ride("08:00", "08:05", 2, 3),
        ride("08:00", "08:30", 1, 4),
        ride("08:00", "08:40", 1, 4),
        ride("08:00", "08:02", 3, 4),
        ride("08:00", "08:01", 1, 9),  # to no known place
        ride("08:00", "08:00", 4, 1),  # takes no time
    ]
    found = {(r[0], r[1]): (r[2], r[3]) for r in travel.travel_time_matrix(trips(spark, rows), zones).collect()}
    assert len(found) == 4 * 3
    assert found[1, 3] == (0, 15.0)
    assert found[2, 4] == (0, 7.0)
    assert found[1, 4] == (2, 35.0)  # recorded, so not the shorter way by 2 and 3
    assert found[4, 1] == (0, None)


def test_prices_of_periods_come_from_stored_days(spark, scratch):
    rng = random.Random(2)
    rows = [ride("08:00", "08:30", day=rng.randrange(20), total_amount=round(rng.lognormvariate(3, 1), 2)) for _ in range(6000)]
    rows.append(trip(lpep_pickup_datetime=None, total_amount=1e6))
    price_spread.daily_prices(trips(spark, rows), size=256).write.parquet(f"{scratch}/days")
    date = DAY.date()
    periods = [(date, date + dt.timedelta(days=n)) for n in (0, 6, 19)] + [(date - dt.timedelta(days=9), date - dt.timedelta(days=1))]
    found = price_spread.price_quantiles(spark.read.parquet(f"{scratch}/days"), [*periods, periods[0]]).collect()
    assert len(found) == 4
    for row in found:
        prices = np.sort([r[16] for r in rows if r[1] and row["first_day"] <= r[1].date() <= row["last_day"]])
        assert row["trips"] == len(prices)
        if not len(prices):
            assert tuple(row)[3:] == (None,) * 5
            continue
        for name, p in price_spread.PROBS.items():
            assert row[name] in prices
            assert np.searchsorted(prices, row[name]) <= (p + 0.02) * len(prices)
            assert np.searchsorted(prices, row[name], "right") >= (p - 0.02) * len(prices)


def test_zone_forecasts_add_up_and_stay_in_range(spark, zones):
    first, last = DAY.date(), DAY.date() + dt.timedelta(days=34)
    rows = [ride("08:00", f"08:{m:02}", z, day=d) for d in range(35) for z in (1, 3, 50) for m in range(1, 2 + (d * z) % 5)]
    stray = [ride("08:00", f"08:{m:02}", 60, day=200) for m in range(1, 30)]
    found = drivers.zone_forecast(drivers.real_trips(trips(spark, rows + rows + stray)), zones, first, last).collect()
    assert {r["plan_date"] for r in found} == {last + dt.timedelta(days=1)}
    places = {r["PULocationID"]: r for r in found if r["level"] == "zone"}
    assert set(places) == {1, 2, 3, 4, 9, 50} and places[2]["expected_trips"] == 0
    for z in (1, 3, 50):
        last_days = [1 + (d * z) % 5 for d in range(7, 35)]
        assert min(last_days) <= places[z]["expected_trips"] <= max(last_days)
    boroughs = {r["Borough"]: r["expected_trips"] for r in found if r["level"] == "borough"}
    assert set(boroughs) == {"A", "B", "Unknown", None}
    assert boroughs["B"] == places[3]["expected_trips"] and boroughs[None] == places[50]["expected_trips"]
    (city,) = [r["expected_trips"] for r in found if r["level"] == "city"]
    assert city == pytest.approx(sum(boroughs.values()))
