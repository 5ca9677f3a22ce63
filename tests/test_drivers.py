"""Busy drivers and the driver plan, on made-up trips."""

import datetime as dt

from fareflow.operators import drivers
from tests.trips import trip, trips

DAY = dt.datetime(2021, 7, 5)


def ride(start: str, end: str, day: int = 0, **changes):
    a, b = (dt.datetime.combine(DAY + dt.timedelta(days=day), dt.time.fromisoformat(t)) for t in (start, end))
    return trip(lpep_pickup_datetime=a, lpep_dropoff_datetime=b, **changes)


def measure(spark, rows):
    found = drivers.busy_drivers(drivers.real_trips(trips(spark, rows))).orderBy("hour_start").collect()
    return [(r[0].hour, r[1], round(r[2], 6), r[3]) for r in found]


def test_a_driver_is_free_at_the_dropoff(spark):
    rows = [ride("08:50", "09:10"), ride("09:10", "09:20")]
    assert measure(spark, rows) == [(8, 1, round(1 / 6, 6), 1), (9, 1, round(1 / 3, 6), 1)]


def test_trips_under_way_carry_over_hours_and_end_on_them(spark):
    rows = [ride("08:30", "11:00"), ride("09:15", "09:45"), ride("09:30", "10:00")]
    assert measure(spark, rows) == [(8, 1, 0.5, 1), (9, 3, 2.0, 2), (10, 1, 1.0, 0)]


def test_only_believable_trips_count_and_each_once(spark):
    good = ride("08:00", "08:30", VendorID=None, RatecodeID=None, passenger_count=None, payment_type=None)
    rows = [
        good,
        good,
        ride("08:00", "08:30", trip_distance=float("nan")),
        ride("08:00", "08:30", fare_amount=-1.0),
        ride("08:00", "08:00"),
        trip(lpep_pickup_datetime=None),
        trip(lpep_pickup_datetime=DAY, lpep_dropoff_datetime=DAY + dt.timedelta(minutes=1441)),
    ]
    assert measure(spark, rows) == [(8, 1, 0.5, 1)]
    assert measure(spark, []) == []


def plan(spark, rows, first=dt.date(2021, 7, 5), last=dt.date(2021, 8, 1)):
    found = drivers.driver_plan(drivers.real_trips(trips(spark, rows)), first, last).orderBy("hour").collect()
    assert [r["hour"] for r in found] == list(range(24))
    assert {r["plan_date"] for r in found} == {last + dt.timedelta(days=1)}
    return {r["hour"]: (r["expected_trips"], r["drivers_needed"]) for r in found if r["expected_trips"]}


def test_plan_follows_the_same_weekday(spark):
    mondays = [ride("08:00", f"08:{30 + n}", day) for day in (0, 7, 14) for n in range(2)]
    others = [ride("08:00", "08:30", day) for day in (1, 2, 3)]
    stray = [ride("08:00", "08:30", day) for day in range(400, 440)]
    assert plan(spark, mondays + others) == {8: (1.5, 2)}
    assert plan(spark, mondays + others + stray + mondays) == {8: (1.5, 2)}


def test_plan_of_short_and_empty_periods(spark):
    assert plan(spark, []) == {}
    assert plan(spark, [ride("08:00", "08:30")], last=dt.date(2021, 7, 6)) == {8: (0.5, 1)}
