"""The hourly demand table, its totals and shifts, on made-up counts."""

import datetime as dt
import itertools

import numpy as np
import pytest

from fareflow.operators import demand

ROWS = "trip_date date, hour int, PULocationID int, trips long, revenue double"
DAY = dt.date(2021, 7, 5)


def rows(spark, *found):
    return spark.createDataFrame([(DAY + dt.timedelta(days=d), h, z, n, r) for d, h, z, n, r in found], ROWS)


def values(table):
    return sorted((*r[:4], None if r[4] is None else round(r[4], 6), r[5]) for r in table.collect())


FIRST = [(0, 8, 1, 5, 50.0), (0, 9, 1, 3, None), (1, 8, 1, 2, 20.0), (2, 8, 2, 4, float("nan"))]
LATER = [(0, 8, 1, -1, -10.0), (1, 8, 1, -2, -20.0), (3, 7, 1, 1, 9.0)]
LAST = [(1, 8, 1, 1, 11.0), (2, 8, 2, -6, None)]


def test_corrections_give_the_table_built_from_all_rows(spark, scratch):
    path = f"{scratch}/demand"
    for load, part in enumerate([FIRST, LATER, LAST]):
        demand.work_in(spark, path, rows(spark, *part), load)
    whole = values(demand.current(demand.add_up(rows(spark, *reversed(FIRST + LATER + LAST)))))
    assert values(demand.hourly_demand(spark, path)) == whole
    # the cell that was 0 in between kept its revenue, and a negative one stays
    assert whole[2] == (DAY + dt.timedelta(days=1), 8, 1, 1, 11.0, 0)
    assert whole[3] == (DAY + dt.timedelta(days=2), 8, 2, -2, None, -2)


def test_a_load_can_be_repeated_and_leaves_other_dates_as_stored(spark, scratch):
    path = f"{scratch}/demand"
    demand.work_in(spark, path, rows(spark, *FIRST), 0)
    for _ in range(2):
        demand.work_in(spark, path, rows(spark, *LATER), 1)
    assert values(demand.hourly_demand(spark, path)) == values(demand.current(demand.add_up(rows(spark, *FIRST, *LATER))))
    stored = {(r["trip_date"], r["load"]) for r in spark.read.parquet(path).select("trip_date", "load").collect()}
    day = [DAY + dt.timedelta(days=d) for d in range(4)]
    assert stored == {(day[0], 0), (day[1], 0), (day[2], 0), (day[0], 1), (day[1], 1), (day[3], 1)}


def test_corrections_are_the_later_rows_of_a_cell(spark):
    found = [(1, 0, 8, 1, 5), (2, 0, 9, 1, 3), (3, 0, 8, 1, -1), (4, 1, 8, 1, 2), (5, 0, 8, 1, 2)]
    history = spark.createDataFrame(
        [(i, DAY + dt.timedelta(days=d), h, z, n, 1.0) for i, d, h, z, n in found], f"history_id long, {ROWS}"
    )
    originals, corrections = demand.originals_and_corrections(history)
    assert sorted(r["trips"] for r in originals.collect()) == [2, 3, 5]
    assert sorted(r["trips"] for r in corrections.collect()) == [-1, 2]


def test_cube_adds_up_at_every_level(spark):
    zones = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "LocationID int, Borough string")
    found = [(d, 8, z, d + z, None if z == 3 else 2.0) for d in (0, 1, 7, 40) for z in (1, 2, 3, 99)]
    cube = demand.demand_cube(demand.add_up(rows(spark, *found)), zones).collect()
    keys = [(r["level"], r["Borough"], r["PULocationID"], r["month"], r["day_of_week"]) for r in cube]
    assert len(keys) == len(set(keys))
    totals = dict(zip(keys, cube))
    assert totals["city", None, None, None, None]["trips"] == sum(r[3] for r in found)
    assert totals["borough", None, None, None, None]["revenue"] == 8.0
    assert totals["borough", "B", None, None, None]["revenue"] is None
    assert totals["zone", "A", 2, None, "Mon"]["trips"] == 2 + 9
    for level, parts in (("city", "borough"), ("borough", "zone")):
        for key, row in totals.items():
            if key[0] == level:
                below = [r for k, r in totals.items() if k[0] == parts and k[3:] == key[3:] and (level == "city" or k[1] == key[1])]
                assert sum(r["trips"] for r in below) == row["trips"]


def _least(values, shortest, penalty):
    """The least total of any cuts, by trying all."""
    n, best = len(values), np.inf
    for k in range(n // shortest + 1):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
            parts = np.split(values, cuts)
            if all(len(p) >= shortest for p in parts):
                best = min(best, sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * k)
    return best


@pytest.mark.parametrize("seed", range(8))
def test_level_changes_are_the_best_cuts(seed):
    rng = np.random.default_rng(seed)
    values = np.concatenate([rng.normal(level, 1, rng.integers(1, 7)) for level in rng.integers(0, 8, 4)])
    cuts = demand.level_changes(values, 3, 4.0)
    parts = np.split(values, cuts)
    assert not cuts or min(map(len, parts)) >= 3
    total = sum(((p - p.mean()) ** 2).sum() for p in parts) + 4.0 * len(cuts)
    assert total == pytest.approx(_least(values, 3, 4.0))


def test_a_lasting_change_is_reported_and_a_single_week_is_not(spark):
    weeks = [(7 * w, 8, 1, 30 if w < 6 else 90, 1.0) for w in range(12)]
    storm = [(7 * w, 8, 2, 1 if w == 5 else 40, 1.0) for w in range(12)]
    outside = [(7 * 12, 8, 1, 9999, 1.0), (-1, 8, 1, 9999, 1.0)]
    found = demand.demand_shifts(demand.add_up(rows(spark, *weeks, *storm, *outside)), DAY, 12).collect()
    assert [tuple(r) for r in found] == [(1, DAY + dt.timedelta(weeks=6), 30.0, 90.0)]
    with pytest.raises(ValueError, match="no Monday"):
        demand.demand_shifts(rows(spark), DAY + dt.timedelta(days=1), 12)
