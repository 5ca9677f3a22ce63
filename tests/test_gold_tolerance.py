"""Gold tables built on approximate clipping, against nearest-rank bounds."""

import math

import pytest

from fareflow.plans import jobs, reference_sql as R
from tests.compare import duckdb_result, spark_pandas

KEYS = {
    "hourly_traffic": (["hour", "day_of_week", "weekend"], R.HOURLY_TRAFFIC_NEAREST_RANK,
                       {"avg_speed_kmh": 1e-9, "total_trips": 0, "avg_duration_min": 0.02}),
    "revenue_metrics": (["day_of_week", "payment_type"], R.REVENUE_METRICS_NEAREST_RANK,
                        {"total_revenue": 1e-6, "total_co2_kg": 1e-6, "avg_fare": 0.02}),
}


def _key(row, keys):
    return tuple(row[k] for k in keys)


@pytest.mark.parametrize("name", sorted(KEYS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gold_within_allowance(spark, data_root, name, folder):
    keys, sql, tolerance = KEYS[name]
    got, _ = spark_pandas(getattr(jobs, name)(spark, f"{data_root}/{folder}"))
    want = duckdb_result(f"{data_root}/{folder}", sql)
    got_rows = {_key(r, keys): r for r in got.to_dict("records")}
    want_rows = {_key(r, keys): r for r in want.to_dict("records")}
    assert set(got_rows) == set(want_rows)
    for k, w in want_rows.items():
        g = got_rows[k]
        for col, rel in tolerance.items():
            if w[col] is None or (isinstance(w[col], float) and math.isnan(w[col])):
                assert g[col] is None or math.isnan(g[col]), (k, col)
            else:
                assert g[col] == pytest.approx(w[col], rel=rel, abs=1e-9), (k, col, g[col], w[col])
