"""Property tests of operator laws on small generated columns."""

import math

from hypothesis import HealthCheck, given, settings, strategies as st

from fareflow.operators import cleaning, outliers, profiling

values = st.lists(
    st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)),
    min_size=0,
    max_size=40,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, xs):
    return spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, v double")


def _finite(x):
    return x is not None and not math.isnan(x)


@SETTINGS
@given(xs=values)
def test_clip_keeps_rows_nulls_and_nans(spark, xs):
    out = {r["i"]: r["v"] for r in outliers.clip(frame(spark, xs), ["v"], method="linear").collect()}
    assert len(out) == len(xs)
    finite = sorted(x for x in xs if _finite(x))
    for i, x in enumerate(xs):
        if x is None:
            assert out[i] is None
        elif math.isnan(x):
            assert math.isnan(out[i])
        else:
            assert finite[0] <= out[i] <= finite[-1]


@SETTINGS
@given(xs=values, bins=st.integers(1, 7))
def test_histogram_counts_add_up(spark, xs, bins):
    rows = profiling.histogram(frame(spark, xs), "v", bins).collect()
    assert len(rows) == bins
    assert sum(r["count"] for r in rows) == sum(1 for x in xs if _finite(x))


@SETTINGS
@given(xs=values)
def test_row_filters_are_idempotent(spark, xs):
    df = frame(spark, xs).withColumnRenamed("v", "trip_distance")
    once = cleaning.non_negative_rows(df)
    assert sorted(r["i"] for r in cleaning.non_negative_rows(once).collect()) == sorted(r["i"] for r in once.collect())
    expected = sorted(i for i, x in enumerate(xs) if _finite(x) and x >= 0)
    assert sorted(r["i"] for r in once.collect()) == expected
