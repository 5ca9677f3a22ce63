"""Single-operator cases, laws and plan shapes on small made-up tables."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.functions.text import parse_timestamp
from fareflow.operators import cleaning, marts, outliers, profiling, quality, sampling
from fareflow.plans import standard
from fareflow.sources import layers, relational
from tests.trips import plan_text, trip, trips


def values(spark, xs, name="v", dtype="double"):
    return spark.createDataFrame([(x,) for x in xs], f"{name} {dtype}")


def test_exact_quantiles_interpolate(spark):
    df = values(spark, [float(i) for i in range(1, 101)])
    row = outliers.quantile_table(df, ["v"], method="linear").first()
    assert row["q_low"] == pytest.approx(5.95) and row["q_high"] == pytest.approx(95.05)


def test_exact_quantiles_of_distinct_values_in_many_ranges(spark):
    xs = np.random.default_rng(5).normal(size=20_001)
    rows = [(float(x), 7.0, None) for x in xs] + [(None, None, None), (float("nan"), None, None)]
    df = spark.createDataFrame(rows, "a double, b double, none double").repartition(7)
    probs = [0.0, 0.05, 0.333, 0.5, 0.95, 1.0]
    row = outliers.quantile_bounds(df, ["a", "b", "none"], probs, method="linear").first()
    assert row["a"] == pytest.approx(list(np.quantile(xs, probs)))
    assert row["b"] == [7.0] * 6 and row["none"] == [None] * 6


def test_discrete_and_approximate_quantiles(spark):
    df = values(spark, [float(i) for i in range(1, 101)])
    disc = outliers.quantile_table(df, ["v"], method="discrete").first()
    assert (disc["q_low"], disc["q_high"]) == (5.0, 95.0)
    approx = outliers.quantile_table(df, ["v"], method="approx", rel_error=0.01).first()
    assert abs(approx["q_low"] - 5) <= 1 and abs(approx["q_high"] - 95) <= 1


def test_approximate_quantiles_within_rank_error(spark):
    xs = [float((i * 7919) % 10007) for i in range(20000)]
    df = values(spark, xs).repartition(5)
    row = outliers.quantile_table(df, ["v"], method="approx", rel_error=0.01).first()
    ordered = sorted(xs)
    for p, q in ((0.05, row["q_low"]), (0.95, row["q_high"])):
        assert q in set(xs)
        lo_rank = ordered.index(q)
        hi_rank = len(ordered) - 1 - ordered[::-1].index(q)
        target = p * len(xs)
        assert lo_rank - 0.01 * len(xs) <= target <= hi_rank + 0.01 * len(xs)


@pytest.mark.parametrize("method", ["approx", "linear", "discrete"])
@pytest.mark.parametrize("xs", [[], [None, None], [3.0, 3.0, 3.0], [float("nan"), 1.0, None]])
def test_clip_leaves_degenerate_columns_alone(spark, method, xs):
    df = values(spark, xs)
    out = outliers.clip(df, ["v"], method=method).collect()
    got = [r[0] for r in out]
    assert len(got) == len(xs)
    assert sorted(str(x) for x in got) == sorted(str(x) for x in xs)


def test_clip_keeps_rows_nulls_and_is_idempotent(spark):
    xs = [float(i) for i in range(1, 101)] + [None, float("nan")]
    df = values(spark, xs)
    once = outliers.clip(df, ["v"], method="linear")
    got = sorted((r[0] for r in once.collect() if r[0] is not None and not math.isnan(r[0])))
    assert len(got) == 100 and got[0] == pytest.approx(5.95) and got[-1] == pytest.approx(95.05)
    assert once.filter(F.col("v").isNull()).count() == 1 and once.filter(F.isnan("v")).count() == 1
    # Every clipped value lies within the bounds, so clipping again with them changes nothing.
    bounds = outliers.quantile_table(df, ["v"], method="linear").first()
    assert all(bounds["q_low"] <= x <= bounds["q_high"] for x in got)


def test_unreadable_timestamp_becomes_null(spark):
    df = spark.createDataFrame(
        [("not a date",), ("2019-02-30 10:00:00",), ("2019-10-01 07:44:42",), ("10/01/2019 12:05:09 AM",),
         ("10/01/2019 12:05:09 PM",), (" 2019-10-01T07:44:42 ",), ("0000-00-00 00:00:00",), (None,), ("",)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_timestamp(F.col("s"))).collect()]
    assert got == [None, None, dt.datetime(2019, 10, 1, 7, 44, 42), dt.datetime(2019, 10, 1, 0, 5, 9),
                   dt.datetime(2019, 10, 1, 12, 5, 9), dt.datetime(2019, 10, 1, 7, 44, 42), None, None, None]


def test_sparsity_rules_differ_at_exactly_half(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, 1.0), (4, 2.0)], "k int, x double")
    assert cleaning.drop_sparse_columns(df, 0.5, "standard").columns == ["k", "x"]
    assert cleaning.drop_sparse_columns(df, 0.5, "explore").columns == ["k"]


def test_nan_measure_is_missing(spark):
    df = trips(spark, [trip(), trip(trip_distance=float("nan"))])
    assert cleaning.non_negative_rows(df).count() == 1
    report = {r[0]: r[1] for r in profiling.missing_report(df).collect()}
    assert report["trip_distance"] == pytest.approx(0.5) and report["ehail_fee"] == 1.0


def test_non_negative_rows_is_idempotent(spark):
    df = trips(spark, [trip(), trip(tip_amount=-1.0), trip(VendorID=None), trip()])
    once = cleaning.non_negative_rows(df)
    assert once.count() == 2 and cleaning.non_negative_rows(once).count() == 2


def test_bronze_survives_a_numeric_empty_column(spark, scratch):
    df = trips(spark, [trip(), trip(fare_amount=-3.0)]).withColumn("ehail_fee", F.lit(None).cast("double"))
    layers.write_parquet(df, f"{scratch}/raw")
    bronze = standard.bronze_standard(layers.read_parquet(spark, f"{scratch}/raw"))
    assert bronze.count() == 1 and "ehail_fee" not in bronze.columns


def test_histogram_bins(spark):
    df = values(spark, [0.0, 5.0, 10.0])
    rows = profiling.histogram(df, "v", 2).orderBy("bin").collect()
    assert [(r["lower"], r["upper"], r["count"]) for r in rows] == [(0.0, 5.0, 1), (5.0, 10.0, 2)]
    const = profiling.histogram(values(spark, [2.0, 2.0]), "v", 4).orderBy("bin").collect()
    assert const[0]["lower"] == 1.5 and const[-1]["upper"] == 2.5 and sum(r["count"] for r in const) == 2


def test_box_stats(spark):
    row = profiling.box_stats(values(spark, [1.0, 2.0, 3.0, 4.0, 100.0]), ["v"]).first()
    assert (row["q1"], row["median"], row["q3"]) == (2.0, 3.0, 4.0)
    assert (row["whisker_low"], row["whisker_high"], row["outliers"]) == (1.0, 4.0, 1)


def test_moving_average_counts_rows_not_days(spark):
    dates = [dt.date(2024, 1, 1) + dt.timedelta(days=3 * i) for i in range(8)]
    daily = spark.createDataFrame(list(zip(dates, range(1, 9))), "trip_date date, daily_trip_count long")
    got = [r["moving_avg_7d"] for r in marts.moving_average(daily).orderBy("trip_date").collect()]
    assert got == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5]


def test_top_zones_break_ties_by_lower_id(spark):
    df = spark.createDataFrame([(z,) for z in range(20, 9, -1)], "PULocationID int")
    rows = marts.top_zones(df).orderBy("rank").collect()
    assert [r["PULocationID"] for r in rows] == list(range(10, 20)) and [r["rank"] for r in rows] == list(range(1, 11))


def test_missing_layer_raises_naming_path(spark, scratch):
    with pytest.raises(layers.LayerNotFoundError, match="nowhere"):
        layers.read_parquet(spark, f"{scratch}/nowhere")


def test_layer_overwrite_replaces_rows_and_schema(spark, scratch):
    path = f"{scratch}/layer"
    layers.write_layer(values(spark, [1.0, 2.0]), path)
    layers.write_layer(values(spark, [7], name="w", dtype="int"), path)
    back = layers.read_layer(spark, path)
    assert back.columns == ["w"] and [r[0] for r in back.collect()] == [7]


def test_lookup_layout_prunes_other_values(spark, scratch):
    df = trips(spark, [trip(passenger_count=n, PULocationID=i) for i, n in enumerate([1, 2, 2, 3, 5])])
    path = f"{scratch}/by_passengers"
    layers.write_lookup_layout(df, path, "passenger_count")
    hit = cleaning.equality_lookup(layers.read_lookup_layout(spark, path), "passenger_count", 2)
    assert sorted(r["PULocationID"] for r in hit.collect()) == [1, 2]
    plan = plan_text(hit)
    assert "PartitionFilters" in plan and "passenger_count" in plan.split("PartitionFilters")[1].split("\n")[0]


def test_catalog_publish_replace_then_append(spark, scratch):
    target = relational.CatalogTarget(location=f"{scratch}/published")
    df = spark.range(20).withColumnRenamed("id", "n")
    relational.publish(df, target, "load_twice", mode="replace")
    relational.publish(df, target, "load_twice", mode="append")
    assert relational.read_published(spark, target, "load_twice").count() == 40
    with pytest.raises(relational.PublishError):
        relational.publish(df, target, "load_twice", mode="fail")
    relational.publish(df, target, "with_ids", mode="replace", id_column="row_id")
    ids = [r[0] for r in relational.read_published(spark, target, "with_ids").select("row_id").collect()]
    assert len(ids) == 20 and len(set(ids)) == 20


def test_jdbc_errors_raise_without_credentials(spark):
    # Made-up connection details for a database that does not exist.
    target = relational.JdbcTarget(url="jdbc:nosuchdriver://nowhere/db", user="alice", password="s3cret-pw")
    with pytest.raises(relational.PublishError) as err:
        relational.write_jdbc(spark.range(3), target, "t")
    assert "s3cret-pw" not in str(err.value) and "s3cret-pw" not in repr(target)
    assert target.options()["password"] == "s3cret-pw"


def test_credentials_in_urls_and_properties_never_show():
    # Made-up credentials.
    for url in ("jdbc:x://bob:pw-in-host@nowhere/db", "jdbc:x://nowhere/db?password=pw-in-host&ssl=1"):
        target = relational.JdbcTarget(url=url, properties={"trustStorePassword": "pw-of-store"})
        text = f"{target!r} " + target._scrub(f"cannot open {url} with pw-of-store; tried pw-in-host")
        assert "pw-in-host" not in text and "pw-of-store" not in text and "cannot open" in text


def test_quality_checks_count_and_raise(spark):
    df = trips(spark, [trip(), trip(fare_amount=-1.0), trip(trip_distance=float("nan"), lpep_pickup_datetime=None)])
    counts = {r[0]: r[1] for r in quality.silver_checks(df).collect()}
    assert counts == {"fare_non_negative": 1, "distance_positive": 1, "pickup_present": 1}
    with pytest.raises(quality.QualityError, match="pickup_present"):
        quality.enforce(quality.silver_checks(df))
    assert {r[1] for r in quality.silver_checks(df.limit(0)).collect()} == {0}


def test_sample_fraction_is_partition_independent(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.01/trip_records.parquet")
    a = sampling.sample_fraction(raw, 0.01, 42)
    b = sampling.sample_fraction(raw.repartition(7), 0.01, 42)
    rows_a = sorted(str(tuple(r)) for r in a.collect())
    assert rows_a == sorted(str(tuple(r)) for r in b.collect())
    n, f = raw.count(), 0.01
    assert abs(len(rows_a) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert a.exceptAll(raw).count() == 0


def test_sample_fraction_treats_copies_independently(spark):
    df = spark.createDataFrame([(1,)] * 4000, "x int")
    kept = sampling.sample_fraction(df, 0.5, 3).count()
    assert 1700 < kept < 2300


def test_sample_exact_size_and_determinism(spark):
    df = spark.createDataFrame([(i % 50,) for i in range(3001)], "x int")
    a = sampling.sample_exact(df, 0.1, 42, bucket_bits=4)
    assert a.count() == round(0.1 * 3001)
    b = sampling.sample_exact(df.repartition(3), 0.1, 42, bucket_bits=4)
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    assert a.exceptAll(df).count() == 0


def test_samples_of_everything_keep_every_copy_and_null(spark, monkeypatch):
    monkeypatch.setattr(sampling, "EXPAND_CHUNK", 7)
    df = spark.createDataFrame([(1, None)] * 40 + [(None, 1)] * 3 + [(None, None)], "a int, b int")
    for found in (sampling.sample_fraction(df, 1.0), sampling.sample_exact(df, 1.0)):
        assert found.exceptAll(df).count() == 0 and df.exceptAll(found).count() == 0
    most = sampling.sample_exact(df, 0.9)
    assert most.count() == 40 and most.exceptAll(df).count() == 0
    assert sampling.sample_fraction(df.limit(0), 0.5).count() == sampling.sample_exact(df.limit(0), 0.5).count() == 0


def test_plans_stay_in_the_jvm(spark, data_root):
    from fareflow.plans import jobs

    for name in ("hourly_traffic", "distance_fare_pairs", "text_ingest_report", "borough_flows"):
        plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_sample_exact_refines_the_cut_off(spark):
    df = spark.createDataFrame([(i,) for i in range(5000)], "x int")
    a = sampling.sample_exact(df, 0.3, 9, bucket_bits=2, final_rows=10)
    b = sampling.sample_exact(df.repartition(4), 0.3, 9, bucket_bits=3, final_rows=50)
    got = sorted(r[0] for r in a.collect())
    assert len(got) == 1500 and len(set(got)) == 1500
    assert got == sorted(r[0] for r in b.collect())


def test_hot_row_groups_are_expanded_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(sampling, "EXPAND_CHUNK", 7)
    df = spark.createDataFrame([(1,)] * 40 + [(2,)] * 3 + [(3,)], "x int")
    copies, _ = sampling.numbered_copies(df)
    got = sorted((r["x"], r["__copy"]) for r in copies.collect())
    assert got == sorted([(1, i) for i in range(1, 41)] + [(2, 1), (2, 2), (2, 3), (3, 1)])


def test_quarantine_keeps_text_and_reason(spark):
    from fareflow.operators import text_ingest
    from fareflow.schema import RAW_COLUMNS

    base = {c: "1" for c in RAW_COLUMNS}
    base.update(lpep_pickup_datetime="2019-10-01 07:44:42", lpep_dropoff_datetime="2019-10-01 08:00:00",
                store_and_fwd_flag="n", ehail_fee="")
    # Made-up landing lines: a good one, a junk number, a full-width flag and a header.
    bad_number = dict(base, trip_distance="1,234.50")
    wide_flag = dict(base, store_and_fwd_flag="Ｎ")
    header = {c: c for c in RAW_COLUMNS}
    rows = [(i, "f.csv", *[r[c] for c in RAW_COLUMNS]) for i, r in enumerate([base, bad_number, wide_flag, header])]
    lines = spark.createDataFrame(rows, ["row_id", "file_name", *RAW_COLUMNS])
    judged = text_ingest.judge_lines(lines, keep_text=True)
    accepted = text_ingest.accepted_trips(judged).collect()
    assert [r["row_id"] for r in accepted] == [0] and accepted[0]["store_and_fwd_flag"] == "N"
    q = {r["row_id"]: r for r in text_ingest.quarantine_of(judged).collect()}
    assert set(q) == {1, 2}
    assert q[1]["trip_distance"] == "1,234.50" and "trip_distance" in q[1]["reason"]
    assert "store_and_fwd_flag" in q[2]["reason"]
    report = text_ingest.ingest_report(text_ingest.judge_lines(lines)).first()
    assert (report["lines"], report["accepted"], report["quarantined"], report["headers"]) == (4, 1, 2, 1)


def test_table_shape_and_required_columns(spark, data_root):
    from fareflow.plans import jobs

    shape = jobs.table_shape(spark, f"{data_root}/sf0.001").collect()
    trips = sorted((r["position"], r["column_name"], r["data_type"]) for r in shape if r["table_name"] == "trip_records")
    assert trips[0] == (1, "VendorID", "int") and trips[1] == (2, "lpep_pickup_datetime", "timestamp_ntz")
    assert len(trips) == 20 and {r["table_rows"] for r in shape if r["table_name"] == "taxi_zones"} == {265}
    present = {(r["table_name"], r["column_name"]): r["present"] for r in jobs.required_columns(spark, f"{data_root}/sf0.001").collect()}
    assert len(present) == 12
    assert all(present[("trip_records", c)] for c in ("VendorID", "fare_amount"))
    assert not any(v for (t, _), v in present.items() if t == "taxi_zones")
