"""Empty tables, text that only looks like a value, and files without a needed column."""

import pytest
from pyspark.sql import functions as F

from fareflow.functions import text
from fareflow.operators import cleaning, profiling
from fareflow.plans import jobs, standard, tables
from fareflow.schema import MissingColumnsError
from fareflow.streaming import trips as streams


def test_jobs_run_without_rows(spark, data_root):
    trips = tables.trips(spark, f"{data_root}/odd").where("false")
    assert standard.bronze_standard(trips).count() == 0
    assert {r["missing_ratio"] for r in profiling.missing_report(trips).collect()} == {0.0}


def test_bronze_runs_when_every_row_is_rejected(spark, data_root):
    trips = tables.trips(spark, f"{data_root}/odd").where("total_amount < 0")
    assert trips.count() and standard.bronze_standard(trips).count() == 0


@pytest.mark.parametrize(
    "value", ["2019-10-01 07:44:60", "0000-01-01 00:00:00", "10/01/0000 07:44:10 AM", "2019-10-01 07:44:10\n"]
)
def test_text_that_names_no_time_is_not_parsed(spark, value):
    row = spark.createDataFrame([(value,)], "v string").select(text.parse_timestamp(F.col("v")).alias("t")).first()
    assert row["t"] is None


def test_a_line_break_is_not_part_of_a_number(spark):
    row = spark.createDataFrame([("12\n",)], "v string")
    assert row.select(text.int_readable(F.col("v")) | text.double_readable(F.col("v"))).first()[0] is False


def test_business_rules_reach_the_scan(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    plan = cleaning.business_rules(tables.trips(spark, f"{data_root}/odd"))._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters") :]
    assert all(rule in pushed for rule in ("GreaterThan(total_amount,5", "GreaterThan(passenger_count,0"))


def test_stream_names_the_file_that_lacks_a_column(spark, data_root, scratch):
    trips = tables.trips(spark, f"{data_root}/odd").limit(5)
    trips.write.parquet(f"{scratch}/in/a")
    trips.drop("fare_amount").write.parquet(f"{scratch}/in/b")
    files = [f for part in "ab" for f in spark.read.parquet(f"{scratch}/in/{part}").inputFiles()]
    with pytest.raises(MissingColumnsError, match="fare_amount"):
        streams.check_files(spark, files)


def test_rejected_trips_account_for_every_row(spark, data_root):
    folder = f"{data_root}/odd"
    report = {}
    for r in jobs.rejected_trips(spark, folder).collect():
        report[r["outcome"]] = report.get(r["outcome"], 0) + r["trips"]
    assert sum(report.values()) == tables.trips(spark, folder).count()
    assert report["kept"] == jobs.silver_standard(spark, folder).count()
