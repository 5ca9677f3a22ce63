"""The command-line entry lists and runs jobs."""

from fareflow.__main__ import job_names, main


def test_job_names_are_the_data_folder_jobs():
    names = job_names()
    assert {"hourly_traffic", "publish_standard", "text_trip_ingest", "daily_demand_forecast", "driver_plan"} <= set(names)
    assert "publish_target" not in names and "marts_sql" not in names


def test_runs_a_job_into_an_output_folder(spark, data_root, tmp_path):
    out = str(tmp_path / "zones")
    assert main(["top_pickup_zones", f"{data_root}/sf0.001", "--output", out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
