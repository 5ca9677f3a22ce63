"""Every exact job against its reference SQL, on the tables with odd rows
(nulls, NaN, repeated rows and keys) and on the smallest regular tables."""

import pytest

from fareflow.plans import jobs, reference_sql as R
from tests.compare import compare

CASES = {
    "trip_duration": R.TRIP_DURATION,
    "pickup_hour": R.PICKUP_HOUR,
    "weekday_name": R.WEEKDAY_NAME,
    "weekday_index": R.WEEKDAY_INDEX,
    "weekend_flag": R.WEEKEND_FLAG,
    "speed_per_hour": R.SPEED_PER_HOUR,
    "speed_per_minute": R.SPEED_PER_MINUTE,
    "co2_emissions": R.CO2_EMISSIONS,
    "date_parts": R.DATE_PARTS,
    "cast_measures": R.CAST_MEASURES,
    "drop_sparse_columns": R.DROP_SPARSE_COLUMNS,
    "non_negative_rows": R.NON_NEGATIVE_ROWS,
    "business_rules": R.BUSINESS_RULES,
    "surcharge_era": R.SURCHARGE_ERA_ROWS,
    "positive_duration": R.POSITIVE_DURATION,
    "drop_null_rows": R.DROP_NULL_ROWS,
    "drop_columns": R.DROP_COLUMNS,
    "preview": R.PREVIEW,
    "clip_exact": R.CLIP_EXACT,
    "quantiles_exact": R.QUANTILES_EXACT,
    "bronze_standard": R.BRONZE_STANDARD,
    "vendor_enrich": R.VENDOR_ENRICH,
    "jdbc_sink": R.VENDOR_ENRICH,
    "layer_scan": R.BRONZE_STANDARD,
    "bronze_stream_ingest": R.BRONZE_STANDARD,
    "publish_standard": R.PUBLISH_STANDARD,
    "daily_trips": R.DAILY_TRIPS,
    "daily_trips_stream": R.DAILY_TRIPS,
    "daily_moving_avg": R.DAILY_MOVING_AVG,
    "daily_avg_fare": R.DAILY_AVG_FARE,
    "zone_demand_profile": R.ZONE_DEMAND_PROFILE,
    "borough_flows": R.BOROUGH_FLOWS,
    "zone_hourly_profile": R.ZONE_HOURLY_PROFILE,
    "payment_mix_by_borough": R.PAYMENT_MIX_BY_BOROUGH,
    "dropoff_zone_demand": R.DROPOFF_ZONE_DEMAND,
    "trip_duration_by_borough_pair": R.TRIP_DURATION_BY_BOROUGH_PAIR,
    "rejected_trips": R.REJECTED_TRIPS,
    "season_comparison": R.SEASON_COMPARISON,
    "zone_driver_balance": R.ZONE_DRIVER_BALANCE,
    "carbon_report": R.CARBON_REPORT,
    "silver_checks": R.SILVER_CHECKS,
    "driver_idle_time": R.DRIVER_IDLE_TIME,
    "demand_cube": R.DEMAND_CUBE,
    "corrected_demand": R.CORRECTED_DEMAND,
    "travel_time_matrix": R.TRAVEL_TIME_MATRIX,
    "surge_alerts": R.SURGE_ALERTS,
    "bronze_strict": R.BRONZE_STRICT,
    "parquet_sink": R.BRONZE_STRICT,
    "parquet_scan": R.BRONZE_STRICT,
    "silver_strict": R.SILVER_STRICT,
    "publish_strict": R.PUBLISH_STRICT,
    "clean_explore": R.CLEAN_EXPLORE,
    "distance_fare_pairs": R.DISTANCE_FARE_PAIRS,
    "trips_by_hour": R.TRIPS_BY_HOUR,
    "trips_by_weekday": R.TRIPS_BY_WEEKDAY,
    "speed_by_hour": R.SPEED_BY_HOUR,
    "top_pickup_zones": R.TOP_PICKUP_ZONES,
    "equality_lookup": R.EQUALITY_LOOKUP,
    "lookup_layout": R.LOOKUP_LAYOUT,
    "jdbc_query": R.JDBC_QUERY,
    "histogram": R.HISTOGRAM,
    "box_stats": R.BOX_STATS,
    "describe": R.DESCRIBE,
    "summary": R.SUMMARY,
    "null_counts": R.NULL_COUNTS,
    "missing_report": R.MISSING_REPORT,
    "ordered_report": R.ORDERED_REPORT,
    "feature_checks": R.FEATURE_CHECKS,
    "anomaly_audit": R.ANOMALY_AUDIT,
    "hourly_trip_counts_stream": R.HOURLY_TRIP_COUNTS,
    "text_trip_ingest": R.TEXT_TRIP_INGEST,
    "landing_load": R.LANDING_LOAD,
    "busy_drivers": R.BUSY_DRIVERS,
    "parse_timestamps": R.PARSE_TIMESTAMPS,
    "text_ingest_report": R.TEXT_INGEST_REPORT,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_on_odd_rows(spark, data_root, name):
    folder = f"{data_root}/odd"
    ok, message = compare(getattr(jobs, name)(spark, folder), folder, CASES[name])
    assert ok, message


@pytest.mark.parametrize("name", ["hourly_trip_counts_stream", "clean_explore", "silver_strict", "text_trip_ingest", "landing_load", "busy_drivers"])
def test_job_matches_reference_on_small_tables(spark, data_root, name):
    folder = f"{data_root}/sf0.001"
    ok, message = compare(getattr(jobs, name)(spark, folder), folder, CASES[name])
    assert ok, message
