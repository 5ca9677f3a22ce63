"""Ready-to-run jobs over a data folder.

Every job takes a session and the folder holding the input tables
(``trip_records``, ``trip_text_rows``, ``taxi_zones`` as Parquet) and returns
a DataFrame. Jobs that store layers or publish tables write under a new run
folder inside the shared checkpoint folder (see :mod:`fareflow.workspace`);
published tables go to the JDBC database named by the session settings
``spark.fareflow.jdbc.url`` (plus ``.user``, ``.password``, ``.driver``), or,
without one, to the Spark catalog.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from fareflow.functions import trip as X
from fareflow.operators import (
    cleaning,
    demand,
    drivers,
    features,
    forecast,
    marts,
    outliers,
    planning,
    price_spread,
    profiling,
    quality,
    sampling,
    text_ingest,
    travel,
    waiting,
)
from fareflow.plans import explore, standard, strict, tables
from fareflow.schema import DOUBLE_COLUMNS, DROPOFF, PICKUP, REQUIRED_COLUMNS, missing_columns
from fareflow.sources import layers, relational
from fareflow.streaming import trips as streams
from fareflow.workspace import materialize, run_folder

JDBC_CONF = "spark.fareflow.jdbc"
CLIP_RAW = ["fare_amount", "trip_distance"]
#: The quarter that the trip records cover, and its months.
QUARTER = (dt.date(2019, 10, 1), dt.date(2019, 12, 31))
MONTHS = tuple((dt.date(2019, m, 1), dt.date(2019, m, last)) for m, last in ((10, 31), (11, 30), (12, 31)))


def publish_target(spark: SparkSession, folder: str):
    """The configured JDBC database, or the Spark catalog with tables under ``folder``."""
    url = spark.conf.get(f"{JDBC_CONF}.url", None)
    if url:
        return relational.JdbcTarget(
            url=url,
            user=spark.conf.get(f"{JDBC_CONF}.user", None),
            password=spark.conf.get(f"{JDBC_CONF}.password", None),
            driver=spark.conf.get(f"{JDBC_CONF}.driver", None),
        )
    return relational.CatalogTarget(location=f"{folder}/published")


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.trips(spark, data_dir)


def _trips_for_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips for the wide, CPU-heavy profile aggregates, spread over all cores."""
    return tables.spread(tables.trips(spark, data_dir))


# ---- per-row features -------------------------------------------------------

def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's pickup, dropoff and duration in fractional minutes."""
    return _trips(spark, data_dir).select(PICKUP, DROPOFF, X.trip_minutes().alias("trip_duration"))


def pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's pickup and its wall-clock hour."""
    return _trips(spark, data_dir).select(PICKUP, X.pickup_hour().alias("hour"))


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's pickup and its weekday as Mon..Sun."""
    return _trips(spark, data_dir).select(PICKUP, X.weekday_name().alias("day_of_week"))


def weekday_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's pickup and its weekday as Monday 0 .. Sunday 6."""
    return _trips(spark, data_dir).select(PICKUP, X.weekday_index().alias("day_of_week"))


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's pickup with a Saturday/Sunday flag as integer and boolean."""
    return _trips(spark, data_dir).select(
        PICKUP, X.weekend_int().alias("weekend"), X.is_weekend().alias("is_weekend")
    )


def speed_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance per hour of every trip (0 without a positive duration)."""
    df = features.with_trip_duration(_trips(spark, data_dir))
    return features.with_speed_per_hour(df).select("trip_distance", "trip_duration", "avg_speed_kmh")


def speed_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance per minute of every trip (NULL without a positive duration)."""
    df = features.with_trip_duration(_trips(spark, data_dir))
    return features.with_speed_per_minute(df).select("trip_distance", "trip_duration", "avg_speed")


def co2_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated CO2 of every trip: distance times the standard factor."""
    return features.with_co2(_trips(spark, data_dir)).select("trip_distance", "co2_emissions_kg")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup year and calendar date of every trip."""
    return features.with_date_parts(_trips(spark, data_dir)).select(PICKUP, "pickup_year", "trip_date")


# ---- row and column rules ---------------------------------------------------

def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trips with their eight measures narrowed to 32-bit float."""
    return cleaning.cast_measures(_trips(spark, data_dir))


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trips without their mostly empty columns."""
    return cleaning.drop_sparse_columns(_trips(spark, data_dir), 0.5, "standard")


def non_negative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips whose numeric fields are all present and not negative."""
    return cleaning.non_negative_rows(_trips(spark, data_dir))


def business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips passing the amount, distance, passenger, rate and payment rules."""
    return cleaning.business_rules(_trips(spark, data_dir))


def surcharge_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips whose improvement surcharge fits their pickup year."""
    return cleaning.surcharge_era(_trips(spark, data_dir))


def positive_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips whose dropoff comes after their pickup."""
    return cleaning.positive_duration(_trips(spark, data_dir))


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete raw trips: no missing value once the e-hail fee is gone."""
    return cleaning.drop_null_rows(_trips(spark, data_dir))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trips without the always-empty e-hail fee."""
    return cleaning.drop_columns(_trips(spark, data_dir))


# ---- sampling and preview ---------------------------------------------------

def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% Bernoulli sample of the raw trips."""
    return sampling.sample_fraction(_trips(spark, data_dir), 0.01, 42)


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sample of exactly 1% of the raw trips."""
    return sampling.sample_exact(_trips(spark, data_dir), 0.01, 42)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 raw trips by pickup time (then every other column)."""
    return sampling.preview(_trips(spark, data_dir), 20)


# ---- quantiles and clipping -------------------------------------------------

def clip_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with fare and distance clipped to approximate 5%/95% quantiles."""
    return outliers.clip(_trips(spark, data_dir), CLIP_RAW, 0.05, 0.95, method="approx")


def clip_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with fare and distance clipped to exact 5%/95% quantiles."""
    return outliers.clip(_trips(spark, data_dir), CLIP_RAW, 0.05, 0.95, method="linear")


def quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5% and 95% quantiles of each money and distance column."""
    return outliers.quantile_table(_trips_for_profiles(spark, data_dir), DOUBLE_COLUMNS, 0.05, 0.95, method="approx")


def quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated 5% and 95% quantiles of each money and distance column."""
    return outliers.quantile_table(_trips_for_profiles(spark, data_dir), DOUBLE_COLUMNS, 0.05, 0.95, method="linear")


# ---- standard profile -------------------------------------------------------

def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return standard.bronze_standard(_trips(spark, data_dir))


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows for reports that name their columns (no sparsity job)."""
    return standard.silver_standard(standard.bronze_rows(_trips(spark, data_dir)))


def bronze_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the bronze layer; return the stored rows."""
    wh = standard.Warehouse(run_folder(spark, "standard"))
    standard.run_bronze(_trips(spark, data_dir), wh)
    return layers.read_layer(spark, wh.path(wh.BRONZE), wh.fmt)


def silver_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze, then silver from the stored bronze; return the stored silver rows."""
    wh = standard.Warehouse(run_folder(spark, "standard"))
    standard.run_bronze(_trips(spark, data_dir), wh)
    standard.run_silver(spark, wh)
    return layers.read_layer(spark, wh.path(wh.SILVER), wh.fmt)


def gold_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze and silver, then both gold tables from the stored silver."""
    wh = standard.Warehouse(run_folder(spark, "standard"))
    standard.run_bronze(_trips(spark, data_dir), wh)
    standard.run_silver(spark, wh)
    return standard.run_gold(spark, wh)


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed, mean clipped duration and trips per hour of the week."""
    return marts.hourly_traffic(_silver(spark, data_dir))


def revenue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, mean clipped fare and CO2 per weekday and payment type."""
    return marts.revenue_metrics(_silver(spark, data_dir))


def vendor_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trips with their vendor name."""
    return marts.vendor_enrich(_bronze(spark, data_dir), marts.vendor_lookup(spark))


def publish_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard layers and publish four tables; report row counts."""
    folder = run_folder(spark, "publish-standard")
    wh = standard.Warehouse(f"{folder}/layers")
    return standard.publish_standard(
        spark, _trips(spark, data_dir), wh, publish_target(spark, folder), scenario="standard"
    )


def _silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows without clipping, for tables whose values clipping cannot change."""
    return standard.silver_features(standard.bronze_rows(_trips(spark, data_dir)))


def daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup date: the daily demand series."""
    return marts.daily_trips(_silver_rows(spark, data_dir))


def daily_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips with a seven-row trailing mean."""
    return marts.moving_average(marts.daily_trips(_silver_rows(spark, data_dir)))


def daily_avg_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total amount and trips per pickup date."""
    return marts.daily_avg_fare(_silver_rows(spark, data_dir))


def zone_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean speed per pickup zone, with borough and zone name."""
    return marts.zone_demand_profile(_silver_rows(spark, data_dir), tables.zones(spark, data_dir))


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean distance per pickup and dropoff borough."""
    return marts.borough_flows(_silver_rows(spark, data_dir), tables.zones(spark, data_dir))


def zone_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean speed per pickup zone and hour of the week."""
    return marts.zone_hourly_profile(_silver_rows(spark, data_dir), tables.zones(spark, data_dir))


def payment_mix_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card, cash and other payment shares per pickup borough and weekday."""
    return marts.payment_mix_by_borough(_silver_rows(spark, data_dir), tables.zones(spark, data_dir))


def dropoff_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per dropoff zone and hour of day."""
    return planning.dropoff_zone_demand(_silver_rows(spark, data_dir), tables.zones(spark, data_dir))


def trip_duration_by_borough_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile trip minutes per pickup and dropoff borough."""
    return planning.trip_duration_by_borough_pair(_silver_rows(spark, data_dir), tables.zones(spark, data_dir))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trips that cleaning rejects, with the reason; report them per borough."""
    trips = _trips(spark, data_dir)
    judged = trips.withColumn("outcome", planning.rejection_outcome(trips))
    judged.where("outcome != 'kept'").write.parquet(run_folder(spark, "rejected-trips"))
    return planning.rejection_report(judged, tables.zones(spark, data_dir))


def season_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's trips and mean revenue per borough against the year before."""
    history = tables.load(spark, data_dir, tables.HISTORY)
    return planning.season_comparison(_silver_rows(spark, data_dir), history, tables.zones(spark, data_dir))


def zone_driver_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips ending against trips starting, per zone and hour of the week."""
    return planning.zone_driver_balance(_silver_rows(spark, data_dir), tables.zones(spark, data_dir))


def carbon_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, CO2 and speed per month and pickup borough."""
    return planning.carbon_report(_silver_rows(spark, data_dir), tables.zones(spark, data_dir))


def silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows breaking each silver guarantee."""
    return quality.silver_checks(_silver(spark, data_dir))


def _daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily silver counts, stored once so the models reuse them cheaply."""
    return materialize(marts.daily_trips(_silver_rows(spark, data_dir)), "daily-series")


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected trips on each of the next seven days."""
    return forecast.daily_demand_forecast(_daily_series(spark, data_dir))


def forecast_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-test scores of the forecasting methods on the last two weeks."""
    return forecast.forecast_evaluation(_daily_series(spark, data_dir))


def busy_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers busy at once, driving time and pickups in every hour, trips without codes included."""
    return drivers.busy_drivers(drivers.real_trips(_trips(spark, data_dir)))


def driver_plan(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = QUARTER[0],
    last: dt.date = QUARTER[1],
) -> DataFrame:
    """Trips to expect and drivers needed in each hour of the day after the period."""
    return drivers.driver_plan(drivers.real_trips(_trips(spark, data_dir)), first, last)


def zone_forecast(
    spark: SparkSession, data_dir: str, first: dt.date = QUARTER[0], last: dt.date = QUARTER[1]
) -> DataFrame:
    """Trips to expect on the day after the period per zone, borough and for the city."""
    return drivers.zone_forecast(drivers.real_trips(_trips(spark, data_dir)), tables.zones(spark, data_dir), first, last)


def driver_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long until the next pickup where a trip ended, per zone and hour of day."""
    return waiting.driver_idle_time(drivers.real_trips(_trips(spark, data_dir)), tables.zones(spark, data_dir))


def travel_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical minutes from every zone to every other, along others where no trip was recorded."""
    return travel.travel_time_matrix(_silver_rows(spark, data_dir), tables.zones(spark, data_dir))


def fare_quantiles_by_period(
    spark: SparkSession, data_dir: str, periods: Sequence[tuple[dt.date, dt.date]] = (*MONTHS, QUARTER)
) -> DataFrame:
    """How prices are spread in each period, answered from stored daily summaries alone."""
    path = f"{run_folder(spark, 'daily-prices')}/daily_prices"
    layers.write_parquet(price_spread.daily_prices(_silver_rows(spark, data_dir)), path)
    return price_spread.price_quantiles(layers.read_parquet(spark, path), periods)


# ---- hourly demand over all periods -----------------------------------------

def _new_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.trip_demand(_silver_rows(spark, data_dir), *QUARTER)


def corrected_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly demand table: history and new trips stored, then late corrections worked in."""
    path = f"{run_folder(spark, 'demand')}/hourly_demand"
    originals, corrections = demand.originals_and_corrections(tables.load(spark, data_dir, tables.HISTORY))
    demand.work_in(spark, path, originals.unionByName(_new_demand(spark, data_dir)), load=0)
    demand.work_in(spark, path, corrections, load=1)
    return demand.hourly_demand(spark, path)


def _demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the hourly demand table, for reports that needn't store it."""
    history = tables.load(spark, data_dir, tables.HISTORY).select(*demand.CELL, "trips", "revenue")
    return demand.current(demand.add_up(history.unionByName(_new_demand(spark, data_dir))))


def demand_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue by month, weekday, borough and zone, with every subtotal."""
    return demand.demand_cube(_demand(spark, data_dir), tables.zones(spark, data_dir))


def demand_shifts(
    spark: SparkSession, data_dir: str, first_monday: dt.date = dt.date(2018, 10, 1), weeks: int = 65
) -> DataFrame:
    """The weeks in which a zone's demand moved to a lasting new level."""
    return demand.demand_shifts(_demand(spark, data_dir), first_monday, weeks)


# ---- strict profile ---------------------------------------------------------

def bronze_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the strict bronze Parquet output; return the stored rows."""
    out = strict.StrictOutputs(run_folder(spark, "strict"))
    strict.run_bronze(_trips(spark, data_dir), out)
    return layers.read_parquet(spark, out.bronze)


def silver_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build strict bronze, then checked strict silver; return the stored silver rows."""
    out = strict.StrictOutputs(run_folder(spark, "strict"))
    strict.run_bronze(_trips(spark, data_dir), out)
    return strict.run_silver(spark, out)


def publish_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict profile and publish silver trips and daily gold; report row counts."""
    folder = run_folder(spark, "publish-strict")
    return strict.publish_strict(
        spark, _trips(spark, data_dir), strict.StrictOutputs(folder), publish_target(spark, folder)
    )


# ---- exploration profile ----------------------------------------------------

def _explore(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.clean_explore(_trips(spark, data_dir))


def clean_explore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, store as Parquet unless a row fails the checks, and publish the stored
    rows as ``taxi_trips``; return them."""
    folder = run_folder(spark, "explore")
    output = f"{folder}/taxi_trips"
    stored = layers.write_checked(
        _explore(spark, data_dir), output, lambda rows: quality.enforce(quality.feature_checks(rows))
    )
    relational.publish_stored(spark, publish_target(spark, folder), "taxi_trips", output)
    return stored


def clean_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, rule-abiding trips with features and approximate clipping."""
    return explore.clean_complete_rows(_trips(spark, data_dir))


def distance_fare_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and fare of the exploration trips."""
    return _explore(spark, data_dir).select("trip_distance", "fare_amount")


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploration trips per pickup hour."""
    return marts.count_by(_explore(spark, data_dir), "hour")


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploration trips per weekday index."""
    return marts.count_by(_explore(spark, data_dir), "day_of_week")


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-minute speed of exploration trips per pickup hour."""
    return marts.mean_by(_explore(spark, data_dir), "hour", "avg_speed", "mean_speed")


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones of the exploration trips."""
    return marts.top_zones(_explore(spark, data_dir), "PULocationID", 10)


def _explore_stored(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The exploration trips' ``columns``, checkpointed for multi-pass reports
    (bounds, then counts) so the cleaning runs once."""
    return materialize(_explore(spark, data_dir).select(*columns), "explore-columns")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of exploration-trip speed, empty bins included."""
    return profiling.histogram(_explore_stored(spark, data_dir, ["avg_speed"]), "avg_speed", 50)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of exploration distance and fare."""
    columns = ["trip_distance", "fare_amount"]
    return profiling.box_stats(_explore_stored(spark, data_dir, columns), columns)


def lookup_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the exploration trips partitioned by passenger count; read them back."""
    cleaned = _explore(spark, data_dir)
    path = f"{run_folder(spark, 'lookup')}/taxi_trips_by_passengers"
    layers.write_lookup_layout(cleaned, path, "passenger_count")
    return layers.read_lookup_layout(spark, path).select(*cleaned.columns)


def equality_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration trips with two passengers."""
    return cleaning.equality_lookup(_explore(spark, data_dir), "passenger_count", 2)


def jdbc_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exploration trips as ``taxi_trips`` and run the daily-demand
    SQL with a seven-row moving average where the table lives."""
    folder = run_folder(spark, "explore-sql")
    target = publish_target(spark, folder)
    relational.publish(_explore(spark, data_dir), target, "taxi_trips", mode="replace")
    return relational.query_published(spark, target, marts_sql(target, "taxi_trips"))


def marts_sql(target, table: str) -> str:
    """Daily trips with a seven-row moving average, in the target's SQL dialect."""
    jdbc = isinstance(target, relational.JdbcTarget)
    q = '"' if jdbc else "`"
    name = table if jdbc else target.qualified(table)
    double = "DOUBLE PRECISION" if jdbc else "DOUBLE"
    day = f"CAST({q}lpep_pickup_datetime{q} AS DATE)"
    return (
        f"SELECT {day} AS {q}trip_date{q}, COUNT(*) AS {q}daily_trip_count{q}, "
        f"CAST(AVG(COUNT(*)) OVER (ORDER BY {day} ASC NULLS LAST "
        f"ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS {double}) AS {q}moving_avg_7d{q} "
        f"FROM {name} GROUP BY {day} ORDER BY {q}trip_date{q} ASC NULLS LAST"
    )


# ---- stored layers and relational sinks -------------------------------------

def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict bronze rows written to a new Parquet folder, read back."""
    path = f"{run_folder(spark, 'parquet-sink')}/nested/bronze_strict"
    layers.write_parquet(strict.bronze_strict(_trips(spark, data_dir)), path)
    return layers.read_parquet(spark, path)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored strict bronze output, read back."""
    out = strict.StrictOutputs(run_folder(spark, "strict"))
    strict.run_bronze(_trips(spark, data_dir), out)
    return layers.read_parquet(spark, out.bronze)


def layer_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows written to a layer path, read back."""
    path = f"{run_folder(spark, 'layer-sink')}/silver/taxi_raw"
    layers.write_layer(standard.silver_standard(_bronze(spark, data_dir)), path)
    return layers.read_layer(spark, path)


def layer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bronze layer, read back."""
    wh = standard.Warehouse(run_folder(spark, "standard"))
    standard.run_bronze(_trips(spark, data_dir), wh)
    return layers.read_layer(spark, wh.path(wh.BRONZE), wh.fmt)


def jdbc_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor-enriched bronze published as a table, read back."""
    folder = run_folder(spark, "jdbc-sink")
    target = publish_target(spark, folder)
    relational.publish(vendor_enrich(spark, data_dir), target, "bronze_rev_lookup", mode="replace")
    return relational.read_published(spark, target, "bronze_rev_lookup")


def jdbc_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue rows published, appended once more, and read back."""
    folder = run_folder(spark, "jdbc-load")
    target = publish_target(spark, folder)
    revenue = materialize(revenue_metrics(spark, data_dir), "revenue")
    relational.publish(revenue, target, "gold_revenue", mode="replace", batch_size=relational.BATCH_SIZE)
    relational.publish(revenue, target, "gold_revenue", mode="append", batch_size=relational.BATCH_SIZE)
    return relational.read_published(spark, target, "gold_revenue")


# ---- profiles and checks ----------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        tables.TRIPS: tables.trips(spark, data_dir),
        tables.TEXT_LINES: tables.text_lines(spark, data_dir),
        tables.ZONES: tables.zones(spark, data_dir),
    }


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and column positions, names and types of each input table."""
    return profiling.table_shape(_inputs(spark, data_dir))


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input table and required ingest column: is it present (schemas only)."""
    rows = []
    for name, df in _inputs(spark, data_dir).items():
        missing = set(missing_columns(df.columns))
        rows += [(name, c, c not in missing) for c in REQUIRED_COLUMNS]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric trip column."""
    return profiling.describe(_trips_for_profiles(spark, data_dir))


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The describe statistics plus exact quartiles."""
    return profiling.summary(_trips_for_profiles(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: missing values per raw trip column."""
    return profiling.null_counts(_trips(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per raw trip column."""
    return profiling.missing_report(_trips(spark, data_dir))


def ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The missing-value report, highest share first."""
    return profiling.ordered_report(profiling.missing_report(_trips(spark, data_dir)))


def feature_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips breaking each feature guarantee."""
    df = features.with_speed_per_minute(features.with_trip_duration(_trips(spark, data_dir)))
    return quality.feature_checks(df)


def anomaly_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips showing each kind of anomaly."""
    return quality.anomaly_audit(_trips(spark, data_dir), 100.0, 1440.0)


# ---- landing-file text ------------------------------------------------------

def text_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips from the text lines; quarantined lines are stored with a reason."""
    judged = materialize(text_ingest.judge_lines(tables.text_lines(spark, data_dir), keep_text=True), "text-judged")
    quarantine = f"{run_folder(spark, 'text-ingest')}/quarantine"
    layers.write_parquet(text_ingest.quarantine_of(judged), quarantine)
    return text_ingest.accepted_trips(judged)


def landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and redelivered lines per pickup date of the landing files.

    Stores the quarantined lines with their reason and the cleaned trips, each
    once however often it was delivered.
    """
    trips = text_ingest.delivered_trips(text_trip_ingest(spark, data_dir))
    path = f"{run_folder(spark, 'landing-load')}/trips"
    layers.write_parquet(cleaning.business_rules(cleaning.non_negative_rows(trips)), path)
    return text_ingest.delivery_report(layers.read_parquet(spark, path))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing line's pickup and dropoff parsed from text."""
    return text_ingest.parse_timestamps(tables.text_lines(spark, data_dir))


def text_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: lines accepted, quarantined and skipped as headers."""
    return text_ingest.ingest_report(text_ingest.judge_lines(tables.text_lines(spark, data_dir)))


# ---- streams ----------------------------------------------------------------

def _stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table as a stream, be it one file or a folder of files."""
    return streams.trip_stream(spark, tables.table_path(data_dir, tables.TRIPS), pattern="*")


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze layer built by streaming the trip files, read back."""
    folder = run_folder(spark, "stream-bronze")
    paths = streams.StreamPaths(f"{folder}/bronze", f"{folder}/_checkpoint")
    streams.ingest_bronze(_stream_source(spark, data_dir), paths)
    return spark.read.parquet(paths.table)


def daily_trips_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips kept current by a stream over the trip files."""
    folder = run_folder(spark, "stream-daily")
    paths = streams.StreamPaths(f"{folder}/daily_trips", f"{folder}/_checkpoint")
    streams.daily_counts_stream(_stream_source(spark, data_dir), paths)
    return streams.daily_counts_table(spark, paths.table)


def hourly_trip_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup hour kept current by a stream."""
    folder = run_folder(spark, "stream-hourly")
    paths = streams.StreamPaths(f"{folder}/hourly_trips", f"{folder}/_checkpoint")
    streams.hourly_counts_stream(_stream_source(spark, data_dir), paths)
    return streams.hourly_counts_table(spark, paths.table)


def surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones and hours with far more trips than usual the year before, reported by a stream."""
    folder = run_folder(spark, "stream-surges")
    paths = streams.StreamPaths(f"{folder}/surge_alerts", f"{folder}/_checkpoint")
    usual = materialize(streams.usual_demand(tables.load(spark, data_dir, tables.HISTORY)), "usual-demand")
    streams.surge_alerts_stream(_stream_source(spark, data_dir), usual, paths)
    return streams.surge_alerts_table(spark, paths.table, tables.zones(spark, data_dir))
