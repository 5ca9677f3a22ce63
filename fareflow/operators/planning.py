"""Reports for planning drivers: where they end up, how long trips take, what cleaning hides.

Trips are summed per zone first; only those sums meet the zone table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fareflow.functions.trip import trip_minutes, weekday_name
from fareflow.functions.values import holds, is_missing
from fareflow.operators.broadcast import broadcast_if_small
from fareflow.operators.cleaning import all_of
from fareflow.operators.exact_quantiles import group_quantiles
from fareflow.schema import DROPOFF, PICKUP, numeric_columns


def with_zone(sums: DataFrame, zones: DataFrame, zone_id: str, columns: dict[str, str]) -> DataFrame:
    """Add zone columns under new names; NULL where the table has no such id."""
    dim = zones.select(F.col("LocationID").alias("__loc"), *[F.col(c).alias(n) for c, n in columns.items()])
    return sums.join(broadcast_if_small(dim), F.col(zone_id) == F.col("__loc"), "left").drop("__loc")


def dropoff_zone_demand(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per dropoff zone and hour of day, when drivers become free there."""
    sums = silver.groupBy("DOLocationID", F.hour(DROPOFF).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("total_amount").cast("double")).alias("total_revenue")
    )
    named = with_zone(sums, zones, "DOLocationID", {"Borough": "Borough", "Zone": "Zone"})
    return named.select("DOLocationID", "hour", "Borough", "Zone", "trips", "total_revenue")


def trip_duration_by_borough_pair(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of the minutes from pickup to dropoff, per borough pair.

    Trips that last no time, or whose duration is unknown, are left out.
    """
    timed = silver.select("PULocationID", "DOLocationID", trip_minutes().alias("minutes")).where("minutes > 0")
    counted = timed.groupBy("PULocationID", "DOLocationID", "minutes").agg(F.count(F.lit(1)).alias("n"))
    mapped = with_zone(counted, zones, "PULocationID", {"Borough": "pickup_borough"})
    mapped = with_zone(mapped, zones, "DOLocationID", {"Borough": "dropoff_borough"})
    pairs = ["pickup_borough", "dropoff_borough"]
    found = group_quantiles(mapped, pairs, F.col("minutes"), [0.5, 0.9], count=F.col("n"), few_groups=True)
    return found.select(
        *pairs, F.col("n").alias("trips"), F.col("quantiles")[0].alias("median_min"), F.col("quantiles")[1].alias("p90_min")
    )


def rejection_outcome(trips: DataFrame) -> Column:
    """The first cleaning rule that a raw trip breaks, or ``kept``."""
    kinds = {f.name: f.dataType for f in trips.schema.fields}
    numbers = numeric_columns(trips.schema)
    return (
        F.when(~all_of(~is_missing(c, kinds[c]) for c in numbers), "missing_number")
        .when(~all_of(F.col(c) >= 0 for c in numbers), "negative_number")
        .when(F.col("total_amount") <= 5, "low_total")
        .when(F.col("trip_distance") == 0, "no_distance")
        .when(F.col("passenger_count") == 0, "no_passengers")
        .when(F.col("RatecodeID").isin(3, 4), "rate_code")
        .when(F.col("payment_type").isin(4, 5), "payment_type")
        .otherwise("kept")
    )


def rejection_report(judged: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and share of each ``outcome`` per pickup borough."""
    revenue = F.col("total_amount").cast("double")
    sums = judged.groupBy("PULocationID", "outcome").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(~F.isnan(revenue), revenue)).alias("revenue")
    )
    per_borough = (
        with_zone(sums, zones, "PULocationID", {"Borough": "Borough"})
        .groupBy("Borough", "outcome")
        .agg(F.sum("n").alias("trips"), F.sum("revenue").alias("revenue"))
    )
    totals = per_borough.groupBy(F.col("Borough").alias("__b")).agg(F.sum("trips").alias("__all"))
    return per_borough.join(totals, F.col("Borough").eqNullSafe(F.col("__b"))).select(
        "Borough", "outcome", "trips", "revenue", (F.col("trips") / F.col("__all")).alias("share")
    )


def season_comparison(
    silver: DataFrame, history: DataFrame, zones: DataFrame, first: str = "2019-10-01", last: str = "2019-12-31"
) -> DataFrame:
    """Trips and mean revenue per month and borough, next to the trips twelve months before.

    ``silver`` counts from ``first`` to ``last``, its regular period; ``history``
    holds earlier counts, whose corrections add up.
    """
    date = F.to_date(PICKUP)
    recent = silver.where(date.between(F.lit(first).cast("date"), F.lit(last).cast("date"))).select(
        date.alias("date"), "PULocationID", F.lit(1).cast("long").alias("n"), F.col("total_amount").cast("double").alias("r")
    )
    earlier = history.select(F.col("trip_date").alias("date"), "PULocationID", F.col("trips").alias("n"), F.col("revenue").alias("r"))
    paid = F.col("r").isNotNull()
    sums = (
        recent.unionByName(earlier)
        .groupBy(F.trunc("date", "month").alias("month"), "PULocationID")
        .agg(F.sum("n").alias("n"), F.sum(F.when(paid, F.col("n"))).alias("paid"), F.sum("r").alias("r"))
    )
    months = (
        with_zone(sums, zones, "PULocationID", {"Borough": "Borough"})
        .groupBy("month", "Borough")
        .agg(F.sum("n").alias("trips"), F.try_divide(F.sum("r"), F.sum("paid")).alias("avg_revenue"))
    )
    before = months.select(
        F.add_months("month", 12).alias("__m"), F.col("Borough").alias("__b"), F.col("trips").alias("trips_year_ago")
    )
    change = 100 * (F.col("trips") - F.col("trips_year_ago"))
    return months.join(
        before, (F.col("month") == F.col("__m")) & F.col("Borough").eqNullSafe(F.col("__b")), "left"
    ).select(
        "month", "Borough", "trips", "avg_revenue", "trips_year_ago",
        F.try_divide(change, F.col("trips_year_ago")).cast("double").alias("change_pct"),
    )


def zone_driver_balance(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips that end and start per zone and hour of the week; positive where drivers pile up."""

    def side(zone: str, time: str, start: int) -> DataFrame:
        return silver.where(F.col(time).isNotNull()).select(
            F.col(zone).alias("LocationID"),
            weekday_name(time).alias("day_of_week"),
            F.hour(time).alias("hour"),
            F.lit(start).alias("start"),
        )

    sums = (
        side("PULocationID", PICKUP, 1)
        .unionByName(side("DOLocationID", DROPOFF, 0))
        .groupBy("LocationID", "day_of_week", "hour")
        .agg(F.sum("start").alias("starts"), F.sum(1 - F.col("start")).alias("ends"))
    )
    named = with_zone(sums, zones, "LocationID", {"Borough": "Borough", "Zone": "Zone"})
    return named.select(
        "LocationID", "day_of_week", "hour", "Borough", "Zone", "starts", "ends", (F.col("ends") - F.col("starts")).alias("balance")
    )


def carbon_report(
    silver: DataFrame,
    zones: DataFrame,
    km_per_unit: float = 1.0,
    grams_per_km: float = 181.0,
    longest: float = 100.0,
) -> DataFrame:
    """Distance, CO2 and speed per pickup month and borough.

    ``km_per_unit`` turns the recorded distances into kilometres (1.609344 for
    miles). Trips beyond ``longest`` units are metering errors: counted in
    ``left_out`` alone. Speed is over trips of more than 0 and at most 1440 minutes.
    """
    distance, minutes = F.col("trip_distance").cast("double"), trip_minutes()
    believed = distance <= longest
    timed = believed & (minutes > 0) & (minutes <= 1440)
    sums = silver.groupBy(F.trunc(F.to_date(PICKUP), "month").alias("month"), "PULocationID").agg(
        F.count_if(believed).alias("n"),
        F.count_if(~holds(believed)).alias("out"),
        F.sum(F.when(believed, distance)).alias("d"),
        F.sum(F.when(timed, distance)).alias("td"),
        F.sum(F.when(timed, minutes)).alias("tm"),
    )
    km = F.coalesce(F.sum("d"), F.lit(0.0)) * km_per_unit
    return (
        with_zone(sums, zones, "PULocationID", {"Borough": "Borough"})
        .groupBy("month", "Borough")
        .agg(
            F.sum("n").alias("trips"),
            F.sum("out").alias("left_out"),
            km.alias("distance_km"),
            (km * (grams_per_km / 1000)).alias("co2_kg"),
            F.try_divide(F.sum("td") * km_per_unit, F.sum("tm") / 60).alias("avg_speed_kmh"),
        )
    )
