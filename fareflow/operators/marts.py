"""Aggregated trip tables: traffic, revenue, daily demand and zone views.

Every aggregate is a ``groupBy`` on low-cardinality keys (hours, weekdays,
dates, zones), so Spark combines map-side and the shuffle carries one partial
row per key and task, however skewed the keys are. Joins to the zone
dimension happen after that pre-aggregation, so they touch at most one row per
zone (or zone pair) instead of one per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from fareflow.functions import trip as X
from fareflow.operators.broadcast import broadcast_if_small

# Vendor dimension: provider code and the name it is published under.
VENDOR_NAMES = [(1, "Uber"), (2, "Yellow Taxi")]
VENDOR_SCHEMA = T.StructType(
    [T.StructField("VendorID", T.LongType(), False), T.StructField("VendorName", T.StringType(), False)]
)


def hourly_traffic(silver: DataFrame) -> DataFrame:
    """Traffic by hour of week: mean speed, mean clipped duration, trip count.

    ``total_trips`` counts rows with a pickup, so the NULL-pickup group shows 0.
    """
    return silver.groupBy("hour", "day_of_week", "weekend").agg(
        F.avg("avg_speed_kmh").alias("avg_speed_kmh"),
        F.avg("trip_duration").alias("avg_duration_min"),
        F.count("lpep_pickup_datetime").alias("total_trips"),
    )


def revenue_metrics(silver: DataFrame) -> DataFrame:
    """Revenue by weekday and payment type: total, mean clipped fare, total CO2."""
    return silver.groupBy("day_of_week", "payment_type").agg(
        F.sum(F.col("total_amount").cast("double")).alias("total_revenue"),
        F.avg(F.col("fare_amount").cast("double")).alias("avg_fare"),
        F.sum(F.col("co2_emissions_kg").cast("double")).alias("total_co2_kg"),
    )


def daily_trips(trips: DataFrame) -> DataFrame:
    """``(trip_date, daily_trip_count)``; NULL pickups form one NULL-date group."""
    return (
        trips.groupBy(X.trip_date().alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("daily_trip_count"))
    )


def moving_average(daily: DataFrame, rows: int = 7) -> DataFrame:
    """Add ``moving_avg_7d``: mean count over this and up to ``rows - 1`` earlier rows.

    The frame counts rows, not days; a NULL date sorts last. The input holds a
    row per calendar day, so the single ordered window stays small.
    """
    w = Window.orderBy(F.col("trip_date").asc_nulls_last()).rowsBetween(-(rows - 1), 0)
    return daily.withColumn("moving_avg_7d", F.avg(F.col("daily_trip_count").cast("double")).over(w))


def daily_avg_fare(trips: DataFrame) -> DataFrame:
    """Mean total amount per pickup date, with the date's trip count."""
    return trips.groupBy(X.trip_date().alias("trip_date")).agg(
        F.avg(F.col("total_amount").cast("double")).alias("avg_total_amount"),
        F.count(F.lit(1)).alias("trip_count"),
    )


def count_by(trips: DataFrame, key: str, name: str = "trip_count") -> DataFrame:
    """Rows per non-NULL value of ``key``."""
    return trips.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def mean_by(trips: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Mean of the non-NULL ``value`` per non-NULL ``key``."""
    return trips.filter(F.col(key).isNotNull()).groupBy(key).agg(F.avg(value).alias(name))


def top_zones(trips: DataFrame, key: str = "PULocationID", n: int = 10) -> DataFrame:
    """The ``n`` most frequent zones, ties to the lower id, ranked 1..n.

    The sort+limit runs as a per-partition top-n and a merge of n rows each.
    """
    counts = count_by(trips, key)
    top = counts.orderBy(F.col("trip_count").desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col("trip_count").desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "trip_count")


def vendor_lookup(spark: SparkSession) -> DataFrame:
    """The two-row vendor dimension ``(VendorID long, VendorName)``."""
    return spark.createDataFrame(VENDOR_NAMES, VENDOR_SCHEMA)


def vendor_enrich(bronze: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join on VendorID: every bronze row once, plus ``VendorName``.

    The dimension is broadcast when its measured size allows, so the trips are
    never shuffled for this join.
    """
    dim = lookup.select(F.col("VendorID").cast("long").alias("__vid"), "VendorName")
    joined = bronze.join(broadcast_if_small(dim), F.col("VendorID").cast("long") == F.col("__vid"), "left")
    return joined.drop("__vid")


def zone_demand_profile(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup zone: borough, zone name, trips, revenue and mean speed."""
    per_zone = silver.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("total_amount").cast("double")).alias("total_revenue"),
        F.avg(F.col("avg_speed_kmh").cast("double")).alias("avg_speed_kmh"),
    )
    dim = zones.select(F.col("LocationID").alias("__loc"), "Borough", "Zone")
    joined = per_zone.join(broadcast_if_small(dim), F.col("PULocationID") == F.col("__loc"), "left")
    return joined.select(
        "PULocationID", "Borough", "Zone", "trips", "total_revenue", "avg_speed_kmh"
    )


def borough_flows(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean distance per (pickup borough, dropoff borough).

    Trips are first summed per zone pair (at most zones^2 rows), then mapped to
    boroughs, then summed again; the mean is the ratio of exact sums.
    """
    pairs = silver.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("trip_distance").cast("double")).alias("dist_sum"),
        F.count("trip_distance").alias("dist_n"),
    )
    dim = broadcast_if_small(zones.select(F.col("LocationID").alias("__loc"), F.col("Borough").alias("__b")))
    pu = dim.select(F.col("__loc").alias("__pu"), F.col("__b").alias("pickup_borough"))
    do = dim.select(F.col("__loc").alias("__do"), F.col("__b").alias("dropoff_borough"))
    mapped = pairs.join(pu, F.col("PULocationID") == F.col("__pu"), "left").join(
        do, F.col("DOLocationID") == F.col("__do"), "left"
    )
    return mapped.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("n").alias("trips"),
        (F.sum("dist_sum") / F.sum("dist_n")).alias("avg_distance"),
    )


def zone_hourly_profile(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup zone and hour of week: trips, revenue and mean speed, with the
    zone's borough and name, to place drivers by area and time."""
    per_slot = silver.groupBy("PULocationID", "day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("total_amount").cast("double")).alias("total_revenue"),
        F.avg(F.col("avg_speed_kmh").cast("double")).alias("avg_speed_kmh"),
    )
    dim = zones.select(F.col("LocationID").alias("__loc"), "Borough", "Zone")
    joined = per_slot.join(broadcast_if_small(dim), F.col("PULocationID") == F.col("__loc"), "left")
    return joined.select(
        "PULocationID", "Borough", "Zone", "day_of_week", "hour", "trips", "total_revenue", "avg_speed_kmh"
    )


# Payment type codes grouped for the payment mix: card, cash, everything else.
CARD, CASH = 1, 2


def payment_mix_by_borough(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup borough and weekday: trips and the shares paid by card, cash
    and other means. Counted per zone first, then mapped to boroughs."""
    pay = F.col("payment_type")
    per_zone = silver.groupBy("PULocationID", "day_of_week").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pay == CARD).alias("card"),
        F.count_if(pay == CASH).alias("cash"),
    )
    dim = zones.select(F.col("LocationID").alias("__loc"), F.col("Borough").alias("pickup_borough"))
    mapped = per_zone.join(broadcast_if_small(dim), F.col("PULocationID") == F.col("__loc"), "left")
    out = mapped.groupBy("pickup_borough", "day_of_week").agg(
        F.sum("n").alias("trips"), F.sum("card").alias("card"), F.sum("cash").alias("cash")
    )
    return out.select(
        "pickup_borough",
        "day_of_week",
        "trips",
        (F.col("card") / F.col("trips")).alias("card_share"),
        (F.col("cash") / F.col("trips")).alias("cash_share"),
        ((F.col("trips") - F.col("card") - F.col("cash")) / F.col("trips")).alias("other_share"),
    )
