"""How long a driver waits for the next pickup where the last trip ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from fareflow.operators.drivers import HOUR, MINUTE, micros
from fareflow.operators.exact_quantiles import group_quantiles
from fareflow.operators.planning import with_zone
from fareflow.schema import DROPOFF, PICKUP
from fareflow.workspace import materialize


def _next_pickups(trips: DataFrame) -> DataFrame:
    """Zone and instant of every dropoff, how many there are, and the next pickup in the zone.

    Instants meet in one task for a zone and an hour at most. Beyond the hour, only
    each hour's first pickup is looked at.
    """
    ends = F.array(
        F.struct(F.col("PULocationID").alias("zone"), micros(PICKUP).alias("at"), F.lit(1).alias("pickup"), F.lit(0).alias("n")),
        F.struct(F.col("DOLocationID").alias("zone"), micros(DROPOFF).alias("at"), F.lit(0).alias("pickup"), F.lit(1).alias("n")),
    )
    instants = trips.select(F.inline(ends)).groupBy("zone", "at").agg(F.max("pickup").alias("pickup"), F.sum("n").alias("n"))
    instants = materialize(instants.withColumn("hour", F.col("at") - F.pmod("at", F.lit(HOUR))), "zone-instants")
    picked = F.min(F.when(F.col("pickup") == 1, F.col("at")))
    # running backwards from the latest, each window adds one row at a time
    later_hours = Window.partitionBy("zone").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy("zone", "hour").agg(picked.alias("first")).select(
        "zone", "hour", F.min("first").over(later_hours).alias("later")
    )
    in_hour = Window.partitionBy("zone", "hour").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)
    return (
        instants.withColumn("next", picked.over(in_hour))
        .where("n > 0")
        .join(hours, ["zone", "hour"])
        .select("zone", "at", "n", F.coalesce("next", "later").alias("next"))
    )


def driver_idle_time(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Median and 90th percentile wait per dropoff zone and hour of day.

    A wait lasts from a dropoff to the earliest pickup at or after it in the same
    zone, whoever takes it. ``no_pickup`` are dropoffs after which none follows.
    """
    waits = _next_pickups(trips).select(
        F.col("zone").alias("DOLocationID"),
        F.pmod(F.expr(f"at DIV {HOUR} - IF(at % {HOUR} < 0, 1, 0)"), F.lit(24)).cast("int").alias("hour"),
        "n",
        ((F.col("next") - F.col("at")) / float(MINUTE)).alias("wait"),
    )
    waits = materialize(waits, "waits")
    keys = ["DOLocationID", "hour"]
    counts = waits.groupBy(*keys).agg(
        F.sum("n").alias("dropoffs"), F.sum(F.when(F.col("wait").isNull(), F.col("n")).otherwise(0)).alias("no_pickup")
    )
    spread = group_quantiles(waits, keys, F.col("wait"), [0.5, 0.9], count=F.col("n"), few_groups=True).drop("n")
    named = with_zone(counts.join(spread, keys, "left"), zones, "DOLocationID", {"Borough": "Borough", "Zone": "Zone"})
    return named.select(
        *keys, "Borough", "Zone", "dropoffs", "no_pickup",
        F.col("quantiles")[0].alias("median_wait_min"), F.col("quantiles")[1].alias("p90_wait_min"),
    )
