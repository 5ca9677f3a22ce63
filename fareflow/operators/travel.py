"""Typical driving time between any two zones, also where no trip was recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fareflow.functions.trip import trip_minutes
from fareflow.operators.broadcast import broadcast_if_small
from fareflow.operators.exact_quantiles import group_quantiles
from fareflow.workspace import materialize

#: Times are added as whole parts of a minute, half a microsecond each, so that sums don't depend on their order.
TICKS = 120_000_000


def _shortest(direct: DataFrame) -> DataFrame:
    """The least sum of ``ticks`` along any chain of links, for all pairs that have one.

    Each round joins chains end to end, so chains double in length: a few rounds do,
    and more only follow while some time still falls. Rounds are stored.
    """
    tasks = direct.sparkSession.sparkContext.defaultParallelism
    times, before = materialize(direct, "travel-times"), None
    while True:
        state = times.agg(F.count("*"), F.sum(F.col("ticks").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return times
        before = state
        onward = times.select(F.col("a").alias("b"), F.col("b").alias("end"), F.col("ticks").alias("more"))
        staying = times.select("b", F.col("b").alias("end"), F.lit(0).cast("long").alias("more")).distinct()
        # few rows make many chains, so the tasks are set by hand; a start's chains stay in one
        longer = (
            times.repartition(tasks, "a")
            .join(broadcast_if_small(onward.unionByName(staying)), "b")
            .where("a != end")
            .groupBy("a", F.col("end").alias("b"))
            .agg(F.min(F.col("ticks") + F.col("more")).alias("ticks"))
        )
        times = materialize(longer, "travel-times")


def travel_time_matrix(silver: DataFrame, zones: DataFrame, max_minutes: int = 1440) -> DataFrame:
    """Median minutes and trips for every ordered pair of different known zones.

    Trips that take no time or over ``max_minutes`` are left out. A pair without trips
    gets the shortest sum of medians along other pairs, or NULL if no chain leads there.
    Work beyond the medians grows with the number of zones alone.
    """
    known = materialize(zones.where("Borough != 'Unknown'").select(F.col("LocationID").alias("zone")).distinct(), "places")
    small = broadcast_if_small(known)
    trips = (
        silver.select(F.col("PULocationID").alias("a"), F.col("DOLocationID").alias("b"), trip_minutes().alias("m"))
        .where((F.col("a") != F.col("b")) & (F.col("m") > 0) & (F.col("m") <= max_minutes))
        .join(small.withColumnRenamed("zone", "a"), "a", "left_semi")
        .join(small.withColumnRenamed("zone", "b"), "b", "left_semi")
    )
    medians = materialize(
        group_quantiles(trips, ["a", "b"], F.col("m"), [0.5]).select("a", "b", "n", F.col("quantiles")[0].alias("median")),
        "pair-medians",
    )
    chains = _shortest(medians.select("a", "b", F.round(F.col("median") * TICKS).cast("long").alias("ticks")))
    # every pair of zones: their number is that of places, whatever the trips
    pairs = known.select(F.col("zone").alias("a")).join(known.select(F.col("zone").alias("b")), F.col("a") != F.col("b"))
    return (
        pairs.join(medians, ["a", "b"], "left")
        .join(chains, ["a", "b"], "left")
        .select(
            F.col("a").alias("from_zone"),
            F.col("b").alias("to_zone"),
            F.coalesce("n", F.lit(0)).alias("trips"),
            F.coalesce("median", F.col("ticks") / float(TICKS)).alias("minutes"),
        )
    )
