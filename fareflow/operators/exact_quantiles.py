"""Exact quantiles of any number of distinct values, without gathering them.

Values are counted, dealt to tasks by range and stored. The totals of the ranges
say which of them hold the wanted ranks; only those are put in order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from fareflow.workspace import materialize


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    probs: Sequence[float],
    count: Column | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """The ``keys`` of each group, ``n``, its values, and ``quantiles``, those at ``probs``.

    Interpolates between the values around position p * (n - 1). ``count`` says how
    often a row counts, once by default. NULL values are ignored, and groups without
    others have no row; NULL keys form groups. With ``few_groups``, at most some
    thousands, the ranges to look at are broadcast. Counts the values in a job of its
    own when called.
    """
    # as fields of one struct, NULL keys are equal to each other
    counted = (
        df.select(F.struct(*keys).alias("k"), value.cast("double").alias("v"), (count if count is not None else F.lit(1)).alias("n"))
        .where("v is not null")
        .groupBy("k", "v")
        .agg(F.sum("n").alias("n"))
    )
    # partition numbers follow the order of the ranges
    counted = materialize(
        counted.repartitionByRange("k", "v").withColumn("part", F.spark_partition_id()), "value-counts"
    )
    group = Window.partitionBy("k")
    ranges = (
        counted.groupBy("k", "part")
        .agg(F.sum("n").alias("held"))
        .withColumn("before", F.sum("held").over(group.orderBy("part")) - F.col("held"))
        .withColumn("total", F.sum("held").over(group))
    )
    at = F.array(*[F.lit(float(p)) for p in probs])
    wanted = (
        ranges.select("*", F.posexplode(at).alias("i", "p"))
        .withColumn("position", F.col("p") * (F.col("total") - 1))
        .select("*", F.explode(F.array(F.floor("position"), F.ceil("position"))).alias("rank"))
        .where("rank >= before and rank < before + held")
        .select("k", "part", "before", "total", "i", "position", "rank")
        .distinct()
    )
    # at most two ranks for each group and probability
    hint = F.broadcast if few_groups else (lambda side: side)
    chosen = counted.join(hint(wanted.select("k", "part", "before").distinct()), ["k", "part"])
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("k", "part").orderBy("v"))
    ordered = chosen.select("k", "part", "v", "n", upto.alias("upto"))
    low, high = F.min_by("v", "rank"), F.max_by("v", "rank")
    share = F.max("position") - F.min("rank")
    found = (
        ordered.join(hint(wanted.drop("before")), ["k", "part"])
        .where("rank < upto and rank >= upto - n")
        .groupBy("k", "i")
        .agg(F.when(low == high, low).otherwise((1 - share) * low + share * high).alias("q"), F.max("total").alias("n"))
    )
    return (
        found.groupBy("k")
        .agg(
            F.max("n").alias("n"),
            F.array(*[F.max(F.when(F.col("i") == i, F.col("q"))) for i in range(len(probs))]).alias("quantiles"),
        )
        .select("k.*", "n", "quantiles")
    )


def exact_quantiles(df: DataFrame, values: Mapping[str, Column], probs: Sequence[float]) -> DataFrame:
    """One row with an array for each entry of ``values``: its quantiles at ``probs``.

    Interpolates between the values around position p * (n - 1). NULLs are
    ignored; without other values all quantiles are NULL. Counts the values in a
    job of its own when called.
    """
    columns = df.select(F.posexplode(F.array(*[v.cast("double") for v in values.values()])).alias("c", "v"))
    found = group_quantiles(columns, ["c"], F.col("v"), probs, few_groups=True)
    missing = F.array(*[F.lit(None).cast("double")] * len(probs))
    return found.agg(
        *[F.coalesce(F.max(F.when(F.col("c") == c, F.col("quantiles"))), missing).alias(name) for c, name in enumerate(values)]
    )
