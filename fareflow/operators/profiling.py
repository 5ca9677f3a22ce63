"""Profiles of a trip table: shape, describe/summary, missing values, histogram,
box-plot numbers and the ordered missing report.

Each profile is one global aggregate over the table (partial aggregates per
task, one merge; exact quartiles are found apart), reshaped to one row per column with ``inline`` of an array
of structs, so nothing but the tiny result is ever gathered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from fareflow.functions.values import is_missing, present_value
from fareflow.operators.exact_quantiles import exact_quantiles
from fareflow.schema import EHAIL_FEE, numeric_columns


QUARTILES = (0.25, 0.5, 0.75)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: position, name, Spark type name and the row count."""
    parts = []
    for table_name, df in tables.items():
        cols = F.array(
            *[
                F.struct(
                    F.lit(table_name).alias("table_name"),
                    F.lit(i).cast("int").alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                )
                for i, f in enumerate(df.schema.fields, start=1)
            ]
        )
        counted = df.agg(F.count(F.lit(1)).alias("table_rows"))
        parts.append(counted.select(F.inline(cols), "table_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stat_structs(df: DataFrame, columns: Sequence[str], quartiles: bool) -> DataFrame:
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        v = present_value(c, fields[c]).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    if quartiles:
        values = {f"q{i}": present_value(c, fields[c]) for i, c in enumerate(columns)}
        wide = wide.crossJoin(F.broadcast(exact_quantiles(df, values, QUARTILES)))  # one row each
    rows = []
    for i, c in enumerate(columns):
        parts = [
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        ]
        if quartiles:
            parts += [
                F.col(f"q{i}")[0].alias("p25"),
                F.col(f"q{i}")[1].alias("p50"),
                F.col(f"q{i}")[2].alias("p75"),
            ]
        rows.append(F.struct(*parts))
    return wide.select(F.inline(F.array(*rows)))


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max per numeric column (NaN skipped)."""
    cols = list(columns) if columns is not None else numeric_columns(df.schema, exclude=(EHAIL_FEE,))
    return _stat_structs(df, cols, quartiles=False)


def summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``describe`` plus exact interpolated quartiles p25, p50, p75."""
    cols = list(columns) if columns is not None else numeric_columns(df.schema, exclude=(EHAIL_FEE,))
    return _stat_structs(df, cols, quartiles=True)


def null_counts(df: DataFrame) -> DataFrame:
    """One wide row: per column, the rows holding NULL (or NaN for doubles)."""
    return df.agg(
        *[F.count_if(is_missing(f.name, f.dataType)).cast("long").alias(f.name) for f in df.schema.fields]
    )


def missing_report(df: DataFrame) -> DataFrame:
    """``(column_name, missing_ratio)``: missing share rounded half up to 4 places, float.

    A table without rows misses nothing: 0.
    """
    total = F.count(F.lit(1))
    wide = df.agg(
        *[
            F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}")
            for i, f in enumerate(df.schema.fields)
        ],
        total.alias("__n"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.round(
                    F.coalesce(
                        F.try_divide(F.col(f"m{i}").cast("decimal(38,0)"), F.col("__n").cast("decimal(38,0)")),
                        F.lit(0),
                    ),
                    4,
                ).cast("float").alias("missing_ratio"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return wide.select(F.inline(rows))


def ordered_report(report: DataFrame) -> DataFrame:
    """Number the missing report: highest ratio first, then column name.

    The report has one row per column, so a single ordered window is tiny.
    """
    w = Window.orderBy(F.col("missing_ratio").desc_nulls_last(), F.col("column_name").asc())
    return (
        report.select(F.row_number().over(w).cast("int").alias("position"), "column_name", "missing_ratio")
        .orderBy("position")
    )


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """``bins`` equal-width bins over [min, max] with counts, empty bins included.

    A constant column is widened by 0.5 each way; the maximum falls in the last
    bin. Bounds reach the bin expression as scalar subqueries.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    v = present_value(column, fields[column]).cast("double")
    values = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    ext = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    edges = ext.select(
        F.struct(
            F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
            F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
        ).alias("e")
    ).scalar()
    lo, hi = edges["lo"], edges["hi"]
    width = (hi - lo) / F.lit(float(bins))
    raw_bin = F.floor((F.col("v") - lo) / width).cast("int")
    counted = (
        values.select(F.least(raw_bin, F.lit(bins - 1)).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    spark = df.sparkSession
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        frame.join(F.broadcast(counted.withColumnRenamed("bin", "__b")), F.col("bin") == F.col("__b"), "left")
        .select(
            "bin",
            (lo + F.col("bin") * width).alias("lower"),
            F.when(F.col("bin") == bins - 1, hi).otherwise(lo + (F.col("bin") + 1) * width).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers (furthest values inside) and outlier count per column."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    vals = {c: present_value(c, fields[c]).cast("double") for c in columns}
    quart = exact_quantiles(df, vals, QUARTILES)
    q = quart.select(F.struct(*[_q(c) for c in columns]).alias("q")).scalar()
    aggs = []
    for i, c in enumerate(columns):
        q1, q3 = q[c][0], q[c][2]
        iqr = q3 - q1
        lo_fence, hi_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        v = vals[c]
        aggs += [
            F.min(F.when(v >= lo_fence, v)).alias(f"wl{i}"),
            F.max(F.when(v <= hi_fence, v)).alias(f"wh{i}"),
            # Values outside the whiskers are exactly those outside the fences.
            F.count_if((v < lo_fence) | (v > hi_fence)).alias(f"o{i}"),
        ]
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                q[c][0].alias("q1"),
                q[c][1].alias("median"),
                q[c][2].alias("q3"),
                F.col(f"wl{i}").alias("whisker_low"),
                F.col(f"wh{i}").alias("whisker_high"),
                F.col(f"o{i}").cast("long").alias("outliers"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return counts.select(F.inline(rows))
