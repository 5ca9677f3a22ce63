"""Quantiles and winsorizing (clipping) of trip measures.

Three quantile methods:

* ``approx``: Spark's ``percentile_approx`` (a Greenwald-Khanna summary); every
  bound is a value of the column within the requested rank error. Memory is
  O(1 / error) per column no matter how many rows there are.
* ``linear``: exact quantile interpolated at 0-based position p * (k - 1), as
  pandas and DuckDB ``quantile_cont`` compute it. Spread over many tasks, see
  :mod:`fareflow.operators.exact_quantiles`.
* ``discrete``: exact nearest-rank value (``percentile_disc``).

``discrete`` aggregates a value -> count map, so its memory grows with the number
of *distinct* values (bounded for cents and seconds, not for arbitrary doubles).

Bounds of all requested columns are computed together. They
reach the clipping projection as scalar subqueries, so the plan stays lazy, no
row leaves the executors, and no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from fareflow.functions.values import present_value
from fareflow.operators.exact_quantiles import exact_quantiles

METHODS = ("approx", "linear", "discrete")
# Default rank error of approximate quantiles (accuracy = 1 / error).
APPROX_ERROR = 0.001


def quantile_bounds(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    method: str = "approx",
    rel_error: float = APPROX_ERROR,
) -> DataFrame:
    """One row with an array column per input column: its quantiles at ``probs``.

    NULL and NaN values are ignored; a column without values gives NULLs.
    """
    if method not in METHODS:
        raise ValueError(f"unknown quantile method {method!r}; use one of {METHODS}")
    fields = {f.name: f.dataType for f in df.schema.fields}
    if method == "discrete":
        aggs = []
        for c in columns:
            parts = [
                F.expr(f"percentile_disc({float(p)}) WITHIN GROUP (ORDER BY `__v_{c}`)")
                for p in probs
            ]
            aggs.append(F.array(*parts).alias(c))
        staged = df.select(
            *[present_value(c, fields[c]).cast("double").alias(f"__v_{c}") for c in columns]
        )
        return staged.agg(*aggs)
    values = {c: present_value(c, fields[c]).cast("double") for c in columns}
    if method == "linear":
        return exact_quantiles(df, values, probs)
    at = F.array(*[F.lit(float(p)) for p in probs])
    accuracy = max(1, int(round(1.0 / rel_error)))
    return df.agg(*[F.percentile_approx(v, at, accuracy).alias(c) for c, v in values.items()])


def quantile_table(
    df: DataFrame,
    columns: Sequence[str],
    low: float = 0.05,
    high: float = 0.95,
    method: str = "approx",
    rel_error: float = APPROX_ERROR,
) -> DataFrame:
    """``(column_name, q_low, q_high)``, one row per column."""
    bounds = quantile_bounds(df, columns, [low, high], method, rel_error)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"`{c}`")[0].cast("double").alias("q_low"),
                F.col(f"`{c}`")[1].cast("double").alias("q_high"),
            )
            for c in columns
        ]
    )
    return bounds.select(F.inline(rows))


def clip_column(c: Column, lo: Column, hi: Column) -> Column:
    """Winsorize: below ``lo`` becomes ``lo``, above ``hi`` becomes ``hi``.

    NULL and NaN stay as they are, and NULL bounds leave values unchanged.
    (``least``/``greatest`` are not used: they would turn a NULL into a bound.)
    """
    v = c.cast("double")
    return (
        F.when(v.isNull() | F.isnan(v), v)
        .when(v < lo, lo)
        .when(v > hi, hi)
        .otherwise(v)
    )


def clip(
    df: DataFrame,
    columns: Sequence[str],
    low: float = 0.05,
    high: float = 0.95,
    method: str = "approx",
    rel_error: float = APPROX_ERROR,
) -> DataFrame:
    """Clip each column to its own ``low`` and ``high`` quantiles; rows are kept.

    Clipped columns become double. A column's bounds depend only on its own
    values, so clipping several columns one after another equals clipping
    them together; one shared aggregate computes all bounds.
    """
    cols = list(dict.fromkeys(columns))
    if not cols:
        return df
    bounds = quantile_bounds(df, cols, [low, high], method, rel_error)
    scalar = bounds.select(F.struct(*[F.col(f"`{c}`") for c in cols]).alias("b")).scalar()
    return df.withColumns(
        {c: clip_column(F.col(f"`{c}`"), scalar[c][0], scalar[c][1]) for c in cols}
    )
