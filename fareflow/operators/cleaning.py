"""Row filters and column rules of trip cleaning.

All filters are single ``filter`` calls over built-in expressions, so Catalyst
merges them, pushes what it can into the Parquet scan and keeps them inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from fareflow.functions.values import holds, is_missing
from fareflow.schema import EHAIL_FEE, NARROWED_MEASURES, PICKUP, DROPOFF, numeric_columns


def cast_measures(df: DataFrame, columns: Sequence[str] = NARROWED_MEASURES) -> DataFrame:
    """Round the money and distance measures to the nearest 32-bit float.

    Missing columns are skipped; NULL stays NULL and NaN stays NaN.
    """
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.col(c).cast("float") for c in present})


def drop_columns(df: DataFrame, names: Sequence[str] = (EHAIL_FEE,), strict: bool = False) -> DataFrame:
    """Remove the named columns (case-sensitive). ``strict`` fails on an absent one."""
    if strict:
        absent = [n for n in names if n not in df.columns]
        if absent:
            raise ValueError(f"cannot drop absent column(s): {', '.join(absent)}")
    keep = [c for c in df.columns if c not in set(names)]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def missing_shares(df: DataFrame) -> DataFrame:
    """One row: for every column, the share of rows that are NULL (or NaN); NULL without rows."""
    total = F.count(F.lit(1))
    return df.agg(
        *[
            F.try_divide(F.count_if(is_missing(f.name, f.dataType)), total).alias(f.name)
            for f in df.schema.fields
        ]
    )


def sparse_columns(df: DataFrame, threshold: float = 0.5, rule: str = "standard") -> list[str]:
    """Columns whose missing share makes them sparse.

    ``standard``: share rounded half up to 4 decimals is above ``threshold``.
    ``explore``: exact share is at least ``threshold``.
    Runs one aggregate job and brings a single row of flags to the driver.
    """
    if rule not in ("standard", "explore"):
        raise ValueError(f"unknown sparsity rule {rule!r}")
    shares = missing_shares(df)
    t = F.lit(float(threshold))
    flags = shares.select(
        *[
            holds(F.round(F.col(f"`{c}`"), 4) > t if rule == "standard" else F.col(f"`{c}`") >= t).alias(c)
            for c in df.columns
        ]
    ).first()
    if flags is None:
        return []
    return [c for c in df.columns if flags[c]]


def drop_sparse_columns(df: DataFrame, threshold: float = 0.5, rule: str = "standard") -> DataFrame:
    """Drop mostly empty columns; the remaining ones keep their order and values."""
    return drop_columns(df, sparse_columns(df, threshold, rule))


def all_of(conditions: Iterable[Column]) -> Column:
    conds = list(conditions)
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def non_negative_condition(df: DataFrame, exclude: Sequence[str] = (EHAIL_FEE,)) -> Column:
    fields = {f.name: f.dataType for f in df.schema.fields}
    return all_of(
        ~is_missing(name, fields[name]) & (F.col(name) >= 0)
        for name in numeric_columns(df.schema, exclude)
    )


def non_negative_rows(df: DataFrame, exclude: Sequence[str] = (EHAIL_FEE,)) -> DataFrame:
    """Keep rows whose every numeric column is present, not NaN and >= 0.

    Timestamps and strings are not tested; ``ehail_fee`` is never tested even
    when an input stores it as a number.
    """
    return df.filter(non_negative_condition(df, exclude))


def business_rules_condition() -> Column:
    """NULL or false for a row that fails: a filter on it reaches the scan."""
    amount = F.col("total_amount")
    distance = F.col("trip_distance")
    return (
        (amount > 5)
        & ~F.isnan(amount)
        & (distance > 0)
        & ~F.isnan(distance)
        & (F.col("passenger_count") > 0)
        & ~F.col("RatecodeID").isin(3, 4)
        & ~F.col("payment_type").isin(4, 5)
    )


def business_rules(df: DataFrame) -> DataFrame:
    """Keep total > 5, distance > 0, passengers > 0, rate code not 3/4, payment not 4/5.

    A NULL or NaN in any of the five columns fails the row.
    """
    return df.filter(business_rules_condition())


def surcharge_era_condition(pickup: str = PICKUP, fee: str = "improvement_surcharge") -> Column:
    year = F.year(F.col(pickup))
    expected = F.when(year >= 2015, F.lit(0.3)).when(year < 2015, F.lit(0.0))
    return holds(F.col(fee).cast("double") == expected)


def surcharge_era(df: DataFrame) -> DataFrame:
    """Keep 0.3 surcharges from 2015 on and 0.0 before; NULL pickup or fee fails."""
    return df.filter(surcharge_era_condition())


def positive_duration(df: DataFrame, column: str | None = None) -> DataFrame:
    """Keep trips whose dropoff is strictly after pickup (or ``column`` > 0)."""
    if column is not None:
        return df.filter(holds(F.col(column) > 0))
    return df.filter(holds(F.col(DROPOFF) > F.col(PICKUP)))


def drop_null_rows(df: DataFrame, ignore: Sequence[str] = (EHAIL_FEE,)) -> DataFrame:
    """Drop the always-empty columns in ``ignore``, then rows with any NULL or NaN."""
    kept = drop_columns(df, ignore)
    fields = kept.schema.fields
    return kept.filter(all_of(~is_missing(f.name, f.dataType) for f in fields))


def equality_lookup(df: DataFrame, column: str = "passenger_count", value=2) -> DataFrame:
    """Rows whose ``column`` equals ``value``; NULL never matches."""
    return df.filter(F.col(column) == F.lit(value))
