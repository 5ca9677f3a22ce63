"""Exploration cleaning and the complete-rows notebook cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fareflow.operators import cleaning, features, outliers

EXPLORE_CLIP = ("trip_distance", "fare_amount")
COMPLETE_CLIP = ("trip_duration", "fare_amount")


def clean_explore(raw: DataFrame) -> DataFrame:
    """Drop sparse columns (exact share >= 0.5), reject bad rows, keep positive
    durations, add per-minute speed and calendar index features, then clip
    distance and fare to their exact interpolated 5%/95% quantiles."""
    df = cleaning.drop_sparse_columns(raw, threshold=0.5, rule="explore")
    df = cleaning.non_negative_rows(df)
    df = cleaning.business_rules(df)
    df = features.with_trip_duration(df)
    df = cleaning.positive_duration(df, "trip_duration")
    df = features.with_speed_per_minute(df)
    df = features.with_index_calendar(df)
    return outliers.clip(df, EXPLORE_CLIP, 0.05, 0.95, method="linear")


def clean_complete_rows(raw: DataFrame, method: str = "approx") -> DataFrame:
    """Narrow measures, drop sparse columns, reject bad rows, surcharge era and
    business rules, keep complete rows, add features, clip duration and fare."""
    df = cleaning.cast_measures(raw)
    df = cleaning.drop_sparse_columns(df, threshold=0.5, rule="standard")
    df = cleaning.non_negative_rows(df)
    df = cleaning.surcharge_era(df)
    df = cleaning.business_rules(df)
    df = cleaning.drop_null_rows(df)
    df = features.with_trip_duration(df, whole_seconds=True)
    df = features.with_weekday_calendar(df)
    return outliers.clip(df, COMPLETE_CLIP, 0.05, 0.95, method=method)
