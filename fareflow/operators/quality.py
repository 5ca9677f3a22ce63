"""Data-quality rule counts and the checks that stop a job on violations.

Every rule set is evaluated by one aggregate of ``count_if`` and reshaped to
``(rule, violations)`` rows; strict callers raise naming each broken rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from fareflow.functions.trip import trip_minutes
from fareflow.functions.values import holds
from fareflow.schema import NUMERIC_COLUMNS, PICKUP


class QualityError(ValueError):
    """Raised when a table breaks rules it must satisfy before being stored."""

    def __init__(self, broken: dict[str, int]):
        self.broken = dict(broken)
        detail = ", ".join(f"{r} ({n} rows)" for r, n in self.broken.items())
        super().__init__(f"quality rules broken: {detail}")


def _not_nan(c: Column) -> Column:
    return ~F.isnan(c.cast("double"))


def rule_counts(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """``(rule, violations)`` where each rule column is true for a breaking row."""
    wide = df.agg(*[F.count_if(cond).cast("long").alias(f"r{i}") for i, (_, cond) in enumerate(rules)])
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("violations"))
            for i, (name, _) in enumerate(rules)
        ]
    )
    return wide.select(F.inline(rows))


def silver_rules() -> list[tuple[str, Column]]:
    fare, dist = F.col("fare_amount"), F.col("trip_distance")
    return [
        ("fare_non_negative", ~holds((fare >= 0) & _not_nan(fare))),
        ("distance_positive", ~holds((dist > 0) & _not_nan(dist))),
        ("pickup_present", F.col(PICKUP).isNull()),
    ]


def feature_rules(duration: str = "trip_duration", speed: str = "avg_speed") -> list[tuple[str, Column]]:
    d, dist, s = F.col(duration), F.col("trip_distance"), F.col(speed)
    return [
        ("duration_positive", ~holds((d > 0) & _not_nan(d))),
        ("distance_positive", ~holds((dist > 0) & _not_nan(dist))),
        ("speed_present", s.isNull() | F.isnan(s)),
    ]


def anomaly_rules(
    columns: Sequence[str], extreme_distance: float = 100.0, longest_minutes: float = 1440.0
) -> list[tuple[str, Column]]:
    """Raw-feed anomalies; NULL and NaN break none of them."""
    numeric = [c for c in NUMERIC_COLUMNS if c in columns]
    negative = F.lit(False)
    for c in numeric:
        negative = negative | holds(F.col(c) < 0)
    dist, total = F.col("trip_distance"), F.col("total_amount")
    minutes = trip_minutes()
    return [
        ("negative_value", negative),
        ("distance_not_positive", holds((dist <= 0) & _not_nan(dist))),
        ("total_at_most_5", holds((total <= 5) & _not_nan(total))),
        ("extreme_distance", holds((dist > extreme_distance) & _not_nan(dist))),
        ("bad_duration", holds((minutes <= 0) | (minutes > longest_minutes))),
    ]


def silver_checks(df: DataFrame) -> DataFrame:
    return rule_counts(df, silver_rules())


def feature_checks(df: DataFrame, duration: str = "trip_duration", speed: str = "avg_speed") -> DataFrame:
    return rule_counts(df, feature_rules(duration, speed))


def anomaly_audit(df: DataFrame, extreme_distance: float = 100.0, longest_minutes: float = 1440.0) -> DataFrame:
    return rule_counts(df, anomaly_rules(df.columns, extreme_distance, longest_minutes))


def enforce(counts: DataFrame) -> None:
    """Raise :class:`QualityError` naming each rule with violations (one small job)."""
    broken = {r["rule"]: int(r["violations"]) for r in counts.collect() if r["violations"]}
    if broken:
        raise QualityError(broken)
