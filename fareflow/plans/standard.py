"""The standard profile: bronze, silver and gold layers and their publication.

Each stage reads the layer the previous stage stored, so a run can stop after
any stage and resume from the stored layer with the same results, and no
stage recomputes another's lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from fareflow.operators import cleaning, features, marts, outliers
from fareflow.schema import require_columns
from fareflow.sources import layers, relational

CLIP_COLUMNS = ("trip_duration", "fare_amount")


@dataclass(frozen=True)
class Warehouse:
    """Where the standard layers live: one folder per layer under ``root``."""

    root: str
    fmt: str = layers.DEFAULT_FORMAT

    def path(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    BRONZE = "bronze/taxi_raw"
    SILVER = "silver/taxi_raw"
    HOURLY = "gold/hourly_traffic_stats"
    REVENUE = "gold/revenue_metrics"
    VENDORS = "lookup/vendor_lookup"


def bronze_rows(raw: DataFrame) -> DataFrame:
    """Bronze rows and types, keeping every column.

    Reports that read only named columns use this and skip the sparsity job:
    the columns it could drop hold values kept rows never need (the numeric
    columns of a kept row are all present).
    """
    require_columns(raw.columns, where="trip input")
    return cleaning.cast_measures(cleaning.non_negative_rows(raw))


def bronze_standard(raw: DataFrame) -> DataFrame:
    """Bronze rows: reject missing or negative numbers, narrow measures, drop sparse columns.

    Fails, naming every missing column, unless the required ingest columns exist.
    """
    return cleaning.drop_sparse_columns(bronze_rows(raw), threshold=0.5, rule="standard")


def silver_features(bronze: DataFrame) -> DataFrame:
    """Business rules, then duration (whole seconds), calendar, speed and CO2."""
    df = cleaning.business_rules(bronze)
    df = features.with_trip_duration(df, whole_seconds=True)
    df = features.with_weekday_calendar(df)
    df = features.with_speed_per_hour(df)
    return features.with_co2(df, as_float=True)


def silver_standard(bronze: DataFrame, method: str = "approx") -> DataFrame:
    """Silver rows: features, then duration and fare clipped to their 5%/95% quantiles."""
    return outliers.clip(silver_features(bronze), CLIP_COLUMNS, 0.05, 0.95, method=method)


def gold_tables(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(revenue, hourly traffic)`` from silver rows."""
    return marts.revenue_metrics(silver), marts.hourly_traffic(silver)


def _stored(spark: SparkSession, wh: Warehouse, layer: str) -> bool:
    try:
        layers.read_layer(spark, wh.path(layer), wh.fmt)
        return True
    except layers.LayerNotFoundError:
        return False


def run_bronze(raw: DataFrame, wh: Warehouse) -> None:
    layers.write_layer(bronze_standard(raw), wh.path(Warehouse.BRONZE), wh.fmt)


def run_silver(spark: SparkSession, wh: Warehouse) -> None:
    bronze = layers.read_layer(spark, wh.path(Warehouse.BRONZE), wh.fmt)
    layers.write_layer(silver_standard(bronze), wh.path(Warehouse.SILVER), wh.fmt)


def run_gold(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Store both gold tables from the stored silver layer; return the stored revenue."""
    silver = layers.read_layer(spark, wh.path(Warehouse.SILVER), wh.fmt)
    revenue, hourly = gold_tables(silver)
    layers.write_layer(hourly, wh.path(Warehouse.HOURLY), wh.fmt)
    layers.write_layer(revenue, wh.path(Warehouse.REVENUE), wh.fmt)
    return layers.read_layer(spark, wh.path(Warehouse.REVENUE), wh.fmt)


def run_vendor_lookup(spark: SparkSession, wh: Warehouse) -> None:
    layers.write_layer(marts.vendor_lookup(spark), wh.path(Warehouse.VENDORS), wh.fmt)


def run_layers(spark: SparkSession, raw: DataFrame, wh: Warehouse, resume: bool = False) -> None:
    """Build bronze, silver, gold and the vendor lookup in order.

    With ``resume`` a stage whose output is already stored is skipped, so a
    stopped run continues where it ended. (Later stages are skipped only if
    every earlier one was, so a rebuilt layer always refreshes what follows.)
    """
    rebuilt = False
    for layer, build in (
        (Warehouse.BRONZE, lambda: run_bronze(raw, wh)),
        (Warehouse.SILVER, lambda: run_silver(spark, wh)),
        (Warehouse.REVENUE, lambda: run_gold(spark, wh)),
    ):
        if rebuilt or not resume or not _stored(spark, wh, layer) or (
            layer == Warehouse.REVENUE and not _stored(spark, wh, Warehouse.HOURLY)
        ):
            build()
            rebuilt = True
    if not resume or not _stored(spark, wh, Warehouse.VENDORS):
        run_vendor_lookup(spark, wh)


def published_names(scenario: str) -> dict[str, str]:
    return {
        "bronze": f"bronze_{scenario}",
        "silver": f"silver_{scenario}",
        "revenue": f"gold_rev_{scenario}",
        "enriched": f"bronze_rev_lookup_{scenario}",
    }


def publish_standard(
    spark: SparkSession,
    raw: DataFrame,
    wh: Warehouse,
    target,
    scenario: str = "standard",
    resume: bool = False,
) -> DataFrame:
    """Run all layers, then publish bronze, silver, revenue and enriched bronze.

    Tables are replaced, from the stored layers. Returns ``(table_name,
    row_count)`` with the rows now in each published table.
    """
    run_layers(spark, raw, wh, resume=resume)

    def read(layer: str) -> DataFrame:
        return layers.read_layer(spark, wh.path(layer), wh.fmt)

    names = published_names(scenario)
    stored = {names["bronze"]: Warehouse.BRONZE, names["silver"]: Warehouse.SILVER, names["revenue"]: Warehouse.REVENUE}
    for table, layer in stored.items():
        if isinstance(target, relational.CatalogTarget):
            # The catalog can serve the stored layer itself; no copy is needed.
            relational.register_layer(spark, target, table, wh.path(layer), wh.fmt)
        else:
            relational.publish(read(layer), target, table, mode="replace")
    enriched = marts.vendor_enrich(read(Warehouse.BRONZE), read(Warehouse.VENDORS))
    relational.publish(enriched, target, names["enriched"], mode="replace")
    return published_counts(spark, target, [*stored, names["enriched"]])


def published_counts(spark: SparkSession, target, tables: list[str]) -> DataFrame:
    parts = [
        relational.read_published(spark, target, t).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count")
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
