"""Raw trip schema, column groups and the required-column gate of ingest."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import types as T

# Raw trip columns in file order, with the types the ingest binds them to.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("lpep_pickup_datetime", T.TimestampNTZType()),
    ("lpep_dropoff_datetime", T.TimestampNTZType()),
    ("store_and_fwd_flag", T.StringType()),
    ("RatecodeID", T.IntegerType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    # Always empty in the feed; kept as text so that a typed number can never
    # make the non-negative rule reject every row.
    ("ehail_fee", T.StringType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("payment_type", T.IntegerType()),
    ("trip_type", T.IntegerType()),
    ("congestion_surcharge", T.DoubleType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"
EHAIL_FEE = "ehail_fee"

INT_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, T.IntegerType)]
DOUBLE_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, T.DoubleType)]
# The 16 numeric columns: ids and codes (int) and the nine money and distance
# columns (double).
NUMERIC_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, (T.IntegerType, T.DoubleType))]

# Measures narrowed to 32-bit float by the standard profile. The improvement
# surcharge is left out on purpose: float(0.3) != 0.3, which would break the
# surcharge-era rule.
NARROWED_MEASURES = [
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "congestion_surcharge",
]

# Columns the ingest cannot work without (matched case-sensitively).
REQUIRED_COLUMNS = ["VendorID", "lpep_pickup_datetime", "trip_distance", "fare_amount"]

# Landing-file text columns: row id, file name, then the trip fields as text.
TEXT_ID = "row_id"
TEXT_FILE = "file_name"


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns an ingest job requires."""

    def __init__(self, missing: list[str], where: str = "input"):
        self.missing = list(missing)
        super().__init__(f"{where} is missing required column(s): {', '.join(self.missing)}")


def missing_columns(columns: Iterable[str], required: Iterable[str] = REQUIRED_COLUMNS) -> list[str]:
    """Names in ``required`` that are absent from ``columns`` (case-sensitive)."""
    present = set(columns)
    return [c for c in required if c not in present]


def require_columns(
    columns: Iterable[str], required: Iterable[str] = REQUIRED_COLUMNS, where: str = "input"
) -> None:
    """Fail before any data is read, naming every missing required column."""
    missing = missing_columns(columns, required)
    if missing:
        raise MissingColumnsError(missing, where)


def numeric_columns(schema: T.StructType, exclude: Iterable[str] = (EHAIL_FEE,)) -> list[str]:
    """Numeric fields of a schema, in order, leaving out ``exclude`` by name."""
    skip = set(exclude)
    return [
        f.name
        for f in schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in skip
    ]
