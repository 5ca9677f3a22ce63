"""Size-checked broadcast hints."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest dimension, in rows, that is broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after proving the side has at most ``max_rows`` rows.

    The proof is a bounded job (``limit(max_rows + 1).count()``), which stops
    reading once the bound is passed. Larger sides get no hint, so Spark falls
    back to a shuffled join (and AQE may still broadcast what turns out small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
